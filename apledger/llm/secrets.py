"""Secrets in texts: known forms, and tokens that look random.

Three patterns find credentials by their form: assignments to names such as
``password``, access-key ids and long hexadecimal strings. Beyond these, every
long token that mixes letters and digits is tested for randomness. The encoding
is inferred from its characters, which gives an alphabet; then

* a chi-squared statistic measures how evenly the alphabet is used. Its p-value
  is the chance that ordinary text of that length would look so even;
* a runs test and a serial-correlation test discard tokens that use the alphabet
  evenly but in a pattern, such as counters and keyboard rows.

Among many tokens some ordinary ones look random by chance, and short ones most
of all. Within each class of lengths the p-value a token must reach is therefore
set so that at most ``FALSE_SHARE`` of the reported tokens are expected to be false.

All of it runs in Spark's own operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apledger.llm.storage import cut, read_corpus

#: Characters that a token needs for the tests to say anything.
SHORTEST = 16
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{32,}",
    "random": rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}",
}
FALSE_SHARE = 0.01
#: A token whose order is less likely than this under randomness follows a pattern.
PATTERNED = 0.001
REDACTED = "[secret]"


@dataclass(frozen=True)
class Encoding:
    """An alphabet, and the chance that two characters of ordinary text written in it are equal."""

    form: str
    alphabet: str
    repeat: float


DIGITS, LETTERS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    Encoding("^[0-9a-f-]+$", DIGITS + "abcdef", 0.110),
    Encoding("^[0-9A-F-]+$", DIGITS + "ABCDEF", 0.110),
    Encoding("^[0-9A-Z=-]+$", DIGITS + LETTERS, 0.065),
    Encoding("^[0-9a-z=_-]+$", DIGITS + LETTERS.lower(), 0.065),
    Encoding("", LETTERS + LETTERS.lower() + DIGITS + "+/", 0.060),
)

_SPAN = "struct<start:int,kind:int,stop:int,token:string>"


def _spans(kind: str) -> str:
    """SQL for the spans of one kind, from its matches and the pieces of text between them."""
    return f"""
    aggregate(
        zip_with({kind}_found, slice({kind}_rest, 1, size({kind}_found)),
                 (token, rest) -> struct(char_length(rest) AS gap, char_length(token) AS n, token AS token)),
        struct(0 AS at, cast(array() AS array<{_SPAN}>) AS spans),
        (done, m) -> struct(done.at + m.gap + m.n AS at, concat(done.spans, array(struct(
            done.at + m.gap AS start, {KINDS.index(kind)} AS kind, done.at + m.gap + m.n AS stop, m.token AS token))) AS spans),
        done -> done.spans)"""


def _tail(z: Column) -> Column:
    """The normal distribution's probability beyond z, for z >= 0 (a sum of two exponentials)."""
    return F.exp(-z * z / 2) / 12 + F.exp(-2 * z * z / 3) / 4


def _below(z: Column) -> Column:
    return F.when(z < 0, _tail(-z)).otherwise(1 - _tail(z))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _p_value(codes: Column, size: Column, repeat: Column) -> Column:
    """The battery's verdict on a token given as positions in an alphabet of ``size`` characters."""
    n = F.size(codes).cast("double")
    counts = F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda x: x == c)).cast("double"), 2))
    excess = n * (size * repeat - 1)
    chi_squared = size / n * _total(counts) - n
    even = _below((chi_squared - (size - 1 + excess)) / F.sqrt(2 * (size - 1 + 2 * excess)))

    def ordered(mean: Column) -> Column:
        spread = _total(F.transform(codes, lambda x: (x - mean) * (x - mean)))
        steps = F.zip_with(
            F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        serial = _total(F.transform(steps, lambda s: (s.x - mean) * (s.y - mean))) / spread * F.sqrt(n)
        high = F.size(F.filter(codes, lambda x: x > mean)).cast("double")
        expected = 2 * high * (n - high) / n + 1
        turns = F.size(F.filter(steps, lambda s: (s.x > mean) != (s.y > mean))) + 1
        runs = (turns - expected) / F.sqrt((expected - 1) * (expected - 2) / (n - 1))
        return F.when((spread == 0) | (expected <= 2), 0.0).otherwise(2 * F.least(_tail(F.abs(serial)), _tail(F.abs(runs))))

    order = _bound(_total(codes) / n, ordered)
    return F.when(F.size(codes) < SHORTEST, 1.0).when(order < PATTERNED, 1.0).otherwise(even)


def randomness(token: Column) -> Column:
    """The p-value of a token: how likely ordinary text of its length would look as random; 1 if it follows a pattern."""
    choice = None
    for e in ENCODINGS:
        value = F.struct(F.lit(e.alphabet).alias("alphabet"), F.lit(e.repeat).alias("repeat"))
        choice = F.when(token.rlike(e.form), value) if choice is None else choice.when(token.rlike(e.form), value)
    plain = F.filter(F.split(token, ""), lambda c: ~c.isin("-", "_", "=", ""))
    return _bound(choice, lambda e: _bound(
        F.transform(plain, lambda c: F.position(c, e.alphabet).cast("double")),
        lambda codes: _p_value(codes, F.char_length(e.alphabet).cast("double"), e.repeat)))


def _scanned(documents: DataFrame) -> DataFrame:
    """``documents`` with ``known``, the spans found by form, and ``tested``, the random-looking candidates with p-values."""
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = documents.columns
    found = {f"{k}_found": F.regexp_extract_all(content, F.lit(p), F.lit(0)) for k, p in PATTERNS.items()}
    values = F.regexp_extract_all(content, F.lit(PATTERNS["assign"]), F.lit(2))
    found = documents.withColumns(found | {"assign_values": values})
    rest = {f"{k}_rest": F.when(F.size(f"{k}_found") > 0, F.split(content, p, -1)).otherwise(F.array().cast("array<string>"))
            for k, p in PATTERNS.items()}
    spans = found.withColumns(rest).select(*columns, "assign_values", *(F.expr(_spans(k)).alias(f"{k}_spans") for k in KINDS))
    long_values = F.filter("assign_spans", lambda s, i: F.char_length(F.get("assign_values", i)) >= 8)
    long_ids = F.filter("access_spans", lambda s: F.char_length(s.token) >= 16)
    known = spans.select(*columns, F.sort_array(F.concat(long_values, long_ids, "hex_spans")).alias("known"), "random_spans")
    mixed = F.filter("random_spans", lambda r: r.token.rlike("[0-9]") & r.token.rlike("[A-Za-z]") & ~F.exists(
        "known", lambda s: (s.start < r.stop) & (r.start < s.stop)))
    bare = "transform(known, s -> struct(s.start AS start, s.kind AS kind, s.stop AS stop))"
    tested = F.transform(mixed, lambda r: F.struct(r.start, r.kind, r.stop, randomness(r.token).alias("p")))
    return known.select(*columns, F.expr(bare).alias("known"), tested.alias("tested"))


def _length_class(span: Column) -> Column:
    return F.floor(F.log2((span.stop - span.start).cast("double"))).cast("int")


def p_value_limits(scanned: DataFrame) -> dict[int, float]:
    """For each class of lengths, the largest p-value at which at most FALSE_SHARE of the tokens below it are false.

    The p-values of all tokens are counted in steps of a tenth of a power of
    ten, so that what reaches the driver is bounded: 300 steps for each of at most 31 classes.
    """
    tokens = scanned.select(F.explode("tested").alias("t"))
    step = F.least(F.floor(-10 * F.log10(F.greatest(F.col("t.p"), F.lit(1e-30)))), F.lit(299)).cast("int")
    rows = tokens.groupBy(_length_class(F.col("t")).alias("length"), step.alias("step")).count().collect()
    limits: dict[int, float] = {}
    for length in {r["length"] for r in rows}:
        steps = sorted(((r["step"], r["count"]) for r in rows if r["length"] == length), reverse=True)
        total, below = sum(n for _, n in steps), 0
        for at, n in steps:
            below += n
            if 10 ** (-at / 10) * total <= FALSE_SHARE * below:
                limits[length] = 10 ** (-at / 10)
    return limits


def _reported(limits: dict[int, float]) -> Column:
    """Known spans and the tested ones that reach the limit of their length, ordered by start and kind."""
    if not limits:
        return F.col("known")
    table = F.create_map(*(F.lit(x) for pair in sorted(limits.items()) for x in pair))
    random = F.filter("tested", lambda t: t.p < F.coalesce(F.element_at(table, _length_class(t)), F.lit(0.0)))
    return F.sort_array(F.concat("known", F.transform(random, lambda t: F.struct(t.start, t.kind, t.stop))))


def _listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.stop)), ",")


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, known_spans and spans.

    Spans are written ``kind:start:end`` in characters, the end exclusive,
    ordered by start. ``known_spans`` has those found by form, ``spans`` also
    the random tokens. A null or empty text has none. Repeated rows and rows
    without an id are scanned like others, an empty table gives an empty
    result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    scanned = cut(_scanned(documents.select("doc_id", "text")).drop("text"))
    kinds = F.transform("known", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return scanned.select("doc_id", *counts, _listed(F.col("known")).alias("known_spans"), _listed(_reported(p_value_limits(scanned))).alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by ``[secret]``; all rows and columns stay.

    Overlapping secrets are replaced as one. Texts without secrets, null ones included, are unchanged.
    """
    limits = p_value_limits(cut(_scanned(documents.select("text")).select("tested")))
    # The scan adds columns of its own, so others go through it under names that cannot clash with them.
    plain = documents.toDF(*(c if c == "text" else f"column_{i}" for i, c in enumerate(documents.columns)))
    spans = _scanned(plain).withColumn("known", _reported(limits))
    clean = F.expr(f"""
        aggregate(known, struct(1 AS at, '' AS done),
            (a, s) -> struct(
                greatest(a.at, s.stop + 1) AS at,
                CASE WHEN s.start + 1 >= a.at THEN concat(a.done, substring(text, a.at, s.start + 1 - a.at), '{REDACTED}')
                     ELSE a.done END AS done),
            a -> concat(a.done, substring(text, a.at, char_length(text))))""")
    return spans.withColumn("text", F.when(F.size("known") > 0, clean).otherwise(F.col("text"))).select(*plain.columns).toDF(*documents.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole documents table, with a digest of the spans found by form."""
    found = find_secrets(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans")
