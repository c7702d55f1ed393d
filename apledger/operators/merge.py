"""Posted-over-parked merges of vendor lines and document headers.

A document is reported once: in its posted form when any posted line (or
header) survives scoping, otherwise in its parked (draft) form. Precedence is
judged after scoping, so a document whose posted lines are all out of scope
keeps its parked lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apledger import config
from apledger.functions import expressions as E
from apledger.operators import scope as S
from apledger.operators.relational import latest_per_key, union_padded
from apledger.schemas import DOC_KEY, LINE_COLUMNS, VERSION_KEY


def latest_line_versions(lines: DataFrame) -> DataFrame:
    """Newest version of every posted line (greatest ``changed_at`` per line key).

    Rows tied on key and stamp are copies of each other, so which copy wins
    does not change the result. Idempotent.
    """
    return latest_per_key(lines, VERSION_KEY, [F.col("changed_at").desc()])


def versioned_sources(profiles: Sequence[config.SourceProfile]) -> list[str]:
    return [p.source for p in profiles if p.dedupe_versions]


def posted_side(posted: DataFrame, rules: DataFrame, as_of=None,
                profiles: Sequence[config.SourceProfile] = config.DEFAULT_PROFILES) -> DataFrame:
    """Posted vendor lines a source reports.

    For versioned sources each line is first reduced to its newest version, so
    a line whose newest version falls out of scope yields nothing. Only key
    columns (year, company) are tested before the reduction, which is safe
    because every version of a line shares them; it keeps the shuffle small.
    """
    versioned = versioned_sources(profiles)
    if not versioned:
        return S.scoped_lines(posted, rules, as_of)
    is_versioned = F.col("source").isin(versioned)
    plain = posted.where(~is_versioned)
    pre = S.filter_fiscal_years(posted.where(is_versioned), as_of)
    pre = S.filter_by_scope(pre, rules, ("company",))
    newest = latest_line_versions(pre)
    return union_padded(
        S.scoped_lines(plain, rules, as_of),
        S.scoped_lines(newest, rules, as_of),
    ).select(*LINE_COLUMNS)


def parked_side(parked: DataFrame, rules: DataFrame, as_of=None) -> DataFrame:
    """Parked (draft) vendor lines a source reports."""
    return S.scoped_lines(parked, rules, as_of, parked=True)


def doc_keys(df: DataFrame) -> DataFrame:
    """Distinct document keys (partial aggregation shrinks the shuffle)."""
    return df.select(*DOC_KEY).distinct()


def exclude_superseded(fallback: DataFrame, primary: DataFrame, keys=DOC_KEY) -> DataFrame:
    """Fallback rows whose key has no primary row (anti join on distinct keys)."""
    return fallback.join(primary.select(*keys).distinct(), list(keys), "left_anti")


def merge_lines(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Posted rows, plus parked rows of documents without a posted row.

    Parked rows get NULL in the posted-only columns; ``parked`` tells the two
    apart. Repeated rows stay.
    """
    posted_rows = posted.select(*LINE_COLUMNS).withColumn("parked", F.lit(False))
    survivors = exclude_superseded(parked, posted).withColumn("parked", F.lit(True))
    return union_padded(posted_rows, survivors).select(*LINE_COLUMNS, "parked")


def merged_vendor_lines(posted: DataFrame, parked: DataFrame, rules: DataFrame, as_of=None,
                        profiles=config.DEFAULT_PROFILES) -> DataFrame:
    """Scoped posted and parked vendor lines, each document once, posted winning."""
    return merge_lines(
        posted_side(posted, rules, as_of, profiles),
        parked_side(parked, rules, as_of),
    )


def merge_headers(headers: DataFrame) -> DataFrame:
    """Posted headers, plus parked headers of documents without a kept posted header."""
    posted_rows = headers.where(~F.col("parked"))
    parked_rows = headers.where(F.col("parked"))
    survivors = exclude_superseded(parked_rows, posted_rows)
    return posted_rows.unionByName(survivors)


def merged_headers(headers: DataFrame, rules: DataFrame, as_of=None) -> DataFrame:
    """In-scope headers, each document once, the posted header winning."""
    return merge_headers(S.scoped_headers(headers, rules, as_of))


def normalised_reference_keys(headers: DataFrame) -> DataFrame:
    """Headers with a reference key, with the workflow object key derived from it."""
    return headers.where(F.col("reference_key").isNotNull()).withColumn(
        "object_key", E.normalise_reference_key("reference_key")
    )
