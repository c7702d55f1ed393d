"""Delivered CSV files: good records survive exactly, malformed ones are set aside (records made up for the test)."""

from __future__ import annotations

from pyspark.sql.types import StructType

from apledger.sources.deliveries import RECORD, load_deliveries
from apledger.sources.publish import read_published

SCHEMA = StructType().add("name", "string").add("parked", "boolean").add("note", "string")
GOOD = {
    '"a,b",true,""': ("a,b", True, ""), '"say ""x""",false,': ('say "x"', False, None), '" wide ",,"back\\slash"': (" wide ", None, "back\\slash"),
    '"two\nlines\r\n",true,漢字 é': ("two\nlines\r\n", True, "漢字 é"), ',,""': (None, None, ""), '"",true,"\\"': ("", True, "\\"),
}
MALFORMED = ['"short",true', '"long",true,"x",more', '"typed",perhaps,"x"', '"two\nlines",maybe,']


def test_records_are_loaded_or_set_aside(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    for n, part in enumerate(([*GOOD, *MALFORMED], [*MALFORMED[:1], *list(GOOD)[:2]], [])):
        (inbox / f"{n}.csv").write_bytes("".join(line + "\n" for line in ["name,parked,note", *part]).encode())
    got = load_deliveries(spark, str(inbox), SCHEMA, str(tmp_path / "out")).collect()
    assert sorted(map(repr, (tuple(r)[:3] for r in got if not r.malformed))) == sorted(map(repr, [*GOOD.values(), *list(GOOD.values())[:2]]))
    assert sorted(r[RECORD] for r in got if r.malformed) == sorted([*MALFORMED, MALFORMED[0]])
    assert all(tuple(r)[:3] == (None, None, None) for r in got if r.malformed)
    assert read_published(spark, str(tmp_path / "out" / "quarantine")).count() == 5
