"""Each job equals its expected-result SQL (run in DuckDB) as a bag of rows, on the
smallest data folder and on the folder of odd rows (nulls, repeats, dirty keys)."""

from __future__ import annotations

import os

import pytest

from apledger.plans import dates, ledger, payables, scoping, spending, workflows
from oracle import assert_same_bag, duck

MODULES = [scoping, spending, dates, workflows, ledger, payables]
FOLDERS = ["sf0.001", "odd"]
NOT_PLAIN = {"recent_vendor_items"}


def _jobs():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and name.isupper():
                job = name[: -len("_SQL")].lower()
                if hasattr(mod, job) and job not in NOT_PLAIN:
                    yield mod, job


JOBS = sorted(_jobs(), key=lambda mj: mj[1])


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return path, duck(path)


@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_reference_sql(spark, folder, mod, job):
    path, con = folder
    df = getattr(mod, job)(spark, path)
    assert_same_bag(df, con, getattr(mod, f"{job.upper()}_SQL"))


def test_recent_vendor_items_published_and_rerun(spark, folder, tmp_path):
    path, con = folder
    target = str(tmp_path / "recent")
    first = ledger.recent_vendor_items(spark, path, target=target)
    assert_same_bag(first, con, ledger.RECENT_VENDOR_ITEMS_SQL)
    again = ledger.recent_vendor_items(spark, path, target=target)
    assert_same_bag(again, con, ledger.RECENT_VENDOR_ITEMS_SQL)
