"""Every job that has reference SQL returns the same rows as DuckDB on the given tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from datasets import data_dir
from visitlake.plans import cleaning, files, insights, places, reports, star

MODULES = (cleaning, files, insights, places, reports, star)


def job_pairs():
    pairs = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    pairs.append((job.__name__, job, getattr(module, name)))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = job_pairs()
SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


def test_every_job_has_a_pair():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, tables, name, job, sql):
    folder = data_dir(tables)
    cols, got = spark_rows(job(spark, folder))
    want_cols, want = duckdb_rows(sql, folder)
    assert cols == want_cols
    assert got == want, diff(got, want)
