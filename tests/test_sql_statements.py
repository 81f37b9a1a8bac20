"""Each job against the SQL statement beside it, run on DuckDB over the same tables.

Run on the smallest scale and on the table copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from strata.plans import  gold


# Histories have free surrogate values, so they are compared without ``sk``.
HISTORY_PAIRS = [
    (gold.scd2_history, gold.INVOICE_HISTORY_SQL),
    (gold.gold_party_dimension, gold.PARTY_DIMENSION_SQL),
    (gold.scd2_incremental, gold.INVOICE_HISTORY_SQL),
    (gold.scd2_late_changes, gold.INVOICE_HISTORY_SQL),
    (gold.history_through_reload, gold.HISTORY_THROUGH_RELOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", HISTORY_PAIRS, ids=[p[0].__name__ for p in HISTORY_PAIRS])
def test_history_matches_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    df = job(spark, folder)
    sks = df.select("sk").collect()
    assert len({r.sk for r in sks}) == len(sks) and min(r.sk for r in sks) >= 1
    assert_same(df.drop("sk"), sql, folder)
