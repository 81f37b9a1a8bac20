"""Cross-layer jobs: merge activity against its SQL statement, and raw-to-gold chaining whose open versions
must equal the bronze replica."""

from __future__ import annotations

from compare import assert_same
from strata.plans import bronze, layers


def test_merge_activity(spark, sf001):
    assert_same(layers.merge_activity(spark, sf001), layers.MERGE_ACTIVITY_SQL, sf001)


def test_raw_to_gold_open_versions_equal_the_replica(spark, sf001):
    history = layers.raw_to_gold(spark, sf001)
    rows = history.collect()
    assert len({r.sk for r in rows}) == len(rows)
    open_versions = sorted(tuple(r[c] for c in bronze.INVOICE_COLUMNS) for r in rows if r["__END_AT"] is None)
    replica = sorted(tuple(r) for r in bronze.replicate_table(spark, sf001).select(*bronze.INVOICE_COLUMNS).collect())
    assert open_versions == replica
