"""One order with a large share of all item lines does not keep them in one task."""

from __future__ import annotations

from conftest import data_dir
from daybook.plans.history import quarantine_items

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


def test_item_join_splits_the_standing_order(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        rejected = quarantine_items(spark, data_dir("sf0.1"))
        rejected.collect()
        assert "skew=true" in rejected._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
