"""Skew handling: a key holding a third of all rows is not processed by a single task."""

import pytest
from pyspark.sql import functions as F

from tablecontext import ForeignKey, Table, TablePlan
from tablecontext.jobs.shop import order_summary
from tablecontext.operators import packing
from tablecontext.operators.frames import lookup_join, top_per_group
from tablecontext.operators.timelines import build_entity_timelines
from tablecontext.options import DEFAULT_OPTIONS
from tablecontext.plans.table import EPISODE, MEMORY
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def scaled_down_cluster(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )


@pytest.fixture
def orders(spark):
    return spark.range(0, 120_000, 1, 8).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 5000) AS customer_id",
        "md5(CAST(id AS string)) AS status",
        "timestamp_seconds(id) AS placed_at",
    )


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_against_aggregate(orders, how):
    counts = orders.groupBy("customer_id").count()
    assert "skew=true" in get_final_plan(
        lookup_join(orders, counts, "customer_id", how)
    )


def test_order_summary_uses_skew_join(spark, orders, tmp_path):
    tables = {
        "shop_orders": orders,
        "customers": spark.range(5000).selectExpr("id", "'someone' AS full_name"),
        "order_items": spark.range(10).selectExpr(
            "id AS order_id", "1 AS quantity", "2 AS unit_cents"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert "skew=true" in get_final_plan(order_summary(spark, str(tmp_path)))


def test_top_per_group_applies_partial_limit_before_shuffle(spark, orders):
    assert "Partial" in get_physical_plan(
        top_per_group(orders, ["customer_id"], [F.desc("id")], 100, "n")
    )
    plan = TablePlan(
        "orders", ["id"], [ForeignKey(["customer_id"], "users")], EPISODE, "placed_at"
    )
    users = Table(TablePlan("users", ["id"], layer=MEMORY), spark.range(5000))
    assert "row_number(), 5, Partial" in get_physical_plan(
        build_entity_timelines(users, Table(plan, orders))
    )


def test_duplicate_keyless_rows_are_spread_across_partitions(orders, monkeypatch):
    monkeypatch.setattr(packing, "MAX_TIES_PER_TASK", 1000)
    partition_sizes = []
    number_sorted = packing.number_sorted

    def spy_number_sorted(df, **kwargs):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return number_sorted(df, **kwargs)

    monkeypatch.setattr(packing, "number_sorted", spy_number_sorted)
    packing.pack_documents(
        Table(TablePlan("log"), orders.select("customer_id")), DEFAULT_OPTIONS, []
    )
    assert sum(partition_sizes) > 120_000 and max(partition_sizes) < 12_000
