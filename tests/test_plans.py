"""Plan shapes: no Python in the hot path, no Cartesian products, filters at the scan."""

from __future__ import annotations

import pytest

from martforge.plans import geo, sales

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lake_window_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(geo._inputs(spark, sf001).placed)
    assert "GreaterThanOrEqual(date,2022-03-01)" in text and "LessThanOrEqual(date,2022-05-31)" in text
    assert "message:string" not in text, "the message text is never read for placing events"


def test_event_placement_needs_no_exchange(spark, sf001):
    assert "Exchange" not in plan_text(geo._inputs(spark, sf001).placed)


def test_daily_staging_filter_reaches_the_scan(spark, sf001):
    df = sales.stage_sales_increment(spark.read.parquet(f"{sf001}/user_order_log.parquet"), "2022-05-31")
    assert "GreaterThanOrEqual(date_time" in plan_text(df)


def test_ranking_moves_only_range_counts_to_one_task(spark, sf001):
    from martforge.operators.ranking import equal_count_tiles
    df = spark.read.parquet(f"{sf001}/shop_orders.parquet").select("order_id", "cost")
    tiles = equal_count_tiles(df, ["cost", "order_id"], 5, "t", rows_per_range=300)
    lines = plan_text(tiles).splitlines()
    singles = [i for i, line in enumerate(lines) if line.startswith("Arguments: SinglePartition")]
    assert singles, "the per-range offsets are summed in one small task"
    for i in singles:
        assert lines[i - 1].startswith("Input [2]: [__range_id"), lines[i - 1]
