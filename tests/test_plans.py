"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python in the data path."""

import re

from meterflow.plans import daily, hourly, monthly, quality


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_clean_filters_reach_the_scan(spark, small):
    text = _formatted(monthly.monthly_tip_ratio(spark, small))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    for needle in ["IsNotNull(passenger_count)", "GreaterThanOrEqual(pickup_ts,2021-12-01T00:00)",
                   "LessThan(dropoff_ts,2022-03-01T00:00)", "EqualTo(payment_type,1)"]:
        assert needle in pushed
    schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "trip_distance" not in schema and "vendor_id" not in schema and "file_month" not in schema


def test_hourly_profile_scans_once(spark, small):
    text = _formatted(hourly.hourly_zone_profile(spark, small))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Expand" not in text  # the trips are aggregated once, not once per grouping


def test_zone_lookup_is_broadcast(spark, small):
    plan = _plan(daily.trips_with_zone_labels(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_k_limits_before_the_shuffle(spark, small):
    plan = _plan(daily.daily_top_destinations_long(spark, small))
    assert "WindowGroupLimit" in plan


def test_no_python_in_report_plans(spark, small):
    for df in [monthly.monthly_tip_ratio(spark, small), hourly.hourly_zone_profile(spark, small),
               daily.daily_top_destinations(spark, small), quality.dedupe_trips(spark, small)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_capped_sample_is_take_ordered_over_a_pushed_cut(spark, medium):
    text = _formatted(quality.capped_trip_sample(spark, medium))
    assert "TakeOrderedAndProject" in text
    assert "LessThan(pickup_ts,2021-12" in text


def test_group_stats_join_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from meterflow.operators.joins import attach_group_stats

    # Made-up rows: key 0 holds a third of them, all identical copies.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"),
                                     F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.col("id") % 17).cast("double").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = attach_group_stats(df, ["k"], [F.avg("v").alias("m")], salts=8)
        per_task = out.where("k = 0").rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
        rows = out.where("k = 0").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(rows) == 1000
    assert max(per_task) < 1000
    assert all(r.m == 5.0 for r in rows)
