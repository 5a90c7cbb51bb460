"""Properties of results, and approximate answers checked against exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators.graph import pagerank
from meterflow.plans import approx, daily, graph, hourly, inputs, monthly, profiles, quality


def test_hourly_shares_sum_to_one(spark, medium):
    sums = hourly.hourly_zone_shares(spark, medium).groupBy("hour").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_repartitioned_input_gives_same_report(spark, small):
    trips = inputs.clean_trips(spark, small)
    a = daily.top_destinations_wide(trips, inputs.zones(spark, small)).collect()
    b = daily.top_destinations_wide(trips.repartition(13), inputs.zones(spark, small)).collect()
    assert [r.day for r in a] == [r.day for r in b]
    for x, y in zip(a, b):
        assert x.DO1 == y.DO1 and x.avg_fare_DO1 == pytest.approx(y.avg_fare_DO1)


def test_reports_are_sorted(spark, small):
    rows = monthly.monthly_tip_ratio(spark, small).collect()
    assert [r.month_id for r in rows] == sorted(r.month_id for r in rows)
    hours = [r.hour for r in hourly.hourly_zone_profile(spark, small).select("hour").collect()]
    assert hours == sorted(hours)


def test_rejects_add_up(spark, medium):
    for r in quality.ingest_rejects_summary(spark, medium).collect():
        assert r.rows_read == r.rows_incomplete + r.rows_out_of_period + r.rows_kept
    raw = inputs.raw_trips(spark, medium).count()
    assert quality.quarantine_trips(spark, medium).count() + inputs.clean_trips(spark, medium).count() == raw


def test_as_of_file_is_monotone_and_ends_at_report(spark, medium):
    asof = {(r.as_of, r.month_id): r for r in monthly.monthly_tip_ratio_as_of_file(spark, medium).collect()}
    final = {r.month_id: r for r in monthly.monthly_tip_ratio(spark, medium).collect()}
    for m, r in final.items():
        assert asof[("2022-02", m)].trips_number == r.trips_number
    for (a, m), r in asof.items():
        later = [v for (a2, m2), v in asof.items() if m2 == m and a2 > a]
        assert all(v.trips_number >= r.trips_number for v in later)


def test_heatmap_total_is_sum_of_hours(spark, small):
    for r in profiles.zone_hour_heatmap(spark, small).collect():
        assert sum(r[f"h{i:02d}"] for i in range(24)) == r.total


def test_fare_diff_sums_to_zero_per_group(spark, small):
    df = daily.trip_fare_vs_group_mean(spark, small)
    sums = df.groupBy(F.col("dropoff_ts").cast("date"), "do_location_id").agg(F.sum("fare_diff").alias("s"))
    assert sums.where(F.abs("s") > 1e-6).count() == 0


def test_approx_distinct_within_five_percent(spark, medium):
    exact = {r.day: r for r in daily.daily_distinct_zones(spark, medium).collect()}
    for r in approx.approx_daily_distinct_zones(spark, medium).collect():
        e = exact[r.day]
        assert abs(r.est_pickup_zones - e.pickup_zones) <= 0.05 * e.pickup_zones
        assert abs(r.est_pairs - e.pairs) <= 0.05 * e.pairs


def _rank_error_ok(values, v, q, tol):
    n = len(values)
    lo = np.searchsorted(values, v, side="left") + 1
    hi = np.searchsorted(values, v, side="right")
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_approx_fare_quantiles_rank_error(spark, medium):
    trips = inputs.clean_trips(spark, medium).select(F.substring(F.col("dropoff_ts").cast("string"), 1, 7).alias("m"),
                                                     "fare_amount")
    by_month = {}
    for r in trips.collect():
        by_month.setdefault(r.m, []).append(r.fare_amount)
    for r in approx.approx_fare_quantiles_monthly(spark, medium).collect():
        vals = np.sort(np.array(by_month[r.month_id]))
        assert r.trips == len(vals)
        for q, v in [(0.5, r.fare_p50), (0.9, r.fare_p90), (0.99, r.fare_p99)]:
            assert _rank_error_ok(vals, v, q, 0.001)


def test_approx_duration_quantiles_rank_error(spark, medium):
    exact = daily.daily_duration_quantiles(spark, medium).collect()
    hist = {}
    rows = inputs.clean_trips(spark, medium).select(F.col("dropoff_ts").cast("date").alias("d"),
                                                    (F.col("dropoff_ts") - F.col("pickup_ts")).cast("bigint").alias("s"))
    for r in rows.collect():
        hist.setdefault(r.d, []).append(r.s)
    for r in approx.approx_duration_quantiles_daily(spark, medium).collect():
        vals = np.sort(np.array(hist[r.day]))
        assert _rank_error_ok(vals, r.median_s, 0.5, 0.01) and _rank_error_ok(vals, r.p90_s, 0.9, 0.01)
    for r in exact:
        vals = np.sort(np.array(hist[r.day]))
        n = len(vals)
        assert r.median_s == vals[int(np.ceil(0.5 * n)) - 1] and r.p90_s == vals[int(np.ceil(0.9 * n)) - 1]


def test_heavy_hitters_bounds(spark, medium):
    trips = inputs.clean_trips(spark, medium)
    counts = trips.groupBy(F.col("dropoff_ts").cast("date").alias("day"), "do_location_id").count()
    totals = {r.day: r.n for r in trips.groupBy(F.col("dropoff_ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    true = {(r.day, r.do_location_id): r["count"] for r in counts.collect()}
    found = {(r.day, r.do_location_id): r.est_trips for r in approx.approx_top_destinations(spark, medium).collect()}
    for (day, z), est in found.items():
        n = totals[day]
        assert true[(day, z)] > 0.01 * n
        assert true[(day, z)] - 0.01 * n <= est <= true[(day, z)] + 0.01 * n
    for (day, z), c in true.items():
        if c > 0.02 * totals[day]:
            assert (day, z) in found


def test_pagerank_matches_power_iteration(spark):
    # A made-up weighted graph with a self-loop and a sink (node 4).
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0), (2, 2, 1.0), (3, 4, 1.0), (5, 1, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w double")
    got = {r.node: r.score for r in pagerank(df, rel_error=1e-9).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = 0.15 / n + 0.85 * m @ x
    for node in nodes:
        assert got[node] == pytest.approx(x[idx[node]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def test_zone_flow_rank_sums_to_one(spark, small):
    rows = graph.zone_flow_rank(spark, small).collect()
    assert sum(r.score for r in rows) == pytest.approx(1.0)
    seen = inputs.clean_trips(spark, small)
    ids = {r[0] for r in seen.select("pu_location_id").union(seen.select("do_location_id")).distinct().collect()}
    assert {r.zone_id for r in rows} == ids


def test_sampled_ratio_is_close(spark, data_root):
    tables = f"{data_root}/sf0.1"
    exact = {r.month_id: r for r in monthly.monthly_tip_ratio(spark, tables).collect()}
    for r in monthly.sampled_monthly_tip_ratio(spark, tables).collect():
        e = exact[r.month_id]
        assert abs(r.tip_ratio - e.tip_percentage) < 0.01
        assert abs(r.est_trips - e.trips_number) < 0.15 * e.trips_number


def test_broadcast_only_below_the_bound(spark):
    from meterflow.operators.joins import broadcast_if_small

    facts = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    big = spark.range(0, 500).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        hinted = facts.join(broadcast_if_small(small, max_rows=100), "k")._jdf.queryExecution().executedPlan().toString()
        plain = facts.join(broadcast_if_small(big, max_rows=100), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain
