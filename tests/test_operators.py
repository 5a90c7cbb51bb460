"""Generic operators on small made-up frames, including nulls and repeated keys."""

import math

import pytest
from pyspark.sql import functions as F

from meterflow.functions import (
    array_element,
    array_to_text,
    cast_values,
    day_bucket,
    day_label,
    decode_pairs,
    deviation_math,
    duration_seconds,
    encode_pairs,
    format_fixed,
    hour_bucket,
    month_bucket,
    null_to_zero,
    safe_ratio,
    utc_wall_clock,
    weekday,
)
from meterflow.functions.time import hour_key, hour_label, month_key, month_label
from meterflow.operators.aggregates import (
    collect_ordered,
    group_counts,
    group_mean,
    group_mode,
    group_ratio_of_sums,
    group_stddev_pop,
    group_sums,
    share_of_group,
)
from meterflow.operators.filters import drop_incomplete, filter_payment, filter_period, limit_rows, select_series
from meterflow.operators.joins import join_group_totals, join_metrics, lookup_payment, rows_at_group_max
from meterflow.operators.ranking import rank_in_group, sort_multi_key, sort_report, top_k_per_group
from meterflow.operators.reshape import pivot_dense, pivot_ranked
from meterflow.operators.sets import distinct_rows, repeated_rows, union_batches
from tests.builders import ts


@pytest.fixture(scope="module")
def facts(spark):
    rows = [("a", 1, 2.0, 10.0, 1.0), ("a", 1, 4.0, 10.0, 0.0), ("a", 2, None, 5.0, 0.0),
            ("b", 1, 3.0, 0.0, 0.0), ("b", 1, 3.0, 0.0, 0.0), (None, 3, 1.0, 2.0, 1.0)]
    return spark.createDataFrame(rows, "g string, c bigint, x double, tot double, toll double")


def test_sums_counts_means_and_deviation(facts):
    sums = {r.g: r for r in group_sums(facts, ["g"], ["x", "tot"]).collect()}
    assert sums["a"].sum_x == 6.0 and sums["a"].n == 3 and sums[None].n == 1
    means = {r.g: r.avg_x for r in group_mean(facts, ["g"], ["x"]).collect()}
    assert means["a"] == 3.0 and means["b"] == 3.0
    dev = {r.g: r.stddev_x for r in group_stddev_pop(facts, ["g"], ["x"]).collect()}
    assert dev["a"] == 1.0 and dev["b"] == 0.0
    counts = {(r.g, r.c): r.n for r in group_counts(facts, ["g", "c"]).collect()}
    assert counts[("a", 1)] == 2 and counts[("b", 1)] == 2


def test_ratio_of_sums_is_null_on_zero_denominator(facts):
    out = {r.g: r for r in group_ratio_of_sums(facts, ["g"], "x", "tot", "toll").collect()}
    assert out["a"].ratio == pytest.approx(6.0 / 24.0)
    assert out["b"].ratio is None and out["b"].n == 2


def test_shares_and_totals(facts):
    shares = share_of_group(facts.where(F.col("g").isNotNull()), ["g"], "c").collect()
    by = {(r.g, r.c): r for r in shares}
    assert by[("a", 1)].share == pytest.approx(2 / 3) and by[("a", 1)].group_n == 3
    totals = group_counts(facts, ["g"], "total")
    joined = join_group_totals(group_counts(facts, ["g", "c"]), totals, ["g"])
    # An inner equi-join: the null group matches nothing.
    assert joined.count() == 3


def test_mode_and_rows_at_max(facts):
    modes = {r.g: r for r in group_mode(facts, ["g"], "c").collect()}
    assert modes["a"].c == 1 and modes["a"].mode_n == 2 and modes["a"].tied is False
    counts = group_counts(facts.where("g = 'a'"), ["g", "c"])
    tied = counts.unionByName(counts.where("c = 1").withColumn("c", F.lit(9).cast("bigint")))
    assert sorted(r.c for r in rows_at_group_max(tied, ["g"], "n").collect()) == [1, 9]
    assert {r.g: r.c for r in group_mode(tied.select("g", "c"), ["g"], "c").collect()}["a"] == 1


def test_collect_ordered_and_metrics_join(facts):
    items = collect_ordered(facts.where("g = 'a'"), ["g"], ["c"], ["x"]).first().items
    assert [i.c for i in items] == [1, 1, 2]
    a = group_counts(facts, ["g"], "n1")
    b = group_mean(facts, ["g"], ["x"])
    assert set(join_metrics([a, b], ["g"]).columns) == {"g", "n1", "avg_x"}


def test_filters_and_projection(spark):
    df = spark.createDataFrame([(ts("2021-11-30 23:59:59"), 1, 1.0), (ts("2021-12-01 00:00:00"), 2, None),
                                (ts("2022-02-28 23:59:59"), 1, 3.0), (ts("2022-03-01 00:00:00"), 1, 4.0)],
                               "t timestamp_ntz, p bigint, v double")
    kept = filter_period(df, ["t"], "2021-12-01 00:00:00", "2022-03-01 00:00:00")
    assert kept.count() == 2
    assert drop_incomplete(kept, ["v"]).count() == 1
    assert filter_payment(df, 1, "p").count() == 3
    assert select_series(df, "t", ["v"]).columns == ["t", "v"]
    assert [r.v for r in limit_rows(df, 2, ["t"]).collect()] == [1.0, None]


def test_ranks_sorts_and_top_k(spark):
    df = spark.createDataFrame([("d1", 5, 1), ("d1", 5, 2), ("d1", 3, 3), ("d2", 1, 4)], "d string, n bigint, z bigint")
    top = top_k_per_group(df, ["d"], [F.col("n").desc(), F.col("z").asc()], 2).collect()
    assert sorted((r.d, r.rank, r.z) for r in top) == [("d1", 1, 1), ("d1", 2, 2), ("d2", 1, 4)]
    ranked = rank_in_group(df, ["d"], [F.col("n").desc(), F.col("z").asc()]).where("d = 'd1'")
    assert [r.rank for r in ranked.orderBy("z").collect()] == [1, 2, 3]
    assert [r.z for r in sort_multi_key(df, F.col("d").asc(), F.col("n").desc(), "z").collect()] == [1, 2, 3, 4]
    assert [r.z for r in sort_report(df, F.col("z").desc()).collect()] == [4, 3, 2, 1]


def test_pivots(spark):
    long = spark.createDataFrame([("h1", 1, 0.5), ("h1", 3, 0.5), ("h2", 2, 1.0), ("h2", 99, 0.0)],
                                 "h string, z bigint, s double")
    wide = {r.h: r for r in pivot_dense(long, ["h"], "z", "s", [1, 2, 3], "p").collect()}
    assert (wide["h1"].p1, wide["h1"].p2, wide["h1"].p3) == (0.5, 0.0, 0.5)
    assert (wide["h2"].p1, wide["h2"].p2) == (0.0, 1.0)
    ranked = spark.createDataFrame([("d", 1, "x"), ("d", 2, "y")], "d string, rank bigint, l string")
    row = pivot_ranked(ranked, ["d"], "rank", [("l", "L{i}")], 3).first()
    assert (row.L1, row.L2, row.L3) == ("x", "y", None)


def test_sets(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k bigint, v string")
    b = spark.createDataFrame([("x", 2)], "v string, k bigint")
    assert union_batches([a, b]).count() == 4
    assert distinct_rows(a).count() == 2
    rep = repeated_rows(union_batches([a, b])).collect()
    assert sorted((r.k, r.v, r.copies) for r in rep) == [(1, None, 2), (2, "x", 2)]


def test_payment_lookup(spark):
    trips = spark.createDataFrame([(1,), (0,), (2,)], "payment_type bigint")
    labels = spark.createDataFrame([(1, "card"), (2, "cash")], "payment_type bigint, label string")
    out = {r.payment_type: r.label for r in lookup_payment(trips, "payment_type", labels).collect()}
    assert out == {1: "card", 0: None, 2: "cash"}


def test_scalar_functions(spark):
    row = spark.sql("SELECT timestamp_ntz'2022-01-31 23:50:09' AS a, timestamp_ntz'2022-02-01 00:10:00' AS b").select(
        month_bucket("a").alias("m"), month_bucket("a", "y/MM").alias("m2"), day_bucket("b").alias("d"),
        day_label("a").alias("dl"), hour_bucket("a").alias("h"), hour_bucket("a", "yyyy-MM-dd HH").alias("h2"),
        duration_seconds("a", "b").alias("s"), weekday("a").alias("w"), month_label(month_key("a")).alias("mk"),
        hour_label(hour_key("a")).alias("hk"), hour_label(hour_key("a"), "yyyy-MM-dd HH").alias("hk2"),
    ).first()
    assert (row.m, row.m2, str(row.d), row.dl, row.h, row.h2) == ("2022-01", "2022/01", "2022-02-01", "2022-01-31",
                                                               "2022-01-31-23", "2022-01-31 23")
    assert (row.s, row.w, row.mk, row.hk, row.hk2) == (1191, 1, "2022-01", "2022-01-31-23", "2022-01-31 23")


def test_text_and_number_functions(spark):
    df = spark.createDataFrame([(161, 0.125, None, "12", [1, 2])], "k bigint, v double, n double, t string, a array<int>")
    row = df.select(
        format_fixed("v").alias("f"), format_fixed("n").alias("fn"), format_fixed(F.lit(0.0078125)).alias("half"),
        encode_pairs("k", "v").alias("e"), null_to_zero("n").alias("z"), cast_values("t", "int").alias("c"),
        cast_values(F.lit("x"), "int").alias("bad"), array_to_text("a").alias("txt"), array_to_text("a", ";").alias("j"),
        array_element("a", 3).alias("past"), safe_ratio(F.lit(1.0), F.lit(0.0)).alias("r"),
        deviation_math(F.lit(5.0), F.lit(3.0)).alias("sq"), deviation_math(F.lit(8.0), None, F.lit(2)).alias("rt"),
    ).first()
    assert (row.f, row.fn, row.half, row.e) == ("0.125000", None, "0.007813", "161:0.125000")
    assert (row.z, row.c, row.bad, row.txt, row.j, row.past, row.r) == (0.0, 12, None, "[1, 2]", "1;2", None, None)
    assert row.sq == 4.0 and row.rt == 2.0
    decoded = spark.createDataFrame([(["161:0.125000", "3:0.875000"],)], "a array<string>").select(
        decode_pairs("a").alias("m")).first().m
    assert decoded == {161: 0.125, 3: 0.875}
    assert math.isclose(sum(decoded.values()), 1.0)


def test_utc_wall_clock_keeps_repeated_hours_and_wall_clock_input(spark):
    # Both hours are 01:30 in the New York session; the last value has no zone.
    row = spark.sql("SELECT timestamp'2021-11-07 05:30:00 UTC' a, timestamp'2021-11-07 06:30:00 UTC' b, "
                    "timestamp_ntz'2021-12-01 12:00:00.7' c").select(*map(utc_wall_clock, "abc")).first()
    assert [str(x) for x in row] == ["2021-11-07 05:30:00", "2021-11-07 06:30:00", "2021-12-01 12:00:00"]


def test_utc_wall_clock_of_zoned_instants(spark):
    # The test session runs in New York time: 12:00:00.9 there is 17:00:00 UTC, cut to whole seconds.
    row = spark.sql("SELECT timestamp'2022-01-10 12:00:00.9' AS t").select(utc_wall_clock("t").alias("u")).first()
    assert row.u.strftime("%Y-%m-%d %H:%M:%S") == "2022-01-10 17:00:00"
