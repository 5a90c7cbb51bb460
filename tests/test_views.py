"""SQL over named frames and the SQL zone-label function."""

from meterflow.sources.views import register_views, register_zone_label_function, sql_over_views
from tests.builders import synthetic_zones


def test_sql_over_views(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 1.0)], "k bigint, v double")
    out = sql_over_views(spark, "SELECT k, avg(v) AS m FROM {t} GROUP BY k ORDER BY k", t=df).collect()
    assert [(r.k, r.m) for r in out] == [(1, 3.0), (2, 1.0)]
    register_views(named=df)
    assert spark.sql("SELECT count(*) AS n FROM named").first().n == 3


def test_zone_label_function(spark):
    register_zone_label_function(spark, synthetic_zones(spark))
    rows = spark.sql("SELECT zone_label('10') AS a, zone_label('57') AS b, zone_label('999') AS c").first()
    assert (rows.a, rows.b, rows.c) == ("B3,Zone 10,Outer", "B1,Zone 50,Core", None)
    plan = spark.sql("SELECT zone_label(CAST(id AS STRING)) FROM range(3)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
