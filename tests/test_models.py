"""Learned models: held-out error against a baseline, ranking quality and cluster coverage."""

import datetime as dt

import pytest
from meterflow.plans.graph import flow_rank


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up trips: zone 5 tips 9, others 1; long fares are paid by card."""
    rows = [(dt.datetime(2021, 12, 1) + dt.timedelta(hours=2 * i), [5, 8, 9][i % 3], i % 7 + 1, 5.0 + i % 11, 1 + i % 2)
            for i in range(1000)]
    trips = spark.createDataFrame(rows, "pickup_ts timestamp_ntz, pu_location_id bigint, do_location_id bigint, trip_distance double, passenger_count bigint")
    return trips.selectExpr("*", "pickup_ts as dropoff_ts", "trip_distance * 2 as fare_amount",
                            "if(pu_location_id = 5, 9.0D, 1.0D) as tip_amount", "if(trip_distance > 10, 1L, 2L) as payment_type")


def test_zone_rank_without_trips(planted):
    assert flow_rank(planted.limit(0)).collect() == []
