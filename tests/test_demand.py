"""Unusual days and quotes against plain Python, on made-up trips."""

import datetime as dt
import random
from statistics import median

from meterflow.plans.demand import daily_borough_pickups, quotes, unusual_days
from tests.builders import synthetic_zones

SCHEMA = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_location_id long, do_location_id long, fare_amount double"


def made_up_trips(seed, n, zones):
    rng = random.Random(seed)
    begin = dt.datetime(2022, 1, 1)
    trips = []
    for _ in range(n):
        at = begin + dt.timedelta(days=rng.choice((0, 1, 2, 3, 7, 7, 7, 8, 14, 21, 27)), seconds=rng.randrange(86_400))
        trips.append((at, at + dt.timedelta(seconds=rng.choice((-5, 0, 60, 61, 300))), rng.choice(zones), rng.choice(zones), rng.choice((-1.0, 5.0, 6.5, 8.0))))
    return trips


def test_unusual_days_with_an_even_number_of_weeks(spark):
    trips = made_up_trips(1, 300, [1, 2, 3, 8, 999])
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(28)]
    names = {z: f"B{z % 7}" for z in range(1, 266)}
    counts = {(names.get(z, "Unknown"), d): 0 for z in {t[2] for t in trips} for d in days}
    for t in trips:
        counts[names.get(t[2], "Unknown"), t[0].date()] += 1
    expected = {}
    for (borough, day), n in counts.items():
        week = [c for (b, d), c in counts.items() if b == borough and d.weekday() == day.weekday()]
        spread = median(abs(c - median(week)) for c in week)
        if spread > 0 and abs(n - median(week)) > 1.5 * spread:
            expected[borough, day] = (n, median(week), spread)
    found = daily_borough_pickups(spark.createDataFrame(trips, SCHEMA), synthetic_zones(spark), "2022-01-01 00:00:00", "2022-01-29 00:00:00")
    assert found.count() == len(counts)
    assert {(r.borough, r.day): (r.trips, r.usual_trips, r.spread) for r in unusual_days(found, 1.5).collect()} == expected != {}


def test_quotes_fall_back_to_boroughs_and_the_city(spark):
    trips = made_up_trips(2, 400, [1, 2, 3, 8, 999])
    zones = synthetic_zones(spark).where("zone_id in (1, 2, 3, 8, 15, 20)")
    found = {(r.pu_location_id, r.do_location_id): r for r in quotes(spark.createDataFrame(trips, SCHEMA), zones).collect()}
    assert len(found) == 36
    rides = [t for t in trips if t[4] > 0 and t[1] > t[0]]
    borough = {z: z % 7 for z in (1, 2, 3, 8, 15, 20)}
    for (a, b), r in found.items():
        for basis, used in (
            ("zones", [t for t in rides if t[2:4] == (a, b)]),
            ("boroughs", [t for t in rides if (borough.get(t[2]), borough.get(t[3])) == (borough[a], borough[b])]), ("city", rides),
        ):
            if len(used) >= 10 or basis == "city":
                break
        middle = (len(used) + 1) // 2 - 1
        seconds = sorted(int((t[1] - t[0]).total_seconds()) for t in used)
        assert (r.basis, r.trips, r.fare, r.duration_s) == (basis, len(used), sorted(t[4] for t in used)[middle], seconds[middle])
        assert r.pickup == f"B{a % 7},Zone {a},{'Core' if a % 7 == 1 else 'Outer'}"
    assert {r.basis for r in found.values()} == {"zones", "boroughs", "city"}


def test_quotes_without_trips(spark):
    found = quotes(spark.createDataFrame([], SCHEMA), synthetic_zones(spark).where("zone_id < 3")).collect()
    assert [(r.basis, r.trips, r.fare, r.duration_s) for r in found] == [("city", 0, None, None)] * 4


def test_labels_come_from_sql_without_a_python_worker(spark):
    df = quotes(spark.createDataFrame(made_up_trips(3, 20, [1, 2]), SCHEMA), synthetic_zones(spark))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert spark.sql("SELECT zone_label('2')").first()[0] == "B2,Zone 2,Outer"
