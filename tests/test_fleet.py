"""Sweeps along time against simulations, on made-up trips."""

import datetime as dt
import random
from itertools import combinations

import pytest

from meterflow.operators.timeline import close_chains, running_extremes
from meterflow.plans.fleet import occupied_taxis, saved_rides, taxis_needed

START = dt.datetime(2022, 1, 3, 22, 0)
SCHEMA = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_location_id long, do_location_id long"


def made_up_trips(seed, n=60, zones=3, minutes=300):
    """Trips around midnight on whole minutes, so that moments coincide; some take no time, one takes three days."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        begin = START + dt.timedelta(minutes=rng.randrange(minutes))
        rows.append((begin, begin + dt.timedelta(minutes=rng.choice((-5, 0, 1, 2, 10, 45))), rng.randrange(zones), rng.randrange(zones)))
    return [*rows, (START, START + dt.timedelta(days=3), 0, 1)]


@pytest.mark.parametrize("seed", range(3))
def test_occupied_taxis_equal_a_minute_by_minute_count(spark, seed):
    rows = made_up_trips(seed)
    expected = {}
    for minute in range(4 * 1440):
        at = dt.datetime(2022, 1, 3) + dt.timedelta(minutes=minute)
        n = sum(a <= at < b for a, b, *_ in rows)
        peak, first, total = expected.get(at.date(), (0, None, 0))
        if n:
            expected[at.date()] = (max(peak, n), at if n > peak else first, total + n)
    found = {r.day: (r.peak_trips, r.peak_at, round(r.occupied_hours * 60)) for r in occupied_taxis(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected and len(found) == 4


@pytest.mark.parametrize("seed", range(3))
def test_taxis_needed_equal_a_simulation(spark, seed):
    rows = [r for r in made_up_trips(seed)]
    events = {}
    for a, b, pu, do in rows:
        if b > a:
            events.setdefault((a.date(), pu), []).append((a, 1))
            events.setdefault((b.date(), do), []).append((b, 0))
    expected = {}
    for key, moves in events.items():
        free = brought = 0
        for _, pickup in sorted(moves):  # a drop-off comes before a pickup at the same moment
            free += -1 if pickup else 1
            if free < 0:
                brought, free = brought + 1, 0
        picks = sum(p for _, p in moves)
        expected[key] = (picks, len(moves) - picks, brought)
    found = taxis_needed(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.day, r.zone_id): (r.pickups, r.dropoffs, r.taxis_needed) for r in found} == expected


def most_pairs(times, gap):
    """The largest matching of times at most a gap apart, by trying every choice for the first one."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    return max([most_pairs(rest, gap)] + [1 + most_pairs(rest[:i] + rest[i + 1:], gap) for i, t in enumerate(rest) if t - first <= gap])


@pytest.mark.parametrize("seed", range(3))
def test_saved_rides_equal_the_largest_matching(spark, seed):
    rows = made_up_trips(seed, n=45, minutes=90)
    pairs = {}
    for a, _, pu, do in rows:
        pairs.setdefault((pu, do), []).append(a)
    expected = {k: (len(v), most_pairs(sorted(v), dt.timedelta(minutes=5))) for k, v in pairs.items()}
    found = saved_rides(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.pu_location_id, r.do_location_id): (r.trips, r.saved_rides) for r in found} == expected


@pytest.mark.parametrize("slot", [1, 60, 86_400])
def test_slots_do_not_change_results(spark, slot):
    rng = random.Random(8)
    rows = [(rng.choice("ab"), START + dt.timedelta(seconds=rng.randrange(4000)), rng.choice((-2, -1, 1, 2)), 1) for _ in range(150)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, c int, n int")
    for key in "ab":
        level, levels = 0, []
        for t in sorted({r[1] for r in rows if r[0] == key}):
            level += sum(r[2] for r in rows if r[:2] == (key, t))
            levels.append((level, t))
        best = max(x for x, _ in levels)
        r = running_extremes(df, ["k"], "t", "c", ["n"], slot).where(df.k == key).first()
        assert (r.highest, r.highest_at, r.lowest) == (best, min(t for x, t in levels if x == best), min(x for x, _ in levels))
    chains = close_chains(df, ["k"], "t", 60, slot).collect()
    assert sum(c.n for c in chains) == len(rows)
    assert all(b.first_at - a.last_at > dt.timedelta(seconds=60) or a.first_at - b.last_at > dt.timedelta(seconds=60)
               for a, b in combinations(chains, 2) if a.k == b.k)
