"""The publishing job: what it writes, how often it reads the trips, and how it fails."""

import os

import pytest

from meterflow.operators.sets import union_batches
from meterflow.plans.publish import OUTPUTS, REPORTS, list_reports, write_reports
from meterflow.schema import CLEAN_COLUMNS
from tests.builders import HAND_CASE, raw_rows, synthetic_zones


def test_trips_are_read_once_per_period(spark, scratch):
    trips = raw_rows(spark, HAND_CASE[:6]).select(*CLEAN_COLUMNS)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    write_reports(trips.mapInArrow(count, trips.schema), synthetic_zones(spark), scratch)
    assert read.value == 3 * 6
    listed = {(r.report, r.output): (r.rows, str(r.first_period), str(r.last_period)) for r in list_reports(spark, scratch).collect()}
    assert len(listed) == len(REPORTS) * len(OUTPUTS) == 18
    for output in OUTPUTS:
        assert listed["monthly_tip_ratio_sql", output] == (3, "2021-12-01 00:00:00", "2022-02-01 00:00:00")
        assert listed["daily_top_destinations", output] == (3, "2021-12-31 00:00:00", "2022-02-01 00:00:00")
        assert listed["hourly_zone_profile", output] == (3, "2021-12-31 23:00:00", "2022-01-31 23:00:00")
        assert listed["hourly_zone_profile_sql", output][0] == 4  # card and cash are tied in the first hour


def test_later_run_replaces_outputs_and_may_be_empty(spark, scratch):
    trips = raw_rows(spark, HAND_CASE[:6]).select(*CLEAN_COLUMNS)
    write_reports(union_batches([trips, trips]), synthetic_zones(spark), scratch)
    write_reports(trips.limit(0), synthetic_zones(spark), scratch)
    assert {(r.rows, r.first_period, r.last_period) for r in list_reports(spark, scratch).collect()} == {(0, None, None)}


def test_unwritable_output_fails_the_job(spark, scratch):
    with open(f"{scratch}/taken", "w") as file:
        file.write("not a folder")
    with pytest.raises(Exception):
        write_reports(raw_rows(spark, HAND_CASE[:6]).select(*CLEAN_COLUMNS), synthetic_zones(spark), f"{scratch}/taken")
    assert os.path.isfile(f"{scratch}/taken")
