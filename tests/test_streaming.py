"""Streaming jobs on made-up monthly files: results equal the batch queries and a
restart processes only new files."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from meterflow.plans import daily, hourly, monthly
from meterflow.sources.ingest import clean_rows
from meterflow.sources.scan import SchemaMismatch
from meterflow.streaming import jobs
from tests.builders import HAND_CASE, raw_rows, synthetic_zones

DEC = HAND_CASE[:4] + HAND_CASE[:1]
JAN = [HAND_CASE[4], HAND_CASE[5], ("2021-12-30 10:00:00", "2021-12-30 10:20:00", 5, 10, 1, 10.0, 2.0, 0.0, 12.0, 1.0)]
FEB = [HAND_CASE[6], HAND_CASE[7], ("2022-02-02 10:00:00", "2022-02-02 10:20:00", 5, 20, 2, 10.0, 0.0, 0.0, 10.0, 1.0)]


def _land(spark, landing, rows, month):
    raw_rows(spark, rows, file_month=month).repartition(1).write.mode("append").partitionBy("file_month").parquet(landing)


def _all_raw(spark):
    return (raw_rows(spark, DEC, file_month="2021-12").unionByName(raw_rows(spark, JAN, file_month="2022-01"))
            .unionByName(raw_rows(spark, FEB, file_month="2022-02")))


def _run_in_steps(spark, scratch, run):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for rows, month in [(DEC, "2021-12"), (JAN, "2022-01"), (FEB, "2022-02")]:
        _land(spark, landing, rows, month)
        run(landing, out, ckpt)
    run(landing, out, ckpt)
    return out


def test_stream_ingest_equals_batch_and_restarts(spark, scratch):
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_ingest(spark, l, o, c))
    got = sorted(jobs.read_ingested(spark, out).collect())
    expected = sorted(clean_rows(_all_raw(spark)).collect())
    assert got == expected and len(got) == 9


def test_stream_ingest_names_a_file_without_a_column(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(landing)
    jobs.run_ingest(spark, landing, out, ckpt)  # nothing has landed yet
    _land(spark, landing, DEC, "2021-12")
    raw_rows(spark, JAN, file_month="2022-01").drop("tip_amount").repartition(1).write.mode("append").partitionBy("file_month").parquet(landing)
    with pytest.raises(SchemaMismatch, match="file_month=2022-01.*missing column tip_amount"):
        jobs.run_ingest(spark, landing, out, ckpt)
    assert not os.path.exists(f"{out}/_spark_metadata/0")


def test_stream_monthly_ratio_updates_late_months(spark, scratch):
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_monthly_tip_ratio(spark, l, o, c))
    got = [tuple(r) for r in jobs.read_monthly_tip_ratio(spark, out).collect()]
    expected = [tuple(r) for r in monthly.tip_ratio_by_month(clean_rows(_all_raw(spark))).collect()]
    assert [g[0] for g in got] == [e[0] for e in expected]
    assert [g[2] for g in got] == [e[2] for e in expected]
    for g, e in zip(got, expected):
        assert (g[1] is None and e[1] is None) or g[1] == pytest.approx(e[1])


def test_stream_hourly_profile_equals_batch(spark, scratch):
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_hourly_zone_profile(spark, l, o, c))
    got = {(r.hour, r.pu_location_id): r for r in jobs.read_hourly_zone_profile(spark, out).collect()}
    trips = clean_rows(_all_raw(spark))
    shares = {(r.hour, r.pu_location_id): r for r in hourly.zone_shares_by_hour(trips).collect()}
    stats = {r.hour: r for r in hourly.tip_stats_by_hour(trips).collect()}
    assert set(got) == set(shares)
    for k, r in got.items():
        assert (r.trips, r.hour_trips) == (shares[k].trips, shares[k].hour_trips)
        assert r.avg_tip == pytest.approx(stats[k[0]].avg_tip)
        assert r.stddev_tip == pytest.approx(stats[k[0]].stddev_tip, abs=1e-9)


def test_stream_daily_top_destinations_equals_batch(spark, scratch):
    zones = synthetic_zones(spark)
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_daily_top_destinations(spark, l, zones, o, c))
    got = [(r.day, r.rank, r.do_location_id, r.trips) for r in jobs.read_daily_top_destinations(spark, out).collect()]
    batch = daily.top_destinations_long(clean_rows(_all_raw(spark)), zones).orderBy("day", "rank")
    assert got == [(r.day, r.rank, r.do_location_id, r.trips) for r in batch.collect()]


def test_stream_dedupe_keeps_each_row_once(spark, scratch):
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_dedupe(spark, l, o, c))
    got = jobs.read_deduped(spark, out)
    assert got.count() == _all_raw(spark).distinct().count() == 10
    assert sorted(got.collect()) == sorted(_all_raw(spark).distinct().collect())


def test_stream_dedupe_replay_emits_nothing_twice(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, DEC, "2021-12")
    jobs.run_dedupe(spark, landing, out, ckpt)
    # The same rows again in a later file: all of them are repeats.
    _land(spark, landing, DEC[:2], "2021-12")
    jobs.run_dedupe(spark, landing, out, ckpt)
    assert jobs.read_deduped(spark, out).count() == 4


def test_stream_dedupe_restarts_after_a_failed_first_write(spark, scratch, monkeypatch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, DEC, "2021-12")

    def fail(self, path, *args, **kwargs):
        raise OSError("made-up failure while writing")

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(StreamingQueryException):
            jobs.run_dedupe(spark, landing, out, ckpt)
    jobs.run_dedupe(spark, landing, out, ckpt)
    assert jobs.read_deduped(spark, out).count() == 4


def test_stream_dedupe_reads_only_seen_rows_of_the_months_that_arrive(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, DEC, "2021-12")
    jobs.run_dedupe(spark, landing, out, ckpt)
    # Equal but for the month of the file, then a repeat of the first file beside a row without a value.
    _land(spark, landing, DEC, "2022-01")
    query = jobs.run_dedupe(spark, landing, out, ckpt)
    assert jobs.read_deduped(spark, out).count() == 8
    assert not query.lastProgress["stateOperators"]  # no state that every micro-batch loads and writes as a whole
    _land(spark, landing, DEC + [(*DEC[0][:9], None)], "2021-12")
    jobs.run_dedupe(spark, landing, out, ckpt)
    jobs.run_dedupe(spark, landing, out, ckpt)
    assert jobs.read_deduped(spark, out).count() == 9


def test_stream_dedupe_repeats_a_batch_whose_rows_were_kept_but_not_published(spark, scratch, monkeypatch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, landing, DEC[:2], "2021-12")
    jobs.run_dedupe(spark, landing, out, ckpt)
    _land(spark, landing, DEC, "2021-12")
    write = DataFrameWriter.parquet

    def fail(self, path, *args, **kwargs):
        if path.startswith(out):
            raise OSError("made-up failure while writing")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(StreamingQueryException):
            jobs.run_dedupe(spark, landing, out, ckpt)
    jobs.run_dedupe(spark, landing, out, ckpt)
    assert jobs.read_deduped(spark, out).count() == 4


def test_stream_late_rows(spark, scratch):
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_late_rows(spark, l, o, c))
    rows = spark.read.parquet(out).collect()
    assert sorted((r.file_month, r.pickup_month) for r in rows) == [("2022-01", "2021-12")]


def test_watermarked_windows_drop_late_rows(spark, scratch):
    out = _run_in_steps(spark, scratch, lambda l, o, c: jobs.run_hourly_pickups_watermarked(spark, l, o, c))
    rows = spark.read.parquet(out).orderBy("window_start").collect()
    starts = [r.window_start.strftime("%Y-%m-%d %H") for r in rows]
    # The December row delivered in January's file arrives after its window closed.
    assert "2021-12-30 10" not in starts
    # December's file repeats one of that hour's four trips.
    assert rows[0].pickups == 5 and starts[0] == "2021-12-31 23"
    assert all(r.window_end > r.window_start for r in rows)


def test_watermarked_pickups_do_not_depend_on_the_number_of_files(spark, scratch):
    # Made-up trips, one every hour of four days; eight files hold them in no order.
    rows = [(f"2021-12-{1 + i // 24:02d} {i % 24:02d}:05:00", f"2021-12-{1 + i // 24:02d} {i % 24:02d}:15:00", 5, 10, 1, 10.0, 2.0, 0.0, 12.0, 1.0)
            for i in range(96)]
    found = []
    for files in (1, 8):
        landing = f"{scratch}/landing-{files}"
        raw_rows(spark, rows, file_month="2021-12").repartition(files).write.partitionBy("file_month").parquet(landing)
        jobs.run_hourly_pickups_watermarked(spark, landing, f"{scratch}/out-{files}", f"{scratch}/ckpt-{files}")
        found.append(sorted(spark.read.parquet(f"{scratch}/out-{files}").collect()))
    assert found[0] == found[1] and len(found[0]) >= 92


def test_replacing_table_compacts_without_changing_reads(spark, scratch):
    from meterflow.streaming.tables import ReplacingTable

    table = ReplacingTable(f"{scratch}/t", ["k"], compact_every=2)
    for batch_id, rows in enumerate([[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d"), (1, "e")], [(3, "f")]]):
        table.publish(spark.createDataFrame(rows, "k bigint, v string"), batch_id)
    got = sorted(tuple(r) for r in table.read(spark).collect())
    assert got == [(1, "d"), (1, "e"), (2, "b"), (3, "f")]
    import os

    assert sorted(os.listdir(f"{scratch}/t/snapshot")) == ["upto=2", "upto=4"]
