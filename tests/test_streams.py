"""Tests for streaming output tables between micro-batches. The corrupt files are synthetic."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fullyear.session import BROADCAST_BYTES, GROUP_ROWS, configured
from fullyear.sources.tables import StoredTable
from fullyear.streaming import arrivals, estimates
from fullyear.streaming.inbox import watch_inbox
from fullyear.streaming.job import stream_lines
from tests.building import (
    ALL_MONTHS,
    HEADER,
    make_catalog_df,
    make_line,
    make_lines_df,
    make_sales_df,
    make_df,
    utc,
    write_files,
)
from tests.comparing import (
    assert_same_rows,
    with_read_counter,
    rows_by_key,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
)


class ManualStreamSource:
    """A streaming source of sales lines that tests write to one batch at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = write_files(folder / "lines", {})
        self.output = str(folder / "output")
        self.lines = stream_lines(spark, self.folder)

    def send(self, job, *lines) -> list[dict]:
        make_lines_df(self.spark, *lines).write.mode("append").parquet(self.folder)
        job.catch_up()
        return collect_rows(job.read())


@pytest.fixture
def feed(spark, tmp_path) -> ManualStreamSource:
    return ManualStreamSource(spark, tmp_path)


def test_late_line_updates_estimates_of_other_outlets(spark, feed):
    job = estimates.running_estimates(
        feed.lines, make_catalog_df(spark), "23", feed.output
    )

    def send_and_get_outlet_2_estimate(*lines):
        return rows_by_key(feed.send(job, *lines), "outlet_id")[2]["units_estimate"]

    feb_to_dec_lines = [
        make_line(f"23{m:02}.gz", outlet) for m in ALL_MONTHS[1:] for outlet in (1, 2)
    ]
    assert send_and_get_outlet_2_estimate(*feb_to_dec_lines) is None
    assert send_and_get_outlet_2_estimate(
        make_line("2301.gz", 1), make_line("2201.gz", 2)
    ) == pytest.approx(12)
    assert send_and_get_outlet_2_estimate(make_line("2313.gz", 1)) is None


def test_threshold_crossing_is_stored_immediately_and_can_be_backdated(spark, feed):
    job = estimates.coverage_threshold_crossings(
        feed.lines, make_catalog_df(spark), feed.output
    )
    assert (
        feed.send(
            job, *(make_line(f"23{m:02}.gz", at=utc(2023, m, 28)) for m in range(1, 10))
        )
        == []
    )
    [row] = feed.send(job, make_line("2313.gz", at=utc(2024, 3, 1)))
    assert (row["qualified_at"], row["outlet_months"]) == (utc(2024, 3, 1), 10)
    [row] = feed.send(job, make_line("2310.gz", at=utc(2023, 9, 28)))
    assert (row["qualified_at"], row["outlet_months"]) == (utc(2023, 9, 28), 11)


def test_alerts_are_raised_cleared_and_raised_again(spark, feed):
    schema = (
        "outlet_id bigint, product_class string, month int, revenue_expected double"
    )
    expected_revenue_df = make_df(spark, [(1, "E", 1, 100.0), (2, "E", 1, 0.0)], schema)
    job = estimates.month_alerts(
        feed.lines, make_catalog_df(spark), expected_revenue_df, "24", feed.output
    )

    def send_and_get_alerts(revenue):
        rows = feed.send(
            job,
            *(make_line("2401.gz", outlet, revenue=revenue) for outlet in (1, 2, 3)),
        )
        return [(row["revenue"], row["alert"]) for row in rows]

    assert send_and_get_alerts(49) == [(49, "low")]
    assert send_and_get_alerts(1) == []
    assert send_and_get_alerts(151) == [(201, "high")]


def test_lateness_starts_14_days_after_period_end(feed):
    cutoff = utc(2023, 2, 15)
    on_time_line = make_line(at=cutoff - timedelta(microseconds=1))
    late_line = make_line(at=cutoff, revenue=7)
    [week] = feed.send(
        arrivals.arrival_lateness(feed.lines, feed.output), on_time_line, late_line
    )
    assert (week["week_start"], week["n_late"], week["late_revenue"]) == (
        utc(2023, 2, 13),
        1,
        7,
    )


def test_out_of_order_line_merges_two_sessions(feed):
    job = arrivals.reporting_sessions(feed.lines, feed.output)
    start = utc(2023, 1, 1)
    offsets = [timedelta(0), timedelta(45), timedelta(90, microseconds=1)]
    sessions = feed.send(job, *(make_line(at=start + offset) for offset in offsets))
    assert sorted(row["n_lines"] for row in sessions) == [1, 2]
    [session] = feed.send(job, make_line(at=start + timedelta(60)))
    assert (session["first_at"], session["last_at"], session["n_lines"]) == (
        start,
        start + offsets[2],
        4,
    )


def test_batch_replay_after_crash_is_idempotent(feed):
    job = arrivals.deduplicate_lines(feed.lines, feed.output)

    def store_then_crash(batch_df):
        job.store(batch_df)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        feed.send(
            replace(job, store=store_then_crash),
            make_line(units=None),
            make_line(units=None),
        )
    rows = feed.send(
        job,
        make_line("2301_again.gz", code="01", units=None, at=utc(2030, 1, 1)),
        make_line(units=0),
    )
    assert sorted(str(row["units"]) for row in rows) == ["0.0000", "None"]


def test_late_line_prunes_partitions_and_shuffles_only_matching_rows(spark, feed):
    job = arrivals.deduplicate_lines(feed.lines, feed.output)
    feed.send(
        job,
        *(make_line(f"230{m}.gz", n % 3, units=n) for m in (1, 2) for n in range(500)),
    )
    for file in Path(feed.output).rglob("month=2/part-*"):
        file.write_bytes(b"corrupt")
    make_lines_df(spark, make_line(units=-1)).write.mode("append").parquet(feed.folder)
    job.catch_up()

    january_df = job.read().where("month = 1")
    assert january_df.count() == 501
    duplicate_df = spark.createDataFrame(january_df.where("units = 7").toArrow())
    assert "GreaterThanOrEqual(outlet_id,1)" in get_physical_plan(
        arrivals.get_new_lines(january_df, duplicate_df)
    )
    assert count_shuffled_rows(arrivals.get_new_lines(january_df, duplicate_df)) == 2


def test_batch_too_large_to_broadcast_shuffles_only_matching_outlet_periods(spark):
    stored_df = make_sales_df(
        spark, *(make_line(outlet=n % 40, units=n or None) for n in range(2000))
    )
    incoming_lines = [
        make_line(outlet=outlet, units=n or None)
        for outlet in (0, 39)
        for n in range(400)
    ]
    batch_df = make_sales_df(spark, *incoming_lines, *incoming_lines[:200])
    with configured(spark, {BROADCAST_BYTES.key: 6400}):
        assert (
            count_shuffled_rows(arrivals.get_new_lines(stored_df, batch_df))
            == 1000 + 2 * 50
        )
        assert_same_rows(
            arrivals.get_new_lines(stored_df, batch_df), batch_df.subtract(stored_df)
        )


def test_heavily_duplicated_line_does_not_skew_shuffle(spark, monkeypatch):
    monkeypatch.setattr(arrivals, "_LINES_PER_TASK", 500)
    stored_df = make_sales_df(spark, make_line(units=2), make_line(units=3))
    batch_df = make_sales_df(
        spark, *[make_line(units=None)] * 3000, make_line(units=2), make_line(units=4)
    )
    with configured(spark, {GROUP_ROWS.key: 500}):
        assert count_shuffled_rows(arrivals.get_new_lines(stored_df, batch_df)) < 500
        assert_same_rows(
            arrivals.get_new_lines(stored_df, batch_df), batch_df.subtract(stored_df)
        )


@pytest.mark.parametrize(
    ("filter_bytes", "lines_per_task", "batch_scans"),
    [(BROADCAST_BYTES.default, 5000, 3), (64_000, 500, 4), (6400, 500, 3)],
)
def test_stored_lines_are_scanned_once_per_batch(
    spark, monkeypatch, filter_bytes, lines_per_task, batch_scans
):
    monkeypatch.setattr(arrivals, "_LINES_PER_TASK", lines_per_task)
    existing_df = make_sales_df(
        spark, *(make_line(outlet=n % 40, units=n) for n in range(1000))
    )
    incoming_df = make_sales_df(
        spark, *(make_line(outlet=n % 40, units=n) for n in range(900, 1700))
    )
    (stored_df, stored_reads), (batch_df, batch_reads) = with_read_counter(
        existing_df
    ), with_read_counter(incoming_df)
    with configured(spark, {BROADCAST_BYTES.key: filter_bytes}):
        assert_same_rows(
            arrivals.get_new_lines(stored_df, batch_df),
            incoming_df.subtract(existing_df),
        )
    assert stored_reads.value == 1000
    assert batch_reads.value <= batch_scans * 800


def test_deduplication_distinguishes_null_from_empty_and_zero(spark, any_size):
    edge_cases = [
        make_line(code=None),
        make_line(code=""),
        make_line(units=None),
        make_line(units=0),
        make_line(revenue=None),
    ]
    stored_df = make_sales_df(spark, *edge_cases[::2])
    batch_df = make_sales_df(spark, *edge_cases, *edge_cases)
    assert_same_rows(
        arrivals.get_new_lines(stored_df, batch_df),
        make_sales_df(spark, *edge_cases[1::2]),
    )
    assert_same_rows(
        arrivals.get_new_lines(stored_df.limit(0), batch_df),
        make_sales_df(spark, *edge_cases),
    )
    assert collect_rows(arrivals.get_new_lines(stored_df, batch_df.limit(0))) == []


def test_late_line_appends_single_slot_row(spark, feed):
    job = arrivals.reporting_sessions(feed.lines, feed.output)
    feed.send(job, *(make_line(outlet=outlet) for outlet in range(50)))
    assert sum(row["n_lines"] for row in feed.send(job, make_line(outlet=7))) == 51
    assert StoredTable(spark, f"{feed.output}/slots").read().count() == 51


def test_hidden_file_arriving_alone_is_ingested_exactly_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    valid_csv = HEADER + "1;1;tx;1;1\n"
    write_files(inbox, {"2301.gz": valid_csv})
    job = watch_inbox(str(inbox), make_catalog_df(spark), str(tmp_path / "output"))
    job.catch_up()
    write_files(inbox, {"_x04.gz": valid_csv})
    for _ in range(2):
        job.catch_up()
        stored_counts = [
            (row["year"], row["n_lines"], row["n_files"])
            for row in collect_rows(job.read())
        ]
        assert sorted(stored_counts) == [("23", 1, 1), ("_x", 1, 1)]
        os.utime(inbox / "_x04.gz", (10**9, 10**9))


@pytest.mark.parametrize("damage", [b"", HEADER + "1;1;tx;1;1\n1;1\n"])
def test_inbox_stream_fails_on_corrupt_file_and_resumes_after_fix(
    spark, tmp_path, damage
):
    valid_csv = HEADER + "1;1;tx;1;1\n"
    inbox = tmp_path / "in [box] %20"
    write_files(
        inbox,
        {"2301 a%20.gz": valid_csv, "2399.gz": b"corrupt", "2301/2301.gz": b"corrupt"},
    )
    job = watch_inbox(str(inbox), make_catalog_df(spark), str(tmp_path / "output"))

    def get_stored_counts():
        return [(row["n_lines"], row["n_files"]) for row in collect_rows(job.read())]

    job.catch_up()
    write_files(inbox, {"2301_b.gz": damage})
    with pytest.raises(StreamingQueryException, match="2301_b.gz"):
        job.catch_up()
    assert get_stored_counts() == [(1, 1)]
    write_files(inbox, {"2301_b.gz": valid_csv, "2301_old.gz": valid_csv})
    os.utime(inbox / "2301_old.gz", (10**9, 10**9))
    job.catch_up()
    assert get_stored_counts() == [(3, 3)]
