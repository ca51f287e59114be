"""Tests for stateful jobs: idempotency, crash recovery and partition isolation.

All corrupt files in this module are synthetic test data.
"""

from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import input_file_name, raise_error

from fullyear import Settings, estimate
from fullyear.jobs.catalog_store import CatalogStore
from fullyear.jobs.deliveries import load_valid_deliveries
from fullyear.jobs.file_loads import (
    ResumableEstimate,
    estimate_year_from_files,
    load_sales,
)
from fullyear.jobs.panel_store import PanelStore
from fullyear.jobs.publishing import (
    backfill_years,
    publish_years_sequentially,
    upsert_estimates,
    write_estimates,
)
from fullyear.schemas import SERIES_KEY
from fullyear.sources import tables
from fullyear.sources.published import PublishedTable
from fullyear.sources.tables import StoredTable
from tests.building import (
    ALL_MONTHS,
    HEADER,
    make_catalog_df,
    make_line,
    make_panel_df,
    make_sales_df,
    make_series,
    snapshot_mtimes,
    make_df,
    utc,
    write_files,
)
from tests.comparing import assert_same_rows, rows_by_key, collect_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*_):
    raise SimulatedCrash


@contextmanager
def stopping_before_commit_of(table_name: str):
    """Simulate a crash after a new version of the table is written but before it is committed."""

    def inject_crash(commit):
        def wrapper(table, *args):
            (stop if table.path.endswith(table_name) else commit)(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "_commit", inject_crash(StoredTable._commit))
        patch.setattr(PublishedTable, "_move", inject_crash(PublishedTable._move))
        yield


def list_partition_files(table: StoredTable, partition: str) -> set[str]:
    files = {
        name for (name,) in table.read([partition]).select(input_file_name()).collect()
    }
    assert files
    return files


@pytest.fixture
def locations(tmp_path) -> tuple[str, str, str]:
    (tmp_path / "catalog.csv").write_text("code|type\n1|E\n")
    files = {}
    for month in ALL_MONTHS:
        source = "est" if month < 3 else "tx"
        files[f"23{month:02}.gz"] = (
            HEADER + f"1;1;tx;{month};1\n1;9;tx;1;1\n2;1;{source};1;1\n"
        )
    sales_dir = write_files(tmp_path / "sales", files | {"2301_none.gz": HEADER})
    return str(tmp_path / "catalog.csv"), sales_dir, str(tmp_path / "new" / "output")


def units_estimates(estimates_df) -> dict:
    return {
        outlet: row["units_estimate"]
        for outlet, row in rows_by_key(estimates_df, "outlet_id").items()
    }


EXPECTED_UNITS_ESTIMATES = pytest.approx({1: 78, 2: 10 * 78 / 75})


def test_job_audits_each_file_and_preserves_output_on_corrupt_input(
    spark, tmp_path, locations
):
    assert (
        units_estimates(estimate_year_from_files(spark, *locations))
        == EXPECTED_UNITS_ESTIMATES
    )
    funnel = rows_by_key(
        PublishedTable(spark, f"{locations[2]}/funnel").read(), "file_name"
    )
    counts = {
        name: (row["n_read"], row["n_source"], row["n_joined"])
        for name, row in funnel.items()
    }
    assert (counts["2301.gz"], counts["2301_none.gz"], len(counts)) == (
        (3, 2, 1),
        (0, 0, 0),
        13,
    )

    mtimes_before = snapshot_mtimes(tmp_path / "new")
    write_files(tmp_path / "sales", {"2305_b.gz": b"corrupt"})
    with pytest.raises(Exception, match="2305_b.gz"):
        estimate_year_from_files(spark, *locations)
    assert snapshot_mtimes(tmp_path / "new") == mtimes_before


def test_no_matching_files_writes_empty_tables_with_schema(spark, tmp_path, locations):
    catalog_file, _, output_dir = locations
    expected_dtypes = estimate_year_from_files(spark, *locations).dtypes
    no_sales_dir = write_files(tmp_path / "other", {"2399.gz": b"corrupt"})
    estimate_year_from_files(spark, catalog_file, no_sales_dir, output_dir)
    published_df = PublishedTable(spark, f"{output_dir}/estimates").read()
    assert (published_df.count(), published_df.dtypes) == (0, expected_dtypes)
    expected_dtypes = load_sales(spark, no_sales_dir, output_dir).dtypes
    assert PublishedTable(spark, f"{output_dir}/sales").read().dtypes == expected_dtypes


@pytest.mark.parametrize("interrupted_table", ["tallies", "estimates"])
def test_resumed_run_counts_each_file_exactly_once(
    spark, tmp_path, locations, interrupted_table
):
    assert ResumableEstimate(spark, *locations).step(max_files=3) == 3
    write_files(
        tmp_path / "sales",
        dict.fromkeys(["2301.gz", "2301_none.gz", "2302.gz"], b"corrupt"),
    )
    with stopping_before_commit_of(interrupted_table):
        ResumableEstimate(spark, *locations).run()
    assert PublishedTable(spark, f"{locations[2]}/estimates").label() is None

    assert (
        units_estimates(ResumableEstimate(spark, *locations).run(files_per_step=5))
        == EXPECTED_UNITS_ESTIMATES
    )
    mtimes_after_run = snapshot_mtimes(tmp_path / "new")
    assert (
        units_estimates(ResumableEstimate(spark, *locations).run())
        == EXPECTED_UNITS_ESTIMATES
    )
    assert snapshot_mtimes(tmp_path / "new") == mtimes_after_run
    with pytest.raises(ValueError, match="other settings"):
        ResumableEstimate(spark, *locations, Settings(source_pattern="pos"))


def test_table_writes_preserve_existing_files(spark, tmp_path):
    def to_df(*rows):
        return make_df(spark, rows, "year string, n int")

    table = StoredTable(spark, tmp_path / "a [table] %20", ["year"])
    initial_df = table.replace(to_df(("07", 1), ("%/", 2), ("23", 3)))
    mtimes_before = snapshot_mtimes(tmp_path)
    table.append(to_df(("07", 4)))
    table.replace_partitions(to_df(("23", 5)), ["%/"])
    assert_same_rows(table.read(), to_df(("07", 1), ("07", 4), ("23", 5)))
    assert table.superseded_folders() == []
    table.upsert(to_df(("07", 6)), ["year"])
    assert table.superseded_folders() == [
        f"{table.path}/_editions/edition={n}" for n in (1, 2)
    ]
    assert initial_df.count() == 3
    assert mtimes_before.items() <= snapshot_mtimes(tmp_path).items()


def test_appends_are_compacted_and_hidden_from_direct_parquet_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_PIECES_PER_MERGE", 2)
    table = StoredTable(spark, tmp_path, ["year"], "year string, n int")
    table.append(make_df(spark, [("22", 0)], "year string, n int"))
    files_before = list_partition_files(table, "22")
    for n in range(1, 6):
        table.append(make_df(spark, [("23", n)], "year string, n int"))
    assert sorted(row.n for row in table.read().collect()) == list(range(6))
    assert (
        len(list_partition_files(table, "23")),
        list_partition_files(table, "22"),
    ) == (2, files_before)
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_parquet_readers_see_only_last_successful_write(spark, tmp_path):
    path = str(tmp_path / "estimates")
    first_df, second_df = (
        estimate(make_panel_df(spark, make_series(n, "E", ALL_MONTHS))).estimates
        for n in (1, 2)
    )
    write_estimates(first_df, path)
    write_estimates(second_df, path)
    with pytest.raises(ValueError, match="one row per series"):
        write_estimates(first_df.union(first_df), path)
    with pytest.raises(Exception, match="task failed"):
        write_estimates(first_df.where(raise_error("task failed").isNull()), path)
    assert [row.outlet_id for row in spark.read.parquet(path).collect()] == [2]
    assert pq.read_table(path)["outlet_id"].to_pylist() == [2]
    assert duckdb.sql(f"SELECT outlet_id FROM '{path}/**/*.parquet'").fetchall() == [
        (2,)
    ]


@pytest.mark.parametrize("n_moves", [1, 2, 3])
def test_interrupted_swap_fails_direct_reads_until_recovered(spark, tmp_path, n_moves):
    table = PublishedTable(spark, tmp_path / "numbers")
    table.publish(spark.range(3))
    moves = iter([PublishedTable._move] * n_moves + [stop])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PublishedTable, "_move", lambda *args: next(moves)(*args))
        table.publish(spark.range(10, 12))
    with pytest.raises(ValueError, match="being-replaced"):
        pq.read_table(tmp_path / "numbers")
    assert sorted(row.id for row in table.read().collect()) == [10, 11]
    assert spark.read.parquet(f"{table.editions_folder}/*").count() == 3


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    target_dir = write_files(tmp_path / "mine", {"notes.txt": b"keep"})
    with pytest.raises(FileExistsError):
        PublishedTable(spark, target_dir).publish(spark.range(1))


def test_year_with_unestimated_class_keeps_last_published_year(spark, tmp_path):
    panel_df = make_panel_df(
        spark,
        make_series(1, "E", [1], year="21"),
        make_series(1, "E", ALL_MONTHS, year="22"),
        make_series(1, "E", ALL_MONTHS, revenue=7),
        make_series(1, "X", [1]),
    )
    runs_df = publish_years_sequentially(panel_df, str(tmp_path / "estimates"))
    assert [tuple(row) for row in runs_df.collect()] == [
        ("21", False, 1, None, 0, 0, 0),
        ("22", True, 1, "22", 1, 1200, 1200),
        ("23", False, 2, "22", 1, 1200, 1200),
    ]


def test_upsert_preserves_series_absent_from_update(spark, tmp_path):
    initial_panel_df = make_panel_df(
        spark, make_series(1, "E", ALL_MONTHS), make_series(2, "E", ALL_MONTHS)
    )
    write_estimates(estimate(initial_panel_df).estimates, str(tmp_path))
    updates_df = estimate(
        make_panel_df(spark, make_series(2, "E", ALL_MONTHS, units=20))
    ).estimates
    assert [
        row["revision"]
        for row in collect_rows(upsert_estimates(updates_df, str(tmp_path)))
    ] == ["restated"]
    assert units_estimates(spark.read.parquet(str(tmp_path))) == pytest.approx(
        {1: 120, 2: 240}
    )


def test_backfill_overwrites_only_selected_year_partitions(spark, tmp_path):
    history = [
        make_series(1, "E", ALL_MONTHS, year=year) for year in ("07", "22", "23")
    ]
    backfill_years(make_panel_df(spark, *history), str(tmp_path))
    files_before = list_partition_files(
        StoredTable(spark, tmp_path / "estimates"), "07"
    )
    rerun_panel_df = make_panel_df(
        spark, make_series(2, "E", ALL_MONTHS), make_series(3, "E", [1], year="07")
    )
    stored_df = backfill_years(rerun_panel_df, str(tmp_path), years=["22", "23"])
    assert set(rows_by_key(stored_df, "year", "outlet_id")) == {("07", 1), ("23", 2)}
    assert (
        list_partition_files(StoredTable(spark, tmp_path / "estimates"), "07")
        == files_before
    )


def test_delivery_load_is_idempotent_and_picks_up_repaired_files(spark, tmp_path):
    valid_csv = HEADER + "1;1;tx;1;1\n"
    input_dir = write_files(
        tmp_path / "in",
        {"a/2401.gz": valid_csv, "b/2401.gz": valid_csv, "b/2402.gz": b"corrupt"},
    )

    def load():
        summary = rows_by_key(
            load_valid_deliveries(spark, input_dir, str(tmp_path / "out")), "folder"
        )
        stored_counts_df = (
            StoredTable(spark, tmp_path / "out" / "lines")
            .read()
            .groupBy("folder")
            .count()
        )
        loaded_counts = {
            name: row["n_lines"] for name, row in summary.items() if row["loaded"]
        }
        assert dict(stored_counts_df.collect()) == loaded_counts
        return {name: (row["loaded"], row["n_lines"]) for name, row in summary.items()}

    with stopping_before_commit_of("files"):
        load()
    assert load() == {"a": (True, 1), "b": (False, 0)}
    file_registry = rows_by_key(
        StoredTable(spark, tmp_path / "out" / "files").read(), "file_path"
    )
    assert file_registry["b/2402.gz"]["verdict"] == "unreadable"
    write_files(tmp_path / "in", {"b/2402.gz": valid_csv})
    assert load() == load() == {"a": (True, 1), "b": (True, 2)}

    write_files(tmp_path / "in", {"a/2403.gz": b"corrupt"})
    with stopping_before_commit_of("files"):
        load()
    assert load() == {"a": (False, 0), "b": (True, 2)}
    write_files(tmp_path / "in", {"a/2403.gz": valid_csv})
    assert load() == {"a": (True, 2), "b": (True, 2)}


def test_catalog_release_merge_is_idempotent(spark, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    store.load(
        make_catalog_df(
            spark, ("01", "E"), ("2", "E"), ("3", "X"), ("4", "P"), (None, "E")
        )
    )
    release_df = make_catalog_df(
        spark, ("1", "E"), ("2", "E"), ("2", "E"), ("4", "G"), (None, "X")
    )
    assert store.merge_release(release_df).count() == store.changes.read().count() == 3
    assert sorted(map(tuple, store.catalog.read().collect())) == [
        ("1", "E"),
        ("2", "E"),
        ("2", "E"),
        ("4", "G"),
    ]
    mtimes_after_merge = snapshot_mtimes(tmp_path)
    assert store.merge_release(release_df).isEmpty()
    assert snapshot_mtimes(tmp_path) == mtimes_after_merge


@pytest.fixture
def store(spark, tmp_path) -> PanelStore:
    panel_store = PanelStore(spark, str(tmp_path))
    initial_lines = [
        make_line("2301_a.gz"),
        make_line("2301_b.gz", units=2),
        make_line("2302.gz", units=4),
        make_line("2303.gz", code="2"),
    ]
    panel_store.load(make_sales_df(spark, *initial_lines), make_catalog_df(spark))
    return panel_store


def units_by_month(store) -> dict:
    return {
        key: row["units"]
        for key, row in rows_by_key(
            store.panel.read(), "product_class", "month"
        ).items()
    }


def test_late_file_merge_is_idempotent_and_skips_other_partitions(
    spark, tmp_path, store
):
    february_files = list_partition_files(store.panel, "23/2")
    late_df = make_sales_df(
        spark, make_line("2301_c.gz", units=8), make_line("2304.gz", units=16)
    )
    assert store.merge(late_df, make_catalog_df(spark)).count() == 2
    assert units_by_month(store) == {
        ("E", 1): 11,
        ("E", 2): 4,
        ("X", 3): 1,
        ("E", 4): 16,
    }
    assert list_partition_files(store.panel, "23/2") == february_files
    mtimes_after_merge = snapshot_mtimes(tmp_path)
    assert store.merge(late_df, make_catalog_df(spark)).isEmpty()
    assert snapshot_mtimes(tmp_path) == mtimes_after_merge


def test_merge_rejects_known_file_version_with_changed_content(spark, tmp_path, store):
    mtimes_before = snapshot_mtimes(tmp_path)
    modified_df = make_sales_df(
        spark, make_line("2301_a.gz", units=5), make_line("2304.gz")
    )
    with pytest.raises(ValueError, match="2301_a.gz was merged before"):
        store.merge(modified_df, make_catalog_df(spark))
    assert store.merge(
        make_sales_df(spark, make_line("2301_a.gz")), make_catalog_df(spark, ("9", "E"))
    ).isEmpty()
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_updates_read_only_affected_partitions(spark, tmp_path, store):
    for file in tmp_path.rglob("month=[23]/part-*"):
        file.write_bytes(b"corrupt")
    store.merge(
        make_sales_df(spark, make_line("2301_c.gz", units=8)), make_catalog_df(spark)
    )
    resent_df = make_sales_df(
        spark, make_line("2301_b.gz", units=16, at=utc(2023, 5, 1))
    )
    assert store.replace_resent(resent_df, make_catalog_df(spark)).first().units == 25


@pytest.mark.parametrize("interrupted_table", ["panel", "shares"])
def test_interrupted_merge_is_safe_to_retry(spark, store, interrupted_table):
    late_df = make_sales_df(spark, make_line("2301_c.gz", units=8))
    with stopping_before_commit_of(interrupted_table):
        store.merge(late_df, make_catalog_df(spark))
    store.merge(late_df, make_catalog_df(spark))
    assert units_by_month(store)["E", 1] == 11


@pytest.mark.parametrize("order", [1, -1])
def test_latest_resent_version_is_kept_regardless_of_order(
    spark, tmp_path, store, order
):
    march_files = list_partition_files(store.panel, "23/3")
    versions = [
        [make_line("2301_a.gz", units=10, at=utc(2023, 5, 1))],
        [
            make_line("2301_a.gz", units=20, at=utc(2023, 6, 1)),
            make_line("2302.gz", source="est", at=utc(2023, 6, 1)),
        ],
    ]
    for version in versions[::order]:
        store.replace_resent(make_sales_df(spark, *version), make_catalog_df(spark))
    assert units_by_month(store) == {("E", 1): 22, ("X", 3): 1}
    assert list_partition_files(store.panel, "23/3") == march_files

    mtimes_after_replace = snapshot_mtimes(tmp_path)
    store.replace_resent(make_sales_df(spark, *versions[1]), make_catalog_df(spark))
    store.merge(make_sales_df(spark, make_line("2301_a.gz")), make_catalog_df(spark))
    assert snapshot_mtimes(tmp_path) == mtimes_after_replace


def test_reclassify_moves_sales_and_deletes_emptied_rows(spark, tmp_path):
    sales_df = make_sales_df(
        spark,
        make_line("2301.gz"),
        make_line("2302.gz", code="2"),
        make_line("2303.gz", code="3"),
    )
    panel_store = PanelStore(spark, str(tmp_path))
    panel_store.load(
        sales_df, make_catalog_df(spark, ("1", "E"), ("2", "X"), ("3", "E"))
    )
    release_df = make_catalog_df(spark, ("1", "X"), ("1", "X"), ("3", "G"))
    changes = rows_by_key(
        panel_store.reclassify(sales_df, release_df), *SERIES_KEY, "month"
    )
    assert set(changes) == {(1, "E", 1), (1, "X", 1), (1, "X", 2)}
    assert units_by_month(panel_store) == {("X", 1): 2, ("E", 3): 1}
    assert_same_rows(panel_store.reclassify(sales_df, release_df), [])
