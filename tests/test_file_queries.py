"""Test queries on archived files against a Python reference, since SQL cannot express them."""

from collections import Counter, defaultdict

import pytest

from fullyear.plans import files, maintenance, streams
from fullyear.schemas import PANEL_KEY, PANEL_VALUES
from fullyear.sources.published import PublishedTable
from tests import brute_force
from tests.comparing import assert_same_rows, rows_by_key, collect_rows


@pytest.fixture(
    params=["odd_dir", pytest.param("medium_dir", marks=pytest.mark.exhaustive)]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_classified_inbox_sales(data_dir):
    return brute_force.filter_and_classify_sales(
        brute_force.read_inbox_sales(data_dir), brute_force.newest_catalog(data_dir)
    )


def test_scan_catalog(spark, data_dir):
    assert_same_rows(
        files.scan_catalog(spark, data_dir), brute_force.newest_catalog(data_dir)
    )


def test_scan_sales(spark, data_dir):
    assert_same_rows(
        files.scan_sales(spark, data_dir), brute_force.read_inbox_sales(data_dir)
    )


def test_build_panel_from_files(spark, data_dir):
    expected = brute_force.panel(get_classified_inbox_sales(data_dir))
    assert_same_rows(files.build_panel_from_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query", [files.estimate_year_from_files, files.resume_estimate_run]
)
def test_estimates_from_files(spark, data_dir, query):
    expected = brute_force.estimates(
        brute_force.panel(get_classified_inbox_sales(data_dir))
    )
    assert_same_rows(query(spark, data_dir), expected)


def test_stream_inbox_to_panel(spark, data_dir):
    def get_panel_key(row):
        return tuple(row[name] for name in PANEL_KEY)

    classified_sales = get_classified_inbox_sales(data_dir)
    n_files = Counter(
        key
        for key, _ in {
            (get_panel_key(line), line["file_name"]) for line in classified_sales
        }
    )
    expected = [
        row | {"n_files": n_files[get_panel_key(row)]}
        for row in brute_force.panel(classified_sales)
    ]
    assert_same_rows(streams.stream_inbox_to_panel(spark, data_dir), expected)


def test_validate_sales_files(spark, data_dir):
    expected = []
    for path, (status, records) in brute_force.trial_files(data_dir).items():
        counts = {
            "n_records": len(records),
            "n_bad": sum(isinstance(r, str) for r in records),
        }
        is_readable = status in ("ok", "bad_records")
        expected.append(
            {"file_path": path, "verdict": status}
            | (counts if is_readable else dict.fromkeys(counts))
        )
    assert_same_rows(files.validate_sales_files(spark, data_dir), expected)


def test_loads_only_valid_deliveries(spark, data_dir):
    results_by_folder = defaultdict(list)
    for path, file_result in brute_force.trial_files(data_dir).items():
        results_by_folder[path.split("/")[0]].append(file_result)
    expected = []
    for folder, file_results in results_by_folder.items():
        n_bad = sum(status != "ok" for status, _ in file_results)
        lines = [
            record for _, records in file_results for record in records if not n_bad
        ]
        expected.append(
            {
                "folder": folder,
                "n_files": len(file_results),
                "n_bad_files": n_bad,
                "loaded": not n_bad,
            }
            | {"n_lines": len(lines)}
            | {m: sum(line[m] or 0 for line in lines) for m in ("units", "revenue")}
        )
    assert_same_rows(files.load_sound_deliveries(spark, data_dir), expected)


def test_quarantine_bad_records(spark, data_dir, any_size, tmp_path):
    file_results = brute_force.trial_files(data_dir)
    records = [
        (path, n, r)
        for path, (_, rs) in file_results.items()
        for n, r in enumerate(rs, 1)
    ]
    quarantined_rows = collect_rows(
        files.quarantine_bad_records(spark, data_dir, str(tmp_path))
    )
    actual = [
        (row["file_path"], row["record_no"], row["reason"]) for row in quarantined_rows
    ]
    assert sorted(actual) == sorted(
        record for record in records if isinstance(record[2], str)
    )
    assert all(row["raw_text"] for row in quarantined_rows)

    valid_rows = collect_rows(PublishedTable(spark, tmp_path / "good_records").read())
    assert Counter(row["file_path"] for row in valid_rows) == Counter(
        path for path, _, record in records if isinstance(record, dict)
    )
    rejected_files = collect_rows(
        PublishedTable(spark, tmp_path / "rejected_files").read()
    )
    assert sorted(
        (row["file_path"], row["verdict"]) for row in rejected_files
    ) == sorted(
        (path, status)
        for path, (status, _) in file_results.items()
        if status in ("unreadable", "bad_header")
    )


def test_panel_as_of_catalog(spark, data_dir):
    releases = brute_force.read_catalog_releases(data_dir)
    sales_by_release = defaultdict(list)
    for sale in brute_force.lines_to_sales(
        brute_force.read_table(data_dir, "outlet_lines")
    ):
        available_releases = [
            n
            for n, release in enumerate(releases)
            if release["modified_at"] <= sale["received_at"]
        ]
        sales_by_release[max(available_releases, default=0)].append(sale)
    classified_sales = [
        line
        for n, sales in sales_by_release.items()
        for line in brute_force.filter_and_classify_sales(
            sales, brute_force.parse_catalog(releases[n]["file_bytes"])
        )
    ]
    assert_same_rows(
        files.panel_as_of_catalog(spark, data_dir), brute_force.panel(classified_sales)
    )


def test_reclassify_panel(spark, data_dir):
    sales = brute_force.lines_to_sales(brute_force.read_table(data_dir, "outlet_lines"))
    old, new = (
        rows_by_key(
            brute_force.panel(brute_force.filter_and_classify_sales(sales, catalog)),
            *PANEL_KEY,
        )
        for catalog in (
            brute_force.read_table(data_dir, "product_catalog"),
            brute_force.newest_catalog(data_dir),
        )
    )
    expected = [
        dict(zip(PANEL_KEY, key))
        | {f"old_{name}": old.get(key, {}).get(name) for name in PANEL_VALUES}
        | {name: new.get(key, {}).get(name) for name in PANEL_VALUES}
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    ]
    assert_same_rows(maintenance.reclassify_panel(spark, data_dir), expected)


def test_merge_catalog_release(spark, data_dir):
    def group_types_by_code(catalog):
        types = defaultdict(list)
        for row in catalog:
            if row["type_code"] in ("E", "G", "X") and row["product_code"] is not None:
                types[brute_force.normalize_code(row["product_code"])].append(
                    row["type_code"]
                )
        return {code: "".join(sorted(type_codes)) for code, type_codes in types.items()}

    old = group_types_by_code(brute_force.read_table(data_dir, "product_catalog"))
    new = group_types_by_code(brute_force.newest_catalog(data_dir))
    expected = [
        {
            "product_code": code,
            "outcome": (
                "insert"
                if code not in old
                else "delete" if code not in new else "update"
            ),
            "old_types": old.get(code),
            "new_types": new.get(code),
        }
        for code in old.keys() | new.keys()
        if old.get(code) != new.get(code)
    ]
    assert_same_rows(maintenance.merge_catalog_release(spark, data_dir), expected)
