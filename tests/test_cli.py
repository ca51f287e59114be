"""Test the command-line interface. The corrupt input file is synthetic."""

import re
from pathlib import Path

import pytest

from fullyear.cli import main
from fullyear.plans.index import QUERIES
from fullyear.sources.published import PublishedTable
from tests.building import HEADER, write_files
from tests.comparing import rows_by_key


@pytest.mark.parametrize("resumable", [[], ["--files-per-step", "3"]])
def test_estimate_with_custom_settings(spark, tmp_path, resumable):
    (tmp_path / "catalog.csv").write_text("code|type\n1|P\n")
    files = {
        f"230{q}.gz": HEADER + "1;1;pos;5;1\n" + "2;1;pos;2;1\n" * (q > 1)
        for q in range(1, 5)
    }
    path_options = {
        "--catalog": tmp_path / "catalog.csv",
        "--sales": write_files(tmp_path / "sales", files),
        "--output": tmp_path / "out",
    }
    settings_args = (
        "--classes P=care --source-pattern pos --season-length 4 --min-months 3".split()
    )
    assert (
        main(
            [
                "estimate",
                *(f"{k}={v}" for k, v in path_options.items()),
                *settings_args,
                *resumable,
            ]
        )
        == 0
    )
    published = PublishedTable(spark, tmp_path / "out" / "estimates").read()
    assert rows_by_key(published, "outlet_id")[2]["units_estimate"] == 8


def test_validate_reports_errors_via_exit_code(spark, tmp_path, capsys):
    folder = write_files(tmp_path, {"a/2401.gz": HEADER})
    assert main(["validate", "--deliveries", folder]) == 0
    write_files(tmp_path, {"a/2402.gz": b"corrupt"})
    assert main(["validate", "--deliveries", folder]) == 1
    assert "a/2402.gz" in capsys.readouterr().out
    assert main(["validate", "--deliveries", f"{folder}/missing"]) == 2


def test_query_with_year_option(spark, small_dir, tmp_path):
    options = ["--data", small_dir, "--year", "22", "--output", str(tmp_path)]
    assert main(["query", "monthly_sales", *options]) == 0
    years = PublishedTable(spark, tmp_path / "result").read().select("year").distinct()
    assert set(rows_by_key(years, "year")) == {"22"}
    assert main(["query", "build_panel", *options]) == 2


def test_queries_command_lists_every_query(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", text, re.M) == list(QUERIES)
