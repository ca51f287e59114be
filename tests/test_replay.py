"""Tests for replaying historical data as streaming micro-batches."""

import time

from fullyear.streaming import arrivals, replay
from tests.building import make_line, make_lines_df
from tests.comparing import collect_rows


def test_replay_task_writes_output_before_consuming_all_input(
    spark, tmp_path, monkeypatch
):
    replay_dir, n_copies = tmp_path / "replay", 50
    monkeypatch.setattr(replay, "scratch_folder", lambda *_: str(replay_dir))
    lines_df = make_lines_df(
        spark, *(make_line(f"2301_{n % 20}.gz", n) for n in range(1000))
    ).coalesce(1)

    def repeat_then_await_files(batches):
        yield from list(batches) * n_copies
        deadline = time.monotonic() + 30
        while len(list(replay_dir.rglob("part-*.parquet"))) < 3:
            assert time.monotonic() < deadline, "The task holds its lines back"
            time.sleep(0.05)

    weekly_df = replay.replay_lines(
        lines_df.mapInArrow(repeat_then_await_files, lines_df.schema),
        lambda stream: arrivals.arrival_lateness(stream, str(tmp_path / "output")),
    )
    assert [week["n_lines"] for week in collect_rows(weekly_df)] == [1000 * n_copies]
