"""Tests for materializing intermediate results in the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, rand, repeat, when

from fullyear.workspace import (
    materialize,
    scratch_folder,
    get_shared_folder,
    get_materialized_size,
)


def test_materialize_is_idempotent_and_records_size(spark):
    text_col = when(col("id") < 3, repeat(lit("é"), 1000))
    df = materialize(
        spark.range(10).select(text_col.alias("text"), rand().alias("chance"))
    )
    assert materialize(df) is df
    assert get_materialized_size(df).n_rows == 10
    assert 6000 < get_materialized_size(df).n_bytes < 7000
    assert get_materialized_size(materialize(df.limit(0))) == (0, 0)


def test_size_estimates_do_not_compound_in_a_loop(spark, capsys):
    df = spark.range(3)
    for _ in range(12):
        df = materialize(df.join(df.groupBy("id").count(), "id").drop("count"))
        df.explain("cost")
        assert len(capsys.readouterr().out.partition("E+")[2].partition(" ")[0]) <= 2
    assert df.count() == 3


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (scratch_folder(spark, "test") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_cluster_requires_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
