"""Storage and session helpers: versions, refusals, work folders, settings."""

from __future__ import annotations

import os

import pytest

from farebox.operators.storage import VersionedTable, read_current, replace_table, rewrite_as_files
from farebox.session import checkpoint_root, sql_conf, work_dir


def test_replace_writes_versions_and_ignores_incomplete_ones(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1,)], "x int"), path)
    second = replace_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert second.endswith("v=2")
    # A version folder without its success marker (a failed write) is never read.
    os.makedirs(os.path.join(path, "v=3"))
    assert sorted(r[0] for r in read_current(spark, path).collect()) == [2, 3]
    assert VersionedTable(spark, path).versions() == [1, 2]


def test_plain_outputs_refuse_existing_folders(spark, tmp_path):
    path = str(tmp_path / "files")
    df = spark.createDataFrame([(i,) for i in range(40)], "x int")
    rewrite_as_files(df, path, 4)
    assert len([n for n in os.listdir(path) if n.endswith(".parquet")]) == 4
    with pytest.raises(Exception):
        rewrite_as_files(df, path, 4)
    assert spark.read.parquet(path).count() == 40


def test_work_folders_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_sql_conf_restores_settings(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with sql_conf(spark, {key: "3"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before
