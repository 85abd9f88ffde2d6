"""Session-level helpers: table paths and the shared work folder.

Jobs that write tables (loads, marts, stream sinks) put them in a work folder
under the cluster's checkpoint directory, ``spark.checkpoint.dir``, which on a
cluster names shared storage that every executor can reach.  Only when that
setting is absent (a local test session) does this module pick a local folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of this session.

    Read from the SparkContext (``spark.checkpoint.dir``).  If it is unset and
    the session runs in local mode, a fresh local folder is created and set as
    the checkpoint directory; on a cluster an unset value is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="farebox-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root.

    Every run gets its own folder, so reruns never collide and nothing has to
    be deleted before a run.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/farebox/{job}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def sql_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore them.

    Streaming queries copy the session's settings when they start, so a
    setting applied around ``start()`` stays in force for that query only.
    """
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few helpers that need a plain path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
