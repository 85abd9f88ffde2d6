"""Sums of arrays over the partitions of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_over_partitions(rows: DataFrame, summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Add up what ``summarise`` makes of each partition's batches.

    Every partition gives one array of the same shape, and partial sums meet in
    a tree, so neither the driver nor any task holds more than a few of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([summarise(batches).astype("<f8").tobytes()], pa.binary())], ["total"])

    arrays = rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r["total"], "<f8"))
    return arrays.treeReduce(np.add)
