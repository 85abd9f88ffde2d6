"""Ordered work on a key that lies in several stretches, against plain Python."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

from pyspark.sql import functions as F

from farebox.operators.stretches import in_stretches, neighbours, running
from farebox.session import sql_conf, work_dir


def test_a_busy_key_is_walked_in_stretches(spark):
    rng = random.Random(2)
    held = {"busy": rng.sample(range(10_000), 3000), "b": [5, 1], "c": [7], None: [3, 2, 1]}
    rows = spark.createDataFrame([(k, at, at % 7 - 3) for k, ats in held.items() for at in ats], "k string, at long, v long")
    with sql_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stretches = in_stretches(rows.where("k IS NOT NULL"), "k", ["at"], work_dir(spark, "test-stretches"))
    assert stretches.where("k = 'busy'").select("stretch").distinct().count() > 3
    del held[None]
    pairs = {(k, a, b) for k, ats in held.items() for a, b in pairwise(sorted(ats))}
    got = [(r["k"], r["this"]["at"], r["next"]["at"]) for r in neighbours(stretches, "k", ["at"]).collect()]
    assert set(got) == pairs and len(got) == len(pairs)
    totals = {(k, at, t) for k, ats in held.items() for at, t in zip(sorted(ats), accumulate(at % 7 - 3 for at in sorted(ats)), strict=True)}
    assert {tuple(r) for r in running(stretches, "k", "at", "v", "total").select("k", "at", "total").collect()} == totals
    earlier = {(k, at, before) for k, ats in held.items() for at, before in zip(sorted(ats), [None, *sorted(ats)], strict=False)}
    found = running(stretches, "k", "at", "at", "before", F.max, own=False)
    assert {tuple(r) for r in found.select("k", "at", "before").collect()} == earlier
