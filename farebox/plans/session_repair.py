"""The dropoff session table rebuilt from all messages, late ones included.

A live stream closes a session once its watermark has passed, and drops trips
that arrive later.  The repair takes every message into account and tells for
each session how many of its trips the stream may have missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.storage import read_current, replace_table
from farebox.operators.stretches import in_stretches, running
from farebox.session import read_table, work_dir
from farebox.streaming.decode import decode

FIELDS = {"lpep_dropoff_datetime": "utc_time", "PULocationID": "int", "DOLocationID": "int"}


def with_lateness(trips: DataFrame, path: str, gap: str, delay: str) -> DataFrame:
    """Mark trips that arrived when the watermark had already passed the end of their session.

    The watermark trails the latest dropoff so far by ``delay``.  All trips form
    one order of arrival, which ``path`` takes in stretches.
    """
    arrivals = trips.select(F.lit(0).alias("stream"), F.struct("broker_ts", "msg_id").alias("arrival"), *FIELDS)
    latest = running(in_stretches(arrivals, "stream", ["arrival"], path), "stream", "arrival", "lpep_dropoff_datetime", "latest", F.max, own=False)
    late = F.col("latest") - F.expr(f"INTERVAL {delay}") >= F.col("lpep_dropoff_datetime") + F.expr(f"INTERVAL {gap}")
    return latest.select(*FIELDS, F.coalesce(late, F.lit(False)).alias("late"))


def all_sessions(messages: DataFrame, root: str, gap: str = "5 minutes", delay: str = "5 seconds") -> DataFrame:
    """Sessions per location pair, null being a location: dropoffs at most ``gap`` apart belong together.

    Messages that are no JSON objects with a readable dropoff time are no trips.
    """
    trips = decode(messages, FIELDS, keep=["broker_ts", "msg_id"]).where("lpep_dropoff_datetime IS NOT NULL")
    moments = (with_lateness(trips, f"{root}/arrivals", gap, delay)
               .groupBy(F.struct("PULocationID", "DOLocationID").alias("pair"), F.col("lpep_dropoff_datetime").alias("at"))
               .agg(F.count("*").alias("trips"), F.count_if("late").alias("late")))
    previous = running(in_stretches(moments, "pair", ["at"], f"{root}/dropoffs"), "pair", "at", "at", "previous", F.max, own=False)
    opens = F.when(F.col("at") <= F.col("previous") + F.expr(f"INTERVAL {gap}"), 0).otherwise(1)
    numbered = running(previous.withColumn("opens", opens), "pair", "at", "opens", "session")
    return (numbered.groupBy("pair", "session").agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.sum("trips").alias("trip_count"), F.sum("late").alias("late_trips"))
        .select("session_start", "session_end", "pair.PULocationID", "pair.DOLocationID", "trip_count", "late_trips"))


def run_session_table_repair(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Replace the stored session table (``table``, by default a new one) with the sessions of all hub messages."""
    root = work_dir(spark, "session_repair")
    table = table or f"{root}/sessions"
    replace_table(all_sessions(read_table(spark, base_dir, "hub_messages"), root), table)
    return read_current(spark, table)
