"""Runs of the streaming jobs over a landed message table.

The messages are delivered to a topic folder in arrival order, by default in
two deliveries split at ``2019-10-15``; the job is started with a checkpoint,
drained, stopped, and restarted from the same checkpoint for the next
delivery, exactly as a scheduled or restarted production job would run.  Jobs
with an interval run continuously, with a micro-batch and a checkpoint that
often, and are stopped once all messages are in; reports on top of them use the
``availableNow`` trigger, which gives the same tables without waiting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.session import read_table, sql_conf, work_dir
from farebox.sources.topics import land_messages, read_landed_topic
from farebox.streaming.decode import undecodable
from farebox.streaming.jobs import (
    SESSION_SCHEMA,
    TUMBLING_SCHEMA,
    dropoff_sessions,
    full_trips,
    longest_by_duration,
    longest_streak,
    short_trips,
    test_events,
    trip_values,
    tumbling_counts,
)
from farebox.streaming.sinks import UpsertSink, drain, run_to_end, start_append

TRIP_TOPIC = "green-trips"
LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
TEST_TOPIC = "test-topic"
RESTART_AT = "2019-10-15 00:00:00"

# How often a continuous job runs a micro-batch and checkpoints its progress.
APPEND_EVERY = "10 seconds"
TUMBLING_EVERY = "10 seconds"
SESSIONS_EVERY = "30 seconds"


def deliveries(messages: DataFrame, split_at: Sequence[str] = (RESTART_AT,)) -> list[DataFrame]:
    """The messages cut into consecutive deliveries at the given arrival times."""
    bounds = [F.lit(t).cast("timestamp_ntz") for t in split_at]
    out = []
    lower = None
    for b in bounds + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (F.col("broker_ts") >= lower)
        if b is not None:
            cond = cond & (F.col("broker_ts") < b)
        out.append(messages.filter(cond))
        lower = b
    return out


def replay(spark: SparkSession, base_dir: str, root: str,
           start: Callable[[str], list], split_at: Sequence[str] = (RESTART_AT,),
           finish: Callable[[StreamingQuery], None] = run_to_end) -> None:
    """Deliver the messages in parts; after each, run the job until all are in.

    ``start(landing_dir)`` starts the job's streaming queries on the topic
    folder and returns them; their checkpoints carry over between runs.
    ``finish`` waits for one of them: :func:`run_to_end` or :func:`drain`.
    """
    landing = f"{root}/topic"
    for part in deliveries(read_table(spark, base_dir, "trip_messages"), split_at):
        land_messages(part, landing)
        for query in start(landing):
            finish(query)


def _append_job(spark: SparkSession, base_dir: str, job: str, topic: str, transform,
                split_at: Sequence[str] = (RESTART_AT,)) -> DataFrame:
    root = work_dir(spark, job)
    out, ckpt = f"{root}/{job}", f"{root}/_checkpoints/{job}"
    schema = {}

    def start(landing: str):
        stream = transform(read_landed_topic(spark, landing, topic))
        schema["s"] = stream.schema
        return [start_append(stream, out, ckpt, {"processingTime": APPEND_EVERY})]

    replay(spark, base_dir, root, start, split_at, drain)
    return spark.read.schema(schema["s"]).parquet(out)


def run_stream_test_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream test events into a table, restarting between two deliveries."""
    return _append_job(spark, base_dir, "test_events", TEST_TOPIC, test_events)


def run_stream_full_green_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream full green trip messages into a raw table of twenty fields."""
    return _append_job(spark, base_dir, "raw_green_trips", TRIP_TOPIC, full_trips)


def run_stream_short_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips to one table, undecodable messages to a quarantine table."""
    root = work_dir(spark, "short_trips")
    trips_out, bad_out = f"{root}/trips", f"{root}/quarantine"
    schema = {}

    def start(landing: str):
        stream = read_landed_topic(spark, landing, TRIP_TOPIC)
        schema["s"] = short_trips(stream).schema
        return start_short_trips(stream, trips_out, bad_out, f"{root}/_checkpoints")

    replay(spark, base_dir, root, start, finish=drain)
    return spark.read.schema(schema["s"]).parquet(trips_out)


def run_tumbling_test_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute test-event counts, upserted as windows close."""
    root = work_dir(spark, "tumbling")
    sink = UpsertSink(spark, f"{root}/test_counts", ["window_start", "test_data"], TUMBLING_SCHEMA)

    def start(landing: str):
        return [start_tumbling_counts(read_landed_topic(spark, landing, TEST_TOPIC), sink, f"{root}/_checkpoints/tumbling")]

    replay(spark, base_dir, root, start, finish=drain)
    return sink.read()


def session_table(spark: SparkSession, base_dir: str, split_at: Sequence[str] = (), every: str | None = None) -> DataFrame:
    """Run the dropoff-session job over the trip topic, continuously if ``every`` is given, and return its table."""
    root = work_dir(spark, "sessions")
    sink = UpsertSink(spark, f"{root}/sessions", ["session_start", "PULocationID", "DOLocationID"],
                      SESSION_SCHEMA)

    def start(landing: str):
        sessions = dropoff_sessions(short_trips(read_landed_topic(spark, landing, TRIP_TOPIC)))
        # Merge sessions inside each input partition before the shuffle, so a
        # location pair holding a large share of a batch is combined map-side.
        with sql_conf(spark, {LOCAL_SESSION_MERGE: "true"}):
            return [sink.start(sessions, f"{root}/_checkpoints/sessions", every and {"processingTime": every})]

    replay(spark, base_dir, root, start, split_at, drain if every else run_to_end)
    return sink.read()


def run_dropoff_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropoff sessions per location pair from one uninterrupted run."""
    return session_table(spark, base_dir, every=SESSIONS_EVERY)


def run_sessions_after_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropoff sessions from a run stopped at 2019-10-15 and resumed from its checkpoint."""
    return session_table(spark, base_dir, split_at=(RESTART_AT,))


def run_longest_session_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session with the most trips."""
    return longest_streak(session_table(spark, base_dir))


def run_longest_session_by_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session spanning the longest time."""
    return longest_by_duration(session_table(spark, base_dir))


def run_stream_message_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that are not JSON objects, written to a quarantine table."""
    path = f"{work_dir(spark, 'quarantine')}/quarantine"
    undecodable(read_table(spark, base_dir, "trip_messages")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def publish(values: DataFrame, topic: str, out_dir: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Send unkeyed messages: to Kafka when servers are given, else as JSON Lines."""
    if bootstrap_servers:
        (values.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if out_dir is None:
        raise ValueError("give Kafka servers or an output folder")
    values.select("value").write.mode("append").text(f"{out_dir}/{topic}")


def run_publish_trip_messages(spark: SparkSession, base_dir: str,
                              filename: str = "green_tripdata_2019-10.csv") -> DataFrame:
    """Publish the 2019-10 green trips as seven-field JSON messages."""
    green = read_table(spark, base_dir, "green_trips").filter(F.col("filename") == filename)
    out_dir = f"{work_dir(spark, 'publish')}/topics"
    publish(trip_values(green), TRIP_TOPIC, out_dir)
    return spark.read.text(f"{out_dir}/{TRIP_TOPIC}")


# Expected-result SQL (DuckDB dialect) for the quarantine of undecodable messages.
STREAM_MESSAGE_QUARANTINE_SQL = """
SELECT msg_id, topic, value FROM trip_messages
WHERE value IS NOT NULL
  AND NOT (CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"""


# ---------------------------------------------------------------------------
# Continuous operation: start a job on a live stream of messages (Kafka via
# ``read_kafka_topic`` or a landed folder via ``read_landed_topic``).
# ---------------------------------------------------------------------------


def start_test_events(messages, out: str, checkpoint: str, every: str = APPEND_EVERY):
    """Append decoded test events to ``out``; returns the running query."""
    return start_append(test_events(messages), out, checkpoint, {"processingTime": every})


def start_short_trips(messages, out: str, quarantine: str, checkpoint_root: str,
                      every: str = APPEND_EVERY) -> list:
    """Append short trips to ``out`` and undecodable messages to ``quarantine``."""
    trigger = {"processingTime": every}
    return [start_append(short_trips(messages), out, f"{checkpoint_root}/trips", trigger),
            start_append(undecodable(messages), quarantine, f"{checkpoint_root}/quarantine", trigger)]


def start_full_trips(messages, out: str, checkpoint: str, every: str = APPEND_EVERY):
    """Append full green trips (twenty fields, times as text) to ``out``."""
    return start_append(full_trips(messages), out, checkpoint, {"processingTime": every})


def start_tumbling_counts(messages, sink: UpsertSink, checkpoint: str, every: str = TUMBLING_EVERY):
    """Upsert one-minute test-event counts into ``sink`` as windows close."""
    return sink.start(tumbling_counts(test_events(messages)), checkpoint, {"processingTime": every})


def start_dropoff_sessions(messages, sink: UpsertSink, checkpoint: str, every: str = SESSIONS_EVERY):
    """Upsert dropoff sessions into ``sink`` as they close."""
    spark = messages.sparkSession
    with sql_conf(spark, {LOCAL_SESSION_MERGE: "true"}):
        return sink.start(dropoff_sessions(short_trips(messages)), checkpoint, {"processingTime": every})
