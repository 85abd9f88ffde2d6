"""A scheduled copy of an issue tracker: changed issues, and the comments of each.

Every run starts at the stored cursor, lists the issues, keeps the open ones
updated since, and fetches the comments of exactly those.  Answers are landed
before they are parsed, so no task repeats a request.  Comments are merged
first, then issues, then the cursor moves: a run that dies is simply repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.change_table import ChangeTable
from farebox.operators.storage import VersionedTable
from farebox.session import read_table, work_dir



def _table(**columns: str) -> StructType:
    return reduce(lambda schema, column: schema.add(*column), columns.items(), StructType())


ISSUES = _table(id="long", number="long", title="string", state="string", author="string", body="string", comments="long",
                created_at="timestamp", updated_at="timestamp", answer_id="long")
COMMENTS = _table(id="long", _issues_id="long", author="string", body="string", created_at="timestamp", updated_at="timestamp",
                  answer_id="long")
_ISSUE_JSON = ("array<struct<id: long, number: long, title: string, state: string, user: struct<login: string>, body: string, comments: long, "
               "created_at: string, updated_at: string>>")
_COMMENT_JSON = "array<struct<id: long, user: struct<login: string>, body: string, created_at: string, updated_at: string>>"

#: Given a frame of ``resource`` names, all their answers: ``resource``, ``answer_id`` (greater for later ones), ``body``.
Fetch = Callable[[DataFrame], DataFrame]


def _records(answers: DataFrame, schema: str, *keep: str) -> DataFrame:
    """One row per record of the answers that are lists."""
    lists = answers.where("json_array_length(body) IS NOT NULL")
    rows = lists.select(*keep, "answer_id", F.explode(F.from_json("body", schema)).alias("r")).where("r.id IS NOT NULL")
    return (rows.select(*keep, "answer_id", "r.*").withColumn("author", F.col("user.login"))
            .withColumns({c: F.col(c).try_cast("timestamp") for c in ("created_at", "updated_at")}))


class IssueSync:
    """The synced tables and the cursor under ``root``, which the next run takes up."""

    def __init__(self, spark: SparkSession, root: str, since: str):
        self.spark, self.root, self.since = spark, root.rstrip("/"), since
        self.issues = ChangeTable(spark, f"{self.root}/issues", ["id"], ISSUES)
        self.comments = ChangeTable(spark, f"{self.root}/comments", ["id"], COMMENTS)
        self._cursor = VersionedTable(spark, f"{self.root}/cursor")

    def _land(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/runs/{name}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def quarantine(self) -> DataFrame:
        """Answers of all runs that are no lists of records, with their resource."""
        answers = self.spark.read.parquet(f"{self.root}/runs/*/answers-*")
        return answers.where("json_array_length(body) IS NULL")

    def run(self, fetch: Fetch) -> None:
        """Sync once with what ``fetch`` answers."""
        run = uuid.uuid4().hex
        start = self._cursor.read("cursor timestamp").union(
            self.spark.createDataFrame([(self.since,)], "since string").select(F.col("since").cast("timestamp"))).agg(F.max("cursor").alias("start"))
        listing = self._land(fetch(self.spark.createDataFrame([("issues",)], "resource string")), f"{run}/answers-issues")
        changed = self._land(_records(listing, _ISSUE_JSON).where("state = 'open'").join(F.broadcast(start), F.col("updated_at") >= F.col("start"))
                             .select(*ISSUES.fieldNames()), f"{run}/issues")

        parents = changed.select(F.format_string("issues/%d/comments", "number").alias("resource"), F.col("id").alias("_issues_id")).distinct()
        answers = self._land(fetch(parents.select("resource").distinct()), f"{run}/answers-comments")
        self.comments.upsert(_records(answers, _COMMENT_JSON, "resource").join(parents, "resource"), ["updated_at", "answer_id"])
        self.issues.upsert(changed, ["updated_at", "answer_id"])
        latest = self.issues.read().agg(F.max("updated_at").alias("cursor")).where("cursor IS NOT NULL")
        self._cursor.commit(latest)

    def summary(self) -> DataFrame:
        """Every stored issue with the number of its stored comments and the time of the last one."""
        threads = self.comments.read().groupBy(F.col("_issues_id").alias("id")).agg(
            F.count("*").alias("comments_stored"), F.max("created_at").alias("last_comment_at"))
        return (self.issues.read().join(threads, "id", "left")
                .select("id", "number", "title", "updated_at", F.coalesce("comments_stored", F.lit(0)).alias("comments_stored"), "last_comment_at"))


def landed_answers(pages: DataFrame) -> Fetch:
    """Answers from landed pages: ``resource``, ``page_id`` and ``body``."""
    return lambda resources: pages.join(resources, "resource").select("resource", F.col("page_id").alias("answer_id"), "body")


def run_sync_issue_tracker(spark: SparkSession, base_dir: str, since: str = "2020-09-01T00:00:00Z") -> DataFrame:
    """Sync open issues and their comments from every landed run of API pages, one run after the other."""
    pages = read_table(spark, base_dir, "api_pages")
    sync = IssueSync(spark, work_dir(spark, "issue_sync"), since)
    for row in pages.select("run").distinct().orderBy("run").collect():
        sync.run(landed_answers(pages.where(F.col("run") == row["run"])))
    return sync.summary()
