"""Records landed from a paged issue API: incremental merges and child loads.

Issues are merged by primary key ``id`` and comments by their own ``id``; per
key the record with the greatest ``updated_at`` wins, so landing a page twice
or reloading the same records changes nothing.  Tables hold a file per merge
with the rows that it changed, and the cursor of the incremental load is kept
beside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.change_table import ChangeTable
from farebox.operators.loads import changed_since, next_cursor
from farebox.operators.storage import VersionedTable
from farebox.session import read_table, work_dir

ISSUE_COLUMNS = ["id", "number", "title", "state", "user_login", "labels", "comments",
                 "created_at", "updated_at", "closed_at", "body"]
COMMENT_COLUMNS = ["id", "_issues_id", "issue_number", "user_login", "body", "created_at",
                   "updated_at"]


class CursorStore:
    """The last cursor of an incremental resource, kept as a versioned one-row table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def get(self, initial):
        if not self.table.versions():
            return initial
        value = self.table.read().first()
        return value["cursor"] if value and value["cursor"] is not None else initial

    def put(self, value) -> None:
        self.table.commit(self.table.spark.createDataFrame([(value,)], "cursor timestamp_ntz"))


def merged_table(rows: DataFrame, path: str) -> ChangeTable:
    """The table at ``path`` that holds the latest version of such rows by ``id``; a merge writes only what changes."""
    return ChangeTable(rows.sparkSession, path, ["id"], rows.schema)


def incremental_issue_load(records: DataFrame, path: str, cursor: CursorStore,
                           as_of: dt.datetime, days_back: int = 30, state: str = "open") -> DataFrame:
    """Load ``state`` issues updated at or after the cursor into the table at ``path``; merge by ``id``.

    The first run's cursor is ``as_of`` minus ``days_back`` days; afterwards it
    is the largest ``updated_at`` stored.
    """
    start = cursor.get(as_of - dt.timedelta(days=days_back))
    batch = changed_since(records.filter(F.col("state") == state), "updated_at", start) \
        .select(*ISSUE_COLUMNS)
    table = merged_table(batch, path)
    table.upsert(batch, ["updated_at"])
    stored = table.read()
    cursor.put(next_cursor(stored, "updated_at") or start)
    return stored


def child_load(children: DataFrame, parents: DataFrame, path: str,
               parent_key: str = "_issues_id") -> DataFrame:
    """Load the children of the stored parents into the table at ``path``, merged by child ``id``."""
    owned = children.join(parents.select(F.col("id").alias(parent_key)).distinct(), parent_key,
                          "left_semi").select(*COMMENT_COLUMNS)
    table = merged_table(owned, path)
    table.upsert(owned, ["updated_at"])
    return table.read()


AS_OF = dt.datetime(2021, 1, 1)


def _issue_tables(spark: SparkSession, root: str | None) -> tuple[str, CursorStore, str]:
    root = root or work_dir(spark, "issues")
    return f"{root}/issues", CursorStore(spark, f"{root}/_cursor_issues"), f"{root}/comments"


def run_issues_incremental_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load open issues updated in the last 30 days before 2021-01-01, merged by id.

    The table and its cursor stay under ``root``, where the next run goes on
    from the cursor; without one every run starts anew.
    """
    issues, cursor, _ = _issue_tables(spark, root)
    return incremental_issue_load(read_table(spark, base_dir, "api_issues"), issues, cursor, AS_OF)


def run_issue_comments_merge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the comments of the merged issues, merged by comment id; ``root`` as for the issues."""
    issues, cursor, comments = _issue_tables(spark, root)
    parents = incremental_issue_load(read_table(spark, base_dir, "api_issues"), issues, cursor, AS_OF)
    return child_load(read_table(spark, base_dir, "api_comments"), parents, comments)


def issue_history(records: DataFrame) -> DataFrame:
    """One row for each period in which an issue stayed the same, with its start and end.

    Records of one issue with the same ``updated_at`` are copies.  The last
    period of an issue has no end.
    """
    content = [c for c in records.columns if c not in ("updated_at", "fetched_at")]
    versions = Window.partitionBy("id").orderBy("updated_at")
    marked = (records.dropDuplicates(["id", "updated_at"]).withColumn("content", F.struct(*content))
              .withColumn("before", F.lag("content").over(versions)))
    opening = marked.where("before IS NULL OR NOT content <=> before")
    return opening.select("id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(versions).alias("valid_to"),
                          "number", "title", "state", "labels", "comments")


def run_issue_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every issue that merging by id overwrites, stored as a table."""
    path = f"{work_dir(spark, 'issue_history')}/issue_history"
    issue_history(read_table(spark, base_dir, "api_issues")).write.parquet(path)
    return spark.read.parquet(path)


# Expected-result SQL (DuckDB dialect) stating what the merged tables hold.
ISSUE_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * EXCLUDE (fetched_at) FROM api_issues),
texts AS (SELECT *, CAST({'a': number, 'b': title, 'c': state, 'd': user_login, 'e': labels, 'f': comments, 'g': created_at,
                          'h': closed_at, 'i': body} AS VARCHAR) AS content FROM versions),
marked AS (SELECT *, lag(content) OVER (PARTITION BY id ORDER BY updated_at) AS before FROM texts)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       number, title, state, labels, comments
FROM marked WHERE before IS NULL OR content <> before"""

ISSUES_INCREMENTAL_MERGE_SQL = """
SELECT id, number, title, state, user_login, labels, comments, created_at, updated_at, closed_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM api_issues WHERE state = 'open' AND updated_at >= TIMESTAMP '2020-12-02 00:00:00') t
WHERE rn = 1"""

ISSUE_COMMENTS_MERGE_SQL = f"""
SELECT id, _issues_id, issue_number, user_login, body, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM api_comments WHERE _issues_id IN (SELECT id FROM ({ISSUES_INCREMENTAL_MERGE_SQL}) i)) t
WHERE rn = 1"""
