"""Paged JSON resources as a Spark data source.

``PagedJsonSource`` (format ``paged_json``) reads a paged HTTP resource:

* ``paginator=page_number``: pages 1, 2, ... with no known total.  The
  Spark driver finds the last page with O(log n) probes (doubling, then bisection);
  executors then fetch page ranges in parallel.
* ``paginator=next_link``: each page names the next, in its body or in a
  ``Link`` header (the only place for it where a page is a bare list); the
  chain is followed serially in one task.
* ``paginator=single``: one page.

Every record is returned as its JSON text with its page number, so parsing and
typing happen in Spark (``from_json``), not in Python.  A bearer token is sent
when ``token`` is set; throttling responses (403, 429) and server errors are
retried with exponential backoff, as are requests that take longer than
``timeout`` seconds.  A page that is known to exist but cannot be found, and an
answer that holds no list of records, end the read with an error.  Land the result before transforming it,
because Spark may re-run a task and fetch its pages again.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re
import time
import urllib.error
import urllib.request
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


NEXT_LINK = re.compile(r'<([^>]*)>[^,<]*;\s*rel="?next"?')


def fetch_page(url: str, token: str | None = None, retries: int = 5, backoff: float = 0.5,
               timeout: float = 60):
    """GET ``url``: its parsed JSON and the next page's address from the ``Link`` header.

    The JSON is ``None`` when the page does not exist.
    """
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    for attempt in itertools.count():
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as resp:
                link = NEXT_LINK.search(resp.headers.get("Link") or "")
                return json.loads(resp.read().decode("utf-8")), link and urljoin(url, link[1])
        except urllib.error.HTTPError as err:
            if err.code == 404:
                return None, None
            if err.code in (403, 429) or err.code >= 500:
                if attempt < retries:
                    time.sleep(backoff * 2 ** attempt)
                    continue
            raise
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason):
                return None, None
            if attempt < retries:
                time.sleep(backoff * 2 ** attempt)
                continue
            raise
        except TimeoutError:
            if attempt >= retries:
                raise
            time.sleep(backoff * 2 ** attempt)


def page_records(page, records_key: str | None) -> list:
    """The records of a page: the page itself when it is a list, else a key of it."""
    records = page.get(records_key, page) if isinstance(page, dict) else page
    if records is None and page is not None:
        return []
    if not isinstance(records, list):
        found = f"an object with the keys {sorted(page)}" if isinstance(page, dict) else type(page).__name__
        raise ValueError(f"expected a list of records, or one under {records_key!r}; the page is {found}")
    return records


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.paginator = options.get("paginator", "page_number")
        self.token = options.get("token")
        self.records_key = options.get("records_key", "items")
        self.next_key = options.get("next_key", "next")
        self.pages_per_task = int(options.get("pages_per_task", "4"))
        self.page_size = options.get("page_size")
        self.timeout = float(options.get("timeout", "60"))

    def _page_url(self, page: int) -> str:
        url = self.url.format(page=page)
        if self.page_size:
            url += ("&" if "?" in url else "?") + f"per_page={self.page_size}"
        return url

    def _has_records(self, page: int) -> bool:
        body, _ = fetch_page(self._page_url(page), self.token, timeout=self.timeout)
        return body is not None and bool(page_records(body, self.records_key))

    def _known_page(self, url: str):
        body, link = fetch_page(url, self.token, timeout=self.timeout)
        if body is None:
            raise FileNotFoundError(f"{url} should exist but was not found")
        return body, link

    def last_page(self) -> int:
        """The last non-empty page, found by doubling and then bisection."""
        if not self._has_records(1):
            return 0
        lo, hi = 1, 2
        while self._has_records(hi):
            lo, hi = hi, hi * 2
        while hi - lo > 1:
            mid = (lo + hi) // 2
            if self._has_records(mid):
                lo = mid
            else:
                hi = mid
        return lo

    def partitions(self):
        if self.paginator != "page_number":
            return [PageRange(1, 1)]
        last = self.last_page()
        step = max(1, self.pages_per_task)
        return [PageRange(a, min(a + step - 1, last)) for a in range(1, last + 1, step)]

    def read(self, partition: PageRange):
        if self.paginator == "page_number":
            for page in range(partition.first, partition.last + 1):
                body, _ = self._known_page(self._page_url(page))
                for rec in page_records(body, self.records_key):
                    yield (page, json.dumps(rec))
            return
        url, page = self._page_url(1), 1
        while url:
            body, link = self._known_page(url)
            for rec in page_records(body, self.records_key):
                yield (page, json.dumps(rec))
            if self.paginator == "single":
                break
            url, page = (isinstance(body, dict) and body.get(self.next_key)) or link, page + 1


class PagedJsonSource(DataSource):
    """Spark data source ``paged_json``; options are described in the module."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return "page int, record string"

    def reader(self, schema):
        return PagedJsonReader(self.options)


def read_pages(spark: SparkSession, url: str, paginator: str = "page_number", token: str | None = None,
               records_key: str = "items", **options) -> DataFrame:
    """Records of a paged resource as ``(page, record)`` rows of JSON text."""
    spark.dataSource.register(PagedJsonSource)
    reader = (spark.read.format("paged_json").option("url", url).option("paginator", paginator)
              .option("records_key", records_key))
    if token:
        reader = reader.option("token", token)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def fetch_resources(resources: DataFrame, url: str, token: str | None = None, tasks: int = 8,
                    timeout: float = 60) -> DataFrame:
    """All pages of every resource: ``resource``, ``page`` and the page's JSON text ``body``.

    ``url`` has the places ``{resource}`` and ``{page}``.  Resources are dealt
    over ``tasks`` tasks; each is read from page 1 until a page is empty or
    missing.  An answer that holds no list of records ends the read
    with an error.  Land the result before using it.
    """

    def fetch(batches):
        for batch in batches:
            for resource in batch.column(0).to_pylist():
                for page in itertools.count(1):
                    answer, _ = fetch_page(url.format(resource=resource, page=page), token, timeout=timeout)
                    if not answer or not page_records(answer, None):
                        break
                    yield pa.RecordBatch.from_pylist([{"resource": resource, "page": page, "body": json.dumps(answer)}])

    return resources.select("resource").repartition(tasks).mapInArrow(fetch, "resource string, page long, body string")


def snake_case(name: str) -> str:
    """``CreatedAt``, ``created-at`` and ``Created At`` all become ``created_at``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def flatten(df: DataFrame, sep: str = "__") -> DataFrame:
    """Nested struct fields become ``parent__child`` columns; names become snake_case.

    Arrays are kept as they are.  Only the schema is walked on the Spark driver; the
    data never leaves the executors.
    """
    cols = []

    def walk(path, prefix, struct):
        for field in struct.fields:
            name = f"{prefix}{sep}{snake_case(field.name)}" if prefix else snake_case(field.name)
            here = path + [field.name]
            if isinstance(field.dataType, StructType):
                walk(here, name, field.dataType)
            else:
                cols.append(F.col(".".join(f"`{p}`" for p in here)).alias(name))

    walk([], "", df.schema)
    return df.select(*cols)


def land_records(spark: SparkSession, records: DataFrame, table_root: str) -> DataFrame:
    """Append JSON records (column ``record``) to a table with an inferred schema.

    The raw text is landed first, so a re-run of a task never fetches again;
    Spark then infers the schema (timestamps included) on the executors,
    nested objects are flattened and names made snake_case.  New fields in
    later loads add columns: the table is read with schema merging.
    """
    run = f"{dt.datetime.now():%Y%m%d%H%M%S%f}"
    raw_path = f"{table_root}/_raw/{run}"
    records.select("record").write.mode("errorifexists").text(raw_path)
    typed = spark.read.option("inferTimestamp", "true").json(raw_path)
    flatten(typed).write.mode("append").parquet(f"{table_root}/data")
    return spark.read.option("mergeSchema", "true").parquet(f"{table_root}/data")
