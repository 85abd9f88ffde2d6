"""Token ids in bit-packed binary files.

A file holds the ids of consecutive documents, each id in as many bits as the
vocabulary needs.  Layout (integers little-endian):

* 64 bytes of ASCII: ``FBXIDS01``, then in decimal, padded with zeros: bits
  per id (4), partition (10), number within the partition (10), documents (12)
  and ids (20);
* per document its number (int64), a byte that is 1 if it has none, and the
  position after its last id (int64), as three arrays;
* the byte offset of every block of 4,096 ids within the packed part, and the
  packed part's length (int64);
* the packed ids: groups of 64 ids fill ``bits`` 64-bit words, the last group
  padded with zeros; and a closing newline.

Blocks start at known offsets, so any range of ids is read by unpacking only
the blocks that it touches.  Spark's own writer commits the files, on whatever
store the path names, so retried or doubled tasks leave no partial output.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.text_scan import text_slices
from farebox.llm.tokenizing import load_tokenizer
from farebox.session import read_table, work_dir

MAGIC = b"FBXIDS01"
HEADER_BYTES, GROUP_IDS, BLOCK_IDS = 64, 64, 4096


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> np.ndarray:
    """Pack ids into 64-bit words, ``bits`` words for every 64 ids."""
    groups = np.zeros((-(-len(ids) // GROUP_IDS), GROUP_IDS), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    columns = np.ascontiguousarray(groups.T)
    words = np.zeros((bits, len(groups)), np.uint64)
    for i, column in enumerate(columns):
        word, shift = divmod(i * bits, 64)
        words[word] |= column << np.uint64(shift)
        if shift + bits > 64:
            words[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).reshape(-1)


def unpack_ids(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids in whole groups of packed words, padding included."""
    columns = np.ascontiguousarray(words.reshape(-1, bits).T)
    ids = np.empty((GROUP_IDS, columns.shape[1]), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(GROUP_IDS):
        word, shift = divmod(i * bits, 64)
        value = columns[word] >> np.uint64(shift)
        if shift + bits > 64:
            value |= columns[word + 1] << np.uint64(64 - shift)
        ids[i] = value & mask
    return np.ascontiguousarray(ids.T).reshape(-1)


def pack_file(doc_ids: list[int | None], ends: list[int], ids: np.ndarray, bits: int,
              part: int = 0, number: int = 0) -> bytes:
    """The bytes of one file, without the closing newline that the writer adds."""
    packed = pack_ids(ids, bits)
    blocks = np.append(np.arange(0, len(ids), BLOCK_IDS) // GROUP_IDS * bits * 8, packed.nbytes).astype("<i8")
    head = MAGIC + f"{bits:04d}{part:010d}{number:010d}{len(doc_ids):012d}{len(ids):020d}".encode()
    return b"".join([head, np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
                     np.array([d is None for d in doc_ids], np.uint8).tobytes(), np.array(ends, "<i8").tobytes(),
                     blocks.tobytes(), packed.astype("<u8").tobytes()])


class PackedFile:
    """Random access to the ids of one file, given its bytes (or a memory map)."""

    def __init__(self, content: bytes | memoryview):
        self.content = memoryview(content)
        head = bytes(self.content[:HEADER_BYTES])
        if not head.startswith(MAGIC):
            raise ValueError("not a file of packed token ids")
        self.bits, docs, self.n_ids = int(head[8:12]), int(head[32:44]), int(head[44:64])
        at = HEADER_BYTES
        numbers, at = np.frombuffer(self.content, "<i8", docs, at), at + 8 * docs
        missing, at = np.frombuffer(self.content, np.uint8, docs, at), at + docs
        self.doc_ids = [None if m else d for d, m in zip(numbers.tolist(), missing.tolist(), strict=True)]
        ends, at = np.frombuffer(self.content, "<i8", docs, at), at + 8 * docs
        self.bounds = np.concatenate([[0], ends])
        blocks = -(-self.n_ids // BLOCK_IDS)
        self.block_offsets, self.packed_at = np.frombuffer(self.content, "<i8", blocks + 1, at), at + 8 * (blocks + 1)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the blocks that hold them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        a, b = int(self.block_offsets[first]), int(self.block_offsets[last])
        words = np.frombuffer(self.content, "<u8", (b - a) // 8, self.packed_at + a)
        return unpack_ids(words, self.bits)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def document(self, i: int) -> np.ndarray:
        """Ids of the ``i``-th document of the file."""
        return self.read(int(self.bounds[i]), int(self.bounds[i + 1]))


def write_packed(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                 id_column: str = "doc_id", text_column: str = "text", ids_per_file: int = 4 << 20) -> None:
    """Encode every text and write the ids to new files under ``path``, in ascending document order.

    ``end_id`` is appended to each document.  A null text counts as empty, a
    null document number comes first and stays null, and repeated rows are all
    kept.  Files of about ``ids_per_file`` ids are ordered by the partition and
    number in their headers; a document is never split, so one longer than that
    has a file to itself.  An empty table gives no files with documents.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        bits = bits_for(max(encoder.vocabulary, (end_id or 0) + 1))
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, ends, held, count = [], [], [], 0

        def full() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            content = pack_file(doc_ids, ends, ids, bits, part, number)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            numbers = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                for i, ids in enumerate(encoder.encode(texts), first):
                    held.append(ids + end)
                    count += len(held[-1]) // 4
                    doc_ids.append(numbers[i])
                    ends.append(count)
                    if count >= ids_per_file:
                        yield full()
                        number, count = number + 1, 0
                        doc_ids, ends, held = [], [], []
        if doc_ids:
            yield full()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = ordered.mapInArrow(pack, "content binary")
    # The text writer copies bytes as they are, so it serves for binary files.
    files.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``: place in the order, number of ids, ids before them, and content."""
    number = lambda start, length: F.substring("content", start, length).cast("string").cast("long")
    return (spark.read.format("binaryFile").load(path).where(F.length("content") >= HEADER_BYTES)
            .select("path", number(13, 10).alias("part"), number(23, 10).alias("number"),
                    number(45, 20).alias("n_ids"), "content"))


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers).
    """
    files = read_packed(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                file = PackedFile(content.as_buffer())
                ids = file.read(0, file.n_ids)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(file.bounds[:-1], file.bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(crcs)), pa.array(file.doc_ids, pa.int64()),
                     pa.array(file.bounds[:-1]), pa.array(np.diff(file.bounds)), pa.array(crcs, pa.int64())],
                    ["path", "doc_id", "at", "n_tokens", "ids_crc32"])

    documents = files.select("path", "content").mapInArrow(
        unpack, "path string, doc_id long, at long, n_tokens long, ids_crc32 long")
    # One row per file goes through this window, not one per document.
    before = F.sum("n_ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    return (documents.join(starts, "path")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def run_pack_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as packed token ids and report each document as read back."""
    path = work_dir(spark, "packed-token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_packed(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=2)
    return packed_documents(spark, path)
