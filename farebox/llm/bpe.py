"""Byte-pair encoding and decoding with word-end vocabularies.

A text is normalised and cut into words.  The bytes of a short word stand in
one row of an array, beside the merge ranks of adjacent parts.  Each step finds
the lowest rank of every row, merges that pair by deleting the boundary
between its parts, and refreshes the two neighbouring ranks, for thousands of
words at once.  Long words take the same steps with a heap.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from farebox.llm.text_scan import text_slices
from farebox.llm.tokenizing import byte_symbols
from farebox.session import read_table

#: Words that a worker remembers before it starts afresh.
CACHE_WORDS = 500_000
#: Bytes of the words that share an array; longer words are merged one by one.
SHORT_WIDTHS = (8, 16, 32)
NO_MERGE = np.int64(1) << 40


@lru_cache(maxsize=1)
def later_characters() -> re.Pattern:
    """Finds characters that Unicode 3.2 lacked.

    What they are, and whether they have a lower case, depends on the Unicode
    version that a library was built with.
    """
    known = np.array([unicodedata.ucd_3_2_0.category(chr(c)) != "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(known, prepend=True, append=True))
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist()) + "]")


class WordBpe:
    """Encoder and decoder for one vocabulary file (format of the tokenizers library)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, self.added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made_by_rank = pairs[order], order.astype(np.int64), made
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.last = np.array([vocabulary[s + suffix] for s in symbols], np.int64)
        self.tokens = [""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.added.items()]:
            self.tokens[i] = token
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.word = regex.compile(splits[0])
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.cutter = pre_tokenizers.Split(Regex(splits[0]), "removed", invert=True)
        self.at_added = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        self.known: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or :data:`NO_MERGE`."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_MERGE)

    def merge_short(self, parts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the rows of ``parts`` (ids of words, padded with -1) as far as ranks allow."""
        columns = np.arange(parts.shape[1])
        ranks = np.full_like(parts, NO_MERGE)
        ranks[:, :-1] = np.where(columns[1:] < lengths[:, None], self.pair_ranks(parts[:, :-1], parts[:, 1:]), NO_MERGE)
        lengths, live = lengths.copy(), np.arange(len(parts))
        while len(live):
            at = ranks[live].argmin(axis=1)
            best = ranks[live, at]
            merging = best < NO_MERGE
            live, at, best = live[merging], at[merging], best[merging]
            if not len(live):
                break
            shift = np.minimum(columns + (columns > at[:, None]), columns[-1])
            row = np.take_along_axis(parts[live], shift, axis=1)
            own = np.take_along_axis(ranks[live], np.minimum(columns + (columns >= at[:, None]), columns[-1]), axis=1)
            lengths[live] -= 1
            each, ends = np.arange(len(live)), lengths[live]
            row[each, at] = self.made_by_rank[best]
            own[:, -1] = NO_MERGE
            after = np.minimum(at + 1, columns[-1])
            own[each, at] = np.where(at + 1 < ends, self.pair_ranks(row[each, at], row[each, after]), NO_MERGE)
            inner = at > 0
            own[each[inner], at[inner] - 1] = self.pair_ranks(row[each[inner], at[inner] - 1], row[each[inner], at[inner]])
            parts[live], ranks[live] = row, own
        return parts, lengths

    def merge_long(self, parts: list[int]) -> list[int]:
        """Merge one word of any length in the same order, with a heap of ranks."""
        n = len(parts)
        before, after = [*range(-1, n - 1)], [*range(1, n), -1]
        first = self.pair_ranks(np.array(parts[:-1]), np.array(parts[1:]))
        queue = [(int(r), i) for i, r in enumerate(first) if r < NO_MERGE]
        heapq.heapify(queue)
        rank = dict((i, r) for r, i in queue)

        def refresh(i: int) -> None:
            rank.pop(i, None)
            if i >= 0 and after[i] >= 0:
                r = int(self.pair_ranks(np.array([parts[i]]), np.array([parts[after[i]]]))[0])
                if r < NO_MERGE:
                    rank[i] = r
                    heapq.heappush(queue, (r, i))

        while queue:
            r, i = heapq.heappop(queue)
            if rank.get(i) != r:
                continue
            gone = after[i]
            parts[i], parts[gone] = int(self.made_by_rank[r]), -1
            rank.pop(gone, None)
            after[i] = after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            refresh(i)
            refresh(before[i])
        return [p for p in parts if p >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember their ids."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(b) for b in raw])
        shorter = 0
        for width in SHORT_WIDTHS:
            chosen = np.flatnonzero((sizes > shorter) & (sizes <= width))
            shorter = width
            if not len(chosen):
                continue
            lengths = sizes[chosen]
            held = np.frombuffer(b"".join([raw[i].ljust(width, b"\0") for i in chosen]), np.uint8).reshape(-1, width)
            parts = self.inner[held]
            parts[np.arange(len(chosen)), lengths - 1] = self.last[held[np.arange(len(chosen)), lengths - 1]]
            parts, lengths = self.merge_short(parts, lengths)
            ids = parts.astype("<u4")
            for i, row, n in zip(chosen.tolist(), ids, lengths.tolist(), strict=True):
                self.known[words[i]] = row[:n].tobytes()
        for i in np.flatnonzero(sizes > shorter).tolist():
            held = np.frombuffer(raw[i], np.uint8)
            parts = self.inner[held].tolist()
            parts[-1] = int(self.last[held[-1]])
            self.known[words[i]] = np.array(self.merge_long(parts), "<u4").tobytes()

    def words(self, text: str) -> list[str]:
        """Words of a text after normalisation (NFC, then lower case letter by letter).

        Texts with later characters are cut by the tokenizers library itself.
        """
        if not text.isascii() and later_characters().search(text):
            return [word for word, _ in self.cutter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        cut = []
        for text in texts:
            parts = self.at_added.split(text) if self.at_added else [text]
            cut.append([w for part in parts for w in ([part] if part in self.added else self.words(part))])
        known = self.known
        known.update((t, np.array([i], "<u4").tobytes()) for t, i in self.added.items())
        new = list({w for words in cut for w in words if w not in known})
        if new:
            self.learn(new)
        ids = [b"".join([known[w] for w in words]) for words in cut]
        for w in new:
            if len(w) > SHORT_WIDTHS[-1]:
                del known[w]
        return ids

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, with a space between any two."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    """The encoder for ``path``, loaded once per worker process."""
    return WordBpe(path)


def encode_decode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns the id column, ``ids`` (binary: little-endian unsigned 32-bit
    integers, ready for ``numpy.frombuffer``) and ``decoded`` (string).  A null
    or empty text gives no ids and an empty string; null ids and repeated rows
    are kept as they are.  Words are worked out from whole texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            for first, texts in text_slices(batch.column(1)):
                ids = bpe.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(ids, pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def run_encode_decode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids and decoded text of all documents, as counts and digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_decode(read_table(spark, base_dir, "documents"), vocabulary)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
