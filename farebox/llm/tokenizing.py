"""Encoding with a byte-level tokenizer file, one library call per distinct piece.

A byte-level BPE tokenizer first cuts a text into pieces and then encodes each
piece by itself.  Most pieces of a corpus repeat, so each worker process keeps
the ids of pieces it has met and asks the tokenizers library only for new ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


#: How byte-level tokenizers cut a text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of ASCII characters only, in the faster module.
ASCII_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)

#: Pieces that a worker remembers before it starts afresh, and the longest ones kept.
CACHE_PIECES, CACHE_PIECE_CHARS = 500_000, 64


class KnownPieces(dict):
    """Ids of pieces; those of a new one come from ``learn`` and are kept unless it is very long."""

    def __init__(self, known: dict[str, bytes], learn: Callable[[str], bytes]):
        super().__init__(known)
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        ids = self.learn(piece)
        if len(piece) <= CACHE_PIECE_CHARS:
            self[piece] = ids
        return ids


class PieceTokenizer:
    """Ids of whole texts, equal to the library's ``encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        before = spec.get("pre_tokenizer") or {}
        plain = all(not any(t[k] for k in ("lstrip", "rstrip", "single_word", "normalized"))
                    for t in spec.get("added_tokens", []))
        self.by_piece = (plain and spec.get("normalizer") is None and before.get("type") == "ByteLevel"
                         and before.get("use_regex", True) and not before.get("add_prefix_space"))
        self.added = {t["content"]: np.array([t["id"]], np.uint32).tobytes() for t in spec.get("added_tokens", [])}
        self.at_added = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        self.letters = dict(enumerate(byte_symbols()))
        self.known = KnownPieces(self.added, self._learn)

    def _learn(self, piece: str) -> bytes:
        """Ids of a new piece, from the library's model."""
        letters = piece.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_piece:
            return [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        if len(self.known) > CACHE_PIECES:
            self.known = KnownPieces(self.added, self._learn)
        ids_of, encoded = self.known.__getitem__, []
        for text in texts:
            cut = (ASCII_PIECES if text.isascii() else PIECES).findall
            parts = self.at_added.split(text) if self.at_added else [text]
            encoded.append(b"".join([b"".join(map(ids_of, [part] if part in self.added else cut(part))) for part in parts]))
        return encoded


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer at ``path``, loaded once per worker process."""
    return PieceTokenizer(path)
