"""Byte-pair encoding and decoding with a given byte-level vocabulary.

The pairs of a word wait in a priority queue by merge rank.  Its symbols are
a doubly linked list, so a merge touches only its neighbours; queue entries
whose pair is gone are skipped.  A word of n bytes takes n log n steps,
however long it is.  Decoding joins the vocabulary's byte strings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies divide a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Encoded words that a worker remembers, and characters that it divides at a time.
REMEMBERED, STRETCH = 600_000, 1 << 20


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairCoder:
    """Encodes and decodes texts as the vocabulary in a tokenizer file says."""

    def __init__(self, definition: str):
        """``definition`` is the text of a ``tokenizer.json`` with a byte-level BPE model."""
        spec = json.loads(definition)
        byte, model = _printable_bytes(), spec["model"]
        vocab = model["vocab"]
        self.strings = {i: bytes(byte[c] for c in token) for token, i in vocab.items()}
        self.symbols = [vocab[c] for _, c in sorted((b, c) for c, b in byte.items())]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: text.encode() for text, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.divide = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self.words = _Remembered(self)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: the pair of lowest rank is merged first, of equal ones the leftmost."""
        ids, rank, n = [self.symbols[b] for b in word], self.rank, len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(r, k) for k in range(n - 1) if (r := rank.get((ids[k], ids[k + 1]))) is not None]
        heapify(queue)
        while queue:
            r, k = heappop(queue)
            j = after[k]
            if ids[k] is None or j >= n or rank.get((ids[k], ids[j])) != r:
                continue
            ids[k], ids[j] = self.merged[r], None
            after[k] = i = after[j]
            if i < n:
                before[i] = k
                if (r := rank.get((ids[k], ids[i]))) is not None:
                    heappush(queue, (r, k))
            if (h := before[k]) >= 0 and (r := rank.get((ids[h], ids[k]))) is not None:
                heappush(queue, (r, h))
        return [i for i in ids if i is not None]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, special tokens in it included."""
        parts = self.divide.split(text) if self.divide and any(s in text for s in self.special) else [text]
        return np.frombuffer(b"".join(
            self._token(self.special[part]) if k % 2 else b"".join(map(self.words.__getitem__, stretch))
            for k, part in enumerate(parts) for stretch in ([part] if k % 2 else _pieces(part))), np.int32)

    @staticmethod
    def _token(i: int) -> bytes:
        return np.int32(i).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


class _Remembered(dict):
    """Words to their ids as bytes, encoded when first asked for."""

    def __init__(self, coder: BytePairCoder):
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.coder.merge(word.encode()), np.int32).tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids


def _pieces(text: str) -> Iterator[list[str]]:
    """The words of a text, in lists of bounded length.

    A stretch may cut its last two pieces short, so they are left for the next one.
    """
    start, length = 0, STRETCH
    while len(text) - start > length:
        pieces = PIECES.findall(text, start, start + length)[:-2]
        if pieces:
            yield pieces
            start, length = start + sum(map(len, pieces)), STRETCH
        else:
            length *= 2
    yield PIECES.findall(text, start)


_coders: dict[int, BytePairCoder] = {}


def _code(definition):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        if hash(text) not in _coders:
            _coders.clear()
            _coders[hash(text)] = BytePairCoder(text)
        coder = _coders[hash(text)]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [coder.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([coder.decode(i) for i in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return code


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text with the vocabulary of ``tokenizer_file`` and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per row of ``docs``, repeated ones too: ``doc_id``, ``ids``
    (array of int) and ``decoded``.  A null text counts as empty and has no
    ids.  The file is a ``tokenizer.json`` with a byte-level BPE model; the
    job sends its few megabytes to the workers once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_code(definition), "doc_id long, ids array<int>, decoded string")
