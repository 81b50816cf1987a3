"""Rearranges texts so that a model learns to fill in a missing middle.

A document is a piece table: a list of descriptors, each naming a stretch of
an immutable buffer.  One buffer holds the text, the other the marks that tell
a model which part follows.  Cutting a text splits a descriptor and arranging
the parts permutes descriptors, so no text is copied before the result is
written; digests read the descriptors one after another.  Restoring cuts the
arranged text at its marks and applies the inverse permutation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readlag.llm.wordhash import utf8_bytes

#: The marks before prefix, middle and suffix.
MARKS = ("<P>", "<M>", "<S>")
#: In which order prefix (0), middle (1) and suffix (2) are written.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
TEXT, MARK = 0, 1
#: Rows that are worked on together.
LOT = 500
COLUMNS = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(),
           "output": pa.string(), "output_sha256": pa.string()}


class Piece(NamedTuple):
    """The bytes from ``start`` to ``end`` of one buffer."""

    buffer: int
    start: int
    end: int


class PieceTable:
    """A text as a list of pieces over a text buffer and a buffer of marks."""

    def __init__(self, text: memoryview, marks: tuple[bytes, ...], pieces: list[Piece] | None = None):
        self.buffers, self.marks = (text, memoryview(b"".join(marks))), marks
        self.pieces = [Piece(TEXT, 0, len(text))] if pieces is None else pieces

    def cut(self, *places: int) -> PieceTable:
        """Split the last piece at ascending places of its buffer."""
        *pieces, (buffer, start, end) = self.pieces
        bounds = [start, *places, end]
        return self._with([*pieces, *(Piece(buffer, a, b) for a, b in zip(bounds, bounds[1:]))])

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        """The pieces in a new order, each after its own mark."""
        ends = np.cumsum([0, *map(len, self.marks)]).tolist()
        return self._with([p for k in order for p in (Piece(MARK, ends[k], ends[k + 1]), self.pieces[k])])

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """What :meth:`arranged` began with, from a table whose only piece is the arranged text."""
        text, found, at = bytes(self.buffers[TEXT]), [], 0
        for k in order:
            at = text.index(self.marks[k], at)
            found.append((at, at := at + len(self.marks[k])))
        ends = [start for start, _ in found[1:]] + [len(text)]
        parts = [Piece(TEXT, start, end) for (_, start), end in zip(found, ends)]
        return self._with([parts[order.index(k)] for k in range(len(order))])

    def _with(self, pieces: list[Piece]) -> PieceTable:
        return PieceTable(self.buffers[TEXT], self.marks, pieces)

    def stream(self) -> Iterator[memoryview]:
        """The stretches that make up the text, without a copy."""
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.stream():
            digest.update(part)
        return digest.hexdigest()


def _checked(marks: tuple[str, str, str]) -> tuple[bytes, ...]:
    """Marks as bytes; they must be recognisable wherever a text is cut."""
    for a in marks:
        for b in marks:
            if not a or (a is not b and a in b) or any(a.endswith(b[:k]) for k in range(1, len(b)) if k < len(a)):
                raise ValueError(f"marks must not be empty or overlap: {a!r}, {b!r}")
    return tuple(m.encode() for m in marks)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that depend on the document's id alone."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Move the middle of texts to their end.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are cut between lines, at two places drawn from ``seed`` and ``doc_id``, so
    a rerun cuts alike.  ``percent`` of the documents are rearranged, and of
    those ``suffix_first`` in 100 begin with the suffix (form ``spm``), the
    others with the prefix (``psm``).  Empty and null texts and those that
    contain a mark stay as they are (``plain``).

    Returns a row per row of ``docs``, repeated ones too: ``doc_id``, ``n``
    (lines), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain),
    ``output`` and ``output_sha256``.  Rows without an id draw as if it were empty.
    """
    marked = _checked(marks)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), LOT):
                part = batch.slice(first, LOT)
                data, bounds = utf8_bytes(part.column(1))
                ids = part.column(0)
                rows = [_rearranged(data[a:b], marked, _draws(seed, doc_id), percent, suffix_first)
                        for doc_id, a, b in zip(ids.to_pylist(), bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows), COLUMNS.values())], ["doc_id", *COLUMNS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def _rearranged(data: np.ndarray, marks: tuple[bytes, ...], draws: list[int], percent: int, suffix_first: int) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    ends = np.flatnonzero(data == 0x0A) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    n, table = len(ends), PieceTable(memoryview(data), marks)
    whole = data.tobytes()
    if not n or draws[2] % 100 >= percent or any(m in whole for m in marks):
        return n, "plain", None, None, whole, table.sha256()
    a, b = (int(ends[k - 1]) if k else 0 for k in sorted(d % (n + 1) for d in draws[:2]))
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    table = table.cut(a, b).arranged(ORDERS[form])
    return n, form, _characters(data[:a]), _characters(data[a:b]), b"".join(table.stream()), table.sha256()


def restore_texts(arranged: DataFrame, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add ``restored`` and ``restored_sha256``, the texts that :func:`fill_in_middle` began with, to its result.

    Only ``form`` and ``output`` are read.  Null texts come back empty.
    """
    marked, names = _checked(marks), [c for c in arranged.columns if c not in ("restored", "restored_sha256")]
    form, output = names.index("form"), names.index("output")

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), LOT):
                part = batch.slice(first, LOT)
                data, bounds = utf8_bytes(part.column(output))
                tables = [PieceTable(memoryview(data[a:b]), marked) for a, b in zip(bounds, bounds[1:])]
                tables = [t if f == "plain" else t.restored(ORDERS[f]) for t, f in zip(tables, part.column(form).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([b"".join(t.stream()) for t in tables], pa.string()),
                     pa.array([t.sha256() for t in tables], pa.string())], [*names, "restored", "restored_sha256"])

    kept = arranged.select(*names)
    added = [T.StructField(name, T.StringType()) for name in ("restored", "restored_sha256")]
    return kept.mapInArrow(restore, T.StructType([*kept.schema.fields, *added]))
