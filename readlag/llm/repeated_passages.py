"""Passages that repeat word for word, found by fixed-block anchors.

1. The reference blocks are each document's non-overlapping blocks of 10
   words.  Every rolling window of 10 words probes them.  A repeated passage
   of 20 words or more holds a whole reference block of its earlier copy, so
   the later copy has a hit, and the other way round.
2. Around the hits, the windows of 20 words are compared over all documents.
   A window whose words also start earlier marks its words.  Windows that
   follow each other make up the maximal repeat.
3. The marked words are taken out.

Windows travel packed, several thousand to a row, by hash.  Copies within
one lot are settled before anything moves, so a passage that very many
documents share adds one window per lot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.llm.wordhash import window_hashes, word_runs

#: Words that are packed together.
LOT_WORDS = 1_000_000
#: Text for each bucket, which one task holds in memory with its windows.
BUCKET_BYTES = 16 << 20
PACKED = "bucket int, answer boolean, docs binary, counts binary, starts binary, hashes binary, aligned binary"
_SCHEMA = pa.schema([("bucket", pa.int32()), ("answer", pa.bool_())]
                    + [(c, pa.binary()) for c in ("docs", "counts", "starts", "hashes", "aligned")])


def _planes(x: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: the high bytes are mostly zero and compress away."""
    return np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes()


def _pack(bucket: int, answer: bool, docs, starts, hashes=None, aligned=None) -> tuple:
    """Windows in order of document and start."""
    first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (starts[1:] <= starts[:-1])]))
    steps = np.diff(starts, prepend=0)
    steps[first] = starts[first]
    return (bucket, answer, docs[first].tobytes(), np.diff(np.append(first, len(docs))).astype(np.uint32).tobytes(),
            _planes(steps.astype(np.uint32)), b"" if hashes is None else hashes.tobytes(),
            b"" if aligned is None else np.packbits(aligned).tobytes())


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
    steps = np.ascontiguousarray(np.frombuffer(row["starts"], np.uint8).reshape(4, -1).T).view(np.uint32).ravel().astype(np.int64)
    total = np.cumsum(steps)
    first = np.cumsum(counts) - counts
    return np.repeat(np.frombuffer(row["docs"], np.int64), counts), total - np.repeat(total[first] - steps[first], counts)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 7, _SCHEMA)], schema=_SCHEMA)


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that occurs, with the places of its windows in their order."""
    order = np.argsort(bucket, kind="stable")
    ends = np.flatnonzero(np.diff(bucket[order], append=-1)) + 1
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield int(bucket[order[a]]), order[a:b]


def _answers(docs: np.ndarray, starts: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Windows for the tasks that hold their documents."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    for q, at in _by_bucket(_home(docs, buckets)):
        yield _pack(q, True, docs[at], starts[at])


def _home(docs, buckets: int):
    """Which task holds a document; for numpy arrays and, with :func:`_home_column`, for Spark columns."""
    return (docs % 1_000_003 * 7919 % 1_000_003 % buckets).astype(np.int32)


def _home_column(buckets: int):
    return F.expr(f"cast(pmod(doc_id, 1000003) * 7919 % 1000003 % {buckets} as int)")


def _questions(docs, starts, hashes, aligned, buckets: int, width: type) -> Iterator[tuple]:
    """Windows for the tasks that own their hashes, as the bucket and the rest of the hash."""
    for b, at in _by_bucket((hashes % np.uint64(buckets)).astype(np.int32)):
        rest = (hashes[at] // np.uint64(buckets)).astype(width)
        yield _pack(b, False, docs[at], starts[at], rest, None if aligned is None else aligned[at])


def _probe(size: int, buckets: int):
    """Documents to their rolling windows of ``size`` words, each marked if it is a reference block."""

    def settle(lot: list) -> Iterator[tuple]:
        docs, starts, hashes = (np.concatenate(x) for x in zip(*lot))
        _, first, where, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        again = counts[where] > 1
        if again.any():
            yield from _answers(docs[again], starts[again], buckets)
        block = starts % size == 0
        aligned = np.zeros(len(first), bool)
        aligned[where[block]] = True
        order = np.argsort(first)
        first = first[order]
        yield from _questions(docs[first], starts[first], hashes[first], aligned[order], buckets, np.uint32)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, words = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for run in word_runs(batch.column(1), lower=False):
                lot.append(_windows(run, ids[run.first:run.first + len(run.bounds) - 1], size))
                words += len(run.hashes)
                if words >= LOT_WORDS:
                    yield _table(list(settle(lot)))
                    lot, words = [], 0
        if lot:
            yield _table(list(settle(lot)))

    return probe


def _windows(run, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and hash of every window that lies within one document."""
    counts = np.diff(run.bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - run.bounds[row]
    whole = place + size <= counts[row]
    hashes = window_hashes(run.hashes, size)
    return ids[row[whole]], place[whole], hashes[whole[:len(hashes)]]


def _match(width: type, earlier: bool, buckets: int):
    """One bucket's windows to those that answer: all that share a hash with a reference block
    elsewhere, or, if ``earlier``, all whose words also start earlier."""

    def match(table: pa.Table) -> pa.Table:
        rows, out, asked = table.to_pylist(), [], []
        for row in rows:
            if row["answer"]:
                out.append(tuple(row[f.name] for f in _SCHEMA))
            else:
                hashes = np.frombuffer(row["hashes"], width)
                aligned = np.unpackbits(np.frombuffer(row["aligned"], np.uint8), count=len(hashes)).astype(bool) if row["aligned"] else None
                asked.append((*_unpack(row), hashes, aligned))
        if asked:
            docs, starts, hashes = (np.concatenate([a[k] for a in asked]) for k in range(3))
            if earlier:
                order = np.lexsort((starts, docs, hashes))
                docs, starts, hashes = docs[order], starts[order], hashes[order]
                new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
                first = np.flatnonzero(new)[np.cumsum(new) - 1]
                found = (docs != docs[first]) | (starts != starts[first])
            else:
                order = np.argsort(hashes, kind="stable")
                new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
                group = np.cumsum(new) - 1
                blocks = np.bincount(group, np.concatenate([a[3] for a in asked])[order])
                found = np.zeros(len(docs), bool)
                found[order] = (np.bincount(group)[group] > 1) & (blocks[group] > 0)
            if found.any():
                out += _answers(docs[found], starts[found], buckets)
        return pa.Table.from_batches([_table(out)])

    return match


def _marks(answers: pa.Table) -> dict[int, np.ndarray]:
    """By document, the starts of all answered windows."""
    if not answers.num_rows:
        return {}
    docs, starts = (np.concatenate(x) for x in zip(*map(_unpack, answers.to_pylist())))
    order = np.argsort(docs, kind="stable")
    docs, starts = docs[order], starts[order]
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    return dict(zip(docs[first].tolist(), np.split(starts, first[1:])))


def _cover(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie from ``before`` places before a start up to ``after`` places after it."""
    opened = np.bincount(np.clip(starts - before, 0, n), minlength=n + 1)
    closed = np.bincount(np.clip(starts + after, 0, n), minlength=n + 1)
    return np.cumsum(opened - closed)[:-1] > 0


def _extend(block: int, size: int, buckets: int):
    """Texts and their hits to the windows of ``size`` words around the hits."""

    def extend(texts: pa.Table, answers: pa.Table) -> pa.Table:
        marks, lot = _marks(answers), []
        texts = texts.filter(pc.is_in(texts["doc_id"], pa.array(list(marks), pa.int64())))
        ids = texts["doc_id"].to_numpy()
        for run in word_runs(texts["text"], lower=False) if len(ids) else ():
            docs, starts, hashes = _windows(run, ids[run.first:run.first + len(run.bounds) - 1], size)
            near = np.concatenate([_cover(marks[d], size - block, 1, n)[:max(0, n - size + 1)] for d, n in
                                   zip(ids[run.first:].tolist(), np.diff(run.bounds).tolist())])
            lot.append((docs[near], starts[near], hashes[near]))
        rows = []
        if lot and sum(len(x[0]) for x in lot):
            docs, starts, hashes = (np.concatenate(x) for x in zip(*lot))
            order = np.lexsort((starts, docs))
            docs, starts, hashes = docs[order], starts[order], hashes[order]
            _, first, where = np.unique(hashes, return_index=True, return_inverse=True)
            later = (docs != docs[first[where]]) | (starts != starts[first[where]])
            if later.any():
                rows += _answers(docs[later], starts[later], buckets)
            rows += _questions(docs[~later], starts[~later], hashes[~later], None, buckets, np.uint64)
        return pa.Table.from_batches([_table(rows)])

    return extend


def _remove(size: int):
    """Texts and their repeated windows to the texts without the words of those windows."""

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        marks, out = _marks(answers), []
        for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
            words = (text or "").encode().split()
            n = len(words)
            if doc in marks:
                gone = _cover(marks[doc], 0, size, n)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            out.append((doc, n, n - len(words), b" ".join(words).decode()))
        kept = [x[3] for x in out]
        return pa.table({"doc_id": pa.array([x[0] for x in out], pa.int64()), "n_words": pa.array([x[1] for x in out], pa.int64()),
                         "n_removed": pa.array([x[2] for x in out], pa.int64()), "kept_text": pa.array(kept, pa.string())})

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """Take out every word that lies in a repeat of ``window`` or more words.

    The earliest copy of a passage stays: the one in the smallest ``doc_id``,
    and there the first.  Case and punctuation count.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  Returns a row per row
    of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    words left, joined by one space.

    A null or blank text has no words.  Rows without an id have no place in
    the order, so they are neither searched nor changed.  Repeated rows of one
    id are one document: its copies don't count as repeats of each other.
    ``buckets`` is the number of hash ranges, each of which one task holds in
    memory.  By default there is one for every ``BUCKET_BYTES`` of text, and at
    least as many as ``spark.sql.shuffle.partitions``.
    """
    spark, block = docs.sparkSession, window // 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not buckets:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    grouped = lambda df: df.repartition(buckets, "bucket").groupBy("bucket")
    named = docs.where("doc_id is not null")

    hits = grouped(named.mapInArrow(_probe(block, buckets), PACKED)).applyInArrow(_match(np.uint32, False, buckets), PACKED)
    texts = docs.withColumn("bucket", F.when(F.col("doc_id").isNull(), F.pmod(F.xxhash64("text"), F.lit(buckets)).cast("int")).otherwise(_home_column(buckets)))
    # Both passes over the texts group them alike, so Spark moves them once.
    windows = (grouped(texts).cogroup(grouped(hits))
               .applyInArrow(_extend(block, window, buckets), PACKED))
    repeats = grouped(windows).applyInArrow(_match(np.uint64, True, buckets), PACKED)
    return (grouped(texts).cogroup(grouped(repeats))
            .applyInArrow(_remove(window), "doc_id long, n_words long, n_removed long, kept_text string"))
