"""Reads one large CSV file or JSON array with many tasks.

A record may span lines, so a task that starts in the middle of a file can't
know whether it is inside quotes.  Spark cuts the file into pieces at line
breaks (CSV) or closing braces (JSON), range by range.  A first pass finds how
each range changes the state: inside quotes or not, and how many objects are
open.  From these the state at the start of every range follows, and with it
where records end.  Records that cross ranges are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """What ends a piece, and whether objects nest."""

    separator: str
    nested: bool


CSV, JSON = Layout("\n", False), Layout("}", True)
State = tuple[int, int]  # inside quotes (1) or not (0), and open objects
COMPLETE, LAST, OPEN = 0, 1, 2
#: Text that is scanned at once; the scan needs many times as much memory.
LOT_BYTES = 1 << 20


def has_large_files(spark: SparkSession, path: str) -> bool:
    """Whether any file is larger than what one task reads."""
    most = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return not spark.read.format("binaryFile").load(path).select("length").where(F.col("length") > most).isEmpty()


def _scan(pieces: pa.Array, state: State, layout: Layout) -> tuple[np.ndarray, State]:
    """Whether a record ends with each piece, and the state after the last."""
    texts = pieces.cast(pa.large_binary()).to_pylist()
    data, lengths = b"".join(texts), [len(t) for t in texts]
    if layout.nested:
        data = re.sub(rb"\\.", b"  ", data, flags=re.DOTALL)
    data, ends = np.frombuffer(data, np.uint8), np.cumsum(lengths)
    quotes = np.concatenate([[0], np.cumsum(data == ord('"'))]) + state[0]
    inside, opened = quotes[ends] & 1, np.zeros(len(ends), int)
    if layout.nested:
        braces = np.concatenate([[0], np.cumsum((data == ord("{")) & (quotes[:-1] & 1 == 0))])
        opened = state[1] + braces[ends] - np.cumsum(inside == 0)
    return (inside == 0) & (opened == 0), (int(inside[-1]), int(opened[-1]))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The rows of each batch by file and range, in lots of about ``LOT_BYTES``."""
    for batch in batches:
        if len(batch):
            files = batch.column("file").dictionary_encode().indices.to_numpy()
            starts = batch.column("start").to_numpy()
            lots = np.cumsum(pc.binary_length(batch.column("value")).to_numpy(zero_copy_only=False).astype(np.int64)) // LOT_BYTES
            cuts = [0, *(np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0) | (np.diff(lots) != 0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:]):
                yield (batch.column("file")[a].as_py(), int(starts[a])), batch.slice(a, b - a)


def _starting_states(pieces: DataFrame, layout: Layout) -> dict[tuple[str, int], State]:
    """The state at the start of every range that doesn't start with a new record; one small row per range."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], list[State]] = {}
        for place, part in _ranges(batches):
            found[place] = [_scan(part.column("value"), state, layout)[1] for state in found.get(place, [(0, 0), (1, 0)])]
        rows = [(*place, *outside, *inside) for place, (outside, inside) in found.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["file", "start", "a", "b", "c", "d"])

    changes = pieces.mapInArrow(summarise, "file string, start long, a long, b long, c long, d long").collect()
    states, file, state = {}, None, (0, 0)
    for r in sorted(changes):
        state = state if r.file == file else (0, 0)
        if state != (0, 0):
            states[r.file, r.start] = state
        file, change = r.file, (r.c, r.d) if state[0] else (r.a, r.b)
        state = change[0], state[1] + change[1]
    return states


def _cut(states, layout: Layout):
    """Pieces to records: complete ones, the last part of one begun in an earlier range, and one still open at the end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, state, held, first, leads = None, (0, 0), [], COMPLETE, False

        def rows(records: list[str], kinds: list[int]) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays(
                [pa.array([place[0]] * n), pa.array([place[1]] * n), pa.array(kinds, pa.int32()), pa.array([leads] + [False] * (n - 1)), pa.array(records)],
                ["file", "start", "kind", "leads", "record"])

        for own, part in _ranges(batches):
            if own != place:
                if held:
                    yield rows([layout.separator.join(held)], [OPEN])
                place, state, held = own, states.value.get(own, (0, 0)), []
                first, leads = LAST if state != (0, 0) else COMPLETE, own[1] == 0
            ended, state = _scan(part.column("value"), state, layout)
            values, begin, records = part.column("value").to_pylist(), 0, []
            for end in (np.flatnonzero(ended) + 1).tolist():
                records.append(layout.separator.join([*held, *values[begin:end]]))
                held, begin = [], end
            held += values[begin:]
            if records:
                yield rows(records, [first] + [COMPLETE] * (len(records) - 1))
                first, leads = COMPLETE, False
        if held:
            yield rows([layout.separator.join(held)], [OPEN])

    return cut


def read_records(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """The records of all files as text: ``record``, and whether it ``leads`` its file.

    A CSV record that is still open at the end of its file is kept; what
    follows the last object of a JSON array is not.
    """
    pieces = spark.read.option("lineSep", layout.separator).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    states = _starting_states(pieces, layout)
    cut = pieces.mapInArrow(_cut(spark.sparkContext.broadcast(states), layout), "file string, start long, kind int, leads boolean, record string")
    complete = cut.where(F.col("kind") == COMPLETE).select("leads", "record")
    order = Window.partitionBy("file").orderBy("start", "kind")  # at most two rows per range
    ended = F.count_if(F.col("kind") == LAST)
    parts = cut.where(F.col("kind") != COMPLETE).withColumn("group", ended.over(order) - (F.col("kind") == LAST).cast("int"))
    joined = parts.groupBy("file", "group").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "leads", "record"))).alias("parts"), ended.alias("ended"))
    joined = joined.where("ended > 0") if layout.nested else joined
    return complete.union(joined.select(F.col("parts")[0].leads, F.array_join("parts.record", layout.separator)))
