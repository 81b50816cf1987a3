"""One pass over each reader's history, in order, with running totals.

A history is a list of events.  Some add what becomes known (a label, a
book's vector), others ask what is known by then: how many rows, the sum of
their labels, and how close a book is to the books so far.  As cosines of unit
vectors add up, closeness to all earlier books is one dot product with the sum
of their vectors.

A history with very many events is cut into parts that different tasks work
on.  Each part starts with the totals of the parts before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readlag.session import written_copy

#: Events that one part of a history holds, or those of one day if they are more.
PART_EVENTS = 100_000

VALUES = {"n_rows": "long", "label_sum": "double", "n_books": "long"}
NOTHING = {"asked": None, **dict.fromkeys(VALUES, 0), "terms": None, "weights": None}
VECTOR = {"terms": "array<int>", "weights": "array<double>"}
ANSWERS = ["n_rows", "label_sum", "n_books", "dot", "own"]


def pack_vectors(vectors: DataFrame, term: str = "term") -> DataFrame:
    """Rows of ``(book_id, term, weight)`` as one row per book, with ``terms`` (numbers from 0) and ``weights``.

    Terms are numbered in one task; a term table is bounded by its ``max_features``.
    """
    numbers = vectors.select(term).distinct().withColumn("_number", F.row_number().over(Window.orderBy(term)) - 1)
    return (vectors.join(numbers, term).groupBy("book_id")
            .agg(F.array_sort(F.collect_list(F.struct("_number", "weight"))).alias("v"))
            .select("book_id", F.col("v._number").alias("terms"), F.col("v.weight").alias("weights")))


def adds(events: DataFrame, **values: str | int) -> DataFrame:
    """Give ``events`` the columns of those that make something known."""
    return _complete(events, values)


def asks(events: DataFrame, *columns: str) -> DataFrame:
    """Give ``events`` the columns of those that ask; ``columns`` come back with the answer."""
    return _complete(events.withColumn("asked", F.struct(*columns)), {"asked": "asked"})


def _complete(events: DataFrame, values: dict[str, str | int]) -> DataFrame:
    kept = [c for c in VECTOR if c in events.columns]
    events = events.withColumns({name: F.lit(None).cast(kind) for name, kind in VECTOR.items() if name not in kept})
    given = {name: F.col(v) if isinstance(v, str) else F.lit(v) for name, v in values.items()}
    return events.withColumns({name: given.get(name, F.lit(v)) for name, v in NOTHING.items() if name not in VECTOR}
                              | {name: given[name].cast(kind) for name, kind in VALUES.items() if name in given})


def cut_by_day(events: DataFrame, keys: list[str], most: int | None = None) -> DataFrame:
    """Add ``part``: 0 for most histories; longer ones are cut between days into parts of about ``most`` events.

    ``events`` are read several times, so they should come from a written table.
    """
    day, most = F.to_date("time").alias("_day"), most or PART_EVENTS
    # Days are counted for long histories only, as most readers have few events a day.
    long = written_copy(events.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > most).select(*keys), "long-readers")
    if long.isEmpty():
        return events.withColumn("part", F.lit(0))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_day")) - F.col("_n")  # one row per reader and day
    parts = written_copy(events.join(long, keys, "left_semi").groupBy(*keys, day).agg(F.count("*").alias("_n"))
                         .select(*keys, "_day", F.floor(before / most).cast("int").alias("part")).where("part > 0"), "history-parts")
    return events.withColumn("_day", day).join(parts, [*keys, "_day"], "left").fillna(0, ["part"]).drop("_day")


def _carried(sums: DataFrame, keys: list[str], values: list[str], last: DataFrame, of: list[str]) -> DataFrame:
    """For each part after the first, the totals of ``values`` in all parts before it."""
    order = Window.partitionBy(*keys, *of).orderBy("part")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = sums.select(*keys, *of, "part", F.lead("part").over(order).alias("_next"), *(F.sum(v).over(upto).alias(v) for v in values))
    return (running.join(last, keys).where(F.col("part") < F.col("_last"))
            .select(*keys, *of, F.explode(F.sequence(F.col("part") + 1, F.coalesce("_next", "_last"))).alias("part"), *values))


def _with_totals(events: DataFrame, keys: list[str]) -> DataFrame:
    """Let every part of a long history begin with the totals of those before it."""
    last = written_copy(events.where("part > 0").groupBy(*keys).agg(F.max("part").alias("_last")), "long-histories")
    if last.isEmpty():
        return events
    known = events.where("asked is null").join(last.select(*keys), keys, "left_semi")
    numbers = _carried(known.groupBy(*keys, "part").agg(*(F.sum(v).alias(v) for v in VALUES)), keys, list(VALUES), last, [])
    entries = known.select(*keys, "part", F.explode(F.arrays_zip("terms", "weights")).alias("e")).groupBy(
        *keys, "part", F.col("e.terms").alias("term")).agg(F.sum("e.weights").alias("weight"))
    vectors = (_carried(entries, keys, ["weight"], last, ["term"]).groupBy(*keys, "part")
               .agg(F.collect_list(F.struct("term", "weight")).alias("v"))
               .select(*keys, "part", F.col("v.term").alias("terms"), F.col("v.weight").alias("weights")))
    carried = [adds(numbers, **{v: v for v in VALUES}), adds(vectors)]
    for part in carried:
        missing = {c: F.lit(None).cast(events.schema[c].dataType) for c in events.columns if c not in part.columns or c == "asked"}
        events = events.unionByName(part.withColumns(missing).withColumn("step", F.lit(-1)))
    return events


def _changes(columns: list[pa.Array], before: tuple | None) -> tuple[np.ndarray, tuple]:
    """Whether each row's values differ from those of the row before it."""
    new = np.zeros(len(columns[0]), bool)
    for column in columns:
        codes = column.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        new[1:] |= codes[1:] != codes[:-1]
    new[0] = tuple(c[0].as_py() for c in columns) != before
    return new, tuple(c[-1].as_py() for c in columns)


def _pass(n_keys: int, n_terms: int, names: list[str]):
    """Go through sorted events; the first ``n_keys`` columns name the history and its part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, before, rows, labels, books = np.zeros(n_terms), None, 0, 0.0, 0
        for batch in batches:
            if not len(batch):
                continue
            new, before = _changes(batch.columns[:n_keys], before)
            asking = batch.column("asked").is_valid()
            terms, weights = batch.column("terms"), batch.column("weights")
            ends = np.cumsum(np.nan_to_num(terms.value_lengths().to_numpy(zero_copy_only=False)).astype(int)).tolist()
            terms, weights, start, answers = terms.flatten().to_numpy(), weights.flatten().to_numpy(), 0, []
            for first, asked, end, n, label, book in zip(new.tolist(), asking.to_pylist(), ends, *(batch.column(v).to_pylist() for v in VALUES)):
                if first:
                    sums[:], rows, labels, books = 0, 0, 0.0, 0
                own, at, start = weights[start:end], terms[start:end], end
                if asked:
                    answers.append((rows, labels, books, float(sums[at] @ own), float(own @ own)))
                else:
                    sums[at] += own
                    rows, labels, books = rows + n, labels + label, books + book
            if answers:
                yield pa.RecordBatch.from_arrays([*batch.column("asked").filter(asking).flatten(), *map(pa.array, zip(*answers))], names)

    return run


def answer_in_order(events: DataFrame, keys: list[str]) -> DataFrame:
    """The columns that each asking event named, with what was known before it.

    ``events`` come from :func:`adds` and :func:`asks` and have ``keys``,
    ``part``, ``time`` and ``step``; they are taken by part, time (null first)
    and step.  They are read several times, so they should come from a written table.  Adds ``n_rows``, ``label_sum``, ``n_books``, ``dot`` (the event's
    vector times the sum of those before it) and ``own`` (times itself).
    """
    size = events.agg(F.max(F.array_max("terms"))).first()[0]
    asked = events.schema["asked"].dataType.fields
    kinds = [T.LongType(), T.DoubleType(), T.LongType(), T.DoubleType(), T.DoubleType()]
    schema = T.StructType([*asked, *(T.StructField(name, kind) for name, kind in zip(ANSWERS, kinds))])
    history = [*keys, "part"]
    return (_with_totals(events, keys).select(*history, "time", "step", *NOTHING).repartition(*history)
            .sortWithinPartitions(*history, F.asc_nulls_first("time"), "step")
            .mapInArrow(_pass(len(history), (size or 0) + 1, schema.names), schema))
