"""The books closest to what each reader has read, among those they have never shelved.

The mean cosine of a book to a history is one dot product with the mean of the
history's unit vectors.  Readers and books are cut into blocks of bounded size,
and each task compares one block of readers with one block of books and
returns each reader's best.  So no score but the best leaves its task, and no task
grows with the catalog, the log or a long history.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from readlag.operators.blocks import block_of, compare_blocks, dense, every, flat, grid, lots, width
from readlag.session import written_copy

#: Readers and books that one task compares, and those that it compares at a time.
READERS, BOOKS, READER_LOT, BOOK_LOT = 8192, 65536, 1024, 1024
#: Scores are ranked after rounding, so that the order of additions can't reorder ties.
RANK_DECIMALS = 9


def history_means(history: DataFrame, vectors: DataFrame) -> DataFrame:
    """``user_id`` and the mean vector (``terms``, ``weights``) of each reader's distinct books; a book without a vector counts as zeros."""
    books = written_copy(history.select("user_id", "book_id").distinct(), "reader-books")
    sizes = books.groupBy("user_id").agg(F.count("*").alias("n"))
    sums = (books.join(vectors, "book_id").select("user_id", F.explode(F.arrays_zip("terms", "weights")).alias("v"))
            .groupBy("user_id", F.col("v.terms").alias("term")).agg(F.sum("v.weights").alias("weight")))
    packed = sums.groupBy("user_id").agg(F.collect_list(F.struct("term", "weight")).alias("v"))
    return sizes.join(packed, "user_id", "left").select(
        "user_id", F.col("v.term").alias("terms"), F.transform("v.weight", lambda w: w / F.col("n")).alias("weights"))


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores above minus infinity in each row; of equal ones, the first."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        above, equal = scores > least, scores == least
        chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & (scores > -np.inf))


def _better(best: tuple[np.ndarray, ...], new: tuple[np.ndarray, ...], n: int, k: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The ``k`` best of both per row, and the rounded score that a later book of each row must exceed."""
    row, ranked, ids, scores = (np.concatenate(both) for both in zip(best, new))
    order = np.lexsort((ids, -ranked, row))
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    least = np.full(n, -np.inf)
    least[row[place == k - 1]] = ranked[order][place == k - 1]
    order, row = order[place < k], row[place < k]
    return (row, ranked[order], ids[order], scores[order]), least


def _compare(key: str, kind: pa.DataType, k: int, decimals: int):
    """Finds the best books of one block for a block of askers."""

    def run(askers: pa.Table, books: pa.Table) -> pa.Table:
        books = books.sort_by("book_id")
        ids, size = books["book_id"].to_numpy(), width(books)
        found = [pa.table({key: pa.array([], kind), "book_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        for _, lot in lots(askers, READER_LOT):
            vectors = dense(lot, size)
            shelved, reader = flat(lot["shelved"], np.int64)
            place = np.searchsorted(ids, shelved)
            best, least = (np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64), np.zeros(0)), np.full(len(lot), -np.inf)
            for first, part in lots(books, BOOK_LOT):
                scores = vectors @ dense(part, size).T
                inside = (place >= first) & (place < first + len(part))
                scores[reader[inside], place[inside] - first] = -np.inf
                if first:  # ids ascend, so an equal score no longer counts
                    row, column = np.nonzero(scores > (least + 0.4 * 10.0 ** -decimals)[:, None])
                else:
                    row, column = best_places(np.round(scores, decimals), k)
                if len(row):
                    chosen = scores[row, column]
                    best, least = _better(best, (row, np.round(chosen, decimals), ids[first + column], chosen), len(lot), k)
            found.append(pa.table({key: lot[key].combine_chunks().take(pa.array(best[0])), "book_id": best[2], "score": best[3]}))
        return pa.concat_tables(found)

    return run


def closest_books(askers: DataFrame, books: DataFrame, key: str, k: int, shelved: DataFrame | None = None, decimals: int = RANK_DECIMALS) -> DataFrame:
    """The ``k`` ``books`` with the highest dot product for each of ``askers``, without those that the asker has ``shelved``.

    ``askers`` (by ``key``) and ``books`` (by ``book_id``) have one row per vector
    with ``terms`` and ``weights``, null for zeros.  Returns ``key``, ``rank`` from 1,
    ``book_id`` and ``score``; scores equal in ``decimals`` go by ``book_id``, and
    scores of 0 are ranked too.
    """
    blocks, slices = grid(books, askers.count(), books.count(), READERS, BOOKS)
    books = written_copy(books.withColumn("slice", block_of("book_id", slices)), "catalog-slices")
    asking = askers.withColumn("block", block_of(key, blocks)).withColumn("slice", every(slices))
    if shelved is None:
        asking = asking.withColumn("shelved", F.lit(None).cast("array<bigint>"))
    else:
        known = (shelved.select(key, "book_id").distinct().join(books.select("book_id", "slice"), "book_id")
                 .groupBy(key, "slice").agg(F.collect_list("book_id").alias("shelved")))
        asking = asking.join(known, [key, "slice"], "left")
    kind = askers.schema[key].dataType
    best = compare_blocks(asking, books, blocks, slices, _compare(key, to_arrow_type(kind), k, decimals), f"{key} {kind.simpleString()}, book_id long, score double")
    order = Window.partitionBy(key).orderBy(F.round("score", decimals).desc(), "book_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "book_id", "score")


def closest_unshelved(history: DataFrame, shelved: DataFrame, catalog: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` books of ``catalog`` with the highest mean cosine to each reader's ``history``, without those they have ``shelved``.

    ``history`` and ``shelved`` hold ``user_id`` and ``book_id``, repeats
    allowed; ``vectors`` are unit vectors as
    :func:`readlag.operators.histories.pack_vectors` returns them.  Returns ``user_id``,
    ``rank`` from 1, ``book_id`` and ``score``; equal scores go by ``book_id``, and scores
    of 0 are ranked too.
    """
    readers = written_copy(history_means(history, vectors), "reader-means")
    return closest_books(readers, catalog.select("book_id").join(vectors, "book_id", "left"), "user_id", k, shelved)
