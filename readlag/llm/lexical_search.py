"""The documents that match a text best by their words, found exactly with ball trees.

A document is a sparse vector with a saturating weight for each term, and a
search is the sum of its terms' rarities times those weights: an inner product.
Every task builds ball trees over its documents.  A node knows the centre of
its documents and their greatest distance from it, which bounds the inner
product of all of them; the bound allows for rounding errors.  A search opens
the most promising node first and stops when no node can beat what it has
found.  Scores are computed in whole numbers in the leaves, so the result is
the same as if all documents had been scored.

Searches go to the tasks in blocks of bounded size, each with a pass over the
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from readlag.llm.wordhash import ASCII_LOWER, as_long, recoded, word_runs
from readlag.session import written_copy

#: Terms are runs of letters, digits and all characters beyond ASCII, with A-Z lower-cased.
TERM_BYTES = np.where([chr(b).isalnum() or b > 0x7F for b in range(256)], ASCII_LOWER, 0x20).astype(np.uint8)
#: Searches and different terms that go to the tasks at a time.
BLOCK_ITEMS, BLOCK_TERMS = 1 << 10, 1 << 16
#: Documents and terms in them that a tree holds, and documents in a leaf.
TREE_ROWS, TREE_TERMS, LEAF_ROWS = 1 << 14, 1 << 21, 1 << 7
#: Documents that a task searches.
TASK_ROWS = 1 << 12
#: Allowance for rounding errors, far above those of sums in double precision.
SLACK = 1e-9


class Block(NamedTuple):
    """Searches, each with its id and the places of its terms in ``terms`` (sorted hashes)."""

    ids: list[int | None]
    places: list[np.ndarray]
    terms: np.ndarray


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in word_runs(recoded(batch.column(1), TERM_BYTES), lower=False):
            rows = len(run.bounds) - 1
            terms = [as_long(np.unique(run.hashes[a:b])) for a, b in zip(run.bounds, run.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(run.first, rows), pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])


def _blocks(items: DataFrame) -> Iterator[Block]:
    """All searches that have terms, in blocks that the driver holds one at a time."""
    rows = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_distinct_terms, "item_id long, terms array<long>").where("size(terms) > 0")

    def block(held: list[Row]) -> Block:
        hashes = [np.array(r.terms, np.int64).view(np.uint64) for r in held]
        terms = np.unique(np.concatenate(hashes))
        return Block([r.item_id for r in held], [np.searchsorted(terms, h) for h in hashes], terms)

    held, size = [], 0
    for row in rows.toLocalIterator():
        if held and (len(held) == BLOCK_ITEMS or size + len(row.terms) > BLOCK_TERMS):
            yield block(held)
            held, size = [], 0
        held.append(row)
        size += len(row.terms)
    if held:
        yield block(held)


def _find_terms(shared):
    """Each document's number of terms, and which of the block's terms it holds how often."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for run in word_runs(recoded(batch.column(1), TERM_BYTES), lower=False):
                rows = len(run.bounds) - 1
                at = np.minimum(np.searchsorted(terms, run.hashes), len(terms) - 1)
                hit = terms[at] == run.hashes
                owner = np.repeat(np.arange(rows), np.diff(run.bounds))
                found, often = np.unique(owner[hit] * len(terms) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(rows + 1) * len(terms)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, rows), pa.array(np.diff(run.bounds)),
                     pa.ListArray.from_arrays(ends, pa.array((found % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(often))], ["doc_id", "n", "terms", "often"])

    return find


class Best:
    """The highest-scoring documents so far; of equal ones those with smaller ids, and those without an id last."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.scores, self.missing, self.ids = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, missing: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.least
        if not near.any():
            return
        scores, missing, ids = (np.concatenate([a, b[near]]) for a, b in ((self.scores, scores), (self.missing, missing), (self.ids, ids)))
        order = np.lexsort((ids, missing, -scores))[:self.most]
        self.scores, self.missing, self.ids = scores[order], missing[order], ids[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


class BallTree:
    """A balanced tree over sparse vectors; node k has the children 2k and 2k + 1."""

    def __init__(self, ids: np.ndarray, missing: np.ndarray, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray):
        """Row ``rows[j]`` has ``values[j]`` at ``terms[j]``; ``weights`` are the rarities of all terms.

        Both sides of the inner product take the square root of the weight, so that frequent terms don't widen the balls.
        """
        self.weights, self.roots = weights, np.sqrt(weights)
        self.used, terms = np.unique(terms, return_inverse=True)
        width, n, size = max(1, len(self.used)), len(ids), values * self.roots[self.used][terms]
        depth = max(0, math.ceil(math.log2(max(1, n) / LEAF_ROWS)))
        self.leaves = 1 << depth
        self.centres, self.radii = np.zeros((2 * self.leaves, width)), np.zeros(2 * self.leaves)
        squares = np.bincount(rows, size**2, n)
        dot = lambda points, node: np.bincount(rows, size * points[node[rows], terms], n)
        place = np.zeros(n, np.int64)
        for level in range(depth + 1):
            nodes = 1 << level
            counts = np.maximum(1, np.bincount(place, minlength=nodes))
            centres = np.bincount(place[rows] * width + terms, size, nodes * width).reshape(nodes, width) / counts[:, None]
            norms = (centres**2).sum(axis=1)[place]
            away = np.maximum(0, squares + norms - 2 * dot(centres, place)) + SLACK * (squares + norms)
            radii = np.zeros(nodes)
            np.maximum.at(radii, place, np.sqrt(away))
            self.centres[nodes:2 * nodes], self.radii[nodes:2 * nodes] = centres, radii
            if level < depth:
                place = self._halves(place, nodes, away, squares, rows, terms, size, dot, width)
        order = np.argsort(place, kind="stable")
        self.ids, self.missing = ids[order], missing[order]
        self.bounds = np.searchsorted(place[order], np.arange(self.leaves + 1))
        at = np.empty(n, np.int64)
        at[order] = np.arange(n)
        key = place[rows] * width + terms
        order = np.argsort(key, kind="stable")
        self.keys, self.values, self.at = key[order], values[order], at[rows[order]]

    @staticmethod
    def _halves(place, nodes, away, squares, rows, terms, size, dot, width) -> np.ndarray:
        """Divide every node between two far documents: one far from the centre, and one far from the first."""

        def furthest(distance: np.ndarray) -> np.ndarray:
            order = np.lexsort((distance, place))
            last = np.searchsorted(place[order], np.arange(nodes), "right") - 1
            chosen = np.full(len(place), -1)
            chosen[order[last]] = place[order[last]]
            points, own = np.zeros((nodes, width)), chosen[rows] >= 0
            points[chosen[rows[own]], terms[own]] = size[own]
            return points

        first = furthest(away)
        second = furthest(squares - 2 * dot(first, place))
        order = np.lexsort((dot(first - second, place), place))
        starts = np.searchsorted(place[order], np.arange(nodes + 1))
        upper = np.arange(len(place)) - starts[place[order]] >= (np.diff(starts)[place[order]] + 1) // 2
        halves = np.empty_like(place)
        halves[order] = 2 * place[order] + upper
        return halves

    def search(self, terms: np.ndarray, best: Best) -> None:
        """Add the documents that belong to the best for a search with these terms."""
        at = np.minimum(np.searchsorted(self.used, terms), len(self.used) - 1) if len(self.used) else terms[:0]
        known = self.used[at] == terms[:len(at)]
        at, weights, roots = at[known], self.weights[terms[known]], self.roots[terms[known]]
        if not len(at):
            return
        most = (self.centres[:, at] @ roots + math.sqrt(weights.sum()) * self.radii) * (1 + SLACK) + 1
        waiting = [(-most[1], 1)]
        while waiting:
            bound, node = heappop(waiting)
            if -bound < best.least:
                return
            if node < self.leaves:
                for child in (2 * node, 2 * node + 1):
                    heappush(waiting, (-most[child], child))
            else:
                self._score(node - self.leaves, at, weights, best)

    def _score(self, leaf: int, at: np.ndarray, weights: np.ndarray, best: Best) -> None:
        keys = leaf * max(1, len(self.used)) + at
        starts, ends = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
        n = ends - starts
        found = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
        a, b = self.bounds[leaf], self.bounds[leaf + 1]
        scores = np.zeros(b - a, np.int64)
        np.add.at(scores, self.at[found] - a, np.repeat(weights, n) * self.values[found])
        best.add(scores, self.missing[a:b], self.ids[a:b])


def _trees(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, total: int) -> Iterator[BallTree]:
    """Trees over all documents of a task that hold any of the terms."""
    held, rows, size = [], 0, 0

    def tree() -> BallTree:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, n = table["doc_id"].combine_chunks(), table["n"].to_numpy()
        terms, often = (table[c].combine_chunks() for c in ("terms", "often"))
        lengths = terms.value_lengths().to_numpy()
        terms, often = terms.flatten().to_numpy(), often.flatten().to_numpy()
        length = np.repeat(100 - 90 + 90 * n * documents // total, lengths)
        values = 1_000_000_000 * often // (1000 * often + 8 * length)
        return BallTree(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(False), np.repeat(np.arange(len(n)), lengths), terms, values, weights)

    for batch in batches:
        for first in range(0, len(batch), 1000):
            held.append(batch.slice(first, 1000))
            rows += len(held[-1])
            size += len(held[-1].column("terms").flatten())
            if rows >= TREE_ROWS or size >= TREE_TERMS:
                yield tree()
                held, rows, size = [], 0, 0
    if held:
        yield tree()


def _search_block(docs: DataFrame, block: Block, most: int) -> DataFrame:
    spark = docs.sparkSession
    found = written_copy(docs.mapInArrow(_find_terms(spark.sparkContext.broadcast(block.terms)),
                                         "doc_id long, n long, terms array<int>, often array<long>"), "found-terms")
    documents, total = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(block.terms), np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((block.ids, block.places, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, places, weights = shared.value
        best = [Best(most) for _ in ids]
        for tree in _trees(batches, weights, documents, total):
            for terms, own in zip(places, best):
                tree.search(terms, own)
        for k, (item_id, own) in enumerate(zip(ids, best)):
            n = len(own.ids)
            yield pa.RecordBatch.from_arrays([pa.array([k] * n, pa.int32()), pa.array([item_id] * n, pa.int64()),
                                              pa.array(own.ids, mask=own.missing), pa.array(own.scores)], ["item", "item_id", "doc_id", "score"])

    # The table of found terms is small beside the texts, so it would be read by few tasks.
    matches = found.where("size(terms) > 0").repartition(documents // TASK_ROWS + 1).mapInArrow(search, "item int, item_id long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def best_matches(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that score highest for each item, all if fewer match.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are ignored.  Returns ``item_id``, ``rank`` (from
    1), ``doc_id`` and ``score``; equal scores are ranked by ``doc_id``, those
    without one last.  Scores are above 0.  With N documents that have terms
    and L terms in them, a term held by df documents has the weight
    floor(1000 ln((2N + 2) / (2df + 1))), and adds weight times
    10^9 tf div (1000 tf + 8m), where m is 10 plus 90 times the document's
    length relative to the mean.

    Repeated rows count and are listed as often as they occur, and each row of
    ``items`` is a search of its own.  Null and empty texts match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        result = result.union(_search_block(docs, block, most))
    return result
