"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

1. Each text becomes the set of its distinct word shingles.  Texts with equal
   sets are one node from here on.
2. One permutation scatters the shingles, a second one, shifted by one place
   per coordinate, gives every coordinate of the signature.  Sets that agree
   on all coordinates of a band share a bucket.
3. Buckets that hang together are a family.  Only members of one family can
   be linked, and their full sets are compared.  Large families are compared
   in blocks, see :func:`_compare_families`.
4. Connected components of the confirmed links are the groups.

A pair at the threshold of 0.8 misses every one of the 32 bands of 5 with a
chance of 3 in a million; a closer pair with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlag.llm.components import connected_components
from readlag.llm.wordhash import as_long, mix, window_hashes, word_runs
from readlag.session import written_copy

BANDS, ROWS = 32, 5
#: Shingles and documents that one block of a family holds, and documents that stand for a large family in each of its blocks.
BLOCK_SHINGLES, BLOCK_DOCUMENTS, HUBS = 120_000, 2000, 64


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles of ``size`` words, A-Z lower-cased.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for run in word_runs(texts, lower=True):
        windows = window_hashes(run.hashes, size)
        for first, stop in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist()):
            if stop - first >= size:
                yield np.unique(windows[first:stop - size + 1])
            else:
                yield window_hashes(run.hashes[first:stop], stop - first) if stop > first else windows[:0]


def _permute(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit values, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates: the least permuted value after shifts by 0, 1, 2, ..."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(scattered), 1024):
        np.minimum(least, _permute(scattered[k:k + 1024, None] + shifts).min(axis=0), out=least)
    return least


def _profiles(size: int):
    """doc_id and text to the size, fingerprint and band keys of each shingle set."""
    salts = np.arange(1, BANDS + 1, dtype=np.uint64)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, keys = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                prints.append((mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)))
                if len(s):
                    rows = signature(s, BANDS * ROWS).astype(np.uint64).reshape(BANDS, ROWS)
                    keys.append(mix(window_rows(rows) + salts))
            prints = np.array(prints, np.uint64).reshape(-1, 2)
            ends = np.concatenate([[0], np.cumsum(np.array(counts, bool) * BANDS)]).astype(np.int32)
            flat = as_long(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(as_long(prints[:, 0].copy())),
                 pa.array(as_long(prints[:, 1].copy())), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return profile


def window_rows(rows: np.ndarray) -> np.ndarray:
    """One hash for each row of values."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = mix(total ^ column)
    return total


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose similarity is ``percent`` or more, as a spanning forest.

    Compares every two sets, by products of 0-1 matrices over the shingles that at least two sets hold.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n < 2:
        return []
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), sizes), counts[column] > 1
    rank = np.cumsum(counts > 1) - 1
    row, column = row[shared], rank[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, (1 << 22) // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    links, new = [], sizes > 0
    for k in range(n):
        if new[k]:
            new[k], reached = False, [k]
            while reached:
                j = reached.pop()
                both = common[j].astype(np.int64)
                fresh = np.flatnonzero((100 * both >= percent * (sizes[j] + sizes - both)) & new)
                new[fresh] = False
                links += [(j, int(i)) for i in fresh]
                reached += fresh.tolist()
    return links


def _link_groups(size: int, percent: int):
    """Rows (group, node, text), those of a group after each other, to the links within each group."""

    def flush(nodes: list[int], texts: list) -> Iterator[tuple[int, int]]:
        nodes, kept = np.unique(np.array(nodes, np.int64), return_index=True)
        sets = list(shingle_sets(pa.array([texts[k] for k in kept], pa.large_string()), size))
        return ((int(nodes[i]), int(nodes[j])) for i, j in linked_pairs(sets, percent))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, texts, out = None, [], [], []
        for batch in batches:
            groups = batch.column(0).to_pylist()
            for g, node, text in zip(groups, batch.column(1).to_pylist(), batch.column(2)):
                if g != group:
                    out += flush(nodes, texts)
                    group, nodes, texts = g, [], []
                nodes.append(node)
                texts.append(text.as_py())
            if len(out) > 10_000:
                yield _link_batch(out)
                out = []
        out += flush(nodes, texts)
        yield _link_batch(out)

    return link


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """rows: family, block, node, text."""
    return (rows.select(F.xxhash64("family", "block").alias("group"), "node", "text")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_link_groups(size, percent), "a long, b long"))


def _blocks() -> Column:
    """How many blocks a group of sets needs, by its shingles and by its documents."""
    return F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS))


def _compare_families(members: DataFrame, size: int, percent: int) -> DataFrame:
    """The confirmed links within families (node, family, n_shingles, centrality, text).

    A family that fits in a block is compared whole.  A larger one is dealt
    over several blocks, and each block also gets the family's most central
    members.  That joins most of the family.  Those still outside its largest
    component are then compared with all members, block by block, so every
    link that could join two components is looked for.
    """
    sizes = members.groupBy("family").agg(_blocks().alias("blocks"))
    large = written_copy(sizes.where("blocks > 1"), "large-families")
    members = members.join(large, "family", "left")
    own = F.when(F.col("blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64("node"), "blocks")).alias("block")
    dealt = members.select("family", own, "node", "text")
    central = (members.where("blocks is not null")
               .groupBy("family", F.pmod(F.xxhash64("node", F.lit(2)), F.lit(HUBS)).alias("slot"))
               .agg(F.max_by("node", "centrality").alias("node")).drop("slot"))
    hubs = (members.where("blocks is not null").join(central, ["family", "node"])
            .select("family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "node", "text"))
    first = written_copy(_links(dealt.union(hubs), size, percent), "family-links")
    if large.isEmpty():
        return first

    inside = members.where("blocks is not null").select("family", "node", "n_shingles")
    joined = written_copy(inside.join(connected_components(first), "node", "left")
                          .select("family", "node", "n_shingles", F.coalesce("component", "node").alias("component")),
                          "family-components")
    main = (joined.groupBy("family", "component").count()
            .groupBy("family").agg(F.max_by("component", "count").alias("component")))
    left = written_copy(joined.join(main, ["family", "component"], "left_anti"), "outside-main-component")
    rest = left.groupBy("family").agg(_blocks().alias("rests"))
    both = members.where("blocks is not null").join(rest, "family")
    pair = lambda i, j: (F.col(i) * F.col("rests") + F.col(j)).alias("block")
    against = (both.withColumn("i", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("rests") - 1))).select("family", pair("i", "j"), "node", "text"))
    outside = (both.join(left.select("family", "node"), ["family", "node"], "left_semi")
               .withColumn("j", F.pmod(F.xxhash64("node", F.lit(1)), "rests"))
               .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("family", pair("i", "j"), "node", "text"))
    second = written_copy(_links(against.union(outside), size, percent), "family-links")
    return first.union(second)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Two documents are linked if their sets share ``percent`` in a hundred of
    their union.  Returns a row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept`` (whether the row has that id).

    A null or blank text has no shingles and is a group of its own.  Rows
    without an id can't be named in a group: they have no ``component_id``
    and are kept.  Repeated rows of one id are one document and fare alike.
    """
    profiles = written_copy(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _profiles(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "shingle-profiles")
    full = profiles.where("doc_id is not null and n_shingles > 0")
    sets = written_copy(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "distinct-sets")

    keys = written_copy(full.join(sets.select("node"), full.doc_id == sets.node, "left_semi")
                        .select(F.col("doc_id").alias("node"), F.explode("bands").alias("key")), "band-keys")
    buckets = written_copy(keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
                           .where("first <> last").drop("last"), "buckets")
    shared = written_copy(keys.join(buckets, "key").groupBy("node", "first").agg(F.sum("n").alias("centrality")), "bucket-mates")
    families = connected_components(shared.select(F.col("node").alias("a"), F.col("first").alias("b")))

    members = (families.withColumnRenamed("component", "family")
               .join(shared.groupBy("node").agg(F.sum("centrality").alias("centrality")), "node")
               .join(full.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    members = written_copy(members.join(texts, "node"), "family-texts")
    groups = connected_components(_compare_families(members, shingle_words, percent))

    labels = written_copy(sets.join(groups, "node", "left")
                          .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")), "set-groups")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (profiles.drop("bands").join(labels, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))))
