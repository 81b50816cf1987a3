"""Near-duplicate embeddings by rotated binary codes with corrected estimates.

1. Unit vectors are turned by random rotations.  The signs of the turned
   coordinates are a vector's binary code, and bands of signs deal the vectors
   into buckets.  A pair at a cosine of 0.95 shares a bucket with a chance of
   0.9998, a closer one with more.
2. A code says how far its vector lies from it.  With that factor the
   product of a vector and a code is an unbiased estimate of the cosine, with
   a known spread.  Pairs whose upper bound misses the threshold are done.
3. All others are computed again in double precision.

Equal vectors are one vector with a number of copies, so a group of any size costs no
more than one.  Bucket keys grow with the table, and with them the number of bands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.llm.components import connected_components
from readlag.session import written_copy

#: The fewest bands, and the share of pairs at the threshold that may miss every common bucket.
BANDS, MISSED = 56, 2e-4
#: Vectors of a bucket that are compared together; larger buckets are dealt over several tasks.
BLOCK = 1024
#: Buckets of up to ``SMALL`` vectors are compared together, in lots of about ``LOT`` rows.
SMALL, LOT = 32, 16_384
#: Standard deviations of the estimate's error that a bound allows for.
SPREADS = 5.0


@cache
def rotation(width: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([7, seed]).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def band_count(bits: int, least: float) -> int:
    """How many bands of ``bits`` signs find the pairs with a cosine of ``least``."""
    shared = (1 - np.arccos(min(least, 1.0)) / np.pi)**bits
    return max(BANDS, int(np.ceil(np.log(MISSED) / np.log1p(-shared)))) if shared < 1 else BANDS


def band_keys(unit: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """For each vector and band, the signs of ``bits`` turned coordinates; each rotation serves as many bands as it has bits for."""
    width = unit.shape[1]
    per, keys = max(1, width // bits), []
    while len(keys) < bands:
        rows = [rotation(width, len(keys) * 100 + k) for k in range(-(-bits * per // width))]
        signs = np.concatenate([unit @ r for r in rows], axis=1) > 0
        keys += [signs[:, k * bits:(k + 1) * bits] @ (1 << np.arange(bits)) for k in range(per)]
    return np.column_stack(keys[:bands])


class Coded:
    """Unit vectors with their turned coordinates, the signs of those, and how well the signs stand for each vector."""

    def __init__(self, unit: np.ndarray, factor: np.ndarray):
        self.unit, self.factor = unit, factor.astype(np.float32)
        self.turned = (unit @ rotation(unit.shape[1], 0)).astype(np.float32)
        self.signs = np.where(self.turned > 0, np.float32(1), np.float32(-1))

    def close(self, a: np.ndarray, b: np.ndarray, products: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of the pairs (a, b) with a cosine of ``least`` or more, given the products of vectors ``a`` and codes ``b``."""
        width, factor = self.unit.shape[1], self.factor[b]
        spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / np.sqrt(max(1, width - 1))
        at = np.nonzero(products / np.sqrt(width) / factor + SPREADS * spread + 1e-5 >= least)
        a, b = np.broadcast_to(a, products.shape)[at], np.broadcast_to(b, products.shape)[at]
        exact = _products(self.unit, self.unit, a, b)
        return a[exact >= least], b[exact >= least]

    def across(self, first: range, second: range, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Close pairs of a vector in ``first`` and one in ``second``."""
        b = np.arange(second.start, second.stop)
        for k in range(first.start, first.stop, 256):
            a = np.arange(k, min(k + 256, first.stop))
            yield self.close(a[:, None], b[None, :], self.turned[a] @ self.signs[second.start:second.stop].T, least)

    def within(self, bucket: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Close pairs within each bucket, the vectors being sorted by bucket; small buckets are compared together."""
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        sizes = np.diff(np.append(starts, len(bucket)))
        for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            for a, b in self.across(range(start, start + size), range(start, start + size), least):
                yield a[a < b], b[a < b]
        after = np.repeat(np.where(sizes > SMALL, 0, starts + sizes), sizes) - np.arange(len(bucket))  # rows left in the bucket, itself included
        for step in range(1, SMALL):
            a = np.flatnonzero(after > step)
            if not len(a):
                break
            yield self.close(a, a + step, _products(self.turned, self.signs, a, a + step), least)


def _products(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot products of rows ``a`` of ``x`` and rows ``b`` of ``y``."""
    return np.concatenate([np.einsum("ij,ij->i", x[a[k:k + 65536]], y[b[k:k + 65536]]) for k in range(0, len(a), 65536)] or [np.zeros(0)])


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _deal(bits: int, bands: int, width: int, key: type):
    """Vectors with the factor of their code and their buckets, one per band."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                unit = _unit(_matrix(part.column(1), width))
                factor = np.abs(unit @ rotation(width, 0)).sum(axis=1) / np.sqrt(width)
                keys = (band_keys(unit, bits, bands) * bands + np.arange(bands)).astype(key)
                ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(factor.astype(np.float32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                    ["vec_id", "embedding", "copies", "factor", "buckets"])

    return deal


def _compare(least: float, bands: int, width: int):
    """A lot of buckets, or two blocks of one, to the number of links of each vector, and links that join them."""

    def compare(table: pa.Table) -> pa.Table:
        ids, side, bucket = (table[c].to_numpy() for c in ("vec_id", "side", "bucket"))
        order = np.lexsort((ids, bucket, side))
        ids, bucket, n = ids[order], bucket[order], len(ids)
        coded = Coded(_unit(_matrix(table["embedding"], width))[order], table["factor"].to_numpy()[order])
        dealt, copies = _matrix(table["buckets"], bands)[order], table["copies"].to_numpy()[order]
        cut = int((side == 0).sum())
        found = coded.within(bucket, least) if cut == n else coded.across(range(cut), range(cut, n), least)
        links, near = np.zeros(n, np.int64), [(np.zeros(0, int),) * 2]
        for a, b in found:
            first = (dealt[a] == dealt[b]).argmax(axis=1)  # the first band that has the pair counts it
            new = first == bucket[a] % bands
            a, b = a[new], b[new]
            near.append((a, b))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
        # each vector keeps a link to the smallest one of its bucket that links lead to
        tree = _forest(n, *(np.concatenate(x) for x in zip(*near)))
        kept = np.flatnonzero(links)
        return pa.table({"vec_id": ids[kept], "links": links[kept], "joined": ids[tree[kept]]})

    return compare


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` vectors, the first one that the links (a, b) lead to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new[root]]
        if (new == root).all():
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns a row per row of ``vectors``:
    ``vec_id``, ``n_links`` (others linked directly), ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether the row has it).

    Vectors that are null, empty or all zero, or that hold a null, NaN or
    infinite number, link with nothing.  Vectors are compared with those of
    the same length.  Rows without an id are kept, without a component.
    Repeated rows of one id are one vector.
    """
    whole = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(
        "embedding", lambda x: x != 0)
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    sound = vectors.where(whole).select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("embedding"))
    named = written_copy(sound.dropDuplicates(["vec_id"]), "sound-vectors")
    lengths = named.groupBy(F.size("embedding").alias("width")).count().where("count > 1").orderBy("width").collect()
    plain = vectors.select(F.col("vec_id").cast("long"))
    if not lengths:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    dealt = [(_dealt(named.where(F.size("embedding") == width), width, rows, kind, least), width, band_count(_bits(rows), least)) for width, rows in lengths]
    found = reduce(DataFrame.union, (_links(codes, width, bands, least) for codes, width, bands in dealt))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    linked = written_copy(counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").withColumnRenamed("vec_id", "node"), "vector-groups")
    merged = reduce(DataFrame.union, (codes.where("copies > 1").select(F.col("vec_id").alias("node"), "embedding", "copies") for codes, _, _ in dealt))
    members = written_copy(named.join(merged, "embedding").select("vec_id", "node", "copies"), "equal-vectors")
    return (plain.join(members, "vec_id", "left").withColumn("node", F.coalesce("node", "vec_id")).join(linked, "node", "left")
            .select("vec_id", (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("vec_id").isNull() | (F.col("vec_id") == F.col("component_id"))))


def _bits(rows: int) -> int:
    """How many signs make a bucket key, so that buckets stay small however many vectors there are."""
    return max(8, rows.bit_length() + 2)


def _dealt(vectors: DataFrame, width: int, rows: int, kind: str, least: float) -> DataFrame:
    """Each different vector under its smallest id, with the number of its ``copies``, its factor and its buckets."""
    bits = _bits(rows)
    bands = band_count(bits, least)
    name, key = ("int", np.int32) if bands << bits < 1 << 31 else ("long", np.int64)
    return written_copy(vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).select("vec_id", "embedding", "copies")
                        .mapInArrow(_deal(bits, bands, width, key), f"vec_id long, embedding {kind}, copies long, factor float, buckets array<{name}>"), "vector-codes")


def _links(dealt: DataFrame, width: int, bands: int, least: float) -> DataFrame:
    """The number of links of each vector to others, copies counted, and links that join them."""
    places = written_copy(dealt.select("vec_id", F.explode("buckets").alias("bucket")), "vector-buckets")
    sizes = written_copy(places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
                         .withColumn("blocks", F.ceil(F.col("n") / BLOCK)), "bucket-sizes")
    lots = (sizes.where("blocks = 1").agg(F.sum("n")).first()[0] or 0) // LOT + 1
    own = places.join(sizes, "bucket").join(dealt, "vec_id").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    # Each block meets itself and every other block once; buckets of one block share lots, which are numbered below zero.
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    lot = F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("bucket"), F.lit(lots))).otherwise(F.col("bucket"))
    pairs = met.select(lot.alias("lot"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       (F.col("block") > F.col("other")).cast("int").alias("side"), "bucket", "vec_id", "embedding", "copies", "factor", "buckets")
    return written_copy(pairs.groupBy("lot", "i", "j").applyInArrow(_compare(least, bands, width), "vec_id long, links long, joined long"), "vector-links")
