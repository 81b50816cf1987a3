"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best-fit: the longest piece goes first, into the open
sequence that it fills best.  If none has room, a new one is opened at the
length that costs least per token still to be placed.  At the end each
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readlag.session import written_copy

#: Permitted lengths in tokens, and pieces that are packed together.
LENGTHS, LOT_PIECES = (512, 1024, 2048, 4096), 1000


def attention_cost(length: int) -> float:
    """Relative time to train on a sequence: a part per token, a part per pair of tokens, and a fixed part."""
    return length * (1 + length / 16_384) + 64


def best_fit(pieces: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float] = attention_cost) -> list[tuple[int, int, int]]:
    """Place pieces (tokens each, none above the greatest length).

    Returns for each piece its sequence, its offset there and the sequence's length.
    """
    lengths, left = sorted(lengths), sum(pieces)
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence, in order
    filled: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(pieces)
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k], k)):
        size = pieces[k]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left))
            number = len(filled)
            filled.append(0)
        placed[k] = number, filled[number]
        filled[number] += size
        left -= size
        if free > size:
            insort(room, (free - size, number))
    final = [next(n for n in lengths if n >= f) for f in filled]
    return [(number, offset, final[number]) for number, offset in placed]


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words of each text, divided at spaces and at ``\\t \\n \\v \\f \\r``; null counts as empty."""
    return texts.map(lambda t: len(t.encode().split()) if t else 0).astype("int64")


def pack_documents(docs: DataFrame, tokens: Column | None = None, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Assign every token of every document to a place in a training sequence.

    ``docs`` needs ``doc_id``, and ``text`` unless ``tokens`` gives the number
    of tokens; by default that is the words and one end mark.  Documents above
    the greatest length are cut into pieces of that length and a rest.

    Returns a row per piece: ``doc_id``, ``piece``, ``first_token`` and
    ``n_tokens`` (its part of the document), ``sequence_id``, ``offset`` (its
    place in the sequence) and ``sequence_length``.  A null or empty text is
    its end mark alone; a document with null or no tokens has no piece.  Rows
    without an id and repeated rows are packed like all others.

    Pieces are dealt by hash into lots of about a thousand, packed side by
    side.  Only each lot's last few sequences are less than full.
    """
    tokens = word_count("text") + 1 if tokens is None else tokens
    longest = max(lengths)
    sized = written_copy(docs.select("doc_id", tokens.cast("long").alias("tokens")), "token-counts").where("tokens > 0")
    pieces = (sized.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("tokens") - 1) / longest))).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * longest).alias("first_token"),
                      F.least(F.lit(longest), F.col("tokens") - F.col("piece") * longest).alias("n_tokens")))
    total = sized.agg(F.sum(F.floor((F.col("tokens") - 1) / longest) + 1)).first()[0] or 0
    lots = max(1, total // LOT_PIECES)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("n_tokens", "ascending")])
        number, offset, length = zip(*best_fit(table["n_tokens"].to_pylist(), lengths))
        lot = table["lot"][0].as_py()
        ids = pa.array([(lot << 32) + n for n in number], pa.int64())
        return (table.drop_columns(["lot"]).append_column("sequence_id", ids)
                .append_column("offset", pa.array(offset, pa.int64())).append_column("sequence_length", pa.array(length, pa.int64())))

    return (pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots))).groupBy("lot")
            .applyInArrow(pack, f"doc_id {dict(docs.dtypes)['doc_id']}, piece long, first_token long, n_tokens long, "
                                "sequence_id long, offset long, sequence_length long"))
