"""Distributed inference with models supplied by the caller.

``make_model`` is called once per Python worker and returns a function
from a NumPy batch to a NumPy batch; Spark feeds it Arrow batches through
``predict_batch_udf``.  The model must score each row independently of
the others in its batch.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def embed_documents(docs: DataFrame, make_encoder: Callable, dim: int, key: str = "book_id",
                    text: str = "description", batch_size: int = 256) -> DataFrame:
    """One embedding per document; a null text is encoded as ``""``."""
    encode = predict_batch_udf(make_encoder, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size)
    return docs.select(key, encode(F.coalesce(F.col(text), F.lit(""))).alias("embedding"))


def score_sequences(sequences: DataFrame, make_model: Callable, length: int = 200,
                    key: str = "book_id", batch_size: int = 1024) -> DataFrame:
    """Apply a sequence model to every distinct ``encoded`` row, keyed by ``key``."""
    predict = predict_batch_udf(make_model, return_type=T.DoubleType(), batch_size=batch_size,
                                input_tensor_shapes=[[length], [1]])
    distinct = sequences.select(key, "encoded", "encoded_length").dropDuplicates([key])
    return distinct.select(key, predict(F.col("encoded"), F.array(F.col("encoded_length")))
                           .alias("prediction"))


def hashing_encoder_factory(dim: int = 64, seed: int = 11) -> Callable:
    """A small deterministic sentence encoder: hashed word counts, unit length.

    It stands in for a learned encoder; any callable with the same shape
    can be passed instead.
    """
    def make():
        import re
        import zlib
        word = re.compile(r"\w\w+")

        def encode(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float32)
            for i, t in enumerate(texts):
                for w in word.findall(str(t).lower()):
                    h = zlib.crc32(f"{seed}:{w}".encode())
                    out[i, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
                n = np.linalg.norm(out[i])
                if n > 0:
                    out[i] /= n
            return out
        return encode
    return make


def bag_of_ids_model_factory(weights: np.ndarray, bias: float) -> Callable:
    """A sequence model: mean of per-id weights over the true length, plus a bias.

    ``weights`` is indexed by token id modulo its length, so its size need not
    grow with the vocabulary; padding and unknown words (ids 0 and 1) weigh
    0.  It scores each row on its own, whatever the batch size.
    """
    w = np.asarray(weights, dtype=np.float64)

    def make():
        def predict(encoded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            ids = encoded.astype(np.int64)
            n = lengths.reshape(-1).astype(np.int64)
            mask = np.arange(ids.shape[1])[None, :] < n[:, None]
            vals = np.where(mask & (ids > 1), w[ids % len(w)], 0.0)
            return bias + vals.sum(axis=1) / np.maximum(n, 1)
        return predict
    return make


# Ship this module's functions to Python workers by value, so workers need
# not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
