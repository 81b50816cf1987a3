"""Toxic documents, found by a chain of linear classifiers.

The categories are predicted one after the other, and the probabilities of
the earlier ones are inputs of the later models.  While a later model learns,
those inputs are out-of-fold predictions, so it sees them as unsure as they
will be on new documents.

A document's features are the words and word beginnings that it holds, with
those kept that tell a category apart in the labelled sample.  Beginnings
catch inflected forms that the sample lacks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
BEGINNINGS = (4, 5, 6)
FOLDS, STEPS, PENALTY = 4, 200, 1e-4


def word_features(word: str) -> list[str]:
    """A word without the marks around it, its beginnings, and marks that come in a row."""
    bare = word.strip(PUNCTUATION).lower()
    marks = word[len(word.rstrip(PUNCTUATION)):]
    return [bare, *(f"{bare[:n]}~" for n in BEGINNINGS if len(bare) > n)] * bool(bare) + [marks] * (len(marks) > 1)


class _Known(dict):
    """Words to the places of their kept features."""

    def __init__(self, places: dict[str, int]):
        self.places = places

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 500_000:
            self.clear()
        found = tuple(self.places[f] for f in word_features(word) if f in self.places)
        if len(word) < 100:
            self[word] = found
        return found


def _places_in(known: _Known, text: str | None) -> list[int]:
    return sorted({p for found in map(known.__getitem__, set((text or "").split())) for p in found})


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and categories to the number of documents with each feature, and with each feature and category."""
    for batch in batches:
        counts: Counter = Counter()
        texts, *labels = (c.to_pylist() for c in batch.columns)
        for text, *marks in zip(texts, *labels):
            own = {f for w in set((text or "").split()) for f in word_features(w)}
            for k in [0, *(k for k, m in enumerate(marks, 1) if m)]:
                counts.update((f, k) for f in own)
        features, kinds = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()), pa.array(kinds, pa.int32()),
                                          pa.array(counts.values(), pa.int64())], ["feature", "category", "n"])


def _telling_features(sample: DataFrame, categories: list[str], most: int) -> list[str]:
    """For each category, the ``most`` features whose presence tells it apart best, by log-likelihood ratio."""
    counts = sample.select("text", *categories).mapInArrow(_count_features, "feature string, category int, n long")
    totals = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    table = counts.groupBy("feature").agg(*(F.sum(F.when(F.col("category") == k, F.col("n")).otherwise(0)).cast("double").alias(f"c{k}")
                                            for k in range(len(categories) + 1))).where("c0 > 2")
    found: dict[str, None] = {}
    part = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / of)).otherwise(0.0) if isinstance(n, str) else F.when(n > 0, n * F.log(n / of)).otherwise(0.0)
    for k, c in enumerate(categories, 1):
        positive = float(totals[c] or 0)
        if not 0 < positive < totals["n"]:
            continue
        share = positive / totals["n"]
        with_it, without = F.col(f"c{k}"), F.col("c0") - F.col(f"c{k}")
        score = 2 * (part(with_it, F.col("c0") * share) + part(without, F.col("c0") * (1 - share)))
        best = table.select("feature", score.alias("score")).where("score > 12").orderBy(F.desc("score"), "feature").limit(most)
        found |= dict.fromkeys(r.feature for r in best.collect())
    return list(found)


class LinearModel:
    """Logistic regression on 0-1 features and a few numbers."""

    def __init__(self, rows: np.ndarray, places: np.ndarray, numbers: np.ndarray, target: np.ndarray, width: int):
        """``rows`` and ``places`` name the features that are present; fitted by Adam on all rows."""
        n = len(target)
        self.weights, self.slopes = np.zeros(width), np.zeros(numbers.shape[1])
        rate = np.clip(target.mean() if n else 0, 1e-4, 1 - 1e-4)
        self.bias = float(np.log(rate / (1 - rate)))
        if n == 0 or target.min() == target.max():
            return
        first = second = np.zeros(width + len(self.slopes) + 1)
        for step in range(1, STEPS + 1):
            off = self.predict(rows, places, numbers) - target
            slope = np.concatenate([np.bincount(places, off[rows], width) / n + PENALTY * self.weights, off @ numbers / n, [off.mean()]])
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            move = 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9) * (1 - step / (STEPS + 1))
            self.weights -= move[:width]
            self.slopes -= move[width:-1]
            self.bias -= move[-1]

    def predict(self, rows: np.ndarray, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        total = np.bincount(rows, self.weights[places], len(numbers)) + numbers @ self.slopes + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


class ClassifierChain:
    """One :class:`LinearModel` per category, each fed with the probabilities of those before it."""

    def __init__(self, features: list[str], categories: list[str]):
        self.places, self.categories = {f: k for k, f in enumerate(features)}, categories
        self.models: list[LinearModel] = []

    def fit(self, present: list[list[int]], labels: np.ndarray) -> ClassifierChain:
        rows, places = self._sparse(present)
        earlier, width = np.zeros((len(present), 0)), len(self.places)
        fold = np.arange(len(present)) % FOLDS
        for target in labels.T:
            self.models.append(LinearModel(rows, places, earlier, target, width))
            unseen = np.zeros(len(present))
            for k in range(FOLDS):
                inside, out = fold[rows] != k, fold != k
                renumber = np.cumsum(out) - 1
                model = LinearModel(renumber[rows[inside]], places[inside], earlier[out], target[out], width)
                unseen[~out] = model.predict(rows, places, earlier)[~out]
            earlier = np.column_stack([earlier, unseen])
        return self

    def predict(self, present: list[list[int]]) -> np.ndarray:
        """A probability for each document and category."""
        rows, places = self._sparse(present)
        found = np.zeros((len(present), 0))
        for model in self.models:
            found = np.column_stack([found, model.predict(rows, places, found)])
        return found

    @staticmethod
    def _sparse(present: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(present)), [len(p) for p in present]), np.array([i for p in present for i in p], np.int64)


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 10_000, features: int = 2_000) -> ClassifierChain:
    """Learn the chain from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and a 0-1 column for each of ``categories``, in
    the order of the chain; a null counts as 0.  The sample and the
    ``features`` kept per category are all that reaches the driver.
    """
    chosen = (labels.where("doc_id is not null").select("doc_id", *(F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in categories))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    chain = ClassifierChain(_telling_features(sample, categories, features), categories)
    places = chain.places

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(places)
        for batch in batches:
            found = [_places_in(known, t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32())), *batch.columns[2:]],
                                             ["doc_id", "present", *categories])

    rows = sample.select("doc_id", "text", *categories).mapInArrow(
        present, "doc_id long, present array<int>" + "".join(f", `{c}` int" for c in categories)).collect()
    rows.sort(key=lambda r: (r.doc_id, r.present))
    return chain.fit([r.present for r in rows], np.array([r[2:] for r in rows], float).reshape(-1, len(categories)))


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """``docs`` with a probability ``p_<category>`` for each category of the chain.

    All other columns stay as they are.  A null or empty text has no features
    and gets the chain's base rates.
    """
    names = [f"p_{c}" for c in chain.categories]
    kept = [c for c in docs.columns if c not in names]
    at = kept.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(chain.places)
        for batch in batches:
            found = chain.predict([_places_in(known, t) for t in batch.column(at).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.T.copy())], [*kept, *names])

    docs = docs.select(*kept)
    added = [T.StructField(name, T.DoubleType()) for name in names]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))
