"""Tells the language of every word of a text, and of the text as a whole.

The model is a linear-chain conditional random field.  A word's features are
its three-byte n-grams, its first and last four bytes, and its entry in a
lexicon of words seen in training; learned transitions say how likely the
language is to change from one word to the next.  Forward and backward
messages along the text give each word a chance for every language, so a text
that switches between languages is divided where it does.

Documents carry one language each, so the training sequences are spliced from
stretches of several documents: that is what the transitions are learnt from.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlag.llm.wordhash import Run, mix, recoded, word_runs

#: Words are runs of letters; bytes beyond ASCII count as letters.
LETTER_BYTES = np.where([chr(b).isalpha() or b > 0x7F for b in range(256)], np.arange(256), 0x20).astype(np.uint8)
UNKNOWN = "und"
#: Places for n-grams and affixes, and documents that must hold a word of the lexicon.
PLACES, LEXICON_DOCUMENTS = 1 << 16, 5
#: Words of a chunk of the chain.
CHUNK = 32
SEQUENCE_WORDS, BATCH_SEQUENCES, EPOCHS, RATE, PENALTY = 128, 64, 3, 0.2, 1e-6
#: Hashed ids are compared with a share of so many draws.
DRAWS = 1 << 52
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Features(NamedTuple):
    """Places of the features of some words: n-grams in one list, cut at ``begins``, and three others per word."""

    grams: np.ndarray
    begins: np.ndarray
    others: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each word's weights, by language."""
        if not len(self.begins):
            return np.zeros((0, weights.shape[1]), weights.dtype)
        return np.add.reduceat(weights[self.grams], self.begins) + weights[self.others].sum(axis=1)

    def sums(self, slopes: np.ndarray, places: int) -> np.ndarray:
        """The reverse of :meth:`scores`: what each place gets from its words."""
        lengths = np.diff(np.append(self.begins, len(self.grams)))
        at = np.concatenate([self.grams, self.others.ravel()])
        return np.stack([np.bincount(at, np.concatenate([np.repeat(s, lengths), np.repeat(s, 3)]), places) for s in slopes.T], axis=1)


def word_features(run: Run, lexicon: np.ndarray) -> Features:
    """Features of the words of a run; ``lexicon`` has the sorted hashes of known words."""
    lengths = run.ends - run.starts + 2
    begins = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) - np.repeat(begins - run.starts, lengths)
    text = np.append(run.data, [0, 0])[at].astype(np.uint32)
    for k in (1, 2):  # two spaces end a word, so that no n-gram reaches into the next one
        text[begins + lengths - k] = 0x20
    before = np.concatenate([np.full(2, 0x20, np.uint32), text])
    grams = before[:-2] << 16 | before[1:-1] << 8 | text
    place = lambda codes, salt: (mix(codes.astype(np.uint64) * _SPREAD + np.uint64(salt)) >> np.uint64(48)).astype(np.int32)
    first, last = begins, begins + lengths - 3
    four = lambda start: sum(text[np.clip(start + k, 0, len(text) - 1)] << (8 * k) for k in range(4)) if len(text) else text
    known = np.minimum(np.searchsorted(lexicon, run.hashes), max(0, len(lexicon) - 1))
    listed = lexicon[known] == run.hashes if len(lexicon) else np.zeros(len(known), bool)
    others = np.stack([place(four(first), 1), place(four(np.maximum(first, last - 3)), 2), np.where(listed, PLACES + known, PLACES + len(lexicon))], axis=1)
    return Features((grams * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32), begins, others)


class _Ragged:
    """Sequences of different lengths, longest first, so that those with a step k are the first ones."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.starts, lengths = starts[self.order], lengths[self.order]
        self.active = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), "left")

    def steps(self, backward: bool = False) -> Iterator[tuple[int, np.ndarray]]:
        """For each step, how many sequences have it, and the places of their elements."""
        for k in (reversed if backward else iter)(range(len(self.active))):
            yield self.active[k], self.starts[:self.active[k]] + k


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def messages(chances: np.ndarray, bounds: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at each word.

    ``chances`` has a row per word, ``bounds`` divides them into texts and
    ``change`` has the factor of each language after each.  Chunks of words
    are first multiplied up, so that a long text takes few steps of its own.
    """
    n, size = chances.shape
    per_text = -(-np.diff(bounds) // CHUNK)
    text = np.repeat(np.arange(len(per_text)), per_text)
    first = np.cumsum(per_text) - per_text
    starts = bounds[text] + CHUNK * (np.arange(len(text)) - first[text])
    chunks = _Ragged(starts, np.minimum(CHUNK, bounds[text + 1] - starts))
    products = np.tile(np.eye(size), (len(text), 1, 1))
    for active, at in chunks.steps():
        products[:active] = _scaled((products[:active] @ change) * chances[at][:, None])
    across = np.empty_like(products)
    across[chunks.order] = products
    texts = _Ragged(first, per_text)
    into, out = np.empty((len(text), size)), np.empty((len(text), size))
    state = np.full((len(per_text), size), 1 / size)
    for active, at in texts.steps():
        into[at] = state[:active]
        state[:active] = _scaled(np.einsum("ni,nij->nj", state[:active], across[at]))
    state = np.full((len(per_text), size), 1 / size)
    for active, at in texts.steps(backward=True):
        out[at] = state[:active]
        state[:active] = _scaled(np.einsum("nij,nj->ni", across[at], state[:active]))
    forward, backward = np.empty((n, size)), np.empty((n, size))
    state = into[chunks.order]
    for active, at in chunks.steps():
        state[:active] = forward[at] = _scaled((state[:active] @ change) * chances[at])
    state = out[chunks.order]
    for active, at in chunks.steps(backward=True):
        backward[at] = state[:active]
        state[:active] = _scaled((state[:active] * chances[at]) @ change.T)
    return forward, backward


class LanguageModel:
    """The field's weights: a row per feature, a column per language, and the log of each change."""

    def __init__(self, languages: list[str], lexicon: np.ndarray):
        self.languages, self.lexicon = languages, lexicon
        self.weights = np.zeros((PLACES + len(lexicon) + 1, len(languages)), np.float32)
        self.change = np.zeros((len(languages), len(languages)))

    def chances(self, features: Features) -> np.ndarray:
        scores = features.scores(self.weights).astype(float)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50)) if len(scores) else scores

    def marginals(self, run: Run) -> np.ndarray:
        """Each word's chance for every language."""
        forward, backward = messages(self.chances(word_features(run, self.lexicon)), run.bounds, np.exp(self.change))
        return _scaled(forward * backward)

    def fit(self, batches: list[tuple[Features, np.ndarray, np.ndarray]]) -> None:
        """Raise the likelihood of labelled sequences (features, bounds, labels) by steps whose size falls where slopes were steep."""
        seen, changes = np.full(self.weights.shape, 1e-6, np.float32), np.full(self.change.shape, 1e-6)
        for _ in range(EPOCHS):
            for features, bounds, labels in batches:
                chances, change = self.chances(features), np.exp(self.change)
                forward, backward = messages(chances, bounds, change)
                off = _scaled(forward * backward)
                off[np.arange(len(labels)), labels] -= 1
                slope = (features.sums(off, len(self.weights)) / len(labels) + PENALTY * self.weights).astype(np.float32)
                seen += slope**2
                self.weights -= RATE * slope / np.sqrt(seen)
                inner = np.setdiff1d(np.arange(1, len(labels)), bounds)
                pairs = _scaled(forward[inner - 1][:, :, None] * change * (chances * backward)[inner][:, None]).sum(axis=0)
                np.subtract.at(pairs, (labels[inner - 1], labels[inner]), 1)
                pairs /= len(labels)
                changes += pairs**2
                self.change -= RATE * pairs / np.sqrt(changes)


def _spliced(texts: list[tuple[bytes, int]], seed: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sequences of stretches of 4 to 40 words from different texts, in batches with each word's label."""
    draw, stretches = random.Random(seed), []
    for text, label in texts:
        words = text.split()
        while words:
            n = draw.randint(4, 40)
            stretches.append((words[:n], label))
            words = words[n:]
    draw.shuffle(stretches)
    words = [w for stretch, _ in stretches for w in stretch]
    labels = np.repeat([label for _, label in stretches], [len(s) for s, _ in stretches])
    size = SEQUENCE_WORDS * BATCH_SEQUENCES
    for start in range(0, len(words), size):
        part = words[start:start + size]
        yield (pa.array([b" ".join(part[k:k + SEQUENCE_WORDS]) for k in range(0, len(part), SEQUENCE_WORDS)], pa.large_binary()),
               labels[start:start + size])


def fit_languages(docs: DataFrame, sample_documents: int = 300, seed: int = 0) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of about ``sample_documents`` documents per language, chosen by a hash of ``doc_id``.

    Rows without an id, a text or a language are not used, and an id is used
    once per language.  The sample is all that reaches the driver.
    """
    usable = docs.where("doc_id is not null and text is not null and lang is not null")
    shares = {r["lang"]: min(1.0, sample_documents / r["count"]) for r in usable.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")] if shares else F.lit(0.0)
    rows = (usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(DRAWS)) < share * DRAWS).dropDuplicates(["doc_id", "lang"])
            .select("doc_id", "lang", F.lower("text").alias("text")).toArrow())
    rows = rows.sort_by([("doc_id", "ascending"), ("lang", "ascending"), ("text", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    texts = recoded(rows["text"], LETTER_BYTES)
    holding = Counter(h for run in word_runs(texts, lower=False) for a, b in zip(run.bounds, run.bounds[1:]) for h in np.unique(run.hashes[a:b]).tolist())
    model = LanguageModel(languages, np.array(sorted(h for h, n in holding.items() if n >= LEXICON_DOCUMENTS), np.uint64))
    batches = []
    for part, labels in _spliced(list(zip(texts.to_pylist(), map(languages.index, rows["lang"].to_pylist()))), seed):
        for run in word_runs(part, lower=False):
            batches.append((word_features(run, model.lexicon), run.bounds, labels[:len(run.starts)]))
            labels = labels[len(run.starts):]
    model.fit(batches)
    return model


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text, and where it changes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per row of ``docs``, repeated ones too: ``doc_id``,
    ``lang_pred``, ``score`` (the mean chance of that language over the
    words), and ``stretches``, an array with ``lang`` and ``words`` for each
    run of words in one language.  A null text, one without a letter, and any
    text if the model knows no language are ``und`` with score 0 and no stretches.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    stretch = pa.struct([("lang", pa.string()), ("words", pa.int64())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN], pa.string())
        for batch in batches:
            for run in word_runs(batch.column(1), lower=False):
                rows, words = len(run.bounds) - 1, np.diff(run.bounds)
                ids, some = batch.column(0).slice(run.first, rows), words > 0
                best, score = np.full(rows, len(names) - 1), np.zeros(rows)
                lang, lengths, ends = np.zeros(0, int), np.zeros(0, int), np.zeros(rows + 1, np.int32)
                if model.languages and some.any():
                    chances = model.marginals(run)
                    mean = np.add.reduceat(chances, run.bounds[:-1][some]) / words[some][:, None]
                    best[some], score[some] = mean.argmax(axis=1), np.minimum(1, mean.max(axis=1))
                    own = chances.argmax(axis=1)
                    starts = np.union1d(np.flatnonzero(np.diff(own, prepend=-1)), run.bounds[:-1][some])
                    lang, lengths = own[starts], np.diff(np.append(starts, len(own)))
                    ends = np.searchsorted(starts, run.bounds).astype(np.int32)
                stretches = pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(lengths)], fields=list(stretch))
                yield pa.RecordBatch.from_arrays([ids, names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), stretches)],
                                                 ["doc_id", "lang_pred", "score", "stretches"])

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), recoded(batch.column(1), LETTER_BYTES)], ["doc_id", "text"])

    text: Column = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        lambda batches: label(letters(batches)), "doc_id long, lang_pred string, score double, stretches array<struct<lang string, words long>>")
