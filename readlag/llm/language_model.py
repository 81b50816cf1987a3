"""Log-probabilities of texts under a context-mixing model learnt from the corpus.

The model predicts a text bit by bit.  Each of six predictors looks at the
last 0 to 4 bytes, or at the word so far, and at the bits of the byte so far;
it knows how often ones and zeros followed there.  A logistic mixer weighs the six,
with weights chosen by how often the two longest contexts have been seen and by
the position of the bit.  A last table corrects the mixed chance by how often such
chances came true.  The sum over all bits is the text's log-probability.

The counts are tables that grow with the corpus: each distinct string, a byte
with its contexts, gets its counts by joins and is scored once.  Texts look up
frequent strings in a table that every task has, and join the others.

Weights and corrections are learnt from all strings of the training texts, each
weighed by its count; tasks return only sums.  While they learn, one occurrence is
taken off each string's counts, so that rare contexts aren't trusted too much.

Beside it stands a plain unigram model with add-one smoothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readlag.llm.wordhash import Run, as_long, mix, prefix_hashes, word_runs
from readlag.session import written_copy

BYTES, CONTEXTS = 5, 6
#: Sizes that tell how well the word so far and the last bytes are known; each pair of levels has weights of its own.
LEVELS = np.array([1, 6, 40, 300, 3000])
LEVEL_PAIRS = 36
STEPS = 24
#: Newton steps for the weights, and strings that are computed together.
ROUNDS, LOT = 5, 1 << 14
#: Words and strings whose counts or scores go to every task; those of all others are joined.
FREQUENT, FREQUENT_STRINGS = 1 << 16, 1 << 20
#: Stands for the end of a text among the words.
END = np.uint64(0x0E4D0E4D0E4D0E4D)
#: Stands in place of a string's bytes in the counts of whole words.
WORD = -1
_SPACE, _STOP = 0x20, 0x0A


def byte_strings(run: Run) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts, a number with the byte and the four before it, and a hash of its longest context.

    That is the word so far, or the last four bytes if the word is shorter.  A
    text is its words, each followed by a space, and a line feed.  Returns also
    whether each byte belongs to a text, and where the texts begin.
    """
    words = np.diff(run.bounds)
    lengths = run.ends - run.starts + 1
    before = np.concatenate([[0], np.cumsum(lengths)])
    begins = before[run.bounds[:-1]] + np.arange(len(words)) * BYTES
    place = before[:-1] + np.repeat(np.arange(1, len(words) + 1) * BYTES - 1, words)
    total = int(before[-1]) + len(words) * BYTES
    text, own = np.full(total, _STOP, np.uint8), np.ones(total, bool)
    for k in range(BYTES - 1):
        own[begins + k] = False
    at = np.arange(int(before[-1])) - np.repeat(before[:-1], lengths)
    target = np.repeat(place, lengths) + at
    text[target] = np.append(run.data, 0)[np.repeat(run.starts, lengths) + at]
    text[place + lengths - 1] = _SPACE
    codes = text.astype(np.uint64)
    for k in range(1, BYTES):
        codes[k:] |= text[:-k].astype(np.uint64) << np.uint64(8 * k)
    contexts = mix((codes >> np.uint64(8)) + np.uint64(1 << 40))
    long = at >= BYTES - 1
    contexts[target[long]] = prefix_hashes(text, target, place, lengths)[long]
    return codes, contexts, own, begins


def string_keys(codes: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """One hash for each string."""
    return mix(contexts + codes * np.uint64(0x9E3779B97F4A7C15))


class Counter:
    """Counts of keys, each with its context and bytes."""

    def __init__(self, most: int = 1_500_000):
        self.most, self.waiting, self.held = most, [], 0
        self.found = tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))

    def add(self, keys: np.ndarray, contexts: np.ndarray, codes: np.ndarray, n: np.ndarray) -> None:
        self.waiting.append((keys, contexts, codes, n))
        self.held += len(keys)

    def settle(self) -> None:
        keys, contexts, codes, n = (np.concatenate(x) for x in zip(self.found, *self.waiting))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        one = order[first]
        self.found = keys[first], contexts[one], codes[one], np.add.reduceat(n[order], first) if len(first) else n
        self.waiting, self.held = [], 0

    def rows(self) -> pa.RecordBatch:
        _, contexts, codes, n = self.found
        self.__init__(self.most)
        return pa.RecordBatch.from_arrays([pa.array(as_long(contexts)), pa.array(codes), pa.array(n)], ["context", "text", "n"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, and 1 for those to learn from or else 0, to the counts of their words and strings; those found only in others count 0."""
    counter = Counter()
    for batch in batches:
        counted = batch.column(1).to_numpy()
        for run in word_runs(batch.column(0), lower=True):
            codes, contexts, own, begins = byte_strings(run)
            n = counted[run.first:run.first + len(begins)].astype(np.int64)
            words = np.concatenate([run.hashes, np.full(len(begins), END)])
            counter.add(words, words, np.full(len(words), WORD), np.concatenate([np.repeat(n, np.diff(run.bounds)), n]))
            n = np.repeat(n, np.diff(np.append(begins, len(codes))))[own]
            codes, contexts = codes[own], contexts[own]
            counter.add(string_keys(codes, contexts), contexts, codes.view(np.int64), n)
            if counter.held > 4_000_000:
                counter.settle()
                if len(counter.found[0]) > counter.most:
                    yield counter.rows()
    if counter.waiting:
        counter.settle()
    yield counter.rows()


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``context``, in tables that don't divide a context."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > 1 << 17:
            table = pa.Table.from_batches(held)
            context = table["context"].to_numpy()
            cut = int(np.flatnonzero(context != context[-1])[-1]) + 1 if context[0] != context[-1] else 0
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                rows -= cut
    if rows:
        yield pa.Table.from_batches(held)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``path``: how often each bit of the string's last byte was the other one after the bits before it, and how often the byte came."""
    for table in _whole_contexts(batches):
        context, text, n = (table[c].to_numpy() for c in ("context", "text", "n"))
        node = np.cumsum(np.diff(context, prepend=context[:1]) != 0) << 8 | text & 255
        order = np.argsort(node, kind="stable")
        node, counted = node[order], np.where(text == WORD, 0, n)[order]
        came = np.empty((9, len(node)), np.int64)
        for bits in range(9):
            starts = np.flatnonzero(np.diff(node >> (8 - bits), prepend=-1))
            came[bits] = np.repeat(np.add.reduceat(counted, starts), np.diff(np.append(starts, len(node))))
        path = np.empty((len(node), 9), np.float32)
        path[order] = np.vstack([came[:-1] - came[1:], came[-1:]]).T
        flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(36), len(path), [None, pa.py_buffer(path)]).cast(pa.binary())
        yield from table.append_column("path", flat).combine_chunks().to_batches()


def _with_paths(counts: DataFrame) -> DataFrame:
    """``counts`` has ``context``, ``text`` and ``n``, and all rows of a context in one partition."""
    return counts.sortWithinPartitions("context").mapInArrow(_follow, "context long, text long, n long, path binary")


def count_strings(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count the words and strings of ``texts`` (``text`` and ``counted``, 1 or 0).

    Returns the words (``key``, ``n``), and all strings: ``context``, ``text``
    (the bytes), ``n``, and ``paths`` with the counts of the six predictors.
    """
    counts = written_copy(_with_paths(texts.mapInArrow(_count, "context long, text long, n long").repartition("context")
                                      .groupBy("context", "text").agg(F.sum("n").alias("n"))), "corpus-counts")
    strings = counts.where(F.col("text") != WORD)
    near = written_copy(strings.groupBy("text").agg(F.sum("n").alias("n")), "byte-strings")
    last = lambda k: F.col("text").bitwiseAND(F.lit(256 ** (k + 1) - 1)).alias("text")
    levels = near.select(F.explode(F.array(*(F.struct(F.lit(k).cast("long").alias("k"), last(k)) for k in range(BYTES)))).alias("at"), "n")
    context = (F.shiftright("at.text", 8) + F.shiftleft("at.k", 40)).alias("context")
    paths = written_copy(_with_paths(levels.groupBy(context, F.col("at.text").alias("text")).agg(F.sum("n").alias("n")).repartition("context")), "byte-contexts")
    near = near.select("text", *(last(k).alias(f"last_{k}") for k in range(BYTES)))
    for k in range(BYTES):
        own = paths.where(F.shiftright("context", 40) == k).select(F.col("text").alias(f"last_{k}"), F.col("path").alias(f"path_{k}"))
        near = near.join(own, f"last_{k}")
    near = written_copy(near.select("text", F.concat(*(f"path_{k}" for k in range(BYTES))).alias("near")), "byte-paths")
    return (counts.where((F.col("text") == WORD) & (F.col("n") > 0)).select(F.col("context").alias("key"), "n"),
            written_copy(strings.join(near, "text").select("context", "text", "n", "near", "path"), "string-counts"))


class Lot:
    """Strings with what the predictors say of each bit of their last bytes.

    ``said`` has, by bit, the log-odds that each predictor gives to the bit that
    came, and 1 or -1 for a one or a zero.  With ``known``, one occurrence of
    each string is taken off first.
    """

    def __init__(self, codes: np.ndarray, paths: np.ndarray, known: bool):
        paths = np.ascontiguousarray(paths.reshape(-1, CONTEXTS, 9).transpose(2, 1, 0))
        other, came = paths[:8], np.cumsum(paths[:0:-1], axis=0)[::-1]
        if known:
            came = np.maximum(0, came - 1)
        shifts = np.arange(7, -1, -1)[:, None]
        self.ones = (codes >> shifts) & 1
        self.so_far = (1 << np.arange(8))[:, None] | (codes & 255) >> (shifts + 1)
        self.said = np.empty((8, CONTEXTS + 1, len(codes)), np.float32)
        self.said[:, :-1] = np.log((came + np.float32(0.1)) / (other + np.float32(0.1)))
        self.said[:, -1] = 2 * self.ones - 1
        level = np.searchsorted(LEVELS, (came + other)[:, BYTES - 1:], "right")
        self.levels = (level[:, 0] * 6 + level[:, 1]).astype(np.uint8)

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """The mixed log-odds of each bit that came."""
        return np.clip(np.stack([np.einsum("ij,ji->i", w[at], x) for w, at, x in zip(weights.astype(np.float32), self.levels, self.said)]), -11, 11)

    def places(self, odds: np.ndarray) -> np.ndarray:
        """The place of each bit's chance in the corrections."""
        return self.so_far * STEPS + np.clip((odds * self.said[:, -1] + 12).astype(np.int64), 0, STEPS - 1)


def _lots(batches: Iterator[pa.RecordBatch], known: bool) -> Iterator[tuple[Lot, pa.Table]]:
    for batch in batches:
        for start in range(0, len(batch), LOT):
            part = batch.slice(start, LOT)
            near, path = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.float32).reshape(len(part), -1) for c in ("near", "path"))
            yield Lot(part.column("text").to_numpy(), np.hstack([near, path]), known), part


def _sums(strings: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, Lot, np.ndarray], None]) -> np.ndarray:
    """What ``add`` adds up over all strings; each task returns its sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for lot, part in _lots(batches, True):
            add(sums, lot, part.column("n").to_numpy())
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(sums.ravel()[used])], ["place", "sum"])

    found = strings.mapInArrow(run, "place int, sum double").groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros(int(np.prod(shape)))
    sums[found["place"].to_numpy()] = found["sum"].to_numpy()
    return sums.reshape(shape)


class MixingModel:
    """The mixer's weights by bit and levels, and the corrections."""

    def __init__(self):
        self.weights = np.tile(np.array([0.0, 0.0, 0.1, 0.2, 0.3, 0.4, 0.0]), (8, LEVEL_PAIRS, 1))
        self.hits = np.zeros((256 * STEPS, 2))

    def log10(self, lot: Lot) -> np.ndarray:
        """The log-probability of each string's last byte after its contexts."""
        odds = lot.odds(self.weights)
        chance, hits = 1 / (1 + np.exp(-odds)), self.hits[lot.places(odds)]
        came = np.where(lot.ones == 1, hits[..., 1], hits[..., 0])
        return np.log10((3 * chance + (came + 8 * chance) / (hits.sum(axis=-1) + 8)) / 4).sum(axis=0)


def _slopes(weights: np.ndarray):
    """Adds up the loss, its slope and its curvature for each set of weights."""
    width = CONTEXTS + 1

    def add(sums: np.ndarray, lot: Lot, n: np.ndarray) -> None:
        odds = lot.odds(weights)
        missed = 1 / (1 + np.exp(odds))
        for bit in range(8):
            order = np.argsort(lot.levels[bit], kind="stable")
            level, said, off, count = lot.levels[bit][order], lot.said[bit][:, order], missed[bit][order], n[order]
            starts = np.flatnonzero(np.diff(level.astype(int), prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(level)]):
                x, own = said[:, a:b], sums[bit, level[a]]
                own[0] -= np.log1p(-off[a:b]) @ count[a:b]
                own[1:1 + width] -= x @ (off[a:b] * count[a:b])
                own[1 + width:] += ((x * (off[a:b] * (1 - off[a:b]) * count[a:b])) @ x.T).ravel()

    return add


def _tally(weights: np.ndarray):
    """Adds up how often chances of each size came true."""

    def add(sums: np.ndarray, lot: Lot, n: np.ndarray) -> None:
        at = 2 * lot.places(lot.odds(weights)) + lot.ones
        sums += np.bincount(at.ravel(), np.tile(n, 8), sums.size).reshape(sums.shape)

    return add


def fit_mixing_model(strings: DataFrame) -> MixingModel:
    """Learn from all counted strings, as :func:`count_strings` returns them.

    The weights of each set minimise the loss over its strings, by Newton's
    method; a step that makes a set's loss greater is halved.
    """
    strings, model, width = strings.where("n > 0").select("text", "n", "near", "path"), MixingModel(), CONTEXTS + 1
    start = weights = model.weights
    best, step = np.full(weights.shape[:2], np.inf), np.zeros_like(weights)
    for _ in range(ROUNDS):
        sums = _sums(strings, (*best.shape, 1 + width + width**2), _slopes(weights))
        away = weights - start
        loss = sums[..., 0] + (away**2).sum(axis=-1) / 2
        better = (loss <= best)[..., None]
        curve = sums[..., 1 + width:].reshape(*best.shape, width, width) + np.eye(width)
        newton = -np.linalg.solve(curve, (sums[..., 1:1 + width] + away)[..., None])[..., 0]
        model.weights, best = np.where(better, weights, model.weights), np.minimum(loss, best)
        step = np.where(better, newton, step / 2)
        weights = model.weights + step
    model.hits = _sums(strings, model.hits.shape, _tally(model.weights))
    return model


def score_strings(strings: DataFrame, model: MixingModel) -> DataFrame:
    """``key``, ``n`` and ``score`` of every string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot, part in _lots(batches, False):
            codes, contexts = (part.column(c).to_numpy().view(np.uint64) for c in ("text", "context"))
            yield pa.RecordBatch.from_arrays([pa.array(as_long(string_keys(codes, contexts))), part.column("n"), pa.array(model.log10(lot))], ["key", "n", "score"])

    return written_copy(strings.mapInArrow(run, "key long, n long, score double"), "string-scores")


class FrequentScores:
    """Scores of frequent strings, one per place of a hashed table; where two meet, the more frequent one stays."""

    def __init__(self, scores: DataFrame, bits: int = 22):
        size = F.floor(F.log2("n") * 16).cast("int")
        seen = scores.where("n > 0")
        room, least = FREQUENT_STRINGS, 1 << 30
        for row in sorted(seen.groupBy(size.alias("size")).count().collect(), reverse=True):
            room -= row["count"]
            if room < 0:
                break
            least = row["size"]
        table = seen.where(size >= least).toArrow()
        order = np.argsort(table["n"].to_numpy(), kind="stable")
        keys = table["key"].to_numpy().view(np.uint64)[order]
        self.shift, self.keys, self.values = np.uint64(64 - bits), np.zeros(1 << bits, np.uint64), np.zeros(1 << bits)
        place = keys >> self.shift
        self.keys[place], self.values[place] = keys, table["score"].to_numpy()[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each string, and whether it is here."""
        place = keys >> self.shift
        return self.values[place], (self.keys[place] == keys) & (keys != 0)


def is_held_out(doc_id: Column | str, of: int = 7, part: int = 2) -> Column:
    """Whether a document is kept from training, by the checksum of its id; one without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % of == part, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text by a model learnt from those not held out.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A-Z
    are lower-cased, and a text's tokens are its words and one end.  Returns a
    row per row of ``docs``, repeated ones too: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (unigrams with add-one smoothing),
    ``score`` (the mixing model) and ``bits_per_byte``, all logarithms to base
    10.  A null or blank text is its end alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    words, strings = count_strings(docs.select("text", (~is_held_out("doc_id")).cast("int").alias("counted")))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    scores = score_strings(strings, fit_mixing_model(strings))
    shared = spark.sparkContext.broadcast((FrequentScores(scores), keys[order], top["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_strings, frequent, often = shared.value
        often = np.append(often, 0)
        for batch in batches:
            for run in word_runs(batch.column(1), lower=True):
                rows = len(run.bounds) - 1
                codes, contexts, own, begins = byte_strings(run)
                strings = string_keys(codes, contexts)
                value, found = frequent_strings.find(strings)
                score = np.add.reduceat(np.where(own & found, value, 0), begins)
                others = own & ~found
                string_ends = np.concatenate([[0], np.cumsum(others)])[np.append(begins, len(codes))].astype(np.int32)
                n_bytes = np.diff(np.append(begins, len(codes))) - BYTES + 1
                tokens = np.insert(run.hashes, run.bounds[1:], END)
                bounds = run.bounds + np.arange(rows + 1)
                at = np.searchsorted(frequent, tokens)
                common = np.append(frequent, 0)[at] == tokens
                common &= at < len(frequent)
                known = np.add.reduceat(common.astype(np.int64), bounds[:-1])
                part = np.add.reduceat(np.where(common, np.log10(often[at] + 1.0), 0), bounds[:-1])
                ends = np.concatenate([[0], np.cumsum(~common)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, rows), pa.array(np.diff(bounds)), pa.array(known), pa.array(part), pa.array(score),
                     pa.array(n_bytes), pa.ListArray.from_arrays(pa.array(ends), pa.array(as_long(tokens[~common]))),
                     pa.ListArray.from_arrays(pa.array(string_ends), pa.array(as_long(strings[others])))],
                    ["doc_id", "n_tokens", "known", "part", "score", "n_bytes", "rare", "strings"])

    scored = written_copy(docs.mapInArrow(score, "doc_id long, n_tokens long, known long, part double, score double, n_bytes long, rare array<long>, "
                                              "strings array<long>")
                          .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    others = (scored.select("row", F.explode("strings").alias("key")).join(scores.select("key", F.col("score").alias("more_score")), "key")
              .groupBy("row").agg(F.sum("more_score").alias("more_score")))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    smooth = float(np.log10(tokens + distinct + 1))
    return (scored.drop("rare", "strings").join(rare, "row", "left").join(others, "row", "left").select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * smooth).alias("base_score"), score.alias("score"),
        (-score / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte")))
