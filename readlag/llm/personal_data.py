"""Personal data in texts: fixed patterns, and credentials learnt from labelers that vote.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Credentials have no fixed form.  Every run of letters and digits that could
be one is a candidate, and three labelers vote on it: its shape, a list of
words that announce one, and the marks around it.  Expectation-maximisation
over the votes of all documents estimates how reliable each labeler is and
how likely each candidate is a credential.  A classifier learns that from the
candidate's own traits and has the last word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LEARNT = "credential"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_RUN = re.compile(r"[A-Za-z0-9_+/-]*+")

#: Words that announce a credential, and words that announce some other number.
ANNOUNCE = {"password", "passwd", "pwd", "passphrase", "token", "secret", "key", "apikey", "api_key", "access_key", "auth", "credential"}
OTHERWISE = {"version", "isbn", "page", "pages", "id", "no", "nr", "number", "order", "file", "http", "https", "www"}
LEAST_LENGTH = 12


def _left_end(run: re.Pattern, text: str, stop: int, floor: int) -> int:
    """Where the run of characters that ends at ``stop`` begins, not before ``floor``."""
    width = 64
    while True:
        start = max(floor, stop - width)
        place = start
        while place < stop:
            end = run.match(text, place, stop).end()
            if end == stop:
                break
            place = end + 1
        if place > start or start == floor:
            return place
        width *= 4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, floor = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = _left_end(_LOCAL, text, at, floor) if domain else at
        if start < at:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def _luhn(digits: str) -> bool:
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of every match, by kind; matches of one kind don't overlap."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    if _DIGITS.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found["card"] = [m.span() for m in _CARD.finditer(text)
                         if m.end() - m.start() >= 16 and 16 <= len(d := _only_digits(m[0])) <= 19 and _luhn(d)]
        if "+" in text:
            found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_only_digits(m[0])) <= 15]
    return found


def candidates(text: str, taken: dict[str, list[tuple[int, int]]]) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, votes and traits of each run of letters and digits that no pattern has taken."""
    used, floor = sorted(s for spans in taken.values() for s in spans), 0
    for m in _DIGITS.finditer(text):
        if m.start() < floor:
            continue
        start = _left_end(_RUN, text, m.start(), floor)
        floor = end = _RUN.match(text, m.start()).end()
        run = text[start:end]
        if end - start >= LEAST_LENGTH and re.search("[A-Za-z]", run) and not any(a < end and start < b for a, b in used):
            yield start, end, _votes(text, start, end, run), _traits(run)


def _votes(text: str, start: int, end: int, run: str) -> int:
    """The three votes as one number in base 3: 0 against, 1 none, 2 for."""
    before = text[max(0, start - 40):start]
    word = re.findall("[A-Za-z_]+", before.rstrip(" \"'=:"))[-1:]
    word = word[0].lower() if word else ""
    shape = 2 if re.fullmatch("[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z]{4}[0-9A-Z]{12,}", run) else 0 if re.fullmatch("[A-Za-z]+[-_/]?[0-9]{1,4}", run) else 1
    announced = 2 if word in ANNOUNCE else 0 if word in OTHERWISE else 1
    mark = before.rstrip(" ")[-1:]
    context = 2 if mark and mark in "=:\"'" else 0 if text[end:end + 1] in ("@", "\\") else 1
    return shape * 9 + announced * 3 + context


def _traits(run: str) -> int:
    """What the final classifier sees, as bits."""
    digits = sum(c.isdigit() for c in run)
    traits = (len(run) >= 16, len(run) >= 32, 8 * digits >= len(run), 3 * digits >= len(run), run == run.upper(), run == run.lower(),
              bool(re.fullmatch("[0-9a-fA-F]+", run)), any(c in "_+/-" for c in run), len(re.findall("[0-9]+", run)) > 2)
    return sum(t << k for k, t in enumerate(traits))


TRAITS = 9


def _estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance of each vote pattern to be a credential, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler.  The majority
    is the first guess; every labeler has its own chance of each vote in
    either class, with half a vote added to each.
    """
    balance = (votes - 1).sum(axis=1)
    chance = np.where(balance > 0, 0.9, np.where(balance < 0, 0.1, 0.4))
    for _ in range(rounds):
        logs = []
        for weight in (counts * chance, counts * (1 - chance)):
            share = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in votes.T:
                table = np.bincount(column, weight, 3) + 0.5
                share = share + np.log(table / table.sum())[column]
            logs.append(share)
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -40, 40)))
    return chance


def learn_credentials(docs: DataFrame) -> frozenset[int]:
    """The traits that mark a credential, learnt from the votes on all candidates in ``docs``.

    Only counts by votes and traits reach the driver, at most 27 * 512 rows.
    """
    seen = _scan(docs.select("text"), lambda text: [(v, t) for _, _, v, t in candidates(text, pattern_spans(text))])
    rows = seen.groupBy("votes", "traits").count().orderBy("votes", "traits").collect()
    if not rows:
        return frozenset()
    votes, traits, counts = np.array(rows, np.int64).T
    chance = _estimate(np.column_stack([votes // 9, votes // 3 % 3, votes % 3]), counts)
    inputs = np.column_stack([(traits[:, None] >> np.arange(TRAITS)) & 1, np.ones(len(traits), int)])
    weights = np.zeros(TRAITS + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        bend = inputs.T @ (inputs * (counts * p * (1 - p))[:, None]) + 0.1 * np.eye(TRAITS + 1)
        weights += np.linalg.solve(bend, inputs.T @ (counts * (chance - p)) - 0.1 * weights)
    return frozenset(int(t) for t, s in zip(traits, inputs @ weights) if s > 0)


def _scan(texts: DataFrame, find: Callable[[str], list[tuple[int, int]]]) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for t in batch.column(0).to_pylist() if t for x in find(t)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int32()) for k in (0, 1)], ["votes", "traits"])

    return texts.mapInArrow(scan, "votes int, traits int")


def all_spans(text: str, credentials: frozenset[int]) -> list[tuple[str, int, int]]:
    """Every span of personal data, by kind and then by start."""
    found = pattern_spans(text)
    learnt = [(LEARNT, a, b) for a, b, _, t in candidates(text, found) if t in credentials]
    return [(k, *span) for k in KINDS for span in found[k]] + learnt


def find_personal_data(docs: DataFrame, credentials: frozenset[int]) -> DataFrame:
    """The spans of personal data in each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    ``kind``, ``start`` and ``end`` in characters, the end not included.  A
    null text counts as empty and has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", credentials)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def mask(text: str, credentials: frozenset[int]) -> str:
    """The text with ``[KIND]`` in place of each span; where spans overlap, the first one counts."""
    parts, place = [], 0
    for kind, start, end in sorted(all_spans(text, credentials), key=lambda s: (s[1], -s[2])):
        if start >= place:
            parts += [text[place:start], f"[{kind.upper()}]"]
        place = max(place, end)
    return "".join([*parts, text[place:]]) if parts else text


def mask_personal_data(docs: DataFrame, credentials: frozenset[int]) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null texts and all other columns stay as they are."""
    at, names = docs.columns.index("text"), docs.columns

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([t and mask(t, credentials) for t in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([texts if k == at else c for k, c in enumerate(batch.columns)], names)

    return docs.mapInArrow(masked, docs.schema)
