"""Language labels, moved middles and lexical search against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from readlag.llm import fill_in_middle, languages, lexical_search, queries
from readlag.llm.wordhash import word_runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SYLLABLES = {"xa": "ka lo mi ru te no".split(), "yb": "schü ßen gro fal wie".split(), "zc": "ción ña que arr dos".split()}


def _prose(draw: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    langs = list(SYLLABLES)
    found = []
    for k in range(240):
        lang = langs[k % 3]
        lines = [_prose(draw, lang, draw.randint(1, 12)).capitalize() + draw.choice([".", "!?", " 12_b", "\r"]) for _ in range(draw.randint(1, 6))]
        found.append((k, "\n".join(lines) + draw.choice(["", "\n", "\n\n"]), lang))
    found += [(300, None, "xa"), (301, "", None), (302, "\n", "xa"), (303, " 12 — !\n", "xa"), (304, "a<M>b\nc\nd", "xa"), (305, "<\n<S\n>", None),
              (306, _prose(draw, "yb", 30_000), "yb"), (-7, found[5][1].upper(), "zc"), (None, found[5][1], "zc"), (None, None, None),
              (8, found[8][1], found[8][2]), (2**40, found[8][1], None)]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    clashing = "n long, terms string, form string, output string, held_out string, rank string, place string"
    return spark.createDataFrame([(i, t, lang, 1, "x", "x", "x", "x", "x", "x") for i, t, lang in rows],
                                 f"doc_id long, text string, lang string, {clashing}").repartition(3)


def test_moved_middles(docs, rows):
    def want(doc_id, text):
        text, name = text or "", "" if doc_id is None else doc_id
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        digits, n = hashlib.sha256(f"7:{name}".encode()).hexdigest(), len(units)
        h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
            return doc_id, n, "plain", None, None, text, text
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
        return doc_id, n, form, len(p), len(m), output, text

    got = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).collect()
    assert Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got) == Counter(want(i, t) for i, t, _ in rows)
    for r in got:
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest()
    assert {"plain", "psm", "spm"} == {r.form for r in got}


def test_middles_with_other_marks_and_shares(docs):
    marks = ("«prefix»", "«middle»", "«suffix»")
    arranged = fill_in_middle.fill_in_middle(docs, seed=1, percent=40, suffix_first=0, marks=marks)
    forms = Counter(r.form for r in arranged.select("form").collect())
    assert set(forms) == {"plain", "psm"} and 60 < forms["psm"] < 140
    back = fill_in_middle.restore_texts(arranged, marks).collect()
    assert Counter(r.restored for r in back) == Counter(r.text or "" for r in docs.select("text").collect())
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(docs, marks=("<a<", "<b>", "<c>"))


def _brute_search(docs, items, most=10):
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    found = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, c in found if c), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    result = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in terms(text)}
        scored = []
        for i, c in found:
            m = 10 + (90 * c.total() * n_docs) // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        result += [(item_id, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(sorted(scored)[:most], 1)]
    return result


@pytest.mark.parametrize("sizes", [{}, {"TREE_ROWS": 40, "LEAF_ROWS": 3, "BLOCK_ITEMS": 7}])
def test_search_equals_brute_force(spark, docs, rows, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(9)
    items = [(k, " ".join(draw.sample((rows[draw.randrange(240)][1] + " " + rows[k][1]).split(), 3))) for k in range(20)]
    items += [(50, None), (51, "?!"), (52, "nowhere"), (53, rows[8][1]), (53, rows[8][1]), (None, rows[5][1]), (54, rows[306 - 60][1])]
    got = lexical_search.best_matches(docs, spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string"))
    assert Counter(map(tuple, got.collect())) == Counter(_brute_search([(i, t) for i, t, _ in rows], items))


def test_tree_opens_only_promising_leaves():
    """Documents about separate subjects: a search looks into few leaves and still finds the best."""
    draw = np.random.default_rng(1)
    subject, n = np.repeat(np.arange(64), 40), 2560
    rows, terms, values = np.repeat(np.arange(n), 10), (subject[:, None] * 10 + np.arange(10)).ravel(), draw.integers(400, 900, n * 10)
    tree = lexical_search.BallTree(np.arange(n), np.zeros(n, bool), rows, terms, values, np.full(640, 5))
    opened = []
    score = tree._score
    tree._score = lambda leaf, *rest: (opened.append(leaf), score(leaf, *rest))
    best, wanted = lexical_search.Best(5), np.arange(70, 77)
    tree.search(wanted, best)
    full = np.bincount(rows, np.where(np.isin(terms, wanted), values * 5, 0), n).astype(int)
    assert best.scores.tolist() == sorted(full, reverse=True)[:5]
    assert len(opened) < tree.leaves / 4


def test_messages_equal_a_plain_chain():
    draw = np.random.default_rng(3)
    lengths = [0, 1, 5, 0, 200, 33, 32, 64]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    chances, change = draw.random((bounds[-1], 3)) + 0.01, draw.random((3, 3)) + 0.1
    forward, backward = languages.messages(chances, bounds, change)
    got = forward * backward
    got /= got.sum(axis=1, keepdims=True)
    for a, b in zip(bounds, bounds[1:]):
        state, ahead = np.full(3, 1 / 3), []
        for k in range(a, b):
            state = state @ change * chances[k]
            state /= state.sum()
            ahead.append(state)
        state = np.ones(3)
        for k in reversed(range(a, b)):
            want = ahead[k - a] * state
            assert np.allclose(got[k], want / want.sum())
            state = change @ (chances[k] * state)
            state /= state.sum()


def test_slopes_equal_differences_of_the_scores():
    run = next(word_runs(pa.array(["ka lomi", "", "schü x"]), lower=False))
    features = languages.word_features(run, run.hashes[:1])
    draw = np.random.default_rng(0)
    weights, off = draw.random((languages.PLACES + 2, 2)), draw.random((4, 2))
    assert np.isclose((features.scores(weights) * off).sum(), (features.sums(off, len(weights)) * weights).sum())


def test_languages_of_unseen_documents(spark, docs, rows):
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 0
    known = docs.where("doc_id is not null").where("crc32(cast(doc_id as string)) % 5 <> 0")
    model = languages.fit_languages(known)
    got = languages.label_languages(docs, model).collect()
    assert len(got) == len(rows) and model.languages == ["xa", "yb", "zc"]
    lang, texts = {i: own for i, t, own in rows}, {i: t for i, t, _ in rows}
    for r in got:
        if r.doc_id in (300, 301, 302, 303):
            assert (r.lang_pred, r.score, r.stretches) == ("und", 0.0, [])
        elif held_out(r.doc_id) and lang[r.doc_id] and len(texts[r.doc_id]) > 40:
            assert r.lang_pred == lang[r.doc_id] and 0.5 < r.score <= 1
    draw = random.Random(2)
    mixed = " ".join(_prose(draw, own, n) for own, n in (("xa", 40), ("zc", 70), ("yb", 30)))
    [r] = languages.label_languages(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).collect()
    by_word = [s.lang for s in r.stretches for _ in range(s.words)]
    want = ["xa"] * 40 + ["zc"] * 70 + ["yb"] * 30
    assert r.lang_pred == "zc" and sum(a == b for a, b in zip(by_word, want)) > 130 and len(by_word) == 140


def test_no_documents(spark, docs):
    none = docs.limit(0)
    assert languages.label_languages(none, languages.fit_languages(none)).count() == 0
    assert {r.lang_pred for r in languages.label_languages(docs, languages.fit_languages(none)).collect()} == {"und"}
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(none)).count() == 0
    items = spark.createDataFrame([(1, "ka lo")], "item_id long, text string")
    assert lexical_search.best_matches(none, items).count() == 0
    assert lexical_search.best_matches(docs, items.limit(0)).count() == 0


def test_jobs_over_a_folder(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, rows[8][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.document_languages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"] and found.count() == len(rows)
    assert {r.doc_id for r in found.where("held_out").collect()} == {i for i, _, _ in rows if i is not None and zlib.crc32(str(i).encode()) % 5 == 0}
    moved = queries.documents_with_moved_middle(spark, str(tmp_path))
    assert moved.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert Counter(r.restored_sha256 for r in moved.collect()) == Counter(hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in rows)
    assert [r.rank for r in queries.documents_like_benchmark(spark, str(tmp_path)).orderBy("rank").collect()] == list(range(1, 11))
