"""The text-corpus operators against plain Python versions, on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from readlag.llm import (archives, byte_pairs, embeddings, exact_duplicates, language_model, near_duplicates, packing, personal_data,
                         repeated_passages, toxicity)
from readlag.llm.components import connected_components

CLASHING = "bucket string, node string, key string, component string, lot string, n long"


def _texts() -> list[tuple[int | None, str | None]]:
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 5))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared, rows = prose(45), []
    for k in range(40):
        rows.append((k, f"{prose(rnd.randint(1, 60))}. {shared if k % 4 == 0 else ''} {prose(20)}"))
    base = prose(150).split()
    for k in range(40, 70):  # drifting copies
        base = base.copy()
        for _ in range(rnd.randint(0, 8)):
            base[rnd.randrange(150)] = rnd.choice(words)
        rows.append((k, " ".join(base)))
    rows += [(70, rows[3][1].upper()), (71, rows[3][1]), (72, None), (73, ""), (74, " \t\n"), (75, "One"), (76, "one"), (-4, "é É x\x1cy"),
             (77, prose(30_000)), (None, rows[3][1]), (None, None), (75, "One"), (2**40, shared + " " + shared)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x", 1) for i, t in rows], f"doc_id long, text string, {CLASHING}").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1060)] + [(5000, 5000)]
    want = _groups({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == want


@pytest.mark.parametrize("block", [120_000, 700])
def test_near_duplicates_equal_brute_force(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets.setdefault(i, {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(ids, links)
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=4).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_blocks_of_short_near_copies_hold_few_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 100, raising=False)
    sizes, link = [], near_duplicates._links

    def links(rows, *rest):
        sizes.extend(r["count"] for r in rows.groupBy("family", "block").count().collect())
        return link(rows, *rest)

    monkeypatch.setattr(near_duplicates, "_links", links)
    rows = [(k, f"a b c d e f g h i j k l m n o p {k}") for k in range(600)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 600
    assert max(sizes) <= 250


def test_exact_duplicates_equal_brute_force(docs, rows):
    by = defaultdict(list)
    for i, text in rows:
        by[(text or "").encode().lower()].append(i)
    want = Counter()
    for text, ids in by.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_duplicates.exact_duplicate_groups(docs).collect())) == want


def test_index_splits_overfull_buckets(spark, docs, tmp_path):
    index = exact_duplicates.build_index(docs, str(tmp_path / "index"), bucket_entries=10)
    sizes = [r["count"] for r in index.groupBy("depth", "bucket").count().collect()]
    assert len(sizes) > 4 and max(sizes) <= 10


@pytest.mark.parametrize("bucket_bytes", [16 << 20, 40_000])
def test_repeats_equal_brute_force(docs, rows, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", bucket_bytes)
    named = {i: (t or "").encode().split() for i, t in rows if i is not None}
    first = {}
    for i in sorted(named):
        for s in range(len(named[i]) - 19):
            first.setdefault(tuple(named[i][s:s + 20]), (i, s))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.n_removed == 0
            continue
        words, gone = named[r.doc_id], set()
        for s in range(len(words) - 19):
            if first[tuple(words[s:s + 20])] != (r.doc_id, s):
                gone |= set(range(s, s + 20))
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept_text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_packing_places_every_token_once(docs, rows):
    got = packing.pack_documents(docs).collect()
    want = Counter()
    for i, text in rows:
        want[i] += len((text or "").encode().split()) + 1
    tokens, sequences = Counter(), defaultdict(list)
    for r in got:
        tokens[r.doc_id] += r.n_tokens
        sequences[r.sequence_id].append(r)
    assert tokens == want
    for parts in sequences.values():
        place = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == place
            place += r.n_tokens
        assert parts[0].sequence_length == next(n for n in packing.LENGTHS if n >= place)


def test_language_model_base_is_exact_and_mixing_learns(docs, rows):
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not out(i) for w in tokens(t))
    total = sum(counts.values())
    want = Counter((i, out(i), len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6))
                   for i, w in ((i, tokens(t)) for i, t in rows))
    got = language_model.score_texts(docs).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    long = next(r for r in got if r.n_tokens > 20_000)
    assert long.bits_per_byte < 3.2  # letters alone take log2(9)


def test_every_string_keeps_its_counts(spark, docs, rows):
    texts = ["".join(w + " " for w in (t or "").encode().lower().decode("latin-1").split(" ") if w) + "\n" for _, t in rows[:70]]
    seen, after = Counter(), [defaultdict(Counter) for _ in range(5)]
    for text in texts:
        text = "\n" * 4 + text
        for at in range(4, len(text)):
            seen[text[at - 4:at + 1]] += 1
            for k in range(5):
                after[k][text[at - k:at]][ord(text[at])] += 1
    _, strings = language_model.count_strings(docs.where("doc_id between 0 and 69").selectExpr("text", "1 AS counted"))
    found = Counter()
    for r in strings.collect():
        string = r.text.to_bytes(5, "big").decode("latin-1")
        found[string] += r.n
        near = np.frombuffer(r.near, np.float32).reshape(5, 9)
        for k in range(5):
            follow, byte = after[k][string[4 - k:4]], ord(string[4])
            came = [sum(n for b, n in follow.items() if b >> 8 - bits == byte >> 8 - bits) for bits in range(9)]
            assert near[k].tolist() == [*(a - b for a, b in zip(came, came[1:])), came[8]]
        assert np.frombuffer(r.path, np.float32)[8] == r.n
    assert found == seen


def test_weights_are_learnt_from_every_string(spark):
    rnd = random.Random(6)
    text = " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(150_000))
    _, strings = language_model.count_strings(spark.createDataFrame([(text, 1)], "text string, counted int"))
    assert strings.count() > 800_000
    assert language_model.fit_mixing_model(strings).hits.sum() == 8 * (len(text) + 2)  # each bit of each byte, and the two that end a text


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 700)
    rnd = random.Random(9)
    noise = "".join(chr(rnd.randrange(32, 0x2000)) for _ in range(60_000))
    pages = [(1, "http://a", "<p>é</p>"), (2, None, None), (3, "", ""), (4, "http://a\r\nX: y", "<p>é</p>"), (5, "u", noise), (6, "u", "\x1f\x8b\x08"),
             *((k, "u", f"page {k % 30}") for k in range(10, 90)), (None, "u", "unnamed"), (None, "u", "page 3")]
    got = archives.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    by = defaultdict(list)
    for i, _, html in pages:
        by[(html or "").encode()].append(i)
    first = {p: max((i for i in ids if i is not None), default=None) for p, ids in by.items()}
    want = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), None if i in (None, first[p]) else first[p]) for p, ids in by.items() for i in ids}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want and len(got) == len(want)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    assert next(bytes(r.payload).decode() for r in got if r.page_id == 5) == noise
    assert {bytes(r.payload) for r in got if r.page_id is None} == {b"unnamed", b"page 3"}


def test_archives_keep_every_payload_of_a_repeated_id(spark):
    pages = [(7, "u", "shared"), (9, "u", "shared"), (7, "u", "own"), (8, "u", "own"), (8, "u", "third")]
    got = archives.archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in got) == [
        (7, 8, b""), (7, 9, b""), (8, 0, b"own"), (8, 0, b"third"), (9, 0, b"shared")]


def test_embeddings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(4)
    x = np.concatenate([rng.standard_normal((300, 32)), rng.standard_normal(32) + 0.15 * rng.standard_normal((80, 32))])
    odd = [(1000, None), (1001, []), (1002, [0.0] * 32), (1003, [1.0, None] * 16), (1004, [float("nan")] * 32), (1005, [float("inf")] * 32), (1006, [1.0]),
           (None, x[0].tolist()), (1007, (x[0] * 1e200).tolist())]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + odd
    near = (u := x / np.linalg.norm(x, axis=1, keepdims=True)) @ u.T >= 0.95
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a != b] + [(0, 1007), (1007, 0)]
    n, group = Counter(a for a, _ in links), _groups([i for i, _ in rows if i is not None], links)
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.vec_id is not None:
            assert (r.n_links, r.component_id, r.kept) == (n[r.vec_id], group[r.vec_id], group[r.vec_id] == r.vec_id)


def test_equal_vectors_cost_as_much_as_one(spark, monkeypatch):
    compared = []
    links = embeddings._links
    monkeypatch.setattr(embeddings, "_links", lambda dealt, *args: compared.append(dealt.count()) or links(dealt, *args))
    x = np.random.default_rng(8).standard_normal((3, 32))
    x[1] = x[0] + 0.01
    rows = spark.range(20_000).selectExpr("id + 5 AS vec_id", f"array({','.join(map(str, x[0]))}) AS embedding")
    others = spark.createDataFrame([(3, x[1].tolist()), (4, x[2].tolist()), (90_000, x[1].tolist())], "vec_id long, embedding array<double>")
    got = embeddings.near_duplicate_vectors(rows.selectExpr("vec_id", "CAST(embedding AS array<double>) AS embedding").union(others))
    assert compared == [3]
    assert {tuple(r) for r in got.groupBy("n_links", "component_id").count().collect()} == {(20_001, 3, 20_002), (0, 4, 1)}


def test_bands_grow_with_the_keys():
    assert embeddings.band_count(18, 0.95) == embeddings.BANDS
    for bits in (22, 30):
        assert (1 - (1 - np.arccos(0.95) / np.pi)**bits)**embeddings.band_count(bits, 0.95) <= embeddings.MISSED


def test_embeddings_of_each_length_are_compared(spark):
    rng = np.random.default_rng(3)
    long, short = rng.standard_normal((20, 32)).tolist(), rng.standard_normal((5, 16)).tolist()
    rows = [*enumerate(long), *((100 + k, v) for k, v in enumerate(short)), (200, short[2]), (300, long[4])]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.component_id) for r in got if r.n_links} == {(102, 102), (200, 102), (4, 4), (300, 4)} and len(got) == len(rows)


def test_pipeline_drops_copies_by_row(spark):
    long = "a b c d e f g h i j k l m n o p q r s t u v w x y z"
    rows = [(1, "same"), (2, "Same"), (None, "same"), (1, "only here"), (3, "twice"), (3, "twice"), (None, "no id"), (None, "no id"), (5, long), (4, long + " 1"), (None, long + " 2")]
    docs = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, docs.collect())) == Counter([(2, "Same"), (1, "only here"), (3, "twice"), (None, "no id"), *rows[8:]])
    docs = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter(map(tuple, docs.collect())) == Counter([(2, "Same"), (1, "only here"), (3, "twice"), (None, "no id"), (4, long + " 1")])


def test_patterns_of_personal_data():
    spans = lambda t: {k: [t[a:b] for a, b in v] for k, v in personal_data.pattern_spans(t).items() if v}
    assert spans("é a.b+c@x-y.co.uk, @x.y a@b c@d.e@f.g") == {"email": ["a.b+c@x-y.co.uk", "c@d.e"]}
    assert spans("1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4") == {"ip": ["1.2.3.4", "5.6.7.8", "0001.2.3.4"]}
    assert spans("card 4111 1111-1111 1111 4111111111111112") == {}  # one run of 32 digits
    assert spans("card 4111 1111-1111 1111, not 4111111111111112") == {"card": ["4111 1111-1111 1111"]}
    assert spans("+1 (234) 555-0199. +12") == {"phone": ["+1 (234) 555-0199"]}
    assert spans("a" * 300_000 + "@" + "1" * 300_000) == {}


def test_credentials_are_learnt_and_masked(spark):
    rnd = random.Random(1)
    secret = lambda: "".join(rnd.choice("0123456789abcdef") for _ in range(32))  # invented, opens nothing
    texts = [f"the token = \"{secret()}\" is here" for _ in range(60)] + [f"see chapter_{k} of part{k} in book-number-{k}" for k in range(60)] + [None, ""]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    learnt = personal_data.learn_credentials(docs)
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, learnt).collect()}
    assert all(len(found[k]) == (k < 60) for k in found)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, learnt).collect()}
    assert masked[3] == 'the token = "[CREDENTIAL]" is here' and masked[70] == texts[70] and masked[120] is None


def test_byte_pairs_equal_the_reference_tokenizer(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(file)
    plain.no_truncation()
    plain.no_padding()
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in rows)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in byte_pairs.encode_and_decode(docs, file).collect()) == want
    with open(file, encoding="utf-8") as f:
        coder = byte_pairs.BytePairCoder(f.read())
    text = "a<|endoftext|>b  " + "ab" * 5000
    assert coder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids and coder.decode(coder.encode(text)) == text


def test_long_texts_divide_as_short_ones(monkeypatch, rows):
    monkeypatch.setattr(byte_pairs, "STRETCH", 40)
    for _, text in rows[:60]:
        assert sum(byte_pairs._pieces(text), []) == byte_pairs.PIECES.findall(text)


def test_toxicity_on_held_out_documents(spark):
    rnd = random.Random(8)
    plain = ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(300)]
    bad = [f"{stem}{end}" for stem in ("vilest", "nastig") for end in ("a", "en", "o", "ur", "is", "el")]  # invented insults
    rows = [(k, " ".join(rnd.choice(plain) for _ in range(80)) + (f" {rnd.choice(bad)}!" if k % 5 == 0 else ""), "x") for k in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, "x"), (5001, "", "x"), (None, "vilesta", "x")], "doc_id long, text string, p_toxic string")
    labels = spark.createDataFrame([(k, k % 3 == 0, k % 5 == 0) for k in range(600)], "doc_id long, other boolean, toxic boolean")
    chain = toxicity.fit_chain(docs, labels, ["other", "toxic"])
    got = {r.doc_id: r.p_toxic >= 0.5 for r in toxicity.score_documents(docs, chain).collect()}
    wrong = sum(got[k] != (k % 5 == 0) for k in range(600, 1200))
    assert wrong <= 6 and not got[5000] and not got[5001] and got[None]


def test_empty_tables(spark, empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert exact_duplicates.exact_duplicate_groups(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert language_model.score_texts(empty).count() == 0
    assert personal_data.find_personal_data(empty, personal_data.learn_credentials(empty)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(empty, toxicity.fit_chain(empty, labels, ["toxic"])).count() == 0
    assert archives.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
