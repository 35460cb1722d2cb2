"""Whitening, lexical search and set joins against brute-force versions on small built rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import jaccard_join
from quarry.llm.jaccard_join import joining, keys_of, remaining_pairs, similar_groups, summary
from quarry.llm.lexical_search import search_documents
from quarry.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten


def test_components_of_a_scatter_match_an_eigensolver():
    rng = np.random.default_rng(3)
    a = rng.normal(size=(40, 11)) * np.geomspace(1, 1e-3, 11)
    scatter = a.T @ a
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    assert np.allclose((columns**2).sum(0), np.linalg.eigvalsh(scatter)[::-1], rtol=1e-10)
    assert np.allclose(columns @ columns.T, scatter)


def whitened_by_numpy(rows, components):
    x = {i: [math.floor(64 * np.float64(np.float32(c))) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted(set(map(tuple, x.values()))), float)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    order = np.argsort(-values)[:components]
    white = {i: (np.array(v) - fit.mean(0)) @ axes[:, order] / np.sqrt(values[order]) for i, v in x.items()}
    deviation = {i: sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(0))) for i, v in x.items()}
    return len(fit), white, deviation, values[order] / values.sum()


def test_whiten_matches_numpy(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=5) * [3, 2, 1, 0.5, 0.2]).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(200)]  # copies don't weigh more
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, []), (905, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("n", F.lit("x")).repartition(3)
    got = whiten(df, 3).collect()
    n, white, deviation, explained = whitened_by_numpy(rows, 3)
    assert len(got) == 500 * 3
    sign = {}
    for r in got:
        expected = white[r.vec_id][r.component - 1]
        sign.setdefault(r.component, np.sign(r.whitened * expected))
        assert math.isclose(r.whitened, sign[r.component] * expected, rel_tol=1e-8, abs_tol=1e-9)
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        assert r.identity_error < 1e-9


def test_whiten_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(5)], schema)
    assert {r.component for r in whiten(line).collect()} == {1}


def ranked_by_hand(docs, items, k):
    def terms(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in items:
        scores = []
        for i, b in bags:
            m = 75 + 25 * b.total() * n_docs // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 12 * m)) for t in terms(text)
            )
            scores.append((-score, i is None, i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(best, 1)]
    return found


def made_up_texts(rng, n, vocabulary=400):
    """Random texts whose word frequencies fall off as in natural text."""
    words = [f"w{i}" for i in range(vocabulary)]
    weights = [1 / (i + 1) for i in range(vocabulary)]
    return [" ".join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(n)]


def test_search_matches_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr("quarry.llm.lexical_search.FIRST_VECTORS", 50)
    monkeypatch.setattr("quarry.llm.lexical_search.PASS_BYTES", 1000)
    monkeypatch.setattr("quarry.llm.lexical_search.BLOCK", 700)
    rng = random.Random(5)
    texts = made_up_texts(rng, 600)
    texts += texts[:40] + [None, "", " .,; ", "Ünï-W3_w3 W3\x7fw9", "w1 " * 5000]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(i, t) for i, t in enumerate(made_up_texts(rng, 30) + [None, "", "w3 w3 w3", "unknown terms", "ünï ÜNÏ", "w0"])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("length", F.lit("x")).repartition(4)
    got = search_documents(df, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(docs, items, 7)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs, items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []


def groups_by_hand(docs, percent):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, root = [shingles(t) for _, t in docs], list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(docs))


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = rng.choices(["x", "y", "z"], k=rng.randint(0, 1))
    return " ".join(words)


@pytest.mark.parametrize("percent", [90, 70])
def test_similar_groups_match_comparing_all(spark, percent, monkeypatch):
    monkeypatch.setattr("quarry.llm.jaccard_join.MEMBERS", 8)
    rng = random.Random(percent)
    texts = []
    for size in [1, 2, 3, 5, 8, 11, 12, 13, 14, 16, 19, 20, 22, 25, 30, 40, 60, 90, 150, 400]:
        base = " ".join(f"w{rng.randrange(300)}" for _ in range(size))
        texts += [edited(rng, base, rng.randint(0, 1 + size // 25)) for _ in range(25)]
    texts += [None, "", " \t", "W1  w2\nw3", "w1 w2 w3", "w1 w2 w3"]
    order = rng.sample(range(len(texts)), len(texts))
    docs = list(zip(order, texts))
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit("x")).repartition(3)
    assert sorted(map(tuple, similar_groups(df, percent).collect())) == groups_by_hand(docs, percent)


def test_similar_groups_read_the_texts_twice(spark, monkeypatch):
    readers, store = [], jaccard_join.materialize

    def stored(df, job):
        if "doc_id" in df._jdf.queryExecution().optimizedPlan().toString():
            readers.append(job)
        return store(df, job)

    monkeypatch.setattr(jaccard_join, "materialize", stored)
    rng = random.Random(6)
    base = " ".join(f"w{i}" for i in range(300))
    texts = [edited(rng, base, rng.randint(0, 14)) for _ in range(40)]
    docs = [(i, t) for i, t in enumerate([*texts, texts[0], texts[0], None, ""])]
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == groups_by_hand(docs, 90)
    assert readers == ["jaccard_signatures", "jaccard_texts"]  # however often pairs are checked


def test_pairs_to_check_stay_below_the_members_of_a_list(spark):
    base = np.random.default_rng(3).integers(0, 2**64, 300, np.uint64)
    sets = [np.delete(base, i) for i in range(60)]  # each is linked with all others
    about = spark.createDataFrame([(i, len(s), bytearray(summary(s))) for i, s in enumerate(sets)], "node long, n long, bits binary")
    members = about.selectExpr("explode(array(1L, 2L)) as list", "-1L as pivot", "node", "node as root").coalesce(1)
    pairs = remaining_pairs(members, about, 90, every=False).collect()
    assert len({node for pair in pairs for node in pair}) == 60
    assert len(pairs) <= 2 * 59
    assert len(remaining_pairs(members, about, 90).collect()) == 60 * 59 // 2


def test_joining_pairs_reach_what_all_pairs_reach():
    def parts(pairs):
        part = list(range(40))
        for a, b in pairs:
            part = [part[a] if p == part[b] else p for p in part]
        return {frozenset(i for i in range(40) if part[i] == p) for p in part}

    rng = np.random.default_rng(4)
    for count in [0, 1, 10, 30, 60, 400]:
        groups, apart = rng.integers(0, 40, (2, count)), rng.integers(0, 9, count)
        groups = groups[:, groups[0] != groups[1]]
        chosen = joining(groups, apart[: groups.shape[1]])
        assert parts(groups[:, chosen].T) == parts(groups.T)
        assert len(chosen) == 40 - len(parts(groups.T))


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(2)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        for _ in range(20):
            union = rng.integers(0, 2**64, size, np.uint64)
            apart = size // 10  # of the union, so the sets are just linked
            split = rng.integers(0, apart + 1)
            a, b = np.sort(union[split:]), np.sort(np.delete(union, np.arange(split, apart)))
            shared = set((keys_of(a) >> np.uint64(2)).tolist()) & set((keys_of(b) >> np.uint64(2)).tolist())
            assert shared, (size, split)


def test_similar_groups_of_an_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
