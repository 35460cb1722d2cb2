"""Corpus operators against brute force, the tokenizers library and held-out labels."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (
    bpe, byte_alphabet, components, decontaminate, language, pieces, quality, repeats, simhash, suffixes, token_counts, token_files,
    toxicity, url_rules,
)
from quarry.llm.components import connected_components
from quarry.session import materialize

# Made-up texts with the oddities that real corpora have.
ODD = [
    None, "", " ", "\n\n", "a  b \n c <|endoftext|> d", " x", "\x85z \x1c q", "a" * 300 + " " + "ab" * 200,
    "漢字 😀 don't we'll  ", "\t\ttab\r\n  end \n", "same text", "same text", "word " * 3000,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "id", 1) for i, t in enumerate(ODD)] + [(None, "no id", "x", None), (3, "repeated id", None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, fp int")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(byte_alphabet.vocabulary_path())


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_library_and_decodes_back(odd_docs, tokenizer):
    path = byte_alphabet.vocabulary_path()
    rows = bpe.decode_ids(bpe.encode_texts(odd_docs, path, [" b", " word", " the"]), path).collect()
    want = Counter((r.doc_id, tuple(expected_ids(tokenizer, r.text)), r.text or "") for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in rows) == want


def test_frequent_words_are_bounded(spark):
    docs = spark.createDataFrame([("a a a a b b",), ("a b c d",), (" \n",), (None,)], "text string")
    assert bpe.frequent_words(docs, 10) == [" a", " b", " c", " d"]
    assert bpe.frequent_words(docs, 3) == [" a", " b"]  # c, d and the line end are used equally often
    assert bpe.frequent_words(docs.where("text is null")) == []


def test_lexicon_holds_exactly_its_words(tmp_path):
    rng = random.Random(0)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 6))): [i, i + 1] for i in range(200)}
    path = tmp_path / "lexicon"
    path.write_bytes(bpe.build_lexicon(words))
    lexicon = bpe.Lexicon(str(path))
    tried = [bytes(w) for n in range(1, 6) for w in itertools.product(b"abc", repeat=n)]
    for word, place in zip(tried, lexicon.find(tried)):
        assert (lexicon.ids_at(place).tolist() if place >= 0 else None) == words.get(word)


def test_token_files_hold_the_stream_in_order(odd_docs, tokenizer, scratch):
    index = token_files.write_token_files(odd_docs, scratch, byte_alphabet.vocabulary_path(), length=16)
    rows = sorted(token_files.stored_checksums(index).collect(), key=lambda r: r.start)
    docs = sorted(odd_docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    at = 0
    for row, doc in zip(rows, docs, strict=True):
        ids = [*expected_ids(tokenizer, doc.text), 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc.doc_id, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    ids, mask = token_files.SequenceReader(rows[0].file).sequence(0)
    assert len(ids) == 16 and np.unpackbits(mask, count=16, bitorder="little").tolist() == [1] * 16
    assert not ids.flags.owndata and not mask.flags.owndata


@pytest.mark.parametrize("size,kind", [(1 << 16, np.uint16), ((1 << 16) + 1, np.uint32)])
def test_sequences_and_masks_at_the_end_of_a_stream(scratch, size, kind):
    stream = np.random.default_rng(1).integers(0, size, 12 * token_files.SEQUENCES_PER_BATCH + 5).astype(np.uint32)
    stream[3] = size - 1
    writer = token_files.SequenceWriter(f"file://{scratch}/x.arrow", 12, size)
    for part in np.split(stream, [7, 7, 5000]):
        writer.add(part)
    writer.close()
    reader = token_files.SequenceReader(f"file://{scratch}/x.arrow")
    assert np.concatenate(list(reader.stretch(2, len(stream) - 2))).tolist() == stream[2:].tolist()
    ids, mask = reader.sequence(token_files.SEQUENCES_PER_BATCH)
    assert ids.dtype == kind and ids.tolist() == [*stream[-5:], *[0] * 7]
    assert np.unpackbits(mask, count=12, bitorder="little").tolist() == [1] * 5 + [0] * 7


def test_token_counts_equal_greedy_matching(spark, odd_docs):
    tokens = {b"th", b"the", b"ab", b"abab", b" b", b"word", b" word "}
    every = tokens | {bytes([b]) for b in range(256)}

    def greedy(word):
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in every) :]
            n += 1
        return n

    words = [b"", b"the", b"thab", b"ababab", b" wordy", b"x" * 50, *(b"abthe" * k for k in range(30))]
    assert token_counts.LongestMatchCounter(tokens).count(words).tolist() == [greedy(w) for w in words]
    counted = token_counts.count_tokens(odd_docs, byte_alphabet.vocabulary_path())
    assert {r.n_tokens for r in counted.where("doc_id < 2").collect()} == {0}
    assert counted.count() == odd_docs.count()


def test_pieces_join_to_the_text():
    values = pieces.PieceValues(lambda xs: xs, limit=3)
    texts = [t or "" for t in ODD]
    assert ["".join(v) for v in values.of(texts)] == texts
    assert ["".join(v) for v in values.of(texts)] == texts


def test_common_pieces_are_computed_once():
    computed = []
    values = pieces.PieceValues(lambda xs: computed.extend(xs.to_pylist()) or xs, limit=10)
    for i in range(20):
        list(values.of([f"the and {i} x{i}", f"the  {i}"]))
    assert (computed.count("the"), computed.count(" and")) == (1, 1)


def test_remembered_pieces_take_little_memory():
    words = " ".join(f"w{i}" for i in range(100_000))
    tracemalloc.start()
    values = pieces.PieceValues(lambda xs: xs)
    list(map(len, values.of([words])))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 1_000_000 and values.distinct(pa.array([words]))[2].tolist() == [100_000]


def test_url_rules(spark):
    urls = [
        ("http://a.net/x", "block"), ("http://a.net", "allow"), ("HTTP://EXAMPLE.NET/en/1?q#f", "allow"),
        ("https://m.example.com/de/", "block"), ("https://m.example.com/de", "allow"), ("http://myexample.net/en/", "block"),
        ("x.net/en/", "allow"), ("", "allow"), (None, "allow"), ("http://b.org/fr/?a", "allow"),
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, (u, _) in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    assert [got[i].verdict for i in range(len(urls))] == [v for _, v in urls]
    assert (got[2].host, got[2].path, got[2].rule) == ("EXAMPLE.NET".lower(), "/en/1", "example.net/en/")
    assert (got[8].host, got[8].path, got[8].rule) == ("", "", None)
    trie = url_rules.UrlTrie([url_rules.Rule("block", "a.b", "/en"), url_rules.Rule("allow", "a.b", "/english/x")])
    assert trie.find("a.b", "/english").verdict == "block" and trie.find("c.a.b", "/english/xy").verdict == "allow"


def test_quality_counts_equal_plain_python(spark, odd_docs):
    import re

    extra = ["one two three four one two three", "x\nx\n \n \ny x\nx", "a#*$%&|<>b " * 60, "the of and " * 40]
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id long, text string")
    ).withColumn("lang", F.lit("en"))
    described = quality.describe(docs)
    for r in quality.judge_quality(described, quality.language_references(described)).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed
        )
        assert not (failed and r.kept)
    assert quality.language_references(described.limit(0)) == {}


def test_common_words_count_in_any_case_and_with_punctuation(spark):
    words = F.split(F.lit("The, (of) \u201eAND\u201c the-of xyz ..."), " ")
    counts = spark.range(1).select(quality.word_histogram(words)).first()[0]
    assert {w: n for w, n in zip([*quality.WORDS, None], counts) if n} == {"the": 1, "of": 1, "and": 1, None: 3}


def test_texts_without_common_words_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    described = materialize(quality.describe(docs), "test_quality")
    references = quality.language_references(described)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").select("doc_id")
    clean = materialize(quality.judge_quality(described, references).where("not base_failed").join(labels, "doc_id"), "test_quality")
    assert clean.agg(F.avg(F.col("kept").cast("int"))).first()[0] > 0.99
    # Made up for the test: the same texts with a word that no language has for each common one.
    common = rf"(?i)(?<![\p{{L}}])({'|'.join(quality.WORDS)})(?![\p{{L}}])"
    swapped = clean.select("doc_id", F.regexp_replace("text", common, "thanon").alias("text"), "lang")
    judged = quality.judge_quality(quality.describe(swapped), references)
    assert judged.where("kept").count() == 0
    # In a language without a reference, these words say nothing.
    for other in ("pl", None):
        labelled = quality.describe(swapped.withColumn("lang", F.lit(other).cast("string")))
        assert quality.judge_quality(labelled, references).where("not kept").where("not base_failed and class_distance < 0.2").count() == 0


def test_components_join_the_links_once_a_step(spark, monkeypatch):
    joins = []

    def written(df, job):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner"))
        return materialize(df, job)

    monkeypatch.setattr(components, "materialize", written)
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 60)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(21), 0) | {50: 50, 60: 50}
    assert max(joins) == 1


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(400):
        x = rng.choice(sorted(prints))
        for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
            x ^= 1 << bit
        prints.add(x)
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(12)}
    parent = {x: x for x in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for x, y in itertools.combinations(sorted(prints), 2):
        if (x ^ y).bit_count() <= 2:
            parent[root(y)] = root(x)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    links = simhash.near_links(spark.createDataFrame([(signed(x),) for x in prints], "fp long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    groups = lambda of: sorted(sorted(map(signed, g)) for g in _grouped(prints, of))
    assert groups(root) == groups(lambda x: found.get(signed(x), signed(x)))


def _grouped(items, of):
    groups: dict = {}
    for x in items:
        groups.setdefault(of(x), []).append(x)
    return groups.values()


def test_near_duplicate_groups_of_odd_rows(odd_docs):
    got = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(got) == odd_docs.count()
    group = {r.doc_id: r.component_id for r in got if r.doc_id != 3}
    assert group[0] == group[1] == group[2] == 0 and group[10] == group[11] == 10
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_suffix_array_and_prefixes():
    rng = random.Random(3)
    for _ in range(150):
        text = np.array([*(rng.randint(1, rng.choice([1, 3])) for _ in range(rng.randint(0, 60))), 0], np.int16)
        order = suffixes.suffix_array(text, 200).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = suffixes.permuted_prefixes(text, np.array(order), 20)
        for before, at in zip(order, order[1:]):
            a, b = text[before:].tolist(), text[at:].tolist()
            assert shared[at] == min(20, len(os.path.commonprefix([a, b])))


@pytest.mark.parametrize("members,part", [(1000, 1 << 20), (1, 64)])
def test_repeats_equal_brute_force(spark, monkeypatch, members, part):
    monkeypatch.setattr(repeats, "MEMBERS", members)
    monkeypatch.setattr(repeats, "PART", part)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdé \n", k=n))
    shared = [text(150), text(90)]
    texts = [text(rng.randint(0, 200)) + rng.choice(shared)[rng.randint(0, 40) :] + text(rng.randint(0, 99)) for _ in range(40)]
    texts += [None, "", "z" * 300, "z" * 80, texts[0]]
    size, seen = 60, Counter()
    bodies = [(t or "").encode() for t in texts]
    for b in bodies:
        seen.update(b[i : i + size] for i in range(len(b) - size + 1))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, size).collect()}
    for i, b in enumerate(bodies):
        gone = {k for s in range(len(b) - size + 1) if seen[b[s : s + size]] > 1 for k in range(s, s + size)}
        runs = sum(k - 1 not in gone for k in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), len(gone), runs)
        assert bytes(got[i].kept) == bytes(c for k, c in enumerate(b) if k not in gone)


def test_a_line_in_thousands_of_different_texts_is_removed(spark):
    rng = random.Random(9)
    line = "".join(rng.choices("abcdefgh ", k=230))
    before, after = ("".join(rng.choices("abcdefgh ", k=400_000)) for _ in range(2))
    texts = [before[i * 100 : i * 100 + 100] + line + after[i * 100 : i * 100 + 100] for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    alike = lambda a, b: len(os.path.commonprefix([a, b]))
    got = repeats.remove_repeats(docs).collect()
    left, right = Counter(t[99] for t in texts), Counter(t[330] for t in texts)
    assert len(left) > 1 < len(right) and len(got) == 3000
    ends, heads = sorted(t[:100][::-1] for t in texts), sorted(t[330:] for t in texts)
    for r in got:
        text = texts[r.doc_id]
        i, j = ends.index(text[:100][::-1]), heads.index(text[330:])
        reach = max(alike(ends[i], ends[k]) for k in (i - 1, i + 1) if 0 <= k < 3000)
        reach += max(alike(heads[j], heads[k]) for k in (j - 1, j + 1) if 0 <= k < 3000)
        assert r.n_removed == 230 + reach and r.n_spans == 1


def test_benchmark_items_are_found(spark, sf001):
    items = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").collect()]
    clean = " ".join(f"w{i}" for i in range(400))
    edited = items[0].split()
    edited[0] = "changed"
    texts = [clean, f"{clean} {items[0]} {clean}", f"x {' '.join(edited)} y", items[1].upper(), None, "", items[2][: len(items[2]) // 2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (900, None), (901, ""), (902, "only three words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, bench).collect()}
    assert got == {(1, 0), (2, 0), (3, 1)}


def test_every_item_is_searched_for_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 2)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(5)]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, bench).collect())
    assert got == [(i, i) for i in range(5)]


def test_language_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_rows(odd_docs):
    model = language.LanguageModel.learn({"a": "the cat and the dog", "b": "der hund und die katze", "c": "123"})
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_docs, model).collect()}
    assert got[0] == got[1] == got[2] == ("und", 0.0) and len(model.languages) == 2
    counts, _ = model.phrases(["the dog and the cat", "und die katze"])
    assert counts[0, 0] < counts[0, 1] and counts[1, 1] < counts[1, 0]
    empty = language.LanguageModel.learn({})
    assert {r.lang_pred for r in language.identify_languages(odd_docs, empty).collect()} == {"und"}


def test_every_one_of_many_languages_is_learned(spark):
    names = [f"l{i:03}" for i in range(210)]
    docs = spark.createDataFrame([(n, f"{chr(97 + k % 26)}b") for n in names for k in range(64)], "lang string, text string")
    assert language.learn_languages(docs).languages == names


def test_one_reliable_vote_is_enough():
    votes = np.zeros((1000, 5))
    for voter in range(5):  # each voter knows other texts, as words of different languages do
        votes[voter * 20 : voter * 20 + 20, voter] = 1
    p = toxicity.label_model(votes, 0.1, np.full(5, 0.95))
    assert p[:100].min() > 0.8 and p[100:].max() < 0.1


def test_patterns_vote_on_whole_texts():
    # Made-up texts for the test.
    texts = ["what an i**t", "you f**l", "a b**d one", "s**m"] * 3 + ["a * b", "good", "2 ** 3", "fine"] * 9
    model = toxicity.fit_toxicity(texts, [1] * 12 + [0] * 36)
    assert model.score("such an x**y") > 0.5 > 0.3 > model.score("such a thing * here")


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.93
    assert toxicity.fit_toxicity([], []).score("anything") < 0.3


def test_pipeline(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, sf001).count() < docs.count()
    odd = odd_docs.select("doc_id", "text", F.col("id").alias("lang"), F.lit("s").alias("source"), F.lit(1).cast("long").alias("n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, sf001).columns == odd.columns
        assert stage(spark, odd.limit(0), sf001).count() == 0
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, odd, sf001).collect()}
    assert 10 in kept and 11 not in kept and None in kept
