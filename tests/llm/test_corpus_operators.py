"""The corpus operators on small made-up rows, odd ones included, against plain restatements."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.llm import line_dedup, line_quality, mixing, nearest, packing, quality_rules, suffix_dedup, toxicity, url_filter

TEXT = "doc_id long, text string"


def test_repeated_lines_keep_their_first_occurrence(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "b\nc\nd"), (6, "b\nc\nd"), (None, "a\nb\nc")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, TEXT))
    assert sorted(((r.doc_id, r.text, r.n_removed_lines) for r in got.collect()), key=str) == sorted([
        (1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (3, "a\nb", 0), (4, None, 0), (5, "", 0), (6, "", 3), (6, "", 3), (None, "", 3)], key=str)
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], TEXT)).count() == 0


def test_repeated_strings_against_a_count_of_all(spark):
    rnd = random.Random(5)
    text = lambda n: "".join(rnd.choices("abcdé ", k=n))
    shared, short = text(700), text(300)
    rows = [(i, text(rnd.randrange(300)) + rnd.choice([shared, shared[100:600], short, ""]) + text(rnd.randrange(300))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "ab" * 900), (103, shared), (103, shared), (104, text(900) * 2)]
    data = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(b[i:i + 400] for _, b in data for i in range(len(b) - 399))
    want = []
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for at in range(len(b) - 399):
            if count[b[at:at + 400]] > 1:
                gone[at:at + 400] = True
        want.append((i, len(b), bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, TEXT).repartition(4))
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got.collect()) == sorted(want)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, ("w " * (i % 7 + 1)), None if i % 10 == 9 else f"s{i % 3}") for i in range(600)] + [(None, None, "s0"), (7, "", "s9")]
    got = mixing.mixture(spark.createDataFrame(rows, TEXT + ", source string")).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 2 * got["size"]).all()
    assert abs(got["taken"].sum() - 1.5 * got["size"].sum()) < 30
    for _, part in got.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 7
    assert mixing.mixture(spark.createDataFrame([], TEXT + ", source string")).count() == 0


def test_leaves_share_or_fill_blocks(monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    assert nearest.deal_leaves({0: 60, 1: 40, 2: 1, 3: 250, 4: 30}) == {0: (0, 1), 1: (0, 1), 2: (1, 1), 3: (2, 3), 4: (5, 1)}


@pytest.mark.parametrize("block", [nearest.BLOCK, 20])
def test_nearest_is_exact_where_all_leaves_are_few(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK", block)
    rnd = np.random.default_rng(3)
    vectors = rnd.normal(size=(300, 5)).round(3).tolist()
    rows = list(enumerate(vectors)) + [(300 + i, vectors[0]) for i in range(30)] + [
        (400, None), (401, [0.0] * 5), (402, [1.0, None, 0.0, 0.0, 0.0]), (403, [float("nan")] * 5), (404, [1.0]), (None, vectors[1])]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, recall=1.0).toPandas()
    ids, x = np.arange(330), np.array(vectors + [vectors[0]] * 30)
    hits = 0
    for query, part in got.groupby("query_id"):
        score = (x * x[query]).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if i != query][:20]
        assert len(part) == 20
        hits += len(set(order) & set(part["vec_id"]))
    assert got["query_id"].nunique() == 17 and hits >= 0.9 * 17 * 20


def test_tied_neighbours_go_to_the_smaller_ids(spark):
    """Different vectors with the same product, more than a leaf passes on."""
    rng = np.random.default_rng(1)
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, float(rng.integers(-3, 4)), i / 1000]) for i in range(1, 200)]
    got = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, recall=1.0)
    assert [(r.vec_id, r.score) for r in got.orderBy("rank").collect()] == [(i, 1.0) for i in range(1, 21)]


def test_packing_against_a_plain_loop(spark):
    """Made-up texts, odd ones included: ids equal the tokenizer's, and pieces fill the sequences without gaps."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rnd = Tokenizer.from_file(path), random.Random(8)
    letters = [*"abAB12.,!?'<|>#éßİ क़中。 \n", "'s", "\u0301", "<|endoftext|>", " "]
    texts = [None, "", " \t\n", "x " * 300, "repeated", "repeated", *["".join(rnd.choices(letters, k=rnd.randrange(80))) for _ in range(300)]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], TEXT + ", start string").repartition(3)
    pieces = packing.pack(docs, path, length=50).orderBy("sequence_id", "offset").collect()
    place, ids = 0, {i: [] for i in range(len(texts))}
    for r in pieces:
        assert (r.sequence_id, r.offset, r.start) == (place // 50, place % 50, len(ids[r.doc_id])) and 0 < r.length <= 50 - r.offset
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        place += r.length
        assert len(r.ids) == 4 * r.length
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in pieces)
    assert packing.pack(spark.createDataFrame([], TEXT), path).count() == 0


def test_word_memory_forgets_old_words_first():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), most=50)
    for i in range(40):
        text = " ".join(["common", *[f"w{'abcdefghij'[i % 10]}{'abcdefghij'[j]}{'abcd'[i // 10]}" for j in range(10)]])
        data = np.frombuffer(text.encode(), np.uint8)
        ids, n = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids and n.tolist() == [len(ids)]
        assert len(encoder.known) <= 61


def test_classifiers_tell_held_out_rows_apart(spark):
    rnd = random.Random(1)
    words = ["".join(rnd.choices("abcdefg", k=5)) for _ in range(200)]
    prose = lambda: [" ".join(rnd.choices(words, k=12)) for _ in range(4)]
    rows, labels = [], []
    for i in range(400):
        bad, toxic, text = i % 4 == 0, i % 5 == 0, prose()
        text[2] = text[2].upper().replace(" ", "### ") if bad else text[2]
        text[1] += " nasty rotten" if toxic else ""  # stand-ins for insults
        rows.append((i, "\n".join(text)))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "x")]
    docs, known = spark.createDataFrame(rows, TEXT), spark.createDataFrame(labels[:300], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.quality for r in line_quality.quality(docs, known).collect()}
    harm = {r.doc_id: r.toxicity for r in toxicity.toxicity(docs, known).collect()}
    assert len(good) == len(harm) == len(rows) and all(0 <= s <= 1 for s in [*good.values(), *harm.values()])
    assert all((good[i] > 0.5) == bool(q) and (harm[i] > 0.5) == bool(t) for i, q, t in labels[300:])


def test_few_examples_and_rare_words_give_evidence(spark):
    """Made-up texts; no word is in more than two examples."""
    rows = [(1, "rotten fish"), (2, "rotten eggs"), (3, "green hills"), (4, "green fields"), (5, "eggs unheard"), (6, "fields"), (7, "other")]
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(spark.createDataFrame(rows, TEXT), labels).collect()}
    assert got[5].toxicity > got[6].toxicity
    assert [[e.doc_id for e in got[i].toxicity_evidence] for i in (5, 6, 7)] == [[2], [4], []]
    assert got[5].toxicity_evidence[0].cosine < got[6].toxicity_evidence[0].cosine


def test_nearest_examples_against_all_cosines():
    rng = np.random.default_rng(3)
    topic = rng.integers(0, 20, 3000)
    share = np.where(np.arange(640) < 40, 0.2, np.where(np.arange(640) % 20 == topic[:, None], 0.3, 0.002))
    share[7] = 0  # an example without terms
    row, term = np.argwhere(rng.random((3000, 640)) < share).T
    count, idf, label = rng.integers(1, 5, len(row)), np.where(np.arange(640) < 40, 0.1, 1 + rng.random(640)), rng.integers(0, 2, 3000)
    index = toxicity.Index(row, term, count, idf, label, list(range(3000)))
    weight = np.zeros((3000, 640))
    weight[row, term] = (1 + np.log(count)) * idf[term]
    weight /= np.maximum(np.linalg.norm(weight, axis=1, keepdims=True), 1e-9)
    texts = np.setdiff1d(np.arange(0, 3000, 50), [7])
    mine = np.isin(row, texts)
    own = index.place_of[np.searchsorted(np.unique(row), texts)]
    near, visited = index.nearest(np.searchsorted(texts, row[mine]), term[mine], count[mine], np.zeros(len(texts)), own)
    assert visited < 0.5 * len(texts) * index.blocks
    for i, (places, cosines) in zip(texts, near):
        want = weight @ weight[i]
        want[i] = 0
        found = np.array(index.ids)[places]
        assert i not in found and 7 not in found
        assert cosines == pytest.approx(want[found], abs=1e-5)
        assert cosines == pytest.approx(np.sort(want[want > 0])[::-1][:toxicity.NEIGHBOURS], abs=1e-5)


def test_nearest_examples_in_small_steps(monkeypatch):
    """However few postings are added up at a time, the nearest examples are the same."""
    rng = np.random.default_rng(5)
    row, term = np.argwhere(rng.random((2000, 500)) < 0.04).T
    count = np.ones(len(row), int)
    index = toxicity.Index(row, term, count, np.ones(500), rng.integers(0, 2, 2000), list(range(2000)))
    texts = row < 100
    steps, ranges = [], toxicity.ranges
    monkeypatch.setattr(toxicity, "ranges", lambda start, size: steps.append(size.sum()) or ranges(start, size))
    search = lambda: index.nearest(row[texts], term[texts], count[texts], np.zeros(100))[0]
    whole = search()
    most = max(steps)
    steps.clear()
    monkeypatch.setattr(toxicity, "POSTINGS", 10_000)
    few = search()
    assert max(steps[1:]) < 20_000 < most  # the first step lists blocks, not postings
    for (a, x), (b, y) in zip(whole, few):
        assert a.tolist() == b.tolist() and x.tolist() == y.tolist()


def test_binomial_bound_and_cutoffs():
    assert quality_rules.at_most(0, 100, 0.01) == pytest.approx(0.99**100)
    good, bad = np.zeros(101, int), np.zeros(101, int)
    good[5], bad[60] = 5000, 100
    assert quality_rules.choose_cutoff(good, bad, 0.005, 0.01) == 59
    assert quality_rules.choose_cutoff(good // 100, bad, 0.005, 0.01) is None


def test_urls(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    urls = ["http://x.A.net/en/1?q", "http://a.net/de", "http://a.net", None, "nothing", "https://bnet/x#y"]
    got = url_filter.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), rules)
    assert [(r.host, r.path, r.rule) for r in got.orderBy("page_id").collect()] == [
        ("x.a.net", "/en/1", "a.net/en/"), ("a.net", "/de", "net/"), ("a.net", "", None), ("", "", None), ("", "", None), ("bnet", "/x", None)]
