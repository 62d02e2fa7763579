"""The groups of linked documents against a comparison of all pairs."""

import itertools
import random
import re

import pytest

from lotledger.llm.jaccard_join import _across, linked_groups


def all_pairs(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), ids[group[i]]) for i in range(len(rows))), key=str)


def near_copies(seed):
    """Made-up texts: a large group of copies with a few changed words each, small groups and odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.choice([1, 2, 5])))
    rows = []
    for copies, length in [(60, 120), (5, 30), (5, 200), *[(1, 50)] * 20]:
        base = [word() for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rnd.choice([0, 1, 2, 3, 4, 6])):
                text[rnd.randrange(length)] = word()
            rows.append((len(rows), rnd.choice([" ", "\n", "\t "]).join(text)))
    return rows


@pytest.mark.parametrize("seed,width,percent", [(1, 4, 85), (2, 5, 80), (3, 1, 70)])
def test_same_groups_as_all_pairs(spark, monkeypatch, seed, width, percent):
    monkeypatch.setattr("lotledger.llm.jaccard_join.CROWDED", seed)
    rows = near_copies(seed)
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), width, percent)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == all_pairs(rows, width, percent)


def test_large_family_in_blocks(spark, monkeypatch):
    """Made-up copies of one text, half of them just too different to link, compared in many small blocks."""
    monkeypatch.setattr("lotledger.llm.jaccard_join.BLOCK", 7)
    rnd = random.Random(4)
    base, rows = [f"word{i}" for i in range(150)], []
    for i in range(120):
        text = list(base)
        for _ in range(rnd.choice([1, 2, 3, 4, 5, 6])):
            text[rnd.randrange(len(text))] = rnd.choice(["other", "more", f"own{i}"])
        rows.append((i, " ".join(text)))
    expected = all_pairs(rows, 4, 85)
    assert 10 < len({group for _, _, group in expected}) < 110
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), 4, 85)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == expected


def test_copy_with_rare_words_added(spark):
    """Made-up texts: one, and a copy followed by words that are rarer than all of its own."""
    text = [f"word{i}" for i in range(100)]
    rows = [(1, " ".join(text)), (2, " ".join(text + [f"rare{i}" for i in range(12)]))]
    # Other texts make the shared words frequent, but link with neither.
    rows += [(3 + i, " ".join([word] * 3)) for i, word in enumerate(text)]
    expected = all_pairs(rows, 4, 85)
    assert (2, 109, 1) in expected
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == expected


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (6, "one two three"), (None, "one two"),
            (7, "É b c d e f"), (7, "é b c d e f"), (8, "a b c d e f g"), (8, "a b c d e f g"), (9, "x " * 50_000), (10, "X " * 9)]
    got = linked_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == all_pairs(rows, 4, 85)


def test_empty_table(spark):
    assert linked_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_out_of_reach_make_no_rows(spark):
    """Of three sets in different components that may be equal by their parts, the third meets the others at its last n-gram."""
    place = {"many": 3, "most": 1, "largest": 1, "n": 100, "usable": 100, "end": 5, "bits": 0, "parts": [0] * 16, "gram": 7}
    rows = [{**place, "set": i, "component": i, "pos": pos, "rank": 0} for i, pos in ((1, 0), (2, 0), (3, 99))]
    schema = "gram long, set long, component long, largest long, many long, most long, n long, usable long, end long, pos long, rank long, bits long, parts array<long>"
    found = _across(spark.createDataFrame(rows, schema), 85).collect()
    assert [(*sorted((r.a, r.b)), r.a_n, r.a_rest, r.b_n, r.b_rest) for r in found] == [(1, 2, 100, 99, 100, 99)]
