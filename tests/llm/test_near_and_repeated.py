"""Repeated passages and near duplicates against brute force."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from folioscope.llm import ngram_join, suffix_dedup

DOCS = "doc_id long, text string"


def without_repeats(rows, length, later):
    places = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            places[data[at:at + length]].append((i, at))
    removed = [set() for _ in rows]
    for found in places.values():
        for i, at in (found[1:] if later else found) if len(found) > 1 else []:
            removed[i].update(range(at, at + length))
    return [(d, len(r), sum(at - 1 not in r for at in r), bytes(b for at, b in enumerate((t or "").encode()) if at not in r))
            for (d, t), r in zip(rows, removed)]


@pytest.mark.parametrize("later,most", [(False, 200_000), (True, 200_000), (False, 1), (True, 1)])
def test_repeated_passages(spark, later, most):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 90))) for _ in range(9)]
    rows = [(0, None), (1, ""), (2, "ab" * 150), (3, "a" * 130)]
    for i in range(4, 40):
        parts = [p[rng.randint(0, len(p) // 2):] for p in rng.choices(passages, k=rng.randint(1, 3))]
        rows.append((i, word().join(parts)))
    rows.append((40, rows[10][1]))
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3), 40, later, most)
    got = sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect())
    assert got == without_repeats(rows, 40, later)


def test_first_passages_stay_with_all_columns(spark):
    passage = "é" * 60 + " once upon a time there was a passage that two documents share " * 3
    docs = spark.createDataFrame([(1, "x " + passage, 3, "a"), (2, passage + " y", 3, None), (None, "short", 3, "b"), (4, None, 0, "c")],
                                 "doc_id long, text string, n_chars long, kept string")
    rows = {r.doc_id: r for r in suffix_dedup.keep_first_passages(docs).collect()}
    assert rows[1].text == "x " + passage and rows[1].kept == "a" and rows[4].text is None
    assert rows[2].n_chars == len(rows[2].text) < 10


@pytest.mark.parametrize("later,most", [(False, 200_000), (True, 200_000), (True, 1)])
def test_passages_of_documents_without_id(spark, later, most):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(300))
    rows = [(None, passage[:200]), (None, passage[:200]), (5, passage[50:250]), (6, "x" + passage[100:]), (7, passage[:200])]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, DOCS).repartition(3), 40, later, most).collect()
    removed = sorted((r.doc_id or 0, r.n_removed) for r in got)
    assert removed == ([(0, 0), (0, 0), (5, 150), (6, 150), (7, 200)] if later else [(0, 200), (0, 200), (5, 200), (6, 150), (7, 200)])


def components(rows, words, percent):
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(d, len(s), rows[g][0]) for (d, _), s, g in zip(rows, sets, group)]


def test_near_duplicates(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \t"), (3, "A b"), (4, "a B"), (5, "a b c")]
    for size in (6, 30, 120, 300):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for _ in range(40):
            edited = list(base)
            for _ in range(int(size * rng.random() * 0.12)):
                edited[rng.randrange(size)] = f"w{rng.randrange(400)}"
            rows.append((len(rows), " ".join(edited)))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4), 4, 85)
    assert sorted(map(tuple, got.collect())) == components(rows, 4, 85)


def test_long_near_duplicates(spark):
    rng = random.Random(6)
    rows = []
    for size in (1000, 1060, 2100, 4090):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        for share in (0, 0.02, 0.035, 0.045, 0.06, 0.1):
            edited = [w if rng.random() >= share else "other" for w in base]
            rows.append((len(rows), " ".join(edited[:len(edited) - rng.randrange(size // 20)])))
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4), 4, 85)
    assert sorted(map(tuple, got.collect())) == components(rows, 4, 85)


def test_long_texts_that_share_a_phrase_are_not_verified(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(f"w{rng.randrange(9000)}" for _ in range(6000 + 10 * i))) for i in range(12)]
    texts = spark.createDataFrame(rows, DOCS).selectExpr("doc_id", "doc_id as copy", "text")
    block = ngram_join.signatures(texts, 5).where("node is not null").selectExpr("*", "1L as shingle", "1 as parts", "node as label")
    assert ngram_join.block_pairs(block, 80, False).count() == 0


def test_only_sets_of_near_sizes_form_blocks(spark):
    rows = spark.createDataFrame([(1, 1, 100), (1, 2, 85), (1, 3, 50), (2, 4, 10), (2, 5, 200), (3, 6, 7), (4, 7, 20), (4, 8, 20)],
                                 "shingle long, node long, n long")
    assert sorted(r.node for r in ngram_join.of_near_sizes(rows, 85).collect()) == [1, 2, 7, 8]


def test_near_copies_of_a_text_without_id(spark):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join([*words[:-1], "end"])
    rows = [(None, text), (7, text), (9, near)]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), 4, 85).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, 7), (7, 7), (9, 7)}


def test_other_text_of_a_dropped_id_stays(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "end"]), "quite another text of the same id"
    rows = [(1, text), (2, near), (2, other), (None, near), (None, None)]
    got = ngram_join.keep_first_of_group(spark.createDataFrame(rows, DOCS)).collect()
    assert {tuple(r) for r in got} == {(1, text), (2, other), (None, None)} and len(got) == 3


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART", 7)
    test_near_duplicates(spark)


def test_few_pairs_are_held_at_once(monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRS_HELD", 1000)
    monkeypatch.setattr(ngram_join, "PAIRS_AT_ONCE", 1000)
    n, same = np.full(300, 100), np.zeros(300, np.int64)
    sweep = lambda: ngram_join.passing_pairs(same, np.arange(300), same - 1, n, np.ones((300, ngram_join.GROUPS), np.uint8), 80)
    sizes = [len(a) for a, _ in sweep()]
    assert sum(sizes) == 300 * 299 // 2 and max(sizes) <= 2000
    a, b, partners = ngram_join.best_partners(sweep, np.arange(300))
    assert list(a) == list(range(300)) and set(b[:-1]) == {299} and b[-1] == 298 and set(partners) == {299}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert ngram_join.keep_first_of_group(none).count() == 0


def test_outlines_rule_out_half_equal_sets():
    from folioscope.llm.ngram_join import Outlines, outline

    rng = np.random.default_rng(3)
    for size in (100, 300, 600, 1000):
        whole = rng.integers(0, 2 ** 63, size).astype(np.uint64)
        half, near = whole.copy(), whole.copy()
        half[size // 2:] = rng.integers(0, 2 ** 63, size - size // 2)
        near[:size // 20] = rng.integers(0, 2 ** 63, size // 20)
        outlines = Outlines([outline(s) for s in (whole, half, near)], np.full(3, size))
        assert outlines.allow(np.array([0, 0]), np.array([1, 2]), 80).tolist() == [False, True]
