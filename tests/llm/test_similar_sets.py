"""Groups of documents with similar shingle sets, against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from feedhouse.llm import near_sets
from feedhouse.llm.near_sets import BANDS, ROWS, least_agreement, set_groups, still_possible, tie_together


def made_up_texts() -> list[str | None]:
    """Invented texts: families that drift apart word by word, copies, and odd cases."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "Two words here now", "two WORDS\there now", "Ä b c d", "ä b c d"]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(text))
            for _ in range(rng.randrange(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
    return texts


def brute_force(texts: list[str | None], ids: list[int], percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    return {ids[i]: (len(sets[i]), min(ids[j] for j in range(len(texts)) if group[j] == group[i])) for i in range(len(texts))}


@pytest.mark.parametrize("crowded, block", [(near_sets.CROWDED, near_sets.BLOCK), (1, 3)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(near_sets, "CROWDED", crowded)
    monkeypatch.setattr(near_sets, "BLOCK", block)
    texts = made_up_texts()
    ids = random.Random(1).sample(range(1000), len(texts))
    # ``node`` and ``band`` clash with names used inside the operator.
    docs = spark.createDataFrame(list(zip(ids, texts, texts, ids)), "doc_id long, text string, node string, band long")
    rows = set_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, ids)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)


def test_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    text = " ".join(f"w{i}" for i in range(30))
    rows = set_groups(spark.createDataFrame([(None, text), (5, text), (5, text), (None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [(0, 0, 0), (0, 27, 5), (5, 27, 5), (5, 27, 5)]
    assert set_groups(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("similarity, least_kept, most_kept", [(0.8, 0.9999, 1.0), (0.4, 0.0, 0.01)])
def test_signatures_rule_out_dissimilar_pairs_only(similarity, least_kept, most_kept):
    rng = np.random.default_rng(4)
    a = rng.integers(0, 256, (20_000, BANDS * ROWS), dtype=np.uint8)
    b = np.where(rng.random(a.shape) < similarity, a, rng.integers(0, 256, a.shape, dtype=np.uint8))
    kept = still_possible(a, b, 0.8, 1e-7).mean()
    assert least_kept <= kept <= most_kept


def test_the_bound_is_the_posterior_of_the_agreements():
    grid = (np.arange(200_000) + 0.5) / 200_000
    for k in (least_agreement(32, 0.8, 1e-4), least_agreement(32, 0.8, 1e-4) - 1):
        weight = grid ** k * (1 - grid) ** (32 - k)
        assert (weight[grid >= 0.8].sum() / weight.sum() >= 1e-4) == (k == least_agreement(32, 0.8, 1e-4))


@pytest.mark.parametrize("own, groups", [(10, 1), (30, 100)])
def test_a_crowd_gives_no_more_links_than_tie_it_together(own, groups):
    # A hundred made-up sets of 110 or 130 members, of which they all share 100.
    sets = [np.concatenate([np.arange(100), 1000 * (i + 1) + np.arange(own)]) for i in range(100)]
    nodes, same = np.arange(100), np.zeros((100, BANDS * ROWS), dtype=np.uint8)
    for blocks in (np.zeros(100, dtype=int), nodes % 2):
        links = tie_together(nodes, nodes, blocks, same, sets, 80, 1e-7)
        group = list(range(100))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        assert (len(links), len(set(group))) == (100 - groups, groups)
