"""The corpus operators against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedhouse.llm import decontaminate, near_fingerprints, near_lines, quality_model, quality_rules, sharding, shared_suffixes
from feedhouse.llm.components import connected_components
from feedhouse.llm.pieces import Pieces, encode_pieces
from feedhouse.llm.repeated_passages import remove_repeated_passages
from feedhouse.llm.shared_suffixes import remove_shared_passages
from feedhouse.llm.simhash import fingerprint
from feedhouse.llm.token_counts import TokenCounter

SCHEMA = "doc_id long, text string, block string"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Invented texts with shared passages, copies and odd cases."""
    rng = random.Random(3)
    words = ["wind", "sea", "über", "stone", "a", "light", "of", "naïve", "river", "tall", "x", "echo"]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts = [None, "", "\n \t", "one", "ab " * 900]
    for i in range(n):
        own = " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.randrange(5, 120)))
        texts.append(f"{own}\n{passage[:rng.randrange(40, 300)]} {own[:9]}" if i % 3 else own)
    return texts + texts[6:10]


@pytest.fixture(scope="module")
def docs(spark):
    # The column ``block`` clashes with a name used inside the operators.
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(made_up_texts())], SCHEMA).cache()


def test_shards_are_even_gapless_and_computable(spark, docs):
    rows = sharding.shard_documents(docs, 7).collect()
    n = docs.count()
    assert len(rows) == n and len({(r.shard, r.slot) for r in rows}) == n
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(r.slot < sizes[r.shard] for r in rows)
    for total in (1, 2, 5, 1000):
        place = sharding.shuffled_place(np.arange(total), total, 9)
        assert sorted(place) == list(range(total))
        assert (sharding.row_at(place % 7, place // 7, 7, total, 9) == np.arange(total)).all()


def test_shared_bytes_are_removed_from_later_documents(docs):
    found = {r.doc_id: r for r in remove_shared_passages(docs).collect()}
    first: dict[bytes, int] = {}
    for doc_id, text in enumerate(made_up_texts()):
        data, width = (text or "").encode(), 50
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - width + 1):
            if first.setdefault(data[i:i + width], doc_id) < doc_id:
                gone[i:i + width] = True
        kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
        assert found[doc_id].n_removed == gone.sum()
        assert found[doc_id].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_word_passages_are_removed_everywhere(docs):
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in made_up_texts()]
    times = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for doc_id, w in enumerate(words):
        gone = [any(times[tuple(w[j:j + 35])] > 1 for j in range(max(0, i - 34), min(i, len(w) - 35) + 1))
                for i in range(len(w))]
        assert found[doc_id].kept_text == " ".join(x for x, g in zip(w, gone) if not g)


def test_lines_within_one_word_keep_the_earliest(spark):
    rows = [(1, "a b c d e f\nshort\nx y z w v u"), (2, "a b X d e f\nshort\na b c d e f"),
            (3, "a b c d e f g\nx y z w v u t s"), (4, None), (5, ""), (6, "b c d e f"), (7, "b a c d e q")]
    found = near_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {
        1: "a b c d e f\nshort\nx y z w v u", 2: "", 3: "x y z w v u t s", 4: None, 5: "", 6: "", 7: "b a c d e q"}


def test_equal_lines_need_no_minimum_of_words(spark):
    rows = [(1, "Menu\n\n这是一行没有空格的文字\na\tb\tc\none two three"), (2, "Menu\n\n \nMenu\none two four"),
            (3, "这是一行没有空格的文字\na\tb\tc\n \nmenu")]
    found = near_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_removed_lines, r.text) for r in found.collect()} == {
        1: (0, rows[0][1]), 2: (2, "\n \none two four"), 3: (2, " \nmenu")}


def test_near_groups_join_all_chains_of_near_fingerprints(spark, docs):
    base = random.Random(5).getrandbits(63)
    prints = [base] + [base ^ sum(1 << b for b in random.Random(i).sample(range(63), i % 7)) for i in range(150)]
    for limit in (3, 1000):  # crowded cells are divided once more
        links = near_fingerprints.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, limit)
        root = {r.node: r.root for r in connected_components(links).collect()}
        label = {p: p for p in prints}
        for _ in prints:
            label = {p: min(label[q] for q in label if (p ^ q).bit_count() <= 4) for p in label}
        assert {p: root.get(p, p) for p in prints} == label
    groups = near_fingerprints.near_groups(docs).collect()
    assert all(int(r.fingerprint, 16) == fingerprint(made_up_texts()[r.doc_id]) % (1 << 64) for r in groups)
    assert {r.component_id for r in groups if r.doc_id < 3} == {0}


def test_thirty_cells_a_fingerprint_miss_no_near_pair():
    halves = near_fingerprints._halves(list(range(32)), 4)
    assert len(halves) == 30 and {len(h) for h in halves} == {16}
    free = [set(h).isdisjoint for h in halves]
    assert all(any(f(differing) for f in free) for differing in combinations(range(32), 4))
    for most in range(8):  # also in what a crowded cell has left
        for half in near_fingerprints._halves(list(range(32)), most):
            left = [s for s in range(32) if s not in half]
            finer = [set(h).isdisjoint for h in near_fingerprints._halves(left, most)]
            assert all(any(f(random.Random(i).sample(left, most)) for f in finer) for i in range(20))


def test_fingerprints_meet_after_one_shuffle(spark):
    links = near_fingerprints.fingerprint_links(spark.range(200).select((F.col("id") * 977).alias("fp")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Window" in plan


def test_near_groups_take_null_and_repeated_ids_and_texts_without_words(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "only one"), (3, None), (2, " "), (9, "")]
    found = near_fingerprints.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {
        (5, 5): 2, (None, 5): 1, (None, None): 1, (3, 2): 1, (2, 2): 1, (9, 2): 1}


def test_cells_of_fingerprints_are_not_broadcast(spark):
    links = near_fingerprints.fingerprint_links(spark.range(200).select((F.col("id") * 977).alias("fp")))
    assert links.collect()
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_benchmark_passages_are_found_and_clean_documents_left(spark):
    rng = random.Random(8)
    item = " ".join(f"w{rng.randrange(9000)}" for _ in range(50))
    edited = item.replace(item.split()[0], "other", 1)
    rows = [(1, "before it " + item.upper() + " after"), (2, "x " + edited + " y"), (3, " ".join(item.split()[:20])),
            (4, None), (5, "")]
    found = decontaminate.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    assert set(got) == {1, 2} and got[1].start_word == 2 and got[1].similarity == 1.0


def test_only_documents_that_share_a_shingle_are_sent_on(spark):
    item = " ".join(f"w{i}" for i in range(50))
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.hash("id", F.lit(i)) for i in range(9)],
                                                                             F.when(F.col("id") % 500 == 0, item)).alias("text"))
    ids = docs.filter("doc_id % 500 = 0").select("doc_id")
    likely = decontaminate._likely_rows(docs, ids)
    assert {r.doc_id for r in likely.collect()} >= set(range(0, 5000, 500)) and likely.count() < 20
    found = decontaminate.benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.start_word) for r in found.collect()) == [(i, 9) for i in range(0, 5000, 500)]


def test_benchmark_passages_take_null_and_repeated_ids(spark):
    item = " ".join(f"w{i}" for i in range(50))
    rows = [(None, item), (1, item), (1, item), (2, None), (2, "x " + item), (3, ""), (-4, item), (5, "w1 w2 w3 w4 w5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (None, item), (8, None)], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(-4, 7, 0), (1, 7, 0), (2, 7, 1)]
    kept = decontaminate.drop_contaminated(docs, benchmark).collect()
    assert Counter(r.doc_id for r in kept) == {None: 1, 3: 1, 5: 1}


def test_long_passages_with_one_changed_word_are_all_found(spark):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(9000)}" for _ in range(49)] for _ in range(300)]
    rows = [(i, " ".join(["before", *words[:24], "changed", *words[25:], "after"])) for i, words in enumerate(items)]
    found = decontaminate.benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start_word) for r in found.collect()} == {(i, i, 1) for i in range(300)}


def test_quality_model_separates_held_out_texts():
    rng = random.Random(1)
    good = [". ".join("the sea was calm and the wind fell " + str(rng.random()) for _ in range(5)) for _ in range(60)]
    poor = [" ".join(rng.choice(["BUY!!", "now$$$", "|", "###"]) for _ in range(40)) for _ in range(60)]
    rows, labels = np.stack([quality_model.features(t) for t in good + poor]), np.repeat([1, 0], 60)
    model = quality_model.fit_preferences(rows[::2], labels[::2])
    assert ((model.score(rows[1::2]) >= quality_model.THRESHOLD) == labels[1::2]).mean() > 0.95
    assert 0 <= model.score(quality_model.features(None)[None])[0] <= 1


def test_quality_model_is_fitted_on_all_pairs_of_labelled_documents(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, quality_model.N_FEATURES))
    labels = (rows.sum(axis=1) + rng.normal(size=300) * 5 > 2).astype(int)
    pairs = (rows[labels == 1][:, None] - rows[labels == 0][None]).reshape(-1, rows.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(pairs @ weights))
        curve = (pairs * (p * (1 - p))[:, None]).T @ pairs / len(pairs) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, pairs.T @ p / len(pairs) - 1e-3 * weights)
    table = spark.createDataFrame([(int(y), x.tolist()) for x, y in zip(rows, labels)], "quality int, features array<double>")
    model = quality_model.fit_table(table, 3)
    assert np.abs(model.weights - weights).max() < 1e-3
    assert (rows @ model.weights < model.cut).sum() == (labels == 0).sum()


def test_quality_rules_count_and_judge():
    good = "The river ran past the old mill and on.\n" * 2 + "Nobody had seen it so high since the spring of that year."
    columns = list(quality_rules.COLUMNS)
    judged = dict(zip(columns, quality_rules.judge(good)))
    assert judged["n_dup_lines"] == 1 and judged["n_repeat_words"] == 18 and judged["base_failed"]
    menu = "home | about | contact | shop | cart | help | terms | login | search | news | blog | map"
    assert not dict(zip(columns, quality_rules.judge(menu)))["kept"]
    assert quality_rules.judge(None)[:5] == (0, 0, 0, 0, 0)


def test_token_counts_equal_the_library_across_chunks():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter, library = TokenCounter(path), Tokenizer.from_file(path)
    texts = ["", "a\x1cb　c", "<|endoftext|> it's", "Wörter und 123 mehr. " * 5000, "x" * 40000, None]
    for text in texts:
        assert counter.count(text) == len(library.encode(text or "", add_special_tokens=False).ids)


def test_best_segmentations_equal_full_enumeration_and_decode(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = Pieces(path, 3)

    def every(unit: str) -> list[int]:
        _, ending = pieces.lattice(unit)
        costs = [[0]] + [[] for _ in unit]
        for end in range(1, len(unit) + 1):
            costs[end] = [c + step for start, step, _ in ending[end] for c in costs[start]]
        return sorted(costs[-1])

    for text in ("hi ho", "  two▁x", "the, end", "é\n."):
        found = pieces.encode(text)
        assert [c for c, _ in found] == every(" " + text)[:3]
        assert all(pieces.decode(ids.tolist()) == text for _, ids in found)
    assert all(r.round_trip for r in encode_pieces(docs, path, 2).collect())


def test_units_learned_together_equal_the_single_search():
    both, alone = (Pieces(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", 2) for _ in range(2))
    units = [" the", " anednttion", " ", "\n", ".", " x▁y", " 漢字", " é😀", " " + "ab" * 40, " aaaaaaaaaa", "Nt"]
    both._learn(units)
    alone._learn_singly(units)
    assert both._known == alone._known


def test_all_segmentations_are_returned_as_the_search_finds_them(docs):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    pieces = Pieces(path, 2)
    for row in encode_pieces(docs, path, 3).filter("length(text) < 400").collect():
        ways = [row.piece_ids, *row.other_piece_ids]
        assert len(ways) == len(row.piece_costs) == len(set(map(tuple, ways)))
        assert all(pieces.decode(ids) == (row.text or "") for ids in ways)
    units = [" the", " anednttion", " onesn", "Nt", " a"]
    pieces._learn(units)
    for unit in units:
        best, *others = pieces.search(unit, 2)
        ids, cost, gap = pieces._known[unit]
        assert (tuple(np.frombuffer(ids, dtype=np.int32)), cost) == (best[1], best[0])
        assert gap == (others[0][0] - cost if others else float("inf"))


def test_passages_are_sent_between_blocks_in_less_room(docs):
    grams = shared_suffixes._Grams(pa.table({"doc_id": [1, 2], "text": [" ".join(map(str, range(i, 3000 + i))) for i in (0, 9)]}))
    rows, earliest, _ = grams.surroundings()
    packed = shared_suffixes._packed(rows, earliest)
    assert all((a == b).all() for a, b in zip(shared_suffixes._unpacked(packed), (rows, earliest)))
    assert 2 * len(packed) < rows.nbytes + earliest.nbytes
