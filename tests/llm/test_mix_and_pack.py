"""Mixing, packing and the pipeline."""

import os
import random
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from preciario.llm import mixing, packing


def filled_up(sizes, weights, share, most):
    """Targets by sharing out again and again what exceeds a limit."""
    targets, left, open_ones = {}, share * sum(sizes.values()), set(sizes)
    while open_ones:
        whole = sum(weights[s] for s in open_ones)
        over = {s for s in open_ones if left * weights[s] / whole > most * sizes[s]}
        for s in over or open_ones:
            targets[s] = min(most * sizes[s], left * weights[s] / whole)
        left -= sum(targets[s] for s in over)
        open_ones -= over or open_ones
    return targets


def test_mix_meets_its_targets(make_docs):
    chance = random.Random(1)
    sources = ["a", "b", "B", "é", None, "z"]
    rows = [(i, "w " * int(chance.paretovariate(1) * 20), chance.choice(sources[: 1 + i % 6])) for i in range(3000)] + [(5000, None, "a"), (5001, "", "empty")]
    found = mixing.mix(make_docs(rows), [5, 2, 1], 1.5).collect()
    assert len(found) == len(rows)
    source, sizes, taken = {r[0]: r[2] for r in rows}, Counter(), Counter()
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 2
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = filled_up(sizes, {s: [5, 2, 1][i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for r in found:
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 20 for s in sizes)
    assert sorted(found) == sorted(mixing.mix(make_docs(rows[::-1]), [5, 2, 1], 1.5).collect())


def test_preferred_documents_are_taken_more_often(make_docs):
    docs = make_docs([(i, "ten words " * 5, "s") for i in range(4000)]).selectExpr("*", "if(doc_id % 2 = 0, 3.0, 1.0) as liking")
    copies = defaultdict(int)
    for r in mixing.mix(docs, [1], 0.4, preference="liking").collect():
        copies[r.doc_id % 2] += r.copies
    assert copies[0] + copies[1] == 1600
    assert 2.4 < copies[0] / copies[1] < 3.7


def test_rare_values_are_preferred_within_a_source_and_targets_still_met(spark, make_docs):
    rows = [(i, "ten words " * 5, "ab"[i % 2]) for i in range(6000)] + [(7000, "x", None)]
    docs = make_docs(rows).selectExpr("doc_id", "text", "if(doc_id % 20 < 2, null, 'en') as lang", "source", "n_chars")
    liked = mixing.prefer_rare(docs, "lang", "liking", 0.2)
    assert {(r.source, r.lang): round(r.liking, 6) for r in liked.collect()} == {
        (s, lang): round(share**-0.2, 6) for s in "ab" for lang, share in ((None, 0.1), ("en", 0.9))
    } | {(None, None): 1}
    copies, taken, target = defaultdict(list), Counter(), {}
    for r in mixing.mix(liked, [5, 2], 1.2, preference="liking").collect():
        source = "ab"[r.doc_id % 2] if r.doc_id < 7000 else None
        copies[source, r.doc_id % 20 < 2].append(r.copies)
        taken[source] += r.taken
        target[source] = r.target
    assert sum(copies["b", True]) / 300 > 1.2 * sum(copies["b", False]) / 2700
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 10 for s in target)
    mixed = mixing.mixed_documents(liked, [5, 2], 1.2, preference="liking")
    assert mixed.columns == docs.columns and mixed.count() == sum(map(sum, copies.values()))
    assert mixing.prefer_rare(make_docs([]), "lang", "liking", 0.2).count() == 0


def test_mix_of_nothing(make_docs):
    assert mixing.mix(make_docs([]), [1], 1.5).count() == 0
    assert [r.taken for r in mixing.mix(make_docs([None, ""]), [1], 1.5).collect()] == [0, 0]


def test_mixed_documents_repeat_whole_rows(make_docs):
    docs = make_docs([(i, "a b c", f"s{i % 3}") for i in range(90)]).withColumnRenamed("lang", "size")
    copies = {r.doc_id: r.copies for r in mixing.mix(docs.drop("size"), [5, 2, 1], 1.5).collect()}
    mixed = mixing.mixed_documents(docs, [5, 2, 1], 1.5)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})


def fewest_bins(lengths, capacity):
    """The optimum over all orders: for each set of items, the fewest bins and the least in the last one."""
    best = [(1, 0)] + [(len(lengths) + 1, 0)] * ((1 << len(lengths)) - 1)
    for chosen in range(1 << len(lengths)):
        bins, used = best[chosen]
        for i, length in enumerate(lengths):
            if not chosen >> i & 1:
                grown = (bins, used + length) if used + length <= capacity else (bins + 1, length)
                best[chosen | 1 << i] = min(best[chosen | 1 << i], grown)
    return best[-1][0]


def test_an_island_seldom_misses_the_optimum_and_by_one_bin_at_most():
    chance, missed = random.Random(4), []
    for seed in range(200):
        lengths = [chance.randint(10, 70) for _ in range(9)]
        solutions = []
        for stretch in range(packing.STRETCHES):
            solutions = packing.evolve(lengths, 100, solutions, seed * packing.STRETCHES + stretch)
        bins = solutions[0]
        assert sorted(i for own in bins for i in own) == list(range(9))
        assert max(sum(lengths[i] for i in own) for own in bins) <= 100
        missed.append(len(bins) - fewest_bins(lengths, 100))
    assert min(missed) == 0 and max(missed) <= 1 and sum(missed) <= 6


def test_an_island_with_an_unbeatable_solution_rests(monkeypatch):
    monkeypatch.setattr(packing, "cross", lambda *_: pytest.fail("no more generations are needed"))
    perfect, worse = [[0, 1], [2, 3]], [[0, 2], [1], [3]]
    assert packing.evolve([60, 40, 30, 70], 100, [worse, perfect], 0) == [perfect, worse]


def test_islands_exchange_solutions_and_come_near_a_perfect_packing(spark, monkeypatch):
    chance, lengths = random.Random(3), []
    for _ in range(60):  # each sequence is cut into three documents
        a, b = sorted(chance.sample(range(20, 180), 2))
        lengths += [a, b - a, 200 - b]
    sent = []
    migrate = packing.migrate
    monkeypatch.setattr(packing, "migrate", lambda islands: sent.append(islands) or migrate(islands))
    found = packing.pack(spark.createDataFrame(list(enumerate(lengths)), "item long, length long"), 200).collect()
    filled = Counter()
    for r in found:
        filled[r.sequence_id] += r.length
    assert sorted((r.item, r.length) for r in found) == list(enumerate(lengths))
    assert max(filled.values()) <= 200 and len(filled) <= 61
    for islands in sent:
        own = {(r.block, r.island): r.solutions for r in islands.collect()}
        for r in migrate(islands).collect():
            assert r.solutions[-1] == own[r.block, (r.island - 1) % packing.ISLANDS][0]
    assert sent


def test_packed_pieces_hold_whole_texts(make_docs, odd_texts, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 40)  # several blocks and both epochs
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = odd_texts * 4
    found = packing.pack(packing.pieces(make_docs(texts), path, 0, 512), 512).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, 512 * k, min(512, ids - 512 * k)) for k in range(-(-ids // 512))]
    for own in by_sequence.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 512
    assert len(by_sequence) <= sum(r.length for r in found) / 512 + 3
    assert packing.pack(packing.pieces(make_docs([]), path, 0, 512), 512).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, f"{data_root}/sf0.01")
    kept = {r.doc_id for r in docs.collect()}
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()
    good, bad = ({r.doc_id for r in labels if r.quality == q} for q in (1, 0))
    assert len(good & kept) > 0.9 * len(good) and not bad & kept
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
