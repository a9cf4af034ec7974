"""Near-duplicate groups, fingerprints and components against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from preciario.llm import simhash, winnowing
from preciario.operators.components import components


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    best = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != best[b]
            best[a] = best[b] = low
    return best


def test_near_duplicates_equal_brute_force(stored_docs, make_docs, odd_texts):
    texts = odd_texts + [r.text for r in stored_docs.select("text").collect()]
    base = " ".join(f"w{i}" for i in range(400))
    texts += [base.replace(f"w{i} ", f"v{i} ") for i in range(0, 300, 3)]  # a hundred near copies
    found = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts), 3).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {i: r.component_id for i, r in found.items()} == smallest_reachable(range(len(texts)), linked)


def test_anchors_meet_for_every_close_pair():
    chance = np.random.default_rng(1)
    first = chance.integers(0, 1 << 63, 3000, "u8")
    second = first.copy()
    for _ in range(3):
        second ^= np.uint64(1) << chance.integers(0, 64, 3000).astype("u8")
    met = np.zeros(3000, bool)
    for shift in (0, 32):
        a, b = (simhash.anchors(x >> np.uint64(shift) & np.uint64(0xFFFFFFFF)) for x in (first, second))
        met[[i for i, _ in set(zip(*map(np.ndarray.tolist, a))) & set(zip(*map(np.ndarray.tolist, b)))]] = True
    assert met.all()


def test_one_document_of_each_group_stays(make_docs):
    rows = [(3, "a b c d", "x"), (1, "a b c d", None), (1, "a b c d", None), (7, None, "x"), (8, "", "y"), (9, "quite another text", "x")]
    kept = simhash.keep_one_each(make_docs(rows), 3)
    assert kept.columns == make_docs(rows).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 7, 9]
    assert simhash.keep_one_each(make_docs([]), 3).count() == 0


def test_each_group_keeps_one_row_when_ids_repeat_or_lack(make_docs):
    texts = ["a b c d", "quite another text", "a third one here"]
    rows = [(5, texts[0], "x"), (5, texts[1], "x"), (None, texts[1], "x"), (None, texts[2], "x"), (None, texts[2], "y"), (None, "all by itself now", "x")]
    kept = simhash.keep_one_each(make_docs(rows), 3).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("5", texts[0]), ("5", texts[1]), ("None", texts[2]), ("None", "all by itself now")])


def test_too_many_bits_are_refused(make_docs):
    with pytest.raises(ValueError):
        simhash.near_duplicates(make_docs(["a"]), 3, 4)


def test_components_of_paths_stars_and_rings(spark):
    chance, links = random.Random(2), []
    links += [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    names = dict(zip(range(300), chance.sample(range(10_000), 300)))
    links = [(names[a], names[b]) for a, b in links]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {x for link in links for x in link}
    assert len(found) == len(nodes)
    assert {r.node: r.root for r in found} == smallest_reachable(nodes, links)


def plain_winnow(text, gram=20, window=30):
    gram = min(gram, len(text))
    grams = [text[i : i + gram] for i in range(len(text) - gram + 1)] if text else []
    return grams, min(window, len(grams))


def test_winnowing_keeps_a_gram_of_every_window():
    chance = random.Random(4)
    text = "".join(chance.choice("abcd é") for _ in range(3000))
    grams, window = plain_winnow(text)
    hashes, positions = (x.tolist() for x in winnowing.winnow(text, 20, 30))
    by_gram = {grams[p]: h for h, p in zip(hashes, positions)}
    assert all(by_gram[grams[p]] == h for h, p in zip(hashes, positions))
    assert positions == sorted(set(positions))
    assert all(b - a <= window for a, b in zip([-1, *positions], [*positions, len(grams)]))


def test_ties_go_to_the_rightmost_gram():
    assert winnowing.winnow("a" * 100, 20, 30)[1].tolist() == list(range(29, 81))


def test_long_texts_are_winnowed_as_one(monkeypatch):
    text = "".join(random.Random(6).choice("abcdefgh ") for _ in range(5000))
    whole = [x.tolist() for x in winnowing.winnow(text)]
    monkeypatch.setattr(winnowing, "BLOCK", 333)
    assert [x.tolist() for x in winnowing.winnow(text)] == whole


def test_shared_passages_share_a_hash():
    chance = random.Random(8)
    passage, *others = ("".join(chance.choice("abcdefgh ") for _ in range(n)) for n in (49, 500, 700))
    first, second = (set(winnowing.winnow(o[:200] + passage + o[200:])[0].tolist()) for o in others)
    assert first & second


def test_half_copied_short_texts_are_told_from_unrelated_ones(make_docs, stored_docs):
    chance = random.Random(10)
    texts = ["".join(chance.choice("abcdefghijklmnop ") for _ in range(n)) for n in range(20, 120)]
    found = winnowing.compare_edits(make_docs(texts), 3).collect()
    assert len(found) == len(texts)
    assert all(r.near_edited > 0 and r.near_next == 0 for r in found)
    found = [r for r in winnowing.compare_edits(stored_docs, 3).collect() if r.n_chars >= 20]
    assert all(r.near_edited > 0 for r in found)
    assert sum(r.near_next for r in found) < 0.02 * len(found)


def test_edits_take_from_the_next_document(make_docs, odd_texts):
    texts = odd_texts * 3
    ids = random.Random(9).sample(range(-500, 500), len(texts))
    rows = sorted(zip(ids, texts), reverse=True)
    found = {r.doc_id: r for r in winnowing.compare_edits(make_docs([(i, t, "s") for i, t in zip(ids, texts)]), 7).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert row.near_edited == 1 or text != edited
        assert row.near_next == 1 or text != following


def test_edits_of_one_none_and_repeated_documents(make_docs):
    assert winnowing.compare_edits(make_docs([]), 5).count() == 0
    assert [r.near_next for r in winnowing.compare_edits(make_docs(["alone"]), 5).collect()] == [1.0]
    rows = [(1, "x" * 50, "s"), (1, "x" * 50, "s"), (None, "y" * 50, "s"), (5, None, None)]
    assert winnowing.compare_edits(make_docs(rows), 5).count() == 4


def test_fingerprints_keep_other_columns(make_docs):
    found = winnowing.fingerprints(make_docs(["some text that is long enough for more than one gram", None]).withColumnRenamed("lang", "hashes"))
    assert found.columns == ["doc_id", "text", "source", "n_chars", "hashes", "positions"]
    assert found.where("doc_id = 1").first().hashes == []
