"""Token ids, token files and token counts against the tokenizers library."""

import json
import os
import random

import numpy as np
from tokenizers import Tokenizer

from preciario.llm import token_counts, token_files
from preciario.llm.word_tokens import WordTokens


def library(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def scrambled(count):
    chance = random.Random(5)
    return ["".join(chance.choice("ab theING \n\t'sé<|>1.") for _ in range(60)) for _ in range(count)]


def test_word_lookup_gives_the_librarys_ids(tokenizers_dir, odd_texts, stored_docs):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = odd_texts + scrambled(300) + [r.text for r in stored_docs.select("text").collect()]
    tokens = WordTokens(path)
    for text, ids in zip(texts, library(path, texts)):
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids, text


def test_token_files_round_trip_in_order(spark, make_docs, tokenizers_dir, odd_texts, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    rows = [(7 * i % 1000 - 30, t, "s") for i, t in enumerate(odd_texts * 2)] + [(None, "no id", "s")]
    token_files.write_token_files(make_docs(rows).repartition(5), str(tmp_path / "ids"), path, 2)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None] + sorted(r[0] for r in rows[:-1])
    by_id, start = {r[0]: i for r, i in zip(rows, library(path, [r[1] for r in rows]))}, 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (ids, row.start) == (by_id[row.doc_id] + [2], start)
        start += len(ids)
    stored = b"".join(p.read_bytes() for p in sorted((tmp_path / "ids").glob("*.ids")))
    assert len(stored) == 2 * start


def test_token_files_hold_ids_beyond_16_bits(spark, make_docs, tokenizers_dir, tmp_path):
    narrow, path = os.path.join(tokenizers_dir, "word_bpe_49k.json"), tmp_path / "wide.json"
    with open(narrow, encoding="utf-8") as source:
        stored = json.load(source)
    known = library(narrow, ["a"])[0][0]
    word = next(t for t, i in stored["model"]["vocab"].items() if i == known)
    stored["model"]["vocab"][word] = 70_000
    path.write_text(json.dumps(stored), encoding="utf-8")
    for name, vocabulary, end in (("ids", str(path), 2), ("end", narrow, 70_001)):
        token_files.write_token_files(make_docs(["a b a"]), str(tmp_path / name), vocabulary, end)
        found = np.frombuffer(token_files.read_token_files(spark, str(tmp_path / name)).first().ids, "<u4").tolist()
        assert found == library(vocabulary, ["a b a"])[0] + [end]
        assert max(found) >= 70_000


def test_token_files_of_an_empty_table(spark, make_docs, tokenizers_dir, tmp_path):
    token_files.write_token_files(make_docs([]), str(tmp_path / "ids"), os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_counts_equal_the_librarys(make_docs, tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = odd_texts + scrambled(300)
    counted = token_counts.count_tokens(make_docs(texts).withColumnRenamed("lang", "n_tokens"), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counted] == [len(x) for x in library(path, texts)]
    assert [r.n_bytes for r in counted] == [len((t or "").encode()) for t in texts]


def test_long_texts_are_counted_in_chunks(make_docs, tokenizers_dir, odd_texts, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 50)
    monkeypatch.setattr(token_counts, "RUN_CHUNKS", 4)  # several levels of the scan
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = odd_texts + scrambled(100) + ["a long text, told twice. " * 200] * 2
    docs = make_docs([(i % 7, t, "s") for i, t in enumerate(texts)]).withColumnRenamed("lang", "row")
    found = token_counts.count_tokens(docs, path)
    assert found.columns == [*docs.columns, "n_bytes", "n_tokens"]
    wanted = [(i % 7, t or "", len(ids)) for i, (t, ids) in enumerate(zip(texts, library(path, texts)))]
    assert sorted((r.doc_id, r.text or "", r.n_tokens) for r in found.collect()) == sorted(wanted)
    assert token_counts.count_tokens(make_docs([]), path).count() == 0


def test_a_text_of_several_chunks(make_docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = ["some words, 12 more\n" * 10_000, "x" * 70_000 + " y"]
    found = token_counts.count_tokens(make_docs(texts), path, ["doc_id"]).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in found] == [(len(t), len(ids)) for t, ids in zip(texts, library(path, texts))]


def test_chunks_compose_in_any_grouping(tokenizers_dir, odd_texts):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    counter, chance = token_counts.TokenCounter(path), random.Random(3)
    texts = [t for t in odd_texts if t] + scrambled(200)
    for text, ids in zip(texts, library(path, texts)):
        cuts = sorted(chance.randrange(len(text) + 1) for _ in range(6))
        maps = [counter.chunk(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)])]
        while len(maps) > 1:
            i = chance.randrange(len(maps) - 1)
            maps[i : i + 2] = [counter.compose(*maps[i : i + 2])]
        assert counter.total(maps[0]) == len(ids), text
