"""Spelling variants against a comparison of every two words."""

import random

from preciario.llm import spelling


def near(a, b):
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts):
    forms, out = {}, []
    for word, n in counts.items():
        beside = [w for w in counts if near(word, w)]
        best = min(beside, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        out.append((word, n, len(beside)))
    for word, n, beside in out:
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, beside, counts.get(forms[word])


def test_variants_equal_comparing_all_words(spark, make_docs):
    rng = random.Random(3)
    counts = {"".join(rng.choice("aabé") for _ in range(rng.randint(6, 8))): 5 * 6 ** rng.randint(0, 3) for _ in range(300)}
    docs = make_docs([" ".join([word] * n) for word, n in counts.items()])
    assert sorted(map(tuple, spelling.variants(docs).collect())) == sorted(plain_variants(counts))


def test_words_of_odd_texts(spark, make_docs, odd_texts):
    found = {r.word: r.n for r in spelling.count_words(make_docs([*odd_texts, "İx ÉTÉ-Été été2x"])).collect()}
    assert found["text"] == 42 and found["long"] == 3000 and found["ab" * 9000] == 1
    # One "été" is written with combining accents, which are no letters of the range.
    assert found["ÉtÉ"] == 2 and found["été"] == 2


def test_few_words_and_none(spark, make_docs):
    assert spelling.variants(make_docs([None, "", "12 34"])).count() == 0
    assert spelling.variants(make_docs([])).count() == 0
    chain = make_docs(["letters " * 125 + "lettrs " * 25 + "lettrz " * 5 + "others " * 4])
    assert sorted(map(tuple, spelling.variants(chain).collect())) == [
        ("letters", None, "letters", 125, 1, None), ("lettrs", "letters", "letters", 25, 2, 125), ("lettrz", "lettrs", "letters", 5, 1, 25),
    ]
