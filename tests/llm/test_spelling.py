"""Spelling variants against a brute-force version over words made up here."""

import random
from collections import Counter

import pytest

from kontor.llm import spelling
from kontor.llm.spelling import TwoWayIndex, near_words, spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def made_up_words(letters, sizes, count):
    pick = random.Random(letters)
    return sorted({"".join(pick.choices(letters, k=pick.randint(*sizes))) for _ in range(count)})


@pytest.mark.parametrize("letters, sizes", [("ab", (2, 8)), ("abcdé", (6, 9)), ("aÿ漢😀", (6, 7))])
def test_index_finds_all_words_one_error_apart(letters, sizes):
    words = made_up_words(letters, sizes, 500)
    searched = [*words[::2], "unknown letters", letters * 3]
    index = TwoWayIndex(words)
    for left in (False, True):
        found = {(searched[i], words[k]) for i, k in zip(*index.one_error_apart(searched, left))}
        half = (lambda a, b: b.endswith(a[len(a) // 2:])) if left else (lambda a, b: b.startswith(a[:len(a) // 2]))
        assert found == {(a, b) for a in searched for b in words if one_apart(a, b) and half(a, b)}


def test_pairs_across_several_indexes(spark, monkeypatch):
    words = made_up_words("abc", (6, 8), 600)
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    expected = sorted((a, b, i) for a in words for i, b in enumerate(words) if one_apart(a, b))
    for indexed, most in ((20_000, 60_000), (150, 40)):  # all in one index; split among many
        monkeypatch.setattr(spelling, "INDEXED_WORDS", indexed)
        monkeypatch.setattr(spelling, "MOST_INDEXED_WORDS", most)
        assert sorted(map(tuple, near_words(vocabulary).collect())) == expected


def test_variants_follow_the_rule(spark):
    words = made_up_words("bcÀ", (5, 7), 250)
    pick = random.Random(1)
    repeated = [w for w in words for _ in range(pick.choice((1, 4, 5, 6, 30, 200, 1_000)))]
    pick.shuffle(repeated)
    rows = [(i, " ".join(repeated[i::40]).replace("b", "B", 50)) for i in range(40)]
    rows += [(None, None), (1, ""), (1, "12 ... 漢字"), (None, "letters1letters-letters\nLETTERS letters"), (2, "x" * 200_000)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, word string")

    counts = Counter(w for w in repeated if len(w) >= 6) + Counter(letters=5)
    counts = {w: n for w, n in counts.items() if n >= 5}
    expected, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if w != word and one_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        expected[word] = (n, len(near), forms[word], counts.get(forms[word]))
    for word in expected:
        root = word
        while forms[root]:
            root = forms[root]
        expected[word] += (root,)
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert found == expected
    assert sum(forms[w] is not None and forms[forms[w]] is not None for w in forms) > 0  # some chains are longer


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None), (2, "a few")], "doc_id long, text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
