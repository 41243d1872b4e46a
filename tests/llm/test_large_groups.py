"""One large group of near-copies, some similar enough and some not, against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np

from kontor.llm.near_duplicates import SIMILARITY, aligned_similarity, near_duplicate_classes, shingle_counts, numbered
from kontor.llm.words import shingles, word_numbers


def edited_copies(count, length, changes):
    """Copies of one made-up text, each with up to ``changes`` words replaced, and copies of these copies."""
    pick = random.Random(count)
    word = lambda: "".join(pick.choices("abcdefghijklmnop", k=7))
    texts = [[word() for _ in range(length)]]
    while len(texts) < count:
        text = list(texts[pick.choice((0, pick.randrange(len(texts))))])
        for _ in range(pick.randint(1, changes)):
            text[pick.randrange(length)] = word()
        texts.append(text)
    return [" ".join(text) for text in texts]


def test_no_link_is_lost_in_a_large_group(spark):
    texts = edited_copies(150, 150, 9)
    found = [shingles(word_numbers(text), 5) for text in texts]
    expected = list(range(len(texts)))
    links = 0
    for a, b in combinations(range(len(texts)), 2):
        if aligned_similarity(found[a], found[b], SIMILARITY) >= SIMILARITY:
            links += 1
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    assert links and len(set(expected)) > 10  # both joined and separate texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(expected))


def test_counts_of_all_shingles(spark):
    texts = edited_copies(30, 40, 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    counts = shingle_counts(numbered(docs))
    expected = np.concatenate([shingles(word_numbers(text), 5) for text in texts]) % len(counts)
    assert (counts == np.bincount(expected.astype(np.int64), minlength=len(counts))).all()
