"""Spelling variants: words that differ by one code point, and the form most texts use.

Two words that are one error apart agree in one half, whichever half the error
isn't in. An FM-index that can be extended to both sides uses this: a search
starts in the middle of a word, matches one half exactly up to the word's
border, then turns and extends across the other half with one error allowed. It
keeps the ranks, among the sorted suffixes of the delimited vocabulary and of
its mirror image, of those that begin with what has been matched so far.

The vocabulary is spread over tasks by the first and by the last letters of the
words. A word with an exact first half shares the first letters, so each word is
searched for in two small indexes, however large the vocabulary is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
INDEXED_WORDS = 20_000  # aimed at for one index
MOST_INDEXED_WORDS = 60_000  # of words with the same letters; more are dealt to several indexes
SEARCHED_WORDS = 20_000  # searched for side by side
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RankedSymbols:
    """Counts of symbols in any stretch of a sequence, kept as a wavelet matrix."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.bits = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.zeros = []  # for each bit, how many zeros stand ahead of each place
        for bit in self.bits:
            ones = (symbols >> bit) & 1
            self.zeros.append(np.concatenate([[0], np.cumsum(1 - ones)]).astype(np.int32))
            symbols = symbols[np.argsort(ones, kind="stable")]
        every = np.arange(alphabet)
        self.start = np.zeros(alphabet, np.int64)
        self.start = self.count(every, np.zeros(alphabet, np.int64), np.zeros(alphabet, np.int64))[0]

    def count(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray):
        """How often each symbol stands ahead of ``low`` and of ``high``, and smaller ones between the two."""
        smaller = np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (symbol >> bit & 1).astype(bool)
            zero_low, zero_high = zeros[low], zeros[high]
            smaller += np.where(one, zero_high - zero_low, 0)
            low = np.where(one, zeros[-1] + low - zero_low, zero_low)
            high = np.where(one, zeros[-1] + high - zero_high, zero_high)
        return low - self.start[symbol], high - self.start[symbol], smaller

    def within(self, low: np.ndarray, high: np.ndarray):
        """Every symbol that stands between ``low`` and ``high``: (row, symbol), then as ``count``."""
        row = np.arange(len(low))
        symbol, smaller = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            zero_low, zero_high = zeros[low], zeros[high]
            one_low, one_high = zeros[-1] + low - zero_low, zeros[-1] + high - zero_high
            zero, one = zero_high > zero_low, one_high > one_low
            smaller = np.concatenate([smaller[zero], (smaller + zero_high - zero_low)[one]])
            row = np.concatenate([row[zero], row[one]])
            symbol = np.concatenate([symbol[zero], symbol[one] | 1 << bit])
            low = np.concatenate([zero_low[zero], one_low[one]])
            high = np.concatenate([zero_high[zero], one_high[one]])
        return row, symbol, low - self.start[symbol], high - self.start[symbol], smaller


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of all rotations of a sequence in sorted order, by doubling the compared length."""
    size, length = len(symbols), 1
    rank = symbols.astype(np.int64)
    while True:
        key = rank * (size + 256) + np.roll(rank, -length)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if new[-1] == size - 1 or length >= size:
            return order
        rank = np.empty(size, np.int64)
        rank[order] = new
        length *= 2


class TwoWayIndex:
    """An FM-index over distinct words that extends a match to either side.

    A match is three numbers: its rank among the sorted suffixes, its rank among
    those of the mirrored text, and how many places match.
    """

    def __init__(self, words: Sequence[str]):
        text = "\0" + "\0".join(words) + "\0"
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.alphabet = np.unique(points)
        symbols = np.searchsorted(self.alphabet, points)[:-1]  # the text is a ring: its last border is the first
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=len(self.alphabet)))])
        order = sorted_suffixes(symbols)
        self.ahead = RankedSymbols(symbols[order - 1], len(self.alphabet))
        mirrored = symbols[::-1]
        self.behind = RankedSymbols(mirrored[sorted_suffixes(mirrored) - 1], len(self.alphabet))
        self.size = len(symbols)
        border = np.flatnonzero(symbols == 0)
        self.word_at = np.searchsorted(border, order[:len(border)])  # suffixes that begin with a border come first

    def symbols(self, text: str) -> np.ndarray:
        """The numbers of the text's code points; -1 for those that no word has."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        found = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == points, found, -1)

    def everything(self, count: int) -> np.ndarray:
        """``count`` matches of the empty text."""
        return np.tile(np.array([[0], [0], [self.size]]), count)

    def extended(self, match: np.ndarray, symbol: np.ndarray, left: bool) -> np.ndarray:
        """The matches with one more symbol on one side; those that end have size 0."""
        known = symbol >= 0
        symbol = np.where(known, symbol, 0)
        near, far = match[:2] if left else match[1::-1]
        low, high, smaller = (self.ahead if left else self.behind).count(symbol, near, near + match[2])
        near, far = self.first[symbol] + low, far + smaller
        return np.stack([near, far, (high - low) * known] if left else [far, near, (high - low) * known])

    def extensions(self, match: np.ndarray, left: bool):
        """All ways to add one symbol that isn't a border: (row, symbol, match)."""
        near, far = match[:2] if left else match[1::-1]
        row, symbol, low, high, smaller = (self.ahead if left else self.behind).within(near, near + match[2])
        near, far = self.first[symbol] + low, far[row] + smaller
        found = np.stack([near, far, high - low] if left else [far, near, high - low])
        inside = symbol > 0
        return row[inside], symbol[inside], found[:, inside]

    def one_error_apart(self, words: Sequence[str], left: bool) -> tuple[np.ndarray, np.ndarray]:
        """(number of the searched word, number of the indexed word) for all that are one error apart.

        With ``left``, the error is in the first half and the second half is
        exact; else the other way round. A pair may come more than once.
        """
        sizes = np.array([len(word) for word in words])
        half, longest = sizes // 2, int(sizes.max(initial=0))
        # What to add at each step, from the middle to one border, then from the middle to the other.
        exact = np.zeros((len(words), longest + 1), np.int64)
        open_ = np.zeros((len(words), longest + 1), np.int64)
        for i, word in enumerate(words):
            found, middle = self.symbols(word), half[i]
            first, second = found[:middle][::-1], found[middle:]
            near, far = (second, first) if left else (first, second)
            exact[i, :len(near)], open_[i, :len(far)] = near, far
        exact_sizes, open_sizes = (sizes - half, half) if left else (half, sizes - half)

        word, match = np.arange(len(words)), self.everything(len(words))
        done = [(word[:0], match[:, :0])]
        for step in range(longest + 1):  # the last symbol is the border
            match = self.extended(match, exact[word, step], not left)
            alive = match[2] > 0
            word, match = word[alive], match[:, alive]
            over = exact_sizes[word] == step
            done.append((word[over], match[:, over]))
            word, match = word[~over], match[:, ~over]
        word, match = np.concatenate([w for w, _ in done]), np.concatenate([m for _, m in done], axis=1)

        wrong_word, wrong = word[:0], match[:, :0]  # matches that have had their error
        results = []
        for step in range(longest + 1):
            row, symbol, more = self.extensions(match, left)
            # An added symbol leaves the next one of the word to be matched.
            wrong_word, wrong = np.concatenate([wrong_word, word[row]]), np.concatenate([wrong, more], axis=1)
            added = self.extended(wrong, open_[wrong_word, step], left)
            alive = added[2] > 0
            over = open_sizes[wrong_word] == step  # then the border has been added
            results.append((wrong_word[alive & over], added[:, alive & over]))
            kept = alive & ~over
            # A replaced symbol, a left-out one, and the right one.
            inside = open_sizes[word] > step
            replaced = inside[row] & (symbol != open_[word[row], step])
            wrong_word, wrong = (np.concatenate([wrong_word[kept], word[row[replaced]], word[inside]]),
                                 np.concatenate([added[:, kept], more[:, replaced], match[:, inside]], axis=1))
            word, match = word[inside], match[:, inside]
            match = self.extended(match, open_[word, step], left)
            alive = match[2] > 0
            word, match = word[alive], match[:, alive]
        found, match = np.concatenate([w for w, _ in results]), np.concatenate([m for _, m in results], axis=1)
        return found, self.word_at[match[0]]


def near_words(vocabulary: DataFrame, min_length: int = 6) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced code point apart: ``word``, ``near``, ``near_n``.

    ``vocabulary`` has distinct ``word``s of at least ``min_length`` code points
    and their counts ``n``. Both orders of a pair are returned.
    """
    letters = min_length // 2
    sides = vocabulary.select(
        "word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("left")).withColumn(
        "letters", F.when(F.col("left"), F.substring("word", -letters, letters)).otherwise(F.substring("word", 1, letters)))
    # Where too many words share their letters, they are dealt to several indexes,
    # and parts of the words are searched for in each.
    sizes = sides.groupBy("left", "letters").agg(F.ceil(F.count("*") / MOST_INDEXED_WORDS).cast("int").alias("parts"))
    indexes = max(1, math.ceil(vocabulary.count() / INDEXED_WORDS))
    own, part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    places = F.concat(
        F.transform(part, lambda k: F.struct(own.alias("indexed"), k.alias("searched"), F.lit(True).alias("is_indexed"))),
        F.transform(part, lambda k: F.struct(k.alias("indexed"), own.alias("searched"), F.lit(False).alias("is_indexed"))))
    dealt = sides.join(sizes, ["left", "letters"]).select(
        "word", "n", "left", F.pmod(F.xxhash64("letters"), F.lit(indexes)).alias("index"), F.explode(places).alias("place"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        left, inside = bool(group["left"].iloc[0]), group["is_indexed"].to_numpy()
        indexed, searched = group[inside], group["word"][~inside].tolist()
        if not len(indexed) or not searched:
            return pd.DataFrame({"word": [], "near": [], "near_n": []})
        words, counts = indexed["word"].to_numpy(), indexed["n"].to_numpy()
        index, found = TwoWayIndex(words), []
        for start in range(0, len(searched), SEARCHED_WORDS):
            some = searched[start:start + SEARCHED_WORDS]
            pairs = np.unique(np.stack(index.one_error_apart(some, left)), axis=1)
            for i, k in pairs.T.tolist():
                word, near = some[i], words[k]
                # A word that also shares the first half is found from the other side.
                if not left or not near.startswith(word[:len(word) // 2]):
                    found.append((word, near, counts[k]))
        return pd.DataFrame(found, columns=["word", "near", "near_n"])

    return dealt.select("word", "n", "left", "index", "place.*").groupBy(
        "left", "index", "indexed", "searched").applyInPandas(search, "word string, near string, near_n long")


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in all whole texts, A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), 0)).alias("word"))
    return runs.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of all texts by spelling.

    One row per word of at least ``min_length`` code points that occurs at least
    ``min_count`` times (``n``): the number of words one code point apart
    (``n_near``), and the ``form`` it varies: the most frequent of them (among
    equals the first in code-point order) if that has at least ``ratio`` times
    the word's count (``form_n``), else null. ``root`` is the end of the chain of
    forms, the word itself if it has none.

    Null and empty texts have no words; repeated rows count again. A table
    without words gives an empty table. Only ``text`` is read.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("ratio and min_length must be at least 2")
    words = stored(word_counts(docs, min_length, min_count), "words")
    pairs = near_words(words, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = stored(words.join(pairs, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n")), "forms")
    # Counts grow by ``ratio`` with each form, which bounds the chains. Each turn doubles the steps taken.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or min_count
    steps = int(math.log(most / min_count, ratio)) + 1
    for _ in range(steps.bit_length()):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(links, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
