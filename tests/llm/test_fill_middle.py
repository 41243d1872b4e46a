"""Fill-in-middle texts against plain slicing, over texts made up here."""

import hashlib
import re

import numpy as np
import pytest

from kontor.llm.fill_middle import SkipList, fill_in_middle, restored_text


@pytest.mark.parametrize("count", [0, 1, 31, 32, 33, 500, 70_000])
def test_skip_list_reaches_every_rank(count):
    widths = np.random.default_rng(count).integers(1, 9, count)
    before = np.concatenate([[0], np.cumsum(widths)])
    units = SkipList(widths)
    for rank in {0, 1, count // 3, count // 2, count - 1, count} & set(range(count + 1)) | set(range(min(count, 300))):
        assert units.chars_before(rank) == before[rank]
    assert len(units.lanes) > 2 or count < 1_000


def expected(key, text, ends):
    """The rule by plain slicing; ``ends``: where each unit ends."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(ends)
    if not n or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted(([0, *ends][h[0] % (n + 1)], [0, *ends][h[1] % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_by_code_points_and_by_words(spark):
    rows = [(i, f"é漢😀 text {i}\n" * (i % 7), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, "", "x"), (None, "no id", "x"), (5, "twice", "x"), (5, "twice", "x"),
             (302, "a <S> of its own", "x"), (303, "<<P<S<M" * 9, "x"), (304, "long text " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for unit in (None, r"\S+"):
        found = fill_in_middle(docs, unit=unit).withColumn("restored", restored_text()).collect()
        for (key, text, _), row in zip(rows, found):
            text = text or ""
            ends = range(1, len(text) + 1) if unit is None else [m.end() for m in re.finditer(unit, text)]
            if unit and ends:
                ends[-1] = len(text)
            assert tuple(row)[:-1] == (key, *expected(key, text, ends))
            assert row.restored == text
        assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
