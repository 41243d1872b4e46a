"""Masked copies: pseudonyms that join alike, never meet, and depend on the secret."""

from __future__ import annotations

from pyspark.sql import functions as F

from kontor.plans.masking import IDS, masked, pseudonym, write_masked_copy
from kontor.schemas import SOURCE_SCHEMAS
from kontor.sources.tables import read_table

SECRET = "made up for the test"


def test_pseudonyms_never_meet(spark):
    ids = [*range(-3_000, 3_000), 2**63 - 1, -2**63, 2**32, 2**32 - 1, 2**40]
    df = spark.createDataFrame([(i,) for i in ids], "i long")
    kinds = [(SECRET, "account"), (SECRET, "client"), ("another secret", "account")]
    found = df.select(*(pseudonym(F.col("i"), *k).alias(f"p{n}") for n, k in enumerate(kinds))).collect()
    for column in zip(*found):
        assert len(set(column)) == len(ids)
        assert sum(p == i for p, i in zip(column, ids)) == 0 and sum(p > 0 for p in column) > len(ids) / 3
    assert all(len(set(row)) == 3 for row in found)


def test_partner_accounts(spark):
    rows = [(1, 41, "HM", "41"), (2, 41, "HM", "0041"), (3, 41, "HM", "x"), (4, 41, "AB", "41"), (5, 41, "AB", "41"), (6, 41, None, "41"),
            (7, 41, "HM", None), (8, 41, "HM", "99999999999999999999"), (9, None, "AB", "42")]
    df = spark.createDataFrame([(i, a, None, None, None, None, None, None, b, t) for i, a, b, t in rows], SOURCE_SCHEMAS["trans"])
    found = masked(df, "trans", SECRET).collect()
    account, texts = str(found[0].account_id), [r.account for r in found]
    assert texts[:2] == [account, account] and texts[3] == texts[4] and texts[6] is None and found[8].account_id is None
    assert len({*texts}) == 7 and not {*texts} & {t for *_, t in rows if t}


def test_copies_of_all_tables(spark, odd_root, scratch_dir):
    for name in ("a", "b"):
        write_masked_copy(spark, odd_root, f"{scratch_dir}/{name}", SECRET)
    for table, ids in IDS.items():
        real, copy = read_table(spark, odd_root, table), read_table(spark, scratch_dir + "/a", table)
        assert copy.dtypes == real.dtypes
        assert copy.exceptAll(read_table(spark, scratch_dir + "/b", table)).count() == 0
        plain = [c for c in real.columns if c not in ids and (table, c) != ("trans", "account")]
        assert copy.count() == real.count() and copy.select(plain).exceptAll(real.select(plain)).count() == 0
    joined = [read_table(spark, r, "card").join(read_table(spark, r, "dispo"), "disp_id").join(
        read_table(spark, r, "account"), "account_id").count() for r in (odd_root, scratch_dir + "/a")]
    assert joined[0] == joined[1] > 0
