"""A refresh over small files made up here, applied twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from kontor.plans.loading import load_dimensions_into, read_loaded
from kontor.plans.refreshing import refresh_dimensions_into, replaced_rows
from tests.small_tables import write_files

FIRST = {
    "district": [(1, "Alpha", "north"), (2, "Beta", None)],
    "account": [(10, 1, "MONTHLY", "930101"), (11, 2, None, "930102"), (12, None, "WEEKLY", "930103")],
    "client": [(20, 1, "F", 30, None)],
    "loan": [(30, 10, "940101", None, 12, None, "A")],
    "dispo": [(40, 20, 10, "OWNER")],
    "card": [(50, 40, "gold", "950101")],
}
SECOND = {
    "district": [(3, "Gamma", "south")],
    # Unchanged with a null, changed to null, new below an older and below a new parent, unknown parent, two versions.
    "account": [(11, 2, None, "930102"), (10, 1, None, "930101"), (13, 2, "WEEKLY", "930104"), (14, 3, "WEEKLY", "930104"),
                (15, 9, "WEEKLY", "930104"), (16, 1, "A", "930104"), (16, 1, "B", "930104")],
    "client": [(20, 1, "F", 31, None), (20, 1, "F", 31, None)],
    "loan": [],
    "dispo": [(41, 20, 14, "USER")],
    "card": [(50, 40, "gold", "950101")],
}


def test_a_refresh_that_breaks_off_changes_nothing(spark, scratch_dir, monkeypatch):
    from kontor.plans import refreshing

    target = scratch_dir + "/tables"
    load_dimensions_into(spark, write_files(spark, scratch_dir + "/first", FIRST), target)
    delivery = write_files(spark, scratch_dir + "/second", SECOND)

    def broken(*_):
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(refreshing, "commit_version", broken)
        try:
            refresh_dimensions_into(spark, delivery, target)
        except ConnectionError:
            pass
    assert read_loaded(spark, target, "account").count() == 3
    assert replaced_rows(spark, target, "account").count() == 0
    refresh_dimensions_into(spark, delivery, target)
    assert read_loaded(spark, target, "account").count() == 5
    assert replaced_rows(spark, target, "account").count() == 1
