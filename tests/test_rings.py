"""Round trips and money trails on small networks made up here, and against SQL that lists all chains."""

from __future__ import annotations

import datetime as dt
import random

from kontor.operators.rings import earliest_arrivals, round_trips
from kontor.plans import graphs
from kontor.sources.tables import read_table
from tests.oracle import assert_same, duck

LINKS = "src long, dst long, day date, id long"


def day(number):
    return dt.date(2020, 1, 1) + dt.timedelta(number)


def test_round_trips_by_hand(spark):
    rows = [(1, 2, 1), (2, 1, 1), (2, 1, 5),  # there and back on one day, and later once more
            (3, 4, 2), (4, 5, 2), (5, 3, 4), (5, 3, 9),  # closes from 3, and from 5 only if the last link came first
            (6, 7, 5), (7, 6, 4),  # only 7 gets its money back
            (8, 8, 1)]
    links = spark.createDataFrame([(a, b, day(d), 0) for a, b, d in rows], LINKS)
    assert {tuple(r) for r in round_trips(links).collect()} == {
        (1, 2, None, day(1)), (2, 1, None, day(1)), (3, 4, 5, day(4)), (7, 6, None, day(5))}


def test_round_trips_around_a_busy_account(spark):
    pick = random.Random(4)
    links = {(pick.choice([0, pick.randrange(25)]), pick.choice([0, pick.randrange(25)]), pick.randrange(30)) for _ in range(400)}
    links = {x for x in links if x[0] != x[1]}
    expected = {}
    for a, b, d in links:
        for b2, c, e in links:
            if b2 != b or e < d:
                continue
            if c == a:
                expected[a, b, None] = min(e, expected.get((a, b, None), 99))
            for c2, a2, f in links:
                if c != a and c2 == c and a2 == a and f >= e:
                    expected[a, b, c] = min(f, expected.get((a, b, c), 99))
    frame = spark.createDataFrame([(a, b, day(d), 0) for a, b, d in links], LINKS)
    assert {tuple(r) for r in round_trips(frame).collect()} == {(*k, day(d)) for k, d in expected.items()}


def test_circular_transfers_match_sql(spark, root):
    assert_same(graphs.circular_transfers(spark, root), duck(root), graphs.CIRCULAR_TRANSFERS_SQL)


def check_trails(found, links, starts):
    """Compare with a search day by day, and follow every link back to a start."""
    reached, by_id = {}, {i: (a, b, d) for a, b, d, i in links}
    for d in sorted({x[2] for x in links}):
        today, news = [x for x in links if x[2] == d], True
        while news:
            news = False
            for a, b, _, _ in today:
                if b not in reached and (reached.get(a, dt.date.max) <= d or starts.get(a, dt.date.max) <= d):
                    reached[b], news = d, True
    assert {node: d for node, (d, _) in found.items()} == reached
    for node in found:
        passed = set()
        while True:
            link = found[node][1]
            assert link not in passed
            passed.add(link)
            sender, receiver, d = by_id[link]
            assert receiver == node and d == found[node][0]
            if starts.get(sender, dt.date.max) <= d:
                break
            assert found[sender][0] <= d
            node = sender


def test_trails_with_equal_days(spark):
    pick = random.Random(8)
    for spread in (1, 4, 40):
        links = [(pick.randrange(60), pick.randrange(60), day(pick.randrange(spread)), i) for i in range(90)]
        links = [x for x in links if x[0] != x[1]]
        starts = {n: day(pick.randrange(spread)) for n in (1, 2, 3)}
        arrivals = earliest_arrivals(spark.createDataFrame(links, LINKS),
                                     spark.createDataFrame(list(starts.items()), "node long, day date"))
        check_trails({r.node: (r.day, r.id) for r in arrivals.collect()}, links, starts)


def test_money_trail_of_the_stored_loans(spark, root):
    links = [tuple(r) for r in graphs.dated_transfers(read_table(spark, root, "trans")).collect()]
    starts = {}
    for r in read_table(spark, root, "loan").where("status IN ('B', 'D')").collect():
        try:
            granted = dt.datetime.strptime("20" + r.date, "%Y%m%d").date()
        except ValueError:
            continue
        starts[r.account_id] = min(granted, starts.get(r.account_id, granted))
    check_trails({r.account_id: (r.first_reached, r.via_trans_id) for r in graphs.money_trail(spark, root).collect()}, links, starts)
