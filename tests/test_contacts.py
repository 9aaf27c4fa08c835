import datetime as dt
import random

import pytest
from triadic.operators import contacts as operators
from triadic.operators.contacts import degrees_at_contact, rolling_contacts, trios_within

START = dt.datetime(2026, 3, 1)


def test_exactly_one_week_apart_qualifies(spark):
    """Made-up contacts at hours 0 to 168; a second trio is a microsecond too wide; a third only closes with a later contact."""
    hour = dt.timedelta(hours=1)
    rows = [(1, 2, START), (2, 3, START + hour), (3, 1, START + 168 * hour), (4, 5, START), (5, 6, START + hour),
            (6, 4, START + 168 * hour + dt.timedelta(microseconds=1)), (7, 8, START), (8, 9, START + 200 * hour), (7, 9, START + 201 * hour), (8, 7, START + 300 * hour)]
    got = trios_within(spark.createDataFrame(rows, "src long, dst long, seen_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 3, START + 168 * hour), (7, 8, 9, START + 300 * hour)]


def test_rolling_counts_stay_within_their_error(spark):
    """Made-up log: one account meets thousands of others, most meet a few."""
    random.seed(3)
    rows = [(0 if random.random() < 0.3 else random.randrange(1, 3000), random.randrange(3000), START + dt.timedelta(days=random.randrange(12))) for _ in range(20000)]
    contacts = {}
    for a, b, at in rows:
        if a != b:
            contacts.setdefault((a, at), set()).add(b)
            contacts.setdefault((b, at), set()).add(a)
    got = {(r.id, r.day): r.n_contacts for r in rolling_contacts(spark.createDataFrame(rows + [(1, None, START), (2, 2, START)], "src long, dst long, seen_at timestamp")).collect()}
    want = {(i, at.date()): len(set().union(*(contacts.get((i, at - dt.timedelta(days=d)), set()) for d in range(7)))) for i, at in contacts}
    assert set(got) == set(want)
    off = [abs(got[k] - n) > max(1, 0.05 * n) for k, n in want.items()]
    assert sum(off) <= 0.01 * len(off) and all(abs(got[k] - n) <= max(2, 0.15 * n) for k, n in want.items())
    assert max(want.values()) > 2000


@pytest.mark.parametrize("busy_rows", [20, 10**6])
def test_degrees_before_each_contact(spark, monkeypatch, busy_rows):
    """Made-up log with a busy account, equal moments, self-loops and missing ends, against counting contacts one by one."""
    monkeypatch.setattr(operators, "BUSY_ROWS", busy_rows)
    random.seed(5)
    rows = [(random.choice([0, random.randrange(12)]), random.choice([None, *range(12)]), START + dt.timedelta(minutes=20 * random.randrange(60)))
            for _ in range(150)]

    def degree(i, at):
        return None if i is None else len({a + b - i for a, b, t in rows if b is not None and a != b and i in (a, b) and t < at})

    found = degrees_at_contact(spark.createDataFrame(rows, "src long, dst long, seen_at timestamp"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((a, b, t, degree(a, t), degree(b, t))) for a, b, t in rows)


def test_each_end_of_a_row_is_shuffled_once(spark):
    """The log goes to its first ends, then to its second ones; no table of moments is looked up."""
    log = spark.createDataFrame([(1, 2, START)], "src long, dst long, seen_at timestamp")
    plan = degrees_at_contact(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window ") == 2 and "contact-moments" not in plan


def test_trios_are_not_dealt_out_contact_by_contact(spark):
    log = spark.createDataFrame([(1, 2, START), (2, 3, START), (1, 3, START)], "src long, dst long, seen_at timestamp")
    assert "Window" not in trios_within(log)._jdf.queryExecution().optimizedPlan().toString()
