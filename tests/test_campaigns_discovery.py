"""Campaign jobs, discovered rules and double entries against brute force.

Names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from paytables.contracts import CARD_USER, COMPANY, PAYMENT_SCHEMA
from paytables.operators import walks
from paytables.operators.similar import similar_texts
from paytables.plans import campaigns, discovery, people

DAY = dt.date(2023, 3, 1)


def payments(spark, rows):
    """Rows of (company, user, day after the first, amount)."""
    full = [
        (str(i), None, co, user, None, None, None if day is None else dt.datetime.combine(DAY, dt.time(9)) + dt.timedelta(days=day),
         None if amount is None else Decimal(amount), 0)
        for i, (co, user, day, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def best_run(sales: dict[int, Decimal]):
    """All runs of all days, compared as whole numbers."""
    first, last = min(sales), max(sales)
    days = [sales.get(d, Decimal(0)) for d in range(first, last + 1)]
    best = None
    for i in range(len(days)):
        for j in range(i, len(days)):
            above = sum(days[i : j + 1]) * len(days) - sum(days) * (j - i + 1)
            if best is None or above > best[0]:
                best = (above, i, j)
    above, i, j = best
    return DAY + dt.timedelta(days=first + i), DAY + dt.timedelta(days=first + j), sum(days[i : j + 1]), float(above) / len(days)


def test_best_run_equals_a_scan_of_all_runs(spark):
    source = random.Random(6)
    rows = []
    for company in range(60):
        amounts = source.choice([[0, 1], [1], [-3, 2, 5], [None, 4], [-1, 1], [-2, -1], [0, 5, 100]])
        rows += [(f"c{company}", 1, source.randrange(source.choice([3, 25])), source.choice(amounts)) for _ in range(source.randint(1, 14))]
    sales = defaultdict(lambda: defaultdict(Decimal))
    for company, _, day, amount in rows:
        sales[company][day] += Decimal(amount or 0)
    found = campaigns.company_best_run(payments(spark, rows + [("c1", 1, None, 9), (None, 1, 2, 9)])).collect()
    assert len(found) == len(sales)
    for row in found:
        first, last, sold, excess = best_run(sales[row.company_id])
        assert tuple(row)[1:4] == (first, last, sold) and row.excess == pytest.approx(excess), row


def test_best_run_sorts_the_days_once(spark):
    found = campaigns.company_best_run(payments(spark, [("c1", 1, 0, 5), ("c1", 1, 4, 1)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort [") == 1 and "Generate" not in plan


def test_closeness_equals_a_dense_solution(spark):
    source = random.Random(3)
    rows = [(f"b{source.randrange(12)}", source.randrange(25), 0, 1) for _ in range(70)]
    rows += [("x1", 100, 0, 1), ("x2", 100, 0, 1), (None, 3, 0, 1), ("b1", None, 0, 1)]  # x1 and x2 stand apart
    company = [(f"b{i}", f"Firm {i}", None, source.choice(["Spain", "Spain", "Italy", None]), None) for i in range(12)]
    company[0] = ("b0", "Target", None, "Spain", None)
    company += [("x1", "Apart", None, "Spain", None), ("none", "No payment", None, "Spain", None)]
    links = {(c, u) for c, u, _, _ in rows if c and u is not None}
    nodes = sorted({c for c, _ in links}) + sorted({u for _, u in links})
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for c, u in links:
        step[at[c], at[u]] = step[at[u], at[c]] = 1
    step /= step.sum(axis=0)
    start = np.eye(len(nodes))[at["b0"]]
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, 0.15 * start)
    frame = spark.createDataFrame(company, COMPANY.schema)
    found = campaigns.rival_closeness(payments(spark, rows), frame, "Target").collect()
    assert {r.company_id for r in found} == {c[0] for c in company if c[3] == "Spain" and c[0] != "b0"}
    for row in found:
        assert row.closeness == pytest.approx(exact[at[row.company_id]] if row.company_id in at else 0, rel=1e-3, abs=1e-12)
    assert [r.closeness for r in found] == sorted((r.closeness for r in found), reverse=True)
    assert campaigns.rival_closeness(payments(spark, rows), frame, "Nobody").isEmpty()
    alone = campaigns.rival_closeness(payments(spark, rows), frame, "No payment").collect()
    assert alone and all(r.closeness == 0 for r in alone)


def test_shares_are_the_same_however_values_reach_the_links(spark, monkeypatch):
    links = spark.createDataFrame([(f"b{i % 7}", i % 11) for i in range(0, 60, 2)], "company string, user bigint")
    adaptive = spark.conf.get(walks.ADAPTIVE)
    sent = dict(walks.walk_shares(links, "company", "user", "b0", 0.15).collect())
    monkeypatch.setattr(walks, "MOST_SENT", 0)
    joined = dict(walks.walk_shares(links, "company", "user", "b0", 0.15).collect())
    assert len(sent) == 7 and joined == pytest.approx(sent)
    assert spark.conf.get(walks.ADAPTIVE) == adaptive


def test_column_rules_equal_a_search_of_all_sets(spark):
    source = random.Random(7)
    columns = ["a", "b", "c", "d"]
    for spread in (2, 6):
        rows = [tuple(source.choice([None, *range(spread)]) for _ in columns[:3]) for _ in range(14)]
        rows = [(*r, None if r[0] is None else float(r[0] % 2) * -1.0) for r in rows]
        rows += rows[:3]

        def determined(chosen, column):
            groups = defaultdict(set)
            for row in rows:
                groups[tuple(row[columns.index(c)] for c in chosen)].add(row[columns.index(column)])
            return all(len(g) == 1 for g in groups.values())

        sets = [s for n in range(5) for s in combinations(columns, n)]
        want = set()
        for column in columns:
            hold = [s for s in sets if column not in s and determined(s, column)]
            want |= {(",".join(s), column) for s in hold if not any(set(t) < set(s) for t in hold)}
        keys = [s for s in sets if all(determined(s, c) for c in columns if c not in s)]
        want |= {(",".join(s), "*") for s in keys if not any(set(t) < set(s) for t in keys)}
        frame = spark.createDataFrame(rows, "a int, b int, c int, d double")
        for sample in (0, 5, 100):  # what the sample refutes must not matter
            found = [(r.column_set, r.determines) for r in discovery.column_rules(frame, "t", sample).collect()]
            assert set(found) == want and len(found) == len(want)


def test_column_rules_test_larger_sets_only_on_rows_that_agree(spark, monkeypatch):
    rows = [(i, i % 7, i % 5, i % 3) for i in range(3000)]
    rows += [(5, 5, 0, 0), (6, 6, 2, 0), (7, 0, 2, 1)]  # 5 comes with another d and 6 with another c; 7 is repeated as it is
    read, broken = [], discovery._broken

    def watched(checks, frames):
        read.extend((s, frames[s].count()) for s in checks if len(s) > 1 and "a" in s)
        return broken(checks, frames)

    monkeypatch.setattr(discovery, "_broken", watched)
    frame = spark.createDataFrame(rows, "a int, b int, c int, d int")
    found = {(r.column_set, r.determines) for r in discovery.column_rules(frame, "t", 0).collect()}
    assert found == {("a", "b"), ("a,c,d", "*")}
    assert all(n <= 4 for _, n in read)


def test_links_are_found_with_their_orphans(spark):
    parent = spark.createDataFrame([(i, f"p{i}", "same") for i in range(40)], "number int, code string, label string")
    child = spark.createDataFrame([(f"p{i % 41}", i % 40, None) for i in range(410)], "code string, number bigint, empty string")
    found = discovery.link_discovery({"parent": parent, "child": child}, max_orphans=0.03).collect()
    assert sorted(tuple(r) for r in found) == [
        ("child", "code", "parent", "code", 410, 10, 10 / 410), ("child", "number", "parent", "number", 410, 0, 0.0),
    ]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_texts_equal_a_comparison_of_all(spark):
    source = random.Random(1)
    texts = {"".join(source.choices("abé", k=source.randint(0, 9))) for _ in range(60)}
    for _ in range(25):
        text = "".join(source.choices("abcdefgh", k=source.randint(9, 30))) + "@mail.example"[: source.randint(0, 13)]
        for _ in range(4):
            texts.add(text)
            at = source.randrange(len(text))
            text = text[:at] + source.choice(["", "x", "yz"]) + text[at + source.randint(0, 1) :]
    for slips in (1, 3):
        want = {(a, b, edits(a, b)) for a, b in combinations(sorted(texts), 2) if edits(a, b) <= slips}
        found = similar_texts(spark.createDataFrame([(t,) for t in texts], "text string"), slips).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_similar_texts_broadcast_no_signs(spark):
    # A text gives some hundred signs, which Spark takes for as small as the text.
    texts = spark.createDataFrame([("Anna Bell",), ("Anna Ball",)], "text string")
    assert "Broadcast" not in similar_texts(texts, 3)._jdf.queryExecution().executedPlan().toString()


def test_double_entries_ignore_case_spaces_and_encoding(spark):
    rows = [
        ("9", "José", "Roe", "j@mail.example"), ("10", " JOSÉ", "Roe ", "J@mail.example"), ("11", "Jose", "Row", "j@mail.example"),
        ("12", None, "Roe", "j@mail.example"), ("13", "Somebody", "Else", "s@mail.example"),
    ]
    found = people.double_entered_users(spark.createDataFrame(rows, CARD_USER.schema)).collect()
    assert sorted(map(tuple, found)) == [("10", "11", 2), ("10", "9", 0), ("11", "9", 2)]
