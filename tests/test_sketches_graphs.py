"""Approximate summaries within their promised bounds, and card groups
against a brute-force union-find."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from paytables.plans import graphs, sketches
from paytables.sources import read_tables
from tests.conftest import duck_connect, sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, sf):
    folder = sf_dir(sf)
    (payment,) = read_tables(spark, folder, "payment")
    estimates = sketches.approx_users_per_company(payment).collect()
    got = {r.company_id: r.approx_user_count for r in estimates}
    exact = dict(
        duck_connect(folder)
        .execute("SELECT company_id, count(DISTINCT user_id) FROM payment GROUP BY 1")
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_are_amounts_of_the_right_rank(spark, sf):
    folder = sf_dir(sf)
    payment, company = read_tables(spark, folder, "payment", "company")
    result = sketches.approx_amount_quantiles_by_country(payment, company).collect()
    con = duck_connect(folder)
    amounts = defaultdict(list)
    for country, amount in con.execute(
        "SELECT c.country, p.amount FROM payment p JOIN company c ON p.company_id = c.id "
        "WHERE p.amount IS NOT NULL"
    ).fetchall():
        amounts[country].append(float(amount))
    for row in result:
        values = sorted(amounts[row.Country])
        n = len(values)
        assert row.amount_count == n
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_companies_hold_every_company_over_the_share(spark, sf):
    folder = sf_dir(sf)
    (payment,) = read_tables(spark, folder, "payment")
    s = 0.01
    got = {r.company_id: r.share for r in sketches.approx_heavy_companies(payment, s).collect()}
    total = payment.count()
    exact = {r.company_id: r["count"] / total for r in payment.groupBy("company_id").count().collect()}
    for key, share in exact.items():
        if share >= s:
            assert key in got and math.isclose(got[key], share, rel_tol=0.1)
        if share < 0.9 * s:
            assert key not in got


def _brute_force_groups(cards, payments):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    card_ids = {c for c, _ in cards}
    by_iban = defaultdict(list)
    for card, iban in cards:
        find(("c", card))
        if iban is not None:
            by_iban[iban].append(card)
    for members in by_iban.values():
        for other in members[1:]:
            union(("c", members[0]), ("c", other))
    ids = defaultdict(set)
    for pid, card, user in payments:
        if card in card_ids and user is not None:
            ids[(card, user)].add(pid)
    for (card, user), seen in ids.items():
        if len(seen) >= 2:
            union(("c", card), ("u", user))
    groups = defaultdict(list)
    for card in card_ids:
        groups[find(("c", card))].append(card)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for card in members:
                out[card] = (min(members), len(members))
    return out


def test_linked_card_groups_match_union_find_on_real_tables(spark):
    credit_card, payment = read_tables(spark, sf_dir("sf0.01"), "credit_card", "payment")
    cards = [(r.id, r.iban) for r in credit_card.select("id", "iban").collect()]
    pays = [tuple(r) for r in payment.select("id", "credit_card_id", "user_id").collect()]
    groups = graphs.linked_card_groups(credit_card, payment).collect()
    got = {r.credit_card_id: (r.group_id, r.group_size) for r in groups}
    assert got == _brute_force_groups(cards, pays)


def test_linked_card_groups_on_a_hand_built_chain(spark):
    # Made-up cards: c1-c2 share an IBAN, c2-c3 share user 7, c4 is alone,
    # c5 pays once with user 7 (one id only, so no link).
    cards = spark.createDataFrame(
        [("c1", "X"), ("c2", "X"), ("c3", "Y"), ("c4", "Z"), ("c5", "W")], "id string, iban string"
    )
    payment = spark.createDataFrame(
        [("p1", "c2", 7), ("p2", "c2", 7), ("p3", "c3", 7), ("p4", "c3", 7), ("p4", "c3", 7),
         ("p5", "c5", 7), ("p5", "c5", 7), ("p6", "zz", 7), ("p7", "zz", 7)],
        "id string, credit_card_id string, user_id bigint",
    )
    got = sorted(tuple(r) for r in graphs.linked_card_groups(cards, payment).collect())
    assert got == [("c1", "c1", 3), ("c2", "c1", 3), ("c3", "c1", 3)]
