"""Daily loyalty points against a loop over the days."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.oracle import duck_connection
from tributary.operators.loyalty import points_by_day
from tributary.plans import change_sql, daily_jobs, identity_sql

TIERS = ((1000, "Bronze"), (5000, "Silver"), (15000, "Gold"), (10**18, "Platinum"))


def loop(members, links, accounts, purchases, redemptions):
    """The same rules, one event and one day after another."""
    spent = {k: v or Decimal(0) for k, v in accounts.items()}
    state = {k: [p, r or 0, a or 0, tier, wallet] for k, (p, r, a, tier, wallet) in members.items()}
    found = []
    for day in sorted({d for _, d, _ in purchases} | {d for _, d, _ in redemptions}):
        touched, asked = set(), defaultdict(int)
        for account, _, amount in (p for p in purchases if p[1] == day and p[0] in spent):
            spent[account] += amount or 0
            touched |= {m for m, a in links.items() if a == account and m in state}
        for member, _, points in (r for r in redemptions if r[1] == day and r[0] in state):
            asked[member] += points or 0
        for member in touched | set(asked):
            own, account = state[member], links.get(member)
            account = account if account in spent else None
            own[1] += min(own[2], asked[member])
            if account:
                own[0] = int(spent[account] * 10)
                own[3] = next(name for bound, name in TIERS if own[0] < bound)
                own[4] = (Decimal(own[0]) / 100).quantize(Decimal("0.01"))
            own[2] = max((own[0] or 0) - own[1], 0)
            found.append((day, member, account, spent.get(account), *own))
    return sorted(found, key=lambda row: row[:2])


def test_each_day_starts_from_the_balance_of_the_day_before(spark):
    day = lambda n: dt.date(2026, 1, n)
    members = {"M1": (100, 20, 80, "Bronze", None), "M2": (50, None, None, None, Decimal("1.00")), "M3": (900, 0, 900, "Gold", None), "M4": (7, 0, 7, "Bronze", None)}
    links = {"M1": "A", "M2": "A", "M3": "gone", "M9": "A"}
    accounts = {"A": Decimal("10.55"), "B": None}
    redemptions = [("M1", day(1), 50), ("M1", day(2), 50), ("M1", day(2), None), ("M1", day(3), 5000), ("M1", day(5), 1), ("M3", day(2), 100), ("M3", day(3), 850), ("M8", day(1), 5)]
    purchases = [("A", day(3), Decimal("200.00")), ("A", day(3), None), ("A", day(4), Decimal("0.09")), ("B", day(1), Decimal("5.00")), ("gone", day(1), Decimal("5.00"))]
    frame = spark.createDataFrame
    found = points_by_day(
        frame([(k, *v) for k, v in members.items()], "loyalty_customer_id string, points int, redeemed_points int, available_points int, tier string, wallet_balance decimal(18,2)"),
        frame(list(links.items()), "loyalty_customer_id string, erp_customer_id string"),
        frame(list(accounts.items()), "erp_customer_id string, total_spent decimal(18,2)"),
        frame(purchases, "customer_id string, run_date date, amount decimal(18,2)"),
        frame(redemptions, "customer_id string, run_date date, points_requested int"),
    )
    want = loop(members, links, accounts, purchases, redemptions)
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == want and len(want) == 9


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_whole_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duck_connection(folder)
    rows = lambda sql: con.sql(sql).fetchall()
    state = lambda table, key, columns: {k: v for k, *v in rows(f"WITH {change_sql._state(table, key)} SELECT {key}, {columns} FROM st")}
    members = state("loyalty_customers", "loyalty_customer_id", "points, redeemed_points, available_points, tier, wallet_balance")
    accounts = {k: v[0] for k, v in state("erp_customers", "erp_customer_id", "total_spent").items()}
    events = lambda system, kind, value: rows(
        f"WITH {change_sql._EVENTS} SELECT customer_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d, {value} FROM ev "
        f"WHERE source_system = '{system}' AND event_type = '{kind}' AND d BETWEEN '{daily_jobs.FIRST_DAY}' AND '{daily_jobs.LAST_DAY}'"
    )
    want = loop(members, dict(rows(identity_sql.LINKED_ACCOUNTS_SQL)), accounts, events("erp", "purchase", "amount"), events("loyalty", "redemption", "points_requested"))
    found = daily_jobs.loyalty_daily_points(spark, folder).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == want
