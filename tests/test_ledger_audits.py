"""Aging, first digits, resent files and budget versions against plain loops.

All postings, budgets and export lines are made up for the tests.
"""

import datetime as dt
import math
import random
from decimal import Decimal as D
from itertools import combinations

import pytest

from ledgerlens.model import SCHEMAS, Ledger
from ledgerlens.operators import aging, budget_versions, digits, resent_files
from ledgerlens.sources.csv_feed import FEED_HEADER

DAY = dt.date(2024, 6, 30)


def _ledger(spark, postings):
    """A ledger of ``postings`` (date, department, account, amount, side) on accounts 1 (asset), 2 (liability) and 3 (expense)."""
    categories = [(1, "Cash", "ASSET", None), (2, "Payables", "LIABILITY", None), (3, "Travel", "EXPENSE", None)]
    accounts = [(i, str(i), f"Account {i}", i, True) for i in (1, 2, 3)]
    rows = [(i, day, department, account, None, amount, side, None, None) for i, (day, department, account, amount, side) in enumerate(postings)]
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    return Ledger(
        frame(rows, "postings"), frame(accounts, "accounts"), frame(categories, "transaction_categories"), frame([], "departments"), frame([], "budgets")
    )


def _paid_oldest_first(postings):
    """Matches settlements with items one by one."""
    items, settled, kinds = {}, {}, {1: "ASSET", 2: "LIABILITY"}
    for day, department, account, amount, side in postings:
        side = (side or "").strip().upper()
        if None in (day, department, amount) or account not in kinds or side not in ("DEBIT", "CREDIT") or day > DAY:
            continue
        key = (department, account, kinds[account])
        opens = (side == "DEBIT") == (account == 1)
        if amount < 0:
            opens, amount = not opens, -amount
        items.setdefault(key, []).extend([(day, amount)] if opens else [])
        settled[key] = settled.get(key, 0) + (0 if opens else amount)
    out = []
    for key, own in items.items():
        left, open_amounts = settled[key], [D(0)] * 4
        for day, amount in sorted(own):
            paid = min(left, amount)
            left -= paid
            age = (DAY - day).days
            open_amounts[0 if age <= 30 else 1 if age <= 60 else 2 if age <= 90 else 3] += amount - paid
        out.append((*key, *open_amounts, left))
    return sorted(out)


def test_aging_equals_matching_items_one_by_one(spark):
    rng = random.Random(3)
    postings = [
        (DAY - dt.timedelta(rng.choice([-1, 0, 30, 31, 60, 61, 90, 91, 200])), rng.choice([1, 2, 3]), rng.choice([1, 2, 3]),
         D(rng.randint(-200, 900)) / 4, rng.choice(["DEBIT", "CREDIT", " debit", "TRANSFER"]))
        for _ in range(300)
    ]
    postings += [(None, 1, 1, D(5), "DEBIT"), (DAY, None, 1, D(5), "DEBIT"), (DAY, 1, 1, None, "DEBIT"), (DAY, 1, 1, D(5), None)]
    postings += [(DAY, 9, 1, D(0), "DEBIT"), (DAY, 10, 2, D(70), "DEBIT"), (DAY, 10, 2, D(50), "CREDIT"), (DAY, 10, 2, D(50), "CREDIT")]
    found = aging.open_balance_aging(_ledger(spark, postings), as_of=DAY)
    assert sorted(map(tuple, found.collect())) == _paid_oldest_first(postings)


def test_aging_by_hand(spark):
    """Items of 100 (old), 50 and 30 on one account; 120 are paid, the oldest first."""
    days = [dt.date(2024, 1, 1), dt.date(2024, 5, 15), DAY]
    postings = [(d, 1, 1, D(a), "DEBIT") for d, a in zip(days, (100, 50, 30), strict=True)] + [(days[0], 1, 1, D(120), "CREDIT")]
    row = aging.open_balance_aging(_ledger(spark, postings)).first()
    assert tuple(row) == (1, 1, "ASSET", D(30), D(30), D(0), D(0), D(0))
    assert aging.open_balance_aging(_ledger(spark, [])).isEmpty()


def test_first_digits_by_hand(spark):
    amounts = ["0.07", "-120.00", "1.00", "19999.99", "0.00", None, "30.50"]
    ledger = _ledger(spark, [(DAY, 1, 1, a and D(a), None) for a in amounts] + [(DAY, 1, None, D(5), None), (DAY, 1, 2, D(9), None)])
    rows = {(r.account_id, r.digit): r for r in digits.first_digit_test(ledger).collect()}
    assert len(rows) == 18
    counts = [rows[1, d].posting_count for d in range(1, 10)]
    assert counts == [3, 0, 1, 0, 0, 0, 1, 0, 0] and rows[1, 1].share == 0.6 and rows[2, 9].share == 1
    assert math.isclose(rows[1, 1].expected_share, 0.30103, abs_tol=1e-6)
    off = sum(abs(n / 5 - math.log10(1 + 1 / d)) for d, n in enumerate(counts, 1)) / 9
    assert all(math.isclose(rows[1, d].mean_deviation, off) for d in range(1, 10))
    tenfold = ledger.replace(postings=ledger.postings.selectExpr("account_id", "CAST(amount * 10 AS decimal(15,2)) AS amount"))
    assert sorted(map(tuple, digits.first_digit_test(tenfold).collect())) == sorted(map(tuple, rows.values()))


def _overlaps(files, part):
    held = {f: {x for x in lines if x.strip() and x != FEED_HEADER} for f, lines in files.items()}
    found = []
    for a, b in combinations(sorted(f for f in held if held[f]), 2):
        shared, size = len(held[a] & held[b]), min(len(held[a]), len(held[b]))
        if shared >= D(part) * size:
            found.append((a, b, shared, (D(100 * shared) / size).quantize(D("0.01"), "ROUND_HALF_UP")))
    return found


@pytest.mark.parametrize("part", ["0.8", "0.5", "1.0"])
def test_resent_files_equal_a_comparison_of_all_pairs(spark, part):
    rng = random.Random(int(10 * float(part)))
    files = {}
    for i in range(40):
        own = [f"{i},{k}" for k in range(rng.randint(1, 12))]
        if i > 5 and rng.random() < 0.6:
            other = files[f"f{rng.randrange(i):02}"]
            own = rng.sample(other, rng.randint(1, len(other))) + own[: rng.randint(0, 4)]
        files[f"f{i:02}"] = own + ["everywhere", "everywhere", FEED_HEADER, " \t", ""]
    files |= {"single": ["everywhere"], "blank": ["", FEED_HEADER]}
    lines = spark.createDataFrame([(f, n, x) for f, own in files.items() for n, x in enumerate(own)], SCHEMAS["feed_lines"])
    found = resent_files.resent_feed_files(lines, float(part))
    assert sorted(map(tuple, found.collect())) == _overlaps(files, part)


def test_a_line_of_every_file_is_not_among_the_rare_ones(spark):
    lines = [(f"f{i}", f"{i // 2},{k}" if k else "everywhere", 10, 2 if k else 50) for i in range(50) for k in range(10)]
    table = spark.createDataFrame(lines, "file_name string, line string, size int, files int")
    rare = resent_files.rare_lines(table, (table.size * 0.8).cast("int"))
    assert rare.count() > 0 and rare.where("line = 'everywhere'").isEmpty()


def test_budget_in_force_equals_a_search_over_all_versions(spark):
    rng = random.Random(4)
    time = lambda: rng.choice([None, *[dt.datetime(2024, 1, d) for d in range(1, 9)]])
    line = lambda: (rng.choice([1, 1, 1, 2]), 1, 2024, rng.choice([1, 1, 2]))
    budgets = [(i, *line(), D(i), time()) for i in range(12)]
    submissions = [(100 + i, 1, time() or dt.datetime(2024, 1, 4), *line(), rng.choice([None, D(i), D(i)])) for i in range(25)]
    postings = [(i, dt.date(2024, rng.choice([1, 1, 2, 3]), 5), rng.choice([1, 1, 2, 3]), 1, None, D(i), rng.choice(["DEBIT", " debit ", "CREDIT"]), None, time()) for i in range(300)]
    postings.append(postings[0])
    versions = [(b[1:5], b[6], 1, b[0], b[5], None) for b in budgets] + [(s[3:7], s[2], 2, s[0], s[7], s[0]) for s in submissions if s[7] is not None]
    order = lambda v: (v[1] is not None, v[1] or DAY, v[2], v[3])
    expected = []
    for i, day, department, account, _, amount, side, _, loaded in postings:
        own = [v for v in versions if v[0] == (department, account, day.year, day.month)]
        if side.strip().upper() == "DEBIT" and own:
            known = [v for v in own if loaded is None or v[1] is None or v[1] <= loaded]
            best = max(known, key=order) if known else (None,) * 6
            expected.append((i, department, account, day.year, day.month, amount, best[4], best[1], best[5]))
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    found = budget_versions.budget_in_force(frame(postings, "postings"), frame(budgets, "budgets"), frame(submissions, "budget_submissions"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
