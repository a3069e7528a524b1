"""Basket rules, purchase sequences and level shifts against trying everything."""

from __future__ import annotations

import datetime
import itertools
import random
from fractions import Fraction

from pyspark.sql import functions as F

from tillroll.operators import patterns

START = datetime.datetime(2022, 1, 1)


def table(spark, rows):
    """Made-up lines of (invoice, product, customer, day)."""
    return spark.createDataFrame([(i, p, c, START + datetime.timedelta(days=d, hours=d % 5), 1, 1) for i, p, c, d in rows],
                                 "InvoiceNo string, StockCode string, CustomerID long, InvoiceDate timestamp_ntz, "
                                 "Quantity int, UnitPrice int").withColumn("UnitPrice", F.col("UnitPrice").cast("decimal(26,10)"))


def test_basket_rules(spark):
    draw = random.Random(2)
    baskets = {str(i): {p for p in "abcdefgh" if draw.random() < 0.55} | ({"é", "A", "B"} if i % 3 else set()) for i in range(90)}
    rows = [(i, p, 1, 0) for i, own in baskets.items() for p in own] * 2 + [(None, "a", 1, 0), ("0", None, 1, 0)]
    sets = [b for b in baskets.values() if b]

    def holding(items):
        return sum(set(items) <= b for b in sets)

    want = {}
    for size in range(3, 12):
        for whole in itertools.combinations(sorted(set().union(*sets), key=str.encode), size):
            if (n := holding(whole)) >= 20:
                for c in whole:
                    rest = tuple(p for p in whole if p != c)
                    if 2 * n >= holding(rest):
                        want[rest, c] = (n, n / holding(rest), n / holding(rest) / (holding([c]) / len(sets)))
    found = {(tuple(r.antecedent), r.consequent): (r.invoices, r.confidence, r.lift)
             for r in patterns.basket_rules(table(spark, rows), least=20).collect()}
    assert found.keys() == want.keys() and len(want) > 50
    assert all(abs(a - b) < 1e-12 for k in want for a, b in zip(found[k], want[k], strict=True))
    assert patterns.basket_rules(table(spark, rows)).count() == 0  # no set is in 100 baskets


def test_purchase_sequences(spark):
    draw = random.Random(3)
    rows = [("1", draw.choice("abcd"), c, draw.randrange(6)) for c in range(40) for _ in range(7)] * 2
    days = {}
    for _, p, c, d in rows:
        days.setdefault(c, {}).setdefault(d, set()).add(p)

    def followers(sequence):
        count = 0
        for own in days.values():
            left = list(sequence)
            for d in sorted(own):
                if left and left[0] in own[d]:
                    left.pop(0)
            count += not left
        return count

    want = {s: (n, n / followers(s[:-1])) for size in range(2, 6) for s in itertools.product("abcd", repeat=size)
            if (n := followers(s)) >= 8}
    found = {tuple(r.products): (r.customers, r.share_next)
             for r in patterns.purchase_sequences(table(spark, rows), least=8).collect()}
    assert found == want and len(want) > 20


def test_best_cuts():
    def by_trying(series):
        def spread(part):
            return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

        options = []
        for n in range(len(series) // 3):
            for cuts in itertools.combinations(range(3, len(series) - 2), n):
                ends = [0, *cuts, len(series)]
                parts = [series[a:b] for a, b in zip(ends, ends[1:], strict=False)]
                if min(map(len, parts)) >= 3:
                    options.append((sum(map(spread, parts)) + n * spread(series) / 5, n, cuts))
        return min(options)[2] if options else ()

    draw = random.Random(4)
    for _ in range(300):
        series = [draw.choice([0, 1, 1, 9, 10]) for _ in range(draw.randrange(1, 13))]
        assert patterns.best_cuts(series) == by_trying(series)


def test_level_shifts(spark):
    firsts = [(datetime.datetime(2022, m, 1) - START).days for m in range(1, 13)]
    rows = [("1", "up", 1, d) for d in firsts for _ in range(2 if d < firsts[5] else 9)] + [("1", "flat", 1, d) for d in firsts]
    assert [tuple(r) for r in patterns.level_shifts(table(spark, rows)).collect()] == [("up", datetime.date(2022, 6, 1), 2.0, 9.0)]
    assert patterns.level_shifts(table(spark, rows[:0])).count() == 0
