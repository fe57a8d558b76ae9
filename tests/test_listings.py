"""Cross-listed companies.  Names and prices are made up."""

import datetime as dt
import random

from ledgerlake.operators.listings import cross_listed_companies


def walk(seed, market, days=300):
    rng, price, out = random.Random(seed), 100.0, []
    for n in range(days):
        price *= 1 + market[n] + rng.gauss(0, 0.02)
        out.append((dt.date(2024, 1, 1) + dt.timedelta(days=n), price))
    return out


def test_finds_listings_of_one_company_only(spark):
    rng = random.Random(1)
    market = [rng.gauss(0, 0.02) for _ in range(300)]
    bars = {"A": walk(1, market), "B": walk(2, market), "C": walk(3, market), "D": walk(4, market)[:20], "N": walk(1, market)}
    bars["A.X"] = [(d, p * 0.8) for d, p in bars["A"] if d.day % 5]
    bars["D.X"] = bars["D"]
    bars["0B"] = [(d, p * 3) for d, p in bars["B"] if d.day % 7] + [(None, 1.0), (dt.date(2025, 5, 5), float("nan")), (dt.date(2025, 5, 6), None), (dt.date(2025, 5, 7), 0.0)]
    bars["Z"] = bars["A"]  # moves alike, but has another name
    names = [("A", "Ab Cedar & Sons Ltd."), ("A.X", "A BCEDAR & SONS"), ("B", "Ab Cedar & Sons Ltd."), ("0B", "ab cedra"), ("C", "Ab Cedar & Sons Ltd."),
             ("D", "Dune"), ("D.X", "Dune"), ("N", None), ("Z", "Walnut Works"), ("A", "Ab Cedar & Sons Ltd."), (None, "Ab Cedar"), ("E", "Ab Cedar")]
    got = cross_listed_companies(spark.createDataFrame(names, "ticker string, name string"),
                                 spark.createDataFrame([(t, d, p) for t, rows in bars.items() for d, p in rows], "ticker string, trade_date date, close double"))
    assert sorted(map(tuple, got.collect())) == [("0B", "B", "ab cedra", "Ab Cedar & Sons Ltd."), ("A", "A.X", "Ab Cedar & Sons Ltd.", "A BCEDAR & SONS")]


def test_no_listings(spark):
    assert not cross_listed_companies(spark.createDataFrame([], "ticker string, name string"), spark.createDataFrame([], "ticker string, trade_date date, close double")).count()
