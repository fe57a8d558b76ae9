"""The gold layer, the report of listed objects and the evaluation of the sector model, on small made-up companies."""

import datetime as dt

import pytest

from ledgerlake.operators import bronze_checks, learning
from ledgerlake.plans import gold
from ledgerlake.sources.bronze import read_bronze_store

from .builders import BASE, LOOKUP_SCHEMA, body, key, listing, split_statements

SILVER = ("ticker string, date date, year int, total_revenue double, ebitda double, ebitda_margin double, "
          "free_cash_flow double, net_debt double, data_quality_flag string")
PROFILES = "ticker string, long_name string, country string, currency string"


def test_every_listed_object_is_accounted_for(spark, tmp_path):
    good = body("AAA", "2025-01-01T00:00:00.000000", **split_statements(BASE))
    listed = listing(spark, [(key("AAA", 2024), None, "2025-01-01"), (key("AAA"), None, "2025-01-02"), (key("BBB"), None, "2025-03-01"),
                             (key("CCC"), None, "2025-03-01"), (key("DDD"), None, "2025-03-01")])
    # AAA of 2024 has no file; CCC has one that is made up to fail when it is read.
    for folder, name, text in (("year=2025/ticker=AAA", "data.json", good), ("year=2025/ticker=BBB", "data.json", "{broken"),
                               ("year=2025/ticker=CCC", "data.json.gz", "not compressed"), ("year=2025/ticker=DDD", "data.json", "[]")):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / name).write_text(text)
    fetched = read_bronze_store(spark, str(tmp_path), skip_unreadable=True)
    rows = {r.object_key: (r.outcome, r.facts) for r in bronze_checks.read_report(listed, fetched).collect()}
    assert rows == {key("AAA", 2024): ("unreadable", 0), key("AAA"): ("accepted", len(BASE)), key("BBB"): ("rejected", 0),
                    key("CCC"): ("unreadable", 0), key("DDD"): ("rejected", 0)}


def test_gold_tables_join_every_fact_to_one_company(spark, tmp_path):
    day = dt.date(2024, 12, 31)
    silver = spark.createDataFrame([("AAA", day, 2024, 10.0, 4.0, 0.4, 3.0, 1.0, "CLEAN"), ("BBB", day, 2024, None, None, None, None, None, "INVALID"),
                                    (None, day, 2024, 1.0, 1.0, 1.0, 1.0, 1.0, "CLEAN"), ("AAA", None, None, 1.0, 1.0, 1.0, 1.0, 1.0, "CLEAN")], SILVER)
    profiles = spark.createDataFrame([("AAA", "A Works", "Norway", "NOK"), ("ZZZ", "Z Works", "Chile", "CLP")], PROFILES)
    lookup = spark.createDataFrame([("AAA", "Energy"), ("QQQ", "Energy")], LOOKUP_SCHEMA)
    growth = spark.createDataFrame([("AAA", day, 0.5)], "ticker string, date date, revenue_growth double")
    multiples = spark.createDataFrame([("AAA", day, 90.0, 8.0, None)], "ticker string, date date, market_cap double, ev_to_ebitda double, pe_ratio double")
    companies, uri = gold.company_dimension(silver, profiles, lookup), str(tmp_path)
    for _ in range(2):  # a rerun leaves one copy
        gold.publish_gold(companies, gold.financial_facts(silver, growth, multiples), uri)
    assert {r.ticker: r.sector for r in spark.read.parquet(f"{uri}/companies").collect()} == {"AAA": "Energy", "BBB": None, "ZZZ": None}
    assert sorted(tuple(r) for r in gold.read_gold(spark, uri).collect()) == [
        ("AAA", day, 2024, "A Works", "Norway", "NOK", "Energy", 10.0, 0.5, 4.0, 0.4, 3.0, 1.0, 90.0, 8.0, None, "CLEAN"),
        ("BBB", day, 2024, *[None] * 13, "INVALID")]
    with pytest.raises(ValueError, match="BBB"):
        gold.publish_gold(companies.where("ticker != 'BBB'"), gold.financial_facts(silver, growth, multiples), uri)


def test_sector_model_is_judged_on_companies_it_has_not_seen(spark):
    topics = {"Energy": "oil gas drilling", "Health": "drugs clinics vaccines"}
    sectors = {f"{s[0]}{i}": s for s in topics for i in range(12)}
    silver = spark.createDataFrame([(t, 0.3, 0.2) for t in sectors], "ticker string, gross_margin double, ebitda_margin double")
    profiles = spark.createDataFrame([(t, s, topics[s]) for t, s in sectors.items()] + [("NEW", "", "oil")], "ticker string, industry string, summary string")
    lookup = spark.createDataFrame([*sectors.items(), ("ABSENT", "Energy")], LOOKUP_SCHEMA)
    rows = learning.evaluate_sector_model(silver, profiles.replace({"Energy": "", "Health": ""}, subset="industry"), lookup, folds=2).collect()
    assert sorted(tuple(r) for r in rows) == [(s, 12, 12, 1.0, {s: 12}) for s in sorted(topics)]
