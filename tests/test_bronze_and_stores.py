"""Bronze parsing and rejects, snapshot round trips, and the store writers."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from ledgerlake.operators.bronze_checks import field_inventory, parse_summary
from ledgerlake.operators.ingestion import merge_landings
from ledgerlake.operators.snapshots import encode_snapshot, nest_statements
from ledgerlake.plans.silver import run_silver_job, silver_statements
from ledgerlake.sources.bronze import STATEMENT_TYPE, rejected_documents
from tests.builders import BASE, LOOKUP_SCHEMA, body, key, listing, split_statements

TS = "2025-02-01T00:00:00.000000"
GOOD = body("AAA", TS, **split_statements(BASE))

# Deliberately broken bodies, made up for the test.
BROKEN = {
    "trunc": ('{"ticker": "BBB", "income_statement": {"2024', "unparseable"),
    "array": ('[{"ticker": "CCC"}]', "not_object"),
    "null": ("null", "not_object"),
    "text": (body("DDD", TS, income_statement={"2024-12-31": {"Total Revenue": "3.1B"}}), "bad_amount"),
}
ACCEPTED_ODD = {
    "indent": json.dumps({"ticker": "EEE", "ingestion_timestamp": TS,
                          "income_statement": {"2024-12-31": {"Total Revenue": 5}}}, indent=2),
    "bare_nan": '{"ticker": "FFF", "ingestion_timestamp": "%s", "income_statement": {"2024-12-31": '
                '{"Total Revenue": NaN, "EBITDA": 1}}}' % TS,
    "no_ticker": json.dumps({"ingestion_timestamp": TS, "income_statement": {}}),
}


def test_rejects_have_reasons_and_do_not_touch_other_documents(spark):
    rows = [(key("AAA"), GOOD, "2025-02-01")]
    rows += [(f"k-{name}", text, "2025-02-01") for name, (text, _) in BROKEN.items()]
    rows += [(f"k-{name}", text, "2025-02-01") for name, text in ACCEPTED_ODD.items()]
    objs = listing(spark, rows)
    rejects = {r.object_key: r.reason for r in rejected_documents(objs).collect()}
    assert rejects == {f"k-{n}": reason for n, (_, reason) in BROKEN.items()}
    alone = silver_statements(listing(spark, rows[:1]), spark.createDataFrame([], LOOKUP_SCHEMA)).collect()
    mixed = silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).where("ticker = 'AAA'").collect()
    assert alone == mixed
    parsed = {r.object_key: r for r in parse_summary(objs).collect()}
    assert set(parsed) == {key("AAA")} | {f"k-{n}" for n in ACCEPTED_ODD}
    assert parsed["k-bare_nan"].n_cells == 2 and parsed["k-no_ticker"].ticker is None


def test_current_version_wins_and_duplicates_count_once(spark):
    old = body("AAA", TS, income_statement={"2024-12-31": {"Total Revenue": 1}})
    new = body("AAA", TS, income_statement={"2024-12-31": {"Total Revenue": 2}})
    objs = listing(spark, [(key("AAA"), old, "2025-01-01"), (key("AAA"), new, "2025-03-01"),
                           (key("AAA"), new, "2025-03-01")])
    rows = silver_statements(objs, spark.createDataFrame([], LOOKUP_SCHEMA)).collect()
    assert [r.total_revenue for r in rows] == [2]


def test_field_inventory_counts_nulls_and_shares(spark):
    objs = listing(spark, [("a", '{"ticker": "A", "info": null}', "2025-01-01"),
                           ("b", '{"ticker": "B", "schema_version": 2}', "2025-01-01"),
                           ("c", "[1, 2]", "2025-01-01")])
    inv = {r.field: r for r in field_inventory(objs).collect()}
    assert inv["ticker"].documents == 2 and inv["ticker"].share == 1.0
    assert inv["info"].null_values == 1 and inv["schema_version"].share == 0.5


def test_nesting_round_trips_to_distinct_cells(spark):
    cells = [(1, "T", "financials", "2024-12-31", "Total Revenue", 10.0),
             (1, "T", "financials", "2024-12-31", "Total Revenue", 10.0),
             (1, "T", "financials", "2024-12-31", "EBITDA", None),
             (1, "T", "financials", "2023-12-31", "EBITDA", float("nan")),
             (1, "T", "cashflow", "2024-12-31", "Net Income", 3.0),
             (2, "T", "financials", "TTM", "Net Income", 4.0),
             (2, "T", "financials", "TTM", "Net Income", 5.0)]
    df = spark.createDataFrame(cells, "fetch_id bigint, ticker string, statement string, period string, "
                                      "metric string, value double")
    nested = nest_statements(df)
    flat = nested.select("fetch_id", "statement", F.explode("statement_map").alias("period", "m")).select(
        "fetch_id", "statement", "period", F.explode("m").alias("metric", "value"))
    got = sorted((r.fetch_id, r.statement, r.period, r.metric, repr(r.value)) for r in flat.collect())
    assert got == sorted([(1, "financials", "2024-12-31", "Total Revenue", "10.0"),
                          (1, "financials", "2024-12-31", "EBITDA", "None"),
                          (1, "financials", "2023-12-31", "EBITDA", "nan"),
                          (1, "cashflow", "2024-12-31", "Net Income", "3.0"),
                          (2, "financials", "TTM", "Net Income", "5.0")])
    sizes = {(r.fetch_id, r.statement): (r.n_periods, r.n_cells) for r in nested.collect()}
    assert sizes[(1, "financials")] == (2, 3)


def test_encoded_snapshot_parses_back_to_its_values(spark):
    snap = spark.createDataFrame(
        [("T", TS, "quotes_api", {"2024-12-31": {"A": 1.5, "B": None, "C": float("nan")}}, {}, {},
          {"longName": "Café Co"}, [])],
        T_SCHEMA)
    enc = encode_snapshot(snap)
    back = enc.select(F.from_json("body", T_SCHEMA).alias("d")).select("d.*").collect()[0]
    orig = snap.collect()[0]
    assert back.ticker == orig.ticker and back.info == orig.info
    stmt = back.income_statement["2024-12-31"]
    assert stmt["A"] == 1.5 and stmt["B"] is None and stmt["C"] != stmt["C"]


T_SCHEMA = ("ticker string, ingestion_timestamp string, data_source string, income_statement "
            + STATEMENT_TYPE.simpleString() + ", balance_sheet " + STATEMENT_TYPE.simpleString()
            + ", cash_flow " + STATEMENT_TYPE.simpleString() + ", info map<string,string>, "
            + "price_history array<struct<Date:string,Close:double>>")


def test_merge_landings_prefers_landed_documents(spark):
    objs = listing(spark, [(key("A"), body("A", "2026-01-01T00:00:00.000000"), "2026-01-02"),
                           (key("B"), "not json", "2026-01-02")])
    landed = spark.createDataFrame([(key("A"), body("A", "2025-06-01T00:00:00.000000"))], "object_key string, body string")
    got = {r.object_key: (r.origin, r.ingestion_timestamp) for r in merge_landings(objs, landed).collect()}
    assert got == {key("A"): ("landed", "2025-06-01T00:00:00.000000"), key("B"): ("existing", None)}


def test_price_records_round_trip_through_bronze_documents(spark, sf001):
    import os

    from ledgerlake.operators.bronze_checks import bronze_price_bars
    from ledgerlake.operators.snapshots import assemble_snapshots

    def table(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))

    snaps = encode_snapshot(assemble_snapshots(table("fetch_log"), table("provider_statements"),
                                               table("provider_prices"), table("provider_profiles")))
    listing_df = snaps.select(F.concat(F.lit("k/"), F.col("fetch_id").cast("string")).alias("object_key"), "body",
                              F.col("requested_at").alias("last_modified"))
    bars = bronze_price_bars(listing_df).select(
        F.regexp_extract("object_key", "k/(.*)", 1).cast("bigint").alias("fetch_id"), "bar_time", "open", "high",
        "low", "close", "volume", "dividends", "stock_splits")
    source = table("provider_prices").join(snaps.select("fetch_id"), "fetch_id", "left_semi").drop("ticker").distinct()
    assert sorted(map(repr, bars.collect())) == sorted(map(repr, source.select(*bars.columns).collect()))


def test_landing_picks_the_latest_qualifying_fetch_per_key(spark, odd_dir):
    import os

    from ledgerlake.operators.ingestion import landed_snapshots, universe_tickers
    from ledgerlake.operators.snapshots import assemble_snapshots

    def table(name):
        return spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))

    got = landed_snapshots(table("watchlist"), table("fetch_log"), table("provider_statements"),
                           table("provider_prices"), table("provider_profiles"))
    # Brute force: assemble every fetch of the universe, then keep the latest per key.
    universe = universe_tickers(table("watchlist")).select("ticker")
    every = encode_snapshot(assemble_snapshots(table("fetch_log").join(universe, "ticker", "left_semi"),
                                               table("provider_statements"), table("provider_prices"),
                                               table("provider_profiles")))
    rows = {}
    for r in every.collect():
        k = f"financials/year={r.ingestion_timestamp[:4]}/ticker={r.ticker}/data.json"
        if k not in rows or (r.requested_at, r.fetch_id) > (rows[k].requested_at, rows[k].fetch_id):
            rows[k] = r
    assert {r.object_key: (r.fetch_id, json.loads(r.body)) for r in got.collect()} == {
        k: (r.fetch_id, json.loads(r.body)) for k, r in rows.items()}


def test_period_with_null_or_empty_metrics_counts_zero(spark):
    from ledgerlake.operators.facts import statement_facts, statement_periods

    doc = '{"ticker": "AAA", "ingestion_timestamp": "%s", "income_statement": {"2024-12-31": {}, "2023-12-31": null, ' \
          '"2022-12-31": {"Total Revenue": 1, "EBITDA": null}}}' % TS
    objs = listing(spark, [(key("AAA"), doc, "2025-02-01")])
    got = {r.period_date: r.n_metrics for r in statement_periods(objs).collect()}
    assert got == {"2024-12-31": 0, "2023-12-31": 0, "2022-12-31": 2}
    assert sorted((r.metric_name, r.value) for r in statement_facts(objs).collect()) == [
        ("EBITDA", None), ("Total Revenue", 1.0)]


def test_parse_summary_counts_cells_of_null_periods_as_zero(spark):
    doc = '{"ticker": "AAA", "ingestion_timestamp": "%s", "income_statement": {"2023-12-31": null, ' \
          '"2022-12-31": {"Total Revenue": 1}}, "cash_flow": null}' % TS
    row = parse_summary(listing(spark, [(key("AAA"), doc, "2025-02-01")])).collect()[0]
    assert (row.n_income, row.n_balance, row.n_cash, row.n_cells, row.has_prices) == (2, 0, 0, 1, False)
