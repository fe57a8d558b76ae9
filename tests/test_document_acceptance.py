"""Which bodies count as one JSON object, and what happens to files that can't be read.  All documents are made up."""

import datetime as dt

from ledgerlake.operators.bronze_checks import field_inventory
from ledgerlake.operators.ingestion import body_timestamp
from ledgerlake.plans.silver import run_silver_from_store
from ledgerlake.sources.bronze import parse_documents, read_listed_store

from .builders import BASE, LOOKUP_SCHEMA, body, key, listing, split_statements

STAMP = '"ingestion_timestamp":"2025-01-01T00:00:00.000000"'
BODIES = {
    '{"ticker":"A",%s}' % STAMP: None,
    ' \n{"ticker":"A",%s}\n ' % STAMP: None,
    '{"ticker":"A",%s,"income_statement":{"2024-12-31":{"Total Revenue":NaN}}}' % STAMP: None,
    '{"a":"]}",%s}' % STAMP: None,
    '{"ticker":"A",%s}}' % STAMP: "unparseable",
    '{"ticker":"A",%s}} more' % STAMP: "unparseable",
    '{"ticker":"A",%s},"x":5' % STAMP: "unparseable",
    '{"ticker":"A",%s},"x":{}' % STAMP: "unparseable",
    '{"ticker":"A",%s}]' % STAMP: "unparseable",
    '{"ticker":"A",%s},{}' % STAMP: "unparseable",
    '{"ticker":"A",%s' % STAMP: "unparseable",
    "": "unparseable",
    "[1, 2]": "not_object",
    "[1, 2]]": "unparseable",
    "1, 2": "unparseable",
    "null": "not_object",
    "[NaN]": "not_object",
    '{%s,"income_statement":{"2024-12-31":{"EBITDA":"3.1B"}}}' % STAMP: "bad_amount",
    '{%s,"income_statement":{"2024-12-31":{"EBITDA":"3.1B"}}}}' % STAMP: "unparseable",
}


def test_only_whole_objects_are_accepted(spark):
    rows = spark.createDataFrame([(str(i), b, dt.datetime(2025, 1, 1)) for i, b in enumerate(BODIES)], "object_key string, body string, last_modified timestamp")
    got = {r.body: (r.accepted, r.reason) for r in parse_documents(rows).collect()}
    assert got == {b: (reason is None, reason) for b, reason in BODIES.items()}
    stamps = {r.body: r.t for r in rows.select("body", body_timestamp(rows.body).alias("t")).collect()}
    assert stamps == {b: "2025-01-01T00:00:00.000000" if reason in (None, "bad_amount") else None for b, reason in BODIES.items()}


def test_field_inventory_counts_a_repeated_name_once(spark):
    bodies = ['{"a":1,"a":null}', '{"a":null,"b":2}', '{"a":1}}', '[{"a":1}]']
    rows = {r.field: (r.documents, r.null_values, r.share) for r in field_inventory(listing(spark, [(str(i), b, "2025-01-01") for i, b in enumerate(bodies)])).collect()}
    assert rows == {"a": (2, 1, 1.0), "b": (1, 0, 0.5)}


def test_silver_goes_on_past_unreadable_files_and_names_them(spark, tmp_path):
    store = tmp_path / "store"
    texts = {"AAA": body("AAA", "2025-01-01T00:00:00.000000", **split_statements(BASE)), "BBB": "gone", "CCC": "not compressed", "DDD": "{broken"}
    for ticker, text in texts.items():
        folder = store / "year=2025" / f"ticker={ticker}"
        folder.mkdir(parents=True)
        (folder / ("data.json.gz" if ticker == "CCC" else "data.json")).write_text(text)
    listed, documents = read_listed_store(spark, str(store))
    missing = store / "year=2025" / "ticker=BBB" / "data.json"
    missing.unlink()  # after the listing, before the content is read
    assert {r.object_key for r in listed.collect()} - {r.object_key for r in documents.collect()} == {key("BBB"), key("CCC")}
    lookup = spark.createDataFrame([("AAA", "Energy")], LOOKUP_SCHEMA)
    run_silver_from_store(spark, str(store), lookup, str(tmp_path / "silver"), str(tmp_path / "rejects"))
    assert [r.ticker for r in spark.read.parquet(str(tmp_path / "silver")).collect()] == ["AAA"]
    assert {r.object_key: r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} == {key("CCC"): "unreadable", key("DDD"): "unparseable"}
