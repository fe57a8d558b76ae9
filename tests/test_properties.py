"""Properties: input order and partitioning do not change silver; names and periods normalize as specified."""

import datetime as dt
import os
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.columns import RESERVED_COLUMNS, normalize_metric_name, period_date
from ledgerlake.plans.silver import silver_statements


def test_silver_ignores_input_order_and_partitioning(spark, sf0001):
    objects = spark.read.parquet(os.path.join(sf0001, "bronze_objects.parquet"))
    lookup = spark.read.parquet(os.path.join(sf0001, "sector_lookup.parquet"))
    shuffled = objects.orderBy(F.rand(5)).repartition(7)
    a = silver_statements(objects, lookup)
    b = silver_statements(shuffled, lookup).select(*a.columns)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def expected_name(raw: str) -> str:
    base = raw.lower().replace(" ", "_")
    return "metric_" + base if base in RESERVED_COLUMNS else base


NAMES = st.lists(st.text(alphabet=string.ascii_letters + "  &.-_", min_size=0, max_size=12)
                 | st.sampled_from(["Sector", "Year", "Date", "Ticker", "Data Quality Flag", "Net  PPE"]),
                 min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(NAMES)
def test_metric_names_normalize_like_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "raw string")
    got = [r.n for r in df.select(normalize_metric_name(F.col("raw")).alias("n")).collect()]
    assert got == [expected_name(n) for n in names]


def expected_period(text: str):
    for candidate in (text, text[:-9] if text.endswith(" 00:00:00") else None):
        if candidate is not None and len(candidate) == 10 and candidate[4] == "-" and candidate[7] == "-" \
                and candidate.replace("-", "").isdigit():
            try:
                return dt.date.fromisoformat(candidate)
            except ValueError:
                return None
    return None


PERIODS = st.lists(
    st.builds(lambda d, t: d.isoformat() + t, st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)),
              st.sampled_from(["", " 00:00:00", " 12:00:00", "T00:00:00"]))
    | st.sampled_from(["TTM", "", "2024-02-30", "2024-13-01", "2024-9-30", "20240930"]),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(PERIODS)
def test_period_keys_parse_like_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r.d for r in df.select(period_date(F.col("p")).alias("d")).collect()]
    assert got == [expected_period(t) for t in texts]
