"""Small bronze listings built in the tests.

The companies, tickers and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

LISTING_SCHEMA = "object_key string, body string, last_modified timestamp"
LOOKUP_SCHEMA = "ticker string, sector string"

BASE = {
    "Total Revenue": 1000, "Gross Profit": 400, "EBITDA": 300, "Operating Income": 200,
    "Depreciation And Amortization": 50, "Operating Cash Flow": 400, "Capital Expenditure": 250,
    "Total Debt": 900, "Cash And Cash Equivalents": 100,
}
INCOME = ("Total Revenue", "Gross Profit", "EBITDA", "Operating Income", "Depreciation And Amortization",
          "Net Income", "Free Cash Flow")
BALANCE = ("Total Debt", "Cash And Cash Equivalents")


def split_statements(metrics: dict, period: str = "2024-12-31") -> dict:
    inc, bal, cf = {}, {}, {}
    for k, v in metrics.items():
        (inc if k in INCOME else bal if k in BALANCE else cf)[k] = v
    return {"income_statement": {period: inc}, "balance_sheet": {period: bal}, "cash_flow": {period: cf}}


def body(ticker: str | None, ts: str | None, **parts) -> str:
    doc = {"ticker": ticker, "ingestion_timestamp": ts, "data_source": "quotes_api"}
    doc.update(parts)
    return json.dumps(doc)


def listing(spark, rows):
    """rows: (object_key, body, last_modified as 'YYYY-MM-DD' or datetime)."""
    out = []
    for key, text, when in rows:
        if isinstance(when, str):
            when = dt.datetime.fromisoformat(when)
        out.append((key, text, when))
    return spark.createDataFrame(out, LISTING_SCHEMA)


def key(ticker: str, year: int = 2025) -> str:
    return f"financials/year={year}/ticker={ticker}/data.json"
