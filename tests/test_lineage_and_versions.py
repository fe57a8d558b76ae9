"""Lineage of silver cells and changes between document versions.  The documents here are made up."""

import json
import math

import pytest

from ledgerlake import jobs
from ledgerlake.operators.lineage import silver_cell_lineage
from ledgerlake.operators.versions import plain_value, replaced_versions

from .builders import body, key, listing
from .support import assert_same_rows
from .test_silver_bruteforce import accepted, is_num, period_date, text_of

MEASURES = ("ebitda", "gross_margin", "ebitda_margin", "free_cash_flow", "net_debt")


def again(column, parts):
    """A silver cell computed from the values of its lineage rows."""
    g = parts.get
    ebitda = g("ebitda") if "ebitda" in parts else g("operating_income", 0) + g("depreciation_and_amortization", 0)
    return {"ebitda": lambda: ebitda, "gross_margin": lambda: g("gross_profit") / g("total_revenue"), "ebitda_margin": lambda: ebitda / g("total_revenue"),
            "free_cash_flow": lambda: g("operating_cash_flow") - g("capital_expenditure"),
            "net_debt": lambda: g("total_debt") - g("cash_and_cash_equivalents")}.get(column, lambda: g(column))()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_silver_cell_follows_from_its_lineage(spark, data_root, folder):
    silver = jobs.silver(spark, f"{data_root}/{folder}")
    amounts = [c for c, kind in silver.dtypes if kind == "double"]
    cells = {(r.ticker, r.date, c): r[c] for r in silver.collect() for c in amounts if r[c] is not None}
    rows = jobs.silver_cell_lineage(spark, f"{data_root}/{folder}").collect()
    made = {}
    for r in rows:
        made.setdefault((r.ticker, r.date, r.column_name), {})[r.source_metric] = r.value
    assert set(made) == set(cells) and sum(map(len, made.values())) == len(rows)
    for k, parts in made.items():
        assert cells[k] == again(k[2], parts) or (math.isnan(cells[k]) and math.isnan(again(k[2], parts))), k
    # Each row is a cell of the very document that it names.
    bodies = {(r.object_key, r.last_modified): r.body for r in spark.read.parquet(f"{data_root}/{folder}/bronze_objects.parquet").collect()}
    fields = {"income": "income_statement", "balance": "balance_sheet", "cash_flow": "cash_flow"}
    for r in rows[::7]:
        doc = json.loads(bodies[r.object_key, r.last_modified])
        found = doc[fields[r.statement]][r.period_date][r.raw_metric]
        assert (found == r.value or math.isnan(found)) and text_of(doc.get("ticker")) == r.ticker and period_date(r.period_date) == r.date


def test_tied_facts_come_from_the_least_key_then_name(spark):
    same = dict(income_statement={"2024-12-31": {"Net  Income": 5, "EBITDA": None}, "2024-12-31 00:00:00": {"Net  Income": 5}}, cash_flow={"2024-12-31": {"free cash flow": 9}})
    rows = silver_cell_lineage(listing(spark, [(key("B"), body("T", "2025", **same), "2025-01-01"), (key("A"), body("T", "2025", **same), "2025-01-02")])).collect()
    # The reported free cash flow is replaced by a derived one, which has no operands here.
    assert [(r.column_name, r.object_key, r.period_date) for r in rows] == [("net__income", key("A"), "2024-12-31")]


def brute_replaced(rows):
    versions = {}
    for k, text, when in rows:
        versions.setdefault(k, {})
        versions[k][when] = max(text, versions[k].get(when, ""))
    out = []
    for k, of in versions.items():
        order = sorted(of)
        for a, b in zip(order, order[1:]):
            objects, cells = [], []
            for text in (of[a], of[b]):
                try:
                    doc = json.loads(text)
                except ValueError:
                    doc = None
                objects.append(doc if isinstance(doc, dict) else None)
                doc = accepted(text)
                cells.append(None if doc is None else {
                    (f, p.removesuffix(" 00:00:00"), m, "NaN" if v is not None and not is_num(v) else v)
                    for f in ("income_statement", "balance_sheet", "cash_flow") for p, ms in (doc.get(f) or {}).items() for m, v in (ms or {}).items()})
            changed = None if None in objects else [f for f in sorted({*objects[0], *objects[1]}) if (f in objects[0]) != (f in objects[1]) or plain_value(objects[0][f]) != plain_value(objects[1][f])]
            both = None not in cells
            out.append((k, a, b, changed, len(cells[0] - cells[1]) if both else None, len(cells[1] - cells[0]) if both else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replaced_versions_equal_brute_force(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/bronze_objects.parquet").select("object_key", "body", "last_modified").collect()]
    got = jobs.bronze_replaced_versions(spark, f"{data_root}/{folder}").drop("status", "next_status").collect()
    assert_same_rows(got, brute_replaced(rows))


def test_what_counts_as_a_change(spark):
    one = '{"ticker":"T","n":{"a":5,"b":[1,2.50]},"x":NaN,"big":1e3,"gone":1,"income_statement":{"2024-12-31 00:00:00":{"EBITDA":5,"Net Income":NaN,"Tax":1}}}'
    two = ' {"x": NaN, "big": 1000, "n": {"b": [1.0, 2.5], "a": 5.0}, "new": null, "ticker": "T", "income_statement": {"2024-12-31": {"EBITDA": 5.0, "Net Income": NaN, "Tax": 2}}}'
    rows = [("k", one, "2025-01-01"), ("k", two, "2025-01-02"), ("k", "[1]", "2025-01-03"), ("k", '{"income_statement":{"p":{"m":"3B"}}}', "2025-01-04"),
            ("k", '{"a":1}', "2025-01-05"), ("k", '{"b":1}', "2025-01-05"), ("k", '{"b":true}', "2025-01-06"), ("alone", one, "2025-01-01"), ("alone", one, "2025-01-01")]
    got = [(r.status, r.next_status, r.changed_fields, r.cells_lost, r.cells_gained) for r in replaced_versions(listing(spark, rows)).orderBy("last_modified").collect()]
    assert got == [("accepted", "accepted", ["gone", "income_statement", "new"], 1, 1), ("accepted", "not_object", None, None, None), ("not_object", "bad_amount", None, None, None),
                   ("bad_amount", "accepted", ["b", "income_statement"], None, None), ("accepted", "accepted", ["b"], 0, 0)]
    assert replaced_versions(listing(spark, rows).limit(0)).count() == 0
