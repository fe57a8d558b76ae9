"""The silver table rebuilt row by row in plain Python from the landed bronze listing, compared with the job."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlake import jobs

PERIOD = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$")
RESERVED = {"ticker", "date", "fiscal_quarter", "sector", "year", "data_quality_flag"}
STATEMENTS = (("income_statement", 3), ("balance_sheet", 2), ("cash_flow", 1))
CORE = ("ebitda", "operating_income", "gross_profit", "total_debt", "cash_and_cash_equivalents",
        "operating_cash_flow", "capital_expenditure")


def is_num(v):
    return v is not None and not math.isnan(v)


def period_date(text):
    if not PERIOD.match(text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def accepted(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    for field, _ in STATEMENTS:
        stmt = doc.get(field)
        if stmt is None:
            continue
        if not isinstance(stmt, dict):
            return None
        for metrics in stmt.values():
            if metrics is None:
                continue
            if not isinstance(metrics, dict):
                return None
            for v in metrics.values():
                if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                    return None
    return doc


def text_of(v):
    return None if v is None else v if isinstance(v, str) else json.dumps(v)


def brute_silver(data_dir):
    objs = pq.read_table(os.path.join(data_dir, "bronze_objects.parquet")).to_pylist()
    lookup = {r["ticker"]: r["sector"] for r in pq.read_table(os.path.join(data_dir, "sector_lookup.parquet")).to_pylist()}
    current = {}
    for r in objs:
        k = r["object_key"]
        if k not in current or r["last_modified"] > current[k]["last_modified"]:
            current[k] = r
    best = {}
    for r in current.values():
        doc = accepted(r["body"])
        if doc is None:
            continue
        ticker, ts = text_of(doc.get("ticker")), text_of(doc.get("ingestion_timestamp"))
        for field, srank in STATEMENTS:
            for period, metrics in (doc.get(field) or {}).items():
                for raw, v in (metrics or {}).items():
                    v = None if v is None else float(v)
                    name = raw.lower().replace(" ", "_")
                    name = "metric_" + name if name in RESERVED else name
                    order = (ts is not None, ts or "", is_num(v), srank, v if is_num(v) else -math.inf)
                    key = (ticker, period_date(period), name)
                    if key not in best or order > best[key][0]:
                        best[key] = (order, v)
    wide = {}
    for (ticker, date, name), (_, v) in best.items():
        wide.setdefault((ticker, date), {})[name] = v
    out = {}
    for (ticker, date), m in wide.items():
        g = m.get
        ebitda = g("ebitda") if g("ebitda") is not None else (
            None if g("operating_income") is None or g("depreciation_and_amortization") is None
            else g("operating_income") + g("depreciation_and_amortization"))
        rev = g("total_revenue")

        def div(a, b):
            return None if a is None or b is None or b == 0 else a / b

        def sub(a, b):
            return None if a is None or b is None else a - b

        values = {**m, "ebitda": ebitda}
        invalid = not is_num(rev) or rev <= 0
        partial = any(not is_num(values.get(c)) for c in CORE)
        out[(ticker, date)] = (
            None if date is None else (date.month - 1) // 3 + 1,
            lookup.get(ticker), rev, ebitda, div(g("gross_profit"), rev), div(ebitda, rev),
            sub(g("operating_cash_flow"), g("capital_expenditure")), sub(g("total_debt"), g("cash_and_cash_equivalents")),
            "INVALID" if invalid else "PARTIAL" if partial else "CLEAN", None if date is None else date.year)
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_silver_equals_row_by_row_rebuild(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    expected = brute_silver(data_dir)
    cols = ["fiscal_quarter", "sector", "total_revenue", "ebitda", "gross_margin", "ebitda_margin",
            "free_cash_flow", "net_debt", "data_quality_flag", "year"]
    got = {(r.ticker, r.date): tuple(r[c] for c in cols)
           for r in jobs.silver(spark, data_dir).select("ticker", "date", *cols).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        assert all(same(a, b) for a, b in zip(got[k], row)), (k, got[k], row)


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_rejected_keys_equal_row_by_row_check(spark, data_root, which):
    from ledgerlake.sources.bronze import rejected_documents

    data_dir = os.path.join(data_root, which)
    objs = pq.read_table(os.path.join(data_dir, "bronze_objects.parquet")).to_pylist()
    current = {}
    for r in objs:
        if r["object_key"] not in current or r["last_modified"] > current[r["object_key"]]["last_modified"]:
            current[r["object_key"]] = r
    expected = {k for k, r in current.items() if accepted(r["body"]) is None}
    listing = spark.read.parquet(os.path.join(data_dir, "bronze_objects.parquet"))
    assert {r.object_key for r in rejected_documents(listing).collect()} == expected


LABELS = {"income_statement": "income", "balance_sheet": "balance", "cash_flow": "cash_flow"}


def brute_facts(data_dir):
    """(object_key, ticker, ts, srank, statement, date, name, value) of accepted current documents."""
    objs = pq.read_table(os.path.join(data_dir, "bronze_objects.parquet")).to_pylist()
    current = {}
    for r in objs:
        if r["object_key"] not in current or r["last_modified"] > current[r["object_key"]]["last_modified"]:
            current[r["object_key"]] = r
    out = []
    for k, r in current.items():
        doc = accepted(r["body"])
        if doc is None:
            continue
        ticker, ts = text_of(doc.get("ticker")), text_of(doc.get("ingestion_timestamp"))
        for field, srank in STATEMENTS:
            for period, metrics in (doc.get(field) or {}).items():
                for raw, v in (metrics or {}).items():
                    name = raw.lower().replace(" ", "_")
                    out.append((k, ticker, ts, srank, LABELS[field], period_date(period),
                                "metric_" + name if name in RESERVED else name, None if v is None else float(v)))
    return out


def tie_key(f):
    v = f[7]
    return (is_num(v), f[3], v if is_num(v) else -math.inf)


def equal_values(a, b):
    return (a is None and b is None) or (a is not None and b is not None and (
        (math.isnan(a) and math.isnan(b)) or (is_num(a) and is_num(b) and a == b)))


def test_restatements_equal_brute_force(spark, sf001):
    snaps = {}
    for f in brute_facts(sf001):
        if f[1] is None or f[5] is None or f[2] is None:
            continue
        key = (f[1], f[5], f[6], f[2])
        if key not in snaps or tie_key(f) > tie_key(snaps[key]):
            snaps[key] = f
    series = {}
    for (t, d, m, ts), f in snaps.items():
        series.setdefault((t, d, m), []).append((ts, f[7]))
    expected = set()
    for (t, d, m), vals in series.items():
        vals.sort(key=lambda x: x[0])
        for (ots, ov), (nts, nv) in zip(vals, vals[1:]):
            if not equal_values(ov, nv):
                expected.add((t, d, m, ots, nts, repr(ov), repr(nv)))
    got = {(r.ticker, r.date, r.metric_name, r.old_timestamp, r.new_timestamp, repr(r.old_value), repr(r.new_value))
           for r in jobs.restatement_changes(spark, sf001).collect()}
    assert got == expected


def test_cross_statement_conflicts_equal_brute_force(spark, sf001):
    groups = {}
    for f in brute_facts(sf001):
        groups.setdefault((f[0], f[5], f[6]), []).append(f)
    expected = {}
    for (k, d, m), fs in groups.items():
        stmts = sorted({f[4] for f in fs})
        vals = [f[7] for f in fs]
        all_equal = all(equal_values(vals[0], v) for v in vals)
        if len(stmts) >= 2 and not all_equal:
            nums = [v for v in vals if is_num(v)]
            winner = max(fs, key=lambda f: (f[2] is not None, f[2] or "", *tie_key(f)))[7]
            expected[(k, d, m)] = (tuple(stmts), min(nums) if nums else None, max(nums) if nums else None, repr(winner))
    got = {(r.object_key, r.date, r.metric_name): (tuple(r.statements), r.min_value, r.max_value, repr(r.winner))
           for r in jobs.cross_statement_conflicts(spark, sf001).collect()}
    assert got == expected


def test_point_in_time_revenue_equals_brute_force(spark, sf001):
    facts = [f for f in brute_facts(sf001) if f[6] == "total_revenue" and f[1] is not None and f[5] is not None
             and f[2] is not None and re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", f[2])]
    by_ticker = {}
    for f in facts:
        by_ticker.setdefault(f[1], []).append((dt.date.fromisoformat(f[2][:10]), f))
    rows = jobs.point_in_time_revenue(spark, sf001).collect()
    for r in rows:
        known = [f for on, f in by_ticker.get(r.ticker, []) if on <= r.trade_date]
        if not known:
            assert r.period_date is None and r.revenue is None and r.ps_ratio is None
            continue
        best = max(known, key=lambda f: (f[5], f[2], *tie_key(f)))
        assert r.period_date == best[5]
        assert equal_values(r.revenue, best[7]), (r, best)


def newest_by_key(facts):
    best = {}
    for f in facts:
        key = (f[1], f[5], f[6])
        order = (f[2] is not None, f[2] or "", *tie_key(f))
        if key not in best or order > best[key][0]:
            best[key] = (order, f)
    return {k: v[1] for k, v in best.items()}


def test_metric_coverage_equals_brute_force(spark, sf001):
    latest = {k: f for k, f in newest_by_key(brute_facts(sf001)).items() if k[0] is not None and k[1] is not None}
    companies, reporting = {}, {}
    for (t, d, m), f in latest.items():
        companies.setdefault(d.year, set()).add(t)
        reporting.setdefault((m, d.year), set())
        if is_num(f[7]):
            reporting[(m, d.year)].add(t)
    expected = {(m, y): (len(ts), len(companies[y])) for (m, y), ts in reporting.items()}
    got = {(r.metric_name, r.year): (r.reporting, r.companies_in_year) for r in jobs.metric_coverage(spark, sf001).collect()}
    assert got == expected


def test_bronze_provider_drift_equals_brute_force(spark, sf001):
    bronze = {k: f for k, f in newest_by_key(brute_facts(sf001)).items() if k[0] is not None and k[1] is not None}
    log = {r["fetch_id"]: r["requested_at"] for r in pq.read_table(os.path.join(sf001, "fetch_log.parquet")).to_pylist()}
    ranks = {"financials": 3, "balance_sheet": 2, "cashflow": 1}
    provider = {}
    for r in pq.read_table(os.path.join(sf001, "provider_statements.parquet")).to_pylist():
        if r["fetch_id"] not in log:
            continue
        name = r["metric"].lower().replace(" ", "_")
        key = (r["ticker"], period_date(r["period"]), "metric_" + name if name in RESERVED else name)
        v = r["value"]
        order = (log[r["fetch_id"]], r["fetch_id"], is_num(v), ranks.get(r["statement"], 0), v if is_num(v) else -math.inf)
        if key not in provider or order > provider[key][0]:
            provider[key] = (order, v)
    expected = {k: (repr(f[7]), repr(provider[k][1])) for k, f in bronze.items()
                if k in provider and not equal_values(f[7], provider[k][1])}
    got = {(r.ticker, r.date, r.metric_name): (repr(r.bronze_value), repr(r.provider_value))
           for r in jobs.bronze_provider_drift(spark, sf001).collect()}
    assert got == expected


def test_universe_coverage_and_freshness_equal_brute_force(spark, sf001):
    def rows(name):
        return pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()

    universe = {r["ticker"].strip().upper() for r in rows("watchlist")} - {""}
    log = rows("fetch_log")
    lookup = {r["ticker"] for r in rows("sector_lookup")}
    objs = pq.read_table(os.path.join(sf001, "bronze_objects.parquet")).to_pylist()
    current = {}
    for r in objs:
        if r["object_key"] not in current or r["last_modified"] > current[r["object_key"]]["last_modified"]:
            current[r["object_key"]] = r
    bronze = {}
    for r in current.values():
        doc = accepted(r["body"])
        if doc is not None and doc.get("ticker") is not None:
            bronze.setdefault(text_of(doc["ticker"]), []).append(text_of(doc.get("ingestion_timestamp")))
    fetched = {r["ticker"] for r in log}
    everyone = universe | fetched | lookup | set(bronze)
    expected = {t: (t in universe, t in fetched, t in lookup, t in bronze,
                    sum(1 for r in log if r["ticker"] == t and r["status"] == "ok")) for t in everyone}
    got = {r.ticker: (r.in_universe, r.fetched, r.in_lookup, r.in_bronze, r.ok_fetches)
           for r in jobs.universe_coverage(spark, sf001).collect()}
    assert got == expected
    fresh = {r.ticker: r for r in jobs.ingestion_freshness(spark, sf001).collect()}
    assert set(fresh) == universe
    for t in universe:
        snaps = [dt.datetime.fromisoformat(s) for s in bronze.get(t, []) if s]
        want = max(snaps) if snaps else None
        got_snap = fresh[t].last_snapshot
        assert want == got_snap, (t, want, got_snap)


def test_metric_name_map_and_period_calendar_equal_brute_force(spark, sf001):
    facts_raw = []
    objs = pq.read_table(os.path.join(sf001, "bronze_objects.parquet")).to_pylist()
    current = {}
    for r in objs:
        if r["object_key"] not in current or r["last_modified"] > current[r["object_key"]]["last_modified"]:
            current[r["object_key"]] = r
    periods = set()
    for r in current.values():
        doc = accepted(r["body"])
        if doc is None:
            continue
        for field, _ in STATEMENTS:
            for period, metrics in (doc.get(field) or {}).items():
                periods.add(period)
                facts_raw.extend((metrics or {}).keys())
    provider = pq.read_table(os.path.join(sf001, "provider_statements.parquet")).to_pylist()
    names = facts_raw + [r["metric"] for r in provider]
    cells = {}
    for n in names:
        cells[n] = cells.get(n, 0) + 1

    def norm(n):
        b = n.lower().replace(" ", "_")
        return "metric_" + b if b in RESERVED else b

    variants = {}
    for n in cells:
        variants.setdefault(norm(n), set()).add(n)
    expected = {n: (norm(n), c, len(variants[norm(n)])) for n, c in cells.items()}
    got = {r.raw_name: (r.normalized, r.cells, r.raw_variants) for r in jobs.metric_name_map(spark, sf001).collect()}
    assert got == expected
    periods |= {r["period"] for r in provider}
    cal = {r.period_text: (r.date, r.fiscal_quarter, r.year) for r in jobs.period_calendar(spark, sf001).collect()}
    assert cal == {p: (period_date(p), None if period_date(p) is None else (period_date(p).month - 1) // 3 + 1,
                       None if period_date(p) is None else period_date(p).year) for p in periods}


def test_fiscal_year_ends_equal_brute_force(spark, data_root):
    import calendar

    for which in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, which)
        periods = {}
        for f in brute_facts(data_dir):
            if f[1] is not None and f[5] is not None:
                periods.setdefault(f[1], set()).add(f[5])
        expected = {}
        for t, ds in periods.items():
            months = {}
            for d in ds:
                months[d.month] = months.get(d.month, 0) + 1
            end_month = min(m for m, n in months.items() if n == max(months.values()))
            month_end = all(d.day == calendar.monthrange(d.year, d.month)[1] for d in ds)
            last_sat = all(d.month == 9 and d.weekday() == 5 and (d + dt.timedelta(days=7)).month == 10 for d in ds)
            conv = ("last_saturday_september" if last_sat else
                    f"month_end_{end_month:02d}" if month_end and len(months) == 1 else "mixed")
            expected[t] = (len(ds), min(ds), max(ds), end_month, conv)
        got = {r.ticker: (r.periods, r.first_period, r.last_period, r.end_month, r.convention)
               for r in jobs.fiscal_year_ends(spark, data_dir).collect()}
        assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_company_officers_equal_brute_force(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    log = {r["fetch_id"]: r["requested_at"] for r in pq.read_table(os.path.join(data_dir, "fetch_log.parquet")).to_pylist()}
    latest = {}
    for r in pq.read_table(os.path.join(data_dir, "provider_profiles.parquet")).to_pylist():
        info = dict(r["info"] or [])
        if not info or r["fetch_id"] not in log:
            continue
        order = (log[r["fetch_id"]], r["fetch_id"])
        if r["ticker"] not in latest or order > latest[r["ticker"]][0]:
            latest[r["ticker"]] = (order, info)
    expected = set()
    for ticker, (_, info) in latest.items():
        try:
            officers = json.loads(info.get("companyOfficers") or "")
        except ValueError:
            continue
        if not isinstance(officers, list) or not all(isinstance(o, dict) for o in officers):
            continue
        for i, o in enumerate(officers, start=1):
            age = o.get("age")
            try:
                a = float(age) if age is not None and not isinstance(age, bool) else None
            except (TypeError, ValueError):
                a = None
            whole = int(a) if a is not None and math.isfinite(a) and a == int(a) else None

            def text(v):
                return None if v is None else v if isinstance(v, str) else json.dumps(v)

            expected.add((ticker, i, text(o.get("name")), text(o.get("title")), whole))
    got = {tuple(r) for r in jobs.company_officers(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bronze_inspection_queries_equal_brute_force(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    objs = pq.read_table(os.path.join(data_dir, "bronze_objects.parquet")).to_pylist()
    current = {}
    for r in objs:
        if r["object_key"] not in current or r["last_modified"] > current[r["object_key"]]["last_modified"]:
            current[r["object_key"]] = r
    parsed, keys, fields, objects = {}, {}, {}, 0
    for k, r in current.items():
        try:
            any_doc = json.loads(r["body"])
        except ValueError:
            any_doc = None
        if isinstance(any_doc, dict):
            objects += 1
            for f, v in any_doc.items():
                docs, nulls = fields.get(f, (0, 0))
                fields[f] = (docs + 1, nulls + (v is None))
        doc = accepted(r["body"])
        if doc is None:
            continue
        ticker, ts = text_of(doc.get("ticker")), text_of(doc.get("ingestion_timestamp"))
        stmts = [doc.get(f) or {} for f, _ in STATEMENTS]
        cells = sum(len(m or {}) for s in stmts for m in s.values())
        prices = doc.get("price_history")
        parsed[k] = (ticker, ts, *[len(s) for s in stmts], cells, isinstance(prices, list) and len(prices) > 0)
        exp = None if ticker is None or ts is None else f"financials/year={ts[:4]}/ticker={ticker}/data.json"
        keys[k] = (exp, None if exp is None else exp == k)
    got = {r.object_key: (r.ticker, r.ingestion_timestamp, r.n_income, r.n_balance, r.n_cash, r.n_cells, r.has_prices)
           for r in jobs.bronze_parse_documents(spark, data_dir).collect()}
    assert got == parsed
    got_keys = {r.object_key: (r.expected_key, r.matches) for r in jobs.bronze_partition_key(spark, data_dir).collect()}
    assert got_keys == keys
    inv = {r.field: (r.documents, r.null_values, r.share) for r in jobs.bronze_field_inventory(spark, data_dir).collect()}
    assert inv == {f: (d, n, d / objects) for f, (d, n) in fields.items()}


def test_assembled_snapshots_equal_brute_force(spark, sf001):
    def rows(name):
        return pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()

    log = {r["fetch_id"]: r for r in rows("fetch_log")}
    income = {r["fetch_id"] for r in rows("provider_statements") if r["statement"] == "financials"}
    bars = {}
    for r in rows("provider_prices"):
        bars.setdefault(r["fetch_id"], set()).add(repr(sorted(r.items())))
    profiles = {r["fetch_id"]: dict(r["info"] or []) for r in rows("provider_profiles")}
    expected = {}
    for fid in income & set(log):
        ts = log[fid]["requested_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
        expected[fid] = (log[fid]["ticker"], ts, "quotes_api", profiles.get(fid, {}), len(bars.get(fid, ())))
    got = {r.fetch_id: (r.ticker, r.ingestion_timestamp, r.data_source, dict(r.info), r.n_bars)
           for r in jobs.assemble_snapshot(spark, sf001).collect()}
    assert got == expected
