"""Fact validation against a brute-force count over the delivered rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from panelkit.plans.quality import failing_rows, validate_facts
from panelkit.sources.tables import read_table

YEARS = [f"x{y}" for y in range(2000, 2022)]
DECADE = [f"x{y}" for y in range(2010, 2020)]


def is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)


def brute_force(folder):
    facts = pq.read_table(os.path.join(folder, "indicator_facts.parquet")).to_pylist()
    econ = pq.read_table(os.path.join(folder, "economies.parquet")).to_pylist()
    has_group = {e["country_code"].strip(" "): bool((e["income_group"] or "").strip(" ")) for e in econ}
    pairs = defaultdict(list)
    for r in facts:
        row = dict(r, country_code=r["country_code"].strip(" "), indicator_code=r["indicator_code"].strip(" "))
        row["_padded"] = r["indicator_code"] != row["indicator_code"]
        pairs[(row["country_code"], row["indicator_code"])].append(row)
    issues = Counter()
    for (cc, ic), rows in pairs.items():
        copies = Counter(tuple("NaN" if is_nan(v) else v for k, v in r.items() if k != "_padded") for r in rows)
        issues[(cc, ic, "repeated_row")] += sum(n - 1 for n in copies.values())
        if len(copies) > 1:
            issues[(cc, ic, "conflicting_key")] += len(copies)
        if cc not in has_group:
            issues[(cc, ic, "unknown_economy")] += len(rows)
        elif not has_group[cc]:
            issues[(cc, ic, "no_income_group")] += len(rows)
        issues[(cc, ic, "empty_series")] += sum(all(r[c] is None or is_nan(r[c]) for c in DECADE) for r in rows)
        issues[(cc, ic, "nan_value")] += sum(any(is_nan(r[c]) for c in YEARS) for r in rows)
        issues[(cc, ic, "padded_code")] += sum(r["_padded"] for r in rows)
    return {k: v for k, v in issues.items() if v > 0}


def test_validate_facts_matches_brute_force(spark, odd):
    facts, econ = read_table(spark, odd, "indicator_facts"), read_table(spark, odd, "economies")
    got = {(r.country_code, r.indicator_code, r.issue): r.n_rows for r in validate_facts(facts, econ).collect()}
    want = brute_force(odd)
    assert got == want
    assert {k[2] for k in got} >= {"repeated_row", "conflicting_key", "unknown_economy", "empty_series"}


def test_failing_rows_cover_every_issue(spark, odd):
    facts, econ = read_table(spark, odd, "indicator_facts"), read_table(spark, odd, "economies")
    report = {(r.country_code, r.indicator_code, r.issue) for r in validate_facts(facts, econ).collect()}
    kept = {(r.country_code, r.indicator_code, r.issue) for r in failing_rows(facts, econ).select(
        "country_code", "indicator_code", "issue").distinct().collect()}
    assert kept == report


def failing_brute_force(folder):
    """Per (pair, issue), the number of delivered rows that carry the issue."""
    facts = pq.read_table(os.path.join(folder, "indicator_facts.parquet")).to_pylist()
    econ = pq.read_table(os.path.join(folder, "economies.parquet")).to_pylist()
    has_group = {e["country_code"].strip(" "): bool((e["income_group"] or "").strip(" ")) for e in econ}
    rows = []
    for r in facts:
        row = dict(r, country_code=r["country_code"].strip(" "), indicator_code=r["indicator_code"].strip(" "))
        rows.append((row, r["indicator_code"] != row["indicator_code"]))
    def key(row):
        return tuple("NaN" if is_nan(v) else v for v in row.values())

    copies = Counter(key(row) for row, _ in rows)
    distinct = defaultdict(set)
    for row, _ in rows:
        distinct[(row["country_code"], row["indicator_code"])].add(key(row))
    out = Counter()
    for row, padded in rows:
        pair = (row["country_code"], row["indicator_code"])
        cc = pair[0]
        flags = {
            "repeated_row": copies[key(row)] > 1,
            "conflicting_key": len(distinct[pair]) > 1,
            "unknown_economy": cc not in has_group,
            "no_income_group": cc in has_group and not has_group[cc],
            "empty_series": all(row[c] is None or is_nan(row[c]) for c in DECADE),
            "nan_value": any(is_nan(row[c]) for c in YEARS),
            "padded_code": padded,
        }
        for issue, hit in flags.items():
            if hit:
                out[pair + (issue,)] += 1
    return out


def test_failing_rows_match_brute_force(spark, odd):
    facts, econ = read_table(spark, odd, "indicator_facts"), read_table(spark, odd, "economies")
    got = Counter()
    for r in failing_rows(facts, econ).collect():
        got[r.country_code, r.indicator_code, r.issue] += r.n_rows
    assert got == failing_brute_force(odd)
