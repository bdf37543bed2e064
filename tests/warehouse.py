"""Small warehouses made up for tests: each row names only the columns that matter, all others have a plain value."""

from __future__ import annotations

import datetime as dt

from memberlapse.sources.tables import SCHEMAS, Tables

D = dt.date
OPEN = D(9999, 12, 31)

PLAIN = {
    "member_month_fact": {"member_month_date": D(2020, 8, 1), "member_month_year_month": "202008", "member_month_status_desc": "Active",
                          "primacy_order": 1, "age_years": 70, "gender_code": "F", "product_key": 7},
    "member_history_dim": {"from_date": D(2015, 1, 1), "thru_date": OPEN, "update_date": dt.datetime(2015, 1, 1),
                           "physical_zip_code": "12345", "physical_county_key": 10},
    "eligibility_fact": {"from_date": D(2018, 1, 1), "thru_date": OPEN, "primacy_order": 1, "medical_coverage_flag": "Y",
                         "pharmacy_coverage_flag": "N", "void_flag": "N", "deleted_flag": "N"},
}


def rows_of(table: str, rows: list[dict]) -> list[tuple]:
    known = SCHEMAS[table].fieldNames()
    assert all(set(row) <= set(known) for row in rows), (table, rows)
    return [tuple({**PLAIN.get(table, {}), **row}.get(c) for c in known) for row in rows]


def warehouse(spark, **tables: list[dict]) -> Tables:
    """All source tables, with the given rows; products 1, 7, 8 and counties 0 to 50 exist."""
    tables.setdefault("product_dim", [{"product_key": k, "product_type_code": k, "product_name": f"Plan {k}"} for k in (1, 7, 8)])
    tables.setdefault("county_dim", [{"county_key": k, "fips_county_code": f"{k:05d}"} for k in range(0, 60, 10)])
    return Tables.of(spark, **{n: spark.createDataFrame(rows_of(n, tables.get(n, [])), SCHEMAS[n]) for n in SCHEMAS})


def members(spark, cases: dict[str, dict], **tables: list[dict]) -> Tables:
    """A warehouse with one member for each case, who is eligible in August 2020 and a year later but for what the case changes.

    A case maps a table to changed columns; ``later`` changes the month a year later, and None leaves that month out.
    """
    found = {n: [] for n in ("member_month_fact", "member_dim", "member_history_dim", "eligibility_fact")}
    for key, (name, case) in enumerate(cases.items(), 1):
        keys = {"member_key": key, "member_history_key": key, "eligibility_key": key}
        month = {**keys, "member_month_key": key, **case.get("member_month_fact", {})}
        found["member_month_fact"].append(month)
        if case.get("later", {}) is not None:
            found["member_month_fact"].append({**month, "member_month_key": 1000 + key, "member_month_date": D(2021, 8, 1),
                                               "member_month_year_month": "202108", **case.get("later", {})})
        found["member_dim"].append({"member_key": key, "member_id": name, **case.get("member_dim", {})})
        found["member_history_dim"].append({"member_key": key, "member_history_key": key, "member_id": name, **case.get("member_history_dim", {})})
        found["eligibility_fact"].append({"eligibility_key": key, **case.get("eligibility_fact", {})})
    return warehouse(spark, **{n: rows + tables.pop(n, []) for n, rows in found.items()}, **tables)
