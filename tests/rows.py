"""Builders of small raw tables for hand-made cases. All rows are made up."""

from __future__ import annotations

import datetime as dt

REGISTRY_SCHEMA = (
    "entity_id string, tax_id string, legal_name string, trade_name string, category string, "
    "street string, street_number string, address_extra string, district string, city string, "
    "state string, postal_code string, area_code string, phone string, fax string, "
    "email string, representative string, representative_role string, sales_region string, "
    "registered_on string, snapshot_date date")
LINES_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp_ntz, entry_date string, "
    "entity_id string, account_code string, description string, opening string, "
    "closing string, extra_field string")
LOG_SCHEMA = "request_id bigint, ts timestamp_ntz, session_id bigint, term string, client string"


def registry(spark, rows, snapshot=dt.date(2025, 4, 1)):
    """rows: (entity_id, tax_id, legal_name[, overrides dict])."""
    out = []
    for r in rows:
        eid, tax, name = r[:3]
        extra = r[3] if len(r) > 3 else {}
        base = {"entity_id": eid, "tax_id": tax, "legal_name": name, "trade_name": "T",
                "category": "Medicina de Grupo", "street": "Rua A", "street_number": "1",
                "address_extra": "", "district": "Centro", "city": "Recife", "state": "PE",
                "postal_code": "50000000", "area_code": "81", "phone": "1234-5678", "fax": "",
                "email": "a@b.example", "representative": "R", "representative_role": "Dir",
                "sales_region": "1", "registered_on": "2001-02-03",
                "snapshot_date": extra.pop("snapshot_date", snapshot)}
        base.update(extra)
        out.append(tuple(base.values()))
    return spark.createDataFrame(out, REGISTRY_SCHEMA)


def lines(spark, rows, landed=dt.datetime(2025, 2, 1)):
    """rows: (file_name, entity_id, description, opening, closing[, extra dict])."""
    out = []
    counters: dict[tuple, int] = {}
    for r in rows:
        name, eid, desc, opening, closing = r[:5]
        extra = r[5] if len(r) > 5 else {}
        when = extra.get("landed_at", landed)
        key = (name, when)
        counters[key] = counters.get(key, 0) + 1
        out.append((name, extra.get("line_no", counters[key]), when,
                    extra.get("entry_date", "2024-10-01"), eid, extra.get("account", "411111"),
                    desc, opening, closing, extra.get("extra_field")))
    return spark.createDataFrame(out, LINES_SCHEMA)
