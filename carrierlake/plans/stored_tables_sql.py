"""Reference SQL (DuckDB dialect) that derives the stored tables from the raw ones.

These texts restate the loading rules declaratively so that tests can compare
the Spark jobs with an independent engine over the same Parquet files. They
expect the raw tables as views named after them. Every report's reference SQL
starts with :data:`STORED_TABLES_SQL` and selects from its CTEs ``registry``
(stored registry), ``reg_ids`` (registered ids), ``accepted`` (typed lines of
loaded deliveries, orphans included) and ``ledger`` (stored ledger).
"""

from __future__ import annotations

from carrierlake.functions.text import MISSING_TOKENS

MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def clean_sql(expr: str) -> str:
    """Missing token to '', accents stripped, whitelist kept."""
    return (f"regexp_replace(strip_accents(CASE WHEN {expr} IS NULL OR {expr} IN ({MISSING_TOKENS_SQL}) "
            f"THEN '' ELSE {expr} END), '[^A-Za-z0-9@._ -]', '', 'g')")


def sanitize_sql(expr: str) -> str:
    """Null to '', accents stripped, whitelist kept (tokens are ordinary text)."""
    return f"regexp_replace(strip_accents(coalesce({expr}, '')), '[^A-Za-z0-9@._ -]', '', 'g')"


def date_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({expr}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END")


def cents_sql(expr: str) -> str:
    digits = f"replace(replace(trim({clean_sql(expr)}), '.', ''), ',', '')"
    return (f"CASE WHEN regexp_full_match({digits}, '-?[0-9]{{1,15}}') "
            f"THEN CAST(CAST({digits} AS DECIMAL(18,0)) / 100 AS DECIMAL(15,2)) END")


REGISTRY_COLUMNS = ["entity_id", "tax_id", "legal_name", "trade_name", "category", "street",
                    "street_number", "address_extra", "district", "city", "state",
                    "postal_code", "area_code", "phone", "fax", "email", "representative",
                    "representative_role", "sales_region", "registered_on"]

_REGISTRY_SELECT = ",\n    ".join(
    (date_sql(clean_sql(c)) if c == "registered_on" else clean_sql(c)) + f" AS {c}"
    for c in REGISTRY_COLUMNS)

_NEWEST_LOADED = "SELECT file_name, landed_at FROM deliveries WHERE newest AND n_extra = 0"
# A merge applies, per file, the newest delivery without malformed lines.
MERGED_LOADED = ("SELECT file_name, max(landed_at) AS landed_at FROM deliveries "
                 "WHERE n_extra = 0 GROUP BY file_name")


def stored_tables_sql(loaded: str = _NEWEST_LOADED) -> str:
    """The CTE prefix below, with the query choosing the loaded deliveries."""
    return STORED_TABLES_SQL.replace(f"loaded AS ({_NEWEST_LOADED})", f"loaded AS ({loaded})")


STORED_TABLES_SQL = f"""
WITH newest AS (
  SELECT * FROM carrier_registry
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM carrier_registry)
),
registry AS (
  SELECT {_REGISTRY_SELECT}
  FROM newest
),
reg_ids AS (SELECT DISTINCT {clean_sql('entity_id')} AS entity_id FROM newest),
valid_lines AS (
  SELECT * FROM ledger_lines WHERE regexp_full_match(file_name, '[1-4]T[0-9]{{4}}.*\\.csv')
),
deliveries AS (
  SELECT file_name, landed_at, count(extra_field) AS n_extra,
         landed_at = max(landed_at) OVER (PARTITION BY file_name) AS newest
  FROM valid_lines GROUP BY file_name, landed_at
),
loaded AS (SELECT file_name, landed_at FROM deliveries WHERE newest AND n_extra = 0),
distinct_accepted AS (
  SELECT DISTINCT ON (file_name, landed_at, line_no) v.*
  FROM valid_lines v JOIN loaded USING (file_name, landed_at)
),
accepted AS (
  SELECT file_name, line_no, landed_at,
    {date_sql(clean_sql('entry_date'))} AS entry_date,
    substr({clean_sql('entity_id')}, 1, 20) AS entity_id,
    substr({clean_sql('account_code')}, 1, 20) AS account_code,
    substr({clean_sql('description')}, 1, 255) AS description,
    coalesce({cents_sql('opening')}, CAST(0 AS DECIMAL(15,2))) AS opening,
    coalesce({cents_sql('closing')}, CAST(0 AS DECIMAL(15,2))) AS closing,
    CAST(substr(file_name, 3, 4) AS INTEGER) AS yr,
    CAST(substr(file_name, 1, 1) AS INTEGER) AS qtr
  FROM distinct_accepted
),
ledger AS (SELECT * FROM accepted WHERE entity_id IN (SELECT entity_id FROM reg_ids))
"""
