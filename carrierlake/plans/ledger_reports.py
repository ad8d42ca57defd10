"""Ledger and registry reports, each a function of (spark, base_dir).

``base_dir`` holds the raw tables (see :mod:`carrierlake.sources.tables`). The
stored ledger and registry are derived exactly as the loading jobs store them. Which
deliveries load is decided and stored first (one row per file); the rest of each report
is one Catalyst plan from the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.functions.text import clean_field
from carrierlake.operators import ledger as L
from carrierlake.operators import registry as R
from carrierlake.operators import reports as P
from carrierlake.functions.taxid import FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS
from carrierlake.plans.stored_tables_sql import (MISSING_TOKENS_SQL, REGISTRY_COLUMNS, STORED_TABLES_SQL,
                                                cents_sql, clean_sql, date_sql, sanitize_sql)
from carrierlake.session import stored
from carrierlake.sources.tables import raw_ledger_lines, raw_registry


def stored_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry as the load stores it from the newest snapshot."""
    return R.stored_registry(raw_registry(spark, base_dir))


def loaded_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deliveries that load, stored before the lines are joined with them."""
    return stored(L.loaded_deliveries(raw_ledger_lines(spark, base_dir)), "loaded-deliveries")


def stored_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger as the load stores it."""
    return L.ledger_rows(raw_ledger_lines(spark, base_dir), R.registry_ids(raw_registry(spark, base_dir)),
                         loaded_deliveries(spark, base_dir))


def top_quarter(spark: SparkSession, base_dir: str, pattern: str = P.HOSPITAL_EXPENSE_PATTERN,
                yr: int = 2024, qtr: int = 4, k: int = 10) -> DataFrame:
    """Ten legal names with the largest hospital-expense movement in 2024 Q4."""
    return P.top_quarter(stored_ledger(spark, base_dir), stored_registry(spark, base_dir),
                         pattern, yr, qtr, k)


def top_latest_year(spark: SparkSession, base_dir: str,
                    pattern: str = P.HOSPITAL_EXPENSE_PATTERN, k: int = 10) -> DataFrame:
    """Ten legal names with the largest hospital-expense movement in the newest year."""
    return P.top_latest_year(stored_ledger(spark, base_dir), stored_registry(spark, base_dir),
                             pattern, k)


def net_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net movement per legal name over the whole stored ledger."""
    return P.net_movement(stored_ledger(spark, base_dir), stored_registry(spark, base_dir))


def registry_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.registry_join(stored_ledger(spark, base_dir), stored_registry(spark, base_dir))


def description_filter(spark: SparkSession, base_dir: str,
                       pattern: str = P.HOSPITAL_EXPENSE_PATTERN) -> DataFrame:
    return (P.description_filter(stored_ledger(spark, base_dir), pattern)
            .select("file_name", "line_no", "description"))


def period_filter(spark: SparkSession, base_dir: str, yr: int = 2024, qtr: int = 4) -> DataFrame:
    return (P.period_filter(stored_ledger(spark, base_dir), yr, qtr)
            .select("file_name", "line_no", "yr", "qtr"))


def latest_year_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return (P.latest_year_filter(stored_ledger(spark, base_dir))
            .select("file_name", "line_no", "yr", "qtr"))


def quarterly_expense_series(spark: SparkSession, base_dir: str,
                             pattern: str = P.HOSPITAL_EXPENSE_PATTERN) -> DataFrame:
    return P.quarterly_expense_series(stored_ledger(spark, base_dir), pattern)


def expense_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.expense_growth(quarterly_expense_series(spark, base_dir))


def top_by_category(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return P.top_by_category(quarterly_expense_series(spark, base_dir),
                             stored_registry(spark, base_dir), k)


def expense_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.expense_share_by_state(quarterly_expense_series(spark, base_dir),
                                    stored_registry(spark, base_dir))


def account_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.account_totals(stored_ledger(spark, base_dir))


def balance_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.balance_continuity(stored_ledger(spark, base_dir))


def orphan_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.orphan_split(raw_ledger_lines(spark, base_dir), R.registry_ids(raw_registry(spark, base_dir)),
                          loaded_deliveries(spark, base_dir))


def orphan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregistered operators' lines summarised per operator."""
    lines = raw_ledger_lines(spark, base_dir)
    raw = raw_registry(spark, base_dir)
    registered = R.registry_ids(raw)
    typed = L.accepted_typed_lines(lines, loaded_deliveries(spark, base_dir))
    orphans = typed.join(registered.filter("entity_id <> ''"), "entity_id", "left_anti")
    newest = raw.agg(F.max("snapshot_date")).scalar()
    older = (raw.filter(F.col("snapshot_date") != newest)
             .select(clean_field("entity_id").alias("entity_id")))
    return P.orphan_report(orphans, older)


def load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.load_report(raw_ledger_lines(spark, base_dir),
                         R.registry_ids(raw_registry(spark, base_dir)))


def load_report_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication quality over time: deliveries, lines and faults per quarter."""
    return L.load_report_by_quarter(load_report(spark, base_dir))


def claims_ratio(spark: SparkSession, base_dir: str, expense_account: str = "411111",
                 revenue_account: str = "311111") -> DataFrame:
    """Claims over premium revenue per operator and quarter of the stored ledger."""
    return P.claims_ratio(stored_ledger(spark, base_dir), expense_account, revenue_account)


def operator_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every registered operator, for the search result page."""
    return P.operator_profile(R.cleaned_registry(R.newest_snapshot(raw_registry(spark, base_dir))),
                              L.accepted_typed_lines(raw_ledger_lines(spark, base_dir),
                                                     loaded_deliveries(spark, base_dir),
                                                     ["entity_id", "yr", "qtr", "description", "opening", "closing",
                                                      "landed_at"]))


def surrogate_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.surrogate_ids(stored_ledger(spark, base_dir))


def period_files_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.period_files_union(raw_ledger_lines(spark, base_dir))


def period_from_filename(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.period_from_filename(raw_ledger_lines(spark, base_dir))


def ledger_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.ledger_dedup(raw_ledger_lines(spark, base_dir))


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.conform_schema(raw_ledger_lines(spark, base_dir))


def parse_money(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.parse_money(raw_ledger_lines(spark, base_dir))


def restatement_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.restatement_diff(raw_ledger_lines(spark, base_dir))


def sanitize_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sanitize_table(raw_registry(spark, base_dir))


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.key_violations(raw_registry(spark, base_dir))


def duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.duplicate_names(stored_registry(spark, base_dir))


def tax_id_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.tax_id_validation(stored_registry(spark, base_dir))


def registry_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.registry_changes(raw_registry(spark, base_dir))


def company_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.company_groups(raw_registry(spark, base_dir))


def approx_expense_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_expense_quantiles(quarterly_expense_series(spark, base_dir))


def ledger_audit_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                        seed: int = 0) -> DataFrame:
    return P.audit_sample(stored_ledger(spark, base_dir), fraction, seed)


def expense_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.expense_forecast(quarterly_expense_series(spark, base_dir))


def expense_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusual operator quarters. The series is read several times, so it is stored first (one row per
    operator and quarter) and the ledger is read once."""
    return P.expense_anomalies(stored(quarterly_expense_series(spark, base_dir), "expense-series"))


# Reference SQL (DuckDB) for the reports above, over the raw tables as views.
_PATTERN = P.HOSPITAL_EXPENSE_PATTERN


def _ranking_sql(where: str) -> str:
    return STORED_TABLES_SQL + f"""
, per_op AS (
  SELECT entity_id, sum(closing - opening) AS t FROM ledger
  WHERE {where} AND lower(description) LIKE lower('{_PATTERN}')
  GROUP BY entity_id
), named AS (
  SELECT lower(r.legal_name) AS k, min(r.legal_name) AS legal_name, sum(t) AS total
  FROM per_op JOIN registry r USING (entity_id) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, legal_name) AS INTEGER) AS rank,
       legal_name, CAST(total AS DECIMAL(26,2)) AS total_expense
FROM named ORDER BY total DESC, legal_name LIMIT 10
"""


TOP_QUARTER_SQL = _ranking_sql("yr = 2024 AND qtr = 4")
TOP_LATEST_YEAR_SQL = _ranking_sql("yr = (SELECT max(yr) FROM ledger)")
NET_MOVEMENT_SQL = STORED_TABLES_SQL + """
SELECT min(r.legal_name) AS legal_name, CAST(sum(closing - opening) AS DECIMAL(26,2)) AS total_expense
FROM ledger JOIN registry r USING (entity_id) GROUP BY lower(r.legal_name)
"""
REGISTRY_JOIN_SQL = STORED_TABLES_SQL + """
SELECT file_name, line_no, entity_id, yr, qtr, opening, closing, r.legal_name, r.tax_id, r.city, r.state
FROM ledger JOIN registry r USING (entity_id)
"""
DESCRIPTION_FILTER_SQL = STORED_TABLES_SQL + f"""
SELECT file_name, line_no, description FROM ledger WHERE lower(description) LIKE lower('{_PATTERN}')
"""
PERIOD_FILTER_SQL = STORED_TABLES_SQL + """
SELECT file_name, line_no, yr, qtr FROM ledger WHERE yr = 2024 AND qtr = 4
"""
LATEST_YEAR_FILTER_SQL = STORED_TABLES_SQL + """
SELECT file_name, line_no, yr, qtr FROM ledger WHERE yr = (SELECT max(yr) FROM ledger)
"""
_SERIES_CTE = f"""
, series AS (
  SELECT entity_id, yr, qtr, CAST(sum(closing - opening) AS DECIMAL(26,2)) AS total_expense,
         count(*) AS n_lines
  FROM ledger WHERE lower(description) LIKE lower('{_PATTERN}') GROUP BY 1, 2, 3
)
"""
QUARTERLY_EXPENSE_SERIES_SQL = STORED_TABLES_SQL + _SERIES_CTE + "SELECT * FROM series"
EXPENSE_GROWTH_SQL = STORED_TABLES_SQL + _SERIES_CTE + """
SELECT s.entity_id, s.yr, s.qtr, s.total_expense, p.total_expense AS prev_total,
       CAST(s.total_expense - p.total_expense AS DECIMAL(27,2)) AS change,
       CASE WHEN p.total_expense <> 0 THEN CAST(s.total_expense - p.total_expense AS DOUBLE)
            / abs(CAST(p.total_expense AS DOUBLE)) END AS pct
FROM series s LEFT JOIN series p
  ON p.entity_id = s.entity_id AND p.yr * 4 + p.qtr = s.yr * 4 + s.qtr - 1
"""
TOP_BY_CATEGORY_SQL = STORED_TABLES_SQL + _SERIES_CTE + """
, ranked AS (
  SELECT r.category, s.yr, s.qtr,
         CAST(row_number() OVER (PARTITION BY r.category, s.yr, s.qtr
                                 ORDER BY s.total_expense DESC, s.entity_id) AS INTEGER) AS rank,
         s.entity_id, r.legal_name, s.total_expense
  FROM series s JOIN (SELECT entity_id, category, min(legal_name) AS legal_name FROM registry GROUP BY 1, 2) r
    USING (entity_id)
)
SELECT * FROM ranked WHERE rank <= 3
"""
EXPENSE_SHARE_BY_STATE_SQL = STORED_TABLES_SQL + _SERIES_CTE + """
, st AS (
  SELECT s.yr, s.qtr, r.state, CAST(sum(s.total_expense) AS DECIMAL(26,2)) AS total_expense
  FROM series s JOIN registry r USING (entity_id) GROUP BY 1, 2, 3
)
SELECT yr, qtr, state, total_expense,
       CASE WHEN sum(total_expense) OVER (PARTITION BY yr, qtr) <> 0
            THEN CAST(total_expense AS DOUBLE) / CAST(sum(total_expense) OVER (PARTITION BY yr, qtr) AS DOUBLE)
       END AS share
FROM st
"""
ACCOUNT_TOTALS_SQL = STORED_TABLES_SQL + """
SELECT yr, qtr, account_code, count(*) AS n_lines,
       CAST(sum(opening) AS DECIMAL(25,2)) AS opening_total,
       CAST(sum(closing) AS DECIMAL(25,2)) AS closing_total
FROM ledger GROUP BY 1, 2, 3
"""
BALANCE_CONTINUITY_SQL = STORED_TABLES_SQL + """
, g AS (
  SELECT entity_id, account_code, yr, qtr, yr * 4 + qtr - 1 AS qi,
         CAST(sum(opening) AS DECIMAL(25,2)) AS opening_total,
         CAST(sum(closing) AS DECIMAL(25,2)) AS closing_total
  FROM ledger GROUP BY 1, 2, 3, 4
)
SELECT c.entity_id, c.account_code, c.yr, c.qtr, c.opening_total,
       p.closing_total AS prev_closing_total,
       CAST(c.opening_total - p.closing_total AS DECIMAL(26,2)) AS gap
FROM g c JOIN g p ON p.entity_id = c.entity_id AND p.account_code = c.account_code
 AND p.qi = c.qi - 1
WHERE c.opening_total <> p.closing_total
"""
ORPHAN_SPLIT_SQL = STORED_TABLES_SQL + """
SELECT file_name, line_no, entity_id, entity_id NOT IN (SELECT entity_id FROM reg_ids) AS is_orphan
FROM accepted
"""
SURROGATE_ID_KEYS_SQL = STORED_TABLES_SQL + "SELECT file_name, line_no FROM ledger"
ORPHAN_REPORT_SQL = STORED_TABLES_SQL + f"""
, older AS (
  SELECT DISTINCT {clean_sql('entity_id')} AS entity_id FROM carrier_registry
  WHERE snapshot_date <> (SELECT max(snapshot_date) FROM carrier_registry)
)
SELECT a.entity_id, count(*) AS n_lines,
       CAST(sum(closing - opening) AS DECIMAL(26,2)) AS total_movement,
       min(yr) AS first_yr, max(yr) AS last_yr,
       bool_or(o.entity_id IS NOT NULL) AS in_older_snapshot
FROM accepted a LEFT JOIN older o USING (entity_id)
WHERE a.entity_id NOT IN (SELECT entity_id FROM reg_ids)
GROUP BY a.entity_id
"""


def _present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND {c} NOT IN ({MISSING_TOKENS_SQL}))"


LOAD_REPORT_SQL = STORED_TABLES_SQL + f"""
, d AS (SELECT DISTINCT ON (file_name, landed_at, line_no) * FROM ledger_lines),
per AS (
  SELECT file_name, landed_at, count(*) AS n_rows, count(extra_field) AS n_corrupt,
    count(*) FILTER (WHERE ({_present_sql('entry_date')} AND {date_sql(clean_sql('entry_date'))} IS NULL)
        OR ({_present_sql('opening')} AND {cents_sql('opening')} IS NULL)
        OR ({_present_sql('closing')} AND {cents_sql('closing')} IS NULL)) AS n_coerced,
    count(*) FILTER (WHERE substr({clean_sql('entity_id')}, 1, 20) NOT IN (SELECT entity_id FROM reg_ids)) AS n_orphans
  FROM d GROUP BY 1, 2
)
SELECT file_name, landed_at, n_rows, n_corrupt, n_coerced, n_orphans,
  CASE WHEN NOT regexp_full_match(file_name, '[1-4]T[0-9]{{4}}.*\\.csv') THEN 'ignored'
       WHEN landed_at < max(landed_at) OVER (PARTITION BY file_name) THEN 'superseded'
       WHEN n_corrupt > 0 THEN 'rejected' ELSE 'loaded' END AS status
FROM per
"""
LOAD_REPORT_BY_QUARTER_SQL = f"""
WITH report AS ({LOAD_REPORT_SQL})
SELECT CAST(substr(file_name, 3, 4) AS INTEGER) AS yr, CAST(substr(file_name, 1, 1) AS INTEGER) AS qtr,
  count(*) FILTER (WHERE status = 'loaded') AS n_loaded, count(*) FILTER (WHERE status = 'rejected') AS n_rejected,
  count(*) FILTER (WHERE status = 'superseded') AS n_superseded, CAST(sum(n_rows) AS BIGINT) AS n_rows,
  CAST(sum(n_corrupt) AS BIGINT) AS n_corrupt, CAST(sum(n_coerced) AS BIGINT) AS n_coerced,
  CAST(sum(n_orphans) AS BIGINT) AS n_orphans
FROM report WHERE status <> 'ignored' GROUP BY 1, 2
"""
CLAIMS_RATIO_SQL = STORED_TABLES_SQL + """
, totals AS (
  SELECT entity_id, yr, qtr,
    CAST(sum(CASE WHEN account_code = '411111' THEN closing - opening ELSE 0 END) AS DECIMAL(26,2)) AS expense,
    CAST(sum(CASE WHEN account_code = '311111' THEN closing - opening ELSE 0 END) AS DECIMAL(26,2)) AS revenue
  FROM ledger WHERE account_code IN ('411111', '311111') GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN revenue <> 0 THEN CAST(expense AS DOUBLE) / CAST(revenue AS DOUBLE) END AS ratio FROM totals
"""
OPERATOR_PROFILE_SQL = STORED_TABLES_SQL + f"""
, named AS (
  SELECT entity_id, {", ".join(f"coalesce(min(nullif({c}, '')), '') AS {c}" for c in P.PROFILE_ATTRIBUTES)}
  FROM registry WHERE entity_id <> '' GROUP BY entity_id
)
SELECT n.*, count(DISTINCT l.yr * 10 + l.qtr) AS n_quarters,
  CAST(coalesce(sum(closing - opening) FILTER (WHERE lower(description) LIKE lower('{_PATTERN}')), 0)
       AS DECIMAL(26,2)) AS total_expense,
  max(l.landed_at) AS last_delivery
FROM named n LEFT JOIN ledger l USING (entity_id) GROUP BY ALL
"""
PERIOD_FILES_UNION_SQL = """
SELECT * FROM ledger_lines WHERE regexp_full_match(file_name, '[1-4]T[0-9]{4}.*\\.csv')
"""
PERIOD_FROM_FILENAME_SQL = """
SELECT file_name,
  CASE WHEN regexp_full_match(file_name, '[1-4]T[0-9]{4}.*\\.csv') THEN CAST(substr(file_name, 3, 4) AS INTEGER) END AS yr,
  CASE WHEN regexp_full_match(file_name, '[1-4]T[0-9]{4}.*\\.csv') THEN CAST(substr(file_name, 1, 1) AS INTEGER) END AS qtr
FROM (SELECT DISTINCT file_name FROM ledger_lines)
"""
LEDGER_DEDUP_SQL = """
SELECT file_name, line_no, landed_at, entry_date, entity_id, account_code, description, opening,
       closing, extra_field, count(*) AS copies
FROM ledger_lines GROUP BY ALL
"""
CONFORM_SCHEMA_SQL = f"""
SELECT file_name, line_no, landed_at,
  {date_sql(clean_sql('entry_date'))} AS entry_date,
  substr({clean_sql('entity_id')}, 1, 20) AS entity_id,
  substr({clean_sql('account_code')}, 1, 20) AS account_code,
  substr({clean_sql('description')}, 1, 255) AS description,
  coalesce({cents_sql('opening')}, CAST(0 AS DECIMAL(15,2))) AS opening,
  coalesce({cents_sql('closing')}, CAST(0 AS DECIMAL(15,2))) AS closing,
  list_filter([
    CASE WHEN {_present_sql('entry_date')} AND {date_sql(clean_sql('entry_date'))} IS NULL THEN 'entry_date' END,
    CASE WHEN {_present_sql('entity_id')} AND length({clean_sql('entity_id')}) > 20 THEN 'entity_id' END,
    CASE WHEN {_present_sql('account_code')} AND length({clean_sql('account_code')}) > 20 THEN 'account_code' END,
    CASE WHEN {_present_sql('description')} AND length({clean_sql('description')}) > 255 THEN 'description' END,
    CASE WHEN {_present_sql('opening')} AND {cents_sql('opening')} IS NULL THEN 'opening' END,
    CASE WHEN {_present_sql('closing')} AND {cents_sql('closing')} IS NULL THEN 'closing' END
  ], lambda x: x IS NOT NULL) AS issues
FROM ledger_lines
"""


def _decimal_comma_sql(c: str) -> str:
    t = f"replace(trim({c}), '.', '')"
    return (f"CASE WHEN regexp_full_match({t}, '-?([0-9]+(,[0-9]*)?|,[0-9]+)') "
            f"THEN TRY_CAST(replace({t}, ',', '.') AS DECIMAL(15,2)) END")


PARSE_MONEY_SQL = f"""
SELECT file_name, line_no, landed_at,
  {cents_sql('opening')} AS opening, {cents_sql('closing')} AS closing,
  {_decimal_comma_sql('opening')} AS opening_dc, {_decimal_comma_sql('closing')} AS closing_dc
FROM ledger_lines
"""
RESTATEMENT_DIFF_SQL = """
WITH dl AS (SELECT DISTINCT file_name, landed_at FROM ledger_lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS k,
         count(*) OVER (PARTITION BY file_name) AS n FROM dl
),
rows AS (
  SELECT DISTINCT ON (l.file_name, l.landed_at, l.line_no) l.*, r.k
  FROM ledger_lines l JOIN ranked r USING (file_name, landed_at) WHERE r.n >= 2 AND r.k <= 2
),
nw AS (SELECT * FROM rows WHERE k = 1), od AS (SELECT * FROM rows WHERE k = 2)
SELECT coalesce(nw.file_name, od.file_name) AS file_name, coalesce(nw.line_no, od.line_no) AS line_no,
  CASE WHEN od.line_no IS NULL THEN 'added' WHEN nw.line_no IS NULL THEN 'removed' ELSE 'changed' END AS status,
  od.closing AS old_closing, nw.closing AS new_closing
FROM nw FULL OUTER JOIN od ON nw.file_name = od.file_name AND nw.line_no = od.line_no
WHERE od.line_no IS NULL OR nw.line_no IS NULL
   OR nw.entry_date IS DISTINCT FROM od.entry_date OR nw.entity_id IS DISTINCT FROM od.entity_id
   OR nw.account_code IS DISTINCT FROM od.account_code OR nw.description IS DISTINCT FROM od.description
   OR nw.opening IS DISTINCT FROM od.opening OR nw.closing IS DISTINCT FROM od.closing
   OR nw.extra_field IS DISTINCT FROM od.extra_field
"""
SANITIZE_TABLE_SQL = "SELECT " + ", ".join(
    f"{sanitize_sql(c)} AS {c}" for c in REGISTRY_COLUMNS) + ", snapshot_date FROM carrier_registry"
KEY_VIOLATIONS_SQL = f"""
SELECT snapshot_date, {clean_sql('entity_id')} AS entity_id, count(*) AS n
FROM carrier_registry GROUP BY 1, 2 HAVING {clean_sql('entity_id')} = '' OR count(*) > 1
"""
DUPLICATE_NAMES_SQL = STORED_TABLES_SQL + """
SELECT lower(legal_name) AS name_key, min(legal_name) AS legal_name,
       count(DISTINCT entity_id) AS n_operators, list_sort(list(DISTINCT entity_id)) AS entity_ids
FROM registry GROUP BY 1 HAVING count(DISTINCT entity_id) >= 2
"""


def _check_sql(weights: tuple[int, ...]) -> str:
    total = " + ".join(f"CAST(substr(tax_id, {i + 1}, 1) AS INTEGER) * {w}"
                       for i, w in enumerate(weights))
    return f"(CASE WHEN ({total}) % 11 < 2 THEN 0 ELSE 11 - ({total}) % 11 END)"


TAX_ID_VALIDATION_SQL = STORED_TABLES_SQL + f"""
, sharing AS (
  SELECT tax_id, count(DISTINCT entity_id) AS n FROM registry WHERE tax_id <> '' GROUP BY 1
)
SELECT entity_id, tax_id,
  CASE WHEN tax_id = '' THEN 'missing'
       WHEN NOT regexp_full_match(tax_id, '[0-9]+') THEN 'bad_format'
       WHEN length(tax_id) <> 14 THEN 'bad_length'
       WHEN {_check_sql(FIRST_CHECK_WEIGHTS)} <> CAST(substr(tax_id, 13, 1) AS INTEGER)
         OR {_check_sql(SECOND_CHECK_WEIGHTS)} <> CAST(substr(tax_id, 14, 1) AS INTEGER)
       THEN 'bad_check' ELSE 'valid' END AS status,
  coalesce(s.n, 0) AS n_sharing
FROM registry LEFT JOIN sharing s USING (tax_id)
"""
_CLEAN_ALL = ", ".join(f"{clean_sql(c)} AS {c}" for c in REGISTRY_COLUMNS)
_ATTRS = [c for c in REGISTRY_COLUMNS if c != "entity_id"]
REGISTRY_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT {_CLEAN_ALL}, snapshot_date FROM carrier_registry),
ok AS (SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY snapshot_date, entity_id) = 1),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
          FROM (SELECT DISTINCT snapshot_date FROM carrier_registry)),
pairs AS (SELECT * FROM dates WHERE prev_date IS NOT NULL),
cur AS (SELECT ok.* FROM ok JOIN pairs USING (snapshot_date)),
prv AS (SELECT p.snapshot_date AS next_date, ok.* EXCLUDE (snapshot_date)
        FROM ok JOIN pairs p ON ok.snapshot_date = p.prev_date),
j AS (
  SELECT coalesce(cur.snapshot_date, prv.next_date) AS snapshot_date,
         coalesce(cur.entity_id, prv.entity_id) AS entity_id,
         cur.entity_id IS NULL AS gone, prv.entity_id IS NULL AS new,
         list_filter([{", ".join(f"CASE WHEN cur.{c} IS DISTINCT FROM prv.{c} THEN '{c}' END" for c in _ATTRS)}],
                     lambda x: x IS NOT NULL) AS diff
  FROM cur FULL OUTER JOIN prv ON cur.snapshot_date = prv.next_date AND cur.entity_id = prv.entity_id
)
SELECT snapshot_date, entity_id,
  CASE WHEN new THEN 'added' WHEN gone THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN new OR gone THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_columns
FROM j WHERE new OR gone OR len(diff) > 0
"""
_IDS_CTE = """
, file_numbers AS (
  SELECT file_name, row_number() OVER (ORDER BY file_name) AS file_no
  FROM (SELECT DISTINCT file_name FROM valid_lines)
), stored AS (
  SELECT l.file_name, l.line_no,
         CAST((f.file_no::BIGINT << 32) + l.line_no AS BIGINT) AS id,
         l.entry_date, l.entity_id, l.account_code, l.description, l.opening, l.closing, l.yr, l.qtr
  FROM ledger l JOIN file_numbers f USING (file_name)
)
"""
LEDGER_LOAD_SQL = STORED_TABLES_SQL + _IDS_CTE + "SELECT * FROM stored"
SURROGATE_ID_SQL = STORED_TABLES_SQL + _IDS_CTE + "SELECT file_name, line_no, id FROM stored"
REGISTRY_LOAD_SQL = STORED_TABLES_SQL + "SELECT * FROM registry"
COMPANY_GROUPS_SQL = f"""
WITH RECURSIVE c AS (
  SELECT {clean_sql('entity_id')} AS entity_id, {clean_sql('tax_id')} AS tax_id,
         lower({clean_sql('legal_name')}) AS name_key
  FROM carrier_registry
), keys AS (
  SELECT DISTINCT entity_id, 't:' || substr(tax_id, 1, 8) AS key FROM c
  WHERE entity_id <> '' AND regexp_full_match(tax_id, '[0-9]{{14}}')
  UNION
  SELECT DISTINCT entity_id, 'n:' || name_key FROM c WHERE entity_id <> '' AND name_key <> ''
), nodes AS (SELECT DISTINCT entity_id FROM c WHERE entity_id <> ''),
reach(entity_id, other) AS (
  SELECT entity_id, entity_id FROM nodes
  UNION
  SELECT r.entity_id, k2.entity_id
  FROM reach r JOIN keys k1 ON k1.entity_id = r.other JOIN keys k2 ON k2.key = k1.key
)
SELECT entity_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach GROUP BY entity_id
"""
