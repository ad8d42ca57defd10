"""Financial statements, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierlake.operators import ledger as L
from carrierlake.operators import registry as R
from carrierlake.operators import statements as S
from carrierlake.plans.ledger_reports import loaded_deliveries
from carrierlake.plans.stored_tables_sql import STORED_TABLES_SQL, clean_sql
from carrierlake.sources.tables import raw_ledger_lines, raw_registry


def account_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly balances of every operator, from single accounts up to account classes."""
    loaded = loaded_deliveries(spark, base_dir)
    ledger = L.ledger_rows(raw_ledger_lines(spark, base_dir), R.registry_ids(raw_registry(spark, base_dir)), loaded)
    return S.account_rollup(ledger, L.count_lines(loaded))


def sector_bulletin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operators, revenue and claims of the whole sector per quarter, category and state, with subtotals."""
    lines = L.accepted_typed_lines(raw_ledger_lines(spark, base_dir), loaded_deliveries(spark, base_dir))
    return S.sector_bulletin(lines, R.cleaned_registry(raw_registry(spark, base_dir)))


# Reference SQL (DuckDB) for the statements above, over the raw tables as views.
ACCOUNT_ROLLUP_SQL = STORED_TABLES_SQL + """
, codes AS (
  SELECT entity_id, yr, qtr, account_code AS code, sum(opening) AS opening, sum(closing) AS closing
  FROM ledger WHERE account_code <> '' GROUP BY ALL
), totals AS (
  SELECT DISTINCT a.entity_id, a.yr, a.qtr, a.code FROM codes a JOIN codes b USING (entity_id, yr, qtr)
  WHERE a.code <> b.code AND starts_with(b.code, a.code)
), levels AS (
  SELECT *, unnest(range(1, length(code) + 1)) AS level
  FROM codes ANTI JOIN totals USING (entity_id, yr, qtr, code)
)
SELECT entity_id, yr, qtr, substr(code, 1, level) AS account, CAST(level AS INTEGER) AS level,
       count(*) AS n_accounts, CAST(sum(opening) AS DECIMAL(25,2)) AS opening_total,
       CAST(sum(closing) AS DECIMAL(25,2)) AS closing_total
FROM levels GROUP BY ALL
"""
SECTOR_BULLETIN_SQL = STORED_TABLES_SQL + f"""
, places AS (
  SELECT {clean_sql('entity_id')} AS entity_id, snapshot_date,
         coalesce(min(nullif({clean_sql('category')}, '')), '') AS category,
         coalesce(min(nullif({clean_sql('state')}, '')), '') AS state
  FROM carrier_registry GROUP BY 1, 2
), filed AS (
  SELECT DISTINCT entity_id, yr, qtr, last_day(make_date(yr, qtr * 3, 1)) AS quarter_end
  FROM accepted WHERE entity_id <> ''
), placed AS (
  SELECT f.*, p.category, p.state FROM filed f JOIN places p USING (entity_id)
  QUALIFY row_number() OVER (PARTITION BY entity_id, yr, qtr ORDER BY snapshot_date <= quarter_end DESC,
    CASE WHEN snapshot_date <= quarter_end THEN -epoch(snapshot_date) ELSE epoch(snapshot_date) END) = 1
), sums AS (
  SELECT yr, qtr, coalesce(category, '*') AS category, coalesce(state, '*') AS state,
    count(DISTINCT entity_id) AS n_operators,
    CAST(coalesce(sum(closing - opening) FILTER (account_code = '311111'), 0) AS DECIMAL(26,2)) AS revenue,
    CAST(coalesce(sum(closing - opening) FILTER (account_code = '411111'), 0) AS DECIMAL(26,2)) AS expense
  FROM accepted JOIN placed USING (entity_id, yr, qtr)
  GROUP BY GROUPING SETS ((yr, qtr, category, state), (yr, qtr, category), (yr, qtr, state), (yr, qtr))
)
SELECT *, CASE WHEN revenue <> 0 THEN CAST(expense AS DOUBLE) / CAST(revenue AS DOUBLE) END AS ratio FROM sums
"""
