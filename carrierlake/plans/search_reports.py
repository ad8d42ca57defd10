"""Search jobs and search-log reports, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.operators import lookups as U
from carrierlake.operators import registry as R
from carrierlake.operators import search as S
from carrierlake.plans.ledger_reports import stored_registry
from carrierlake.plans.stored_tables_sql import STORED_TABLES_SQL, clean_sql
from carrierlake.session import work_dir
from carrierlake.sinks.files import write_json_lines
from carrierlake.sources.tables import raw_registry, raw_search_log

# Default term of the single-term search: a wildcard term that matches more
# operators than the page size.
DEFAULT_TERM = "1%3"


def registry_search(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM,
                    k: int = 10) -> DataFrame:
    """Up to ten operators whose tax id contains ``term``."""
    return S.registry_search(stored_registry(spark, base_dir), term, k)


def batch_search(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every distinct logged term of three or more characters, answered at once."""
    return S.batch_search(raw_search_log(spark, base_dir), stored_registry(spark, base_dir), k)


def directory_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged term answered by operator name, city or tax id."""
    return S.directory_search(raw_search_log(spark, base_dir),
                              R.cleaned_registry(R.newest_snapshot(raw_registry(spark, base_dir))))


def _operators(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cleaned_registry(R.newest_snapshot(raw_registry(spark, base_dir)))


def search_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search sessions per month that ended on exactly one operator."""
    return U.search_demand(raw_search_log(spark, base_dir), _operators(spark, base_dir))


def search_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operators suggested for logged tax ids with one wrong digit or two swapped ones."""
    return U.search_corrections(raw_search_log(spark, base_dir), _operators(spark, base_dir))


def result_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.result_cards(stored_registry(spark, base_dir))


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.json_records(stored_registry(spark, base_dir))


def search_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every logged request answered with up to ten result cards as JSON; the
    answers are also written as JSON lines (one object per request) in this
    run's folder, and the written answers are returned."""
    answers = S.search_service(raw_search_log(spark, base_dir), stored_registry(spark, base_dir))
    path = f"{work_dir(spark, 'search_service')}/answers"
    card = ", ".join(f"{c}: string" for c in S.CARD_FIELDS)
    line = F.to_json(F.struct("request_id", "term", "skipped", "n_hits", "hit_ids",
                              F.from_json("response", f"array<struct<{card}>>").alias("cards")))
    answers.withColumn("_line", line).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    write_json_lines(stored, "_line", f"{path}_jsonl")
    return stored.drop("_line")


def search_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.search_hit_rate(raw_search_log(spark, base_dir), stored_registry(spark, base_dir))


def popular_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return S.popular_terms(raw_search_log(spark, base_dir), k)


def search_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.search_sessions(raw_search_log(spark, base_dir))


def typing_burst_final_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.typing_bursts(raw_search_log(spark, base_dir))


def approx_distinct_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_distinct_terms(raw_search_log(spark, base_dir))


def approx_top_terms(spark: SparkSession, base_dir: str, phi: float = 0.001) -> DataFrame:
    return S.heavy_terms(raw_search_log(spark, base_dir), phi)


# Reference SQL (DuckDB) for the reports above, over the raw tables as views.
_LIKE = "r.tax_id ILIKE '%' || replace(t.term, '\\', '\\\\') || '%' ESCAPE '\\'"

REGISTRY_SEARCH_SQL = STORED_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY entity_id) AS INTEGER) AS rank,
       entity_id, tax_id, legal_name, city, state
FROM registry WHERE tax_id ILIKE '%1%3%' ESCAPE '\\' ORDER BY entity_id LIMIT 10
"""
_MATCHES_CTE = f"""
, t AS (SELECT DISTINCT term FROM search_log WHERE length(term) >= 3),
m AS (SELECT t.term, r.entity_id FROM t JOIN registry r ON {_LIKE}),
hits AS (
  SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY entity_id) AS INTEGER) AS rank,
         entity_id FROM m QUALIFY rank <= 10
)
"""
BATCH_SEARCH_SQL = STORED_TABLES_SQL + _MATCHES_CTE + "SELECT * FROM hits"
RESULT_CARDS_SQL = STORED_TABLES_SQL + """
SELECT entity_id, legal_name,
  regexp_replace(tax_id, '^(.*?)([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})', '\\1\\2.\\3.\\4/\\5-\\6') AS tax_id_masked,
  city || '/' || state AS location
FROM registry
"""
SEARCH_HIT_RATE_SQL = STORED_TABLES_SQL + _MATCHES_CTE + """
, req AS (SELECT DISTINCT ON (request_id) * FROM search_log)
SELECT CAST(ts AS DATE) AS day, client, count(*) AS n_requests,
  count(*) FILTER (WHERE length(term) >= 3) AS n_searched,
  count(*) FILTER (WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM hits)) AS n_zero_hit,
  CASE WHEN count(*) FILTER (WHERE length(term) >= 3) > 0 THEN
    CAST(count(*) FILTER (WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM hits)) AS DOUBLE)
    / count(*) FILTER (WHERE length(term) >= 3) END AS zero_hit_rate
FROM req GROUP BY 1, 2
"""
POPULAR_TERMS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_log),
c AS (SELECT CAST(ts AS DATE) AS day, term, count(*) AS n_requests FROM req GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, term) AS INTEGER) AS rank,
       term, n_requests
FROM c QUALIFY rank <= 10
"""
SEARCH_SESSIONS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_log)
SELECT session_id, count(*) AS n_requests, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(term, (ts, request_id)) AS final_term, arg_max(client, (ts, request_id)) AS client
FROM req GROUP BY 1
"""
TYPING_BURST_FINAL_TERMS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_log),
o AS (
  SELECT *, lag(ts) OVER w AS pts, lag(term) OVER w AS pterm
  FROM req WINDOW w AS (PARTITION BY session_id ORDER BY ts, request_id)
),
f AS (
  SELECT *, CASE WHEN pts IS NOT NULL AND epoch_us(ts) - epoch_us(pts) <= 2000000
                  AND starts_with(term, pterm) THEN 0 ELSE 1 END AS s FROM o
),
b AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY ts, request_id) AS burst FROM f)
SELECT session_id, min(ts) AS burst_start, arg_max(term, (ts, request_id)) AS final_term,
       count(*) AS n_requests
FROM b GROUP BY session_id, burst
"""
SEARCH_SERVICE_SQL = STORED_TABLES_SQL + _MATCHES_CTE + """
, req AS (SELECT DISTINCT ON (request_id) request_id, term FROM search_log),
cards AS (
  SELECT entity_id, legal_name,
    regexp_replace(tax_id, '^(.*?)([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})', '\\1\\2.\\3.\\4/\\5-\\6') AS tax_id,
    city || '/' || state AS location
  FROM registry
), agg AS (
  SELECT h.term, list(h.entity_id ORDER BY h.rank) AS hit_ids,
         list({'entity_id': c.entity_id, 'legal_name': c.legal_name, 'tax_id': c.tax_id,
               'location': c.location} ORDER BY h.rank) AS cards
  FROM hits h JOIN cards c USING (entity_id) GROUP BY h.term
)
SELECT request_id, term, length(term) < 3 AS skipped,
       CAST(coalesce(len(hit_ids), 0) AS INTEGER) AS n_hits,
       coalesce(hit_ids, CAST([] AS VARCHAR[])) AS hit_ids,
       coalesce(CAST(to_json(cards) AS VARCHAR), '[]') AS response
FROM req LEFT JOIN agg USING (term)
"""
JSON_RECORDS_SQL = STORED_TABLES_SQL + """
SELECT entity_id, CAST(to_json({'entity_id': entity_id, 'tax_id': tax_id, 'legal_name': legal_name,
  'trade_name': trade_name, 'category': category, 'street': street, 'street_number': street_number,
  'address_extra': address_extra, 'district': district, 'city': city, 'state': state,
  'postal_code': postal_code, 'area_code': area_code, 'phone': phone, 'fax': fax, 'email': email,
  'representative': representative, 'representative_role': representative_role,
  'sales_region': sales_region, 'registered_on': registered_on}) AS VARCHAR) AS json
FROM registry
"""
SEARCH_STREAM_COUNTS_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM search_log)
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, client,
       count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM req GROUP BY 1, 2
"""
SEARCH_STREAM_ANSWERS_SQL = STORED_TABLES_SQL + _MATCHES_CTE + """
, req AS (SELECT DISTINCT ON (request_id) request_id, term FROM search_log)
SELECT r.request_id, h.rank, h.entity_id FROM req r JOIN hits h USING (term)
"""
DIRECTORY_SEARCH_SQL = STORED_TABLES_SQL + f"""
, keys AS (
  SELECT DISTINCT term, trim(lower({clean_sql('term')}), ' ') AS key FROM search_log
), k AS (
  SELECT *, translate(key, '.- ', '') AS bare FROM keys WHERE length(key) >= 3
), hits AS (
  SELECT k.term, r.entity_id, min(CASE
      WHEN regexp_full_match(bare, '[0-9]{{3,}}') AND contains(translate(r.tax_id, '.- ', ''), bare) THEN 0
      WHEN contains(lower(r.legal_name), key) THEN 1 WHEN contains(lower(r.city), key) THEN 2 END) AS kind
  FROM k, registry r WHERE r.entity_id <> '' GROUP BY ALL HAVING kind IS NOT NULL
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY entity_id) AS INTEGER) AS rank, entity_id,
       ['tax_id', 'name', 'city'][kind + 1] AS matched_on
FROM hits QUALIFY rank <= 10
"""
SEARCH_DEMAND_SQL = STORED_TABLES_SQL + f"""
, req AS (SELECT DISTINCT ON (request_id) * FROM search_log),
sessions AS (
  SELECT session_id, max(ts) AS last_ts, arg_max(term, (ts, request_id)) AS term FROM req GROUP BY 1
), t AS (SELECT DISTINCT term FROM sessions WHERE length(term) >= 3),
single AS (
  SELECT t.term, min(r.entity_id) AS entity_id FROM t JOIN registry r ON {_LIKE}
  WHERE r.entity_id <> '' GROUP BY 1 HAVING count(DISTINCT r.entity_id) = 1
)
SELECT CAST(date_trunc('month', last_ts) AS DATE) AS month, entity_id,
       count(*) AS n_sessions, count(DISTINCT term) AS n_terms
FROM sessions JOIN single USING (term) GROUP BY 1, 2
"""
SEARCH_CORRECTIONS_SQL = STORED_TABLES_SQL + """
, ids AS (SELECT DISTINCT entity_id, translate(tax_id, '.- ', '') AS tax_id FROM registry WHERE entity_id <> ''),
keys AS (
  SELECT DISTINCT term, translate(term, '.-/ ', '') AS key FROM search_log
  WHERE regexp_full_match(translate(term, '.-/ ', ''), '[0-9]{3,}')
), unknown AS (
  SELECT DISTINCT key FROM keys WHERE NOT EXISTS (SELECT 1 FROM ids WHERE contains(tax_id, key))
), places AS (
  SELECT key, unnest(range(1, length(key) + 1)) AS i FROM unknown
), corrections AS (
  SELECT key, substr(key, 1, i - 1) || d || substr(key, i + 1) AS correction FROM places, range(10) digits(d)
  UNION
  SELECT key, substr(key, 1, i - 1) || substr(key, i + 1, 1) || substr(key, i, 1) || substr(key, i + 2) FROM places
), hits AS (
  SELECT key, entity_id, min(correction) AS correction
  FROM corrections JOIN ids ON contains(tax_id, correction) WHERE correction <> key GROUP BY 1, 2
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY entity_id) AS INTEGER) AS rank, entity_id, correction
FROM keys JOIN hits USING (key) QUALIFY rank <= 10
"""
