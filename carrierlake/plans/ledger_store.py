"""The stored ledger: the cleaned lines of every delivery, and which deliveries count.

A load cleans each landed line once and adds it to an append-only table; what a line is
worth is decided when the ledger is read. So a restated or reloaded file replaces its own
lines and no others, a new registry snapshot also decides on lines of earlier loads, and
the ledger can be read as of any earlier time. Below the warehouse folder lie

* ``ledger/yr=/qtr=/run=``: cleaned, typed lines, orphans and faulty files included;
* ``ledger_state/deliveries-<id>``: one row per delivery with the number of its file, its
  line counts and the run that holds its lines;
* ``ledger_state/registered-<id>``: the ids of the registered operators;
* ``ledger_state/_CURRENT``: names the valid version of both small tables;
* ``ledger_totals/part-<id>``: lines and balance sums per delivery and operator, for reports that
  need no single lines, and ``ledger_totals/_CURRENT``: the runs that each part sums up.

A load becomes visible when ``_CURRENT`` is replaced, which is atomic. A load that
stopped before leaves lines of a run that nothing refers to. One load runs at a time.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrierlake.functions.fields import is_ledger_file, period_quarter, period_year
from carrierlake.operators import ledger as L
from carrierlake.plans.pointers import read_pointer, write_pointer
from carrierlake.session import stored

LINES_SCHEMA = ("file_name string, landed_at timestamp_ntz, line_no bigint, entry_date date, entity_id string, "
                "account_code string, description string, opening decimal(15,2), closing decimal(15,2), "
                "corrupt boolean, coerced boolean, yr int, qtr int, run string")
DELIVERIES_SCHEMA = ("file_name string, landed_at timestamp_ntz, file_no bigint, n_rows bigint, n_corrupt bigint, "
                     "n_coerced bigint, run string")
TOTALS_SCHEMA = ("file_name string, landed_at timestamp_ntz, run string, yr int, qtr int, entity_id string, "
                 "n_lines bigint, opening decimal(25,2), closing decimal(25,2)")
# Up to so many deliveries (some 200 MB), their table goes to every task instead of through a shuffle.
SENT_DELIVERIES = 2_000_000


def _folder(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/ledger_state"


def _state(warehouse: str) -> dict[str, Any]:
    return json.loads(read_pointer(_folder(warehouse)) or "{}")


def _lines(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{warehouse.rstrip('/')}/ledger")


def _deliveries(spark: SparkSession, warehouse: str, state: dict[str, Any]) -> DataFrame:
    if "deliveries" not in state:  # Spark doesn't know that it is empty and would shuffle all lines to join it
        return F.broadcast(spark.createDataFrame([], DELIVERIES_SCHEMA))
    table = spark.read.schema(DELIVERIES_SCHEMA).parquet(f"{_folder(warehouse)}/{state['deliveries']}")
    return F.broadcast(table) if state["n_deliveries"] <= SENT_DELIVERIES else table


def register_operators(registered: DataFrame, warehouse: str) -> None:
    """Let the operators of ``registered`` (column ``entity_id``) decide from now on which lines count."""
    version = f"registered-{uuid.uuid4().hex[:12]}"
    registered.select("entity_id").distinct().write.parquet(f"{_folder(warehouse)}/{version}")
    write_pointer(_folder(warehouse), json.dumps(_state(warehouse) | {"registered": version}))


def load_deliveries(lines: DataFrame, warehouse: str, again: bool = False, n_lines: int | None = None) -> None:
    """Add the deliveries among the landed ``lines`` to the stored ledger.

    Deliveries that are stored already are skipped, in whatever order they landed, so a
    repeated or restarted load changes nothing. With ``again`` they are replaced.
    A file keeps its number, and so its lines their ids, in all later loads.
    ``n_lines`` is the number of ``lines``, for callers that know it; else they are counted.
    """
    spark, state = lines.sparkSession, _state(warehouse)
    known = _deliveries(spark, warehouse, state)
    lines = lines.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    if not again:
        lines = lines.join(known.select(*L.DELIVERY_KEY), L.DELIVERY_KEY, "left_anti")
    run = f"r-{uuid.uuid4().hex[:12]}"
    # Lines that arrived together often lie in few files, so they are dealt out before the costly cleaning.
    dealt = L.dealt(lines, ["file_name", "line_no"], lines.count() if n_lines is None else n_lines)
    cleaned = L.with_all_clean_fields(dealt).select(
        *L.LINE_KEY, *L.typed_fields(), F.col("extra_field").isNotNull().alias("corrupt"), L.coerced_flag().alias("coerced"),
        period_year("file_name").alias("yr"), period_quarter("file_name").alias("qtr")).distinct()
    # Rebalancing sizes the files of each quarter and splits a quarter that one file or operator fills.
    (cleaned.withColumn("run", F.lit(run)).hint("rebalance", "yr", "qtr")
     .write.mode("append").partitionBy("yr", "qtr", "run").parquet(f"{warehouse.rstrip('/')}/ledger"))

    counts = (_lines(spark, warehouse).where(F.col("run") == run).groupBy(*L.DELIVERY_KEY, "run")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("corrupt").alias("n_corrupt"),
                   F.count_if("coerced").alias("n_coerced")))
    counts = stored(counts, "delivery-counts")  # used several times below, which would read the lines as often
    # One row per file from here on.
    numbers = known.where("file_no IS NOT NULL").select("file_name", "file_no").distinct()
    order = Window.orderBy("file_name")
    names = (counts.where(is_ledger_file("file_name")).select("file_name").distinct()
             .join(numbers, "file_name", "left_anti")
             .withColumn("file_no", F.row_number().over(order) + F.lit(state.get("n_files", 0))))
    fresh = counts.join(numbers.unionByName(names), "file_name", "left")
    merged = known.join(fresh.select(*L.DELIVERY_KEY), L.DELIVERY_KEY, "left_anti").unionByName(fresh)
    version = f"deliveries-{uuid.uuid4().hex[:12]}"
    merged.select(*known.columns).coalesce(1).write.parquet(f"{_folder(warehouse)}/{version}")
    size = (spark.read.schema(DELIVERIES_SCHEMA).parquet(f"{_folder(warehouse)}/{version}")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("file_no"), F.lit(0)).alias("files")).first())
    write_pointer(_folder(warehouse), json.dumps(
        state | {"deliveries": version, "n_deliveries": size.n, "n_files": size.files}))


def read_ledger(spark: SparkSession, warehouse: str, keep_when_rejected: bool = False, until=None) -> DataFrame:
    """The ledger: the lines of registered operators in the newest delivery of each file.

    A newest delivery with a malformed line is rejected. Its file then has no lines, or with
    ``keep_when_rejected`` those of the newest delivery without such a line. ``until`` leaves
    out what landed later.
    """
    state = _state(warehouse)
    if "deliveries" not in state or "registered" not in state:
        return spark.createDataFrame([], L.LEDGER_SCHEMA)
    lines = _lines(spark, warehouse).where("yr IS NOT NULL")
    return (_counting(lines, warehouse, state, keep_when_rejected, until)
            .withColumn("id", L.line_id()).select(*L.LEDGER_COLUMNS))


def read_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines and exact balance sums of the ledger (see :func:`read_ledger`) per file and operator.

    Runs that were loaded since the last call are summed up first, so each stored line is
    read once, however often the ledger is reported.
    """
    state, folder = _state(warehouse), f"{warehouse.rstrip('/')}/ledger_totals"
    if "deliveries" not in state or "registered" not in state:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    parts = json.loads(read_pointer(folder) or "{}")
    runs = {r.run for r in _deliveries(spark, warehouse, state).select("run").distinct().collect()}  # one value per load
    fresh = sorted(runs.difference(*parts.values()))
    if fresh:
        part = f"part-{uuid.uuid4().hex[:12]}"
        (_lines(spark, warehouse).where(F.col("run").isin(fresh) & F.col("yr").isNotNull())
         .groupBy(*L.DELIVERY_KEY, "run", "yr", "qtr", "entity_id")
         .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
         .write.parquet(f"{folder}/{part}"))
        parts[part] = fresh
        write_pointer(folder, json.dumps(parts))
    if not parts:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(*[f"{folder}/{part}" for part in parts])
    return _counting(totals, warehouse, state).select("file_name", "yr", "qtr", "entity_id", "n_lines", "opening", "closing")


def _counting(rows: DataFrame, warehouse: str, state: dict[str, Any], keep_when_rejected: bool = False,
              until=None) -> DataFrame:
    """The rows of registered operators in the deliveries that count, with the number of their file."""
    spark = rows.sparkSession
    valid = _deliveries(spark, warehouse, state).where("file_no IS NOT NULL")
    if until is not None:
        valid = valid.where(F.col("landed_at") <= F.lit(until).cast("timestamp_ntz"))
    if keep_when_rejected:
        valid = valid.where("n_corrupt = 0")
    newest = (valid.groupBy("file_name").agg(F.max_by(F.struct("landed_at", "run", "file_no", "n_corrupt"), "landed_at").alias("d"))
              .select("file_name", "d.*").where("n_corrupt = 0").drop("n_corrupt"))
    if state["n_deliveries"] <= SENT_DELIVERIES:
        newest = F.broadcast(newest)
    registered = spark.read.schema("entity_id string").parquet(f"{_folder(warehouse)}/{state['registered']}")
    return rows.join(newest, [*L.DELIVERY_KEY, "run"]).join(registered, "entity_id", "left_semi")


def read_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every version of every ledger line, with the time during which it was valid.

    A line's version lasts while the accepted deliveries of its file hold it unchanged:
    from the ``landed_at`` of the first (``valid_from``) to that of the next one which lacks or changes it
    (``valid_to``, null if there is none). As it follows from the stored deliveries, one that
    turned up late has its place in it. Lines of unregistered operators are included.
    """
    accepted = _deliveries(spark, warehouse, _state(warehouse)).where("file_no IS NOT NULL AND n_corrupt = 0")
    order = Window.partitionBy("file_name").orderBy("landed_at")
    accepted = accepted.select(*L.DELIVERY_KEY, "run", F.row_number().over(order).alias("place"),
                               F.lead("landed_at").over(order).alias("next_at"))
    fields = [c for c in L.LEDGER_COLUMNS if c not in ("file_name", "line_no", "id", "yr", "qtr")]
    line = Window.partitionBy("file_name", "line_no").orderBy("place")
    body = F.struct(*fields)
    goes_on = (F.lag("place").over(line) == F.col("place") - 1) & F.lag(body).over(line).eqNullSafe(body)
    marked = (_lines(spark, warehouse).where("yr IS NOT NULL").join(accepted, [*L.DELIVERY_KEY, "run"])
              .withColumn("starts", ~F.coalesce(goes_on, F.lit(False)))
              .withColumn("version", F.sum(F.col("starts").cast("int")).over(line)))
    return (marked.groupBy("file_name", "line_no", "version", *fields, "yr", "qtr")
            .agg(F.min("landed_at").alias("valid_from"), F.max_by("next_at", "place").alias("valid_to"))
            .select("file_name", "line_no", "valid_from", "valid_to", *fields, "yr", "qtr"))


def load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stored delivery with its counts of lines, faults and orphans, and what became of it."""
    state = _state(warehouse)
    known = _deliveries(spark, warehouse, state)
    registered = spark.read.schema("entity_id string").parquet(f"{_folder(warehouse)}/{state['registered']}")
    orphans = (_lines(spark, warehouse).select(*L.DELIVERY_KEY, "run", "entity_id").join(registered, "entity_id", "left_anti")
               .groupBy(*L.DELIVERY_KEY, "run").agg(F.count(F.lit(1)).alias("n_orphans")))
    status = L.delivery_status(F.col("file_no").isNotNull(), F.col("n_corrupt"))
    return (known.join(orphans, [*L.DELIVERY_KEY, "run"], "left")
            .select(*L.DELIVERY_KEY, "n_rows", "n_corrupt", "n_coerced",
                    F.coalesce("n_orphans", F.lit(0)).alias("n_orphans"), status.alias("status")))
