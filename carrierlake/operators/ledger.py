"""Quarterly ledger lines: deliveries, cleaning, typing and integrity.

Landed ledger lines carry their file name, line number and the time their
delivery landed. A file name delivered again later is a restatement that
supersedes the older delivery. Loading keeps, per valid file name, only the
newest delivery; rejects a delivery with any malformed (seven-field) line;
collapses exact copies; cleans and types the six fields; and drops lines of
operators missing from the newest registry snapshot.

Scale notes. Every per-delivery decision is taken on a small aggregate (one
row per delivery, partially aggregated before its shuffle) that is joined back
to the lines, so no shuffle ever groups all lines of one file into one task:
a file holding a third of all lines still spreads over many tasks. The only
line-level shuffle is the copy collapse, keyed by file name and line number,
which spreads a hot file evenly. It deals the lines out before it looks for
copies, to so many tasks that each holds about the same number of lines
however large the ledger is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.fields import (LEDGER_TEXT_LIMITS, is_ledger_file, parse_date,
                                          period_quarter, period_year)
from carrierlake.functions.money import (cents_amount, cents_from_clean, clean_amount_or_zero,
                                         decimal_comma_amount)
from carrierlake.functions.text import clean_field, clean_field_value, is_present

RAW_FIELDS = ["entry_date", "entity_id", "account_code", "description", "opening", "closing"]
DELIVERY_KEY = ["file_name", "landed_at"]
LINE_KEY = ["file_name", "landed_at", "line_no"]
LEDGER_COLUMNS = ["file_name", "line_no", "id", "entry_date", "entity_id", "account_code",
                  "description", "opening", "closing", "yr", "qtr"]
LEDGER_SCHEMA = ("file_name string, line_no bigint, id bigint, entry_date date, entity_id string, "
                 "account_code string, description string, opening decimal(15,2), "
                 "closing decimal(15,2), yr int, qtr int")
# Lines that one task compares to find copies (some 100 MB).
LINES_PER_TASK = 250_000
# Up to so many partitions, Spark writes a shuffle without holding rows in memory; beyond, tasks compare up to
# LINES_PER_TASK * 8 lines before there are more of them.
UNBUFFERED_PARTITIONS = 200
# The line number's bits in the 64-bit line id; the file number takes the others.
LINE_NO_BITS = 32


def period_files_union(lines: DataFrame) -> DataFrame:
    """All lines of files whose names carry a valid quarter and year; a bag
    union, so every delivery and every repeated row is kept."""
    return lines.filter(is_ledger_file("file_name"))


def period_from_filename(lines: DataFrame) -> DataFrame:
    """Reporting year and quarter of each distinct file name."""
    return (lines.select("file_name").distinct()
            .select("file_name", period_year("file_name").alias("yr"),
                    period_quarter("file_name").alias("qtr")))


def ledger_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct landed row (all columns, nulls equal) with the
    number of copies. Grouping compares nulls as equal."""
    return lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Landed lines with exact copies collapsed. A landed line is identified by
    (file_name, landed_at, line_no) and its copies are identical rows, so a
    whole-row distinct is the same as one row per key; it runs as a hash
    aggregate with map-side combining, where a keyed first-row pick would need
    a sort."""
    return lines.distinct()


def dealt(rows: DataFrame, key: list[str], n_rows: int | None) -> DataFrame:
    """Rows dealt out by ``key`` so that a task holds about as many of them however many there are.

    ``n_rows`` is at least their number. Without it, Spark chooses the partitions."""
    if n_rows is None:
        return rows.repartition(*key)
    wanted, least = (-(-n_rows // n) for n in (LINES_PER_TASK, 8 * LINES_PER_TASK))
    return rows.repartition(max(min(wanted, UNBUFFERED_PARTITIONS), least, 1), *key)


def without_copies(typed: DataFrame, n_lines: int | None) -> DataFrame:
    """The distinct rows among ``n_lines`` typed lines; copies share ``file_name`` and ``line_no``.

    Few lines have copies, so collapsing them in the scan's tasks would hold nearly every line
    there. They are dealt out first."""
    return dealt(typed, ["file_name", "line_no"], n_lines).distinct()


def count_lines(loaded: DataFrame | None) -> int | None:
    """Landed lines of the deliveries in a stored table of :func:`loaded_deliveries`."""
    return None if loaded is None else loaded.agg(F.coalesce(F.sum("n_lines"), F.lit(0))).first()[0]


def delivery_status(valid_name: Column, n_malformed: Column) -> Column:
    """What becomes of a delivery, for a table with one row per delivery."""
    newest = F.max("landed_at").over(Window.partitionBy("file_name"))
    return (F.when(~valid_name, "ignored").when(F.col("landed_at") < newest, "superseded")
            .when(n_malformed > 0, "rejected").otherwise("loaded"))


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: malformed lines, all lines and status. Small: one row per
    landed file."""
    per = (lines.groupBy(*DELIVERY_KEY)
           .agg(F.count_if(F.col("extra_field").isNotNull()).alias("n_extra"), F.count(F.lit(1)).alias("n_lines")))
    return per.withColumn("status", delivery_status(is_ledger_file("file_name"), F.col("n_extra")))


def loaded_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, landed_at, file_no, n_lines) of the deliveries that load: valid name, newest
    of its name, no malformed line. One row per file; files are numbered from 1 in
    the order of their names."""
    valid = deliveries(lines.filter(is_ledger_file("file_name")))
    return (valid.withColumn("file_no", F.dense_rank().over(Window.orderBy("file_name")))
            .filter(F.col("status") == "loaded").select(*DELIVERY_KEY, "file_no", "n_lines"))


def accepted_lines(lines: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Raw lines of loaded deliveries, copies collapsed. The delivery table is
    one row per file; the optimizer broadcasts it when its size allows."""
    return distinct_lines(loaded_lines(lines, loaded))


def loaded_lines(lines: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Raw lines of loaded deliveries, copies not yet collapsed."""
    if loaded is None:
        loaded = loaded_deliveries(lines)
    valid = lines.filter(is_ledger_file("file_name"))
    return valid.join(loaded, DELIVERY_KEY, "left_semi")


def accepted_typed_lines(lines: DataFrame, loaded: DataFrame | None = None,
                         columns: list[str] | None = None) -> DataFrame:
    """Typed lines of loaded deliveries, copies collapsed. Cleaning and typing
    run before the copy collapse, in the scan's tasks, so the shuffle moves
    typed values and the costly expressions use every scan split; copies are
    identical rows, so they stay identical once typed. With ``columns``, only
    these are typed and moved besides ``file_name`` and ``line_no``."""
    typed = typed_lines(loaded_lines(lines, loaded))
    if columns is not None:
        typed = typed.select("file_name", "line_no", *columns)
    return without_copies(typed, count_lines(loaded))


CLEAN = "_clean_"


def with_clean_fields(df: DataFrame) -> DataFrame:
    """Add the cleaned text of the six fields as ``_clean_<field>`` columns.

    Typing and issue flags read these columns; Catalyst keeps the projection
    separate because each cleaned value is used several times, so every field
    is cleaned once per row and the typing stays in whole-stage code."""
    return df.select("*", *[clean_field(c).alias(CLEAN + c) for c in RAW_FIELDS])


def with_all_clean_fields(df: DataFrame) -> DataFrame:
    """As :func:`with_clean_fields`, for results that need all six fields.

    One short expression cleans them in turn. Six of them, with the typing, make a generated
    method of more than 8,000 bytes, which the JVM never compiles."""
    cleaned = df.withColumn("_cleaned", F.transform(F.array(*RAW_FIELDS), clean_field_value))
    return cleaned.select("*", *[F.col("_cleaned")[i].alias(CLEAN + c) for i, c in enumerate(RAW_FIELDS)]).drop("_cleaned")


def _cleaned(c: str) -> Column:
    return F.col(CLEAN + c)


def typed_fields() -> list[Column]:
    """The six fields typed as the ledger stores them (needs
    :func:`with_clean_fields`)."""
    return [
        parse_date(_cleaned("entry_date")).alias("entry_date"),
        *[F.substring(_cleaned(c), 1, n).alias(c) for c, n in LEDGER_TEXT_LIMITS.items()],
        clean_amount_or_zero(_cleaned("opening")).alias("opening"),
        clean_amount_or_zero(_cleaned("closing")).alias("closing"),
    ]


def coercion_issues() -> Column:
    """array<string> of the fields whose present value became null or 0.00, or
    was cut, in field order (needs :func:`with_clean_fields`)."""
    flags = [F.when(is_present("entry_date") & parse_date(_cleaned("entry_date")).isNull(),
                    F.lit("entry_date"))]
    for c, n in LEDGER_TEXT_LIMITS.items():
        flags.append(F.when(is_present(c) & (F.length(_cleaned(c)) > n), F.lit(c)))
    for c in ("opening", "closing"):
        flags.append(F.when(is_present(c) & cents_from_clean(_cleaned(c)).isNull(), F.lit(c)))
    return F.array_compact(F.array(*flags))


def coerced_flag() -> Column:
    """True when an amount or the date was present but could not be read
    (needs :func:`with_clean_fields`)."""
    return ((is_present("entry_date") & parse_date(_cleaned("entry_date")).isNull())
            | (is_present("opening") & cents_from_clean(_cleaned("opening")).isNull())
            | (is_present("closing") & cents_from_clean(_cleaned("closing")).isNull()))


def conform_schema(lines: DataFrame) -> DataFrame:
    """Every landed line typed as the ledger stores it, with the list of fields
    that were coerced or cut. Nothing is filtered."""
    return with_clean_fields(lines).select("file_name", "line_no", "landed_at", *typed_fields(),
                                           coercion_issues().alias("issues"))


def parse_money(lines: DataFrame) -> DataFrame:
    """Both readings of the two amounts of every landed line."""
    return lines.select(
        "file_name", "line_no", "landed_at",
        cents_amount("opening").alias("opening"), cents_amount("closing").alias("closing"),
        decimal_comma_amount("opening").alias("opening_dc"),
        decimal_comma_amount("closing").alias("closing_dc"))


def line_id() -> Column:
    """``id`` from file_no and line_no, 31 and 32 bits of a long. It is unique per
    (file_name, line_no) and depends on nothing else than the file's number. Values
    outside these ranges fail the job rather than risk a clash."""
    ok = F.col("line_no").between(0, (1 << LINE_NO_BITS) - 1) & (F.col("file_no") < (1 << (63 - LINE_NO_BITS)))
    packed = F.shiftleft(F.col("file_no").cast("bigint"), LINE_NO_BITS) + F.col("line_no").cast("bigint")
    return F.when(ok, packed).otherwise(F.raise_error(F.lit("file number or line number outside the range of ids")))


def typed_lines(accepted: DataFrame) -> DataFrame:
    """Accepted raw lines cleaned and typed, with their period."""
    return with_clean_fields(accepted).select("file_name", "line_no", "landed_at",
                                              *typed_fields(),
                           period_year("file_name").alias("yr"),
                           period_quarter("file_name").alias("qtr"))


def orphan_split(lines: DataFrame, registered: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Accepted lines with ``is_orphan``: its cleaned entity_id is empty or not among
    the registered ids (one column ``entity_id``, distinct)."""
    typed = accepted_typed_lines(lines, loaded, ["entity_id"])
    ids = registered.select(F.col("entity_id").alias("_rid"), F.lit(True).alias("_known"))
    return (typed.join(ids, typed["entity_id"] == ids["_rid"], "left")
            .select("file_name", "line_no", "entity_id",
                    (F.col("_known").isNull() | (F.col("entity_id") == "")).alias("is_orphan")))


def ledger_rows(lines: DataFrame, registered: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """The ledger of all landed lines: accepted, cleaned, typed lines of registered
    operators, each with a reproducible unique id.

    ``loaded`` is the table of :func:`loaded_deliveries`; passing it stored tells
    Spark its size before the plan is made, so the lines are not shuffled to join it."""
    n_lines = count_lines(loaded)
    if loaded is None:
        loaded = loaded_deliveries(lines)
    valid = lines.filter(is_ledger_file("file_name")).join(loaded.drop("n_lines"), DELIVERY_KEY)
    typed = with_clean_fields(valid).select(
        "file_name", "line_no", "file_no", *typed_fields(),
        period_year("file_name").alias("yr"), period_quarter("file_name").alias("qtr"))
    kept = without_copies(typed, n_lines).join(registered.select("entity_id"), "entity_id", "left_semi")
    return kept.withColumn("id", line_id()).select(*LEDGER_COLUMNS)


def surrogate_ids(ledger: DataFrame) -> DataFrame:
    return ledger.select("file_name", "line_no", "id")


def load_report(lines: DataFrame, registered: DataFrame) -> DataFrame:
    """Per delivery: distinct lines, malformed, coerced and orphaned lines, and
    whether it was loaded, ignored, superseded or rejected."""
    status = deliveries(lines).select(*DELIVERY_KEY, "status")
    ids = registered.select(F.col("entity_id").alias("_rid"), F.lit(True).alias("_known"))
    cleaned_id = F.substring(_cleaned("entity_id"), 1, LEDGER_TEXT_LIMITS["entity_id"])
    # Flags are computed in the scan's tasks; copies give identical flag rows.
    flagged = (with_clean_fields(lines).select(*DELIVERY_KEY, "line_no", F.col("extra_field").isNotNull()
                            .alias("corrupt"), coerced_flag().alias("coerced"),
                            cleaned_id.alias("eid"))
               .distinct()
               .join(ids, F.col("eid") == F.col("_rid"), "left"))
    counts = (flagged.groupBy(*DELIVERY_KEY)
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if("corrupt").alias("n_corrupt"),
                   F.count_if("coerced").alias("n_coerced"),
                   F.count_if(F.col("_known").isNull()).alias("n_orphans")))
    return (counts.join(status, DELIVERY_KEY)
            .select("file_name", "landed_at", "n_rows", "n_corrupt", "n_coerced",
                    "n_orphans", "status"))


def load_report_by_quarter(report: DataFrame) -> DataFrame:
    """Deliveries by status and their summed counts per reporting quarter.

    ``report`` is the result of :func:`load_report`. Deliveries without a valid file
    name belong to no quarter and are left out; a restated file's lines count once
    per delivery.
    """
    counts = [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("loaded", "rejected", "superseded")]
    sums = [F.sum(c).alias(c) for c in ("n_rows", "n_corrupt", "n_coerced", "n_orphans")]
    return (report.filter("status <> 'ignored'")
            .groupBy(period_year("file_name").alias("yr"), period_quarter("file_name").alias("qtr"))
            .agg(*counts, *sums))


def restatement_diff(lines: DataFrame) -> DataFrame:
    """For each restated file, the lines its newest delivery added, removed or
    changed against the delivery just before it."""
    per = lines.select(*DELIVERY_KEY).distinct()
    w = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc())
    pair = (per.withColumn("k", F.row_number().over(w)).filter(F.col("k") <= 2)
            .withColumn("side", F.when(F.col("k") == 1, "new").otherwise("old")))
    restated = pair.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).filter("n = 2")
    pair = pair.join(restated.select("file_name"), "file_name", "left_semi")
    # Keep only the two compared deliveries (a small table) before collapsing
    # copies, so the shuffle carries restated files only.
    rows = distinct_lines(lines.join(pair.select(*DELIVERY_KEY, "side"), DELIVERY_KEY))
    fields = RAW_FIELDS + ["extra_field"]
    body = F.struct(*[F.col(c) for c in fields])
    new = rows.filter("side = 'new'").select("file_name", "line_no", body.alias("new"))
    old = rows.filter("side = 'old'").select("file_name", "line_no", body.alias("old"))
    both = new.join(old, ["file_name", "line_no"], "full_outer")
    status = (F.when(F.col("old").isNull(), "added")
              .when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (both.select("file_name", "line_no", status.alias("status"),
                        F.col("old.closing").alias("old_closing"),
                        F.col("new.closing").alias("new_closing"))
            .filter(F.col("status").isNotNull()))
