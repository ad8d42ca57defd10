"""Financial statements from ledger lines: balances by account class and sector totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.operators.ledger import dealt
from carrierlake.operators.reports import claims_ratio

TOTAL_TYPE = "decimal(25,2)"
MOVEMENT_TYPE = "decimal(26,2)"
ALL = "*"


def account_rollup(ledger: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Each operator's quarterly balances by every beginning of its account codes.

    Ledgers may list totals beside their details, so a code with which a longer code of the same
    operator and quarter begins is left out, as is the empty code. Lines are summed by code
    first, so a busy operator costs one row per account from there on. ``n_lines``, at least the
    number of ledger lines, keeps the memory of a task the same for larger ledgers.
    """
    quarter = ["entity_id", "yr", "qtr"]
    sums = [F.sum(c).cast(TOTAL_TYPE).alias(f"{c}_total") for c in ("opening", "closing")]
    codes = ledger.filter("account_code <> ''").groupBy(*quarter, "account_code").agg(*sums)
    codes = dealt(codes, quarter, n_lines)
    # In text order, codes that begin with a code follow it directly.
    following = F.lead("account_code").over(Window.partitionBy(*quarter).orderBy("account_code"))
    details = (codes.withColumn("following", following)
               .filter("following IS NULL OR NOT startswith(following, account_code)"))
    levels = details.select("*", F.explode(F.sequence(F.lit(1), F.length("account_code"))).alias("level"))
    return (levels.withColumn("account", F.substring("account_code", F.lit(1), F.col("level")))
            .groupBy(*quarter, "account", "level")
            .agg(F.count(F.lit(1)).alias("n_accounts"),
                 *[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in ("opening_total", "closing_total")]))


def sector_bulletin(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Operators, premium revenue and hospital claims per quarter, category and state.

    ``lines`` are typed ledger lines, also of operators that have closed; ``snapshots`` are the cleaned
    registry rows of all dates. An operator counts where the newest snapshot up to the quarter's end puts
    it, or else the oldest one that names it. ``*`` stands for all categories or all states.
    Lines of operators that no snapshot names are left out.
    """
    quarter = ["entity_id", "yr", "qtr"]
    attributes = ["category", "state"]
    operators = (lines.filter("entity_id <> ''").select(*quarter).distinct()
                 .join(claims_ratio(lines).drop("ratio"), quarter, "left"))
    placed = (snapshots.filter("entity_id <> ''").groupBy("entity_id", "snapshot_date")
              .agg(*[F.coalesce(F.min(F.nullif(F.col(c), F.lit(""))), F.lit("")).alias(c) for c in attributes])
              .groupBy("entity_id")
              .agg(F.array_sort(F.collect_list(F.struct("snapshot_date", *attributes))).alias("places")))
    quarter_end = F.last_day(F.make_date("yr", F.col("qtr") * 3, F.lit(1)))
    known = F.filter("places", lambda place: place["snapshot_date"] <= F.col("quarter_end"))
    place = F.coalesce(F.try_element_at(known, F.lit(-1)), F.get("places", F.lit(0)))
    rows = (operators.join(placed, "entity_id").withColumn("quarter_end", quarter_end)
            .withColumn("place", place).select("yr", "qtr", "place.category", "place.state", "revenue", "expense"))

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast(MOVEMENT_TYPE).alias(c)

    # One row per operator and quarter, so rows count operators.
    totals = (rows.groupingSets([["yr", "qtr", *kept] for kept in (attributes, ["category"], ["state"], [])],
                                "yr", "qtr", *attributes)
              .agg(F.count(F.lit(1)).alias("n_operators"), total("revenue"), total("expense")))
    ratio = F.when(F.col("revenue") != 0, F.col("expense").cast("double") / F.col("revenue").cast("double"))
    return totals.select("yr", "qtr", *[F.coalesce(c, F.lit(ALL)).alias(c) for c in attributes],
                         "n_operators", "revenue", "expense", ratio.alias("ratio"))
