"""Reports over the stored ledger and registry.

Rankings sum ``closing - opening`` per operator first (a partial aggregate
before the only line-level shuffle, so a hot operator costs one row per map
task), join the small per-operator result to the registry, regroup by the
lower-cased legal name and keep the top k with ``orderBy(...).limit(k)``,
which Spark plans as a bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.fields import quarter_index
from carrierlake.session import checkpoint_root

# Default account selector: the hospital-expense account as stored after
# cleaning ('/' deleted, hence two spaces after EVENTOS).
HOSPITAL_EXPENSE_PATTERN = "%EVENTOS  DE ATENDIMENTO CLINICO HOSPITALAR%"
MOVEMENT_TYPE = "decimal(26,2)"


def _describes(pattern: str) -> Column:
    """Whether the description matches: '%' and '_' are wildcards, all else is
    literal (also a backslash), and case is ignored."""
    return F.col("description").ilike(pattern.replace("\\", "\\\\"))


def description_filter(ledger: DataFrame, pattern: str = HOSPITAL_EXPENSE_PATTERN) -> DataFrame:
    """Lines whose description matches the pattern."""
    return ledger.filter(_describes(pattern))


def period_filter(ledger: DataFrame, yr: int = 2024, qtr: int = 4) -> DataFrame:
    """Lines of one reporting quarter (partition columns, so it prunes)."""
    return ledger.filter((F.col("yr") == yr) & (F.col("qtr") == qtr))


def latest_year_filter(ledger: DataFrame) -> DataFrame:
    """Lines of the newest reporting year, found by a scalar subquery."""
    newest = ledger.agg(F.max("yr")).scalar()
    return ledger.filter(F.col("yr") == newest)


def registry_join(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Each ledger line with its operator's name, tax id and location."""
    reg = registry.select("entity_id", "legal_name", "tax_id", "city", "state")
    return (ledger.join(reg, "entity_id", "inner")
            .select("file_name", "line_no", "entity_id", "yr", "qtr", "opening", "closing",
                    "legal_name", "tax_id", "city", "state"))


def movement_by_operator(ledger: DataFrame) -> DataFrame:
    """(entity_id, total_expense): summed closing minus opening."""
    return (ledger.groupBy("entity_id")
            .agg(F.sum(F.col("closing") - F.col("opening")).cast(MOVEMENT_TYPE)
                 .alias("total_expense")))


def movement_by_name(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """(legal_name, total_expense) per lower-cased legal name; the label is the
    smallest stored name of the group."""
    return named_totals(movement_by_operator(ledger), registry)


def named_totals(per_operator: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-operator totals regrouped by lower-cased legal name."""
    names = registry.select("entity_id", "legal_name")
    return (per_operator.join(names, "entity_id")
            .groupBy(F.lower("legal_name").alias("name_key"))
            .agg(F.min("legal_name").alias("legal_name"),
                 F.sum("total_expense").cast(MOVEMENT_TYPE).alias("total_expense"))
            .select("legal_name", "total_expense"))


def net_movement(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    return movement_by_name(ledger, registry)


def number_top(top: DataFrame, order: list, columns: list[str]) -> DataFrame:
    """Number the rows of an already limited top-k result from 1 in ``order``
    (a list of (column, descending) pairs). The k rows are gathered into one
    sorted array and exploded with their position: no window, no extra sort of
    anything but those k rows."""
    keys = [(-F.col(c) if desc else F.col(c)).alias(f"_k{i}")
            for i, (c, desc) in enumerate(order)]
    packed = top.agg(F.sort_array(F.collect_list(F.struct(*keys, *columns))).alias("_rows"))
    return (packed.select(F.posexplode("_rows").alias("_pos", "_row"))
            .select((F.col("_pos") + 1).cast("int").alias("rank"),
                    *[F.col("_row")[c].alias(c) for c in columns]))


def rank_names(totals: DataFrame, k: int = 10) -> DataFrame:
    """Top k by total_expense, ties by legal_name, with rank from 1. The input
    is one row per name group; ``limit`` after ``orderBy`` is a bounded top-k
    (``TakeOrderedAndProject``)."""
    top = totals.orderBy(F.col("total_expense").desc(), F.col("legal_name").asc()).limit(k)
    return number_top(top, [("total_expense", True), ("legal_name", False)],
                      ["legal_name", "total_expense"])


def top_quarter(ledger: DataFrame, registry: DataFrame,
                pattern: str = HOSPITAL_EXPENSE_PATTERN, yr: int = 2024, qtr: int = 4,
                k: int = 10) -> DataFrame:
    """The k legal names with the largest net movement on matching accounts in
    one quarter."""
    lines = description_filter(period_filter(ledger, yr, qtr), pattern)
    return rank_names(movement_by_name(lines, registry), k)


def top_latest_year(ledger: DataFrame, registry: DataFrame,
                    pattern: str = HOSPITAL_EXPENSE_PATTERN, k: int = 10) -> DataFrame:
    """The same ranking over every quarter of the newest year; the year is
    chosen over all stored lines before the description filter.

    One pass over the ledger builds a small (entity_id, yr) aggregate holding
    both the matching movement and whether the year has lines at all; the
    newest year and the ranking are both taken from it, so the ledger is not
    scanned again for the maximum."""
    matches = _describes(pattern)
    per = (ledger.groupBy("entity_id", "yr")
           .agg(F.sum(F.when(matches, F.col("closing") - F.col("opening")))
                .cast(MOVEMENT_TYPE).alias("total_expense"),
                F.count_if(matches).alias("n_matching")))
    # The aggregate is small (operators x years) and read twice; checkpointing
    # it keeps the ledger from being derived a second time for the maximum.
    checkpoint_root(ledger.sparkSession)
    per = per.checkpoint()
    newest = per.agg(F.max("yr")).scalar()
    chosen = (per.filter((F.col("yr") == newest) & (F.col("n_matching") > 0))
              .select("entity_id", "total_expense"))
    return rank_names(named_totals(chosen, registry), k)


def quarterly_expense_series(ledger: DataFrame,
                             pattern: str = HOSPITAL_EXPENSE_PATTERN) -> DataFrame:
    """Per operator and quarter: net movement and number of matching lines."""
    return (description_filter(ledger, pattern)
            .groupBy("entity_id", "yr", "qtr")
            .agg(F.sum(F.col("closing") - F.col("opening")).cast(MOVEMENT_TYPE)
                 .alias("total_expense"),
                 F.count(F.lit(1)).alias("n_lines")))


def expense_growth(series: DataFrame) -> DataFrame:
    """Each operator quarter next to the operator's previous calendar quarter
    (a missing quarter is not bridged). The series is already one row per
    operator and quarter, so the window per operator holds at most one row per
    quarter however many lines an operator has; it reads the series once."""
    w = Window.partitionBy("entity_id").orderBy("qi")
    cur = series.withColumn("qi", quarter_index("yr", "qtr"))
    prev_total = F.when(F.lag("qi").over(w) == F.col("qi") - 1,
                        F.lag("total_expense").over(w))
    joined = cur.withColumn("prev_total", prev_total)
    change = (F.col("total_expense") - F.col("prev_total")).cast("decimal(27,2)")
    pct = F.when(F.col("prev_total") != 0,
                 change.cast("double") / F.abs(F.col("prev_total")).cast("double"))
    return joined.select("entity_id", "yr", "qtr", "total_expense", "prev_total",
                         change.alias("change"), pct.alias("pct"))


def top_by_category(series: DataFrame, registry: DataFrame, k: int = 3) -> DataFrame:
    """Top k operators per registry category and quarter; an operator with several
    registry rows is ranked once in each category they name. Spark limits each
    window group before its shuffle (WindowGroupLimit)."""
    named = registry.groupBy("entity_id", "category").agg(F.min("legal_name").alias("legal_name"))
    joined = series.join(named, "entity_id")
    w = Window.partitionBy("category", "yr", "qtr").orderBy(
        F.col("total_expense").desc(), F.col("entity_id").asc())
    return (joined.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", "yr", "qtr", "rank", "entity_id", "legal_name", "total_expense"))


def expense_share_by_state(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Each state's movement and its share of the quarter total."""
    by_state = (series.join(registry.select("entity_id", "state"), "entity_id")
                .groupBy("yr", "qtr", "state")
                .agg(F.sum("total_expense").cast(MOVEMENT_TYPE).alias("total_expense")))
    quarter = by_state.groupBy("yr", "qtr").agg(F.sum("total_expense").alias("quarter_total"))
    share = F.when(F.col("quarter_total") != 0,
                   F.col("total_expense").cast("double") / F.col("quarter_total").cast("double"))
    return (by_state.join(quarter, ["yr", "qtr"])
            .select("yr", "qtr", "state", "total_expense", share.alias("share")))


def account_totals(ledger: DataFrame) -> DataFrame:
    """Trial balance per quarter and account code."""
    return (ledger.groupBy("yr", "qtr", "account_code")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("opening").cast("decimal(25,2)").alias("opening_total"),
                 F.sum("closing").cast("decimal(25,2)").alias("closing_total")))


def balance_continuity(ledger: DataFrame) -> DataFrame:
    """Operator accounts whose opening total in a quarter differs from the
    closing total of the preceding calendar quarter. Totals are aggregated
    first (partially, before the shuffle); the window per operator account
    then holds at most one row per quarter."""
    groups = (ledger.groupBy("entity_id", "account_code", "yr", "qtr")
              .agg(F.sum("opening").cast("decimal(25,2)").alias("opening_total"),
                   F.sum("closing").cast("decimal(25,2)").alias("closing_total"))
              .withColumn("qi", quarter_index("yr", "qtr")))
    w = Window.partitionBy("entity_id", "account_code").orderBy("qi")
    prev = F.when(F.lag("qi").over(w) == F.col("qi") - 1, F.lag("closing_total").over(w))
    return (groups.withColumn("prev_closing_total", prev)
            .filter(F.col("prev_closing_total").isNotNull()
                    & (F.col("opening_total") != F.col("prev_closing_total")))
            .select("entity_id", "account_code", "yr", "qtr", "opening_total",
                    "prev_closing_total",
                    (F.col("opening_total") - F.col("prev_closing_total"))
                    .cast("decimal(26,2)").alias("gap")))


def orphan_report(orphans: DataFrame, older_ids: DataFrame) -> DataFrame:
    """Per unregistered operator: lines, movement, first and last year, and
    whether an older registry snapshot knew it. ``orphans`` are typed lines of
    orphan operators; ``older_ids`` the cleaned ids of older snapshots."""
    known = older_ids.select("entity_id").distinct().withColumn("_older", F.lit(True))
    per = (orphans.groupBy("entity_id")
           .agg(F.count(F.lit(1)).alias("n_lines"),
                F.sum(F.col("closing") - F.col("opening")).cast(MOVEMENT_TYPE)
                .alias("total_movement"),
                F.min("yr").alias("first_yr"), F.max("yr").alias("last_yr")))
    return (per.join(known, "entity_id", "left")
            .select("entity_id", "n_lines", "total_movement", "first_yr", "last_yr",
                    F.coalesce("_older", F.lit(False)).alias("in_older_snapshot")))


def approx_expense_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per quarter: number of operators and approximate 50th, 90th and 99th
    percentiles of their movement. ``percentile_approx`` merges per-partition
    sketches, so its rank error is about n / accuracy and each percentile is
    one of the input values."""
    q = F.percentile_approx(F.col("total_expense").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (series.groupBy("yr", "qtr")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("p"))
            .select("yr", "qtr", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99")))


def audit_sample(ledger: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Each stored line chosen independently with probability ``fraction``.
    The draw is a hash of (seed, file_name, line_no), so the same seed and
    input give the same sample however the data is partitioned."""
    bits = 53
    draw = (F.xxhash64(F.lit(seed), "file_name", "line_no").bitwiseAND((1 << bits) - 1)
            .cast("double") / float(1 << bits))
    return ledger.filter(draw < fraction).select("file_name", "line_no", "yr", "qtr")


def expense_forecast(series: DataFrame) -> DataFrame:
    """Next-quarter movement per operator from a least-squares linear trend
    over its quarterly history (sums of x, y, xy and x^2 are aggregated, so a
    long history is never sorted or collected). One quarter of history gives
    that value as the forecast."""
    x = quarter_index("yr", "qtr").cast("double")
    y = F.col("total_expense").cast("double")
    stats = (series.groupBy("entity_id")
             .agg(F.count(F.lit(1)).alias("n_quarters"), F.sum(x).alias("sx"),
                  F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
                  F.max(quarter_index("yr", "qtr")).alias("last_qi"),
                  F.max_by("total_expense", quarter_index("yr", "qtr")).alias("last_total")))
    n = F.col("n_quarters").cast("double")
    denom = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / n
    next_qi = F.col("last_qi") + 1
    forecast = intercept + slope * next_qi.cast("double")
    return stats.select(
        "entity_id",
        F.floor(next_qi / 4).cast("int").alias("yr"),
        (next_qi % 4 + 1).cast("int").alias("qtr"),
        "n_quarters", "last_total",
        slope.alias("trend_per_quarter"),
        F.round(forecast, 2).alias("forecast"),
        F.when(F.col("n_quarters") >= 2, "linear_trend").otherwise("last_value").alias("method"))


def expense_anomalies(series: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Operator quarters far from the operator's own history or from the other
    operators in the same quarter, by robust z-scores (median and median
    absolute deviation, both from approximate percentiles so hot groups are
    merged from partial sketches). Where over half of the values are equal that
    deviation is zero, and the mean absolute deviation takes its place."""
    v = F.col("total_expense").cast("double")
    median = F.percentile_approx(v, 0.5, 10000)
    own = series.groupBy("entity_id").agg(median.alias("own_median"),
                                          F.count(F.lit(1)).alias("own_n"))
    peer = series.groupBy("yr", "qtr").agg(median.alias("peer_median"))
    joined = series.join(own, "entity_id").join(peer, ["yr", "qtr"])

    def spread(center: str) -> Column:
        """An estimate of the standard deviation of normal values."""
        apart = F.abs(v - F.col(center))
        usual = F.percentile_approx(apart, 0.5, 10000)
        return F.when(usual > 0, 1.4826 * usual).otherwise(1.2533 * F.avg(apart))

    own_spread = joined.groupBy("entity_id").agg(spread("own_median").alias("own_spread"))
    peer_spread = joined.groupBy("yr", "qtr").agg(spread("peer_median").alias("peer_spread"))
    scored = joined.join(own_spread, "entity_id").join(peer_spread, ["yr", "qtr"])

    def score(center: str, spread: str) -> Column:
        return F.when(F.col(spread) > 0, (v - F.col(center)) / F.col(spread))

    own_score = score("own_median", "own_spread")
    peer_score = score("peer_median", "peer_spread")
    flagged = ((F.col("own_n") >= 3) & (F.abs(own_score) > threshold)) \
        | (F.abs(peer_score) > threshold)
    return scored.select("entity_id", "yr", "qtr", "total_expense",
                         own_score.alias("own_score"), peer_score.alias("peer_score"),
                         F.coalesce(flagged, F.lit(False)).alias("is_anomaly"))


def claims_ratio(ledger: DataFrame, expense_account: str = "411111",
                 revenue_account: str = "311111") -> DataFrame:
    """Hospital claims over premium revenue per operator and quarter.

    Accounts are compared exactly. A quarter with lines of one account only shows 0.00
    for the other; the ratio is null when revenue is zero.
    """
    def total(account: str) -> Column:
        moved = F.when(F.col("account_code") == account, F.col("closing") - F.col("opening"))
        return F.coalesce(F.sum(moved), F.lit(0)).cast(MOVEMENT_TYPE)

    ratio = F.when(F.col("revenue") != 0, F.col("expense").cast("double") / F.col("revenue").cast("double"))
    return (ledger.filter(F.col("account_code").isin(expense_account, revenue_account))
            .groupBy("entity_id", "yr", "qtr")
            .agg(total(expense_account).alias("expense"), total(revenue_account).alias("revenue"))
            .withColumn("ratio", ratio))


PROFILE_ATTRIBUTES = ["tax_id", "legal_name", "trade_name", "category", "city", "state"]


def operator_profile(operators: DataFrame, lines: DataFrame,
                     pattern: str = HOSPITAL_EXPENSE_PATTERN) -> DataFrame:
    """One row per operator: attributes, quarters reported, expense and last delivery.

    ``operators`` are cleaned registry rows; where an id repeats, each attribute is its
    smallest non-empty value. ``lines`` are typed ledger lines with ``landed_at``. An
    operator without lines has no quarters, 0.00 expense and no delivery. Lines are
    summed by operator and quarter first, so a busy operator costs few shuffled rows.
    """
    named = (operators.filter("entity_id <> ''").groupBy("entity_id")
             .agg(*[F.coalesce(F.min(F.nullif(F.col(c), F.lit(""))), F.lit("")).alias(c)
                    for c in PROFILE_ATTRIBUTES]))
    moved = F.when(_describes(pattern), F.col("closing") - F.col("opening"))
    activity = (lines.groupBy("entity_id", "yr", "qtr")
                .agg(F.sum(moved).alias("expense"), F.max("landed_at").alias("landed_at"))
                .groupBy("entity_id")
                .agg(F.count(F.lit(1)).alias("n_quarters"), F.sum("expense").alias("expense"),
                     F.max("landed_at").alias("last_delivery")))
    return (named.join(activity, "entity_id", "left")
            .select("entity_id", *PROFILE_ATTRIBUTES,
                    F.coalesce("n_quarters", F.lit(0)).cast("bigint").alias("n_quarters"),
                    F.coalesce("expense", F.lit(0)).cast(MOVEMENT_TYPE).alias("total_expense"),
                    "last_delivery"))


def filing_gaps(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarters that a registered operator owes but for which the ledger has no line of it.

    An operator owes every quarter present in the ledger that did not end before its
    registration. ``last_filed_yr`` and ``last_filed_qtr`` name its latest earlier quarter with a line.
    """
    quarter = quarter_index("yr", "qtr").alias("quarter")
    filed = ledger.select("entity_id", quarter).distinct()
    # One number per quarter of the ledger, a short list.
    present = sorted(r.quarter for r in filed.select("quarter").distinct().collect())
    first_owed = quarter_index(F.year("registered_on"), F.quarter("registered_on"))
    owed = (registry.select("entity_id", first_owed.alias("first_owed"),
                            F.explode(F.array(*map(F.lit, present)).cast("array<int>")).alias("quarter"))
            .where("quarter >= first_owed").select("entity_id", "quarter", F.lit(True).alias("owed")))
    before = Window.partitionBy("entity_id").orderBy("quarter").rowsBetween(Window.unboundedPreceding, -1)
    return (owed.join(filed.withColumn("filed", F.col("quarter")), ["entity_id", "quarter"], "full_outer")
            .withColumn("last", F.last("filed", ignorenulls=True).over(before))
            .where("owed AND filed IS NULL")
            .selectExpr("entity_id", "int(quarter div 4) AS yr", "int(quarter % 4 + 1) AS qtr",
                        "int(last div 4) AS last_filed_yr", "int(last % 4 + 1) AS last_filed_qtr"))
