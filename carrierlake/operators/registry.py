"""The operator registry: cleaning, validation and history.

The registry is published as snapshots (``snapshot_date``); the stored registry
is the cleaned newest snapshot with a unique ``entity_id``. The registry has one
row per health-plan operator, so it is small next to the ledger; joins against
it are still left to the optimizer, which broadcasts it only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.fields import parse_date
from carrierlake.functions.taxid import tax_id_status
from carrierlake.functions.text import clean_field, clean_text

# Stored registry columns in order, with their declared maximum lengths.
REGISTRY_LIMITS = {
    "entity_id": 255, "tax_id": 14, "legal_name": 255, "trade_name": 255,
    "category": 100, "street": 255, "street_number": 100, "address_extra": 100,
    "district": 100, "city": 100, "state": 2, "postal_code": 8, "area_code": 4,
    "phone": 100, "fax": 20, "email": 255, "representative": 255,
    "representative_role": 100, "sales_region": 100, "registered_on": 255,
}
REGISTRY_COLUMNS = list(REGISTRY_LIMITS)
ATTRIBUTE_COLUMNS = REGISTRY_COLUMNS[1:]


class RegistryViolation(ValueError):
    """The registry snapshot breaks a key, length or date rule."""


def sanitize_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Clean every string cell (or the given columns): null to '', accents
    folded, disallowed characters deleted. Other columns pass unchanged."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select([clean_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def newest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the newest snapshot; the maximum is an uncorrelated scalar
    subquery, planned once."""
    newest = raw.agg(F.max("snapshot_date")).scalar()
    return raw.filter(F.col("snapshot_date") == newest)


def snapshot_rows(raw: DataFrame, snapshot_date=None) -> DataFrame:
    if snapshot_date is None:
        return newest_snapshot(raw)
    return raw.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def cleaned_registry(raw: DataFrame) -> DataFrame:
    """All snapshots with every field cleaned as the load does (missing tokens
    to '', accents folded, whitelist); registered_on stays text."""
    return raw.select(*[clean_field(c).alias(c) for c in REGISTRY_COLUMNS], "snapshot_date")


def registry_ids(raw: DataFrame) -> DataFrame:
    """Distinct cleaned entity_id values of the newest snapshot."""
    return (newest_snapshot(raw).select(clean_field("entity_id").alias("entity_id"))
            .distinct())


def registry_violations(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """(rule, entity_id, n) for every violation in one cleaned snapshot: empty or repeated
    keys, over-long values and bad registration dates. With ``by`` (such as
    ``snapshot_date``), each group of rows is a snapshot of its own."""
    by = by or []
    keys = (clean.groupBy(*by, "entity_id").agg(F.count(F.lit(1)).alias("n"))
            .filter((F.col("entity_id") == "") | (F.col("n") > 1))
            .select(*by, F.lit("key").alias("rule"), "entity_id", "n"))
    too_long = [F.when(F.length(c) > lim, F.lit(f"length:{c}"))
                for c, lim in REGISTRY_LIMITS.items()]
    bad_date = F.when(parse_date("registered_on").isNull(), F.lit("date:registered_on"))
    rows = (clean.select(*by, "entity_id", F.explode(F.array_compact(F.array(*too_long, bad_date)))
                         .alias("rule"))
            .groupBy(*by, "rule", "entity_id").agg(F.count(F.lit(1)).alias("n")))
    return keys.unionByName(rows)


def typed_registry(clean: DataFrame) -> DataFrame:
    """Stored layout: cleaned text, registered_on as a date."""
    return clean.select(*[parse_date(c).alias(c) if c == "registered_on" else F.col(c)
                          for c in REGISTRY_COLUMNS])


def stored_registry(raw: DataFrame, snapshot_date=None) -> DataFrame:
    """The registry as the load stores it, without running the validation
    (use :func:`carrierlake.plans.loading.registry_load` to validate and store)."""
    return typed_registry(cleaned_registry(snapshot_rows(raw, snapshot_date)))


def key_violations(raw: DataFrame) -> DataFrame:
    """Per snapshot, cleaned keys that are empty or held by two or more rows."""
    keyed = raw.select("snapshot_date", clean_field("entity_id").alias("entity_id"))
    return (keyed.groupBy("snapshot_date", "entity_id").agg(F.count(F.lit(1)).alias("n"))
            .filter((F.col("entity_id") == "") | (F.col("n") > 1)))


def duplicate_names(registry: DataFrame) -> DataFrame:
    """Lower-cased legal names shared by several operators; such operators
    merge in the name rankings."""
    return (registry.groupBy(F.lower("legal_name").alias("name_key"))
            .agg(F.min("legal_name").alias("legal_name"),
                 F.count_distinct("entity_id").alias("n_operators"),
                 F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
            .filter(F.col("n_operators") >= 2))


def tax_id_validation(registry: DataFrame) -> DataFrame:
    """Presence, form and check digits of each operator's tax id, with the
    number of operators sharing it."""
    sharing = (registry.filter(F.col("tax_id") != "").groupBy("tax_id")
               .agg(F.count_distinct("entity_id").alias("n_sharing")))
    return (registry.select("entity_id", "tax_id")
            .join(sharing, "tax_id", "left")
            .select("entity_id", "tax_id", tax_id_status("tax_id").alias("status"),
                    F.coalesce("n_sharing", F.lit(0)).cast("bigint").alias("n_sharing")))


def consistent_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, conflicts): per snapshot one cleaned row per operator, identical
    repeats collapsed; operators with differing rows in a snapshot are left out
    of ``rows`` and listed in ``conflicts``."""
    clean = cleaned_registry(raw).distinct()
    counted = clean.withColumn(
        "n_versions", F.count(F.lit(1)).over(Window.partitionBy("snapshot_date", "entity_id")))
    rows = counted.filter(F.col("n_versions") == 1).drop("n_versions")
    conflicts = (counted.filter(F.col("n_versions") > 1)
                 .select("snapshot_date", "entity_id", "n_versions").distinct())
    return rows, conflicts


def _attributes(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in ATTRIBUTE_COLUMNS])


def registry_changes(raw: DataFrame) -> DataFrame:
    """Operators added, removed or changed between consecutive snapshots, with
    the changed attribute names in registry column order."""
    rows, _ = consistent_snapshots(raw)
    dates = raw.select("snapshot_date").distinct()
    order = Window.orderBy("snapshot_date")
    pairs = (dates.withColumn("prev_date", F.lag("snapshot_date").over(order))
             .filter(F.col("prev_date").isNotNull()))
    cur = rows.select("snapshot_date", "entity_id", _attributes().alias("cur"))
    prev = (rows.join(pairs.withColumnRenamed("snapshot_date", "next_date")
                      .withColumnRenamed("prev_date", "snapshot_date"), "snapshot_date")
            .select(F.col("next_date").alias("snapshot_date"), "entity_id",
                    _attributes().alias("prev")))
    cur = cur.join(pairs.select("snapshot_date"), "snapshot_date", "left_semi")
    both = cur.join(prev, ["snapshot_date", "entity_id"], "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"cur.{c}").eqNullSafe(F.col(f"prev.{c}")), F.lit(c))
        for c in ATTRIBUTE_COLUMNS]))
    change = (F.when(F.col("prev").isNull(), "added")
              .when(F.col("cur").isNull(), "removed")
              .when(F.size(changed) > 0, "changed"))
    return (both.select("snapshot_date", "entity_id", change.alias("change"),
                        F.when(F.col("prev").isNotNull() & F.col("cur").isNotNull(), changed)
                        .otherwise(F.array().cast("array<string>")).alias("changed_columns"))
            .filter(F.col("change").isNotNull()))


def registry_history(raw: DataFrame) -> DataFrame:
    """One version row per operator and stretch of snapshots during which its
    cleaned attributes stayed the same (valid_from inclusive, valid_to the
    first snapshot where it was absent or changed)."""
    rows, _ = consistent_snapshots(raw)
    dates = raw.select("snapshot_date").distinct()
    seq = dates.withColumn("snap_no", F.row_number().over(Window.orderBy("snapshot_date")))
    seq_next = seq.select(F.col("snap_no").alias("prev_no"),
                          F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
                          .alias("next_date"))
    hashed = (rows.join(seq, "snapshot_date")
              .withColumn("attrs", _attributes()))
    w = Window.partitionBy("entity_id").orderBy("snap_no")
    marked = (hashed
              .withColumn("prev_no", F.lag("snap_no").over(w))
              .withColumn("prev_attrs", F.lag("attrs").over(w))
              .withColumn("starts", F.col("prev_no").isNull()
                          | (F.col("prev_no") != F.col("snap_no") - 1)
                          | ~F.col("prev_attrs").eqNullSafe(F.col("attrs")))
              .withColumn("version", F.sum(F.col("starts").cast("int")).over(w)))
    versions = (marked.groupBy("entity_id", "version")
                .agg(F.min("snapshot_date").alias("valid_from"),
                     F.max("snap_no").alias("prev_no"),
                     F.min_by("attrs", "snap_no").alias("attrs")))
    return (versions.join(seq_next, "prev_no", "left")
            .select("entity_id", "valid_from", F.col("next_date").alias("valid_to"),
                    F.col("next_date").isNull().alias("is_current"),
                    F.col("attrs.legal_name").alias("legal_name"),
                    F.col("attrs.tax_id").alias("tax_id"),
                    F.col("attrs.city").alias("city"),
                    F.col("attrs.phone").alias("phone")))


def company_groups(raw: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected components of operators linked by a shared tax-id root (first
    8 digits of a 14-digit tax id) or a shared lower-cased legal name, in any
    snapshot. Each operator is linked to its keys, never to every other
    operator with that key, so a key shared by a third of all operators costs
    one row per operator. Labels (smallest entity_id) propagate through keys;
    after each propagation every operator also takes its label's label
    (pointer jumping), so a long chain of links collapses in a logarithmic
    number of rounds instead of one round per link. Rounds stop when no label
    changes; each round checkpoints its labels."""
    from carrierlake.session import checkpoint_root
    checkpoint_root(raw.sparkSession)
    clean = raw.select(clean_field("entity_id").alias("entity_id"),
                       clean_field("tax_id").alias("tax_id"),
                       F.lower(clean_field("legal_name")).alias("name_key"))
    clean = clean.filter(F.col("entity_id") != "")
    root = F.when(F.col("tax_id").rlike("^[0-9]{14}$"),
                  F.concat(F.lit("t:"), F.substring("tax_id", 1, 8)))
    name = F.when(F.col("name_key") != "", F.concat(F.lit("n:"), F.col("name_key")))
    edges = (clean.select("entity_id", F.explode(F.array_compact(F.array(root, name))).alias("key"))
             .distinct().checkpoint())
    labels = clean.select("entity_id").distinct().withColumn("label", F.col("entity_id")) \
        .checkpoint()
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        key_label = (edges.join(labels, "entity_id")
                     .groupBy("key").agg(F.min("label").alias("key_label")))
        proposed = (edges.join(key_label, "key").groupBy("entity_id")
                    .agg(F.min("key_label").alias("proposed")))
        stepped = (labels.join(proposed, "entity_id", "left")
                   .select("entity_id", F.least("label", F.coalesce("proposed", "label"))
                           .alias("label"), F.col("label").alias("before")))
        parent = stepped.select(F.col("entity_id").alias("label"),
                                F.col("label").alias("parent_label"))
        updated = (stepped.join(parent, "label", "left")
                   .select("entity_id",
                           F.least("label", F.coalesce("parent_label", "label")).alias("label"),
                           "before")
                   .checkpoint())
        labels = updated.select("entity_id", "label")
        if updated.filter(F.col("label") < F.col("before")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("entity_id", F.col("label").alias("group_id"), "group_size"))
