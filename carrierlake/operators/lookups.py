"""What the public looks up: operators found by whole sessions, and corrections of mistyped tax ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.operators.search import MIN_TERM_LENGTH, TAX_PUNCTUATION, search_sessions, term_matches


def search_demand(log: DataFrame, operators: DataFrame) -> DataFrame:
    """(month, entity_id, n_sessions, n_terms): sessions whose last term matches that operator alone.

    ``operators`` is the cleaned registry. Terms match as in the tax-id search. Sessions are
    counted per month and term first, so a popular term is matched once.
    """
    month = F.trunc(F.to_date("last_ts"), "month")
    asked = (search_sessions(log).filter(F.length("final_term") >= MIN_TERM_LENGTH)
             .groupBy(month.alias("month"), F.col("final_term").alias("term"))
             .agg(F.count(F.lit(1)).alias("n")))
    found = (term_matches(asked.select("term").distinct(), operators.filter("entity_id <> ''"))
             .groupBy("term").agg(F.min("entity_id").alias("entity_id"), F.max("entity_id").alias("last_id"))
             .filter("entity_id = last_id"))
    return (asked.join(found, "term").groupBy("month", "entity_id")
            .agg(F.sum("n").alias("n_sessions"), F.count(F.lit(1)).alias("n_terms")))


def _one_slip_away(key: Column) -> Column:
    """The digit strings that differ from ``key`` in one digit or by a swap of two neighbours."""
    def around(i: Column, width: int, middle: Column) -> Column:
        return F.concat(F.substring(key, F.lit(1), i - 1), middle, F.substring(key, i + width, F.length(key)))

    digits = F.array(*[F.lit(str(d)) for d in range(10)])
    places = F.sequence(F.lit(1), F.length(key))
    replaced = F.flatten(F.transform(places, lambda i: F.transform(digits, lambda d: around(i, 1, d))))
    swapped = F.transform(places, lambda i: around(
        i, 2, F.concat(F.substring(key, i + 1, F.lit(1)), F.substring(key, i, F.lit(1)))))
    return F.filter(F.concat(replaced, swapped), lambda found: found != key)


def search_corrections(log: DataFrame, operators: DataFrame, k: int = 10) -> DataFrame:
    """(term, rank, entity_id, correction): operators for tax-id terms that match none as typed.

    A term of three or more digits, apart from punctuation, is corrected by one other digit or by
    swapping two neighbours. The first k operators whose tax id holds a correction are suggested, each
    with the smallest correction that it holds.

    Corrections are looked up in an index of all digit runs of the tax ids. An operator among a term's
    first k is also among the first k of each correction that it holds, so the index keeps k operators a run.
    """
    ids = (operators.filter("entity_id <> ''")
           .select("entity_id", F.translate("tax_id", TAX_PUNCTUATION, "").alias("tax_id")).distinct())
    length = F.length("tax_id")
    starts = (ids.filter(length >= MIN_TERM_LENGTH)
              .select("*", F.explode(F.sequence(F.lit(1), length - (MIN_TERM_LENGTH - 1))).alias("start")))
    runs = (starts.select("*", F.explode(F.sequence(F.lit(MIN_TERM_LENGTH), length - F.col("start") + 1)).alias("n"))
            .select(F.substring("tax_id", F.col("start"), F.col("n")).alias("run"), "entity_id").distinct())
    first = Window.partitionBy("run").orderBy("entity_id")
    index = (runs.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k)
             .groupBy("run").agg(F.collect_list("entity_id").alias("ids")))

    longest = ids.agg(F.max(length)).scalar()  # a longer term has no correction that a tax id holds
    keys = (log.select("term").distinct().withColumn("key", F.translate("term", TAX_PUNCTUATION + "/", ""))
            .filter(F.col("key").rlike(f"^[0-9]{{{MIN_TERM_LENGTH},}}\\z")).filter(F.length("key") <= longest))
    unknown = keys.select("key").distinct().join(index.select(F.col("run").alias("key")), "key", "left_anti")
    suggested = (unknown.select("key", F.explode(_one_slip_away(F.col("key"))).alias("run"))
                 .join(index, "run").select("key", "run", F.explode("ids").alias("entity_id"))
                 .groupBy("key", "entity_id").agg(F.min("run").alias("correction")))
    order = Window.partitionBy("key").orderBy("entity_id")
    top = suggested.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return keys.join(top, "key").select("term", "rank", "entity_id", "correction")
