"""Tax-id search over the stored registry and analysis of the search log.

A search matches operators whose tax id contains the term as SQL LIKE ignoring
case (``%`` and ``_`` in the term stay wildcards, a backslash is literal) and
returns the first k by entity_id.

Answering a whole table of terms is a theta join. Instead of comparing every
term with every operator, terms are joined to operators through an index of runs
of up to 3 characters: each term picks the rarest of its longest literal runs, the
equi-join on that run yields candidates, and LIKE verifies them exactly. A term of
wildcards alone uses the empty run, which every operator has. Per-term top-k runs
as a window limit, which Spark applies partially before the shuffle.

The directory search matches names, cities and tax ids without wildcards through an
index of the same kind. Texts that many operators share are indexed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierlake.functions.fields import contains_term, contains_term_col
from carrierlake.functions.taxid import mask_tax_id
from carrierlake.functions.text import clean_field

MIN_TERM_LENGTH = 3
GRAM = 3
CARD_FIELDS = ["entity_id", "legal_name", "tax_id", "location"]


def registry_search(registry: DataFrame, term: str, k: int = 10) -> DataFrame:
    """Up to k operators whose tax id contains ``term``, by entity_id."""
    from carrierlake.operators.reports import number_top
    hits = registry.filter(F.col("tax_id").ilike(contains_term(term)))
    top = hits.orderBy("entity_id").limit(k)
    return number_top(top, [("entity_id", False)],
                      ["entity_id", "tax_id", "legal_name", "city", "state"])


def _runs(text: Column, n: int) -> Column:
    """The distinct substrings of ``n`` characters."""
    last = F.length(text) - (n - 1)
    return F.when(last >= 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: text.substr(i, F.lit(n))))
    ).otherwise(F.array().cast("array<string>"))


def _literal_runs(pattern: Column) -> Column:
    """The longest runs (3 to 0 characters) of a LIKE pattern that hold no wildcard."""
    found = F.array(F.lit(""))
    for n in range(1, GRAM + 1):
        literal = F.filter(_runs(pattern, n), lambda run: ~run.rlike("[%_]"))
        found = F.when(F.size(literal) > 0, literal).otherwise(found)
    return found


def _rarest(needles: DataFrame, key: list[str], frequency: DataFrame) -> DataFrame:
    """``key`` and ``gram`` of each needle: the rarest of its grams; those that no text has go out."""
    return (needles.join(frequency, [c for c in frequency.columns if c != "df"], "left")
            .groupBy(*key).agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), "gram")).alias("gram"),
                               F.min(F.coalesce("df", F.lit(0))).alias("df"))
            .filter("df > 0").drop("df"))


def term_matches(terms: DataFrame, registry: DataFrame) -> DataFrame:
    """(term, entity_id) for every term and every operator it matches.

    ``terms`` has one column ``term`` with distinct values.
    """
    reg = registry.select("entity_id", F.lower("tax_id").alias("tax_key"), "tax_id")
    runs = F.concat(F.array(F.lit("")), *(_runs(F.col("tax_key"), n) for n in range(1, GRAM + 1)))
    postings = reg.select(F.explode(runs).alias("gram"), "entity_id", "tax_id")
    frequency = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    grams = terms.select("term", F.explode(_literal_runs(F.lower("term"))).alias("gram"))
    # LIKE compiles its pattern anew for every pair of term and operator, so only terms with wildcards use it.
    wild = F.contains("term", F.lit("%")) | F.contains("term", F.lit("_"))
    matches = (F.when(wild, F.ilike("tax_id", contains_term_col(F.col("term"))))
               .otherwise(F.contains(F.lower("tax_id"), F.lower("term"))))
    return (_rarest(grams, ["term"], frequency).join(postings, "gram")
            .filter(matches)
            .select("term", "entity_id").distinct())


TAX_ID, NAME, CITY = range(3)
TAX_PUNCTUATION = ".- "


def directory_search(terms: DataFrame, operators: DataFrame, k: int = 10) -> DataFrame:
    """(term, rank, entity_id, matched_on): for every distinct term, the first k operators by
    entity_id whose tax id, name or city contains it.

    ``operators`` is the cleaned registry. Terms are cleaned in the same way; letter case, accents, edge
    spaces and the punctuation of tax ids don't matter, and there are no wildcards. Terms of fewer
    than three characters give no rows. ``matched_on`` is the first of ``tax_id``, ``name`` and ``city`` that matches.
    """
    def bare(text: str | Column) -> Column:
        return F.translate(text, TAX_PUNCTUATION, "")

    def texts(tax_id: Column, name: Column, city: Column) -> Column:
        return F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), text.alias("text"))
                                   for kind, text in ((TAX_ID, tax_id), (NAME, name), (CITY, city)))))

    # Of operators with the same text, only the first k can be among a term's first k.
    held = (operators.filter("entity_id <> ''")
            .select("entity_id", texts(bare("tax_id"), F.lower("legal_name"), F.lower("city")).alias("t"))
            .select("t.*", "entity_id").distinct())
    first = Window.partitionBy("kind", "text").orderBy("entity_id")
    held = held.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k)
    held = held.groupBy("kind", "text").agg(F.collect_list("entity_id").alias("ids"))
    postings = held.select("kind", F.explode(_runs(F.col("text"), GRAM)).alias("gram"), "text", "ids")
    frequency = postings.groupBy("kind", "gram").agg(F.count(F.lit(1)).alias("df"))

    keys = (terms.select("term").distinct().select("term", F.trim(F.lower(clean_field("term"))).alias("key"))
            .filter(F.length("key") >= MIN_TERM_LENGTH))
    digits = F.when(bare("key").rlike("^[0-9]{3,}$"), bare("key"))
    needles = (keys.select("key").distinct().select("key", texts(digits, F.col("key"), F.col("key")).alias("t"))
               .select("key", "t.kind", F.col("t.text").alias("needle")).filter("needle IS NOT NULL"))
    grams = needles.select("key", "kind", "needle", F.explode(_runs(F.col("needle"), GRAM)).alias("gram"))
    hits = (_rarest(grams, ["key", "kind", "needle"], frequency).join(postings, ["kind", "gram"])
            .filter(F.contains("text", "needle"))
            .select("key", "kind", F.explode("ids").alias("entity_id"))
            .groupBy("key", "entity_id").agg(F.min("kind").alias("kind")))
    order = Window.partitionBy("key").orderBy("entity_id")
    top = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = F.when(F.col("kind") == TAX_ID, "tax_id").when(F.col("kind") == NAME, "name").otherwise("city")
    return keys.join(top, "key").select("term", "rank", "entity_id", names.alias("matched_on"))


def batch_search(terms: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """(term, rank, entity_id): up to k hits per distinct term of at least
    three characters."""
    distinct = (terms.select("term").filter(F.length("term") >= MIN_TERM_LENGTH).distinct())
    matches = term_matches(distinct, registry)
    w = Window.partitionBy("term").orderBy("entity_id")
    return (matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("term", "rank", "entity_id"))


def result_cards(registry: DataFrame) -> DataFrame:
    """Display fields: masked tax id and 'city/state'."""
    return registry.select("entity_id", "legal_name",
                           mask_tax_id("tax_id").alias("tax_id_masked"),
                           F.concat_ws("/", "city", "state").alias("location"))


def json_records(registry: DataFrame) -> DataFrame:
    """(entity_id, json): every column of a row as one JSON object, nulls kept."""
    body = F.to_json(F.struct(*[F.col(c) for c in registry.columns]),
                     {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return registry.select("entity_id", body.alias("json"))


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request_id (a request logged twice is one request). A
    request logged twice gives identical rows, so a whole-row distinct (hash
    aggregate, combined map-side) is the same as one row per request_id."""
    return log.distinct()


def search_service(log: DataFrame, registry: DataFrame, k: int = 10) -> DataFrame:
    """Every distinct request answered with up to k result cards as JSON."""
    requests = distinct_requests(log).select("request_id", "term")
    hits = batch_search(requests, registry, k)
    cards = result_cards(registry).select(
        "entity_id", "legal_name", F.col("tax_id_masked").alias("tax_id"), "location")
    per_term = (hits.join(cards, "entity_id")
                .groupBy("term")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "rank", "entity_id", "legal_name", "tax_id", "location"))).alias("hits")))
    joined = requests.join(per_term, "term", "left")
    hits_col = F.coalesce("hits", F.array().cast(per_term.schema["hits"].dataType))
    card_list = F.transform(hits_col, lambda h: F.struct(*[h[c].alias(c) for c in CARD_FIELDS]))
    return joined.select(
        "request_id", "term",
        (F.length("term") < MIN_TERM_LENGTH).alias("skipped"),
        F.size(hits_col).cast("int").alias("n_hits"),
        F.transform(hits_col, lambda h: h["entity_id"]).alias("hit_ids"),
        F.to_json(card_list).alias("response"))


def search_hit_rate(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Per UTC day and client: requests, searched requests and zero-hit ones."""
    requests = distinct_requests(log).select("request_id", "ts", "client", "term")
    searched = requests.select("term").filter(F.length("term") >= MIN_TERM_LENGTH).distinct()
    found = term_matches(searched, registry).select("term").distinct() \
        .withColumn("found", F.lit(True))
    flagged = requests.join(found, "term", "left")
    is_searched = F.length("term") >= MIN_TERM_LENGTH
    agg = (flagged.groupBy(F.to_date("ts").alias("day"), "client")
           .agg(F.count(F.lit(1)).alias("n_requests"),
                F.count_if(is_searched).alias("n_searched"),
                F.count_if(is_searched & F.col("found").isNull()).alias("n_zero_hit")))
    rate = F.when(F.col("n_searched") > 0,
                  F.col("n_zero_hit").cast("double") / F.col("n_searched").cast("double"))
    return agg.withColumn("zero_hit_rate", rate)


def popular_terms(log: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's k most requested terms."""
    counts = (distinct_requests(log)
              .groupBy(F.to_date("ts").alias("day"), "term")
              .agg(F.count(F.lit(1)).alias("n_requests")))
    w = Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", "rank", "term", "n_requests"))


def search_sessions(log: DataFrame) -> DataFrame:
    """Per session: requests, first and last ts, and the last term typed."""
    order = F.struct("ts", "request_id")
    return (distinct_requests(log).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max_by("term", order).alias("final_term"),
                 F.max_by("client", order).alias("client")))


BURST_BUCKET_SECONDS = 3600


def typing_bursts(log: DataFrame, gap_seconds: int = 2,
                  bucket_seconds: int = BURST_BUCKET_SECONDS) -> DataFrame:
    """Per-keystroke requests collapsed into bursts: a request continues the
    burst when the session's previous request is at most ``gap_seconds``
    earlier and its term is a prefix of this term.

    The ordered scan is split by (session, time bucket), so a session with a
    huge number of requests spreads over many tasks. Only the bucket edges
    travel between buckets: each bucket's last request (the predecessor of the
    next bucket's first) and its last burst start (carried into buckets that
    continue a burst) come from a small per-bucket table, ordered per session
    by a window over buckets."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("ts"))
    order = F.struct("ts", "request_id")
    req = (distinct_requests(log).select("session_id", "request_id", "ts", "term")
           .withColumn("bucket", F.floor(micros / (bucket_seconds * 1_000_000))))
    in_bucket = Window.partitionBy("session_id", "bucket").orderBy("ts", "request_id")

    def continues(prev_ts, prev_term):
        return (prev_ts.isNotNull()
                & (F.timestamp_diff("MICROSECOND", prev_ts, F.col("ts")) <= gap_seconds * 1_000_000)
                & F.startswith(F.col("term"), prev_term))

    # Predecessor of each bucket's first request: the previous bucket's last.
    edges = req.groupBy("session_id", "bucket").agg(
        F.max_by(F.struct("ts", "term"), order).alias("last"))
    by_bucket = Window.partitionBy("session_id").orderBy("bucket")
    edges = edges.withColumn("before", F.lag("last").over(by_bucket)).select(
        "session_id", "bucket", "before")
    marked = (req.join(edges, ["session_id", "bucket"])
              .withColumn("prev_ts", F.coalesce(F.lag("ts").over(in_bucket), F.col("before.ts")))
              .withColumn("prev_term", F.coalesce(F.lag("term").over(in_bucket),
                                                  F.col("before.term")))
              .withColumn("starts", ~F.coalesce(continues(F.col("prev_ts"), F.col("prev_term")),
                                                F.lit(False))))
    start_key = F.when(F.col("starts"), order)
    marked = marked.withColumn("local_start", F.last(start_key, ignorenulls=True).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Start carried into a bucket whose first requests continue a burst.
    last_starts = (marked.groupBy("session_id", "bucket")
                   .agg(F.max(start_key).alias("bucket_start")))
    carried = last_starts.withColumn("carried", F.last("bucket_start", ignorenulls=True).over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1))).select(
        "session_id", "bucket", "carried")
    keyed = (marked.join(carried, ["session_id", "bucket"])
             .withColumn("burst", F.coalesce("local_start", "carried")))
    return (keyed.groupBy("session_id", "burst")
            .agg(F.min_by("ts", order).alias("burst_start"),
                 F.max_by("term", order).alias("final_term"),
                 F.count(F.lit(1)).alias("n_requests"))
            .select("session_id", "burst_start", "final_term", "n_requests"))


def approx_distinct_terms(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct terms (relative
    standard deviation ``rsd``)."""
    return (log.groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms")))


def heavy_terms(log: DataFrame, phi: float = 0.001) -> DataFrame:
    """Terms requested by at least ``phi`` of all distinct requests, with their
    counts. Counts are combined per partition before the shuffle, so a hot
    term costs one row per map task; the counts reported are exact, which is
    within any error bound. The per-term counts are checkpointed, so the total
    comes from them and the log is deduplicated once."""
    from carrierlake.session import checkpoint_root
    checkpoint_root(log.sparkSession)
    counts = (distinct_requests(log).groupBy("term")
              .agg(F.count(F.lit(1)).alias("est_count")).checkpoint())
    total = counts.agg(F.sum("est_count")).scalar()
    return counts.filter(F.col("est_count") >= total * F.lit(phi))
