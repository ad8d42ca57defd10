"""Structured Streaming jobs: link extraction, search counts and answers, and
archive ingest.

Every job reads its input as a file stream, keeps its progress and state in a
checkpoint folder and writes output that a replayed micro-batch overwrites
instead of duplicating (the file sink's own log, or one output folder per
batch id written by ``foreachBatch``). A job stopped at any point and started
again with the same checkpoint processes each input once.

Search requests can be logged twice and can arrive at any delay. The keys of all
requests are kept as a table beside the output, and a micro-batch drops those
that an earlier one held. Copies have the same ``ts``, so only the stored keys of the
batch's own time span are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carrierlake.functions.fields import LEDGER_ARCHIVE_PATTERN
from carrierlake.operators import ledger as L
from carrierlake.operators import links as K
from carrierlake.operators import registry as R
from carrierlake.operators import search as S
from carrierlake.plans import ledger_store
from carrierlake.session import ship_package, stored, work_dir
from carrierlake.sources.archives import csv_records, zip_expand
from carrierlake.sources.tables import read_table

WINDOW = "10 minutes"
# A micro-batch takes as many waiting files as fit in this, and one at least.
BATCH_BYTES = 256 << 20


def table_stream(spark: SparkSession, folder: str, name: str | None = None,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files in ``folder``, or those of its table ``<name>.parquet`` (one file or
    a folder of part files), read as a stream, oldest file first, about ``batch_bytes``
    per micro-batch. So the number of batches follows the data, not how many files hold it."""
    pattern = "*.parquet"
    table = read_table(spark, folder, name) if name else spark.read.parquet(folder)
    if name and [f for f in table.inputFiles() if f.endswith(f"/{name}.parquet")]:
        pattern = f"{name}.parquet"  # a stream reads folders only, so one file is picked by its name
    elif name:
        folder = f"{folder.rstrip('/')}/{name}.parquet"
    return (spark.readStream.schema(table.schema).option("pathGlobFilter", pattern)
            .option("maxBytesPerTrigger", batch_bytes).option("latestFirst", "false")
            .parquet(folder))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def page_links_stream(pages: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Resolved PDF links of pages as they arrive, appended to a Parquet
    folder by the exactly-once file sink."""
    links = K.resolve_links(K.link_filter(K.html_links(pages)))
    _run(links.select("page_id", "pos", "abs_url", "file_name").writeStream
         .format("parquet").option("path", output).outputMode("append"), checkpoint)
    return pages.sparkSession.read.parquet(output)


REQUEST_KEY = ["request_id", "ts"]


def new_requests(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The requests of a micro-batch that no earlier one held, each once.

    The batch's keys are stored in ``seen`` first, so a replay of the batch
    overwrites them and compares with the same earlier batches again."""
    batch = batch.dropDuplicates(REQUEST_KEY)
    keys = batch.select(*REQUEST_KEY)
    keys.write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
    spark = batch.sparkSession
    first, last = spark.read.schema(keys.schema).parquet(f"{seen}/batch_id={batch_id}") \
        .agg(F.min("ts"), F.max("ts")).first()
    earlier = (spark.read.schema(StructType([*keys.schema, StructField("batch_id", LongType())])).parquet(seen)
               .filter((F.col("batch_id") < batch_id) & F.col("ts").between(F.lit(first), F.lit(last))))
    # Keys of many requests are shuffled; a broadcast would send them through the driver in every batch.
    return batch.join(earlier.select(*REQUEST_KEY).hint("merge"), REQUEST_KEY, "left_anti")


def _batch_folder_writer(output: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept as a job may use them several times, which would look for copies as often.
        requests = new_requests(batch, batch_id, f"{output}/seen").persist()
        try:
            build(requests).write.mode("overwrite").parquet(f"{output}/rows/batch_id={batch_id}")
        finally:
            requests.unpersist()
    return write


def search_counts_stream(log: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Requests per 10-minute window and client (late requests counted in the
    window of their ts), with distinct sessions."""
    requests = log.select("request_id", "ts", "session_id", "client")

    def per_batch(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("ts", WINDOW).start.alias("window_start"),
                              "client", "session_id")
                .agg(F.count(F.lit(1)).alias("n")))

    _run(requests.writeStream.foreachBatch(_batch_folder_writer(output, per_batch)), checkpoint)
    parts = log.sparkSession.read.parquet(f"{output}/rows")
    return (parts.groupBy("window_start", "client", "session_id").agg(F.sum("n").alias("n"))
            .groupBy("window_start", "client")
            .agg(F.sum("n").cast("bigint").alias("n_requests"),
                 F.count(F.lit(1)).alias("n_sessions")))


def search_answers_stream(log: DataFrame, registry: DataFrame, output: str,
                          checkpoint: str, k: int = 10) -> DataFrame:
    """(request_id, rank, entity_id) for every request as it arrives, once."""
    requests = log.select("request_id", "ts", "term")
    registry = stored(registry.select("entity_id", "tax_id"), "searched-registry")  # cleaned once for all batches

    def per_batch(batch: DataFrame) -> DataFrame:
        hits = S.batch_search(batch.select("term"), registry, k)
        return batch.select("request_id", "term").join(hits, "term") \
            .select("request_id", "rank", "entity_id")

    _run(requests.writeStream.foreachBatch(_batch_folder_writer(output, per_batch)), checkpoint)
    return log.sparkSession.read.parquet(f"{output}/rows").select("request_id", "rank", "entity_id")


def archive_ingest_stream(archives: DataFrame, registered: DataFrame, warehouse: str,
                          checkpoint: str) -> DataFrame:
    """Ledger archives loaded into the stored ledger as they land.

    Each micro-batch records its unreadable archives and loads the CSV lines of the others.
    The stored ledger skips deliveries that it has, so a replayed batch adds nothing."""
    spark = archives.sparkSession
    ship_package(spark)
    root = warehouse.rstrip("/")
    ledger_store.register_operators(registered, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn("archive", F.regexp_extract("path", r"([^/]*)$", 1))
        usable = named.filter(F.col("archive").rlike(LEDGER_ARCHIVE_PATTERN))
        members = zip_expand(usable, ["modified_at"])
        members.filter(F.col("error").isNotNull()).select("path", "error") \
            .write.mode("overwrite").parquet(f"{root}/archive_errors/batch_id={batch_id}")
        landed = (csv_records(members, ["modified_at"])
                  .select(F.col("member").alias("file_name"), "line_no", F.col("modified_at").alias("landed_at"),
                          *L.RAW_FIELDS, "extra_field"))
        ledger_store.load_deliveries(landed, root)

    _run(archives.writeStream.foreachBatch(per_batch), checkpoint)
    return ledger_store.read_ledger(spark, root)


def page_stream_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal pages read as a stream; resolved PDF links of every page."""
    run = work_dir(spark, "page_stream_links")
    return page_links_stream(table_stream(spark, base_dir, "portal_pages"),
                             f"{run}/links", f"{run}/checkpoint")


def search_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_dir(spark, "search_stream_counts")
    return search_counts_stream(table_stream(spark, base_dir, "search_log"),
                                f"{run}/counts", f"{run}/checkpoint")


def search_stream_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_dir(spark, "search_stream_answers")
    registry = R.stored_registry(read_table(spark, base_dir, "carrier_registry"))
    return search_answers_stream(table_stream(spark, base_dir, "search_log"), registry,
                                 f"{run}/answers", f"{run}/checkpoint")


def ledger_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = work_dir(spark, "ledger_stream_ingest")
    registered = R.registry_ids(read_table(spark, base_dir, "carrier_registry"))
    return archive_ingest_stream(table_stream(spark, base_dir, "ledger_archives"), registered,
                                 f"{run}/warehouse", f"{run}/checkpoint")
