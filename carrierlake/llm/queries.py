"""The operators applied to the stored tables ``documents`` and ``pages``.

Every function takes the session and the folder of the tables, works on whole
tables and returns one result row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.llm import bpe, classifier
from carrierlake.llm.decontamination import contaminated_passages
from carrierlake.llm.fill_in_middle import fill_in_middle, with_digests
from carrierlake.llm.licenses import scan_licenses
from carrierlake.llm.line_templates import drop_recurring_lines
from carrierlake.llm.main_text import extract_main_text
from carrierlake.llm.near_duplicates import near_duplicate_components
from carrierlake.llm.pseudonyms import pseudonymise_texts
from carrierlake.llm.quality_rules import score_quality
from carrierlake.llm.token_files import read_token_files, write_token_files
from carrierlake.llm.toxicity import learn, score_toxicity
from carrierlake.llm.whitening import whiten
from carrierlake.session import work_dir
from carrierlake.sources.tables import read_table


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 90 per cent or more."""
    return near_duplicate_components(read_table(spark, base_dir, "documents"), shingle=3, percent=90)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, base rules and the verdict of the rules' votes for every document."""
    return score_quality(read_table(spark, base_dir, "documents"))


def _tokenizer(name: str, folder: str | None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir))
    tokens = bpe.encode(read_table(spark, base_dir, "documents"), ranks)
    return bpe.decode(tokens, ranks).select(
        "doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Places and checksums of every document's ids, read back from the token files."""
    with open(_tokenizer("byte_bpe_50k.json", tokenizer_dir), "rb") as source:
        model = source.read()
    path = f"{work_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, base_dir, "documents"), model, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, learn(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned quality scores; a third of the documents is held out from training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return classifier.score(docs, classifier.train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pseudonyms(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    Without a ``key``, that of the environment variable PSEUDONYM_KEY is used, or else
    a new one that nobody keeps: values then link within this run only.
    """
    key = key or os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonymise_texts(read_table(spark, base_dir, "documents"), key)


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, base_dir, "documents")).select("doc_id", "text", "n_dropped")


def licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of documents and benchmark items of which the document holds a passage."""
    return contaminated_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def gap_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forms, cuts and digests of every document's fill-in-the-middle example."""
    return with_digests(fill_in_middle(read_table(spark, base_dir, "documents")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's values on the four strongest whitened components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
