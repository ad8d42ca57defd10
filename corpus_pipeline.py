"""Preparation of the documents for training, from raw rows to token ids.

``STAGES`` names the steps in their order. Each takes the session, the documents that
the step before kept and the folder of the tables, and returns the documents that it
keeps; the last returns their token ids. ``run`` applies them to the stored documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierlake.llm import bpe
from carrierlake.llm.decontamination import drop_contaminated
from carrierlake.llm.line_templates import drop_recurring_lines
from carrierlake.llm.near_duplicates import drop_near_duplicates
from carrierlake.llm.quality_rules import drop_poor_quality
from carrierlake.llm.stored import store
from carrierlake.sources.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the base rules and the rules' votes accept."""
    return drop_poor_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without lines that recur across documents; ``n_chars`` follows the text."""
    n_chars = F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)
    return drop_recurring_lines(docs).withColumn("n_chars", n_chars).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them to the text's bytes."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    # Stored in between, so that a task never needs one Python worker to encode and another to decode.
    return bpe.decode(store(bpe.encode(docs, ranks), "token-ids"), ranks).select(
        "doc_id", "n_tokens", "token_ids", F.sha2("text_bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", quality),
    ("recurring lines", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("token ids", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each is written before the next begins."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
