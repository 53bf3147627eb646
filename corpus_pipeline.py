"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents kept so far and the folder of tables, and
returns the documents for the next stage; the last returns token ids. ``run`` writes
every stage's result as Parquet and reads it again, so a stage never repeats another's
work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm import byte_bpe, mixing, quality
from routewise.llm.line_dedup import WORD, dedup_lines
from routewise.llm.near_duplicates import near_duplicates
from routewise.llm.queries import DOMAIN_TARGETS, domain_labels
from routewise.llm.shared import TEXT_BATCH_BYTES, SharedTables


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules; take lines that a host repeats out of the rest.

    A null text has no words and is dropped; no documents give none.
    """
    return quality.clean_documents(docs, quality.judge_documents(docs, SharedTables(spark, "quality")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents that too few words for the quality rules are left of.

    A null text holds no passage and stays; no documents give none.
    """
    rest = dedup_lines(docs, SharedTables(spark, "line-dedup"))
    enough = F.regexp_count("text", F.lit(WORD)) >= quality.QualityLimits().min_words
    return rest.where((F.col("removed_lines") == 0) | enough).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each group that shares at least 80% of its shingles.

    A null or empty text is like no other and stays; no documents give none.
    """
    grouped = near_duplicates(docs, SharedTables(spark, "near-duplicates"), percent=80)
    return docs.join(grouped.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target shares of domains ask for.

    A null text adds nothing to any domain; no documents give none.
    """
    mixed = mixing.mix_documents(docs, domain_labels(spark, folder), DOMAIN_TARGETS, SharedTables(spark, "mix"))
    return mixing.take_mix(docs, mixed)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to. A null text has no ids."""
    ranks = byte_bpe.rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("text_sha256")
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("domain mix", mix_to_targets),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    tables = SharedTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.write(stage(spark, docs, folder), TEXT_BATCH_BYTES)
    return docs
