"""The operators over a folder of tables: ``documents``, ``embeddings`` and ``labels``.

Each function takes a session and the folder, and returns its result as a DataFrame.
Tokenizer files are found in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm import byte_bpe, license_scan, line_dedup, mixing, quality, secret_scan, sharding, token_files
from routewise.llm.embedding_duplicates import embedding_duplicates
from routewise.llm.fill_in_middle import fill_in_middle, restored_text
from routewise.llm.near_duplicates import near_duplicates
from routewise.llm.passage_dedup import dedup_passages
from routewise.llm.shared import SharedTables

#: Bytes of text in a shard, and the wanted shares of domains.
SHARD_BYTES = 64 << 20
DOMAIN_TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def domain_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents by domain: toxic, else good or poor by their quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", domain.alias("domain"))


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Rates at which documents enter a mix with the target shares of domains."""
    mixed = mixing.mix_documents(
        _documents(spark, folder), domain_labels(spark, folder), DOMAIN_TARGETS, SharedTables(spark, "mix")
    )
    return mixed.drop("row_key")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token-id files and describe each document as read back from them."""
    tables = SharedTables(spark, "token-files")
    tokenizer = token_files.tokenizer_text(_tokenizer("byte_bpe_50k.json"))
    manifest = token_files.write_token_files(_documents(spark, folder), tokenizer, f"{tables.root}/files", tables)
    return token_files.read_documents(manifest)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all texts; digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.rank_file(_tokenizer("byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(byte_bpe.decode_tokens(byte_bpe.encode_texts(_documents(spark, folder), ranks), ranks))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge_documents(_documents(spark, folder), SharedTables(spark, "quality"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with a model trained on the strings found in them."""
    docs = _documents(spark, folder)
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(docs))
    return secret_scan.span_digests(secret_scan.scan_secrets(docs, ratio))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(_documents(spark, folder), SharedTables(spark, "near-duplicates"))


def line_deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds too."""
    return line_dedup.dedup_lines(_documents(spark, folder), SharedTables(spark, "line-dedup"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embedding_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), SharedTables(spark, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none over 64 MB of text."""
    sharded = sharding.shard_documents(_documents(spark, folder), SHARD_BYTES, SharedTables(spark, "shards"))
    return sharded.select("doc_id", "source", "text_bytes", "shard", "shard_bytes")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notices each document holds."""
    return license_scan.scan_licenses(_documents(spark, folder))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    rest = dedup_passages(_documents(spark, folder), SharedTables(spark, "passages"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all texts, each taken apart again."""
    made = fill_in_middle(_documents(spark, folder))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
