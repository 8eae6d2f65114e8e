"""The operators applied to whole tables of a data folder.

Every job takes ``(spark, root)``, where ``root`` holds ``documents.parquet`` and
``embeddings.parquet``, and returns one row per document or result. Tokenizer
files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm import (
    bpe,
    infill,
    language_model,
    lines,
    mixture,
    near_duplicates,
    quality,
    repeats,
    secrets,
    sharding,
    vector_search,
    whitening,
)
from recspark.plans.workspace import output_root, shared_dir
from recspark.sources.tables import input_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(input_path(root, "documents"))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 24 equal shards, and its shard if a 25th joined."""
    placed = sharding.shard_documents(_documents(spark, root), [1.0] * 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    taken = mixture.mix_sources(_documents(spark, root))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "mix_shard")


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and the spans as text.

    The ledger belongs to the input folder, so a later run over the same folder
    scans only contents that are new.
    """
    found = secrets.scan_documents(_documents(spark, root), output_root(spark, root, "secret-ledger"))
    listed = F.array_join(
        F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, listed.alias("spans")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of BPE tokens of every text, with checksums of the ids and of the decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_documents(_documents(spark, root), tokenizer)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    documents = _documents(spark, root)
    labels = spark.read.parquet(input_path(root, "labels"))
    model = quality.fit_quality_model(documents, quality.trusted_documents(labels))
    return quality.score_documents(documents, model).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", "score"
    )


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many an earlier document holds too, and a checksum of the rest."""
    shared_dir(spark)
    kept = lines.drop_repeated_lines(_documents(spark, root).select("doc_id", "text"), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Five best other vectors by integer inner product for every fiftieth vector."""
    vectors = spark.read.parquet(input_path(root, "embeddings")).where(vector_search.usable(F.col("embedding")))
    rows = vectors.select("vec_id", vector_search.scaled(F.col("embedding")).alias("embedding"))
    return vector_search.nearest(rows, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document by 85 % equal three-word shingles; the first of a group is kept."""
    shared_dir(spark)
    groups = near_duplicates.near_duplicate_groups(_documents(spark, root), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every text under a model trained on six sevenths of the documents."""
    shared_dir(spark)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_documents(_documents(spark, root), held_out)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document inside 50-byte passages of earlier ones, and a checksum of the rest."""
    shared_dir(spark)
    cut = repeats.cut_repeats(_documents(spark, root))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """First 32 whitened components of every embedding, one row each."""
    return whitening.by_component(whitening.whiten(spark.read.parquet(input_path(root, "embeddings"))))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form and sizes of every document rearranged for infilling, with checksums of the result and the restored text."""
    found = infill.fill_in_middle(_documents(spark, root))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
