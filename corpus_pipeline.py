"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

Every stage reads what the stage before it kept. ``run`` writes each stage's
result as Parquet under the session's shared folder and reads it again, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from recspark.llm import bpe, lines, mixture, near_duplicates, quality
from recspark.plans.workspace import output_root, shared_dir
from recspark.sources.tables import input_path, read_table, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or look unlike trusted ones."""
    labels = spark.read.parquet(input_path(sf_dir, "labels"))
    return quality.good_documents(docs, quality.fit_quality_model(docs, quality.trusted_documents(labels)))


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every repeated line in its first document only."""
    shared_dir(spark)
    return lines.drop_repeated_lines(docs)


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    shared_dir(spark)
    return near_duplicates.without_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources in the proportions of their weights, repeating or cutting documents where needed."""
    return mixture.mixed_documents(docs)


def token_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near deduplication", near_deduplication),
    ("source mixing", source_mixing),
    ("token encoding", token_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(input_path(sf_dir, "documents"))
    folder = f"{output_root(spark, sf_dir, 'corpus-pipeline')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        table = name.replace(" ", "_")
        write_table(stage(spark, docs, sf_dir), folder, table)
        docs = read_table(spark, folder, table)
    return docs
