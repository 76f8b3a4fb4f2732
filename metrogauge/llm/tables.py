"""Schemas and readers for the corpus Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.llm.training import bounded_sample

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, which can be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        filesystem.join(input_dir, f"{table_name}.parquet")
    )


def is_held_out() -> Column:
    """Return a predicate for the test split, the third of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(
    spark: SparkSession, input_dir: str, label_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``label_column`` for training documents labelled 0 or 1."""
    labels = read_corpus(spark, input_dir, "labels")
    return labels.filter(~is_held_out() & F.col(label_column).isin(0, 1)).select(
        "doc_id", label_column
    )


def join_texts(labels: DataFrame, documents: DataFrame, max_rows: int) -> DataFrame:
    """Join up to ``max_rows`` labels to their ``text``. The limit allows a broadcast join."""
    sampled_labels = bounded_sample(labels, max_rows, ["doc_id"], *labels.columns)
    return documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
