"""Pipeline that turns raw documents into packed training sequences using ``metrogauge.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Each reads only the five ``documents`` columns and drops any others, regardless of name. All five
are nullable, texts may be empty or of any length, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.llm.columns import WORD_PATTERN, word_count
from metrogauge.llm.jobs import (
    QUALITY_THRESHOLD,
    cyclic_weights,
    packing_plan,
    quality_model,
    write_training_set,
)
from metrogauge.llm.line_dedup import deduplicate_line_runs
from metrogauge.llm.mixing import mix_sources, prose_ratio, explode_copies
from metrogauge.llm.quality import score_quality
from metrogauge.llm.simhash import drop_near_duplicates
from metrogauge.llm.tables import DOCUMENT_COLUMNS, read_corpus
from metrogauge.operators.staging import release, scratch_scope, stage_to_parquet
from metrogauge.sources.outputs import OutputFolder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on a quality classifier trained on the corpus labels.

    Scores depend only on the text, so duplicate rows score the same. Null text is treated as empty.
    """
    scored_df = score_quality(
        docs.select(*DOCUMENT_COLUMNS), quality_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).drop("score")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents this leaves with no words.

    ``n_chars`` is recomputed for modified texts. Null and empty texts are kept. Rows with the same
    id and text count as one document and get the same result.
    """
    deduped_df = deduplicate_line_runs(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed_lines") == 0
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop("removed_lines")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning zero to three copies of each.

    Texts with no words are excluded, a null source is last in the weight assignment order, and
    rows with the same id and text are sampled together.
    """
    metrics = {"size": word_count(F.col("text")), "quality": prose_ratio(F.col("text"))}
    docs = stage_to_parquet(
        docs.select(*DOCUMENT_COLUMNS).withColumns(metrics), measured=False
    )
    mixed_df = mix_sources(docs, cyclic_weights(docs), F.col("size"), F.col("quality"))
    return explode_copies(mixed_df).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into sequences of 2,048 tokens.

    A null or empty text becomes a single chunk containing the end token.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory.

    A stage's input and intermediate data are released as soon as its result is written.

    Args:
        output_dir: Where the last stage writes the training set: the final ``documents``, the
            returned chunks (``pieces``), and the token id ``sequences`` built from them.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            if output_dir and stage is pack_sequences:
                result_df = write_training_set(docs, OutputFolder(spark, output_dir))
            else:
                result_df = retain(
                    stage_to_parquet(stage(spark, docs, sf_dir), measured=False)
                )
        release(docs)
        docs = result_df
    return docs
