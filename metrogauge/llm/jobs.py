"""Corpus operators wrapped as ``(spark, input_dir)`` jobs that each process a full table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge.llm.additive_model import AdditiveModel
from metrogauge.llm.columns import WORD_PATTERN, word_count
from metrogauge.llm.conversations import build_conversation_examples
from metrogauge.llm.filter_audit import audit_filters
from metrogauge.llm.importance import fit_importance, resample, add_importance_weights
from metrogauge.llm.line_dedup import deduplicate_line_runs
from metrogauge.llm.mixing import mix_sources, prose_ratio
from metrogauge.llm.packing import assemble_sequences, pack_pieces
from metrogauge.llm.pivot_search import build_index, top_k
from metrogauge.llm.profiles import profile_documents
from metrogauge.llm.quality import fit_quality, score_quality
from metrogauge.llm.repetition import evaluate_repetition
from metrogauge.llm.simhash import find_near_duplicate_groups
from metrogauge.llm.surrogates import replace_personal_data
from metrogauge.llm.tables import is_held_out, read_corpus, training_labels, join_texts
from metrogauge.llm.tokens import tokenize_into_pieces, tokenizer_path
from metrogauge.llm.toxicity import fit_toxicity, score_toxicity
from metrogauge.llm.training_rows import write_training_rows
from metrogauge.llm.vector_packing import SequenceLimits, pack_examples, pack_texts
from metrogauge.operators.ordering import with_row_number
from metrogauge.operators.skew import skew_safe_join
from metrogauge.operators.staging import stage_to_parquet
from metrogauge.sources.outputs import OutputFolder

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7

_WORD_TOKENIZER = "word_bpe_49k.json"
_WORD_END_ID = 2

# Audited filters reject: short text, low lexical diversity, excess capitals, symbols, duplicates.
_FILTER_FAILURE_CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicate line runs of at least 3 lines or 50 words, keeping the first occurrence."""
    deduplicated = deduplicate_line_runs(read_corpus(spark, input_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed_lines")
    )


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    max_toxic: int = 10_000,
    max_unlabelled: int = 30_000,
) -> DataFrame:
    """Score every document for toxicity.

    The model is trained on at most ``max_toxic`` toxic and ``max_unlabelled`` unlabelled texts.
    Clean labels are only used to estimate the class prior, not as negative examples.
    """
    documents = read_corpus(spark, input_dir, "documents")
    labels = training_labels(spark, input_dir, "toxic")
    prior = labels.selectExpr("(count_if(toxic = 1) + 1) / (count(*) + 2)").first()[0]
    model = fit_toxicity(
        join_texts(labels.filter("toxic = 1"), documents, max_toxic),
        documents.filter(~is_held_out()),
        prior,
        max_toxic=max_toxic,
        max_unlabelled=max_unlabelled,
    )
    return _predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def quality_model(
    spark: SparkSession, input_dir: str, max_examples: int = 30_000
) -> AdditiveModel:
    """Fit a quality model on at most ``max_examples`` labelled training documents."""
    labels = training_labels(spark, input_dir, "quality")
    examples = join_texts(
        labels, read_corpus(spark, input_dir, "documents"), max_examples
    )
    return fit_quality(examples, max_examples=max_examples)


def quality_scores(
    spark: SparkSession, input_dir: str, *, max_examples: int = 30_000
) -> DataFrame:
    """Score every document for quality, training on at most ``max_examples`` labelled documents."""
    model = quality_model(spark, input_dir, max_examples)
    scored = score_quality(read_corpus(spark, input_dir, "documents"), model)
    return _predictions(scored, QUALITY_THRESHOLD)


def cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign repeating weights 1, 2, 3 to the sources, sorted by code point with nulls last."""
    sources = stage_to_parquet(documents.select("source").distinct())
    numbered = with_row_number(sources, [F.col("source").asc_nulls_last()])
    return numbered.selectExpr("source", "(position - 1) % 3 + 1 as weight")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix capped at three epochs."""
    document_stats = stage_to_parquet(
        read_corpus(spark, input_dir, "documents").select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            prose_ratio(F.col("text")).alias("quality"),
        )
    )
    weights = cyclic_weights(document_stats)
    mixed = mix_sources(
        document_stats, weights, F.col("size"), F.col("quality"), identity=["doc_id"]
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packing_plan(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Assign pieces to 2,048-token sequences, replacing their token ids with a checksum."""
    pieces = tokenize_into_pieces(documents, tokenizer_file, max_tokens=2048, end_id=0)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def write_training_set(
    documents: DataFrame, output: OutputFolder, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the ``documents``, their :func:`packing_plan` as ``pieces``, and the ``sequences``.

    Returns the pieces. Each text is tokenized once, and its token ids are carried through packing.
    """
    pieces = tokenize_into_pieces(
        output.write_table("documents", documents), tokenizer_file
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))
    output.write_table("sequences", assemble_sequences(packed))
    return output.write_table("pieces", packed.drop("ids"))


def packed_pieces(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_plan(read_corpus(spark, input_dir, "documents"), tokenizer_file)


def repetition_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute repetition metrics and flag non-repetitive documents of 10+ words as ``kept``."""
    lines = F.filter(
        F.split(F.ifnull("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    symbol_count = F.ifnull(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0))
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    evaluated = evaluate_repetition(
        read_corpus(spark, input_dir, "documents"), min_words=5
    )
    return evaluated.withColumn("lines", lines).select(
        "doc_id",
        "n_words",
        "word_chars",
        symbol_count.cast("long").alias("n_symbols"),
        F.expr("bigint(size(lines) - size(array_distinct(lines))) as n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        "covered_fraction",
        "longest_repeat",
    )


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of three-word shingles, within Hamming distance 2."""
    documents = read_corpus(spark, input_dir, "documents")
    groups = find_near_duplicate_groups(documents, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def best_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th vector, quantised in steps of 1/64."""
    quantised = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < math.inf, F.floor(64 * x.cast("double"))),
    )
    vectors = read_corpus(spark, input_dir, "embeddings").withColumn(
        "embedding", quantised
    )
    return top_k(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20, exclude_own=True
    )


def pseudonymised_documents(
    spark: SparkSession, input_dir: str, *, key: str | None = None
) -> DataFrame:
    """Replace the personal data and secrets in every document with surrogates."""
    pseudonymised = replace_personal_data(
        read_corpus(spark, input_dir, "documents"), key
    )
    entity_count = F.size("entity_kinds").alias("n_entities")
    return pseudonymised.select("doc_id", "text", entity_count, "entity_kinds")


def benchmark_like_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample 25% of the documents with 20+ words, importance-weighted towards the benchmark."""
    documents = read_corpus(spark, input_dir, "documents")
    model = fit_importance(documents, read_corpus(spark, input_dir, "benchmark"))
    weighted = add_importance_weights(documents, model).select(
        "doc_id", "n_words", "n_features", "weight"
    )
    return resample(weighted, 0.25, min_words=20, seed=7).drop("n_words")


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit what five heuristic filters remove in each order, by source and good/toxic label."""
    documents = read_corpus(spark, input_dir, "documents").select(
        "doc_id", "source", "text"
    )
    labels = read_corpus(spark, input_dir, "labels").filter("quality = 1 or toxic = 1")
    label_flags = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) as good"), F.expr("any(toxic = 1) as toxic")
    )
    audit = audit_filters(
        skew_safe_join(
            profile_documents(documents),
            stage_to_parquet(label_flags),
            "doc_id",
            "left",
        ),
        {
            name: F.expr(condition)
            for name, condition in _FILTER_FAILURE_CONDITIONS.items()
        },
        F.ifnull("source", F.lit("")),
        {name: F.col(name) for name in ("good", "toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def filled_sequences(
    spark: SparkSession, input_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and 128 segments, splitting to fill them.

    Every document token contributes to the loss, so the loss token limit equals the token limit.
    """
    pieces = pack_texts(
        read_corpus(spark, input_dir, "documents").select("doc_id", "text"),
        SequenceLimits(tokens=4096, segments=128, loss_tokens=4096),
        tokenizer_file or tokenizer_path(_WORD_TOKENIZER),
        end_id=_WORD_END_ID,
    )
    return pieces.selectExpr(
        *(
            "doc_id",
            "start",
            "length",
            "crc32(ids) as ids_crc32",
            "example_tokens as doc_tokens",
        ),
        *("sequence_id", "offset", "loss_tokens"),
    )


def packed_conversations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limits: SequenceLimits = SequenceLimits(tokens=4096, segments=32, loss_tokens=3328),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack whole conversations for instruction tuning, with loss on assistant tokens only.

    Returns the pieces. If ``output_dir`` is set, also writes the padded training rows there.
    """
    examples = build_conversation_examples(
        read_corpus(spark, input_dir, "conversations"),
        tokenizer_file or tokenizer_path(_WORD_TOKENIZER),
        end_id=_WORD_END_ID,
    )
    pieces = pack_examples(examples, limits)
    if output_dir:
        write_training_rows(pieces, OutputFolder(spark, output_dir), limits.tokens)
    return pieces
