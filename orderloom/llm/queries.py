"""Run the corpus operators with their production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from orderloom.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    pitman_yor,
    repeats,
    secret_scan,
    toxicity,
)
from orderloom.llm.corpus import held_out, read_table, text_or_empty
from orderloom.runtime.scratch import materialize

SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the ids.

    ``predicted`` compares the score with 0.5, and ``rejected`` with the per-language threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    scored_docs = toxicity.with_score(docs, toxicity.fit(docs, labels))
    scores = materialize(scored_docs.select("doc_id", "lang", "score"))
    return toxicity.with_decision(scores, toxicity.calibrate(scores, labels)).select(
        "doc_id",
        held_out(5),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the document ids."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit(docs.filter(~held_out(5)))
    return language.with_language(docs, model).select(
        "doc_id", held_out(5), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-rule matches."""
    secrets = col("secrets")

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_secrets(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.RULES
        ),
        sha2(format_spans(F.filter(secrets, lambda s: s["bits"].isNull())), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item ids and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.summarize_usage(
        mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the first id in its near-duplicate cluster."""
    clustered_docs = near_duplicates.with_classes(
        read_table(spark, data_dir, "documents")
    )
    return clustered_docs.select("doc_id", "class_id", "is_duplicate")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 100 bytes."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the ids."""
    scores = pitman_yor.score_texts(
        read_table(spark, data_dir, "documents"), ~held_out(7, 2)
    )
    return scores.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")
