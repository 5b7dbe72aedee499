"""Score text quality with a sparse ensemble of interpretable rules over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, select_id_and_text, unique_column_name
from broadsheet.llm.rules import RuleEnsemble, RuleOptions, fit_rule_ensemble
from broadsheet.llm.text_statistics import STATISTICS, text_statistics


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    options: RuleOptions = RuleOptions(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> RuleEnsemble:
    """Train a quality classifier on at most ``max_examples`` labelled documents, sampled by id hash.

    Only text statistics are collected to the driver, never the texts. Labels other than 0 and 1, and labels with null
    or unknown ids, are ignored. Rows are deduplicated, and a document with both labels counts once per label. Unless
    both classes are present, the model has no rules and gives every text the same score (0.5 with no examples at all).
    """
    sampled_labels = (
        labels.where(column(label_column).isin(0, 1))
        .select(
            column(id_column).cast("bigint").alias("doc_id"),
            column(label_column).cast("double").alias("label"),
        )
        .join(
            docs.select(column(id_column).cast("bigint").alias("doc_id")),
            "doc_id",
            "semi",
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    examples = (
        select_id_and_text(docs, id_column, text_column)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics(F.col("text")).alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .distinct()
        .orderBy("doc_id", "label", *STATISTICS)
        .limit(max_examples)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, examples["label"].to_numpy(), options)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``, else 0) to ``docs``.

    Both depend only on the row's full text. Null texts are scored as empty, and duplicate rows get identical scores.
    Existing ``score`` and ``predicted`` columns are replaced and all others are preserved. Empty input gives empty
    output.
    """
    stats_column = unique_column_name(docs, "statistics")
    docs_with_stats = docs.withColumn(
        stats_column, text_statistics(column(text_column))
    )
    scored = docs_with_stats.withColumn(
        "score", model.probability(F.col(stats_column))
    ).drop(stats_column)
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))
