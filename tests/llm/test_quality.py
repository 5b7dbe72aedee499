"""Tests that rule ensembles are sparse, compile to equivalent Spark expressions and predict held-out labels."""

from __future__ import annotations

import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from broadsheet.llm.quality import fit_quality_model, score_quality
from broadsheet.llm.queries import corpus_table, quality_scores
from broadsheet.llm.rules import RuleOptions, _TreeGrower, fit_lasso, fit_rule_ensemble
from broadsheet.llm.text_statistics import measure
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import to_multiset, data_dir, physical_plan


def reference_statistics(text):
    data = text.encode()
    prose_punctuation = b".,;:'\"()-?"
    tokens = data.lower().split()
    lines = re.findall(rb"[^\r\n]+", data)
    non_space_bytes = sum(map(len, tokens))
    trigrams = {tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))} - {()}

    def get_ratio_terms(characters):
        return len(data) - len(data.translate(None, characters)), non_space_bytes

    ratios = {
        "words": (len(tokens), 1),
        "bytes_per_word": (non_space_bytes, len(tokens)),
        "words_per_line": (len(tokens), len(lines)),
        "letter_share": get_ratio_terms(
            string.ascii_letters.encode() + bytes(range(128, 256))
        ),
        "upper_case_share": get_ratio_terms(string.ascii_uppercase.encode()),
        "digit_share": get_ratio_terms(string.digits.encode()),
        "punctuation_share": get_ratio_terms(prose_punctuation),
        "symbol_share": get_ratio_terms(
            string.punctuation.encode().translate(None, prose_punctuation)
        ),
        "short_word_share": (sum(len(word) <= 3 for word in tokens), len(tokens)),
        "distinct_word_share": (len(set(tokens)), len(tokens)),
        "stuttered_word_share": (
            sum(map(bytes.__eq__, tokens, tokens[1:])),
            len(tokens),
        ),
        "distinct_trigram_share": (len(trigrams), len(tokens) - 2),
        "distinct_line_share": (
            len({re.sub(rb"\s", b" ", line.lower()) for line in lines}),
            len(lines),
        ),
        "finished_line_share": (
            sum(line[-1] in b".?!\"'" for line in lines),
            len(lines),
        ),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def reference_tree_nodes(features, labels, options):
    """Yield the row mask of each non-root node of boosted trees grown by exhaustive split search."""
    log_odds = np.full(
        len(labels), math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )
    rng = np.random.default_rng(0)
    splits = [
        values > threshold for values in features.values() for threshold in set(values)
    ]

    def grow(node_mask, depth, probs, sample_mask):
        def score_node(mask, power=2):
            return (labels - probs)[mask & sample_mask].sum() ** power / (
                (probs * (1 - probs))[mask & sample_mask].sum() + 1
            )

        candidates = [(node_mask & ~above, node_mask & above) for above in splits]
        candidates = [
            pair
            for pair in candidates
            if depth
            and min((child & sample_mask).sum() for child in pair) >= options.min_leaf
        ]
        best_split = max(
            candidates, key=lambda pair: sum(map(score_node, pair)), default=()
        )
        if sum(map(score_node, best_split)) <= score_node(node_mask):
            log_odds[node_mask] += 0.3 * score_node(node_mask, power=1)
            return
        for child in best_split:
            yield child.tolist()
            yield from grow(child, depth - 1, probs, sample_mask)

    for _ in range(options.trees):
        yield from grow(
            labels >= 0,
            options.depth,
            1 / (1 + np.exp(-log_odds)),
            rng.random(len(labels)) < 0.7,
        )


def test_rules_match_tree_nodes_from_exhaustive_split_search():
    rng = np.random.default_rng(3)
    options = RuleOptions(trees=5)
    features = {name: rng.integers(0, 6, 3000).astype(float) for name in "abc"}
    labels = (
        rng.random(3000)
        < 0.1 + 0.1 * features["a"] * (features["b"] > 2) + 0.05 * features["c"]
    ).astype(float)
    rule_masks = [
        rule.holds(features).tolist()
        for rule in _TreeGrower(features, labels, options).paths()
    ]
    assert len(rule_masks) > 50 and rule_masks == list(
        reference_tree_nodes(features, labels, options)
    )


def test_scores_match_reference_on_generated_corpus(spark):
    docs, labels = (
        corpus_table(spark, data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("crc32(string(doc_id)) % 3 != 1"))
    texts = dict(docs.select("doc_id", "text").collect())
    for row in quality_scores(spark, data_dir("sf0.01")).collect():
        stats, log_odds = (
            reference_statistics(text := texts.pop(row.doc_id)),
            model.intercept,
        )
        for rule, weight in model.weights.items():
            log_odds += weight * all(
                (stats[cond.feature] > cond.threshold) == cond.above
                for cond in rule.conditions
            )
        assert measure(pa.array([text])).to_pylist() == [stats]
        assert (row.score, row.predicted) == (
            pytest.approx(1 / (1 + math.exp(-log_odds))),
            log_odds >= 0,
        )
    assert model.weights and not texts


def test_computes_statistics_for_short_empty_and_null_texts():
    empty_stats, text_stats, null_stats = measure(
        pa.array(["", "Go go go 42.\n\n#### Then\n#### then", None])
    ).to_pylist()
    assert set(empty_stats.values()) == set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            **{
                "words": 8,
                "bytes_per_word": 25 / 8,
                "words_per_line": 8 / 3,
                "letter_share": 14 / 25,
            },
            **{
                "upper_case_share": 2 / 25,
                "digit_share": 2 / 25,
                "punctuation_share": 1 / 25,
                "symbol_share": 8 / 25,
            },
            **{
                "short_word_share": 4 / 8,
                "distinct_word_share": 4 / 8,
                "stuttered_word_share": 2 / 8,
            },
            **{
                "distinct_trigram_share": 1,
                "distinct_line_share": 2 / 3,
                "finished_line_share": 1 / 3,
            },
        }
    )


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    design = rng.random((2000, 12)) < 0.4
    labels = (rng.random(2000) < 0.1 + 0.5 * design[:, 0] + 0.3 * design[:, 1]).astype(
        float
    )
    intercept, weights = fit_lasso(design, labels, 0.02)
    errors = 1 / (1 + np.exp(-intercept - design @ weights)) - labels
    gradient = errors @ design / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1] and abs(errors.mean()) < 1e-4
    assert (
        gradient[:2] == pytest.approx([-0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_learns_known_conjunction_and_compiles_to_native_expression(spark):
    rng = np.random.default_rng(2)
    train, holdout = ({name: rng.random(3000) for name in "abc"} for _ in range(2))
    model = fit_rule_ensemble(
        train, ((train["a"] > 0.5) & (train["b"] <= 0.4)).astype(float)
    )
    assert len(model.weights) <= 20 and " AND " in str(model)
    log_odds = model.intercept + sum(
        weight * rule.holds(holdout) for rule, weight in model.weights.items()
    )
    expected = 1 / (1 + np.exp(-log_odds))
    scored_df = spark.createDataFrame(pa.table(holdout)).select(
        model.probability(F.struct("a", "b", "c"))
    )
    assert "Python" not in physical_plan(scored_df) and [
        row[0] for row in scored_df.collect()
    ] == pytest.approx(expected)
    assert (
        np.mean((expected >= 0.5) == ((holdout["a"] > 0.5) & (holdout["b"] <= 0.4)))
        > 0.99
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(9)
    texts = [
        generate_text(rng, 80) if doc_id % 2 else " | ".join(words(rng, 80))
        for doc_id in range(200)
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, "x"), (200, None)])
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(201)] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        train_df,
        spark.createDataFrame(label_rows, "doc_id int, quality int"),
        max_examples=150,
    )
    cases = [
        None,
        "",
        *[generate_text(rng, 60)] * 2,
        f"{generate_text(rng, 3000)} {' | '.join(words(rng, 100_000))}",
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in cases]))
    scored_df = score_quality(docs.withColumn("score", docs.lang), model)
    null, empty, high_quality, duplicate, low_quality = scored_df.select(
        "score", "predicted"
    ).collect()
    assert (
        null == empty
        and 0 < null.score < 1
        and high_quality == duplicate
        and (high_quality.predicted, low_quality.predicted) == (1, 0)
    )
    assert to_multiset(scored_df.drop("score", "predicted")) == to_multiset(docs)


def test_handles_empty_input_and_uninformative_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, empty_df.selectExpr("doc_id", "1 AS quality"))
    assert to_multiset(
        score_quality(documents(spark, [(1, "a")]), model).select("score", "predicted")
    ) == to_multiset([(0.5, 1)])
    assert score_quality(empty_df, model).collect() == []
    assert fit_rule_ensemble({"a": np.ones(4)}, np.ones(4)).intercept > 0
    assert not fit_rule_ensemble({"a": np.ones(4)}, np.array([0.0, 1, 0, 1])).weights


def test_predicts_held_out_quality_without_label_leakage(spark, tmp_path):
    corpus_dir = data_dir("sf0.01")
    labels = corpus_table(spark, corpus_dir, "labels")
    predictions = quality_scores(spark, corpus_dir).collect()
    true_labels = dict(labels.select("doc_id", "quality").collect())
    holdout_pairs = [
        (row.predicted, true_labels[row.doc_id])
        for row in predictions
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        len(predictions) == 1000
        and np.mean([predicted == label for predicted, label in holdout_pairs]) >= 0.94
    )
    assert (
        np.mean([predicted == 0 for predicted, label in holdout_pairs if label == 0])
        >= 0.75
    )
    flipped_labels = labels.withColumn(
        "quality", F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    corpus_table(spark, corpus_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(predictions)
