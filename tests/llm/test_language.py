"""Tests for language identification: agreement with reference implementations and accuracy on held-out texts."""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from broadsheet.llm.language import (
    OneVsOneClassifier,
    LanguageModel,
    OneVsRestClassifier,
    fit_language_model,
    fit_svm,
    identify_languages,
    keep_languages,
    extract_ngram_features,
)
from broadsheet.llm.language_families import FAMILIES, group_languages
from broadsheet.llm.queries import corpus_table, document_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, data_dir

HOLDOUT_FILTER = "crc32(string(doc_id)) % 3 = 1"


def plain_features(text):
    data = re.sub(rb"[^a-z\x80-\xff]", b" ", f"   {text.lower()}   ".encode())
    counts = np.zeros(8192)
    for size, multiplier in ((2, 0x9E3779B1), (3, 0x85EBCA6B), (4, 0xC2B2AE35)):
        for ngram, count in Counter(
            data[i : i + size] for i in range(len(data) - 3)
        ).items():
            counts[int.from_bytes(ngram, "little") * multiplier % 2**32 >> 19] += count
    return np.sqrt(counts / counts.sum())


def reference_prediction(model, text):
    """Return ``(lang, score)`` for the language with the best minimum pairwise margin in the top-scoring family."""
    if not any(map(str.isalpha, text)):
        return "und", 0
    features = plain_features(text)
    margins = [weights @ features for weights in model.families.weights]
    classifier, (second_best, best) = (
        model.members[margins.index(max(margins))],
        sorted(margins)[-2:],
    )
    min_margins = dict.fromkeys(classifier.labels, math.inf)
    for (a, b), weights in zip(
        combinations(classifier.labels, 2), classifier.weights, strict=True
    ):
        min_margins[a], min_margins[b] = min(min_margins[a], weights @ features), min(
            min_margins[b], -weights @ features
        )
    lang = max(min_margins, key=min_margins.get)
    return lang, math.prod(
        1 / (1 + math.exp(-5 * margin))
        for margin in ((best - second_best) / 2, min_margins[lang])
    )


def make_multilingual_corpus(num_families, languages_per_family, docs_per_language):
    """Generate documents in synthetic languages. Languages in the same family share 24 of their 30 syllables."""
    rng, rows = random.Random(5), []

    def generate_syllables(count):
        return [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 3)))
            for _ in range(count)
        ]

    for family in range(num_families):
        shared_syllables = generate_syllables(24)
        for member in range(languages_per_family):
            syllables = shared_syllables + generate_syllables(6)
            for _ in range(docs_per_language):
                text = " ".join(
                    "".join(rng.choices(syllables, k=rng.randint(1, 3)))
                    for _ in range(50)
                )
                rows.append((len(rows), text, f"m{member}f{family}"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    rows = [
        (None, generate_text(rng, 40, lang), lang)
        for lang in SYLLABLES
        for _ in range(60)
    ]
    rows += [rows[0]] * 120 + [
        (1, "日本語のことば", "ja"),
        (2, None, "en"),
        (3, "123", "xx"),
        (4, "no label"),
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), examples_per_side=40
    )


def test_model_has_one_svm_per_family_and_per_related_language_pair(model):
    assert (
        model.families.labels == ("germanic", "romance", "ja")
        and len(model.families.weights) == 3
    )
    assert [
        (classifier.labels, len(classifier.weights)) for classifier in model.members
    ] == [
        (("de", "en"), 1),
        (("es", "fr"), 1),
        (("ja",), 0),
    ]


def test_svm_reaches_reference_gradient_descent_optimum():
    rng = random.Random(6)
    texts = [generate_text(rng, 9, lang) for lang in ["en"] * 30 + ["de"] * 10]
    signs = np.repeat([1, -1], [30, 10])
    features = np.array(list(map(plain_features, texts)))
    costs = np.repeat([2 / 0.75, 2 / 0.25], [30, 10])
    assert extract_ngram_features(pa.array(texts)) == pytest.approx(features, abs=1e-6)

    def hinge_losses(weights):
        return np.maximum(1 - signs * (features @ weights), 0)

    reference_weights = np.zeros(8192)
    for _ in range(2000):
        reference_weights -= (
            reference_weights
            - 2 * (costs * signs * hinge_losses(reference_weights)) @ features
        ) / 150
    fitted_loss, optimal_loss = (
        w @ w / 2 + costs @ hinge_losses(w) ** 2
        for w in (fit_svm(pa.array(texts), signs), reference_weights)
    )
    assert optimal_loss <= fitted_loss < 1.03 * optimal_loss


def test_ties_resolve_to_first_family_and_first_language():
    zero_weights = np.zeros((3, 8192), np.float32)
    members = OneVsOneClassifier(("a", "b", "c"), zero_weights), OneVsOneClassifier(
        ("d",), zero_weights[:0]
    )
    tied_model = LanguageModel(
        OneVsRestClassifier(("first", "second"), zero_weights[:2]), members
    )
    assert tied_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.25}
    ]


def test_groups_known_tags_by_language_code_and_unlisted_tags_by_similarity():
    languages = ["EN_gb", "de", "en-US", "eus", "fr", "fra", "nl", "sco"]
    profiles = np.eye(8, 40, dtype=np.float32)[[0, 0, 0, 3, 4, 4, 0, 0]]
    families = group_languages(languages, FAMILIES, 5, lambda: profiles)
    assert [(family.name, family.members) for family in families] == [
        ("germanic", ["EN_gb", "de", "en-US", "nl", "sco"]),
        ("eus", ["eus"]),
        ("romance", ["fr", "fra"]),
    ]
    assert (
        max(
            len(family.members)
            for family in group_languages(languages, FAMILIES, 2, lambda: profiles)
        )
        == 2
    )


def test_two_stage_model_learns_200_unlisted_languages(spark, tmp_path, monkeypatch):
    rows = make_multilingual_corpus(40, 5, 15)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert (
        np.mean(
            [
                row.lang_pred == rows[row.doc_id][2]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "keep_languages",
        keep_languages_spy := Mock(wraps=keep_languages),
    )
    assert corpus_pipeline.keep_known_languages(
        spark, documents(spark, rows), str(tmp_path)
    ).count() == len(rows)
    model = keep_languages_spy.call_args.args[1]
    assert {classifier.labels for classifier in model.members} == {
        tuple(f"m{m}f{f}" for m in range(5)) for f in range(40)
    }
    assert (
        len(model.families.weights)
        + sum(len(classifier.weights) for classifier in model.members)
        == 440
    )


def test_family_size_is_reduced_to_meet_svm_limit(spark):
    docs = documents(spark, make_multilingual_corpus(2, 6, 6))
    model = fit_language_model(docs, max_machines=18)
    assert (
        len(model.families.weights)
        + sum(len(classifier.weights) for classifier in model.members)
        <= 18
    )
    assert identify_languages(docs, model).where("lang_pred != lang").isEmpty()
    with pytest.raises(ValueError, match="max_machines"):
        fit_language_model(docs, label_column="doc_id", max_machines=18)


def test_predictions_match_reference_on_generated_corpus(spark):
    docs = corpus_table(spark, data_dir("sf0.001"), "documents")
    model = fit_language_model(docs.where(f"NOT {HOLDOUT_FILTER}"))
    texts = dict(docs.select("doc_id", "text").collect())
    for row in document_languages(spark, data_dir("sf0.001")).collect():
        lang, score = reference_prediction(model, texts.pop(row.doc_id))
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-4))
    assert not texts


def test_prediction_is_independent_of_other_texts_in_batch(model):
    texts = [
        generate_text(random.Random(seed), 3, lang)
        for seed, lang in enumerate([*SYLLABLES] * 5)
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        model.predict(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert [row["lang_pred"] for row in batch_predictions] == [*SYLLABLES] * 5


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(8)
    long_text = f"{generate_text(rng, 5000, 'en')} {generate_text(rng, 100_000, 'es')}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ²! 😀", "und"),
        *[("SCHUNG KEITÄ", "de")] * 2,
        ("ことば", "ja"),
        (long_text, "es"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, "fr") for text, _ in cases])
    )
    predictions_df = identify_languages(docs.withColumn("score", docs.lang), model)
    assert to_multiset(predictions_df.drop("lang_pred", "score")) == to_multiset(docs)
    for row, (_, lang) in zip(predictions_df.collect(), cases, strict=True):
        assert row.lang_pred == lang and (
            row.score == 0 if lang == "und" else 0.5 < row.score <= 1
        )
    assert to_multiset(keep_languages(docs, model)) == to_multiset(docs.collect()[3:])
    assert (
        keep_languages(docs, model, ["de"]).count() == 2
        and keep_languages(docs, model, min_score=1.1).count() == 0
    )


def test_empty_training_set_predicts_undetermined_language(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert to_multiset(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == to_multiset([("und", 0)] * 2)
    assert (
        keep_languages(docs, empty_model).count() == 1
        and identify_languages(documents(spark, []), model).collect() == []
    )


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    docs = corpus_table(spark, data_dir("sf0.01"), "documents")
    true_labels = dict(docs.select("doc_id", "lang").collect())
    predictions = document_languages(spark, data_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(true_labels) and sum(is_correct) >= 0.99 * len(
        is_correct
    )
    mislabelled_df = docs.withColumn(
        "lang", F.expr(f"IF({HOLDOUT_FILTER}, 'xx', lang)")
    ).drop("source")
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(document_languages(spark, str(tmp_path))) == to_multiset(
        predictions
    )
