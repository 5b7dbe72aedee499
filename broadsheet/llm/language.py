"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear SVMs over hashed byte n-grams. Each family has a one-vs-rest classifier. Within a family, each
language pair has a one-vs-one classifier trained only on those two languages, so its weights focus on the features
that distinguish them. Family size is capped, so the model grows linearly with the number of languages.

Each SVM is trained in its own task on a bounded sample. The model is then broadcast to label the corpus without
a shuffle.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import column, hash_sample
from broadsheet.llm.language_families import FAMILIES, Family, group_languages
from broadsheet.llm.ragged import Ragged
from broadsheet.llm.shingles import SPACE, byte_windows, translate_bytes
from broadsheet.llm.workers import block_slices, apply_text_udf, ship_library
from broadsheet.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
# Maps each n-gram length in bytes to the odd multiplier used to hash it.
_NGRAM_FACTORS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
_LETTERS_ONLY = bytes(
    b if b > 0x7F or chr(b) in string.ascii_lowercase else SPACE for b in range(256)
)
_LETTER = r"\p{L}"

_PROFILED_TEXTS = 50
_SVM_COST = 4.0
_SVM_EPOCHS = 8
_LONGEST_FRAGMENT_WORDS = 12
# Maps the SVM's target margin of 1 to a confidence of 0.993.
_CONFIDENCE_SLOPE = 5.0


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return one unit-norm vector per text: the square roots of the relative frequencies of its hashed n-grams."""
    padding = " " * (max(_NGRAM_FACTORS) - 1)
    text = Ragged.from_texts(
        pc.binary_replace_slice(pc.utf8_lower(texts.fill_null("")), 0, 0, padding)
    )
    windows = byte_windows(translate_bytes(text.values, _LETTERS_ONLY), "<u4")
    row_offsets = text.row_of_values() * _FEATURES
    counts = np.zeros(len(text) * _FEATURES, np.float32)
    for size, factor in _NGRAM_FACTORS.items():
        hashed = (windows & np.uint32((1 << 8 * size) - 1)) * np.uint32(
            factor
        ) >> np.uint32(32 - _FEATURE_BITS)
        counts += np.bincount(row_offsets + hashed, minlength=len(counts))
    counts = counts.reshape(len(text), _FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def fit_svm(texts: pa.Array, signs: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights with squared hinge loss using dual coordinate descent (Hsieh et al. 2008)."""
    sparse_rows = [
        (indices := np.flatnonzero(features).astype(np.int32), features[indices])
        for batch in block_slices(texts)
        for features in extract_ngram_features(texts[batch])
    ]
    # Weight both classes equally to compensate for class imbalance.
    ridge = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / _SVM_COST
    weights = np.zeros(_FEATURES)
    duals = np.zeros(len(sparse_rows))
    rng = np.random.default_rng(0)
    for _ in range(_SVM_EPOCHS):
        for row in rng.permutation(len(sparse_rows)):
            indices, values = sparse_rows[row]
            gradient = (
                signs[row] * (weights[indices] @ values) - 1 + ridge[row] * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge[row])):
                duals[row] += step
                weights[indices] += step * signs[row] * values
    return weights.astype(np.float32)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_CONFIDENCE_SLOPE * margins.astype(np.float64)))


@dataclass(frozen=True)
class OneVsRestClassifier:
    """One-vs-rest linear SVMs, with one row of ``weights`` for each of the ``labels``."""

    labels: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the highest-margin label and its confidence for each row.

        Confidence is based on the gap between the top two margins. Ties resolve to the first label.
        """
        if len(self.labels) == 1:
            return np.zeros(len(features), np.int64), np.ones(len(features))
        margins = np.einsum("mf,rf->mr", self.weights, features)
        second_best, best = np.sort(margins, axis=0)[-2:]
        return margins.argmax(axis=0), _confidence((best - second_best) / 2)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one linear SVMs, with one row of ``weights`` per pair of ``labels`` in ``combinations`` order."""

    labels: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the label with the highest minimum pairwise margin and its confidence for each row.

        Confidence is based on that margin. Ties resolve to the first label.
        """
        if len(self.labels) == 1:
            return np.zeros(len(features), np.int64), np.ones(len(features))
        min_margins = np.full((len(self.labels), len(features)), np.inf)
        pairwise_margins = np.einsum("mf,rf->mr", self.weights, features)
        for (i, j), margins in zip(
            combinations(range(len(self.labels)), 2), pairwise_margins
        ):
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margins
            ), np.minimum(min_margins[j], -margins)
        return min_margins.argmax(axis=0), _confidence(min_margins.max(axis=0))


@dataclass(frozen=True)
class LanguageModel:
    """Two-stage model: ``families`` predicts the family, and ``members`` holds one language classifier per family."""

    families: OneVsRestClassifier
    members: tuple[OneVsOneClassifier, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` (the product of both stages' confidences) for a batch of texts."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts.fill_null(""), _LETTER)
        )
        if self.members and len(rows_with_letters):
            features = extract_ngram_features(texts.take(rows_with_letters))
            family_indices, family_confidence = self.families.decide(features)
            for index, classifier in enumerate(self.members):
                in_family = family_indices == index
                label_indices, confidence = classifier.decide(features[in_family])
                languages[rows_with_letters[in_family]] = np.array(
                    classifier.labels, object
                )[label_indices]
                scores[rows_with_letters[in_family]] = (
                    family_confidence[in_family] * confidence
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def _sample_fragment(text: str) -> str:
    """Sample a few consecutive words of ``text`` to augment the training data with short texts."""
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    start = text_hash // _LONGEST_FRAGMENT_WORDS % len(words)
    return " ".join(words[start : start + 1 + text_hash % _LONGEST_FRAGMENT_WORDS])


def _train_classifier(examples: pa.Table) -> np.ndarray:
    examples = examples.sort_by([("sign", "ascending"), ("text", "ascending")])
    texts = examples["text"].to_pylist()
    return fit_svm(
        pa.array([*texts, *map(_sample_fragment, texts)]),
        np.tile(examples["sign"].to_numpy(), 2),
    )


def _compute_profile(examples: pa.Table) -> np.ndarray:
    texts = examples.sort_by("text")["text"].combine_chunks()
    return sum(
        extract_ngram_features(texts[batch]).sum(axis=0)
        for batch in block_slices(texts)
    ) / len(texts)


def _fit_per_group(
    examples: DataFrame, count: int, fit_fn: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Apply ``fit_fn`` to each ``number`` group on the executors and collect a matrix of ``count`` rows."""

    def fit_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "number": group["number"][:1],
                "row": pa.array([fit_fn(group)], pa.list_(pa.float32())),
            }
        )

    ship_library(examples.sparkSession)
    # These partitions are small but compute-heavy, so they must not be coalesced by size.
    sharded = examples.repartitionById(
        min(count, 4 * examples.sparkSession.sparkContext.defaultParallelism), "number"
    )
    results = (
        sharded.groupBy("number")
        .applyInArrow(fit_group, "number int, row array<float>")
        .toArrow()
    )
    matrix = np.zeros((count, _FEATURES), np.float32)
    matrix[results["number"].to_numpy()] = Ragged.from_arrow(
        results["row"]
    ).values.reshape(-1, _FEATURES)
    return matrix


def _join_on_language(df: DataFrame, lookup_rows: Sequence[Mapping]) -> DataFrame:
    """Broadcast join ``lookup_rows`` to ``df`` on ``lang``. The lookup table has only a few rows per SVM."""
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(pa.Table.from_pylist(lookup_rows))),
        "lang",
    )


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Sample about ``size`` distinct texts per language by lowest hash, with their 1-based rank in ``place``."""
    rates = [
        {"lang": lang, "rate": (1.5 * size + _PROFILED_TEXTS) / count}
        for lang, count in counts.items()
    ]
    sampled = (
        _join_on_language(labelled, rates)
        .where(hash_sample(F.xxhash64("text"), F.col("rate")))
        .distinct()
    )
    rank_expr = "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text)) AS place"
    return materialize(
        sampled.selectExpr("lang", "text", rank_expr).where(f"place <= {size}"),
        "examples",
    )


def _compute_language_profiles(
    sample: DataFrame, languages: Sequence[str]
) -> np.ndarray:
    language_ids = [
        {"lang": lang, "number": np.int32(index)}
        for index, lang in enumerate(languages)
    ]
    examples = _join_on_language(
        sample.where(f"place <= {_PROFILED_TEXTS}"), language_ids
    )
    return _fit_per_group(examples, len(languages), _compute_profile)


def _train_classifiers(
    sample: DataFrame, families: Sequence[Family], examples_per_side: int
) -> np.ndarray:
    """Train all SVMs and return their weights: one-vs-rest per family, then one-vs-one within each family.

    Each class's example quota is split evenly across its languages.
    """
    pairs = [pair for family in families for pair in combinations(family.members, 2)]
    classes = [(svm_id, 1, family.members) for svm_id, family in enumerate(families)]
    for svm_id, (positive_lang, negative_lang) in enumerate(pairs, len(families)):
        classes += [(svm_id, 1, [positive_lang]), (svm_id, -1, [negative_lang])]
    quotas = [
        {
            "lang": lang,
            "number": np.int32(svm_id),
            "sign": sign,
            "quota": -(-examples_per_side // len(class_langs)),
        }
        for svm_id, sign, class_langs in classes
        for lang in class_langs
    ]
    family_ids = [
        {"lang": lang, "home": svm_id}
        for svm_id, family in enumerate(families)
        for lang in family.members
    ]
    rest_quotas = [
        -(-examples_per_side // max(len(family_ids) - len(family.members), 1))
        for family in families
    ]
    rest_examples = (
        _join_on_language(sample.where(f"place <= {max(rest_quotas)}"), family_ids)
        .select(
            "*",
            F.lit(-1).alias("sign"),
            F.posexplode(F.lit(rest_quotas)).alias("number", "quota"),
        )
        .where("number != home")
    )
    examples = (
        _join_on_language(sample, quotas)
        .unionByName(rest_examples.drop("home"))
        .where("place <= quota")
    )
    return _fit_per_group(
        examples.select("number", "sign", "text"),
        len(families) + len(pairs),
        _train_classifier,
    )


def fit_language_model(
    docs: DataFrame,
    examples_per_side: int = 1500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    label_column: str = "lang",
    text_column: str = "text",
    max_family_size: int = 12,
    max_machines: int = 8192,
) -> LanguageModel:
    """Train a language identification model, skipping rows with a null label, null text or no letters.

    Each SVM is trained on up to about ``examples_per_side`` distinct texts per class, sampled by hash. Labels missing
    from ``families`` are clustered by n-gram similarity. No family has more than ``max_family_size`` members.

    Each SVM has 32 KiB of weights, so ``max_machines`` limits the size of the broadcast model. Family size is reduced
    until the model fits, down to one SVM per language. The default is enough for all ISO 639-3 languages.
    """
    labelled = docs.select(
        column(label_column).cast("string"), column(text_column).cast("string")
    ).toDF("lang", "text")
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(max_machines + 1)
    )
    if len(counts) > max_machines:
        raise ValueError(
            f"{label_column} has more distinct values than the {max_machines} of max_machines"
        )
    if not counts:
        return LanguageModel(
            OneVsRestClassifier((), np.zeros((0, _FEATURES), np.float32)), ()
        )

    # A family of m languages needs 1 + m (m - 1) / 2 SVMs, which is at most (m + 1) / 2 per language.
    languages = sorted(counts)
    max_size = min(max_family_size, 2 * max_machines // len(counts) - 1)
    with scratch_scope(docs.sparkSession):
        sample = _sample_per_language(labelled, counts, examples_per_side).withColumn(
            "text", F.make_valid_utf8("text")
        )
        groups = group_languages(
            languages,
            families,
            max_size,
            lambda: _compute_language_profiles(sample, languages),
        )
        weights = _train_classifiers(sample, groups, examples_per_side)
    svm_counts = [
        len(groups),
        *(math.comb(len(family.members), 2) for family in groups),
    ]
    family_weights, *member_weights = np.split(weights, np.cumsum(svm_counts)[:-1])
    members = tuple(
        OneVsOneClassifier(tuple(family.members), rows)
        for family, rows in zip(groups, member_weights)
    )
    return LanguageModel(
        OneVsRestClassifier(tuple(family.name for family in groups), family_weights),
        members,
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        column(text_column),
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 to ``docs``. Both depend only on the row's full text.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model has no languages.
    Ties resolve to the language that sorts first, or to its family. Duplicate rows get identical results. Existing
    ``lang_pred`` and ``score`` columns are replaced and all others are preserved. Empty input gives empty output.
    """
    prediction = _prediction_column(docs, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

    Rows are returned unchanged. Null texts and texts without letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.members:
        return docs.where(column(text_column).rlike(_LETTER))
    prediction = _prediction_column(docs, model, text_column)
    allowed_langs = (
        [lang for clf in model.members for lang in clf.labels]
        if languages is None
        else list(languages)
    )
    return docs.where(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )
