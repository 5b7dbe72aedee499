"""Predict the probability that a client is valid from their accounts and holdings.

Clients are assigned to folds by a hash of their id, and each fold is scored by a logistic regression
fitted on the other folds. A client's own label never leaks into their score, in this run or a later one,
so a low score can be used to flag a suspect status.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.models.features import SIZE_COLUMNS, client_business
from broadsheet.session import map_concurrently
from broadsheet.sources.reader import Sources
from broadsheet.sources.scratch import materialize
from broadsheet.sources.snapshots import SnapshotTable, Version

NUM_FOLDS = 3

# Number of score bins used to compute the area under the ROC curve.
_SCORE_BINS = 10_000


def _feature_sql(as_of: date) -> dict[str, str]:
    def years_since(column: str) -> str:
        return f"coalesce(greatest(datediff(DATE '{as_of}', {column}), 0) / 365D, 0)"

    return {
        **{f"log_{name}": f"log1p({name})" for name in SIZE_COLUMNS},
        "no_account_date": "double(first_opened IS NULL)",
        "no_value": "double(market_value = 0)",
        "years_as_client": f"least({years_since('first_opened')}, 25)",
        "years_idle": f"least({years_since('last_booked')}, 25)",
    }


def build_labelled_features(sources: Sources, as_of: date) -> DataFrame:
    """Return each registered client's ``fold``, ``label`` (1, 0 or null) and ``features`` array at ``as_of``."""
    clients = client_business(sources).join(
        sources["client_status"], "client_id", "left"
    )
    return clients.selectExpr(
        "client_id",
        f"CAST(pmod(xxhash64(client_id), {NUM_FOLDS}) AS INT) AS fold",
        "CASE valid_client WHEN '1' THEN 1 WHEN '0' THEN 0 END AS label",
        f"array({', '.join(_feature_sql(as_of).values())}) AS features",
    )


def _fit_fold(train_df: DataFrame, num_valid: int, num_invalid: int) -> dict:
    """Fit the intercept and weights for one fold. Fall back to a smoothed base rate if either class is missing."""
    if not num_valid or not num_invalid:
        return {
            "intercept": math.log((num_valid + 1) / (num_invalid + 1)),
            "weights": [],
        }
    # With so few features, Newton's method converges in a few passes over the data, whereas L-BFGS needs dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, maxIter=10, tol=0.05
    ).fit(train_df)
    return {
        "intercept": model.intercept,
        "weights": model.coefficients.toArray().tolist(),
    }


def score_clients(features: DataFrame, model_version: Version) -> DataFrame:
    """Apply the stored models to ``build_labelled_features`` rows, returning ``client_id``, ``label`` and ``score``."""
    fold_margin_exprs = (
        " + ".join(
            [
                f"{model['intercept']!r}D",
                *(f"{w!r}D * features[{i}]" for i, w in enumerate(model["weights"])),
            ]
        )
        for model in model_version.notes["models"]
    )
    margin_expr = (
        "CASE fold "
        + " ".join(
            f"WHEN {fold} THEN {sql}" for fold, sql in enumerate(fold_margin_exprs)
        )
        + " END"
    )
    return features.selectExpr(
        "client_id", "label", f"1 / (1 + exp(-({margin_expr}))) AS score"
    )


def compute_holdout_metrics(scores: DataFrame) -> dict:
    """Compute the number of ``labelled`` clients and their ``mean_label``, ``mean_score`` and ``auc``."""
    bins = (
        scores.where("label IS NOT NULL")
        .groupBy(F.expr(f"floor(score * {_SCORE_BINS}) AS step"))
        .agg(
            F.expr("double(sum(label)) AS valid"),
            F.expr("sum(1 - label) AS invalid"),
            F.expr("sum(score) AS score"),
        )
    )
    ranked_bins = bins.selectExpr(
        "*",
        "sum(invalid) OVER (PARTITION BY step < 0 ORDER BY step) - invalid / 2 AS beaten",
    )
    metrics = ranked_bins.selectExpr(
        "coalesce(bigint(sum(valid + invalid)), 0) AS labelled",
        "try_divide(sum(valid), sum(valid + invalid)) AS mean_label",
        "try_divide(sum(score), sum(valid + invalid)) AS mean_score",
        "try_divide(sum(valid * beaten), sum(valid) * sum(invalid)) AS auc",
    )
    return metrics.first().asDict()


def train_validity_model(
    sources: Sources, target: SnapshotTable, as_of: date
) -> Version:
    """Publish every client's score. The version's notes store the ``models`` and holdout metrics (``quality``)."""
    features = materialize(build_labelled_features(sources, as_of), "client_features")
    labelled_df = features.where("label IS NOT NULL").withColumn(
        "features", array_to_vector("features")
    )
    label_counts = labelled_df.groupBy("fold", "label").count().collect()

    def fit_excluding_fold(fold: int) -> dict:
        num_valid, num_invalid = (
            sum(
                n
                for row_fold, row_label, n in label_counts
                if row_fold != fold and row_label == label
            )
            for label in (1, 0)
        )
        return _fit_fold(labelled_df.where(f"fold != {fold}"), num_valid, num_invalid)

    with target.draft() as draft:
        draft.notes["features"] = list(_feature_sql(as_of))
        draft.notes["models"] = map_concurrently(
            sources.spark, fit_excluding_fold, range(NUM_FOLDS)
        )
        draft.write(score_clients(features, draft))
        draft.notes["quality"] = compute_holdout_metrics(draft.read())
    return draft
