"""Train on historical claims to predict the fraud risk and cost of later claims.

Both models are linear in tokens such as ``incident_severity=Heavy``. Claims with the same tokens
are first aggregated into one weighted example, which gives the same model. The history is therefore
read once, and the estimator iterates over a table whose size plateaus as the claim count grows.

Feature hashing gives every value a weight regardless of cardinality, and unseen values contribute
nothing. Each value is hashed to two features, so values stay distinguishable unless both collide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.details import (
    select_claim_details,
    join_to_claims,
    join_policyholders,
)
from claimlake.operators.slicing import get_source_table
from claimlake.schema import CLAIMS, INCIDENTS
from claimlake.sources.book import Book
from claimlake.sources.scratch import materialize
from claimlake.sources.tables import Source, open_book

DEFAULT_CUTOFF = date(2016, 1, 1)

# Features that improved the predictions for 2015 when training on earlier years.
FRAUD_FEATURES = (
    "incident_severity",
    "incident_state",
    "witnesses",
    "police_report_available",
    "insured_occupation",
    "insured_hobbies",
)
COST_FEATURES = (
    "incident_severity",
    "incident_state",
    "bodily_injuries",
    "property_damage",
    "auto_make",
)

_NUM_FEATURES = 2**18
_TRAINING_PARAMS = {"weightCol": "claims", "regParam": 1e-3, "maxIter": 30, "tol": 1e-4}
_MAX_CLAIM_AMOUNT = 1e10


@dataclass(frozen=True)
class _PredictionTask:
    """A target column of the claims table and the model configuration used to predict it.

    Attributes:
        label: The numeric training label derived from the target column.
        prediction: The output column name and its expression over the fitted model's output.
    """

    outcome: str
    label: Column
    learner: Estimator
    prediction: tuple[str, Column]


def fraud_score_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    inputs: Sequence[str] = FRAUD_FEATURES,
) -> DataFrame:
    """Predict the fraud probability of each claim with an incident on or after ``cutoff``.

    The model is trained only on the fraud flags of earlier claims, and its scores help prioritise
    investigations. ``inputs`` are feature columns from the incident, policy or customer.
    """
    book = open_book(spark, source)
    task = _PredictionTask(
        outcome="fraud_reported",
        label=F.expr("double(fraud_reported)"),
        learner=LogisticRegression(**_TRAINING_PARAMS),
        prediction=("fraud_score", vector_to_array(F.col("probability"))[1]),
    )
    policyholders = join_policyholders(book, book.policies, book.customers, "left")
    return _fit_and_predict(
        task, _build_examples(book, policyholders, inputs, task.outcome), inputs, cutoff
    )


def claim_amount_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    inputs: Sequence[str] = COST_FEATURES,
) -> DataFrame:
    """Predict the typical cost of each claim with an incident on or after ``cutoff``.

    The model is trained only on earlier claims. Its predictions serve as early estimates and as a
    baseline for detecting inflated claims. ``inputs`` are feature columns from the incident or the
    policy's first vehicle.
    """
    book = open_book(spark, source)
    # Use a log scale: cost factors are multiplicative, and outliers in the millions won't dominate.
    predicted_amount = F.expr(
        f"least(greatest(expm1(prediction), 0), {_MAX_CLAIM_AMOUNT}D)"
    )
    task = _PredictionTask(
        outcome="total_claim_amount",
        label=F.expr("log1p(greatest(total_claim_amount, 0))"),
        learner=LinearRegression(solver="l-bfgs", **_TRAINING_PARAMS),
        prediction=("expected_amount", predicted_amount),
    )
    min_vehicle_ids = book.vehicles.groupBy("policy_number").agg(
        F.min("vehicle_id").alias("vehicle_id")
    )
    vehicles = book.vehicles.join(
        min_vehicle_ids.select("vehicle_id"), "vehicle_id", "left_semi"
    )
    return _fit_and_predict(
        task, _build_examples(book, vehicles, inputs, task.outcome), inputs, cutoff
    )


def _build_examples(
    book: Book, policy_details: DataFrame, inputs: Sequence[str], target_column: str
) -> DataFrame:
    """Build exactly one row per claim that has an incident. A missing policy gives null features."""
    if leaking_columns := [name for name in inputs if get_source_table(name) is CLAIMS]:
        raise ValueError(
            f"A claim's own columns would give its outcome away: {leaking_columns}"
        )
    incident_columns = [name for name in inputs if get_source_table(name) is INCIDENTS]
    policy_columns = [name for name in inputs if name not in incident_columns]
    columns = dict.fromkeys(
        ["claim_id", target_column, "policy_number", "incident_date", *incident_columns]
    )
    claims = select_claim_details(book, list(columns))
    policy_features = policy_details.select("policy_number", *policy_columns)
    enriched_claims = join_to_claims(
        book, claims, policy_features, "policy_number", "left"
    )
    return materialize(enriched_claims.drop("policy_number"))


def _fit_and_predict(
    task: _PredictionTask, examples: DataFrame, inputs: Sequence[str], cutoff: date
) -> DataFrame:
    """Fit on examples before ``cutoff`` and score the rest, predicting 0 without training data."""
    output_column, prediction = task.prediction
    is_training = F.col("incident_date") < cutoff
    tokens = F.array(
        *(F.concat_ws(sep, F.lit(name), name) for name in inputs for sep in "=:")
    )
    scoring_df = examples.filter(~is_training).withColumn("tokens", tokens)
    # Average only labels with the same floor, so that classes 0 and 1 stay separate.
    training_df = materialize(
        examples.filter(is_training)
        .groupBy(*inputs, F.floor(task.label).alias("label_floor"))
        .agg(F.avg(task.label).alias("label"), F.count("*").alias("claims"))
    )
    if training_df.isEmpty():
        return scoring_df.select(
            "claim_id", task.outcome, F.lit(0.0).alias(output_column)
        )
    encoder = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
    )
    model = task.learner.fit(
        encoder.transform(training_df.withColumn("tokens", tokens))
    )
    predictions = model.transform(encoder.transform(scoring_df))
    return predictions.select("claim_id", task.outcome, prediction.alias(output_column))
