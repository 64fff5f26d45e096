"""Test that the models outperform simple baselines on held-out claims and handle edge cases."""

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from claimlake.insights.predictions import (
    DEFAULT_CUTOFF,
    claim_amount_model,
    fraud_score_model,
)
from claimlake.insights.segments import SEGMENT_FEATURES, policyholder_segments
from claimlake.schema import CUSTOMERS, POLICIES, VEHICLES
from claimlake.sources.book import Book
from tests.records import make_claim_amounts, stored
from tests.support import (
    create_book,
    collect_sorted_rows,
    run_sql,
    table,
    collect_sorted_values,
)

LATER_DATE = date(2016, 6, 1)


@pytest.fixture(scope="module")
def history(small_data):
    """Return train and test claims, split at the cutoff date and indexed by claim ID."""
    sql = """
        SELECT claim_id, incident_date, incident_severity, fraud_reported,
            total_claim_amount::DOUBLE AS amount
        FROM fact_claims JOIN fact_incidents USING (incident_id) ORDER BY claim_id"""
    claims = run_sql(small_data, sql).to_pandas().set_index("claim_id")
    is_train = claims.incident_date < DEFAULT_CUTOFF
    return claims[is_train], claims[~is_train]


@pytest.fixture(scope="module")
def odd_book(spark):
    """Build a Book with separable training claims and edge-case test claims.

    In the training set, severe incidents are high-cost and fraudulent, while light incidents are
    low-cost and legitimate. In the test set, 101 and 102 differ only in fraud label and status,
    and 101 and 103 only in amount. The others have unseen categories or nulls, or have no
    matching customer or policy.
    """
    train_records = [
        *(
            stored(n, fraud_reported=True, **make_claim_amounts(50_000))
            for n in range(1, 21)
        ),
        *(stored(n, incident_severity="Light") for n in range(21, 41)),
    ]
    test_records = [
        stored(101, incident_date=LATER_DATE, **make_claim_amounts(50_000)),
        stored(
            102,
            incident_date=LATER_DATE,
            fraud_reported=True,
            **make_claim_amounts(50_000),
        ),
        stored(103, incident_date=LATER_DATE, **make_claim_amounts(-5)),
        stored(104, incident_date=LATER_DATE, incident_severity="Light"),
        stored(
            105, incident_date=LATER_DATE, incident_severity="New", property_damage=None
        ),
        stored(
            106,
            incident_date=LATER_DATE,
            police_report_available=None,
            collision_type=None,
        ),
    ]
    records = train_records + test_records
    overrides = {
        CUSTOMERS: records[:-2],
        POLICIES: records[:-1],
        VEHICLES: [*records[:-1], stored(200, policy_number=101, auto_make="Second")],
    }
    return Book(lambda schema: table(spark, schema, overrides.get(schema, records)))


def to_series_by_claim(df, column):
    claim_ids, values = zip(*collect_sorted_rows(df, "claim_id", column))
    return pd.Series(values, index=claim_ids)


def compute_roc_auc(scores, is_fraud):
    n_pos, n_neg = is_fraud.sum(), (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_fraud_scores_beat_severity_baseline_and_are_calibrated(
    spark, small_data, history
):
    train, test = history
    scores = to_series_by_claim(fraud_score_model(spark, small_data), "fraud_score")
    baseline = test.incident_severity.map(
        train.groupby("incident_severity").fraud_reported.mean()
    )
    labels = test.fraud_reported
    assert list(scores.index) == list(test.index)
    assert compute_roc_auc(scores, labels) >= compute_roc_auc(baseline, labels) + 0.02
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_predicted_amounts_beat_median_baseline(spark, small_data, history):
    train, test = history
    predicted = to_series_by_claim(
        claim_amount_model(spark, small_data), "expected_amount"
    )
    baseline_mae = (test.amount - train.amount.median()).abs().mean()
    assert list(predicted.index) == list(test.index)
    assert (test.amount - predicted).abs().mean() <= 0.7 * baseline_mae


def test_fraud_model_scores_each_holdout_claim_once_without_target_leakage(
    spark, odd_book
):
    scores = to_series_by_claim(fraud_score_model(spark, odd_book), "fraud_score")
    assert list(scores.index) == list(range(101, 107))
    assert scores.between(0, 1).all()
    assert scores[101] == scores[102] > 0.9
    assert scores[104] < 0.1


def test_amount_model_scores_each_holdout_claim_once_without_target_leakage(
    spark, odd_book
):
    predicted = to_series_by_claim(
        claim_amount_model(spark, odd_book), "expected_amount"
    )
    assert list(predicted.index) == list(range(101, 107))
    assert predicted.between(1000, 50_000).all()
    assert (
        predicted[101]
        == predicted[102]
        == predicted[103]
        == pytest.approx(50_000, rel=0.05)
    )


@pytest.fixture(scope="module")
def many_values(spark):
    """Build a Book with high-cardinality features: 5,200 rare categories and two frequent ones.

    One frequent category is high-cost and fraudulent; the other is low-cost and legitimate.
    """

    def make_category_record(key, category, is_fraud, **overrides):
        fields = {
            "insured_hobbies": category,
            "auto_make": category,
            "fraud_reported": is_fraud,
        }
        return stored(
            key,
            **fields,
            **make_claim_amounts(60_000 if is_fraud else 600),
            **overrides,
        )

    rare = [
        make_category_record(n, f"rare {n // 2}", n % 2 == 0) for n in range(10_400)
    ]
    common = [
        make_category_record(n, f"large {n % 2}", n % 2 == 0)
        for n in range(20_000, 22_000)
    ]
    test_records = [
        make_category_record(n, f"large {n % 2}", False, incident_date=LATER_DATE)
        for n in (30_000, 30_001)
    ]
    return create_book(spark, rare + common + test_records)


def test_fraud_model_retains_signal_in_high_cardinality_features(spark, many_values):
    fraudulent, legitimate = to_series_by_claim(
        fraud_score_model(spark, many_values), "fraud_score"
    )
    assert fraudulent > 0.95
    assert legitimate < 0.05


def test_amount_model_retains_signal_in_high_cardinality_features(spark, many_values):
    predicted = to_series_by_claim(
        claim_amount_model(spark, many_values), "expected_amount"
    )
    assert list(predicted) == pytest.approx([60_000, 600], rel=0.05)


def test_fraud_model_rejects_claim_columns_as_features(spark, odd_book):
    with pytest.raises(ValueError, match="claim_status"):
        fraud_score_model(spark, odd_book, inputs=["incident_severity", "claim_status"])


@pytest.mark.parametrize("earlier", [0, 1])
@pytest.mark.parametrize("model", [fraud_score_model, claim_amount_model])
def test_models_predict_with_little_or_no_training_data(spark, model, earlier):
    book = create_book(
        spark, [stored(1)] * earlier + [stored(2, incident_date=LATER_DATE)]
    )
    ((claim_id, _, prediction),) = model(spark, book).collect()
    assert claim_id == 2
    assert 0 <= prediction < 1001


def test_segments_are_compact_and_policies_are_assigned_to_nearest_centroid(
    spark, small_data
):
    policies = policyholder_segments(spark, small_data).toArrow().to_pandas()
    features = policies[list(SEGMENT_FEATURES)].astype(float)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(policies.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(features)), policies.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert assigned_sq_distances.sum() <= 0.55 * (features**2).to_numpy().sum()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95


def test_all_segments_are_populated_despite_extreme_outlier(spark):
    premiums = [*range(100), 99_999_999]
    records = [stored(n, policy_annual_premium=Decimal(n)) for n in premiums]
    segments_df = policyholder_segments(spark, create_book(spark, records))
    assert set(collect_sorted_values(segments_df, "segment")) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("size", [0, 1, 6])
def test_identical_policies_share_a_segment_in_small_datasets(spark, size):
    records = [stored(n, policy_annual_premium=Decimal(n % 2)) for n in range(size)]
    segments_df = policyholder_segments(spark, create_book(spark, records))
    assert collect_sorted_values(segments_df, "policy_number") == list(range(size))
    assert len(
        set(collect_sorted_rows(segments_df, "policy_annual_premium", "segment"))
    ) == min(size, 2)
