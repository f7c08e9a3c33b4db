"""Test the ML models against brute-force references and holdout data. Accuracy is checked only on the sample tables."""

import math
from datetime import date, timedelta
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.learning import queries
from starmart.learning.categories import predict_categories
from starmart.learning.clusters import cluster_accounts
from starmart.learning.forecast import backtest
from starmart.learning.outliers import anomaly_scores, compute_outlier_limits
from starmart.learning.refunds import refund_probabilities
from starmart.model.star import FeedStar
from starmart.sources.inputs import Inputs
from tests.generated import hash_bucket_sql, generate_inputs, with_inflated_amounts
from tests.support import row_multiset, run_model_sql, money, txn


def reference_trim_outliers(amounts):
    remaining, iterations = amounts, 0
    while True:
        log_amounts = [math.log(amount) for amount in remaining]
        mean, max_deviation = fmean(log_amounts), 3 * pstdev(log_amounts) + 1e-9
        inliers = [
            amount
            for amount, log_amount in zip(remaining, log_amounts)
            if abs(log_amount - mean) <= max_deviation
        ]
        if len(inliers) == len(remaining):
            return (
                len(amounts),
                len(amounts) - len(remaining),
                iterations,
                min(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def test_outlier_limits_match_reference_implementation(spark, any_dir):
    amounts = run_model_sql(
        any_dir, "SELECT category, list(amount) FROM feed WHERE is_purchase GROUP BY 1"
    )
    expected = [
        (category, *reference_trim_outliers(values)) for category, values in amounts
    ]
    assert row_multiset(queries.amount_outlier_limits(spark, any_dir)) == row_multiset(
        expected
    )


def test_outlier_limits_handle_boundary_values_and_multiple_iterations(make_inputs):
    amounts = {
        1: ["1000000.00"] * 9 + ["1000000.01"],
        2: [10] * 30 + [11, 20, 10**3, 10**6, 10**15],
        3: ["0.01"],
    }
    feed = [
        txn("T", merchant=merchant, amount=amount)
        for merchant, values in amounts.items()
        for amount in values
    ]
    expected = [
        (category, *reference_trim_outliers([money(amount) for amount in values]))
        for category, values in zip(["Food", "Fuel", None], amounts.values())
    ]
    assert [row[3] for row in expected] == [0, 5, 0]
    assert row_multiset(
        compute_outlier_limits(FeedStar(make_inputs(txn_feed=feed)))
    ) == row_multiset(expected)


def test_anomaly_scores_cover_exactly_the_valid_rows(spark, any_dir):
    scores = queries.transaction_anomaly_scores(spark, any_dir)
    has_score = F.coalesce(F.col("anomaly_score").between(0, 1e6), F.lit(False))
    valid_rows_sql = "SELECT transaction_id, amount, amount IS NOT NULL FROM feed WHERE len(broken_rules) = 0"
    assert row_multiset(
        scores.select("transaction_id", "amount", has_score)
    ) == row_multiset(run_model_sql(any_dir, valid_rows_sql))


def test_anomaly_must_be_outlier_for_both_account_and_merchant(make_inputs):
    feed = [txn(f"S{n}", "A1", 1, amount=8 + n % 5) for n in range(200)]
    feed += [txn(f"L{n}", "A2", 2, amount=900 + n) for n in range(200)]
    feed += [
        txn("both", "A1", 1, amount=1000),
        txn("account only", "A1", 2, amount=1000),
    ]
    anomalies_df = anomaly_scores(FeedStar(make_inputs(txn_feed=feed))).filter(
        "is_anomaly"
    )
    assert [row.transaction_id for row in anomalies_df.collect()] == ["both"]


def test_injected_outliers_get_top_anomaly_scores(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    star = FeedStar(
        {**inputs, "txn_feed": with_inflated_amounts(inputs["txn_feed"], one_in=300)}
    )
    scores = anomaly_scores(star).dropna(subset="anomaly_score").toPandas()
    injected_ranks = scores.anomaly_score.rank(pct=True)[
        scores.transaction_id.str.startswith("!")
    ]
    assert len(injected_ranks) > 100 and (injected_ranks > 0.98).mean() > 0.9


def test_forecast_outperforms_mean_baseline_on_large_feed(spark):
    inputs = generate_inputs(spark, 2_000_000, days=1_000)
    # Volume grows by 50% over the period and is 20% higher on weekends.
    sample_rate_sql = "(0.5 + datediff(DATE(txn_date), '2024-01-01') / 4000) * IF(weekday(DATE(txn_date)) >= 5, 1.2, 1)"
    feed = with_inflated_amounts(
        inputs["txn_feed"].filter(
            f"{hash_bucket_sql('kept', 1_000)} < 1000 * {sample_rate_sql}"
        ),
        one_in=2_000,
    )
    star = FeedStar({**inputs, "txn_feed": feed})
    result = backtest(star).toPandas().astype({"actual_net": float})
    train_df = star.rows("category").filter(F.col("txn_day") < result.date.min())
    baseline_means = dict(
        train_df.groupBy("category")
        .agg(F.sum("signed_amount").cast("double") / (1_000 - 28))
        .collect()
    )
    assert feed.count() > 1_000_000
    error = math.dist(result.actual_net, result.forecast_net)
    assert error <= 0.8 * math.dist(
        result.actual_net, result.category.map(baseline_means)
    )


def test_forecast_covers_last_four_weeks_with_error_comparable_to_mean_baseline(
    spark, any_dir, odd_dir
):
    totals = run_model_sql(
        any_dir,
        "SELECT category, date, coalesce(sum(signed_amount), 0) FROM dated GROUP BY ALL",
    )
    daily_net = {(category, day): net for category, day, net in totals}
    start_date = min(day for _, day in daily_net)
    end_date = max(day for _, day in daily_net)
    holdout_dates = [end_date - timedelta(days) for days in range(28)]
    baseline_means = {}
    for (category, day), net in daily_net.items():
        if day < min(holdout_dates):
            baseline_means[category] = (
                baseline_means.get(category, 0)
                + float(net) / (min(holdout_dates) - start_date).days
            )

    result = queries.revenue_forecast(spark, any_dir).collect()
    expected = [
        (category, day, daily_net.get((category, day), 0))
        for category in baseline_means
        for day in holdout_dates
    ]
    assert row_multiset(row[:3] for row in result) == row_multiset(expected)
    assert all(math.isfinite(row.forecast_net) for row in result)
    if any_dir != odd_dir:
        actual = [float(row.actual_net) for row in result]
        error = math.dist(actual, [row.forecast_net for row in result])
        assert error <= 1.1 * math.dist(
            actual, [baseline_means[row.category] for row in result]
        )


def test_forecast_learns_trend_and_weekly_seasonality_without_holdout_leakage(
    make_inputs,
):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(200)]

    def run_backtest(holdout_amount):
        feed = [
            txn("T", day=day.isoformat(), amount=10 if n < 172 else holdout_amount)
            for n, day in enumerate(days)
            for _ in range((20 + n // 10) * (3 if day.weekday() >= 5 else 1))
        ]
        return backtest(FeedStar(make_inputs(txn_feed=feed))).orderBy("date").toPandas()

    normal_result = run_backtest(10)
    inflated_result = run_backtest(1000)
    assert list(normal_result.forecast_net) == pytest.approx(
        list(normal_result.actual_net.astype(float)), rel=0.15
    )
    assert list(inflated_result.forecast_net) == pytest.approx(
        list(normal_result.forecast_net)
    )


def test_category_prediction_is_correct_for_most_merchants(spark, any_dir, odd_dir):
    expected = run_model_sql(
        any_dir,
        """SELECT merchant_id, count(*) AS n, category FROM feed
           WHERE is_purchase AND merchant_key IS NOT NULL GROUP BY ALL HAVING n >= 10""",
    )
    result = queries.merchant_category_prediction(spark, any_dir).collect()
    assert row_multiset(row[:3] for row in result) == row_multiset(expected)
    assert {row.predicted_category for row in result} <= {
        row.category for row in result
    } - {None}
    if any_dir != odd_dir:
        assert (
            fmean(
                row.predicted_category == row.category
                for row in result
                if row.category is not None
            )
            >= 0.6
        )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [(["a", "b"], ["b", "a"]), (["a", None], [None, "a"]), ([None], [None])],
)
def test_category_prediction_has_no_label_leakage(make_inputs, labels, predicted):
    merchants = [(n, "Shop", label) for n, label in enumerate(labels)]
    inputs = make_inputs(
        merchants=merchants,
        txn_feed=[txn("T", merchant=n, amount=10**n) for n, *_ in merchants] * 10,
    )
    assert [
        row.predicted_category
        for row in sorted(predict_categories(FeedStar(inputs)).collect())
    ] == predicted


def test_clusters_are_compact_and_centroid_distances_are_correct(
    spark, any_dir, odd_dir
):
    purchase_filter = "is_purchase AND account_key IS NOT NULL AND category IS NOT NULL"
    purchases = run_model_sql(
        any_dir, f"SELECT account_id, category FROM feed WHERE {purchase_filter}"
    )
    counts = pd.crosstab(*(pd.Series(column) for column in zip(*purchases)))
    result = (
        queries.account_spend_clusters(spark, any_dir)
        .toPandas()
        .set_index("account_id")
    )
    assert result.purchase_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.cluster) == set(range(5))

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[result.index]
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    assert list(result.distance) == pytest.approx(list(assigned_distances))
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.97
    if any_dir != odd_dir:
        assert (assigned_distances**2).sum() <= 0.75 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()


@pytest.mark.parametrize("different", [1, 3, 5])
def test_rare_profiles_form_separate_clusters(make_inputs, different):
    accounts = [(f"A{n}", None, None, None) for n in range(300)]
    feed = [txn("T", account_id) for account_id, *_ in accounts] + [
        txn("T", "A1", merchant=2)
    ] * 50 * (different > 1)
    for n in range(2, different):
        feed += [txn("T", f"A{n}")] * (500 + n) + [txn("T", f"A{n}", merchant=2)]
    result = cluster_accounts(
        FeedStar(make_inputs(accounts=accounts, txn_feed=feed))
    ).toPandas()
    assert set(result.cluster) == set(range(different))
    assert result.distance.max() == pytest.approx(0)


def test_refund_probabilities_outperform_training_base_rate(spark, any_dir, odd_dir):
    cutoff = "(SELECT max(epoch(received_at)) - 180 * 86400 FROM txn_feed)"
    train_filter = f"(is_refund IS NOT NULL AND epoch(received_at) <= {cutoff})"
    expected = run_model_sql(
        any_dir,
        f"SELECT transaction_id, received_at, amount, is_refund FROM feed WHERE NOT {train_filter}",
    )
    ((base_rate,),) = run_model_sql(
        any_dir, f"SELECT avg(is_refund::INTEGER) FROM txn_feed WHERE {train_filter}"
    )
    result = list(
        row_multiset(queries.refund_flag_prediction(spark, any_dir)).elements()
    )
    assert row_multiset(row[:4] for row in result) == row_multiset(expected)
    assert all(0 < row[4] < 1 for row in result)

    def log_loss(predictions):
        return -fmean(
            math.log(prob if label else 1 - prob)
            for label, prob in predictions
            if label is not None
        )

    if any_dir != odd_dir:
        assert log_loss(row[3:] for row in result) <= 0.6 * log_loss(
            (row[3], base_rate) for row in result
        )


def test_refund_probabilities_have_no_label_leakage(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    feed = inputs["txn_feed"]
    is_recent = (
        F.unix_seconds("received_at")
        > feed.agg(F.max(F.unix_seconds("received_at"))).first()[0] - 179 * 86_400
    )
    flipped_feed = feed.withColumn("is_refund", F.col("is_refund") != is_recent)
    before, after = (
        refund_probabilities(FeedStar({**inputs, "txn_feed": df}))
        for df in (feed, flipped_feed)
    )
    assert row_multiset(before.drop("is_refund")) == row_multiset(
        after.drop("is_refund")
    )
