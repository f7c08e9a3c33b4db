"""Entry points that fit and apply each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.learning.categories import predict_categories
from starmart.learning.clusters import cluster_accounts
from starmart.learning.forecast import backtest
from starmart.learning.outliers import anomaly_scores, compute_outlier_limits
from starmart.learning.refunds import refund_probabilities
from starmart.model.star import FeedStar


def amount_outlier_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a plausible range of purchase amounts for each category."""
    return compute_outlier_limits(FeedStar.read(spark, sf_dir))


def transaction_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each valid transaction against its account and merchant baselines."""
    return anomaly_scores(FeedStar.read(spark, sf_dir))


def revenue_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's forecast and actual net revenue over the last four weeks."""
    return backtest(FeedStar.read(spark, sf_dir))


def merchant_category_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict merchant categories, to impute missing labels and cross-check existing ones."""
    return predict_categories(FeedStar.read(spark, sf_dir))


def account_spend_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts into five clusters by their mix of spending categories."""
    return cluster_accounts(FeedStar.read(spark, sf_dir))


def refund_flag_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the refund probability of recent rows and rows with a null refund flag."""
    return refund_probabilities(FeedStar.read(spark, sf_dir))
