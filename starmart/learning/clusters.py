"""Cluster accounts by the distribution of their purchases across categories."""

from functools import partial
from operator import itemgetter

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import IS_PURCHASE
from starmart.learning.categories import count_classes
from starmart.model.star import StarSchema
from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import lookup
from starmart.operators.ordering import with_row_number
from starmart.sources.scratch import checkpoint

_NUM_INITS = 3
# Spark requires an iteration limit, but each iteration lowers the cost, so a fit always converges to its tolerance.
_MAX_ITERATIONS = 2**31 - 1


def cluster_accounts(
    star: StarSchema, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each account a k-means `cluster` based on its share of purchases in each category.

    `distance` is the Euclidean distance to the cluster centroid, the mean profile of its accounts.
    """
    profiles = _build_spend_profiles(star)
    effective_k = len(profiles.select("shares").distinct().take(num_clusters))
    assigned = profiles.withColumn("features", array_to_vector("shares"))
    assigned = (
        _fit_best_kmeans(assigned, effective_k, seed)
        if effective_k > 1
        else assigned.withColumn("cluster", F.lit(0))
    )
    centroids = assigned.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = F.zip_with(
        "shares", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "account_id", "purchase_count", "cluster", distance.alias("distance")
    )


def _build_spend_profiles(star: StarSchema) -> DataFrame:
    """Build one row per account, with `shares` holding its fraction of purchases in each merchant category."""
    categories = with_row_number(
        star.dimension("merchant").select("category").dropna().distinct(),
        ["category"],
        "axis",
    )
    purchases = star.rows("category", matched=("merchant",), where=IS_PURCHASE)
    counts = (
        lookup(purchases, categories, ["category"], "inner")
        .groupBy("account_ref", "axis")
        .count()
    )
    per_account = counts.groupBy("account_ref").agg(
        F.sum("count").alias("purchase_count"),
        # The map is bounded at one entry per category, regardless of the account's purchase count.
        F.map_from_entries(F.collect_list(F.struct("axis", "count"))).alias("mix"),
    )
    category_indices = F.sequence(
        F.lit(1).cast("long"), F.lit(count_classes(categories))
    )
    shares = F.transform(
        category_indices,
        lambda i: F.zeroifnull(F.try_element_at("mix", i)) / F.col("purchase_count"),
    )
    known_accounts = star.describe(per_account, "account", "account_id")
    return checkpoint(
        known_accounts.select("account_id", "purchase_count", shares.alias("shares"))
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign clusters using the best of several fits: fewest empty clusters, then lowest training cost.

    A single poor initialization can merge two groups or leave a cluster empty.
    """

    def fit(seed_offset: int) -> tuple[tuple[int, float], KMeansModel]:
        k_means = KMeans(
            k=num_clusters,
            seed=seed + seed_offset,
            initSteps=num_clusters,
            maxIter=_MAX_ITERATIONS,
            tol=1e-3,
        )
        model = k_means.setPredictionCol("cluster").fit(profiles)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return (num_empty_clusters, model.summary.trainingCost), model

    fits = run_concurrently(
        profiles.sparkSession,
        *(partial(fit, seed_offset) for seed_offset in range(_NUM_INITS))
    )
    return min(fits, key=itemgetter(0))[1].transform(profiles)
