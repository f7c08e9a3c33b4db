"""Sampling for early detection of data quality issues and manual review of exceptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import safe_divide
from starmart.model.star import FeedStar, StarSchema
from starmart.operators.reshape import aggregate_to_rows
from starmart.quality.rules import STANDARD_RULES, exception_rows, get_rule_conditions

DEFAULT_SEED = 7


def estimate_exception_rates(
    star: FeedStar, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each rule's exception rate from a random sample of the feed, using the full feed's calendar."""
    sample = star.over(star.tables["txn_feed"].sample(fraction, seed=seed))
    rule_aggs = (
        rule.labelled(sample_rows=F.count("*"), sample_hits=F.count_if(rule.broken))
        for rule in STANDARD_RULES
    )
    counts = aggregate_to_rows(sample.rows(*get_rule_conditions()), rule_aggs).drop(
        "severity"
    )
    return counts.withColumn(
        "estimated_rate", safe_divide(F.col("sample_hits"), F.col("sample_rows"))
    )


def sample_failing_ids(
    star: StarSchema, sample_size: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` failing transaction ids per rule, with the population size.

    Selects the ids with the lowest seeded hashes, so the sample is independent of row order and
    each task only shuffles its lowest `sample_size` ids per rule for the ranking.
    """
    failing_ids = exception_rows(star).distinct()
    population = failing_ids.groupBy("rule", "severity").agg(
        F.count("*").alias("population_size")
    )
    window = Window.partitionBy("rule").orderBy(
        F.xxhash64(F.lit(seed), "rule", "transaction_id"), "transaction_id"
    )
    sampled_ids = failing_ids.withColumn("ticket", F.row_number().over(window)).filter(
        F.col("ticket") <= sample_size
    )
    return sampled_ids.join(F.broadcast(population), ["rule", "severity"]).drop(
        "ticket"
    )
