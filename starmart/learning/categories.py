"""Predict a merchant's category from its transaction patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import IS_PURCHASE
from starmart.model.star import StarSchema
from starmart.operators.joins import lookup
from starmart.operators.ordering import with_row_number
from starmart.sources.scratch import materialize

# Model cost scales with rows times classes, so categories should come from a fixed taxonomy, not free text.
MAX_CLASSES = 10_000

_FEATURES = ("price_level", "price_spread", "refund_share", "weekend_share")
# Prior that smooths each feature's per-category variance, weighted as one additional merchant.
_PRIOR_VARIANCE = 0.02


def predict_categories(star: StarSchema, min_purchases: int = 10) -> DataFrame:
    """Return `category` and `predicted_category` for each known merchant with at least `min_purchases` purchases.

    The model is Gaussian naive Bayes over four features. It consists only of per-category sums, so
    subtracting a merchant's own contribution gives a leave-one-out prediction
    without refitting.
    """
    merchants = materialize(_build_merchant_features(star, min_purchases))
    class_stats = (
        merchants.dropna(subset="category")
        .groupBy(F.col("category").alias("label"))
        .agg(
            F.count("*").alias("members"),
            *(F.sum(feature).alias(f"{feature}_sum") for feature in _FEATURES),
            *(
                F.sum(F.col(feature) ** 2).alias(f"{feature}_squares")
                for feature in _FEATURES
            ),
        )
    )
    model = with_row_number(class_stats, ["label"], "class")
    class_ids = F.explode(
        F.sequence(F.lit(1).cast("long"), F.lit(max(count_classes(model), 1)))
    )
    is_own_class = F.col("category").eqNullSafe(F.col("label")).cast("int")
    scored = (
        lookup(merchants.withColumn("class", class_ids), model, ["class"])
        .withColumns({"own": is_own_class, "others": F.col("members") - is_own_class})
        .withColumn(
            "score",
            F.when(
                F.col("others") > 0, F.log("others") + sum(map(_log_density, _FEATURES))
            ),
        )
    )
    best_class = F.max_by(
        "class", F.when(F.col("score").isNotNull(), F.struct("score", "class"))
    ).alias("class")
    predictions = scored.groupBy("merchant_id", "purchase_count", "category").agg(
        best_class
    )
    labels = model.select("class", F.col("label").alias("predicted_category"))
    return lookup(predictions, labels, ["class"]).drop("class")


def count_classes(classes: DataFrame) -> int:
    """Return the number of classes, raising ValueError if it exceeds `MAX_CLASSES`."""
    if (count := classes.count()) > MAX_CLASSES:
        raise ValueError(
            f"{count} distinct categories are too many to learn from; conform the labels first"
        )
    return count


def _build_merchant_features(star: StarSchema, min_purchases: int) -> DataFrame:
    """Compute per-merchant features. Shares are square-rooted to stabilize variance across rare and common events."""
    log_price = F.when(F.expr(IS_PURCHASE), F.log("amount"))
    features = star.fact.groupBy("merchant_ref").agg(
        F.count(log_price).alias("purchase_count"),
        F.avg(log_price).alias("price_level"),
        F.stddev_pop(log_price).alias("price_spread"),
        F.sqrt(F.count_if("is_refund") / F.count("*")).alias("refund_share"),
        F.sqrt(F.count_if(F.weekday("txn_day") >= 5) / F.count("*")).alias(
            "weekend_share"
        ),
    )
    return star.describe(
        features.filter(F.col("purchase_count") >= min_purchases),
        "merchant",
        "merchant_id",
        "category",
    )


def _log_density(trait: str) -> Column:
    value = F.col(trait)
    is_own_class = F.col("own")
    num_others = F.col("others")
    mean = (F.col(f"{trait}_sum") - is_own_class * value) / num_others
    sum_squared_deviations = (
        F.col(f"{trait}_squares") - is_own_class * value**2 - num_others * mean**2
    )
    variance = (F.abs(sum_squared_deviations) + _PRIOR_VARIANCE) / num_others
    return -(F.log(variance) + (value - mean) ** 2 / variance) / 2
