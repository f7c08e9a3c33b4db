"""Tests of whether a token looks drawn at random from its alphabet, in built-in column functions only."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The alphabets of the common encodings of random bytes, narrowest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[^0-9a-zA-Z]")
# P-values are rounded up to this many steps per factor of two, down to 2 ** -40.
_STEPS_PER_HALVING, _HALVINGS = 8, 40


def infer_encoding(token: Column) -> Column:
    """The narrowest encoding that can have written a token; null for a plain word or number, or if there is none."""
    is_plain = token.rlike("^([^0-9a-z]*|[^a-zA-Z]*|[A-Z]?[^0-9A-Z]*)$")
    fitting = [
        F.when(F.btrim(token, F.lit(alphabet)) == "", name)
        for name, alphabet in ENCODINGS.items()
    ]
    return F.when(~is_plain, F.coalesce(*fitting))


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add to `token` and `encoding` how likely a random token of that length is to look at least as orderly.

    Tokens need three characters or more. The p-values are:
        p_symbols, p_classes: chi-squared tests that all symbols are equally frequent, and that digits, small
            letters, capitals and signs have their shares of the alphabet. The second has the power on short tokens.
        p_runs: a runs test on whether symbols lie in the lower or the upper half of the alphabet.
        p_serial: a test of the correlation between the values of neighbouring symbols.
        p_value: their Bonferroni combination, which holds although the tests depend on each other.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    values = F.col("values")
    length = F.length(token)
    symbols = F.length(alphabet)
    alphabets = F.create_map(
        *(F.lit(text) for entry in ENCODINGS.items() for text in entry)
    )
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - (symbols + 1) / 2
    )
    neighbours = F.zip_with(
        F.slice(values, 1, length - 1),
        F.slice(values, 2, length - 1),
        lambda a, b: a * b,
    )
    measured = tokens.withColumn("alphabet", alphabets[F.col("encoding")]).withColumn(
        "values", centred
    )
    measured = measured.withColumn("products", neighbours)

    changes = F.size(F.filter("products", lambda product: product < 0))
    tests = {
        "p_symbols": _symbol_uniformity_p_value(token, alphabet),
        "p_classes": _class_uniformity_p_value(token, alphabet),
        "p_runs": _two_sided_p_value((2 * changes - (length - 1)) / F.sqrt(length - 1)),
        "p_serial": _two_sided_p_value(
            _array_sum(F.col("products"))
            / ((symbols * symbols - 1) / 12)
            / F.sqrt(length - 1)
        ),
    }
    tested = measured.select(
        *tokens.columns, *(p_value.alias(name) for name, p_value in tests.items())
    )
    return tested.withColumn(
        "p_value", F.least(F.lit(1.0), len(tests) * F.least(*tests))
    )


def filter_random_tokens(tested: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Drop the tokens that the Benjamini-Hochberg procedure discovers not to be random.

    Truly random tokens are expected to be at most `false_discovery_rate` of those dropped. The tests gain power
    with length, so the procedure runs by itself for each encoding and doubling of the length. It needs only a
    histogram of the p-values, and the thresholds, at most 32 per encoding, are broadcast.
    """
    stratum = ["encoding", "length_class"]
    step = F.floor(
        -F.log2(F.greatest("p_value", F.lit(2.0**-_HALVINGS))) * _STEPS_PER_HALVING
    )
    graded = tested.withColumns(
        {"length_class": F.length(F.bin(F.length("token"))), "step": step}
    )
    rank = F.sum("count").over(Window.partitionBy(*stratum).orderBy(F.desc("step")))
    allowed = (
        false_discovery_rate * rank / F.sum("count").over(Window.partitionBy(*stratum))
    )
    histogram = graded.groupBy(*stratum, "step").count()
    histogram = histogram.withColumn(
        "discovered", F.pow(2.0, -F.col("step") / _STEPS_PER_HALVING) <= allowed
    )
    thresholds = (
        histogram.filter("discovered")
        .groupBy(*stratum)
        .agg(F.min("step").alias("threshold"))
    )
    judged = graded.join(F.broadcast(thresholds), stratum, "left")
    return judged.filter(
        F.isnull("threshold") | (F.col("step") < F.col("threshold"))
    ).select(*tested.columns)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Few draws per symbol skew the statistic, so it is matched to a chi-squared law by its exact three moments."""
    n = F.length(token).cast("double")
    k = F.length(alphabet).cast("double")
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    statistic = _array_sum(squares) * k / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (2 * n + k - 6) / n**2
    freedom = 8 * variance**3 / third_moment**2
    return _chi_squared_tail(
        freedom + (statistic - (k - 1)) * F.sqrt(2 * freedom / variance), freedom
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    statistic, freedom = F.lit(0.0), F.lit(-1)
    for members in map(F.lit, _CHARACTER_CLASSES):
        expected = (
            F.length(token) / F.length(alphabet) * F.regexp_count(alphabet, members)
        )
        statistic += F.zeroifnull(
            F.try_divide((F.regexp_count(token, members) - expected) ** 2, expected)
        )
        freedom += (expected > 0).cast("int")
    return _chi_squared_tail(statistic, freedom)


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By the cube-root transformation of Wilson and Hilferty."""
    variance = 2 / (9 * freedom)
    return _normal_tail((F.cbrt(statistic / freedom) - 1 + variance) / F.sqrt(variance))


def _two_sided_p_value(score: Column) -> Column:
    return 2 * _normal_tail(F.abs(score))


def _normal_tail(score: Column) -> Column:
    """The upper tail of the standard normal law, within 0.3% (Börjesson and Sundberg, 1979)."""

    def tail(z: Column) -> Column:
        beyond = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z > 0, beyond).otherwise(1 - beyond)

    # As the variable of a lambda, the score is computed once however often the formula names it.
    return F.transform(F.array(score), tail)[0]


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, number: total + number)
