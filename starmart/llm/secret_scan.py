"""Secret detection and redaction using only DataFrame operations.

Three regular expressions match well-known secret formats. In addition, every long token that fits a known encoding
goes through the tests in `starmart.llm.randomness`. It is reported as a secret of kind "random" unless the tests
show it to be non-random, as names and paths are.

The corpus is scanned once, and only the matches are shuffled. Null text is treated as empty, duplicate rows get the
same spans, and rows with duplicate or null ids are each evaluated on their own text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.randomness import infer_encoding, filter_random_tokens, with_p_values
from starmart.llm.runtime import MAX_BROADCAST_ROWS, row_key, materialize_to_storage

RANDOM = "random"
# Regex for each kind of secret. The order here breaks ties between spans with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    RANDOM: r"[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED_VALUE_CHARS = 8

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array of (kind, start, end) sorted by start, then `PATTERNS` order.

    A span covers the full match, as zero-based code point offsets with an exclusive end. Spans of the same kind
    never overlap; spans of different kinds may.
    """
    spans = _find_secret_spans(docs, false_discovery_rate)
    kind_order = F.array_position(F.lit(list(PATTERNS)), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_order.alias("order"), "kind", "end"))
    )
    sorted_spans = F.transform(
        sorted_spans, lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    joined, doc_spans = _join_span_summary(docs, spans, spans, sorted_spans)
    return joined.select(
        docs["doc_id"],
        F.coalesce(doc_spans, F.array()).cast(_SPANS_SCHEMA).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[SECRET]",
    length_column: str | None = None,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace each run of overlapping or adjacent secrets in `text` with `placeholder`, keeping all rows and columns.

    If `docs` contains `length_column`, it is updated to the new character count for redacted rows.
    """
    spans = _find_secret_spans(docs, false_discovery_rate)
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_prev_end = spans.withColumn(
        "covered", F.max("end").over(preceding_window)
    )
    is_run_start = F.isnull("covered") | (F.col("start") > F.col("covered"))
    gap = F.when(
        is_run_start,
        F.struct(F.zeroifnull("covered").alias("start"), F.col("start").alias("end")),
    )
    unredacted_ranges = F.struct(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("rest")
    )
    joined, unredacted_ranges = _join_span_summary(
        docs, spans, spans_with_prev_end, unredacted_ranges
    )

    text = docs["text"]
    segments = F.transform(
        unredacted_ranges["gaps"],
        lambda gap: F.substr(text, gap["start"] + 1, gap["end"] - gap["start"]),
    )
    redacted = F.array_join(
        F.array_append(segments, F.substr(text, unredacted_ranges["rest"] + 1)),
        placeholder,
    )
    column_updates = {"text": F.coalesce(redacted, text)}
    if length_column in docs.columns:
        column_updates[length_column] = F.coalesce(
            F.length(redacted), docs[length_column]
        )
    return joined.withColumns(column_updates).drop(unredacted_ranges)


def _join_span_summary(
    docs: DataFrame, spans: DataFrame, rows: DataFrame, summary: Column
) -> tuple[DataFrame, Column]:
    """Aggregate `rows` per document and left-join to `docs`, returning the result and its summary column.

    The row count of the materialized `spans` bounds the size of the aggregate, so it determines the join strategy.
    """
    summary_name = "_" * max(map(len, docs.columns)) + "secrets"
    summaries = rows.groupBy("row").agg(summary.alias(summary_name))
    summaries = (
        F.broadcast(summaries)
        if spans.count() <= MAX_BROADCAST_ROWS
        else summaries.hint("merge")
    )
    return docs.join(summaries, row_key(docs) == summaries["row"], "left").drop(
        summaries["row"]
    ), F.col(summary_name)


def _find_secret_spans(docs: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return (row, kind, start, end) for every secret. Each distinct token is tested for randomness only once."""
    matches = materialize_to_storage(_find_pattern_matches(docs))
    candidates = matches.filter(F.col("kind") == RANDOM)
    scored_tokens = materialize_to_storage(
        with_p_values(candidates.select("token", "encoding").distinct())
    )
    random_matches = candidates.join(
        filter_random_tokens(scored_tokens, false_discovery_rate).hint("merge"),
        "token",
        "left_semi",
    )
    return materialize_to_storage(
        matches.filter(F.col("kind") != RANDOM)
        .unionByName(random_matches)
        .select("row", "kind", "start", "end")
    )


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Find all pattern matches, deriving their offsets from a running sum of match and gap lengths."""
    text = F.col("text")
    kind = F.col("kind")
    token = F.col("token")
    tokens_by_kind = [
        F.struct(
            F.lit(name).alias("kind"),
            F.regexp_extract_all(text, F.lit(pattern), 0).alias("tokens"),
        )
        for name, pattern in PATTERNS.items()
    ]
    gaps = F.coalesce(
        *(
            F.when(kind == name, F.split(text, pattern))
            for name, pattern in PATTERNS.items()
        )
    )
    matches = (
        docs.select(row_key(docs).alias("row"), text.cast("string"))
        .select("row", "text", F.inline(F.array(*tokens_by_kind)))
        .filter(F.size("tokens") > 0)
        .select(
            "row",
            "kind",
            F.posexplode(F.arrays_zip("tokens", gaps.alias("gaps"))).alias(
                "number", "match"
            ),
        )
        .select(
            "row",
            "kind",
            "number",
            F.col("match.tokens").alias("token"),
            F.length("match.gaps").alias("gap"),
        )
        .dropna(subset="token")
        .distinct()
    )
    end = F.sum(F.col("gap") + F.length(token)).over(
        Window.partitionBy("row", "kind").orderBy("number")
    )
    matches_with_offsets = matches.withColumns(
        {"end": end, "encoding": F.when(kind == RANDOM, infer_encoding(token))}
    )
    has_min_value_length = (
        F.length(F.regexp_extract(token, PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_VALUE_CHARS
    )
    is_valid = (
        F.when(kind == "assign", has_min_value_length)
        .when(kind == RANDOM, F.isnotnull("encoding"))
        .otherwise(True)
    )
    start = (F.col("end") - F.length(token)).alias("start")
    candidate = F.when(kind == RANDOM, token).alias("token")
    return matches_with_offsets.filter(is_valid).select(
        "row", "kind", start, "end", candidate, "encoding"
    )
