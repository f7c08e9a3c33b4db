"""Helpers for building small synthetic test corpora."""

import random

DOCS_SCHEMA = "doc_id long, text string"
# Extra column names chosen to collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "kind",
    "start",
    "end",
    "spans",
    "count",
    "node",
    "bucket",
    "part",
    "chunk",
    "score",
    "ids",
    "language",
    "token",
    "content",
    "original",
    "size",
    "kept",
    "place",
    "in_target",
    "query_id",
    "_secrets",
)


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(random_words(rng, num_words, alphabet))


def zipf_text(rng: random.Random, vocabulary: list[str], num_words: int) -> str:
    return " ".join(
        rng.choices(
            vocabulary,
            [1 / rank for rank in range(1, len(vocabulary) + 1)],
            k=num_words,
        )
    )


def plain_words(text: str | None) -> list[str]:
    return "".join(
        character.lower() if character.isalnum() else " " for character in text or ""
    ).split()


def create_df(spark, rows, schema: str = DOCS_SCHEMA, partitions: int = 3):
    """Create a partitioned DataFrame from `rows`, adding any `CONFLICTING_COLUMNS` not already in the schema."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, partitions), schema)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
