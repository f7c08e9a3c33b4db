"""Hot key detection and salting for skewed data."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizing import get_shuffle_partitions
from starmart.sources.scratch import materialize

# One row in this many is sampled.
SAMPLE_ONE_IN = 100
# A hot key's salt buckets are sized so that at least this many fit in an average shuffle partition.
SPLITS_PER_PARTITION = 8
# A salt bucket need not be smaller than 1 / MAX_SLOTS of the rows. This caps the hot key count and broadcast size.
MAX_SLOTS = 1_000_000
# Each salt bucket becomes a file on write, so use only about this many.
WRITE_SALT_BUCKETS = 24
# Minimum number of sampled rows needed to estimate a key's frequency.
MIN_SAMPLED_ROWS = 10

SPREAD, PIECES = "_spread", "_pieces"
_HASH = "_key_hash"

Key = Sequence[str]


def row_salt(rows: DataFrame) -> Column:
    """Return a salt that can separate identical rows and, unlike a random one, is stable across task retries.

    Uses the row index within the Parquet file if available, and the partition ID otherwise.
    """
    if SPREAD in rows.columns:
        return F.col(SPREAD)
    row_index = _file_metadata(rows, "row_index")
    return F.spark_partition_id() if row_index is None else F.zeroifnull(row_index)


def with_row_salt(rows: DataFrame) -> DataFrame:
    """Add `row_salt` as a column. Call this before transformations that lose the source file metadata."""
    return rows.withColumn(SPREAD, row_salt(rows))


class HotKeys:
    """The keys that account for more than 1 / `slots` of a table's rows, sampled once per set of key columns.

    They are kept in Spark as a small table of hashes. They affect only load balancing, never results.
    """

    def __init__(self, rows: DataFrame, slots: int | None = None):
        self._rows = rows
        self._slots = min(
            slots or SPLITS_PER_PARTITION * get_shuffle_partitions(rows), MAX_SLOTS
        )
        self._tables: dict[tuple[str, ...], DataFrame | None] = {}

    def find(self, *keys: Key) -> list[bool]:
        """Return whether each set of key columns has a hot key. All uncached sets share a single sample."""
        if uncached := list(
            dict.fromkeys(tuple(key) for key in keys if tuple(key) not in self._tables)
        ):
            self._tables.update(zip(uncached, self._sample(uncached)))
        return [self._tables[tuple(key)] is not None for key in keys]

    def with_pieces(self, rows: DataFrame, key: Key) -> DataFrame:
        """Add `PIECES`, each key's salt bucket count, to any DataFrame with a `key` that `find` reported as hot."""
        bucket_counts = F.broadcast(self._tables[tuple(key)])
        joined = rows.withColumn(_HASH, self._hash(key)).join(
            bucket_counts, _HASH, "left"
        )
        return joined.drop(_HASH).fillna({PIECES: 1})

    def _hash(self, key: Key) -> Column:
        return F.xxhash64(
            *(F.col(name).cast(self._rows.schema[name].dataType) for name in key)
        )

    def _sample(self, keys: list[Key]) -> list[DataFrame | None]:
        hashes = F.posexplode(F.array(*map(self._hash, keys))).alias("set", _HASH)
        sampled = self._rows.sample(1 / SAMPLE_ONE_IN, seed=0).select(hashes)
        # Each set's subtotal row (null hash) holds the total sample size.
        counts = sampled.groupingSets([["set", _HASH], ["set"]], "set", _HASH).count()
        counts = materialize(counts.filter(F.col("count") >= MIN_SAMPLED_ROWS))
        set_filters = [
            (F.col("set") == i) & F.isnotnull(_HASH) for i in range(len(keys))
        ]
        sample_size, *max_counts = counts.agg(
            F.max("count"),
            *(F.max(F.when(in_set, F.col("count"))) for in_set in set_filters),
        ).first()
        num_buckets = F.ceil(F.col("count") * self._slots / F.lit(sample_size)).cast(
            "int"
        )
        return [
            (
                counts.filter(in_set & (num_buckets > 1)).select(
                    _HASH, num_buckets.alias(PIECES)
                )
                if max_count is not None and max_count * self._slots > sample_size
                else None
            )
            for in_set, max_count in zip(set_filters, max_counts)
        ]


def repartition_for_write(
    rows: DataFrame, keys: Key, keys_like: DataFrame | None = None
) -> DataFrame:
    """Co-locate rows with equal keys to minimize the number of output files.

    Adaptive execution splits any key too large for one file. A key that is hot in `keys_like`, a cheaper
    table with the same keys, is also salted regardless of its absolute size.
    """
    if (
        keys_like is None
        or not (hot_keys := HotKeys(keys_like, WRITE_SALT_BUCKETS)).find(keys)[0]
    ):
        return rows.hint("rebalance", *keys)
    salt = F.pmod(F.xxhash64(SPREAD, *rows.columns), PIECES)
    salted = hot_keys.with_pieces(with_row_salt(rows), keys).select(
        *rows.columns, salt.alias("_piece")
    )
    return salted.hint("rebalance", *keys, "_piece").drop("_piece")


def _file_metadata(rows: DataFrame, field: str) -> Column | None:
    """Return a field of Spark's hidden `_metadata` column, or None unless `rows` come directly from files that expose it."""
    try:
        metadata = rows.metadataColumn("_metadata")
        return (
            metadata[field]
            if field in rows.select(metadata).schema[0].dataType.names
            else None
        )
    except AnalysisException:
        return None
