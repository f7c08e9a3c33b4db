"""Lookup joins that shuffle the input rows only once.

Joining to several large tables and then repartitioning for the write would shuffle each row once per table, plus
once more. Instead, rows go directly to their final partition, and only the lookup rows it needs are replicated there.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import Lookup, join_lookups
from starmart.operators.reshape import create_literal_df
from starmart.operators.skew import PIECES, HotKeys, Key, repartition_for_write

# Target row count per task, which also bounds the number of keys a task needs from each lookup table.
ROWS_PER_TASK = 1_000_000

_GROUP, _TASK = "_group", "_task"


def lookup_clustered(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    part: Column | None = None,
    cut_dominant: bool = False,
) -> DataFrame:
    """Join like `join_lookups`, clustering the rows of each `part` into as few tasks as their count allows.

    `part` is a low-cardinality integer expression, such as the month. It and all join keys must be derivable
    from `rows` alone, which is scanned several times and must be deterministic. With `cut_dominant`, a `part`
    value that holds a large share of the rows is split across several tasks regardless of its absolute size.
    """
    run_concurrently(
        rows.sparkSession, *(partial(getattr, step, "method") for step in lookups)
    )
    shuffle_lookups = [step for step in lookups if not step.method.is_broadcast]
    if not shuffle_lookups and part is None:
        return join_lookups(rows, lookups)
    rows = rows.withColumn(_GROUP, F.lit(0) if part is None else F.zeroifnull(part))
    if not shuffle_lookups:
        return join_lookups(
            repartition_for_write(
                rows, [_GROUP], keys_like=rows if cut_dominant else None
            ),
            lookups,
        ).drop(_GROUP)
    assigned, num_tasks = _assign_tasks(rows, shuffle_lookups[-1].on)
    rows = assigned.repartitionById(num_tasks, _TASK)
    for step in lookups:
        if step in shuffle_lookups:
            replicated = _replicate_lookup_rows(assigned, step).repartitionById(
                num_tasks, _TASK
            )
            rows = _join(rows, replicated.hint("shuffle_hash"), step, step.how, _TASK)
        else:
            rows = _join(rows, step.method.apply(step.table), step, step.how)
    return rows.drop(_TASK)


def _join(
    rows: DataFrame, table: DataFrame, step: Lookup, how: str, *extra_keys: str
) -> DataFrame:
    """Join on the lookup key and `extra_keys`. The latter use plain equality so Spark can reuse their partitioning."""
    right_aliases = {name: f"_right_{name}" for name in (*extra_keys, *step.on)}
    conditions = [
        (
            F.col(name).eqNullSafe(F.col(alias))
            if step.nulls_match and name in step.on
            else F.col(name) == F.col(alias)
        )
        for name, alias in right_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _assign_tasks(rows: DataFrame, key: Key) -> tuple[DataFrame, int]:
    """Assign rows to evenly sized tasks in group order. Within a group, a `key` maps to one task unless it is hot."""
    spark, hot_keys = rows.sparkSession, HotKeys(rows)
    counts, (is_skewed,) = run_concurrently(
        spark, rows.groupBy(_GROUP).count().collect, partial(hot_keys.find, key)
    )
    sizes = dict(sorted(counts))
    *offsets, total_rows = accumulate(sizes.values(), initial=0)
    group_ranges = create_literal_df(
        spark,
        list(zip(sizes, offsets, sizes.values())),
        f"{_GROUP} long, _start long, _size long",
    )
    num_tasks = max(
        math.ceil(total_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    key_hash = F.xxhash64(*key)
    if is_skewed:
        # Derive the salt only from the row's values, so that every scan assigns the row to the same task.
        key_hash = F.xxhash64(
            *key,
            F.when(
                F.col(PIECES) > 1, F.pmod(F.xxhash64(*_hashable_columns(rows)), PIECES)
            ),
        )
        rows = hot_keys.with_pieces(rows, key)
    position = F.col("_start") + F.pmod(key_hash, "_size")
    task_id = F.zeroifnull((position * num_tasks / max(total_rows, 1)).cast("int"))
    assigned = rows.join(F.broadcast(group_ranges), _GROUP, "left").withColumn(
        _TASK, task_id
    )
    return assigned.drop(_GROUP, "_start", "_size", PIECES), num_tasks


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return the columns that Spark can hash, excluding map and variant types."""
    names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def _replicate_lookup_rows(assigned: DataFrame, step: Lookup) -> DataFrame:
    """Replicate each lookup row once per task that has its key. Task IDs pass through the join as 64-bit bitmaps."""
    task_bitmap = F.bit_or(F.expr(f"shiftleft(1L, {_TASK} % 64)")).alias("_bits")
    tasks_by_key = assigned.groupBy(
        *step.on, F.shiftright(_TASK, 6).alias("_word")
    ).agg(task_bitmap)
    matched = _join(tasks_by_key, step.method.apply(step.table), step, "inner")
    replicated = matched.withColumn(
        "_bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).filter("getbit(_bits, _bit) = 1")
    return replicated.select(
        (F.col("_word") * 64 + F.col("_bit")).alias(_TASK), *step.table.columns
    )
