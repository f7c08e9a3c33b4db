from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from starmart.sources.inputs import conform
from starmart.sources.scratch import materialize, shared_folder
from tests.support import utc_timestamp, row_multiset, create_df

ROW_SCHEMA = "month int, label string, value int"


def session_without_shared_folder(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_materialize_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_local_session_gets_default_checkpoint_dir():
    session, checkpoint_dirs = session_without_shared_folder("local[2]")
    assert [shared_folder(session)] == checkpoint_dirs


def test_conform_casts_sources_to_declared_types(spark):
    ddl = "merchant_id string, merchant_name string, category string, tier int"
    inputs = conform(merchants=create_df(spark, [("7", "Shop", "Food", 1)], ddl))
    assert row_multiset(inputs["merchants"]) == row_multiset([(7, "Shop", "Food", 1)])


def test_update_commits_atomically(spark, warehouse):
    with warehouse.update() as draft:
        draft.replace("a", spark.range(1))
        assert "a" not in warehouse.latest()
    with pytest.raises(InterruptedError), warehouse.update() as draft:
        draft.replace("a", spark.range(2))
        draft.replace("b", spark.range(2))
        raise InterruptedError
    assert list(warehouse.latest()) == ["a"]
    assert warehouse.read("a").count() == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    with warehouse.update() as first:
        first.replace("a", spark.range(1))
    snapshot_df = warehouse.read("a")
    with warehouse.update() as second:
        second.replace("a", spark.range(5))
    assert (snapshot_df.count(), warehouse.read("a").count()) == (1, 5)
    assert warehouse.superseded_folders() == first.folders("a")


def test_concurrent_commits_conflict_only_on_same_target(warehouse):
    with warehouse.for_target("other").update() as other_target_writer:
        other_target_writer.notes["writer"] = "aside"
        with pytest.raises(FileExistsError), warehouse.update() as slow_writer:
            slow_writer.notes["writer"] = "slow"
            with warehouse.update() as fast_writer:
                fast_writer.notes["writer"] = "fast"
    assert warehouse.latest().notes == {"writer": "fast"}
    assert warehouse.for_target("other").latest().notes == {"writer": "aside"}


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    with warehouse.update() as before:
        before.upsert(
            "t",
            create_df(spark, [(1, "a", 1), (2, None, 1), (2, "b", 1)], ROW_SCHEMA),
            ["month", "label"],
            "month",
        )
    with warehouse.update() as after:
        after.upsert(
            "t",
            create_df(spark, [(2, None, 9), (3, "c", 9)], ROW_SCHEMA),
            ["month", "label"],
        )
    assert row_multiset(warehouse.read("t")) == row_multiset(
        [(1, "a", 1), (2, None, 9), (2, "b", 1), (3, "c", 9)]
    )
    assert [
        Path(folder).name
        for folder in set(before.folders("t")) & set(after.folders("t"))
    ] == ["part=1"]


def test_rewrite_supersedes_only_replaced_partition(spark, warehouse):
    with warehouse.update() as before:
        before.append(
            "t", create_df(spark, [(1, "a", 1), (2, "b", 1)], ROW_SCHEMA), "month"
        )
    with warehouse.update() as after:
        after.rewrite("t", ["2"], create_df(spark, [(2, "c", 9)], ROW_SCHEMA))
    assert warehouse.superseded_folders() == [
        folder for folder in before.folders("t") if folder.endswith("=2")
    ]


def test_many_small_appends_are_compacted(spark, warehouse):
    with warehouse.update() as draft:
        for i in range(12):
            draft.append("t", spark.range(i, i + 1, numPartitions=1))
            draft.compact("t")
    assert len(draft.folders("t")) == 3 and row_multiset(draft["t"]) == row_multiset(
        spark.range(12)
    )


def test_append_allows_new_column_but_rejects_type_change(spark, warehouse):
    with warehouse.update() as draft:
        draft.append("t", spark.range(1))
        draft.append("t", spark.range(1).withColumn("note", F.lit("new")))
        with pytest.raises(TypeError, match="t.id is bigint"):
            draft.append("t", spark.range(1).selectExpr("'x' AS id"))
    assert row_multiset(warehouse.read("t")) == row_multiset([(0, None), (0, "new")])


def test_append_routed_splits_rows_by_table_and_leaves_unused_table_empty(
    spark, warehouse
):
    df = create_df(spark, [(1, "a", 10), (2, "b", 20)], ROW_SCHEMA)
    with warehouse.update() as draft:
        draft.append_routed(
            df,
            F.col("label"),
            {"a": ["month"], "b": ["value", "month"], "c": ["label"]},
        )
    assert [row_multiset(warehouse.read(name)) for name in "abc"] == [
        row_multiset([(1,)]),
        row_multiset([(20, 2)]),
        row_multiset([]),
    ]
    assert warehouse.read("c").dtypes == [("label", "string")]
