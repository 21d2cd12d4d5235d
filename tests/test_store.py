"""Tests for atomic, idempotent and non-destructive store writes."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.builders import collect_by_key, observations, token, write_source
from tokensieve.plans.steps import token_upsert
from tokensieve.sources.scratch import materialize, scratch_scope, get_shared_folder
from tokensieve.sources.store import (
    RETAINED_VERSIONS,
    MERGED_FOLDERS,
    Store,
    read_table,
)


def ids(df) -> list:
    return sorted(row.id for row in df.collect())


def test_failed_transaction_rolls_back(spark, output):
    store = Store(spark, output)
    with store.transaction():
        store.replace("first", spark.range(1))
    with pytest.raises(Exception, match="executor lost"), store.transaction():
        store.replace("first", spark.range(2))
        store.marks["progress"] = 1
        store.replace(
            "second",
            spark.range(1).select(raise_error("executor lost").cast("int").alias("id")),
        )
    for view in (store, Store(spark, output)):
        assert (ids(view.read("first")), view.has("second"), view.marks) == (
            [0],
            False,
            {},
        )


def test_writes_are_visible_to_other_readers_only_after_commit(spark, output):
    store = Store(spark, output)
    with store.transaction():
        snapshot_df = store.append("numbers", spark.range(2))
    with store.transaction():
        assert ids(store.append("numbers", spark.range(2, 3))) == [0, 1, 2]
        assert ids(read_table(spark, output, "numbers")) == [0, 1]
    assert ids(read_table(spark, output, "numbers")) == [0, 1, 2]
    assert ids(snapshot_df) == [0, 1]


def test_conflicting_commit_fails(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    with first_writer.transaction():
        first_writer.marks["writer"] = 1
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.marks["writer"] = 2
    assert Store(spark, output).marks == {"writer": 1}


def test_batch_is_applied_exactly_once_across_restarts(spark, output):
    applied = []
    for batch_id in (0, 0, 1, *range(12)):
        Store(spark, output).apply_once(
            "writer", batch_id, lambda current_id=batch_id: applied.append(current_id)
        )
    assert applied == list(range(12))
    assert Store(spark, output).version == 12


def test_partition_overwrite_preserves_other_partitions(spark, output):
    store = Store(spark, output)
    for rows in ([(1, 7), (2, 8)], [(3, 8), (4, 9)], []):
        with store.transaction():
            store.replace(
                "hours",
                spark.createDataFrame(rows, "id long, hour int"),
                partition_by=["hour"],
            )
    assert collect_by_key(store.read("hours"), "hour", "id") == {7: 1, 8: 3, 9: 4}


def test_upsert_updates_existing_rows_and_insert_missing_preserves_them(spark, output):
    store = Store(spark, output)
    old_df = spark.range(2).withColumn("v", lit("old"))
    new_df = spark.range(1, 3).withColumn("v", lit("new"))
    with store.transaction():
        for df in (old_df, new_df):
            store.upsert("upserted", df, ["id"])
            store.insert_missing("inserted", df, ["id"])
    assert collect_by_key(store.read("upserted"), "id", "v") == {
        0: "old",
        1: "new",
        2: "new",
    }
    assert collect_by_key(store.read("inserted"), "id", "v") == {
        0: "old",
        1: "old",
        2: "new",
    }


def test_compaction_merges_small_writes_without_rewriting_large_folder(spark, output):
    store = Store(spark, output)
    with store.transaction():
        store.append("numbers", spark.range(-50_000, 0))
    [large_folder] = store.folders("numbers")
    for row_id in range(MERGED_FOLDERS + RETAINED_VERSIONS):
        with store.transaction():
            store.append("numbers", spark.range(row_id, row_id + 1))
    assert ids(store.read("numbers")) == list(range(-50_000, row_id + 1))
    assert (
        store.folders("numbers")[0] == large_folder
        and len(store.folders("numbers")) == 2 + RETAINED_VERSIONS
    )
    assert store.superseded_folders() == []


@pytest.mark.parametrize(
    "base_rows", [4, 20_000], ids=["merged whole", "merged at the end"]
)
def test_compaction_preserves_upserts_and_deletes(
    spark, output, monkeypatch, base_rows
):
    monkeypatch.setattr("tokensieve.sources.store.MERGED_FOLDERS", 4)
    store, rng, expected = (
        Store(spark, output),
        random.Random(1),
        dict.fromkeys(range(base_rows), -1),
    )
    with store.transaction():
        store.replace(
            "values",
            spark.range(base_rows, numPartitions=1).withColumn("value", lit(-1)),
        )
    for step in range(8):
        upsert_id, delete_id = rng.sample([None, 0, 1, 2, 3], 2)
        updates_df = spark.sql(
            f"SELECT bigint({'NULL' if upsert_id is None else upsert_id}) AS id, {step} AS value"
        )
        with store.transaction():
            store.upsert(
                "values",
                updates_df,
                ["id"],
                updates_df.select(lit(delete_id).cast("long").alias("id")),
            )
        expected = {
            key: value
            for key, value in (expected | {upsert_id: step}).items()
            if key != delete_id
        }
        assert collect_by_key(store.read("values"), "id", "value") == expected
    assert len(store.folders("values")) < 5


def test_expire_removes_only_folders_written_by_same_instance(spark, output):
    first_store = Store(spark, output)
    with first_store.transaction():
        first_store.replace("numbers", spark.range(1))
    second_store = Store(spark, output)
    for _ in range(2):
        with second_store.transaction():
            second_store.replace("numbers", spark.range(2))
    second_store.expire(kept_versions=0)
    assert second_store.superseded_folders() == first_store.folders("numbers")


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path):
    source = write_source(
        tmp_path / "in {a,b}*",
        token_data=[token("b")],
        pair_observations=observations({}),
    )
    assert ids(token_upsert(spark, source, str(tmp_path / "out[1]"))) == ["a", "b"]


def test_store_initializes_from_seed_without_modifying_it(spark, tmp_path, output):
    seed = write_source(tmp_path / "seed", token_data=[token("exported")])
    store = Store(spark, output, seed=seed)
    with store.transaction():
        store.append(
            "token_data", store.read("token_data").withColumn("id", lit("added"))
        )
    assert ids(read_table(spark, output, "token_data")) == ["added", "exported"]
    assert ids(read_table(spark, seed, "token_data")) == ["exported"]


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
