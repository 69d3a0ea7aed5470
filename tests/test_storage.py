"""Tests for run partitions, keyed table merges and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, raise_error

from malthouse.storage import files, keyed_table
from malthouse.storage.keyed_table import KeyedTable
from malthouse.storage.run_folders import RunFolders
from malthouse.storage.scratch import checkpoint, scratch_folder
from tests.support import data_files, frame, collect_sorted_rows

PARTITIONED_SCHEMA = "value int, run_id string, part string"
SUMS_SCHEMA = "key string, amount bigint"


def test_write_fully_overwrites_only_selected_runs(spark, tmp_path):
    folders = RunFolders(spark, str(tmp_path), inner=("part",))
    folders.write(
        frame(
            [(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "c", "x")],
            PARTITIONED_SCHEMA,
        )
    )
    folders.write(
        frame(
            [(5, "a", "z"), (6, "d", "07"), (7, "unwanted", "x")], PARTITIONED_SCHEMA
        ),
        ["a", "c", "d"],
    )
    assert collect_sorted_rows(folders.read(PARTITIONED_SCHEMA)) == [
        (3, "b", "x"),
        (5, "a", "z"),
        (6, "d", "07"),
    ]


def test_overwritten_run_is_retained_but_hidden_from_readers(spark, tmp_path):
    root = str(tmp_path / "store")
    RunFolders(spark, root, inner=("part",)).write(
        frame([(1, "a", "x"), (2, "b", "x")], PARTITIONED_SCHEMA)
    )
    original_contents = {path.read_bytes() for path in data_files(root)}
    RunFolders(spark, root, inner=("part",)).write(
        frame([(3, "a", "y")], PARTITIONED_SCHEMA)
    )

    assert original_contents < {path.read_bytes() for path in data_files(root)}
    assert collect_sorted_rows(spark.read.parquet(root)) == [
        (2, "b", "x"),
        (3, "a", "y"),
    ]


def test_failed_overwrite_preserves_existing_run(spark, tmp_path):
    folders = RunFolders(spark, str(tmp_path), inner=("part",))
    df = frame([(1, "a", "x")], PARTITIONED_SCHEMA)
    folders.write(df)
    # Simulate a failure during the write.
    failing_df = df.repartition(2).withColumn(
        "value", raise_error(lit("lost")).cast("int")
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        folders.write(failing_df, ["a"])
    assert collect_sorted_rows(folders.read(PARTITIONED_SCHEMA)) == [(1, "a", "x")]


def test_run_ids_support_special_characters(spark, tmp_path):
    run_ids = sorted(["../up", "a*", "ab", "{x,y}", "100% é", "q=1/run_id=2"])
    folders = RunFolders(spark, str(tmp_path / "store"))
    folders.write(
        frame([(1, run_id) for run_id in run_ids], "value int, run_id string")
    )
    (tmp_path / "store" / "run_id=zzz.json").write_text("not a folder")

    assert folders.run_ids() == run_ids
    assert collect_sorted_rows(
        folders.read("value int, run_id string", ["a*", "{x,y}"])
    ) == [(1, "a*"), (1, "{x,y}")]


@pytest.fixture
def sums(spark, tmp_path):
    def sum_by_key(df):
        return (
            df.groupBy("key").agg(F.sum("amount").alias("amount")).filter("amount != 0")
        )

    return KeyedTable(spark, str(tmp_path / "sums"), SUMS_SCHEMA, sum_by_key)


def test_merge_inserts_updates_and_deletes_keys(sums, either_size):
    assert collect_sorted_rows(sums.read()) == []
    sums.merge(frame([("a", 1), ("b", 2), (None, 3)], SUMS_SCHEMA))
    snapshot_df = sums.read()
    sums.merge(frame([("b", -2), (None, 1), ("c", 5)], SUMS_SCHEMA))

    assert collect_sorted_rows(sums.read()) == [(None, 4), ("a", 1), ("c", 5)]
    assert collect_sorted_rows(
        sums.read(frame([(None,), (None,), ("b",)], "key string"))
    ) == [(None, 4)]
    assert collect_sorted_rows(snapshot_df) == [(None, 3), ("a", 1), ("b", 2)]


def test_merge_with_batch_id_is_idempotent(sums):
    for batch_id in (0, 0, 1, None, 0, 1):
        sums.merge(frame([("a", 1)], SUMS_SCHEMA), batch_id)
    assert (collect_sorted_rows(sums.read()), sums.last_batch()) == ([("a", 3)], 1)


def test_small_batches_do_not_rewrite_large_table_until_compaction(
    spark, sums, monkeypatch
):
    monkeypatch.setattr(keyed_table, "SMALL_FOLDER_BYTES", 0)
    sums.merge(
        spark.range(5000).select(
            md5(col("id").cast("string")).alias("key"), lit(1).alias("amount")
        )
    )
    base_files = set(sums.read().inputFiles())
    for _ in range(8):
        sums.merge(frame([("a", 1)], SUMS_SCHEMA))

    active_files = set(sums.read().inputFiles())
    assert (
        base_files < active_files
        and len({Path(name).parent for name in active_files}) <= 3
    )
    sums.compact()
    assert len({Path(name).parent for name in sums.read().inputFiles()}) == 1
    assert collect_sorted_rows(sums.read().agg(count("*"), F.sum("amount"))) == [
        (5001, 5008)
    ]


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(sums, monkeypatch):
    def fail_commit(*args):
        raise OSError("made up for the test")

    sums.merge(frame([("a", 1)], SUMS_SCHEMA), 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "commit_text", fail_commit)
        sums.merge(frame([("a", 10)], SUMS_SCHEMA), 2)
    assert collect_sorted_rows(sums.read()) == [("a", 1)]

    sums.merge(frame([("a", 10)], SUMS_SCHEMA), 2)
    assert collect_sorted_rows(sums.read()) == [("a", 11)]


def test_commit_does_not_overwrite_existing_commit(spark, tmp_path):
    path = str(tmp_path / "commit")
    files.commit_text(spark, path, "första")
    with pytest.raises(FileExistsError):
        files.commit_text(spark, path, "second")
    assert files.read_text(spark, path) == "första"


def test_atomic_replace_prevents_partial_reads(spark, tmp_path):
    path = str(tmp_path / "status")
    texts = ["short", "long " * 5000]
    files.replace_text_atomic(spark, path, texts[0])
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: [
                files.replace_text_atomic(spark, path, text) for text in texts * 30
            ]
        )
        seen = set()
        while not write_future.done():
            seen.add(files.read_text(spark, path))
    assert write_future.result() and seen <= set(texts)


def test_atomic_replace_falls_back_when_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "status")
    original_locate = files._locate_unchecked

    def locate_with_failing_rename(spark, path):
        fs, hadoop_path = original_locate(spark, path)
        delegated_methods = {
            name: getattr(fs, name) for name in ("create", "getUri", "getConf")
        }
        return (
            SimpleNamespace(rename=lambda source, target: False, **delegated_methods),
            hadoop_path,
        )

    files.replace_text_atomic(spark, path, "old")
    monkeypatch.setattr(files, "_locate_unchecked", locate_with_failing_rename)
    files.replace_text_atomic(spark, path, "new")
    assert files.read_text(spark, path) == "new"


def test_job_can_only_remove_folders_it_created(spark, tmp_path):
    job_folders = files.JobFolders(spark, str(tmp_path / "staging"))
    external_dir = tmp_path / "foreign"
    external_dir.mkdir()
    with job_folders.staging() as staging_dir:
        for name in ("kept", "left over"):
            Path(staging_dir, name).mkdir(parents=True)
        job_folders.keep(f"{staging_dir}/kept", str(tmp_path / "kept"))
        with pytest.raises(FileExistsError):
            job_folders.keep(f"{staging_dir}/left over", str(external_dir))
        with pytest.raises(ValueError):
            job_folders.keep(str(external_dir), str(tmp_path / "taken"))
    assert job_folders.remove(str(tmp_path / "kept")) and not job_folders.remove(
        str(external_dir)
    )
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["foreign", "staging"]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(scratch_folder(spark, "test")).parent == Path(checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "test")
