"""Test stored tables, scratch directories and overwrite protection."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.compare import collect_rows
from tests.support.files import snapshot_files, write_folder
from tests.support.settings import session_settings
from wardflow.errors import WardflowError
from wardflow.operators.reshape import create_literal_df
from wardflow.runtime import (
    default_settings,
    materialize,
    resolve_output_dir,
    get_shared_dir,
)
from wardflow.sources.csv_files import write_csv
from wardflow.sources.stored import AppendTable, KeyedTable
from wardflow.sources.tables import write_table

DDL = "key bigint, value string"


def test_append_is_idempotent_and_ignores_incomplete_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table [1]"), DDL)
    assert collect_rows(table.read()) == []
    table.append(0, create_literal_df(spark, [(1, "a")], DDL))
    table.append(0, create_literal_df(spark, [(1, "replayed")], DDL))

    files = snapshot_files(Path(table.path, "stored_batch=0"))
    uncommitted_files = {
        name: content for name, content in files.items() if name.startswith("part-")
    }
    write_folder(Path(table.path, "stored_batch=1"), uncommitted_files)
    assert (table.next_batch(), collect_rows(table.read())) == (1, [(1, "a")])
    table.append(1, create_literal_df(spark, [(2, "b")], DDL))
    assert sorted(collect_rows(table.read())) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("compact_every", [2, 100])
def test_upsert_replaces_and_deletes_keys_across_snapshots(
    spark, tmp_path, compact_every
):
    table = KeyedTable(spark, str(tmp_path), DDL, ["key"], compact_every)
    steps = [
        ([(1, "a"), (1, "b"), (2, "c"), (None, "d")], 9, "abcd"),
        ([(1, "e")], 2, "de"),
        ([(3, "f"), (3, "f")], 3, "deff"),
        ([(2, "g")], 1, "dffg"),
        ([(1, "h")], 3, "dgh"),
        ([(2, "i")], 9, "dhi"),
    ]
    for rows, delete_key, expected_values in steps:
        delete_keys_df = create_literal_df(spark, [(delete_key,)], "key bigint")
        table.upsert(
            table.next_batch(), create_literal_df(spark, rows, DDL), delete_keys_df
        )
        assert (
            "".join(sorted(row[1] for row in collect_rows(table.read())))
            == expected_values
        )
    input_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert len(input_dirs) == (2 if compact_every == 2 else 6)


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    for _ in range(2):
        write(spark.range(3), str(tmp_path / "table"))
    write_folder(
        tmp_path, {"table/notes.txt": b"added by hand", "file": b"not a table"}
    )
    files_before = snapshot_files(tmp_path)
    for name in ("table", "file"):
        with pytest.raises(WardflowError, match="left as it is"):
            write(spark.range(3), str(tmp_path / name))
    assert snapshot_files(tmp_path) == files_before


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(resolve_output_dir(spark, None, "job")).parent == Path(checkpoint_dir)
    assert resolve_output_dir(spark, None, "job") != resolve_output_dir(
        spark, None, "job"
    )
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(WardflowError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.parquet.compression.codec"
    with session_settings(spark, {configured_key: "7"}):
        with default_settings(spark, {configured_key: "9", unset_key: "zstd"}):
            assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
                "7",
                "zstd",
            )
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
            "7",
            None,
        )


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.parquet.compression.codec"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(default_settings(spark, {config_key: "zstd"}))
        first_stack.close()
        assert spark.conf.get(config_key) == "zstd"
    assert spark.conf.get(config_key, None) is None
