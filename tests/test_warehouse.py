"""Tests for atomic warehouse publishing and shared scratch directory cleanup."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimlake.errors import ConcurrentPublishError
from claimlake.schema import CLAIMS
from claimlake.session import METHOD_LIMIT, overriding, codegen_method_limit
from claimlake.sources import scratch
from claimlake.sources.filesystem import HadoopPath
from claimlake.sources.scratch import (
    create_scratch_folder,
    get_scratch_root,
    scratch_scope,
)
from claimlake.sources.tables import open_book, open_or_clone
from claimlake.sources.warehouse import Warehouse
from tests.records import stored
from tests.support import create_df, table, collect_sorted_values, write_table


def create_numbers_df(spark, *values):
    return create_df(spark, "n bigint", [(value,) for value in values])


def test_publish_is_atomic_across_tables(spark, target):
    writer = Warehouse(spark, target)
    writer.append("first", create_numbers_df(spark, 1))
    writer.append("second", create_numbers_df(spark, 2))
    assert not Warehouse(spark, target).has("first")
    writer.publish()
    reader = Warehouse(spark, target)
    assert [
        collect_sorted_values(reader.read(name), "n") for name in ("first", "second")
    ] == [[1], [2]]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    writer = Warehouse(spark, target)
    writer.append("table", create_numbers_df(spark, 1))
    writer.publish()
    snapshot_df = Warehouse(spark, target).read("table")
    writer.replace("table", writer.read("table").selectExpr("n + 1 AS n"))
    writer.publish()
    assert collect_sorted_values(snapshot_df, "n") == [1]
    assert collect_sorted_values(Warehouse(spark, target).read("table"), "n") == [2]


def test_concurrent_publish_rejects_second_writer(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.append("table", create_numbers_df(spark, 1))
    second_writer.append("table", create_numbers_df(spark, 2))
    first_writer.publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()
    assert collect_sorted_values(Warehouse(spark, target).read("table"), "n") == [1]


def test_append_enforces_table_schema(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.append("table", create_numbers_df(spark, 1))
    warehouse.append("table", create_numbers_df(spark, 2).withColumn("extra", F.lit(0)))
    assert warehouse.read("table").columns == ["n"]
    with pytest.raises(ValueError, match="lack the columns `n` bigint"):
        warehouse.append("table", create_df(spark, "n string", [("3",)]))


def test_facts_are_invalidated_when_table_changes(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.append("table", create_numbers_df(spark, 1))
    warehouse.record_facts("table", largest=1)
    warehouse.publish()
    assert Warehouse(spark, target).facts("table") == {"largest": 1}
    warehouse.append("table", create_numbers_df(spark, 2))
    assert warehouse.facts("table") == {}


def test_named_job_steps_and_publish_are_idempotent(spark, target):
    Warehouse(spark, target, job="nightly").once("count", lambda: 1)
    resumed = Warehouse(spark, target, job="nightly")
    assert resumed.once("count", lambda: 2) == 1
    assert not resumed.finished
    resumed.publish()
    Warehouse(spark, target).publish()
    rerun = Warehouse(spark, target, job="nightly")
    rerun.publish()
    assert rerun.finished
    assert Warehouse(spark, target).release == 2


def test_job_restarts_from_last_release_after_publish_failure(spark, target):
    def run_job():
        warehouse = Warehouse(spark, target, job="batch-1")
        warehouse.append("table", create_numbers_df(spark, 1))
        warehouse.publish()

    def fail_on_release_write(
        path, content, original_create_text=HadoopPath.create_text
    ):
        if "/releases/" in path.qualified():
            raise OSError("made-up crash")
        return original_create_text(path, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(HadoopPath, "create_text", fail_on_release_write)
        run_job()
    run_job()
    assert collect_sorted_values(Warehouse(spark, target).read("table"), "n") == [1]


def test_job_progress_is_invalidated_when_another_job_publishes(spark, target):
    Warehouse(spark, target, job="nightly").once("count", lambda: 1)
    Warehouse(spark, target).publish()
    assert Warehouse(spark, target, job="nightly").once("count", lambda: 2) == 2


def test_rejects_path_traversal_in_job_name(spark, target):
    with pytest.raises(ValueError, match="job name"):
        Warehouse(spark, target, job="../elsewhere")


def test_publish_deletes_unattached_split_output(spark, target):
    warehouse = Warehouse(spark, target)
    matched_split, unmatched_split = warehouse.write_apart(
        "table", create_numbers_df(spark, 1, 5, None), F.expr("n > 3")
    )
    warehouse.attach("table", unmatched_split)
    warehouse.publish()
    assert collect_sorted_values(warehouse.read("table"), "n") == [None, 1]
    assert not Path(target, *matched_split["folders"]).exists()


def test_writing_to_clone_does_not_modify_source(spark, tmp_path, target):
    source = tmp_path / "source"
    write_table(source, CLAIMS, [stored(1)])
    clone = open_or_clone(spark, str(source), target, [CLAIMS])
    clone.append(CLAIMS.name, table(spark, CLAIMS, [stored(2)]))
    clone.publish()
    assert collect_sorted_values(open_book(spark, target).claims, "claim_id") == [1, 2]
    assert collect_sorted_values(open_book(spark, str(source)).claims, "claim_id") == [
        1
    ]


def test_scratch_folder_is_created_in_checkpoint_dir_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        folder = create_scratch_folder(spark)
        assert os.path.dirname(folder) == spark.conf.get("spark.checkpoint.dir")
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert os.path.isdir(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)


def test_codegen_method_limit_respects_and_restores_session_config(spark):
    with overriding(spark, {METHOD_LIMIT: "9000"}):
        with codegen_method_limit(spark):
            assert spark.conf.get(METHOD_LIMIT) == "9000"
        spark.conf.unset(METHOD_LIMIT)
        with codegen_method_limit(spark):
            assert spark.conf.get(METHOD_LIMIT) == "8000"
        assert spark.conf.get(METHOD_LIMIT, None) is None
