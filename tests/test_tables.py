"""Tests for output tables: versioning, bucketing, idempotent steps and scratch space."""

import random
import subprocess
import sys
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from syncline.settings import MissingSetting
from syncline.sources.buckets import BUCKETS_SETTING
from syncline.sources.folders import create_scratch_folder, scratch_space, staged
from syncline.sources.schemas import TableSpec
from syncline.sources.tables import Workspace, read_table
from tests.support import timestamp_at, write_landing_file, collect_sorted_rows

PAIRS = TableSpec("pairs", "key string, value int", ("key",))


@pytest.fixture
def workspace(spark, input_dir, output_dir):
    write_landing_file(input_dir, PAIRS, [("landed", 0)])
    return Workspace(spark, input_dir, output_dir)


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), PAIRS.schema)


def test_output_table_supersedes_landing_table(spark, workspace, output_dir):
    assert collect_sorted_rows(workspace.stored(PAIRS)) == []
    workspace.write(
        PAIRS.name, workspace.read(PAIRS).withColumn("value", F.col("value") + 1)
    )
    workspace.write(
        PAIRS.name, workspace.read(PAIRS).withColumn("value", F.col("value") + 1)
    )
    assert collect_sorted_rows(read_table(spark, output_dir, PAIRS)) == [("landed", 2)]


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, workspace):
    workspace.write(PAIRS.name, pairs(spark, a=1))
    workspace.at_step("one").write(PAIRS.name, pairs(spark, a=2))
    (Path(workspace.versions(PAIRS.name)[-1].path) / "_SUCCESS").unlink()
    assert collect_sorted_rows(workspace.read(PAIRS)) == [("a", 1)]
    workspace.at_step("one").write(PAIRS.name, pairs(spark, a=3))
    assert collect_sorted_rows(workspace.read(PAIRS)) == [("a", 3)]


def test_step_writes_once_and_reads_previous_snapshot(spark, workspace):
    step = workspace.at_step("one")
    step.write(PAIRS.name, pairs(spark, a=1))
    assert collect_sorted_rows(step.write(PAIRS.name, pairs(spark, a=2))) == [("a", 1)]
    assert collect_sorted_rows(step.read(PAIRS)) == [("landed", 0)]


def list_bucket_dirs(version):
    return {folder.name for folder in Path(version.path).glob("bucket=*")}


@pytest.mark.parametrize("is_clustered", [False, True])
def test_upserts_and_deletes_match_reference_dict_across_runs(
    spark, workspace, output_dir, settings, is_clustered
):
    settings(BUCKETS_SETTING, 5)
    rng, spec, expected = (
        random.Random(1),
        replace(PAIRS, is_clustered=is_clustered),
        {"landed": 0},
    )
    workspace.adopt(spec)
    for batch_id in range(6):
        if batch_id == 2:
            workspace = Workspace(spark, workspace.input_dir, output_dir)
        changes = {
            key: rng.choice([None, batch_id])
            for key in rng.sample([*"abcdefg", "landed"], batch_id)
        }
        step = workspace.at_step(f"batch{batch_id}")
        step.upsert(spec, pairs(spark, **changes), removed=F.col("value").isNull())
        step.upsert(spec, pairs(spark, written_twice=1))
        workspace.discard_superseded()
        assert dict(collect_sorted_rows(step.stored(spec))) == expected
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert collect_sorted_rows(read_table(spark, output_dir, spec)) == sorted(
        expected.items()
    )
    workspace.upsert(spec, pairs(spark, **expected), removed=F.lit(True))
    assert collect_sorted_rows(workspace.stored(spec)) == []


@pytest.mark.parametrize("is_clustered", [False, True])
def test_batch_reads_and_writes_only_affected_buckets(
    spark, workspace, settings, is_clustered
):
    settings(BUCKETS_SETTING, 16)
    spec = replace(PAIRS, is_clustered=is_clustered)
    table = spark.range(50_000).selectExpr(
        "CAST(id AS string) AS key", "CAST(id AS int) AS value"
    )
    workspace.replace(spec, table)
    batch = table.filter("pmod(hash(key), 16) IN (3, 7) AND value % 5 = 0")
    workspace.upsert(spec, batch.withColumn("value", F.lit(-1)))
    base_version, upsert_version = workspace.versions(PAIRS.name)
    assert len(list_bucket_dirs(base_version)) == 16 and list_bucket_dirs(
        upsert_version
    ) == {"bucket=3", "bucket=7"}
    assert spark.read.parquet(upsert_version.path).columns == ["key", "value", "bucket"]

    matched = workspace.matching(spec, batch)
    assert {
        Path(file).parent.name for file in matched.inputFiles()
    } == list_bucket_dirs(upsert_version)
    assert (
        collect_sorted_rows(matched.groupBy("value").count()) == [(-1, batch.count())]
        and batch.count() > 1000
    )
    assert workspace.stored(spec).count() == 50_000 and not spark.catalog.listTables()


def test_rows_in_same_hour_share_a_bucket(spark, workspace):
    spec = TableSpec("events", "key int, at timestamp", ("key",), time="at")
    workspace.upsert(
        spec,
        spark.createDataFrame(
            [(-1, None), *((n, timestamp_at(600 * n)) for n in range(48))], spec.schema
        ),
    )
    workspace.upsert(
        spec,
        spark.createDataFrame(
            [(n, timestamp_at(n)) for n in range(100, 900)], spec.schema
        ),
    )
    assert (
        len(list_bucket_dirs(workspace.versions(spec.name)[-1])) == 1
        and workspace.stored(spec).count() == 849
    )


def test_table_is_rebucketed_when_unbucketed_or_bucket_count_changes(
    spark, workspace, settings
):
    workspace.write(PAIRS.name, pairs(spark, a=1, b=1))
    for n_buckets in (2, 3):
        settings(f"{BUCKETS_SETTING}.pairs", n_buckets)
        workspace.upsert(PAIRS, pairs(spark, b=n_buckets))
    assert [version.n_buckets for version in workspace.versions(PAIRS.name)] == [
        0,
        2,
        3,
    ]
    assert collect_sorted_rows(
        workspace.matching(PAIRS, pairs(spark, a=0, b=0, c=0))
    ) == [("a", 1), ("b", 3)]


def test_read_raises_on_unknown_layout(workspace, output_dir):
    version_dir = Path(output_dir, "pairs", "00000001-delta-run-0123abcd")
    version_dir.mkdir(parents=True)
    (version_dir / "_SUCCESS").touch()
    with pytest.raises(ValueError, match="cannot read"):
        workspace.read(PAIRS)


def test_observed_metrics_are_collected_during_write_and_preserved_on_rerun(
    spark, workspace
):
    step = workspace.at_step("one")
    total = F.sum("value").alias("total")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "observed write")
    try:
        assert step.write_observed(PAIRS.name, pairs(spark, a=1, b=2), total)[1] == {
            "total": 3
        }
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert step.write_observed(PAIRS.name, pairs(spark, a=9), total)[1] == {"total": 3}
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("observed write")) == 1
    )


def test_concurrent_staging_restores_session_config(spark, workspace):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    workspace.together(*(partial(staged, spark.range(10**n)) for n in range(6)))
    assert spark.conf.get(conf_key) == original_value


def test_scratch_space_removes_its_own_tables_only(spark):
    with scratch_space(spark) as stage:
        scratch_df = stage(spark.range(3))
        app_scoped_df = staged(scratch_df)
    assert not any(
        Path(urlsplit(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert app_scoped_df.count() == 3


def test_staged_tables_are_deleted_on_application_exit(tmp_path):
    (tmp_path / "syncline").mkdir()
    (tmp_path / "syncline" / "of_another_run").touch()
    script = (
        "import sys; from syncline.session import build_session; from syncline.sources.folders import staged;"
        "print(staged(build_session('local', {'spark.checkpoint.dir': sys.argv[1]}).range(3)).inputFiles())"
    )
    # The Spark JVM inherits the output pipes, so subprocess.run also waits for it to exit.
    command = [sys.executable, "-c", script, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert f"{tmp_path}/syncline/" in result.stdout
    assert [path.name for path in (tmp_path / "syncline").iterdir()] == [
        "of_another_run"
    ]


def test_run_discards_only_its_own_superseded_versions(
    spark, workspace, input_dir, output_dir
):
    df = workspace.read(PAIRS)
    Workspace(spark, input_dir, output_dir).write(PAIRS.name, df)
    for batch_id in range(4):
        workspace.at_step(f"batch{batch_id}").write(PAIRS.name, df)
    workspace.discard_superseded()
    assert [version.step for version in workspace.versions(PAIRS.name)] == [
        "run",
        "batch2",
        "batch3",
    ]


def make_fake_cluster_session(checkpoint_dir):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_folder_is_under_shared_checkpoint_dir():
    assert create_scratch_folder(
        make_fake_cluster_session("hdfs://nn/shared/")
    ).startswith("hdfs://nn/shared/syncline/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(MissingSetting, match="spark.checkpoint.dir"):
        create_scratch_folder(make_fake_cluster_session(None))
