"""Tests for intermediate result storage and broadcast size checks."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerlens import workspace


def test_checkpoints_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 5
    assert workspace.resolve_output_folder(spark, None, "job").startswith(
        f"{checkpoint_dir}/outputs/job-"
    )


def test_checkpoint_can_remove_upstream_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, control_df, source_df = list_shuffle_files(), *(
        spark.range(99).repartition(3).distinct() for _ in range(2)
    )
    checkpointed_df = workspace.checkpoint_and_free_shuffles(source_df)
    assert list_shuffle_files() <= existing_files
    assert sorted(checkpointed_df.collect()) == sorted(
        workspace.checkpoint(control_df).collect()
    )
    assert list_shuffle_files() - existing_files
    assert len(source_df.collect()) == 99


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_materialise_stats_returns_local_df_only_within_row_and_byte_limits(spark):
    assert workspace.materialise_stats(
        spark.range(workspace.SMALL_TABLE_MAX_ROWS)
    ).isLocal()
    large_df = workspace.materialise_stats(
        spark.range(workspace.SMALL_TABLE_MAX_ROWS + 7)
    )
    assert (
        not large_df.isLocal()
        and large_df.count() == workspace.SMALL_TABLE_MAX_ROWS + 7
    )
    assert not workspace.materialise_stats(
        spark.range(9).selectExpr(f"repeat('x', {1 << 20})")
    ).isLocal()


def test_stage_as_parquet_supports_column_pruning(spark, capsys):
    workspace.stage_as_parquet(
        spark.range(9).selectExpr("id", "repeat('x', 99) AS name")
    ).select("id").explain("formatted")
    assert "ReadSchema: struct<id:bigint>" in capsys.readouterr().out


def test_broadcast_size_check_includes_nested_values(spark):
    nested_df = spark.range(40).selectExpr(
        f"array(struct(id, repeat('x', {1 << 20}) AS text)) AS notes"
    )
    assert workspace.fits_broadcast(
        nested_df.limit(3)
    ) and not workspace.fits_broadcast(nested_df)


def test_partition_count_uses_all_cores_and_bounds_partition_size(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        workspace.choose_partition_count(spark, num_rows, 10, 1000)
        for num_rows in (0, 25, 1000, 10**9 + 1)
    ]
    assert partition_counts == [1, 2, num_cores, 10**6 + 1]


def test_ensure_parallelism_skips_shuffle_with_enough_partitions(spark):
    partitioned_df = spark.range(
        100, numPartitions=spark.sparkContext.defaultParallelism
    )
    assert workspace.ensure_parallelism(partitioned_df) is partitioned_df


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, lambda: "second"
    ) == [3, "second"]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
