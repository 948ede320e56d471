"""Tests for intermediate result storage, predicate pushdown and column pruning."""

from types import SimpleNamespace

import pytest

from targetrank import runtime
from targetrank.plans import features
from targetrank.sinks import versions


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (path,) = runtime.materialize_as_parquet(
        spark.range(0, 3, numPartitions=1)
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = runtime.materialize_as_parquet(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_path,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize_as_parquet(unscoped_df).inputFiles()[0]
        )
        assert versions.exists(spark, scoped_path)
    assert not versions.exists(spark, scoped_path) and unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_reuses_existing_checkpoint(spark):
    checkpointed_df = runtime.materialize(spark.range(3))
    assert runtime.materialize(checkpointed_df) is checkpointed_df


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(spark, spark.range(5).count, lambda: "quick") == [
        5,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny, capsys):
    plan = explain_plan(features.pathway_features(spark, tiny), capsys)
    assert (
        "ReadSchema: struct<ncrna_id:string,enrichment_fdr:double,pearson_r:double>"
        in plan
    )
    assert "EqualTo(sheet,pancancer)" in explain_plan(
        features.pancancer_features(spark, tiny), capsys
    )
