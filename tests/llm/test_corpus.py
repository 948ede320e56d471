"""Tests for the helpers shared by all text operators."""

from targetrank.llm.corpus import deduplicate_by_key, stage_to_storage
from targetrank.runtime import run_concurrently
from tests.llm.support import table


def test_deduplication_breaks_text_ties_independently_of_row_order(spark):
    rows = [(1, "same", f"source {i}") for i in range(9)]
    retained_rows = {
        tuple(
            deduplicate_by_key(
                table(spark, permutation, "doc_id bigint, text string, source string")
            ).first()
        )
        for permutation in (rows, rows[::-1], rows[4:] + rows[:4])
    }
    assert len(retained_rows) == 1


def test_concurrent_staging_preserves_spark_conf(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    run_concurrently(
        spark,
        *[
            lambda power=power: stage_to_storage(spark.range(10**power))
            for power in range(6)
        ],
    )
    assert spark.conf.get(conf_key) == original_value
