"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last filters rows and leaves all columns unchanged. Null text
is treated as empty, rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id`` keeping the
greatest text, and empty input produces empty output. Texts are never truncated, and additional columns may
have any names.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.filesystem import list_files
from targetrank.llm.corpus import deduplicate_by_key, read_table, stage_to_storage
from targetrank.llm.decontamination import find_benchmark_matches
from targetrank.llm.exact_dedup import group_exact_duplicates
from targetrank.llm.near_dedup import group_near_duplicates
from targetrank.llm.queries import TOXICITY_THRESHOLD, packed_sequences, packing_layout
from targetrank.llm.toxicity import fit_toxicity
from targetrank.operators.joins import broadcast_if_small, union_by_name
from targetrank.runtime import new_scratch_path, scratch_scope
from targetrank.session import build_session
from targetrank.sinks import versions

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``labels``. With no labels, none are flagged."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return deduplicate_by_key(docs).filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ``doc_id``."""
    return _exclude_documents(docs, group_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group. Texts with no words form a single group."""
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return _exclude_documents(docs, groups.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return _exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign document chunks to 1,024-token sequences. An empty text contributes only its end token."""
    return packing_layout(docs)


def pack_with_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence in the :func:`pack` layout, including its token ids."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage writes to ``<output>/<stage>`` (scratch space by default), and the next stage reads
    from there. Rerunning with the same ``output`` resumes after the last completed stage, or raises
    ``InvalidInput`` if the input files have changed.
    """
    return _run_stages(STAGES, spark, sf_dir, output)


def training_sequences(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Like :func:`run`, but the final stage writes training-ready sequences to ``<output>/sequences``.

    The two functions reuse each other's cleaned documents when given the same ``output``.
    """
    return _run_stages(
        [*STAGES[:-1], ("sequences", pack_with_ids)], spark, sf_dir, output
    )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Clean a corpus and pack it into training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for each stage's result; a stopped run resumes there",
    )
    options = parser.parse_args(arguments)
    sequences = training_sequences(
        spark or build_session(), options.source, options.output
    )
    print(f"{sequences.count()} sequences under {options.output}/sequences")


def _run_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str, output: str | None
) -> DataFrame:
    if output:
        _register_inputs(spark, sf_dir, output)
    output = output or new_scratch_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        stage_dir = f"{output}/{name}"
        if not versions.latest(spark, stage_dir):
            path = versions.next_version_path(spark, stage_dir)
            with scratch_scope(spark):
                stage_to_storage(stage(spark, docs, sf_dir), path)
            versions.mark_complete(spark, path)
        docs = spark.read.parquet(versions.latest(spark, stage_dir))
    return docs


def _register_inputs(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Record a fingerprint of the input paths, sizes and mtimes in ``output``. Raise if it has a different one."""
    files = union_by_name(
        list_files(spark, f"{sf_dir}/{name}.parquet", "*")
        for name in ("documents", "labels", "benchmark")
    )
    fingerprint_path = (
        f"{output}/input/{files.selectExpr('hex(bit_xor(xxhash64(*)))').first()[0]}"
    )
    if not versions.is_complete(spark, fingerprint_path) and versions.exists(
        spark, f"{output}/input"
    ):
        raise InvalidInput(f"{output} holds the stages of another input than {sf_dir}")
    versions.mark_complete(spark, fingerprint_path)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs).alias("docs")
    excluded_ids = broadcast_if_small(
        stage_to_storage(excluded_docs.select("doc_id"))
    ).alias("dropped")
    return docs.join(
        excluded_ids, F.col("docs.doc_id") == F.col("dropped.doc_id"), "left_anti"
    )


if __name__ == "__main__":
    main()
