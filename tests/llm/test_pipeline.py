"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import zlib

import pytest

import corpus_pipeline
from targetrank.errors import InvalidInput
from tests.llm.support import make_documents, random_text, table

BENCHMARK_ITEM = random_text(900, 30)


def write_tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents_and_rerun_resumes(
    spark, tmp_path, output, monkeypatch
):
    # Synthetic toxic examples.
    toxic = {i: f"{random_text(i, 30)} idiot" for i in range(20)}
    clean = {i: random_text(i, 30) for i in range(100, 200)} | {
        200: random_text(200, 50_000),
        301: "",
    }
    exact_duplicates = {99: clean[100], 300: None}
    near_duplicates = {400: clean[101].upper(), 401: clean[200] + " more"}
    contaminated = {500: f"{random_text(500, 80)} {BENCHMARK_ITEM}"}
    docs = make_documents(
        spark, clean | toxic | exact_duplicates | near_duplicates | contaminated
    )
    labels = [*((i, 1) for i in range(15)), *((i, 0) for i in range(100, 180))]
    source = write_tables(spark, tmp_path, docs, labels)

    pieces = corpus_pipeline.run(spark, source, output).collect()
    remaining = clean | toxic | exact_duplicates | near_duplicates | contaminated
    for (name, _), dropped in zip(
        corpus_pipeline.STAGES, [toxic, exact_duplicates, near_duplicates, contaminated]
    ):
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in dropped
        }
        stage_df = spark.read.parquet(f"{output}/{name}/v000001")
        assert stage_df.dtypes == docs.dtypes
        assert sorted(
            map(tuple, stage_df.select("doc_id", "text").collect())
        ) == sorted(remaining.items())
    assert {piece.doc_id for piece in pieces} == clean.keys()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert sorted(corpus_pipeline.run(spark, source, output).collect()) == sorted(
        pieces
    )

    corpus_pipeline.main(["--source", source, "--output", output], spark)
    sequences = {
        row.sequence_id: row.ids
        for row in spark.read.parquet(f"{output}/sequences/v000001").collect()
    }
    assert sum(map(len, sequences.values())) == 4 * sum(
        piece.length for piece in pieces
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_handles_empty_corpus_and_rejects_reusing_output_for_different_input(
    spark, tmp_path, output
):
    source = write_tables(
        spark, tmp_path / "empty", make_documents(spark, {}).limit(0), []
    )
    assert corpus_pipeline.run(spark, source, output).collect() == []
    other_source = write_tables(
        spark, tmp_path / "other", make_documents(spark, {1: "text"}), []
    )
    with pytest.raises(InvalidInput, match="another input"):
        corpus_pipeline.run(spark, other_source, output)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stage_handles_null_and_duplicate_ids(spark, tmp_path, name, stage):
    docs = make_documents(
        spark, {1: random_text(1, 20), 2: None, 3: random_text(3, 20)}
    )
    stage_df = stage(spark, docs, write_tables(spark, tmp_path, docs, []))
    assert sorted(row.doc_id for row in stage_df.collect()) == [1, 2, 3]
    assert name == "packing" or stage_df.columns == docs.columns
