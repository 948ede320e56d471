"""Queries that run each operator on the full tables in a directory, replacing large outputs with hashes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.llm.corpus import read_table, stage_to_storage, prepare_texts
from targetrank.llm.decontamination import detect_contamination
from targetrank.llm.exact_dedup import group_exact_duplicates
from targetrank.llm.katz import fit_katz, score_documents
from targetrank.llm.near_dedup import group_near_duplicates
from targetrank.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split_examples,
    assign_pieces_to_sequences,
)
from targetrank.llm.periodic_runs import collapse_runs
from targetrank.llm.personal_data import PATTERNS as PERSONAL_KINDS
from targetrank.llm.personal_data import find_personal_data
from targetrank.llm.shape_tagger import fit_tagger
from targetrank.llm.substring_dedup import remove_repeated_passages
from targetrank.llm.token_alignment import (
    align_tokens,
    count_links,
    score_link_agreement,
)
from targetrank.llm.toxicity import fit_toxicity, score_toxicity
from targetrank.llm.url_filter import (
    apply_listed_rules,
    apply_mined_rules,
    create_listed_rules,
    mine_rules,
)
from targetrank.llm.warc import ID_PREFIX, read_warc, resolve_revisits, write_warc
from targetrank.runtime import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def packing_layout(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Return each piece's sequence and offset under ``limits``, replacing its token IDs with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces_df = tokenize_and_split_examples(
        documents, _resolve_tokenizer_path(tokenizer_dir), limits
    )
    layout_df = assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), limits
    )
    return layout_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def packed_sequences(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Build the sequences described by :func:`packing_layout`, with their token ``ids`` and ``segments``."""
    return assemble_sequences(
        assign_pieces_to_sequences(
            tokenize_and_split_examples(
                documents, _resolve_tokenizer_path(tokenizer_dir), limits
            ),
            limits,
        )
    )


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the packing layout for all documents."""
    return packing_layout(read_table(spark, source_dir, "documents"))


def find_contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return detect_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the SHA-256 hash of its text."""
    documents = read_table(spark, source_dir, "documents")
    hashes_df = prepare_texts(documents).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    return group_exact_duplicates(documents).join(hashes_df, "doc_id")


def strip_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a hash of its remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, source_dir, "documents"), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage, then read them back and summarize each record."""
    manifest = write_warc(
        read_table(spark, source_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records_df = read_warc(manifest).selectExpr(
        "record_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )
    return resolve_revisits(records_df, ["payload_bytes", "payload_digest"]).selectExpr(
        f"bigint(replace(record_id, '{ID_PREFIX}')) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"bigint(replace(refers_to, '{ID_PREFIX}')) AS refers_to",
    )


def score_with_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a bigram model trained on six of seven folds."""
    documents = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(2, 7)
    model = fit_katz(documents.filter(~is_held_out), new_scratch_path(spark, "katz"))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def classify_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a toxicity classifier trained on two thirds of the labels."""
    documents = read_table(spark, source_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = fit_toxicity(
        documents, read_table(spark, source_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify URLs using ``URL_RULES``, falling back to rules mined from the labelled pages.

    A page is labelled as blocked if its document is marked toxic or low quality.
    """
    pages_df = apply_listed_rules(
        read_table(spark, source_dir, "pages"), create_listed_rules(spark, URL_RULES)
    )
    labels_by_page = read_table(spark, source_dir, "labels").groupBy(
        F.col("doc_id").alias("page_id")
    )
    labelled_df = pages_df.join(
        labels_by_page.agg(F.expr("max(toxic = 1 OR quality = 0) AS blocked")),
        "page_id",
    )
    return apply_mined_rules(pages_df, mine_rules(labelled_df))


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(
        read_table(spark, source_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def personal_data_report(documents: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Summarize PII per document: counts and a hash of the regex matches, plus all detected spans.

    The tagger is trained on the ``(text, spans)`` sentences in ``labelled_df``.
    """

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    spans_df = find_personal_data(documents, fit_tagger(labelled_df))
    return spans_df.selectExpr(
        "*", "filter(spans, span -> NOT span.learned) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PERSONAL_KINDS
        ),
        f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and collapsed text."""
    run_lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        collapse_runs(documents, min_length=6, min_exponent=4)
        .withColumn(
            "longest",
            F.expr(
                "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
            ),
        )
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(text, 256) AS collapsed_sha256",
            "n_removed",
        )
    )


def alignment_report(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize the alignment of each document's two tokenizations and the corpus frequency of its links."""
    tokenizer_paths = (
        _resolve_tokenizer_path(tokenizer_dir, filename)
        for filename in (TOKENIZER_FILE, SENTENCEPIECE_FILE)
    )
    aligned_df = stage_to_storage(
        align_tokens(documents, *tokenizer_paths).selectExpr(
            "doc_id",
            "bigint(size(a_ids)) AS n_a",
            "bigint(size(b_ids)) AS n_b",
            "n_groups",
            "links",
            "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256",
        )
    )
    return aligned_df.join(
        score_link_agreement(aligned_df, count_links(aligned_df)), "doc_id"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the token alignment report for all documents."""
    return alignment_report(read_table(spark, source_dir, "documents"))


def _resolve_tokenizer_path(
    tokenizer_dir: str | None, filename: str = TOKENIZER_FILE
) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
