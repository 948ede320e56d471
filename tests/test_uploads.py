"""Tests for the tables and reports written by the upload jobs."""

from pathlib import Path

import pytest

from targetrank.errors import InvalidInput
from targetrank.plans import uploads
from targetrank.schemas import constant_table
from targetrank.store import Store
from tests.support import read_csv_export, make_sheet_rows

EFFECTS = make_sheet_rows(
    "effects",
    "symbol,target_gene,effect_direction",
    "A,G,up",
    "B,G,up",
    "A,G,sideways",
    "A,,up",
)
MASTER = [{"ncrna_id": "T1", "symbol": "A", "tractability": {"isoform_count": 2}}]


def test_binding_upsert_preserves_rows_missing_from_upload(spark, source, output):
    uploads.load_binding_features(
        spark,
        source(
            sheet_rows=make_sheet_rows("binding", "ncrna_id,peak_density", "A,1", "B,2")
        ),
        output,
    )
    second_upload = [
        *make_sheet_rows("binding", "ncrna_id", "B", "C"),
        *make_sheet_rows("binding", "id", "D", first_id=9),
    ]
    uploads.load_binding_features(spark, source(sheet_rows=second_upload), output)
    store = Store(spark, None, output)
    stored_rows = store.read("binding_features").collect()
    assert {row.binding_id: row.peak_density for row in stored_rows} == {
        "BND_A": 1,
        "BND_B": 0,
        "BND_C": 0,
    }
    assert all(row.last_updated for row in stored_rows)
    assert read_csv_export(store, "binding_totals") == [
        {"n_rows": "3", "n_with_signal": "1"}
    ]
    assert read_csv_export(store, "binding_files_without_id") == [
        {"file_name": "binding_9.csv", "n_records": "1"}
    ]


def test_appends_valid_effects_and_quarantines_invalid_rows(spark, source, output):
    existing_effects = [{"effect_id": "EFF_009"}, {"effect_id": "EFF_manual_500"}]
    source_dir = source(
        sheet_rows=EFFECTS, ncrna_master=MASTER, downstream_effects=existing_effects
    )
    uploads.load_downstream_effects(spark, source_dir, output)
    store = Store(spark, source_dir, output)
    effect_ids = sorted(
        row.effect_id for row in store.read("downstream_effects").collect()
    )
    assert effect_ids == ["EFF_009", "EFF_010", "EFF_manual_500"]
    quarantined = {
        row.row_id: row.reasons for row in store.read("effect_quarantine").collect()
    }
    assert quarantined == {3: ["unknown effect_direction"], 4: ["no target_gene"]}
    assert [row["value"] for row in read_csv_export(store, "bad_effect_values")] == [
        "sideways"
    ]
    assert [row["symbol"] for row in read_csv_export(store, "unmatched_effects")] == [
        "B"
    ]
    assert [
        (row["symbol"], row["count"])
        for row in read_csv_export(store, "loaded_effect_counts")
    ] == [("A", "1")]


def test_strict_load_fails_without_writing_output(spark, source, output):
    with pytest.raises(InvalidInput, match="sideways"):
        uploads.load_downstream_effects(
            spark, source(sheet_rows=EFFECTS, ncrna_master=MASTER), output, strict=True
        )
    assert not Path(output).exists()


def test_master_patch_preserves_all_columns(spark, source, output):
    proposals = make_sheet_rows(
        "master_patch", "ncrna_id,symbol", "T2,b", "T3,B", "T4,a", "T1,c", "T5,"
    )
    source_dir = source(sheet_rows=proposals, ncrna_master=MASTER)
    uploads.patch_target_master(spark, source_dir, output)
    store = Store(spark, source_dir, output)
    patched_df = store.read_as_stored("ncrna_master").select(
        "ncrna_id", "tractability.isoform_count"
    )
    assert sorted(map(tuple, patched_df.collect())) == [("T1", 2), ("T2", None)]
    assert {
        row["ncrna_id"]: row["reason"]
        for row in read_csv_export(store, "skipped_proposals")
    } == {
        "T3": "proposed before",
        "T4": "symbol is in the master",
        "T1": "id is in the master",
        "T5": "no id or no symbol",
    }


def test_master_patch_requires_symbol_column(spark, source, output):
    Store(spark, None, output).replace(
        "ncrna_master", constant_table(spark, [["T1"]], "ncrna_id string")
    )
    with pytest.raises(InvalidInput, match="symbol"):
        uploads.patch_target_master(spark, source(), output)


def test_annotation_export_includes_cohort_summary_columns(spark, source, output):
    uploads.annotate_pancancer_expression(
        spark,
        source(sheet_rows=make_sheet_rows("symbol_map", "ensembl_id,symbol", "G,A")),
        output,
    )
    (row,) = read_csv_export(Store(spark, None, output), "annotated_expression")
    assert len(row) == 20 and list(row)[:3] == ["ensembl_id", "symbol", "expr_mean"]
