"""Tests for report job options, exports and generated text."""

import csv
from pathlib import Path

from targetrank.plans import reports, reports_sql
from targetrank.schemas import constant_table
from targetrank.store import Store
from tests.support import assert_same_rows, read_csv_export, query_duckdb

SCOPE = {"disease_id": "D", "context_id": "C"}
MASTER = [
    {"ncrna_id": name.lower(), "symbol": name, "biotype": biotype}
    for name, biotype in zip("ABC", "xxy")
]
SCORES = [
    {
        "score_id": target,
        "ncrna_id": target,
        **SCOPE,
        "translational_score": baseline,
        "gf_geneformer_like_score": gf,
    }
    for target, baseline, gf in [("a", 0.9, 0.2), ("b", 0.9, None), ("c", 0.5, 0.8)]
]
EFFECT = {
    "phenotype_category": "fibrosis",
    "phenotype_direction": "improves",
    "effect_direction": "down",
}
EFFECTS = [
    {"effect_id": f"E{i}", "ncrna_id": target, **EFFECT}
    for i, target in enumerate("aabc")
]


def test_dense_ranks_match_expected_values(spark, source):
    ranked_df = reports.rank_targets(
        spark, source(ncrna_master=MASTER, prior_scores=SCORES)
    )
    actual = ranked_df.select(
        "position", "symbol", "baseline_rank", "gf_rank", "delta_display"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, "C", 2, 2, "–"),
        (2, "A", 1, 3, "↓ 2"),
        (3, "B", 1, 1, "–"),
    ]


def test_ranking_matches_reference_for_scopes_above_window_limit(
    spark, awkward, large_groups
):
    assert_same_rows(
        reports.rank_targets(spark, awkward), query_duckdb(awkward, reports_sql.RANKING)
    )


def test_each_scope_is_exported_in_position_order(spark, tiny, output):
    reports.rank_targets(spark, tiny, output)
    partition_dirs = list(
        Path(Store(spark, None, output).export_path("ranking")).glob("scope=*")
    )
    assert len(partition_dirs) == len(query_duckdb(tiny, reports_sql.RANKING_SUMMARY))
    for partition_dir in partition_dirs:
        positions = [
            int(row["position"])
            for part_file in sorted(partition_dir.glob("*.csv"))
            for row in csv.DictReader(part_file.open())
        ]
        assert positions == list(range(1, len(positions) + 1))


def test_shortlist_symbol_filter_preserves_ranks(spark, source, output):
    source_dir = source(ncrna_master=MASTER, prior_scores=SCORES)
    (row,) = reports.shortlist_targets(
        spark, source_dir, output, symbols=["B", "unknown"]
    ).collect()
    assert (
        row.position,
        row.gf_rank,
        row.gf,
        row.curated_tiers,
        row.contradictions,
    ) == (3, 1, 0, "None", 0)
    assert [
        record["symbol"]
        for record in read_csv_export(Store(spark, None, output), "shortlist")
    ] == ["B"]


def test_filters_apply_to_summary_shortlist_and_dossiers(spark, source):
    curation = [{"row_id": 1, "symbol": "A"}, {"row_id": 2, "symbol": "B"}]
    source_dir = source(
        ncrna_master=MASTER,
        prior_scores=SCORES,
        curated_targets=curation,
        downstream_effects=EFFECTS,
    )
    summary = reports.ranking_summary(spark, source_dir, curated_only=True).first()
    assert (summary.top_symbol, summary.n_targets) == ("A", 2)
    assert (
        reports.shortlist_targets(spark, source_dir, curated_only=True, limit=1)
        .first()
        .symbol
        == "A"
    )
    (dossier,) = reports.target_dossiers(
        spark, source_dir, curated_only=True, symbols=["A", "C"]
    ).collect()
    assert (dossier.symbol, dossier.gf_rank, len(dossier.unspecified_mechanisms)) == (
        "A",
        2,
        1,
    )
    disabled_filters = {"tiers": (), "curated_only": False, "supported_only": False}
    assert reports.rank_filtered_targets(
        spark, source_dir, disease_id="other", **disabled_filters
    ).isEmpty()


def test_review_pack_exports_results_and_logs_missing_data(
    spark, source, output, caplog
):
    source_dir = source(ncrna_master=MASTER, prior_scores=SCORES)
    review_df = reports.build_review_pack(
        spark, source_dir, output, tiers=(), supported_only=False, symbols=["B", "Z"]
    )
    (row,) = review_df.collect()
    assert (
        row.symbol,
        row.position,
        row.shortlisted,
        row.top_symbol,
        row.n_targets,
    ) == ("B", 3, True, "C", 3)
    store = Store(spark, None, output)
    assert sorted(
        record["symbol"] for record in read_csv_export(store, "review_ranking")
    ) == ["A", "B", "C"]
    assert [
        record["symbol"] for record in read_csv_export(store, "review_shortlist")
    ] == ["B"]
    assert "lacks these symbols: Z" in caplog.text
    assert (
        reports.build_review_pack(spark, source_dir).isEmpty()
        and "no stored score passes" in caplog.text
    )


def test_dossiers_include_all_evidence_for_skewed_target(spark, source):
    target_ids = ["a" if i % 3 == 0 else f"t{i % 500}" for i in range(30_000)]
    source_dir = source(
        ncrna_master=MASTER,
        prior_scores=[
            {**SCORES[0], "score_id": disease, "disease_id": disease}
            for disease in "DEF"
        ],
        literature_evidence=[
            {"lit_id": f"{i:05}", "ncrna_id": target_id, "statement": f"finding {i}"}
            for i, target_id in enumerate(target_ids)
        ],
    )
    expected = [f"[Literature-backed] finding {i}" for i in range(0, 30_000, 3)]
    assert [
        row.supported_evidence
        for row in reports.target_dossiers(spark, source_dir).collect()
    ] == [expected] * 3


def test_phenotype_report_applies_options(spark, source, output):
    source_dir = source(
        ncrna_master=MASTER, prior_scores=SCORES, downstream_effects=EFFECTS
    )

    def get_effect_ids(**options):
        rows = (
            reports.phenotype_report(spark, source_dir, output, **options)
            .orderBy("position")
            .collect()
        )
        return [row.effect_id for row in rows]

    assert get_effect_ids() == ["E0", "E2", "E3"]
    assert (
        sorted(
            row["effect_id"]
            for row in read_csv_export(Store(spark, None, output), "phenotype_report")
        )
        == get_effect_ids()
    )
    assert get_effect_ids(one_per_symbol=False, limit=3) == ["E0", "E1", "E2"]
    assert get_effect_ids(biotype="y") == ["E3"]
    assert get_effect_ids(direction="worsens") == []


def test_inspect_targets_exports_effect_interpretations(spark, source, output):
    source_dir = source(
        ncrna_master=MASTER, prior_scores=SCORES, downstream_effects=EFFECTS
    )
    result_df = reports.inspect_targets(
        spark, source_dir, output, symbols=["a", "z"]
    ).select("symbol", "status", "effect_ids")
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", "found", ["E0", "E1"]),
        ("z", "missing", []),
    ]
    exported_rows = read_csv_export(Store(spark, None, output), "inspected_effects")
    assert {
        (row["modulation_reading"], row["phenotype_reading"]) for row in exported_rows
    } == {("Seen when the ncRNA is silenced", "The phenotype gets better")}


def test_statements_cite_sources_and_qualify_indirect_evidence(spark, source):
    details = {
        "evidence_source": "lab",
        "evidence_score": 0.5,
        "pubmed_id": "7",
        "dataset_id": "X",
        "notes": "n",
    }
    effects = [
        {**EFFECTS[0], "evidence_type": "ASO", **details},
        {**EFFECTS[1], "evidence_type": "predicted"},
    ]
    statements_df = reports.mechanism_statements(
        spark, source(downstream_effects=effects)
    ).orderBy("effect_id")
    claim = "Downregulation of this ncRNA reduces target gene and improves fibrosis"
    assert [row.statement for row in statements_df.collect()] == [
        f"[ASO perturbation] {claim} (type aso; source lab; score 0.50; PMID 7; dataset X). Note: n",
        f"[Predicted] Suggested, not yet shown: {claim} (type predicted).",
    ]


def test_display_name_falls_back_to_id_when_unmapped(spark, source):
    source_dir = source(
        prior_scores=[{"score_id": "s", "disease_id": "DIS_001", "context_id": "other"}]
    )
    names = {
        row.value: row.display_name
        for row in reports.score_facets(spark, source_dir).collect()
    }
    assert names.pop("DIS_001") != "DIS_001"
    assert names == {"other": "other", "Unspecified": "Unspecified"}
    renamed_df = reports.score_facets(
        spark, source_dir, display_names={"other": "Other cells"}
    )
    assert {row.display_name for row in renamed_df.collect()} == {
        "DIS_001",
        "Other cells",
        "Unspecified",
    }


def test_score_provenance_handles_missing_columns(spark, source, output):
    store = Store(spark, None, output)
    store.replace(
        "prior_scores",
        constant_table(spark, [("s", 0.5)], "score_id string, sig_rate double"),
    )
    provenance_df = reports.score_provenance(spark, source(), output)
    assert provenance_df.count() == 22
    assert_same_rows(
        provenance_df.dropna().select("feature", "value"),
        [{"feature": "sig_rate", "value": 0.5}],
    )
    assert [
        row["feature"]
        for row in read_csv_export(store, "provenance_columns")
        if row["stored"] == "true"
    ] == ["sig_rate"]
