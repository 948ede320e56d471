"""Small test cases with expected results calculated by hand, independently of the jobs' SQL."""

import json

import pytest

from targetrank.plans import audits, features, reports

# Synthetic literature findings for these tests.
LITERATURE = [
    {
        "lit_id": "L2",
        "statement": " • - Lowers fat",
        "pubmed_id": " 7 ",
        "year": 2020,
        "confidence_score": 0.125,
    },
    {"lit_id": "L10", "statement": "Binds p53"},
    {"lit_id": "L3", "statement": "BINDS P53", "pubmed_id": " "},
    {"lit_id": "L4", "statement": "*"},
]
CITED_STATEMENTS = [
    "[Literature-backed] Binds p53",
    "[Literature-backed] Lowers fat (PMID 7; 2020; score 0.13)",
]
HYPOTHESIS = "Upregulation of this ncRNA increases hypothesis gene and worsens fibrosis"
TOP_EVIDENCE = [
    CITED_STATEMENTS[0].upper(),
    "- Seen in biopsies",
    "Mean |log2FC| = 2",
    HYPOTHESIS.lower(),
    "[Model] Drives HCC",
]
EFFECTS = [
    ("ASO", "down", "FASN", "steatosis", "improves"),
    ("aso", "DOWN", "fasn", "steatosis", "improves"),
    ("predicted", "up", "hypothesis gene", "fibrosis", "worsens"),
    ("heuristic", "up", "MYC", None, None),
    (None, None, None, None, None),
]


@pytest.fixture
def studied(source) -> str:
    """Source directory where target T has all kinds of evidence and U shares its symbol but has none."""
    columns = [
        "evidence_type",
        "effect_direction",
        "target_gene",
        "phenotype_category",
        "phenotype_direction",
    ]
    score = {
        "disease_id": "D",
        "context_id": "C",
        "translational_score": 0.5,
        "gf_context_support": 0.3,
    }
    return source(
        ncrna_master=[
            {"ncrna_id": "T", "symbol": "S"},
            {"ncrna_id": "U", "symbol": "S"},
        ],
        prior_scores=[
            {
                "score_id": "1",
                "ncrna_id": "T",
                "top_evidence": json.dumps(TOP_EVIDENCE),
                **score,
            }
        ],
        literature_evidence=[{"ncrna_id": "T", **row} for row in LITERATURE],
        downstream_effects=[
            {"effect_id": f"E{i}", "ncrna_id": "T", **dict(zip(columns, row))}
            for i, row in enumerate(EFFECTS)
        ],
    )


def test_literature_statements(spark, studied):
    actual = sorted(map(tuple, reports.literature_statements(spark, studied).collect()))
    assert actual == [
        (target, *row)
        for target in "TU"
        for row in zip([1, 2], ["L10", "L2"], CITED_STATEMENTS)
    ]


def test_evidence_status(spark, studied):
    assert {
        row.section: row[2:]
        for row in reports.evidence_status(spark, studied).collect()
    } == {
        "Top evidence": (4, 2, 0),
        "Literature table": (4, 0, 0),
        "Mechanism table": (2, 2, 1),
    }


def test_dossier(spark, studied):
    (dossier,) = reports.target_dossiers(spark, studied).collect()
    assert dossier.supported_evidence == [*CITED_STATEMENTS, "Seen in biopsies"]
    assert dossier.hypotheses == [
        HYPOTHESIS.lower(),
        "[Model] Drives HCC",
        "Upregulation of this ncRNA increases MYC and modulates phenotype",
    ]
    assert dossier.supported_mechanisms == [
        "Downregulation of this ncRNA reduces FASN and improves steatosis"
    ]
    assert dossier.unspecified_mechanisms == [
        "Modulation of this ncRNA alters target gene and modulates phenotype"
    ]
    assert (dossier.top_driver, dossier.curated_tiers, dossier.risk_flags) == (
        "Context",
        "None",
        [],
    )


def test_study_coherence(spark, source):
    study = {
        "perturbation_type": "siRNA",
        "cell_model": "cell_line_liver",
        "on_target_confidence": 0.8,
        "off_target_risk": 0.2,
        "liver_relevance": 1.0,
        "replicate_count": 1,
        "perturbation_direction": " Knockdown",
        "observed_primary_effect": "mixed",
        "observed_marker_positive": "A| b ||a",
        "observed_marker_negative": "X",
    }
    expectation = {
        "target_id": "T",
        "preferred_intervention": "knockdown",
        "expected_marker_positive": "a|B|c|d",
        "expected_marker_negative": "x",
        "safety_liability_marker": "x|y",
    }
    source_dir = source(
        perturbation_evidence=[
            {"pert_id": target, "ncrna_id": target, **study} for target in "TU"
        ],
        expected_biology=[expectation],
    )
    actual = {
        row.pert_id: row[5:]
        for row in features.study_coherence(spark, source_dir).collect()
    }
    # Quality score: 0.19 + 0.14 + 0.16 + 0.12 + 0.15 + 0.05.
    assert actual["T"] == pytest.approx(
        (0.7, 0.75, 0.5, 0.81, 0.245 + 0.225 + 0.2025 - 0.1)
    )
    assert actual["U"] == pytest.approx((0.7, 0.5, 0, 0.81, 0.245 + 0.15 + 0.2025))


def test_reconcile_symbols(spark, source):
    source_dir = source(
        ncrna_master=[
            {"ncrna_id": i, "symbol": s}
            for i, s in [("1", "h19"), ("2", " Neat1"), ("3", "NEAT1-AS")]
        ],
        prior_scores=[{"score_id": target, "ncrna_id": target} for target in "13"],
        curated_targets=[
            {"row_id": i, "symbol": s}
            for i, s in enumerate(["H19 ", "neat1", "NEAT1", "H.9", " "])
        ],
    )
    assert sorted(
        row[:4] for row in audits.reconcile_symbols(spark, source_dir).collect()
    ) == [
        ("H.9", "not_in_master", None, None),
        ("NEAT1", "in_master_unscored", "2", " Neat1"),
        ("NEAT1", "in_master_unscored", "3", "NEAT1-AS"),
    ]


def test_score_components_map_to_expected_columns_and_features(spark, source):
    component_columns = {
        "Relevance": "relevance_score",
        "Specificity": "specificity_score",
        "Mechanism": "mechanism_score",
        "Tractability": "tractability_score",
        "Human evidence": "human_evidence_score",
        "Curated": "curated_score",
        "Risk-adjusted": "risk_score",
        "Baseline total": "translational_score",
        "GF regulatory centrality": "gf_regulatory_centrality",
        "GF perturbation impact": "gf_perturbation_impact",
        "GF disease shift": "gf_disease_shift",
        "GF context support": "gf_context_support",
        "GF risk adjustment": "gf_risk_adjustment",
        "GF total": "gf_geneformer_like_score",
    }
    values = {
        column: float(i) for i, column in enumerate(component_columns.values(), start=1)
    }
    source_dir = source(prior_scores=[{"score_id": "1", **values}])
    breakdown = {
        row.component: row.score
        for row in reports.score_breakdown(spark, source_dir).collect()
    }
    assert breakdown == {
        component: values[column] for component, column in component_columns.items()
    }

    features_by_component = {}
    for row in reports.score_provenance(spark, source_dir).collect():
        features_by_component.setdefault(row.component, set()).add(row.feature)
    assert features_by_component == {
        "Regulatory centrality": {
            "n_pathways",
            "max_hub_correlation",
            "mean_lit_confidence",
            "n_unique_papers",
            "conservation_score",
        },
        "Perturbation impact": {
            "n_perturbation_studies",
            "n_high_conf_perts",
            "mean_pert_effect",
            "de_consistency",
        },
        "Disease shift": {
            "de_consistency",
            "mean_abs_log2fc",
            "sig_rate",
            "mean_clinical_r",
            "n_sig_clinical",
        },
        "Context support": {
            "mean_tau",
            "log_tpm_disease",
            "expr_prevalence_tcga_pancan",
            "in_tcga_pancan_expr",
        },
        "Risk adjustment": {
            "risk_ubiquitous",
            "risk_contradictory_lit",
            "risk_high_isoforms",
            "curated_contradiction_flag",
        },
    }
