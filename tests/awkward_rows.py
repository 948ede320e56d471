"""Edge-case rows for the cleaning rules. All are synthetic, and many are deliberately malformed."""

from tests.support import make_cohort_lines, make_series_lines, make_sheet_rows

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
SCOPE = {"disease_id": "DIS_001", "context_id": "CTX_001"}
NEW_SCOPE = {"disease_id": "dis.9(x", "context_id": "C%"}


def _assign_ids(key: str, prefix: str, *rows: dict) -> list[dict]:
    return [{key: f"{prefix}{index}", **row} for index, row in enumerate(rows, start=8)]


_MATRIX_LINES = make_cohort_lines(
    "ODD_TSV",
    "b.tsv.gz",
    f" {NBSP}",
    None,
    '"gene"\t"OB_1"\tOBX2\th_3\th_3\t\tNASH ctrl\r',
    'G1\t10\t"20"\t" 30 "\t4e1\t.5\t60.\t999',
    f"{WIDE_SPACE}G2{NBSP}\t1d\tNaN\t1e999\t0x10\t1,5\t+7",
    "G3\t5\t6\t7",
    "G1\t1\t1\t1\t1\t1\t1",
    '""\t1\t2\t3\t4\t5\t6',
    "\t1\t2\t3\t4\t5\t6",
    f"g1\t{NBSP}3\t9{NBSP}\t2\t8\t1\t7",
)
_COHORT_LINES = [
    *_MATRIX_LINES,
    *_MATRIX_LINES[2:5],
    *make_cohort_lines("ODD_TSV", "a.tsv.gz", "gene\told", "G9\t1"),
    *make_cohort_lines("ODD_TSV", "a.csv.gz", "gene,only", "G1,-3", "G2,3"),
    *make_series_lines(
        "ODD_TSV",
        title=["NASH_1", "NAFL", "NAFLD", "Obese", "nash", "Normal-weight", "NASH"],
        geo_accession=list("ABCDEFG"),
    ),
    *make_cohort_lines("ODD_HEADER_ONLY", "a.tsv.gz", "gene\ts1\ts2"),
    *make_cohort_lines("ODD_NO_SAMPLES", "a.csv.gz", "gene", "G1,5"),
    *make_cohort_lines("ODD_BLANK_LATEST", "a.csv.gz", "gene,s1", "G1,5"),
    *make_cohort_lines("ODD_BLANK_LATEST", "b.csv.gz", None, ""),
    *make_cohort_lines(
        "ODD_GCT",
        "a.gct.gz",
        " #1.2",
        "3\t4",
        'Name\tA\tDescription\tliver\t"C"\tgene_id\tD',
        '7SK\t5\ttext\t-2\t"3"\tx\t9',
        "#G\t2\t\t2\t2\t\t2",
        "STEP\t2\t\t8\t8\t\t2",
        "G1\t1.5\t\t7\t3\t\t4.25",
    ),
    *make_cohort_lines(
        "ODD_GCT",
        "series_matrix.txt.gz",
        '!Sample_geo_accession\t"old"',
        '!Sample_characteristics_ch1\t"Fibrosis Stage: 3"\t""\t"fibrosis stage::  0"\tNAFLD activity score 5',
        ' !Sample_geo_accession\t"A"\t"A"\t "B" \t"X"\t"D"\t',
        '!Sample_source_name_ch1\t"liver"\t"liver"',
        '!Sample_characteristics_ch1\t"x"\t"nafld activity score: 1, nafld activity score: 7"',
        '!Sample_characteristics_ch1\t\t\t"fibrosis stage 2"\t"fibrosis stage: n/a"\t"fibrosis stage 00"',
    ),
    *make_cohort_lines("ODD_HTSEQ", "S1_a.counts.txt.gz", "GONE\t5"),
    *make_cohort_lines(
        "ODD_HTSEQ",
        "S1_b.counts.txt.gz",
        "G1\t5",
        "G1\t8",
        "G1\tx",
        "__ambiguous\t9",
        "G2\t3",
    ),
    *make_cohort_lines(
        "ODD_HTSEQ",
        "S2_a.counts.txt.gz",
        "\t G1 \t +4 \tnote\r",
        "G2\t1.0",
        "G3\t" + "9" * 19,
    ),
    *make_cohort_lines("ODD_HTSEQ", "S3_a.counts.txt.gz", None),
    *make_cohort_lines(
        "ODD_HTSEQ", "S4_a.counts.txt.gz", "G1\t2", "G2\t6", "G 4\t1", "lonely"
    ),
    *make_cohort_lines("ODD_HTSEQ", "S5.counts.txt.gz", "G1\t1"),
    *make_series_lines(
        "ODD_HTSEQ",
        geo_accession=["S1", "S2", "S2", "S3", "S4", "S4"],
        characteristics_ch1=[
            "NAS score: 0",
            "other",
            "abnormal NASH",
            "nas:4",
            "MASLD",
            "control",
        ],
    ),
    *make_cohort_lines("ODD_NO_GENES", "S1_a.counts.txt.gz", "__no_feature\t3"),
    *[
        line
        for sample in range(130)
        for line in make_cohort_lines(
            "ODD_WIDE", f"W{sample}_a.counts.txt.gz", f"G{sample // 63}\t{sample}"
        )
    ],
]

_SHEET_ROWS = [
    *make_sheet_rows(
        "manifest",
        " Dataset_ID ,count_format,disease_id,dataset_id",
        "ODD_TSV,csv,,IGNORED",
        "ODD_TSV,tsv,DIS_777",
        f"{NBSP}ODD_GCT,gct",
        "ODD_HTSEQ,htseq",
        "ODD_WIDE,htseq",
        "ODD_NO_GENES,HTSEQ",
        "ODD_HEADER_ONLY",
        " ,tsv",
        first_id=9_000_000,
    ),
    *make_sheet_rows(
        "symbol_map",
        "ensembl_id,symbol",
        *[
            "G1,TWIN",
            "G1,TWIN",
            "g1,TWIN",
            "G1,brand new",
            "STEP,brand new",
            "7SK,",
            ",TWIN",
            "#G,Padded",
        ],
        first_id=9_001_000,
    ),
    *make_sheet_rows(
        "pancancer",
        "symbol,GeneSymbol,expr_mean_tcga_pancan,in_tcga_pancan_expr,expr_prevalence_tcga_pancan",
        *[",TWIN,1e1,1.0,0.5", "TWIN,other,NA,2,0.25", ",,3,1", "Padded,,-0,-0"],
        first_id=9_002_000,
    ),
    *make_sheet_rows(
        "binding",
        "ncrna_id,peak_density,parpi_model_version",
        *["ODD_1,3,v1", "ODD_1,Infinity", "odd_1,-0.0, ", ",1", "ODD_2,-1e-3,v2"],
        first_id=9_003_000,
    ),
    *make_sheet_rows("binding", "target,peak_density", "ODD_1,5", first_id=9_003_500),
    *make_sheet_rows(
        "effects",
        "symbol,target_gene,effect_direction,evidence_type,evidence_score",
        *[
            "TWIN,A,UP,ASO,7",
            "Padded,A,down,,-1",
            "twin,A,up,aso,x",
            ",A,up",
            "TWIN,,,?",
            "nobody,B,mixed",
        ],
        first_id=9_004_000,
    ),
    *make_sheet_rows(
        "master_patch",
        "ncrna_id,symbol,start_pos,conservation_score",
        *[
            "NEW_1,fresh,1.0,1",
            "NEW_2,FRESH,2,x",
            "NEW_1,second,+3",
            "NEW_3,padded,4",
            "ODD_1,unused",
        ],
        *["NEW_4,twin", "ODD_2,Twin", "NEW_5,", ",nameless"],
        first_id=9_005_000,
    ),
    *make_sheet_rows(
        "training_labels",
        "ncrna_id,disease_id,context_id,label,label_source",
        *[
            "ODD_1,DIS_001,CTX_001,0.5",
            "ODD_2,DIS_001,CTX_001,1e-1,missing",
            "ODD_2,DIS_001,CTX_001,NA",
        ],
        *[
            "ODD_3,DIS_001,CTX_001,0.1",
            "ODD_3,DIS_001,CTX_001,0.1",
            "odd_4,DIS_001,CTX_001,-2,it's",
        ],
        first_id=9_006_000,
    ),
]

_STUDY = {
    "ncrna_id": "ODD_1",
    "disease_context": "DIS.9(X and dis_001",
    "cell_context": "c% ctx_001",
    "on_target_confidence": 9.0,
    "off_target_risk": 0.0,
    "liver_relevance": 1.0,
}
_EXPECTATION = {
    "target_id": "ODD_1",
    "disease_context": _STUDY["disease_context"],
    "cell_context": _STUDY["cell_context"],
    "preferred_intervention": " ",
    "expected_phenotype_direction": "HARMFUL ",
    "expected_marker_positive": f"a| A ||{NBSP}|b c",
    "safety_liability_marker": "|x|",
}
_EFFECT = {
    "ncrna_id": "ODD_1",
    "phenotype_category": "fibrosis",
    "phenotype_direction": "improves",
}
_SCORE = {**SCOPE, "translational_score": 0.9995, "confidence_tier": f"{NBSP}Tier 1"}

EDGE_CASE_ROWS = {
    "cohort_lines": _COHORT_LINES,
    "sheet_rows": _SHEET_ROWS,
    "ncrna_master": [
        {"ncrna_id": "ODD_1", "symbol": "TWIN", "tractability": {}, "ensembl_id": "G1"},
        {
            "ncrna_id": "ODD_2",
            "symbol": "TWIN",
            "tractability": {"isoform_count": -1},
            "ensembl_id": "G1",
        },
        {
            "ncrna_id": "ODD_3",
            "symbol": "TWIN",
            "tractability": {"localization": "NUCLEAR"},
        },
        {"ncrna_id": "ODD_4", "symbol": f"\tPadded{NBSP}", "conservation_score": -3.0},
        {"ncrna_id": "ODD_5", "symbol": "a.*b-a.*b"},
        {"ncrna_id": "LNCRNA_0099999", "symbol": " "},
        {"ncrna_id": "LNCRNA_123456x"},
    ],
    "expression_evidence": [
        {
            "ncrna_id": "ODD_1",
            **NEW_SCOPE,
            "padj": 0.05,
            "direction": "UP",
            "tpm_disease": -5.0,
        },
        {
            "ncrna_id": "ODD_1",
            **NEW_SCOPE,
            "padj": 0.0,
            "direction": " up",
            "specificity_tau": -1.0,
        },
        {
            "ncrna_id": "ODD_2",
            **SCOPE,
            "log2fc": -9.0,
            "padj": 3.0,
            "specificity_tau": 0.4,
        },
        {
            "ncrna_id": "G1",
            **SCOPE,
            "pvalue": 1.0,
            "dataset_id": "ODD_TSV",
            "tpm_disease": -0.5,
        },
        {"pvalue": 0.0, "dataset_id": ""},
        {"pvalue": 0.0, "dataset_id": ""},
        {"pvalue": 1.5, "dataset_id": ""},
        {},
    ],
    "perturbation_evidence": _assign_ids(
        "pert_id",
        "ODD_P",
        {
            **_STUDY,
            "replicate_count": 0,
            "observed_primary_effect": "Harmful",
            "observed_marker_positive": "A",
        },
        {
            **_STUDY,
            "replicate_count": -1,
            "observed_primary_effect": " improve",
            "perturbation_direction": "",
        },
        {
            **_STUDY,
            "replicate_count": 9,
            "observed_marker_negative": "X|x",
            "perturbation_type": "aso",
        },
        {
            "ncrna_id": "ODD_2",
            "target_gene_effect": "ODD_2",
            "effect_size": -2.0,
            "confidence": "high",
        },
        {"ncrna_id": "ODD_3", "target_gene_effect": "ODD_1"},
        {"ncrna_id": "ODD_3", "target_gene_effect": ""},
        {},
    ),
    "expected_biology": [_EXPECTATION, _EXPECTATION, {"expected_marker_negative": "z"}],
    "clinical_links": _assign_ids(
        "clin_id",
        "ODD_C",
        {
            "ncrna_id": "ODD_1",
            "disease_id": "DIS_ONLY_CLINICAL",
            "pvalue": 0.01,
            "correlation_r": -0.5,
        },
        {"ncrna_id": "ODD_2", "disease_id": "DIS_001", "biomarker_type": "Prognostic"},
        {"disease_id": "DIS_WITHOUT_EDGE"},
    ),
    "pathway_links": _assign_ids(
        "link_id",
        "ODD_W",
        {"ncrna_id": "ODD_1", "pathway_id": "P", "hub_gene": "ODD_5"},
        {"ncrna_id": "ODD_2", "pathway_id": "P", "hub_gene": "", "pearson_r": -1.0},
        {"ncrna_id": "ODD_2", "hub_gene": " "},
    ),
    "literature_evidence": _assign_ids(
        "lit_id",
        "ODD_L",
        {
            "ncrna_id": "ODD_1",
            "statement": f" •{NBSP}- * - Kept dash ",
            "confidence_score": 1.005,
        },
        {
            "ncrna_id": "ODD_1",
            "statement": "Repeated",
            "pubmed_id": " ",
            "is_contradictory": 1,
        },
        {"ncrna_id": "ODD_1", "statement": "* REPEATED"},
        {"ncrna_id": "ODD_2", "statement": "repeated", "confidence_score": None},
        {
            "ncrna_id": "ODD_2",
            "statement": "*-x",
            "year": 1999,
            "confidence_score": 0.8,
            "pubmed_id": " 7",
        },
        {"ncrna_id": "ODD_4", "statement": "•"},
    ),
    "downstream_effects": _assign_ids(
        "effect_id",
        "EFF_00099",
        {**_EFFECT, "evidence_type": " NaN", "notes": "x" * 200, "target_gene": ""},
        {
            **_EFFECT,
            "evidence_type": "",
            "target_gene": "Target Gene",
            "notes": " a\n\n b ",
        },
        {
            **_EFFECT,
            "evidence_type": "in_vivo-test  x",
            "notes": "🧬" * 79 + " tail",
            "evidence_score": 1.0,
        },
        {
            **_EFFECT,
            "evidence_type": "Predicted",
            "target_gene": "G",
            "effect_direction": "UP",
        },
        {
            **_EFFECT,
            "evidence_type": "heuristic",
            "target_gene": "g",
            "effect_direction": "up",
        },
        {
            **_EFFECT,
            "ncrna_id": "ODD_2",
            "evidence_type": "ASO",
            "notes": "w " * 40,
            "evidence_score": 1.0,
        },
        {**_EFFECT, "ncrna_id": "LNCRNA_123456x", "evidence_score": 1.0},
    ),
    "curated_targets": [
        {"row_id": -5, "symbol": "TWIN", "evidence_tier": " ", "is_contradictory": 1},
        {
            "row_id": -4,
            "symbol": "TWIN",
            "evidence_tier": "Tier 2",
            "curator_note": ' a "b",\nc ',
        },
        {
            "row_id": -3,
            "symbol": f"{NBSP}Padded",
            "evidence_tier": "Tier2",
            "disease_stage": "HCC",
        },
        {"row_id": -2, "symbol": ".*B"},
        {"row_id": -1},
    ],
    "prior_scores": _assign_ids(
        "score_id",
        "ODD_S",
        {
            "ncrna_id": "ODD_1",
            **_SCORE,
            "top_evidence": '["a"] trailing',
            "risk_flags": "['single']",
        },
        {
            "ncrna_id": "ODD_1",
            **_SCORE,
            "gf_geneformer_like_score": 2.675,
            "n_high_conf_perts": 2.9,
            "gf_disease_shift": -1.0,
            "top_evidence": """ ["• A", "a", "MEAN |log2FC| = 1", "[Model] b", "- [model] B", "",
                "upregulation of this ncRNA increases G and improves fibrosis (hypothesis)",
                "[literature-backed] repeated"]""",
            "risk_flags": '[1, true, null, "\\u00e9"]',
        },
        {
            "ncrna_id": "ODD_2",
            **_SCORE,
            "top_evidence": '"text"',
            "recommended_experiments": "[],[]",
        },
        {
            "ncrna_id": "ODD_3",
            **NEW_SCOPE,
            "translational_score": 0.0,
            "confidence_tier": "tier1",
        },
        {
            "ncrna_id": "ODD_4",
            **NEW_SCOPE,
            "translational_score": -0.0,
            "top_evidence": "null",
        },
        {"ncrna_id": "LNCRNA_123456x", **_SCORE},
        _SCORE,
    ),
}
