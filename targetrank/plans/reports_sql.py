"""DuckDB SQL equivalents of the report jobs."""

from targetrank.operators.reports.scores import (
    BREAKDOWN_COMPONENTS,
    PROVENANCE_FEATURES,
)
from targetrank.plans.text_sql import (
    WHITESPACE_PATTERN,
    round_half_up,
    select_sheet_records,
    trim,
)

_SCOPE = "disease_id, context_id"
_GF_SCORE = "gf_geneformer_like_score"
_RANK_COLUMNS = "baseline_rank, gf_rank, delta_rank"


def _normalize_tier(text: str) -> str:
    return f"""CASE WHEN {trim(text)} IN ('Tier1', 'Tier 1') THEN 'Tier 1 — High Confidence'
        WHEN {trim(text)} IN ('Tier2', 'Tier 2') THEN 'Tier 2 — Moderate Confidence'
        WHEN {trim(text)} IN ('Tier3', 'Tier 3') THEN 'Tier 3 — Exploratory'
        WHEN {trim(text)} <> '' THEN {trim(text)} ELSE 'Unspecified' END"""


def _parse_json_list(text: str) -> str:
    return f"json_extract_string(if(json_valid({text}), {text}, '[]'), '$[*]')"


def _strip_bullets(text: str) -> str:
    for bullet in "•-*":
        text = f"regexp_replace({trim(text)}, '^[{bullet}]', '')"
    return trim(text)


def _deduplicate_list(items: str) -> str:
    lowercased = f"list_transform({items}, lambda other: lower(other))"
    return f"list_filter({items}, lambda item, i: list_position({lowercased}, lower(item)) = i)"


def _truncate(text: str, max_length: int) -> str:
    normalized = trim(
        f"regexp_replace(coalesce({text}, ''), '{WHITESPACE_PATTERN}+', ' ', 'g')"
    )
    truncated = f"array_to_string(list_slice(string_split(left({normalized}, {max_length}), ' '), 1, -2), ' ')"
    return f"if(length({normalized}) <= {max_length}, {normalized}, concat({truncated}, '…'))"


CLASSIFIED_EFFECTS = f"""
SELECT effect_id, ncrna_id, kind AS evidence_type, coalesce(class, 'unspecified') AS evidence_class,
    coalesce(shown, array_to_string(
        [upper(w[1]) || w[2:] FOR w IN string_split(replace(kind, '_', ' '), ' ')], ' ')) AS display_name
FROM (SELECT *, coalesce(nullif(nullif(lower({trim("evidence_type")}), ''), 'nan'), 'unspecified') AS kind
    FROM downstream_effects)
LEFT JOIN (VALUES
    ('literature', 'supported', 'Literature-backed'),
    ('curated_literature', 'supported', 'Literature-backed'),
    ('perturbation', 'supported', 'Direct perturbation'), ('experimental', 'supported', 'Experimental'),
    ('validated', 'supported', 'Validated'), ('aso', 'supported', 'ASO perturbation'),
    ('sirna', 'supported', 'siRNA perturbation'), ('crispri', 'supported', 'CRISPRi perturbation'),
    ('observational_cohort', 'inferred', 'Observational cohort'), ('association', 'inferred', 'Correlative'),
    ('correlative', 'inferred', 'Correlative'), ('model_inferred', 'inferred', 'Model-integrated hypothesis'),
    ('heuristic', 'inferred', 'Heuristic hypothesis'),
    ('computational', 'inferred', 'Computational inference'),
    ('predicted', 'inferred', 'Predicted'), ('engine_inferred', 'inferred', 'Engine-inferred'),
    ('unspecified', 'unspecified', 'Unspecified evidence')) kinds(kind, class, shown) USING (kind)"""

ENRICHED_SCORES = f"""
SELECT score_id, ncrna_id, {_SCOPE}, coalesce(m.symbol, ncrna_id) AS symbol, biotype, transcript_count,
    coalesce(s.conservation_score, m.conservation_score) AS conservation_score, translational_score, {_GF_SCORE},
    {_normalize_tier("confidence_tier")} AS tier, {_parse_json_list("top_evidence")} AS top_evidence,
    {_parse_json_list("risk_flags")} AS risk_flags, {_parse_json_list("recommended_experiments")} AS recommended_experiments,
    coalesce(coalesce(m.symbol, ncrna_id) IN (SELECT symbol FROM curated_targets), false)
        AS has_curated_evidence,
    coalesce(ncrna_id IN (SELECT ncrna_id FROM literature_evidence UNION
        SELECT ncrna_id FROM ({CLASSIFIED_EFFECTS}) WHERE evidence_class = 'supported'), false)
        AS has_supported_evidence
FROM prior_scores s LEFT JOIN ncrna_master m USING (ncrna_id)"""

FACET_COUNTS = f"""
SELECT facet, value, count(*) AS n, row_number() OVER (PARTITION BY facet ORDER BY value)::INT AS position
FROM (SELECT unnest(['tier', 'disease', 'context']) AS facet,
    unnest([{_normalize_tier("confidence_tier")}, {_SCOPE}]) AS value FROM prior_scores)
WHERE value IS NOT NULL GROUP BY facet, value"""


def _ranking(condition: str, order_by: str) -> str:
    return f"""(
SELECT *, row_number() OVER (PARTITION BY {_SCOPE} ORDER BY {order_by}) AS position,
    dense_rank() OVER (PARTITION BY {_SCOPE} ORDER BY translational_score DESC) AS baseline_rank,
    dense_rank() OVER (PARTITION BY {_SCOPE} ORDER BY coalesce({_GF_SCORE}, translational_score) DESC) AS gf_rank,
    baseline_rank - gf_rank AS delta_rank
FROM (SELECT * FROM ({ENRICHED_SCORES})
    WHERE symbol || disease_id || context_id || translational_score IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY {_SCOPE}, symbol ORDER BY {order_by}) = 1))"""


RANKING = f"""
SELECT {_SCOPE}, symbol, ncrna_id, score_id, tier, position, {_RANK_COLUMNS},
    if(delta_rank = 0, '–', if(delta_rank > 0, '↑ ', '↓ ') || abs(delta_rank)) AS delta_display,
    translational_score, {_GF_SCORE}, has_curated_evidence, has_supported_evidence
FROM {_ranking("true", f"{_GF_SCORE} DESC NULLS LAST, translational_score DESC, score_id")}"""

_WELL_SUPPORTED = """has_curated_evidence AND has_supported_evidence
    AND tier IN ('Tier 1 — High Confidence', 'Tier 2 — Moderate Confidence')"""

FILTERED_RANKING = f"""
SELECT {_SCOPE}, symbol, score_id, tier, position, {_RANK_COLUMNS}
FROM {_ranking(_WELL_SUPPORTED, "translational_score DESC, score_id")}"""

RANKING_SUMMARY = f"""
SELECT {_SCOPE}, arg_min(symbol, position) AS top_symbol,
    arg_min(coalesce({_GF_SCORE}, 0), position) AS top_gf_score, count(*) AS n_targets,
    count(*) FILTER (delta_rank > 0) AS n_improvers, count(*) FILTER (has_curated_evidence) AS n_curated,
    count(*) FILTER (has_supported_evidence) AS n_supported
FROM ({RANKING}) GROUP BY ALL"""

_RANKING_WITH_CURATION = f"""(
SELECT r.*, top_driver, coalesce(tiers, 'None') AS curated_tiers,
    coalesce(against, 0)::BIGINT AS contradictions
FROM ({RANKING}) r
JOIN (SELECT score_id, [coalesce(v, 0) FOR v IN
        [gf_disease_shift, gf_regulatory_centrality, gf_perturbation_impact, gf_context_support]] AS parts,
        ['Disease shift', 'Reg centrality', 'Perturbation', 'Context'][list_position(parts, list_max(parts))]
            AS top_driver
    FROM prior_scores) USING (score_id)
LEFT JOIN (SELECT symbol, string_agg(DISTINCT label, ', ' ORDER BY label) AS tiers,
        sum(is_contradictory) AS against
    FROM (SELECT *, if(evidence_tier IS NULL, NULL, {_normalize_tier("evidence_tier")}) AS label FROM curated_targets)
    GROUP BY symbol) USING (symbol))"""

SHORTLIST = f"""
SELECT {_SCOPE}, position, symbol, tier, {_RANK_COLUMNS}, {round_half_up("translational_score", 3)}::DOUBLE AS baseline,
    {round_half_up(f"coalesce({_GF_SCORE}, 0)", 3)}::DOUBLE AS gf, top_driver, curated_tiers, contradictions
FROM {_RANKING_WITH_CURATION} WHERE position <= 3"""

SCORE_BREAKDOWN = " UNION ALL ".join(
    f"SELECT score_id, '{component}' AS component, coalesce({column}, 0) AS score FROM prior_scores"
    for component, column in BREAKDOWN_COMPONENTS.items()
)

SCORE_PROVENANCE = " UNION ALL ".join(
    f"""SELECT score_id, '{component}' AS component, '{feature}' AS feature, {feature}::DOUBLE AS value,
        greatest(0, abs(in_tcga_pancan_expr), abs(expr_prevalence_tcga_pancan), abs(expr_max_tcga_pancan))
            > 0 AS has_pancan_signal
    FROM prior_scores"""
    for component, features in PROVENANCE_FEATURES.items()
    for feature in features
)

QUANTITATIVE_SUPPORT = f"""
SELECT score_id, list_filter([
    'Curated liver evidence tier score = ' || {round_half_up("curated_score", 2)},
    'Mean |log2FC| = ' || {round_half_up("mean_abs_log2fc", 2)},
    'Clinical correlation r = ' || {round_half_up("mean_clinical_r", 2)},
    trunc(n_high_conf_perts)::BIGINT || ' high-confidence perturbation studies',
    'Geneformer-like score = ' || {round_half_up(_GF_SCORE, 2)}], lambda s: s IS NOT NULL) AS statements
FROM prior_scores"""

_TARGET_LITERATURE = """(
SELECT * FROM literature_evidence WHERE ncrna_id IS NOT NULL
UNION ALL
SELECT l.* REPLACE (m.ncrna_id AS ncrna_id)
FROM (SELECT * FROM ncrna_master ANTI JOIN literature_evidence USING (ncrna_id)) m
JOIN ncrna_master o ON o.symbol = m.symbol JOIN literature_evidence l ON l.ncrna_id = o.ncrna_id)"""

LITERATURE_STATEMENTS = f"""
WITH pieces AS (
    SELECT ncrna_id, lit_id, {_strip_bullets("statement")} AS text, concat_ws('; ',
        'PMID ' || nullif({trim("pubmed_id")}, ''), year,
        'score ' || {round_half_up("confidence_score", 2)}) AS citation
    FROM {_TARGET_LITERATURE}),
kept AS (
    SELECT ncrna_id, lit_id,
        '[Literature-backed] ' || text || if(citation = '', '', ' (' || citation || ')') AS statement
    FROM pieces WHERE text <> '' QUALIFY lit_id = min(lit_id) OVER (PARTITION BY ncrna_id, lower(statement)))
SELECT ncrna_id, row_number() OVER (PARTITION BY ncrna_id ORDER BY lit_id) AS position, lit_id, statement
FROM kept"""

_NUMERIC_PATTERN = (
    r"curated liver evidence tier score|mean \|log2fc\||clinical correlation r"
    "|high-confidence perturbation studies|geneformer-like score"
)
_HYPOTHESIS_PATTERN = (
    r"\[model|\[predicted|\[inferred|model-integrated|model inferred|hypothesis"
    "|predicted association|cohort-associated|observational|correlative"
)

SPLIT_EVIDENCE = f"""
SELECT score_id, [i FOR i IN items IF NOT regexp_matches(lower(i), '{_HYPOTHESIS_PATTERN}')] AS supported,
    [i FOR i IN items IF regexp_matches(lower(i), '{_HYPOTHESIS_PATTERN}')] AS inferred
FROM (
    SELECT score_id, list_filter({_deduplicate_list("cleaned")},
        lambda i: i <> '' AND NOT regexp_matches(lower(i), '{_NUMERIC_PATTERN}')) AS items
    FROM (SELECT *, [{_strip_bullets("i")} FOR i IN {_parse_json_list("top_evidence")}] AS cleaned
        FROM prior_scores))"""

MECHANISM_CLAIMS = f"""
SELECT effect_id, ncrna_id, evidence_class, concat_ws(' ',
    CASE way WHEN 'down' THEN 'Downregulation of this ncRNA reduces'
        WHEN 'up' THEN 'Upregulation of this ncRNA increases' ELSE 'Modulation of this ncRNA alters' END,
    gene, 'and', if(outcome IN ('improves', 'worsens'), outcome, 'modulates'), category) AS claim,
    {_truncate("notes", 110)} AS note
FROM (
    SELECT c.*, notes, if(phenotype_category <> '', phenotype_category, 'phenotype') AS category,
        if(target_gene <> '', target_gene, 'target gene') AS gene,
        if(effect_type <> '', effect_type, 'effect') AS kind,
        lower(coalesce(phenotype_direction, '')) AS outcome, lower(coalesce(effect_direction, '')) AS way
    FROM downstream_effects JOIN ({CLASSIFIED_EFFECTS}) c USING (effect_id, ncrna_id))
QUALIFY effect_id = min(effect_id) OVER (
    PARTITION BY ncrna_id, evidence_type, lower(category), lower(gene), lower(kind), outcome, way)"""

_TARGET_FILTER = "x WHERE x.ncrna_id = s.ncrna_id"

EVIDENCE_STATUS = f"""
WITH classed AS MATERIALIZED ({CLASSIFIED_EFFECTS}), cited AS MATERIALIZED ({LITERATURE_STATEMENTS}),
taken AS MATERIALIZED {_TARGET_LITERATURE}
SELECT score_id, 'Top evidence' AS section,
    len(supported) + (SELECT count(*) FROM cited {_TARGET_FILTER}) AS n_supported,
    len(inferred) AS n_hypothesis, 0::BIGINT AS n_unspecified
FROM prior_scores s JOIN ({SPLIT_EVIDENCE}) USING (score_id)
UNION ALL
SELECT score_id, 'Literature table', (SELECT count(*) FROM taken {_TARGET_FILTER}), 0, 0 FROM prior_scores s
UNION ALL
SELECT score_id, 'Mechanism table',
    (SELECT count(*) FROM classed {_TARGET_FILTER} AND evidence_class = 'supported'),
    (SELECT count(*) FROM classed {_TARGET_FILTER} AND evidence_class = 'inferred'),
    (SELECT count(*) FROM classed {_TARGET_FILTER} AND evidence_class = 'unspecified')
FROM prior_scores s"""

DOSSIERS = f"""
WITH gathered AS (
    SELECT d.*, biotype, risk_flags, recommended_experiments, statements,
        list_concat(cited, supported) AS backed, list_concat(inferred, guessed) AS guesses,
        coalesce(shown, []) AS direct, coalesce(unclear, []) AS others
    FROM {_RANKING_WITH_CURATION} d JOIN ({ENRICHED_SCORES}) USING (score_id, ncrna_id)
    JOIN ({QUANTITATIVE_SUPPORT}) USING (score_id) JOIN ({SPLIT_EVIDENCE}) USING (score_id)
    LEFT JOIN (SELECT ncrna_id, list(statement ORDER BY position) AS cited
        FROM ({LITERATURE_STATEMENTS}) GROUP BY 1) USING (ncrna_id)
    LEFT JOIN (SELECT ncrna_id,
            list(claim ORDER BY effect_id) FILTER (evidence_class = 'supported') AS shown,
            list(claim ORDER BY effect_id) FILTER (evidence_class = 'inferred') AS guessed,
            list(claim ORDER BY effect_id) FILTER (evidence_class = 'unspecified') AS unclear
        FROM ({MECHANISM_CLAIMS}) GROUP BY 1) USING (ncrna_id))
SELECT {_SCOPE}, symbol, ncrna_id, score_id, tier, biotype, {_RANK_COLUMNS}, top_driver, curated_tiers,
    contradictions, {_deduplicate_list("backed")} AS supported_evidence, statements AS quantitative,
    {_deduplicate_list("guesses")} AS hypotheses, {_deduplicate_list("direct")} AS supported_mechanisms,
    {_deduplicate_list("others")} AS unspecified_mechanisms, risk_flags, recommended_experiments
FROM gathered"""

REVIEW_PACK = f"""
WITH in_view AS MATERIALIZED (
    SELECT * FROM prior_scores WHERE score_id IN (
        SELECT score_id FROM ({ENRICHED_SCORES})
        WHERE has_supported_evidence AND tier IN ('Tier 1 — High Confidence', 'Tier 2 — Moderate Confidence')))
SELECT * FROM (
    WITH prior_scores AS (FROM in_view)
    SELECT d.* EXCLUDE (biotype), position, position <= 3 AS shortlisted, s.* EXCLUDE ({_SCOPE})
    FROM ({DOSSIERS}) d JOIN (SELECT score_id, position FROM ({RANKING})) USING (score_id)
    JOIN ({RANKING_SUMMARY}) s USING ({_SCOPE}))"""

_REPORT_KEY = f"{_SCOPE}, phenotype_category, phenotype_direction"
_REPORT_ORDER = """translational_score DESC NULLS LAST, evidence_score DESC NULLS LAST, symbol NULLS FIRST,
    score_id, effect_id"""

PHENOTYPE_REPORT = f"""
SELECT {_REPORT_KEY}, row_number() OVER (PARTITION BY {_REPORT_KEY} ORDER BY {_REPORT_ORDER})::INT AS position,
    ncrna_id, symbol, biotype, translational_score, confidence_tier, effect_id, target_gene,
    effect_direction, evidence_type, evidence_score, {_truncate("notes", 80)} AS note_snippet
FROM (
    SELECT * FROM prior_scores JOIN ncrna_master USING (ncrna_id) JOIN downstream_effects USING (ncrna_id)
    WHERE disease_id || context_id || phenotype_category IS NOT NULL
        AND phenotype_direction IN ('improves', 'worsens', 'mixed', 'neutral')
    QUALIFY row_number() OVER (PARTITION BY {_REPORT_KEY}, symbol ORDER BY {_REPORT_ORDER}) = 1)
QUALIFY position <= 50"""

INSPECTED_TARGETS = f"""
WITH requests AS (
    SELECT symbol, NULL::VARCHAR AS requested_id FROM curated_targets
    UNION SELECT symbol, ncrna_id FROM {select_sheet_records("master_patch", "symbol", "ncrna_id")}),
resolved AS (
    SELECT r.symbol, requested_id, CASE WHEN count(m.ncrna_id) = 0 THEN 'missing'
            WHEN requested_id IS NULL THEN if(count(m.ncrna_id) = 1, 'found', 'ambiguous')
            ELSE if(bool_or(m.ncrna_id = requested_id), 'found', 'id_mismatch') END AS status,
        count(m.ncrna_id) AS n_matches,
        if(status = 'found', coalesce(requested_id, min(m.ncrna_id)), NULL) AS ncrna_id
    FROM requests r LEFT JOIN ncrna_master m ON upper(r.symbol) = upper(m.symbol)
    WHERE r.symbol IS NOT NULL GROUP BY 1, 2)
SELECT *,
    coalesce((SELECT list(score_id ORDER BY disease_id NULLS FIRST, context_id NULLS FIRST, score_id)
        FROM prior_scores {_TARGET_FILTER}), []) AS score_ids,
    coalesce((SELECT list(effect_id ORDER BY phenotype_category NULLS FIRST,
        phenotype_direction NULLS FIRST, target_gene NULLS FIRST, effect_id)
        FROM downstream_effects {_TARGET_FILTER}), []) AS effect_ids
FROM resolved s"""
