"""DuckDB SQL equivalents of the training jobs that do not fit a model.

Fold assignment assumes that the labels come from at least two batches (``dataset_id`` values).
"""

from targetrank.plans.text_sql import round_half_up, number, select_sheet_records, trim

_KEY = "ncrna_id, disease_id, context_id"
_FIELDS = [
    "ncrna_id",
    "disease_id",
    "context_id",
    "symbol",
    "label",
    "confidence_tier",
    "task_type",
    "label_source",
    "dataset_id",
    "notes",
]
_SCORE_TEXT = f"""score_id, {_KEY}, confidence_tier, top_evidence, risk_flags, recommended_experiments,
    model_version, scored_date, gf_model_version"""

TRAINING_SET = f"""
WITH labels AS (
    SELECT * FROM (
        SELECT * EXCLUDE (row_id) REPLACE ({number("label")} AS label)
        FROM {select_sheet_records("training_labels", *_FIELDS)})
    WHERE ncrna_id || disease_id || context_id || label IS NOT NULL)
SELECT labels.*, score_id IS NOT NULL AS matched, s.* EXCLUDE ({_SCORE_TEXT})
FROM labels LEFT JOIN prior_scores s USING ({_KEY}) QUALIFY count(*) OVER (PARTITION BY {_KEY}) = 1"""

RESOLVED_LABELS = f"""
WITH labels AS MATERIALIZED (
    SELECT * REPLACE ({number("label")} AS label), coalesce(ncrna_id, symbol) AS name,
        if(ncrna_id IS NOT NULL, 'ncrna_id', if(symbol IS NOT NULL, 'symbol', NULL)) AS keyed_by
    FROM {select_sheet_records("training_labels", *_FIELDS)}),
scores AS (
    SELECT score_id, {_KEY}, {trim("symbol")} AS symbol FROM prior_scores LEFT JOIN ncrna_master USING (ncrna_id)),
found AS MATERIALIZED (
    SELECT l.*, count(s.score_id) AS n_candidates, if(count(s.score_id) = 1, min(s.score_id), NULL) AS sole
    FROM labels l LEFT JOIN scores s ON l.name = if(l.keyed_by = 'symbol', s.symbol, s.ncrna_id)
        AND (l.disease_id IS NULL OR l.disease_id = s.disease_id)
        AND (l.context_id IS NULL OR l.context_id = s.context_id)
    GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN label IS NULL THEN 'bad_label' WHEN keyed_by IS NULL THEN 'no_key'
        WHEN n_candidates > 1 THEN 'ambiguous'
        WHEN count(label) OVER (PARTITION BY keyed_by, name, disease_id, context_id) > 1
            OR sole IS NOT NULL AND count(label) OVER (PARTITION BY sole) > 1 THEN 'duplicate'
        WHEN n_candidates = 0 THEN 'unmatched' ELSE 'matched' END AS status
    FROM found)
SELECT row_id, label, keyed_by, n_candidates, status, s.score_id, coalesce(s.ncrna_id, j.ncrna_id) AS ncrna_id,
    coalesce(s.disease_id, j.disease_id) AS disease_id, coalesce(s.context_id, j.context_id) AS context_id,
    j.symbol
FROM judged j LEFT JOIN scores s ON status = 'matched' AND s.score_id = sole"""

_FOLDS_CTE = f"""
WITH RECURSIVE training AS MATERIALIZED ({TRAINING_SET}),
batches AS (
    SELECT dataset_id, count(*) AS n, row_number() OVER (ORDER BY n DESC, dataset_id NULLS LAST) AS turn
    FROM training GROUP BY 1),
dealt(turn, fold, loads) AS (
    SELECT 0::BIGINT, 0, [0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT b.turn, list_position(loads, list_min(loads)) - 1,
        list_transform(loads, lambda x, i: x + if(i = list_position(loads, list_min(loads)), n, 0))
    FROM dealt JOIN batches b ON b.turn = dealt.turn + 1),
folded AS MATERIALIZED (
    SELECT t.*, fold FROM training t JOIN batches b ON t.dataset_id IS NOT DISTINCT FROM b.dataset_id
    JOIN dealt USING (turn))"""

FOLDS = f"{_FOLDS_CTE} SELECT {_KEY}, dataset_id, fold FROM folded"

PREPARED_FEATURES = f"""{_FOLDS_CTE},
numbers AS (
    SELECT {_KEY}, feature, coalesce(raw, 0) AS x, if(fold = 0, NULL, x) AS fitted
    FROM folded UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (COLUMNS(* EXCLUDE ({", ".join(_FIELDS)}, matched, fold))))),
categories AS (
    SELECT {_KEY}, fold,
        unnest(['disease_id', 'context_id', 'symbol', 'task_type', 'label_source']) AS feature,
        coalesce(unnest([disease_id, context_id, symbol, task_type, label_source]), 'missing') AS category
    FROM folded)
SELECT {_KEY}, feature, NULL AS category, (x - avg(fitted) OVER w)
    / if(min(fitted) OVER w = max(fitted) OVER w, 1, stddev_pop(fitted) OVER w) AS value
FROM numbers WINDOW w AS (PARTITION BY feature)
UNION ALL
SELECT {_KEY}, feature, category, 1 FROM categories
QUALIFY max(fold) OVER (PARTITION BY feature, category) > 0"""

REGRESSION_METRICS = f"""{_FOLDS_CTE}
SELECT predictor, coalesce(fold, -1) AS fold, count(*) AS n, sqrt(avg((label - p) ** 2)) AS rmse,
    avg(abs(label - p)) AS mae,
    if(count(DISTINCT label) > 1, 1 - sum((label - p) ** 2) / regr_syy(label, p), NULL) AS r2,
    CASE WHEN n = 1 THEN 0 WHEN count(DISTINCT label) > 1 AND count(DISTINCT p) > 1 THEN corr(label, p) END
        AS pearson_r
FROM folded UNPIVOT (p FOR predictor IN (translational_score, gf_geneformer_like_score, relevance_score))
GROUP BY predictor, ROLLUP (fold)"""

RANKER_BENCHMARK = " UNION ALL ".join(
    f"""SELECT '{ranker}' AS ranker, {k} AS k, count(*) FILTER (positive AND place <= {k}) AS hits,
        count(*) FILTER (positive) AS n_positives,
        {round_half_up(f"hits / greatest(1, least(count(*), {k}))", 3)}::DOUBLE AS precision_at_k,
        {round_half_up("hits / greatest(n_positives, 1)", 3)}::DOUBLE AS recall_at_k
    FROM (SELECT row_number() OVER (ORDER BY {ranker} DESC NULLS LAST, score_id) AS place,
            symbol IN (SELECT symbol FROM curated_targets) AS positive
        FROM prior_scores LEFT JOIN ncrna_master USING (ncrna_id))"""
    for ranker in ("translational_score", "relevance_score", "n_unique_papers")
    for k in (3, 5, 10)
)
