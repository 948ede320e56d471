"""DuckDB SQL equivalents of the non-iterative graph jobs."""

from targetrank.plans.text_sql import round_half_up

_MEASURED_EDGES = """(
SELECT * FROM (
    SELECT ncrna_id AS src, disease_id AS dst, 'expressed_in_disease' AS edge_type,
        abs(log2fc) * CASE WHEN padj IS NOT NULL THEN 1 - least(padj, 1) END AS weight,
        log2fc, padj, direction
    FROM expression_evidence
    UNION ALL BY NAME
    SELECT ncrna_id AS src, context_id AS dst, 'expressed_in_celltype' AS edge_type,
        specificity_tau AS weight, specificity_tau AS tau
    FROM expression_evidence
    UNION ALL BY NAME
    SELECT ncrna_id AS src, target_gene_effect AS dst, 'perturbs_gene' AS edge_type, abs(effect_size)
        * CASE confidence WHEN 'high' THEN 1 WHEN 'medium' THEN 0.6 WHEN 'low' THEN 0.3 ELSE 0.5 END AS weight,
        perturbation_type, effect_size, confidence
    FROM perturbation_evidence
    UNION ALL BY NAME
    SELECT ncrna_id AS src, pathway_id AS dst, 'pathway_member' AS edge_type, abs(pearson_r) AS weight,
        pearson_r
    FROM pathway_links
    UNION ALL BY NAME
    SELECT pathway_id AS src, hub_gene AS dst, 'pathway_contains_gene' AS edge_type, 0.5 AS weight
    FROM pathway_links WHERE hub_gene <> ''
    UNION ALL BY NAME
    SELECT ncrna_id AS src, disease_id AS dst, 'clinical_association' AS edge_type,
        abs(correlation_r) * CASE WHEN pvalue IS NOT NULL THEN 1 - least(10 * pvalue, 1) END AS weight,
        correlation_r, pvalue, biomarker_type
    FROM clinical_links)
WHERE src IS NOT NULL AND dst IS NOT NULL)"""

EDGES = f"SELECT src, dst, edge_type, weight FROM {_MEASURED_EDGES}"

VERTICES = f"""
SELECT id, node_type, label FROM (
    SELECT hub_gene AS id, 'Gene' AS node_type, hub_gene AS label, 1 AS place
    FROM pathway_links WHERE hub_gene <> ''
    UNION ALL SELECT pathway_id, 'Pathway', max(pathway_name), 2 FROM pathway_links GROUP BY 1
    UNION ALL SELECT context_id, 'CellType', context_id, 3 FROM expression_evidence
    UNION ALL SELECT disease_id, 'Disease', disease_id, 4 FROM expression_evidence
    UNION ALL SELECT disease_id, 'Disease', disease_id, 4 FROM clinical_links
    UNION ALL SELECT ncrna_id, 'ncRNA', symbol, 5 FROM ncrna_master
    UNION ALL SELECT target_gene_effect, 'Gene', target_gene_effect, 6 FROM perturbation_evidence
    UNION ALL SELECT unnest([src, dst]), NULL, NULL, 7 FROM ({EDGES}))
WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1"""

PROPERTY_GRAPH = f"""
SELECT 'vertex' AS element, v.*, biotype, conservation_score AS conservation,
    (SELECT max(pathway_db) FROM pathway_links WHERE pathway_id = id) AS pathway_db
FROM ({VERTICES}) v LEFT JOIN ncrna_master ON ncrna_id = id
UNION ALL BY NAME SELECT 'edge' AS element, * FROM {_MEASURED_EDGES}"""

_GRAPH_CTES = f"""
edges AS MATERIALIZED ({EDGES}),
ends AS (SELECT src AS id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
nodes AS MATERIALIZED (
    SELECT id, node_type, count(other) AS degree, count(DISTINCT other) AS size
    FROM ({VERTICES}) LEFT JOIN ends USING (id) GROUP BY ALL)"""

DEGREES = f"""
WITH {_GRAPH_CTES}
SELECT id, node_type, degree, coalesce(degree / nullif(count(*) OVER () - 1, 0), 1) AS degree_centrality
FROM nodes"""


def _scored_pairs(partner_type: str, join_type: str) -> str:
    return f"""
WITH {_GRAPH_CTES},
ties AS (SELECT DISTINCT id, other, node_type FROM ends JOIN nodes USING (id)),
common AS (
    SELECT a.id AS a, b.id AS b, count(*) AS shared,
        sum(1 / ln(1 + via.degree)) FILTER (via.degree > 1) AS rarity
    FROM ties a JOIN ties b USING (other) JOIN nodes via ON via.id = other
    WHERE a.node_type = 'ncRNA' AND b.node_type = '{partner_type}' GROUP BY ALL),
pairs AS (
    SELECT t.id AS ncrna_id, p.id AS partner, coalesce(shared, 0) AS shared_nodes,
        coalesce(shared / (t.size + p.size - shared), 0) AS j, coalesce(rarity, 0) AS aa
    FROM nodes t JOIN nodes p ON t.node_type = 'ncRNA' AND p.node_type = '{partner_type}'
    {join_type} JOIN common ON a = t.id AND b = p.id),
scored AS (
    SELECT ncrna_id, partner, {round_half_up("j", 4)}::DOUBLE AS jaccard, {round_half_up("aa", 4)}::DOUBLE AS adamic_adar,
        shared_nodes, {round_half_up("(j + aa) / 2", 4)}::DOUBLE AS link_score
    FROM pairs)"""


DISEASE_LINKS = f"""{_scored_pairs("Disease", "LEFT")}
SELECT row_number() OVER (ORDER BY link_score DESC, ncrna_id, partner)::INT AS position, ncrna_id,
    partner AS disease_id, jaccard, adamic_adar, shared_nodes, link_score
FROM scored ANTI JOIN edges ON src = ncrna_id AND dst = partner QUALIFY position <= 5"""

GENE_LINKS = f"""{_scored_pairs("Gene", "INNER")}
SELECT ncrna_id, row_number() OVER (PARTITION BY ncrna_id ORDER BY link_score DESC, partner)::INT AS position,
    partner AS gene, jaccard, adamic_adar, shared_nodes, link_score
FROM scored ANTI JOIN ends ON id = ncrna_id AND other = partner QUALIFY position <= 5"""
