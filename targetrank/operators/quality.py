"""Data quality checks for the stored tables. Each returns its findings as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from targetrank.functions.formulas import to_aliased_columns
from targetrank.functions.text import trim
from targetrank.operators.joins import substring_join, lookup, union_by_name
from targetrank.runtime import materialize
from targetrank.schemas import TARGET_SCOPE_KEY, constant_table

# Score columns whose minimum and maximum are audited.
RANGE_CHECK_COLUMNS = [
    "translational_score",
    "relevance_score",
    "specificity_score",
    "mechanism_score",
    "tractability_score",
    "human_evidence_score",
    "risk_score",
]

# Columns required by the reports.
SCORE_COLUMNS = [
    *TARGET_SCOPE_KEY,
    "confidence_tier",
    "translational_score",
    "relevance_score",
    "mechanism_score",
    "human_evidence_score",
]
PANCANCER_COLUMNS = [
    "expr_mean_tcga_pancan",
    "expr_median_tcga_pancan",
    "expr_prevalence_tcga_pancan",
    "in_tcga_pancan_expr",
]
CURATED_COLUMNS = [
    "symbol",
    "disease_stage",
    "evidence_tier",
    "direction",
    "mechanism_note",
    "source_ref",
]
# (check name, table, required columns, status if any column is missing)
REQUIRED_COLUMN_CHECKS = [
    ("missing_score_columns", "prior_scores", SCORE_COLUMNS, "FAIL"),
    ("missing_pancan_columns", "prior_scores", PANCANCER_COLUMNS, "WARN"),
    ("missing_curated_columns", "curated_targets", CURATED_COLUMNS, "WARN"),
]
# Count checks per table: (check name, aggregate expression, status if the count is 0).
COVERAGE_CHECKS = {
    "prior_scores": [
        ("score_rows", "count(*)", "FAIL"),
        ("distinct_diseases", "count(DISTINCT disease_id)", "OK"),
        ("distinct_contexts", "count(DISTINCT context_id)", "OK"),
        ("scores_with_pancan", "count(expr_mean_tcga_pancan)", "WARN"),
    ],
    "ncrna_master": [("master_rows", "count(*)", "FAIL")],
    "curated_targets": [
        ("curated_rows", "count(*)", "WARN"),
        ("curated_with_symbol", r"count_if(symbol RLIKE r'(?U)\S')", "OK"),
    ],
}

HLL_PRECISION_BITS = 14


def run_health_checks(
    tables: Mapping[str, DataFrame], stored_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Run schema and coverage checks on the tables in ``COVERAGE_CHECKS``.

    Each result row has a ``check_name``, a count ``n`` and a ``status`` of OK, WARN or FAIL.
    ``tables`` must conform to their declared schemas; ``stored_columns`` has an entry per existing table.
    """
    schema_checks = [
        ("missing_tables", len(COVERAGE_CHECKS.keys() - stored_columns.keys()), "FAIL")
    ] + [
        (check, len(set(required_columns) - set(stored_columns.get(table, ()))), status)
        for check, table, required_columns, status in REQUIRED_COLUMN_CHECKS
    ]
    findings = [
        constant_table(
            tables["prior_scores"].sparkSession,
            [
                (check, n_missing, status if n_missing else "OK")
                for check, n_missing, status in schema_checks
            ],
            "check_name string, n bigint, status string",
        )
    ]
    for table, checks in COVERAGE_CHECKS.items():
        counts = tables[table].agg(
            *to_aliased_columns({check: expr for check, expr, _ in checks})
        )
        stack_args = ", ".join(
            f"'{check}', {check}, if({check} = 0, '{status}', 'OK')"
            for check, _, status in checks
        )
        findings.append(
            counts.selectExpr(
                f"stack({len(checks)}, {stack_args}) AS (check_name, n, status)"
            )
        )
    return union_by_name(findings)


def profile_columns(
    df: DataFrame, range_columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``n_rows`` and ``n_nulls`` for each column in a single scan.

    ``min`` and ``max`` are computed for ``range_columns``, which defaults to all numeric columns.
    """
    if range_columns is None:
        range_columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    profile_exprs = []
    for name in df.columns:
        min_expr, max_expr = (
            (f"min(`{name}`)", f"max(`{name}`)")
            if name in range_columns
            else ("NULL", "NULL")
        )
        profile_exprs.append(
            f"""struct('{name}' AS column_name, count(*) AS n_rows,
                count(*) - count(`{name}`) AS n_nulls, double({min_expr}) AS min, double({max_expr}) AS max)"""
        )
    return df.agg(F.expr(f"array({', '.join(profile_exprs)}) AS entries")).select(
        F.inline("entries")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``count``, treating nulls as equal."""
    return df.groupBy(*key).count().filter("count > 1")


def audit_scores(
    scores: DataFrame,
    stored_columns: Sequence[str],
    master: DataFrame,
    curation: DataFrame,
) -> DataFrame:
    """Report nulls, ranges, duplicate keys and referential integrity as (``check_name``, ``subject``, ``value``)."""
    targets = scores.groupBy("ncrna_id").count().join(master, "ncrna_id", "left")
    symbol_counts = (
        curation.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.expr("count(*) AS n"))
    )
    unscored = symbol_counts.join(
        targets.select("symbol").distinct(), "symbol", "left_anti"
    )

    def build_table_findings(df: DataFrame, table: str, /, **checks: str) -> DataFrame:
        metrics = df.agg(
            *to_aliased_columns(
                {check: f"double(zeroifnull({expr}))" for check, expr in checks.items()}
            )
        )
        return metrics.unpivot([], None, "check_name", "value").withColumn(
            "subject", F.lit(table)
        )

    def build_symbol_findings(df: DataFrame, check: str) -> DataFrame:
        return df.selectExpr(
            f"'{check}' AS check_name", "symbol AS subject", "double(n) AS value"
        )

    subject = F.col("subject")
    should_report = F.when(
        F.col("check_name") == "nulls", subject.isin(list(stored_columns))
    )
    profile = (
        profile_columns(scores, RANGE_CHECK_COLUMNS)
        .selectExpr("column_name AS subject", "double(n_nulls) AS nulls", "min", "max")
        .unpivot("subject", None, "check_name", "value")
        .filter(should_report.otherwise(subject.isin(RANGE_CHECK_COLUMNS)))
    )
    findings = [
        profile,
        build_table_findings(
            targets,
            "prior_scores",
            rows="sum(count)",
            no_master_symbol="sum(nvl2(symbol, 0, count))",
        ),
        build_table_findings(
            find_duplicate_keys(scores, TARGET_SCOPE_KEY),
            "prior_scores",
            duplicate_keys="sum(count - 1)",
        ),
        build_table_findings(
            curation,
            "curated_targets",
            rows="count(*)",
            contradictory="sum(is_contradictory)",
        ),
        build_table_findings(unscored, "curated_targets", unscored_symbols="count(*)"),
        build_symbol_findings(unscored.orderBy("symbol").limit(20), "unscored_symbol"),
        build_symbol_findings(
            symbol_counts.orderBy(F.desc("n"), "symbol").limit(10), "top_symbol"
        ),
    ]
    return union_by_name(findings).select("check_name", "subject", "value")


def reconcile_symbols(
    curation: DataFrame, master: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each unscored curated symbol with any master targets whose symbol contains it."""
    normalized_symbol = F.upper(trim("symbol"))
    targets = master.select(
        normalized_symbol.alias("folded"),
        F.col("ncrna_id").alias("candidate_id"),
        F.col("symbol").alias("candidate_symbol"),
        F.col("biotype").alias("candidate_biotype"),
    )
    scored_ids = scores.selectExpr(
        "ncrna_id AS candidate_id", "true AS scored"
    ).distinct()
    scored_counts = (
        targets.join(scored_ids, "candidate_id", "left")
        .groupBy(F.col("folded").alias("symbol"))
        .agg(F.expr("count(scored) AS n_scored"))
    )
    unscored = materialize(
        curation.select(normalized_symbol.alias("symbol"))
        .distinct()
        .join(scored_counts, "symbol", "left")
        .filter("symbol != '' AND coalesce(n_scored, 0) = 0")
        .selectExpr(
            "symbol",
            "if(n_scored = 0, 'in_master_unscored', 'not_in_master') AS status",
        )
    )
    # Avoid a left join: Spark cannot split its skewed right side when a short symbol matches many others.
    candidates = substring_join(targets, "folded", unscored, "symbol")
    unmatched = unscored.join(
        candidates.select("symbol").distinct(), "symbol", "left_anti"
    )
    return union_by_name([unmatched, candidates.drop("folded")])


def find_unknown_targets(
    tables: Mapping[str, DataFrame], master: DataFrame
) -> DataFrame:
    """Return each table's target ids missing from the master, suggesting a target where the Ensembl id matches."""
    references = [
        df.select(F.lit(name).alias("table_name"), "ncrna_id")
        for name, df in tables.items()
    ]
    targets_by_gene = master.groupBy("ensembl_id").agg(
        F.expr("min(ncrna_id) AS suggested_id")
    )
    return (
        union_by_name(references)
        .groupBy("table_name", "ncrna_id")
        .agg(F.expr("count(*) AS n_rows"))
        .join(master, "ncrna_id", "left_anti")
        .join(
            targets_by_gene.withColumnRenamed("ensembl_id", "ncrna_id"),
            "ncrna_id",
            "left",
        )
        .select("table_name", "ncrna_id", "n_rows", "suggested_id")
    )


def estimate_evidence_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and estimate distinct targets and papers (about 1% error), per table and overall (``all``).

    Each table is scanned once to build HyperLogLog sketches, which are merged for the overall estimates.
    """

    def build_sketch_expr(df: DataFrame, column: str) -> str:
        # Hash the values first because sketches ignore empty strings.
        hash_expr = (
            f"nvl2({column}, xxhash64({column}), NULL)"
            if column in df.columns
            else "bigint(NULL)"
        )
        return f"hll_sketch_agg({hash_expr}, {HLL_PRECISION_BITS})"

    sketches = [
        df.selectExpr(
            f"array('{name}', 'all') AS sources",
            "count(*) AS n_rows",
            f"{build_sketch_expr(df, 'ncrna_id')} AS targets",
            f"{build_sketch_expr(df, 'pubmed_id')} AS papers",
        )
        for name, df in tables.items()
    ]
    agg_exprs = {
        "n_rows": "sum(n_rows)",
        "n_targets": "hll_sketch_estimate(hll_union_agg(targets))",
        "n_papers": "hll_sketch_estimate(hll_union_agg(papers))",
    }
    source_sketches = union_by_name(sketches).withColumn("source", F.explode("sources"))
    return source_sketches.groupBy("source").agg(*to_aliased_columns(agg_exprs))


def count_frequencies(
    curation: DataFrame, sample_sheet: DataFrame, effects: DataFrame, master: DataFrame
) -> DataFrame:
    """Count curated records by tier and by stage, samples by label, and effects by symbol and phenotype."""
    phenotype_columns = ["phenotype_category", "phenotype_direction"]
    effect_counts = effects.groupBy("ncrna_id", *phenotype_columns).agg(
        F.expr("count(*) AS n")
    )
    reports = [
        lookup(effect_counts, master, ["ncrna_id"]).selectExpr(
            "'effects' AS report", "symbol AS value", *phenotype_columns, "n"
        ),
        curation.selectExpr(
            "stack(2, 'curated_tier', evidence_tier, 'curated_stage', disease_stage) AS (report, value)"
        ),
        sample_sheet.selectExpr("'sample_label' AS report", "disease_label AS value"),
    ]
    return (
        union_by_name(reports)
        .groupBy("report", "value", *phenotype_columns)
        .agg(F.expr("sum(coalesce(n, 1)) AS n"))
    )
