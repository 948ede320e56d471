"""Jobs that load curated and uploaded sheets into the store.

They read the stored input tables by default, or CSV files with a header row when ``files`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators import uploads
from targetrank.operators.expression import SUMMARY_COLUMNS
from targetrank.plans.inputs import sheet_rows
from targetrank.runtime import run_concurrently, materialize
from targetrank.schemas import INPUT_SCHEMAS, conform_to_schema
from targetrank.sinks import merge
from targetrank.sources.files import read_curation
from targetrank.sources.sheets import find_files_missing_column
from targetrank.store import Store


def load_curated_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Load the curation file into ``curation`` and its projection ``curated_literature``.

    A new file also replaces ``curated_targets``, which the scoring and report jobs read. Exports the
    records as CSV and JSON, along with their counts by evidence tier and by disease stage.
    """
    store = Store(spark, source, output)
    raw_df = (
        read_curation(spark, files)
        if files
        else store.read_as_stored("curated_targets")
    )
    curation_df = materialize(uploads.assign_curation_ids(raw_df))
    if files:
        typed_df = raw_df.withColumn(
            "is_contradictory", F.expr(uploads.CONTRADICTION_FLAG_EXPR)
        )
        store.replace(
            "curated_targets",
            conform_to_schema(typed_df, INPUT_SCHEMAS["curated_targets"]),
        )
    literature_df = curation_df.drop(
        "curated_id", "aliases", "modality_bias", "cell_context"
    )
    categories_df = curation_df.unpivot(
        [], ["evidence_tier", "disease_stage"], "column_name", "value"
    )
    run_concurrently(
        spark,
        lambda: store.upsert("curation", curation_df.drop("lit_id")),
        lambda: store.upsert("curated_literature", literature_df),
        lambda: store.export_csv("curation", curation_df),
        lambda: store.export_json("curation_json", curation_df),
        lambda: store.export_csv(
            "curation_counts", categories_df.groupBy(categories_df.columns).count()
        ),
    )
    return curation_df


def load_binding_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Upsert the latest cleaned protein-binding row for each uploaded target into ``binding_features``.

    Exports the list of files missing an ``ncrna_id`` column and the count of stored rows with a signal.
    """
    store = Store(spark, source, output)
    uploaded_df = sheet_rows(store, "binding", files)

    def upsert_bindings() -> DataFrame:
        bindings_df = materialize(uploads.get_latest_bindings(uploaded_df))
        store.upsert(
            "binding_features",
            bindings_df.withColumn("last_updated", F.current_timestamp()),
        )
        agg_exprs = to_aliased_columns(
            {"n_rows": "count(*)", "n_with_signal": "count_if(has_signal)"}
        )
        store.export_csv(
            "binding_totals", store.read("binding_features").agg(*agg_exprs)
        )
        return bindings_df.drop("row_id")

    invalid_files_df = find_files_missing_column(uploaded_df, "binding", "ncrna_id")
    return run_concurrently(
        spark,
        upsert_bindings,
        lambda: store.export_csv("binding_files_without_id", invalid_files_df),
    )[0]


def validate_effect_sheets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Clean uploaded downstream effects and validate them against their controlled vocabularies.

    Writes rejected records to ``effect_quarantine`` and exports the invalid values per column.
    """
    store = Store(spark, source, output)
    validated_df = materialize(
        uploads.validate_effects(sheet_rows(store, "effects", files))
    )
    _quarantine_effects(store, validated_df)
    return validated_df


def load_downstream_effects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append the valid uploaded effects to ``downstream_effects`` and return the new rows.

    With ``strict``, any invalid record fails the job before anything is written. Exports the
    effects with an unknown symbol and the loaded row counts by symbol, phenotype and direction.
    """
    store = Store(spark, source, output)
    validated_df = materialize(
        uploads.validate_effects(sheet_rows(store, "effects", files))
    )
    if strict and (invalid_values := uploads.bad_effect_values(validated_df).take(10)):
        examples = ", ".join(
            f"{row.column_name}={row.value!r}" for row in invalid_values
        )
        raise InvalidInput(
            f"effect records have values outside their vocabulary: {examples}"
        )
    accepted_df = validated_df.filter("status = 'accepted'").drop(
        "violations", "status"
    )
    master_df = store.read("ncrna_master")

    def append_effects() -> DataFrame:
        existing_df = store.read("downstream_effects", optional=True)
        new_effects_df = materialize(
            uploads.resolve_effects(accepted_df, master_df, existing_df)
        )
        timestamped_df = new_effects_df.drop("row_id", "symbol").withColumn(
            "added_date", F.current_timestamp()
        )
        counts_df = new_effects_df.groupBy(
            "symbol", "phenotype_category", "phenotype_direction"
        ).count()
        run_concurrently(
            spark,
            lambda: store.upsert("downstream_effects", timestamped_df),
            lambda: store.export_csv("loaded_effect_counts", counts_df),
        )
        return new_effects_df.drop("symbol")

    return run_concurrently(
        spark,
        append_effects,
        lambda: _quarantine_effects(store, validated_df),
        lambda: store.export_csv(
            "unmatched_effects", uploads.unmatched_effects(accepted_df, master_df)
        ),
    )[0]


def patch_target_master(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Insert proposed targets into the master table unless their symbol or ID already exists.

    Returns the patched master table with an ``inserted`` flag and exports the skipped proposals.
    """
    store = Store(spark, source, output)
    master_df = store.read_as_stored("ncrna_master")
    conformed_master_df = store.read("ncrna_master").drop("tractability", "added_date")
    proposals_df = uploads.parse_proposed_targets(
        sheet_rows(store, "master_patch", files)
    )
    validated_df = materialize(uploads.validate_proposals(proposals_df, master_df))
    deduplicated_df = materialize(uploads.deduplicate_proposals(validated_df))
    timestamped_df = deduplicated_df.withColumn("added_date", F.current_timestamp())
    skipped_df = validated_df.join(deduplicated_df, "row_id", "left_anti").fillna(
        {"reason": "proposed before"}
    )
    run_concurrently(
        spark,
        lambda: store.replace(
            "ncrna_master",
            merge.insert_missing(master_df, timestamped_df, ["ncrna_id"]),
        ),
        lambda: store.export_csv("skipped_proposals", skipped_df),
    )
    inserted_df = deduplicated_df.selectExpr(
        *conformed_master_df.columns, "true AS inserted"
    )
    return conformed_master_df.selectExpr("*", "false AS inserted").union(inserted_df)


def annotate_pancancer_expression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the pan-cancer statistics onto every gene in the symbol map.

    The export includes eight null placeholder columns for the cohort summary after the two key columns.
    """
    store = Store(spark, source, output)
    annotated_df = materialize(uploads.annotate_genes(store.read("sheet_rows")))
    placeholder_columns = [
        f"CAST(NULL AS double) AS {name}" for name in SUMMARY_COLUMNS
    ]
    store.export_csv(
        "annotated_expression",
        annotated_df.selectExpr(
            "ensembl_id", "symbol", *placeholder_columns, *uploads.PANCANCER_COLUMNS
        ),
    )
    return annotated_df


def _quarantine_effects(store: Store, validated: DataFrame) -> None:
    run_concurrently(
        store.spark,
        lambda: store.replace(
            "effect_quarantine", uploads.get_rejected_effects(validated)
        ),
        lambda: store.export_csv(
            "bad_effect_values", uploads.bad_effect_values(validated)
        ),
    )
