"""Storage layer that jobs use to read and write tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from targetrank import filesystem, schemas
from targetrank.errors import InvalidInput
from targetrank.runtime import (
    run_concurrently,
    create_isolated_session,
    new_scratch_path,
)
from targetrank.sinks import exports, versions
from targetrank.sinks.tables import BucketedTable, PooledTable, Table

log = logging.getLogger(__name__)

# Layouts of the tables that support upserts. All other tables are unpartitioned and can only be replaced in full.
LAYOUTS: dict[str, Callable[..., Table]] = {
    "clinical_links": partial(PooledTable, by=["cohort_id"]),
    "cohort_lines": partial(PooledTable, by=["dataset_id"], key=schemas.FILE_KEY),
    "differential_expression": partial(PooledTable, by=["dataset_id"]),
    "expression_evidence": partial(PooledTable, by=["dataset_id"]),
    "gene_moments": partial(PooledTable, by=["dataset_id"]),
    "prior_scores": partial(Table, by=schemas.SCOPE_KEY, key=["score_id"]),
    "downstream_effects": partial(Table, key=["effect_id"]),
    "sheet_rows": partial(Table, key=["row_id"]),
    "binding_features": partial(BucketedTable, key=["binding_id"]),
    "curated_literature": partial(BucketedTable, key=["lit_id"]),
    "curation": partial(BucketedTable, key=["curated_id"]),
    "dataset_registry": partial(BucketedTable, key=["dataset_id"]),
    "expression_features": partial(BucketedTable, key=schemas.TARGET_SCOPE_KEY),
    "sample_totals": partial(BucketedTable, key=schemas.FILE_KEY),
}
# Bind parameters in the parsed plan, and never substitute anything into the query text.
SQL_SETTINGS = {
    "spark.sql.legacy.parameterSubstitution.constantsOnly": "true",
    "spark.sql.variable.substitute": "false",
}


class Store:
    """A read-only ``source`` folder of ``<table>.parquet`` inputs, overlaid by an ``output`` folder.

    Data written to ``output`` takes precedence over the same table, or part of a table, in ``source``.
    Every change is a single Parquet write to a new folder, so an interrupted job leaves the old or the new version.
    Nothing is ever overwritten or deleted.
    """

    def __init__(
        self, spark: SparkSession, source: str | None, output: str | None = None
    ):
        self.spark = spark
        self.source = source
        self.output = output or new_scratch_path(spark, "output")

    def has(self, name: str) -> bool:
        """Return whether the table exists in ``source`` or ``output``."""
        return self._table(name).contents() is not None

    def has_written(self, name: str) -> bool:
        """Return whether any part of the table has been written to ``output``."""
        return versions.latest(self.spark, self._folder(name)) is not None

    def is_laid_out(self, name: str) -> bool:
        """Return whether all rows are stored in the table's partitions or buckets. True for a missing table."""
        contents = self._table(name).contents()
        return contents is None or contents.delivered is None

    def partitioned_by(self, name: str) -> list[str]:
        """Return the table's partition columns."""
        return self._table(name).partitioned_by

    def names(self) -> list[str]:
        """List all declared tables, whether or not they exist, and any others that jobs have written."""
        output_tables = filesystem.glob_paths(self.spark, f"{self.output}/tables", "*")
        return sorted(
            {*schemas.DECLARED_SCHEMAS, *filter(self.has_written, output_tables)}
        )

    def read(self, name: str, optional: bool = False) -> DataFrame:
        """Read an input table with its declared schema (missing columns are null), or any other table as stored.

        Return an empty DataFrame if an ``optional`` table does not exist.
        """
        if optional and not self.has(name):
            return schemas.empty_table(self.spark, name)
        return self._read(name, schemas.INPUT_SCHEMAS.get(name))

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files."""
        return self._read(name, None)

    def create_views(self, names: Sequence[str] | None = None) -> None:
        """Register snapshots of the given tables (default: all) as temporary views in this store's session.

        Each view has the table's declared columns and any that jobs have added. Missing tables get empty views.
        """

        def create_view(name: str) -> None:
            if self.has_written(name):
                rows = schemas.add_missing_columns(self.read_as_stored(name), name)
            else:
                rows = self.read(name, optional=True)
            rows.createOrReplaceTempView(f"`{name}`")

        run_concurrently(
            self.spark,
            *[
                partial(create_view, name)
                for name in (self.names() if names is None else names)
            ],
        )

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a Spark SQL query against the tables, binding ``parameters`` to its ``:name`` markers.

        The query uses an isolated session, so the caller's views are neither visible nor replaced. Statements
        other than queries are rejected because they could modify files.
        """
        session = create_isolated_session(self.spark, overrides=SQL_SETTINGS)
        sql_args = dict(parameters or {})
        # Creating a view triggers a file listing, so only register tables that the query might reference.
        search_text = " ".join([query, *map(str, sql_args.values())]).lower()
        Store(session, self.source, self.output).create_views(
            [n for n in self.names() if n.lower() in search_text]
        )
        try:
            session.sql(f"DESCRIBE QUERY {query}", sql_args)
        except ParseException as exc:
            raise InvalidInput(f"not a query: {exc}") from None
        return session.sql(query, sql_args)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the entire table and read it back."""
        self._table(name).replace(rows)
        return self.read_as_stored(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        cleared: DataFrame | None = None,
        full_rewrite: bool = False,
    ) -> None:
        """Replace the keys or partitions present in ``rows`` or ``cleared``. The table must be in ``LAYOUTS``.

        Unaffected partitions are not rewritten unless ``full_rewrite`` is set.
        """
        if name not in LAYOUTS:
            raise InvalidInput(f"table {name} can only be replaced as a whole")
        self._table(name).upsert(rows, cleared, full_rewrite)

    def compact(self, name: str) -> DataFrame:
        """Rewrite a table so that it no longer depends on ``source`` or on earlier versions."""
        return self.replace(name, self.read_as_stored(name))

    def export_csv(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> None:
        """Write a CSV report as a new version of ``exports/<name>``."""
        self._export(name, lambda path: exports.write_csv(rows, path, split_by))

    def export_json(self, name: str, rows: DataFrame) -> None:
        """Write a JSON Lines report as a new version of ``exports/<name>``."""
        self._export(name, lambda path: exports.write_json(rows, path))

    def export_path(self, name: str) -> str:
        """Return the path to the latest complete version of an export."""
        if path := versions.latest(self.spark, f"{self.output}/exports/{name}"):
            return path
        raise InvalidInput(f"no export {name} in {self.output}")

    def run(self, run_id: str | None = None) -> Store:
        """Return the store for a training run under ``runs/<run_id>``, generating a new run ID by default."""
        run_path = f"{self.output}/runs/{run_id or uuid.uuid4().hex}"
        log.info("run folder: %s", run_path)
        return Store(self.spark, None, run_path)

    def _folder(self, name: str) -> str:
        return f"{self.output}/tables/{name}"

    def _table(self, name: str) -> Table:
        source_path = f"{self.source}/{name}.parquet" if self.source else None
        return LAYOUTS.get(name, Table)(self.spark, self._folder(name), source_path)

    def _export(self, name: str, write: Callable[[str], None]) -> None:
        path = versions.next_version_path(self.spark, f"{self.output}/exports/{name}")
        log.info("exporting %s", path)
        write(path)
        versions.mark_complete(self.spark, path)

    def _read(self, name: str, schema: str | None) -> DataFrame:
        table = self._table(name)
        if (contents := table.contents()) is None:
            raise InvalidInput(
                f"table {name} is in neither {self.source} nor {self.output}"
            )
        return table.scan(contents, schema)
