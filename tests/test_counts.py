"""Test that parsing and partitioning gene counts preserves every cell value."""

from pyspark.sql import functions as F

from targetrank.schemas import constant_table
from targetrank.sources import counts, htseq, matrices
from targetrank.store import Store
from tests.support import make_cohort_lines, collect_sorted


def test_bucketing_preserves_cells_and_keeps_each_gene_in_one_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(counts, "LANE_CELLS", 10)
    files = [
        (dataset, file_name)
        for dataset in ("large", "small", None)
        for file_name in ("a", "b", "unused")
    ]
    genes = [
        (d, f, f"g{i}", [float(i), ord(f[0]) + 0.5])
        for d, f in files
        for i in range(1 if d == "small" else 9)
    ]
    samples = [
        (d, f, "tsv", column, f"{f}{column}")
        for d, f in files
        if f != "unused"
        for column in (0, 1)
    ]
    file_key_schema = "dataset_id string, file_name string"
    gene_counts = counts.Counts(
        constant_table(
            spark, genes, f"{file_key_schema}, gene_id string, values array<double>"
        ),
        constant_table(
            spark,
            samples,
            f"{file_key_schema}, count_format string, column int, sample_id string",
        ),
    )
    cells = gene_counts.cells_in_lanes("sample_id")
    assert collect_sorted(cells.drop("lane")) == collect_sorted(
        gene_counts.cells("sample_id")
    )
    cells_per_gene = cells.groupBy("dataset_id", "lane", "gene_id").count()
    plan = cells_per_gene._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan.partition("Window")[0]
    actual = cells_per_gene.collect()
    assert [row["count"] for row in actual] == [4] * 10 and len(
        {row.lane for row in actual}
    ) > 1


def test_counts_from_different_files_are_partitioned_by_gene(spark, source, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines = [
        "g0\t99",
        *(f"g{gene}\t{gene}" for gene in range(6)),
        "g1\tnone",
        "__no_feature\t4",
        None,
    ]
    cohort_lines = [
        row
        for sample in range(9)
        for row in make_cohort_lines("A", f"S{sample}{htseq.SUFFIX}", *lines)
    ]
    counts_df = htseq.SampleFiles(
        Store(spark, source(cohort_lines=cohort_lines)).read("cohort_lines")
    ).rows()
    actual = counts_df.selectExpr(
        "gene_id", "values[0]", "spark_partition_id()"
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (f"g{gene}", gene) for gene in range(6) for _ in range(9)
    ]
    assert len(set(actual)) == 6


def test_only_plain_numeric_lines_skip_per_cell_parsing(spark, source, monkeypatch):
    # Synthetic cell values, most of them deliberately malformed.
    raw_rows = [
        "1|2",
        "-0.5|007",
        "1|",
        "1",
        "1|2|3",
        '"4"| 5',
        "1d|NaN",
        "0x1p3|1e2",
        f"{'9' * 400}|.5",
        "1,5|2\t3",
    ]
    headers = {"tsv": "gene|a|b", "csv": "gene|a|b", "gct": "Name|Description|a|b"}
    cohort_lines = []
    for fmt, header in headers.items():
        lines = [
            header,
            *(
                f"g{i}|{'7|' * (fmt == 'gct')}{raw_row}"
                for i, raw_row in enumerate(raw_rows)
            ),
        ]
        separator = "," if fmt == "csv" else "\t"
        cohort_lines += make_cohort_lines(
            fmt, f"m.{fmt}.gz", *(line.replace("|", separator) for line in lines)
        )
    cohort_lines += make_cohort_lines(
        "between", "m.gct.gz", "Name\ta\tDescription\tb", "g\t1\t2\t3"
    )
    reader = matrices.Matrices(
        Store(spark, source(cohort_lines=cohort_lines)).read("cohort_lines"),
        list(headers),
    )
    actual = collect_sorted(reader.cells())
    with monkeypatch.context() as patch:
        patch.setattr(matrices, "_BARE", "(?!)")
        assert actual == collect_sorted(reader.cells())
    monkeypatch.setattr(matrices, "to_number", lambda *_: F.lit(-1.0))
    fast_path_df = (
        reader.cells().filter("value != -1").select("dataset_id", "gene_id").distinct()
    )
    assert collect_sorted(fast_path_df) == [
        (fmt, gene) for fmt in sorted(headers) for gene in ("g0", "g1")
    ]


def test_computes_totals_for_any_width_without_exploding_values(spark):
    widths = {"one": 1, "full": 16, "wide": 35}
    genes = [
        ("D", name, [i + g / 2 for i in range(width)])
        for name, width in widths.items()
        for g in range(3)
    ]
    genes += [("D", "ragged", values) for values in ([1.0, None, 2.0], [4.0], [], None)]
    expected = [
        (name, i, 3 * i + 1.5) for name, width in widths.items() for i in range(width)
    ]
    expected += [
        ("ragged", i, total) for i, total in enumerate([5.0, None, 2.0, None])
    ] + [("empty", 0, None)]
    file_key_schema = "dataset_id string, file_name string"
    gene_counts = counts.Counts(
        constant_table(spark, genes, f"{file_key_schema}, values array<double>"),
        constant_table(
            spark,
            [("D", name, column) for name, column, _ in expected],
            f"{file_key_schema}, column int",
        ),
    )
    totals = gene_counts.with_totals().samples.select("file_name", "column", "total")
    assert sorted(map(tuple, totals.collect())) == sorted(expected)
    assert "explode(values" not in totals._jdf.queryExecution().analyzed().toString()
