"""Command-line interface: one subcommand per job, with its keyword-only parameters exposed as flags."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from targetrank.errors import InvalidInput
from targetrank.plans import (
    audits,
    chains,
    clinical,
    cohorts,
    deliveries,
    features,
    graph,
    ingest,
    querying,
    reports,
    scoring,
    training,
    uploads,
    withdrawals,
)
from targetrank.runtime import scratch_scope
from targetrank.session import build_session
from targetrank.store import Store
from targetrank.streaming import cohorts as cohort_streams
from targetrank.streaming import evidence as evidence_streams
from targetrank.streaming.feeds import read_table_stream

log = logging.getLogger(__name__)

_MODULES = [
    *(deliveries, cohorts, ingest, clinical, uploads, withdrawals),
    *(features, scoring, graph, chains, training),
    *(reports, audits, querying),
]
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
}
# Maps each stream name to its start function and input table.
STREAMS = {
    start_stream.__name__: (start_stream, table)
    for start_stream, table in [
        (cohort_streams.follow_differential_expression, "cohort_lines"),
        (cohort_streams.follow_sample_totals, "cohort_lines"),
        (evidence_streams.follow_expression_features, "expression_evidence"),
        (evidence_streams.follow_binding_features, "sheet_rows"),
    ]
}


class _Assignments(argparse.Action):
    """Parse ``NAME=VALUE`` arguments into a dict."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


# Maps type annotations to add_argument kwargs. Options of other types can only be set from Python.
_FLAG_KWARGS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "float | None": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Mapping[str, object] | None": {
        "nargs": "+",
        "action": _Assignments,
        "metavar": "NAME=VALUE",
    },
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a job and return its exit code: 0 on success, 1 for a failed health check, 2 for invalid input."""
    options = vars(_parser().parse_args(arguments))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("targetrank").setLevel(logging.INFO)
    name = options.pop("job")
    run = _run_stream if name in STREAMS else _run_job
    try:
        return run(spark or build_session(), name, **options)
    except InvalidInput as exc:
        log.error("%s", exc)
        return 2


def _run_job(
    spark: SparkSession,
    name: str,
    source: str,
    output: str | None,
    show: int,
    save_as: str | None,
    **options,
) -> int:
    store = Store(spark, source, output)
    with scratch_scope(spark):
        result = JOBS[name](spark, source, store.output, **options)
        if save_as:
            result = store.replace(save_as, result)
        result.show(show, truncate=60)
        return int(
            JOBS[name] is audits.health_check
            and not result.filter("status = 'FAIL'").isEmpty()
        )


def _run_stream(
    spark: SparkSession, name: str, feed: str, output: str, every: str | None, **options
) -> int:
    start_stream, table = STREAMS[name]
    start_stream(
        read_table_stream(spark, table, feed, **options),
        Store(spark, None, output),
        every,
    ).awaitTermination()
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="targetrank", description="Rank ncRNA drug targets on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function).replace("``", "")
        return subparsers.add_parser(
            function.__name__, help=docstring.splitlines()[0], description=docstring
        )

    for job in JOBS.values():
        command = add_command(job)
        command.add_argument(
            "--source", required=True, help="folder of <table>.parquet inputs"
        )
        command.add_argument(
            "--output", help="folder for the tables, exports and runs that jobs write"
        )
        command.add_argument(
            "--save-as", metavar="TABLE", help="also store the result as this table"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="result rows to print"
        )
        for param in inspect.signature(job).parameters.values():
            if (
                param.kind is param.KEYWORD_ONLY
                and param.annotation in _FLAG_KWARGS_BY_TYPE
            ):
                _add_flag(command, param)
    for start_stream, table in STREAMS.values():
        command = add_command(start_stream)
        command.add_argument(
            "--feed", required=True, help=f"folder in which {table} files arrive"
        )
        command.add_argument(
            "--output", required=True, help="folder for the table and the progress"
        )
        command.add_argument(
            "--every", help="e.g. '5 minutes'; without it, stop once caught up"
        )
        command.add_argument("--files-per-batch", type=int)
        command.add_argument(
            "--state-partitions", type=int, help="fixed at the stream's first start"
        )
    return parser


def _add_flag(command: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    flag_kwargs = _FLAG_KWARGS_BY_TYPE[param.annotation]
    if param.default is param.empty:
        command.add_argument(flag, required=True, **flag_kwargs)
    else:
        command.add_argument(
            flag, default=param.default, help="default: %(default)s", **flag_kwargs
        )
