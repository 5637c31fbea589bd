"""Command-line interface. Run with ``python -m tieout <command>`` or through ``spark-submit``.

Exit codes for schedulers: 3 if the run completed but a check failed, 2 for an invalid argument,
missing table or schema mismatch, and 1 for any other error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tieout.backtest.planting import DEFAULT_PLAN, PlantingPlan
from tieout.backtest.trial import BOOK_TABLES, run_backtest, write_planted_book
from tieout.catalog import SUMMARY_MART
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.scratch import materialize
from tieout.jobs.audit import build_audit, cross_check_counts, run_audit
from tieout.jobs.marts import measure_marts, read_marts, write_marts
from tieout.jobs.serving import open_build
from tieout.jobs.verdict import Verdict, counts_verdict
from tieout.operators.findings import Detectors
from tieout.plans.registry import QUERIES
from tieout.session import build_session
from tieout.sources.folders import read_staged, read_tables, write_tables
from tieout.sources.mapping import ExportMapping
from tieout.sources.schemas import LABELS_TABLE, SchemaError
from tieout.sources.staging import stage_tables
from tieout.sources.store import TableStore
from tieout.streaming.ingest import InvoiceIngest
from tieout.streaming.monitors import MONITORS

EXIT_BAD_INPUT = 2
EXIT_CHECK_FAILED = 3

_FORMATS = ("parquet", "orc", "csv")
_STREAMING_JOBS = {job.name: job for job in (InvoiceIngest, *MONITORS)}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(level=logging.ERROR)
    try:
        overrides = {
            name: getattr(args, name) for name in asdict(DEFAULT_CONFIG) if name in args
        }
        config = AuditConfig(**overrides)
    except ValueError as error:
        parser.error(str(error))
    try:
        verdicts = args.run(
            SparkSession.getActiveSession() or build_session(), args, config
        )
    except (FileNotFoundError, SchemaError) as error:
        print(f"{parser.prog}: error: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    for verdict in verdicts:
        print(verdict)
    return 0 if all(verdict.passed for verdict in verdicts) else EXIT_CHECK_FAILED


def _run_build(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Load CSV exports, write the marts and run all data quality checks."""
    build = build_audit(spark, args.data_dir, args.out_dir, config, args.labels)
    _show(build.marts[SUMMARY_MART])
    return [build.checks.verdict]


def _run_sql(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Run a SQL statement on the staged tables, reconciliations and marts of a finished build."""
    open_build(spark, args.build_dir).register_views()
    _show(spark.sql(args.statement))
    return []


def _run_export(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Export the BI reports of a finished build as CSV files without rerunning the detectors."""
    open_build(spark, args.build_dir).export(args.out_dir)
    return []


def _run_counts(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Audit CSV files in place and check that finding and label counts match per leak type."""
    counts_df = materialize(
        cross_check_counts(spark, args.data_dir, config, args.labels), "counts"
    )
    _show(counts_df)
    return [counts_verdict(counts_df)]


def _run_marts(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Write only the marts, optionally resuming an interrupted build."""
    tables = read_tables(spark, args.data_dir, fmt=args.format, labels_name=args.labels)
    store = TableStore(spark, args.out_dir)
    write_marts(Detectors(stage_tables(tables), config), store, resume=args.resume)
    _show(measure_marts(read_marts(store)))
    return []


def _run_audit(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Write a client's findings and scorecard, and evaluate them against labels if available."""
    tables = read_tables(spark, args.data_dir, fmt=args.format, labels_name=args.labels)
    audit = run_audit(tables, args.out_dir, config)
    _show(audit.scorecard)
    return [audit.calibration.verdict] if audit.calibration else []


def _run_backtest(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Inject leaks into a cleaned copy of the tables and require perfect precision and recall."""
    tables = stage_tables(read_tables(spark, args.data_dir, BOOK_TABLES, args.format))
    backtest = run_backtest(tables, PlantingPlan(seed=args.seed), config)
    _show(backtest.scores)
    return [backtest.accuracy, backtest.control]


def _run_plant(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Export a CSV copy of the tables with injected leaks and their ground-truth labels."""
    tables = read_tables(spark, args.data_dir, [*BOOK_TABLES, "accounts"], args.format)
    write_planted_book(
        stage_tables(tables), args.out_dir, PlantingPlan(seed=args.seed), config
    )
    return []


def _run_map(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Convert a client's exports to canonical Parquet tables using the mapping files."""
    mappings = [
        ExportMapping.from_toml(path.read_text("utf-8")) for path in args.mappings
    ]
    sources = {mapping.source for mapping in mappings}
    exports = read_tables(spark, args.data_dir, sources, args.format)
    write_tables(
        spark, {m.table: m.apply(exports[m.source]) for m in mappings}, args.out_dir
    )
    return []


def _run_monitor(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Incrementally update an alerts table from files arriving in an inbox directory."""
    job_cls = _STREAMING_JOBS[args.name]
    lookups = read_staged(spark, args.data_dir, job_cls.lookups)
    job = job_cls(
        spark, args.inbox, args.out_dir, lookups, config, expire_after=args.expire_after
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    _show(job.result())
    return []


def _run_query(
    spark: SparkSession, args: argparse.Namespace, config: AuditConfig
) -> list[Verdict]:
    """Run a named query on Parquet tables, and show or save its result."""
    query = QUERIES[args.name]
    options = {"config": config, "out_dir": args.out_dir}
    params = inspect.signature(query).parameters
    result_df = query(
        spark, args.data_dir, **{k: v for k, v in options.items() if k in params}
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df)
    return []


def _show(df: DataFrame) -> None:
    df.show(100, truncate=120)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tieout", description="Revenue reconciliation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler, *, with_out_dir: bool = True, with_format: bool = True
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.<format> inputs"
        )
        if with_out_dir:
            subparser.add_argument(
                "--out-dir", required=True, help="folder for the stored results"
            )
        if with_format:
            subparser.add_argument("--format", choices=_FORMATS, default=_FORMATS[0])
        _add_audit_parameters(subparser)
        return subparser

    def add_post_build_command(name: str, handler):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--build-dir", required=True, help="the --out-dir of a finished build"
        )
        return subparser

    build_parser = add_command("build", _run_build, with_format=False)
    marts_parser = add_command("marts", _run_marts)
    marts_parser.add_argument(
        "--resume", action="store_true", help="keep the marts that are finished"
    )
    counts_parser = add_command(
        "crosscheck", _run_counts, with_out_dir=False, with_format=False
    )
    for labeled_parser in (
        build_parser,
        marts_parser,
        counts_parser,
        add_command("audit", _run_audit),
    ):
        labeled_parser.add_argument(
            "--labels", default=LABELS_TABLE, help="name of the optional labels table"
        )
    for seeded_parser in (
        add_command("backtest", _run_backtest, with_out_dir=False),
        add_command("plant", _run_plant),
    ):
        seeded_parser.add_argument("--seed", type=int, default=DEFAULT_PLAN.seed)
    add_post_build_command("sql", _run_sql).add_argument("statement")
    add_post_build_command("export", _run_export).add_argument(
        "--out-dir", required=True, help="where the files go"
    )
    add_command("map", _run_map).add_argument(
        "mappings", nargs="+", type=Path, help="TOML files"
    )

    monitor_parser = add_command("monitor", _run_monitor, with_format=False)
    monitor_parser.add_argument("name", choices=_STREAMING_JOBS)
    monitor_parser.add_argument(
        "--inbox", required=True, help="folder with a subfolder per feed"
    )
    monitor_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    monitor_parser.add_argument(
        "--expire-after",
        type=int,
        help="delete this run's superseded tables after so many batches",
    )

    query_parser = add_command(
        "query", _run_query, with_out_dir=False, with_format=False
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--out-dir", help="folder for what the query stores; temporary if omitted"
    )
    query_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    return parser


def _add_audit_parameters(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("audit parameters")
    for name, default in asdict(DEFAULT_CONFIG).items():
        flag = f"--{name.replace('_', '-')}"
        if isinstance(default, bool):
            group.add_argument(flag, action="store_true")
        else:
            parse = {date: date.fromisoformat, int: int}.get(type(default), float)
            group.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )
