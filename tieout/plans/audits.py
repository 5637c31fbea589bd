"""Queries that run the full audit, evaluate it against labels and export the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import SUMMARY_MART
from tieout.config import DEFAULT_CONFIG, AuditConfig
from tieout.distributed.frames import literal_rows
from tieout.distributed.scratch import resolve_output_folder, create_temporary_folder
from tieout.distributed.sizing import sized_tasks
from tieout.jobs import audit, evidence, exports, marts, serving
from tieout.operators import calibration
from tieout.operators.findings import Detectors, all_findings
from tieout.sources.folders import read_staged, read_tables, write_tables
from tieout.sources.schemas import DETECTION_TABLES, LABELS_TABLE
from tieout.sources.store import TableStore

_LABELLED_TABLES = (*DETECTION_TABLES, LABELS_TABLE)


def audit_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the tables as CSV, run the full build on the files and return the stored scorecard."""
    with create_temporary_folder(spark, "csv") as csv_dir:
        write_tables(spark, read_tables(spark, data_dir), csv_dir, "csv")
        build = audit.build_audit(
            spark, csv_dir, resolve_output_folder(spark, out_dir, "audit"), config
        )
    return build.marts[SUMMARY_MART]


def audit_build_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    stop_after: int = 3,
) -> DataFrame:
    """Stop a build after ``stop_after`` marts, resume it and return metrics for each mart."""
    detectors = Detectors(read_staged(spark, data_dir, _LABELLED_TABLES), config)
    marts_dir = resolve_output_folder(spark, out_dir, "marts")
    marts.write_marts(
        detectors, TableStore(spark, marts_dir), resume=True, max_marts=stop_after
    )
    store = TableStore(spark, marts_dir)
    marts.write_marts(detectors, store, resume=True)
    return marts.measure_marts(marts.read_marts(store))


def client_audit_findings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Audit unlabelled client data, write the findings and scorecard, and return all findings."""
    tables = read_tables(spark, data_dir, DETECTION_TABLES)
    return audit.run_audit(
        tables, resolve_output_folder(spark, out_dir, "audit"), config
    ).findings


def audit_calibration(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute precision and recall per leak type against the labelled leaks."""
    tables = read_staged(spark, data_dir, _LABELLED_TABLES)
    return calibration.audit_calibration(
        all_findings(tables, config), tables[LABELS_TABLE]
    )


def calibration_failures(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return calibration metrics for leak types with any mismatch between findings and labels."""
    return calibration.calibration_failures(audit_calibration(spark, data_dir, config))


def calibration_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the false positives and false negatives, and log whether the gate passed."""
    tables = read_staged(spark, data_dir, _LABELLED_TABLES)
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "audit"))
    return audit.calibration_gate(
        all_findings(tables, config), tables[LABELS_TABLE], store
    ).rows


def count_reconciliation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Audit CSV exports directly with inferred schemas and reconcile counts against the labels."""
    csv_dir = create_temporary_folder(spark, "csv").path
    write_tables(spark, read_tables(spark, data_dir), csv_dir, "csv")
    return audit.cross_check_counts(spark, csv_dir, config)


def export_bi_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the scorecard, calibration and retention CSVs and return their numeric values."""
    reports = exports.bi_reports(read_staged(spark, data_dir, _LABELLED_TABLES), config)
    exported = exports.export_reports(
        spark, reports, resolve_output_folder(spark, out_dir, "exports")
    )
    return exports.report_cells(exported)


def serve_stored_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish a build, open it in a new session, export reports and return metrics per relation."""
    build_dir = resolve_output_folder(spark, out_dir, "audit")
    audit.build_from_tables(read_tables(spark, data_dir), build_dir, config)

    reader_session = spark.newSession()
    build = serving.open_build(reader_session, build_dir)
    build.register_views()
    with create_temporary_folder(spark, "exports") as export_dir:
        export_counts = {
            name: df.count() for name, df in build.export(export_dir).items()
        }

    layer_by_name = {
        name: layer for layer, relations in build.layers.items() for name in relations
    }
    with sized_tasks(*build.tables.values()):
        metrics_by_name = serving.measure_relations(reader_session, list(layer_by_name))
    rows = (
        dict(
            metrics,
            relation_name=name,
            layer=layer_by_name[name],
            exported_rows=export_counts.get(name),
        )
        for name, metrics in metrics_by_name.items()
    )
    schema = (
        "relation_name string, layer string, row_count bigint, control_total decimal(38,2),"
        " exported_rows bigint"
    )
    return literal_rows(spark, rows, schema)


def finding_evidence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the source rows that support each finding and list them by case."""
    raw_tables = read_tables(spark, data_dir, DETECTION_TABLES)
    store = TableStore(spark, resolve_output_folder(spark, out_dir, "evidence"))
    return evidence.list_evidence(evidence.store_evidence(raw_tables, store, config))
