"""Export the stored marts as CSV reports."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import SparkSession

from haulkpi import files
from haulkpi.catalog import MARTS, MartSpec
from haulkpi.functions.times import format_iso_timestamp, format_run_timestamp
from haulkpi.session import run_concurrently
from haulkpi.sources.reports import publish_report, write_report
from haulkpi.sources.warehouse import Warehouse


def export_reports(
    warehouse: Warehouse,
    output_dir: str,
    run_at: datetime,
    shared_dir: str | None = None,
) -> dict[MartSpec, str]:
    """Write each mart to ``reports/STAMP/MART`` under ``output_dir`` and return those paths.

    Earlier reports are never overwritten: a second export with the same run time goes to
    ``STAMP_2``. If set, ``shared_dir`` always holds the latest version of each report as a single
    ``MART.csv`` file, for spreadsheets to link to.
    """
    spark = warehouse.spark
    reports_root = f"{output_dir}/reports"
    run_name = files.make_unique_name(spark, format_run_timestamp(run_at), reports_root)
    marts = warehouse.read_marts()

    def export(mart: MartSpec) -> str:
        report_dir = f"{reports_root}/{run_name}/{mart.name}"
        write_report(marts[mart], mart, report_dir)
        if shared_dir:
            publish_report(spark, mart, report_dir, shared_dir)
        return report_dir

    return dict(zip(MARTS, run_concurrently(spark, export, MARTS)))


def post_report_notification(
    spark: SparkSession,
    report_dirs: Mapping[MartSpec, str],
    tenant: str,
    output_dir: str,
    run_at: datetime,
) -> None:
    """Write a notification listing a run's report paths to the outbox."""
    path = f"{output_dir}/outbox/reports_{format_run_timestamp(run_at)}.json"
    payload = {
        "tenant": tenant,
        "generatedAt": format_iso_timestamp(run_at),
        "files": list(report_dirs.values()),
    }
    files.write_text(spark, path, json.dumps(payload))
