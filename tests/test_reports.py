import csv
from datetime import date
from pathlib import Path

from haulkpi.catalog import BILLING, HAULERS
from haulkpi.jobs.reporting import export_reports
from haulkpi.session import session_defaults
from haulkpi.sources.reports import publish_report, read_report, write_report
from tests.builders import frame, collect_sorted_rows, utc

# Synthetic IDs covering CSV quoting, escaping and encoding edge cases, in code point order.
IDS = [
    "",
    " a ",
    '"',
    '""',
    "#1",
    "\\",
    'a\\"b',
    "b,c",
    "c\r\nd",
    "e\nf",
    "null",
    "é",
    "😀",
]


def read_csv_rows(report_dir, name_pattern="*") -> list[list[str]]:
    """Read a report's header and rows with Python's csv module, independently of Spark."""
    lines = []
    for part_file in sorted(Path(report_dir).glob(f"{name_pattern}.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        lines = (lines or [header]) + rows
    return lines


def test_reports_are_sorted_standard_csv_and_round_trip(spark, warehouse, tmp_path):
    rows = [
        (date(2024, 3, 1), hauler_id, 1, 2, None, 123456789.125, 1e-7, 0.1 + 0.2)
        for hauler_id in [None, *reversed(IDS)]
    ]
    haulers_df = frame(spark, HAULERS.name, rows)
    warehouse.table(HAULERS.name).replace(haulers_df)
    report_dirs = export_reports(
        warehouse, f"{tmp_path}/out", utc("06-30 06:00"), f"{tmp_path}/shared"
    )

    assert (
        report_dirs[HAULERS] == f"{tmp_path}/out/reports/20240630_060000/{HAULERS.name}"
    )
    header, *lines = read_csv_rows(report_dirs[HAULERS])
    assert header == haulers_df.columns
    assert [line[1] for line in lines] == [*IDS, ""]
    assert collect_sorted_rows(
        read_report(spark, HAULERS, report_dirs[HAULERS])
    ) == collect_sorted_rows(haulers_df)
    assert read_csv_rows(tmp_path / "shared", HAULERS.name) == [header, *lines]
    assert read_csv_rows(report_dirs[BILLING]) == [
        warehouse.table(BILLING.name).columns
    ]


def test_part_files_are_published_in_order_without_extra_spark_job(spark, tmp_path):
    haulers_df = frame(
        spark,
        HAULERS.name,
        [(date(2024, 3, 1), hauler_id, 1) for hauler_id in [None, *IDS]],
    )
    write_report(haulers_df, HAULERS, f"{tmp_path}/whole")
    with session_defaults(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        write_report(haulers_df, HAULERS, f"{tmp_path}/parts")
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    publish_report(spark, HAULERS, f"{tmp_path}/parts", f"{tmp_path}/shared")

    (expected_file,) = tmp_path.glob("whole/*.csv")
    assert (
        len(list(tmp_path.glob("parts/*.csv"))) > 1
        and set(get_job_ids()) <= job_ids_before
    )
    assert (
        tmp_path / "shared" / f"{HAULERS.name}.csv"
    ).read_bytes() == expected_file.read_bytes()


def test_shared_report_is_single_file_with_only_latest_rows(spark, warehouse, tmp_path):
    shared_dir = tmp_path / "shared"

    def export_and_read_hauler_ids(*hauler_ids):
        rows = [(date(2024, 3, 1), hauler_id, 1) for hauler_id in hauler_ids]
        warehouse.table(HAULERS.name).replace(frame(spark, HAULERS.name, rows))
        with session_defaults(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            export_reports(warehouse, f"{tmp_path}/out", utc("06-30"), str(shared_dir))
        return [line[1] for line in read_csv_rows(shared_dir, HAULERS.name)]

    assert export_and_read_hauler_ids("c", "a\nb", "d") == [
        "hauler_id",
        "a\nb",
        "c",
        "d",
    ]
    (shared_dir / "notes.txt").write_text("mine")
    assert export_and_read_hauler_ids() == ["hauler_id"]
    assert (shared_dir / "notes.txt").read_text() == "mine"
