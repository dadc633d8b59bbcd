"""Read and write marts as CSV reports: UTF-8, comma-delimited, with a header and doubled quotes."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi import files
from haulkpi.catalog import MartSpec

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(df: DataFrame, mart: MartSpec, report_dir: str) -> None:
    """Write a mart to a new directory, sorted by key with nulls last.

    A large mart is split into part files, ordered by file name and each with a header. Nulls are
    written as empty fields and empty strings as ``""``.
    """
    df.orderBy(*map(F.asc_nulls_last, mart.keys)).write.options(**_CSV_OPTIONS).csv(
        report_dir
    )


def read_report(spark: SparkSession, mart: MartSpec, report_dir: str) -> DataFrame:
    """Read a report back into exactly the rows that were written."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs.
    options = {
        **_CSV_OPTIONS,
        "nullValue": "\0null",
        "multiLine": True,
        "mode": "FAILFAST",
    }
    return spark.read.schema(mart.schema).options(**options).csv(report_dir)


def publish_report(
    spark: SparkSession, mart: MartSpec, report_dir: str, shared_dir: str
) -> None:
    """Publish a written report to a shared directory as ``MART.csv``, with a single header line.

    The part files are already sorted, so their bytes are simply concatenated.
    """
    part_files = [
        f"{report_dir}/{name}" for name in _list_part_files(spark, report_dir)
    ]
    if not part_files:
        raise FileNotFoundError(f"there is no report in {report_dir}")
    files.merge_csv_parts(spark, part_files, shared_dir, f"{mart.name}.csv")


def _list_part_files(spark: SparkSession, report_dir: str) -> list[str]:
    """List part files in numeric task and file order, as the numbers can exceed their padding."""
    names = [
        name
        for name in files.list_directory(spark, report_dir)
        if name.startswith("part-")
    ]
    return sorted(
        names, key=lambda name: [int(number) for number in re.findall(r"\d+", name)]
    )
