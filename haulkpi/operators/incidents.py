"""Incident checks beyond KPI thresholds: low utilization, extraction failures and schema failures.

Each finding has the alert columns ``name``, ``severity`` and ``details``. Results are not capped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.catalog import WINDOW_KEYS
from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import utc_date
from haulkpi.operators.responses import OK

# A yard's baseline is its average active truck count on the same weekday over this many prior weeks.
BASELINE_WEEKS = 4

# A yard-day is flagged when its active truck count falls below this fraction of the baseline.
LOW_UTILIZATION = 0.5


def low_utilization(
    dispatch: DataFrame, cutoff_date: date, threshold: float = LOW_UTILIZATION
) -> DataFrame:
    """Find yard-days before ``cutoff_date`` with active trucks below ``threshold`` times baseline.

    A date is evaluated only if the dispatch mart has a row for the yard on every baseline date. The
    date itself may be missing from the mart, in which case it counts as zero active trucks.
    """
    weeks_ago = F.col("weeks_ago")
    trucks = F.col("active_trucks")
    baseline_trucks = F.when(weeks_ago > 0, trucks)
    evaluation_date = F.date_add("service_date", 7 * weeks_ago).alias("service_date")
    details = _format_details(
        F.col("service_date"), location="location_id", active_trucks=trucks
    )
    return (
        dispatch.withColumn(
            "weeks_ago", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy(evaluation_date, "location_id")
        .agg(
            or_zero(F.max(F.when(weeks_ago == 0, trucks))).alias("active_trucks"),
            F.when(
                F.count(baseline_trucks) == BASELINE_WEEKS, F.avg(baseline_trucks)
            ).alias("usual_trucks"),
        )
        .filter(
            (F.col("service_date") < cutoff_date)
            & (trucks < F.col("usual_trucks") * threshold)
        )
        .select("*", *_finding_columns("low_utilization", "medium", details))
    )


def find_extraction_failures(windows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find planned windows with no fetch or a failed one, reporting the first failure by shard."""
    failed_shard = F.when(F.col("outcome") != OK, F.col("shard_id"))
    outcome = F.coalesce(F.min_by("outcome", failed_shard), F.lit(OK)).alias("outcome")
    details = _format_details(
        utc_date("window_start"), entity="entity", outcome="outcome"
    )
    return (
        windows.join(fetches.groupBy(WINDOW_KEYS).agg(outcome), WINDOW_KEYS, "left")
        .fillna({"outcome": "no_response"})
        .filter(F.col("outcome") != OK)
        .select(_finding_columns("extraction_failure", "high", details))
    )


def find_schema_failures(snapshots: DataFrame, issues: DataFrame) -> DataFrame:
    """Find validated schema snapshots that are unreadable or are missing types or fields."""
    issue_counts = issues.groupBy("snapshot_id").agg(F.count("*").alias("issues"))
    snapshot_date = utc_date("taken_at")
    detail_columns = {"environment": "environment", "snapshot": "snapshot_id"}
    breaking_changes = snapshots.join(issue_counts, "snapshot_id").select(
        _finding_columns(
            "schema_break",
            "high",
            _format_details(snapshot_date, **detail_columns, issues="issues"),
        )
    )
    unreadable = snapshots.filter(F.col("status") != OK).select(
        _finding_columns(
            "schema_unreadable",
            "high",
            _format_details(snapshot_date, **detail_columns, status="status"),
        )
    )
    return breaking_changes.unionByName(unreadable)


def _finding_columns(name: str, severity: str, details: Column) -> list[Column]:
    return [
        F.lit(name).alias("name"),
        F.lit(severity).alias("severity"),
        details.alias("details"),
    ]


def _format_details(day: Column, **values: Column | str) -> Column:
    pairs = (F.concat(F.lit(f"{label}="), value) for label, value in values.items())
    return F.concat_ws(" ", day, *pairs)
