"""Threshold alert rules for the marts, the notification digest and the alert log."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.catalog import BILLING, DISPATCH, PLANT_OPS, MartSpec
from haulkpi.config import AlertThresholds
from haulkpi.functions.numbers import fixed_text
from haulkpi.functions.times import timestamp_literal, format_iso_timestamp
from haulkpi.operators.relational import first_match, union_all


@dataclass(frozen=True, kw_only=True)
class Rule:
    """Fires for the latest ``limit`` rows of a mart whose ``measure`` exceeds a threshold.

    ``threshold`` names a field of ``AlertThresholds``. The value is formatted as ``caption=VALUE``
    with ``decimals`` decimal places and a ``unit`` suffix. ``owner`` is the responsible team.
    """

    name: str
    severity: str
    owner: str
    mart: MartSpec
    measure: str
    threshold: str
    caption: str
    decimals: int
    unit: str = ""
    limit: int = 20


YARD_CONGESTION = Rule(
    name="yard_congestion",
    severity="high",
    owner="plant_ops",
    mart=PLANT_OPS,
    measure="avg_time_in_yard_minutes",
    threshold="yard_minutes",
    caption="avg_time_in_yard",
    decimals=1,
    unit="m",
)
LOAD_VARIANCE = Rule(
    name="load_variance",
    severity="medium",
    owner="plant_ops",
    mart=PLANT_OPS,
    measure="avg_load_variance_pct",
    threshold="load_variance_pct",
    caption="avg_load_variance_pct",
    decimals=2,
)
LATE_DELIVERIES = Rule(
    name="late_deliveries",
    severity="high",
    owner="dispatch",
    mart=DISPATCH,
    measure="avg_delivery_minutes",
    threshold="delivery_minutes",
    caption="avg_delivery_minutes",
    decimals=1,
)
AR_AGING_RISK = Rule(
    name="ar_aging_risk",
    severity="high",
    owner="finance",
    mart=BILLING,
    measure="ar_90_plus",
    threshold="overdue_amount",
    caption="ar_90_plus",
    decimals=2,
    limit=5,
)
RULES = (YARD_CONGESTION, LOAD_VARIANCE, LATE_DELIVERIES, AR_AGING_RISK)


def find_breaches(
    df: DataFrame, rule: Rule, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Return a rule's most recent breaches in its mart, which are not necessarily the largest."""
    mart = rule.mart
    location_parts = [F.concat(F.lit("location="), mart.group)] if mart.group else []
    value = fixed_text(F.col(rule.measure), rule.decimals)
    metric_text = F.concat(F.lit(f"{rule.caption}="), value, F.lit(rule.unit))
    return (
        df.filter(F.col(rule.measure) > getattr(thresholds, rule.threshold))
        .orderBy(F.desc(mart.date), *mart.keys[1:])
        .limit(rule.limit)
        .select(
            *mart.keys,
            F.lit(rule.name).alias("name"),
            F.lit(rule.severity).alias("severity"),
            F.concat_ws(
                " ", F.col(mart.date).cast("string"), *location_parts, metric_text
            ).alias("details"),
        )
    )


def all_findings(
    marts: Mapping[MartSpec, DataFrame], thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Union all rules' findings, with ``rule_no``, ``kpi_date`` and ``location_id`` as sort keys."""
    return union_all(
        find_breaches(marts[rule.mart], rule, thresholds)
        .withColumnRenamed(rule.mart.date, "kpi_date")
        .select(F.lit(rule_no).alias("rule_no"), "*")
        for rule_no, rule in enumerate(RULES, start=1)
    )


def to_alert_log_rows(findings: DataFrame, triggered_at: datetime) -> DataFrame:
    """Convert findings to the alert log schema."""
    return findings.select(
        F.col("name").alias("alert_name"),
        "severity",
        "details",
        timestamp_literal(triggered_at).alias("triggered_at"),
    )


def digest(findings: DataFrame, tenant: str, triggered_at: datetime) -> DataFrame:
    """Aggregate findings into one row with an email ``body`` and a webhook ``payload``.

    Returns no rows if there are no findings. The per-rule limits bound the message size.
    """
    finding = F.struct(
        "rule_no",
        (-F.unix_date("kpi_date")).alias("age"),
        "location_id",
        F.struct("name", "severity", "details").alias("alert"),
    )
    lines = F.transform(
        "alerts",
        lambda alert: F.concat_ws(
            " | ", F.upper(alert.severity), alert["name"], alert.details
        ),
    )
    timestamp = F.lit(format_iso_timestamp(triggered_at))
    return (
        findings.groupBy(F.lit(tenant).alias("tenant"))
        .agg(F.sort_array(F.collect_list(finding))["alert"].alias("alerts"))
        .select(
            "tenant",
            F.size("alerts").cast("bigint").alias("alert_count"),
            F.array_join(lines, "\n").alias("body"),
            F.to_json(
                F.struct("tenant", timestamp.alias("triggeredAt"), "alerts")
            ).alias("payload"),
        )
    )


def deduplicate_breaches(alert_log: DataFrame) -> DataFrame:
    """Deduplicate the alert log to one row per breach, since every run logs old breaches again.

    A breach's ``subject`` is its details without the trailing metric.
    """
    metric_length = F.length(F.substring_index("details", " ", -1))
    prefix = F.left("details", F.length("details") - metric_length - 1)
    subject = F.when(F.contains("details", F.lit(" ")), prefix).otherwise(
        F.col("details")
    )
    owner = first_match(
        (F.col("alert_name") == rule.name, rule.owner) for rule in RULES
    )
    return alert_log.groupBy(
        "alert_name", subject.alias("subject"), owner.alias("owner")
    ).agg(
        F.count("*").alias("times_logged"),
        F.min("triggered_at").alias("first_logged"),
        F.max("triggered_at").alias("last_logged"),
        F.max(F.struct("triggered_at", "details"))["details"].alias("latest_details"),
    )
