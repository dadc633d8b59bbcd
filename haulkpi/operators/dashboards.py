"""Reshape the marts for dashboards and scorecards."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.catalog import BILLING, DISPATCH, HAULERS, PLANT_OPS, MartSpec
from haulkpi.functions.numbers import fixed_text, money_text, percent_text
from haulkpi.operators.receivables import BUCKETS
from haulkpi.operators.relational import union_all

PANELS = {PLANT_OPS: "plant", DISPATCH: "dispatch", BILLING: "billing"}

# Each panel's headline metrics and their formatters.
HEADLINES = {
    PLANT_OPS: {
        "tickets_count": partial(fixed_text, decimals=0),
        "avg_time_in_yard_minutes": partial(fixed_text, decimals=1),
        "tickets_per_lane_hour": partial(fixed_text, decimals=2),
    },
    DISPATCH: {
        "deliveries": partial(fixed_text, decimals=0),
        "on_time_delivery_rate": percent_text,
        "avg_delivery_minutes": partial(fixed_text, decimals=1),
    },
    BILLING: {
        "total_open_ar": money_text,
        "ar_90_plus": money_text,
        "customers_with_open_ar": partial(fixed_text, decimals=0),
    },
}


@dataclass(frozen=True)
class Target:
    """A KPI, defined as a SQL expression over a mart's columns, and its upper or lower limit."""

    kpi: str
    expression: str
    limit: float
    is_floor: bool = False


# Default targets; most sites will want to override them.
TARGETS = {
    PLANT_OPS: (
        Target("time_in_yard", "avg_time_in_yard_minutes", 45.0),
        Target("load_variance", "avg_load_variance_pct", 3.0),
    ),
    DISPATCH: (Target("on_time", "on_time_delivery_rate", 0.92, is_floor=True),),
    BILLING: (
        Target("ar_90_plus_share", "try_divide(ar_90_plus, total_open_ar)", 0.1),
    ),
    HAULERS: (Target("pay_variance", "pay_variance_pct", 1.5),),
}

# Values within this tolerance meet the target, so floating-point summation order cannot change
# the result.
TARGET_TOLERANCE = 1e-9


def build_chart_series(df: DataFrame, mart: MartSpec, *measures: str) -> DataFrame:
    """Select the mart's keys and the given measures, sorted by date descending, then group."""
    return df.select(*mart.keys, *measures).orderBy(F.desc(mart.date), *mart.keys[1:])


def latest_kpis(df: DataFrame, mart: MartSpec) -> DataFrame:
    """Return a panel's headline metrics from one row of the latest date, not that date's total."""
    return build_chart_series(df, mart, *HEADLINES[mart]).limit(1)


def build_headlines(marts: Mapping[MartSpec, DataFrame]) -> DataFrame:
    """Return one row per panel and headline metric, with ``value`` and display text (``shown``)."""
    return union_all(_panel_headlines(marts[mart], mart) for mart in PANELS)


def unpivot_aging_buckets(billing: DataFrame) -> DataFrame:
    """Unpivot the billing mart's five aging bucket columns into rows."""
    return billing.unpivot(
        BILLING.date, [f"ar_{name}" for name in BUCKETS], "bucket", "amount"
    )


def unpivot_marts(marts: Mapping[MartSpec, DataFrame]) -> DataFrame:
    """Unpivot all marts into ``(mart, kpi_date, group_id, measure, value)`` rows, keeping nulls."""
    return union_all(
        df.select(
            F.lit(mart.name).alias("mart"),
            *_common_key(mart),
            *(F.col(name).cast("double") for name, _ in mart.measures),
        ).unpivot(["mart", "kpi_date", "group_id"], None, "measure", "value")
        for mart, df in marts.items()
    )


def build_scorecard(
    marts: Mapping[MartSpec, DataFrame],
    targets: Mapping[MartSpec, tuple[Target, ...]] = TARGETS,
) -> DataFrame:
    """Return one row per mart row and target, with a ``met`` flag that is null for null values."""
    return union_all(
        marts[mart].select(
            *_common_key(mart), F.inline(F.array(*map(_evaluate_target, mart_targets)))
        )
        for mart, mart_targets in targets.items()
    ).select("kpi", "kpi_date", "group_id", "value", "target", "met")


def _group_id(mart: MartSpec) -> Column:
    return F.col(mart.group) if mart.group else F.lit(None).cast("string")


def _common_key(mart: MartSpec) -> tuple[Column, Column]:
    return F.col(mart.date).alias("kpi_date"), _group_id(mart).alias("group_id")


def _panel_headlines(df: DataFrame, mart: MartSpec) -> DataFrame:
    metric_structs = [
        F.struct(
            F.lit(PANELS[mart]).alias("panel"),
            F.lit(metric).alias("metric"),
            F.col(mart.date).alias("kpi_date"),
            _group_id(mart).alias("location_id"),
            F.col(metric).cast("double").alias("value"),
            formatter(F.col(metric)).alias("shown"),
        )
        for metric, formatter in HEADLINES[mart].items()
    ]
    return latest_kpis(df, mart).select(F.inline(F.array(*metric_structs)))


def _evaluate_target(target: Target) -> Column:
    value = F.expr(target.expression)
    deviation = target.limit - value if target.is_floor else value - target.limit
    return F.struct(
        F.lit(target.kpi).alias("kpi"),
        value.alias("value"),
        F.lit(float(target.limit)).alias("target"),
        (deviation <= TARGET_TOLERANCE).alias("met"),
    )
