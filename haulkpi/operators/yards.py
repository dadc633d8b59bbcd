"""Yard analytics beyond what the daily plant mart provides."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import hour_start, minutes_between, utc_date
from haulkpi.operators import marts
from haulkpi.operators.relational import join_dimension

# Subtotal dimensions, keyed by their letter code in the ``grain`` column.
SUBTOTAL_DIMENSIONS = {"L": "location_id", "P": "product_id", "S": "customer_segment"}

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

WEEK_DAYS = 7


def kpi_subtotals(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute a cube of plant KPIs over yard, product and current customer segment.

    Most tickets fall in a single cell of the three dimensions, so their counts are additive. Only
    tickets whose versions span several cells need a distinct count in the eight grouping sets.
    """
    dimensions = list(SUBTOTAL_DIMENSIONS.values())
    metrics = ("time_in_yard_minutes", "load_variance_pct")
    segments = customers.select("customer_id", "customer_segment")
    ticket_cells = (
        join_dimension(marts.yard_metrics(tickets), segments, "customer_id")
        .groupBy("ticket_id", *dimensions)
        .agg(
            *(F.sum(name).alias(f"sum_{name}") for name in metrics),
            *(F.count(name).alias(f"count_{name}") for name in metrics),
        )
        .withColumn("is_spread", F.count("*").over(Window.partitionBy("ticket_id")) > 1)
    )
    multi_cell_id = F.when(F.col("is_spread"), F.col("ticket_id"))
    single_cell_id = F.when(~F.col("is_spread"), F.col("ticket_id"))
    grain = F.concat(
        *(
            F.when(F.grouping(name) == 0, letter).otherwise("-")
            for letter, name in SUBTOTAL_DIMENSIONS.items()
        )
    )
    return (
        ticket_cells.cube(*dimensions)
        .agg(
            grain.alias("grain"),
            (F.count(single_cell_id) + F.count_distinct(multi_cell_id)).alias(
                "tickets_count"
            ),
            *(
                F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                    f"avg_{name}"
                )
                for name in metrics
            ),
        )
        .select(
            "grain", *dimensions, "tickets_count", *(f"avg_{name}" for name in metrics)
        )
    )


def rolling_kpis(tickets: DataFrame) -> DataFrame:
    """Compute exact rolling 7-day KPIs per yard and day, plus the prior week's average yard time.

    Each ticket or truck occurrence counts for seven days, or until its next occurrence at that
    yard (``reach``). This makes distinct counts additive, so only daily aggregates need to be
    exploded across the rolling window.
    """
    member_window = Window.partitionBy("location_id", "kind", "member").orderBy(
        "service_date"
    )
    days_to_next = F.datediff(
        F.lead("service_date").over(member_window), "service_date"
    )
    daily_totals = (
        marts.yard_visits(tickets)
        .withColumnRenamed("time_in_yard_minutes", "minutes")
        .unpivot(
            [*marts.YARD_DAY_KEY, "minutes"],
            ["ticket_id", "truck_id"],
            "kind",
            "member",
        )
        .groupBy(*marts.YARD_DAY_KEY, "kind", "member")
        .agg(F.sum("minutes").alias("minutes"), F.count("minutes").alias("timed"))
        .withColumn("reach", F.least(days_to_next, F.lit(WEEK_DAYS)))
        .groupBy(*marts.YARD_DAY_KEY, "kind", "reach")
        .agg(
            F.count("member").alias("members"),
            F.sum("minutes").alias("minutes"),
            F.sum("timed").alias("timed"),
        )
    )
    age = F.col("age")

    def count_distinct(kind: str) -> Column:
        is_counted = (F.col("kind") == kind) & (age < F.col("reach"))
        return or_zero(F.sum(F.when(is_counted, F.col("members"))))

    def average_minutes(in_period: Column) -> Column:
        mask = in_period & (F.col("kind") == "ticket_id")
        return F.try_divide(
            *(F.sum(F.when(mask, F.col(name))) for name in ("minutes", "timed"))
        )

    return (
        daily_totals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK_DAYS - 1)))
        )
        .groupBy(F.date_add("service_date", age).alias("service_date"), "location_id")
        .agg(
            count_distinct("ticket_id").alias("tickets_7d"),
            count_distinct("truck_id").alias("trucks_7d"),
            average_minutes(age < WEEK_DAYS).alias("avg_yard_minutes_7d"),
            average_minutes(age >= WEEK_DAYS).alias("prior_avg_yard_minutes_7d"),
            (F.min(age) == 0).alias("has_rows"),
        )
        .filter("has_rows")
        .drop("has_rows")
    )


def congestion_streaks(yard_days: DataFrame, threshold_minutes: float) -> DataFrame:
    """Find each yard's streaks of consecutive mart rows with average yard time over the threshold.

    Missing dates, such as a Sunday closure, do not break a streak.
    """
    by_yard = Window.partitionBy("location_id")
    is_breach = F.coalesce(
        F.col("avg_time_in_yard_minutes") > threshold_minutes, F.lit(False)
    )
    return (
        yard_days.withColumns(
            {
                "calm_days_so_far": F.count_if(~is_breach).over(
                    by_yard.orderBy("service_date")
                ),
                "is_newest": F.col("service_date")
                == F.max("service_date").over(by_yard),
            }
        )
        .filter(is_breach)
        .groupBy("location_id", "calm_days_so_far")
        .agg(
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
            F.count("*").alias("breach_days"),
            F.max("avg_time_in_yard_minutes").alias("worst_minutes"),
            F.bool_or("is_newest").alias("ongoing"),
        )
        .drop("calm_days_so_far")
    )


def occupancy(tickets: DataFrame) -> DataFrame:
    """Compute daily peak and average yard occupancy at arrival, including the arriving truck.

    Occupancy is a running sum of arrivals (+1) and departures (-1), computed within each hour and
    then offset by that hour's opening occupancy. This distributes a busy yard across many tasks
    to limit skew, and avoids a self-join on visits.
    """
    events = F.array(
        F.struct(F.col("check_in_ts").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("loaded_ts").alias("time"), F.lit(-1).alias("change")),
    )
    hour_key = ["location_id", "hour"]
    arrivals = F.col("arrivals")
    level = F.col("level")
    peak_sort_key = F.struct(level, (-F.unix_micros("time")).alias("earliness"))
    hourly_stats = (
        tickets.filter(F.col("loaded_ts") > F.col("check_in_ts"))
        .select(marts.location().alias("location_id"), F.inline(events))
        .groupBy("location_id", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("arrivals"),
        )
        .withColumn("hour", hour_start("time"))
        .withColumn(
            "level", F.sum("change").over(Window.partitionBy(hour_key).orderBy("time"))
        )
        .groupBy(hour_key)
        .agg(
            F.sum("change").alias("change"),
            F.sum(arrivals).alias("arrivals"),
            F.sum(arrivals * level).alias("crowds"),
            F.max(F.when(arrivals > 0, peak_sort_key)).alias("peak"),
        )
    )
    closing_level = F.sum("change").over(
        Window.partitionBy("location_id").orderBy("hour")
    )
    opening = F.col("opening")
    daily_peak = F.max(
        F.struct((opening + F.col("peak.level")).alias("level"), "peak.earliness")
    )
    return (
        hourly_stats.withColumn("opening", closing_level - F.col("change"))
        .filter(arrivals > 0)
        .groupBy(utc_date("hour").alias("visit_date"), "location_id")
        .agg(
            F.sum(arrivals).alias("visits"),
            daily_peak["level"].alias("peak_trucks"),
            F.timestamp_micros(-daily_peak["earliness"]).alias("peak_at"),
            (F.sum(F.col("crowds") + opening * arrivals) / F.sum(arrivals)).alias(
                "avg_trucks_on_arrival"
            ),
        )
    )


def duration_percentiles(
    tickets: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of yard, ticketing and delivery minutes per yard.

    Uses mergeable quantile sketches. Each estimate is an observed value whose relative rank error
    is at most ``relative_error``.
    """
    durations = {
        "time_in_yard": marts.yard_minutes(),
        "time_to_ticket": minutes_between("loaded_ts", "ticket_ts"),
        "delivery": marts.delivery_minutes(),
    }
    estimates = F.percentile_approx(
        "minutes", list(PERCENTILES.values()), int(1 / relative_error)
    )
    return (
        tickets.withColumns({"location_id": marts.location(), **durations})
        .unpivot("location_id", list(durations), "metric", "minutes")
        .filter(F.isnotnull("minutes"))
        .groupBy("location_id", "metric")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
