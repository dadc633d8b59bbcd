"""Accounts receivable: current aging, daily aging history, and roll-rate projections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.numbers import or_zero
from haulkpi.functions.times import utc_date
from haulkpi.operators.relational import (
    optimizer_barrier,
    first_match,
    greatest_per_key,
)
from haulkpi.operators.silver import VERSION_ORDER

INVOICE_COLUMNS = ("customer_id", "due_date", "open_balance")
INVOICE_TERMS = ("customer_id", "invoice_amount", "invoice_date", "due_date")

# Inclusive (min, max) days overdue for each aging bucket. None means unbounded.
BUCKETS = {
    "current": (None, 0),
    "1_30": (1, 30),
    "31_60": (31, 60),
    "61_90": (61, 90),
    "90_plus": (91, None),
}
UNKNOWN = "unknown"
CLOSED = "closed"


def aging_bucket(days_overdue: Column) -> Column:
    """Map days overdue to an aging bucket, or to ``unknown`` if null."""
    return first_match(
        (
            days_overdue >= min_days if max_days is None else days_overdue <= max_days,
            name,
        )
        for name, (min_days, max_days) in BUCKETS.items()
    ).otherwise(UNKNOWN)


def invoice_aging(invoices: DataFrame, as_of: date) -> DataFrame:
    """Return open invoice rows with their days overdue and aging bucket on ``as_of``."""
    return _with_aging(_filter_open_invoices(invoices), as_of)


def billing_ar_daily(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum open balances by aging bucket into one row, or no rows if nothing is open.

    The input is not deduplicated. Balances with a null due date count toward the total only.
    """
    return billing_from_totals(_filter_open_invoices(invoices), as_of)


def aggregate_open_balances(invoices: DataFrame) -> DataFrame:
    """Pre-aggregate invoice rows for the billing mart, independently of the as-of date.

    Returns the open balance per due date, plus one null-balance row per customer with open AR.
    """
    open_invoices = _filter_open_invoices(invoices)
    null_value = F.lit(None)
    balance_row = F.struct(
        null_value.cast("string").alias("customer_id"), "due_date", "open_balance"
    )
    customer_row = F.struct(
        "customer_id",
        null_value.cast("date").alias("due_date"),
        null_value.cast("double").alias("open_balance"),
    )
    return merge_totals(
        open_invoices.select(F.inline(F.array(balance_row, customer_row)))
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge the ``aggregate_open_balances`` results of multiple batches."""
    balance = F.sum("open_balance").alias("open_balance")
    return totals.groupBy("customer_id", "due_date").agg(balance)


def billing_from_totals(totals: DataFrame, as_of: date) -> DataFrame:
    """Compute ``billing_ar_daily`` from any number of ``aggregate_open_balances`` batches."""
    return (
        _with_aging(totals, as_of)
        .groupBy("as_of_date")
        .agg(
            *_bucket_sums(list(BUCKETS)),
            F.count_distinct("customer_id").alias("customers_with_open_ar"),
        )
    )


def ar_by_customer(invoices: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Sum open balances of current invoices by customer and bucket, and join customer columns."""
    balances = (
        invoice_aging(invoices, as_of)
        .groupBy("customer_id")
        .agg(F.count("*").alias("open_invoices"), *_bucket_sums([*BUCKETS, UNKNOWN]))
    )
    return balances.join(customers, "customer_id", "left").select(
        *customers.columns, *balances.columns[1:]
    )


def settlements(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest terms and first ``settled_on`` date of each invoice with a positive amount.

    ``paid_late`` is true if the invoice was not settled by its due date. It is null unless the due
    date is before ``as_of``.
    """
    due_date = F.col("due_date")
    settled_date = F.when(F.col("open_balance") <= 0, utc_date("updated_at"))
    paid_on_time = F.coalesce(F.col("settled_on") <= due_date, F.lit(False))
    return (
        versions.filter(F.isnotnull("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            F.max_by(F.struct(*INVOICE_TERMS), F.struct(*VERSION_ORDER)).alias(
                "current"
            ),
            F.min(settled_date).alias("settled_on"),
        )
        .select("invoice_id", "current.*", "settled_on")
        .filter(F.col("invoice_amount") > 0)
        .withColumn("paid_late", F.when(due_date < as_of, ~paid_on_time))
    )


def payment_speed(versions: DataFrame, as_of: date) -> DataFrame:
    """Compute payment speed metrics per customer.

    ``days_to_pay`` is the amount-weighted average time from invoice to settlement. It excludes
    unsettled invoices, which still lower ``paid_in_time_rate`` once they are past due.
    """
    amount = F.col("invoice_amount")
    days_to_pay = F.datediff("settled_on", "invoice_date")
    weight = F.when(days_to_pay.isNotNull(), amount)
    return (
        settlements(versions, as_of)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count("settled_on").alias("settled_invoices"),
            F.sum(amount).alias("invoiced_amount"),
            F.try_divide(F.sum(days_to_pay * amount), F.sum(weight)).alias(
                "days_to_pay"
            ),
            F.avg((~F.col("paid_late")).cast("int")).alias("paid_in_time_rate"),
        )
    )


def invoice_states(versions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return invoice states in a date range, each valid from ``first_day`` through ``last_day``.

    The state on a given day is the latest version updated on or before it. Versions are first
    deduplicated to one per day, so an invoice has at most one row per day in the range.
    """
    updated_on = utc_date("updated_at")
    dated_versions = versions.filter(
        F.isnotnull("invoice_id") & (updated_on <= end_date)
    ).withColumn("first_day", F.greatest(updated_on, F.lit(start_date)))
    states = greatest_per_key(
        dated_versions, ["invoice_id", "first_day"], VERSION_ORDER, INVOICE_COLUMNS
    )
    next_start = F.lead("first_day").over(
        Window.partitionBy("invoice_id").orderBy("first_day")
    )
    return states.withColumn(
        "last_day", F.coalesce(F.date_sub(next_start, 1), F.lit(end_date))
    )


def aging_history(versions: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute the billing mart's metrics for each day in a range, counting each invoice once.

    To avoid exploding invoices by day, balances and customers are first aggregated per date span.
    Only the spans are exploded, and their number is bounded regardless of data volume.
    """
    states = optimizer_barrier(
        invoice_states(versions, start_date, end_date).filter(F.col("open_balance") > 0)
    )
    spans = (
        _bucket_spans(states)
        .unionByName(_customer_spans(states), allowMissingColumns=True)
        .filter(F.col("first_day") <= F.col("last_day"))
        .groupBy("first_day", "last_day", "aging_bucket")
        .agg(
            F.sum("open_balance").alias("open_balance"),
            F.count("customer_id").alias("customers"),
        )
    )
    return (
        spans.withColumn("as_of_date", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("as_of_date")
        .agg(
            *_bucket_sums(list(BUCKETS)),
            F.sum("customers").alias("customers_with_open_ar"),
        )
    )


def compute_roll_rates(versions: DataFrame, month_ends: Sequence[date]) -> DataFrame:
    """Compute the invoice transition ``rate`` from ``bucket`` to ``target`` between month ends.

    Invoices at the last month end have no transition yet. They add one row per bucket that holds
    their open ``amount`` and keeps it in that bucket if the bucket has no observed transitions.
    """
    month_end = F.col("month_end")
    is_open = F.col("open_balance") > 0
    bucket = F.when(is_open, aging_bucket(F.datediff(month_end, "due_date"))).otherwise(
        CLOSED
    )
    transitions = (
        invoice_states(versions, min(month_ends), max(month_ends))
        .withColumn("month_end", F.explode(F.array(*map(F.lit, month_ends))))
        .filter(month_end.between(F.col("first_day"), F.col("last_day")))
        .withColumn("bucket", bucket)
        .withColumn(
            "target",
            F.lead("bucket").over(Window.partitionBy("invoice_id").orderBy(month_end)),
        )
        .groupBy("bucket", "target")
        .agg(
            F.count("target").alias("moves"),
            F.sum(F.when(F.isnull("target") & is_open, F.col("open_balance"))).alias(
                "amount"
            ),
        )
    )
    rate = F.try_divide("moves", F.sum("moves").over(Window.partitionBy("bucket")))
    return transitions.select(
        "bucket",
        F.coalesce("target", "bucket").alias("target"),
        F.coalesce(rate, F.lit(1.0)).alias("rate"),
        or_zero("amount").alias("amount"),
    )


def roll_forward(rates: DataFrame, months: int = 12) -> DataFrame:
    """Project each bucket's amount 0 to ``months`` months ahead from ``compute_roll_rates`` output.

    Seven buckets yield at most 56 input rows, so the Markov chain is evaluated in a single row.
    """
    buckets = F.lit([*BUCKETS, UNKNOWN, CLOSED])

    def sum_by(bucket_field: str, amount_fn) -> Column:
        def sum_bucket(bucket: Column) -> Column:
            rows = F.filter("rates", lambda row: row[bucket_field] == bucket)
            return F.aggregate(rows, F.lit(0.0), lambda acc, row: acc + amount_fn(row))

        return F.map_from_arrays(buckets, F.transform(buckets, sum_bucket))

    def append_next_month(projection: Column, _: Column) -> Column:
        amounts = F.element_at(projection, -1)
        next_amounts = sum_by(
            "target", lambda row: amounts[row["bucket"]] * row["rate"]
        )
        return F.concat(projection, F.array(next_amounts))

    opening_amounts = sum_by("bucket", lambda row: row["amount"])
    projection = F.aggregate(
        F.array_repeat(F.lit(0), months), F.array(opening_amounts), append_next_month
    )
    return (
        rates.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rates"))
        .select(F.posexplode(projection).alias("months_ahead", "amounts"))
        .select("months_ahead", F.explode("amounts").alias("bucket", "amount"))
    )


def _filter_open_invoices(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("open_balance") > 0)


def _with_aging(balances: DataFrame, as_of: date) -> DataFrame:
    days_overdue = F.datediff(F.lit(as_of), "due_date").cast("bigint")
    return balances.withColumns(
        {
            "as_of_date": F.lit(as_of),
            "days_overdue": days_overdue,
            "aging_bucket": aging_bucket(days_overdue),
        }
    )


def _bucket_sums(buckets: Sequence[str]) -> list[Column]:
    balance = F.col("open_balance")
    return [F.sum(balance).alias("total_open_ar")] + [
        or_zero(F.sum(F.when(F.col("aging_bucket") == name, balance))).alias(
            f"ar_{name}"
        )
        for name in buckets
    ]


def _bucket_spans(states: DataFrame) -> DataFrame:
    """Split each invoice state into date spans at aging bucket boundaries. Spans may be empty."""

    def build_span(
        name: str, min_days: int | None = None, max_days: int | None = None
    ) -> Column:
        bucket_start, bucket_end = (
            F.date_add("due_date", F.lit(days).cast("int"))
            for days in (min_days, max_days)
        )
        return F.struct(
            F.lit(name).alias("aging_bucket"),
            F.greatest("first_day", bucket_start).alias("first_day"),
            F.least("last_day", bucket_end).alias("last_day"),
        )

    aging_spans = F.array(
        *(build_span(name, *bounds) for name, bounds in BUCKETS.items())
    )
    spans = F.when(F.isnull("due_date"), F.array(build_span(UNKNOWN))).otherwise(
        aging_spans
    )
    return states.select("open_balance", F.inline(spans))


def _customer_spans(states: DataFrame) -> DataFrame:
    """Return non-overlapping date spans during which each customer has an open balance."""
    preceding_window = (
        Window.partitionBy("customer_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_uncovered_day = F.date_add(F.max("last_day").over(preceding_window), 1)
    return (
        states.groupBy("customer_id", "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("first_day", F.greatest("first_day", first_uncovered_day))
    )
