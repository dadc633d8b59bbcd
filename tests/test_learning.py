"""Model tests on held-out records and on synthetic records with edge cases and injected faults."""

import random
import statistics
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulkpi.entities import INVOICES, ORDERS, TICKETS
from haulkpi.functions.times import timestamp_literal
from haulkpi.learning import effects
from haulkpi.learning.demand import forecast_demand
from haulkpi.learning.predictions import (
    predict_late_delivery_risk,
    predict_late_payment_risk,
    predict_yard_time,
)
from haulkpi.operators.silver import get_latest_records, versions
from haulkpi.plans.sql import render_sql
from haulkpi.scratch import materialize
from tests.builders import frame, raw, collect_sorted_rows, utc
from tests.comparing import run_sql
from tests.unruly import generate_fuzz_tables

# Every model fit in this module must converge within its tolerance.
pytestmark = pytest.mark.filterwarnings("error::haulkpi.learning.effects.NotConverged")

CUTOFF = utc("06-01")


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def loads(folder) -> pd.DataFrame:
    current_loads = run_sql(f"FROM ({render_sql('loads')}) WHERE is_current", folder)
    return current_loads.to_pandas().set_index("ticket_id")


@pytest.fixture(scope="module")
def unruly_log(spark):
    return frame(spark, "bronze_events", generate_fuzz_tables(seed=6)["bronze_events"])


@pytest.fixture(scope="module")
def unruly_tickets(unruly_log):
    return materialize(get_latest_records(unruly_log, TICKETS))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher."""
    has_label = labels.notna()
    is_positive = labels[has_label].astype(bool)
    ranks = scores[has_label].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_forecast_repeats_weekly_pattern_and_ignores_future_data(spark):
    days = [utc("01-01") + timedelta(days=offset) for offset in range(28)]
    rows = [{"ticket_ts": day} for day in days for _ in range(day.weekday())]
    rows += [
        {"ticket_ts": utc("01-29")},
        {"ticket_ts": utc("01-29"), "location_id": "new"},
        {},
    ]
    forecast_df = forecast_demand(
        frame(spark, TICKETS.table, rows), date(2024, 1, 29), days=7
    )
    _, location_ids, actual, predicted = zip(*collect_sorted_rows(forecast_df))
    assert (set(location_ids), actual) == ({"Unknown"}, (1, 0, 0, 0, 0, 0, 0))
    assert predicted == pytest.approx(range(7))


def test_delivery_risk_does_not_leak_post_dispatch_data(unruly_log, unruly_tickets):
    orders_df = get_latest_records(unruly_log, ORDERS)
    is_before_cutoff = F.col("dispatch_assigned_ts") < timestamp_literal(CUTOFF)
    post_dispatch_columns = ("pod_ts", "ticket_ts", "loaded_ts", "net_weight", "status")
    masked_df = unruly_tickets.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in post_dispatch_columns}
    )
    full_predictions, masked_predictions = (
        dict(
            collect_sorted_rows(
                predict_late_delivery_risk(tickets_df, orders_df, CUTOFF),
                "ticket_id",
                "late_probability",
            )
        )
        for tickets_df in (unruly_tickets, masked_df)
    )
    assert full_predictions and all(
        0 <= probability <= 1 for probability in full_predictions.values()
    )
    assert masked_predictions == pytest.approx(full_predictions)


def test_yard_time_prediction_does_not_leak_post_check_in_data(unruly_tickets):
    as_of = timestamp_literal(utc("06-11 02:30"))
    masked_df = unruly_tickets.where(F.col("check_in_ts") <= as_of).withColumn(
        "loaded_ts", F.when(F.col("loaded_ts") < as_of, F.col("loaded_ts"))
    )
    full_predictions, masked_predictions = (
        dict(
            collect_sorted_rows(
                predict_yard_time(tickets_df, CUTOFF), "ticket_id", "predicted_minutes"
            )
        )
        for tickets_df in (unruly_tickets, masked_df)
    )
    assert masked_predictions and all(
        0 <= minutes < 1e6 for minutes in full_predictions.values()
    )
    assert masked_predictions == pytest.approx(
        {ticket_id: full_predictions[ticket_id] for ticket_id in masked_predictions}
    )


def test_late_payment_labels_and_default_probability_without_history(spark):
    def build_invoice(invoice_id, due_date, balance, updated_at, amount=10):
        terms = {
            "id": invoice_id,
            "amount": amount,
            "dueDate": due_date and f"2024-{due_date}",
        }
        return raw(
            "invoices",
            terms | {"openBalance": balance, "lastUpdatedAt": f"2024-{updated_at}"},
        )

    rows = [
        build_invoice("in time", "06-10", 0, "06-10T23:59:59Z"),
        build_invoice("in time", "06-10", 5, "06-20"),
        build_invoice("late", "06-10", 0, "06-11"),
        build_invoice("not due", "06-30", 0, "06-11"),
        build_invoice("credit", "06-10", 0, "06-11", amount=-10),
        build_invoice("undated", None, 0, "06-11"),
    ]
    invoices_df = versions(frame(spark, "bronze_events", rows), INVOICES)
    assert collect_sorted_rows(
        predict_late_payment_risk(invoices_df, CUTOFF.date(), date(2024, 6, 30))
    ) == [
        ("in time", False, 0.5),
        ("late", True, 0.5),
        ("not due", None, 0.5),
    ]


def test_fit_warns_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(effects, "MAX_ITERATIONS", 1)
    row_id = F.col("id")
    features = {"kind": (row_id % 7).cast("string"), "size": F.sqrt(row_id)}
    label = row_id % 7 + row_id % 3 > 4
    with pytest.warns(effects.NotConverged):
        effects.predict_probability(spark.range(300), features, label, row_id < 250)
