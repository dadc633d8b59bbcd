from datetime import timedelta
from itertools import pairwise

import pytest

from haulkpi.config import ConfigError
from haulkpi.operators.windows import assign_windows, plan_windows, upsert_checkpoints
from tests.builders import frame, collect_sorted_rows, utc

END = "01-03 12:00"


@pytest.mark.parametrize(
    ("start", "checkpoint", "edges"),
    [
        ("01-01", "01-03", ["01-01", "01-02", "01-03", END]),
        (None, "01-03", ["01-03", END]),
        (None, "01-01 12:00", ["01-01 12:00", "01-02 12:00", END]),
        (None, None, ["01-02 12:00", END]),
        (END, "01-01", []),
        (None, "02-01", []),
    ],
)
def test_windows_cover_range_contiguously(spark, start, checkpoint, edges):
    state_df = frame(spark, "sync_state", [("tickets", checkpoint and utc(checkpoint))])
    windows_df = plan_windows(
        state_df.select("entity"), state_df, utc(END), start and utc(start)
    )
    assert collect_sorted_rows(windows_df, "window_start", "window_end") == list(
        pairwise(map(utc, edges))
    )


def test_rejects_zero_window_width(spark):
    state_df = frame(spark, "sync_state", [("tickets", None)])
    with pytest.raises(ConfigError, match="longer than zero"):
        plan_windows(state_df, state_df, utc(END), width=timedelta(0))


def test_record_on_shared_boundary_is_assigned_to_both_windows(spark):
    times = ["01-01", "01-02", "01-02 00:00:00.000001", END, f"{END}:01", None]
    records_df = frame(
        spark, "time timestamp", [(time and utc(time),) for time in times]
    )
    windowed_df = assign_windows(records_df, "time", utc("01-01"), utc(END))
    assert collect_sorted_rows(windowed_df, "time", "window_end") == [
        (utc("01-01"), utc("01-02")),
        (utc("01-02"), utc("01-02")),
        (utc("01-02"), utc("01-03")),
        (utc("01-02 00:00:00.000001"), utc("01-03")),
        (utc(END), utc(END)),
    ]
    assert assign_windows(records_df, "time", utc(END), utc(END)).isEmpty()


@pytest.mark.parametrize(
    ("forward_only", "expected"), [(False, "03-02"), (True, "06-01")]
)
def test_backfill_rewinds_checkpoint_unless_forward_only(spark, forward_only, expected):
    state_df = frame(spark, "sync_state", [("old", None), ("tickets", utc("06-01"))])
    window_ends = [
        ("tickets", utc("03-01")),
        ("tickets", utc("03-02")),
        ("new", utc("03-01")),
    ]
    ingested_df = frame(spark, "entity string, window_end timestamp", window_ends)
    checkpoints = dict(
        collect_sorted_rows(upsert_checkpoints(state_df, ingested_df, forward_only))
    )
    assert checkpoints == {"new": utc("03-01"), "old": None, "tickets": utc(expected)}
