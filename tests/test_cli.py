import json
import urllib.request
from io import BytesIO
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulkpi.catalog import MARTS, MODEL_TABLES
from haulkpi.cli import main
from haulkpi.config import (
    ApiConfig,
    ConfigError,
    PaginationConfig,
    AlertThresholds,
    load_settings,
)
from haulkpi.entities import ENTITIES
from haulkpi.operators.alerts import RULES
from tests.builders import page, raw, response, utc, write_tables

FEED_CONFIG = """
[feeds.tickets]
root_path = "data.feed.nodes"
page_info_path = "data.feed.pageInfo"
"""

SLOW_LOAD_TICKET = {
    "id": "t1",
    "locationId": "L1",
    "checkInTimestamp": "2024-03-01T08:00:00Z",
    "loadedTimestamp": "2024-03-01T09:00:00Z",
}


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a function that runs the CLI at a March 2024 time and returns (exit code, output)."""
    config_path = tmp_path / "tenant.toml"
    config_path.write_text(
        f'warehouse_dir = "{tmp_path}/warehouse"\noutput_dir = "{tmp_path}/output"\n'
        f'thresholds.yard_minutes = 50\napi.endpoint = "https://api.invalid/"\n{FEED_CONFIG}'
    )

    def run(run_at: str, command_line: str):
        exit_code = main(
            [
                "--config",
                str(config_path),
                "--run-at",
                f"2024-03-{run_at}",
                *command_line.split(),
            ]
        )
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out) if captured.out else captured.err

    return run


def test_daily_pipeline_runs_end_to_end_and_step_by_step(command, tmp_path):
    recorded_dir = write_tables(
        tmp_path / "recorded", api_pages=[response(page([SLOW_LOAD_TICKET]))]
    )
    exit_code, summary = command("02", f"daily --recorded {recorded_dir}")
    assert (exit_code, summary["sync"]) == (0, {"tickets": 1})
    assert (
        summary["report"]["gold_plant_ops_daily"]
        == summary["alerts"]["yard_congestion"]
        == 1
    )
    notification = json.loads(
        (tmp_path / "output/outbox/reports_20240302_000000.json").read_text()
    )
    assert all(Path(report_dir).is_dir() for report_dir in notification["files"])

    exit_code, summary = command(
        "03", f"sync --start 2024-03-01 --recorded {recorded_dir}"
    )
    assert (exit_code, summary["stops"][0]["reason"]) == (1, "no_response")
    assert command("03", "model")[1]["silver_tickets"] == 2
    assert "/20240302_000000_2/" in command("02", "report")[1]["gold_dispatch_daily"]
    (alert,) = command("02", "alerts")[1]["alerts"]
    assert alert["details"] == "2024-03-01 location=L1 avg_time_in_yard=60.0m"
    assert command("03", "query congestion_streaks")[1]["rows"] == 0
    assert (
        command("03", "query congestion_streaks --set threshold_minutes=59")[1]["rows"]
        == 1
    )


def test_feed_check_rejects_incomplete_records_and_failures_are_logged(
    command, tmp_path
):
    recorded_dir = write_tables(
        tmp_path / "recorded", api_pages=[response(page([SLOW_LOAD_TICKET]))]
    )
    exit_code, summary = command("02", f"feed-check --recorded {recorded_dir}")
    assert (exit_code, summary["feeds"][0]["incomplete_records"]) == (1, 1)
    assert command("02", "utilization-alerts") == (0, {})
    assert not (tmp_path / "warehouse").exists()
    assert command("02", "integration-alerts") == (0, {"extraction_failure": 1})


def test_daily_run_without_records_reports_zero_counts(command, tmp_path):
    recorded_dir = write_tables(tmp_path / "recorded", api_pages=[response(page([]))])
    exit_code, summary = command("02", f"daily --recorded {recorded_dir}")
    assert (exit_code, summary["sync"]) == (0, {"tickets": 0})
    assert summary["model"] == dict.fromkeys(MODEL_TABLES, 0)
    assert summary["report"] == {mart.name: 0 for mart in MARTS}
    assert summary["alerts"] == {rule.name: 0 for rule in RULES}


def test_tables_are_loaded_inspected_and_compacted(command, tmp_path):
    ticket = raw("tickets", {"productId": "sand", "uom": "yard", "netWeight": 10})
    source_dir = write_tables(
        tmp_path / "old", bronze_events=[ticket], sync_state=[("a", utc("03-01"))]
    )
    factors_path = tmp_path / "factors.csv"
    factors_path.write_text(
        "factor_id,product_id,unit_of_measure,tons_per_unit\n1,sand,yard,1.5\n"
    )
    assert command("02", f"load unit_factors {factors_path}") == (0, {"rows": 1})
    for table in ("bronze_events", "bronze_events", "sync_state"):
        assert command("02", f"load {table} {source_dir}/{table}.parquet") == (
            0,
            {"rows": 1},
        )

    def query_column(query_name: str, column: str) -> list:
        return pq.read_table(command("02", f"query {query_name}")[1]["folder"])[
            column
        ].to_pylist()

    assert len(command("02", "compact bronze_events")[1]["obsolete"]) == 2
    assert query_column("standardize_units", "net_tons") == [15.0, 15.0]
    assert query_column("bronze_audit", "configured") == [True]
    _, status = command("02", "status")
    assert status["checkpoints"] == {"a": "2024-03-01T00:00:00Z"}
    assert (status["lagging"], status["writes"]["bronze_events"]) == (
        list(MODEL_TABLES),
        1,
    )


def test_stream_processes_available_data_and_stops(command, tmp_path):
    recorded_dir = write_tables(
        tmp_path / "recorded", api_pages=[response(page([SLOW_LOAD_TICKET]))]
    )
    assert command("02", f"stream ingest {recorded_dir}/api_*") == (
        0,
        {"last_batch": 0},
    )
    assert list(tmp_path.glob("warehouse/bronze_events/*/part=tickets/*.parquet"))


def test_schema_check_fails_when_field_is_removed(command, monkeypatch):
    fields = [{"name": "id"}, {"name": "net"}]

    class FakeResponse(BytesIO):
        status = 200

    def urlopen(request, timeout):
        types = [{"name": "Ticket", "fields": fields}]
        return FakeResponse(
            json.dumps({"data": {"__schema": {"types": types}}}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # Dummy API key, used only in this test.
    monkeypatch.setenv(ApiConfig.key_variable, "made-up")
    assert command("01", "schema-snapshot") == (0, {"ok": 1})
    assert command("02", "schema-check")[0] == 0
    fields.pop()
    exit_code, summary = command("03", "schema-check")
    assert exit_code == 1
    assert summary["first_issues"][0].endswith("Field removed: Ticket.net")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "sync --entity trucks --recorded {}/nowhere",
            "no feed is configured for: trucks",
        ),
        ("sync --recorded {}/nowhere", "Path does not exist"),
        ("recover 2024-03-11 2024-03-04 --recorded {}", "must start before it ends"),
        ("query lane_hours --set lanes=2", "lane_hours does not take: lanes"),
    ],
)
def test_invalid_arguments_exit_with_error_message(command, tmp_path, line, complaint):
    exit_code, message = command("02", line.format(write_tables(tmp_path)))
    assert exit_code == 2
    assert complaint in message


def test_example_settings_match_defaults():
    settings = load_settings(
        str(Path(__file__).parents[1] / "examples" / "tenant.toml")
    )
    assert (settings.paging, settings.thresholds) == (
        PaginationConfig(),
        AlertThresholds(),
    )
    assert settings.api == ApiConfig(settings.api.endpoint)
    assert [feed.entity for feed in settings.feeds] == [
        entity.name for entity in ENTITIES
    ]


def test_feed_supports_custom_query_file(tmp_path):
    (tmp_path / "own.graphql").write_text("{ own }")
    overrides = 'query_file = "own.graphql"\nvariables.cursor = "next"'
    (tmp_path / "t.toml").write_text(
        f'warehouse_dir = "w"\noutput_dir = "o"\n{FEED_CONFIG}{overrides}'
    )
    (feed,) = load_settings(str(tmp_path / "t.toml")).feeds
    assert (feed.query, feed.variables.cursor) == ("{ own }", "next")


@pytest.mark.parametrize("line", ["tenent = 'typo'", "paging.attempts = 0", "not toml"])
def test_invalid_settings_are_rejected(tmp_path, line):
    (tmp_path / "t.toml").write_text(f'warehouse_dir = "w"\noutput_dir = "o"\n{line}')
    with pytest.raises(ConfigError):
        load_settings(str(tmp_path / "t.toml"))
