"""Tenant configuration: feeds, API pagination, alert thresholds and directories."""

import tomllib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from haulkpi.entities import ENTITIES


class ConfigError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class QueryVariableNames:
    """Names of the four variables in a feed's GraphQL query."""

    page_size: str = "first"
    cursor: str = "after"
    window_start: str = "updatedAfter"
    window_end: str = "updatedBefore"


@dataclass(frozen=True)
class FeedConfig:
    """Feed configuration for one API entity.

    Paths use dot notation, and ``updated_at_field`` is relative to a record. ``query`` is the
    GraphQL query sent to the live API. If omitted, it is generated from the paths and the entity's
    fields.
    """

    entity: str
    root_path: str
    page_info_path: str
    updated_at_field: str = "lastUpdatedAt"
    query: str | None = None
    variables: QueryVariableNames = QueryVariableNames()


@dataclass(frozen=True)
class PaginationConfig:
    """Limits on records per page, pages per cursor chain and attempts per request."""

    page_size: int = 500
    max_pages: int = 2000
    attempts: int = 4

    def __post_init__(self) -> None:
        if min(self.page_size, self.max_pages, self.attempts) < 1:
            raise ConfigError(f"paging limits must be at least 1: {self}")


@dataclass(frozen=True)
class ApiConfig:
    """Endpoint, timeout, retry backoff and concurrency settings for the live API.

    ``key_variable`` names the environment variable that holds the bearer token.
    ``connections`` caps the number of concurrent requests. Each window is split into ``shards``
    independently paginated time ranges, so that a high-volume window is not handled by one task.
    If ``keep_responses`` is set, every response is stored in the ``api_pages`` table.
    """

    endpoint: str
    key_variable: str = "HAULKPI_API_KEY"
    timeout_seconds: float = 45
    first_wait_seconds: float = 1
    longest_wait_seconds: float = 8
    connections: int = 8
    shards: int = 4
    keep_responses: bool = False

    def __post_init__(self) -> None:
        if min(self.connections, self.shards) < 1:
            raise ConfigError("connections and shards must be at least 1")


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds above which the four alert rules fire."""

    yard_minutes: float = 75
    load_variance_pct: float = 5.0
    delivery_minutes: float = 30
    overdue_amount: float = 10000.0


@dataclass(frozen=True)
class Settings:
    """Job settings for one tenant. Directories may be any Hadoop path.

    ``base_dir`` holds the warehouse's initial tables. A backfill sets the checkpoint to its end
    time, even if that moves it backwards, unless ``forward_only`` is set. ``keep_current`` lists
    the entities whose models include a current-state table with one row per record.
    """

    warehouse_dir: str
    output_dir: str
    shared_dir: str | None = None
    base_dir: str | None = None
    tenant: str = "sample-tenant"
    feeds: tuple[FeedConfig, ...] = ()
    window_hours: float = 24
    forward_only: bool = False
    keep_current: Sequence[str] = ()
    paging: PaginationConfig = PaginationConfig()
    thresholds: AlertThresholds = AlertThresholds()
    api: ApiConfig | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.keep_current).difference(
            entity.name for entity in ENTITIES
        ):
            raise ConfigError(
                f"keep_current names no model: {', '.join(sorted(unknown))}"
            )

    @property
    def window(self) -> timedelta:
        return timedelta(hours=self.window_hours)


def select_feeds(
    feeds: Sequence[FeedConfig], entities: Iterable[str] | None
) -> tuple[FeedConfig, ...]:
    """Return the feeds for the given entities, or all feeds if none are specified."""
    requested = set(entities or ())
    unknown = requested.difference(feed.entity for feed in feeds)
    if unknown:
        raise ConfigError(f"no feed is configured for: {', '.join(sorted(unknown))}")
    return tuple(feed for feed in feeds if not requested or feed.entity in requested)


def load_settings(path: str) -> Settings:
    """Read settings from a TOML file. A feed's ``query_file`` is relative to that file."""
    file = Path(path)
    try:
        config = tomllib.loads(file.read_text(encoding="utf-8"))
        for name, section_cls in (
            ("paging", PaginationConfig),
            ("thresholds", AlertThresholds),
            ("api", ApiConfig),
        ):
            if name in config:
                config[name] = section_cls(**config[name])
        feeds = config.pop("feeds", {})
        return Settings(
            feeds=tuple(_load_feed(name, feeds[name], file.parent) for name in feeds),
            **config,
        )
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot use the settings in {path}: {error}") from error


def _load_feed(entity: str, config: dict, config_dir: Path) -> FeedConfig:
    if "query_file" in config:
        config["query"] = (config_dir / config.pop("query_file")).read_text(
            encoding="utf-8"
        )
    return FeedConfig(
        entity, variables=QueryVariableNames(**config.pop("variables", {})), **config
    )
