"""Parse the raw bronze log into typed rows.

JSON parsing dominates the cost of nearly every job, so each record is parsed once, and only for
the requested columns.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.entities import Entity, Field
from haulkpi.functions import documents as doc
from haulkpi.functions.parsing import parse_date, parse_double, parse_timestamp
from haulkpi.operators.relational import (
    optimizer_barrier,
    greatest_per_key,
    join_dimension,
    split_by_key_bitmap,
    union_all,
)

# Sort columns that order the versions of a record from oldest to newest.
VERSION_ORDER = ("updated_at", "pulled_at", "record_json")

# Below this log size, shuffling the raw JSON is cheaper than the extra stages needed to avoid it.
SMALL_LOG_SETTING = "spark.haulkpi.smallLogBytes"
_SMALL_LOG_BYTES = 256 * 2**20

_BRONZE_COLUMNS = ("pulled_at", "record_json", "record_updated_at")
_NULL_TIME_SENTINEL = -(2**63)
_PARSERS = {"double": parse_double, "timestamp": parse_timestamp, "date": parse_date}


def parse_typed_rows(bronze: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Parse each of the entity's raw rows into ``columns`` (default: all), without a shuffle."""
    return _parse_bronze(bronze, entity, columns or entity.columns, keep=())


def versions(bronze: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Parse like ``parse_typed_rows``, adding the id, ``VERSION_ORDER`` and logged update time."""
    return _parse_bronze(
        bronze, entity, _versioned_column_names(entity, columns), keep=_BRONZE_COLUMNS
    )


def narrow_versions(bronze: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return ``versions`` compacted for shuffling, with each row's source row count in ``copies``.

    The raw JSON is null unless needed as a tiebreaker, when rows share an id and both timestamps
    but differ in the requested columns. Only those rows are reparsed. Small logs keep all raw JSON.
    """
    record_versions = versions(bronze, entity, *columns)
    single_copy = F.lit(1).cast("bigint").alias("copies")
    if _is_small_log(bronze):
        return record_versions.select("*", single_copy).drop("record_updated_at")
    version_keys = [entity.key, *VERSION_ORDER[:2]]
    value_columns = [
        name
        for name in dict.fromkeys(columns or entity.columns)
        if name not in version_keys
    ]
    value_struct = F.struct(*value_columns)
    tie_hashes = _tie_hashes(entity.key, *map(F.unix_micros, version_keys[1:]))
    version_groups = optimizer_barrier(
        record_versions.groupBy(version_keys).agg(
            F.max(value_struct).alias("values"),
            F.count("*").alias("copies"),
            F.when(F.min(value_struct) != F.max(value_struct), tie_hashes).alias("tie"),
        )
    )
    join_key = F.struct(*version_keys, "stamp").alias("place")
    tied_keys = version_groups.withColumn("stamp", F.explode("tie")).select(join_key)
    tie_candidates = _find_tie_candidates(
        bronze, entity, columns, version_groups
    ).select("*", join_key)
    tied_versions = join_dimension(tie_candidates, tied_keys, "place", "left_semi")
    return union_all(
        [
            version_groups.filter(F.isnull("tie")).select(
                *version_keys, "values.*", "copies"
            ),
            tied_versions.select(
                *version_keys, *value_columns, single_copy, "record_json"
            ),
        ]
    )


def get_latest_records(bronze: DataFrame, entity: Entity, *columns: str) -> DataFrame:
    """Return the id and requested columns of the latest version for each non-null id.

    The raw JSON is only needed as a tiebreaker, when an id's latest rows share both timestamps but
    differ in those columns. It is therefore excluded from the shuffle, and only tied rows are
    reparsed. Streams and small logs use a single aggregation that gives the same result.
    """
    key = entity.key
    value_columns = [
        name for name in dict.fromkeys(columns or entity.columns) if name != key
    ]
    keyed_versions = versions(bronze, entity, *columns).filter(F.isnotnull(key))
    if bronze.isStreaming or _is_small_log(bronze):
        return greatest_per_key(keyed_versions, [key], VERSION_ORDER, value_columns)

    latest = optimizer_barrier(
        _latest_by_timestamp(keyed_versions, key, value_columns), "values", "tie"
    )
    tie_candidates = _find_tie_candidates(bronze, entity, columns, latest)
    tiebreak_values = F.max_by(
        F.struct(*value_columns), F.struct(*VERSION_ORDER)
    ).alias("winner")

    resolved = latest.join(
        tie_candidates.groupBy(key).agg(tiebreak_values), key, "left"
    )
    latest_values = F.when(F.isnull("tie"), F.col("values")).otherwise(F.col("winner"))
    return resolved.select(key, F.inline(F.array(latest_values)))


def deduplicate_versions(
    record_versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Keep the latest ``versions`` row per id and update time, dropping rows missing either."""
    keys = [key, "updated_at"]
    return greatest_per_key(
        record_versions.dropna(subset=keys), keys, VERSION_ORDER, columns
    )


def parse_record(fields: Iterable[Field]) -> Column:
    """Parse the fields' paths in ``record_json`` as strings into a ``record`` column."""
    paths = [path for field in fields for path in field.paths]
    return doc.parse_record("record_json", paths).alias("record")


def record_id() -> Column:
    """Extract the top-level ``id`` of ``record_json`` as the string column ``record_id``."""
    parsed = doc.parse_string_fields("record_json", ["id"])["id"]
    return doc.preserve_number_text(parsed, "record_json", ["id"]).alias("record_id")


def extract_path_values(field: Field) -> list[Column]:
    """Return the string value at each of a field's paths in the parsed ``record``."""
    return [F.col(f"record.{path}") for path in field.paths]


@cache
def field_value(field: Field) -> Column:
    """Return a field's typed value from the parsed ``record``.

    Paths are coalesced before casting, so an unparseable value does not fall back to the next path.
    """
    defaults = [] if field.default is None else [F.lit(field.default)]
    raw_value = F.coalesce(*extract_path_values(field), *defaults)
    return _PARSERS[field.type](raw_value) if field.type in _PARSERS else raw_value


def _parse_bronze(
    bronze: DataFrame, entity: Entity, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    fields = entity.pick(columns)
    passthrough_columns = dict.fromkeys(["record_json", *keep])
    paths = [path for field in fields for path in field.paths]
    typed = (
        bronze.filter(F.col("entity") == entity.name)
        .select(
            doc.parse_with_sentinel("record_json", paths).alias("framed"),
            *passthrough_columns,
        )
        .select(doc.sole_object(F.col("framed")).alias("record"), *passthrough_columns)
        .select(*map(_typed_column, fields), *keep)
    )
    return optimizer_barrier(typed)


def _versioned_column_names(entity: Entity, columns: Sequence[str]) -> tuple[str, ...]:
    return entity.key, *(columns or entity.columns), "updated_at"


def _is_small_log(bronze: DataFrame) -> bool:
    estimated_bytes = bronze._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold_bytes = bronze.sparkSession.conf.get(
        SMALL_LOG_SETTING, str(_SMALL_LOG_BYTES)
    )
    return int(str(estimated_bytes)) < int(threshold_bytes)


@cache
def _typed_column(field: Field) -> Column:
    value = field_value(field)
    is_id = field.name.endswith("_id")
    return (
        doc.preserve_number_text(value, "record_json", field.paths) if is_id else value
    ).alias(field.name)


def _latest_by_timestamp(
    df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return each id's latest ``values`` by timestamp, setting ``tie`` if tied rows conflict."""
    timestamps = {
        name: F.coalesce(F.unix_micros(name), F.lit(_NULL_TIME_SENTINEL))
        for name in VERSION_ORDER[:2]
    }
    value_struct = F.struct(*value_columns).alias("own")
    latest_min = F.min(F.struct(*map(F.bitwise_not, timestamps.values()), value_struct))
    latest_max = F.max(
        F.struct(
            *(timestamp.alias(name) for name, timestamp in timestamps.items()),
            value_struct,
        )
    )
    tie_hashes = _tie_hashes(
        key,
        *(
            F.when(latest_max[name] != _NULL_TIME_SENTINEL, latest_max[name])
            for name in timestamps
        ),
    )
    tie = F.when(latest_min["own"] != latest_max["own"], tie_hashes)
    return df.groupBy(key).agg(latest_max["own"].alias("values"), tie.alias("tie"))


def _tie_hashes(key: str, updated_micros: Column, pulled_micros: Column) -> Column:
    """Build an aggregate of the hashes that ``_find_tie_candidates`` uses to look up tied rows.

    The result holds a hash of the id, plus a hash of the pull time with each possible
    ``record_updated_at``, which is normally either equal to ``updated_at`` or null.
    """
    update_times_consistent = F.bool_and(
        F.expr("record_updated_at IS NULL OR record_updated_at <=> updated_at")
    )
    timestamp_hashes = F.array(
        F.xxhash64(pulled_micros, updated_micros), F.xxhash64(pulled_micros)
    )
    timestamp_hashes = F.when(update_times_consistent, timestamp_hashes).otherwise(
        F.array(_wildcard_update_hash(pulled_micros))
    )
    return F.array_append(timestamp_hashes, F.xxhash64(key))


def _find_tie_candidates(
    bronze: DataFrame, entity: Entity, columns: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Return a superset of the versions in groups with a ``tie``, once per matching ``stamp`` hash.

    A single bitmap filters rows by timestamp before parsing and by id after parsing.
    """
    tie_hashes = groups.filter(F.isnotnull("tie")).select(F.explode_outer("tie"))
    pulled_micros, record_updated_micros = map(
        F.unix_micros, ["pulled_at", "record_updated_at"]
    )
    timestamp_hashes = F.array(
        F.xxhash64(pulled_micros, record_updated_micros),
        _wildcard_update_hash(pulled_micros),
    )
    timestamp_matches, _ = split_by_key_bitmap(
        bronze.withColumn("stamp", F.explode(timestamp_hashes)), ["stamp"], tie_hashes
    )
    parsed = _parse_bronze(
        timestamp_matches,
        entity,
        _versioned_column_names(entity, columns),
        keep=(*_BRONZE_COLUMNS, "stamp"),
    )
    return split_by_key_bitmap(parsed, [F.xxhash64(entity.key)], tie_hashes)[0]


def _wildcard_update_hash(pulled_micros: Column) -> Column:
    return F.xxhash64(pulled_micros, F.lit("any update time"))
