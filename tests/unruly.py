"""Generate random input tables for fuzz testing, with far dirtier data than production.

IDs are drawn from small pools and timestamps from a coarse grid, so duplicates, ties and boundary
cases are common. Strings and JSON are deliberately corrupted.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from haulkpi.entities import ENTITIES, Entity, Field
from tests.builders import FEEDS, feed_rows, page, response, utc

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a ",
    "A",
    'x,"y"',
    "é\n😀",
    "￮",
    "back\\slash",
    "c\r\nd",
    "Unknown",
    7,
]
UNPARSEABLE_VALUES = [
    "",
    "n/a",
    "12d",
    "1,5",
    "1e999",
    "NaN",
    "2024-03",
    "10:30:00",
    "2024-02-30",
    True,
]
DAYS = [
    "01-01",
    "01-31",
    "03-04",
    "03-05",
    "03-06",
    "03-12",
    "04-01",
    "05-31",
    "06-11",
    "06-30",
]
ID_POOL_SIZES = {
    "ticket_id": 150,
    "dispatch_event_id": 500,
    "pay_item_id": 200,
    "invoice_id": 60,
}
CATEGORICAL_VALUES = {
    "event_type": ["POD", "POD", "POD", "ASSIGNED", "GPS_PING", "pod"],
    "unit_of_measure": ["ton", " TON ", "Yard", "É"],
}
MALFORMED_BODIES = [
    None,
    "<html>",
    "[]",
    '{"data":{"feed":',
    page([{"id": 1}]) + "}",
    '{"data":null}',
    '{"Data":{}}',
    '{"data":{"feed":{"nodes":"[]","pageInfo":{}}}}',
    '{"data":{"feed":{"nodes":[],"pageInfo":[]}}}',
    '{"data":{"feed":{"nodes":[],"pageInfo":null}}}',
    page([{"id": 1}], errors="down"),
]


def generate_fuzz_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    bronze = [
        _random_raw_row(rng, rng.choices(ENTITIES, (6, 1, 7, 1, 3, 3))[0])
        for _ in range(2000)
    ]
    checkpoints = [
        (feed.entity, utc("07-01")) for feed in FEEDS if feed.entity != "orders"
    ]
    alert_details = ["", "x", "a b=1", "a b=2", "a ", " a", "a\nb c"]
    return {
        "bronze_events": bronze + rng.choices(bronze, k=200),
        "api_pages": [
            row for feed in FEEDS for row in _random_responses(rng, feed.entity)
        ]
        + [response(page([{"id": 1}]), entity="Tickets")],
        "entity_feeds": feed_rows(),
        "sync_state": [*checkpoints, ("orders", None), ("retired", utc("02-01"))],
        "schema_snapshots": [
            _random_snapshot(rng, snapshot_id) for snapshot_id in range(30)
        ],
        "alert_events": [
            (
                rng.choice(["yard_congestion", "other"]),
                "high",
                rng.choice(alert_details),
                utc(day),
            )
            for day in rng.choices(DAYS[:3], k=40)
        ],
        "unit_factors": [
            (
                index,
                f"product_id-{index % 5}",
                rng.choice([None, *CATEGORICAL_VALUES["unit_of_measure"]]),
                factor,
            )
            for index, factor in enumerate(
                rng.choices(
                    [1.0, 1.5, 0.5, 0.0, -1.0, None, float("inf"), float("nan")], k=60
                )
            )
        ],
    }


def _random_raw_row(rng: random.Random, entity: Entity) -> tuple:
    start = utc(rng.choice(DAYS)) + timedelta(hours=rng.choice([0, 12]))
    end = start + timedelta(hours=rng.choice([-1, 0, 6, 24, 24, 72]))
    entity_name = (
        entity.name if rng.random() < 0.995 else rng.choice(["Tickets", "retired"])
    )
    updated_at = rng.choice(
        [None, start, end, _random_timestamp(rng, start), utc("07-10 06:00")]
    )
    record_json = json.dumps(_random_record(rng, entity), separators=(",", ":"))
    return entity_name, utc(rng.choice(DAYS)), start, end, record_json, updated_at


def _random_timestamp(rng: random.Random, base_time: datetime) -> datetime:
    seconds = rng.choice([0, 0, 0, 0.000001, 59.5])
    return base_time + timedelta(minutes=30 * rng.randint(-3, 10), seconds=seconds)


def _random_record(rng: random.Random, entity: Entity):
    if rng.random() < 0.02:
        return rng.choice([None, {}, [], "text", 5, [{"id": "listed"}]])
    record, day = {}, utc(rng.choice(DAYS))
    for field in entity.fields:
        for path, probability in zip(field.paths, (0.8, 0.5)):
            if rng.random() < probability:
                key, _, nested_key = path.partition(".")
                value = _random_value(rng, field, day)
                record[key] = (
                    {nested_key: value} if nested_key and rng.random() < 0.9 else value
                )
    if rng.random() < 0.01:
        record[rng.choice(["note", "Note", ""])] = None
    return record


def _random_value(rng: random.Random, field: Field, day: datetime):
    if rng.random() < 0.05:
        return None
    if rng.random() < 0.05:
        return rng.choice(
            EDGE_CASE_STRINGS if field.type == "string" else UNPARSEABLE_VALUES
        )
    if field.type == "string":
        pooled_value = f"{field.name}-{rng.randrange(ID_POOL_SIZES.get(field.name, 5))}"
        return rng.choice(CATEGORICAL_VALUES.get(field.name, [pooled_value]))
    if field.name in ("latitude", "longitude"):
        return rng.choice([-4, -3, -1, 0, 0.5, 2, 5, 6, 100000]) / 512
    if field.type == "double":
        number = rng.choice([0, -4, 16, 16.5, 17, 32, 2048.125])
        return rng.choice([number, number, f" {number} ", f"{number}e0"])
    timestamp = _random_timestamp(rng, day)
    return rng.choice(
        [
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.astimezone(timezone(timedelta(hours=-6))).isoformat(),
            f" {timestamp.replace(tzinfo=None)} ",
            str(timestamp.date()),
        ]
    )


def _random_responses(rng: random.Random, entity_name: str):
    (entity,) = (entity for entity in ENTITIES if entity.name == entity_name)
    march_boundaries = [utc(f"03-{day:02}") for day in range(4, 12)]
    july_boundaries = [
        *(utc(f"07-{day:02}") for day in range(1, 11)),
        utc("07-10 06:00"),
    ]
    for start, end in [
        *pairwise(march_boundaries),
        *pairwise(july_boundaries),
        (utc("07-09 06:00"), july_boundaries[-1]),
    ]:
        for shard in range(rng.choices([0, 1, 2], (1, 40, 10))[0]):
            for row in _random_cursor_chain(rng, entity):
                yield row | {
                    "window_start": start,
                    "window_end": end,
                    "shard_id": shard,
                }


def _random_cursor_chain(rng: random.Random, entity: Entity):
    cursors = [None, *rng.sample(["", "a", "b", ">", "null"], rng.randrange(4))]
    final_cursor = rng.choices([None, "lost", cursors[-1]], (60, 1, 1))[0]
    for cursor, next_cursor in [*pairwise([*cursors, final_cursor]), ("stray", None)]:
        for attempt in rng.choices(range(1, 6), k=rng.choice([1, 2, 2, 2, 6])):
            records = [_random_record(rng, entity) for _ in range(rng.randrange(3))]
            body = page(
                records, next_cursor, errors=rng.choice([None, [], {}, "", 0, False])
            )
            if rng.random() < 0.01:
                body = rng.choice(MALFORMED_BODIES)
            status = rng.choices([200, 299, 300, None], (90, 5, 1, 1))[0]
            fetched_at = utc(rng.choice(["07-02", "07-10"]))
            yield response(body, cursor, attempt, status, entity.name) | {
                "fetched_at": fetched_at
            }


def _random_snapshot(rng: random.Random, snapshot_id: int) -> tuple:
    def random_name():
        return rng.choice(["A", "B", "C", "a", "é", "😀", "￮", "", None, 5])

    def random_type():
        fields = [
            rng.choice([{"name": random_name()}] * 9 + [None])
            for _ in range(rng.randrange(5))
        ]
        type_definition = {
            "name": random_name(),
            "fields": rng.choice([fields] * 6 + [None, "[]", {}]),
        }
        return rng.choice([type_definition] * 9 + [None])

    types = rng.choice([[random_type() for _ in range(rng.randrange(12))]] * 9 + [None])
    well_formed_body = json.dumps({"data": {"__schema": {"types": types}}})
    invalid_bodies = ['{"data":{"__schema":[]}}', *MALFORMED_BODIES]
    body = well_formed_body if rng.random() < 0.8 else rng.choice(invalid_bodies)
    return (
        snapshot_id,
        rng.choice([None, 0, 99, *range(30)]),
        "test",
        utc("03-01"),
        body,
    )
