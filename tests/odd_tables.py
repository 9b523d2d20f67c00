"""Small synthetic landed tables covering edge cases: ties, nulls, boundary timestamps and malformed JSON."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from stopboard.sources import landed

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

HUB_SITE_ID = 7
_SITES = [HUB_SITE_ID] * 6 + [-3, 0, 1, 2, 3, 4, 5, 6, 8, 9, 50, 2**40]
_MODES = ["BUS", "BUS", "METRO", "TRAM", "SHIP", "bus", " BUS ", "", None]
_STATES = ["EXPECTED"] * 5 + ["CANCELLED", "CANCELLED", "ATSTOP", "Cancelled", "", None]
# Sessions span midnight and New York's spring DST gap, and two start exactly a week apart.
_SESSION_STARTS = [
    datetime(2025, 3, 2, 1, 30),
    datetime(2025, 3, 5, 23, 15),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 10, 8),
]
_MESSAGES = [
    "Signal fault",
    " signal\tFAULT\n",
    "Förseningar",
    "Förseningar",
    'Say "hi" 🚲',
    "",
    " ",
    None,
]

_INVALID_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    "7",
    '"text"',
    "{bad",
    "{'a': 1}",
    '{"a": 1} x',
    '{"a": 1}]',
    "{}{}",
    '{"a": 01}',
    "<html>",
]
_BAD_ENVELOPES = [
    '{"departures": null}',
    '{"departures": 0}',
    '{"departures": "[]"}',
    '{"departures": {"a": 1}}',
    '[{"departures": []}]',
]
_EMPTY_ENVELOPES = [
    "{}",
    '{"departures": { }}',
    '{"departures": ""}',
    ' {"departures" : [ ]}\n',
    '{"Departures": [{"a": 1}]}',
]
_INVALID_TIMESTAMPS = [
    "2025-02-30T08:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09",
    "12:05",
    "2025-03-09T08:00:00Z",
    "2025-03-09T08:00:00\n",
    5,
    None,
]


def write(output_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write all landed tables to `output_dir`. Omitted tables are empty, and omitted columns are null."""
    for table_name, ddl in landed.TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[sql_type])
                for column, sql_type in map(str.split, ddl.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(table_name, []), schema),
            landed.path(output_dir, table_name),
        )
    return output_dir


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_generate_history_tables(rng),
        **_generate_fetch_tables(rng),
        "departure_records": _generate_departure_records(rng),
        "transit_sites": _generate_sites(rng),
    }


def _generate_jitter(rng: random.Random) -> timedelta:
    return timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 500_000]))


def _generate_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(_SESSION_STARTS)
        + timedelta(minutes=5 * rng.randrange(20))
        + _generate_jitter(rng)
    )


def _generate_history_tables(rng: random.Random) -> dict[str, list[dict]]:
    raw_rows = []
    for journey in range(150):
        timestamp, line_id, mode = (
            _generate_timestamp(rng),
            rng.randrange(4),
            rng.choice(_MODES),
        )
        extra_delay_s = 0
        if journey < 6:
            # Inject a delay anomaly for one line within a single hour.
            timestamp, line_id, extra_delay_s = (
                _SESSION_STARTS[0] + timedelta(hours=5),
                1,
                3000,
            )
        site_ids = (
            [rng.choice(_SITES) for _ in range(rng.randint(1, 6))]
            if journey % 10
            else [HUB_SITE_ID, 20 + journey % 3, 30 + journey % 3]
        )
        for stop_index, site_id in enumerate(site_ids if journey % 37 else [40, 41]):
            timestamp += timedelta(minutes=rng.choice([0, 1, 2, 2, 13]))
            for _ in range(rng.randint(1, 5)):
                observed_at = timestamp.replace(
                    minute=timestamp.minute // 5 * 5, second=0, microsecond=0
                ) - timedelta(minutes=5 * rng.randrange(4))
                delay_s = extra_delay_s + rng.choice(
                    [0, 0, 0, 60, 61, 180, 181, 181, 300, 301, -30] * 3
                    + [21600, -86400]
                )
                row = {
                    "departure_id": journey * 3 + stop_index % 3,
                    "scheduled": timestamp,
                    "expected": timestamp
                    + timedelta(seconds=delay_s)
                    + _generate_jitter(rng),
                    "state": rng.choice(_STATES),
                    "direction_code": 1 + journey % 2,
                    "destination": rng.choice(["Södra", "Norra"]),
                    **rng.choice(
                        [
                            {"platform": 1},
                            {"platform": 1},
                            {"platform__as_string": "1"},
                            {"platform__as_string": "1X"},
                        ]
                    ),
                    "journey__id": journey % 140,
                    "journey__crowding": rng.choice(["LOW", "FULL"]),
                    "line__id": line_id,
                    "line__designation": rng.choice(["4", "4X"]),
                    "line__transport_mode": mode,
                }
                row = (
                    {name: value for name, value in row.items() if rng.random() > 0.04}
                    if rng.random() > 0.01
                    else {}
                )
                load_id = f"{observed_at:%d%H%M}.{rng.randrange(2)}"
                raw_rows.append(
                    {
                        **row,
                        "_row_id": f"{rng.getrandbits(48):x}",
                        "_load_id": load_id,
                        "_site_id": site_id,
                        "_ingested_at": observed_at + _generate_jitter(rng),
                    }
                )

    notices = [
        {
            "_row_id": f"{row['_row_id']}n{index}",
            "_parent_id": row["_row_id"] if rng.random() > 0.05 else "gone",
            "_list_idx": index,
            "_load_id": row["_load_id"] if rng.random() > 0.05 else "stopped",
            "level": rng.choice([1, 3, 7, None]),
            "message": rng.choice(_MESSAGES),
        }
        for row in raw_rows
        for index in range(rng.choice([0, 0, 0, 1, 3]))
    ]
    ingested_at_by_load = {row["_load_id"]: row["_ingested_at"] for row in raw_rows}
    ledger = [
        {
            "load_id": load_id,
            "dataset": "staging",
            "finished_at": timestamp
            + timedelta(hours=rng.choice([0, 0, 0, 0, 30, 100])),
        }
        for load_id, timestamp in [
            *ingested_at_by_load.items(),
            ("no rows", _SESSION_STARTS[0]),
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]
    return {
        "departures_raw": raw_rows,
        "departures_raw__notices": notices,
        "load_ledger": ledger,
    }


def _generate_record(rng: random.Random) -> dict:
    def generate_time_value() -> object:
        return (
            _generate_timestamp(rng).isoformat()
            if rng.random() > 0.1
            else rng.choice(_INVALID_TIMESTAMPS)
        )

    record = {
        "departureId": rng.choice([*range(12), "3", 3.0, True, 2**63 - 1, 2**63, None]),
        "scheduled": generate_time_value(),
        "expected": generate_time_value(),
        "state": rng.choice([*_STATES, 1]),
        "platform": rng.choice(
            [1, 2, 3, "4X", "12", 1.5, 2.0, 1e30, True, None, [1], {"track": 1}]
        ),
        "line": rng.choice(
            [
                {"id": 4, "designation": "4X", "transportMode": "BUS"},
                {"id": "4", "designation": 4},
                {},
                "4",
                None,
            ]
        ),
        "notices": rng.choice(
            [
                [],
                None,
                "none",
                [{"level": 1, "message": 'a "2.0", \\'}],
                [{"level": "high"}, {}, None, 3],
            ]
        ),
        "_site_id": rng.choice([1, "x"]),
    }
    return (
        {key: value for key, value in record.items() if rng.random() > 0.12}
        if rng.random() > 0.03
        else {}
    )


def _serialize_json(rng: random.Random, document: object) -> str:
    return json.dumps(
        document, indent=rng.choice([None, None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _generate_fetch_tables(rng: random.Random) -> dict[str, list[dict]]:
    requests, responses, last_body = [], [], {}
    for load_index in range(70):
        requested_at = _generate_timestamp(rng)
        inject_faults = load_index % 3 == 0
        for _ in range(rng.randint(1, 7)):
            site_id = rng.choice(_SITES)
            fault_type = rng.randrange(9) if inject_faults else None
            request = {
                "request_id": 65_400 + len(requests),
                "load_id": f"0{load_index}.10",
                "site_id": site_id,
            }
            requests.append(
                {
                    **request,
                    "site_id": None if fault_type == 0 else site_id,
                    "requested_at": requested_at,
                }
            )
            board_json = _serialize_json(
                rng,
                {
                    "departures": [
                        _generate_record(rng) for _ in range(rng.randrange(5))
                    ],
                    "stopNotices": [],
                },
            )
            last_body[site_id] = rng.choice(
                [
                    board_json,
                    board_json,
                    last_body.get(site_id, board_json),
                    last_body.get(site_id, board_json),
                    rng.choice(_EMPTY_ENVELOPES),
                ]
            )
            body = {
                2: rng.choice([*_INVALID_PAYLOADS, None]),
                3: rng.choice(_BAD_ENVELOPES),
                4: _serialize_json(
                    rng,
                    {
                        "departures": [
                            _generate_record(rng),
                            rng.choice([None, 1, [], "{}"]),
                        ]
                    },
                ),
            }.get(fault_type, last_body[site_id])
            status = {5: None, 6: rng.choice([400, 599])}.get(
                fault_type, rng.choice([200, 200, 399, 600])
            )
            fetched_at = (
                requested_at
                + timedelta(seconds=rng.choice([0, 0, 60]))
                + _generate_jitter(rng)
            )
            n_responses = 0 if fault_type in (0, 1) else rng.choice([1, 1, 1, 2])
            responses += [
                {**request, "status": status, "body": body, "fetched_at": fetched_at}
            ] * n_responses
    frozen_response = {
        "load_id": "frozen",
        "site_id": 99,
        "status": 200,
        "body": '{"departures": [{}]}',
    }
    responses += [
        {
            **frozen_response,
            "request_id": i,
            "fetched_at": _SESSION_STARTS[1] + timedelta(minutes=40 * i),
        }
        for i in range(4)
    ]
    return {"site_requests": requests, "site_responses": responses}


def _generate_departure_records(rng: random.Random) -> list[dict]:
    extra_fields = [
        {"State": "shouted"},
        {"stopCode": "0042", "stop_code": None},
        {"stop_code": "n/a"},
        {
            "gate no.": 3,
            "fare.zone": "A",
            "spårläge": "bakre",
            'it\'s "${x}" `\\': 1,
            "🚲": False,
        },
        {"gate no.": 2.5},
        {"updatedAt": "2025-03-09T02:30:00.25+01:00", "serviceDate": "2025-03-09"},
        {"updatedAt": "2024-02-29T23:59:59Z", "boardingAt": "2025-03-09T02:30:00"},
        {
            "vehicle": {
                "lowFloor": True,
                "loadFactor": 1,
                "maker": {"modelName": "A"},
                "cars": [{"carNo": 1, "doors": [1, 2]}, {"doors": []}],
            }
        },
        {
            "vehicle": {
                "lowFloor": "yes",
                "loadFactor": 0.5,
                "cars": [[{"carNo": 2}], None],
            },
            "Vehicle": {"Cars": [5]},
        },
        {"via": ["a", 7, None, {"value": "b"}], "shape": [[1, 2.5], [], [[3]]]},
        {
            "journey": {"id": 5, "traceNo": 10**25},
            "remark": None,
            "tags": [],
            "extras": {},
        },
        {
            "journey": {"id": -(2**63), "traceNo": 1},
            "a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": [{"i": [1]}]}}}}}}},
        },
    ]
    rows = []
    for record_id in range(400):
        day = rng.randrange(len(_SESSION_STARTS))
        candidate_fields = [
            fields for index, fields in enumerate(extra_fields) if (index + day) % 3
        ]
        record = {
            **_generate_record(rng),
            "_ingested_at": _generate_timestamp(rng).isoformat(),
            **rng.choice(candidate_fields),
        }
        payload = (
            _serialize_json(rng, record)
            if rng.random() > 0.1
            else rng.choice([*_INVALID_PAYLOADS, "{}"])
        )
        rows.append(
            {
                "record_id": record_id,
                "load_id": f"00{day}",
                "extracted_at": _SESSION_STARTS[day],
                "payload": payload,
            }
        )
    return [
        *rows,
        {
            "record_id": 400,
            "load_id": "009",
            "extracted_at": datetime(2025, 3, 7),
            "payload": "{}",
        },
    ]


def _generate_sites(rng: random.Random) -> list[dict]:
    coordinates = [
        (59.3 + rng.random() * 0.03, 18.0 + rng.random() * 0.06) for _ in range(110)
    ]
    coordinates += [(59.3, 18.0)] * 5 + [
        (0.0, 180.0),
        (0.0, -179.999),
        (90.0, 0.0),
        (89.999, 120.0),
        (91.0, 0.0),
        (0.0, 181.0),
        (None, 1.0),
    ]
    names = [" Södra \t torget ", "SÖDRA", "", " ", None]
    return [
        {
            "site_id": site_id,
            "site_name": rng.choice(names),
            "area_name": rng.choice(["North", "South", None]),
            "lat": lat,
            "lon": lon,
        }
        for site_id, (lat, lon) in enumerate(coordinates, 2)
    ]
