"""Edge-case test data for a small radar network.

All data is synthetic, including the request texts and the deliberately malformed replies.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from polargrid.functions.readings import MOMENTS, NO_ECHO
from polargrid.sources.schemas import SCHEMAS

NAN, INF = math.nan, math.inf
BASE_DATE = datetime(2024, 11, 1)
RANGES = [2125.0 + 1250 * gate for gate in range(14)]
CALL_ERRORS = (None, None, "", None, "timed out")

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to a folder as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def key(station: str, time: datetime, suffix: str = "_V06") -> str:
    return f"{time:%Y/%m/%d}/{station}/{station}{time:%Y%m%d_%H%M%S}{suffix}"


def at_minute(minutes: float) -> datetime:
    return BASE_DATE + timedelta(minutes=minutes)


def make_edge_case_network() -> dict[str, list[dict]]:
    rng = random.Random(11)
    volumes = _volumes()
    sweeps, rays = _make_sweeps_and_rays(volumes, rng)
    stores, tiles = _make_stores_and_tiles(rng)
    return {
        "radar_sites": _make_sites(),
        "archive_objects": _make_archive_listing(volumes),
        "radar_volumes": volumes,
        "radar_sweeps": sweeps,
        "radar_rays": rays,
        "echo_labels": _make_echo_labels(rays, rng),
        "text_requests": _make_text_requests(),
        "model_calls": [
            row | {"error_text": CALL_ERRORS[row["request_id"] % 5]}
            for row in _make_text_requests()
        ],
        "batch_requests": _make_jobs(),
        "grid_stores": stores,
        "grid_tiles": tiles,
    }


def _make_sites() -> list[dict]:
    columns = (
        "station",
        "place",
        "is_common",
        "latitude",
        "longitude",
        "altitude",
        "instrument_type",
        "platform_type",
    )
    rows = [
        ("KAAA", "Alderton", True, 40.071, -96.113, 310, "radar", "fixed"),
        ("KBBB", "O'Birch \\ ${x}", True, 40.133, -95.987, 2480, "", None),
        ("KCCC", "", True, NAN, -96.093, None, "radar", ""),
        ("PDDD", "Nørdby", True, 39.021, -96.979, -700, "radar", "fixed"),
        ("KEEE", "Elmwick", False, 40.011, INF, 90, None, "fixed"),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _volumes() -> list[dict]:
    files = [
        ("KAAA", 1),
        ("KAAA", 1.5),
        ("KAAA", 725),
        ("KBBB", 3),
        ("KCCC", 9.9),
        ("PDDD", 0),
        ("KEEE", 8),
        ("KZZZ", 5),
    ]
    files += [
        ("KBBB", -1),
        ("KAAA", 1500),
        ("KBBB", 1503),
        ("KCCC", 360),
        ("KBBB", 730),
        ("KCCC", 731),
        ("KAAA", 200),
    ]
    times = [
        "2024-11-01T00:01:02Z",
        None,
        "",
        "2024-02-30T00:00:00Z",
        "2024-11-01T24:00:00Z",
        "2024-11-01T00:00:60Z",
    ]
    times += [
        "2024-11-01T00:01:02Z\n",
        "2024-11-01 00:01:02",
        "0000-01-01T00:00:00Z",
        "2024-03-10T02:30:00Z",
    ]
    return [
        {
            "volume_id": volume_id,
            "object_key": (
                key(station, at_minute(minutes))
                if volume_id != 15
                else "unlisted-upload"
            ),
            "station": station,
            "volume_ts": at_minute(minutes)
            + timedelta(microseconds=123456 * (volume_id == 2)),
            "volume_number": volume_id if volume_id % 4 else None,
            "time_coverage_start": times[volume_id % len(times)],
            "time_coverage_end": times[-volume_id % len(times)],
        }
        for volume_id, (station, minutes) in enumerate(files, start=1)
    ]


def _make_archive_listing(volumes: list[dict]) -> list[dict]:
    keys = [volume["object_key"] for volume in volumes[:-1]]
    keys += [
        key("KAAA", at_minute(1), suffix)
        for suffix in ("", "_", "_mdm", "_V06_MDM", "_V6", "_V07.gz", "_line\nbreak")
    ]
    keys += [
        key("KAAA", at_minute(minutes))
        for minutes in (16.5, 31.5 + 1 / 60, 360, 360 + 1 / 60, -3000, -43200, -46000)
    ]
    keys += [
        key("KAAA", datetime(2024, 3, 10, 2, 30)),
        key("KAAA", datetime(1969, 12, 31, 23, 59, 59)),
    ]
    keys += [
        key(f"K{letter}XX", at_minute(20 + n)) for n, letter in enumerate("ABCDEFGHIJ")
    ]
    keys += [
        key("kaaa", BASE_DATE),
        key("K9A1", BASE_DATE),
        key("KÄ😀A", BASE_DATE),
        key("1234", BASE_DATE),
        key("KAAA", BASE_DATE, ".gz"),
        key("KAAA", BASE_DATE, "\n"),
        key("KAAA", BASE_DATE, "_V06/more"),
        "2024/11/01/KAAA/KAAA20241101_240000_V06",
        "2024/11/01/KAAA/KAAA20241101_000060_V06",
        "2023/02/29/KAAA/KAAA20230229_000000_V06",
        "0000/01/01/KAAA/KAAA00000101_000000_V06",
        "2024/11/02/KAAA/KAAA20241101_000000_V06",
        "2024/11/01/KBBB/KAAA20241101_000000_V06",
        "2024/11/01/KQQQ/",
        "2024/11/01/KRRR",
        "2024/11/1/KAAA/KAAA20241101_000000_V06",
        "",
    ]
    rows = [
        (object_key, 500000 + 10 * (n != 3), at_minute(2000 + n))
        for n, object_key in enumerate(keys)
    ]
    rows += [
        rows[0],
        rows[0],
        (keys[1], 7, at_minute(9000)),
        (keys[1], 900000, at_minute(0)),
        (keys[4], 700000, rows[4][2]),
    ]
    return [
        dict(zip(("object_key", "size_bytes", "last_modified"), row)) for row in rows
    ]


def readings(
    rng: random.Random, moment: str, count: int, dirt: float = 0.3
) -> list[float | None]:
    low, high = {"dbzh": (-10, 60), "rhohv": (0.8, 1.002), "zdr": (-3, 5)}.get(
        moment, (-20, 20)
    )
    edge_values = [NO_ECHO] * 12 + [NAN, NAN, None, INF, -INF, 99.0]
    return [
        rng.choice(edge_values) if rng.random() < dirt else rng.uniform(low, high)
        for _ in range(count)
    ]


def _make_sweeps_and_rays(
    volumes: list[dict], rng: random.Random
) -> tuple[list[dict], list[dict]]:
    sweeps, rays = [], []

    def make_azimuths(count: int, span: float = 360) -> list[float]:
        return [(n + rng.random() / 2) * span / count for n in range(count)]

    def add_sweep(
        volume_id,
        group_idx,
        azimuths,
        ranges=RANGES,
        n_gates=14,
        moments=MOMENTS,
        dirt=0.3,
        **overrides,
    ) -> list[dict]:
        volume = volumes[min(volume_id, len(volumes)) - 1]
        sweep = {
            "sweep_id": len(sweeps) + 1,
            "volume_id": volume_id,
            "group_idx": group_idx,
            "range_m": ranges,
        }
        sweeps.append(
            sweep
            | {"group_name": f"sweep_{group_idx}", "sweep_number": group_idx}
            | overrides
        )
        start_ms = (volume["volume_ts"] - datetime(1970, 1, 1)).total_seconds() * 1000
        sweep_rays = [
            {
                "sweep_id": sweep["sweep_id"],
                "ray_idx": ray_idx,
                "station": volume["station"],
                "azimuth": azimuth,
                "elevation": 0.5 + 6 * group_idx,
                "time_ms": start_ms + 700.75 * (ray_idx // 2),
                "received_at": volume["volume_ts"]
                + timedelta(seconds=rng.choice([1, 600, 610, 9000])),
                **{moment: readings(rng, moment, n_gates, dirt) for moment in moments},
            }
            for ray_idx, azimuth in enumerate(azimuths)
        ]
        rays.extend(sweep_rays)
        return sweep_rays

    # A volume with an auxiliary group that has rays, followed by scans numbered out of order.
    add_sweep(1, 0, make_azimuths(6), group_name="radar_calibration", sweep_number=None)
    for group_idx, number in enumerate([10, 2, None, 1, 0, 3], start=1):
        add_sweep(
            1,
            group_idx,
            make_azimuths(16),
            dirt=0.3 * (group_idx % 2),
            group_name=f"sweep_{number}",
            sweep_number=number,
        )
    # Duplicate, missing and out-of-range azimuths; short, long, empty and null arrays; implausible timestamps.
    dirty_rays = add_sweep(
        2, 0, [*make_azimuths(20), 33.0, 33.0, None, NAN, INF, -47.5, 401.25]
    )
    dirty_rays[1] |= {
        "dbzh": dirty_rays[1]["dbzh"][:5],
        "rhohv": None,
        "time_ms": NAN,
        "elevation": NAN,
    }
    dirty_rays[2] |= dict.fromkeys(MOMENTS) | {"dbzh": [], "time_ms": -1.0}
    dirty_rays[3] |= dict.fromkeys(MOMENTS) | {
        "vradh": readings(rng, "vradh", 19),
        "time_ms": 5e12,
    }
    dirty_rays[4] |= {"ray_idx": -10, "time_ms": None, "elevation": None}
    dirty_rays[5] |= {"ray_idx": 2_000_000_000}
    # Missing, duplicate, unsorted, zero and negative ranges.
    add_sweep(
        3,
        0,
        make_azimuths(18),
        [0.0, 3000.0, NAN, None, 9000.0, 6000.0, 6000.0, -4500.0, INF, 12000.0],
    )
    add_sweep(3, 1, make_azimuths(5), ranges=None)
    add_sweep(3, 2, [])
    add_sweep(3, 3, make_azimuths(12), moments=["vradh"])
    # A multi-block sweep; a sector scan; a single ray; a group whose only moment doesn't qualify it as a radar sweep.
    add_sweep(
        4,
        0,
        make_azimuths(64),
        [2125.0 + 500 * gate for gate in range(35)],
        n_gates=35,
        dirt=0.1,
    )
    add_sweep(4, 1, make_azimuths(9, span=80))
    add_sweep(4, 2, [123.4], [1000.0 + 150 * gate for gate in range(131)], n_gates=131)
    add_sweep(5, 0, make_azimuths(24), dirt=0.05)
    add_sweep(5, 1, make_azimuths(8), moments=["ccorh"])
    add_sweep(6, 0, make_azimuths(20))
    add_sweep(7, 0, make_azimuths(20), dirt=0.7)
    add_sweep(8, 0, make_azimuths(20), moments=["dbzh"])
    # No echoes; a single echo; source point counts just below and exactly at the minimum.
    for volume_id, n_echoes in ((9, 0), (10, 1), (11, 9), (13, 10)):
        for number, ray in enumerate(add_sweep(volume_id, 0, make_azimuths(12))):
            ray["dbzh"] = [
                35.0 + number if gate == number < n_echoes else NO_ECHO
                for gate in range(14)
            ]
    # A first scan that can't be georeferenced, a volume with only auxiliary groups, and orphaned rows.
    add_sweep(12, 0, [None, NAN])
    add_sweep(14, 0, [], group_name="Sweep_0")
    add_sweep(15, 0, make_azimuths(10))
    add_sweep(99, 0, make_azimuths(10))
    add_sweep(1, 9, make_azimuths(4))
    sweeps.pop()

    filtered_rays = [
        ray
        for ray in rays
        if (ray["sweep_id"], ray["ray_idx"]) not in {(2, 0), (2, 7), (13, 10), (13, 31)}
    ]
    rays_with_duplicates = (
        filtered_rays + rng.sample(filtered_rays, 40) + [filtered_rays[30]] * 5
    )
    rng.shuffle(rays_with_duplicates)
    return sweeps, rays_with_duplicates


def _make_echo_labels(rays: list[dict], rng: random.Random) -> list[dict]:
    echo_types = ["precipitation", "clutter", "biological", "Clutter", None]
    return [
        ray
        | {
            "label_id": label_id,
            "gate_idx": rng.randrange(-1, 16),
            "echo_type": rng.choice(echo_types),
        }
        for label_id, ray in enumerate(rng.choices(rays, k=150))
    ]


REQUEST_TEXTS = [
    None,
    " \t",
    "Process KAAA radar data from yesterday 2PM to 6PM",
    "kbbb, KAAA and kbbb for yesterday 14:00",
    "KCCC yesterday until 18:00, not today",
    "KAAA yesterday 12 pm",
    "I need KBBB from today morning",
    "KAAA,KCCC today in the afternoon",
    "KEEE today",
    "KAAA for the last 2 hours",
    "KAAA last 0 hours",
    "KAAA last 0000200 hours",
    "KAAA last 1000000 hours",
    "KAAA last 1000001 hours",
    "KAAA last " + "9" * 400 + " hours",
    "KBBB last  5 hours",
    "Get last night's data from KCCC",
    "the last storm near Alderton",
    "near alderton and Nørdby, 2024-11-1 6AM to noon",
    "O'Birch \\ ${x} on 2024-11-01 6 am to 6 pm",
    "pddd 2024-11-01 noon",
    "xKCCCx 2024-11-011 6am",
    "KBBB_ éKCCC 𝒜KAAA KAAA2 2024-02-30",
    "KAAA 0000-01-01",
    "(KBBB) 2024-3-10",
    "KAAA for the past 4 hours",
    "word " * 5000 + "KCCC 2024-11-01",
]


def _make_replies() -> list[str | None]:
    def make_reply(**overrides) -> str:
        return json.dumps(
            {
                "stations": ["KAAA"],
                "start_time": "2024-11-01-00:01:30",
                "end_time": "2024-11-01-06:00",
            }
            | overrides
        )

    valid_reply = make_reply()
    return [
        None,
        "",
        valid_reply,
        f" \n```json\n{make_reply(confidence=1)}\n```\nAnything else?",
        f"```{make_reply(confidence=0.25, grid_size=80, Reasoning=1, reasoning='a {b}')}",
        f"```JSON\n{valid_reply}```",
        f"Here you are: {make_reply(confidence=1e-7, nested={'stations': 5})} Bye.",
        f"{valid_reply} trailing",
        f"{valid_reply}, {valid_reply}",
        f"{valid_reply}]",
        f"[{valid_reply}]",
        valid_reply[:-1],
        valid_reply[:-1] + ",}",
        valid_reply.replace('"', "'"),
        valid_reply[:-1]
        + ', "stations": ["KBBB", "KBBB", "kaaa", " KCCC"], "x": 1, "x": {"y": 1, "y": 2}}',
        valid_reply[:-1] + ', "stations": null}',
        make_reply(confidence="high")[:-1] + ', "confidence": 0.5}',
        make_reply(confidence=0.5)[:-1] + ', "confidence": "0.5"}',
        "null",
        "{}",
        "} {",
        "{" * 3000,
        valid_reply.replace("stations", "Stations"),
        *(
            make_reply(stations=stations)
            for stations in (
                [],
                "KAAA",
                '["KAAA"]',
                ["KAAA", None],
                ["KAAA", 1],
                [["KAAA"]],
                {},
            )
        ),
        *(
            make_reply(confidence=confidence)
            for confidence in (None, True, NAN, [1], 10**30)
        ),
        *(
            make_reply(start_time=f"2024-11-01{suffix}")
            for suffix in (
                "T00:00",
                " 00:00:59",
                "T00:00Z",
                "-24:00",
                "-06:00",
                "-07:00",
                "",
            )
        ),
        make_reply(start_time=20241101),
        make_reply(
            start_time="2024-11-01-12:00",
            end_time="2024-11-01-13:00",
            stations=["KAAA", "KBBB", "KCCC"],
        ),
        make_reply(
            start_time="2024-10-31-23:00", end_time="2024-11-30-00:00", stations=None
        ),
        make_reply(start_time="0001-01-01-00:00", end_time="9999-12-31-23:59:59"),
        make_reply(start_time="2024-03-10-02:30", end_time="2024-03-10-02:30:59"),
    ]


def _make_text_requests() -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "submitted_at": at_minute(150.5 + 1440 * (request_id % 3 == 0)),
            "query_text": text,
            "reply_text": reply,
        }
        for request_id, (text, reply) in enumerate(
            zip(itertools.cycle(REQUEST_TEXTS), _make_replies())
        )
    ]
    return rows + rows[:9:2]


def _make_jobs() -> list[dict]:
    defaults = {
        "submitted_at": BASE_DATE,
        "stations": "KAAA,KBBB,KCCC",
        "start_time": "2024-11-01-00:00",
        "end_time": "2024-11-02-02:00",
    }
    overrides = [
        {},
        *(
            {"stations": text}
            for text in (None, "", " kaaa\t,KAAA,,KAA,KÄAA,kzzz\n", "ßßAA")
        ),
        *(
            {"start_time": text}
            for text in (
                None,
                "2024-11-01-00:00 ",
                "2024-11-01-00:00:00",
                "2024-11-31-00:00",
            )
        ),
        *(
            {"end_time": f"2024-11-{suffix}"}
            for suffix in ("01-00:00", "01-00:01", "01-00:05", "08-23:59", "09-00:00")
        ),
        *({"max_files_per_station": limit} for limit in (0, 1, 2**31 - 1)),
        *({"grid_size": grid_size} for grid_size in (1, 2, 150, 900)),
        *(
            {"include_sweeps": text}
            for text in ("aLl", " all", "", "3, 10\t,03,0,1", "0,,1", "1234567890", "7")
        ),
        {
            "stations": "?",
            "end_time": "2024-10-01-00:00",
            "max_files_per_station": -1,
            "grid_size": 0,
            "include_sweeps": "x",
        },
    ]
    specs = [
        None,
        "auto",
        "Auto",
        "optimal",
        "",
        "0",
        "007",
        "1000000000",
        " 5",
        "range:500",
        ",",
        ":",
        "x:1:2",
        "y:",
    ]
    specs += [
        " time : 5 ,fast,level:3, x:2,x:9",
        "level:0,x:2",
        "X:4",
        "azimuth:999999999,y:3",
        "time:-1",
    ]
    return [
        defaults | override | {"job_id": 700 * i, "rechunk_size": spec}
        for i, (override, spec) in enumerate(zip(overrides, itertools.cycle(specs)))
    ]


def _make_stores_and_tiles(rng: random.Random) -> tuple[list[dict], list[dict]]:
    stores, tiles = [], []

    def add_store(
        station: str, minutes: float, moments=("DBZH", "ZDR"), **overrides
    ) -> None:
        store = {
            "store_id": len(stores) + 1,
            "run_id": len(stores) // 6,
            "station": station,
            "volume_ts": at_minute(minutes),
            "written_at": at_minute(2010),
            "coordinate_system": "cartesian",
            "variable_names": list(moments),
            **{"ny": 11, "nx": 13, "chunk_ny": 4, "chunk_nx": 5},
            **{"lat_min": 39.7, "lat_max": 40.41, "lon_min": -96.53, "lon_max": -95.7},
        }
        stores.append(store := store | overrides)
        height = max(store["chunk_ny"] or 1, 1)
        width = store["chunk_nx"]
        tile_keys = itertools.product(
            moments,
            range(-1, store["ny"] // height + 2),
            range(store["nx"] // width + 2),
        )
        for moment, tile_y, tile_x in tile_keys:
            size = height * width + rng.choice([0] * 12 + [-3, 7, -height * width])
            if rng.random() > 0.05:
                cells = readings(rng, moment.lower(), size, dirt=0.6)
                tiles.append(
                    {
                        "store_id": store["store_id"],
                        "moment": moment,
                        "tile_y": tile_y,
                        "tile_x": tile_x,
                        "cells": cells,
                    }
                )

    for step in range(12):
        add_store("KAAA", 1 + step / 2, moments=("DBZH",) if step != 4 else ())
    add_store(
        "KAAA",
        1,
        variable_names=[
            "ZDR",
            "ZDR",
            None,
            "dbzh",
            "PHIDP",
            *(f"extra {n}" for n in range(9)),
        ],
    )
    add_store("KAAA", 1, written_at=at_minute(1000), chunk_ny=11, chunk_nx=13)
    add_store(
        "KAAA",
        30,
        lat_max=40.5,
        moments=("DBZH", "CCORH", "dbzh", "../odd", "lat"),
        variable_names=None,
        written_at=at_minute(5),
    )
    add_store("KBBB", 3, ny=103, nx=57, chunk_ny=32, chunk_nx=40, moments=("DBZH",))
    add_store(
        "KCCC", 9.9, ny=2, nx=2, chunk_ny=1, chunk_nx=1, moments=("DBZH", "RHOHV")
    )
    add_store("KZZZ", 5, ny=12, nx=14, chunk_ny=20, chunk_nx=20)
    for overrides in (
        {"ny": 1},
        {"chunk_ny": 0},
        {"chunk_ny": None},
        {"lat_max": NAN},
        {"lon_min": -INF},
        {"lat_min": 40.41},
    ):
        add_store("KCCC", 360, **overrides)
    add_store("PDDD", 0, error_text="")
    add_store("PDDD", 0, error_text="no space left", run_id=77)
    add_store("KEEE", 8, coordinate_system="polar", variable_names=None)
    add_store("KEEE", 9, coordinate_system=None)
    add_store(
        "KYYY",
        9,
        coordinate_system="Cartesian",
        volume_ts=at_minute(9) + timedelta(microseconds=5),
    )
    orphan_tile = tiles[5] | {"store_id": 999}
    return stores, [*tiles, *rng.sample(tiles, 30), orphan_tile]
