"""Test data builders. All stations, trips, requests and malformed values are synthetic."""

import io
import json
import math
import random
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.cluster import arrow_schema, create_local_df
from stationflow.schemas import FEATURES, WEATHER
from stationflow.settings import TARGETS, TIME_ZONE

NAN, INF = math.nan, math.inf
SCHEMAS = {
    "trips": f"{schemas.TRIPS}, delivered_on date",
    "trip_archives": schemas.TRIP_ARCHIVES,
    "weather_archive": schemas.WEATHER_ARCHIVE,
    "weather_forecasts": schemas.WEATHER_FORECASTS,
    "weather_codes": schemas.WEATHER_CODES,
    "prediction_requests": schemas.PREDICTION_REQUESTS,
    "rebalancing_requests": schemas.REBALANCING_REQUESTS,
    "saved_models": schemas.SAVED_MODELS,
}
HUB = "Hub"
STATIONS = {
    HUB: (45.51, -73.57),
    " Hub": (45.512, -73.571),
    'Quai "Nord", porte 2': (45.55, -73.6),
    "École\r\n🚲": (-1.0, -0.001),
}
TRIP_HEADER = ",".join(name.upper() for name in schemas.TRIP_COLUMNS)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def write_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name])), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_file(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    start: str | datetime, origin=HUB, destination=HUB, minutes: float = 5, **overrides
) -> dict:
    """Build a trip row, interpreting `start` in the network's local time zone."""
    start = at(start) if isinstance(start, str) else start
    start_ms = round(start.replace(tzinfo=ZoneInfo(TIME_ZONE)).timestamp() * 1000)
    coordinates = (
        *STATIONS.get(origin, (45.0, -73.0)),
        *STATIONS.get(destination, (45.0, -73.0)),
    )
    values = (
        origin,
        destination,
        start_ms,
        start_ms + round(minutes * 60_000),
        *coordinates,
    )
    row = dict(zip(schemas.TRIP_COLUMNS, values, strict=True))
    return row | {"delivered_on": start.date() + timedelta(1)} | overrides


def make_archive(
    archive_id: int, members: list[tuple[str, str | bytes]], year: int = 2024
) -> dict:
    content = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        content, "w"
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    metadata = {
        "archive_id": archive_id,
        "archive_year": year,
        "file_name": "trips.zip",
    }
    return metadata | {"content": content.getvalue()}


def make_weather_response(response_id: int, times: list, **columns: list) -> dict:
    """Build an hourly weather API response. Unspecified weather columns default to 1."""
    hourly = {name: columns.get(name, [1.0] * len(times)) for name in WEATHER}
    times = [at(time) if isinstance(time, str) else time for time in times]
    return {"response_id": response_id, "hourly": {"time": times, **hourly}}


def make_forecast(
    forecast_id: int, day: str, slots=range(6), status=200, **columns: list
) -> dict:
    """Build a forecast for slots relative to its fetch day. Unspecified weather columns default to 1."""
    times = [
        f"{at(day) + timedelta(minutes=15 * slot):%Y-%m-%dT%H:%M}" for slot in slots
    ]
    series = {"time": times} | {name: [1] * len(times) for name in WEATHER} | columns
    return {
        "forecast_id": forecast_id,
        "fetched_at": at(day).replace(hour=15, tzinfo=UTC),
        "http_status": status,
        "body": json.dumps({"minutely_15": series}),
    }


def make_request(
    request_id: int, time="2025-06-15T08:30", station=HUB, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "call_id": request_id,
        "received_at": datetime(2025, 6, 14, 12, request_id % 60, tzinfo=UTC),
        "station_name": station,
        "request_time": time,
    } | overrides


def random_tree(
    rng: random.Random, max_depth: int, thresholds: dict[str, tuple]
) -> list[dict]:
    """Build an unbalanced decision tree that may split on a feature more than once per path."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node, node_index = {"feature": None}, len(nodes)
        nodes.append(node)
        if remaining_depth == 0 or (remaining_depth < max_depth and rng.random() < 0.2):
            node |= {"leaf_value": rng.uniform(-0.2, 0.3), "cover": rng.randint(1, 50)}
            return node_index
        feature = rng.choice(list(thresholds))
        left = build_subtree(remaining_depth - 1)
        right = build_subtree(remaining_depth - 1)
        node |= {
            "feature": feature,
            "threshold": rng.choice(thresholds[feature]),
            "missing_left": rng.random() < 0.5,
            "left_child": left,
            "right_child": right,
            "cover": nodes[left]["cover"] + nodes[right]["cover"],
        }
        return node_index

    build_subtree(max_depth)
    return nodes


def make_saved_model(
    model_id: int, target: str, depths=(0, 2, 3, 6), features=FEATURES, **overrides
) -> dict:
    rng = random.Random(model_id)
    typical_values = {
        "latitude": (45.51, 45.52),
        "longitude": (-73.58,),
        "dayofweek": (1.0, 4.0),
        "month": (5.0, 6.5),
        "temperature_2m": (10.0, 16.0, 18.0),
        "wind_speed_10m": (5.0, 12.0),
        "relative_humidity_2m": (55.0,),
    }
    thresholds = {
        name: typical_values.get(name, (0.0, 0.27, 0.61)) for name in features
    }
    return {
        "model_id": model_id,
        "target": target,
        "candidate": f"model {model_id}",
        "base_score": 0.1,
        "log_link": False,
        "trees": [{"nodes": random_tree(rng, depth, thresholds)} for depth in depths],
    } | overrides


def _random_trips(
    rng: np.random.Generator, first_day: str, n_days: int, stations: list
) -> list[dict]:
    trips = []
    for slot in range(96 * n_days):
        start = at(first_day) + timedelta(minutes=15 * slot)
        for rank, origin in enumerate(stations):
            rate = (1.1 - math.cos(2 * math.pi * start.hour / 24)) ** 2 / (1 + 3 * rank)
            for _ in range(rng.poisson(rate)):
                destination = stations[rng.integers(len(stations))]
                trip = make_trip(start, origin, destination, rng.uniform(1, 14))
                trip["delivered_on"] += timedelta(400 * (rng.random() < 0.05))
                trips.append(trip)
    return trips


def edge_case_trips() -> list[dict]:
    noon = "2024-03-05 12:00"
    return [
        *[
            make_trip(noon, name)
            for name in (None, "", "\t", "\u00a0 ", "departures only")
        ],
        *[
            make_trip(noon, minutes=minutes)
            for minutes in (-1, 0, 180, 180.001, 5, 5, 5)
        ],
        *[
            make_trip(noon, startstationlatitude=value)
            for value in (None, NAN, INF, 45.4)
        ],
        make_trip(noon, endstationname=None, endtimems=None),
        make_trip(noon, starttimems=-(2**63), endtimems=2**63 - 1),
        make_trip(noon, starttimems=-1, endtimems=1),
        make_trip("2025-07-01 09:00"),
    ]


def _random_weather_archive(rng: np.random.Generator) -> list[dict]:
    responses = [{"response_id": 0, "hourly": None}]
    for start, n_hours in (
        ("2024-03-04", 500),
        ("2024-03-06", 48),
        ("2025-05-05 03:00", 60),
    ):
        times = [at(start) + timedelta(hours=hour) for hour in range(n_hours)]
        times[5], times[9], times[11] = (
            None,
            times[8],
            times[11] + timedelta(minutes=20),
        )
        means = dict(zip(WEATHER, (15, 0.4, 9, 55, 0.5), strict=True))
        columns = {
            name: list(mean * 2 * rng.random(n_hours)) for name, mean in means.items()
        }
        columns["temperature_2m"][:9] = [None] * 8 + [NAN]
        columns["wind_speed_10m"] = columns["wind_speed_10m"][:-7]
        responses.append(make_weather_response(len(responses), times, **columns))
    return [
        *responses,
        make_weather_response(
            9, ["2025-10-06 10:07", "2025-10-07 01:00"], precipitation=None
        ),
    ]


def _random_requests(rng: np.random.Generator) -> list[dict]:
    stations = [HUB, *STATIONS]
    targets = [None, "both", *TARGETS]
    rows = [
        make_request(
            i,
            f"2025-05-0{rng.integers(5, 8)} {rng.integers(24):02d}:{rng.integers(60):02d}",
            stations[rng.integers(len(stations))],
            target=targets[i % 4],
            call_id=max(0, i // 10 - 19),
        )
        for i in range(260)
    ]
    edge_cases = [
        *[
            {"station": name}
            for name in (None, "", "hub", "departures only", "opens late")
        ],
        {"station": "departures only", "target": "departure"},
        *[
            {"time": time}
            for time in (None, "soon", "2025-02-30T08:00", "2025-06-15T24:00")
        ],
        *[
            {"time": time}
            for time in ("1999-12-31T23:59:59.9Z", "2030-01-01 00:00+09:30")
        ],
        {"target": "Both", "call_id": 1},
        {"station": "nowhere", "call_id": 2},
        *[{"weather": {"wind_speed_10m": wind}} for wind in (-1.0, NAN, 300.0, None)],
    ]
    return rows + [
        make_request(1000 + i, **overrides) for i, overrides in enumerate(edge_cases)
    ]


def make_town_tables() -> dict[str, list[dict]]:
    """Build the raw tables for a small station network, over date ranges that include a DST transition."""
    rng = np.random.default_rng(7)
    stations = list(STATIONS)
    week_slots = range(-2, 680, 3)
    return {
        "trips": [
            *_random_trips(rng, "2024-03-04 05:00", 22, stations),
            *_random_trips(rng, "2025-05-05", 3, [*stations, "opens late"]),
            *_random_trips(rng, "2025-10-06", 2, stations[:3]),
            *edge_case_trips(),
        ],
        "weather_archive": _random_weather_archive(rng),
        "weather_forecasts": [
            make_forecast(
                1,
                "2025-05-04",
                week_slots,
                temperature_2m=list(30 * rng.random(len(week_slots))),
            ),
            make_forecast(
                2, "2025-05-02", weather_code=[1.5, 2.5, None, "n/a", "77", 1e30]
            ),
            make_forecast(3, "2025-05-02", [3, 1, 1, 0.5], wind_speed_10m=[None] * 4),
            make_forecast(4, "2025-05-03", status=503),
            make_forecast(5, "2025-05-01", precipitation=[0]),
            make_forecast(6, "2025-03-08")
            | {"body": '{"minutely_15": {"time": ["2025-'},
        ],
        "weather_codes": [
            {"weather_code": n, "description": f"Sky {n}"} for n in range(4)
        ],
        "prediction_requests": _random_requests(rng),
        "rebalancing_requests": [
            {"scenario_id": 1},
            {"scenario_id": 2, "weather": {}, "station_name": HUB},
            {
                "scenario_id": 3,
                "dayofweek": 6,
                "month": 1,
                "station_name": "departures only",
            },
            {"scenario_id": 4, "dayofweek": 7, "station_name": HUB},
            {"scenario_id": 5, "month": 0},
            {"scenario_id": 6, "weather": {"precipitation": -INF}},
        ],
        "saved_models": [
            make_saved_model(1, "departure"),
            make_saved_model(1, "departure") | {"model_id": 2},
            make_saved_model(3, "arrival", depths=()),
            make_saved_model(5, "arrival", log_link=True),
            make_saved_model(4, "departure"),
        ],
    }
