import json
from stationflow.operators import forecasts, weather
from stationflow.plans.weather import weather_forecast_error
from stationflow.schemas import WEATHER
from tests.helpers import sorted_rows
from tests.made_up import (
    NAN,
    at,
    make_forecast,
    make_weather_response,
    table,
    write_tables,
)


def collect_column(df, column_name):
    return [row[column_name] for row in df.sort("time_15min").collect()]


def test_nearest_weather_searches_both_directions_and_prefers_earlier_on_ties(spark):
    times = ["2025-06-01 08:00", "2025-06-01 08:30", "2025-06-11 08:30"]
    expected = {
        "1901-01-01 00:00": 0,
        "2025-06-01 08:15": 0,
        "2025-06-01 08:15:01": 1,
        "2025-06-01 08:30": 1,
        "2025-06-06 08:30": 1,
        "2025-06-06 08:31": 2,
        "9999-12-31 23:59": 2,
    }
    requests_df = spark.createDataFrame(
        enumerate(map(at, expected)), "id int, time timestamp_ntz"
    )
    archive_df = table(spark, "weather_archive", [make_weather_response(1, times)])
    matched_df = weather.nearest_weather(requests_df, archive_df, "time", "id")
    assert [row[2] for row in sorted_rows(matched_df)] == [
        at(times[i]) for i in expected.values()
    ]
    unmatched_df = weather.nearest_weather(
        requests_df, archive_df.limit(0), "time", "id"
    )
    assert [row[2:] for row in sorted_rows(unmatched_df)] == [(None,) * 6] * len(
        expected
    )


def test_gap_fill_strategy_depends_on_variable(spark):
    sparse_series = dict.fromkeys(WEATHER, [None, 10, None, None, 16, None])
    raw_df = table(
        spark, "weather_forecasts", [make_forecast(1, "2025-03-09", **sparse_series)]
    )
    filled_pdf = (
        forecasts.fill_forecast_gaps(raw_df).toPandas().sort_values("time_15min")
    )
    assert filled_pdf["temperature_2m"].tolist() == [10, 10, 12, 14] + [16] * 668
    assert filled_pdf["precipitation"].tolist() == [0, 10, 0, 0, 16] + [0] * 667
    assert filled_pdf["weather_code"].tolist() == [10] * 4 + [16] * 668


def test_invalid_entries_become_null_without_affecting_other_values(spark):
    entries = [1, "2.5", -3e2, None, "n/a", "", True, [1], {"a": 1}]
    entries += ["NaN", NAN, "1e999", "1f", "0x10"]
    row = make_forecast(1, "2025-06-01", range(len(entries)), temperature_2m=entries)
    parsed_df = forecasts.forecast_rows(table(spark, "weather_forecasts", [row]))
    rows = parsed_df.sort("position").collect()
    assert [row.temperature_2m for row in rows] == [1, 2.5, -300] + [None] * 11
    assert {row.precipitation for row in rows} == {1}


def test_body_must_be_single_valid_json_object(spark):
    valid_row = make_forecast(0, "2025-06-01")
    body = valid_row["body"]
    # Synthetic response bodies, grouped by expected reject reason (None means valid).
    cases = {
        "bad_body": [
            *(
                None,
                "",
                "null",
                "{}",
                f"[{body}]",
                body[:-1],
                body[:-2],
                body + body,
                f"{body} x",
            ),
            *(
                f"{body}]",
                f"{body},{body}",
                f"{body}}}",
                body.replace('"', "'"),
                body.upper(),
            ),
            *(
                body[:-1] + ', "tail": [1, ',
                body[:-1] + ', "tail": nope}',
                '{"minutely_15": 3}',
            ),
        ],
        "bad_arrays": [
            body.replace("precipitation", "Precipitation"),
            make_forecast(0, "2025-06-01", weather_code=[1])["body"],
            make_forecast(0, "2025-06-01", weather_code="111111")["body"],
            make_forecast(0, "2025-06-01", precipitation={"a": [1]})["body"],
        ],
        "bad_time": [
            body.replace('"2025-06-01T00:15"', text)
            for text in (
                '"2025-06-31T00:15"',
                '"2025-06-01T24:00"',
                '"2025-06-01 00:15"',
                "null",
            )
        ],
        None: [
            f" \n{body}\t",
            '{"x": [{}], ' + body[1:],
            make_forecast(0, "2025-06-01", [])["body"],
        ],
    }
    expected = {text: reason for reason, texts in cases.items() for text in texts}
    raw_df = table(
        spark, "weather_forecasts", [valid_row | {"body": text} for text in expected]
    )
    parsed_df = forecasts.parse_responses(raw_df).select("body", "reject_reason")
    assert dict(parsed_df.collect()) == expected


def test_rejects_trailing_content_that_closes_json_array(spark):
    # A valid body, with and without synthetic trailing content.
    valid_row = make_forecast(0, "2025-06-01")
    suffixes = ["", ",{}]", ",null] junk", ',{"seal":"0"}]']
    rows = [
        valid_row | {"forecast_id": i, "body": valid_row["body"] + suffix}
        for i, suffix in enumerate(suffixes)
    ]
    df = forecasts.parse_responses(table(spark, "weather_forecasts", rows)).sort(
        "forecast_id"
    )
    assert [row.reject_reason for row in df.collect()] == [None] + ["bad_body"] * 3


def test_forecast_errors_match_hand_computed_values(spark, tmp_path):
    times = ["2025-06-01 00:00", "2025-06-01 01:00", "2025-06-02 00:00"]
    # The third forecast value has no matching observation.
    forecast = make_forecast(
        1, "2025-06-01", [0, 4, 5, 96], temperature_2m=[13, 6, 0, 22]
    )
    tables = {
        "weather_archive": [
            make_weather_response(1, times, temperature_2m=[10.0, 10.0, 20.0])
        ],
        "weather_forecasts": [forecast],
    }
    errors_df = weather_forecast_error(spark, write_tables(tmp_path, tables))
    assert sorted_rows(
        errors_df.where("variable = 'temperature_2m'").drop("variable")
    ) == [
        (0, 2, -0.5, 3.5, 12.5**0.5),
        (1, 1, 2, 2, 2),
    ]
