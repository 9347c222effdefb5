"""Weather documents that arrive one by one, late, in any order and more than once."""

from __future__ import annotations

import json

from tests.compare import rows_of
from tripcast.operators.weather import HOURLY_COLUMNS, weather_features
from tripcast.sources.weather import flatten_weather, read_weather_json
from tripcast.streaming.weather_files import delivered_documents, merge_documents, start_weather_stream


def test_stream_equals_one_load_of_all_documents(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "weather")
    landing.mkdir()

    def deliver(name: str, times: list[str], temperature: float) -> None:
        # Weather made up for the test.
        hourly = {"time": times, "temperature_2m": [temperature] * len(times)}
        (landing / name).write_text(json.dumps({"latitude": 1.0, "hourly": hourly}, indent=1))
        start_weather_stream(delivered_documents(spark, str(landing)), table, str(tmp_path / "progress")).awaitTermination()

    deliver("queens_2024_02.json", ["2024-02-01T00:00", "2024-02-01T01:00"], 2.0)
    deliver("queens_2024_01.json", ["2024-01-31T23:00", "2024-02-01T00:00"], 1.0)  # late, reaches into February
    deliver("Staten Island_2024_02.json", ["2024-02-01T00:00"], 3.0)
    deliver("bronx_2024_02.json", [], 4.0)
    documents = read_weather_json(spark, str(landing))
    want = rows_of(weather_features(flatten_weather(documents)).select(*HOURLY_COLUMNS).collect())
    stored = lambda: rows_of(spark.read.parquet(table).select(*HOURLY_COLUMNS).collect())
    assert len(want) == 4 and stored() == want
    merge_documents(documents.filter("file_name like '%01.json'"), table)  # merged again after a failure
    assert stored() == want
