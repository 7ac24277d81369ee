"""Day-shard reads and the command line."""

from __future__ import annotations

import json

import pytest

from builders import export_rows, shard_listing
from cartwheel.__main__ import main
from cartwheel.schemas import REQUESTS_SCHEMA
from cartwheel.sources.export import ShardNotListed, read_day_shard


@pytest.fixture()
def source(spark, tmp_path):
    folder = str(tmp_path / "src")
    rows = [
        {"event_date": "20201101", "event_timestamp": 1, "event_name": "page_view", "user_pseudo_id": "u"},
        {"event_date": "20201102", "event_timestamp": 2, "event_name": "page_view", "user_pseudo_id": "u"},
        {"event_date": "20201102", "event_timestamp": 3, "event_name": "page_view", "user_pseudo_id": "v"},
    ]
    export_rows(spark, rows).write.parquet(f"{folder}/event_export.parquet")
    shard_listing(spark, ["20201101", "20201102"]).write.parquet(f"{folder}/export_shards.parquet")
    spark.createDataFrame([], REQUESTS_SCHEMA).write.parquet(f"{folder}/load_requests.parquet")
    return folder


def test_read_day_shard(spark, source):
    assert read_day_shard(spark, source, "20201102").count() == 2
    with pytest.raises(ShardNotListed):
        read_day_shard(spark, source, "20201103")


def test_cli_ingest_twice(source, tmp_path, capsys):
    raw = str(tmp_path / "raw")
    assert main(["ingest", "--source", source, "--raw", raw, "--start", "20201101", "--end", "20201102"]) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first == {"days_requested": 2, "days_loaded": 2, "days_skipped": 0, "rows_written": 3}
    main(["ingest", "--source", source, "--raw", raw, "--start", "20201101", "--end", "20201102"])
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert second == {"days_requested": 2, "days_loaded": 0, "days_skipped": 2, "rows_written": 0}
