"""CLI tests, run in the shared test Spark session."""

import inspect
import re

import pytest

from ratewake import cli
from ratewake.plans import health_sql
from ratewake.sources.inputs import Inputs
from ratewake.streaming import monitors, runner
from tests.compare import assert_same_rows, run_sql
from tests.tables import make_calendar_payload


def test_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    (tmp_path / "options").write_text(f"--data={small_dir}\n")
    cli.main(["query", "candle_gaps", f"@{tmp_path}/options", "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path), run_sql(small_dir, health_sql.CANDLE_GAPS)
    )


@pytest.mark.parametrize("name", cli.REPORTS)
def test_report_runs_on_empty_lake(lake, name):
    cli.main(["report", name, "--lake", lake.root])


@pytest.mark.slow
def test_build_reload_and_report_end_to_end(lake, small_dir, capsys):
    lake_args = ["--lake", lake.root, "--namespace", lake.namespace]
    cli.main(["run-year", *lake_args, "--data", small_dir, "--year", "2023"])
    cli.main(
        [
            "reload-month",
            *lake_args,
            "--data",
            small_dir,
            "--year",
            "2023",
            "--month",
            "02",
        ]
    )
    cli.main(["report", "outlook", *lake_args])
    assert re.search("Bullish|Bearish", capsys.readouterr().out)
    cli.main(["evaluate", *lake_args, "--by-time"])
    assert "test" in capsys.readouterr().out


def test_run_files_loads_raw_files(lake, tmp_path):
    partition_dir = tmp_path / "pages" / "year=2024" / "month=01"
    partition_dir.mkdir(parents=True)
    (partition_dir / "page.json").write_text(make_calendar_payload({}))
    source_args = [
        "--documents",
        str(tmp_path / "pages"),
        "--prices",
        str(tmp_path / "none"),
    ]
    cli.main(["run-files", "--lake", lake.root, "--year", "2024", *source_args])
    assert lake.calendar.read().first()["currency"] == "JPY"


def test_follow_processes_inbox_backlog(spark, lake, small_dir):
    cli.main(["follow", "alerts", "--lake", lake.root])
    runner.write_to_inbox(lake, "events", Inputs(spark, small_dir).events)
    cli.main(["follow", "alerts", "--lake", lake.root])
    assert not monitors.alerts(lake).read().isEmpty()
    with pytest.raises(SystemExit, match="needs --data"):
        cli.main(["follow", "monthly-features", "--lake", lake.root])


def test_reload_prices_loads_only_selected_partitions(lake, sample_dir):
    partition_args = ["--year", "2024", "--pairs", "EURUSD"]
    cli.main(
        ["reload-prices", "--lake", lake.root, "--data", sample_dir, *partition_args]
    )
    partitions = lake.prices.folders_of(lake.prices.read())
    assert_same_rows(partitions, [{"pair": "EURUSD", "year": "2024"}])


@pytest.mark.parametrize("name", cli.STREAM_SPECS)
def test_stream_spec_matches_job_signature(name):
    job, stream_inputs, static_inputs = cli.STREAM_SPECS[name]
    inspect.signature(job).bind("lake", **dict.fromkeys(stream_inputs + static_inputs))
    assert set(stream_inputs) <= set(cli.SOURCE_SCHEMAS) and all(
        hasattr(Inputs, name) for name in static_inputs
    )
