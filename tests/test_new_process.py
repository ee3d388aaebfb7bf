"""Tests that jobs resume in a new process whose catalog does not contain their tables."""

import json
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from landfall.changes.events import start_feed_ingest
from landfall.emissions.deliveries import (
    SOURCE_MEASURE_COLUMN,
    DeliveryFolder,
    build_layers,
)
from landfall.session import build_session
from landfall.sinks.tables import Lake, overwrite_table, read_table
from landfall.sources.listing import list_files
from landfall.streaming.replay import ReplayStream


def run_jobs(folder: Path, run: int) -> None:
    """Simulate a scheduled run of three jobs, each with one more synthetic row per run.

    Prints the bronze row counts and the gold rows as JSON.
    """
    settings = {
        "spark.sql.warehouse.dir": "warehouse",
        "spark.checkpoint.dir": "shared",
    }
    spark = build_session(
        "local[2]", {key: str(folder / name) for key, name in settings.items()}
    )
    lake = Lake.create(spark, "shop")
    overwrite_table(spark.range(run), lake.bronze("snapshot"))

    lines_df = (
        spark.range(run, run + 1)
        .toDF("seq")
        .withColumn("line", F.lit('data: {"id":1}'))
    )
    replay = ReplayStream(lines_df, str(folder / "feed"))
    replay.deliver(lines_df)
    query = start_feed_ingest(
        replay.stream, lake.bronze("feed"), str(folder / "checkpoint")
    )
    query.processAllAvailable()
    query.stop()

    landing = folder / "landing"
    landing.mkdir(exist_ok=True)
    (landing / f"{run}.csv").write_text(
        f"Entity,Year,{SOURCE_MEASURE_COLUMN}\nA,202{run},{run}\n"
    )
    arrivals_df = list_files(spark, str(landing)).withColumnRenamed(
        "modified_at", "arrived_at"
    )
    deliveries = DeliveryFolder("agency", str(landing), "csv", arrivals_df)
    gold_df = build_layers(spark, [deliveries], lake, str(folder / "state"))
    counts = [
        read_table(spark, lake.bronze(t)).count()
        for t in ("snapshot", "feed", "agency")
    ]
    print(json.dumps([counts, gold_df.collect()]))


def test_second_process_overwrites_snapshot_resumes_stream_and_rebuilds_gold(tmp_path):
    for run in "12":
        command = [sys.executable, "-m", __name__, str(tmp_path), run]
        result = subprocess.run(
            command,
            cwd=Path(__file__).parents[1],
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert result.returncode == 0, result.stderr[-3000:]
    assert json.loads(result.stdout.splitlines()[-1]) == [
        [2, 2, 2],
        [["A", 2, 1.5, 2.0]],
    ]


if __name__ == "__main__":
    run_jobs(Path(sys.argv[1]), int(sys.argv[2]))
