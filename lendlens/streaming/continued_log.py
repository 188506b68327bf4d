"""A lasting rate log that successive calls continue.

Each call reads the response files that landed since the last one and appends
their records. The stream's checkpoint remembers which files were read. Every
micro-batch writes its records to a folder of its own, and one small state file
names the folders that belong to the log. Replacing that file adds the batch's
records, its number and its counts in a single step:

* a batch that stops earlier leaves a folder that no reader looks at, and its
  repetition writes another;
* a batch that stops later is recognised by its number and not added again.

A call's account covers everything appended since the last call that ended, so
a call that failed and was repeated is accounted for as one.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlens.plans import rates
from lendlens.sources import rate_log
from lendlens.sources.atomic_file import read_state, replace_state
from lendlens.sources.landed_runs import stream_landed_runs
from lendlens.streaming.batches import run_available_now

STATE = "_STATE"
_NOTHING = {"runs": 0, "appended": 0, "first_landed": None, "last_landed": None}
CALLS = "call int, runs long, appended long, log_rows long, first_landed timestamp, last_landed timestamp"


def _write_part(records: DataFrame, path: str) -> tuple[str, int]:
    """Write records to a new folder of the log; returns its name and row count."""
    part, written = f"part-{uuid.uuid4().hex}", Observation()
    rate_log.append_records(records.observe(written, F.count(F.lit(1)).alias("rows")), f"{path}/{part}")
    return part, written.get["rows"]


def start_log(records: DataFrame, path: str) -> None:
    """Create a log that holds the given records."""
    if read_state(records.sparkSession, f"{path}/{STATE}") is not None:
        raise FileExistsError(f"there is a rate log under {path} already")
    part, rows = _write_part(records, path)
    state = {"parts": [part], "rows": rows, "batch": -1, "open": _NOTHING, "calls": []}
    replace_state(records.sparkSession, f"{path}/{STATE}", state)


def continue_log(spark: SparkSession, landing: str, codes: list[str], path: str, files_per_batch: int = 1000) -> None:
    """One call: append the records of all runs landed since the last call."""

    def append(batch: DataFrame, number: int) -> None:
        state = read_state(spark, f"{path}/{STATE}")
        if number <= state["batch"]:  # added before the stream could note it
            return
        landed = F.unix_micros("landed_at")
        read = Observation()
        runs = batch.observe(
            read, F.count(F.lit(1)).alias("runs"), F.min(landed).alias("first"), F.max(landed).alias("last")
        )
        part, appended = _write_part(rates.exchange_rate_records(runs, codes), path)
        counts, so_far = read.get, state["open"]
        first = [t for t in (so_far["first_landed"], counts["first"]) if t is not None]
        last = [t for t in (so_far["last_landed"], counts["last"]) if t is not None]
        state["parts"].append(part)
        state |= {
            "batch": number,
            "rows": state["rows"] + appended,
            "open": {
                "runs": so_far["runs"] + counts["runs"],
                "appended": so_far["appended"] + appended,
                "first_landed": min(first, default=None),
                "last_landed": max(last, default=None),
            },
        }
        replace_state(spark, f"{path}/{STATE}", state)

    if read_state(spark, f"{path}/{STATE}") is None:
        start_log(spark.createDataFrame([], rate_log.schemas.RATE_RECORD), path)
    run_available_now(stream_landed_runs(spark, landing, files_per_batch), f"{path}/_checkpoint", append)
    state = read_state(spark, f"{path}/{STATE}")
    state["calls"].append({"call": len(state["calls"]) + 1, **state["open"], "log_rows": state["rows"]})
    replace_state(spark, f"{path}/{STATE}", state | {"open": _NOTHING})


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All records of the log."""
    state = read_state(spark, f"{path}/{STATE}")
    return rate_log.read_records(spark, [f"{path}/{part}" for part in state["parts"]])


def log_calls(spark: SparkSession, path: str) -> DataFrame:
    """One row per ended call: runs read, records appended, the log's rows afterwards, and when the runs landed."""

    def instant(micros: int | None) -> datetime | None:
        return None if micros is None else datetime.fromtimestamp(micros // 1_000_000, timezone.utc).replace(microsecond=micros % 1_000_000)

    calls = read_state(spark, f"{path}/{STATE}")["calls"]
    rows = [
        (c["call"], c["runs"], c["appended"], c["log_rows"], instant(c["first_landed"]), instant(c["last_landed"]))
        for c in calls
    ]
    return spark.createDataFrame(rows, CALLS)
