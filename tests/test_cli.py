"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from stationflow.__main__ import jobs, main


def test_jobs_are_found():
    found = jobs()
    assert {"hourly_net_add", "van_shift_plan", "trip_file_ingest", "od_counts"} <= set(found)


def test_run_one_job(spark, tables_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "net_add")
    main(["hourly_net_add", tables_small, out, "--week", "2"])
    written = spark.read.parquet(out)
    assert written.columns == ["station_id", "hour", "departures", "arrivals", "net_add"]
    assert written.count() > 0
