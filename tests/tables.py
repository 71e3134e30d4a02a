"""Small input tables built by the tests, written as Parquet folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from stationflow import schemas


def write_tables(spark, **tables) -> str:
    """Write each ``name=[rows]`` with its declared schema; returns the folder."""
    folder = tempfile.mkdtemp(prefix="stationflow-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def trip(trip_id, start, end, from_id, to_id, source_file="2020_11.csv", positions=None, names=None):
    """A trip row; ``start``/``end`` are 'YYYY-MM-DD HH:MM' text or None."""
    def ts(text):
        return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")

    pos = positions or {}
    nm = names or {}
    s_lat, s_lon = pos.get(from_id, (55.95 + 0.001 * (from_id or 0), -3.19))
    e_lat, e_lon = pos.get(to_id, (55.95 + 0.001 * (to_id or 0), -3.19)) if to_id is not None else (None, None)
    started, ended = ts(start), ts(end)
    duration = None if ended is None else int((ended - started).total_seconds())
    return (
        trip_id, started, ended, duration,
        from_id, nm.get(from_id, f"Station {from_id}"), None, s_lat, s_lon,
        to_id, None if to_id is None else nm.get(to_id, f"Station {to_id}"), None, e_lat, e_lon,
        source_file,
    )


def dec(x) -> Decimal:
    return Decimal(str(x))
