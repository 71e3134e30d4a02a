"""Readers go by column names and never turn unreadable values into nulls."""

from __future__ import annotations

import pytest

from stationflow import sources

# Made-up deliveries.
TRIP = "trip_id,started_at,ended_at,duration,start_station_id,start_station_name,start_station_latitude,start_station_longitude,end_station_id,end_station_name,end_station_latitude,end_station_longitude"


def write(folder, name, *lines):
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_columns_are_matched_by_name(spark, tmp_path):
    regions = sources.read_regions(spark, write(tmp_path, "r.csv", "region,station_id", "2,278"))
    assert [tuple(r) for r in regions.select("station_id", "region").collect()] == [(278, 2)]
    visits = sources.read_visits(spark, write(tmp_path, "v.csv", "t,station_id", "9,278"), region=1)
    assert [tuple(r) for r in visits.select("station_id", "t").collect()] == [(278, 9)]
    legs = sources.read_leg_costs_csv(spark, write(tmp_path, "l.csv", "to_id,from_id,duration_s,distance_m", "7,-1,60.5,500"))
    assert [tuple(map(str, r)) for r in legs.select("from_id", "to_id", "duration_s").collect()] == [("-1", "7", "60.5")]


def test_missing_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="end_station_id"):
        sources.read_trips_csv(spark, write(tmp_path, "2021_03.csv", TRIP.replace("end_station_id,", ""), ""))


def test_unreadable_time_raises(spark, tmp_path):
    row = "1,28/03/2021 01:30,2021-03-28 01:40:00,600,1,A,59.9,10.7,2,B,59.9,10.8"
    with pytest.raises(Exception, match="unreadable started_at"):
        sources.read_trips_csv(spark, write(tmp_path, "2021_03.csv", TRIP, row)).collect()
