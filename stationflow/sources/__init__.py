"""Readers of the input tables, with declared schemas."""

from stationflow.sources.tables import (
    read_curated_trips,
    read_docking_stations,
    read_leg_costs,
    read_leg_costs_csv,
    read_plan_lines,
    read_regions,
    read_router_replies,
    read_station_docks,
    read_station_regions,
    read_stations,
    read_table,
    read_trips,
    read_trips_csv,
    read_van_visits,
    read_visits,
)

__all__ = [
    "read_curated_trips",
    "read_docking_stations",
    "read_leg_costs",
    "read_leg_costs_csv",
    "read_plan_lines",
    "read_regions",
    "read_router_replies",
    "read_station_docks",
    "read_station_regions",
    "read_stations",
    "read_table",
    "read_trips",
    "read_trips_csv",
    "read_van_visits",
    "read_visits",
]
