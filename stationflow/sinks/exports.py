"""Named exports: period reports, indexed reports, pair files, the block
files of the optimisation models, and the shift route report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.coords import coord_text
from stationflow.sinks.files import block, write_blocks, write_csv, write_lines


def write_reports(reports: Mapping[str, DataFrame], out_dir: str, suffix: str) -> list[str]:
    """Write each report as CSV with a header, named ``<name>_<suffix>`` (e.g. ``_week2``)."""
    return [write_csv(df, f"{out_dir}/{name}_{suffix}") for name, df in reports.items()]


def write_indexed(df: DataFrame, path: str, order: Sequence[str], index: str = "index") -> str:
    """CSV with a header and a leading 0-based index column taken from ``order[0]`` (a precomputed position)."""
    first = order[0]
    out = df.orderBy(*order).select(F.col(first).alias(index), *[c for c in df.columns if c != first])
    return write_csv(out, path)


def write_pairs(tours: DataFrame, out_dir: str, run_date: dt.date | None = None, run: str = "1") -> None:
    """Headerless coordinate pairs and id pairs, and the pair tours appended to a file named by run date.

    Each run of a day has a part of its own in that file; a repeat of the same
    ``run`` replaces its part.
    """
    stamp = (run_date or dt.date.today()).strftime("%d%m%Y")
    write_lines(tours.select("coordinates_a", "coordinates_b"), f"{out_dir}/coordinate_pairs")
    write_lines(tours.select("station_a", "station_b"), f"{out_dir}/id_pairs")
    write_lines(
        tours.select("pair_id", "km", "minutes", F.lit(0).alias("depot"), "position_a", "position_b"),
        f"{out_dir}/pair_tours_{stamp}/run={run}",
    )


def city_division_text(flags: DataFrame, by: Sequence[str]) -> DataFrame:
    """One export text per group: blocks Latitude, Longitude, net_flow_in,
    net_flow_out and station_id, each one row of values in position order."""
    rows = F.array_sort(
        F.collect_list(F.struct("position", "latitude", "longitude", "net_flow_in", "net_flow_out", "station_id"))
    )
    grouped = flags.groupBy(*by).agg(rows.alias("_r"))

    def line(field: str, fmt) -> Column:
        return F.array(F.array_join(F.transform("_r", lambda x: fmt(x[field])), " "))

    text = F.concat_ws(
        "\n",
        block("Latitude", line("latitude", lambda c: coord_text(c))),
        block("Longitude", line("longitude", lambda c: coord_text(c))),
        block("net_flow_in", line("net_flow_in", lambda c: c.cast("string"))),
        block("net_flow_out", line("net_flow_out", lambda c: c.cast("string"))),
        block("station_id", line("station_id", lambda c: c.cast("string"))),
    )
    return grouped.select(*by, text.alias("text"))


def export_city_division(flags: DataFrame, out_dir: str, by: Sequence[str]) -> str:
    """Write one region-assignment input file per group (a week)."""
    return write_blocks(city_division_text(flags, by), out_dir, list(by))


def net_add_text(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """One export per group: net_add (stations x 24, ascending id), ini_bikes and station_id.

    Rows line up with the labels because all three blocks come from one
    id-sorted array.
    """
    grouped = rows.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("station_id", "net_add", "ini_bikes"))).alias("_r")
    )
    net = F.transform("_r", lambda x: F.array_join(F.transform(x["net_add"], lambda v: v.cast("string")), " "))
    ini = F.transform("_r", lambda x: F.array_join(F.transform(x["ini_bikes"], lambda v: v.cast("string")), " "))
    ids = F.array(F.array_join(F.transform("_r", lambda x: x["station_id"].cast("string")), " "))
    text = F.concat_ws("\n", block("net_add", net), block("ini_bikes", ini), block("station_id", ids))
    return grouped.select(*by, text.alias("text"))


def export_net_add(vectors: DataFrame, out_dir: str, by: Sequence[str]) -> str:
    """Write one rebalancing-model input file per group (a region, or a week and region)."""
    return write_blocks(net_add_text(vectors, by), out_dir, list(by))


def route_report(hourly: DataFrame, summary: DataFrame, plans: DataFrame, out_dir: str) -> None:
    """Write the hourly route report and the shift summary by service month, in order of day, region and plan.

    ``plans`` maps each plan id to its service date and region, which become
    the first columns. A month is one file unless it is large.
    """
    for name, rows, order in (("hourly_routes", hourly, ["plan_id", "t"]), ("shift_summary", summary, ["plan_id"])):
        month = F.date_format("service_date", "yyyy-MM").alias("service_month")
        placed = rows.join(plans, "plan_id").select(month, "service_date", "region", *rows.columns)
        order = ["service_month", "service_date", "region", *order]
        write_csv(placed.repartitionByRange(*order).sortWithinPartitions(*order), f"{out_dir}/{name}", partition_by=["service_month"])
