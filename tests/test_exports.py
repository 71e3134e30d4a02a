"""Written files are read back and compared with the rows that they stand for."""

from __future__ import annotations

import csv
import datetime as dt
import re
from pathlib import Path

import pytest

from stationflow.plans import flows, popularity, routes


def lines(folder: Path, header: bool = False) -> list[list[str]]:
    """The records of a folder of CSV parts, in name order."""
    found = []
    for part in sorted(folder.rglob("part-*")):
        with part.open(newline="") as file:
            found += list(csv.reader(file))[header:]
    return found


def blocks(text: str) -> dict[str, list[list[str]]]:
    """The named blocks of an optimiser input file, as rows of values."""
    return {name: [row.split(" ") for row in body.splitlines()] for name, body in re.findall(r"(\w+): \[([^\]]*)\]", text)}


def test_shift_reports_by_month(spark, tables_small, tmp_path):
    report = routes.van_shift_plan(spark, tables_small, out_dir=str(tmp_path)).collect()
    written = lines(tmp_path / "hourly_routes", header=True)
    assert {(int(r[2]), int(r[3]), r[4]) for r in written} == {(r.plan_id, r.t, str(r.km)) for r in report}
    for name in ("hourly_routes", "shift_summary"):
        months = list((tmp_path / name).glob("service_month=*"))
        assert months and all(len(list(m.glob("part-*"))) == 1 for m in months)
        rows = lines(tmp_path / name, header=True)
        assert rows == sorted(rows, key=lambda r: (r[0], int(r[1]), int(r[2]), int(r[3]) if name == "hourly_routes" else 0))


def test_a_repeated_run_leaves_pair_tours_once(spark, tables_small, tmp_path):
    day = dt.date(2021, 3, 4)
    for _ in range(2):
        tours = routes.pair_tour_table(spark, tables_small, out_dir=str(tmp_path), run_date=day).collect()
    written = lines(tmp_path / "pair_tours_04032021")
    assert {(int(r[0]), r[1], r[2], int(r[4]), int(r[5])) for r in written} == {(r.pair_id, str(r.km), str(r.minutes), r.position_a, r.position_b) for r in tours}
    assert len(written) == len(tours) == len(lines(tmp_path / "id_pairs")) == len(lines(tmp_path / "coordinate_pairs"))


def test_rebalancing_input_lines_up(spark, tables_small, tmp_path):
    rows = flows.net_add_region_export(spark, tables_small, out_dir=str(tmp_path)).collect()
    assert rows
    for region in {r.region for r in rows}:
        (file,) = (p for p in tmp_path.rglob("part-*") if f"region={region}/" in str(p))
        found = blocks(file.read_text())
        own = {(str(r.station_id), r.hour): r.net_add for r in rows if r.region == region}
        (ids,) = found["station_id"]
        assert sorted(ids, key=int) == ids and set(ids) == {i for i, _ in own}
        assert [list(map(int, row)) for row in found["net_add"]] == [[own[i, hour] for hour in range(24)] for i in ids]
        assert len(found["ini_bikes"]) == len(ids)


def test_region_assignment_input_lines_up(spark, tables_small, tmp_path):
    rows = flows.city_division_export(spark, tables_small, out_dir=str(tmp_path)).collect()
    (file,) = tmp_path.rglob("part-*")
    found = {name: values for name, (values,) in blocks(file.read_text()).items()}
    assert {len(v) for v in found.values()} == {len(rows)}
    written = zip(found["station_id"], found["net_flow_in"], found["net_flow_out"], found["Latitude"], strict=True)
    expected = [(str(r.station_id), str(r.net_flow_in), str(r.net_flow_out), r.latitude) for r in sorted(rows, key=lambda r: r.position)]
    assert [(i, a, b, pytest.approx(float(lat))) for i, a, b, lat in written] == expected


def test_popularity_reports_keep_their_order(spark, tables_small, tmp_path):
    popularity.period_popularity_reports(spark, tables_small, out_dir=str(tmp_path / "week")).count()
    popularity.popularity_report(spark, tables_small, out_dir=str(tmp_path / "all")).count()
    reports = sorted((tmp_path / "week").iterdir())
    assert len(reports) == 7 and all(lines(r, header=True) for r in reports)
    indexed = sorted((tmp_path / "all").iterdir())
    assert indexed
    for report in indexed:
        assert [int(r[0]) for r in lines(report, header=True)] == list(range(len(lines(report, header=True))))
