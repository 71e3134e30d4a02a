"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files stationflow.zip stationflow/__main__.py hourly_net_add /data/tables /data/out/net_add --week 2
    python -m stationflow hourly_net_add /data/tables /tmp/net_add --week 2 --local

Under ``spark-submit`` the cluster's master and settings apply; set
``spark.checkpoint.dir`` to a folder all executors share. Jobs that also
export files write them beside the result, in ``<out>_files``.
"""

from __future__ import annotations

import argparse
import inspect

from stationflow.plans import curation, flows, network, popularity, quality, replies, routes, stations, trip_views
from stationflow.session import build_session

MODULES = [popularity, trip_views, flows, stations, quality, routes, replies, curation, network]


def jobs() -> dict:
    """Every public job of the plans modules: functions taking (spark, tables, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="stationflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("tables", help="folder holding <name>.parquet input tables")
    parser.add_argument("out", help="folder to write the result to, as Parquet")
    parser.add_argument("--week", type=int)
    parser.add_argument("--year", type=int)
    parser.add_argument("--day", type=int)
    parser.add_argument("--hour", type=int)
    parser.add_argument("--k", type=int)
    parser.add_argument("--fuel-price", dest="fuel_price")
    parser.add_argument("--local", action="store_true", help="run on local[*] instead of the submitted master")
    args = parser.parse_args(argv)
    fn = table[args.job]
    accepted = inspect.signature(fn).parameters
    options = {
        key: value
        for key, value in vars(args).items()
        if key in accepted and key not in ("tables",) and value is not None
    }
    spark = build_session("local[*]" if args.local else None)
    if "out_dir" in accepted:
        options["out_dir"] = f"{args.out.rstrip('/')}_files"
    fn(spark, args.tables, **options).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
