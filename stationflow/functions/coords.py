"""Station positions as grouping keys and as routing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.constants import COORD_DECIMALS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_coord(c: str | Column, decimals: int = COORD_DECIMALS) -> Column:
    """Round a coordinate half away from zero, so that a position can be a key.

    Spark rounds the shortest decimal form of the double, which is what a
    reader of the stored value sees; rounding twice changes nothing.
    """
    return F.round(_col(c), decimals)


def coord_text(c: str | Column, decimals: int = COORD_DECIMALS) -> Column:
    """Rounded coordinate as text: trailing zeros trimmed, one decimal kept,
    never in exponent form (``-0.0005`` stays ``-0.0005``, 3 prints ``3.0``)."""
    fixed = round_coord(c, decimals).cast(f"decimal(18,{decimals})").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def position_key(first: str | Column, second: str | Column, decimals: int = COORD_DECIMALS) -> Column:
    """``"first,second"`` of two rounded coordinates; null if either is null.

    Routing order is ``lon,lat``; map order is ``lat,lon``.
    """
    return F.concat(coord_text(first, decimals), F.lit(","), coord_text(second, decimals))


def parse_position(coordinates: str | Column) -> tuple[Column, Column]:
    """(latitude, longitude) from ``"lon,lat"`` text; both null unless it holds
    exactly two finite numbers."""
    parts = F.split(_col(coordinates), ",")
    lon = F.get(parts, 0).try_cast("double")
    lat = F.get(parts, 1).try_cast("double")
    ok = (
        (F.size(parts) == 2)
        & lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & (F.abs(lon) != float("inf"))
        & (F.abs(lat) != float("inf"))
    )
    return F.when(ok, lat), F.when(ok, lon)


def position_parses(coordinates: str | Column) -> Column:
    """True when ``"lon,lat"`` text holds two finite numbers."""
    lat, _ = parse_position(coordinates)
    return lat.isNotNull()
