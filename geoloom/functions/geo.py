"""Distance, projection and grid arithmetic as Spark column expressions.

Everything here builds JVM-side expressions (no Python UDFs), so it stays
inside whole-stage code generation when used on flat columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every great-circle distance, in metres.
EARTH_RADIUS_M = 6371008.8
# Metres per degree of latitude for the planar approximations.
METRES_PER_DEGREE = 111195.0
# Reference latitude of the city for planar x/y projections.
CITY_LAT = 44.15
CITY_LON = 10.2
COS_CITY_LAT = math.cos(math.radians(CITY_LAT))
# Epoch second of 2025-03-01 00:00:00 UTC, the start of the study month.
MONTH_START = 1740787200
DAY_S = 86400
HOUR_S = 3600


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two lon/lat points."""
    lon1, lat1, lon2, lat2 = (col(c) for c in (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """The same distance as a SQL expression, for use inside lambdas."""
    return (
        f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1.0, "
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))"
    )


def planar_y(lat, origin: float = 0.0) -> Column:
    """Metres north of ``origin``."""
    return (col(lat) - F.lit(origin)) * F.lit(METRES_PER_DEGREE)


def micro(c) -> Column:
    """Integer micro-degrees, ``round(deg * 1e6)``, for exact grid tests."""
    return F.round(col(c) * F.lit(1e6)).cast("long")


def floor_div(num: Column, den: int) -> Column:
    """Floor division of a long column by a positive constant."""
    return F.floor(num / F.lit(den)).cast("long")


def in_city(lon, lat) -> Column:
    """Inside the study area lon [10.0, 10.4], lat [44.0, 44.3], closed."""
    return col(lon).between(10.0, 10.4) & col(lat).between(44.0, 44.3)


def utc_hour(t) -> Column:
    """UTC hour of day (0-23) of an epoch second, independent of the session zone."""
    return F.floor(F.pmod(col(t), F.lit(DAY_S)) / F.lit(HOUR_S)).cast("int")


def utc_date(t) -> Column:
    """UTC calendar date of an epoch second, independent of the session zone."""
    return F.date_from_unix_date(F.floor(col(t) / F.lit(DAY_S)).cast("int"))
