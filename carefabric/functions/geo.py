"""Lambert-93 (EPSG:2154) to geographic degrees, as native column math.

Lambert-93 is a Lambert conformal conic projection on the GRS80 ellipsoid with
standard parallels 44 and 49 degrees north, latitude of origin 46.5 degrees,
central meridian 3 degrees east and false origin (700000, 6600000).  RGF93 is
taken as WGS84.  The inverse is closed form (Snyder, Map Projections: A Working
Manual, USGS Professional Paper 1395, 1987, equations 15-9 to 15-11, 3-5 and 7-9):
the isometric radius gives the conformal latitude, a short sine series
turns it into the geodetic latitude, and one step of the exact fixed-point
equation refines it to full double precision.  The constants below are derived from
those defining parameters when the module loads.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defining parameters of EPSG:2154.
SEMI_MAJOR = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLELS = (44.0, 49.0)
LATITUDE_OF_ORIGIN = 46.5
CENTRAL_MERIDIAN = 3.0
FALSE_EASTING = 700000.0
FALSE_NORTHING = 6600000.0


def _cone_constants():
    f = 1.0 / INVERSE_FLATTENING
    e2 = f * (2.0 - f)
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1.0 - e2 * math.sin(phi) ** 2)

    def t(phi):
        es = e * math.sin(phi)
        return math.tan(math.pi / 4.0 - phi / 2.0) / ((1.0 - es) / (1.0 + es)) ** (e / 2.0)

    p1, p2 = (math.radians(v) for v in STANDARD_PARALLELS)
    p0 = math.radians(LATITUDE_OF_ORIGIN)
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = SEMI_MAJOR * big_f * t(p0) ** n
    # Series from conformal to geodetic latitude (Snyder 3-5).
    e4, e6, e8 = e2 ** 2, e2 ** 3, e2 ** 4
    series = (
        e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360,
        7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520,
        7 * e6 / 120 + 81 * e8 / 1120,
        4279 * e8 / 161280,
    )
    return n, SEMI_MAJOR * big_f, rho0 + FALSE_NORTHING, series, e


CONE_N, CONE_C, NORTHING_OF_APEX, LATITUDE_SERIES, ECCENTRICITY = _cone_constants()


def lambert93_to_degrees(x: Column, y: Column) -> tuple[Column, Column]:
    """(longitude, latitude) in degrees for Lambert-93 easting and northing in metres."""
    dx = x - F.lit(FALSE_EASTING)
    dy = F.lit(NORTHING_OF_APEX) - y
    r = F.sqrt(dx * dx + dy * dy)
    longitude = F.lit(CENTRAL_MERIDIAN) + F.degrees(F.atan2(dx, dy) / F.lit(CONE_N))
    t = F.pow(r / F.lit(CONE_C), F.lit(1.0 / CONE_N))
    chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
    phi = chi
    for k, coef in enumerate(LATITUDE_SERIES, start=1):
        phi = phi + F.lit(coef) * F.sin(F.lit(2.0 * k) * chi)
    # One step of the exact fixed-point equation (Snyder 7-9) removes the series' truncation error.
    es = F.lit(ECCENTRICITY) * F.sin(phi)
    phi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(
        t * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(ECCENTRICITY / 2)))
    return longitude, F.degrees(phi)


def is_lambert93(source: Column) -> Column:
    """The registry names Lambert-93 points with 'LAMBERT_93' in the source (case-sensitive)."""
    return F.contains(source, F.lit("LAMBERT_93"))


def usable_point(x: Column, y: Column, source: Column) -> Column:
    return source.isNotNull() & x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def to_position(x: Column, y: Column, source: Column) -> tuple[Column, Column, Column]:
    """(longitude, latitude, reprojected) for a registry point.

    Lambert-93 points are converted; points of other projections (overseas
    UTM zones) are copied unchanged and flagged as not reprojected.  A null
    source or a null or NaN coordinate gives three nulls.
    """
    ok = usable_point(x, y, source)
    lam = is_lambert93(source)
    lon, lat = lambert93_to_degrees(x, y)
    return (
        F.when(ok, F.when(lam, lon).otherwise(x)),
        F.when(ok, F.when(lam, lat).otherwise(y)),
        F.when(ok, lam),
    )
