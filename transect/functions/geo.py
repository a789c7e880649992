"""Geographic expressions: boxes, grid cells and distances."""

from __future__ import annotations

import sys

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from transect.config import Box
from pyspark import cloudpickle

# Code in this module runs in Python workers; ship it by value so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_box(lon: Column, lat: Column, box: Box) -> Column:
    """True when the point lies in the box, edges included; false (never null) for missing values."""
    inside = lon.between(box.min_lon, box.max_lon) & lat.between(box.min_lat, box.max_lat)
    return F.coalesce(inside, F.lit(False))


def box_name(lon: Column, lat: Column, boxes: Sequence[Box], default: str | None = None) -> Column:
    """Name of the last box (in list order) that contains the point, else ``default``.

    The boxes are a small, fixed parameter list, so this is one projection: a reversed CASE chain
    that Catalyst compiles into the scan's code, with no join and no shuffle.
    """
    result = None
    for box in reversed(list(boxes)):
        cond = in_box(lon, lat, box)
        result = F.when(cond, F.lit(box.name)) if result is None else result.when(cond, F.lit(box.name))
    fallback = F.lit(default).cast("string")
    return fallback if result is None else result.otherwise(fallback)


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Index of the grid cell holding a coordinate: floor(degrees * cells_per_degree)."""
    return F.floor(degrees * F.lit(float(cells_per_degree))).cast("long")


# Radius used for haversine distances between app and photo positions (WGS84 equatorial radius).
HAVERSINE_RADIUS_M = 6378137.0


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = HAVERSINE_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere; null if any coordinate is null."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.sin(dphi / 2) ** 2 + F.cos(phi1) * F.cos(phi2) * F.sin(dlmb / 2) ** 2
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def vincenty_inverse(lon1, lat1, lon2, lat2, a=WGS84_A, f=WGS84_F, max_iter=200, tol=1e-12):
    """Vectorised Vincenty inverse solution on an ellipsoid; NaN where it does not converge.

    Inputs are NumPy arrays in degrees; the result is metres.
    """
    b = (1.0 - f) * a
    lon1, lat1, lon2, lat2 = (np.radians(np.asarray(x, dtype="float64")) for x in (lon1, lat1, lon2, lat2))
    big_l = lon2 - lon1
    u1 = np.arctan((1.0 - f) * np.tan(lat1))
    u2 = np.arctan((1.0 - f) * np.tan(lat2))
    sin_u1, cos_u1 = np.sin(u1), np.cos(u1)
    sin_u2, cos_u2 = np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    done = ~np.isfinite(lam)
    sin_sigma = cos_sigma = sigma = cos_sq_alpha = cos_2sm = np.zeros_like(lam)
    for _ in range(max_iter):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = np.sqrt((cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos_sq_alpha = 1.0 - sin_alpha**2
            cos_2sm = np.where(cos_sq_alpha == 0, 0.0, cos_sigma - 2.0 * sin_u1 * sin_u2 / cos_sq_alpha)
        c = f / 16.0 * cos_sq_alpha * (4.0 + f * (4.0 - 3.0 * cos_sq_alpha))
        lam_next = big_l + (1.0 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1.0 + 2.0 * cos_2sm**2))
        )
        converged = np.abs(lam_next - lam) <= tol
        lam = np.where(done, lam, lam_next)
        done = done | converged
        if done.all():
            break
    u_sq = cos_sq_alpha * (a * a - b * b) / (b * b)
    big_a = 1.0 + u_sq / 16384.0 * (4096.0 + u_sq * (-768.0 + u_sq * (320.0 - 175.0 * u_sq)))
    big_b = u_sq / 1024.0 * (256.0 + u_sq * (-128.0 + u_sq * (74.0 - 47.0 * u_sq)))
    delta_sigma = big_b * sin_sigma * (
        cos_2sm
        + big_b / 4.0 * (cos_sigma * (-1.0 + 2.0 * cos_2sm**2)
                         - big_b / 6.0 * cos_2sm * (-3.0 + 4.0 * sin_sigma**2) * (-3.0 + 4.0 * cos_2sm**2))
    )
    dist = b * big_a * (sigma - delta_sigma)
    dist = np.where(sin_sigma == 0, 0.0, dist)
    return np.where(done, dist, np.nan)


def nearly_opposite_distance(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """Geodesic distance in metres between points almost opposite on the globe.

    The inverse solution does not converge there. The shortest way crosses the circle that lies
    halfway between the points, so the distance is the least sum of the two ways over a point of
    that circle, found by zooming in on it.
    """
    def direction(lon: float, lat: float) -> np.ndarray:
        lon, lat = np.radians([lon, lat])
        return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    across = direction(lon1, lat1) - direction(lon2, lat2)
    across /= np.linalg.norm(across)
    side = np.cross(across, np.eye(3)[np.argmin(np.abs(across))])
    side /= np.linalg.norm(side)
    up = np.cross(across, side)
    middle, reach = 0.0, np.pi
    for _ in range(10):
        angles = middle + np.linspace(-reach, reach, 181)
        points = np.outer(np.cos(angles), side) + np.outer(np.sin(angles), up)
        lon, lat = np.degrees(np.arctan2(points[:, 1], points[:, 0])), np.degrees(np.arcsin(np.clip(points[:, 2], -1, 1)))
        same = np.ones_like(lon)
        ways = vincenty_inverse(lon1 * same, lat1 * same, lon, lat) + vincenty_inverse(lon, lat, lon2 * same, lat2 * same)
        best = int(np.nanargmin(ways))
        middle, reach = angles[best], reach / 30
    return float(ways[best])


@pandas_udf(DoubleType())
def _vincenty_udf(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    dist = vincenty_inverse(lon1.to_numpy("float64", na_value=np.nan), lat1.to_numpy("float64", na_value=np.nan),
                            lon2.to_numpy("float64", na_value=np.nan), lat2.to_numpy("float64", na_value=np.nan))
    for i in np.flatnonzero(np.isnan(dist)):
        ends = [float(x.iloc[i]) for x in (lon1, lat1, lon2, lat2) if pd.notna(x.iloc[i])]
        if len(ends) == 4 and np.isfinite(ends).all():
            dist[i] = nearly_opposite_distance(*ends)
    out = pd.Series(dist, index=lon1.index)
    return out.where(np.isfinite(out), None)


def geodesic_distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Shortest distance in metres on the WGS84 ellipsoid (Vincenty); null if a value is missing.

    Runs as an Arrow-batched pandas UDF: the iteration has no closed form in SQL.
    """
    present = lon1.isNotNull() & lat1.isNotNull() & lon2.isNotNull() & lat2.isNotNull()
    return F.when(present, _vincenty_udf(lon1, lat1, lon2, lat2))
