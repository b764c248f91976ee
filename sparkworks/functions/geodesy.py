"""Geodesic distance on the WGS-84 ellipsoid (Vincenty's inverse formula), vectorised.

The formula is iterative per pair, so it runs as an Arrow-batched pandas UDF
with NumPy arrays: each batch iterates all of its pairs at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# WGS-84 semi-axes in metres and the derived flattening.
SEMI_MAJOR = 6378137.0
SEMI_MINOR = 6356752.3142
FLATTENING = (SEMI_MAJOR - SEMI_MINOR) / SEMI_MAJOR


def vincenty_metres(lat1, lon1, lat2, lon2, max_iter: int = 200, tol: float = 1e-12) -> np.ndarray:
    """Distances in metres; NaN where the iteration does not converge (near-antipodal points)."""
    a, b, f = SEMI_MAJOR, SEMI_MINOR, FLATTENING
    lat1, lon1, lat2, lon2 = (np.radians(np.asarray(x, dtype=float)) for x in (lat1, lon1, lat2, lon2))
    u1 = np.arctan((1 - f) * np.tan(lat1))
    u2 = np.arctan((1 - f) * np.tan(lat2))
    big_l = lon2 - lon1
    lam = big_l.copy()
    sin_u1, cos_u1, sin_u2, cos_u2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    done = np.zeros(lam.shape, dtype=bool)
    sin_sigma = cos_sigma = sigma = cos2_alpha = cos_2sm = np.zeros(lam.shape)
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(max_iter):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            sin_sigma = np.sqrt((cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
            cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, cos_u1 * cos_u2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha ** 2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * sin_u1 * sin_u2 / cos2_alpha)
            c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
            lam_new = big_l + (1 - c) * f * sin_alpha * (
                sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm ** 2)))
            done = np.abs(lam_new - lam) < tol
            lam = lam_new
            if done.all():
                break
        u_sq = cos2_alpha * (a ** 2 - b ** 2) / b ** 2
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        delta = big_b * sin_sigma * (cos_2sm + big_b / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm ** 2) - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma ** 2) * (-3 + 4 * cos_2sm ** 2)))
        dist = b * big_a * (sigma - delta)
    return np.where(done, dist, np.nan)


def _halfway(lat, lon, turn) -> tuple[np.ndarray, np.ndarray]:
    """The point a quarter of the globe away from (lat, lon), in the direction ``turn``; in degrees."""
    phi, lam = np.radians(lat), np.radians(lon)
    east, north = np.sin(turn), np.cos(turn)
    x = -np.sin(phi) * np.cos(lam) * north - np.sin(lam) * east
    y = -np.sin(phi) * np.sin(lam) * north + np.cos(lam) * east
    return np.degrees(np.arcsin(np.clip(np.cos(phi) * north, -1, 1))), np.degrees(np.arctan2(y, x))


def _opposite_metres(lat1, lon1, lat2, lon2, directions: int = 64, rounds: int = 40) -> np.ndarray:
    """Distances of nearly opposite points: the shortest way through any point halfway round.

    Both halves are short enough for the formula.  The best of some directions is narrowed down by
    golden sections; the length is flat there, so it is exact long before the direction is."""
    def length(turn):
        at = _halfway(lat1, lon1, turn)
        return vincenty_metres(lat1, lon1, *at) + vincenty_metres(*at, lat2, lon2)

    step = 2 * np.pi / directions
    best = np.argmin([length(np.full(len(lat1), k * step)) for k in range(directions)], axis=0) * step
    low, high, golden = best - step, best + step, (np.sqrt(5) - 1) / 2
    for _ in range(rounds):
        one, two = high - golden * (high - low), low + golden * (high - low)
        left = length(one) < length(two)
        low, high = np.where(left, low, one), np.where(left, two, high)
    return length((low + high) / 2)


def geodesic_metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Distances in metres for all pairs of points, nearly opposite ones included; NaN for NaN."""
    points = [np.asarray(x, dtype=float) for x in (lat1, lon1, lat2, lon2)]
    points[3] = points[1] + (points[3] - points[1] + 180) % 360 - 180  # the short way round
    found = vincenty_metres(*points)
    left = np.flatnonzero(np.isnan(found) & ~np.isnan(sum(points)))
    if len(left):
        found[left] = _opposite_metres(*[x[left] for x in points])
    return found


@pandas_udf(DoubleType())
def geodesic_distance(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """Metres between two points; null for null input."""
    d = geodesic_metres(lat1, lon1, lat2, lon2)
    return pd.Series(d).where(~np.isnan(d), None)
