"""Nearest observation of another satellite, searched cube by cube.

Positions are points on a sphere in space, so neither the poles nor the
meridian where longitudes start again need special care. Space is cut into
cubes much wider than the search distance. Each observation is sent to its own
cube and, near a border, also to the cubes that its partners may lie in, so one
shuffle brings all partners together. Inside a task the search starts with a
small radius and grows only for positions that have found nothing yet, so dense
passes do not pair every point with all others around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Each search radius as a part of the largest.
RADIUS_STEPS = (1 / 64, 1 / 8, 1)
AXES = ("x", "y", "z")
CUBE = [f"c{axis}" for axis in AXES]
# Side of a cube, in largest search distances.
CUBE_SIDE = 32
# Cubes are searched together until they hold this many observations.
SEARCH_ROWS = 100_000
# Pairs whose distances are held at once.
PAIRS = 2_000_000
# Distances are rounded to metres.
ROUNDING_KM = 0.001
FOUND = ("file_name string, line_no int, day_no int, satellite int, lat double, lon double, speed double, "
         "km double, match_file string, match_line int, match_speed double, match_satellite int")


def great_circle_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Distance on the sphere, rounded to metres."""
    a, b = np.radians(lat1), np.radians(lat2)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return np.round(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0))), 3)


def _cell(day: np.ndarray, x: np.ndarray, y: np.ndarray, z: np.ndarray, side: float) -> np.ndarray:
    """A number for the date and the small cube of each point. Different cubes
    may share one; distances and dates are compared afterwards."""
    cell = day.astype(np.int64)
    for axis in (x, y, z):
        cell = cell * 1_000_003 + np.floor(axis / side).astype(np.int64)
    return cell


def _search(p: dict[str, np.ndarray], max_km: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest partner of every position (-1 without one) and its distance.
    Positions are in the order that decides between equal distances."""
    best, best_km = np.full(len(p["day"]), -1), np.full(len(p["day"]), np.inf)
    for step in RADIUS_STEPS:
        radius = max_km * step
        reach = radius + ROUNDING_KM
        cells = _cell(p["day"], p["x"], p["y"], p["z"], 2 * reach)
        order = np.argsort(cells, kind="stable")
        cells, first, size = np.unique(cells[order], return_index=True, return_counts=True)
        satellites = p["satellite"][order]
        low, high = np.minimum.reduceat(satellites, first), np.maximum.reduceat(satellites, first)
        searching = np.flatnonzero(best < 0)
        for shift in product((-reach, reach), repeat=3):
            near = _cell(p["day"][searching], *[p[axis][searching] + s for axis, s in zip(AXES, shift)], 2 * reach)
            at = np.minimum(np.searchsorted(cells, near), len(cells) - 1)
            own = p["satellite"][searching]
            hit = (cells[at] == near) & ((low[at] != own) | (high[at] != own))
            left, at = searching[hit], at[hit]
            blocks = np.cumsum(size[at]) // PAIRS
            for block in np.split(np.arange(len(left)), np.flatnonzero(np.diff(blocks)) + 1):
                n = size[at[block]]
                a = np.repeat(left[block], n)
                b = order[np.arange(n.sum()) + np.repeat(first[at[block]] - np.cumsum(n) + n, n)]
                other = (p["satellite"][a] != p["satellite"][b]) & (p["day"][a] == p["day"][b])
                a, b = a[other], b[other]
                km = great_circle_km(p["lat"][a], p["lon"][a], p["lat"][b], p["lon"][b])
                a, b, km = a[km <= radius], b[km <= radius], km[km <= radius]
                nearest = np.lexsort((b, km, a))
                nearest = nearest[np.diff(a[nearest], prepend=-1) != 0]
                a, b, km = a[nearest], b[nearest], km[nearest]
                better = (km < best_km[a]) | ((km == best_km[a]) & (b < best[a]))
                best[a[better]], best_km[a[better]] = b[better], km[better]
    return best, best_km


def _matched(rows: pd.DataFrame, max_km: float) -> pd.DataFrame:
    """The observations at home in these cubes that have a partner, once each."""
    codes, names = pd.factorize(rows["file_name"], sort=True)
    line = codes.astype(np.int64) << 32 | rows["line_no"].to_numpy(np.int64)
    place = [rows[c].to_numpy() for c in ("day_no", "satellite", "lat", "lon")]
    order = np.lexsort((~rows["home"].to_numpy(bool), line, *place))
    rows, line = rows.iloc[order], line[order]
    new_place = np.zeros(len(rows), bool)
    new_place[0] = True
    for values in place:
        new_place[1:] |= np.diff(values[order]) != 0
    new_line = new_place | (np.diff(line, prepend=-1) != 0)
    # observations at one position are searched once, in the order of their first lines
    firsts = np.flatnonzero(new_place)
    by_line = np.argsort(line[firsts], kind="stable")
    number = np.empty(len(firsts), np.int64)
    number[by_line] = np.arange(len(firsts))
    position = number[np.cumsum(new_place) - 1]
    firsts = rows.iloc[firsts[by_line]]
    lat, lon = np.radians(firsts["lat"].to_numpy()), np.radians(firsts["lon"].to_numpy())
    best, km = _search({
        "day": firsts["day_no"].to_numpy(), **{c: firsts[c].to_numpy() for c in ("satellite", "lat", "lon")},
        "x": EARTH_RADIUS_KM * np.cos(lat) * np.cos(lon), "y": EARTH_RADIUS_KM * np.cos(lat) * np.sin(lon),
        "z": EARTH_RADIUS_KM * np.sin(lat)}, max_km)
    kept = new_line & rows["home"].to_numpy(bool) & (best[position] >= 0)
    partner = firsts.iloc[best[position[kept]]]
    return rows[kept].drop(columns=["home", *CUBE]).assign(
        km=km[position[kept]], match_file=partner["file_name"].to_numpy(), match_line=partner["line_no"].to_numpy(),
        match_speed=partner["speed"].to_numpy(), match_satellite=partner["satellite"].to_numpy())


def _whole_cubes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted batches put together so that no cube of a date is divided."""
    waiting, n, enough = [], 0, SEARCH_ROWS
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= enough:
            rows = pd.concat(waiting, ignore_index=True)
            cube = rows[["day_no", *CUBE]].to_numpy()
            last = int((cube != cube[-1]).any(axis=1).sum())  # where the last cube begins
            if last:
                yield rows[:last]
            waiting, n = [rows[last:]], n - last
            enough = max(SEARCH_ROWS, 2 * n)
    if n:
        yield pd.concat(waiting, ignore_index=True)


def nearest_partners(observations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Every observation that another satellite has a partner for on the same
    date, with its nearest ``match`` (km, file_name, line_no, speed,
    satellite). Ties go to the smallest file and line. An observation that
    comes more than once is returned once."""
    reach, side = max_km + ROUNDING_KM, CUBE_SIDE * max_km
    lat, lon = F.radians("lat"), F.radians("lon")
    rows = observations.select(
        "file_name", "line_no", F.unix_date("date").alias("day_no"), "satellite", "lat",
        F.pmod("lon", F.lit(360.0)).alias("lon"), "speed")
    points = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}

    def cube(axis: str, shift: float = 0.0) -> Column:
        return F.floor((points[axis] * EARTH_RADIUS_KM + shift) / side).cast("int")

    def reached(axis: str) -> Column:
        return F.array_distinct(F.array(cube(axis, -reach), cube(axis, reach)))

    rows = rows.select("*", F.struct(*[cube(axis).alias(f"c{axis}") for axis in AXES]).alias("own"),
                       F.explode(reached("x")).alias("cx"))
    rows = rows.select("*", F.explode(reached("y")).alias("cy")).select("*", F.explode(reached("z")).alias("cz"))
    rows = rows.withColumn("home", F.struct(*CUBE) == F.col("own")).drop("own")
    rows = rows.repartition("day_no", *CUBE).sortWithinPartitions("day_no", *CUBE)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_cubes(batches):
            yield _matched(part, max_km)

    return rows.mapInPandas(search, FOUND).select(
        "file_name", "line_no", F.date_from_unix_date("day_no").alias("date"), "satellite", "lat", "lon", "speed",
        F.struct("km", F.col("match_file").alias("file_name"), F.col("match_line").alias("line_no"),
                 F.col("match_speed").alias("speed"), F.col("match_satellite").alias("satellite")).alias("match"))
