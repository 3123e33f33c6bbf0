"""Selecting observations by latitude/longitude boxes and day ranges.

Box conventions:

* ``bounds='open'``   -> ``lat1 < lat < lat2`` (edges excluded)
* ``bounds='closed'`` -> ``lat1 <= lat <= lat2`` (edges included)
* ``corners='min_first'`` reads a line as minimum corner then maximum corner;
  ``corners='max_first'`` reads the maximum corner first.

Corners are never reordered, so an inverted box matches nothing.

Assigning points to many boxes is a range join, which Spark would run as a
nested loop. Here each box is exploded into the grid cells it touches, each
point computes its one cell, and the join is an equi-join on the cell
followed by the exact box test. The exploded box table is broadcast only
after its size is checked; otherwise it is a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, materialize

# Largest number of (box, cell) pairs the grid may produce before the cell
# size is doubled.
MAX_GRID_CELLS = 1_000_000
# Longitudes run to 360 degrees.
WORLD_DEGREES = 360.0


def _bounds(box, corners: str):
    """(lat_lo, lon_lo, lat_hi, lon_hi) of a box given as a row or dict."""
    get = box.__getitem__
    if corners == "min_first":
        return get("lat1"), get("lon1"), get("lat2"), get("lon2")
    if corners == "max_first":
        return get("lat2"), get("lon2"), get("lat1"), get("lon1")
    raise ValueError(f"unknown corners convention: {corners}")


def box_condition(lat: Column, lon: Column, lat_lo, lon_lo, lat_hi, lon_hi,
                  bounds: str = "open") -> Column:
    """Point-in-box test; bounds may be literals or columns."""
    if bounds == "open":
        return (lat > lat_lo) & (lat < lat_hi) & (lon > lon_lo) & (lon < lon_hi)
    if bounds == "closed":
        return (lat >= lat_lo) & (lat <= lat_hi) & (lon >= lon_lo) & (lon <= lon_hi)
    raise ValueError(f"unknown bounds convention: {bounds}")


def day_condition(day: Column, day1, day2, days: str) -> Column:
    """Day-range test: 'ignore', 'half_open' (d1 <= day < d2) or 'open'
    (d1 < day < d2). A region without days matches every day, null ones too."""
    if days == "ignore":
        return F.lit(True)
    d1 = day1 if isinstance(day1, Column) else F.lit(day1)
    d2 = day2 if isinstance(day2, Column) else F.lit(day2)
    if days == "half_open":
        inside = (day >= d1) & (day < d2)
    elif days == "open":
        inside = (day > d1) & (day < d2)
    else:
        raise ValueError(f"unknown day range convention: {days}")
    no_days = d1.isNull() & d2.isNull()
    return no_days | F.coalesce(inside, F.lit(False))


def filter_box(df: DataFrame, box, bounds: str = "open", corners: str = "min_first",
               lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows inside one box given as literal corners (pushed into the scan)."""
    lat_lo, lon_lo, lat_hi, lon_hi = _bounds(box, corners)
    cond = box_condition(F.col(lat), F.col(lon), F.lit(lat_lo), F.lit(lon_lo),
                         F.lit(lat_hi), F.lit(lon_hi), bounds)
    return df.where(cond)


def filter_satellites(df: DataFrame, ids=(0, 1), col: str = "satellite") -> DataFrame:
    """Rows whose satellite is in a list; null satellites are left out."""
    return df.where(F.col(col).isin(*ids))


def _cell(x: Column, size: float) -> Column:
    """Grid cell of a coordinate. What lies beyond the world's range shares its
    outermost cells, so that a box of any size touches a bounded number."""
    inside = F.greatest(F.least(x, F.lit(WORLD_DEGREES)), F.lit(-WORLD_DEGREES))
    return F.floor(inside / F.lit(size)).cast("long")


def box_cells(regions: DataFrame, corners: str = "min_first",
              max_cells: int = MAX_GRID_CELLS) -> tuple[DataFrame, float]:
    """Explode each usable box into the grid cells it touches.

    Returns the (box, cell) table and the cell size in degrees. The cell size
    starts at one degree and doubles until the table is at most
    ``max_cells`` rows, so very large boxes never explode the table.
    Inverted boxes produce no cells.
    """
    if corners == "min_first":
        lo_lat, lo_lon, hi_lat, hi_lon = "lat1", "lon1", "lat2", "lon2"
    elif corners == "max_first":
        lo_lat, lo_lon, hi_lat, hi_lon = "lat2", "lon2", "lat1", "lon1"
    else:
        raise ValueError(f"unknown corners convention: {corners}")
    boxes = regions.select(
        "region_id", "day1", "day2",
        F.col(lo_lat).alias("lat_lo"), F.col(lo_lon).alias("lon_lo"),
        F.col(hi_lat).alias("lat_hi"), F.col(hi_lon).alias("lon_hi"),
    ).where((F.col("lat_lo") <= F.col("lat_hi")) & (F.col("lon_lo") <= F.col("lon_hi")))
    boxes = materialize(boxes)

    size = 1.0
    while True:
        n_cells = boxes.select(F.sum(
            (_cell(F.col("lat_hi"), size) - _cell(F.col("lat_lo"), size) + 1)
            * (_cell(F.col("lon_hi"), size) - _cell(F.col("lon_lo"), size) + 1)
        )).first()[0] or 0
        if n_cells <= max_cells or size >= 2 * WORLD_DEGREES:
            break
        size *= 2
    cells = (boxes
             .withColumn("cell_lat", F.explode(F.sequence(_cell(F.col("lat_lo"), size),
                                                          _cell(F.col("lat_hi"), size))))
             .withColumn("cell_lon", F.explode(F.sequence(_cell(F.col("lon_lo"), size),
                                                          _cell(F.col("lon_hi"), size)))))
    return cells, size


def assign_regions(points: DataFrame, regions: DataFrame, bounds: str = "closed",
                   corners: str = "min_first", days: str = "ignore",
                   lat: str = "lat", lon: str = "lon", day: str = "day") -> DataFrame:
    """One row per (point, containing box): the point's columns plus
    ``region_id``. Points inside no box give no row; points in overlapping
    boxes give one row per box; null coordinates never match."""
    cells, size = box_cells(regions, corners)
    side = broadcast_if_small(cells)
    keyed = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
             .withColumn("_cell_lat", _cell(F.col(lat), size))
             .withColumn("_cell_lon", _cell(F.col(lon), size)))
    p = F.col
    cond = ((p("_cell_lat") == side["cell_lat"]) & (p("_cell_lon") == side["cell_lon"])
            & box_condition(keyed[lat], keyed[lon], side["lat_lo"], side["lon_lo"],
                            side["lat_hi"], side["lon_hi"], bounds))
    if days != "ignore":
        cond = cond & day_condition(keyed[day], side["day1"], side["day2"], days)
    joined = keyed.join(side, cond, "inner")
    return joined.select(side["region_id"], *[keyed[c] for c in points.columns])


def inside_any_region(points: DataFrame, regions: DataFrame, bounds: str = "open",
                      corners: str = "min_first", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Points inside at least one box, each input row once (a semi join, so
    overlapping boxes never repeat a row)."""
    cells, size = box_cells(regions, corners)
    side = broadcast_if_small(cells)
    keyed = (points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
             .withColumn("_cell_lat", _cell(F.col(lat), size))
             .withColumn("_cell_lon", _cell(F.col(lon), size)))
    cond = ((keyed["_cell_lat"] == side["cell_lat"]) & (keyed["_cell_lon"] == side["cell_lon"])
            & box_condition(keyed[lat], keyed[lon], side["lat_lo"], side["lon_lo"],
                            side["lat_hi"], side["lon_hi"], bounds))
    return keyed.join(side, cond, "left_semi").select(*points.columns)


def multi_region_select(rows: DataFrame, regions: DataFrame, first_box,
                        bounds: str = "open", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The distinct rows inside the first box, followed by every row inside
    each later box with repeats kept (a row in k later boxes appears k more
    times). ``first_box`` is the first usable region's row, or None when the
    configuration has no usable box, in which case every row is returned."""
    if first_box is None:
        return rows
    first = filter_box(rows, first_box, bounds, lat=lat, lon=lon).distinct()
    later = regions.where(F.col("region_id") != first_box["region_id"])
    rest = assign_regions(rows, later, bounds=bounds, lat=lat, lon=lon).drop("region_id")
    return first.unionByName(rest)
