"""A store of observations from which small boxes are fetched quickly.

Observations are ordered along a space-filling curve, so each file holds points
that lie close together. A small table beside them lists every file's extent
and size. To fetch boxes, only files whose extent touches one are opened; inside
them the curve's order lets Parquet statistics skip row groups as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .boxes import assign_regions

# Observations per file, and the fewest files of a store: with few large
# files every box would touch most of them.
FILE_ROWS = 2_000_000
MIN_FILES = 256


def curve_place(lat: Column, lon: Column) -> Column:
    """Place on a Z-order curve: the bits of both coordinates, 16 each, taken
    in turns."""
    def spread(share: Column) -> Column:
        bits = F.floor(F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0)) * 65535).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread((lat + 90) / 180), 1).bitwiseOR(spread(lon / 360))


def write_box_store(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Write rows with ``lat`` and ``lon`` as a store, replacing what is there.
    Files are cut at equal numbers of rows, so crowded areas get more of them."""
    files = files or max(MIN_FILES, rows.count() // FILE_ROWS)
    place = curve_place(F.col("lat"), F.col("lon")).alias("place")
    ordered = rows.select(F.struct("*").alias("row"), place)
    # the row itself divides places that hold very many observations
    ordered = ordered.repartitionByRange(files, "place", F.xxhash64("row")).sortWithinPartitions("place")
    ordered.select("row.*").write.mode("overwrite").parquet(f"{path}/rows")
    stored = rows.sparkSession.read.parquet(f"{path}/rows")
    extents = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, f in (
            ("min", F.min), ("max", F.max))])
    extents.write.mode("overwrite").parquet(f"{path}/extents")


def touched_files(spark: SparkSession, path: str, boxes: list) -> DataFrame:
    """Files and the boxes that their extents touch: (region_id, file, n).
    Boxes are rows with region_id, lat1, lon1, lat2 and lon2; an inverted box
    touches nothing."""
    corners = F.lit([[float(b[c]) for c in ("lat1", "lon1", "lat2", "lon2")] for b in boxes] or [[1.0, 1.0, 0.0, 0.0]])
    ids = F.lit([int(b["region_id"]) for b in boxes] or [0])

    def touches(box: Column) -> Column:
        lat1, lon1, lat2, lon2 = (box[i] for i in range(4))
        return ((lat1 <= lat2) & (lon1 <= lon2) & (F.col("max_lat") >= lat1) & (F.col("min_lat") <= lat2)
                & (F.col("max_lon") >= lon1) & (F.col("min_lon") <= lon2))

    hits = F.array_compact(F.transform(corners, lambda box, i: F.when(touches(box), F.get(ids, i))))
    return spark.read.parquet(f"{path}/extents").select(F.explode(hits).alias("region_id"), "file", "n")


def read_boxes(spark: SparkSession, path: str, boxes: list) -> DataFrame:
    """The stored rows strictly inside each box, with its region_id; a row
    inside several boxes comes once for each. No other file is opened."""
    files = [row["file"] for row in touched_files(spark, path, boxes).select("file").distinct().collect()]
    rows = spark.read.parquet(f"{path}/rows")
    near = spark.read.schema(rows.schema).parquet(*files) if files else rows.limit(0)
    regions = spark.createDataFrame(
        [(int(b["region_id"]), *(float(b[c]) for c in ("lat1", "lon1", "lat2", "lon2")), None, None) for b in boxes],
        "region_id int, lat1 double, lon1 double, lat2 double, lon2 double, day1 int, day2 int")
    return assign_regions(near, regions, bounds="open")
