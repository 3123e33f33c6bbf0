"""Jobs that find events: storms, satellite match-ups, unusual vitals and
heart beats.

Each public function takes ``(spark, data_dir, ...)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.days import ordinal_to_date
from ..functions.numbers import compute_once, strip
from ..operators.components import connected_components
from ..operators.matchup import nearest_partners
from ..session import stored
from ..sources import regions as regions_src
from ..sources import vitals as vitals_src
from ..sources import wind_lines as lines_src
from ..sources.tables import read_table
from . import wind as W

GALE = 17.2


# ---------------------------------------------------------------- storms ---

def neighbouring_tiles(tiles: DataFrame) -> DataFrame:
    """Pairs ``(tile, neighbour)`` that share a corner, each tile with itself
    too. Longitudes 0 and 360 are one meridian."""
    def corner(lat: str, lon: str) -> Column:
        return F.struct(F.col(lat).alias("lat"), F.pmod(F.col(lon), F.lit(360.0)).alias("lon"))

    corners = tiles.select(F.col("region_id").alias("tile"), F.explode(F.array(
        *[corner(lat, lon) for lat in ("lat1", "lat2") for lon in ("lon1", "lon2")])).alias("corner"))
    return corners.join(corners.withColumnRenamed("tile", "neighbour"), "corner").select("tile", "neighbour").distinct()


def join_storms(cells: DataFrame, neighbours: DataFrame) -> DataFrame:
    """One row per storm: a largest set of cells (``tile``, ``date``,
    ``max_speed``) connected over neighbouring tiles on the same or the next
    date."""
    # ordered by date, then tile, so a storm's smallest cell is its first
    cell = F.shiftleft(F.unix_date("date").cast("long"), 32) + F.col("tile")
    cells = stored(cells.withColumn("cell", cell), "storm_cells")
    reached = cells.join(neighbours, "tile").select(
        F.col("cell").alias("a"), F.col("neighbour").alias("tile"),
        F.explode(F.array("date", F.date_add("date", 1))).alias("date"))
    links = reached.join(cells, ["tile", "date"]).select("a", F.col("cell").alias("b"))
    storms = cells.join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left")
    place = F.struct("date", "tile")
    found = storms.groupBy(F.coalesce("root", "cell").alias("storm")).agg(
        F.min(place).alias("first"), F.max("date").alias("last_date"),
        F.count_distinct("date").cast("int").alias("n_days"), F.count_distinct("tile").cast("int").alias("n_tiles"),
        F.count("*").alias("n_cells"), F.max("max_speed").alias("max_speed"),
        F.min_by(place, F.struct(-F.col("max_speed"), place)).alias("peak"))
    return found.select(F.col("first.date").alias("first_date"), F.col("first.tile").alias("first_tile"), "last_date",
                        "n_days", "n_tiles", "n_cells", "max_speed", F.col("peak.date").alias("peak_date"),
                        F.col("peak.tile").alias("peak_tile"))


def storm_tracks(spark: SparkSession, data_dir: str, conf: str = "tiles5", threshold: float = GALE) -> DataFrame:
    """Storms over the tiles of a configuration: where and when gale-force
    wind began, how far it spread, how long it lasted and where it peaked."""
    tiles = regions_src.usable_regions(read_table(spark, data_dir, "region_conf"), conf)
    cells = W.tile_daily_summary(spark, data_dir, conf).groupBy(
        F.col("region_id").alias("tile"), ordinal_to_date("day").alias("date")).agg(
            F.max("max_speed").alias("max_speed")).where(F.col("max_speed") >= threshold)
    return join_storms(cells, neighbouring_tiles(tiles))


# ------------------------------------------------------------ match-ups ---

def matched_observations(spark: SparkSession, data_dir: str, max_km: float = 25.0) -> DataFrame:
    """Observations with their nearest partner of another satellite (``match``)
    and the difference of their speeds."""
    checked = lines_src.with_reason(read_table(spark, data_dir, "wind_lines"))
    return nearest_partners(lines_src.valid_with_copies(checked), max_km).withColumn("speed_diff", F.col("speed") - F.col("match.speed"))


def satellite_matchup(spark: SparkSession, data_dir: str, max_km: float = 25.0, steps: bool = True) -> DataFrame:
    """Pair each observation with the nearest one of another satellite on the
    same date, to compare how the satellites measure the same wind. Matches
    and speed differences per pair of satellites are printed."""
    found = matched_observations(spark, data_dir, max_km).select(
        "file_name", "line_no", "satellite", F.col("match.satellite").alias("partner"),
        F.col("match.file_name").alias("match_file"), F.col("match.line_no").alias("match_line"),
        F.col("match.km").alias("distance_km"), "speed_diff")
    if steps:
        found = stored(found, "matchup")
        found.groupBy("satellite", "partner").agg(
            F.count("*").alias("matches"), F.avg("speed_diff").alias("mean_diff"),
            F.sqrt(F.avg(F.col("speed_diff") * F.col("speed_diff"))).alias("rms_diff")).orderBy(
                "satellite", "partner").show(100, truncate=False)
    return found.drop("satellite", "partner")


# --------------------------------------------------------------- vitals ---

# A zero here means that the heart rate sensor was off.
ZERO_IS_OFF = ("bpm_min", "bpm_max", "bpm_avg")
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def vitals_alerts(readings: DataFrame, min_history: int = 10, deviations: float = 3.0) -> DataFrame:
    """Values far from the same patient's earlier ones, one row per reading
    and measure.

    Histories are running sums: over whole earlier days first, then inside the
    day, so that even a patient with very many readings is spread over tasks.
    Values are taken relative to the measure's median, which keeps the sums
    exact enough for the deviation.
    """
    time = F.when(F.col("registered_at").rlike(TIME_TEXT), F.col("registered_at").try_cast("timestamp_ntz"))
    rows = readings.withColumn("patient", strip("patient_id")).withColumn("day", F.to_date(time)).where(
        "patient <> '' AND day IS NOT NULL")
    values = F.array(*[F.struct(F.lit(m).alias("measure"), (F.nullif(F.col(m), F.lit(0.0)) if m in ZERO_IS_OFF
                                                            else F.col(m)).alias("value")) for m in vitals_src.MEASURES])
    rows = rows.select("file_name", "line_no", "patient", "registered_at", "day", F.inline(values)).where(
        "value IS NOT NULL")
    rows = stored(rows, "measured")
    medians = rows.groupBy("measure").agg(F.percentile_approx("value", 0.5).alias("median"))
    rows = rows.join(F.broadcast(medians), "measure").withColumn("v", F.col("value") - F.col("median"))

    sums = {"n": F.count("v"), "s": F.sum("v"), "q": F.sum(F.col("v") * F.col("v")), "lo": F.min("v"), "hi": F.max("v")}
    days = rows.groupBy("patient", "measure", "day").agg(*[c.alias(name) for name, c in sums.items()])
    earlier = Window.partitionBy("patient", "measure").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    merge = {"n": F.sum, "s": F.sum, "q": F.sum, "lo": F.min, "hi": F.max}
    days = days.select("patient", "measure", "day", *[f(name).over(earlier).alias(f"d_{name}")
                                                      for name, f in merge.items()])
    today = Window.partitionBy("patient", "measure", "day").orderBy("registered_at", "file_name", "line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.select("*", *[c.over(today).alias(f"t_{name}") for name, c in sums.items()]).join(
        days, ["patient", "measure", "day"])

    def total(name: str) -> Column:
        return F.coalesce(f"d_{name}", F.lit(0)) + F.coalesce(f"t_{name}", F.lit(0))

    rows = rows.withColumn("n_history", total("n")).where(
        (F.col("n_history") >= min_history) & (F.least("d_lo", "t_lo") < F.greatest("d_hi", "t_hi")))
    mean, n = total("s") / F.col("n_history"), F.col("n_history")
    rows = rows.withColumn("shifted", mean).withColumn("sd", F.sqrt(F.greatest(
        total("q") - n * F.col("shifted") * F.col("shifted"), F.lit(0.0)) / (n - 1)))
    return rows.where(F.abs(F.col("v") - F.col("shifted")) > deviations * F.col("sd")).select(
        "file_name", "line_no", "measure", "patient", "registered_at", "value", "n_history",
        (F.col("shifted") + F.col("median")).alias("mean"), "sd")


def patient_vitals_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that depart strongly from the patient's earlier ones, to notice
    patients whose condition changes."""
    return vitals_alerts(vitals_src.valid_readings(read_table(spark, data_dir, "vital_rows")))


def heart_beats(signals: DataFrame) -> DataFrame:
    """Beats of each signal (``samples``): runs of samples above half of its
    greatest one, each placed at its greatest sample."""
    keys = ["file_name", "line_no", "n_samples"]
    halved = compute_once(signals.where("samples IS NOT NULL"), [*keys, "samples"],
                          [(F.array_max("samples") / 2).alias("half")])
    samples, half = F.col("samples"), F.col("half")

    def edges(step: int) -> Column:
        """Places above half whose neighbour on one side is not."""
        return F.array_compact(F.transform(samples, lambda x, i: F.when(
            (x > half) & ~F.coalesce(F.get(samples, i + step) > half, F.lit(False)), i)))

    runs = compute_once(halved, [*keys, "samples"], [F.arrays_zip(edges(-1).alias("a"), edges(1).alias("b")).alias("runs")])

    def peak(run: Column) -> Column:
        part = F.slice(samples, run["a"] + 1, run["b"] - run["a"] + 1)
        return run["a"] + F.array_position(part, F.array_max(part)).cast("int") - 1

    beats = compute_once(runs, keys, [F.transform("runs", peak).alias("at")])
    n = F.size("at")
    mean = F.when(n > 1, (F.element_at("at", -1) - F.element_at("at", 1)) / (n - 1))
    beats = compute_once(beats, [*keys, "at"], [n.cast("int").alias("n_beats"), mean.alias("mean_spacing")])
    squares = F.aggregate(F.sequence(F.lit(1), F.col("n_beats") - 1), F.lit(0.0), lambda total, i: total + F.pow(
        F.get("at", i) - F.get("at", i - 1) - F.col("mean_spacing"), F.lit(2)))
    return beats.select(*keys, "n_beats", "mean_spacing", F.when(
        F.col("n_beats") > 1, F.sqrt(squares / (F.col("n_beats") - 1))).alias("sd_spacing"))


def ecg_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of heart beats in each reading's ECG, their mean spacing in
    samples and how regular it is."""
    return heart_beats(vitals_src.signal_samples(read_table(spark, data_dir, "vital_rows")))
