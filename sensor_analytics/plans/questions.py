"""SQL questions of an analyst over the typed wind observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.views import answer
from ..sources import regions as regions_src
from ..sources import wind_lines as lines_src
from ..sources.tables import read_table
from .wind import WIND_LINES_VALID_SQL

GALES = """SELECT satellite, date_format(date, 'yyyy-MM') AS month, count(*) AS n, max(speed) AS max_speed
FROM observations WHERE speed >= :min_speed GROUP BY satellite, date_format(date, 'yyyy-MM')"""
GALE_SPEED = 17.2

GALES_PER_MONTH_SQL = f"""WITH observations AS ({WIND_LINES_VALID_SQL})
SELECT satellite, strftime(date, '%Y-%m') AS month, count(*) AS n, max(speed) AS max_speed
FROM observations WHERE speed >= {GALE_SPEED} GROUP BY ALL"""


def observations_by_sql(spark: SparkSession, data_dir: str, question: str = GALES,
                        args: dict | None = None) -> DataFrame:
    """Answer one SELECT statement over the tables ``observations`` (valid wind
    lines) and ``regions`` (usable region lines). ``args`` gives the value of
    each named marker. The default question counts gale readings per satellite
    and month. The tables' names are known in a session of their own, so they
    hide no table of the caller."""
    if question == GALES:
        args = {"min_speed": GALE_SPEED, **(args or {})}
    session = spark.newSession()
    regions = regions_src.parse_regions(read_table(session, data_dir, "region_conf")).where(F.col("status") == "ok")
    return answer(question, args, observations=lines_src.valid_lines(read_table(session, data_dir, "wind_lines")),
                  regions=regions)
