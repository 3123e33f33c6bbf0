"""SQL fragments shared by the reference queries in this package.

The reference queries are plain SQL over the stored tables (registered as
views under their table names) and state what each job returns. They are
written for an embedded SQL engine with RE2 regular expressions, so tests
can check the Spark jobs against an independent implementation.
"""

from __future__ import annotations

# Decimal number as written in the sensor files (same rule as the Spark parser).
DECIMAL_RE = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def decimal(x: str) -> str:
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_matches({t}, '{DECIMAL_RE}') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def whole(x: str) -> str:
    d = decimal(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def seven_digit_day(x: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({x}), '^[0-9]{{7}}$') THEN CAST(trim({x}) AS INTEGER) END)"


def ordinal_date(x: str) -> str:
    return (f"(CASE WHEN {x} BETWEEN 1000000 AND 9999999 THEN "
            f"make_date(CAST({x} // 1000 AS INTEGER), 1, 1) + CAST({x} % 1000 - 1 AS INTEGER) END)")


TYPED_LINES = f"""
typed AS (
  SELECT file_name, line_no, received_at,
         {whole('satelite')} AS satellite, {whole('fecha')} AS day,
         {decimal('lat')} AS lat, {decimal('lon')} AS lon,
         {decimal('vel_viento')} AS speed, {decimal('dir_viento')} AS direction,
         vel_viento
  FROM wind_lines)"""

TYPED_DOCS = f"""
docs AS (
  SELECT doc_id, num AS satellite, {seven_digit_day('tiempo')} AS day,
         latitud AS lat, longitud AS lon, wind_speed AS speed, wind_dir AS direction
  FROM wind_docs)"""

REGIONS = f"""
rparts AS (
  SELECT conf_name, line_idx AS region_id,
         list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM region_conf),
rstat AS (
  SELECT *,
    CASE WHEN len(f) NOT IN (4, 6) THEN 'bad_fields'
         WHEN NOT list_bool_and(list_transform(f[1:4], lambda x: regexp_matches(x, '{DECIMAL_RE}')))
              OR (len(f) = 6 AND NOT list_bool_and(list_transform(f[5:6], lambda x: regexp_matches(x, '^[+-]?[0-9]+$')
                                                                  AND TRY_CAST(x AS INTEGER) IS NOT NULL)))
           THEN 'bad_number'
         WHEN len(f) = 6 AND (TRY_CAST(f[5] AS INTEGER) = 0 OR TRY_CAST(f[6] AS INTEGER) = 0) THEN 'zero_day'
         ELSE 'ok' END AS status
  FROM rparts),
regions AS (
  SELECT conf_name, region_id,
    CASE WHEN status = 'ok' THEN CAST(f[1] AS DOUBLE) END AS lat1,
    CASE WHEN status = 'ok' THEN CAST(f[2] AS DOUBLE) END AS lon1,
    CASE WHEN status = 'ok' THEN CAST(f[3] AS DOUBLE) END AS lat2,
    CASE WHEN status = 'ok' THEN CAST(f[4] AS DOUBLE) END AS lon2,
    CASE WHEN status = 'ok' AND len(f) = 6 THEN CAST(f[5] AS INTEGER) END AS day1,
    CASE WHEN status = 'ok' AND len(f) = 6 THEN CAST(f[6] AS INTEGER) END AS day2,
    status
  FROM rstat)"""


def valid_lines_cte() -> str:
    return f"""
vtyped AS (
  SELECT DISTINCT file_name, line_no, received_at, satellite, day, lat, lon, speed, direction
  FROM typed
  WHERE satellite IS NOT NULL AND day IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND speed IS NOT NULL AND direction IS NOT NULL
    AND day % 1000 BETWEEN 1 AND 366 AND lat BETWEEN -90 AND 90 AND lon BETWEEN 0 AND 360
    AND speed >= 0 AND direction BETWEEN 0 AND 360)"""


def exact_avg(x: str) -> str:
    """Order-independent mean: exact decimal sum of the values' text forms,
    divided once."""
    d = f"CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))"
    return f"(CAST(sum({d}) AS DOUBLE) / count({d}))"
