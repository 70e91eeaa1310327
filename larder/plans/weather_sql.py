"""DuckDB SQL stating the expected result of the weather jobs, over ``weather_obs``. Each
constant states the result of the job of the same name."""

from __future__ import annotations

_MONTH = "CASE WHEN regexp_full_match(month, '[+-]?[0-9]+') THEN TRY_CAST(month AS BIGINT) END"
# A real calendar date from the parts, else null (strptime rejects 30 February).
_DATE = f"CAST(try_strptime(printf('%04d-%02d-%02d', year, {_MONTH}, day), '%Y-%m-%d') AS DATE)"
_VALID = f"year BETWEEN 1 AND 9999 AND {_MONTH} BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31"
_DATED = f"""(SELECT *, CASE WHEN {_VALID} THEN {_DATE} END AS d FROM weather_obs)"""
_DISTINCT = "(SELECT DISTINCT * FROM weather_obs)"

MONTHLY_TORNADO_COUNTS_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS tornado_count FROM weather_obs WHERE tornado GROUP BY ALL"""

MONTHLY_WEATHER_EVENT_COUNTS_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS reports, count(*) FILTER (WHERE fog) AS fog, count(*) FILTER (WHERE rain) AS rain,
  count(*) FILTER (WHERE snow) AS snow, count(*) FILTER (WHERE hail) AS hail, count(*) FILTER (WHERE thunder) AS thunder,
  count(*) FILTER (WHERE tornado) AS tornado
FROM weather_obs WHERE {_MONTH} IS NOT NULL GROUP BY ALL"""

STATION_MONTH_TORNADO_COUNTS_SQL = f"""
SELECT station_number, year, {_MONTH} AS month, count(*) AS tornado_count, count(DISTINCT day) AS tornado_days
FROM weather_obs WHERE tornado AND {_MONTH} IS NOT NULL GROUP BY ALL"""

WEATHER_CLEAN_PUBLISH_SQL = f"""
SELECT station_number, d AS obs_date,
  CASE WHEN {_MONTH} BETWEEN 1 AND 12 THEN CAST({_MONTH} AS INTEGER) END AS month_num, mean_temp,
  CASE WHEN max_temperature <> 9999.9 THEN max_temperature END AS max_temperature,
  CASE WHEN min_temperature <> 9999.9 THEN min_temperature END AS min_temperature,
  CASE WHEN total_precipitation <> 99.99 THEN total_precipitation END AS total_precipitation, tornado, loaded_at
FROM (SELECT *, CASE WHEN {_VALID} THEN {_DATE} END AS d FROM {_DISTINCT} w) q"""

STATION_COVERAGE_SQL = f"""
SELECT station_number, count(*) AS reports, count(d) AS dated_reports, count(DISTINCT d) AS days,
  min(d) AS first_date, max(d) AS last_date, count(DISTINCT wban_number) AS wban_numbers
FROM {_DATED} w GROUP BY station_number"""

STATION_YEARLY_CLIMATE_SQL = f"""
SELECT station_number, year, count(*) AS reports, avg(mean_temp) AS mean_temp_avg,
  max(max_temperature) FILTER (WHERE max_temperature <> 9999.9) AS max_temp,
  min(min_temperature) FILTER (WHERE min_temperature <> 9999.9) AS min_temp,
  coalesce(sum(total_precipitation) FILTER (WHERE total_precipitation <> 99.99), 0) AS precipitation,
  count(*) FILTER (WHERE tornado) AS tornado_reports
FROM {_DISTINCT} w GROUP BY station_number, year"""

WEATHER_RELOAD_SUMMARY_SQL = f"""
SELECT a.station_number, a.n AS rows, b.n AS distinct_rows, a.n - b.n AS duplicate_rows
FROM (SELECT station_number, count(*) AS n FROM weather_obs GROUP BY 1) a
JOIN (SELECT station_number, count(*) AS n FROM {_DISTINCT} w GROUP BY 1) b USING (station_number)"""

STATION_ROLLING_PRECIPITATION_SQL = f"""
WITH daily AS (
  SELECT station_number, d AS obs_date,
    sum(CASE WHEN total_precipitation IS NULL OR total_precipitation = 99.99 THEN 0 ELSE total_precipitation END) AS day_precip
  FROM (SELECT *, CASE WHEN {_VALID} THEN {_DATE} END AS d FROM {_DISTINCT} w) q
  WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT a.station_number, a.obs_date, a.day_precip, sum(b.day_precip) AS precip_30d
FROM daily a JOIN daily b ON a.station_number = b.station_number
  AND b.obs_date BETWEEN a.obs_date - INTERVAL 29 DAY AND a.obs_date
GROUP BY a.station_number, a.obs_date, a.day_precip"""

STATION_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT station_number, d FROM {_DATED} w WHERE d IS NOT NULL),
n AS (SELECT station_number, d, lead(d) OVER (PARTITION BY station_number ORDER BY d) AS nx FROM d)
SELECT station_number, d AS gap_after, nx AS gap_before, CAST(date_diff('day', d, nx) - 1 AS INTEGER) AS missing_days
FROM n WHERE date_diff('day', d, nx) > 1"""

TORNADO_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT station_number, d FROM {_DATED} w WHERE d IS NOT NULL AND tornado),
g AS (SELECT station_number, d, d - CAST(row_number() OVER (PARTITION BY station_number ORDER BY d) AS INTEGER) AS grp FROM d)
SELECT station_number, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY station_number, grp"""

MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH m AS (SELECT station_number, year, CAST({_MONTH} AS INTEGER) AS month, avg(mean_temp) AS month_mean
           FROM {_DISTINCT} w WHERE mean_temp IS NOT NULL AND {_MONTH} BETWEEN 1 AND 12 GROUP BY ALL)
SELECT station_number, year, month, month_mean, avg(month_mean) OVER (PARTITION BY station_number, month) AS normal,
  month_mean - avg(month_mean) OVER (PARTITION BY station_number, month) AS anomaly FROM m"""

TOP_TORNADO_STATIONS_SQL = f"""
WITH s AS (SELECT station_number, count(DISTINCT (year, {_MONTH}, day)) AS tornado_days, count(*) AS tornado_reports
           FROM weather_obs WHERE tornado AND {_MONTH} IS NOT NULL GROUP BY station_number)
SELECT CAST(row_number() OVER (ORDER BY tornado_days DESC, station_number) AS INTEGER) AS rank, station_number,
  tornado_days, tornado_reports FROM s ORDER BY rank LIMIT 20"""

LATE_WEATHER_ROWS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', d, CAST(timezone('UTC', loaded_at) AS DATE)) > 7) AS late_rows,
  CAST(max(date_diff('day', d, CAST(timezone('UTC', loaded_at) AS DATE))) AS INTEGER) AS max_lag_days
FROM {_DATED} w WHERE d IS NOT NULL GROUP BY 1, 2"""
