"""DuckDB SQL stating what the batch jobs in :mod:`cabflow.jobs` return.

Each constant is a complete query over the archive tables registered as views
under their own names (``yellow_trips``, ``legacy_trips``). Tests run the
constant in DuckDB and compare it with the Spark job of the same name. The
SQL is an independent statement of the result, not the implementation.
Money sums are taken as DECIMAL, like the jobs, so both sides are exact.
Approximate jobs (quartiles, estimated cardinalities) have no constant; their
tests check the allowed rank or relative error instead.
"""

from __future__ import annotations

# Raw columns and their DuckDB types, in raw table order.
_RAW_TYPES = [
    ("vendorid", "BIGINT"),
    ("tpep_pickup_datetime", "TIMESTAMP"),
    ("tpep_dropoff_datetime", "TIMESTAMP"),
    ("passenger_count", "DOUBLE"),
    ("trip_distance", "DOUBLE"),
    ("ratecodeid", "DOUBLE"),
    ("store_and_fwd_flag", "VARCHAR"),
    ("pulocationid", "BIGINT"),
    ("dolocationid", "BIGINT"),
    ("payment_type", "BIGINT"),
    ("fare_amount", "DOUBLE"),
    ("extra", "DOUBLE"),
    ("mta_tax", "DOUBLE"),
    ("tip_amount", "DOUBLE"),
    ("tolls_amount", "DOUBLE"),
    ("improvement_surcharge", "DOUBLE"),
    ("total_amount", "DOUBLE"),
    ("congestion_surcharge", "DOUBLE"),
    ("airport_fee", "DOUBLE"),
    ("cbd_congestion_fee", "DOUBLE"),
    ("file_name", "VARCHAR"),
]


def _conformed_select(table: str, absent: tuple[str, ...] = ()) -> str:
    cols = []
    for name, typ in _RAW_TYPES:
        if name in absent:
            cols.append(f"CAST(NULL AS {typ}) AS {name}")
        elif typ == "DOUBLE":
            # NaN is neither finite nor infinite; this form also avoids
            # DuckDB folding an isnan() test on Parquet statistics.
            cols.append(
                f"CASE WHEN isfinite(CAST({name} AS DOUBLE)) OR isinf(CAST({name} AS DOUBLE)) "
                f"THEN CAST({name} AS DOUBLE) END AS {name}"
            )
        elif typ == "TIMESTAMP":
            cols.append(f"date_trunc('second', CAST({name} AS TIMESTAMP)) AS {name}")
        else:
            cols.append(f"CAST({name} AS {typ}) AS {name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


RAW_TRIPS_SQL = (
    _conformed_select("yellow_trips")
    + " UNION ALL "
    + _conformed_select("legacy_trips", absent=("cbd_congestion_fee",))
)

_KEEP = (
    "fare_amount >= 0 AND total_amount >= 0 AND trip_distance BETWEEN 0.1 AND 100 "
    "AND tpep_pickup_datetime < tpep_dropoff_datetime AND passenger_count > 0 "
    "AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
)

_TRIP_COLS = ", ".join(n for n, _ in _RAW_TYPES if n != "file_name")

CLEAN_TRIPS_SQL = f"""
WITH raw AS ({RAW_TRIPS_SQL}),
kept AS (
  SELECT *, date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS _m
  FROM raw WHERE {_KEEP}
)
SELECT {_TRIP_COLS},
  CAST(_m AS BIGINT) AS trip_duration_min,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CASE WHEN _m > 0 THEN trip_distance / (CAST(_m AS DOUBLE) / 60.0) END AS avg_speed_mph,
  CASE WHEN fare_amount > 0 THEN (tip_amount / fare_amount) * 100.0 END AS tip_percentage
FROM kept
"""


def _exact_sum(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,12))) AS DOUBLE)"


def _exact_avg(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(38,12))) AS DOUBLE) / COUNT({col})"


_CLEAN = f"clean AS ({CLEAN_TRIPS_SQL})"

_FACT = f"""{_CLEAN},
fact AS (
  SELECT *, make_date(pickup_year, pickup_month, pickup_day) AS pickup_date,
    CASE WHEN trip_distance <= 1 THEN 'short' WHEN trip_distance <= 5 THEN 'medium'
         WHEN trip_distance <= 10 THEN 'long' ELSE 'very_long' END AS distance_band,
    CASE WHEN pickup_hour <= 5 THEN 'night' WHEN pickup_hour <= 9 THEN 'morning_rush'
         WHEN pickup_hour <= 15 THEN 'daytime' WHEN pickup_hour <= 19 THEN 'evening_rush'
         ELSE 'evening' END AS day_period,
    CASE WHEN isodow(make_date(pickup_year, pickup_month, pickup_day)) >= 6
         THEN 'weekend' ELSE 'weekday' END AS day_type
  FROM clean
)"""

TRIP_FACT_SQL = f"WITH {_FACT} SELECT * FROM fact"

DAILY_SUMMARY_SQL = f"""
WITH {_CLEAN}
SELECT make_date(pickup_year, pickup_month, pickup_day) AS pickup_date,
  COUNT(*) AS nb_trajet, {_exact_avg('trip_distance')} AS avg_trip_distance,
  {_exact_sum('total_amount')} AS total_revenue
FROM clean GROUP BY 1
"""

HOURLY_PATTERNS_SQL = f"""
WITH {_CLEAN}
SELECT pickup_hour, COUNT(*) AS nb_trajet, {_exact_avg('total_amount')} AS avg_revenue,
  {_exact_avg('avg_speed_mph')} AS avg_speed_mph
FROM clean GROUP BY 1
"""

ZONE_ANALYSIS_SQL = f"""
WITH {_CLEAN}
SELECT pulocationid, COUNT(*) AS trip_volume, {_exact_avg('total_amount')} AS avg_revenue,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS popularity_pct
FROM clean GROUP BY 1
"""

DISTANCE_BAND_SUMMARY_SQL = f"""
WITH {_FACT}
SELECT distance_band, COUNT(*) AS nb_trajet,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS share_pct,
  {_exact_avg('total_amount')} AS avg_revenue, {_exact_avg('trip_distance')} AS avg_trip_distance
FROM fact GROUP BY 1
"""

DAY_PERIOD_SUMMARY_SQL = f"""
WITH {_FACT}
SELECT day_period, COUNT(*) AS nb_trajet,
  100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS share_pct, {_exact_avg('total_amount')} AS avg_revenue
FROM fact GROUP BY 1
"""

SPEED_BY_PERIOD_SQL = f"""
WITH {_FACT}
SELECT day_period, COUNT(*) AS nb_trajet, {_exact_avg('avg_speed_mph')} AS avg_speed_mph,
  {_exact_avg('trip_duration_min')} AS avg_trip_duration_min
FROM fact GROUP BY 1
"""

WEEKDAY_WEEKEND_SUMMARY_SQL = f"""
WITH {_FACT}
SELECT day_type, COUNT(*) AS nb_trajet, {_exact_sum('total_amount')} AS total_revenue,
  {_exact_avg('total_amount')} AS avg_revenue, COUNT(DISTINCT pickup_date) AS n_days,
  COUNT(*) / COUNT(DISTINCT pickup_date) AS trips_per_day
FROM fact GROUP BY 1
"""

REVENUE_BY_WEEKDAY_SQL = f"""
WITH {_CLEAN}
SELECT CAST(isodow(make_date(pickup_year, pickup_month, pickup_day)) AS INTEGER) AS weekday,
  COUNT(*) AS nb_trajet, {_exact_sum('total_amount')} AS total_revenue,
  {_exact_avg('total_amount')} AS avg_revenue
FROM clean GROUP BY 1
"""

TIPS_BY_PAYMENT_TYPE_SQL = f"""
WITH {_CLEAN}
SELECT payment_type, COUNT(*) AS nb_trajet, {_exact_avg('tip_amount')} AS avg_tip_amount,
  {_exact_avg('tip_percentage')} AS avg_tip_percentage,
  100.0 * COUNT(*) FILTER (WHERE tip_amount > 0) / COUNT(*) AS tipped_pct
FROM clean GROUP BY 1
"""

MOST_PROFITABLE_ZONES_SQL = f"""
WITH {_CLEAN}, z AS (
  SELECT pulocationid, COUNT(*) AS nb_trajet, {_exact_sum('total_amount')} AS total_revenue,
    {_exact_avg('total_amount')} AS avg_revenue
  FROM clean GROUP BY 1
)
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM z
"""

DURATION_BY_ZONE_SQL = f"""
WITH {_CLEAN}
SELECT pulocationid, COUNT(*) AS nb_trajet,
  {_exact_avg('trip_duration_min')} AS avg_trip_duration_min,
  {_exact_avg('trip_distance')} AS avg_trip_distance
FROM clean GROUP BY 1
"""

HOURLY_PATTERNS_BY_DAY_TYPE_SQL = f"""
WITH {_FACT}, days AS (
  SELECT day_type, COUNT(DISTINCT pickup_date) AS n_days FROM fact GROUP BY 1
), h AS (
  SELECT day_type, pickup_hour, COUNT(*) AS nb_trajet,
    {_exact_avg('total_amount')} AS avg_revenue, {_exact_avg('avg_speed_mph')} AS avg_speed_mph
  FROM fact GROUP BY 1, 2
)
SELECT h.day_type, pickup_hour, nb_trajet, avg_revenue, avg_speed_mph,
  nb_trajet / n_days AS trips_per_day
FROM h JOIN days USING (day_type)
"""

ZONE_PERIOD_REVENUE_SQL = f"""
WITH {_FACT}
SELECT pulocationid, day_period, COUNT(*) AS nb_trajet,
  {_exact_sum('total_amount')} AS total_revenue, {_exact_avg('total_amount')} AS avg_revenue,
  {_exact_avg('trip_duration_min')} AS avg_trip_duration_min
FROM fact GROUP BY 1, 2
"""

ZONE_HOUR_HEATMAP_SQL = f"""
WITH {_CLEAN}
SELECT pulocationid, pickup_hour, COUNT(*) AS nb_trajet,
  {_exact_sum('total_amount')} AS total_revenue
FROM clean GROUP BY 1, 2
"""

MONTHLY_TREND_SQL = f"""
WITH {_CLEAN}, m AS (
  SELECT pickup_year, pickup_month, COUNT(*) AS nb_trajet,
    {_exact_avg('total_amount')} AS avg_revenue, {_exact_avg('trip_distance')} AS avg_trip_distance
  FROM clean GROUP BY 1, 2
)
SELECT m.*, p.nb_trajet AS prev_nb_trajet,
  100.0 * (m.nb_trajet - p.nb_trajet) / p.nb_trajet AS change_pct
FROM m LEFT JOIN m AS p
  ON p.pickup_year * 12 + p.pickup_month = m.pickup_year * 12 + m.pickup_month - 1
"""

TOP_PICKUP_ZONES_SQL = f"""
WITH {_CLEAN}, z AS (
  SELECT pulocationid, COUNT(*) AS trip_volume,
    100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS popularity_pct
  FROM clean GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY trip_volume DESC, pulocationid) AS INTEGER) AS zone_rank,
    pulocationid, trip_volume, popularity_pct FROM z
)
SELECT * FROM r WHERE zone_rank <= 10
"""

PEAK_HOURS_SQL = f"""
WITH {_CLEAN}, h AS (SELECT pickup_hour, COUNT(*) AS nb_trajet FROM clean GROUP BY 1)
SELECT pickup_hour, nb_trajet, 100.0 * nb_trajet / SUM(nb_trajet) OVER () AS share_pct,
  CAST(rank() OVER (ORDER BY nb_trajet DESC) AS INTEGER) AS demand_rank
FROM h
"""

TRIP_AVERAGES_SQL = f"""
WITH {_CLEAN}
SELECT COUNT(*) AS nb_trajet, {_exact_avg('total_amount')} AS avg_revenue,
  {_exact_avg('trip_distance')} AS avg_trip_distance, {_exact_sum('total_amount')} AS total_revenue
FROM clean
"""

CLEAN_METRIC_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT COUNT(*) AS clean_rows,
  MIN(trip_duration_min) AS min_duration, MAX(trip_duration_min) AS max_duration,
  {_exact_avg('trip_duration_min')} AS avg_duration,
  MIN(avg_speed_mph) AS min_speed, MAX(avg_speed_mph) AS max_speed,
  {_exact_avg('avg_speed_mph')} AS avg_speed,
  MIN(tip_percentage) AS min_tip_pct, MAX(tip_percentage) AS max_tip_pct,
  {_exact_avg('tip_percentage')} AS avg_tip_pct
FROM clean
"""

_RAW = f"raw AS ({RAW_TRIPS_SQL})"

# (alias, column) of the raw completeness profile, in raw column order.
_COMPLETENESS = [
    ("vendorid", "vendorid"),
    ("pickup", "tpep_pickup_datetime"),
    ("dropoff", "tpep_dropoff_datetime"),
    ("passenger", "passenger_count"),
    ("distance", "trip_distance"),
    ("ratecode", "ratecodeid"),
    ("store", "store_and_fwd_flag"),
    ("pulocation", "pulocationid"),
    ("dolocation", "dolocationid"),
    ("payment", "payment_type"),
    ("fare", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip", "tip_amount"),
    ("tolls", "tolls_amount"),
    ("surcharge", "improvement_surcharge"),
    ("total", "total_amount"),
    ("congestion", "congestion_surcharge"),
    ("airport_fee", "airport_fee"),
    ("cbd_fee", "cbd_congestion_fee"),
    ("file_name", "file_name"),
]

PROFILE_COMPLETENESS_SQL = f"""
WITH {_RAW}
SELECT COUNT(*) AS total_rows,
  {', '.join(f'COUNT({c}) AS {a}_not_null' for a, c in _COMPLETENESS)}
FROM raw
"""

_NUMERIC = [
    ("passenger", "passenger_count"),
    ("distance", "trip_distance"),
    ("fare", "fare_amount"),
    ("tolls", "tolls_amount"),
    ("total", "total_amount"),
]

PROFILE_NUMERIC_SQL = f"""
WITH {_RAW}
SELECT {', '.join(
    f'MIN({c}) AS min_{a}, MAX({c}) AS max_{a}, {_exact_avg(c)} AS avg_{a}' for a, c in _NUMERIC
)}
FROM raw
"""

PROFILE_CARDINALITY_SQL = f"""
WITH {_RAW}
SELECT COUNT(DISTINCT vendorid) AS vendor_count, COUNT(DISTINCT ratecodeid) AS ratecode_count,
  COUNT(DISTINCT pulocationid) AS pickup_count, COUNT(DISTINCT dolocationid) AS dropoff_count,
  COUNT(DISTINCT payment_type) AS payment_count
FROM raw
"""


def _rate_sql(predicate: str) -> str:
    return f"""
WITH {_RAW}
SELECT COUNT(*) FILTER (WHERE {predicate}) AS invalid_trips,
  CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE {predicate}) / COUNT(*) END
    AS percent_invalid
FROM raw
"""


INVALID_TIME_ORDER_RATE_SQL = _rate_sql("tpep_pickup_datetime >= tpep_dropoff_datetime")
NEGATIVE_FARE_RATE_SQL = _rate_sql("fare_amount < 0")
NEGATIVE_TOTAL_RATE_SQL = _rate_sql("total_amount < 0")
EXTREME_DISTANCE_RATE_SQL = _rate_sql("trip_distance > 1000")

_VIOLATIONS = [
    ("bad_time_order", "tpep_pickup_datetime >= tpep_dropoff_datetime"),
    ("negative_fare", "fare_amount < 0"),
    ("negative_total", "total_amount < 0"),
    ("extreme_distance", "trip_distance > 1000"),
]

MONTHLY_QUALITY_RATES_SQL = f"""
WITH {_RAW}
SELECT file_name, COUNT(*) AS n_rows,
  {', '.join(f'COUNT(*) FILTER (WHERE {p}) AS {n}' for n, p in _VIOLATIONS)},
  {', '.join(f'100.0 * COUNT(*) FILTER (WHERE {p}) / COUNT(*) AS pct_{n}' for n, p in _VIOLATIONS)}
FROM raw GROUP BY 1
"""

# (reason, failing condition) of each cleaning rule, in reporting order.
_RULES = [
    ("fare", "COALESCE(fare_amount >= 0, false) = false"),
    ("total", "COALESCE(total_amount >= 0, false) = false"),
    ("distance", "COALESCE(trip_distance BETWEEN 0.1 AND 100, false) = false"),
    ("time_order", "COALESCE(tpep_pickup_datetime < tpep_dropoff_datetime, false) = false"),
    ("passengers", "COALESCE(passenger_count > 0, false) = false"),
    ("pickup_zone", "pulocationid IS NULL"),
    ("dropoff_zone", "dolocationid IS NULL"),
]
_ANY_RULE = " OR ".join(f"({c})" for _, c in _RULES)

REJECTED_TRIPS_SQL = f"""
WITH {_RAW}
SELECT *, list_filter([{', '.join(f"CASE WHEN {c} THEN '{n}' END" for n, c in _RULES)}],
  lambda x: x IS NOT NULL) AS reasons
FROM raw WHERE {_ANY_RULE}
"""

REJECTION_SUMMARY_SQL = f"""
WITH {_RAW}, t AS (SELECT COUNT(*) AS total FROM raw),
r AS (
  {' UNION ALL '.join(
      f"SELECT '{n}' AS reason, COUNT(*) FILTER (WHERE {c}) AS n_rows FROM raw" for n, c in _RULES
  )}
  UNION ALL SELECT 'any' AS reason, COUNT(*) FILTER (WHERE {_ANY_RULE}) AS n_rows FROM raw
)
SELECT reason, n_rows, CASE WHEN total > 0 THEN 100.0 * n_rows / total END AS pct_of_raw
FROM r, t
"""

RETENTION_BY_FILE_SQL = f"""
WITH {_RAW}
SELECT file_name, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE {_KEEP}) AS clean_rows,
  100.0 * COUNT(*) FILTER (WHERE {_KEEP}) / COUNT(*) AS pct_kept
FROM raw GROUP BY 1
"""

# (check name, failing condition) of the 20 row-level checks on clean trips.
_ROW_CHECKS = [
    ("not_null_vendorid", "vendorid IS NULL"),
    ("not_null_tpep_pickup_datetime", "tpep_pickup_datetime IS NULL"),
    ("not_null_tpep_dropoff_datetime", "tpep_dropoff_datetime IS NULL"),
    ("expression_tpep_dropoff_datetime", "NOT (tpep_dropoff_datetime > tpep_pickup_datetime)"),
    ("not_null_passenger_count", "passenger_count IS NULL"),
    ("expression_passenger_count", "NOT (passenger_count > 0)"),
    ("not_null_trip_distance", "trip_distance IS NULL"),
    ("expression_trip_distance", "NOT (trip_distance BETWEEN 0.1 AND 100)"),
    ("not_null_pulocationid", "pulocationid IS NULL"),
    ("not_null_dolocationid", "dolocationid IS NULL"),
    ("not_null_fare_amount", "fare_amount IS NULL"),
    ("expression_fare_amount", "NOT (fare_amount >= 0)"),
    ("not_null_total_amount", "total_amount IS NULL"),
    ("expression_total_amount", "NOT (total_amount >= 0)"),
    ("expression_trip_duration_min", "NOT (trip_duration_min >= 0)"),
    ("expression_pickup_hour", "NOT (pickup_hour BETWEEN 0 AND 23)"),
    ("expression_pickup_day", "NOT (pickup_day BETWEEN 1 AND 31)"),
    ("expression_pickup_month", "NOT (pickup_month BETWEEN 1 AND 12)"),
    ("expression_avg_speed_mph", "NOT (avg_speed_mph >= 0)"),
    ("expression_tip_percentage", "NOT (tip_percentage >= 0)"),
]

_MART_CHECKS = f"""
ds AS ({DAILY_SUMMARY_SQL.replace(f'WITH {_CLEAN}', '')}),
hp AS ({HOURLY_PATTERNS_SQL.replace(f'WITH {_CLEAN}', '')}),
za AS ({ZONE_ANALYSIS_SQL.replace(f'WITH {_CLEAN}', '')})"""

CHECK_SUITE_SQL = f"""
WITH {_CLEAN}, {_MART_CHECKS}
{' UNION ALL '.join(
    f"SELECT 'clean_trips' AS model, '{n}' AS check_name, COUNT(*) FILTER (WHERE {c}) AS failures FROM clean"
    for n, c in _ROW_CHECKS
)}
UNION ALL SELECT 'daily_summary', 'not_null_pickup_date', COUNT(*) FILTER (WHERE pickup_date IS NULL) FROM ds
UNION ALL SELECT 'daily_summary', 'unique_pickup_date',
  (SELECT COUNT(*) FROM (SELECT pickup_date FROM ds WHERE pickup_date IS NOT NULL
   GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'daily_summary', 'not_null_nb_trajet', COUNT(*) FILTER (WHERE nb_trajet IS NULL) FROM ds
UNION ALL SELECT 'hourly_patterns', 'not_null_pickup_hour', COUNT(*) FILTER (WHERE pickup_hour IS NULL) FROM hp
UNION ALL SELECT 'zone_analysis', 'not_null_pulocationid', COUNT(*) FILTER (WHERE pulocationid IS NULL) FROM za
UNION ALL SELECT 'zone_analysis', 'unique_pulocationid',
  (SELECT COUNT(*) FROM (SELECT pulocationid FROM za WHERE pulocationid IS NOT NULL
   GROUP BY 1 HAVING COUNT(*) > 1))
"""

CHECK_SUITE_SQL = f"SELECT model, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ({CHECK_SUITE_SQL})"

CHECK_FAILING_ROWS_SQL = f"""
WITH {_CLEAN}
{' UNION ALL '.join(f"SELECT '{n}' AS check_name, * FROM clean WHERE {c}" for n, c in _ROW_CHECKS)}
"""

DESCRIBE_TABLE_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(
        f"({i + 1}, '{n}', '{t}')"
        for i, (n, t) in enumerate(
            [
                ("vendorid", "bigint"),
                ("tpep_pickup_datetime", "timestamp_ntz"),
                ("tpep_dropoff_datetime", "timestamp_ntz"),
                ("passenger_count", "double"),
                ("trip_distance", "double"),
                ("ratecodeid", "double"),
                ("store_and_fwd_flag", "string"),
                ("pulocationid", "bigint"),
                ("dolocationid", "bigint"),
                ("payment_type", "bigint"),
                ("fare_amount", "double"),
                ("extra", "double"),
                ("mta_tax", "double"),
                ("tip_amount", "double"),
                ("tolls_amount", "double"),
                ("improvement_surcharge", "double"),
                ("total_amount", "double"),
                ("congestion_surcharge", "double"),
                ("airport_fee", "double"),
                ("cbd_congestion_fee", "double"),
                ("file_name", "string"),
            ]
        )
    )
    + ") AS t(position, column_name, data_type)"
)

_MANIFEST = """manifest AS (
  SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month,
    printf('yellow_tripdata_%04d-%02d.parquet', y, mo) AS file_name
  FROM range(2022, 2026) AS yy(y), range(1, 13) AS mm(mo)
)"""

_DELIVERY_STATS = """dstats AS (
  SELECT file_name, COUNT(*) AS deliveries, MIN(delivered_at) AS first_delivered_at,
    MAX(delivered_at) AS last_delivered_at,
    MAX(CASE WHEN rn = 1 THEN content END) AS latest_content
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name
          ORDER BY delivered_at DESC, delivery_id DESC) AS rn FROM landing_files)
  GROUP BY 1
)"""

LANDING_AUDIT_SQL = f"""
WITH {_MANIFEST}, {_DELIVERY_STATS},
trips AS (
  SELECT file_name, COUNT(*) AS trip_rows FROM (
    SELECT CAST(file_name AS VARCHAR) AS file_name FROM yellow_trips
    UNION ALL SELECT CAST(file_name AS VARCHAR) FROM legacy_trips) GROUP BY 1
)
SELECT m.file_name, m.year, m.month, COALESCE(d.deliveries, 0) AS deliveries,
  d.first_delivered_at, d.last_delivered_at, d.latest_content,
  COALESCE(t.trip_rows, 0) AS trip_rows
FROM manifest m LEFT JOIN dstats d ON d.file_name = m.file_name
LEFT JOIN trips t ON t.file_name = m.file_name
"""

UNEXPECTED_LANDING_FILES_SQL = f"""
WITH {_MANIFEST}, {_DELIVERY_STATS}
SELECT file_name, deliveries, last_delivered_at, latest_content FROM dstats
WHERE file_name NOT IN (SELECT file_name FROM manifest)
"""

_NAME_RE = "'^yellow_tripdata_(\\d+)-(\\d+)\\.parquet$'"

FILE_PERIOD_SQL = f"""
SELECT delivery_id, file_name,
  CASE WHEN regexp_matches(trim(file_name), {_NAME_RE})
    THEN TRY_CAST(regexp_extract(trim(file_name), {_NAME_RE}, 1) AS INTEGER) END AS file_year,
  CASE WHEN regexp_matches(trim(file_name), {_NAME_RE})
    THEN TRY_CAST(regexp_extract(trim(file_name), {_NAME_RE}, 2) AS INTEGER) END AS file_month
FROM landing_files
"""

RAW_ROWS_BY_FILE_SQL = f"""
WITH {_RAW}
SELECT file_name, COUNT(*) AS n_rows, MIN(tpep_pickup_datetime) AS min_pickup,
  MAX(tpep_pickup_datetime) AS max_pickup
FROM raw GROUP BY 1
"""

OUT_OF_PERIOD_PICKUPS_SQL = f"""
WITH {_RAW}, f AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(file_name), {_NAME_RE})
      THEN TRY_CAST(regexp_extract(trim(file_name), {_NAME_RE}, 1) AS INTEGER) END AS file_year,
    CASE WHEN regexp_matches(trim(file_name), {_NAME_RE})
      THEN TRY_CAST(regexp_extract(trim(file_name), {_NAME_RE}, 2) AS INTEGER) END AS file_month
  FROM raw
)
SELECT file_name, file_year, file_month, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime < make_timestamp(file_year, file_month, 1, 0, 0, 0))
    AS n_before,
  COUNT(*) FILTER (WHERE tpep_pickup_datetime >=
    make_timestamp(file_year, file_month, 1, 0, 0, 0) + INTERVAL 1 MONTH) AS n_after
FROM f GROUP BY 1, 2, 3
"""

DUPLICATE_RAW_ROWS_SQL = f"""
WITH {_RAW}, c AS (
  SELECT file_name, COUNT(*) AS copies FROM raw GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT file_name, SUM(copies)::BIGINT AS n_rows, COUNT(*) AS distinct_rows,
  COUNT(*) FILTER (WHERE copies > 1) AS repeated_values,
  (SUM(copies) - COUNT(*))::BIGINT AS surplus_rows
FROM c GROUP BY 1
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(n for n, _ in _RAW_TYPES))

# Job name -> its SQL statement.
_LABELS = """labels AS (
  SELECT location_id, first(borough ORDER BY borough, zone_name, service_area) AS borough,
         first(zone_name ORDER BY borough, zone_name, service_area) AS zone_name,
         first(service_area ORDER BY borough, zone_name, service_area) AS service_area
  FROM taxi_zones GROUP BY location_id)"""

ZONE_REPORT_SQL = f"""
WITH {_CLEAN}, {_LABELS},
named AS (SELECT c.pulocationid, c.total_amount, l.* FROM clean c LEFT JOIN labels l ON l.location_id = c.pulocationid),
city AS (SELECT count(*) AS n FROM clean),
boroughs AS (SELECT borough, count(*) AS n, sum(total_amount) AS s, avg(total_amount) AS a FROM named GROUP BY borough)
SELECT 'zone' AS level, z.borough, pulocationid, zone_name, service_area, count(*) AS nb_trajet,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_revenue, 100.0 * count(*) / any_value(b.n) AS share_pct
FROM named z JOIN boroughs b ON b.borough IS NOT DISTINCT FROM z.borough
GROUP BY z.borough, pulocationid, zone_name, service_area
UNION ALL SELECT 'borough', borough, NULL, NULL, NULL, boroughs.n, s, a, 100.0 * boroughs.n / city.n FROM boroughs, city
UNION ALL SELECT 'city', NULL, NULL, NULL, NULL, count(*), sum(total_amount), avg(total_amount), 100.0 FROM clean
"""

ZONE_FLOWS_SQL = f"""
WITH {_CLEAN}, {_LABELS},
pairs AS (
  SELECT pulocationid, dolocationid, count(*) AS n, median(trip_duration_min) AS m, avg(trip_distance) AS d
  FROM clean GROUP BY pulocationid, dolocationid),
totals AS (SELECT pulocationid, count(*) AS n FROM clean GROUP BY pulocationid)
SELECT p.pulocationid, p.dolocationid, p.n AS nb_trajet, coalesce(r.n, 0) AS return_trips, 100.0 * p.n / t.n AS share_pct,
       p.m AS median_duration_min, p.d AS avg_trip_distance, a.borough <> b.borough AS crosses_borough
FROM pairs p JOIN totals t ON t.pulocationid = p.pulocationid
LEFT JOIN pairs r ON r.pulocationid = p.dolocationid AND r.dolocationid = p.pulocationid
LEFT JOIN labels a ON a.location_id = p.pulocationid LEFT JOIN labels b ON b.location_id = p.dolocationid
"""

OPERATING_PROFIT_SQL = f"""
WITH {_FACT},
kinds AS (SELECT DISTINCT cost_kind FROM operating_costs WHERE cost_kind IS NOT NULL),
days AS (SELECT DISTINCT pickup_date FROM fact),
rates AS (
  SELECT d.pickup_date, k.cost_kind,
         (SELECT struct_pack(unit := o.unit, rate := o.rate) FROM operating_costs o
          WHERE o.cost_kind = k.cost_kind AND o.valid_from <= d.pickup_date ORDER BY o.valid_from DESC, o.cost_id DESC LIMIT 1) AS e
  FROM days d CROSS JOIN kinds k),
daily AS (
  SELECT pickup_date, count(*) = count(e.rate) AS costed, sum(CASE WHEN e.unit = 'mile' THEN e.rate ELSE 0 END) AS mile,
         sum(CASE WHEN e.unit = 'hour' THEN e.rate ELSE 0 END) AS hour FROM rates GROUP BY pickup_date),
sums AS (
  SELECT pulocationid, day_period, count(*) AS n, count(*) FILTER (NOT costed) AS uncosted,
         coalesce(sum(total_amount) FILTER (costed), 0) AS revenue,
         coalesce(sum(trip_distance * mile + trip_duration_min / 60.0 * hour) FILTER (costed), 0) AS cost
  FROM fact JOIN daily USING (pickup_date) GROUP BY pulocationid, day_period)
SELECT pulocationid, day_period, n AS nb_trajet, uncosted AS uncosted_trips, revenue AS total_revenue, cost AS total_cost,
       revenue - cost AS profit, CASE WHEN cost > 0 THEN 100 * (revenue - cost) / cost END AS roi_pct
FROM sums
"""

_BILLED = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee",
]


def _cents(col: str) -> str:
    finite = f"CASE WHEN isfinite({col}) THEN {col} ELSE 0 END"
    return f"COALESCE(CAST(ROUND(CAST({finite} AS DECIMAL(38,12)), 2) * 100 AS BIGINT), 0)"


CHARGE_RECONCILIATION_SQL = f"""
WITH raw AS ({RAW_TRIPS_SQL}),
trips AS (SELECT row_number() OVER () AS trip, * FROM raw),
parts AS (
  {" UNION ALL ".join(f"SELECT trip, file_name, '{c}' AS part, {_cents(c)} AS cents FROM trips" for c in _BILLED)}
),
gaps AS (
  SELECT trip, t.file_name, 'unexplained' AS part, {_cents('total_amount')} - explained AS cents
  FROM trips t JOIN (SELECT trip, SUM(cents) AS explained FROM parts GROUP BY trip) USING (trip)
)
SELECT file_name, part, CAST(SUM(cents) AS BIGINT) AS amount_cents, COUNT(*) FILTER (cents <> 0) AS n_trips
FROM (SELECT * FROM parts UNION ALL SELECT * FROM gaps) GROUP BY file_name, part
"""

CONGESTION_FEE_EFFECT_SQL = f"""
WITH raw AS ({RAW_TRIPS_SQL}),
trips AS (
  SELECT regexp_extract(file_name, '^yellow_tripdata_(\\d{{4}})-(\\d{{2}})\\.parquet$', 1) AS y,
    regexp_extract(file_name, '^yellow_tripdata_(\\d{{4}})-(\\d{{2}})\\.parquet$', 2) AS m, cbd_congestion_fee > 0 AS charged,
    trip_distance / (NULLIF(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime), 0) / 60.0) AS speed,
    EXISTS (SELECT 1 FROM taxi_zones WHERE service_area = 'core' AND location_id IN (pulocationid, dolocationid)) AS core
  FROM raw WHERE {_KEEP}
),
months AS (
  SELECT CAST(m AS INTEGER) AS month,
    COUNT(*) FILTER (core AND y = '2024') AS core_before, COUNT(*) FILTER (core AND y = '2025') AS core_after,
    COUNT(*) FILTER (NOT core AND y = '2024') AS other_before, COUNT(*) FILTER (NOT core AND y = '2025') AS other_after,
    COUNT(*) FILTER (core AND y = '2025' AND charged) AS n_charged,
    AVG(speed) FILTER (core AND y = '2024') AS speed_before, AVG(speed) FILTER (core AND y = '2025') AS speed_after
  FROM trips WHERE y IN ('2024', '2025') GROUP BY m HAVING COUNT(DISTINCT y) = 2
)
SELECT month, core_before, core_after, other_before, other_after, 100.0 * n_charged / NULLIF(core_after, 0) AS charged_pct,
  speed_before, speed_after,
  (core_after / NULLIF(core_before, 0)) / NULLIF(other_after / NULLIF(other_before, 0), 0) AS effect_ratio
FROM months
"""

FLEET_POSITIONING_SQL = f"""
WITH {_CLEAN},
events AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS d, pulocationid AS z, tpep_pickup_datetime AS t, 1 AS step FROM clean
  UNION ALL
  SELECT CAST(tpep_pickup_datetime AS DATE), dolocationid, tpep_dropoff_datetime, -1 FROM clean
),
leads AS (SELECT *, SUM(step) OVER (PARTITION BY d, z ORDER BY t, step ROWS UNBOUNDED PRECEDING) AS waiting FROM events),
days AS (
  SELECT d, z, COUNT(*) FILTER (step = 1) AS up, COUNT(*) FILTER (step = -1) AS down, GREATEST(MAX(waiting), 0) AS need
  FROM leads GROUP BY d, z
)
SELECT a.d AS pickup_date, a.z AS zone_id, a.up AS pickups, a.down AS dropoffs, CAST(a.need AS BIGINT) AS taxis_at_start,
  CAST(a.need - a.up + a.down AS BIGINT) AS taxis_at_end,
  CAST(GREATEST(a.need - COALESCE(b.need - b.up + b.down, 0), 0) AS BIGINT) AS brought_in
FROM days a LEFT JOIN days b ON b.z = a.z AND b.d = a.d - 1
"""

EXPECTED_SQL = {
    "charge_reconciliation": CHARGE_RECONCILIATION_SQL,
    "congestion_fee_effect": CONGESTION_FEE_EFFECT_SQL,
    "fleet_positioning": FLEET_POSITIONING_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "trip_fact": TRIP_FACT_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "hourly_patterns": HOURLY_PATTERNS_SQL,
    "zone_analysis": ZONE_ANALYSIS_SQL,
    "distance_band_summary": DISTANCE_BAND_SUMMARY_SQL,
    "day_period_summary": DAY_PERIOD_SUMMARY_SQL,
    "speed_by_period": SPEED_BY_PERIOD_SQL,
    "weekday_weekend_summary": WEEKDAY_WEEKEND_SUMMARY_SQL,
    "revenue_by_weekday": REVENUE_BY_WEEKDAY_SQL,
    "tips_by_payment_type": TIPS_BY_PAYMENT_TYPE_SQL,
    "most_profitable_zones": MOST_PROFITABLE_ZONES_SQL,
    "duration_by_zone": DURATION_BY_ZONE_SQL,
    "hourly_patterns_by_day_type": HOURLY_PATTERNS_BY_DAY_TYPE_SQL,
    "zone_period_revenue": ZONE_PERIOD_REVENUE_SQL,
    "zone_hour_heatmap": ZONE_HOUR_HEATMAP_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "top_pickup_zones": TOP_PICKUP_ZONES_SQL,
    "peak_hours": PEAK_HOURS_SQL,
    "trip_averages": TRIP_AVERAGES_SQL,
    "clean_metric_profile": CLEAN_METRIC_PROFILE_SQL,
    "describe_table": DESCRIBE_TABLE_SQL,
    "profile_completeness": PROFILE_COMPLETENESS_SQL,
    "profile_numeric": PROFILE_NUMERIC_SQL,
    "profile_cardinality": PROFILE_CARDINALITY_SQL,
    "invalid_time_order_rate": INVALID_TIME_ORDER_RATE_SQL,
    "negative_fare_rate": NEGATIVE_FARE_RATE_SQL,
    "negative_total_rate": NEGATIVE_TOTAL_RATE_SQL,
    "extreme_distance_rate": EXTREME_DISTANCE_RATE_SQL,
    "monthly_quality_rates": MONTHLY_QUALITY_RATES_SQL,
    "rejected_trips": REJECTED_TRIPS_SQL,
    "rejection_summary": REJECTION_SUMMARY_SQL,
    "retention_by_file": RETENTION_BY_FILE_SQL,
    "check_suite": CHECK_SUITE_SQL,
    "check_failing_rows": CHECK_FAILING_ROWS_SQL,
    "landing_audit": LANDING_AUDIT_SQL,
    "unexpected_landing_files": UNEXPECTED_LANDING_FILES_SQL,
    "file_period": FILE_PERIOD_SQL,
    "raw_rows_by_file": RAW_ROWS_BY_FILE_SQL,
    "out_of_period_pickups": OUT_OF_PERIOD_PICKUPS_SQL,
    "duplicate_raw_rows": DUPLICATE_RAW_ROWS_SQL,
    "zone_report": ZONE_REPORT_SQL,
    "zone_flows": ZONE_FLOWS_SQL,
    "operating_profit": OPERATING_PROFIT_SQL,
}
