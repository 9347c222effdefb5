"""Reference SQL for the jobs, in DuckDB's dialect, written in the most direct form.

Each constant states what one job returns, over the landed tables registered as views
under their own names. Tests run these in DuckDB and compare them with the Spark jobs.
They are deliberately naive (route history is the plain 12-month range join) so that
they check the Spark plans' rewrites independently.
"""

from __future__ import annotations

_DOUBLES = [
    "passenger_count", "trip_distance", "ratecodeid", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def _conformed(table: str, has_airport_fee: bool, nan_to_null: bool, missing_fee: str,
               extra: str = "") -> str:
    def dbl(expr: str) -> str:
        c = f"CAST({expr} AS DOUBLE)"
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if nan_to_null else c
    cols = [
        "CAST(vendorid AS BIGINT) AS vendorid",
        "CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime",
        "CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime",
        f"{dbl('passenger_count')} AS passenger_count",
        f"{dbl('trip_distance')} AS trip_distance",
        f"{dbl('ratecodeid')} AS ratecodeid",
        "CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag",
        "CAST(pulocationid AS BIGINT) AS pulocationid",
        "CAST(dolocationid AS BIGINT) AS dolocationid",
        "CAST(payment_type AS BIGINT) AS payment_type",
    ] + [f"{dbl(c)} AS {c}" for c in _DOUBLES[3:]]
    cols.append(f"{dbl('airport_fee')} AS airport_fee" if has_airport_fee else f"{missing_fee} AS airport_fee")
    cols.append("source_file")
    if extra:
        cols.append(extra)
    return f"SELECT {', '.join(cols)} FROM {table}"


def _union(nan_to_null: bool, missing_fee: str) -> str:
    return (_conformed("taxi_trips", True, nan_to_null, missing_fee) + " UNION ALL "
            + _conformed("taxi_trips_legacy", False, nan_to_null, missing_fee))


TRIP_COLUMNS = ("vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
                "ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, "
                "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
                "congestion_surcharge, airport_fee, source_file")
ZONE_COLUMNS = "pu_zone, pu_borough, pu_service_zone, do_zone, do_borough, do_service_zone"

BRONZE_TRIPS_SQL = _union(False, "CAST(NULL AS DOUBLE)")
LEAN_CONFORMED_TRIPS_SQL = _union(False, "CAST(0.0 AS DOUBLE)")
TRUSTED_TRIPS_SQL = _union(True, "CAST(0.0 AS DOUBLE)")

_DURATION = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000"
_FILE_MONTH = ("TRY_CAST(regexp_extract(source_file, 'yellow_tripdata_(\\d{4}-\\d{2})', 1) || '-01' AS DATE)")

TRIP_DURATION_SQL = f"""
SELECT *, CAST({_DURATION} AS BIGINT) AS trip_duration_seconds, {_FILE_MONTH} AS snapshot_month
FROM ({TRUSTED_TRIPS_SQL}) t
"""

_COMMON_RULES = """
passenger_count < 7 AND payment_type BETWEEN 1 AND 4 AND extra >= 0 AND mta_tax IN (0, 0.5)
AND improvement_surcharge IN (0, 1) AND congestion_surcharge >= 0 AND airport_fee >= 0
AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_duration_seconds BETWEEN 60 AND 3600
"""

CLEAN_TRIPS_WAREHOUSE_SQL = f"""
SELECT {TRIP_COLUMNS}, trip_duration_seconds FROM (
  SELECT *, CAST({_DURATION} AS BIGINT) AS trip_duration_seconds FROM ({TRUSTED_TRIPS_SQL}) t
) d
WHERE {_COMMON_RULES}
AND trip_distance > 0 AND trip_distance < 100 AND ratecodeid BETWEEN 1 AND 6
AND fare_amount > 0 AND fare_amount < 200 AND tip_amount >= 0 AND tip_amount < 500
AND tolls_amount >= 0 AND tolls_amount < 50 AND total_amount BETWEEN 0 AND 200
AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
"""

CLEAN_TRIPS_LEAN_SQL = f"""
SELECT * FROM ({TRIP_DURATION_SQL}) d
WHERE {_COMMON_RULES}
AND trip_distance BETWEEN 0.01 AND 100 AND fare_amount BETWEEN 0.01 AND 200
AND tip_amount BETWEEN 0 AND 500 AND tolls_amount BETWEEN 0 AND 50 AND total_amount BETWEEN 0.01 AND 200
AND tpep_pickup_datetime >= CAST(snapshot_month AS TIMESTAMP)
AND tpep_pickup_datetime < CAST(snapshot_month AS TIMESTAMP) + INTERVAL 1 MONTH
"""

SPEED_FLAG_SQL = f"""
SELECT *, CAST(CASE WHEN trip_distance / NULLIF(CAST(trip_duration_seconds AS DOUBLE), 0) >= 0.02
                    THEN 1 ELSE 0 END AS INTEGER) AS is_speed_suspicious
FROM ({CLEAN_TRIPS_WAREHOUSE_SQL}) c
"""

ZONE_LOOKUP_SQL = """
SELECT CAST(locationid AS BIGINT) AS locationid, NULLIF(borough, 'N/A') AS borough,
       NULLIF(zone, 'N/A') AS zone, NULLIF(service_zone, 'N/A') AS service_zone
FROM taxi_zones
"""


def _with_zones(trips_sql: str, columns: str) -> str:
    return f"""
SELECT {columns}, pz.zone AS pu_zone, pz.borough AS pu_borough, pz.service_zone AS pu_service_zone,
       dz.zone AS do_zone, dz.borough AS do_borough, dz.service_zone AS do_service_zone
FROM ({trips_sql}) t
LEFT JOIN ({ZONE_LOOKUP_SQL}) pz ON t.pulocationid = pz.locationid
LEFT JOIN ({ZONE_LOOKUP_SQL}) dz ON t.dolocationid = dz.locationid
"""


ENRICH_ZONES_SQL = _with_zones(TRUSTED_TRIPS_SQL, "t.*")
SILVER_TRIPS_SQL = f"""
SELECT {TRIP_COLUMNS}, trip_duration_seconds, {ZONE_COLUMNS}, is_speed_suspicious
FROM ({_with_zones(SPEED_FLAG_SQL, "t.*")}) s
"""
LEAN_SILVER_SQL = f"""
SELECT {TRIP_COLUMNS}, trip_duration_seconds, snapshot_month, {ZONE_COLUMNS}
FROM ({_with_zones(CLEAN_TRIPS_LEAN_SQL, "t.*")}) s
"""

CONFORM_SCHEMA_SQL = LEAN_CONFORMED_TRIPS_SQL
BRONZE_RAW_UNION_SQL = BRONZE_TRIPS_SQL
BRONZE_COMPACT_SQL = (
    _conformed("taxi_trips", True, False, "NULL", "CAST(NULL AS DOUBLE) AS cbd_congestion_fee")
    + " UNION ALL "
    + _conformed("taxi_trips_legacy", False, False, "CAST(NULL AS DOUBLE)",
                 "CAST(cbd_congestion_fee AS DOUBLE) AS cbd_congestion_fee")
)

SCAN_MONTH_RANGE_SQL = f"""
SELECT source_file, {_FILE_MONTH} AS file_month, count(*) AS row_count
FROM taxi_trips_all
WHERE regexp_full_match(source_file, 'yellow_tripdata_(\\d{{4}})-(\\d{{2}})\\.parquet')
  AND substr(source_file, 17, 4) = '2024'
GROUP BY source_file
""".replace("taxi_trips_all", f"({BRONZE_TRIPS_SQL}) b")

SNAPSHOT_MONTHS_SQL = f"""
SELECT DISTINCT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS snapshot_month
FROM ({SILVER_TRIPS_SQL}) s
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2025-01-01'
"""

_PAIRS = f"""
SELECT s.snapshot_month, t.pu_zone, t.do_zone, t.tpep_pickup_datetime, t.fare_amount, t.trip_distance,
       t.trip_duration_seconds,
       CAST(date_diff('month', CAST(date_trunc('month', t.tpep_pickup_datetime) AS DATE), s.snapshot_month)
            AS INTEGER) AS lag_months
FROM ({SNAPSHOT_MONTHS_SQL}) s
JOIN ({SILVER_TRIPS_SQL}) t
  ON t.tpep_pickup_datetime >= CAST(s.snapshot_month AS TIMESTAMP) - INTERVAL 12 MONTH
 AND t.tpep_pickup_datetime < CAST(s.snapshot_month AS TIMESTAMP)
WHERE t.pu_zone IS NOT NULL AND t.do_zone IS NOT NULL
"""
LOOKBACK_RANGE_JOIN_SQL = _PAIRS


def _history_sql() -> str:
    counts, avgs = [], {m: [] for m in ("fare", "distance", "duration_min", "speed")}
    values = {
        "fare": "fare_amount",
        "distance": "trip_distance",
        "duration_min": "CAST(trip_duration_seconds AS DOUBLE) / 60.0",
        "speed": "trip_distance / NULLIF(CAST(trip_duration_seconds AS DOUBLE), 0)",
    }
    for h in (3, 6, 9, 12):
        inside = f"tpep_pickup_datetime >= CAST(snapshot_month AS TIMESTAMP) - INTERVAL {h} MONTH"
        counts.append(f"CAST(count(*) FILTER (WHERE {inside}) AS BIGINT) AS trip_count_{h}mo")
        for m, v in values.items():
            avgs[m].append(f"avg({v}) FILTER (WHERE {inside}) AS avg_{m}_{h}mo")
    select = ", ".join(counts + [a for m in avgs for a in avgs[m]])
    return f"""
SELECT snapshot_month, pu_zone, do_zone, {select}
FROM ({_PAIRS}) p
GROUP BY snapshot_month, pu_zone, do_zone
"""


ROUTE_HISTORY_SQL = _history_sql()
ROUTE_HISTORY_REFRESH_SQL = f"""
SELECT * FROM ({ROUTE_HISTORY_SQL}) h
WHERE snapshot_month BETWEEN DATE '2024-03-01' AND DATE '2024-12-01'
"""

ROUTE_COUNTS_SQL = f"""
SELECT snapshot_month, pulocationid, dolocationid, count(*) AS trip_count
FROM ({LEAN_SILVER_SQL}) l
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY snapshot_month, pulocationid, dolocationid
"""

SAMPLE_QUOTAS_SQL = f"""
SELECT snapshot_month, pulocationid, dolocationid, trip_count,
       CAST(round_even(100000.0 * pow(CAST(trip_count AS DOUBLE), 0.8)
            / sum(pow(CAST(trip_count AS DOUBLE), 0.8)) OVER (PARTITION BY snapshot_month), 0) AS BIGINT) AS quota
FROM ({ROUTE_COUNTS_SQL}) c
"""

_TWO_PI = "(2 * pi())"
TIME_OF_DAY_SQL = f"""
SELECT tpep_pickup_datetime, pulocationid, dolocationid,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CASE WHEN hour(tpep_pickup_datetime) BETWEEN 7 AND 9 THEN 1 ELSE 0 END AS is_rush_hour_morning,
       CASE WHEN hour(tpep_pickup_datetime) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush_hour_evening,
       sin({_TWO_PI} * hour(tpep_pickup_datetime) / 24.0) AS sin_hour,
       cos({_TWO_PI} * hour(tpep_pickup_datetime) / 24.0) AS cos_hour
FROM ({SILVER_TRIPS_SQL}) s
"""

TRIP_FLAGS_SQL = f"""
SELECT tpep_pickup_datetime, pulocationid, dolocationid, pu_zone, do_zone,
       CASE WHEN store_and_fwd_flag = 'Y' THEN 1 ELSE 0 END AS is_store_and_fwd,
       CASE WHEN pu_borough = do_borough THEN 1 ELSE 0 END AS is_same_borough,
       CASE WHEN pu_zone = do_zone THEN 1 ELSE 0 END AS is_same_zone,
       CASE WHEN pu_zone IN ('JFK Airport', 'LaGuardia Airport') THEN 1 ELSE 0 END AS is_airport_pu_trip,
       CASE WHEN do_zone IN ('JFK Airport', 'LaGuardia Airport') THEN 1 ELSE 0 END AS is_airport_do_trip
FROM ({SILVER_TRIPS_SQL}) s
"""

TRIP_RATIOS_SQL = f"""
SELECT tpep_pickup_datetime, pulocationid, dolocationid,
       CAST(trip_duration_seconds AS DOUBLE) / 60.0 AS trip_duration_minutes,
       tip_amount / NULLIF(fare_amount, 0) AS tip_pct,
       trip_distance / NULLIF(CAST(trip_duration_seconds AS DOUBLE), 0) AS speed
FROM ({SILVER_TRIPS_SQL}) s
"""


def _decode_sql(column: str, label: str, cases: str, other: str) -> str:
    return f"""
SELECT {column}, CASE {cases} ELSE '{other}' END AS {label}, count(*) AS trip_count
FROM ({TRUSTED_TRIPS_SQL}) t GROUP BY {column}
"""


DECODE_VENDOR_SQL = _decode_sql("vendorid", "vendor_name",
                                "WHEN vendorid = 1 THEN 'CMT' WHEN vendorid = 2 THEN 'VTS'", "other")
DECODE_RATE_CODE_SQL = _decode_sql(
    "ratecodeid", "rate_code_type",
    "WHEN ratecodeid = 1 THEN 'standard' WHEN ratecodeid = 2 THEN 'jfk' WHEN ratecodeid = 3 THEN 'newark' "
    "WHEN ratecodeid = 4 THEN 'outer_counties' WHEN ratecodeid = 5 THEN 'negotiated' "
    "WHEN ratecodeid = 6 THEN 'group_ride'", "unknown")
DECODE_PAYMENT_SQL = _decode_sql(
    "payment_type", "payment_type_str",
    "WHEN payment_type = 1 THEN 'credit_card' WHEN payment_type = 2 THEN 'cash' "
    "WHEN payment_type = 3 THEN 'no_charge' WHEN payment_type = 4 THEN 'dispute' "
    "WHEN payment_type = 5 THEN 'unknown' WHEN payment_type = 6 THEN 'voided'", "other")

# ------------------------------------------------------------------ weather

_MONTHLY = "'_(\\d{4})_(\\d{2})\\.json$'"
_BOROUGH = (f"trim(lower(replace(regexp_replace(regexp_replace(file_name, {_MONTHLY}, ''), "
            "'\\.json$', ''), '_', ' ')))")

WEATHER_FILE_KEYS_SQL = f"""
SELECT file_name, {_BOROUGH} AS borough,
       CASE WHEN regexp_matches(file_name, {_MONTHLY}) THEN 'monthly' ELSE 'bulk' END AS mode,
       CASE WHEN regexp_matches(file_name, {_MONTHLY})
            THEN CAST(regexp_extract(file_name, {_MONTHLY}, 1) AS INTEGER) END AS year,
       CASE WHEN regexp_matches(file_name, {_MONTHLY})
            THEN CAST(regexp_extract(file_name, {_MONTHLY}, 2) AS INTEGER) END AS month
FROM weather_docs
"""

WEATHER_FLATTEN_SQL = f"""
SELECT file_name, borough, time, temperature_2m, precipitation, rain, snowfall, windspeed_10m, cloudcover
FROM (
  SELECT file_name, {_BOROUGH} AS borough,
         try_strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS time,
         CAST(hourly.temperature_2m[i] AS DOUBLE) AS temperature_2m,
         CAST(hourly.precipitation[i] AS DOUBLE) AS precipitation,
         CAST(hourly.rain[i] AS DOUBLE) AS rain,
         CAST(hourly.snowfall[i] AS DOUBLE) AS snowfall,
         CAST(hourly.windspeed_10m[i] AS DOUBLE) AS windspeed_10m,
         CAST(hourly.cloudcover[i] AS DOUBLE) AS cloudcover,
         try_strptime(hourly.time[1], '%Y-%m-%dT%H:%M') AS doc_start
  FROM (SELECT *, unnest(generate_series(1, len(hourly.time))) AS i FROM weather_docs) d
) f
WHERE time IS NOT NULL
"""
_WEATHER_FLATTEN_WITH_START = WEATHER_FLATTEN_SQL.replace(
    "windspeed_10m, cloudcover\nFROM (", "windspeed_10m, cloudcover, doc_start\nFROM (", 1)

_FLAGS = """
CASE WHEN precipitation >= 5 THEN 1 ELSE 0 END AS is_heavyrain,
CASE WHEN snowfall >= 5 THEN 1 ELSE 0 END AS is_snowfall,
CASE WHEN windspeed_10m >= 30 THEN 1 ELSE 0 END AS is_highwind,
CASE WHEN temperature_2m < -5 THEN 1 ELSE 0 END AS is_cold,
CASE WHEN temperature_2m >= 35 THEN 1 ELSE 0 END AS is_hot
"""
_FLAGGED = f"""
SELECT *, greatest(is_heavyrain, is_snowfall, is_highwind, is_cold, is_hot) AS is_bad_weather,
       CASE WHEN is_heavyrain = 1 THEN 'heavy_rain' WHEN is_snowfall = 1 THEN 'snowfall'
            WHEN is_highwind = 1 THEN 'high_wind' WHEN is_cold = 1 THEN 'cold'
            WHEN is_hot = 1 THEN 'hot' ELSE 'clear' END AS weather_condition
FROM (SELECT *, {_FLAGS} FROM ({_WEATHER_FLATTEN_WITH_START}) f) g
"""

WEATHER_FLAGS_SQL = f"""
SELECT file_name, borough, time, is_heavyrain, is_snowfall, is_highwind, is_cold, is_hot, is_bad_weather
FROM ({_FLAGGED}) w
"""
WEATHER_CONDITION_SQL = f"SELECT file_name, borough, time, weather_condition FROM ({_FLAGGED}) w"

_HOURLY_SELECT = """
CAST(time AS DATE) AS weather_date, CAST(hour(time) AS INTEGER) AS weather_hour, borough,
temperature_2m AS temperature, precipitation, snowfall AS snow, windspeed_10m AS windspeed, cloudcover,
is_heavyrain, is_snowfall, is_highwind, is_cold, is_hot, weather_condition, is_bad_weather
"""
WEATHER_HOURLY_SQL = f"SELECT {_HOURLY_SELECT} FROM ({_FLAGGED}) w"
WEATHER_FEATURES_SQL = f"""
SELECT weather_date, weather_hour, borough, temperature, precipitation, snow, windspeed, cloudcover,
       is_heavyrain, is_snowfall, is_highwind, is_cold, is_hot, weather_condition, is_bad_weather
FROM (
  SELECT {_HOURLY_SELECT},
         row_number() OVER (PARTITION BY CAST(time AS DATE), hour(time), borough
                            ORDER BY doc_start DESC NULLS LAST, file_name DESC) AS rn
  FROM ({_FLAGGED}) w
) r WHERE rn = 1
"""
INGEST_WEATHER_SQL = WEATHER_FEATURES_SQL

# ------------------------------------------------------------------ calendar

CALENDAR_DIMENSION_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) t(d)
), hol AS (SELECT DISTINCT CAST(holiday_date AS DATE) AS h FROM holiday_list)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN date IN (SELECT h FROM hol) THEN 1 ELSE 0 END AS is_holiday,
       CASE WHEN date NOT IN (SELECT h FROM hol)
             AND (date - 1 IN (SELECT h FROM hol) OR date + 1 IN (SELECT h FROM hol)) THEN 1 ELSE 0 END
         AS is_near_holiday,
       CASE WHEN day(date) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN date = last_day(date) THEN 1 ELSE 0 END AS is_month_end
FROM days
"""

PAYROLL_WINDOW_SQL = f"""
SELECT date, CASE WHEN day(date) = 1 OR date = last_day(date) OR day(date) BETWEEN 13 AND 17
                  THEN 1 ELSE 0 END AS is_payroll_window
FROM ({CALENDAR_DIMENSION_SQL}) c
"""

CYCLICAL_ENCODING_SQL = f"""
SELECT date, sin({_TWO_PI} * day_of_week / 7.0) AS sin_dow, cos({_TWO_PI} * day_of_week / 7.0) AS cos_dow,
       sin({_TWO_PI} * month / 12.0) AS sin_month, cos({_TWO_PI} * month / 12.0) AS cos_month
FROM ({CALENDAR_DIMENSION_SQL}) c
"""

MONTH_BOUNDS_SQL = f"""
SELECT month_start, CAST(month_start + INTERVAL 1 MONTH AS DATE) AS next_month_start,
       last_day(month_start) AS last_day, CAST(month_start - INTERVAL 3 MONTH AS DATE) AS train_start,
       strftime(month_start, '%Y-%m') AS month_label, 'xgb_mae_' || strftime(month_start, '%Y-%m') AS run_name
FROM (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month_start FROM ({CALENDAR_DIMENSION_SQL}) c) m
"""

_TRIP_CALENDAR = f"""
SELECT c.date, c.is_holiday, c.is_near_holiday, y.sin_dow, y.cos_dow, c.is_weekend, y.sin_month, y.cos_month,
       p.is_payroll_window, c.month, c.year
FROM ({CALENDAR_DIMENSION_SQL}) c JOIN ({CYCLICAL_ENCODING_SQL}) y USING (date)
JOIN ({PAYROLL_WINDOW_SQL}) p USING (date)
"""

JOIN_CALENDAR_SQL = f"""
SELECT s.tpep_pickup_datetime, s.pulocationid, s.dolocationid, k.*
FROM ({SILVER_TRIPS_SQL}) s LEFT JOIN ({_TRIP_CALENDAR}) k ON CAST(s.tpep_pickup_datetime AS DATE) = k.date
"""

_WEATHER_JOIN = f"""
LEFT JOIN ({WEATHER_FEATURES_SQL}) w
  ON w.weather_date = CAST(s.tpep_pickup_datetime AS DATE)
 AND w.weather_hour = hour(s.tpep_pickup_datetime)
 AND w.borough = trim(lower(replace(s.pu_borough, '_', ' ')))
"""
JOIN_WEATHER_SQL = f"""
SELECT s.tpep_pickup_datetime, s.pulocationid, s.dolocationid, s.pu_borough, w.weather_condition,
       w.is_bad_weather, w.temperature, w.precipitation, w.snow, w.windspeed, w.cloudcover
FROM ({SILVER_TRIPS_SQL}) s {_WEATHER_JOIN}
"""

_HISTORY_COLUMNS = ", ".join(
    [f"h.trip_count_{x}mo" for x in (3, 6, 9, 12)]
    + [f"h.avg_{m}_{x}mo" for m in ("fare", "distance", "duration_min", "speed") for x in (3, 6, 9, 12)])
_HISTORY_JOIN = f"""
LEFT JOIN ({ROUTE_HISTORY_SQL}) h
  ON h.snapshot_month = CAST(date_trunc('month', s.tpep_pickup_datetime) AS DATE)
 AND h.pu_zone = s.pu_zone AND h.do_zone = s.do_zone
"""
JOIN_ROUTE_HISTORY_SQL = f"""
SELECT s.tpep_pickup_datetime, s.pulocationid, s.dolocationid, s.pu_zone, s.do_zone, {_HISTORY_COLUMNS}
FROM ({SILVER_TRIPS_SQL}) s {_HISTORY_JOIN}
"""

# ------------------------------------------------------------------ model rows

COMPLETE_CASES_SQL = f"""
SELECT * FROM (
  SELECT CAST(s.tpep_pickup_datetime AS DATE) AS pickup_date, s.tpep_pickup_datetime, s.pu_zone, s.do_zone,
         CAST(s.trip_duration_seconds AS DOUBLE) / 60.0 AS trip_duration_minutes,
         hour(s.tpep_pickup_datetime) AS pickup_hour, s.passenger_count,
         CASE WHEN s.vendorid = 1 THEN 'CMT' WHEN s.vendorid = 2 THEN 'VTS' ELSE 'other' END AS vendor_name,
         CASE WHEN s.ratecodeid = 1 THEN 'standard' WHEN s.ratecodeid = 2 THEN 'jfk'
              WHEN s.ratecodeid = 3 THEN 'newark' WHEN s.ratecodeid = 4 THEN 'outer_counties'
              WHEN s.ratecodeid = 5 THEN 'negotiated' WHEN s.ratecodeid = 6 THEN 'group_ride'
              ELSE 'unknown' END AS rate_code_type,
         CASE WHEN s.payment_type = 1 THEN 'credit_card' WHEN s.payment_type = 2 THEN 'cash'
              WHEN s.payment_type = 3 THEN 'no_charge' WHEN s.payment_type = 4 THEN 'dispute'
              WHEN s.payment_type = 5 THEN 'unknown' WHEN s.payment_type = 6 THEN 'voided'
              ELSE 'other' END AS payment_type_str,
         s.pu_borough, s.do_borough, k.date AS calendar_date,
         w.temperature, w.precipitation, w.snow, w.windspeed, w.cloudcover, {_HISTORY_COLUMNS}
  FROM ({SILVER_TRIPS_SQL}) s
  LEFT JOIN ({_TRIP_CALENDAR}) k ON CAST(s.tpep_pickup_datetime AS DATE) = k.date
  {_WEATHER_JOIN}
  {_HISTORY_JOIN}
) x
WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL AND passenger_count IS NOT NULL
  AND pu_borough IS NOT NULL AND do_borough IS NOT NULL AND calendar_date IS NOT NULL
  AND temperature IS NOT NULL AND precipitation IS NOT NULL AND snow IS NOT NULL
  AND windspeed IS NOT NULL AND cloudcover IS NOT NULL
  AND avg_duration_min_3mo IS NOT NULL AND avg_duration_min_12mo IS NOT NULL
  AND avg_distance_3mo IS NOT NULL AND avg_distance_12mo IS NOT NULL
  AND avg_speed_3mo IS NOT NULL AND avg_speed_12mo IS NOT NULL
  AND avg_fare_3mo IS NOT NULL AND avg_fare_12mo IS NOT NULL
  AND trip_count_3mo IS NOT NULL AND trip_count_12mo IS NOT NULL
"""

ROLLING_SPLIT_SQL = f"""
SELECT CASE WHEN pickup_date < DATE '2024-06-01' THEN 'train' ELSE 'test' END AS split,
       tpep_pickup_datetime, pickup_date, pu_zone, do_zone, trip_duration_minutes
FROM ({COMPLETE_CASES_SQL}) c
WHERE pickup_date >= DATE '2024-03-01' AND pickup_date < DATE '2024-07-01'
"""

_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, pickup_date FROM ({COMPLETE_CASES_SQL}) c{i}"
    for i, c in enumerate(["vendor_name", "rate_code_type", "payment_type_str", "pu_borough", "do_borough"]))
_CATEGORIES = f"""
SELECT column_name, value, pickup_date < DATE '2024-06-01' AS in_train FROM ({_CATEGORY_VALUES}) v
WHERE pickup_date >= DATE '2024-03-01' AND pickup_date < DATE '2024-07-01'
"""

ORDINAL_ENCODE_SQL = f"""
WITH v AS ({_CATEGORIES}),
codes AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM v WHERE in_train AND value IS NOT NULL) t
)
SELECT d.column_name, d.value, CAST(coalesce(c.code, -1) AS INTEGER) AS code
FROM (SELECT DISTINCT column_name, value FROM v) d
LEFT JOIN codes c ON c.column_name = d.column_name AND c.value = d.value
"""

FREQUENCY_ENCODE_SQL = f"""
WITH v AS ({_CATEGORIES}),
counts AS (SELECT column_name, value, count(*) AS n FROM v WHERE in_train AND value IS NOT NULL GROUP BY 1, 2),
codes AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS code
  FROM counts
),
k AS (SELECT column_name, count(*) AS k FROM codes GROUP BY 1)
SELECT d.column_name, d.value, CAST(coalesce(c.code, k.k, 0) AS INTEGER) AS code
FROM (SELECT DISTINCT column_name, value FROM v) d
LEFT JOIN codes c ON c.column_name = d.column_name AND c.value = d.value
LEFT JOIN k ON k.column_name = d.column_name
"""

_BASELINE_2024 = f"""
SELECT pickup_date, trip_duration_minutes AS y, avg_duration_min_3mo AS p
FROM ({COMPLETE_CASES_SQL}) c
WHERE pickup_date >= DATE '2024-01-01' AND pickup_date < DATE '2025-01-01'
"""
_METRICS = """count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2"""

REGRESSION_METRICS_SQL = f"SELECT {_METRICS} FROM ({_BASELINE_2024}) b"
DAILY_ERRORS_SQL = f"""
SELECT pickup_date, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae
FROM ({_BASELINE_2024}) b GROUP BY pickup_date
"""
WORST_DAYS_SQL = f"SELECT * FROM ({DAILY_ERRORS_SQL}) d ORDER BY rmse DESC NULLS LAST, pickup_date LIMIT 5"

BASELINE_BACKTEST_SQL = f"""
WITH rows AS (SELECT pickup_date, CAST(date_trunc('month', pickup_date) AS DATE) AS m,
                     trip_duration_minutes AS y, avg_duration_min_3mo AS p FROM ({COMPLETE_CASES_SQL}) c),
months AS (SELECT DISTINCT m FROM rows WHERE m BETWEEN DATE '2024-01-01' AND DATE '2024-12-01')
SELECT strftime(months.m, '%Y-%m') AS test_month,
       strftime(months.m - INTERVAL 3 MONTH, '%Y-%m') AS train_start,
       strftime(months.m - INTERVAL 1 MONTH, '%Y-%m') AS train_end,
       'baseline_' || strftime(months.m, '%Y-%m') AS run_name,
       (SELECT count(*) FROM rows r WHERE r.pickup_date >= months.m - INTERVAL 3 MONTH
                                      AND r.pickup_date < months.m) AS n_train,
       t.n AS n_test, t.mae, t.rmse, t.r2
FROM months
JOIN (SELECT m, {_METRICS} FROM rows GROUP BY m) t ON t.m = months.m
"""

# ------------------------------------------------------------------ run records and landing

RANK_IMPORTANCE_SQL = """
SELECT s.run_id, s.importance_type AS type, s.feature, CAST(s.score AS DOUBLE) AS importance,
       CAST(row_number() OVER (PARTITION BY s.run_id, s.importance_type ORDER BY s.score DESC, s.feature)
            AS INTEGER) AS rank,
       r.params['test_month'] AS test_month
FROM booster_scores s LEFT JOIN tracking_runs r ON r.run_id = s.run_id
"""
TOP_FEATURES_SQL = f"SELECT * FROM ({RANK_IMPORTANCE_SQL}) r WHERE rank <= 5"

RUN_SUMMARY_SQL = """
SELECT params['test_month'] AS test_month, metrics['rmse'] AS rmse, metrics['mae'] AS mae, metrics['r2'] AS r2
FROM tracking_runs
WHERE experiment_name = 'Default' AND tags['features'] = 'rolling_3_pruned' AND tags['tuned'] = 'true'
  AND starts_with(run_name, 'xgb_mae')
"""

MISSING_INPUTS_SQL = """
WITH names AS (SELECT regexp_extract(path, '([^/]+)$', 1) AS name FROM landed_files),
keys AS (SELECT name AS k FROM names UNION SELECT replace(lower(url_decode(name)), '_', ' ') FROM names),
expected AS (
  SELECT 'trips' AS kind, CAST(NULL AS VARCHAR) AS borough, CAST(m AS DATE) AS month,
         'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS k
  FROM unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) t(m)
  UNION ALL
  SELECT 'weather', b, CAST(m AS DATE), b || ' ' || strftime(m, '%Y') || ' ' || strftime(m, '%m') || '.json'
  FROM unnest(['bronx', 'brooklyn', 'manhattan', 'queens', 'staten island']) bb(b),
       unnest(generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) t(m)
)
SELECT kind, borough, month FROM expected WHERE k NOT IN (SELECT k FROM keys WHERE k IS NOT NULL)
"""

# Reference SQL by the job it states, for the jobs that have a fixed result.
EXPECTED_SQL: dict[str, str] = {
    "conform_schema": CONFORM_SCHEMA_SQL,
    "trip_duration": TRIP_DURATION_SQL,
    "bronze_raw_union": BRONZE_RAW_UNION_SQL,
    "bronze_compact": BRONZE_COMPACT_SQL,
    "scan_month_range": SCAN_MONTH_RANGE_SQL,
    "clean_trips_lean": CLEAN_TRIPS_LEAN_SQL,
    "clean_trips_warehouse": CLEAN_TRIPS_WAREHOUSE_SQL,
    "speed_flag": SPEED_FLAG_SQL,
    "zone_lookup": ZONE_LOOKUP_SQL,
    "enrich_zones": ENRICH_ZONES_SQL,
    "silver_trips": SILVER_TRIPS_SQL,
    "snapshot_months": SNAPSHOT_MONTHS_SQL,
    "lookback_range_join": LOOKBACK_RANGE_JOIN_SQL,
    "route_history": ROUTE_HISTORY_SQL,
    "route_history_direct": ROUTE_HISTORY_SQL,
    "route_history_refresh": ROUTE_HISTORY_REFRESH_SQL,
    "route_counts": ROUTE_COUNTS_SQL,
    "sample_quotas": SAMPLE_QUOTAS_SQL,
    "time_of_day": TIME_OF_DAY_SQL,
    "trip_flags": TRIP_FLAGS_SQL,
    "trip_ratios": TRIP_RATIOS_SQL,
    "decode_vendor": DECODE_VENDOR_SQL,
    "decode_rate_code": DECODE_RATE_CODE_SQL,
    "decode_payment": DECODE_PAYMENT_SQL,
    "join_weather": JOIN_WEATHER_SQL,
    "join_calendar": JOIN_CALENDAR_SQL,
    "join_route_history": JOIN_ROUTE_HISTORY_SQL,
    "calendar_dimension": CALENDAR_DIMENSION_SQL,
    "payroll_window": PAYROLL_WINDOW_SQL,
    "cyclical_encoding": CYCLICAL_ENCODING_SQL,
    "month_bounds": MONTH_BOUNDS_SQL,
    "weather_file_keys": WEATHER_FILE_KEYS_SQL,
    "weather_flatten": WEATHER_FLATTEN_SQL,
    "weather_flags": WEATHER_FLAGS_SQL,
    "weather_condition": WEATHER_CONDITION_SQL,
    "weather_hourly": WEATHER_HOURLY_SQL,
    "weather_features": WEATHER_FEATURES_SQL,
    "ingest_weather": INGEST_WEATHER_SQL,
    "weather_document_stream": INGEST_WEATHER_SQL,
    "missing_inputs": MISSING_INPUTS_SQL,
    "rank_importance": RANK_IMPORTANCE_SQL,
    "top_features": TOP_FEATURES_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "rolling_split": ROLLING_SPLIT_SQL,
    "ordinal_encode": ORDINAL_ENCODE_SQL,
    "frequency_encode": FREQUENCY_ENCODE_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "daily_errors": DAILY_ERRORS_SQL,
    "worst_days": WORST_DAYS_SQL,
    "baseline_backtest": BASELINE_BACKTEST_SQL,
}
