"""Reference SQL (DuckDB dialect) that states what many jobs return.

Each statement reads only the raw tables, registered as views under their
names, and is self-contained: shared steps are common table expressions
composed below. Tests run them next to the Spark jobs and compare results.
"""

from __future__ import annotations

from zonepulse.functions.columns import WEATHER_STATUS


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


TRIP_DOUBLES = ["passenger_count", "trip_distance", "RatecodeID", "fare_amount", "extra", "mta_tax",
                "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]

# Zone dimension: renamed lookup, ids present, repeats removed, one row per id.
ZONE_DIMENSION_CTE = """
zone_dim AS (
  SELECT zone_id, borough, zone_name, service_zone FROM (
    SELECT DISTINCT LocationID AS zone_id, Borough AS borough, Zone AS zone_name, service_zone
    FROM taxi_zones WHERE LocationID IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY zone_id
          ORDER BY borough NULLS LAST, zone_name NULLS LAST, service_zone NULLS LAST) = 1)"""

_RULES = """
  trip_duration_minutes < 1 AS duration_low,
  trip_duration_minutes > 180 AS duration_high,
  coalesce(dist < 0.05, false) AS distance_low,
  coalesce(dist > 80, false) AS distance_high,
  (fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0 OR fare_amount > 500) AS fare,
  (total_amount IS NULL OR isnan(total_amount) OR total_amount < 0 OR total_amount > 600) AS total,
  (passenger_count IS NULL OR isnan(passenger_count) OR passenger_count < 0 OR passenger_count > 6) AS passengers,
  (PULocationID IS NULL OR DOLocationID IS NULL) AS missing_zone"""

# Cleaning stages: timestamps, exact duplicates, source month, outlier rules, known zones.
CLEAN_CTE = ZONE_DIMENSION_CTE + """,
trips_ts AS (SELECT * FROM taxi_trips
             WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
trips_distinct AS (SELECT DISTINCT * FROM trips_ts),
trips_month AS (SELECT * FROM trips_distinct
                WHERE strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '(\\d{4}-\\d{2})', 1)),
trips_rules AS (
  SELECT *, """ + _RULES + """
  FROM (SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0::DOUBLE
                  AS trip_duration_minutes,
               CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist
        FROM trips_month)),
trips_ok AS (SELECT * FROM trips_rules
             WHERE NOT (duration_low OR duration_high OR distance_low OR distance_high OR fare OR total
                        OR passengers OR missing_zone)),
clean AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, """ + ", ".join(
    f"{_nan_null(c)} AS {c}" if c in TRIP_DOUBLES else c for c in [
        "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID",
        "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "source_file"]) + """,
    trip_duration_minutes, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
  FROM trips_ok
  WHERE PULocationID IN (SELECT zone_id FROM zone_dim) AND DOLocationID IN (SELECT zone_id FROM zone_dim))"""

ZONE_DIMENSION_SQL = "WITH " + ZONE_DIMENSION_CTE + " SELECT * FROM zone_dim"

CLEAN_TRIPS_SQL = "WITH " + CLEAN_CTE + " SELECT * FROM clean"

TRIP_CLEANING_AUDIT_SQL = "WITH " + CLEAN_CTE + """,
counts AS (
  SELECT (SELECT count(*) FROM taxi_trips) AS raw,
         (SELECT count(*) FROM trips_ts) AS ts_ok,
         (SELECT count(*) FROM trips_distinct) AS distinct_ok,
         (SELECT count(*) FROM trips_month) AS month_ok,
         (SELECT count(*) FROM trips_ok) AS outlier_ok,
         (SELECT count(*) FROM clean) AS zone_ok),
rules AS (
  SELECT count(*) AS n_in,
         count(*) FILTER (WHERE duration_low) AS duration_low,
         count(*) FILTER (WHERE duration_high) AS duration_high,
         count(*) FILTER (WHERE distance_low) AS distance_low,
         count(*) FILTER (WHERE distance_high) AS distance_high,
         count(*) FILTER (WHERE fare) AS fare,
         count(*) FILTER (WHERE total) AS total,
         count(*) FILTER (WHERE passengers) AS passengers,
         count(*) FILTER (WHERE missing_zone) AS missing_zone
  FROM trips_rules)
SELECT 'stage' AS measure, 'missing_timestamp' AS name, raw AS rows_in, raw - ts_ok AS rows_dropped, ts_ok AS rows_out FROM counts
UNION ALL SELECT 'stage', 'duplicate', ts_ok, ts_ok - distinct_ok, distinct_ok FROM counts
UNION ALL SELECT 'stage', 'source_month', distinct_ok, distinct_ok - month_ok, month_ok FROM counts
UNION ALL SELECT 'stage', 'outlier', month_ok, month_ok - outlier_ok, outlier_ok FROM counts
UNION ALL SELECT 'stage', 'unknown_zone', outlier_ok, outlier_ok - zone_ok, zone_ok FROM counts
""" + "".join(f"UNION ALL SELECT 'rule', '{r}', n_in, {r}, n_in - {r} FROM rules\n" for r in [
    "duration_low", "duration_high", "distance_low", "distance_high", "fare", "total", "passengers",
    "missing_zone"])

AGG_CTE = CLEAN_CTE + """,
agg AS (
  SELECT pickup_hour AS timestamp, PULocationID AS zone_id, count(VendorID) AS pickup_count,
         avg(trip_distance) AS mean_trip_distance, avg(total_amount) AS mean_total_amount,
         avg(fare_amount) AS mean_fare_amount, avg(trip_duration_minutes) AS mean_duration_minutes,
         median(trip_duration_minutes) AS median_duration_minutes,
         avg(passenger_count) AS mean_passenger_count,
         count(DISTINCT DOLocationID) AS unique_dropoff_zones
  FROM clean GROUP BY pickup_hour, PULocationID)"""

ZONE_HOUR_AGGREGATE_SQL = "WITH " + AGG_CTE + " SELECT * FROM agg"

_STATS = ["mean_trip_distance", "mean_total_amount", "mean_fare_amount", "mean_duration_minutes",
          "median_duration_minutes", "mean_passenger_count", "unique_dropoff_zones"]

PANEL_CTE = AGG_CTE + """,
bounds AS (SELECT min(timestamp) AS lo, max(timestamp) AS hi FROM agg),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM bounds),
active AS (SELECT DISTINCT zone_id FROM agg),
grid AS (SELECT zone_id, timestamp FROM active CROSS JOIN hours),
medians AS (SELECT zone_id, """ + ", ".join(f"median({c}::DOUBLE) AS med_{c}" for c in _STATS) + """
            FROM agg GROUP BY zone_id),
panel AS (
  SELECT g.zone_id, g.timestamp, coalesce(a.pickup_count, 0)::BIGINT AS pickup_count, """ + ", ".join(
    f"coalesce(a.{c}::DOUBLE, m.med_{c}, 0.0) AS {c}" for c in _STATS) + """,
         z.borough, z.zone_name, z.service_zone
  FROM grid g LEFT JOIN agg a ON a.zone_id = g.zone_id AND a.timestamp = g.timestamp
  LEFT JOIN medians m ON m.zone_id = g.zone_id
  LEFT JOIN zone_dim z ON z.zone_id = g.zone_id)"""

ZONE_HOUR_PANEL_SQL = "WITH " + PANEL_CTE + " SELECT * FROM panel"

_W = "(PARTITION BY zone_id ORDER BY timestamp)"


def _roll(fn: str, k: int) -> str:
    frame = f"(PARTITION BY zone_id ORDER BY timestamp ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(pickup_count) OVER {frame} = {k} THEN {fn}(pickup_count) OVER {frame} END"


FEATURES_CTE = PANEL_CTE + """,
feat AS (
  SELECT *, """ + ", ".join(f"lag(pickup_count, {k}) OVER {_W} AS pickup_count_lag_{k}" for k in (1, 2, 3, 24, 168)) + """,
    """ + _roll("avg", 3) + """ AS pickup_count_roll_mean_3,
    """ + _roll("avg", 6) + """ AS pickup_count_roll_mean_6,
    """ + _roll("avg", 24) + """ AS pickup_count_roll_mean_24,
    """ + _roll("stddev_samp", 24) + """ AS pickup_count_roll_std_24,
    """ + _roll("avg", 168) + """ AS pickup_count_roll_mean_168,
    """ + _roll("stddev_samp", 168) + """ AS pickup_count_roll_std_168,
    lead(pickup_count, 1) OVER """ + _W + """ AS target_pickup_count_next_hour
  FROM panel),
ready AS (
  SELECT * FROM feat WHERE target_pickup_count_next_hour IS NOT NULL AND pickup_count_lag_1 IS NOT NULL
    AND pickup_count_lag_2 IS NOT NULL AND pickup_count_lag_3 IS NOT NULL
    AND pickup_count_lag_24 IS NOT NULL AND pickup_count_lag_168 IS NOT NULL)"""

DEMAND_LAGS_SQL = "WITH " + FEATURES_CTE + """
SELECT zone_id, timestamp, pickup_count_lag_1, pickup_count_lag_2, pickup_count_lag_3, pickup_count_lag_24,
       pickup_count_lag_168 FROM feat"""

ROLLING_STATS_SQL = "WITH " + FEATURES_CTE + """
SELECT zone_id, timestamp, pickup_count_roll_mean_3, pickup_count_roll_mean_6, pickup_count_roll_mean_24,
       pickup_count_roll_std_24, pickup_count_roll_mean_168, pickup_count_roll_std_168 FROM feat"""

NEXT_HOUR_TARGET_SQL = "WITH " + FEATURES_CTE + """
SELECT zone_id, timestamp, target_pickup_count_next_hour,
       CASE WHEN pickup_count_roll_mean_24 > 0 AND target_pickup_count_next_hour IS NOT NULL
            THEN target_pickup_count_next_hour / pickup_count_roll_mean_24 END AS demand_pressure_ratio
FROM feat"""

MODEL_READY_ROWS_SQL = "WITH " + FEATURES_CTE + """
SELECT zone_id, timestamp, target_pickup_count_next_hour,
       count(*) OVER (PARTITION BY zone_id) AS rows_in_zone FROM ready"""

# Observed US federal holidays for the panel's years (fixed dates move off weekends).
HOLIDAY_CTE = """
years AS (SELECT unnest(range(year(min(timestamp))::BIGINT - 1, year(max(timestamp))::BIGINT + 2)) AS y FROM panel),
fixed AS (
  SELECT make_date(y::BIGINT, m, d) AS dt, y FROM years,
    (VALUES (1, 1), (6, 19), (7, 4), (11, 11), (12, 25)) AS f(m, d)
  WHERE NOT (m = 6 AND y < 2021)),
fixed_obs AS (
  SELECT CASE dayofweek(dt) WHEN 6 THEN dt - INTERVAL 1 DAY WHEN 0 THEN dt + INTERVAL 1 DAY ELSE dt END::DATE AS dt
  FROM fixed),
nth AS (
  SELECT (first_day + INTERVAL (((wd - dayofweek(first_day) + 7) % 7) + 7 * (n - 1)) DAY)::DATE AS dt
  FROM (SELECT make_date(y::BIGINT, m, 1) AS first_day, wd, n FROM years,
          (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) AS r(m, wd, n))),
last_mon AS (
  SELECT (last_day - INTERVAL ((dayofweek(last_day) - 1 + 7) % 7) DAY)::DATE AS dt
  FROM (SELECT last_day(make_date(y::BIGINT, 5, 1)) AS last_day FROM years)),
holidays AS (SELECT dt FROM fixed_obs UNION SELECT dt FROM nth UNION SELECT dt FROM last_mon)"""

CALENDAR_FEATURES_SQL = "WITH " + PANEL_CTE + "," + HOLIDAY_CTE + """
SELECT zone_id, timestamp, hour(timestamp)::INT AS hour, isodow(timestamp)::INT - 1 AS day_of_week,
  day(timestamp)::INT AS day_of_month, month(timestamp)::INT AS month, weekofyear(timestamp)::INT AS week_of_year,
  CASE WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN hour(timestamp) IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END AS is_rush_hour,
  sin(2 * pi() * hour(timestamp) / 24.0) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24.0) AS hour_cos,
  sin(2 * pi() * (isodow(timestamp) - 1) / 7.0) AS dow_sin, cos(2 * pi() * (isodow(timestamp) - 1) / 7.0) AS dow_cos,
  CASE WHEN timestamp::DATE IN (SELECT dt FROM holidays) THEN 1 ELSE 0 END AS is_holiday
FROM panel"""

SPLIT_CTE = FEATURES_CTE + """,
times AS (SELECT timestamp, count(*) AS rows, row_number() OVER (ORDER BY timestamp) - 1 AS time_index
          FROM ready GROUP BY timestamp),
n_times AS (SELECT count(*) AS n, greatest(1, floor(count(*) * 0.7)) AS a FROM times),
cuts AS (SELECT a, greatest(a + 1, floor(n * 0.85)) AS b FROM n_times),
splits AS (
  SELECT timestamp, CASE WHEN time_index < a THEN 'train' WHEN time_index < b THEN 'validation' ELSE 'test' END AS split,
         time_index, rows
  FROM times, cuts)"""

TIME_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT * FROM splits"

EXPANDING_FOLDS_SQL = "WITH " + SPLIT_CTE + """,
tv AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) - 1 AS i FROM splits
       WHERE split IN ('train', 'validation')),
nm AS (SELECT count(*) AS n, count(*) // 4 AS m FROM tv),
folds AS (SELECT unnest([0, 1, 2]) AS fold)
SELECT fold::INT AS fold, timestamp,
       CASE WHEN i >= n - (3 - fold) * m THEN 'validate' ELSE 'train' END AS role
FROM tv, nm, folds WHERE i < n - (3 - fold - 1) * m"""

THIN_TIMESTAMPS_SQL = "WITH " + SPLIT_CTE + """,
st AS (SELECT count(*) AS n, count(DISTINCT timestamp) AS u, count(DISTINCT zone_id) AS z FROM ready),
c AS (SELECT n, u, least(greatest(2, 80000 // z), u) AS c FROM st),
picks AS (SELECT DISTINCT (j * (u - 1)) // (c - 1) AS time_index FROM c, (SELECT unnest(range(0, (SELECT c FROM c))) AS j))
SELECT zone_id, timestamp FROM ready
WHERE (SELECT n FROM c) <= 80000
   OR timestamp IN (SELECT timestamp FROM times WHERE time_index IN (SELECT time_index FROM picks))"""

SEASONAL_NAIVE_FORECAST_SQL = "WITH " + SPLIT_CTE + """,
r AS (SELECT ready.*, s.split FROM ready JOIN splits s USING (timestamp)),
train_mean AS (SELECT avg(target_pickup_count_next_hour::DOUBLE) AS mu FROM r WHERE split = 'train')
SELECT zone_id, timestamp, split, target_pickup_count_next_hour::DOUBLE AS actual,
       greatest(coalesce(pickup_count_lag_24::DOUBLE, mu), 0.0) AS prediction
FROM r, train_mean WHERE split <> 'train'"""

PANEL_OVERVIEW_SQL = "WITH " + SPLIT_CTE + """,
r AS (SELECT ready.zone_id, ready.timestamp, s.split FROM ready JOIN splits s USING (timestamp))
SELECT 'panel' AS scope, count(*) AS rows, count(DISTINCT zone_id) AS zones, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, count(DISTINCT timestamp) AS timestamps FROM panel
UNION ALL
SELECT split, count(*), count(DISTINCT zone_id), min(timestamp), max(timestamp), count(DISTINCT timestamp)
FROM r GROUP BY split"""

# Weather: hourly aggregation, then position-based interpolation.
_WX_INTERP = ["temperature", "wind_speed", "humidity", "weather_code"]


def _interp(c: str) -> str:
    before = "(ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    after = "(ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return f"""
    max(CASE WHEN {c} IS NOT NULL THEN pos END) OVER {before} AS {c}_pp,
    last_value({c} IGNORE NULLS) OVER {before} AS {c}_pv,
    min(CASE WHEN {c} IS NOT NULL THEN pos END) OVER {after} AS {c}_np,
    first_value({c} IGNORE NULLS) OVER {after} AS {c}_nv"""


def _fill(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} "
            f"WHEN {c}_pp IS NOT NULL AND {c}_np IS NOT NULL THEN "
            f"{c}_pv + ({c}_nv - {c}_pv) * (pos - {c}_pp)::DOUBLE / ({c}_np - {c}_pp)::DOUBLE "
            f"WHEN {c}_pp IS NOT NULL THEN {c}_pv WHEN {c}_np IS NOT NULL THEN {c}_nv ELSE 0.0 END AS {c}")


WEATHER_CATEGORY_EXPR = """CASE WHEN weather_code IS NULL THEN 'unknown'
  WHEN trunc(weather_code) IN (0) THEN 'clear'
  WHEN trunc(weather_code) IN (1, 2, 3) THEN 'cloudy'
  WHEN trunc(weather_code) IN (45, 48) THEN 'fog'
  WHEN trunc(weather_code) IN (51, 53, 55, 56, 57, 61, 63, 66, 80) THEN 'light_rain'
  WHEN trunc(weather_code) IN (65, 67, 81, 82) THEN 'heavy_rain'
  WHEN trunc(weather_code) IN (71, 73, 77, 85) THEN 'light_snow'
  WHEN trunc(weather_code) IN (75, 86) THEN 'heavy_snow'
  WHEN trunc(weather_code) IN (95, 96, 99) THEN 'storm'
  ELSE 'other' END"""

WEATHER_CTE = """
wx_raw AS (
  SELECT try_strptime(replace(trim(time), 'T', ' '), '%Y-%m-%d %H:%M') AS t,
         """ + ", ".join(f"{_nan_null(a)} AS {b}" for a, b in [
    ("temperature_2m", "temperature"), ("precipitation", "precipitation"), ("snowfall", "snowfall"),
    ("wind_speed_10m", "wind_speed"), ("relative_humidity_2m", "humidity"), ("weather_code", "weather_code")]) + """
  FROM weather_readings),
wx_hour AS (
  SELECT date_trunc('hour', t) AS timestamp, avg(temperature) AS temperature,
         coalesce(sum(precipitation), 0.0) AS precipitation, coalesce(sum(snowfall), 0.0) AS snowfall,
         avg(wind_speed) AS wind_speed, avg(humidity) AS humidity,
         (list(weather_code ORDER BY t DESC, weather_code DESC) FILTER (WHERE weather_code IS NOT NULL))[1]
           AS weather_code
  FROM wx_raw WHERE t IS NOT NULL GROUP BY 1),
wx_pos AS (SELECT *, row_number() OVER (ORDER BY timestamp) - 1 AS pos FROM wx_hour),
wx_nb AS (SELECT *, """ + ",".join(_interp(c) for c in _WX_INTERP) + """ FROM wx_pos),
wx_filled AS (SELECT timestamp, precipitation, snowfall, """ + ", ".join(_fill(c) for c in _WX_INTERP) + """ FROM wx_nb),
weather AS (
  SELECT timestamp, temperature, precipitation, snowfall, wind_speed, humidity, weather_code,
         """ + WEATHER_CATEGORY_EXPR + """ AS weather_category FROM wx_filled)"""

WEATHER_CONTEXT_SQL = "WITH " + WEATHER_CTE + " SELECT * FROM weather"

WEATHER_CATEGORY_COUNTS_SQL = "WITH " + WEATHER_CTE + """
SELECT weather_category, count(*) AS hours FROM weather GROUP BY weather_category"""

# Collisions: hour, point-in-polygon by even-odd crossings (edges excluded), intensity.
COLLISIONS_CTE = """
coll AS (
  SELECT collision_id, latitude, longitude, d,
    CASE WHEN ok AND h <= 23 AND mi <= 59 THEN d + to_minutes(h * 60 + mi) ELSE d END AS ts,
    (1 + coalesce(number_of_persons_injured, 0) + 3 * coalesce(number_of_persons_killed, 0))::DOUBLE AS intensity
  FROM (SELECT *, try_strptime(substr(crash_date, 1, 10), '%Y-%m-%d') AS d,
               coalesce(regexp_full_match(trim(crash_time), '(\\d{1,2}):(\\d{2})'), false) AS ok,
               TRY_CAST(regexp_extract(trim(crash_time), '^(\\d{1,2}):(\\d{2})$', 1) AS INT) AS h,
               TRY_CAST(regexp_extract(trim(crash_time), '^(\\d{1,2}):(\\d{2})$', 2) AS INT) AS mi
        FROM collisions)
  WHERE d IS NOT NULL),
shape_rings AS (SELECT zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ri FROM zone_shapes),
edges AS (
  SELECT zone_id, ri, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM (SELECT zone_id, ri, ring, unnest(range(1, len(ring))) AS i FROM shape_rings)),
tests AS (
  SELECT c.collision_id, e.zone_id, e.ri,
    bool_or(((e.y1 > c.latitude) <> (e.y2 > c.latitude))
            AND c.longitude < e.x1 + ((c.latitude - e.y1) * (e.x2 - e.x1)) / (e.y2 - e.y1)) AS any_cross,
    sum(CASE WHEN ((e.y1 > c.latitude) <> (e.y2 > c.latitude))
              AND c.longitude < e.x1 + ((c.latitude - e.y1) * (e.x2 - e.x1)) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
    bool_or((e.x2 - e.x1) * (c.latitude - e.y1) - (e.y2 - e.y1) * (c.longitude - e.x1) = 0
            AND c.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM coll c JOIN edges e ON c.latitude IS NOT NULL AND c.longitude IS NOT NULL
  GROUP BY 1, 2, 3),
zone_hits AS (
  SELECT collision_id, zone_id FROM tests GROUP BY 1, 2
  HAVING sum(crossings % 2) % 2 = 1 AND NOT bool_or(on_edge)),
mapped AS (
  SELECT c.collision_id, date_trunc('hour', c.ts) AS timestamp,
         (SELECT min(zone_id) FROM zone_hits h WHERE h.collision_id = c.collision_id) AS zone_id,
         c.intensity, c.latitude, c.longitude
  FROM coll c),
inc_hourly AS (
  SELECT timestamp, zone_id, count(*) AS incident_count, sum(intensity) AS intensity_sum
  FROM mapped GROUP BY timestamp, zone_id)"""

MAP_COLLISIONS_TO_ZONES_SQL = "WITH " + COLLISIONS_CTE + """
SELECT collision_id, timestamp, zone_id, intensity FROM mapped"""

INCIDENT_HOURLY_SQL = "WITH " + COLLISIONS_CTE + " SELECT * FROM inc_hourly"

CONTEXT_CTE = PANEL_CTE + "," + WEATHER_CTE + "," + COLLISIONS_CTE + """,
inc_hour AS (
  SELECT timestamp, bool_or(zone_id IS NOT NULL) AS has_mapped,
         sum(CASE WHEN zone_id IS NULL THEN incident_count END) AS uc,
         sum(CASE WHEN zone_id IS NULL THEN intensity_sum END) AS ui
  FROM inc_hourly GROUP BY timestamp),
inc_ctx AS (
  SELECT p.zone_id, p.timestamp,
    coalesce(z.incident_count, 0) AS zone_incident_count,
    CASE WHEN z.incident_count IS NOT NULL OR NOT coalesce(h.has_mapped, true) THEN coalesce(h.uc, 0) ELSE 0 END
      AS citywide_incident_count,
    CASE WHEN z.incident_count IS NOT NULL THEN z.intensity_sum + coalesce(h.ui, 0.0)
         WHEN NOT coalesce(h.has_mapped, true) THEN coalesce(h.ui, 0.0) ELSE 0.0 END AS incident_intensity
  FROM panel p
  LEFT JOIN inc_hourly z ON z.zone_id = p.zone_id AND z.timestamp = p.timestamp
  LEFT JOIN inc_hour h ON h.timestamp = p.timestamp),
inc_ctx2 AS (SELECT *, CASE WHEN zone_incident_count + citywide_incident_count > 0 THEN 1 ELSE 0 END AS incident_flag
             FROM inc_ctx),
cal_src AS (
  SELECT 'event' AS source, zone_id, start_time, end_time, event_intensity AS v FROM city_events
  UNION ALL SELECT 'closure', zone_id, start_time, end_time, closure_severity FROM road_closures),
cal_parsed AS (
  SELECT source, zone_id,
    try_strptime(replace(trim(start_time), 'T', ' '), '%Y-%m-%d %H:%M') AS s,
    try_strptime(replace(trim(end_time), 'T', ' '), '%Y-%m-%d %H:%M') AS e,
    CASE WHEN v IS NULL OR isnan(v) THEN 0.0 WHEN v = 0 THEN 1.0 ELSE v END AS value
  FROM cal_src),
cal_hours AS (
  SELECT source, zone_id,
    unnest(generate_series(date_trunc('hour', s),
      CASE WHEN e = date_trunc('hour', e) THEN e ELSE date_trunc('hour', e) + INTERVAL 1 HOUR END,
      INTERVAL 1 HOUR)) AS timestamp, value
  FROM cal_parsed WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s),
cal_zone AS (
  SELECT zone_id, timestamp, max(CASE WHEN source = 'event' THEN 1 ELSE 0 END) AS ev,
         sum(CASE WHEN source = 'event' THEN value ELSE 0.0 END) AS ei,
         max(CASE WHEN source = 'closure' THEN 1 ELSE 0 END) AS cl
  FROM cal_hours WHERE zone_id IS NOT NULL GROUP BY 1, 2),
cal_city AS (
  SELECT timestamp, max(CASE WHEN source = 'event' THEN 1 ELSE 0 END) AS ev,
         sum(CASE WHEN source = 'event' THEN value ELSE 0.0 END) AS ei,
         max(CASE WHEN source = 'closure' THEN 1 ELSE 0 END) AS cl
  FROM cal_hours WHERE zone_id IS NULL GROUP BY 1),
cal_ctx AS (
  SELECT p.zone_id, p.timestamp,
    greatest(coalesce(z.ev, 0), coalesce(c.ev, 0)) AS event_active,
    (coalesce(z.ei, 0.0) + coalesce(c.ei, 0.0))::DOUBLE AS event_intensity,
    greatest(coalesce(z.cl, 0), coalesce(c.cl, 0)) AS road_closure_flag
  FROM panel p LEFT JOIN cal_zone z ON z.zone_id = p.zone_id AND z.timestamp = p.timestamp
  LEFT JOIN cal_city c ON c.timestamp = p.timestamp),
ctx0 AS (
  SELECT i.*, c.event_active, c.event_intensity, c.road_closure_flag,
    coalesce(w.temperature, 0.0) AS temperature, coalesce(w.precipitation, 0.0) AS precipitation,
    coalesce(w.snowfall, 0.0) AS snowfall, coalesce(w.wind_speed, 0.0) AS wind_speed,
    coalesce(w.humidity, 0.0) AS humidity, coalesce(w.weather_code, 0.0) AS weather_code,
    coalesce(w.weather_category, 'unknown') AS weather_category,
    CASE WHEN w.timestamp IS NULL THEN 0 ELSE 1 END AS weather_available
  FROM inc_ctx2 i JOIN cal_ctx c USING (zone_id, timestamp) LEFT JOIN weather w USING (timestamp)),
ctx AS (
  SELECT *, incident_intensity + event_intensity AS event_intensity_score,
    greatest(road_closure_flag, incident_flag) AS road_disruption_flag,
    greatest(event_active, incident_flag, road_closure_flag) AS event_flag,
    incident_intensity + event_intensity + road_closure_flag + incident_flag AS disruption_score,
    CASE WHEN zone_incident_count > 0 THEN 'zone_specific' WHEN citywide_incident_count > 0 THEN 'citywide'
         ELSE 'none' END AS event_mapping_quality
  FROM ctx0)"""

INCIDENT_CONTEXT_SQL = "WITH " + CONTEXT_CTE + """
SELECT zone_id, timestamp, zone_incident_count, citywide_incident_count, incident_intensity, incident_flag FROM ctx"""

CALENDAR_HOURS_SQL = "WITH " + CONTEXT_CTE + " SELECT source, zone_id, timestamp, value FROM cal_hours"

CALENDAR_CONTEXT_SQL = "WITH " + CONTEXT_CTE + """
SELECT zone_id, timestamp, event_active, event_intensity, road_closure_flag FROM ctx"""

ZONE_HOUR_CONTEXT_SQL = "WITH " + CONTEXT_CTE + """
SELECT zone_id, timestamp, temperature, precipitation, weather_category, weather_available, event_intensity_score,
       road_disruption_flag, event_flag, disruption_score, event_mapping_quality FROM ctx"""

INCIDENT_COVERAGE_SQL = "WITH " + CONTEXT_CTE + """
SELECT (SELECT count(*) FROM collisions) AS raw_records,
       (SELECT count(*) FROM collisions) - (SELECT count(*) FROM mapped) AS bad_time_dropped,
       (SELECT count(*) FROM mapped WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
       (SELECT count(*) FROM mapped WHERE zone_id IS NOT NULL) AS mapped,
       (SELECT count(*) FROM mapped WHERE zone_id IS NULL) AS unmapped,
       (SELECT count(DISTINCT zone_id) FROM mapped) AS mapped_zones,
       (SELECT count(DISTINCT timestamp) FROM mapped) AS incident_hours,
       (SELECT coalesce(100.0 * avg(CASE WHEN incident_flag = 1 THEN 1.0 ELSE 0.0 END), 0.0) FROM ctx)
         AS pct_panel_rows_flagged"""

TIMELINE_CTE = WEATHER_CTE + "," + COLLISIONS_CTE + """,
timeline AS (
  SELECT coalesce(w.timestamp, c.timestamp) AS timestamp, w.temperature, w.precipitation, w.snowfall,
         w.weather_category, coalesce(c.n, 0) AS incident_count
  FROM weather w FULL OUTER JOIN (SELECT timestamp, count(*) AS n FROM mapped GROUP BY 1) c
  ON w.timestamp = c.timestamp)"""

CONTEXT_TIMELINE_SQL = "WITH " + TIMELINE_CTE + " SELECT * FROM timeline"

CONTEXT_INTERACTIONS_SQL = "WITH " + FEATURES_CTE + CONTEXT_CTE[len(PANEL_CTE):] + """
SELECT c.zone_id, c.timestamp,
  CASE WHEN c.precipitation > 0 THEN 1 ELSE 0 END AS rain_indicator,
  CASE WHEN c.precipitation >= 5 THEN 1 ELSE 0 END AS heavy_rain_indicator,
  CASE WHEN coalesce(c.snowfall, 0) > 0 THEN 1 ELSE 0 END AS snowfall_indicator,
  (CASE WHEN c.precipitation > 0 THEN 1 ELSE 0 END)
    * (CASE WHEN hour(c.timestamp) IN (7, 8, 9, 16, 17, 18, 19) THEN 1 ELSE 0 END) AS rain_x_rush_hour,
  ((CASE WHEN coalesce(c.snowfall, 0) > 0 THEN 1 ELSE 0 END) * f.pickup_count)::DOUBLE AS snow_x_zone_demand,
  (c.event_intensity_score * coalesce(f.pickup_count_roll_mean_24, 0.0))::DOUBLE AS event_x_baseline_demand,
  (c.incident_flag * f.pickup_count)::DOUBLE AS accident_x_pickup_pressure
FROM ctx c JOIN feat f USING (zone_id, timestamp)"""

HOUR_OF_DAY_PROFILE_SQL = "WITH " + PANEL_CTE + "," + COLLISIONS_CTE + """
SELECT h.hour::INT AS hour, d.mean_pickups, coalesce(i.n, 0) AS incidents
FROM (SELECT unnest(range(0, 24)) AS hour) h
LEFT JOIN (SELECT hour(timestamp) AS hour, avg(pickup_count) AS mean_pickups FROM panel GROUP BY 1) d USING (hour)
LEFT JOIN (SELECT hour(timestamp) AS hour, count(*) AS n FROM mapped GROUP BY 1) i USING (hour)"""

TOP_ZONES_SQL = "WITH " + PANEL_CTE + "," + COLLISIONS_CTE + """,
p AS (SELECT zone_id, sum(pickup_count) AS total FROM panel GROUP BY 1),
i AS (SELECT zone_id, count(*) AS total FROM mapped WHERE zone_id IS NOT NULL GROUP BY 1 HAVING count(*) > 0),
r AS (
  SELECT 'pickups' AS ranking, row_number() OVER (ORDER BY total DESC, zone_id) AS rank, zone_id, total FROM p
  UNION ALL
  SELECT 'incidents', row_number() OVER (ORDER BY total DESC, zone_id), zone_id, total FROM i)
SELECT ranking, rank::INT AS rank, r.zone_id, z.zone_name, total::BIGINT AS total
FROM r LEFT JOIN zone_dim z USING (zone_id)
WHERE (ranking = 'pickups' AND rank <= 15) OR (ranking = 'incidents' AND rank <= 20)"""

ZONE_HOUR_PIVOT_SQL = "WITH " + PANEL_CTE + """,
named AS (SELECT * FROM panel WHERE zone_name IS NOT NULL),
top AS (SELECT zone_name, sum(pickup_count) AS total FROM named GROUP BY 1 ORDER BY total DESC, zone_name LIMIT 15),
prof AS (SELECT zone_name, hour(timestamp) AS h, avg(pickup_count) AS m FROM named
         WHERE zone_name IN (SELECT zone_name FROM top) GROUP BY 1, 2)
SELECT t.zone_name, t.total::BIGINT AS total, """ + ", ".join(
    f"coalesce(max(CASE WHEN p.h = {h} THEN p.m END), 0.0) AS h{h}" for h in range(24)) + """
FROM top t LEFT JOIN prof p USING (zone_name) GROUP BY t.zone_name, t.total"""

DEMAND_EVENT_TIMELINE_SQL = "WITH " + CONTEXT_CTE + """
SELECT p.timestamp, sum(p.pickup_count) AS pickups, sum(c.zone_incident_count) AS incidents,
       avg(c.event_intensity_score) AS mean_intensity, avg(c.disruption_score) AS mean_disruption
FROM panel p JOIN ctx c USING (zone_id, timestamp) GROUP BY p.timestamp"""

# Stored predictions with canonical model names.
MODEL_ALIAS_VALUES = """(VALUES ('xgboost', 'XGBoost'), ('xgb', 'XGBoost'), ('randomforest', 'Random Forest'),
  ('rf', 'Random Forest'), ('gradientboosting', 'Gradient Boosting'), ('gbm', 'Gradient Boosting'),
  ('ridgeregression', 'Ridge Regression'), ('ridge', 'Ridge Regression'),
  ('linearregression', 'Linear Regression'), ('seasonalnaive', 'Seasonal Naive'), ('naive', 'Seasonal Naive'),
  ('previous24hoursnaive', 'Seasonal Naive'), ('lstm', 'LSTM'), ('gru', 'GRU'), ('temporalcnn', 'Temporal CNN'),
  ('tcn', 'Temporal CNN')) AS a(k, v)"""

PREDICTIONS_CTE = """
pred_keys AS (
  SELECT *, regexp_replace(lower(trim(model_name)), '[\\s_\\-]', '', 'g') AS k1 FROM model_predictions),
preds AS (
  SELECT timestamp, zone_id,
    CASE WHEN trim(model_name) IS NULL OR trim(model_name) = '' THEN NULL
         ELSE coalesce((SELECT v FROM """ + MODEL_ALIAS_VALUES + """ WHERE a.k = k1),
                       (SELECT v FROM """ + MODEL_ALIAS_VALUES + """ WHERE a.k = replace(k1, '24hforecaster', '')),
                       trim(model_name)) END AS model,
    model_name, scenario, coalesce(contains(k1, '24hforecaster'), false) AS horizon_model,
    y_true::DOUBLE AS actual, y_pred::DOUBLE AS predicted
  FROM pred_keys)"""

UNION_PREDICTIONS_SQL = "WITH " + PREDICTIONS_CTE + " SELECT * FROM preds"

_METRICS = """count(*) AS n, avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
  CASE WHEN max(y) = min(y) THEN CASE WHEN sum((p - y) * (p - y)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2,
  100.0 * avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0.0 ELSE 2.0 * abs(p - y) / (abs(y) + abs(p)) END) AS smape"""

METRICS_CTE = PREDICTIONS_CTE + """,
scored AS (SELECT model, scenario, actual AS y, greatest(predicted, 0.0) AS p FROM preds
           WHERE actual IS NOT NULL AND predicted IS NOT NULL),
metrics AS (SELECT model, scenario, """ + _METRICS + """ FROM scored GROUP BY model, scenario)"""

REGRESSION_METRICS_SQL = "WITH " + METRICS_CTE + " SELECT * FROM metrics"

LEADERBOARD_SQL = "WITH " + METRICS_CTE + """,
f AS (SELECT *, CASE WHEN model IN ('LSTM', 'GRU', 'Temporal CNN') THEN 'sequence' ELSE 'tabular' END AS family
      FROM metrics)
SELECT model, scenario, family, rmse, mae,
  row_number() OVER (ORDER BY rmse, mae, model, scenario NULLS LAST)::INT AS rank_overall,
  row_number() OVER (PARTITION BY family ORDER BY rmse, mae, model, scenario NULLS LAST)::INT AS rank_in_family,
  row_number() OVER (ORDER BY rmse, mae, model, scenario NULLS LAST) = 1 AS best
FROM f"""

CONTEXT_SENSITIVITY_SQL = "WITH " + PREDICTIONS_CTE + """,
b AS (SELECT timestamp, zone_id, model, avg(predicted) AS v FROM preds
      WHERE scenario = 'base' AND predicted IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT timestamp, zone_id, model, avg(predicted) AS v FROM preds
      WHERE scenario = 'contextual' AND predicted IS NOT NULL GROUP BY 1, 2, 3)
SELECT zone_id, avg(c.v - b.v) AS mean_diff, count(*) AS pairs
FROM b JOIN c USING (timestamp, zone_id, model) GROUP BY zone_id ORDER BY mean_diff DESC, zone_id LIMIT 20"""

ACTUAL_VS_PREDICTED_SQL = "WITH " + PREDICTIONS_CTE + """
SELECT model, timestamp, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, count(*) AS rows
FROM preds GROUP BY model, timestamp"""

# Serving frame: stored XGBoost prediction or fallback, pressure ratio, context and incident score.
SERVING_CTE = FEATURES_CTE + "," + CONTEXT_CTE[len(PANEL_CTE):].lstrip(",") + "," + PREDICTIONS_CTE + """,
stored AS (SELECT timestamp, zone_id, avg(predicted) AS stored FROM preds WHERE model = 'XGBoost' GROUP BY 1, 2),
resolved AS (
  SELECT f.zone_id, f.timestamp, f.pickup_count, f.target_pickup_count_next_hour AS target,
    coalesce(s.stored, f.target_pickup_count_next_hour::DOUBLE, f.pickup_count::DOUBLE) AS pred,
    CASE WHEN s.stored IS NOT NULL THEN 'model_prediction' WHEN f.target_pickup_count_next_hour IS NOT NULL
         THEN 'target_fallback' ELSE 'pickup_proxy' END AS source,
    f.pickup_count_roll_mean_24 AS roll24
  FROM feat f LEFT JOIN stored s USING (timestamp, zone_id)),
pressure AS (
  SELECT *, CASE WHEN pred IS NOT NULL AND roll24 > 0 THEN pred / roll24 END AS ratio FROM resolved),
serving AS (
  SELECT p.*, CASE WHEN ratio IS NULL THEN 'Unavailable' WHEN ratio >= 1.35 THEN 'High'
                   WHEN ratio >= 1.15 THEN 'Elevated' WHEN ratio >= 0.8 THEN 'Typical' ELSE 'Low' END AS label,
    c.* EXCLUDE (zone_id, timestamp),
    (c.zone_incident_count + 2 * c.incident_flag + 1.5 * c.road_closure_flag + c.disruption_score + c.event_flag)::DOUBLE
      AS score,
    (c.zone_incident_count > 0 OR c.incident_flag > 0 OR c.road_closure_flag > 0 OR c.disruption_score > 0
      OR c.event_flag > 0 OR c.citywide_incident_count > 0) AS active,
    z.borough, z.zone_name
  FROM pressure p LEFT JOIN ctx c USING (zone_id, timestamp) LEFT JOIN zone_dim z USING (zone_id)),
latest AS (SELECT max(timestamp) AS hi FROM serving)"""

RESOLVE_PREDICTIONS_SQL = "WITH " + SERVING_CTE + """
SELECT zone_id, timestamp, pickup_count, target, pred, source FROM resolved"""

PRESSURE_RATIO_SQL = "WITH " + SERVING_CTE + """
SELECT zone_id, timestamp, pred, roll24, ratio, label FROM serving"""

PRESSURE_SNAPSHOT_SQL = "WITH " + SERVING_CTE + """
SELECT row_number() OVER (ORDER BY ratio DESC NULLS LAST, zone_id)::INT AS rank, zone_id, zone_name, borough,
       timestamp, pred, source, ratio, label
FROM serving WHERE timestamp = (SELECT hi FROM latest)"""

REPORTABLE_CTE = """
zone_flags AS (
  SELECT zone_id, zone_name, borough,
    coalesce(zone_name IS NOT NULL AND borough IS NOT NULL AND trim(zone_name) <> '' AND trim(borough) <> ''
      AND NOT contains(lower(trim(zone_name)), 'outside') AND NOT contains(lower(trim(zone_name)), 'none')
      AND NOT contains(lower(trim(borough)), 'outside') AND NOT contains(lower(trim(borough)), 'none'), false)
      AS catalogue
  FROM zone_dim),
zone_flags2 AS (
  SELECT *, catalogue AND lower(trim(borough)) NOT IN ('unknown', 'n/a')
            AND NOT regexp_full_match(trim(borough), '-+') AS ranking
  FROM zone_flags)"""

REPORTABLE_ZONES_SQL = "WITH " + ZONE_DIMENSION_CTE + "," + REPORTABLE_CTE + """
SELECT zone_id, zone_name, borough, catalogue, ranking,
  CASE WHEN catalogue THEN row_number() OVER (PARTITION BY catalogue ORDER BY borough, zone_name, zone_id) END::INT
    AS catalogue_order
FROM zone_flags2"""

CITY_TREND_SQL = "WITH " + SERVING_CTE + "," + TIMELINE_CTE[len(WEATHER_CTE) + len(COLLISIONS_CTE) + 1:].lstrip(",") + """
SELECT s.timestamp, sum(pickup_count) AS pickups, sum(target) AS target, sum(pred) AS pred,
       avg(ratio) AS mean_ratio, count(*) FILTER (WHERE ratio >= 1.35) AS high_zones,
       any_value(t.temperature) AS temperature, any_value(t.precipitation) AS precipitation,
       any_value(t.incident_count) AS incident_count
FROM serving s LEFT JOIN timeline t USING (timestamp)
WHERE s.timestamp >= (SELECT hi FROM latest) - INTERVAL 168 HOUR
GROUP BY s.timestamp"""

BOROUGH_TREND_SQL = "WITH " + SERVING_CTE + "," + REPORTABLE_CTE + """
SELECT timestamp, borough, sum(pickup_count) AS pickups, sum(target) AS target, sum(pred) AS pred,
       avg(ratio) AS mean_ratio, count(*) FILTER (WHERE ratio >= 1.35) AS high_zones,
       sum(zone_incident_count) AS zone_incidents
FROM serving
WHERE timestamp >= (SELECT hi FROM latest) - INTERVAL 168 HOUR
  AND zone_id IN (SELECT zone_id FROM zone_flags2 WHERE ranking)
GROUP BY timestamp, borough"""

PRESSURE_BAND_COUNTS_SQL = "WITH " + SERVING_CTE + """
SELECT timestamp, borough, count(*) FILTER (WHERE ratio >= 1.35) AS high,
       count(*) FILTER (WHERE ratio >= 1.15) AS elevated, count(ratio) AS valid, count(*) AS zones
FROM serving GROUP BY timestamp, borough"""

INCIDENT_SCORE_SQL = "WITH " + SERVING_CTE + """
SELECT zone_id, timestamp, score, active,
  list_filter([CASE WHEN zone_incident_count > 0 THEN 'zone_incidents' END,
               CASE WHEN incident_flag > 0 THEN 'incident' END,
               CASE WHEN road_closure_flag > 0 THEN 'closure' END,
               CASE WHEN disruption_score > 0 THEN 'disruption' END,
               CASE WHEN event_flag > 0 THEN 'event' END,
               CASE WHEN citywide_incident_count > 0 THEN 'citywide_incidents' END], lambda x: x IS NOT NULL) AS reasons
FROM serving"""

HOURLY_WATCHLIST_SQL = "WITH " + SERVING_CTE + """
SELECT timestamp, rank::INT AS rank, zone_id, value FROM (
  SELECT timestamp, row_number() OVER (PARTITION BY timestamp ORDER BY ratio DESC, zone_id) AS rank, zone_id,
         ratio AS value
  FROM serving WHERE ratio IS NOT NULL) WHERE rank <= 5"""

PRIORITY_RANKING_SQL = "WITH " + SERVING_CTE + """
SELECT timestamp, zone_id,
  row_number() OVER (PARTITION BY timestamp ORDER BY coalesce(pred, 0) DESC, coalesce(ratio, 0) DESC,
                     coalesce(score, 0) DESC, zone_name ASC NULLS LAST, zone_id)::INT AS rank,
  pred, ratio, score
FROM serving"""

INFLUENCE_SCORES_SQL = "WITH " + SERVING_CTE + """
SELECT zone_id, timestamp,
  ((CASE WHEN precipitation > 0 THEN 1 ELSE 0 END) + (CASE WHEN precipitation >= 5 THEN 1 ELSE 0 END)
   + (CASE WHEN coalesce(snowfall, 0) > 0 THEN 1 ELSE 0 END) + coalesce(wind_speed, 0.0) / 10.0)::DOUBLE
    AS weather_influence,
  (event_intensity_score + incident_flag + road_closure_flag)::DOUBLE AS event_influence,
  CASE WHEN pred IS NOT NULL THEN greatest(pred, 0.0) END AS pred_clipped
FROM serving"""

BOROUGH_INCIDENT_LOAD_SQL = "WITH " + SERVING_CTE + """
SELECT timestamp, rank::INT AS rank, borough, load, disruption FROM (
  SELECT timestamp, borough, load, disruption,
         row_number() OVER (PARTITION BY timestamp ORDER BY load DESC, borough) AS rank
  FROM (SELECT timestamp, borough,
               sum(zone_incident_count + incident_flag + road_closure_flag)::DOUBLE AS load,
               sum(disruption_score + 0.5 * event_flag)::DOUBLE AS disruption
        FROM serving WHERE borough IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 6"""

DEMAND_CONCENTRATION_SQL = "WITH " + SERVING_CTE + """,
b AS (SELECT timestamp, borough, sum(pred) AS borough_pred FROM serving
      WHERE pred > 0 AND borough IS NOT NULL GROUP BY 1, 2)
SELECT timestamp, borough, borough_pred, share FROM (
  SELECT timestamp, borough, borough_pred, borough_pred / sum(borough_pred) OVER (PARTITION BY timestamp) AS share,
         row_number() OVER (PARTITION BY timestamp ORDER BY borough_pred DESC, borough) AS r FROM b)
WHERE r = 1"""

PEAK_CTE = SERVING_CTE + "," + REPORTABLE_CTE + """,
peaks AS (
  SELECT timestamp, borough, mean_ratio, pred_sum FROM (
    SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY mean_ratio DESC, pred_sum DESC NULLS LAST,
                                 borough) AS r
    FROM (SELECT timestamp, borough, avg(ratio) AS mean_ratio, sum(pred) AS pred_sum FROM serving
          WHERE zone_id IN (SELECT zone_id FROM zone_flags2 WHERE ranking) AND borough IS NOT NULL
          GROUP BY 1, 2) WHERE mean_ratio IS NOT NULL) WHERE r = 1)"""

PEAK_BOROUGH_SQL = "WITH " + PEAK_CTE + " SELECT * FROM peaks"

DOMINANT_BOROUGH_SQL = "WITH " + PEAK_CTE + """,
recent AS (SELECT * FROM peaks ORDER BY timestamp DESC LIMIT 48)
SELECT borough, count(*) AS wins, (SELECT count(*) FROM recent) AS hours
FROM recent GROUP BY borough ORDER BY wins DESC, borough LIMIT 1"""

HOURLY_COUNTS_CTE = """
hourly AS (
  SELECT timestamp, count(*) FILTER (WHERE ratio >= 1.35) AS high, count(*) FILTER (WHERE active) AS active,
         count(*) AS zones, count(*) FILTER (WHERE ratio >= 1.15) AS elevated, avg(ratio) AS mean_ratio,
         max(pred) AS max_pred, max(precipitation) AS precipitation, max(snowfall) AS snowfall
  FROM serving GROUP BY timestamp)"""

MONITORING_PRIORITY_SQL = "WITH " + SERVING_CTE + "," + HOURLY_COUNTS_CTE + """
SELECT timestamp, high, active, zones,
  CASE WHEN (high >= 15 AND active >= 6) OR (high / greatest(zones, 1) >= 0.12 AND active >= 4) THEN 'High'
       WHEN high >= 5 OR active >= 5 THEN 'Elevated' WHEN high >= 1 OR active >= 2 THEN 'Moderate'
       ELSE 'Low' END AS authority_priority,
  CASE WHEN (high >= 15 AND active >= 6) OR (high / greatest(zones, 1) >= 0.12 AND active >= 4) THEN 'High'
       WHEN high >= 5 OR active >= 5 THEN 'Elevated'
       WHEN high >= 1 OR active >= 2 OR elevated / greatest(zones, 1) >= 0.35 THEN 'Moderate'
       ELSE 'Low' END AS company_priority
FROM hourly"""

SAME_HOUR_BASELINE_SQL = "WITH " + SERVING_CTE + """,
t AS (SELECT timestamp, sum(pred) AS pred FROM serving
      WHERE timestamp >= (SELECT hi FROM latest) - INTERVAL 168 HOUR GROUP BY timestamp),
b AS (SELECT *, avg(pred) OVER (PARTITION BY hour(timestamp)) AS baseline FROM t)
SELECT timestamp, pred, baseline, pred - baseline AS diff,
       CASE WHEN baseline <> 0 THEN 100.0 * (pred - baseline) / baseline END AS pct FROM b"""

QUANTILES_CTE = """
qs AS (
  SELECT timestamp,
    list_sort(list(pred) FILTER (WHERE pred > 0)) AS pos,
    list_sort(list(pred) FILTER (WHERE pred >= 0)) AS nn,
    quantile_cont(pred, 0.05) AS q05, quantile_cont(pred, 0.95) AS q95
  FROM serving GROUP BY timestamp),
quantiles AS (
  SELECT timestamp,
    CASE WHEN len(pos) > 0 THEN pos[least(len(pos) - 1, floor(0.85 * len(pos))::BIGINT) + 1] END AS p85,
    CASE WHEN len(nn) > 0 THEN nn[floor((len(nn) - 1) * 0.33)::BIGINT + 1] END AS t33,
    CASE WHEN len(nn) > 0 THEN nn[floor((len(nn) - 1) * 0.66)::BIGINT + 1] END AS t66,
    q05, q95
  FROM qs)"""

DEMAND_QUANTILES_SQL = "WITH " + SERVING_CTE + "," + QUANTILES_CTE + " SELECT * FROM quantiles"

ZONE_REVIEW_REASON_SQL = "WITH " + SERVING_CTE + "," + QUANTILES_CTE + """
SELECT s.zone_id, s.timestamp,
  CASE WHEN s.active THEN 'active_context' WHEN s.ratio >= 1.15 THEN 'elevated_pressure'
       WHEN q.p85 IS NOT NULL AND s.pred >= q.p85 THEN 'high_demand' ELSE 'typical' END AS reason
FROM serving s LEFT JOIN quantiles q USING (timestamp)"""

COMPANY_RECOMMENDATIONS_SQL = "WITH " + SERVING_CTE + "," + HOURLY_COUNTS_CTE + "," + QUANTILES_CTE + """,
conc AS (
  SELECT timestamp, share FROM (
    SELECT timestamp, borough_pred / sum(borough_pred) OVER (PARTITION BY timestamp) AS share,
           row_number() OVER (PARTITION BY timestamp ORDER BY borough_pred DESC, borough) AS r
    FROM (SELECT timestamp, borough, sum(pred) AS borough_pred FROM serving
          WHERE pred > 0 AND borough IS NOT NULL GROUP BY 1, 2)) WHERE r = 1),
codes AS (
  SELECT h.timestamp, list_filter([
    CASE WHEN h.high >= 4 OR coalesce(q.p85 IS NOT NULL AND h.max_pred >= q.p85, false) THEN 'demand_surge' END,
    CASE WHEN coalesce(h.mean_ratio >= 1.1, false) OR h.elevated >= 8 OR h.high >= 2 THEN 'pressure_build' END,
    CASE WHEN h.active >= 2 THEN 'incident_watch' END,
    CASE WHEN coalesce(c.share >= 0.38, false) THEN 'concentration' END], lambda x: x IS NOT NULL) AS fired
  FROM hourly h LEFT JOIN quantiles q USING (timestamp) LEFT JOIN conc c USING (timestamp))
SELECT timestamp, unnest(CASE WHEN len(fired) > 0 THEN fired ELSE ['routine'] END) AS code FROM codes"""

AUTHORITY_RECOMMENDATIONS_SQL = "WITH " + PEAK_CTE + "," + HOURLY_COUNTS_CTE + """,
recent AS (SELECT * FROM peaks ORDER BY timestamp DESC LIMIT 48),
dom AS (SELECT borough FROM recent GROUP BY borough ORDER BY count(*) DESC, borough LIMIT 1),
codes AS (
  SELECT h.timestamp, list_filter([
    CASE WHEN h.high >= 8 THEN 'high_pressure_cluster' END,
    CASE WHEN h.active >= 3 THEN 'incident_cluster' END,
    CASE WHEN coalesce(p.borough = (SELECT borough FROM dom), false) THEN 'persistent_peak' END,
    CASE WHEN coalesce(w.precipitation > 0 OR w.snowfall > 0, false) THEN 'weather_watch' END],
    lambda x: x IS NOT NULL) AS fired
  FROM hourly h LEFT JOIN peaks p USING (timestamp) LEFT JOIN weather w USING (timestamp))
SELECT timestamp, unnest(CASE WHEN len(fired) > 0 THEN fired ELSE ['routine'] END) AS code FROM codes"""

WHATIF_SEVERITY_SQL = "WITH " + SERVING_CTE + """,
z AS (SELECT zone_id, pred, roll24 FROM serving WHERE timestamp = (SELECT hi FROM latest)),
s AS (SELECT scenario_id, demand_pct, [0.0, 0.05, 0.10, 0.18][weather_severity + 1] AS w,
             [0.0, 0.04, 0.09, 0.15][incident_level + 1] AS i, [0.0, 0.08, 0.18, 0.30][event_level + 1] AS e
      FROM severity_scenarios),
j AS (SELECT s.scenario_id, z.zone_id, z.pred, z.roll24, s.w, s.i, s.e, 1 + s.demand_pct + s.w + s.i + s.e AS m,
             CASE WHEN z.pred IS NOT NULL THEN greatest(0.0, floor(z.pred * (1 + s.demand_pct + s.w + s.i + s.e) + 0.5))
             END AS sp
      FROM z, s)
SELECT scenario_id::BIGINT AS scenario_id, zone_id, CASE WHEN pred IS NOT NULL THEN m END AS multiplier,
  sp AS scenario_pred, CASE WHEN sp IS NOT NULL AND roll24 > 0 THEN sp / roll24 END AS scenario_ratio,
  CASE WHEN pred IS NULL THEN NULL WHEN NOT (roll24 > 0) OR roll24 IS NULL THEN 'Unavailable'
       WHEN sp / roll24 >= 1.35 THEN 'High' WHEN sp / roll24 >= 1.15 THEN 'Elevated'
       WHEN sp / roll24 >= 0.8 THEN 'Typical' ELSE 'Low' END AS tier,
  pred * w AS weather_effect, pred * i AS incident_effect, pred * e AS event_effect
FROM j"""

HORIZON_CTE = PANEL_CTE + """,
hw AS (
  SELECT zone_id, timestamp,
    count(*) OVER (PARTITION BY zone_id ORDER BY timestamp ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS n_in,
    count(*) OVER (PARTITION BY zone_id ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS n_out,
    list(pickup_count::DOUBLE) OVER (PARTITION BY zone_id ORDER BY timestamp
                                     ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING) AS target_window,
    list(pickup_count::DOUBLE) OVER (PARTITION BY zone_id ORDER BY timestamp
                                     ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS benchmark_window
  FROM panel),
complete AS (SELECT * FROM hw WHERE n_in = 48 AND n_out = 24),
pairs AS (SELECT unnest(range(1, 25)) AS step, target_window, benchmark_window FROM complete),
yp AS (SELECT step, target_window[step] AS y, benchmark_window[step] AS p FROM pairs)"""

HORIZON_METRICS_SQL = "WITH " + HORIZON_CTE + """
SELECT step::INT AS step, """ + _METRICS + """ FROM yp GROUP BY step
UNION ALL SELECT NULL::INT, """ + _METRICS + " FROM yp"

NAIVE_HORIZON_FORECAST_SQL = "WITH " + PANEL_CTE + """,
last AS (SELECT zone_id, timestamp, pickup_count,
                row_number() OVER (PARTITION BY zone_id ORDER BY timestamp DESC) AS rn FROM panel),
ok AS (SELECT zone_id FROM last WHERE rn <= 24 GROUP BY zone_id HAVING count(*) = 24),
lt AS (SELECT zone_id, max(timestamp) AS last_ts FROM panel GROUP BY zone_id)
SELECT l.zone_id, (25 - l.rn)::INT AS step, lt.last_ts + to_hours(25 - l.rn) AS target_timestamp,
       l.pickup_count::DOUBLE AS forecast
FROM last l JOIN lt USING (zone_id) WHERE l.rn <= 24 AND l.zone_id IN (SELECT zone_id FROM ok)"""

LATEST_HISTORY_SQL = "WITH " + PANEL_CTE + """,
last AS (SELECT zone_id, timestamp, pickup_count,
                row_number() OVER (PARTITION BY zone_id ORDER BY timestamp DESC) AS rn FROM panel)
SELECT zone_id, max(timestamp) AS last_timestamp, list(pickup_count ORDER BY timestamp) AS history
FROM last WHERE rn <= 48 GROUP BY zone_id HAVING count(*) = 48"""

SCAN_MONTH_RANGE_SQL = """
SELECT source_file, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, tpep_pickup_datetime,
       PULocationID, total_amount
FROM taxi_trips
WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) <> ''
  AND regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) BETWEEN '2024-01' AND '2024-03'"""

ZONE_SHAPE_CATALOG_SQL = "WITH " + ZONE_DIMENSION_CTE + """
SELECT s.zone_id, coalesce(s.zone_name, z.zone_name) AS zone_name, coalesce(s.borough, z.borough) AS borough,
       z.service_zone, len(s.rings)::INT AS ring_count,
       list_sum(list_transform(s.rings, lambda r: len(r)))::INT AS vertex_count, s.rings
FROM zone_shapes s LEFT JOIN zone_dim z USING (zone_id)"""

NUMERIC_PROFILE_SQL = "WITH " + CLEAN_CTE + """
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM clean"
    for c in ["passenger_count", "trip_distance", "fare_amount", "total_amount", "tip_amount",
              "trip_duration_minutes"])

DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS dataset, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INT AS columns, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ["taxi_trips", "taxi_zones", "weather_readings", "collisions", "city_events", "road_closures",
              "model_predictions"])

def _hist(variable: str, bins: int) -> str:
    return f"""
SELECT '{variable}' AS variable, b.bin::INT AS bin, s.lo + b.bin * s.w AS lo_edge, s.lo + (b.bin + 1) * s.w AS hi_edge,
       count(v.x) AS count
FROM (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             (CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END
              - CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END) / {bins} AS w
      FROM vals_{variable} WHERE x IS NOT NULL) s
CROSS JOIN (SELECT unnest(range(0, {bins})) AS bin) b
LEFT JOIN vals_{variable} v ON v.x >= s.lo + b.bin * s.w AND (v.x < s.lo + (b.bin + 1) * s.w OR b.bin = {bins - 1})
WHERE s.lo IS NOT NULL GROUP BY ALL"""


HISTOGRAMS_SQL = "WITH " + CONTEXT_CTE + """,
vals_pickup_count AS (SELECT pickup_count::DOUBLE AS x FROM panel),
vals_trip_distance AS (SELECT trip_distance AS x FROM clean),
vals_trip_duration_minutes AS (SELECT trip_duration_minutes AS x FROM clean),
vals_event_intensity_score AS (SELECT event_intensity_score AS x FROM ctx WHERE event_intensity_score > 0),
vals_temperature AS (SELECT temperature AS x FROM weather)
""" + "\nUNION ALL\n".join(_hist(v, b) for v, b in [
    ("pickup_count", 40), ("trip_distance", 40), ("trip_duration_minutes", 40),
    ("event_intensity_score", 40), ("temperature", 30)])

LIVE_ZONE_HOUR_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS timestamp, PULocationID AS zone_id, count(*) AS trips,
       coalesce(sum(CASE WHEN NOT isnan(fare_amount) THEN fare_amount END), 0.0) AS fare_sum
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2"""

REFRESH_PANEL_MONTHS_SQL = "WITH " + PANEL_CTE + """
SELECT zone_id, timestamp, pickup_count, median_duration_minutes FROM panel"""

# Snapshot summary at the latest panel hour (no borough filter, no limit).
SNAPSHOT_SUMMARY_SQL = "WITH " + SERVING_CTE + """,
snap AS (SELECT * FROM serving WHERE timestamp = (SELECT hi FROM latest)),
wx AS (SELECT weather_category AS v, count(*) AS n FROM snap WHERE weather_category IS NOT NULL GROUP BY 1),
src AS (SELECT source AS v, count(*) AS n FROM snap WHERE source IS NOT NULL GROUP BY 1),
boro AS (SELECT borough AS v, sum(pred) AS s FROM snap WHERE borough IS NOT NULL GROUP BY 1)
SELECT sum(pred) AS total_pred,
  count(*) FILTER (WHERE ratio >= 1.35) AS high_pressure_zones,
  count(*) FILTER (WHERE incident_flag = 1 OR zone_incident_count > 0) AS incident_rows,
  (SELECT v FROM wx ORDER BY n DESC, v LIMIT 1) AS weather_mode,
  (SELECT v FROM src ORDER BY n DESC, v LIMIT 1) AS source_mode,
  (SELECT v FROM boro ORDER BY s DESC NULLS LAST, v LIMIT 1) AS top_borough,
  avg(temperature) AS mean_temperature, avg(precipitation) AS mean_precipitation
FROM snap"""

# History of the busiest zone (most panel pickups, lowest id on ties) over the last 168 hours.
ZONE_HISTORY_SQL = "WITH " + SERVING_CTE + """,
top AS (SELECT zone_id FROM panel GROUP BY zone_id ORDER BY sum(pickup_count) DESC, zone_id LIMIT 1)
SELECT timestamp, pickup_count, pred, source, ratio, label, temperature, precipitation, incident_flag,
       event_flag, disruption_score
FROM serving
WHERE zone_id = (SELECT zone_id FROM top)
  AND timestamp >= (SELECT hi FROM latest) - INTERVAL 168 HOUR AND timestamp <= (SELECT hi FROM latest)
ORDER BY timestamp"""

# Stored prediction errors within 168 hours of the latest stored time, first 5,000 in order.
PREDICTION_ERRORS_SQL = "WITH " + ZONE_DIMENSION_CTE + "," + PREDICTIONS_CTE + """,
bound AS (SELECT max(timestamp) AS hi FROM preds)
SELECT p.model, p.scenario, p.timestamp, p.zone_id, z.zone_name, z.borough, p.actual, p.predicted,
       p.predicted - p.actual AS error, abs(p.predicted - p.actual) AS abs_error
FROM preds p LEFT JOIN zone_dim z USING (zone_id)
WHERE p.timestamp >= (SELECT hi FROM bound) - INTERVAL 168 HOUR
ORDER BY p.model NULLS LAST, p.timestamp NULLS LAST, p.zone_id NULLS LAST, p.scenario NULLS LAST,
         p.predicted NULLS LAST, p.actual NULLS LAST
LIMIT 5000"""

# Landed columns of each profiled table, in file order.
PROFILED_COLUMNS = {
    "taxi_trips": ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                   "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
                   "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                   "improvement_surcharge", "total_amount", "source_file"],
    "taxi_zones": ["LocationID", "Borough", "Zone", "service_zone"],
    "weather_readings": ["time", "temperature_2m", "precipitation", "snowfall", "wind_speed_10m",
                         "relative_humidity_2m", "weather_code", "visibility"],
    "collisions": ["collision_id", "crash_date", "crash_time", "borough", "latitude", "longitude",
                   "number_of_persons_injured", "number_of_persons_killed"],
    "city_events": ["start_time", "end_time", "zone_id", "event_name", "event_intensity"],
    "road_closures": ["start_time", "end_time", "zone_id", "closure_name", "closure_severity"],
    "model_predictions": ["timestamp", "zone_id", "model_name", "scenario", "y_true", "y_pred"],
}

_SPARK_TYPE = """CASE any_value(typeof({c})) WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
  WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END"""


def _missing(table: str, c: str) -> str:
    q = f'"{c}"'
    miss = f"{q} IS NULL OR (typeof({q}) = 'DOUBLE' AND isnan(TRY_CAST({q} AS DOUBLE)))"
    return (f"SELECT '{table}' AS dataset, '{c}' AS \"column\", count(*) FILTER (WHERE {miss}) AS missing_count, "
            f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {miss}) / count(*) ELSE 0.0 END "
            f"AS missing_pct, {_SPARK_TYPE.format(c=q)} AS dtype FROM {table}")


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(_missing(t, c) for t, cols in PROFILED_COLUMNS.items() for c in cols)


# Per-hour coded alerts: first active zone of the priority ranking, top pressure zone (ratio >= 1.15),
# peak borough and wet or snowy hours.
ALERTS_SQL = "WITH " + PEAK_CTE + """,
ranked AS (
  SELECT timestamp, zone_id, borough, active, score,
    row_number() OVER (PARTITION BY timestamp ORDER BY coalesce(pred, 0) DESC, coalesce(ratio, 0) DESC,
                       coalesce(score, 0) DESC, zone_name ASC NULLS LAST, zone_id) AS rank
  FROM serving),
ctx_zone AS (
  SELECT timestamp, 'context_zone' AS code, zone_id, borough, score::DOUBLE AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY rank) AS r FROM ranked WHERE active)
  WHERE r = 1),
press AS (
  SELECT timestamp, 'pressure_zone' AS code, zone_id, borough, ratio AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY timestamp ORDER BY ratio DESC, zone_id) AS r
        FROM serving WHERE ratio IS NOT NULL)
  WHERE r = 1 AND ratio >= 1.15),
pk AS (SELECT timestamp, 'peak_borough' AS code, NULL::INT AS zone_id, borough, mean_ratio AS value FROM peaks),
wet AS (
  SELECT timestamp, 'weather' AS code, NULL::INT AS zone_id, NULL::VARCHAR AS borough,
         coalesce(precipitation, 0.0) + coalesce(snowfall, 0.0) AS value
  FROM weather
  WHERE timestamp IN (SELECT DISTINCT timestamp FROM serving) AND (precipitation > 0 OR snowfall > 0))
SELECT * FROM ctx_zone UNION ALL SELECT * FROM press UNION ALL SELECT * FROM pk UNION ALL SELECT * FROM wet"""

# Naive 24-hour forecast from the last 24 hours up to the latest hour - 24, beside stored XGBoost
# predictions for the hour before each target and the actual counts.
FORECAST_VS_ACTUAL_SQL = "WITH " + PANEL_CTE + "," + PREDICTIONS_CTE + """,
cut AS (SELECT max(timestamp) - INTERVAL 24 HOUR AS c FROM panel),
last AS (
  SELECT zone_id, timestamp, pickup_count,
         row_number() OVER (PARTITION BY zone_id ORDER BY timestamp DESC) AS rn
  FROM panel WHERE timestamp <= (SELECT c FROM cut)),
ok AS (SELECT zone_id, max(timestamp) AS last_ts FROM last WHERE rn <= 24 GROUP BY zone_id HAVING count(*) = 24),
naive AS (
  SELECT l.zone_id, (25 - l.rn)::INT AS step, ok.last_ts + to_hours((25 - l.rn)::BIGINT) AS target_timestamp,
         l.pickup_count::DOUBLE AS naive
  FROM last l JOIN ok USING (zone_id) WHERE l.rn <= 24),
stored AS (
  SELECT zone_id, timestamp + INTERVAL 1 HOUR AS target_timestamp, avg(predicted) AS stored_pred
  FROM preds WHERE model = 'XGBoost' GROUP BY 1, 2)
SELECT n.zone_id, n.step, n.target_timestamp, n.naive, s.stored_pred AS model, p.pickup_count AS actual
FROM naive n
LEFT JOIN panel p ON p.zone_id = n.zone_id AND p.timestamp = n.target_timestamp
LEFT JOIN stored s ON s.zone_id = n.zone_id AND s.target_timestamp = n.target_timestamp"""

# As-of lookup of borough trend rows for each requested time (a missing time means the latest trend hour).
ASOF_LOOKUP_SQL = BOROUGH_TREND_SQL.replace("SELECT timestamp, borough, sum(pickup_count)", """,
trend AS (SELECT timestamp, borough, sum(pickup_count)""", 1).replace(
    "GROUP BY timestamp, borough", "GROUP BY timestamp, borough)", 1) + """,
trend_hours AS (SELECT DISTINCT timestamp FROM trend),
probes AS (
  SELECT DISTINCT coalesce(try_strptime(replace(trim(timestamp), 'T', ' '), '%Y-%m-%d %H:%M'),
                           (SELECT max(timestamp) FROM trend_hours)) AS probe
  FROM simulation_requests),
matched AS (
  SELECT probe, coalesce((SELECT max(h.timestamp) FROM trend_hours h WHERE h.timestamp <= p.probe),
                         (SELECT min(timestamp) FROM trend_hours)) AS matched
  FROM probes p)
SELECT m.probe, m.matched, m.probe = m.matched AS exact, t.borough, t.pred, t.mean_ratio
FROM matched m JOIN trend t ON t.timestamp = m.matched"""

_WHATIF_COLS = ["temperature", "precipitation", "snowfall", "event_intensity_score", "disruption_score",
                "incident_flag", "road_closure_flag"]


def _up(c: str) -> str:
    return f"(CASE WHEN r_{c} IS NULL THEN 0.0 ELSE greatest(r_{c} - b_{c}, 0.0) END)"


def _down(c: str) -> str:
    return f"(CASE WHEN r_{c} IS NULL THEN 0.0 ELSE greatest(b_{c} - r_{c}, 0.0) END)"


# What-if requests scored at their hour (or the zone's latest) with the override multiplier.
WHATIF_OVERRIDES_SQL = "WITH " + SERVING_CTE + """,
req_keys AS (
  SELECT *, regexp_replace(lower(trim(model_name)), '[\\s_\\-]', '', 'g') AS k1 FROM simulation_requests),
req AS (
  SELECT request_id, zone_id, try_strptime(replace(trim(timestamp), 'T', ' '), '%Y-%m-%d %H:%M') AS req_ts,
    coalesce(CASE WHEN trim(model_name) IS NULL OR trim(model_name) = '' THEN NULL
                  ELSE coalesce((SELECT v FROM """ + MODEL_ALIAS_VALUES + """ WHERE a.k = k1),
                                (SELECT v FROM """ + MODEL_ALIAS_VALUES + """ WHERE a.k = replace(k1, '24hforecaster', '')),
                                trim(model_name)) END, 'XGBoost') AS req_model,
    """ + ", ".join(f"{c} AS r_{c}" for c in _WHATIF_COLS) + """,
    pickup_count_roll_mean_24 AS r_roll24, actual_next_hour_pickups AS r_actual
  FROM req_keys),
wf AS (
  SELECT f.zone_id, f.timestamp, f.pickup_count, f.target_pickup_count_next_hour AS target,
         f.pickup_count_roll_mean_24 AS b_roll24,
         """ + ", ".join(f"coalesce(c.{c}::DOUBLE, 0.0) AS b_{c}" for c in _WHATIF_COLS) + """
  FROM feat f JOIN ctx c USING (zone_id, timestamp)),
wf_latest AS (SELECT zone_id, max(timestamp) AS latest FROM wf GROUP BY zone_id),
chosen AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM wf x WHERE x.zone_id = r.zone_id AND x.timestamp = r.req_ts)
                   THEN r.req_ts ELSE l.latest END AS ts
  FROM req r JOIN wf_latest l USING (zone_id)),
stored_by_model AS (SELECT model, timestamp, zone_id, avg(predicted) AS stored FROM preds GROUP BY 1, 2, 3),
j AS (
  SELECT ch.*, w.pickup_count, w.target, w.b_roll24, """ + ", ".join(f"w.b_{c}" for c in _WHATIF_COLS) + """,
         coalesce(s.stored, w.target::DOUBLE, w.pickup_count::DOUBLE, 0.0) AS base
  FROM chosen ch
  LEFT JOIN wf w ON w.zone_id = ch.zone_id AND w.timestamp = ch.ts
  LEFT JOIN stored_by_model s ON s.model = ch.req_model AND s.timestamp = ch.ts AND s.zone_id = ch.zone_id),
m AS (
  SELECT *, least(greatest(1.0 + 0.06 * """ + _up("precipitation") + """ - 0.08 * """ + _down("precipitation") + """
      + 0.10 * """ + _up("snowfall") + """
      + 0.005 * greatest(15.0 - greatest((CASE WHEN r_temperature IS NULL THEN 0.0 ELSE r_temperature - b_temperature END)
                                         + (CASE WHEN b_temperature IS NULL OR b_temperature = 0 THEN 10.0
                                                 ELSE b_temperature END), -20.0), 0.0)
      + 0.12 * """ + _up("event_intensity_score") + """ + 0.08 * """ + _up("disruption_score") + """
      + 0.05 * """ + _up("incident_flag") + """ + 0.06 * """ + _up("road_closure_flag") + """, 0.5), 1.8) AS mult
  FROM j),
sc AS (SELECT *, greatest(base * mult, 0.0) AS scenario, coalesce(r_roll24, b_roll24) AS denom FROM m),
rt AS (
  SELECT *, CASE WHEN base IS NOT NULL AND denom > 0 THEN base / denom END AS base_ratio,
            CASE WHEN scenario IS NOT NULL AND denom > 0 THEN scenario / denom END AS scenario_ratio
  FROM sc)
SELECT request_id, zone_id, ts AS timestamp, base, scenario, scenario - base AS delta,
  CASE WHEN base > 0 THEN 100.0 * (scenario - base) / base END AS pct, base_ratio, scenario_ratio,
  CASE WHEN scenario_ratio IS NULL OR isnan(scenario_ratio) THEN 'Unavailable' WHEN scenario_ratio >= 1.35 THEN 'High'
       WHEN scenario_ratio >= 1.15 THEN 'Elevated' WHEN scenario_ratio >= 0.8 THEN 'Typical' ELSE 'Low' END AS label,
  abs(scenario - r_actual) AS abs_error
FROM rt"""

_TRIP_COLS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
              "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
              "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
              "source_file"]

# Quarantine: each distinct rejected raw row with its first failing stage (and the raw rows it stands
# for), plus the extra copies of every row that has both times, listed as duplicates.
REJECTED_TRIPS_SQL = "WITH " + ZONE_DIMENSION_CTE + """,
rej_base AS (
  SELECT g.*, (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL) AS has_ts,
    coalesce(strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), false)
      AS month_ok,
    (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0::DOUBLE AS trip_duration_minutes,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS dist
  FROM (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL) g),
rej_rules AS (SELECT *, """ + _RULES + """ FROM rej_base),
rej_stage AS (
  SELECT *, CASE WHEN NOT has_ts THEN 'missing_timestamp' WHEN NOT month_ok THEN 'source_month'
    WHEN duration_low OR duration_high OR distance_low OR distance_high OR fare OR total OR passengers
         OR missing_zone THEN 'outlier'
    WHEN NOT (coalesce(PULocationID IN (SELECT zone_id FROM zone_dim), false)
              AND coalesce(DOLocationID IN (SELECT zone_id FROM zone_dim), false)) THEN 'unknown_zone'
    ELSE 'clean' END AS stage
  FROM rej_rules)
SELECT """ + ", ".join(_TRIP_COLS) + """, stage, (CASE WHEN has_ts THEN 1 ELSE copies END)::BIGINT AS rows
FROM rej_stage WHERE stage <> 'clean'
UNION ALL
SELECT """ + ", ".join(_TRIP_COLS) + """, 'duplicate' AS stage, (copies - 1)::BIGINT AS rows
FROM rej_stage WHERE has_ts AND copies > 1"""

# Heatmap rows: the 20 catalogue zones with the highest mean pressure ratio over the last 168 hours.
ZONE_HOUR_HEATMAP_SQL = "WITH " + SERVING_CTE + "," + REPORTABLE_CTE + """,
hm AS (
  SELECT zone_id, zone_name, borough, timestamp, ratio AS value FROM serving
  WHERE timestamp >= (SELECT hi FROM latest) - INTERVAL 168 HOUR AND timestamp <= (SELECT hi FROM latest)
    AND zone_id IN (SELECT zone_id FROM zone_flags WHERE catalogue)),
per_zone AS (SELECT zone_id, avg(value) AS m FROM hm GROUP BY zone_id),
top AS (
  SELECT zone_id FROM per_zone
  WHERE m IS NOT NULL OR NOT EXISTS (SELECT 1 FROM per_zone WHERE m IS NOT NULL)
  ORDER BY m DESC NULLS LAST, zone_id LIMIT 20)
SELECT zone_id, zone_name, borough, timestamp, hour(timestamp) AS hour, value, 'pressure_ratio' AS metric
FROM hm WHERE zone_id IN (SELECT zone_id FROM top)"""

WEATHER_DEMAND_SQL = "WITH " + PANEL_CTE + "," + WEATHER_CTE + """,
names AS (SELECT unnest([""" + ", ".join(map(str, WEATHER_STATUS)) + "]) AS code, unnest([" + ", ".join(
    f"'{name}'" for name in WEATHER_STATUS.values()) + """]) AS status),
city AS (SELECT timestamp, sum(pickup_count) AS pickups FROM panel GROUP BY 1)
SELECT coalesce(n.status, 'Unknown') AS weather_status, count(*) AS hours, avg(pickups) AS mean_pickups
FROM city LEFT JOIN weather w USING (timestamp) LEFT JOIN names n ON n.code = trunc(w.weather_code) GROUP BY 1"""

PEAK_HOUR_GRID_SQL = "WITH " + SERVING_CTE + "," + REPORTABLE_CTE + """
SELECT zone_name, max(ratio) AS peak,
  """ + ", ".join(f"max(ratio) FILTER (WHERE hour(timestamp) = {h}) AS h{h}" for h in range(24)) + """
FROM serving
WHERE ratio IS NOT NULL AND timestamp >= (SELECT hi FROM latest) - INTERVAL 168 HOUR
  AND zone_id IN (SELECT zone_id FROM zone_flags WHERE catalogue)
GROUP BY zone_name ORDER BY round(peak, 6) DESC, zone_name LIMIT 20"""

_PERIODS = ["timestamp BETWEEN '2024-03-18' AND '2024-03-24 23:00'", "timestamp BETWEEN '2024-03-25' AND '2024-03-31 23:00'"]

COMPARE_PERIODS_SQL = "WITH " + SERVING_CTE + """,
demand AS (SELECT zone_id, """ + ", ".join(
    f"coalesce(sum(pickup_count) FILTER (WHERE {p}), 0)::BIGINT AS pickups_{i}, avg(ratio) FILTER (WHERE {p}) AS ratio_{i}"
    for i, p in enumerate(_PERIODS, 1)) + """ FROM serving GROUP BY 1),
errors AS (SELECT zone_id, """ + ", ".join(
    f"avg(abs(predicted - actual)) FILTER (WHERE {p}) AS mae_{i}" for i, p in enumerate(_PERIODS, 1)) + """
  FROM preds WHERE model = 'XGBoost' GROUP BY 1)
SELECT zone_id, pickups_1, pickups_2, CASE WHEN pickups_1 <> 0 THEN 100.0::DOUBLE * (pickups_2 - pickups_1) / pickups_1 END AS change_pct,
       ratio_1, ratio_2, mae_1, mae_2
FROM demand LEFT JOIN errors USING (zone_id)"""

CALENDAR_IMPACT_SQL = "WITH " + PANEL_CTE + """,
entries AS (
  SELECT DISTINCT 'event' AS source, event_name AS name, start_time, end_time, zone_id FROM city_events
  UNION SELECT DISTINCT 'closure', closure_name, start_time, end_time, zone_id FROM road_closures),
numbered AS (
  SELECT *, row_number() OVER () AS entry, try_strptime(replace(trim(start_time), 'T', ' '), '%Y-%m-%d %H:%M') AS s,
         try_strptime(replace(trim(end_time), 'T', ' '), '%Y-%m-%d %H:%M') AS e FROM entries),
covered AS (
  SELECT n.entry, p.zone_id, p.timestamp, p.pickup_count FROM numbered n JOIN panel p
  ON (n.zone_id IS NULL OR n.zone_id = p.zone_id) AND e >= s AND p.timestamp >= date_trunc('hour', s) AND p.timestamp < e + INTERVAL 1 HOUR),
slots AS (SELECT DISTINCT entry, zone_id, dayofweek(timestamp) AS d, hour(timestamp) AS h FROM covered),
usual AS (
  SELECT t.entry, t.zone_id, t.d, t.h, avg(p.pickup_count) AS mean
  FROM slots t JOIN panel p ON p.zone_id = t.zone_id AND dayofweek(p.timestamp) = t.d AND hour(p.timestamp) = t.h
  ANTI JOIN covered c ON c.entry = t.entry AND c.zone_id = p.zone_id AND c.timestamp = p.timestamp GROUP BY ALL),
found AS (
  SELECT c.entry, count(*) AS zone_hours, sum(c.pickup_count)::BIGINT AS pickups, sum(u.mean) AS usual
  FROM covered c JOIN usual u ON u.entry = c.entry AND u.zone_id = c.zone_id AND u.d = dayofweek(c.timestamp) AND u.h = hour(c.timestamp)
  GROUP BY 1)
SELECT source, name, start_time, end_time, zone_id, zone_hours, pickups, usual,
       CASE WHEN usual <> 0 THEN 100 * (pickups - usual) / usual END AS effect_pct
FROM numbered JOIN found USING (entry)"""

ZONE_SUPPLY_BALANCE_SQL = "WITH " + CLEAN_CTE + """,
moves AS (SELECT PULocationID AS zone_id, pickup_hour AS timestamp, 1 AS p, 0 AS d FROM clean
          UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM clean),
grid AS (SELECT zone_id, unnest(generate_series((SELECT min(timestamp) FROM moves), (SELECT max(timestamp) FROM moves), INTERVAL 1 HOUR)) AS timestamp
         FROM (SELECT DISTINCT zone_id FROM moves)),
counts AS (SELECT g.zone_id, g.timestamp, coalesce(sum(p), 0)::BIGINT AS pickups, coalesce(sum(d), 0)::BIGINT AS dropoffs
           FROM grid g LEFT JOIN moves USING (zone_id, timestamp) GROUP BY 1, 2)
SELECT *, dropoffs - pickups AS net,
       sum(dropoffs - pickups) OVER (PARTITION BY zone_id ORDER BY timestamp ROWS 23 PRECEDING)::BIGINT AS net_24 FROM counts"""

LIVE_SURGE_ALERTS_SQL = """
WITH counts AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS timestamp, PULocationID AS zone_id, count(*) AS trips
                FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2),
before AS (SELECT *, sum(trips) OVER (PARTITION BY zone_id ORDER BY timestamp
                                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)::BIGINT AS previous FROM counts)
SELECT timestamp, zone_id, trips, previous, trips / (previous / 24.0::DOUBLE) AS ratio
FROM before WHERE previous > 0 AND 480 * trips >= 27 * previous"""


ORACLES = {
    "zone_hour_heatmap": ZONE_HOUR_HEATMAP_SQL,
    "rejected_trips": REJECTED_TRIPS_SQL,
    "whatif_overrides": WHATIF_OVERRIDES_SQL,
    "asof_lookup": ASOF_LOOKUP_SQL,
    "forecast_vs_actual": FORECAST_VS_ACTUAL_SQL,
    "alerts": ALERTS_SQL,
    "snapshot_summary": SNAPSHOT_SUMMARY_SQL,
    "zone_history": ZONE_HISTORY_SQL,
    "prediction_errors": PREDICTION_ERRORS_SQL,
    "missing_profile": MISSING_PROFILE_SQL,
    "live_zone_hour_counts": LIVE_ZONE_HOUR_COUNTS_SQL,
    "refresh_panel_months": REFRESH_PANEL_MONTHS_SQL,
    "zone_dimension": ZONE_DIMENSION_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "trip_cleaning_audit": TRIP_CLEANING_AUDIT_SQL,
    "zone_hour_aggregate": ZONE_HOUR_AGGREGATE_SQL,
    "zone_hour_panel": ZONE_HOUR_PANEL_SQL,
    "demand_lags": DEMAND_LAGS_SQL,
    "rolling_stats": ROLLING_STATS_SQL,
    "next_hour_target": NEXT_HOUR_TARGET_SQL,
    "model_ready_rows": MODEL_READY_ROWS_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "time_split": TIME_SPLIT_SQL,
    "expanding_folds": EXPANDING_FOLDS_SQL,
    "thin_timestamps": THIN_TIMESTAMPS_SQL,
    "seasonal_naive_forecast": SEASONAL_NAIVE_FORECAST_SQL,
    "panel_overview": PANEL_OVERVIEW_SQL,
    "weather_context": WEATHER_CONTEXT_SQL,
    "weather_category_counts": WEATHER_CATEGORY_COUNTS_SQL,
    "map_collisions_to_zones": MAP_COLLISIONS_TO_ZONES_SQL,
    "incident_hourly": INCIDENT_HOURLY_SQL,
    "incident_context": INCIDENT_CONTEXT_SQL,
    "incident_coverage": INCIDENT_COVERAGE_SQL,
    "calendar_hours": CALENDAR_HOURS_SQL,
    "calendar_context": CALENDAR_CONTEXT_SQL,
    "zone_hour_context": ZONE_HOUR_CONTEXT_SQL,
    "context_timeline": CONTEXT_TIMELINE_SQL,
    "context_interactions": CONTEXT_INTERACTIONS_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "top_zones": TOP_ZONES_SQL,
    "zone_hour_pivot": ZONE_HOUR_PIVOT_SQL,
    "demand_event_timeline": DEMAND_EVENT_TIMELINE_SQL,
    "union_predictions": UNION_PREDICTIONS_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "leaderboard": LEADERBOARD_SQL,
    "context_sensitivity": CONTEXT_SENSITIVITY_SQL,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED_SQL,
    "resolve_predictions": RESOLVE_PREDICTIONS_SQL,
    "pressure_ratio": PRESSURE_RATIO_SQL,
    "pressure_snapshot": PRESSURE_SNAPSHOT_SQL,
    "reportable_zones": REPORTABLE_ZONES_SQL,
    "city_trend": CITY_TREND_SQL,
    "borough_trend": BOROUGH_TREND_SQL,
    "pressure_band_counts": PRESSURE_BAND_COUNTS_SQL,
    "incident_score": INCIDENT_SCORE_SQL,
    "hourly_watchlist": HOURLY_WATCHLIST_SQL,
    "priority_ranking": PRIORITY_RANKING_SQL,
    "influence_scores": INFLUENCE_SCORES_SQL,
    "borough_incident_load": BOROUGH_INCIDENT_LOAD_SQL,
    "demand_concentration": DEMAND_CONCENTRATION_SQL,
    "peak_borough": PEAK_BOROUGH_SQL,
    "dominant_borough": DOMINANT_BOROUGH_SQL,
    "monitoring_priority": MONITORING_PRIORITY_SQL,
    "same_hour_baseline": SAME_HOUR_BASELINE_SQL,
    "demand_quantiles": DEMAND_QUANTILES_SQL,
    "zone_review_reason": ZONE_REVIEW_REASON_SQL,
    "company_recommendations": COMPANY_RECOMMENDATIONS_SQL,
    "authority_recommendations": AUTHORITY_RECOMMENDATIONS_SQL,
    "whatif_severity": WHATIF_SEVERITY_SQL,
    "horizon_metrics": HORIZON_METRICS_SQL,
    "naive_horizon_forecast": NAIVE_HORIZON_FORECAST_SQL,
    "latest_history": LATEST_HISTORY_SQL,
    "scan_month_range": SCAN_MONTH_RANGE_SQL,
    "zone_shape_catalog": ZONE_SHAPE_CATALOG_SQL,
    "numeric_profile": NUMERIC_PROFILE_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "histograms": HISTOGRAMS_SQL,
    "weather_demand": WEATHER_DEMAND_SQL,
    "peak_hour_grid": PEAK_HOUR_GRID_SQL,
    "compare_periods": COMPARE_PERIODS_SQL,
    "calendar_impact": CALENDAR_IMPACT_SQL,
    "zone_supply_balance": ZONE_SUPPLY_BALANCE_SQL,
    "live_surge_alerts": LIVE_SURGE_ALERTS_SQL,
}


def all_sql() -> dict[str, str]:
    return dict(ORACLES)
