"""The star tables written as plain SQL (DuckDB dialect) over the raw feed tables.

An independent statement of what the Spark jobs compute, used by the tests as an
oracle: `STAR_TABLES_SQL` is a WITH prefix defining the fetch policy, the normalised
batches, the three snapshots, both dimensions and the fact history; each report's
SQL appends its final SELECT.
"""

STAR_TABLES_SQL = """
WITH
fetch_log AS (
  SELECT DISTINCT fetch_id, feed, run_date, run_started_at, page, fetched_at, http_status
  FROM feed_fetches
),
classified AS (
  SELECT *, CASE WHEN http_status = 200 THEN 'ok'
                 WHEN http_status = 404 AND feed IN ('paris', 'nantes', 'toulouse',
                      'montpellier_status', 'montpellier_information') THEN 'empty'
                 ELSE 'abort' END AS decision
  FROM fetch_log
),
run_flags AS (
  SELECT run_started_at, bool_or(decision = 'abort') AS run_aborted FROM classified GROUP BY 1
),
policy AS (
  SELECT c.*, r.run_aborted FROM classified c JOIN run_flags r USING (run_started_at)
),
usable AS (
  SELECT fetch_id, feed, run_date, run_started_at FROM policy WHERE decision = 'ok' AND NOT run_aborted
),
stations_paris AS (
  SELECT p.fetch_id, '1-' || p.stationcode AS id, p.stationcode AS code, p.name,
         p.nom_arrondissement_communes AS city_name, p.code_insee_commune AS city_code,
         CAST(NULL AS VARCHAR) AS address,
         CAST(p.coordonnees_geo.lon AS FLOAT) AS longitude, CAST(p.coordonnees_geo.lat AS FLOAT) AS latitude,
         p.is_installed AS status, u.run_date AS created_date, p.capacity, u.run_started_at
  FROM paris_feed p JOIN usable u ON p.fetch_id = u.fetch_id AND u.feed = 'paris'
),
stations_stands AS (
  SELECT s.fetch_id,
         CASE u.feed WHEN 'nantes' THEN '2-' ELSE '3-' END || CAST(CAST(s.number AS BIGINT) AS VARCHAR) AS id,
         CAST(CAST(s.number AS BIGINT) AS VARCHAR) AS code,
         split_part(s.name, '-', 2) AS name,
         CASE u.feed WHEN 'nantes' THEN 'Nantes' ELSE 'Toulouse' END AS city_name,
         CASE u.feed WHEN 'nantes' THEN '44109' ELSE '31555' END AS city_code,
         s.address,
         CAST(s.position.lon AS FLOAT) AS longitude, CAST(s.position.lat AS FLOAT) AS latitude,
         CASE WHEN s.status = 'OPEN' THEN 'OUI' WHEN s.status = 'CLOSED' THEN 'NON' ELSE s.status END AS status,
         u.run_date AS created_date, s.bike_stands AS capacity, u.run_started_at
  FROM stands_feed s JOIN usable u ON s.fetch_id = u.fetch_id AND u.feed IN ('nantes', 'toulouse')
),
gbfs_status_rows AS (
  SELECT g.*, u.run_date, u.run_started_at
  FROM gbfs_status g JOIN usable u ON g.fetch_id = u.fetch_id AND u.feed = 'montpellier_status'
),
gbfs_information_rows AS (
  SELECT g.*, u.run_started_at
  FROM gbfs_information g JOIN usable u ON g.fetch_id = u.fetch_id AND u.feed = 'montpellier_information'
),
stations_gbfs AS (
  SELECT s.fetch_id, '4-' || s.station_id AS id, s.station_id AS code, i.name,
         'Montpellier' AS city_name, '34172' AS city_code, CAST(NULL AS VARCHAR) AS address,
         CAST(i.lon AS FLOAT) AS longitude, CAST(i.lat AS FLOAT) AS latitude,
         CASE WHEN s.is_installed IN ('1', 'true') THEN 'OUI'
              WHEN s.is_installed IN ('0', 'false') THEN 'NON' END AS status,
         s.run_date AS created_date, i.capacity, s.run_started_at
  FROM gbfs_status_rows s JOIN gbfs_information_rows i
    ON s.run_started_at = i.run_started_at AND s.station_id = i.station_id
),
stations_all AS (
  SELECT * FROM stations_paris UNION ALL SELECT * FROM stations_stands UNION ALL SELECT * FROM stations_gbfs
),
statements_paris AS (
  SELECT p.fetch_id, '1-' || p.stationcode AS station_id, p.numdocksavailable AS bicycle_docks_available,
         p.numbikesavailable AS bicycle_available, TRY_CAST(substr(p.duedate, 1, 10) AS DATE) AS last_statement_date,
         u.run_date AS created_date, u.run_started_at
  FROM paris_feed p JOIN usable u ON p.fetch_id = u.fetch_id AND u.feed = 'paris'
),
statements_stands AS (
  SELECT s.fetch_id,
         CASE u.feed WHEN 'nantes' THEN '2-' ELSE '3-' END || CAST(CAST(s.number AS BIGINT) AS VARCHAR) AS station_id,
         s.available_bike_stands AS bicycle_docks_available, s.available_bikes AS bicycle_available,
         TRY_CAST(substr(s.last_update, 1, 10) AS DATE) AS last_statement_date,
         u.run_date AS created_date, u.run_started_at
  FROM stands_feed s JOIN usable u ON s.fetch_id = u.fetch_id AND u.feed IN ('nantes', 'toulouse')
),
statements_gbfs AS (
  SELECT fetch_id, '4-' || station_id AS station_id, num_docks_available AS bicycle_docks_available,
         num_bikes_available AS bicycle_available,
         CAST(DATE '1970-01-01' + CAST(floor(last_reported / 86400) AS INTEGER) AS DATE) AS last_statement_date,
         run_date AS created_date, run_started_at
  FROM gbfs_status_rows
),
statements_all AS (
  SELECT * FROM statements_paris UNION ALL SELECT * FROM statements_stands UNION ALL SELECT * FROM statements_gbfs
),
cities_normalized AS (
  SELECT c.fetch_id, c.code AS id, c.nom AS name, c.population AS nb_inhabitants,
         u.run_date AS created_date, u.run_started_at
  FROM communes c JOIN usable u ON c.fetch_id = u.fetch_id AND u.feed = 'communes'
),
station_snapshot AS (
  SELECT id, code, name, city_name, city_code, address, longitude, latitude, status, created_date, capacity
  FROM (SELECT *, row_number() OVER (PARTITION BY id, created_date ORDER BY run_started_at DESC,
          code DESC NULLS LAST, name DESC NULLS LAST, city_name DESC NULLS LAST, city_code DESC NULLS LAST,
          address DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
          status DESC NULLS LAST, capacity DESC NULLS LAST) AS rn FROM stations_all)
  WHERE rn = 1
),
statement_snapshot AS (
  SELECT station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id, created_date ORDER BY run_started_at DESC,
          last_statement_date DESC NULLS LAST, bicycle_docks_available DESC NULLS LAST,
          bicycle_available DESC NULLS LAST) AS rn FROM statements_all)
  WHERE rn = 1
),
city_snapshot AS (
  SELECT id, name, nb_inhabitants, created_date
  FROM (SELECT *, row_number() OVER (PARTITION BY id, created_date ORDER BY run_started_at DESC,
          name DESC NULLS LAST, nb_inhabitants DESC NULLS LAST) AS rn FROM cities_normalized)
  WHERE rn = 1
),
dim_station AS (
  SELECT id, code, name, address, longitude, latitude, status, capacity
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC) AS rn FROM station_snapshot)
  WHERE rn = 1
),
dim_city AS (
  SELECT id, name, nb_inhabitants
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC) AS rn FROM city_snapshot)
  WHERE rn = 1
),
load_days AS (
  SELECT DISTINCT run_date AS load_date FROM policy WHERE NOT run_aborted
),
as_of AS (
  SELECT load_date,
         (SELECT max(created_date) FROM (SELECT DISTINCT created_date FROM statement_snapshot) x
           WHERE x.created_date <= d.load_date) AS s_date,
         (SELECT max(created_date) FROM (SELECT DISTINCT created_date FROM station_snapshot) x
           WHERE x.created_date <= d.load_date) AS t_date,
         (SELECT max(created_date) FROM (SELECT DISTINCT created_date FROM city_snapshot) x
           WHERE x.created_date <= d.load_date) AS c_date
  FROM load_days d
),
fact_statement AS (
  SELECT st.station_id, t.city_code AS city_id, st.bicycle_docks_available, st.bicycle_available,
         CAST(st.last_statement_date AS TIMESTAMP) AS last_statement_date, d.load_date AS created_date
  FROM as_of d
  JOIN statement_snapshot st ON st.created_date = d.s_date
  JOIN station_snapshot t ON t.id = st.station_id AND t.created_date = d.t_date
  JOIN city_snapshot c ON c.id = t.city_code AND c.created_date = d.c_date
  WHERE t.city_code IS NOT NULL AND coalesce(TRY_CAST(t.city_code AS INTEGER) <> 0, TRUE)
),
latest_station AS (
  SELECT * FROM station_snapshot WHERE created_date = (SELECT max(created_date) FROM station_snapshot)
),
latest_statement AS (
  SELECT * FROM statement_snapshot WHERE created_date = (SELECT max(created_date) FROM statement_snapshot)
),
latest_city AS (
  SELECT * FROM city_snapshot WHERE created_date = (SELECT max(created_date) FROM city_snapshot)
),
facts_on_station_date AS (
  SELECT station_id, city_id, bicycle_docks_available, bicycle_available, created_date
  FROM fact_statement WHERE created_date = (SELECT max(created_date) FROM station_snapshot)
),
sum_docks_by_city AS (
  SELECT city_id, CAST(sum(bicycle_docks_available) AS BIGINT) AS sum_bicycle_docks_available
  FROM facts_on_station_date GROUP BY city_id
),
join_city_totals AS (
  SELECT s.city_id, c.name, c.nb_inhabitants, s.sum_bicycle_docks_available
  FROM sum_docks_by_city s JOIN dim_city c ON c.id = s.city_id
),
docks_by_city AS (
  SELECT city_id, name, sum_bicycle_docks_available FROM join_city_totals
  WHERE lower(name) IN ('paris', 'nantes', 'vincennes', 'toulouse', 'montpellier')
),
avg_bikes_per_station AS (
  SELECT m.station_id, s.name, s.code, s.address, m.avg_dock_available
  FROM (SELECT station_id, avg(bicycle_available) AS avg_dock_available FROM fact_statement GROUP BY 1) m
  JOIN dim_station s ON s.id = m.station_id
),
valid_latest_station AS (
  SELECT * FROM latest_station
  WHERE city_code IS NOT NULL AND coalesce(TRY_CAST(city_code AS INTEGER) <> 0, TRUE)
),
join_station_city AS (
  SELECT s.id, s.city_code, c.name AS city_name, c.nb_inhabitants
  FROM valid_latest_station s JOIN latest_city c ON c.id = s.city_code
)
"""


def _q(select: str) -> str:
    return STAR_TABLES_SQL + select


FEED_STATUS_POLICY_SQL = _q("""
SELECT fetch_id, feed, run_date, run_started_at, http_status, decision, run_aborted FROM policy
""")

STATIONS_PARIS_SQL = _q("""
SELECT fetch_id, id, code, name, city_name, city_code, address, longitude, latitude, status, created_date, capacity
FROM stations_paris
""")

STATIONS_STANDS_SQL = _q("""
SELECT fetch_id, id, code, name, city_name, city_code, address, longitude, latitude, status, created_date, capacity
FROM stations_stands
""")

STATIONS_GBFS_SQL = _q("""
SELECT fetch_id, id, code, name, city_name, city_code, address, longitude, latitude, status, created_date, capacity
FROM stations_gbfs
""")

STATIONS_ALL_SQL = _q("SELECT * FROM stations_all")

STATEMENTS_PARIS_SQL = _q("""
SELECT fetch_id, station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date
FROM statements_paris
""")

STATEMENTS_STANDS_SQL = _q("""
SELECT fetch_id, station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date
FROM statements_stands
""")

STATEMENTS_GBFS_SQL = _q("""
SELECT fetch_id, station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date
FROM statements_gbfs
""")

STATEMENTS_ALL_SQL = _q("SELECT * FROM statements_all")

CITIES_NORMALIZED_SQL = _q("""
SELECT fetch_id, id, name, nb_inhabitants, created_date FROM cities_normalized
""")

STATION_SNAPSHOT_SQL = _q("SELECT * FROM station_snapshot")
STATEMENT_SNAPSHOT_SQL = _q("SELECT * FROM statement_snapshot")
CITY_SNAPSHOT_SQL = _q("SELECT * FROM city_snapshot")
DIM_STATION_SQL = _q("SELECT * FROM dim_station")
DIM_CITY_SQL = _q("SELECT * FROM dim_city")
FACT_STATEMENT_SQL = _q("SELECT * FROM fact_statement")

DAILY_LOAD_SQL = _q("""
SELECT * FROM fact_statement WHERE created_date = (SELECT max(run_date) FROM feed_fetches)
""")

LATEST_SNAPSHOT_SQL = _q("""
SELECT id, code, name, city_code, status, capacity, created_date FROM latest_station
""")

MAX_LOAD_DATE_SQL = _q("""
SELECT 'station_snapshot' AS table_name, max(created_date) AS max_created_date FROM station_snapshot
UNION ALL SELECT 'statement_snapshot', max(created_date) FROM statement_snapshot
UNION ALL SELECT 'city_snapshot', max(created_date) FROM city_snapshot
UNION ALL SELECT 'fact_statement', max(created_date) FROM fact_statement
""")

FACTS_ON_STATION_DATE_SQL = _q("SELECT * FROM facts_on_station_date")

VALID_CITY_CODE_SQL = _q("""
SELECT id, created_date, city_code FROM station_snapshot
WHERE city_code IS NOT NULL AND coalesce(TRY_CAST(city_code AS INTEGER) <> 0, TRUE)
""")

CITY_NAME_IN_SQL = _q("""
SELECT id, name, nb_inhabitants FROM dim_city
WHERE lower(name) IN ('paris', 'nantes', 'vincennes', 'toulouse', 'montpellier')
""")

STATUS_FILTER_SQL = _q("""
SELECT id, name AS station_name, status, capacity FROM dim_station WHERE status = 'NON'
""")

JOIN_STATEMENT_STATION_SQL = _q("""
SELECT st.station_id, s.city_code, st.bicycle_docks_available, st.bicycle_available
FROM latest_statement st JOIN latest_station s ON s.id = st.station_id
""")

JOIN_STATION_CITY_SQL = _q("SELECT * FROM join_station_city")

SUM_DOCKS_BY_CITY_SQL = _q("SELECT * FROM sum_docks_by_city")

AVG_BIKES_BY_STATION_SQL = _q("""
SELECT station_id, avg(bicycle_available) AS avg_bicycle_available, count(*) AS facts
FROM fact_statement GROUP BY station_id
""")

JOIN_CITY_TOTALS_SQL = _q("SELECT * FROM join_city_totals")

STATION_LOCATIONS_SQL = _q("""
SELECT id, name AS station_name, address, status, longitude, latitude, capacity FROM dim_station
""")

DOCKS_BY_CITY_SQL = _q("SELECT * FROM docks_by_city")

AVG_BIKES_PER_STATION_SQL = _q("SELECT * FROM avg_bikes_per_station")

KPI_STATION_COUNT_SQL = _q("""
SELECT 'All' AS status_choice, count(*) AS stations FROM dim_station
UNION ALL SELECT 'OUI', count(*) FILTER (WHERE status = 'OUI') FROM dim_station
UNION ALL SELECT 'NON', count(*) FILTER (WHERE status = 'NON') FROM dim_station
""")

KPI_TOTAL_DOCKS_SQL = _q("""
SELECT CAST(coalesce(sum(sum_bicycle_docks_available), 0) AS BIGINT) AS total_docks FROM docks_by_city
""")

KPI_REPORTING_STATIONS_SQL = _q("SELECT count(*) AS stations FROM avg_bikes_per_station")

KPI_MEAN_BIKES_SQL = _q("""
SELECT round_even(avg(avg_dock_available) * 100, 0) / 100 AS mean_bikes FROM avg_bikes_per_station
""")

BIKES_HISTOGRAM_SQL = _q("""
, vals AS (SELECT avg_dock_available AS x FROM avg_bikes_per_station WHERE avg_dock_available IS NOT NULL),
stats AS (SELECT min(x) AS lo, max(x) AS hi FROM vals HAVING count(*) > 0),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 31) t(b)),
binned AS (
  SELECT CASE WHEN s.hi = s.lo THEN 1
              ELSE least(30, CAST(floor((v.x - s.lo) / ((s.hi - s.lo) / 30)) AS INTEGER) + 1) END AS bin
  FROM vals v, stats s
)
SELECT b.bin, s.lo + (b.bin - 1) * (s.hi - s.lo) / 30 AS lower, s.lo + b.bin * (s.hi - s.lo) / 30 AS upper,
       CAST((SELECT count(*) FROM binned x WHERE x.bin = b.bin) AS BIGINT) AS stations
FROM bins b, stats s
""")

CITIES_RANKED_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY sum_bicycle_docks_available DESC NULLS LAST, city_id) AS INTEGER) AS rank,
       city_id, name, sum_bicycle_docks_available
FROM docks_by_city
""")

TOP_STATIONS_SQL = _q("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_dock_available DESC NULLS LAST, station_id) AS INTEGER) AS rank,
         station_id, name, code, address, avg_dock_available
  FROM avg_bikes_per_station) WHERE rank <= 10
""")

PARIS_DOCKS_NOW_SQL = _q("""
, paris_day AS (SELECT max(created_date) AS d FROM statements_paris),
p_st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY run_started_at DESC,
      last_statement_date DESC NULLS LAST, bicycle_docks_available DESC NULLS LAST,
      bicycle_available DESC NULLS LAST) AS rn
    FROM statements_paris WHERE created_date = (SELECT d FROM paris_day)) WHERE rn = 1
),
p_station AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_started_at DESC,
      code DESC NULLS LAST, name DESC NULLS LAST, city_name DESC NULLS LAST, city_code DESC NULLS LAST,
      address DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST, status DESC NULLS LAST,
      capacity DESC NULLS LAST) AS rn
    FROM stations_paris WHERE created_date = (SELECT d FROM paris_day)) WHERE rn = 1
),
p_city AS (
  SELECT * FROM city_snapshot WHERE created_date = (
    SELECT max(created_date) FROM city_snapshot WHERE created_date <= (SELECT d FROM paris_day))
),
totals AS (
  SELECT s.city_code AS city_id, c.name, CAST(sum(st.bicycle_docks_available) AS BIGINT) AS sum_bicycle_docks_available
  FROM p_st st JOIN p_station s ON s.id = st.station_id
  JOIN p_city c ON c.id = s.city_code
  WHERE s.city_code IS NOT NULL AND coalesce(TRY_CAST(s.city_code AS INTEGER) <> 0, TRUE)
  GROUP BY s.city_code, c.name
)
SELECT CAST(row_number() OVER (ORDER BY sum_bicycle_docks_available DESC NULLS LAST, city_id) AS INTEGER) AS rank,
       city_id, name, sum_bicycle_docks_available
FROM totals WHERE lower(name) IN ('paris', 'nantes', 'vincennes', 'toulouse', 'montpellier')
""")

CHECK_KEYS_SQL = _q("""
SELECT 'station_snapshot' AS table_name, run_started_at, id AS key_value, count(*) AS occurrences
FROM stations_all GROUP BY run_started_at, id HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'statement_snapshot', run_started_at, station_id, count(*)
FROM statements_all GROUP BY run_started_at, station_id HAVING count(*) > 1 OR station_id IS NULL
UNION ALL
SELECT 'city_snapshot', run_started_at, id, count(*)
FROM cities_normalized GROUP BY run_started_at, id HAVING count(*) > 1 OR id IS NULL
""")

CHECK_FOREIGN_KEYS_SQL = _q("""
, classified_st AS (
  SELECT d.load_date AS created_date,
         CASE WHEN t.id IS NULL THEN 'no_station'
              WHEN NOT (t.city_code IS NOT NULL AND coalesce(TRY_CAST(t.city_code AS INTEGER) <> 0, TRUE))
                THEN 'bad_city_code'
              WHEN c.id IS NULL THEN 'unknown_city' END AS reason
  FROM as_of d
  JOIN statement_snapshot st ON st.created_date = d.s_date
  LEFT JOIN station_snapshot t ON t.id = st.station_id AND t.created_date = d.t_date
  LEFT JOIN city_snapshot c ON c.id = t.city_code AND c.created_date = d.c_date
)
SELECT created_date, reason, count(*) AS statements FROM classified_st WHERE reason IS NOT NULL
GROUP BY created_date, reason
""")

NETWORK_DAILY_SUMMARY_SQL = _q("""
SELECT CASE split_part(station_id, '-', 1) WHEN '1' THEN 'paris' WHEN '2' THEN 'nantes'
            WHEN '3' THEN 'toulouse' WHEN '4' THEN 'montpellier' END AS network,
       created_date, count(*) AS stations,
       CAST(sum(bicycle_available) AS BIGINT) AS bikes, CAST(sum(bicycle_docks_available) AS BIGINT) AS docks
FROM statement_snapshot GROUP BY 1, 2
""")

DOCKS_BY_CITY_HISTORY_SQL = _q("""
SELECT f.created_date, f.city_id, c.name, CAST(sum(f.bicycle_docks_available) AS BIGINT) AS sum_bicycle_docks_available
FROM fact_statement f JOIN dim_city c ON c.id = f.city_id
WHERE lower(c.name) IN ('paris', 'nantes', 'vincennes', 'toulouse', 'montpellier')
GROUP BY f.created_date, f.city_id, c.name
""")

CITY_AVAILABILITY_DAILY_SQL = _q("""
SELECT city_id, created_date, stations, bikes, docks,
       CASE WHEN bikes + docks IS NULL OR bikes + docks = 0 THEN NULL
            ELSE CAST(bikes AS DOUBLE) / (bikes + docks) END AS bike_share
FROM (SELECT city_id, created_date, count(DISTINCT station_id) AS stations,
             CAST(sum(bicycle_available) AS BIGINT) AS bikes,
             CAST(sum(bicycle_docks_available) AS BIGINT) AS docks
      FROM fact_statement GROUP BY 1, 2)
""")

STATION_STATUS_CHANGES_SQL = _q("""
, seq AS (
  SELECT id, created_date, status,
         row_number() OVER (PARTITION BY id ORDER BY created_date) AS n,
         lag(status) OVER (PARTITION BY id ORDER BY created_date) AS prev
  FROM station_snapshot
)
SELECT id, count(*) AS days,
       CAST(sum(CASE WHEN n > 1 AND status IS DISTINCT FROM prev THEN 1 ELSE 0 END) AS BIGINT) AS changes,
       arg_min_null(status, created_date) AS first_status, arg_max_null(status, created_date) AS last_status
FROM seq GROUP BY id
""")

STATION_LIFECYCLE_SQL = _q("""
SELECT id, min(created_date) AS first_seen, max(created_date) AS last_seen, count(*) AS days,
       max(created_date) < (SELECT max(created_date) FROM station_snapshot) AS retired
FROM station_snapshot GROUP BY id
""")

STALE_READINGS_SQL = _q("""
SELECT station_id, created_date, last_statement_date,
       CAST(created_date - last_statement_date AS INTEGER) AS lag_days
FROM statement_snapshot
WHERE last_statement_date IS NOT NULL AND created_date - last_statement_date > 1
""")

CAPACITY_OVERFLOW_READINGS_SQL = _q("""
SELECT st.station_id, st.created_date, s.capacity, st.bicycle_available, st.bicycle_docks_available,
       CAST(st.bicycle_available + st.bicycle_docks_available - s.capacity AS INTEGER) AS excess
FROM statement_snapshot st JOIN station_snapshot s ON s.id = st.station_id AND s.created_date = st.created_date
WHERE s.capacity IS NOT NULL AND st.bicycle_available IS NOT NULL AND st.bicycle_docks_available IS NOT NULL
  AND st.bicycle_available + st.bicycle_docks_available > s.capacity
""")

EMPTY_FULL_STATION_DAYS_SQL = _q("""
SELECT station_id, count(*) AS fact_days,
       count(*) FILTER (WHERE bicycle_available = 0) AS empty_days,
       count(*) FILTER (WHERE bicycle_docks_available = 0) AS full_days
FROM fact_statement GROUP BY station_id
""")

STATIONS_PER_CAPITA_SQL = _q("""
SELECT city_code, max(city_name) AS city_name, max(nb_inhabitants) AS nb_inhabitants, count(*) AS stations,
       CASE WHEN max(nb_inhabitants) IS NULL OR max(nb_inhabitants) = 0 THEN NULL
            ELSE count(*) * 10000.0 / max(nb_inhabitants) END AS stations_per_10k
FROM join_station_city GROUP BY city_code
""")

COMMUNE_POPULATION_CHANGES_SQL = _q("""
SELECT id, created_date, previous_inhabitants, current_inhabitants FROM (
  SELECT id, created_date, nb_inhabitants AS current_inhabitants,
         lag(nb_inhabitants) OVER (PARTITION BY id ORDER BY created_date) AS previous_inhabitants,
         row_number() OVER (PARTITION BY id ORDER BY created_date) AS n
  FROM city_snapshot)
WHERE n > 1 AND current_inhabitants IS DISTINCT FROM previous_inhabitants
""")

DIM_STATION_HISTORY_SQL = _q("""
, seq AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR (code, name, city_code, address, longitude, latitude, status, capacity)
                      IS DISTINCT FROM lag((code, name, city_code, address, longitude, latitude, status, capacity)) OVER w
                 THEN 1 ELSE 0 END AS new_run
  FROM station_snapshot WINDOW w AS (PARTITION BY id ORDER BY created_date)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY id ORDER BY created_date ROWS UNBOUNDED PRECEDING) AS run_no FROM seq
),
grouped AS (
  SELECT id, run_no, min(created_date) AS valid_from, max(created_date) AS valid_to,
         arg_max_null(code, created_date) AS code, arg_max_null(name, created_date) AS name,
         arg_max_null(city_code, created_date) AS city_code, arg_max_null(address, created_date) AS address,
         arg_max_null(longitude, created_date) AS longitude, arg_max_null(latitude, created_date) AS latitude,
         arg_max_null(status, created_date) AS status, arg_max_null(capacity, created_date) AS capacity
  FROM runs GROUP BY id, run_no
)
SELECT id, valid_from, valid_to, code, name, city_code, address, longitude, latitude, status, capacity,
       valid_to = max(valid_to) OVER (PARTITION BY id) AS is_current
FROM grouped
""")

UNKNOWN_COMMUNE_STATIONS_SQL = _q("""
SELECT id, city_code, city_name FROM valid_latest_station s
WHERE NOT EXISTS (SELECT 1 FROM latest_city c WHERE c.id = s.city_code)
""")

FEED_OUTAGE_REPORT_SQL = _q("""
, per_run AS (
  SELECT feed, run_date, run_started_at, count(*) AS fetches,
         count(*) FILTER (WHERE http_status = 404) AS not_found,
         count(*) FILTER (WHERE http_status <> 200 AND http_status <> 404) AS failed,
         bool_or(run_aborted) AS aborted, bool_and(http_status = 200) AS all_ok
  FROM policy GROUP BY 1, 2, 3
)
SELECT feed, run_date, CAST(sum(fetches) AS BIGINT) AS fetches, CAST(sum(not_found) AS BIGINT) AS not_found,
       CAST(sum(failed) AS BIGINT) AS failed, count(*) FILTER (WHERE aborted) AS aborted_runs,
       bool_or(all_ok AND NOT aborted) AS usable
FROM per_run GROUP BY feed, run_date
""")

LATE_FETCH_REPORT_SQL = _q("""
SELECT fetch_id, feed, run_date, fetched_at,
       CAST(floor(epoch(fetched_at - run_started_at) / 60) AS BIGINT) AS delay_minutes
FROM fetch_log WHERE CAST(fetched_at AS DATE) > run_date
""")

GBFS_UNPAIRED_STATIONS_SQL = _q("""
, gruns AS (
  SELECT run_started_at FROM policy
  WHERE NOT run_aborted AND feed IN ('montpellier_status', 'montpellier_information')
  GROUP BY 1 HAVING bool_and(http_status = 200) AND count(DISTINCT feed) = 2
),
s AS (SELECT DISTINCT run_started_at, station_id FROM gbfs_status_rows WHERE run_started_at IN (SELECT * FROM gruns)),
i AS (SELECT DISTINCT run_started_at, station_id FROM gbfs_information_rows WHERE run_started_at IN (SELECT * FROM gruns))
SELECT run_started_at, station_id, 'status_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM i)
UNION ALL
SELECT run_started_at, station_id, 'information_only' FROM (SELECT * FROM i EXCEPT SELECT * FROM s)
""")

QUARANTINE_BAD_RECORDS_SQL = _q("""
, u AS (SELECT fetch_id FROM usable),
tagged AS (
  SELECT 'paris_feed' AS table_name, fetch_id, stationcode AS key_text,
         CASE WHEN stationcode IS NULL OR trim(stationcode) = '' THEN 'missing_key'
              WHEN duedate IS NOT NULL AND NOT coalesce(regexp_matches(substr(duedate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   AND TRY_CAST(substr(duedate, 1, 10) AS DATE) IS NOT NULL, FALSE) THEN 'bad_time' END AS reason
  FROM paris_feed WHERE fetch_id IN (SELECT fetch_id FROM u)
  UNION ALL
  SELECT 'stands_feed', fetch_id, number,
         CASE WHEN number IS NULL OR trim(number) = '' THEN 'missing_key'
              WHEN NOT regexp_matches(trim(number), '^[+-]?[0-9]+$') THEN 'bad_number'
              WHEN last_update IS NOT NULL AND NOT coalesce(regexp_matches(substr(last_update, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   AND TRY_CAST(substr(last_update, 1, 10) AS DATE) IS NOT NULL, FALSE) THEN 'bad_time' END
  FROM stands_feed WHERE fetch_id IN (SELECT fetch_id FROM u)
  UNION ALL
  SELECT 'gbfs_status', fetch_id, station_id,
         CASE WHEN station_id IS NULL OR trim(station_id) = '' THEN 'missing_key'
              WHEN is_installed IS NOT NULL AND NOT (regexp_matches(is_installed, '^[+-]?[0-9]+$')
                   OR lower(is_installed) IN ('true', 'false')) THEN 'bad_flag' END
  FROM gbfs_status WHERE fetch_id IN (SELECT fetch_id FROM u)
  UNION ALL
  SELECT 'gbfs_information', fetch_id, station_id,
         CASE WHEN station_id IS NULL OR trim(station_id) = '' THEN 'missing_key' END
  FROM gbfs_information WHERE fetch_id IN (SELECT fetch_id FROM u)
)
SELECT * FROM tagged WHERE reason IS NOT NULL
""")

UPSERT_SNAPSHOT_SQL = _q("""
, good_runs AS (SELECT DISTINCT run_date, run_started_at FROM policy WHERE NOT run_aborted),
day_runs AS (
  SELECT run_date, min(run_started_at) AS first_run, max(run_started_at) AS last_run
  FROM good_runs GROUP BY run_date HAVING count(*) >= 2
),
resolved AS (
  SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY station_id, s.run_started_at ORDER BY
      last_statement_date DESC NULLS LAST, bicycle_docks_available DESC NULLS LAST,
      bicycle_available DESC NULLS LAST) AS rn FROM statements_all s) WHERE rn = 1
),
old_rows AS (SELECT r.* FROM resolved r JOIN day_runs d ON r.created_date = d.run_date AND r.run_started_at = d.first_run),
new_rows AS (SELECT r.* FROM resolved r JOIN day_runs d ON r.created_date = d.run_date AND r.run_started_at = d.last_run)
SELECT station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date FROM new_rows
UNION ALL
SELECT station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date FROM old_rows o
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.station_id = o.station_id AND n.created_date = o.created_date)
""")
