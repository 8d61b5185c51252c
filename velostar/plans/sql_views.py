"""Reference SQL (DuckDB dialect) for the consolidation core.

These common table expressions restate, independently of the Spark plans,
what the consolidation core computes; the reference SQL of each query is
built from them and serves as a test oracle over the raw feed tables
(registered as views ``paris_feed``, ``nantes_feed``, ``station_locations``
and ``communes``).
"""

# Common table expressions (without the leading WITH) shared by query SQL:
# first records per valid day, station-days, cities, dimensions and the fact.
CORE_CTES = """
paris_valid AS (
  SELECT snapshot_date FROM paris_feed GROUP BY snapshot_date
  HAVING count(*) FILTER (WHERE stationcode IS NULL) = 0),
paris_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY snapshot_date, stationcode ORDER BY pos) AS rn
    FROM paris_feed p WHERE snapshot_date IN (SELECT snapshot_date FROM paris_valid)) WHERE rn = 1),
nantes_valid AS (
  SELECT snapshot_date FROM nantes_feed GROUP BY snapshot_date
  HAVING count(*) FILTER (WHERE number IS NULL) = 0),
nantes_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT n.*, row_number() OVER (PARTITION BY snapshot_date, number ORDER BY pos) AS rn
    FROM nantes_feed n WHERE snapshot_date IN (SELECT snapshot_date FROM nantes_valid)) WHERE rn = 1),
loc_valid AS (
  SELECT snapshot_date FROM station_locations GROUP BY snapshot_date HAVING count(localisation) > 0),
loc_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, row_number() OVER (PARTITION BY snapshot_date, localisation ORDER BY pos) AS rn
    FROM station_locations l WHERE snapshot_date IN (SELECT snapshot_date FROM loc_valid)) WHERE rn = 1),
station_days AS (
  SELECT 'paris' AS network, 'paris-' || stationcode AS id, stationcode AS code, name,
         nom_arrondissement_communes AS city_name, code_insee_commune AS city_code,
         CAST(NULL AS VARCHAR) AS address,
         CAST(coordonnees_geo.lon AS FLOAT) AS longitude, CAST(coordonnees_geo.lat AS FLOAT) AS latitude,
         is_installed AS status, snapshot_date AS created_date, capacity AS capacitty,
         numdocksavailable AS bicycle_docks_available, numbikesavailable AS bicycle_available,
         duedate AS update_text,
         CAST(timezone('UTC', CAST(duedate AS TIMESTAMPTZ)) AS DATE) AS last_statement_date, pos
  FROM paris_first
  UNION ALL
  SELECT 'nantes', 'nantes-' || n.number, n.number, n.name, l.commune, l.insee, n.address,
         CAST(n.position.lon AS FLOAT), CAST(n.position.lat AS FLOAT), CAST(NULL AS VARCHAR),
         n.snapshot_date, n.bike_stands, n.available_bike_stands, n.available_bikes, n.last_update,
         CAST(timezone('UTC', CAST(n.last_update AS TIMESTAMPTZ)) AS DATE), n.pos
  FROM nantes_first n LEFT JOIN loc_first l
    ON n.snapshot_date = l.snapshot_date AND n.address IS NOT DISTINCT FROM l.localisation),
communes_valid AS (
  SELECT snapshot_date FROM communes GROUP BY snapshot_date
  HAVING count(*) FILTER (WHERE code IS NULL) = 0),
cities AS (
  SELECT code AS id, nom AS name, population AS nb_inhabitants, snapshot_date AS created_date FROM (
    SELECT c.*, row_number() OVER (PARTITION BY snapshot_date, code ORDER BY pos) AS rn
    FROM communes c WHERE snapshot_date IN (SELECT snapshot_date FROM communes_valid)) WHERE rn = 1),
city_first AS (SELECT id, min(created_date) AS first_date FROM cities GROUP BY id),
fact_rows AS (
  SELECT s.*, s.city_code AS city_id FROM station_days s
  JOIN city_first c ON s.city_code = c.id AND c.first_date <= s.created_date),
fact AS (
  SELECT id AS station_id, city_id, bicycle_docks_available, bicycle_available,
         last_statement_date, created_date FROM fact_rows),
dim_city AS (
  SELECT id, name, nb_inhabitants FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC) AS rn FROM cities)
  WHERE rn = 1),
dim_station AS (
  SELECT id, code, name, address, longitude, latitude, status, capacitty FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_date DESC) AS rn FROM station_days)
  WHERE rn = 1),
newest_station_day AS (
  SELECT max(snapshot_date) AS d FROM (
    SELECT snapshot_date FROM paris_valid UNION ALL SELECT snapshot_date FROM nantes_valid))
"""
