"""SQL statements of what the observation queries return, for checking them with DuckDB.

Each constant is one query over views named ``observations`` and
``locations`` (the raw tables), with the default parameters.  Sums are cast
to BIGINT because DuckDB widens them.
"""

WATCHED = "('Spain', 'Greece', 'Turkey', 'Italy', 'Egypt', 'Portugal')"

DAILY_SUMS_CTE = f"""
metrics AS (
  SELECT country_name, country_code, date,
         CAST(SUM(new_confirmed) AS BIGINT) AS total_new_confirmed,
         CAST(SUM(new_deceased) AS BIGINT) AS total_new_deceased,
         CAST(COALESCE(SUM(new_persons_vaccinated), 0) AS BIGINT) AS total_new_persons_vaccinated
  FROM observations
  WHERE country_name IN {WATCHED}
    AND date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
  GROUP BY country_name, country_code, date
)"""

LATEST_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key, date ORDER BY loaded_at DESC) AS rn
    FROM observations) WHERE rn = 1
)"""

SCAN_OBSERVATIONS_SQL = """
SELECT country_name, country_code, date, new_confirmed, new_deceased, new_persons_vaccinated
FROM observations"""

FILTER_COUNTRIES_DATES_SQL = f"""
SELECT country_name, country_code, date, new_confirmed, new_deceased, new_persons_vaccinated
FROM observations
WHERE country_name IN {WATCHED} AND date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"""

DAILY_SUMS_SQL = f"WITH {DAILY_SUMS_CTE} SELECT * FROM metrics"

COUNTRY_MONTHS_SQL = f"""WITH {DAILY_SUMS_CTE}
SELECT DISTINCT country_name, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month
FROM metrics"""

METRICS_ROLLING_7D_SQL = f"""WITH {DAILY_SUMS_CTE}
SELECT a.country_name, a.country_code, a.date,
       CAST(SUM(b.total_new_confirmed) AS BIGINT) AS confirmed_7d,
       CAST(SUM(b.total_new_deceased) AS BIGINT) AS deceased_7d
FROM metrics a JOIN metrics b
  ON a.country_name = b.country_name AND a.country_code IS NOT DISTINCT FROM b.country_code
 AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.country_name, a.country_code, a.date"""

METRICS_MONTHLY_SQL = f"""WITH {DAILY_SUMS_CTE}
SELECT country_name, country_code, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       COUNT(*) AS days,
       CAST(SUM(total_new_confirmed) AS BIGINT) AS confirmed,
       CAST(SUM(total_new_deceased) AS BIGINT) AS deceased,
       CAST(SUM(total_new_persons_vaccinated) AS BIGINT) AS vaccinated
FROM metrics GROUP BY ALL"""

METRICS_CUMULATIVE_SQL = f"""WITH {DAILY_SUMS_CTE}
SELECT a.country_name, a.country_code, a.date,
       CAST(SUM(COALESCE(b.total_new_confirmed, 0)) AS BIGINT) AS cum_confirmed,
       CAST(SUM(COALESCE(b.total_new_deceased, 0)) AS BIGINT) AS cum_deceased,
       CAST(SUM(COALESCE(b.total_new_persons_vaccinated, 0)) AS BIGINT) AS cum_vaccinated
FROM metrics a JOIN metrics b
  ON a.country_name = b.country_name AND a.country_code IS NOT DISTINCT FROM b.country_code
 AND b.date <= a.date
GROUP BY a.country_name, a.country_code, a.date"""

PER_CAPITA_METRICS_SQL = f"""WITH {DAILY_SUMS_CTE}
SELECT m.country_name, m.country_code, m.date, l.population,
       CASE WHEN l.population <> 0 THEN m.total_new_confirmed * 100000.0 / l.population END
         AS confirmed_per_100k,
       CASE WHEN l.population <> 0 THEN m.total_new_deceased * 100000.0 / l.population END
         AS deceased_per_100k
FROM metrics m LEFT JOIN locations l
  ON l.aggregation_level = 0 AND l.location_key = m.country_code"""

VACCINATION_COVERAGE_SQL = f"""WITH {LATEST_CTE},
national AS (SELECT location_key, date, new_persons_vaccinated FROM latest WHERE aggregation_level = 0),
cum AS (
  SELECT a.location_key, a.date, CAST(SUM(COALESCE(b.new_persons_vaccinated, 0)) AS BIGINT) AS cum_vaccinated
  FROM national a JOIN national b ON a.location_key = b.location_key AND b.date <= a.date
  GROUP BY a.location_key, a.date)
SELECT c.location_key, c.date, c.cum_vaccinated, l.population,
       CASE WHEN l.population <> 0 THEN c.cum_vaccinated / l.population END AS coverage
FROM cum c LEFT JOIN locations l ON l.location_key = c.location_key"""

LEVEL_CONSISTENCY_SQL = f"""WITH {LATEST_CTE}
SELECT country_code, date,
       CAST(SUM(new_confirmed) FILTER (WHERE aggregation_level = 0) AS BIGINT) AS national_confirmed,
       CAST(SUM(new_confirmed) FILTER (WHERE aggregation_level = 1) AS BIGINT) AS regions_confirmed,
       CAST(SUM(new_confirmed) FILTER (WHERE aggregation_level = 0)
          - SUM(new_confirmed) FILTER (WHERE aggregation_level = 1) AS BIGINT) AS difference
FROM latest
WHERE country_code IS NOT NULL
GROUP BY country_code, date
HAVING COUNT(*) FILTER (WHERE aggregation_level = 0) > 0
   AND COUNT(*) FILTER (WHERE aggregation_level = 1) > 0"""

DAILY_METRICS_LATEST_SQL = f"""WITH {LATEST_CTE}
SELECT country_name, country_code, date,
       CAST(SUM(new_confirmed) AS BIGINT) AS total_new_confirmed,
       CAST(SUM(new_deceased) AS BIGINT) AS total_new_deceased,
       CAST(COALESCE(SUM(new_persons_vaccinated), 0) AS BIGINT) AS total_new_persons_vaccinated
FROM latest
WHERE country_name IN {WATCHED} AND date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY country_name, country_code, date"""

NAME_CODE_VARIANTS_SQL = """
SELECT country_code, country_name, COUNT(*) AS rows
FROM observations
WHERE country_code IS NOT NULL AND country_name IS NOT NULL
  AND country_code IN (
    SELECT country_code FROM observations
    WHERE country_code IS NOT NULL AND country_name IS NOT NULL
    GROUP BY country_code HAVING COUNT(DISTINCT country_name) >= 2)
GROUP BY country_code, country_name"""

NEGATIVE_CORRECTIONS_SQL = """
SELECT country_code, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       COUNT(*) AS negative_rows, CAST(SUM(new_confirmed) AS BIGINT) AS negative_sum,
       MIN(new_confirmed) AS min_value
FROM observations WHERE new_confirmed < 0
GROUP BY ALL"""

OBSERVATION_DUPLICATES_SQL = """
WITH versions AS (
  SELECT location_key, date, country_code, country_name, aggregation_level, new_confirmed,
         new_deceased, new_recovered, new_tested, new_persons_vaccinated,
         new_persons_fully_vaccinated, loaded_at, COUNT(*) AS copies
  FROM observations GROUP BY ALL)
SELECT location_key, date, CAST(SUM(copies) AS BIGINT) AS deliveries, COUNT(*) AS versions,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       COUNT(DISTINCT new_confirmed) > 1 AS confirmed_changed
FROM versions GROUP BY location_key, date
HAVING SUM(copies) > 1"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT country_code, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('microsecond', CAST(date AS TIMESTAMP), loaded_at) / 86400e6 > 7) AS late_rows,
       MAX(date_diff('microsecond', CAST(date AS TIMESTAMP), loaded_at) / 86400e6) AS max_lag_days
FROM observations GROUP BY ALL"""

ORPHAN_OBSERVATION_KEYS_SQL = """
SELECT location_key, COUNT(*) AS rows, MIN(date) AS first_date, MAX(date) AS last_date
FROM observations
WHERE location_key NOT IN (SELECT location_key FROM locations WHERE location_key IS NOT NULL)
GROUP BY location_key"""

OBSERVATIONS_QUARANTINE_SQL = """
SELECT *, CASE WHEN country_name IS NULL THEN 'country_name' ELSE 'country_code' END AS reason
FROM observations WHERE country_name IS NULL OR country_code IS NULL"""

# End state of the metrics stream: kept rows lacking a country code are set aside, not summed.
DAILY_SUMS_COMPLETE_SQL = f"WITH {DAILY_SUMS_CTE} SELECT * FROM metrics WHERE country_code IS NOT NULL"

LATE_OBSERVATIONS_SQL = """
SELECT location_key, date, country_name, loaded_at,
       date_diff('microsecond', CAST(date AS TIMESTAMP), loaded_at) / 86400e6 AS lag_days
FROM observations
WHERE date_diff('microsecond', CAST(date AS TIMESTAMP), loaded_at) / 86400e6 > 7"""

DISTINCT_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM observations"

LATEST_OBSERVATIONS_SQL = f"""WITH {LATEST_CTE}
SELECT location_key, date, country_code, country_name, aggregation_level, new_confirmed, new_deceased,
       new_recovered, new_tested, new_persons_vaccinated, new_persons_fully_vaccinated, loaded_at
FROM latest"""

def _lowest_level(measure: str) -> str:
    sums = [f"SUM({measure}) FILTER (WHERE aggregation_level = {level})" for level in (0, 1, 2)]
    return f"COALESCE({', '.join(sums)})"


NATIONAL_FIGURES_SQL = f"""WITH {LATEST_CTE}
SELECT l.country_name, l.country_code, date,
       CAST({_lowest_level('new_confirmed')} AS BIGINT) AS total_new_confirmed,
       CAST({_lowest_level('new_deceased')} AS BIGINT) AS total_new_deceased,
       CAST(COALESCE({_lowest_level('new_persons_vaccinated')}, 0) AS BIGINT) AS total_new_persons_vaccinated
FROM (SELECT location_key, date, new_confirmed, new_deceased, new_persons_vaccinated FROM latest) JOIN locations l USING (location_key)
WHERE l.country_name IN {WATCHED} AND date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY l.country_name, l.country_code, date"""
