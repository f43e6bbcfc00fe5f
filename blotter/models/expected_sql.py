"""Reference queries for the rows each model must predict and the baseline it must match or beat.

The statements are DuckDB SQL over an archive's tables.
"""

from blotter.plans.expected_sql import BOROUGH, FEED_CTES
from blotter.quality.expected_sql import USABLE_COORDINATES

_CUTOFF = "DATE '2023-07-01'"

TOP_OUTCOME_BY_CRIME = f"""
WITH {FEED_CTES},
cases AS (FROM incidents WHERE crime_id IS NOT NULL),
commonest AS (
    SELECT crime, latest_outcome AS guess FROM cases
    WHERE month < {_CUTOFF} AND latest_outcome <> 'Enquiries ongoing'
    GROUP BY crime, latest_outcome
    QUALIFY row_number() OVER (PARTITION BY crime ORDER BY count(*) DESC, latest_outcome) = 1)
SELECT crime_id, latest_outcome, guess
FROM cases LEFT JOIN commonest ON cases.crime IS NOT DISTINCT FROM commonest.crime
WHERE month >= {_CUTOFF}"""

TOP_BOROUGH_BY_CELL = f"""
WITH points AS (
    SELECT record_id, {BOROUGH} AS borough, floor(longitude * 10) AS x, floor(latitude * 10) AS y,
           lsoa_name IS NOT NULL AND landed_at < {_CUTOFF} AS is_training
    FROM street_feed WHERE {USABLE_COORDINATES}),
commonest AS (
    SELECT x, y, borough AS guess FROM points WHERE is_training GROUP BY x, y, borough
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY count(*) DESC, borough) = 1)
SELECT record_id, borough, guess
FROM points LEFT JOIN commonest USING (x, y) WHERE NOT is_training"""

PRIOR_YEAR_COUNTS = f"""
WITH {FEED_CTES},
asked AS (
    SELECT DISTINCT borough, ({_CUTOFF} + to_months(unnest(range(6))))::DATE AS target
    FROM incidents WHERE month < {_CUTOFF})
SELECT borough, target AS offence_month, count(*) FILTER (offence_month = target) AS actual,
       count(*) FILTER (offence_month = target - INTERVAL 1 YEAR) AS guess
FROM asked JOIN incidents USING (borough) GROUP BY borough, target"""

ZONE_POINTS = f"WITH {FEED_CTES} SELECT longitude, latitude FROM silver WHERE {USABLE_COORDINATES}"

FIRST_DELIVERIES = """
SELECT reported_by, date_trunc('month', month)::DATE AS offence_month,
       date_diff('month', month, landed_at::DATE) AS delay, count(*) AS incidents
FROM (FROM street_feed
      QUALIFY crime_id IS NULL
           OR row_number() OVER (PARTITION BY crime_id ORDER BY landed_at, record_id) = 1)
WHERE month IS NOT NULL GROUP BY ALL"""
