"""Expected report results, implemented independently in DuckDB SQL over the archive tables.

Queries prefixed with ``EXACT_`` return the exact values used to validate approximate reports.
"""

from blotter.plans.expected_sql import FEED_CTES, REPORT_BOROUGHS
from blotter.quality.expected_sql import USABLE_COORDINATES

ROLLUP_COUNTS = f"""
WITH {FEED_CTES}
SELECT 3 AS level, force_area, borough, crime, count(*) AS count FROM silver GROUP BY ALL
UNION ALL SELECT 2, force_area, borough, NULL, count(*) FROM silver GROUP BY force_area, borough
UNION ALL SELECT 1, force_area, NULL, NULL, count(*) FROM silver GROUP BY force_area
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM silver"""

BOROUGH_CROSSTAB = f"""
WITH {FEED_CTES}
SELECT year(month)::INTEGER AS offence_year, crime,
       count(*) FILTER (borough = 'Bedford') AS bedford,
       count(*) FILTER (borough = 'Luton') AS luton,
       count(*) FILTER (borough = 'Central Bedfordshire') AS central_bedfordshire,
       count(*) FILTER (borough IS NULL OR borough NOT IN {REPORT_BOROUGHS}) AS elsewhere
FROM silver GROUP BY ALL"""

OUTCOME_SHARES = f"""
WITH {FEED_CTES}
SELECT DISTINCT force_area, crime, latest_outcome, count(*) OVER own AS count,
       count(*) OVER own / count(*) OVER (PARTITION BY force_area, crime) AS share,
       count(*) OVER (PARTITION BY crime, latest_outcome) / count(*) OVER (PARTITION BY crime)
           AS overall_share
FROM incidents WINDOW own AS (PARTITION BY force_area, crime, latest_outcome)"""

TOP_STREETS = f"""
WITH {FEED_CTES}
SELECT borough,
       (row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, location))::INTEGER
           AS position,
       location, count(*) AS count
FROM incidents WHERE borough <> '' AND location <> ''
GROUP BY borough, location QUALIFY position <= 10"""

BOROUGH_TREND = f"""
WITH {FEED_CTES},
counts AS (
    SELECT borough, offence_month, count(*) AS count
    FROM incidents WHERE month IS NOT NULL GROUP BY ALL),
lookback AS (
    SELECT now.*, past.count AS past_count,
           date_diff('month', past.offence_month, now.offence_month) AS ago
    FROM counts now JOIN counts past ON now.borough IS NOT DISTINCT FROM past.borough)
SELECT borough, offence_month, count,
       sum(if(ago = 1, past_count, 0))::BIGINT AS previous_month_count,
       sum(if(ago = 12, past_count, 0))::BIGINT AS previous_year_count,
       sum(if(ago BETWEEN 0 AND 11, past_count, 0))::BIGINT AS rolling_year_count
FROM lookback GROUP BY ALL"""

SPIKES = f"""
WITH {FEED_CTES},
counts AS (
    SELECT borough, crime, offence_month, count(*) AS count FROM incidents
    WHERE month IS NOT NULL AND borough IS NOT NULL AND crime IS NOT NULL GROUP BY ALL),
baselines AS (
    SELECT now.*, coalesce(sum(past.count), 0) AS total,
           coalesce(12 * sum(past.count * past.count) - sum(past.count) * sum(past.count), 0)
               AS spread
    FROM counts now LEFT JOIN counts past
      ON now.borough = past.borough AND now.crime = past.crime
     AND date_diff('month', past.offence_month, now.offence_month) BETWEEN 1 AND 12
    GROUP BY ALL)
SELECT borough, crime, offence_month, count, total / 12 AS baseline_mean,
       sqrt(spread) / 12 AS baseline_sd
FROM baselines
WHERE count >= 5 AND 12 * count > total AND (12 * count - total) * (12 * count - total) > 9 * spread
  AND offence_month >= (SELECT min(offence_month) FROM counts) + INTERVAL 12 MONTH"""

_RUN_CTES = f"""{FEED_CTES},
run_starts AS (
    FROM silver WHERE crime_id IS NOT NULL
    QUALIFY latest_outcome IS DISTINCT FROM
            lag(latest_outcome) OVER (PARTITION BY crime_id ORDER BY landed_at, record_id)),
runs AS (
    SELECT *, (row_number() OVER arrival)::INTEGER AS version,
           lead(landed_at) OVER arrival AS valid_to, lead(latest_outcome) OVER arrival AS successor,
           date_diff('day', landed_at::DATE, (lead(landed_at) OVER arrival)::DATE) AS days
    FROM run_starts WINDOW arrival AS (PARTITION BY crime_id ORDER BY landed_at, record_id))"""

OUTCOME_HISTORY = f"""
WITH {_RUN_CTES}
SELECT crime_id, version, latest_outcome AS outcome, landed_at AS valid_from, valid_to, source_file
FROM runs"""

OUTCOME_TRANSITIONS = f"""
WITH {_RUN_CTES}
SELECT latest_outcome AS from_outcome, successor AS to_outcome, count(*) AS moves,
       count(DISTINCT crime_id) AS incidents, sum(days) / count(*) AS mean_days
FROM runs WHERE successor IS NOT NULL GROUP BY ALL"""

EXACT_REVISION_LAGS = f"""
WITH {_RUN_CTES}
SELECT force_area, crime, list(days ORDER BY days) AS waits
FROM runs WHERE version = 1 AND successor IS NOT NULL GROUP BY ALL"""

MONTH_END_OUTCOMES = f"""
WITH {FEED_CTES},
months AS (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS as_of_month FROM silver),
states AS (
    FROM months JOIN silver ON landed_at < as_of_month + INTERVAL 1 MONTH
    QUALIFY crime_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY as_of_month, crime_id ORDER BY landed_at DESC, record_id DESC))
SELECT as_of_month, crime, latest_outcome, count(*) AS count FROM states GROUP BY ALL"""

_CELL_CTES = f"""{FEED_CTES},
placed AS (
    SELECT floor(longitude * 100)::INTEGER AS cell_x, floor(latitude * 100)::INTEGER AS cell_y,
           crime
    FROM incidents WHERE {USABLE_COORDINATES}),
cells AS (SELECT cell_x, cell_y, count(*) AS count FROM placed GROUP BY ALL)"""

DENSITY_GRID = f"""
WITH {_CELL_CTES},
commonest AS (
    SELECT cell_x, cell_y, crime, count(*) AS crime_count FROM placed WHERE crime IS NOT NULL
    GROUP BY cell_x, cell_y, crime
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, crime) = 1)
SELECT cell_x, cell_y, count, crime AS top_crime, coalesce(crime_count, 0) AS top_crime_count
FROM cells LEFT JOIN commonest USING (cell_x, cell_y)"""

HOTSPOTS = f"""
WITH RECURSIVE {_CELL_CTES},
dense AS (FROM cells QUALIFY count * count(*) OVER () >= 2 * sum(count) OVER ()),
reachable AS (
    SELECT cell_x, cell_y, count, cell_x AS x, cell_y AS y, count AS reached FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.count, d.cell_x, d.cell_y, d.count
    FROM reachable r JOIN dense d ON abs(d.cell_x - r.x) <= 1 AND abs(d.cell_y - r.y) <= 1)
SELECT cell_x, cell_y, count, min(x) AS region_x, first(y ORDER BY x, y) AS region_y,
       count(*) AS region_cells, sum(reached)::BIGINT AS region_incidents
FROM reachable GROUP BY ALL"""

EXACT_DISTINCT_INCIDENTS = f"""
WITH {FEED_CTES},
periods AS (
    SELECT borough, crime_id,
           unnest([strftime(month, '%Y-%m'), strftime(month, '%Y'), 'all']) AS period
    FROM silver WHERE crime_id IS NOT NULL AND month IS NOT NULL)
SELECT borough, period, count(*) AS row_count, count(DISTINCT crime_id) AS incidents
FROM periods GROUP BY ALL"""

EXACT_LOCATION_COUNTS = f"""
WITH {FEED_CTES}
SELECT borough, location, count(*) AS count
FROM silver WHERE borough <> '' AND location <> '' GROUP BY ALL"""

NEAR_REPEAT_RATES = f"""
WITH {FEED_CTES},
placed AS (
    SELECT record_id, borough, crime, offence_month, longitude, latitude FROM incidents
    WHERE month IS NOT NULL AND crime IS NOT NULL AND {USABLE_COORDINATES}),
compared AS (
    SELECT a.record_id, a.borough, a.crime,
           bool_or(a.longitude = b.longitude AND a.latitude = b.latitude) AS same_point,
           bool_or(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
                   <= pow(sin(200 / 6371000 / 2), 2)) AS near
    FROM placed a LEFT JOIN placed b
      ON a.crime = b.crime AND a.offence_month = b.offence_month + INTERVAL 1 MONTH
    GROUP BY ALL)
SELECT borough, crime, count(*) AS incidents, count(*) FILTER (near) AS near_repeats,
       count(*) FILTER (same_point) AS same_point_repeats, near_repeats / count(*) AS rate
FROM compared GROUP BY borough, crime"""
