"""Expected results of the streaming jobs, written independently as batch queries in DuckDB SQL.

The two silver streams produce the same rows as their batch counterparts in ``blotter.plans``.
"""

from blotter.plans.expected_sql import FEED_CTES, HAS_OUTCOME, REPORT_BOROUGHS
from blotter.sources.expected_sql import LANDING_CTES, STREET_COLUMNS

LANDED_BRONZE = f"WITH {LANDING_CTES} SELECT {STREET_COLUMNS} FROM landed_rows"

LANDED_ROW_COUNT = f"WITH {LANDING_CTES} SELECT count(*) AS count FROM landed_rows"

LANDED_ROWS_PER_FORCE = f"""
WITH {LANDING_CTES} SELECT reported_by, count(*) AS count FROM landed_rows GROUP BY ALL"""

LANDED_ROWS_PER_FILE = f"""
WITH {LANDING_CTES}
SELECT file_name AS source_file, count(*) AS count FROM landed_rows GROUP BY ALL"""

FILE_BATCH_IDS = f"""
WITH {LANDING_CTES}
SELECT file_name, dense_rank() OVER (ORDER BY wave_month) - 1 AS batch_id FROM file_waves"""

FEED_AS_BRONZE = f"SELECT {STREET_COLUMNS} FROM street_feed"

DEDUPLICATED_FEED = f"""
SELECT DISTINCT {STREET_COLUMNS} FROM street_feed WHERE crime_id IS NOT NULL
UNION ALL {FEED_AS_BRONZE} WHERE crime_id IS NULL"""

BOROUGH_MONTH_COUNTS = f"""
WITH {FEED_CTES}
SELECT borough, offence_month, count(*) AS count, max(landed_at) AS last_landed_at
FROM silver WHERE borough IN {REPORT_BOROUGHS} GROUP BY ALL"""

CURRENT_OUTCOME_COUNTS = f"""
WITH {FEED_CTES} SELECT crime, latest_outcome, count(*) AS count FROM incidents GROUP BY ALL"""

ARRIVAL_WINDOWS = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 7 DAY, landed_at, TIMESTAMP '1970-01-01')
              - to_days(unnest([0, 7, 14, 21])) AS window_start
    FROM street_feed)
SELECT window_start, window_start + INTERVAL 28 DAY AS window_end, reported_by,
       count(*) AS row_count, count(*) FILTER (crime_id IS NULL) AS no_id_rows,
       count(*) FILTER (({HAS_OUTCOME}) IS NOT TRUE) AS no_outcome_rows,
       count(*) FILTER (date_diff('month', month, landed_at::DATE) >= 2) AS late_rows
FROM windowed GROUP BY ALL"""

STALE_OPEN_CASES = f"""
WITH {FEED_CTES},
cases AS (
    SELECT *,
           date_diff('day', landed_at::DATE, max(landed_at::DATE) OVER ())::INTEGER AS silent_days
    FROM incidents WHERE crime_id IS NOT NULL)
SELECT crime_id, force_area, crime, landed_at AS last_landed_at, silent_days
FROM cases WHERE latest_outcome = 'Enquiries ongoing' AND silent_days >= 90"""
