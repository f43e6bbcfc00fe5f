"""Expected results of the quality checks, as independent DuckDB queries over archive tables."""

from blotter.plans.expected_sql import (
    BATCH_CTES,
    BOROUGH,
    FEED_AS_SILVER,
    FEED_CTES,
    HAS_OUTCOME,
    REPORT_BOROUGHS,
)
from blotter.sources.expected_sql import (
    DECLARED_NAMES,
    DELIVERY_CTES,
    LANDING_CTES,
    STREET_COLUMNS,
)
from blotter.street import STREET_FIELDS

USABLE_COORDINATES = """coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    AND NOT isnan(longitude + latitude) AND NOT (longitude = 0 AND latitude = 0), false)"""

HEADER_STATUS = f"""
WITH {LANDING_CTES},
compared AS (
    SELECT file_name, coalesce(names, []) AS found, {DECLARED_NAMES} AS declared
    FROM file_waves LEFT JOIN headers USING (file_name))
SELECT file_name, len(found)::INTEGER AS field_count,
       (12 - len(list_intersect(found, declared)))::INTEGER AS missing_fields,
       list_min([i FOR i IN range(1, 14) IF found[i] IS DISTINCT FROM declared[i]])::INTEGER
           AS first_mismatch,
       CASE WHEN found = declared THEN 'ok' WHEN missing_fields = 12 THEN 'no_header'
            WHEN missing_fields = 0 AND field_count = 12 THEN 'reordered'
            ELSE 'changed' END AS status
FROM compared"""

DUPLICATE_FILES = f"""
WITH {LANDING_CTES},
contents AS (SELECT file_name, list(line ORDER BY line) AS lines FROM landed_rows GROUP BY ALL)
SELECT file_name,
       first(file_name) OVER (PARTITION BY lines ORDER BY landed_at, file_name) AS original_file,
       len(lines) AS data_lines
FROM contents JOIN file_waves USING (file_name)
QUALIFY file_name <> original_file"""

MALFORMED_LINES = f"""
WITH {LANDING_CTES}
SELECT file_name, line_no, line, len(f)::INTEGER AS field_count,
       CASE WHEN len(f) < 12 THEN 'too_few_fields' WHEN len(f) > 12 THEN 'too_many_fields'
            WHEN f[2] IS NOT NULL AND month IS NULL THEN 'bad_month'
            WHEN f[5] IS NOT NULL AND longitude IS NULL
              OR f[6] IS NOT NULL AND latitude IS NULL THEN 'bad_coordinate' END AS reason
FROM landed_rows WHERE reason IS NOT NULL"""

WELLFORMED_ROWS = f"""
WITH {LANDING_CTES}
SELECT {STREET_COLUMNS} FROM landed_rows ANTI JOIN ({MALFORMED_LINES}) USING (file_name, line_no)"""

INVALID_RECORDS = f"""
SELECT record_id, file_name,
       concat_ws(',',
           CASE WHEN coalesce(crime_id, '') = '' THEN 'missing_id' END,
           CASE WHEN month IS NULL THEN 'missing_month' END,
           CASE WHEN coalesce(lsoa_name, '') = '' THEN 'missing_area' END,
           CASE WHEN NOT {USABLE_COORDINATES} THEN 'bad_coordinates' END,
           CASE WHEN ({HAS_OUTCOME}) IS NOT TRUE THEN 'missing_outcome' END) AS reasons
FROM street_feed WHERE reasons <> ''"""

VALID_RECORDS = f"{FEED_AS_SILVER} ANTI JOIN ({INVALID_RECORDS}) USING (record_id)"

TRIM_ERRORS = f"""
SELECT 'location' AS field, location AS raw_value, substr(location, 11) AS cut_value,
       count(*) AS row_count
FROM street_feed WHERE {HAS_OUTCOME} AND left(location, 11) <> 'On or near ' GROUP BY ALL
UNION ALL
SELECT 'lsoa_name', lsoa_name, {BOROUGH}, count(*)
FROM street_feed
WHERE {HAS_OUTCOME} AND NOT regexp_full_match(right(lsoa_name, 5), ' [0-9][0-9][0-9][A-Z]')
GROUP BY ALL"""


def _field_profile_sql(field: str) -> str:
    max_length = (
        "NULL"
        if field in ("month", "longitude", "latitude")
        else f"max(length({field}))"
    )
    return f"""
SELECT reported_by, '{field}' AS field, count(*) AS row_count,
       count(*) - count({field}) AS null_count, count(DISTINCT {field}) AS distinct_count,
       {max_length}::INTEGER AS max_length
FROM street_feed GROUP BY reported_by"""


COLUMN_PROFILE = " UNION ALL ".join(map(_field_profile_sql, STREET_FIELDS))

DUPLICATE_IDS = f"""
SELECT crime_id, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT row({STREET_COLUMNS})) AS version_count, max(in_file) AS most_in_one_file
FROM (SELECT *, count(*) OVER (PARTITION BY crime_id, file_name) AS in_file FROM street_feed)
WHERE crime_id IS NOT NULL GROUP BY crime_id HAVING count(*) > 1"""

BOROUGH_CONFLICTS = f"""
WITH pairs AS (
    SELECT lsoa_code, {BOROUGH} AS borough, count(*) AS row_count
    FROM street_feed WHERE lsoa_code IS NOT NULL AND lsoa_name IS NOT NULL GROUP BY ALL),
usual AS (
    SELECT lsoa_code, first(borough ORDER BY row_count DESC, borough) AS usual_borough,
           max(row_count) AS usual_rows
    FROM pairs GROUP BY lsoa_code)
FROM pairs JOIN usual USING (lsoa_code) WHERE borough <> usual_borough"""

CORRECTED_BOROUGHS = f"""
WITH areas AS (SELECT lsoa_code, {BOROUGH} AS borough, last_outcome_category FROM street_feed),
usual AS (
    SELECT lsoa_code, borough AS usual FROM areas WHERE borough IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY lsoa_code ORDER BY count(*) DESC, borough) = 1),
moves AS (
    SELECT borough AS old, coalesce(usual, borough) AS new, old IS DISTINCT FROM new AS moved
    FROM areas LEFT JOIN usual USING (lsoa_code) WHERE {HAS_OUTCOME})
SELECT borough, count(*) FILTER (is_old) AS count_before,
       count(*) FILTER (is_old AND moved) AS removed,
       count(*) FILTER (NOT is_old AND moved) AS added, count_before - removed + added AS count
FROM (SELECT old AS borough, moved, true AS is_old FROM moves
      UNION ALL SELECT new, moved, false FROM moves)
GROUP BY borough"""

REVERTED_OUTCOMES = f"""
WITH known AS (FROM street_feed WHERE crime_id IS NOT NULL AND {HAS_OUTCOME}),
originals AS (
    FROM known
    QUALIFY row_number() OVER (PARTITION BY {STREET_COLUMNS} ORDER BY landed_at, record_id) = 1),
won AS (SELECT DISTINCT ON (crime_id) * FROM known ORDER BY landed_at DESC, record_id DESC),
lost AS (SELECT DISTINCT ON (crime_id) * FROM originals ORDER BY landed_at DESC, record_id DESC)
SELECT crime_id, won.last_outcome_category AS latest_outcome, won.file_name AS source_file,
       lost.last_outcome_category AS lost_outcome, lost.file_name AS lost_file
FROM won JOIN lost USING (crime_id) WHERE latest_outcome <> lost_outcome"""

SPELLING_VARIANTS = """
WITH spellings AS (
    SELECT field, value, count(*) AS row_count, lower(trim(value, ' ')) AS plain
    FROM (UNPIVOT street_feed
          ON crime_id, falls_within, lsoa_name, crime_type, last_outcome_category
          INTO NAME field VALUE value)
    GROUP BY ALL),
usual AS (
    SELECT field, plain, first(value ORDER BY row_count DESC, value) AS usual_value,
           max(row_count) AS usual_rows
    FROM spellings GROUP BY ALL)
SELECT * EXCLUDE (plain) FROM spellings JOIN usual USING (field, plain)
WHERE value <> usual_value"""

MISPLACED_POINTS = f"""
WITH areas AS (
    SELECT lsoa_code, (floor(longitude * 10) + 0.5) / 10 AS x,
           (floor(latitude * 10) + 0.5) / 10 AS y
    FROM street_feed WHERE {USABLE_COORDINATES} GROUP BY lsoa_code, x, y
    QUALIFY row_number() OVER (PARTITION BY lsoa_code ORDER BY count(*) DESC, x, y) = 1)
SELECT record_id, lsoa_code, longitude, latitude,
       CASE WHEN abs(latitude - x) <= 0.5 AND abs(longitude - y) <= 0.5 THEN 'swapped'
            WHEN {USABLE_COORDINATES} THEN 'distant' ELSE 'unusable' END AS fault
FROM street_feed JOIN areas USING (lsoa_code)
WHERE longitude + latitude IS NOT NULL AND (abs(longitude - x) > 0.5 OR abs(latitude - y) > 0.5)"""

MERGE_PREVIEW = f"""
WITH {BATCH_CTES},
judged AS (
    SELECT batch, file_name, crime_id, ({HAS_OUTCOME}) IS TRUE AS kept,
           EXISTS (FROM loaded WHERE loaded.crime_id = d.crime_id) AS is_stored,
           count(*) FILTER ({HAS_OUTCOME}) OVER (PARTITION BY batch, crime_id) AS id_rows
    FROM delivered_rows d WHERE batch <> 'initial')
SELECT batch, file_name, count(*) AS raw_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (kept AND crime_id IS NULL) AS null_id_inserts,
       count(*) FILTER (kept AND crime_id IS NOT NULL AND NOT is_stored) AS new_id_inserts,
       count(*) FILTER (kept AND is_stored AND id_rows = 1) AS update_rows,
       count(*) FILTER (kept AND is_stored AND id_rows > 1) AS conflict_rows
FROM judged GROUP BY ALL"""

REISSUE_DIFFERENCES = f"""
WITH {DELIVERY_CTES},
earlier AS (SELECT file_name, f, f[1] AS crime_id FROM delivered_text WHERE batch = 'initial'),
later AS (SELECT file_name, f, f[1] AS crime_id FROM delivered_text WHERE batch = 'reissue'),
findings AS (
    SELECT 'old' AS kind, * FROM earlier
    UNION ALL SELECT 'new', * FROM later
    UNION ALL SELECT 'same', * FROM (FROM earlier INTERSECT ALL FROM later)
    UNION ALL SELECT 'withdrawn', * FROM earlier ANTI JOIN later USING (file_name, crime_id)
    UNION ALL SELECT 'added', * FROM later ANTI JOIN earlier USING (file_name, crime_id))
SELECT file_name, count(*) FILTER (kind = 'old') AS old_rows,
       count(*) FILTER (kind = 'new') AS new_rows, count(*) FILTER (kind = 'same') AS same_rows,
       old_rows - same_rows AS removed_rows, new_rows - same_rows AS added_rows,
       count(DISTINCT crime_id) FILTER (kind = 'withdrawn') AS withdrawn_ids,
       count(DISTINCT crime_id) FILTER (kind = 'added') AS new_ids
FROM findings GROUP BY file_name HAVING new_rows > 0"""

MISSING_MONTHS = """
WITH delivered AS (
    SELECT DISTINCT reported_by, date_trunc('month', month) AS month
    FROM street_feed WHERE reported_by IS NOT NULL AND month IS NOT NULL),
due AS (
    SELECT DISTINCT reported_by,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM delivered))
               AS month
    FROM delivered),
missed AS (
    SELECT *, year(month) * 12 + month(month)
              - row_number() OVER (PARTITION BY reported_by ORDER BY month) AS gap
    FROM (FROM due EXCEPT FROM delivered))
SELECT reported_by, min(month)::DATE AS first_month, max(month)::DATE AS last_month,
       count(*)::INTEGER AS months
FROM missed GROUP BY reported_by, gap"""

ARRIVAL_LAGS = """
WITH first_rows AS (
    FROM street_feed
    QUALIFY crime_id IS NULL
         OR row_number() OVER (PARTITION BY crime_id ORDER BY landed_at, record_id) = 1),
lags AS (
    SELECT reported_by, date_diff('month', month, landed_at::DATE)::INTEGER AS lag_months,
           cume_dist() OVER (PARTITION BY reported_by ORDER BY lag_months) AS cumulative_share
    FROM first_rows WHERE month IS NOT NULL)
SELECT reported_by, lag_months, count(*) AS incidents, cumulative_share FROM lags GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
SELECT file_name, count(*) AS bronze_rows,
       count(*) FILTER (last_outcome_category IS NULL) AS null_outcome_rows,
       count(*) FILTER (last_outcome_category = 'null') AS null_text_rows,
       count(*) FILTER ({HAS_OUTCOME}) AS silver_rows,
       count(*) FILTER ({HAS_OUTCOME} AND {BOROUGH} IN {REPORT_BOROUGHS}) AS report_rows,
       count(*) FILTER ({HAS_OUTCOME} AND lsoa_name IS NULL) AS no_area_rows,
       silver_rows - report_rows - no_area_rows AS other_area_rows
FROM street_feed GROUP BY file_name"""

JOB_RECONCILIATION = f"""
WITH {FEED_CTES}
SELECT borough, latest_outcome, count(*) AS appended_count,
       count(*) FILTER (record_id IN (SELECT record_id FROM incidents)) AS merged_count,
       appended_count - merged_count AS overcount
FROM silver GROUP BY borough, latest_outcome"""
