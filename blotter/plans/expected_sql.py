"""Expected results of the silver and gold queries, implemented independently in DuckDB SQL.

Load timestamps are excluded, as is ``source_file`` where it is a location or a bronze data file.
"""

from blotter.sources.expected_sql import (
    DELIVERY_CTES,
    LANDING_CTES,
    STREET_COLUMNS,
    TYPED_FIELDS,
)

HAS_OUTCOME = "last_outcome_category <> 'null'"
BOROUGH = "left(lsoa_name, greatest(length(lsoa_name) - 5, 0))"
REPORT_BOROUGHS = "('Bedford', 'Luton', 'Central Bedfordshire')"
INCIDENT = (
    "crime_id, force_area, location, borough, crime, latest_outcome, offence_date"
)

_CLEANSED = f"""
    crime_id, falls_within AS force_area, substr(location, 11) AS location, {BOROUGH} AS borough,
    crime_type AS crime, last_outcome_category AS latest_outcome,
    strftime(month, '%m-%Y') AS offence_date, file_name AS source_file"""

FEED_CTES = f"""
silver AS (
    SELECT {_CLEANSED}, record_id, landed_at, month, longitude, latitude,
           date_trunc('month', month)::DATE AS offence_month
    FROM street_feed WHERE {HAS_OUTCOME}),
incidents AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY crime_id ORDER BY landed_at DESC, record_id DESC) = 1
         OR crime_id IS NULL)"""

BATCH_CTES = f"""{DELIVERY_CTES},
loaded AS (SELECT {_CLEANSED} FROM delivered_rows WHERE batch = 'initial' AND {HAS_OUTCOME}),
updates AS (SELECT {_CLEANSED} FROM delivered_rows WHERE batch = 'update' AND {HAS_OUTCOME}),
reissue AS (SELECT {_CLEANSED} FROM delivered_rows WHERE batch = 'reissue' AND {HAS_OUTCOME})"""


def _merge_ctes(name: str, target: str, source: str) -> str:
    """Build CTEs defining ``name`` as ``source`` merged into ``target``, with intermediate steps."""
    return f"""
{name}_conflicts AS (
    SELECT crime_id FROM {source} SEMI JOIN {target} USING (crime_id)
    GROUP BY crime_id HAVING count(*) > 1),
{name}_accepted AS (SELECT * FROM {source} WHERE NOT EXISTS (FROM {name}_conflicts)),
{name}_kept AS (SELECT * FROM {target} ANTI JOIN {name}_accepted USING (crime_id)),
{name}_pairs AS (SELECT old, new FROM {target} old JOIN {name}_accepted new USING (crime_id)),
{name}_inserted AS (SELECT * FROM {name}_accepted ANTI JOIN {target} USING (crime_id)),
{name} AS (
    FROM {name}_kept UNION ALL SELECT new.* FROM {name}_pairs UNION ALL FROM {name}_inserted)"""


def _borough_counts_sql(table: str) -> str:
    return f"""
SELECT borough, count(*) AS count FROM {table} WHERE borough IN {REPORT_BOROUGHS} GROUP BY ALL"""


def _outcome_counts_sql(table: str) -> str:
    return f"SELECT crime, latest_outcome, count(*) AS count FROM {table} GROUP BY ALL"


def _ranked_counts_sql(counts_sql: str) -> str:
    return f"""
SELECT * RENAME (count AS number_of_crimes), (rank() OVER (ORDER BY count DESC))::INTEGER AS rank
FROM ({counts_sql})"""


def _union_reports_sql(table: str, **totals: str) -> str:
    totals_sql = "".join(
        f" UNION ALL SELECT '{name}', NULL, NULL, NULL, count(*) FROM {source_table}"
        for name, source_table in totals.items()
    )
    return f"""
SELECT 'borough' AS report, borough, NULL AS crime, NULL AS latest_outcome, count
FROM ({_borough_counts_sql(table)})
UNION ALL SELECT 'outcomes', NULL, * FROM ({_outcome_counts_sql(table)}) {totals_sql}"""


_MERGE_CTES = f"{BATCH_CTES}, {_merge_ctes('merged', 'loaded', 'updates')}"
_TWO_MERGE_CTES = f"{_MERGE_CTES}, {_merge_ctes('remerged', 'merged', 'reissue')}"
_UNCHANGED = " AND ".join(
    f"old.{column} IS NOT DISTINCT FROM new.{column}" for column in INCIDENT.split(", ")
)

# End-to-end jobs

MERGE_JOB_REPORTS = (
    f"WITH {_MERGE_CTES} {_union_reports_sql('merged', silver='merged')}"
)

REISSUE_JOB_REPORTS = (
    f"WITH {_TWO_MERGE_CTES} {_union_reports_sql('remerged', silver='remerged')}"
)

LANDING_JOB_REPORTS = f"""
WITH {LANDING_CTES}, silver AS (SELECT {_CLEANSED} FROM landed_rows WHERE {HAS_OUTCOME})
{_union_reports_sql("silver", bronze="landed_rows", silver="silver")}"""

LANDING_BATCH_COUNTS = f"""
WITH {LANDING_CTES},
waves AS (
    SELECT wave_month, count(DISTINCT file_name) AS new_files, count(line_no) AS new_rows,
           count(*) FILTER ({HAS_OUTCOME}) AS new_silver_rows
    FROM file_waves LEFT JOIN landed_rows USING (file_name) GROUP BY ALL)
SELECT wave_month, new_files, new_rows,
       (sum(new_rows) OVER (ORDER BY wave_month))::BIGINT AS bronze_rows,
       (sum(new_silver_rows) OVER (ORDER BY wave_month))::BIGINT AS silver_rows
FROM waves"""

REPORTS_BY_LANDING_BATCH = f"""
WITH {LANDING_CTES},
waves AS (SELECT DISTINCT wave_month FROM file_waves),
so_far AS (
    SELECT waves.wave_month, {_CLEANSED}, {HAS_OUTCOME} AS in_silver
    FROM landed_rows JOIN file_waves USING (file_name)
    JOIN waves ON file_waves.wave_month <= waves.wave_month)
SELECT wave_month, 'borough' AS report, borough, NULL AS crime, NULL AS latest_outcome,
       count(*) AS count
FROM so_far WHERE in_silver AND borough IN {REPORT_BOROUGHS} GROUP BY ALL
UNION ALL SELECT wave_month, 'outcomes', NULL, crime, latest_outcome, count(*)
FROM so_far WHERE in_silver GROUP BY ALL
UNION ALL SELECT wave_month, 'total', NULL, NULL, NULL, count(source_file)
FROM waves LEFT JOIN so_far USING (wave_month) GROUP BY ALL"""

SYNCED_SILVER = f"""
WITH last_files AS (
    SELECT file_path, delivered_on, [nullif(x, '') FOR x IN [{STREET_COLUMNS}]] AS f
    FROM street_deliveries QUALIFY delivered_on = max(delivered_on) OVER (PARTITION BY file_path)),
typed AS (SELECT {TYPED_FIELDS}, file_path AS file_name, delivered_on FROM last_files)
SELECT * RENAME (source_file AS file_path)
FROM (SELECT {_CLEANSED}, delivered_on AS loaded_on FROM typed WHERE {HAS_OUTCOME})"""

RESTART_STATES = f"""
WITH {_MERGE_CTES},
merged_state AS (
    SELECT count(*) AS silver_rows, count(*) - count(crime_id) AS null_id_rows,
           CASE WHEN EXISTS (FROM merged_conflicts) THEN 1 ELSE 2 END AS silver_writes
    FROM merged)
SELECT 1 AS run, count(*) AS silver_rows, count(*) - count(crime_id) AS null_id_rows,
       1::BIGINT AS silver_writes, NULL::BIGINT AS gold_total
FROM loaded
UNION ALL SELECT 2, *, NULL FROM merged_state
UNION ALL SELECT 3, *, silver_rows FROM merged_state"""

# Silver

LOADED_SILVER = f"WITH {BATCH_CTES} FROM loaded"

UPDATE_AS_SILVER = f"WITH {BATCH_CTES} FROM updates"

MERGED_SILVER = f"WITH {_MERGE_CTES} FROM merged"

MERGED_SILVER_WITH_UPDATE_FLAG = f"""
WITH {_MERGE_CTES}
SELECT *, false AS restamped FROM merged_kept
UNION ALL SELECT new.*, true FROM merged_pairs
UNION ALL SELECT *, true FROM merged_inserted"""

REVISED_SILVER = f"""
WITH {_MERGE_CTES}
SELECT *, false AS restamped FROM merged_kept UNION ALL SELECT new.*, true FROM merged_pairs"""

UNMATCHED_UPDATES = f"WITH {BATCH_CTES} FROM updates ANTI JOIN loaded USING (crime_id)"

SILVER_WITH_NEW_OUTCOMES = f"""
WITH {_MERGE_CTES}
SELECT *, false AS updated FROM merged_kept
UNION ALL
SELECT old.crime_id, old.force_area, old.location, old.borough, old.crime, new.latest_outcome,
       old.offence_date, new.source_file, true
FROM merged_pairs"""

SILVER_AFTER_INSERT_ONLY = f"""
WITH {BATCH_CTES}
SELECT *, false AS inserted FROM loaded
UNION ALL SELECT *, true FROM updates ANTI JOIN loaded USING (crime_id)"""

GUARDED_MERGE_ACTIONS = f"""
WITH {_MERGE_CTES},
judged AS (
    SELECT *, CASE WHEN strptime(new.offence_date, '%m-%Y') < strptime(old.offence_date, '%m-%Y')
                   THEN 'stale' WHEN {_UNCHANGED} THEN 'unchanged' ELSE 'updated' END AS action
    FROM merged_pairs)
SELECT *, 'kept' AS action FROM merged_kept
UNION ALL SELECT *, 'inserted' FROM merged_inserted
UNION ALL SELECT old.*, action FROM judged WHERE action <> 'updated'
UNION ALL SELECT new.*, action FROM judged WHERE action = 'updated'"""

REISSUE_CONFLICTS = f"""
WITH {BATCH_CTES}, stored AS (SELECT crime_id, count(*) AS stored_rows FROM loaded GROUP BY ALL)
SELECT crime_id, stored_rows, count(*) AS batch_rows,
       count(DISTINCT latest_outcome) AS batch_outcomes
FROM reissue JOIN stored USING (crime_id) GROUP BY ALL HAVING count(*) > 1"""

SILVER_AND_QUARANTINE = f"""
WITH {BATCH_CTES},
folded AS (SELECT DISTINCT * FROM reissue SEMI JOIN loaded USING (crime_id)),
judged AS (
    SELECT *, if(count(*) OVER (PARTITION BY crime_id) = 1, 'updated', 'quarantined') AS status
    FROM folded)
FROM judged WHERE status = 'quarantined'
UNION ALL SELECT judged.* FROM loaded JOIN judged USING (crime_id) WHERE status = 'updated'
UNION ALL SELECT *, 'inserted' FROM reissue ANTI JOIN loaded USING (crime_id)
UNION ALL
SELECT *, 'kept' FROM loaded ANTI JOIN (FROM judged WHERE status = 'updated') USING (crime_id)"""

MERGE_CHANGES = f"""
WITH {_MERGE_CTES}, changed AS (FROM merged_pairs WHERE NOT ({_UNCHANGED}))
SELECT 'insert' AS change, * FROM merged_inserted
UNION ALL SELECT 'before', old.* FROM changed
UNION ALL SELECT 'after', new.* FROM changed"""

SILVER_AFTER_REISSUE = f"""
WITH {BATCH_CTES}
FROM loaded WHERE source_file NOT IN (SELECT file_name FROM street_reissue)
UNION ALL FROM reissue"""

REISSUE_ROW_DIFF = f"""
WITH earlier AS ({LOADED_SILVER}), later AS ({SILVER_AFTER_REISSUE})
SELECT *, count(*) AS difference FROM (FROM later EXCEPT ALL FROM earlier) GROUP BY ALL
UNION ALL SELECT *, -count(*) FROM (FROM earlier EXCEPT ALL FROM later) GROUP BY ALL"""

ROLLBACK_STAGES = f"""
WITH {_MERGE_CTES}
SELECT stage, source_file, latest_outcome, count(*) AS count
FROM (SELECT 'loaded' AS stage, * FROM loaded
      UNION ALL SELECT 'merged', * FROM merged
      UNION ALL SELECT 'restored', * FROM loaded)
GROUP BY ALL"""

LATEST_INCIDENTS = (
    f"WITH {FEED_CTES} SELECT record_id, {INCIDENT}, source_file FROM incidents"
)

REBUILT_SILVER = f"WITH {FEED_CTES} SELECT {INCIDENT} FROM silver"

FEED_AS_SILVER = f"WITH {FEED_CTES} SELECT {INCIDENT}, source_file FROM silver"

REPORT_BOROUGH_ROWS = f"{FEED_AS_SILVER} WHERE borough IN {REPORT_BOROUGHS}"

WINTER_EXTRACT = f"""
{REBUILT_SILVER}
WHERE borough IN {REPORT_BOROUGHS} AND month >= DATE '2022-11-01' AND month < DATE '2023-03-01'"""

# Commit histories

MERGE_HISTORY = f"""
WITH {_TWO_MERGE_CTES},
writes AS (
    SELECT 0 AS step, 'CREATE' AS operation, 0::BIGINT AS rows_updated, count(*) AS rows_inserted
    FROM loaded
    UNION ALL
    SELECT 1, 'UPSERT', (SELECT count(*) FROM merged_pairs), (SELECT count(*) FROM merged_inserted)
    WHERE NOT EXISTS (FROM merged_conflicts)
    UNION ALL
    SELECT 2, 'UPSERT', (SELECT count(*) FROM remerged_pairs),
           (SELECT count(*) FROM remerged_inserted)
    WHERE NOT EXISTS (FROM remerged_conflicts))
SELECT row_number() OVER (ORDER BY step) - 1 AS version, operation, rows_updated, rows_inserted,
       (sum(rows_inserted) OVER (ORDER BY step))::BIGINT AS table_rows
FROM writes"""

WRITE_HISTORY = f"""
WITH {BATCH_CTES},
sizes AS (
    SELECT (SELECT count(*) FROM loaded) AS l, (SELECT count(*) FROM updates) AS u,
           (SELECT count(*) FROM reissue) AS r)
SELECT 0::BIGINT AS version, 'CREATE' AS operation, 0::BIGINT AS rows_updated, l AS rows_inserted,
       0::BIGINT AS rows_deleted, l AS table_rows
FROM sizes
UNION ALL SELECT 1, 'APPEND', 0, u, 0, l + u FROM sizes
UNION ALL SELECT 2, 'OVERWRITE', 0, r, l + u, r FROM sizes
UNION ALL SELECT 3, 'RESTORE', 0, 0, 0, l + u FROM sizes"""

CREATION_HISTORY = f"FROM ({WRITE_HISTORY}) WHERE version = 0"

TABLE_SIZES = f"""
WITH {BATCH_CTES} SELECT 'crime_silver' AS table_name, count(*) AS count FROM loaded"""

# Gold

SILVER_SIZE = f"WITH {FEED_CTES} SELECT count(*) AS count FROM silver"

BOROUGH_COUNTS = f"WITH {FEED_CTES} {_borough_counts_sql('silver')}"

OUTCOME_COUNTS = f"WITH {FEED_CTES} {_outcome_counts_sql('silver')}"

BOTH_GOLD_REPORTS = f"WITH {FEED_CTES} {_union_reports_sql('silver')}"

ALL_BOROUGH_COUNTS = (
    f"WITH {FEED_CTES} SELECT borough, count(*) AS count FROM silver GROUP BY ALL"
)

REPORT_BOROUGH_GROUPS = f"""
SELECT borough, crime, count(*) AS count FROM ({REPORT_BOROUGH_ROWS}) GROUP BY ALL"""

RANKED_BOROUGHS = (
    f"WITH {FEED_CTES} {_ranked_counts_sql(_borough_counts_sql('silver'))}"
)

RANKED_OUTCOMES = (
    f"WITH {FEED_CTES} {_ranked_counts_sql(_outcome_counts_sql('silver'))}"
)

INITIAL_RANKED_OUTCOMES = (
    f"WITH {BATCH_CTES} {_ranked_counts_sql(_outcome_counts_sql('loaded'))}"
)

INITIAL_OUTCOME_COUNTS = f"SELECT * EXCLUDE (rank) FROM ({INITIAL_RANKED_OUTCOMES})"

INITIAL_BOROUGH_COUNTS = f"""
WITH {BATCH_CTES} SELECT borough, count AS number_of_crimes FROM ({_borough_counts_sql("loaded")})"""

OUTCOME_COUNT_CHANGES = f"""
WITH {_MERGE_CTES}
SELECT crime, latest_outcome, count(*) FILTER (part = 'before') AS count_before,
       count(*) FILTER (part = 'removed') AS removed, count(*) FILTER (part = 'added') AS added,
       count(*) FILTER (part = 'after') AS count
FROM (SELECT 'before' AS part, * FROM loaded
      UNION ALL SELECT 'removed', old.* FROM merged_pairs
      UNION ALL SELECT 'added', new.* FROM merged_pairs
      UNION ALL SELECT 'added', * FROM merged_inserted
      UNION ALL SELECT 'after', * FROM merged)
GROUP BY ALL"""

# Cleansing steps

ROWS_WITH_OUTCOME = f"FROM street_feed WHERE {HAS_OUTCOME}"

SELECTED_FIELDS = """
SELECT crime_id, falls_within, location, lsoa_name, crime_type, last_outcome_category, month,
       file_name AS source_file
FROM street_feed"""

RENAMED_FIELDS = f"""
FROM ({SELECTED_FIELDS}) AS renamed (
    crime_id, force_area, location, borough, crime, latest_outcome, month, source_file)"""

DATED_ROWS = (
    f"SELECT *, strftime(month, '%m-%Y') AS offence_date FROM ({RENAMED_FIELDS})"
)

ROWS_WITHOUT_MONTH = f"SELECT * EXCLUDE (month) FROM ({DATED_ROWS})"

TRIMMED_ROWS = f"""
SELECT crime_id, force_area, location, borough, crime, latest_outcome, month, source_file
FROM (SELECT {_CLEANSED}, month FROM street_feed)"""

MONTH_LABELS = (
    "SELECT record_id, month, strftime(month, '%m-%Y') AS offence_date FROM street_feed"
)

EXTRACTED_BOROUGHS = (
    f"SELECT record_id, lsoa_name, {BOROUGH} AS borough FROM street_feed"
)

EXTRACTED_STREETS = (
    "SELECT record_id, location, substr(location, 11) AS street FROM street_feed"
)

TRIMMED_LENGTHS = """
SELECT record_id, (length(location) - 10)::INTEGER AS street_length,
       (length(lsoa_name) - 5)::INTEGER AS borough_length
FROM street_feed"""

ARRIVAL_TIMES = "SELECT record_id, landed_at FROM street_feed"
