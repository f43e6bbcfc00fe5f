"""Expected results of the file source queries, written independently in DuckDB SQL.

The statements run against an archive's tables. Constants ending in ``_CTES`` are shared CTEs that
are also used by other packages.
"""

STREET_COLUMNS = """crime_id, month, reported_by, falls_within, longitude, latitude, location,
    lsoa_code, lsoa_name, crime_type, last_outcome_category, context"""

_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

# Casts a list f of twelve string fields to the typed street columns.
TYPED_FIELDS = rf"""
    f[1] AS crime_id,
    CASE WHEN regexp_full_match(f[2], '\d{{4}}-\d\d') THEN try_cast(f[2] || '-01' AS DATE)
         WHEN regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d') THEN try_cast(f[2] AS DATE) END AS month,
    f[3] AS reported_by,
    f[4] AS falls_within,
    CASE WHEN regexp_full_match(f[5], {_DECIMAL_PATTERN}) THEN try_cast(f[5] AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(f[6], {_DECIMAL_PATTERN}) THEN try_cast(f[6] AS DOUBLE) END AS latitude,
    f[7] AS location, f[8] AS lsoa_code, f[9] AS lsoa_name, f[10] AS crime_type,
    f[11] AS last_outcome_category, f[12] AS context"""

LANDING_CTES = f"""
filled_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_first,
           [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
    FROM landing_lines
    WHERE replace(line, ' ', '') <> ''),
landed_rows AS (
    SELECT {TYPED_FIELDS}, file_name, line_no, line, f FROM filled_lines WHERE NOT is_first),
file_waves AS (
    SELECT file_name, min(landed_at) AS landed_at,
           date_trunc('month', min(landed_at))::DATE AS wave_month
    FROM landing_lines GROUP BY file_name),
headers AS (
    SELECT file_name,
           [lower(regexp_replace(coalesce(x, ''), '[^A-Za-z0-9]', '', 'g'))
            FOR x IN regexp_extract_all(',' || line, ',((?:"[^"]*"?|[^,"])*)', 1)] AS names
    FROM filled_lines WHERE is_first)"""

DECLARED_NAMES = (
    f"string_split(regexp_replace('{STREET_COLUMNS}', '[^a-z,]', '', 'g'), ',')"
)

DELIVERY_CTES = f"""
delivered_text AS (
    SELECT batch, file_name, [nullif(x, '') FOR x IN [{STREET_COLUMNS}]] AS f
    FROM (SELECT 'initial' AS batch, * FROM street_initial
          UNION ALL SELECT 'update', * FROM street_update
          UNION ALL SELECT 'reissue', * FROM street_reissue)),
delivered_rows AS (SELECT batch, {TYPED_FIELDS}, file_name FROM delivered_text)"""


def _lenient_number_sql(expr: str) -> str:
    return f"""
    CASE WHEN {expr} IN ('NaN', 'Inf', '-Inf', 'Infinity', '-Infinity') THEN {expr}::DOUBLE
         WHEN regexp_full_match({expr}, ' *' || {_DECIMAL_PATTERN} || '[dDfF]? *')
         THEN try_cast(trim({expr}, ' dDfF') AS DOUBLE) END"""


LENIENTLY_TYPED_ROWS = rf"""
WITH {LANDING_CTES},
lenient AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(f[2], ' *\d{{4}}(-\d\d?){{0,2}} *') THEN try_cast(
            array_to_string(string_split(trim(f[2]) || '-1-1', '-')[:3], '-') AS DATE) END AS month,
        {_lenient_number_sql("f[5]")} AS longitude, {_lenient_number_sql("f[6]")} AS latitude)
    FROM landed_rows)
SELECT {STREET_COLUMNS}, file_name AS source_file FROM lenient"""

FIRST_DELIVERY_ROWS = f"""
WITH {DELIVERY_CTES}
SELECT {STREET_COLUMNS}, file_name AS source_file FROM delivered_rows WHERE batch = 'initial'"""

CONVERTED_FIELDS = f"""
WITH {DELIVERY_CTES}
SELECT crime_id, month, longitude, latitude FROM delivered_rows WHERE batch = 'update'"""

ROWS_PER_SOURCE_FILE = """
SELECT file_name AS source_file, count(*) AS count FROM street_update GROUP BY ALL"""

# Omits the path column, which depends on the location of the landing folder.
FILE_INVENTORY = """
SELECT file_name, sum(strlen(line) + 1)::BIGINT AS size_bytes,
       date_trunc('second', max(modified_at)) AS modified_at
FROM landing_lines GROUP BY ALL"""

NUMBERED_FEED = f"""
WITH {LANDING_CTES},
modified AS (
    SELECT file_name, line_no,
           date_trunc('second', max(modified_at) OVER (PARTITION BY file_name)) AS modified_at
    FROM landing_lines),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY modified_at, file_name, line_no) AS record_id
    FROM modified JOIN file_waves USING (file_name))
SELECT record_id, {STREET_COLUMNS}, file_name, landed_at
FROM landed_rows JOIN numbered USING (file_name, line_no)"""

ROWS_BY_HEADER = f"""
WITH {LANDING_CTES},
bound AS (
    SELECT file_name, is_first, list_has_any(names, {DECLARED_NAMES}) AS headed,
           CASE WHEN headed THEN [l.f[list_position(names, name)] FOR name IN {DECLARED_NAMES}]
                ELSE l.f END AS f
    FROM filled_lines l JOIN headers USING (file_name))
SELECT {TYPED_FIELDS}, file_name AS source_file FROM bound WHERE NOT (headed AND is_first)"""
