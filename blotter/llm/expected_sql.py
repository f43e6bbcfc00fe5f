"""Reference DuckDB SQL for the fully specified parts of the corpus query results."""

import string

_WORD = r"[^\x20\x09-\x0D]+"
_A_TO_Z = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

URL_RULE_VERDICTS = f"""
    WITH rules(verdict, domain, prefix) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
               ('allow', 'www.example.com', '/en/'),
               ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ), located AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_A_TO_Z}) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path,
           arg_max(domain || prefix, length(domain || prefix)) AS rule,
           coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
    FROM located
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL
"""

BASE_QUALITY_COUNTS = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS content,
               regexp_extract_all(content, '{_WORD}') AS words,
               [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '{_WORD}')]
                   AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
        ) AS three
        FROM split, unnest(words) WITH ORDINALITY AS placed(word, place)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE len(three) = 3
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
        GROUP BY ALL
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(content, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""

TEXTS_WITHOUT_COMMON_LINES = rf"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
    ), lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
    ), keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_A_TO_Z}
        ) AS normal
        FROM lines
    ), judged AS (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY normal) AS holders,
               normal <> '' AND holders >= 10 AS dropped
        FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged
    GROUP BY doc_id
"""

LICENSE_PHRASES = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), {_A_TO_Z}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
    ), found AS (
        SELECT doc_id, place, CASE
            WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
            ELSE CASE concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward)
                WHEN 'general public license' THEN 'gpl' WHEN 'all rights reserved' THEN 'reserved'
            END
        END AS label
        FROM placed
        WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY label IS NOT NULL
    )
    SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN found USING (doc_id)
    GROUP BY ALL
"""

# Water-filling allocation: sources reach their caps in order of size / weight. Capping each prefix
# of that order gives a candidate water level, and the final level is the maximum of these.
SOURCE_TARGETS = f"""
    WITH sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{_WORD}')) AS size
        FROM documents
    ), sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
        FROM sized
        GROUP BY source
    ), levels AS (
        SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
               / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
        FROM sources
        WINDOW filling AS (ORDER BY source_size / weight, source)
    )
    SELECT doc_id, size, source_size,
           least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
