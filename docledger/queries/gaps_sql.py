"""DuckDB SQL for the document sequence queries, using full number series and per-year windows."""

from docledger.queries.ledger_sql import DISCARD_MESSAGES, OPEN_DISCARDS, OPEN_GAPS

_NUMBERS = """(
    SELECT year(doc_date)::INT AS year, doc_number, count(*) AS copies, min(doc_date) AS doc_date,
           max(month(doc_date)) AS last_month, first(source ORDER BY id) AS source
    FROM deliveries GROUP BY 1, 2)"""

MISSING_NUMBERS = f"""
SELECT year, doc_number,
       (max(last_month) OVER (PARTITION BY year ORDER BY doc_number))::INT AS month,
       d.doc_number IS NOT NULL AS discarded
FROM (SELECT year, unnest(generate_series(min(doc_number), max(doc_number)))::INT AS doc_number
      FROM {_NUMBERS} GROUP BY year) series
LEFT JOIN {_NUMBERS} USING (year, doc_number)
LEFT JOIN (SELECT DISTINCT year(doc_date) AS year, doc_number FROM ({OPEN_DISCARDS})) d
    USING (year, doc_number)
QUALIFY copies IS NULL
"""

GAP_BOUNDS = f"""
SELECT year, doc_number + 1 AS first_missing, lead(doc_number) OVER numbering - 1 AS last_missing,
       last_missing::BIGINT - doc_number AS missing,
       source AS source_before, lead(source) OVER numbering AS source_after
FROM {_NUMBERS}
WINDOW numbering AS (PARTITION BY year ORDER BY doc_number)
QUALIFY missing > 0
"""

MISSING_RANGES = f"""
SELECT h.year, first_missing, last_missing, missing, count(*) FILTER (g.discarded) AS discarded,
       source_before, source_after
FROM ({MISSING_NUMBERS}) g
ASOF JOIN ({GAP_BOUNDS}) h ON g.year = h.year AND g.doc_number >= h.first_missing
GROUP BY ALL
"""

NUMBER_COVERAGE = f"""
SELECT year, min(doc_number) AS first_number, max(doc_number) AS last_number,
       sum(copies)::BIGINT AS deliveries, count(*) AS present,
       last_number::BIGINT - first_number + 1 - present AS missing,
       count(*) FILTER (copies > 1) AS repeated
FROM {_NUMBERS} GROUP BY year
"""

OUT_OF_SEQUENCE = f"""
SELECT year, doc_number, doc_date,
       lag(doc_date) OVER numbering AS date_before, lead(doc_date) OVER numbering AS date_after,
       CASE WHEN date_before - doc_date > 7 AND date_after - doc_date > 7 THEN 'early'
            WHEN doc_date - date_before > 7 AND doc_date - date_after > 7 THEN 'late'
       END AS direction
FROM {_NUMBERS}
WINDOW numbering AS (PARTITION BY year ORDER BY doc_number)
QUALIFY direction IS NOT NULL
"""

NEW_GAP_ALERTS = f"""
SELECT year, doc_number, 'GAP' AS kind,
       printf('Found gap for doc number %d of year %d', doc_number, year) AS text, true AS is_open
FROM ({MISSING_NUMBERS}) ANTI JOIN ({OPEN_GAPS}) USING (year, doc_number)
WHERE NOT discarded
"""

FILLED_GAPS = f"""
SELECT g.id AS message_id, g.doc_number, g.year, d.id AS delivery_id, d.recorded_at
FROM ({OPEN_GAPS}) g JOIN deliveries d ON d.doc_number = g.doc_number AND year(d.doc_date) = g.year
QUALIFY row_number() OVER (PARTITION BY g.id ORDER BY d.recorded_at, d.id) = 1
"""

GAPS_BY_MONTH = f"""
SELECT year, month, count(*) AS missing, count(*) FILTER (discarded) AS discarded,
       count(*) FILTER (has_alert) AS alerted,
       count(*) FILTER (NOT discarded AND NOT has_alert) AS unexplained
FROM (SELECT *, EXISTS (FROM ({OPEN_GAPS}) a WHERE a.year = g.year AND a.doc_number = g.doc_number)
                    AS has_alert
      FROM ({MISSING_NUMBERS}) g)
WHERE year BETWEEN 2019 AND 2023
GROUP BY year, month
"""

HEADERLESS_SUGGESTIONS = f"""
WITH pages AS (
    SELECT source, page, doc_number, year(doc_date)::INT AS year FROM deliveries
    WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, page ORDER BY id) = 1
), guesses AS (
    SELECT m.id AS message_id, m.source, m.page,
           lo.year = hi.year AND hi.doc_number - lo.doc_number = hi.page - lo.page AS in_step,
           if(in_step, lo.doc_number + m.page - lo.page, NULL) AS suggested_number,
           if(in_step, lo.year, NULL) AS year
    FROM ({OPEN_DISCARDS}) m
    ASOF LEFT JOIN pages lo ON lo.source = m.source AND m.page > lo.page
    ASOF LEFT JOIN pages hi ON hi.source = m.source AND m.page < hi.page
    WHERE m.doc_number IS NULL AND m.source IS NOT NULL AND m.page IS NOT NULL
)
SELECT g.* EXCLUDE (in_step), if(in_step, n.copies IS NULL, NULL) AS is_missing
FROM guesses g LEFT JOIN {_NUMBERS} n ON n.year = g.year AND n.doc_number = g.suggested_number
"""

MISREAD_NUMBERS = f"""
WITH notes AS (
    SELECT id, source, page, doc_number, year(doc_date)::INT AS year,
           count(*) OVER (PARTITION BY source, year, doc_number::BIGINT - page) AS in_step,
           row_number() OVER (PARTITION BY source, year, page ORDER BY id) AS copy
    FROM deliveries WHERE source IS NOT NULL AND page IS NOT NULL
), strays AS (
    SELECT n.id, n.source, n.page, n.doc_number, n.year,
           (v.doc_number::BIGINT + n.page - v.page)::INT AS suggested_number
    FROM notes n JOIN notes v USING (source, year)
    WHERE n.in_step = 1 AND v.copy = 1 AND abs(v.page - n.page) BETWEEN 1 AND 3
    GROUP BY 1, 2, 3, 4, 5, 6
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (
        PARTITION BY n.id ORDER BY count(*) DESC, min(abs(v.page - n.page)), suggested_number
    ) = 1 AND abs(suggested_number - n.doc_number) > 20
)
SELECT s.*, n.copies IS NULL AS is_missing
FROM strays s LEFT JOIN {_NUMBERS} n ON n.year = s.year AND n.doc_number = s.suggested_number
"""

PAGE_RECONCILIATION = f"""
SELECT source, max(page) AS last_page, count(*) FILTER (recorded) AS recorded_pages,
       count(*) FILTER (NOT recorded) AS discarded_pages, max(page) - count(*) AS unaccounted_pages,
       (min(place) FILTER (place < page))::INT AS first_unaccounted
FROM (
    SELECT source, page, bool_or(recorded) AS recorded,
           row_number() OVER (PARTITION BY source ORDER BY page) AS place
    FROM (SELECT source, page, true AS recorded FROM deliveries
          UNION ALL SELECT source, page, false FROM ({DISCARD_MESSAGES}))
    WHERE source IS NOT NULL AND page >= 1
    GROUP BY source, page)
GROUP BY source
"""
