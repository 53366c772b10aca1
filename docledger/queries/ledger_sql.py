"""DuckDB SQL for the queries on the alert log, quarantine and stored tables."""

from docledger.queries.extraction_sql import best_plates, canonical_source
from docledger.schemas import NOTE_FIELDS

FIELDS = ", ".join(NOTE_FIELDS)
IS_COMPLETE = " AND ".join(f"{field} IS NOT NULL" for field in NOTE_FIELDS)


def is_same_note(left_alias: str, right_alias: str) -> str:
    return (
        f"{left_alias}.doc_number = {right_alias}.doc_number AND {left_alias}.doc_type = {right_alias}.doc_type "
        f"AND year({left_alias}.doc_date) = year({right_alias}.doc_date)"
    )


def _parse_int(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d+'), try_cast({text} AS INT), NULL)"


DISCARD_MESSAGES = rf"""
SELECT id, is_open,
       {_parse_int("f.number")} AS doc_number,
       nullif(f.type, 'None') AS doc_type,
       if(regexp_full_match(f.day, '\d{{4}}-\d\d-\d\d') AND f.day >= '0001',
          try_cast(f.day AS DATE), NULL) AS doc_date,
       f.error AS error, f.source AS source, {_parse_int("f.page")} AS page
FROM (
    SELECT id, is_open, if(found.whole = '', NULL, found) AS f
    FROM (
        SELECT id, is_open, regexp_extract(
            text,
            '(?s)^(Page (.*?) of doc (.*?) discarded for error on (.*?) '
                || '\[numero: (.*?), genere: (.*?), data: (.*?)\])$',
            ['whole', 'page', 'source', 'error', 'number', 'type', 'day']) AS found
        FROM messages WHERE kind = 'DISCARD'))
"""

GAP_MESSAGES = f"""
SELECT id, is_open, created_at, {_parse_int("f.number")} AS doc_number, {_parse_int("f.year")} AS year
FROM (
    SELECT *, regexp_extract(
        text, '(?s)^Found gap for doc number (.*?) of year (.*)$', ['number', 'year']) AS f
    FROM messages WHERE kind = 'GAP')
"""

OPEN_DISCARDS = f"SELECT * EXCLUDE (is_open) FROM ({DISCARD_MESSAGES}) WHERE is_open"

OPEN_GAPS = f"SELECT id, doc_number, year FROM ({GAP_MESSAGES}) WHERE is_open"

MERGED_FLAGS = """
SELECT m.id, m.kind, m.is_open AS was_open, coalesce(e.is_open, m.is_open) AS is_open, e.changed_at,
       count(DISTINCT e.event_id) OVER (PARTITION BY m.id) AS events
FROM messages m LEFT JOIN status_events e ON e.message_id = m.id
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY e.changed_at DESC, e.event_id DESC) = 1
"""

ALERT_BACKLOG = f"""
SELECT m.kind, date_trunc('month', created_at)::DATE AS month_start,
       count(*) AS raised, count(*) FILTER (f.is_open) AS still_open,
       (sum(still_open) OVER (PARTITION BY m.kind ORDER BY month_start))::BIGINT AS backlog
FROM messages m JOIN ({MERGED_FLAGS}) f USING (id)
GROUP BY m.kind, month_start
"""

SYNCED_QUARANTINE = f"""
SELECT q.id, q.message_id, q.is_open AS was_open, coalesce(m.is_open, q.is_open) AS is_open,
       CASE WHEN m.is_open > q.is_open THEN 'reopened'
            WHEN m.is_open < q.is_open THEN 'closed' ELSE 'none' END AS change
FROM quarantine q LEFT JOIN ({MERGED_FLAGS}) m ON m.id = q.message_id AND m.kind = 'DISCARD'
"""

_LATEST_VALUES = ", ".join(
    f"coalesce(last(c.{field} ORDER BY corrected_at, correction_id) "
    f"FILTER (c.{field} IS NOT NULL), any_value(q.{field})) AS {field}"
    for field in NOTE_FIELDS
)

CORRECTED_QUARANTINE = f"""
SELECT *, {IS_COMPLETE} AS complete
FROM (
    SELECT q.id, q.source, q.is_open, {_LATEST_VALUES}, count(DISTINCT correction_id) AS edits
    FROM quarantine q
    LEFT JOIN (
        FROM corrections
        WHERE (doc_number <= 0 OR quantity <= 0 OR length(doc_type) > 2 OR length(plate) > 7
               OR length(company) > 255 OR length(site) > 255) IS NOT TRUE
    ) c ON c.source = q.source AND q.is_open
    GROUP BY q.id, q.source, q.is_open)
"""

_MISSING_FIELDS = ", ".join(
    f"if({field} IS NULL, '{field}', NULL)" for field in NOTE_FIELDS
)

REPAIR_WORKLIST = f"""
SELECT coalesce({canonical_source("source")}, source) AS page_file,
       id AS quarantine_id,
       count(*) OVER (PARTITION BY page_file) AS open_rows,
       concat_ws(',', {_MISSING_FIELDS}) AS missing_fields,
       CASE WHEN missing_fields <> '' THEN 'incomplete'
            WHEN EXISTS (FROM deliveries d WHERE {is_same_note("d", "q")}) THEN 'duplicate'
            ELSE 'ready' END AS status
FROM quarantine q WHERE is_open
QUALIFY row_number() OVER (PARTITION BY page_file ORDER BY missing_fields <> '', id) = 1
"""

ALREADY_RECORDED_ROWS = f"""
SELECT quarantine_id, message_id, bool_or(is_file) AS by_file, bool_or(NOT is_file) AS by_note,
       min(id) AS delivery_id
FROM (
    SELECT q.id AS quarantine_id, q.message_id, q.is_open, d.id, true AS is_file
    FROM quarantine q JOIN deliveries d ON {canonical_source("q.source")} = {canonical_source("d.source")}
    UNION ALL
    SELECT q.id, q.message_id, q.is_open, d.id, false
    FROM quarantine q JOIN deliveries d ON {is_same_note("d", "q")})
WHERE is_open
GROUP BY ALL
"""

_AS_TEXT = ", ".join(f"{field}::VARCHAR AS {field}" for field in NOTE_FIELDS)

CONSTRAINT_VIOLATIONS = f"""
SELECT DISTINCT table_name, row_id, column_name,
       CASE WHEN value IS NULL THEN if(table_name = 'quarantine', 'not_null', NULL)
            WHEN column_name IN ('doc_number', 'quantity') AND try_cast(value AS INT) <= 0
                THEN 'positive'
            WHEN length(value) > MAP {{'doc_type': 2, 'plate': 7, 'company': 255, 'site': 255}}
                [column_name] THEN 'max_length' END AS rule
FROM (SELECT 'quarantine' AS table_name, id AS row_id, {_AS_TEXT} FROM quarantine WHERE is_open
      UNION ALL
      SELECT 'corrections', correction_id, {_AS_TEXT} FROM corrections)
UNPIVOT INCLUDE NULLS (value FOR column_name IN ({FIELDS}))
WHERE rule IS NOT NULL
"""

KEY_VIOLATIONS = """
SELECT table_name, problem, key_value, count(*) AS row_count
FROM (
    SELECT 'deliveries', 'repeated_id', id::VARCHAR FROM deliveries
    UNION ALL SELECT 'messages', 'repeated_id', id::VARCHAR FROM messages
    UNION ALL SELECT 'quarantine', 'repeated_id', id::VARCHAR FROM quarantine
    UNION ALL SELECT 'corrections', 'repeated_id', correction_id::VARCHAR FROM corrections
    UNION ALL SELECT 'status_events', 'repeated_id', event_id::VARCHAR FROM status_events
    UNION ALL SELECT 'quarantine', 'unknown_message', message_id::VARCHAR FROM quarantine
              WHERE message_id NOT IN (SELECT id FROM messages)
    UNION ALL SELECT 'status_events', 'unknown_message', message_id::VARCHAR FROM status_events
              WHERE message_id NOT IN (SELECT id FROM messages)
    UNION ALL SELECT 'corrections', 'unknown_source', source FROM corrections
              WHERE source NOT IN (SELECT source FROM quarantine)
) AS found(table_name, problem, key_value)
GROUP BY ALL
HAVING problem <> 'repeated_id' OR count(*) > 1
"""

REDUNDANT_DELIVERIES = """
SELECT id, doc_number, doc_type, year(doc_date)::INT AS year, first(id) OVER note AS kept_id,
       content = first(content) OVER note AS same_content
FROM (SELECT *, (doc_date, company, site, quantity, delivery_date, plate) AS content
      FROM deliveries)
WINDOW note AS (PARTITION BY doc_number, doc_type, year(doc_date)
                ORDER BY recorded_at, source NULLS LAST, page NULLS LAST, id)
QUALIFY id <> kept_id
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM deliveries a JOIN deliveries b USING (source, page)
    WHERE a.id <> b.id
    UNION
    SELECT a.id, b.id FROM deliveries a JOIN deliveries b ON {is_same_note("a", "b")}
    WHERE a.id <> b.id
), reached(id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT id, cluster_id, count(*) OVER cluster AS cluster_size,
       count(DISTINCT (doc_number, doc_type, year(doc_date))) OVER cluster AS notes
FROM (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) JOIN deliveries USING (id)
WINDOW cluster AS (PARTITION BY cluster_id)
"""

PLATE_REPAIRS = f"""
WITH strays AS (FROM deliveries ANTI JOIN fleet USING (plate))
SELECT id, plate AS old_plate, if(score > 0.5, best_plate, plate) AS new_plate, score,
       (score > 0.5) IS TRUE AS changed
FROM strays LEFT JOIN ({best_plates("FROM strays")}) USING (plate)
"""

UNKNOWN_PLATES = """
SELECT plate, coalesce(trips, 0) AS trips, coalesce(total, 0)::BIGINT AS total_quantity,
       first_trip, last_trip, coalesce(warnings, 0) AS open_warnings
FROM (SELECT plate, count(*) AS trips, sum(quantity) AS total,
             min(delivery_date) AS first_trip, max(delivery_date) AS last_trip
      FROM deliveries GROUP BY plate)
FULL JOIN (SELECT split_part(substr(text, 26), ' on page ', 1) AS plate, count(*) AS warnings
           FROM messages
           WHERE kind = 'WARNING' AND is_open AND text LIKE 'Had similarity crash for % on page %'
           GROUP BY ALL) USING (plate)
WHERE plate NOT IN (SELECT plate FROM fleet)
"""

ALL_DELIVERIES = "SELECT * FROM deliveries"
