"""DuckDB SQL equivalents of the store repair, backup and restore queries."""

from docledger.queries import ingest_sql
from docledger.queries.extraction_sql import is_accepted_source
from docledger.queries.gaps_sql import MISSING_NUMBERS, NEW_GAP_ALERTS
from docledger.queries.ledger_sql import OPEN_GAPS, ALREADY_RECORDED_ROWS, is_same_note
from docledger.schemas import NOTE_FIELDS


def over(query: str, **tables: str) -> str:
    """Wrap a query in CTEs that replace the named tables with other relations."""
    ctes = ", ".join(
        f"{name} AS (FROM {relation})" for name, relation in tables.items()
    )
    return f"WITH {ctes} FROM ({query})"


def _format_fields(template: str, separator: str = ", ") -> str:
    return separator.join(map(template.format, NOTE_FIELDS))


CLOSED_ALREADY_RECORDED_ROWS = f"""
WITH stranded AS ({ALREADY_RECORDED_ROWS}), closing AS (
    SELECT id, is_open AS was_open, is_open AND kind = 'DISCARD' AND id NOT IN (
        SELECT message_id FROM quarantine
        WHERE is_open AND id NOT IN (SELECT quarantine_id FROM stranded)) AS closes
    FROM messages
)
SELECT quarantine_id, message_id, delivery_id, false AS is_open,
       was_open AND NOT closes AS message_open, closes IS TRUE AS message_closed
FROM stranded LEFT JOIN closing ON id = message_id
"""

_LATEST_VALUE_TEMPLATE = "coalesce(last(c.{0} ORDER BY corrected_at, correction_id) FILTER (c.{0} IS NOT NULL)"

CORRECTED_DELIVERIES = f"""
WITH asked AS (
    SELECT id, count(DISTINCT correction_id) AS edits,
           {_format_fields(_LATEST_VALUE_TEMPLATE + ", any_value(d.{0})) AS {0}")}
    FROM deliveries d JOIN corrections c USING (source)
    WHERE {is_accepted_source("source")} AND contains(source, '_P')
      AND (c.doc_number <= 0 OR c.quantity <= 0 OR length(c.doc_type) > 2 OR length(c.plate) > 7
           OR length(c.company) > 255 OR length(c.site) > 255) IS NOT TRUE
    GROUP BY id
), judged AS (
    SELECT a.*, CASE
        WHEN NOT ({is_same_note("a", "d")}) AND (
            EXISTS (FROM deliveries o WHERE {is_same_note("a", "o")})
            OR EXISTS (FROM asked o WHERE {is_same_note("a", "o")} AND o.id < a.id)) THEN 'refused'
        WHEN {_format_fields("a.{0} = d.{0}", " AND ")} THEN 'unchanged'
        ELSE 'updated' END AS outcome
    FROM asked a JOIN deliveries d USING (id)
)
SELECT id, edits, outcome, {_format_fields("if(outcome = 'refused', d.{0}, a.{0}) AS {0}")}
FROM judged a JOIN deliveries d USING (id)
"""

# Each recursive step emits all deliveries after one more pass, until a pass changes nothing.
RENUMBERING = f"""
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, id, source, page, year(doc_date)::INT AS year, doc_number FROM deliveries
    UNION ALL
    FROM (
        WITH pages AS (
            SELECT source, year, page, arg_min(doc_number, id)::BIGINT - page AS shift
            FROM passes WHERE source IS NOT NULL AND page IS NOT NULL GROUP BY source, year, page
        ), sides AS (
            SELECT *, list(shift) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS lower,
                      list(shift) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS higher
            FROM pages WINDOW w AS (PARTITION BY source, year ORDER BY page)
        ), suspects AS (
            SELECT id, year, page + CASE
                WHEN lower[1] = lower[2] AND lower[1] = lower[3] THEN lower[1]
                WHEN higher[1] = higher[2] AND higher[1] = higher[3] THEN higher[1] END AS fits
            FROM passes d JOIN sides USING (source, year, page)
            WHERE NOT EXISTS (
                FROM passes o WHERE o.source = d.source AND o.year = d.year
                                AND abs(o.doc_number::BIGINT - d.doc_number) BETWEEN 1 AND 20)
        ), takers AS (
            SELECT min(id) AS id, fits::INT AS fits FROM suspects s
            WHERE fits BETWEEN 1 AND 2147483647
              AND NOT EXISTS (FROM passes o WHERE o.year = s.year AND o.doc_number = s.fits)
            GROUP BY year, s.fits
        )
        SELECT pass + 1, id, source, page, year, coalesce(fits, doc_number)
        FROM passes LEFT JOIN takers USING (id) WHERE EXISTS (FROM takers)
    )
), renumbered AS MATERIALIZED (
    SELECT d.* REPLACE (p.doc_number AS doc_number), d.doc_number AS old_number
    FROM deliveries d JOIN passes p USING (id) WHERE pass = (SELECT max(pass) FROM passes)
)
SELECT 'renumbered' AS change, id AS stored_id, year(doc_date)::INT AS year, doc_number, old_number
FROM renumbered WHERE doc_number != old_number
UNION ALL
SELECT 'alert_closed', id, year, doc_number, NULL
FROM (SELECT id, year, doc_number FROM ({OPEN_GAPS})
      UNION ALL SELECT NULL, year, doc_number FROM ({NEW_GAP_ALERTS}))
SEMI JOIN ({MISSING_NUMBERS}) USING (year, doc_number)
ANTI JOIN ({over(MISSING_NUMBERS, deliveries="renumbered")}) USING (year, doc_number)
"""

MESSAGES_AFTER_RUN = f"""
SELECT id, kind, text, created_at,
       is_open AND id NOT IN (SELECT message_id FROM ({ingest_sql.CLOSED_MESSAGES})) AS is_open
FROM messages
UNION ALL SELECT NULL, kind, text, NULL, is_open FROM ({ingest_sql.NEW_MESSAGES})
"""

RESTORED_TABLES = f"""
WITH given AS (
    SELECT 'deliveries' AS table_name, id, NULL::BOOLEAN AS is_open FROM deliveries
    UNION ALL SELECT 'messages', id, is_open FROM messages
    UNION ALL SELECT 'quarantine', id, is_open FROM quarantine
), after_run AS (
    SELECT 'deliveries', stored_id, NULL FROM ({ingest_sql.DELIVERIES_AFTER_RUN})
    UNION ALL SELECT 'messages', id, is_open FROM ({MESSAGES_AFTER_RUN})
    UNION ALL SELECT 'quarantine', stored_id, is_open FROM ({ingest_sql.QUARANTINE_AFTER_RUN})
)
SELECT backup_date, table_name, count(*) AS total_rows, count(*) AS distinct_ids,
       sum(saved.is_open::INT)::BIGINT AS open_rows,
       count(id) FILTER (saved.is_open IS NOT DISTINCT FROM given.is_open) AS unchanged_rows
FROM (SELECT DATE '2025-03-09' AS backup_date, * FROM given
      UNION ALL SELECT DATE '2025-03-10', * FROM after_run) saved
LEFT JOIN given USING (table_name, id)
GROUP BY ALL
"""
