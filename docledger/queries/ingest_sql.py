"""DuckDB SQL for the ingestion queries."""

from docledger.queries.extraction_sql import (
    HEADERS,
    PARSED_NOTES,
    is_accepted_source,
    canonical_source,
)
from docledger.queries.ledger_sql import (
    IS_COMPLETE,
    CORRECTED_QUARANTINE,
    FIELDS,
    OPEN_GAPS,
    is_same_note,
)
from docledger.schemas import NOTE_FIELDS

_CANDIDATE_FIELDS = ", ".join(
    f"if(from_row, m.{field}, p.{field}) AS {field}" for field in NOTE_FIELDS
)
_IS_ACCEPTED = "outcome IN ('recorded', 'repaired')"


def _build_run_ctes(
    quarantine_query: str = "FROM quarantine", source_filter: str = "true"
) -> str:
    """Build a WITH clause for `parsed` (input pages) and `routed` (outcome and candidate note)."""
    return f"""
    WITH parsed AS (
        FROM ({PARSED_NOTES}) WHERE {is_accepted_source("source")} AND {source_filter}
    ), matches AS (
        SELECT *, {canonical_source("source")} AS page_file, {IS_COMPLETE} AS usable
        FROM ({quarantine_query}) WHERE is_open
        QUALIFY row_number() OVER (PARTITION BY page_file ORDER BY usable DESC, id) = 1
    ), offers AS (
        SELECT p.source, p.page, p.error, m.id AS quarantine_id,
               p.error IS NOT NULL AND m.usable IS TRUE AS from_row, {_CANDIDATE_FIELDS}
        FROM parsed p LEFT JOIN matches m ON m.page_file = {canonical_source("p.source")}
    ), tested AS (
        SELECT *, (error IS NULL OR from_row)
            AND NOT EXISTS (FROM deliveries d WHERE d.source = o.source AND d.page = o.page)
            AND NOT EXISTS (FROM deliveries d WHERE {is_same_note("d", "o")}) AS is_new
        FROM offers o
    ), routed AS (
        SELECT *, CASE
            WHEN is_new AND row_number() OVER (
                PARTITION BY is_new, doc_number, doc_type, year(doc_date) ORDER BY source, page
            ) = 1 THEN if(from_row, 'repaired', 'recorded')
            WHEN error IS NULL THEN 'duplicate'
            WHEN from_row THEN 'repair_duplicate'
            WHEN quarantine_id IS NULL THEN 'quarantined'
            ELSE 'repair_pending' END AS outcome
        FROM tested
    )"""


PAGE_OUTCOMES = f"""{_build_run_ctes()}
SELECT source, page, outcome, quarantine_id, doc_number, doc_type, doc_date FROM routed
"""

FILE_STATS = f"""{_build_run_ctes()}
SELECT source, count(*) AS pages,
       count(*) FILTER (outcome IN ('duplicate', 'repair_duplicate', 'quarantined')) AS discarded,
       count(*) FILTER (outcome = 'recorded') AS recorded,
       count(*) FILTER (outcome = 'repaired') AS repaired,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'repair_duplicate') AS repair_duplicate,
       count(*) FILTER (outcome = 'quarantined') AS quarantined,
       count(*) FILTER (outcome = 'repair_pending') AS repair_pending
FROM routed GROUP BY source
"""

DELIVERIES_AFTER_RUN = f"""{_build_run_ctes()}
SELECT id AS stored_id, {FIELDS}, driver, source, page, recorded_at FROM deliveries
UNION ALL
SELECT NULL, {FIELDS}, NULL, source, page, TIMESTAMP '2025-03-10 06:00:00'
FROM routed WHERE {_IS_ACCEPTED}
"""

QUARANTINE_AFTER_RUN = f"""{_build_run_ctes()}
SELECT id AS stored_id, {FIELDS}, source,
       is_open AND message_id NOT IN (
           SELECT q.message_id FROM routed JOIN quarantine q ON q.id = quarantine_id
           WHERE {_IS_ACCEPTED}) AS is_open
FROM quarantine
UNION ALL
SELECT NULL, {FIELDS}, printf('%s_P%03d.pdf', source[:-5], page), true
FROM routed WHERE outcome = 'quarantined'
"""

NEW_MESSAGES = f"""{_build_run_ctes()}
SELECT source, page, 'DISCARD' AS kind,
       printf('Page %d of doc %s discarded for error on %s [numero: %s, genere: %s, data: %s]',
              page, source, if(outcome = 'quarantined', p.error, 'QUERY_CHK_DUPLICATE'),
              coalesce(p.doc_number::VARCHAR, 'None'), coalesce(p.doc_type, 'None'),
              coalesce(p.doc_date::VARCHAR, 'None')) AS text,
       true AS is_open
FROM parsed p JOIN routed USING (source, page)
WHERE outcome IN ('duplicate', 'repair_duplicate', 'quarantined')
UNION ALL
SELECT source, page, 'WARNING',
       printf('Had similarity crash for %s on page %d of doc %s', plate, page, source), true
FROM parsed ANTI JOIN fleet USING (plate) WHERE plate IS NOT NULL
"""

CLOSED_MESSAGES = f"""{_build_run_ctes()}
SELECT message_id, kind, source, page
FROM (
    SELECT g.id AS message_id, 'GAP' AS kind, r.source, r.page, outcome
    FROM routed r JOIN ({OPEN_GAPS}) g ON g.doc_number = r.doc_number AND g.year = year(r.doc_date)
    UNION ALL
    SELECT m.id, m.kind, r.source, r.page, outcome
    FROM routed r JOIN quarantine q ON q.id = quarantine_id JOIN messages m ON m.id = q.message_id
    WHERE m.is_open AND m.kind = 'DISCARD')
WHERE {_IS_ACCEPTED}
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY source, page) = 1
"""

_STORED_FIELDS = ", ".join(
    f"if({_IS_ACCEPTED}, {field}, NULL) AS {field}" for field in NOTE_FIELDS
)

REPLAYED_PAGES = f"""{_build_run_ctes(CORRECTED_QUARANTINE, "contains(source, '_P')")}
SELECT source, page, outcome, quarantine_id, {_STORED_FIELDS} FROM routed
"""

DUPLICATE_COUNTS = f"""
WITH pages AS (FROM ({HEADERS}) WHERE doc_number IS NOT NULL), hits AS (
    SELECT p.source, p.page, d.id, 'page' AS test
    FROM pages p JOIN deliveries d USING (source, page)
    UNION ALL
    SELECT p.source, p.page, d.id, 'note' FROM pages p JOIN deliveries d ON {is_same_note("d", "p")}
)
SELECT source, page, count(*) FILTER (test = 'page') AS by_page,
       count(*) FILTER (test = 'note') AS by_note,
       count(DISTINCT id) AS matches, min(id) AS first_id
FROM pages LEFT JOIN hits USING (source, page)
GROUP BY source, page
"""

DUPLICATE_CONFLICTS = f"""
FROM (
    SELECT p.source, p.page, d.id AS delivery_id,
           unnest(['doc_date', 'company', 'site', 'quantity', 'plate']) AS column_name,
           unnest([p.doc_date::TEXT, p.company, p.site, p.quantity::TEXT, p.plate]) AS page_value,
           unnest([d.doc_date::TEXT, d.company, d.site, d.quantity::TEXT, d.plate]) AS stored_value
    FROM ({PARSED_NOTES}) p JOIN deliveries d ON {is_same_note("d", "p")}
    WHERE p.error IS NULL)
WHERE page_value <> stored_value
"""
