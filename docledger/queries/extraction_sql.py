"""DuckDB SQL for the extraction queries over source files and page text."""

_WORD = r"\pL\pN_"
_SPACE = r"\t-\r\x{85}\pZ"
_ACCEPTED_NAME = r"(\d{4}_\d{2}_DDT_\d{4}_\d{4})(_P\d{3,})?(_P\d{3,})*\.pdf"


def is_accepted_source(source: str) -> str:
    return f"regexp_full_match({source}, '{_ACCEPTED_NAME}')"


def canonical_source(source: str) -> str:
    canonical_name = rf"regexp_replace({source}, '{_ACCEPTED_NAME}', '\1\2.pdf')"
    return f"if({is_accepted_source(source)}, {canonical_name}, NULL)"


def _upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'SS'))"


def _normalize_text(text: str) -> str:
    return f"regexp_replace({_upper(text)}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def best_plates(plates_query: str) -> str:
    """Build SQL returning the fleet's `best_plate` and `score` for each `plate` in `plates_query`.

    Each recursive step removes the longest common substring from a pair of strings, then recurses
    on the left and right remainders.
    """
    return f"""
    WITH RECURSIVE pieces(plate, known, priority, a, b, matched) AS (
        SELECT s.plate, f.plate, f.priority, f.plate, s.plate, 0::BIGINT
        FROM (SELECT DISTINCT plate FROM ({plates_query}) WHERE plate IS NOT NULL) s, fleet f
        UNION ALL
        SELECT plate, known, priority,
               unnest([left(a, i - 1), substr(a, i + n)]),
               unnest([left(b, j - 1), substr(b, j + n)]),
               unnest([n, 0])
        FROM (
            SELECT *, -block[1] AS n, block[2] AS i, strpos(b, substr(a, block[2], -block[1])) AS j
            FROM (
                SELECT *, list_min(flatten([
                    [[-size, start] FOR size IN range(1, length(a) - start + 2)
                        IF contains(b, substr(a, start, size))]
                    FOR start IN range(1, length(a) + 1)])) AS block
                FROM pieces)
            WHERE block IS NOT NULL))
    SELECT plate, known AS best_plate, 2 * sum(matched) / (length(plate) + length(known)) AS score
    FROM pieces
    GROUP BY plate, known, priority
    QUALIFY row_number() OVER (PARTITION BY plate ORDER BY score DESC, priority, known) = 1
    """


_PAGES = "(SELECT DISTINCT source, page, text FROM note_pages)"

HEADERS = rf"""
SELECT source, page,
       if(ok, number, NULL) AS doc_number,
       if(ok, {_upper("found.type")}, NULL) AS doc_type,
       if(ok, day, NULL) AS doc_date
FROM (
    SELECT source, page,
           regexp_extract(
               text,
               'Num\. D\.D\.T\. ([\d.]+)/([{_WORD}]{{2}}) Data D\.D\.T\. (\d\d/\d\d/\d{{4}}) Pag',
               ['number', 'type', 'day']) AS found,
           try_cast(replace(found['number'], '.', '') AS INT) AS number,
           try_strptime(found['day'], '%d/%m/%Y')::DATE AS day,
           number IS NOT NULL AND year(day) >= 1 AS ok
    FROM {_PAGES})
"""

_COMPANY = rf"([{_WORD}{_SPACE}.&''/-]+)\r\n"
_TOWN = rf"([{_WORD}{_SPACE}''-]+) \(?[{_WORD}]{{2}}\)?\r\n"
_RIGHT_ADDRESS = rf"Luogo di consegna\r\n{_COMPANY}[^\n]+\r\n\d{{0,5}} ?{_TOWN}"
_LEFT_ADDRESS = rf"Luogo di partenza: [^\n]+\r\n{_COMPANY}\d{{5}} {_TOWN}"

CONSIGNEES = f"""
SELECT source, page, layout, {_normalize_text("found.company")} AS company, {_normalize_text("found.site")} AS site
FROM (
    SELECT source, page,
           CASE WHEN regexp_matches(text, '{_RIGHT_ADDRESS}') THEN 'right'
                WHEN regexp_matches(text, '{_LEFT_ADDRESS}') THEN 'left' END AS layout,
           CASE layout WHEN 'right' THEN regexp_extract(text, '{_RIGHT_ADDRESS}', ['company', 'site'])
                       WHEN 'left' THEN regexp_extract(text, '{_LEFT_ADDRESS}', ['company', 'site'])
           END AS found
    FROM {_PAGES})
"""

QUANTITIES = rf"""
SELECT source, page,
       try_cast(replace(regexp_extract(
           text, '(Quantità Prezzo\r\n[^\n]+)? (L|KG) ([\d.]+),000[{_SPACE}]', 3), '.', '')
           AS INT) AS quantity
FROM {_PAGES}
"""

PRINTED_PLATES = rf"""
SELECT source, page, nullif({_upper("found")}, '') AS plate
FROM (SELECT *, regexp_extract(text, 'Peso soggetto accisa\r\n([{_WORD}]{{7}})\r\n', 1) AS found
      FROM {_PAGES})
"""

PLATE_MATCHES = f"""
WITH printed AS ({PRINTED_PLATES})
SELECT p.plate AS seen_plate, p.pages, best_plate, score,
       CASE WHEN p.plate IN (SELECT plate FROM fleet) THEN 'exact'
            WHEN score > 0.5 THEN 'snapped' ELSE 'unknown' END AS status,
       if(score > 0.5, best_plate, p.plate) AS plate
FROM (SELECT plate, count(*) AS pages FROM printed WHERE plate IS NOT NULL GROUP BY plate) p
LEFT JOIN ({best_plates("FROM printed")}) USING (plate)
"""

CHECKED_PAGES = f"""
SELECT source, page,
       nullif(h.doc_number, 0) AS doc_number,
       if(length(h.doc_type) <= 2, h.doc_type, NULL) AS doc_type,
       doc_date,
       if(length(c.company) <= 255, c.company, NULL) AS company,
       if(length(c.site) <= 255, c.site, NULL) AS site,
       nullif(q.quantity, 0) AS quantity,
       doc_date AS delivery_date,
       if(length(p.plate) <= 7, p.plate, NULL) AS plate,
       CASE WHEN h.doc_number IS NULL THEN 'PATTERN_NUMERO_DATA'
            WHEN c.layout IS NULL THEN 'PATTERN_SEDE'
            WHEN q.quantity IS NULL THEN 'PATTERN_QUANTITA'
            WHEN p.plate IS NULL THEN 'PATTERN_TARGA'
            WHEN h.doc_number = 0 OR q.quantity = 0 OR length(h.doc_type) > 2
                OR length(p.plate) > 7 OR length(c.company) > 255 OR length(c.site) > 255
                THEN 'QUERY_INSERT_CONSEGNE' END AS error
FROM ({HEADERS}) h
JOIN ({CONSIGNEES}) c USING (source, page)
JOIN ({QUANTITIES}) q USING (source, page)
JOIN ({PRINTED_PLATES}) p USING (source, page)
"""

PARSED_NOTES = f"""
WITH checked AS ({CHECKED_PAGES})
SELECT checked.* REPLACE (if(score > 0.5, best_plate, checked.plate) AS plate)
FROM checked LEFT JOIN ({best_plates("FROM checked")}) best ON best.plate = checked.plate
"""

FILE_CLASSES = f"""
SELECT source,
       {is_accepted_source("source")} AS accepted,
       if(accepted, len(string_split(source, '_P')) - 1, NULL)::INT AS suffixes,
       {canonical_source("source")} AS canonical_name,
       if(accepted, left(source, 21) || '.pdf', NULL) AS batch_name,
       pages
FROM (SELECT source, count(DISTINCT page) AS pages FROM note_pages GROUP BY source)
"""
