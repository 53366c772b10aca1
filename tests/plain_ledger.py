"""The ledger as plain Python, one page at a time, to check the distributed run against."""

from collections import Counter
from datetime import date
from functools import cache

import regex

from docledger.schemas import NOTE_FIELDS

WORD, SPACE = r"\p{L}\p{N}_", r"\p{White_Space}"
COMPANY_PATTERN = rf"([{WORD}{SPACE}.&'/-]+)\r\n"
TOWN_PATTERN = rf"([{WORD}{SPACE}'-]+) \(?[{WORD}]{{2}}\)?\r\n"
FILE_NAME_PATTERN = regex.compile(
    r"(?a)(\d{4}_\d\d_DDT_\d{4}_\d{4}(?:_P\d{3,})?)(?:_P\d{3,})*\.pdf"
)


def page_file(source: str) -> str | None:
    match = FILE_NAME_PATTERN.fullmatch(source)
    return match and match[1]


@cache
def matched_characters(a: str, b: str) -> int:
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            if (j := b.find(a[i : i + size])) >= 0:
                rest = matched_characters(a[i + size :], b[j + size :])
                return matched_characters(a[:i], b[:j]) + size + rest
    return 0


def best_plate(seen: str, fleet: list[str]) -> tuple[str, float]:
    scores = [
        2 * matched_characters(known, seen) / (len(known) + len(seen))
        for known in fleet
    ]
    return fleet[scores.index(max(scores))], max(scores)


def parse_int32(digits: str) -> int | None:
    digits = digits.replace(".", "")
    return int(digits) if digits and int(digits) < 2**31 else None


def header(text: str) -> tuple:
    number = rf"([0-9.]+)/([{WORD}]{{2}})"
    day = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"
    found = regex.search(rf"Num\. D\.D\.T\. {number} Data D\.D\.T\. {day} Pag", text)
    if not found or parse_int32(found[1]) is None:
        return None, None, None
    try:
        return (
            parse_int32(found[1]),
            found[2].upper(),
            date(*map(int, found.group(5, 4, 3))),
        )
    except ValueError:
        return None, None, None


def parse(text: str | None) -> tuple[dict, str | None]:
    """A page's fields, with the plate as printed, and its error."""
    text = text or ""
    address = regex.search(
        rf"Luogo di consegna\r\n{COMPANY_PATTERN}.+\r\n[0-9]{{0,5}} ?{TOWN_PATTERN}",
        text,
    )
    address = address or regex.search(
        rf"Luogo di partenza: .+\r\n{COMPANY_PATTERN}[0-9]{{5}} {TOWN_PATTERN}", text
    )
    goods = regex.search(
        rf"(?:Quantità Prezzo\r\n.+)? (?:L|KG) ([0-9.]+),000{SPACE}", text
    )
    plate = regex.search(rf"Peso soggetto accisa\r\n([{WORD}]{{7}})\r\n", text)
    number, doc_type, day = header(text)
    company, site = (
        (part.upper().strip() for part in address.groups()) if address else (None, None)
    )
    quantity = goods and parse_int32(goods[1])
    plate = plate and plate[1].upper()

    codes = {
        "NUMERO_DATA": number,
        "SEDE": company,
        "QUANTITA": quantity,
        "TARGA": plate,
    }
    error = next(
        (f"PATTERN_{code}" for code, value in codes.items() if value is None), None
    )
    values = number or None, doc_type, day, company, site, quantity or None, day, plate
    fields = dict(zip(NOTE_FIELDS, values))
    for field, limit in {
        "doc_type": 2,
        "plate": 7,
        "company": 255,
        "site": 255,
    }.items():
        if len(fields[field] or "") > limit:
            fields[field] = None
    return fields, error or (
        "QUERY_INSERT_CONSEGNE" if None in fields.values() else None
    )


def note_key(row: dict) -> tuple:
    return row["doc_number"], row["doc_type"], row["doc_date"].year


class ReferenceLedger:
    """Deliveries and quarantine in memory."""

    def __init__(
        self, deliveries: list[dict], quarantine: list[dict], fleet: list[str]
    ):
        self.taken = {(row.get("source"), row.get("page")) for row in deliveries}
        self.taken.update(map(note_key, deliveries))
        self.open_rows = [row for row in quarantine if row["is_open"]]
        self.last_id = max((row["id"] for row in quarantine), default=0)
        self.fleet = fleet

    def run(
        self, pages: dict[tuple[str, int], str | None]
    ) -> dict[tuple[str, int], tuple]:
        """Per page that is taken, its outcome and the fields that it offered."""
        preferred = sorted(
            self.open_rows, key=lambda row: (not self._complete(row), row["id"])
        )
        waiting = {page_file(row["source"]): row for row in reversed(preferred)}
        keys = sorted(key for key in pages if page_file(key[0]))
        return {
            key: self._take(key, pages[key], waiting.get(page_file(key[0])))
            for key in keys
        }

    def open_page_files(self) -> Counter:
        return Counter(page_file(row["source"]) for row in self.open_rows)

    @staticmethod
    def _complete(row: dict) -> bool:
        return all(row[field] is not None for field in NOTE_FIELDS)

    def _take(
        self, key: tuple[str, int], text: str | None, row: dict | None
    ) -> tuple[str, dict]:
        fields, error = parse(text)
        if (
            fields["plate"]
            and (best := best_plate(fields["plate"], self.fleet))[1] > 0.5
        ):
            fields["plate"] = best[0]
        if error and not row:
            self.last_id += 1
            source = f"{key[0][:-4]}_P{key[1]:03d}.pdf"
            ids = {"id": self.last_id, "message_id": ("new", self.last_id)}
            self.open_rows.append({**ids, **fields, "source": source})
            return "quarantined", fields
        if error and not self._complete(row):
            return "repair_pending", fields
        if error:
            fields = {field: row[field] for field in NOTE_FIELDS}
        if key in self.taken or note_key(fields) in self.taken:
            return "repair_duplicate" if error else "duplicate", fields
        self.taken.update([key, note_key(fields)])
        if row:
            self.open_rows = [
                r for r in self.open_rows if r["message_id"] != row["message_id"]
            ]
        return "repaired" if error else "recorded", fields
