"""Parsing rules for Italian delivery notes (DDT), and constants for the alert log and reports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AddressLayout:
    """Line layout of an address block: `label`, company, optional street, and town.

    The label either ends its line or is followed by more text. The town line starts with the
    `postcode` pattern and ends with `province`. `company` and `town` are regex character classes.
    """

    name: str
    label: str
    label_ends_line: bool
    has_street: bool
    postcode: str
    company: str = r"[\w\s.&'/-]"
    town: str = r"[\w\s'-]"
    province: str = r" \(?\w{2}\)?"


@dataclass(frozen=True)
class PageRules:
    r"""Regex patterns for extracting fields from a page. `\w` and `\s` are Unicode-aware.

    `header` captures the number, type and date; `quantity` and `plate` each capture their value.
    The first layout in `addresses` that matches the page provides the company and town.
    """

    header: str
    addresses: tuple[AddressLayout, ...]
    quantity: str
    plate: str


# The printed layout of a delivery note.
DELIVERY_NOTE = PageRules(
    header=r"Num\. D\.D\.T\. ([\d.]+)/(\w{2}) Data D\.D\.T\. (\d{2}/\d{2}/\d{4}) Pag",
    addresses=(
        AddressLayout(
            "right",
            "Luogo di consegna",
            label_ends_line=True,
            has_street=True,
            postcode=r"\d{0,5} ?",
        ),
        AddressLayout(
            "left",
            "Luogo di partenza: ",
            label_ends_line=False,
            has_street=False,
            postcode=r"\d{5} ",
        ),
    ),
    quantity=r"(?:Quantità Prezzo\r\n[^\n]+)? (?:L|KG) ([\d.]+),000\s",
    plate=r"Peso soggetto accisa\r\n(\w{7})\r\n",
)

# Patterns for a batch file's name without extension, and the suffix of a page split from it.
BATCH_STEM = r"\d{4}_\d{2}_DDT_\d{4}_\d{4}"
PAGE_SUFFIX = r"_P\d{3,}"

# Error codes for discarded pages, as written to the alert log.
HEADER_ERROR = "PATTERN_NUMERO_DATA"
CONSIGNEE_ERROR = "PATTERN_SEDE"
QUANTITY_ERROR = "PATTERN_QUANTITA"
PLATE_ERROR = "PATTERN_TARGA"
LIMIT_ERROR = "QUERY_INSERT_CONSEGNE"
DUPLICATE_ERROR = "QUERY_CHK_DUPLICATE"

# Alert log message kinds, their templates, and the placeholder for missing values.
DISCARD = "DISCARD"
GAP = "GAP"
WARNING = "WARNING"
MESSAGE_TEXTS = {
    DISCARD: (
        "Page {page} of doc {source} discarded for error on {error} "
        "[numero: {doc_number}, genere: {doc_type}, data: {doc_date}]"
    ),
    GAP: "Found gap for doc number {doc_number} of year {year}",
    WARNING: "Had similarity crash for {plate} on page {page} of doc {source}",
}
MISSING_VALUE = "None"

# A misread plate is replaced by a fleet plate whose similarity is strictly above this threshold.
PLATE_THRESHOLD = 0.5

# Sheet names, font and date format of the two report workbooks.
OVERVIEW_SHEET = "consegne"
AMOUNT_SHEET = "cifre"
LITRE_SHEET = "litri"
MANUAL_SHEETS = ("cifre manuale", "litri manuale")
TRIPS_SHEET = "viaggi"
REPORT_FONT = "Arial"
REPORT_DATE_FORMAT = "dd/mm"
