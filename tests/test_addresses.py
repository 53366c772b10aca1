"""Test the line-based address parser against reference regular expressions."""

import random
import time
from dataclasses import replace

import regex

from docledger.operators.extraction import extract_consignee
from docledger.presets import DELIVERY_NOTE, AddressLayout
from tests.support import PAGE_SCHEMA, make_df, collect_rows

WORD, SPACE = r"\p{L}\p{N}_", r"\p{White_Space}"
COMPANY_PATTERN = rf"([{WORD}{SPACE}.&'/-]+)\r\n"
TOWN_PATTERN = rf"([{WORD}{SPACE}'-]+) \(?[{WORD}]{{2}}\)?\r\n"
PATTERNS = {
    "right": regex.compile(
        rf"Luogo di consegna\r\n{COMPANY_PATTERN}[^\n]+\r\n[0-9]{{0,5}} ?{TOWN_PATTERN}"
    ),
    "left": regex.compile(
        rf"Luogo di partenza: [^\n]+\r\n{COMPANY_PATTERN}[0-9]{{5}} {TOWN_PATTERN}"
    ),
}
# Synthetic lines covering every line class, plus near misses.
LABELS = ["Luogo di consegna", "x, Luogo di consegna", "Luogo di partenza: Nord"]
LINES = [
    *LABELS,
    *[
        "Luogo di consegna ",
        "Luogo di partenza: ",
        "Luogo di partenza: \r",
        "Luogo di partenza:",
    ],
    *["Rossi", "Weiß & C.", "d'Adda", "\xa0", "", " ", "Via Roma, 12", "é", "𝒜 b"],
    *[
        "43121 Parma (PR)",
        "43121 Parma",
        "43121 ",
        "431210 Forlì FC",
        "Parma PR)",
        "S. Remo (IM)",
    ],
    *[
        "43121 PR",
        "43121  PR",
        " PR",
        "  (PR",
        "PR",
        "1 PR",
        "4312 Como CO",
        "a PR x",
        "a (PRX)",
    ],
]


def by_patterns(text: str) -> tuple:
    for layout, pattern in PATTERNS.items():
        if match := pattern.search(text):
            parts = (
                regex.sub(rf"\A{SPACE}+|{SPACE}+\Z", "", part)
                for part in match.groups()
            )
            return layout, *map(str.upper, parts)
    return None, None, None


def addresses(spark, texts, rules=DELIVERY_NOTE) -> list[tuple]:
    pages_df = make_df(
        spark, PAGE_SCHEMA, [("x", page, text) for page, text in enumerate(texts)]
    )
    rows = collect_rows(
        extract_consignee(pages_df, rules), "page", "layout", "company", "site"
    )
    return [row[1:] for row in rows]


def test_extraction_matches_reference_regexes_on_random_pages(spark):
    rng = random.Random(5)

    def generate_page() -> str:
        lines = [
            rng.choice(LABELS),
            *rng.choices(rng.sample(LINES, 5), k=rng.randint(1, 9)),
        ]
        endings = rng.choices(
            ["\r\n", "\n", "\r", "\r\r\n", ""], [30, 2, 1, 1, 1], k=len(lines)
        )
        return "".join(line + ending for line, ending in zip(lines, endings))

    texts = [generate_page() for _ in range(30_000)]
    expected = list(map(by_patterns, texts))
    assert addresses(spark, texts) == expected
    for layout in PATTERNS:
        matches = [row for row in expected if row[0] == layout]
        assert min(sum("\n" in row[index] for row in matches) for index in (1, 2)) > 50


def test_extraction_runs_in_linear_time_on_pathological_pages(spark):
    boilerplate = "condizioni generali di vendita\r\n" * 60_000
    invalid_suffix = "a, b\r\nc, d\r\nComo CO\r\n"
    texts = [
        f"Luogo di consegna\r\n{boilerplate}{invalid_suffix}",
        "Luogo di consegna\r\n" * 100_000 + invalid_suffix,
        "Luogo di partenza: a\r\n" + "43121 Parma\r\n" * 100_000 + invalid_suffix,
        "Luogo di partenza: " * 100_000 + "\nRossi\r\n43121 Parma PR\r\n",
        f"Luogo di consegna\r\nRossi\r\nVia, 1\r\n{' ' * 2_000_000}x PR\r\n",
    ]
    start = time.monotonic()
    assert addresses(spark, texts) == [(None, None, None)] * 4 + [
        ("right", "ROSSI", "X")
    ]
    # A quadratic search over line pairs takes over an hour on the first page alone.
    assert time.monotonic() - start < 60


def test_supports_custom_address_layout(spark):
    layout = AddressLayout(
        "de", "Lieferung (an)", True, False, r"D-\d+ ", province=r", \w+"
    )
    text = "Lieferung (an)\r\nMüller\r\nD-80331 München, Bayern\r\n"
    rules = replace(DELIVERY_NOTE, addresses=(layout,))
    assert addresses(spark, [text], rules) == [("de", "MÜLLER", "MÜNCHEN")]
