"""Load the sample tables as Python objects, independently of the library under test."""

import re
import zlib

import pyarrow.parquet as pq

from tests.plain_ledger import ReferenceLedger, page_file


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_reference_ledger(data_dir: str) -> ReferenceLedger:
    fleet = sorted(
        table(data_dir, "fleet"), key=lambda row: (row["priority"], row["plate"])
    )
    plates = [row["plate"] for row in fleet]
    return ReferenceLedger(
        table(data_dir, "deliveries"), table(data_dir, "quarantine"), plates
    )


def reference_page_texts(content: bytes | None) -> list[str]:
    """Decode PDF pages independently by scanning for objects, ignoring offsets and stream lengths."""
    if not content or not content.startswith(b"%PDF-") or b"%%EOF" not in content[-10:]:
        return []
    objects = dict(re.findall(rb"(?s)\n(\d+) 0 obj\n(.*?)\nendobj", content))

    def extract_pages(body: bytes) -> list[str]:
        if kids := re.search(rb"/Kids \[(.*?)\]", body):
            return [
                text
                for kid in kids[1].split()[::3]
                for text in extract_pages(objects[kid])
            ]
        header, data = objects[re.search(rb"/Contents (\d+)", body)[1]].split(
            b"stream\n", 1
        )
        data = zlib.decompressobj().decompress(data) if b"Flate" in header else data
        lines = (
            re.sub(rb"\\([()])|(\\.)", rb"\1\2", x)
            for x in re.findall(rb"\((.*)\) Tj", data)
        )
        unescaped_lines = (
            line.decode("unicode_escape").encode("latin-1") for line in lines
        )
        return ["".join(line.decode("cp1252") + "\r\n" for line in unescaped_lines)]

    return extract_pages(objects[re.search(rb"/Catalog /Pages (\d+)", content)[1]])


def load_decoded_files(data_dir: str) -> list[dict]:
    rows = table(data_dir, "inbox_files")
    return [row | {"texts": reference_page_texts(row["content"])} for row in rows]


def load_pending_files(data_dir: str) -> list[dict]:
    """Return the inbox files eligible for ingestion: non-empty and with a valid file name."""
    return [
        file
        for file in load_decoded_files(data_dir)
        if file["content"] and page_file(file["path"])
    ]


def index_page_texts(files: list[dict]) -> dict:
    return {
        (f["path"], n): text
        for f in files
        for n, text in enumerate(f["texts"], start=1)
    }
