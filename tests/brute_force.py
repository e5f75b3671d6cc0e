"""Pure Python reference for verifying Spark file ingestion, which cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom

from tests.support import read_stored_rows

COLUMN_COUNTS = {
    ("borrowers", "sheet"): 5,
    ("loans", "csv"): 9,
    ("payment_schedules", "xlsx"): 4,
    ("loan_payments", "csv"): 4,
}


def parse_decimal(text: str | None) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(r" *-?[0-9]{1,12}(\.[0-9]+)? *", text or "")
        else None
    )


def _date_from_match(match: re.Match | None) -> date | None:
    try:
        return match and date(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


def iso_date(text: str | None, suffix: str = "") -> date | None:
    pattern = rf" *(?P<y>[0-9]{{4}})-(?P<m>[0-9]{{2}})-(?P<d>[0-9]{{2}}){suffix} *"
    return _date_from_match(re.fullmatch(pattern, text or ""))


def us_date(text: str) -> date | None:
    return _date_from_match(
        re.fullmatch(r" *(?P<m>[0-9]{1,2})/(?P<d>[0-9]{1,2})/(?P<y>[0-9]{4}) *", text)
    )


def parse_money(cell: str | Decimal | None) -> Decimal | None:
    number = cell if isinstance(cell, Decimal) else parse_decimal(cell)
    return None if number is None else number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_double(text: str) -> float | None:
    return None if parse_decimal(text) is None else float(text)


def csv_records(content: bytes | None) -> list[list[str]] | None:
    try:
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
        return [record for record in csv.reader(text, strict=True) if record]
    except (AttributeError, UnicodeDecodeError, csv.Error):
        return None


def _read_workbook_records(content: bytes | None) -> list[list] | None:
    """Read the records of the first worksheet, returning numeric cells as decimals."""

    def read_elements(part: str, tag: str):
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        matches = element.getElementsByTagName(tag)
        return "".join(node.data for match in matches for node in match.childNodes)

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None
    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    records = []
    for row in read_elements(
        targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        record = []
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t")
            raw = get_text(cell, "v")
            value = (
                shared_strings[int(raw)]
                if cell_type == "s"
                else get_text(cell, "t") if cell_type else raw
            )
            if value:
                record += [None] * (
                    "ABCDEFG".index(cell.getAttribute("r")[0]) - len(record)
                )
                record.append(value if cell_type else Decimal(value))
        records += [record] if record else []
    return records


@dataclass
class LandedFile:
    file_id: int
    landed_at: datetime
    source_url: str | None
    table: str | None
    file_type: str | None
    content: bytes | None

    def __post_init__(self):
        self.width = COLUMN_COUNTS.get((self.table, self.file_type))
        read_records = (
            _read_workbook_records if self.file_type == "xlsx" else csv_records
        )
        self.records = read_records(self.content)

    @property
    def status(self) -> str:
        if self.width is None:
            return "unknown_type"
        if not self.records:
            return "unreadable"
        return "loaded" if len(self.records[0]) == self.width else "wrong_width"

    def judged(self) -> Iterator[tuple[list, str | None]]:
        """Yield each non-header record of a loaded file with its rejection reason, or None if valid."""
        for cells in self.records[1:] if self.status == "loaded" else []:
            if len(cells) > self.width or (
                len(cells) < self.width and self.file_type != "xlsx"
            ):
                yield cells, "wrong_width"
            elif (
                self.table == "loan_payments"
                and cells[2].strip(" ")
                and not us_date(cells[2])
            ):
                yield cells, "bad_date"
            else:
                yield cells, None

    def rows(self) -> list[tuple]:
        return [self._typed(cells) for cells, reason in self.judged() if reason is None]

    def _typed(self, cells: list) -> tuple:
        if self.table == "borrowers":
            return tuple(cells)
        parent_id, record_id, raw_date, *rest = cells + [None] * (
            self.width - len(cells)
        )
        ids = (parent_id or None, record_id or None)
        if self.table == "loans":
            term, rate, amount, down_payment, frequency, maturity = rest
            numbers = (
                _parse_double(term),
                _parse_double(rate),
                parse_money(amount),
                parse_money(down_payment),
            )
            return (
                *ids,
                iso_date(raw_date),
                *numbers,
                _parse_double(frequency),
                iso_date(maturity),
            )
        if self.table == "loan_payments":
            return (*ids, us_date(raw_date), parse_money(rest[0]))
        if isinstance(raw_date, Decimal):
            return (
                *ids,
                date(1899, 12, 30) + timedelta(days=int(raw_date)),
                parse_money(rest[0]),
            )
        return (*ids, iso_date(raw_date, "( [0-9:]+)?"), parse_money(rest[0]))


def read_landed_files(folder: str) -> list[LandedFile]:
    return [LandedFile(*row) for row in read_stored_rows(folder, "source_files")]


def get_table_rows(files: list[LandedFile], table: str) -> list[tuple]:
    return [row for file in files if file.table == table for row in file.rows()]
