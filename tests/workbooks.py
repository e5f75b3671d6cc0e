"""Build small XLSX workbooks for tests."""

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{elements_xml}</Relationships>'


def workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first worksheet, stored as ``sheet2.xml``, contains ``rows_xml``."""

    def build_worksheet_xml(sheet_data: str) -> str:
        return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Plan" sheetId="7" r:id="rId2"/>'
            '<sheet name="Notes" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet_xml(
            '<row><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_worksheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_name, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(part_name), part_xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_row_xml(cells: Sequence[str | float | None], row_number: int = 1) -> str:
    """Build row XML, writing text as inline strings and numbers as numeric cells, skipping None."""

    def build_cell_xml(column: str, value: str | float) -> str:
        if isinstance(value, str):
            return f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return f'<c r="{column}{row_number}"><v>{value}</v></c>'

    cell_elements = [
        build_cell_xml(column, value)
        for column, value in zip("ABCDEFG", cells)
        if value is not None
    ]
    return f'<row r="{row_number}">{"".join(cell_elements)}</row>'


def workbook(rows: Sequence[Sequence[str | float | None]]) -> bytes:
    return workbook_from_xml(
        "".join(
            build_row_xml(row, row_number) for row_number, row in enumerate(rows, 1)
        )
    )
