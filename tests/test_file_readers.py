"""Tests for parsing landed file bytes into records. The corrupt files are synthetic test data."""

from itertools import product

import pytest

from loanlens.sources.delimited import delimited_records
from loanlens.sources.workbook import workbook_records
from tests.brute_force import csv_records
from tests.support import make_df
from tests.workbooks import build_row_xml, workbook, workbook_from_xml


def read_cells(spark, reader, contents: list[bytes | None]) -> list:
    files_df = make_df(spark, enumerate(contents), "file_id long, file_bytes binary")
    cells_by_file = dict(
        files_df.select("file_id", reader(files_df.file_bytes)["cells"]).collect()
    )
    return [cells_by_file[file_id] for file_id in range(len(contents))]


def test_delimited_reader_matches_strict_csv_reader_on_short_inputs(spark):
    texts = [
        bytes(text) for size in range(7) for text in product(b'a,"\r\n', repeat=size)
    ]
    valid_cases = {
        text: records for text in texts if (records := csv_records(text)) is not None
    }
    assert len(valid_cases) > 10_000
    assert read_cells(spark, delimited_records, list(valid_cases)) == list(
        valid_cases.values()
    )


@pytest.mark.parametrize(
    "content, records",
    [
        (b'\xef\xbb\xbf"id",b\r\n1,\\\r\n', [["id", "b"], ["1", "\\"]]),
        (b'a\n\n \n""\n', [["a"], [" "], [""]]),
        (b'"closed" early,b', [["closed early", "b"]]),
        (b'a,b\n1,"cut ""short', None),
        ("é,b".encode("latin-1"), None),
        ("a,b".encode("utf-16"), None),
        (None, None),
    ],
)
def test_delimited_edge_cases(spark, content, records):
    assert read_cells(spark, delimited_records, [content]) == [records]


def test_long_quoted_cell_is_not_truncated(spark):
    cell = 'a "word", and\na line ' * 20_000
    content = ('id,"' + cell.replace('"', '""') + '"\n') * 2
    assert read_cells(spark, delimited_records, [content.encode()]) == [
        [["id", cell]] * 2
    ]


def test_workbook_reader_parses_all_cell_types(spark):
    shared_strings_xml = (
        "<si><t>plain</t></si><si><t/></si>"
        "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>sound</t></rPh></si>"
    )
    rows_xml = (
        '<row><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>2</v></c>'
        '<c r="D1" t="s"><v>1</v></c><c r="E1" s="3"/></row>'
        '<row><c r="A2" s="1"/></row>'
        '<row><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>plain</v></c>'
        '<c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c>'
        '<c t="d"><v>2022-02-10T08:00:00</v></c></row>'
        '<row><c r="AB9"><v>1</v></c></row>'
    )
    (records,) = read_cells(
        spark, workbook_records, [workbook_from_xml(rows_xml, shared_strings_xml)]
    )
    assert records == [
        ["plain", None, "rich"],
        ["2", "plain", "TRUE", "#REF!", "2022-02-10"],
        [None] * 27 + ["1"],
    ]


def test_corrupt_workbook_does_not_affect_other_files(spark):
    valid_file = workbook([["a", 1]])
    corrupt_files = [
        valid_file[:-30],
        valid_file[:200] + bytes(40) + valid_file[240:],
        workbook_from_xml(build_row_xml(["a"])[:-3]),
        workbook_from_xml('<row><c r="A1" t="s"><v>5</v></c></row>'),
        workbook_from_xml('<row><c r="ZZZZZZZ1"><v>5</v></c></row>'),
        b"",
        None,
    ]
    *corrupt_results, valid_result = read_cells(
        spark, workbook_records, [*corrupt_files, valid_file]
    )
    assert corrupt_results == [None] * len(corrupt_files)
    assert valid_result == [["a", "1"]]
