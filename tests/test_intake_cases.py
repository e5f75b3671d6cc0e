"""Hand-computed edge cases for ingestion and existing tables. All test data is synthetic."""

import io
import json
import tracemalloc
import zipfile
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlens.functions.clock import utc_date
from loanlens.jobs import ingest, rates, reports, schedules
from loanlens.plans import feed, fx_quality, fx_quotes, rescheduling
from loanlens.queries import AS_OF, fx
from loanlens.schemas import FX_RESPONSES, RATES
from loanlens.sinks.tables import LayoutError, PartitionedTable
from loanlens.sources import workbook as workbooks
from loanlens.sources.landing import landed_feed, read_landed_files, landed_responses
from loanlens.sources.tables import TableReader, table_path
from loanlens.streaming import files, payments
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_df,
    write_landing_files,
    write_landing_table,
    make_fx_response,
    collect_rows,
    read_stored_rows,
    write_tables,
)
from tests.workbooks import workbook

PAYMENT_CSV = b"a,b,c,d\nL1,P1,2/15/2022,100\n"
RATE_HISTORY = [
    (at(f"2022-0{month}-05"), "USD", 400.0, 0.0025, "NGN") for month in (4, 5, 5, 6)
]
RATE_HISTORY += [(None, "USD", 1.0, 1.0, None)]


def read_target_rows(spark, target, table_name: str, *columns: str) -> list[tuple]:
    return collect_rows(
        spark.read.parquet(table_path(target, table_name)).selectExpr(*columns)
    )


def test_sixteen_digit_amount_preserves_precision(spark, tmp_path):
    large_amount = 9_234_567_890_123_456
    content = workbook(
        [["a"] * 4, ["L1", "S1", 44602, large_amount], ["L1", "S2", 44603, 1]]
    )
    loan_csv = b"a,b,c,d,e,f,g,h,i\nB1,L1,,,,,,,\n"
    landing = write_landing_files(
        tmp_path / "in", {"payment_schedules/a.xlsx": content, "loans/a.csv": loan_csv}
    )
    book = write_tables(
        tmp_path / "book", {"payment_schedules": [("L1", "S0", None, 5)]}
    )

    report_df = reports.report_from_files(
        spark, landing, tmp_path / "a", tmp_path / "csv", AS_OF
    )
    summary_df = files.stream_file_ingest(spark, landing, tmp_path / "b")
    schedules_df = schedules.replace_loan_schedules(
        spark, book, landing, tmp_path / "c"
    )
    restructurings_df = rescheduling.schedule_restructurings(
        TableReader(spark, book).schedules, read_landed_files(spark, landing)
    )
    assert report_df.first().total_amount_expected == large_amount + 1
    assert (
        summary_df.where("table_name = 'payment_schedules'").first().total_amount
        == large_amount + 1
    )
    assert_same_rows(
        schedules_df.select("expected_payment_amount"), [(large_amount,), (1,)]
    )
    assert dict(schedules_df.dtypes)["expected_payment_amount"] == "decimal(20,4)"
    assert restructurings_df.first().total_after == large_amount + 1


@pytest.mark.parametrize("load", [ingest.ingest_loan_book, files.stream_file_ingest])
def test_quarantines_hidden_and_empty_files_but_ignores_markers(spark, tmp_path, load):
    names = [
        "ok.csv",
        "_june.csv",
        ".may.csv",
        "_old/a.csv",
        "_SUCCESS",
        "b.csv._COPYING_",
    ]
    input_files = {f"loan_payments/{name}": PAYMENT_CSV for name in names} | {
        "loans/empty.csv": b""
    }
    landing = write_landing_files(tmp_path / "_landing", input_files)
    for _ in range(2):
        summary_df = load(spark, landing, tmp_path / "book")
    assert sum(row.files_loaded for row in summary_df.collect()) == 1
    file_name_expr = "split_part(source_url, '/', -1)"
    assert_same_rows(
        read_target_rows(
            spark, tmp_path / "book", "rejected_files", file_name_expr, "status"
        ),
        [(name, "hidden_name") for name in ("_june.csv", ".may.csv", "a.csv")]
        + [("empty.csv", "unreadable")],
    )
    with pytest.raises(ingest.RejectedInputError):
        ingest.ingest_loan_book(spark, landing, tmp_path / "strict", strict=True)


def test_stream_resumes_from_batch_load(spark, tmp_path):
    initial_files = {
        "loan_payments/a.csv": PAYMENT_CSV,
        "loans/scan.pdf": b"%PDF",
        "loans/empty.csv": b"",
    }
    landing = write_landing_files(tmp_path / "landing", initial_files)
    book = tmp_path / "book"
    ingest.ingest_loan_book(spark, landing, book)
    write_landing_files(
        tmp_path / "landing", {"loan_payments/b.csv": PAYMENT_CSV.replace(b"P1", b"P2")}
    )
    files.stream_file_ingest(spark, landing, book)
    assert_same_rows(
        TableReader(spark, book).payments.select("payment_id"), [("P1",), ("P2",)]
    )
    assert_same_rows(
        read_target_rows(spark, book, "rejected_files", "file_type"),
        [("pdf",), ("csv",)],
    )


def test_unused_sheet_is_validated_with_bounded_memory():
    def make_workbook_with_unused_sheet(closing_tag: bytes) -> bytes:
        buffer = io.BytesIO(workbook([["a", 1]]))
        with zipfile.ZipFile(buffer, "a", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(
                "xl/huge.xml", b"<s>" + b"<row><v>1</v></row>" * 1_000_000 + closing_tag
            )
        return buffer.getvalue()

    valid = make_workbook_with_unused_sheet(b"</s>")
    truncated = make_workbook_with_unused_sheet(b"")
    tracemalloc.start()
    records = [workbooks._try_read_records(content) for content in (valid, truncated)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert records == [[(["a", "1"], [False, True])], None] and peak_bytes < 2_000_000


def test_malformed_feed_lines_are_quarantined_without_failing_stream(spark, tmp_path):
    record = {
        "feed_id": 1,
        "received_at": "2022-06-02T01:00:00",
        "loan_id": "L",
        "payment_id": "P",
    }
    malformed_lines = [
        json.dumps(record | {"feed_id": 2})[:-4],
        '{"loan_id": "L", "payment_id": "Q"}',
        "[]",
    ]
    lines = "\n".join([*malformed_lines, "", json.dumps(record)])
    landing = write_landing_files(tmp_path / "feed", {"1.json": lines.encode()})
    payments_df = payments.stream_payment_upsert(spark, landing, tmp_path)
    assert collect_rows(payments_df.select("payment_id", "feed_id")) == [("P", 1)]
    assert_same_rows(
        read_target_rows(
            spark,
            tmp_path,
            "current_payments_rejected",
            "reject_reason",
            "unreadable_line",
        ),
        [("unreadable", line) for line in malformed_lines],
    )


def test_hidden_feed_file_is_rejected_by_name(spark, tmp_path):
    record = {
        "feed_id": 1,
        "received_at": "2022-06-02T01:00:00",
        "loan_id": "L",
        "payment_id": "P",
    }
    line = json.dumps(record).encode()
    landing = write_landing_files(
        tmp_path, {"may.json": line, "_june.json": line, "_SUCCESS": b"", "0.json": b""}
    )
    feed_df = landed_feed(spark, landing)
    assert collect_rows(feed.accepted_records(feed_df).select("payment_id")) == [("P",)]
    assert collect_rows(
        feed.rejected_records(feed_df).select("reject_reason", "unreadable_line")
    ) == [("unreadable", f"hidden file file:{tmp_path}/_june.json")]


@pytest.mark.parametrize("source", [landed_feed, landed_responses])
def test_stream_warns_about_unreadable_files(spark, tmp_path, caplog, source):
    source(
        spark,
        write_landing_files(tmp_path, {"may.json": b"{}", "_june.json": b"{}"}),
        streaming=True,
    )
    assert "can't read 1 landed files" in caplog.text and "_june.json" in caplog.text


@pytest.mark.parametrize("layout", ["file", None, "rate_date", "currency_to"])
def test_rates_refresh_preserves_unaffected_days(spark, tmp_path, stop_at, layout):
    path = table_path(tmp_path, "rates")
    history_df = make_df(spark, RATE_HISTORY, RATES)
    if layout == "file":
        pq.write_table(make_arrow_table(RATE_HISTORY, RATES), path)
    else:
        history_df.withColumn("rate_date", utc_date("rate_timestamp")).write.parquet(
            path, None, layout
        )
    response = make_fx_response(1, "2022-06-05 23:00", NGN=500)
    landing = write_landing_table(tmp_path / "landing", "fx_responses", [response])
    with stop_at(PartitionedTable, "overwrite"):
        rates.refresh_rates(spark, landing, tmp_path)
    expected = [
        *RATE_HISTORY[:3],
        RATE_HISTORY[4],
        (response[1], "USD", 500.0, 0.002, "NGN"),
    ]
    assert_same_rows(
        rates.refresh_rates(spark, landing, tmp_path).drop("rate_date"), expected
    )
    assert_same_rows(TableReader(spark, tmp_path).rates, expected)


def test_rates_table_with_extra_columns_is_not_modified(spark, tmp_path):
    path = table_path(tmp_path, "rates")
    make_df(spark, RATE_HISTORY, RATES).selectExpr(
        "*", "'desk' AS entered_by"
    ).write.parquet(path)
    with pytest.raises(LayoutError, match="entered_by"):
        rates.delete_rates_of_day(spark, tmp_path, date(2022, 5, 5))
    assert read_target_rows(spark, tmp_path, "rates", "entered_by") == [
        ("desk",)
    ] * len(RATE_HISTORY)


def test_payload_allows_duplicate_keys_but_rejects_trailing_content(spark):
    quote = '{"currency": "NGN", "units_per_usd": 1, "units_per_usd": 4}'
    valid_payload = f'{{"note": 1, "note": 2, "to": [{quote}]}}'
    payloads = [
        valid_payload,
        *(valid_payload + suffix for suffix in (',"end"] junk', "]", ",1", "{}")),
    ]
    responses_df = make_df(
        spark, [(n, AS_OF, payload) for n, payload in enumerate(payloads)], FX_RESPONSES
    )
    assert collect_rows(fx_quotes.fx_snapshot(responses_df)) == [
        (0, AS_OF, "USD", 4.0, None, "NGN")
    ]
    assert_same_rows(
        fx_quality.fx_response_audit(responses_df).select("status"),
        [("incomplete",)] + [("unreadable",)] * 4,
    )


def test_refresh_supports_custom_fields_and_currencies_and_reports_mismatches(
    spark, tmp_path, caplog
):
    payload = (
        '{"to": [{"mid rate": 16, "iso`": "ZAR", "inv": 0.0625}, {"iso`": "NGN"}]}'
    )
    landing = write_landing_table(
        tmp_path / "landing", "fx_responses", [(7, AS_OF, payload)]
    )
    assert rates.refresh_rates(spark, landing, tmp_path).count() == 0
    assert "1 of the responses" in caplog.text
    with pytest.raises(rates.FailedPollError, match="Response 7: wrong_fields"):
        rates.refresh_rates(spark, landing, tmp_path, strict=True)
    fields = ["iso`", "inv", "mid rate"]
    history_df = rates.refresh_rates(
        spark, landing, tmp_path, ["ZAR"], fields, strict=True
    )
    assert collect_rows(history_df) == [
        (AS_OF, "USD", 16.0, 0.0625, "ZAR", AS_OF.date())
    ]


def test_polls_are_parsed_by_field_order(spark, tmp_path):
    expected_by_payload = {
        '{"to": [{"z": "x", "m": 0.5, "a": 2, "z": "GHS"}, 7, {"a": "3", "z": "KES", "q": 1}]}': [
            (None, "GHS", 0.5, 2.0),
            (None, "KES", None, None),
        ],
        '{"to": 1, "to": [{"c": "ZAR", "b": null, "a": [1]}]}': [
            (None, None, None, None)
        ],
        '{"to": [{"rate": 2, "inverse": 0.5, "code": "GHS"}]}': [
            ("wrong_fields", *[None] * 3)
        ],
        '{"to": [{"code": "GHS", "rate": 2}]}': [("wrong_fields", None, None, None)],
        '{"to": ["{\\"a\\": \\"GHS\\", \\"b\\": 1, \\"c\\": 1}"]}': [
            ("wrong_fields", *[None] * 3)
        ],
        '{"to": []}': [("wrong_fields", None, None, None)],
        '{"to": "[]"}': [("no_quote_list", None, None, None)],
        None: [("no_quote_list", None, None, None)],
    }
    responses = [
        (response_id, AS_OF, payload)
        for response_id, payload in enumerate(expected_by_payload)
    ]
    landing = write_landing_table(tmp_path / "all", "fx_responses", responses * 2)
    assert_same_rows(
        rates.take_in_polls(spark, landing, tmp_path),
        [
            (response_id, AS_OF, *row)
            for response_id, rows in enumerate(expected_by_payload.values())
            for row in rows
        ],
    )
    failing_landing = write_landing_table(
        tmp_path / "failing", "fx_responses", responses[1:3]
    )
    with pytest.raises(rates.FailedPollError):
        rates.take_in_polls(spark, failing_landing, tmp_path, strict=True)
    assert len(read_target_rows(spark, tmp_path, "poll_quotes", "*")) == 3
    assert read_target_rows(spark, tmp_path, "failed_polls", "payload") == [
        (responses[2][2],)
    ]
    named_fields_df = rates.take_in_polls(
        spark, failing_landing, tmp_path, ["GHS"], ["code", "inverse", "rate"]
    )
    assert (2, AS_OF, None, "GHS", 0.5, 2.0) in collect_rows(named_fields_df)


def test_poll_parsing_matches_python_json_parser(spark, folder):
    def parse_payload(payload: str | None) -> list[tuple]:
        try:
            (*quotes,) = raw_quotes = json.loads(payload)["to"]
        except (TypeError, KeyError, ValueError):
            raw_quotes = None
        if not isinstance(raw_quotes, list):
            return [("no_quote_list", None, None, None)]
        first_quote = quotes[0] if quotes and isinstance(quotes[0], dict) else {}
        if len(first_quote) != 3 or not isinstance(
            first_quote[next(iter(first_quote))], str
        ):
            return [("wrong_fields", None, None, None)]
        values = (
            map(quote.get, first_quote) for quote in quotes if isinstance(quote, dict)
        )
        return [
            (
                None,
                currency,
                *(
                    float(rate) if type(rate) in (int, float) else None
                    for rate in rate_pair
                ),
            )
            for currency, *rate_pair in values
            if currency in fx_quotes.CURRENCIES
        ] or [(None,) * 4]

    polls = set(read_stored_rows(folder, "fx_responses"))
    expected = [(*poll[:2], *row) for poll in polls for row in parse_payload(poll[2])]
    assert_same_rows(fx.fx_provider_intake(spark, folder), expected)


def test_history_audit_detects_swapped_rates_and_non_usd_bases(spark):
    days = [at("2022-06-01") + timedelta(days=offset) for offset in range(8)]
    rows = [(day, "USD", 400.0, 0.0025, "NGN") for day in days]
    rows[0] = (days[0], "USD", 0.0025, 400.0, "NGN")
    rows[3] = (days[3], "EUR", 400.0, 0.0025, "NGN")
    rows[5] = (days[5], "USD", 800.0, 0.00125, "NGN")
    audit_df = fx_quality.fx_history_audit(
        make_df(spark, rows, RATES), days[-1].date(), ["NGN"]
    )
    assert_same_rows(
        audit_df.select("rate_date", "swapped_quotes", "other_bases"),
        [(date(2022, 6, 1), 1, 0), (date(2022, 6, 4), 0, 1)],
    )


def test_report_export_cleans_up_checkpoints(spark, odd_folder, tmp_path):
    reports.export_loan_report(spark, odd_folder, tmp_path, AS_OF)
    assert list(Path(spark.conf.get("spark.checkpoint.dir")).glob("**/rdd-*")) == []
