"""Tests for document and price file parsing. Inputs are synthetic, many deliberately malformed."""

from ratewake.operators import documents, price_files
from tests.compare import collect_rows
from tests.tables import make_calendar_payload, fetch, create_df, make_price_file

HEADER = "timestamp,open,high,low,close"
TIME = "2024-01-05 13:00:00"


def payloads(spark, texts):
    return create_df(
        spark, "calendar_payloads", [fetch(n, text) for n, text in enumerate(texts)]
    )


def test_decode_documents_returns_days_or_null_if_malformed(spark):
    expected_day_counts = {
        "{}": 0,
        '{"days": [{}, {"events": []}]}': 2,
        "var x = {// view\n'days': [{key: jan1, /* none */ events: [{},],},],};": 1,
        '{"view": {"days": null}, "note": "days: null"}': 0,
        '{"days": [{"more": {"events": null}}]}': 1,
        '{"days": null}': None,
        "{days: [{events: undefined}]}": None,
        '{"days": [null]}': None,
        '{"days": [{"events": [null]}]}': None,
        '{"days": [{"events": [3]}]}': None,
        '{"days": [{"events": {}}]}': None,
        '{"days": "none"}': None,
        '{"days": [{"events": [{}]}, {"ev': None,
        '{"days": []}; var y = {}': None,
        '{"days": []}, {"days": []}': None,
        '{"days": []}]}': None,
        **dict.fromkeys([None, "", " ", "null", "[]", "3", '"text"', "<p>Busy</p>"]),
    }
    decoded_df = documents.decode_documents(
        payloads(spark, expected_day_counts)
    ).orderBy("payload_id")
    actual_day_counts = [
        row["n"] for row in collect_rows(decoded_df.selectExpr("array_size(days) AS n"))
    ]
    assert dict(zip(expected_day_counts, actual_day_counts)) == expected_day_counts


def test_parse_documents_handles_fallback_fields_and_non_string_values(spark):
    payload = make_calendar_payload(
        {
            "name": "",
            "title": " Details ",
            "impactTitle": "",
            "impactName": "low",
            "actual": 2.5,
        },
        {
            "name": 7,
            "title": "Details",
            "country": None,
            "actual": "2.5",
            "forecast": "2",
        },
    )
    parsed_df = documents.with_currency(
        documents.parse_documents(payloads(spark, [payload]))
    )
    columns = ("title", "country", "currency", "impact", "actual", "surprise_factor")
    assert [
        tuple(row.values()) for row in collect_rows(parsed_df.select(*columns))
    ] == [
        ("Details", "Japan", "JPY", "low", None, None),
        ("", None, "Unknown", None, 2.5, 0.5),
    ]


def test_large_documents_are_parsed_without_truncation(spark):
    long_text = 'a "quoted", ] word\\ ' * 100_000 + "x" * 500_000
    payload = make_calendar_payload(
        {"remark": long_text}, *[{}] * 5000, {"name": long_text}
    ).replace("}]", "},]")
    parsed_df = documents.filter_timestamped_events(
        documents.parse_documents(payloads(spark, [payload]))
    )
    titles = [row["title"] for row in collect_rows(parsed_df.select("title"))]
    assert len(titles) == 5002 and titles[-1] == long_text


def test_price_file_status_reports_rejection_reason(spark):
    expected_statuses = {
        "": "empty",
        "when,open\n \n\r\n": "empty",
        f"timestamp,open,close\n{TIME},1,1": "bad_header",
        f"{HEADER}\n{TIME},x,1,1,1\nsoon,1,1,1,1": "bad_time",
        f"{HEADER}\n{TIME},1,1,1,1\n{TIME},1,1,1,1e999": "bad_price",
        f'{HEADER}\n{TIME},"1,5",1,1,1': "bad_price",
        f"{HEADER},volume\n,NaN,,1\n{TIME},1,1,1,1,closed": "loaded",
        f"\ufeff{HEADER}\n{TIME},1,1,1,1": "loaded",
    }
    files_df = create_df(
        spark,
        "price_files",
        [make_price_file(n, text) for n, text in enumerate(expected_statuses)],
    )
    parsed_df = (
        price_files.parse_price_files(files_df).orderBy("file_id").select("status")
    )
    assert (
        dict(zip(expected_statuses, [row["status"] for row in collect_rows(parsed_df)]))
        == expected_statuses
    )


def test_price_columns_are_resolved_by_name(spark):
    header = 'desk,Date,"Close", Low ,HIGH,open,Local time'
    content = f'{header}\r\n"a,\n""b""",soon,4,3,2,"1",{TIME}\r\n'
    parsed_df = price_files.parse_price_files(
        create_df(spark, "price_files", [make_price_file(1, content)])
    )
    (row,) = collect_rows(price_files.explode_candles(parsed_df))
    assert [row[name] for name in ("open", "high", "low", "close")] == [1, 2, 3, 4]
    assert (str(row["timestamp"]), row["candle_volatility"]) == (TIME, -1)


def test_partition_is_undersized_up_to_5000_bytes(spark):
    rows = [
        make_price_file(1, "é" * 2500),
        make_price_file(2, "é" * 2500 + "x", year="2025"),
    ]
    sizes = collect_rows(
        price_files.compute_partition_sizes(create_df(spark, "price_files", rows))
    )
    assert {row["total_bytes"]: row["undersized"] for row in sizes} == {
        5000: True,
        5001: False,
    }
