import pytest

from barloom.plans.universe import first_symbols, payload_validation, universe_refresh
from barloom.sources.payloads import parse_payloads
from barloom.sources.symbol_files import read_symbols
from barloom.sources.tables import read_table
from tests.support import (
    make_symbols_response,
    make_input_table,
    make_symbol_list_rows,
    payload,
    rows_of,
    write_market,
)


def test_only_strict_json_is_usable(spark):
    # The invalid payloads below are intentional.
    cases = [
        ('{"data": [{"last": NaN}]}', "malformed"),
        ('{"data": [{}],}', "malformed"),
        ('{"data": [{"last": 01}]}', "malformed"),
        ('{"data": "expired", "more": [1,}', "malformed"),
        ('{"data": [{}]}]', "malformed"),
        ('{"Data": [{}]}', "no_records"),
        ('{"data": [""]}', "no_records"),
        ('{"data": [[{}]]}', "no_records"),
        (' {"data": [{"last": 1, "last": "again"}]}\n', "usable"),
    ]
    payloads = make_input_table(
        "index_payloads", [payload(n, "X", text) for n, (text, _) in enumerate(cases)]
    )
    verdicts = rows_of(
        parse_payloads(spark.createDataFrame(payloads)), "payload_id", "verdict"
    )
    assert verdicts == [(n, verdict) for n, (_, verdict) in enumerate(cases)]


def test_unusable_payloads_are_quarantined_with_raw_text(spark, outcome):
    validation_result = outcome(payload_validation)
    quarantine = read_table(
        spark, f"{validation_result.out_dir}/unusable_payloads"
    ).toPandas()
    assert sorted(quarantine.payload_id) == sorted(
        validation_result.rows.query("verdict != 'usable'").payload_id
    )
    assert "<html>later</html>" in set(quarantine.json_text)


def test_refresh_overwrites_only_lists_with_usable_payloads(spark, tmp_path):
    old = [
        payload(n, name, make_symbols_response("A", "B"))
        for n, name in enumerate(["CHANGED", "BROKEN", "EMPTIED"])
    ]
    new = [
        payload(5, "CHANGED", make_symbols_response("CHANGED", "B&B")),
        payload(6, "BROKEN", "{"),
        payload(7, "EMPTIED", make_symbols_response("EMPTIED")),
    ]
    for day, payloads in enumerate([old, new]):
        data_dir = write_market(tmp_path / str(day), index_payloads=payloads)
        lists_df = universe_refresh(spark, data_dir, out_dir=str(tmp_path / "out"))
    assert rows_of(lists_df) == [
        ("BROKEN", 1, "A.NS", 1),
        ("BROKEN", 2, "B.NS", 1),
        ("CHANGED", 1, "B&B.NS", 5),
    ]


def test_csv_round_trip_preserves_symbols_and_order(spark, tmp_path):
    symbols = [
        "Z",
        None,
        "",
        " ",
        " pad ",
        '"',
        'a,"b"\\',
        "two\r\nlines",
        "#1",
        "null",
        "Z",
        "cut off",
    ]
    data_dir = write_market(
        tmp_path / "in", symbol_lists=make_symbol_list_rows(**{"../É =%": symbols})
    )
    symbols_df = first_symbols(
        spark, data_dir, out_dir=str(tmp_path / "out"), per_list=11
    )
    assert rows_of(symbols_df) == [
        ("../É =%", n, symbol) for n, symbol in enumerate(symbols[:11], start=1)
    ]


@pytest.mark.parametrize("file_name", ["missing.csv", "empty.csv"])
def test_missing_or_empty_symbol_file_returns_no_rows(spark, tmp_path, file_name):
    (tmp_path / "empty.csv").touch()
    assert read_symbols(spark, str(tmp_path / file_name)).count() == 0
