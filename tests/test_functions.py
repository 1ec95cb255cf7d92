from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderlens.cleaning import rules
from tenderlens.functions.dates import make_utc_timestamp, to_utc_date
from tenderlens.functions.identifiers import (
    base_tax_id,
    contract_serial,
    process_serial,
)
from tenderlens.functions.numbers import is_numerically_less, sum_amounts
from tenderlens.functions.text import folded_name
from tests.support import create_df, collect_sorted_rows

CASES = {
    "text": (
        rules.TEXT.apply,
        {" a  b ": "a  b", "\ta\t": "\ta\t", "  ": None, None: None},
    ),
    "verbatim": (rules.VERBATIM.apply, {" a ": " a ", " ": " ", "": None}),
    "name": (rules.NAME.apply, {" peñón ": "PEÑÓN"}),
    "default": (
        rules.text_with_default("NO DEFINIDO").apply,
        {" ": "NO DEFINIDO", "x": "x"},
    ),
    "decorated id": (
        rules.FORMATTED_ID.apply,
        {"NIT 899.999-034/X": "899999034", "N/A": None},
    ),
    "amount": (
        rules.AMOUNT.apply,
        {
            " 12.3445 ": Decimal("12.345"),
            "-0.0005": Decimal("-0.001"),
            "1.5e3": Decimal(1500),
            "9" * 27: Decimal("9" * 27),
            "9" * 27 + ".9995": None,
            "1,234": None,
            "12\t": None,
            "1e-10000": Decimal(0),
            "1e-" + "9" * 500: Decimal(0),
            "-0.0e999999999": Decimal(0),
            "1e999999999": None,
            "5" + "0" * 12_000 + "e-12000": Decimal(5),
            "0.e": None,
        },
    ),
    "salary": (
        rules.AMOUNT_WITH_COMMAS.apply,
        {"1,234.5": Decimal("1234.5"), "$ 1": None},
    ),
    "percentage": (rules.PERCENTAGE.apply, {"99.99995": Decimal(100), "1000": None}),
    "code": (
        rules.NUMERIC_CODE.apply,
        {
            "05": "5",
            "5.9": "5",
            "-0.9": "0",
            "2147483647.9": "2147483647",
            "2147483648": None,
        },
    ),
    "month first": (
        rules.MONTH_FIRST_DATE.apply,
        {
            "5/7/2023": date(2023, 5, 7),
            "02/30/2023": None,
            "5/7/23": None,
            "5/7/2023\n": None,
        },
    ),
    "day first": (
        rules.DAY_FIRST_DATE.apply,
        {"5/7/2023": date(2023, 7, 5), "2023-07-05": None},
    ),
    "api date": (
        lambda column: rules.MONTH_FIRST_DATE.apply(column, from_api=True),
        {"2023-05-17T10:00:00.000": date(2023, 5, 17), "05/17/2023": None},
    ),
    "register date": (
        rules.REGISTRY_DATE.apply,
        {"19590101": date(1959, 1, 1), "19581231": None, "2023011": None, "0": None},
    ),
    "time": (
        rules.MONTH_FIRST_TIMESTAMP.apply,
        {
            "05/17/2023 23:59:59": datetime(2023, 5, 17, 23, 59, 59),
            "05/17/2023 24:00:00": None,
        },
    ),
    "api time": (
        lambda column: rules.DAY_FIRST_TIMESTAMP.apply(column, from_api=True),
        {
            "2023-05-17T14:30:00.000": datetime(2023, 5, 17, 14, 30),
            "2023-05-17T14:30:00": datetime(2023, 5, 17, 14, 30),
        },
    ),
    "delivery time": (
        rules.DELIVERY_TIMESTAMP.apply,
        {
            "2021-01-02 03:04:05.9999999": datetime(2021, 1, 2, 3, 4, 5, 999999),
            "0218-01-02 03:04:05.0": None,
            "0217-01-02 03:04:05.0": datetime(217, 1, 2, 3, 4, 5),
            "2021-01-02 03:04:05": None,
        },
    ),
    "tax id": (
        base_tax_id,
        {
            "NIT 0610.000.186-4": "610000186",
            "CC 70": "70",
            "000": None,
            "No Definido": None,
        },
    ),
    "process serial": (
        process_serial,
        {"CO1.REQ.123456789": "12345678", "CO1.REQ.": None},
    ),
    "contract serial": (contract_serial, {"CO1.PCCNTR.1234567": "1234567"}),
    "folded name": (folded_name, {"PEÑÓN & CÍA. 2": "PENONCIA2", "CÍA": "CIA"}),
}


@pytest.mark.parametrize("case", CASES)
def test_parses_text_to_expected_values(spark, case):
    parse, expected = CASES[case]
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(df.select("text", parse(F.col("text"))))) == expected
    )


def test_compares_quantities_numerically(spark):
    expected = {
        ("9", "10"): True,
        ("10", "10.00"): False,
        ("1e40", "2e40"): True,
        ("9007199254740992", "9007199254740993"): True,
        ("1.0001", "1.0002"): True,
        ("12 cajas", "20"): None,
    }
    df = create_df(spark, "a string, b string", list(expected))
    rows = collect_sorted_rows(
        df.select("a", "b", is_numerically_less(F.col("a"), F.col("b")))
    )
    assert {(a, b): is_less for a, b, is_less in rows} == expected


def test_event_time_requires_valid_hhmmss(spark):
    time_strings = ["235901", "256099", "9305", "235960"]
    df = create_df(
        spark,
        "day date, clock string",
        [(date(2024, 1, 2), time_string) for time_string in time_strings],
    )
    timestamp = make_utc_timestamp(F.col("day"), F.col("clock"))
    valid_df = df.select(
        timestamp.alias("at"), to_utc_date(timestamp).alias("day")
    ).dropna()
    assert collect_sorted_rows(valid_df) == [
        (datetime(2024, 1, 2, 23, 59, 1), date(2024, 1, 2))
    ]


def test_sum_amounts_returns_null_on_overflow(spark):
    df = create_df(spark, "amount decimal(30,3)", [(Decimal("9" * 27),)] * 2)
    assert collect_sorted_rows(df.agg(sum_amounts("amount"))) == [(None,)]
