import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df
from waybill.functions import flags, measures, money, parsing
from waybill.functions.csv_text import split_fields
from waybill.functions.periods import Period, start_of_week
from waybill.session import session_settings

# Synthetic inputs and expected outputs for each parser. Many inputs are deliberately malformed.
PARSER_CASES = {
    parsing.parse_timestamp: {
        "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
        "2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59),
        "2018-02-29 10:00:00": None,
        "2018-03-01 24:00:00": None,
        "2018-3-1 10:00:00": None,
        "2018-03-01T10:00:00": None,
        "2018-03-01 10:00:00.000": None,
        "2018-03-01 10:00:00\n": None,
        " 2018-03-01 10:00:00": None,
    },
    parsing.parse_date: {
        "2018-03-01": date(2018, 3, 1),
        "2018-03-01 ": None,
        "2018-03": None,
    },
    parsing.parse_date_part: {
        "2018-03-01 or so": date(2018, 3, 1),
        "2018-3-1 00:00": None,
        "2018-04-31": None,
    },
    parsing.parse_int: {
        "007": 7,
        "\t+3 ": 3,
        "-2147483648": -(2**31),
        "2147483648": None,
        "4.0": None,
        "٤": None,
    },
    parsing.parse_amount: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " .5e1\n": Decimal("5.00"),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "1e2147483647": None,
        "1e-999999999": Decimal("0.00"),
        "0e50": Decimal("0.00"),
        "1,50": None,
        "NaN": None,
        "٤": None,
    },
    parsing.parse_finite: {
        " 3.25 ": 3.25,
        "0": 0.0,
        "1e999": None,
        "Infinity": None,
        "NaN": None,
        "2d": None,
    },
    parsing.parse_label: {"  SHIPPED ": "shipped", "Shipped\t": "shipped\t"},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES)
def test_parsers_are_strict_regardless_of_session_config(spark, parser, ansi):
    cases = {**PARSER_CASES[parser], None: None}
    with session_settings(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        input_df = create_df(spark, "text string", [(text,) for text in cases])
        assert dict(input_df.select("text", parser("text")).collect()) == cases


def test_currency_conversion_rounds_half_up_and_returns_null_on_invalid_rate_or_overflow(
    spark,
):
    cases = [
        ("0.02", 4.0),
        ("-0.02", 4.0),
        ("1.14", 4.0),
        ("5", 0.0),
        ("5", None),
        ("9999999999.99", 0.5),
    ]
    amounts_df = create_df(
        spark,
        f"amount {money.AMOUNT_TYPE}, rate double",
        [(Decimal(amount), rate) for amount, rate in cases],
    )
    converted = [
        row[0] for row in amounts_df.select(money.to_euro("amount", "rate")).collect()
    ]
    assert converted == [
        Decimal("0.01"),
        Decimal("-0.01"),
        Decimal("0.29"),
        None,
        None,
        None,
    ]


def test_flag_rates_ignore_nulls_and_round_half_up(spark):
    flags_df = create_df(
        spark, "flag int, unknown int", [(1, None), *[(0, None)] * 31, (None, None)]
    )
    agg_exprs = [
        measure(column)
        for column in flags_df.columns
        for measure in (measures.flag_rate, measures.misses)
    ]
    assert tuple(flags_df.agg(*agg_exprs).first()) == (0.0313, 31, None, 0)


def test_durations_ignore_dst_transitions(spark):
    rows = [(datetime(2018, 3, 10, 23), datetime(2018, 3, 11, 4))]
    duration_exprs = [
        flags.seconds_between("a", "b"),
        flags.elapsed_days("a", "b"),
        flags.elapsed_days("b", "a"),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert tuple(
            create_df(spark, "a timestamp_ntz, b timestamp_ntz", rows)
            .select(duration_exprs)
            .first()
        ) == (18_000, 1, None)


def test_period_bounds_are_inclusive_and_weeks_start_on_monday(spark):
    period = Period(date(2017, 12, 31), date(2018, 1, 1))
    days_df = create_df(
        spark,
        "day date",
        [(period.start,), (period.end,), (date(2018, 1, 2),), (None,)],
    )
    assert [
        tuple(row)
        for row in days_df.select(
            period.contains("day"), start_of_week("day")
        ).collect()
    ] == [
        (True, date(2017, 12, 25)),
        (True, date(2018, 1, 1)),
        (False, date(2018, 1, 1)),
        (None, None),
    ]
    assert period.months == 2
    with pytest.raises(ValueError, match="before it starts"):
        Period(period.end, period.start)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\', max_size=5), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_records(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_df(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert [
        row[0] for row in lines_df.select(split_fields("line")).collect()
    ] == records


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'a,""' * 50_000 + '",end'
    assert spark.range(1).select(split_fields(F.lit(line))).first()[0] == [
        'a,"' * 50_000,
        "end",
    ]
