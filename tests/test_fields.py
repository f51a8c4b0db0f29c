import csv
import io
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickledger.functions import fields
from clickledger.functions.text import landing_page, search_term
from clickledger.schemas import TEXT, schema
from tests.support import make_df


def apply(spark, column_fn, texts):
    df = make_df(spark, schema(text=TEXT), [{"text": text} for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def read_line(line):
    return F.transform(fields.split_fields(line), fields.read_text)


EXPECTED = {
    fields.read_integer: {
        "12": 12,
        "007": 7,
        "-2.9": -2,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            [str(2**63), "", " --", "1,204", "+1", "1.", "1e3", " 1", "1\n"]
        ),
    },
    fields.read_decimal: {
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "999999999999.999999": Decimal("999999999999.999999"),
        **dict.fromkeys(["999999999999.9999995", ".5", "NaN", "n/a"]),
    },
    fields.read_date: {
        "2016-02-29": date(2016, 2, 29),
        **dict.fromkeys(
            ["2018-02-29", "2018-3-7", "Unassigned", "2018-03-07T", "0000-01-01"]
        ),
    },
    search_term: {
        ' +Pay  "Now" ': "pay now",
        "[a + b]": "a b",
        "a\t\tb": "a\t\tb",
        "+": "",
    },
    landing_page: {
        "https://a.example": "/",
        "https://a.example/Buy//?next=/x": "/buy",
        "https://a.example#/x": "/",
        "/de/Geb%C3%BChren {x}": "/de/geb%c3%bchren {x}",
        None: None,
    },
}


@pytest.mark.parametrize("function", EXPECTED)
def test_parses_and_normalizes_text(spark, function):
    assert apply(spark, function, EXPECTED[function]) == EXPECTED[function]


def test_micros_to_units_is_exact(spark):
    expected = {
        "12500001": Decimal("12.500001"),
        "-1": Decimal("-0.000001"),
        "9" + "0" * 18: None,
    }
    actual = apply(
        spark, lambda text: fields.micros_to_units(text.cast("long")), expected
    )
    assert actual == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.lists(st.text(',"\\ \taé', max_size=5), min_size=1, max_size=6), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, rows, quoting):
    expected = {}
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
        expected[buffer.getvalue()] = [text or None for text in row]
    assert apply(spark, read_line, expected) == expected


def test_long_quoted_field_is_not_truncated(spark):
    line = '"' + 'a,""' * 50_000 + '",b'
    assert apply(spark, read_line, [line])[line] == ['a,"' * 50_000, "b"]


def test_unclosed_quote_is_treated_as_literal(spark):
    assert apply(spark, read_line, ['a,"b,c']) == {'a,"b,c': ["a", '"b', "c"]}
