"""Tests for column functions, using synthetic and intentionally dirty text."""

import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import create_df, to_money
from tests.compare import collect_rows
from tillbook.functions import amounts, months, ratios, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def results(request, spark, configure):
    """Return a helper that applies a column function to strings and maps each input to its result."""
    configure({"spark.sql.ansi.enabled": request.param})

    def apply(column_fn, values):
        df = create_df(
            spark, "value string", [(value,) for value in values]
        ).repartition(1)
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


def test_trim_strips_only_leading_and_trailing_unicode_whitespace(results):
    expected = {
        "\t\xa0A  b\N{IDEOGRAPHIC SPACE}\r\n": "A  b",
        " ": "",
        None: None,
        "\x1fA": "\x1fA",
    }
    assert results(text.trimmed, expected) == expected


def test_missing_tokens_are_matched_untrimmed(results):
    expected = {
        "NA": None,
        "": None,
        "#N/A": None,
        " NA": "NA",
        "na": "na",
        " \t": None,
    }
    assert results(text.non_blank, expected) == expected


def test_adjustment_markers_stay_distinct_after_normalization(results):
    expected = {
        "NOT ADJUSTED": "NOTADJUSTED",
        " adjusted\xa0(2)\n": "ADJUSTED(2)",
        None: "",
        "N/A": "",
    }
    assert results(text.marker_form, expected) == expected


def test_zero_fraction_is_stripped_only_from_numeric_codes(results):
    numeric_cases = {
        "441.0": "441",
        "441": "441",
        "4.41e2": "441",
        "441.5": "441.5",
        "1e+20": str(10**20),
        "4400": "4400",
    }
    assert (
        results(lambda cell: text.parse_cell_code(cell, lit(True)), numeric_cases)
        == numeric_cases
    )
    text_cases = {
        "441.0": "441.0",
        " 44-45 ": "44-45",
        "0441": "0441",
        " ": None,
        "NULL": None,
    }
    assert (
        results(lambda cell: text.parse_cell_code(cell, lit(False)), text_cases)
        == text_cases
    )


def test_case_and_accent_folding_matches_nfd_reference(results):
    def reference_fold(value):
        decomposed = unicodedata.normalize("NFD", value)
        return (
            "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )
            .lower()
            .rstrip(" ")
        )

    decomposable = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.normalize("NFD", c) != c
    ]
    samples = [
        "Caf\xe9  ",
        "CAFE\N{COMBINING ACUTE ACCENT}",
        " a b\t",
        "\xd8re \xdf",
        "市場 🛒",
        "시장 Ü",
    ]
    samples += [
        "".join(decomposable[start : start + 50])
        for start in range(0, len(decomposable), 50)
    ]
    assert results(text.folded, samples) == {
        sample: reference_fold(sample) for sample in samples
    }


def test_amount_parsing_is_lenient_and_rounds_half_away_from_zero(results):
    valid_cases = {
        "+7": 7,
        "12.125": "12.13",
        "-12.125": "-12.13",
        "1.2e+03": 1200,
        "\xa05. ": 5,
        ".5": 0.5,
    }
    valid_cases |= {
        "0e99": 0,
        "1e-999999999": 0,
        "0.005": 0.01,
        "0." + "4" * 60: 0.44,
        "0" * 60 + "1": 1,
    }
    valid_cases |= {"9999999999999999.994": "9999999999999999.99"}
    invalid_values = [
        "(S)",
        "1,234",
        "$5",
        "",
        None,
        "1e",
        ".",
        "inf",
        "NaN",
        "1d",
        "0x10",
        "1 2",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    expected = {
        key: to_money(value) for key, value in valid_cases.items()
    } | dict.fromkeys(invalid_values)
    assert results(amounts.amount, expected) == expected
    assert not any(results(amounts.is_oversized, expected).values())


def test_overflowing_amounts_are_flagged_and_parse_to_null(results):
    values = ["1e16", "-1E17", "9999999999999999.995", "1e999999999999", "9" * 60]
    assert results(amounts.is_oversized, values) == dict.fromkeys(values, True)
    assert results(amounts.amount, values) == dict.fromkeys(values)


def test_year_parsing_rejects_malformed_and_out_of_range_values(results):
    expected = {"2025": 2025, " 2025.00 ": 2025, "1678": 1678, "2261": 2261}
    expected |= dict.fromkeys(
        ["1677", "2262", "2025.5", "20x5", "20255", "+2025", "25", "", None]
    )
    assert results(months.strict_year, expected) == expected


def test_month_parsing_accepts_only_three_letter_names_in_any_case(results):
    expected = {
        " jAN\xa0": 1,
        "DEC": 12,
        "January": None,
        "Sept": None,
        "Mar.": None,
        "1": None,
        None: None,
    }
    assert results(months.month_number, expected) == expected


def test_month_index_round_trips_to_date(results):
    dates = ["1678-01-01", "1969-12-01", "2024-02-01", "2261-12-01"]
    restored = results(
        lambda col: months.month_index_to_date(months.month_index(col.cast("date"))),
        dates,
    )
    assert restored == {iso_date: date.fromisoformat(iso_date) for iso_date in dates}


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        (datetime(2024, 6, 30, 23, 59, 59, 999999, UTC),),
        (datetime(1969, 12, 31, 23, tzinfo=UTC),),
    ]
    dates_df = create_df(spark, "moment timestamp", timestamps).select(
        months.to_utc_date("moment")
    )
    assert collect_rows(dates_df) == [(date(1969, 12, 31),), (date(2024, 6, 30),)]


def test_division_by_zero_returns_null(results):
    expected = {"4": 25.0, "0": None, None: None, "-5": -200.0}
    assert (
        results(lambda previous: ratios.percent_change(lit(5), previous), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (None, 99), (50, None)], 1.0),
        ([(1, 3), (2, 1), (3, 2)], -0.5),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], None),
        ([(1, 1)], None),
        ([(1, None)], None),
    ],
)
def test_correlation_uses_complete_pairs_and_is_null_when_undefined(
    spark, pairs, expected
):
    [(actual,)] = collect_rows(
        create_df(spark, "x double, y double", pairs).agg(ratios.correlation("x", "y"))
    )
    assert actual == pytest.approx(expected)
