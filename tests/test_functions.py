"""Edge-case tests for the column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from cabinreel.functions.genres import matching_genres, genres_with_rollup, split_genres
from cabinreel.functions.stars import GEMS, is_valid_rating
from cabinreel.functions.text import (
    normalize_text,
    release_year,
    strict_decimal,
    strict_integer,
    title_without_year,
    words,
)
from cabinreel.functions.times import epoch_to_timestamp, utc_date, utc_year
from tests.support import create_df, collect_rows, settings


def assert_expression_results(spark, data_type, expression, expected):
    """Assert that an expression over column `x` maps each key of `expected` to its value."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(collect_rows(df.select("x", expression))) == expected


def test_release_year_matches_only_at_end_of_title(spark):
    expected = {
        "X (1995)": 1995,
        "X(1995)": 1995,
        "X (1950) (1999) ": 1999,
        "X (0007)\t\r\n\x0b\x0c": 7,
        "X": None,
        "X (1994-1996)": None,
        "X (19955)": None,
        "(1995) X": None,
        "X (１９９５)": None,
        "X (1995)\N{NO-BREAK SPACE}": None,
        "X (1995)\N{LINE SEPARATOR}": None,
        None: None,
    }
    assert_expression_results(spark, "string", release_year("x"), expected)


def test_title_without_year_removes_only_release_year(spark):
    titles = [
        ("A (2023) B (2023) ", 2023),
        ("A (1950) (2023)", 2023),
        ("A(2023)", 2023),
    ]
    actual = create_df(spark, "title string, release_year int", titles).select(
        title_without_year()
    )
    assert collect_rows(actual) == [("A B ",), ("A (1950)",), ("A(2023)",)]


def test_split_genres_preserves_raw_labels(spark):
    expected = {
        "A|B": ["A", "B"],
        "A|A": ["A", "A"],
        "A|": ["A", ""],
        "": [""],
        " a|(no genres listed)": [" a"],
        "(no genres listed)": [],
        None: None,
    }
    assert_expression_results(spark, "string", split_genres("x"), expected)


def test_derived_genre_arrays_are_never_null(spark):
    assert_expression_results(
        spark, "string", genres_with_rollup("x"), {"A|A": ["A", None], None: [None]}
    )
    assert_expression_results(
        spark, "string", matching_genres(["B", "C"], "x"), {"A|B|B|c": ["B"], None: []}
    )
    assert_expression_results(spark, "string", matching_genres([], "x"), {"A": []})


def test_strict_integer_accepts_only_sign_and_digits_within_64_bits(spark):
    valid = {"007": 7, "+1": 1, "-9223372036854775808": -(2**63), "0" * 30 + "5": 5}
    invalid = [
        "9223372036854775808",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1L",
        "1e3",
        "١",
        "-",
        None,
    ]
    assert_expression_results(
        spark, "string", strict_integer(F.col("x")), valid | dict.fromkeys(invalid)
    )


def test_strict_decimal_accepts_only_finite_values_in_plain_notation(spark):
    valid = {"4": 4, "-1.50": -1.5}
    invalid = ["3,5", "NaN", "Infinity", "4d", "1e0", "0x1p1", " 4", "9" * 400, None]
    assert_expression_results(
        spark, "string", strict_decimal(F.col("x")), valid | dict.fromkeys(invalid)
    )


def test_normalize_text_trims_spaces_but_not_other_whitespace(spark):
    assert_expression_results(
        spark,
        "string",
        normalize_text("x"),
        {" É  a ": "é  a", "\tA": "\ta", "  ": None, None: None},
    )


def test_words_tokenizes_non_latin_scripts(spark):
    assert_expression_results(
        spark, "string", words("x"), {"The ЖУК, the (1999)": ["the", "жук"], "": []}
    )


def test_utc_date_and_year_ignore_session_time_zone(strained_spark):
    dates = {
        946_684_799: date(1999, 12, 31),
        946_684_800: date(2000, 1, 1),
        -1: date(1969, 12, 31),
    }
    assert_expression_results(
        strained_spark, "bigint", utc_date(epoch_to_timestamp("x")), dates
    )
    years = {epoch_s: day.year for epoch_s, day in dates.items()}
    assert_expression_results(
        strained_spark, "bigint", utc_year(epoch_to_timestamp("x")), years
    )


def test_epoch_to_timestamp_handles_ambiguous_dst_hour(spark):
    expected = {
        1_541_309_400: datetime(2018, 11, 4, 5, 30),
        1_541_313_000: datetime(2018, 11, 4, 6, 30),
        2**63 - 1: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_expression_results(spark, "bigint", epoch_to_timestamp("x"), expected)


def test_is_valid_rating_accepts_only_half_star_steps_in_range(spark):
    expected = {
        0.5: True,
        5.0: True,
        0.0: False,
        3.25: False,
        5.5: False,
        -1.0: False,
        None: None,
    }
    assert_expression_results(spark, "double", is_valid_rating(F.col("x")), expected)


def test_gem_threshold_boundaries(spark):
    cases = [
        (4, 5.0),
        (5, 4.5),
        (49, 4.5),
        (50, 4.5),
        (10, 4.0),
        (0, None),
        (None, None),
    ]
    actual = create_df(spark, "rating_count bigint, avg_rating double", cases).select(
        GEMS.holds()
    )
    assert [is_gem for (is_gem,) in collect_rows(actual)] == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
