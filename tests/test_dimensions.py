"""Tests for the zone, date and code lookup dimensions."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparing import collect_dicts, sorted_rows
from tests.made_up import T1, T2, make_raw_zones_df, write_text
from tripmill.model.calendar import dim_date
from tripmill.model.dictionaries import read_dictionary_files
from tripmill.model.gold import build_zone_dimension
from tripmill.model.silver import clean_zones
from tripmill.plans.build import publish_dictionaries
from tripmill.plans.figures import code_members


def test_zones_are_cleaned_and_deduplicated(spark):
    raw_zones = [
        (" 132 ", " East ", "Field, North", "Air", T1),
        ("264", "Unknown", " N/A ", None, T1),
        ("10.4", "n/a", "  ", "\tX", T1),
        ("7", "B", "B", "B", T2),
        ("007", "A", "Z", "Z", T2),
        ("6.5", "A", "A", "older", T1),
        ("-3", "A", "A", "A", T1),
        *(
            (invalid_id, "A", "A", "A", T1)
            for invalid_id in (None, "", "abc", str(2**63))
        ),
    ]
    assert sorted_rows(
        build_zone_dimension(clean_zones(make_raw_zones_df(spark, raw_zones * 2)))
    ) == [
        (-3, "A", "A", "A", False),
        (7, "A", "Z", "Z", False),
        (10, "n/a", "", "\tX", False),
        (132, "East", "Field, North", "Air", True),
        (264, "Unknown", "Unknown", "Unknown", False),
    ]


def test_dim_date_uses_iso_weeks_across_year_boundaries(spark):
    days = collect_dicts(dim_date(spark, date(2019, 12, 28), date(2021, 1, 4)))
    assert len(days) == 4 + 366 + 4
    for day in days:
        assert (day["week_of_year"], day["day_of_week"]) == day[
            "date_day"
        ].isocalendar()[1:]


def test_dim_date_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="before it starts"):
        dim_date(spark, date(2025, 1, 2), date(2025, 1, 1))


def write_and_read_dictionaries(spark, directory, *vendor_lines):
    write_text(directory / "vendor_codes.csv", *vendor_lines)
    write_text(
        directory / "payment_types.csv",
        "payment_type_id,payment_type_name,payment_type_description",
        '1, é ,""',
    )
    write_text(
        directory / "rate_codes.csv",
        "rate_code_id,rate_code_name,rate_code_description",
        '-1,"two\nlines",',
    )
    return read_dictionary_files(spark, str(directory))


def test_lookup_values_are_published_unchanged(spark, lake, tmp_path):
    publish_dictionaries(
        lake,
        write_and_read_dictionaries(
            spark, tmp_path / "old", "vendor_id,vendor_name", "9,Gone"
        ),
    )
    publish_dictionaries(
        lake,
        write_and_read_dictionaries(
            spark, tmp_path / "new", "vendor_id,vendor_name", '1,"A, ""B"" \\"'
        ),
    )
    assert sorted_rows(code_members(lake)) == [
        ("dim_payment_type", 1, " é ", ""),
        ("dim_rate_code", -1, "two\nlines", None),
        ("dim_vendor", 1, 'A, "B" \\', None),
    ]


@pytest.mark.parametrize(
    ("line", "check"), [("1,Again", "unique"), (",Nameless", "not_null")]
)
def test_lookup_with_duplicate_or_null_id_is_rejected(
    spark, lake, tmp_path, line, check
):
    with pytest.raises(ValueError, match=f"vendor_codes.vendor_id fails {check}"):
        publish_dictionaries(
            lake,
            write_and_read_dictionaries(
                spark, tmp_path, "vendor_id,vendor_name", "1,One", line
            ),
        )
    assert not list(lake)


@pytest.mark.parametrize(
    "text",
    [
        "vendor_id,vendor_name\nx,One",
        "vendor_id,vendor_name\n1,One,more",
        "id,name\n1,One",
    ],
)
def test_lookup_with_schema_mismatch_is_rejected(spark, lake, tmp_path, text):
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        publish_dictionaries(lake, write_and_read_dictionaries(spark, tmp_path, text))
    assert not list(lake)
