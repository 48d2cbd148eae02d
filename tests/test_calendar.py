from datetime import date, timedelta

from closebell.functions import dates
from tests.support import rows

DAYS = [dates.CALENDAR_START + timedelta(days) for days in range(4748)]


def test_valid_date_keys_match_calendar_exactly(spark):
    keys_df = spark.range(20170000, 20320000).selectExpr("int(id) as date_key")
    assert rows(
        keys_df.filter(dates.is_date_key_in_range()).select(dates.date_key_to_date())
    ) == [(day,) for day in DAYS]


def test_invalid_date_keys_return_null(spark):
    keys_df = spark.sql(
        "select explode(array(0, -20240101, 20250230, 20241301, 2147483647, -2147483647)) as date_key"
    )
    assert set(rows(keys_df.select(dates.date_key_to_date()))) == {(None,)}


def test_subtract_years_handles_leap_day():
    assert dates.subtract_years(date(2024, 2, 29), 1) == date(2023, 2, 28)
    assert dates.subtract_years(date(2024, 2, 29), 4) == date(2020, 2, 29)
