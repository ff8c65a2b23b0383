"""Expressions for parsing and normalizing raw member profile fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The social network's sex codes, and the sentinel values that reports use for a missing city or age.
FEMALE = 1
MALE = 2
UNKNOWN_CITY = ""
UNKNOWN_AGE = 0

BIRTH_DATE_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4})\z"


def city_name(title: Column) -> Column:
    """Return the city title unchanged, or ``UNKNOWN_CITY`` if it is null."""
    return F.coalesce(title, F.lit(UNKNOWN_CITY))


def sex_label(sex: Column) -> Column:
    """Map a sex code to ``Female`` or ``Male``. Any other code is cast to a string."""
    return (
        F.when(sex == FEMALE, "Female")
        .when(sex == MALE, "Male")
        .otherwise(sex.cast("string"))
    )


def parse_birth_date(bdate: Column) -> Column:
    """Parse a day.month.year string, returning null if the year is hidden or the date is invalid."""
    year_first = F.array_join(F.reverse(F.split(bdate, r"\.")), "-")
    return F.when(bdate.rlike(BIRTH_DATE_PATTERN), year_first.try_cast("date"))


def age_on(bdate: Column, as_of: date) -> Column:
    """Return the age in whole years on ``as_of``, or ``UNKNOWN_AGE`` if the birth date is unparseable or later."""
    years = F.floor(F.months_between(F.lit(as_of), parse_birth_date(bdate)) / 12)
    return F.greatest(years.cast("int"), F.lit(UNKNOWN_AGE))
