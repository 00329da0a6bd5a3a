"""String helpers for card expiry dates, email domains and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_expiry(expiry: Column) -> tuple[Column, Column]:
    """Split a ``yyyy-MM-01`` expiry into raw year and month strings; missing parts are null."""
    parts = F.split(expiry, "-")
    return F.get(parts, 0), F.get(parts, 1)


def format_expiry(year: Column, month: Column) -> Column:
    """Format a four-digit year and a one- or two-digit month as ``yyyy-MM-01``; otherwise null."""
    is_well_formed = year.rlike(r"\A[0-9]{4}\z") & month.rlike(r"\A[0-9]{1,2}\z")
    return F.when(
        is_well_formed, F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-01"))
    )


def normalize_text(text: Column) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def email_domain(email: Column) -> Column:
    """Extract the normalized domain after the last ``@``; null if there is no ``@``."""
    return F.when(
        email.contains("@"), normalize_text(F.substring_index(email, "@", -1))
    )


def full_name(first_name: Column, last_name: Column) -> Column:
    """Concatenate the normalized first and last names with a space; null if either is null."""
    return F.concat(normalize_text(first_name), F.lit(" "), normalize_text(last_name))
