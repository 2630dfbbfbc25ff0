"""Extract dates from free-text date strings and from timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    substring,
    unix_seconds,
    when,
)

DATE_TEXT_LENGTH = 10
SECONDS_PER_DAY = 86_400

_DAY_FIRST = r"\A[0-9]{2}[./][0-9]{2}[./](?!0000)[0-9]{4}"


def parse_day_first(text: Column) -> Column:
    """Parse a zero-padded ``dd.mm.yyyy`` or ``dd/mm/yyyy`` date from the start of ``text``.

    Other formats and invalid dates return null. Any trailing text is ignored.
    """
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(text.rlike(_DAY_FIRST), iso_date.try_cast("date"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
