"""Date arguments and date-folder names.

Folder names and job arguments are ISO dates, ``YYYY-MM-DD`` in ASCII digits.
Checking them before building a path keeps globs, ``..`` and impossible dates
such as 2024-02-30 out of any read.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE_RE = re.compile(ISO_DATE_PATTERN)


def parse_iso_date(value: object) -> _dt.date:
    """Return the date named by ``value`` or raise ``ValueError``.

    Only exactly ten ASCII characters ``YYYY-MM-DD`` naming a real calendar day
    are accepted; nothing is trimmed.
    """
    if isinstance(value, _dt.datetime):
        raise ValueError(f"not a date: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE_RE.match(value) or not value.isascii():
        raise ValueError(f"not an ISO date (YYYY-MM-DD): {value!r}")
    return _dt.date.fromisoformat(value)


def iso_day(value: object) -> str:
    """Validate ``value`` and return it as a ``YYYY-MM-DD`` folder name."""
    return parse_iso_date(value).isoformat()


def date_span(first: object, last: object) -> list[str]:
    """Every day from ``first`` to ``last`` inclusive, as folder names."""
    start, end = parse_iso_date(first), parse_iso_date(last)
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def iso_date_col(c: Column | str) -> Column:
    """Spark expression: the DATE named by a string column, or null when invalid.

    Mirrors :func:`parse_iso_date`: the text must be exactly ``YYYY-MM-DD`` in
    ASCII digits and name a real day (the round trip rejects 2024-02-30).
    """
    s = F.col(c) if isinstance(c, str) else c
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    ok = s.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == s)
    return F.when(ok, parsed)


def day_strings(spark, first: object, last: object):
    """One-column DataFrame ``batch_date`` holding every day of a span.

    Built with ``sequence`` on the executors, so the span never passes through
    Python row by row.
    """
    start, end = iso_day(first), iso_day(last)
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("batch_date"))
