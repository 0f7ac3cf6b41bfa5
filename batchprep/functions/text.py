"""Text forms of cells for previews and label reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(c: Column | str) -> Column:
    """The value as text: integers in plain decimal, strings unchanged, null kept."""
    s = F.col(c) if isinstance(c, str) else c
    return s.cast("string")


def truncate_cell(c: Column | str, width: int | None) -> Column:
    """Cut text longer than ``width`` code points to ``width - 3`` plus ``...``.

    ``width=None`` keeps whole cells. Nulls stay null and newlines are kept, as
    the result is a table rather than a console grid.
    """
    s = as_text(c)
    if width is None:
        return s
    if width < 4:
        return F.substring(s, 1, width)
    return F.when(F.char_length(s) > width, F.concat(F.substring(s, 1, width - 3), F.lit("..."))).otherwise(s)
