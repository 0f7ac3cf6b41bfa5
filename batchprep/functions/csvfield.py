"""The integer a CSV line yields, as a Spark expression over raw lines.

The drop-folder job reads files with Spark's CSV reader, schema ``field INT``
and ``#`` comments. This module states the same rule for a table of raw lines
(file, line number, text), so that lines giving no usable integer can be kept
apart with their position.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every decimal digit beyond ASCII and its value, for SQL that reads numbers as the CSV reader does.
_FROM = "".join(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
_TO = "".join(str(unicodedata.digit(c)) for c in _FROM)

# Rows the CSV reader gives for the drop folder: one per line that is not
# empty, all spaces or a comment, of files directly in input_data/ named *.csv.
CSV_ROWS_SQL = rf"""
WITH l AS (SELECT * FROM csv_lines WHERE regexp_matches(file_path, '^input_data/[^/]*\.csv$')
           AND NOT (line = '' OR regexp_matches(line, '^ +$') OR starts_with(line, '#'))),
     f AS (SELECT file_path, line_no,
                  CASE WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)" *(?:,|$)')
                       THEN regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)" *(?:,|$)', 1), '\\(.)', '\1', 'g')
                       WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)$')
                       THEN regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)$', 1), '\\(.)', '\1', 'g')
                       ELSE split_part(line, ',', 1) END AS raw
           FROM l),
     rows AS (SELECT file_path, line_no,
                     CASE WHEN regexp_matches(raw, '^[+-]?\p{{Nd}}+$')
                          THEN TRY_CAST(translate(raw, '{_FROM}', '{_TO}') AS INTEGER) END AS field
              FROM f)
"""


def gives_row(line: Column | str) -> Column:
    """True when the CSV reader turns the line into a row: not a comment, and more than blanks."""
    s = F.col(line) if isinstance(line, str) else line
    return ~(s.rlike(r"^[\x00-\x20]*$") | s.startswith("#"))


def field_int(line: Column | str) -> Column:
    """The INT value of the line's first field, or null when it is not one."""
    return F.from_csv(line, "field INT")["field"]


def is_malformed(line: Column | str) -> Column:
    """True when the CSV reader calls the line malformed: several fields, or one that is no integer."""
    return F.from_csv(line, "field INT, _bad STRING", {"columnNameOfCorruptRecord": "_bad"})["_bad"].isNotNull()
