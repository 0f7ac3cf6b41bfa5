"""Object names and the bucket layout of the landing zone.

Layout of one bucket (any Hadoop URI: ``s3a://bucket``, ``file:///data``):

* ``input_data/*.csv``                         integer CSV drop folder
* ``output_data/sum_data.parquet``             CSV total
* ``data/input/{YYYY-MM-DD}/part-*.parquet``   bank feed, one folder per day
* ``output_data/{YYYY-MM-DD}_row_count.parquet`` daily count
* ``parquet/{YYYY-MM-DD}/part-*.parquet``      partner feed, one folder per day
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import iso_day

# Data files are named part-*.parquet; _SUCCESS markers, hidden .crc files and
# stray part-*.parquet.tmp files are not data.
PART_FILE_GLOB = "part-*.parquet"
CSV_FILE_GLOB = "*.csv"


def basename(c: Column | str) -> Column:
    """The object name after the last ``/``.

    ``substring_index`` scans the path once; an end-anchored regex such as
    ``[^/]*$`` is retried from every position and costs quadratic time per path.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.substring_index(s, "/", -1)


def is_part_file(c: Column | str) -> Column:
    """True for data files: a name ``part-*.parquet`` after the last ``/``."""
    name = basename(c)
    return name.startswith("part-") & name.endswith(".parquet")


def is_part_name(name: str) -> bool:
    """Python twin of :func:`is_part_file` for a single path."""
    leaf = name.rsplit("/", 1)[-1]
    return leaf.startswith("part-") and leaf.endswith(".parquet")


def date_of_path(c: Column | str) -> Column:
    """The ``YYYY-MM-DD`` folder a file sits in, from its full path; empty if none."""
    s = F.col(c) if isinstance(c, str) else c
    folder = F.substring_index(F.substring_index(s, "/", -2), "/", 1)
    return F.when(folder.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), folder).otherwise(F.lit(""))


def path_part(uri: str) -> str:
    """The path component of a URI or local path, without a trailing slash."""
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)?$", uri)
    if m:
        p = m.group(1) or "/"
    elif uri.startswith("file:"):
        p = "/" + uri[len("file:"):].lstrip("/")
    else:
        p = uri
    return p.rstrip("/") or "/"


def relative_to(c: Column | str, root: str) -> Column:
    """A file path column made relative to the bucket root ``root``.

    Spark reports files as absolute URIs (``file:/…`` or ``s3a://bucket/…``);
    matching on the path component works for either spelling.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(s, "^.*?" + re.escape(path_part(root)) + "/(.*)$", 1)


def normalized_uri(c: Column | str) -> Column:
    """A file URI with its scheme separator spelled one way (``file:/x`` = ``file:///x``)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(s, r"^([A-Za-z][A-Za-z0-9+.-]*):/+", "$1:///")


def same_file(a: str, b: str) -> bool:
    return path_part(a) == path_part(b)


def under(path: str, folder: str) -> bool:
    """True when ``path`` is ``folder`` or lies below it."""
    p, f = path_part(path), path_part(folder)
    return p == f or p.startswith(f.rstrip("/") + "/")


@dataclass(frozen=True)
class Bucket:
    """Paths of one landing bucket.

    ``output_root`` defaults to ``root``; it can point elsewhere so that a
    shared, read-only copy of the inputs serves several independent runs.
    """

    root: str
    output_root: str | None = None

    def _out(self) -> str:
        return (self.output_root or self.root).rstrip("/")

    @property
    def csv_glob(self) -> str:
        return f"{self.root.rstrip('/')}/input_data/{CSV_FILE_GLOB}"

    @property
    def sum_output(self) -> str:
        return f"{self._out()}/output_data/sum_data.parquet"

    @property
    def bank_base(self) -> str:
        return f"{self.root.rstrip('/')}/data/input"

    @property
    def partner_base(self) -> str:
        return f"{self.root.rstrip('/')}/parquet"

    def bank_dir(self, day: object) -> str:
        return f"{self.bank_base}/{iso_day(day)}"

    def partner_dir(self, day: object) -> str:
        return f"{self.partner_base}/{iso_day(day)}"

    def count_output(self, day: object) -> str:
        return f"{self._out()}/output_data/{iso_day(day)}_row_count.parquet"

    def output(self, name: str) -> str:
        return f"{self._out()}/output_data/{name}"
