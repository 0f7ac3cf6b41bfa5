"""Scans of CSV drop folders, date folders, part files and URIs; Parquet sinks."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from batchprep.sinks import OutputHoldsInputError, write_parquet
from batchprep.sources import (
    list_part_files,
    object_store_options,
    scan_date,
    scan_dates,
    scan_first_parts,
    scan_parquet,
    scan_uri,
)
from batchprep.sources.parquet import COUNT_SCHEMA
from tests.layout import bank_layout


def test_date_scans(spark, scratch):
    counts = bank_layout(spark, scratch)
    base = os.path.join(scratch, "data", "input")
    assert scan_date(spark, base, "2020-01-19").count() == 8
    assert scan_date(spark, base, "2020-04-18").count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_date(spark, base, "2020-05-18", schema=COUNT_SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_date(spark, base, "2020-06-17").count()
    with pytest.raises(ValueError):
        scan_date(spark, base, "2020-01-*")
    both = scan_dates(spark, base, ["2020-01-19", "2020-02-18", "2020-06-17"], schema=COUNT_SCHEMA)
    assert both.count() == counts["2020-01-19"] + counts["2020-02-18"]
    assert scan_dates(spark, base, ["2021-01-01"]) is None


def test_date_scan_lists_only_the_requested_folder(spark, scratch):
    bank_layout(spark, scratch)
    base = os.path.join(scratch, "data", "input")
    files = scan_date(spark, base, "2020-02-18").inputFiles()
    assert files and all("/2020-02-18/" in f for f in files)


def test_part_files_skip_markers_checksums_and_tmp(spark, scratch):
    bank_layout(spark, scratch)
    folder = os.path.join(scratch, "data", "input", "2020-01-19")
    listed = list_part_files(spark, folder)
    assert len(listed) == 2 and all(os.path.basename(f).startswith("part-") and f.endswith(".parquet") for f in listed)
    first = scan_first_parts(spark, folder)
    assert first.inputFiles() == [listed[0]]
    assert scan_first_parts(spark, folder, max_files=None).count() == 8
    with pytest.raises(FileNotFoundError):
        scan_first_parts(spark, os.path.join(scratch, "data", "input", "2020-05-18"))


def test_first_part_counts_zero_row_files(spark, scratch):
    bank_layout(spark, scratch)
    folder = os.path.join(scratch, "data", "input", "2020-04-18")
    assert len(list_part_files(spark, folder)) == 1
    assert scan_first_parts(spark, folder).count() == 0


def test_uri_scan_matches_path_scan(spark, scratch):
    bank_layout(spark, scratch)
    folder = os.path.join(scratch, "data", "input", "2020-01-19")
    by_uri = scan_uri(spark, "file://" + folder, endpoint="http://store.invalid:9000")
    assert sorted(by_uri.collect()) == sorted(scan_parquet(spark, folder).collect())
    opts = object_store_options("http://store.invalid:9000")
    assert opts == {"fs.s3a.path.style.access": "true", "fs.s3a.endpoint": "http://store.invalid:9000"}
    assert "fs.s3a.access.key" not in opts and "fs.s3a.secret.key" not in opts


def test_overwrite_replaces_and_refuses_own_input(spark, scratch):
    out = os.path.join(scratch, "out")
    write_parquet(spark.range(5), out)
    write_parquet(spark.range(3), out)
    assert spark.read.parquet(out).count() == 3
    with pytest.raises(OutputHoldsInputError):
        write_parquet(spark.read.parquet(out).limit(1), out)
    assert spark.read.parquet(out).count() == 3


@pytest.mark.parametrize("spelling", ["{0}", "{0}/", "{0}/../{1}", "file://{0}", "relative"])
@pytest.mark.parametrize("name", ["plain", "my dir", "données"])
def test_overwrite_guard_sees_through_spellings(spark, scratch, name, spelling):
    folder = os.path.join(scratch, name)
    write_parquet(spark.range(4), folder)
    path = os.path.relpath(folder) if spelling == "relative" else spelling.format(folder, name)
    with pytest.raises(OutputHoldsInputError):
        write_parquet(spark.read.parquet(folder).limit(1), path)
    assert spark.read.parquet(folder).count() == 4


def test_create_only_keeps_old_rows(spark, scratch):
    out = os.path.join(scratch, "out")
    write_parquet(spark.range(5), out, mode="errorifexists")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(2), out, mode="errorifexists")
    assert spark.read.parquet(out).count() == 5


def test_row_cap_per_file(spark, scratch):
    out = os.path.join(scratch, "capped")
    write_parquet(spark.range(2500).repartition(1), out, max_rows_per_file=1000)
    sizes = sorted(
        r.n for r in spark.read.parquet(out).groupBy(F.col("_metadata.file_path")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    assert sizes == [500, 1000, 1000]
    assert len(glob.glob(os.path.join(out, "part-*"))) == 3


def test_folder_without_objects_does_not_exist(spark, scratch):
    bank_layout(spark, scratch)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        scan_date(spark, os.path.join(scratch, "data", "input"), "2020-05-18").count()
