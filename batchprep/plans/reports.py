"""Reports over a lake folder of feed tables.

Each function takes ``(spark, lake_dir)`` where ``lake_dir`` holds the tables
as ``{name}.parquet``: ``transactions`` (bank feed), ``partner_transactions``
(partner feed) and ``landing_files`` (listing of landed objects). Each returns
a DataFrame and is a thin composition of the operators; the ``*_SQL``
constants state the same results in plain SQL over those tables, for checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_strings
from ..operators import aggregates, inspect, inventory, quality, sampling
from ..sinks.parquet import check_not_input, write_parquet
from ..sources.tables import read_table

BANK, PARTNER, LISTING = "transactions", "partner_transactions", "landing_files"
SPAN_FIRST, SPAN_LAST = "2024-03-01", "2024-05-30"


def _feeds(spark: SparkSession, lake_dir: str) -> dict[str, DataFrame]:
    return {BANK: read_table(spark, lake_dir, BANK), PARTNER: read_table(spark, lake_dir, PARTNER)}


LANDED_BYTES_TOTAL_SQL = "SELECT CAST(sum(size_bytes) AS BIGINT) AS result FROM landing_files"


def landed_bytes_total(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Total bytes of every landed object, markers and stray files included."""
    listing = read_table(spark, lake_dir, LISTING)
    return aggregates.as_result(listing, F.sum("size_bytes").cast("bigint"))


BANK_AMOUNT_TOTAL_SQL = "SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS result FROM transactions"


def bank_amount_total(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sum of the bank feed's amounts, exact to the cent, repeats counted."""
    return aggregates.total(read_table(spark, lake_dir, BANK), "amount")


BANK_ROW_COUNT_SQL = "SELECT count(*) AS result FROM transactions"


def bank_row_count(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All rows of the bank feed, repeats and null-holding rows included."""
    return aggregates.row_count(read_table(spark, lake_dir, BANK))


BANK_LABEL_DISTRIBUTION_SQL = 'SELECT tx_fraud, count(*) AS "count" FROM transactions GROUP BY tx_fraud'


def bank_label_distribution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows per fraud-label value over the whole bank feed."""
    return aggregates.value_counts(read_table(spark, lake_dir, BANK), "tx_fraud")


def bank_head(spark: SparkSession, lake_dir: str, n: int = 5, order_by: str | None = None) -> DataFrame:
    """At most ``n`` bank-feed rows, all columns; any rows unless ordered."""
    return sampling.head(read_table(spark, lake_dir, BANK), n, order_by)


BANK_DESCRIPTION_SQL = """
SELECT t.ordinal, t.column_name, t.data_type, t.nullable, (SELECT count(*) FROM transactions) AS row_count
FROM (VALUES (1, 'tx_id', 'bigint', true), (2, 'tx_ts', 'timestamp_ntz', true),
             (3, 'batch_date', 'string', true), (4, 'file_name', 'string', true),
             (5, 'customer_id', 'bigint', true), (6, 'terminal_id', 'bigint', true),
             (7, 'channel', 'string', true), (8, 'amount', 'decimal(12,2)', true),
             (9, 'tags', 'array<string>', true), (10, 'tx_fraud', 'int', true),
             (11, 'note', 'string', true)) t(ordinal, column_name, data_type, nullable)
"""


def bank_description(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The bank feed's columns in stored order with types, nullability and row count."""
    return inspect.describe_dataset(read_table(spark, lake_dir, BANK))


PARTNER_PREVIEW_SQL = """
SELECT CAST(tx_id AS VARCHAR) AS tx_id,
       CASE WHEN length(merchant) > 20 THEN substr(merchant, 1, 17) || '...' ELSE merchant END AS merchant,
       CASE WHEN length(fraud_tx) > 20 THEN substr(fraud_tx, 1, 17) || '...' ELSE fraud_tx END AS fraud_tx
FROM partner_transactions ORDER BY partner_transactions.tx_id LIMIT 5
"""


def partner_preview(spark: SparkSession, lake_dir: str, n: int = 5, width: int = 20) -> DataFrame:
    """The partner feed's first rows by id as text, long cells cut to ``width``."""
    return sampling.preview(
        read_table(spark, lake_dir, PARTNER), n, width, order_by="tx_id", columns=["tx_id", "merchant", "fraud_tx"]
    )


def feed_label_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Which label spelling each feed carries, with its column list."""
    return inspect.label_column_pick(spark, _feeds(spark, lake_dir))


FEED_LABEL_DISTRIBUTIONS_SQL = """
SELECT 'transactions' AS dataset, 'tx_fraud' AS label_column, CAST(tx_fraud AS VARCHAR) AS label, count(*) AS "count"
FROM transactions GROUP BY 3
UNION ALL
SELECT 'partner_transactions', 'fraud_tx', fraud_tx, count(*) FROM partner_transactions GROUP BY 3
"""


def feed_label_distributions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each feed's label distribution, finding its label among the known spellings."""
    return quality.label_distribution_by_dataset(_feeds(spark, lake_dir))


FEED_SCHEMA_DRIFT_SQL = """
SELECT * FROM (VALUES
  ('tx_id', 'bigint', 'bigint', true), ('tx_ts', 'timestamp_ntz', 'timestamp_ntz', true),
  ('batch_date', 'string', 'string', true), ('file_name', 'string', 'string', true),
  ('customer_id', 'bigint', 'bigint', true), ('terminal_id', 'bigint', 'bigint', true),
  ('channel', 'string', NULL, false), ('amount', 'decimal(12,2)', 'double', false),
  ('tags', 'array<string>', NULL, false), ('tx_fraud', 'int', NULL, false),
  ('note', 'string', NULL, false), ('merchant', NULL, 'string', false),
  ('currency', NULL, 'string', false), ('fraud_tx', NULL, 'string', false)
) t(column_name, left_type, right_type, same_type)
"""


def feed_schema_drift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Column-by-column comparison of the bank and partner feeds' schemas."""
    feeds = _feeds(spark, lake_dir)
    return inspect.schema_compare(spark, feeds[BANK], feeds[PARTNER])


BANK_LATE_ARRIVALS_SQL = """
SELECT batch_date, CAST(date_diff('day', CAST(tx_ts AS DATE), CAST(batch_date AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS n_rows
FROM transactions GROUP BY 1, 2
"""


def bank_late_arrivals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bank-feed rows per folder by days between event date and folder date."""
    return quality.late_arrival_counts(read_table(spark, lake_dir, BANK))


BANK_DUPLICATES_SQL = """
WITH d AS (SELECT tx_id, tx_ts, batch_date, file_name, customer_id, terminal_id, channel, amount,
                  tags, tx_fraud, note, count(*) AS c
           FROM transactions GROUP BY ALL)
SELECT tx_id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       count(DISTINCT batch_date) AS n_folders,
       count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS n_amounts
FROM d GROUP BY tx_id HAVING sum(c) >= 2
"""


def bank_duplicates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bank-feed ids on several rows: copies, re-deliveries and corrections."""
    return quality.duplicate_report(read_table(spark, lake_dir, BANK))


BANK_DAILY_LABELS_SQL = 'SELECT batch_date, tx_fraud, count(*) AS "count" FROM transactions GROUP BY 1, 2'


def bank_daily_labels(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Bank-feed rows per date folder and fraud-label value."""
    return quality.daily_label_distribution(read_table(spark, lake_dir, BANK))


FEED_DAILY_COUNTS_SQL = """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS batch_date
              FROM range(DATE '2024-03-01', DATE '2024-05-31', INTERVAL 1 DAY) r(d)),
     ds AS (SELECT * FROM (VALUES ('transactions'), ('partner_transactions')) v(dataset)),
     listed AS (SELECT DISTINCT dataset, batch_date FROM landing_files),
     rows AS (SELECT 'transactions' AS dataset, batch_date, count(*) AS n FROM transactions GROUP BY 2
              UNION ALL SELECT 'partner_transactions', batch_date, count(*) FROM partner_transactions GROUP BY 2)
SELECT ds.dataset, days.batch_date,
       CASE WHEN l.batch_date IS NULL THEN NULL ELSE coalesce(r.n, 0) END AS n_rows,
       CASE WHEN l.batch_date IS NULL THEN 'missing' WHEN coalesce(r.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM ds CROSS JOIN days
LEFT JOIN listed l ON l.dataset = ds.dataset AND l.batch_date = days.batch_date
LEFT JOIN rows r ON r.dataset = ds.dataset AND r.batch_date = days.batch_date
"""


def feed_daily_counts(
    spark: SparkSession, lake_dir: str, first: str = SPAN_FIRST, last: str = SPAN_LAST
) -> DataFrame:
    """Every date of the span with its row count and status, for both feeds."""
    return inventory.daily_row_counts(
        day_strings(spark, first, last), _feeds(spark, lake_dir), read_table(spark, lake_dir, LISTING)
    )


PART_FILE_ROW_COUNTS_SQL = """
WITH rows AS (SELECT 'transactions' AS dataset, file_name, count(*) AS n FROM transactions GROUP BY 2
              UNION ALL SELECT 'partner_transactions', file_name, count(*) FROM partner_transactions GROUP BY 2)
SELECT l.file_path, l.dataset, coalesce(r.n, 0) AS n_rows
FROM landing_files l LEFT JOIN rows r ON r.dataset = l.dataset AND r.file_name = l.file_path
WHERE regexp_extract(l.file_path, '[^/]*$') LIKE 'part-%.parquet'
"""


def part_file_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rows in every listed part file of both feeds; zero-row files show 0."""
    return inventory.file_row_counts(read_table(spark, lake_dir, LISTING), _feeds(spark, lake_dir))


LANDING_FOLDER_INVENTORY_SQL = """
WITH files AS (SELECT 'transactions' AS dataset, file_name FROM transactions
               UNION SELECT 'partner_transactions', file_name FROM partner_transactions),
     rows AS (SELECT 'transactions' AS dataset, batch_date, count(*) AS n FROM transactions GROUP BY 2
              UNION ALL SELECT 'partner_transactions', batch_date, count(*) FROM partner_transactions GROUP BY 2),
     l AS (SELECT l.*, regexp_extract(file_path, '[^/]*$') LIKE 'part-%.parquet' AS is_part,
                  f.file_name IS NOT NULL AS has_rows
           FROM landing_files l LEFT JOIN files f ON f.dataset = l.dataset AND f.file_name = l.file_path)
SELECT l.dataset, l.batch_date, count(*) AS n_objects,
       count(*) FILTER (WHERE is_part) AS n_part_files,
       count(*) FILTER (WHERE is_part AND NOT has_rows) AS n_empty_part_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(landed_ts) AS first_landed, max(landed_ts) AS last_landed,
       coalesce(any_value(r.n), 0) AS n_rows
FROM l LEFT JOIN rows r ON r.dataset = l.dataset AND r.batch_date = l.batch_date
GROUP BY l.dataset, l.batch_date
"""


def landing_folder_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Objects, part files, empty part files, bytes, landing times and rows per folder."""
    return inventory.folder_inventory(read_table(spark, lake_dir, LISTING), _feeds(spark, lake_dir))


def bank_balanced_sample(spark: SparkSession, lake_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """``n`` random bank-feed rows of every folder, so that each day weighs the same."""
    return sampling.balanced_sample(read_table(spark, lake_dir, BANK), n, seed)


def bank_sampled_fraud_rate(spark: SparkSession, lake_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-folder fraud rate estimated from a seeded Bernoulli sample of rows.

    Reads the label and folder columns only; the sample is drawn on each task
    before the aggregate, so the shuffle carries one partial row per folder.
    """
    kept = sampling.random_sample(read_table(spark, lake_dir, BANK), fraction, seed).select("batch_date", "tx_fraud")
    return (
        kept.where(F.col("tx_fraud").isNotNull())
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("n_sampled"), F.avg(F.col("tx_fraud").cast("double")).alias("fraud_rate"))
    )


def bank_random_sample(
    spark: SparkSession, lake_dir: str, output_path: str | None = None, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Store a seeded ~``fraction`` Bernoulli sample of the bank feed; return it read back.

    The draw happens on each task while scanning, so the job is one pass with
    no shuffle; the write replaces any earlier sample.
    """
    from ..session import work_dir

    path = output_path or work_dir(spark, "random-sample")
    feed = read_table(spark, lake_dir, BANK)
    write_parquet(sampling.random_sample(feed, fraction, seed), path, mode="overwrite")
    return spark.read.schema(feed.schema).parquet(path)


def partner_pinned_sample(spark: SparkSession, lake_dir: str, output_path: str | None = None, n: int = 5) -> DataFrame:
    """Take ``n`` partner rows once; count, store and preview those same rows.

    Returns the stored sample read back. The count and the preview come from
    the same pinned rows (see :func:`sampling.pinned_sample`).
    """
    from ..session import work_dir

    path = output_path or work_dir(spark, "pinned-sample")
    feed = read_table(spark, lake_dir, PARTNER)
    check_not_input(feed, path)
    sample = sampling.pinned_sample(feed, n)
    counted = sample.count()
    write_parquet(sample, path, mode="overwrite", guard_inputs=False)
    shown = sampling.preview(sample, n)
    if shown.count() != counted:
        raise RuntimeError("preview and count disagree on the pinned sample")
    return spark.read.schema(feed.schema).parquet(path)


PARTNER_DAY_OVERWRITE_SQL = "SELECT * FROM partner_transactions WHERE batch_date = '2024-03-02'"


def partner_day_overwrite(
    spark: SparkSession, lake_dir: str, output_path: str | None = None, first: str = "2024-03-01", second: str = "2024-03-02"
) -> DataFrame:
    """Write one partner day to a path, then another day over it; return what remains.

    The second write replaces the first, so reruns never accumulate rows.
    """
    from ..session import work_dir

    path = output_path or work_dir(spark, "overwrite-sink")
    feed = read_table(spark, lake_dir, PARTNER)
    write_parquet(feed.where(F.col("batch_date") == first), path, mode="overwrite")
    write_parquet(feed.where(F.col("batch_date") == second), path, mode="overwrite")
    return spark.read.schema(feed.schema).parquet(path)


PARTNER_DAY_CREATE_ONLY_SQL = "SELECT * FROM partner_transactions WHERE batch_date = '2024-03-01'"


def partner_day_create_only(
    spark: SparkSession, lake_dir: str, output_path: str | None = None, first: str = "2024-03-01", second: str = "2024-03-02"
) -> DataFrame:
    """Write one partner day to a new path; a second, create-only write must fail.

    Returns the path's rows afterwards: exactly the first day's.
    """
    from pyspark.errors import AnalysisException

    from ..session import work_dir

    path = output_path or work_dir(spark, "create-only-sink")
    feed = read_table(spark, lake_dir, PARTNER)
    write_parquet(feed.where(F.col("batch_date") == first), path, mode="errorifexists")
    try:
        write_parquet(feed.where(F.col("batch_date") == second), path, mode="errorifexists")
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError(f"create-only write to existing {path} did not fail")
    return spark.read.schema(feed.schema).parquet(path)


CSV_BAD_LINES_SQL = r"""
WITH l AS (SELECT * FROM csv_lines WHERE regexp_matches(file_path, '^input_data/[^/]*\.csv$')),
     f AS (SELECT *, CASE WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)" *(?:,|$)')
                          THEN regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)" *(?:,|$)', 1), '\\(.)', '\1', 'g')
                          WHEN regexp_matches(line, '^"((?:[^"\\]|\\.)*)$')
                          THEN regexp_replace(regexp_extract(line, '^"((?:[^"\\]|\\.)*)$', 1), '\\(.)', '\1', 'g')
                          ELSE split_part(line, ',', 1) END AS field
           FROM l WHERE NOT (line = '' OR regexp_matches(line, '^ +$') OR starts_with(line, '#')))
SELECT file_path, line_no, line FROM f
WHERE NOT (regexp_matches(field, '^[+-]?\p{Nd}+$')
           AND (TRY_CAST(field AS INTEGER) IS NOT NULL
                OR (NOT regexp_matches(field, '^[+-]?[0-9]+$')
                    AND length(regexp_replace(field, '^[+-]?0*', '')) <= 9)))
"""


def csv_quarantine(spark: SparkSession, lake_dir: str, output_path: str | None = None) -> DataFrame:
    """Store the drop-folder CSV lines that give a row but no usable integer.

    Reads the line table (``csv_lines``: file, line number, text), keeps the
    bad lines with their position in a table of their own, apart from the
    totals, and returns it read back.
    """
    from ..session import work_dir
    from .csv_total import csv_bad_lines

    path = output_path or work_dir(spark, "csv-bad-lines")
    bad = csv_bad_lines(read_table(spark, lake_dir, "csv_lines"))
    write_parquet(bad, path, mode="overwrite")
    return spark.read.schema(bad.schema).parquet(path)


def bank_capped_rewrite(
    spark: SparkSession, lake_dir: str, output_path: str | None = None, max_rows_per_file: int = 100_000
) -> DataFrame:
    """Rewrite the bank feed into ``batch_date=…`` folders with no file over the cap."""
    from ..session import work_dir
    from .rewrite import capped_folder_rewrite

    path = output_path or work_dir(spark, "capped-rewrite")
    return capped_folder_rewrite(read_table(spark, lake_dir, BANK), path, max_rows_per_file)


LATEST_TRANSACTIONS_SQL = """
SELECT x.* FROM (
  SELECT arg_max(t, (batch_date IS NOT NULL, batch_date, file_name IS NOT NULL, file_name,
                     tx_ts IS NOT NULL, tx_ts, customer_id IS NOT NULL, customer_id,
                     terminal_id IS NOT NULL, terminal_id, channel IS NOT NULL, channel,
                     amount IS NOT NULL, amount, tags IS NOT NULL, array_to_string(tags, chr(31)),
                     tx_fraud IS NOT NULL, tx_fraud, note IS NOT NULL, note)) AS x
  FROM transactions t GROUP BY tx_id)
"""


def latest_transactions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The bank feed with one row per transaction id: its latest delivery.

    Exact copies collapse and re-deliveries or corrections in later folders
    replace earlier ones, giving the table downstream models should read.
    """
    return quality.latest_rows(read_table(spark, lake_dir, BANK))


UNIFIED_LABEL_COUNTS_SQL = """
WITH raw AS (SELECT 'transactions' AS dataset, 'tx_fraud' AS label_column, CAST(tx_fraud AS VARCHAR) AS v FROM transactions
             UNION ALL SELECT 'partner_transactions', 'fraud_tx', fraud_tx FROM partner_transactions),
     n AS (SELECT *, CASE WHEN lower(trim(v)) IN ('1', '1.0', 'true', 't', 'yes', 'y') THEN 1
                          WHEN lower(trim(v)) IN ('0', '0.0', 'false', 'f', 'no', 'n') THEN 0 END AS label
           FROM raw)
SELECT dataset, label_column, label, count(*) AS "count",
       count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS n_spellings
FROM n GROUP BY 1, 2, 3
"""


def unified_label_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Both feeds' labels resolved to 1 / 0 / null, with rows and raw spellings per value."""
    return quality.unified_label_counts(_feeds(spark, lake_dir))


PARTNER_CLEAN_FEED_SQL = """
WITH one AS (
  SELECT x.* FROM (
    SELECT arg_max(p, (batch_date IS NOT NULL, batch_date, file_name IS NOT NULL, file_name,
                       tx_ts IS NOT NULL, tx_ts, customer_id IS NOT NULL, customer_id,
                       terminal_id IS NOT NULL, terminal_id, merchant IS NOT NULL, merchant,
                       amount IS NOT NULL, amount, currency IS NOT NULL, currency,
                       fraud_tx IS NOT NULL, fraud_tx)) AS x
    FROM partner_transactions p GROUP BY tx_id))
SELECT tx_id, tx_ts, batch_date, customer_id, terminal_id, trim(merchant) AS merchant,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       upper(trim(currency)) AS currency,
       CASE WHEN lower(trim(fraud_tx)) IN ('1', '1.0', 'true', 't', 'yes', 'y') THEN 1
            WHEN lower(trim(fraud_tx)) IN ('0', '0.0', 'false', 'f', 'no', 'n') THEN 0 END AS fraud
FROM one
"""


def partner_clean_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The partner feed with one row per id, a typed label and tidy codes."""
    return quality.clean_partner_rows(read_table(spark, lake_dir, PARTNER))
