"""End-to-end jobs composed from sources, operators and sinks.

* ``csv_total``   the CSV drop-folder total, per-file figures, bad-line quarantine
* ``daily_count`` one date's row count; counts and statuses for many dates in one scan
* ``extract``     first-part-file sample extracts and sample label checks
* ``rewrite``     row-capped writes and capped folder rewrites
* ``scheduled``   replays of scheduler requests, an upserted results table and an
  incremental count refresh, stored with one folder per date
* ``feed_copy``   copies of feeds between object stores, compared row by row
* ``folder_summaries`` card holders and amounts of any range of dates, from stored sketches
* ``activity``    use per card holder and fraud rates per terminal
* ``card_use``    a card's history before each use, terminals where cards may have been stolen
* ``merchants``   one name per merchant from names as typed
* ``quarantine``  rows with missing values stored apart
* ``reports``     one function per report over a folder of feed tables
"""
