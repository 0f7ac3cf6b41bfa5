"""DataFrame → DataFrame operators.

* ``aggregates`` scalar results, empty guard, sums, counts, value counts, label pick
* ``sampling``   head, pinned sample, preview, seeded random sample
* ``inspect``    dataset description, schema comparison, label columns per feed
* ``quality``    duplicates, late arrivals, label distributions and resolution,
  latest row per id, a cleaned partner feed
* ``inventory``  date statuses, rows per file, folder inventories
"""
