"""Find names that are written almost alike, without comparing all with all.

Cut a name into four parts: two typing errors leave at least two of them whole. So a
name is put into one block for every choice of two parts that may be spoilt, by the
hash of all the others, and a name that is up to two letters longer into the blocks
where its letters stand after such errors. Where many names share a block (branches
that differ in a number, say), only the spoilt parts are left to compare, and these
are cut into four again. Blocks that stay large thus hold names that differ in a
few letters at one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

#: A block that would give more pairs than this is divided again.
BLOCK_PAIRS = 10_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _divide(rows: DataFrame) -> DataFrame:
    """Put every row into the blocks of its ``rest``.

    ``extra`` letters more than its partner and a largest ``shift`` of letters between
    the two spoilt parts say which partners a row looks for; both are 0 for the shorter name.
    """
    cuts = [(i, j, s) for i in range(4) for j in range(i + 1, 4) for s in range(3 if j > i + 1 else 1)]
    choices = ", ".join(f"named_struct('i', {i}, 'j', {j}, 's', {s})" for i, j, s in cuts)
    return (
        rows.selectExpr("*", "length(rest) - extra AS size", f"explode(array({choices})) AS cut").where("cut.s <= shift")
        .selectExpr(
            "*", "cut.s AS s", "cut.i * size div 4 AS a", "(cut.i + 1) * size div 4 AS b",
            "cut.j * size div 4 AS c", "(cut.j + 1) * size div 4 AS d",
        )
        .selectExpr(
            "xxhash64(block, size, cut.i, cut.j, substring(rest, 1, int(a)), substring(rest, int(b + s + 1), int(c - b)),"
            " substring(rest, int(d + extra + 1))) AS block",
            "concat(substring(rest, int(a + 1), int(b + s - a)), substring(rest, int(c + s + 1), int(d + extra - c - s))) AS rest",
            "extra", "shift", "longer", "name",
        )
    )


def close_names(names: DataFrame, letters_per_error: int = 8) -> DataFrame:
    """All ordered pairs (``name``, ``other``, ``distance``) of different names at most two errors apart.

    ``names`` has distinct ``name``. An error is a letter put in, left out or replaced.
    Two names may differ by one error for every ``letters_per_error`` letters of the
    longer one, and by two at most. Null names have no partner.
    """
    text = names.where(F.length("name") >= letters_per_error - 1).select(F.lit(0).cast("long").alias("block"), "name")
    sides = "inline(array(" + ", ".join(
        f"named_struct('extra', {extra}, 'shift', {shift}, 'longer', {longer})"
        for extra, shift, longer in ((0, 0, "false"), (0, 1, "true"), (1, 1, "true"), (2, 2, "true"))
    ) + "))"
    rows = text.selectExpr("block", "name AS rest", "name", sides).where(
        f"NOT longer OR length(name) >= {letters_per_error} * greatest(extra, 1)"
    )
    found = []
    while True:
        rows = _stored(_divide(rows), "name-blocks")
        size = rows.groupBy("block").agg(
            (F.count_if(~F.col("longer")) * F.count_if("longer")).alias("pairs"), F.min(F.length("rest")).alias("letters")
        )
        large = _stored(size.where(f"pairs > {BLOCK_PAIRS} AND letters > 2").select("block"), "large-name-blocks")
        small = rows.join(large, "block", "left_anti")
        others = small.where("longer").select("block", F.col("name").alias("other"))
        pairs = small.where("NOT longer").select("block", "name").join(others, "block").where("name <> other")
        found.append(pairs.select("name", "other"))
        if large.isEmpty():
            break
        rows = rows.join(large, "block", "left_semi")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    longest = F.greatest(F.length("name"), F.length("other"))
    close = (
        pairs.withColumn("distance", F.levenshtein("name", "other", 2))
        .where((F.col("distance") > 0) & (F.col("distance") * letters_per_error <= longest))
    )
    both = F.array(F.struct("name", "other", "distance"), F.struct(F.col("other").alias("name"), F.col("name").alias("other"), "distance"))
    return close.select(F.inline(both)).distinct()
