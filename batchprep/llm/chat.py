"""Format reply trees as chat conversations.

Messages name their parent. Self-joins that double their reach on each pass give
every leaf its path from the root; branches are ranked by the score of their
messages, and each chosen path becomes one formatted text with loss spans over
the assistant's turns.

A text may itself contain control strings. Inside turns they get a backslash
after their first character, one more than they had, so reading back is exact and
other text stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchprep.llm.common import materialize

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character of a control string, as a pattern: the marks above and those of other chat formats.
CONTROL_TAIL = r"(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add a backslash to every control string; a null text becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + CONTROL_TAIL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL_TAIL, "$1$2")


def root_paths(messages: DataFrame) -> DataFrame:
    """Path of every leaf as rows (``tree_id``, ``leaf``, ``message_id``, ``depth`` from the leaf).

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id`` (null at a root).
    Each pass joins known ancestors with their own ancestors, so a thread of n
    turns takes about log2(n) passes. A parent that does not exist ends the path, and
    so does a reply to itself. Messages whose replies lead into a circle have no root
    and are left out.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    links = materialize(
        nodes.where("parent_id <> message_id").join(parents, ["tree_id", "parent_id"]), "chat-links"
    )
    leaves = nodes.join(links.select("tree_id", F.col("parent_id").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("depth"))
    # ``jumps`` leads from a message to its ancestor ``reach`` replies above.
    jumps, reach = links.withColumnRenamed("parent_id", "up"), 1
    longest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while not jumps.isEmpty():
        if reach > longest:
            # More replies above a message than its tree has: they go round in a circle.
            rootless = jumps.select("tree_id", "message_id").distinct()
            return root_paths(messages.join(rootless, ["tree_id", "message_id"], "left_anti"))
        above = paths.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("up").alias("message_id"), (F.col("depth") + reach).alias("depth")
        )
        paths = materialize(paths.unionByName(above), "chat-paths")
        onward = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        jumps = materialize(
            jumps.join(onward, ["tree_id", "up"]).select("tree_id", "message_id", F.col("next").alias("up")), "chat-jumps"
        )
        reach *= 2
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every tree, each as one conversation.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id``,
    ``role``, ``text`` and ``score``. Branches rank by mean score, then length,
    then leaf id; missing scores count as 0. Returns ``tree_id``, ``leaf``,
    ``rank``, ``n_turns``, ``formatted`` and ``loss_spans`` (code points, end
    exclusive, over escaped assistant texts). Null roles and texts count as empty.
    Messages with a null ``tree_id`` form one tree.
    """
    # Inside a struct, null equals null.
    tree = F.struct(F.col("tree_id").alias("id")).alias("tree_id")
    messages = materialize(messages.select(tree, "message_id", "parent_id", "role", "text", "score"), "chat-messages")
    paths = root_paths(messages)
    scores = messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    ranked = paths.join(scores, ["tree_id", "message_id"]).groupBy("tree_id", "leaf").agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_turns")
    )
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("n_turns"), "leaf")
    chosen = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    turns = paths.join(chosen.select("tree_id", "leaf", "rank", "n_turns"), ["tree_id", "leaf"]).join(
        messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    so_far = Window.partitionBy("tree_id", "leaf").orderBy(F.desc("depth"))
    pieces = (
        turns.withColumn("head", head).withColumn("body", body)
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.sum(F.length("piece")).over(so_far) - F.length("body") - len(END))
    )
    loss = F.when(F.col("role") == TRAINED_ROLE, F.struct("start", (F.col("start") + F.length("body")).alias("end")))
    rows = F.array_sort(F.collect_list(F.struct("start", "piece")))
    return pieces.groupBy("tree_id", "leaf", "rank", "n_turns").agg(
        F.array_join(rows["piece"], "").alias("formatted"), F.array_sort(F.collect_list(loss)).alias("loss_spans")
    ).withColumn("tree_id", F.col("tree_id.id"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation as an array of (``role``, ``text``)."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, 2, F.size(parts) - 1)
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
    ))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, unescaped and joined without a separator."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        formatted.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    )), "")


def threads(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees without branches.

    Every row is a reply to the row before it. Rows of one turn are ordered by
    role and text, nulls first, and repeated rows all stay.
    """
    order = Window.partitionBy(id_col).orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(
        F.col(id_col).alias("tree_id"), place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"),
    )


def digests(formatted: DataFrame) -> DataFrame:
    """What :func:`format_trees` wrote, read back: turns, text under the loss mask, and lengths.

    Turns are hashed as role, line break, text, line break; ``loss_chars`` counts
    the unescaped text under the mask.
    """
    turns = read_turns(F.col("formatted"))
    as_text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = read_loss_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        F.col("tree_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        F.sha2(as_text.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
