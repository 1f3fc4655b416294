"""Conversations in the order of their replies, without quoted text.

Replies quote what they answer in lines that start with ``>``, once for each
level. Each unbroken run of lines of one level is a passage. The hash of its
words is looked up among those of whole earlier messages of the conversation.
Only passages not found that way are cut into lines and sentences, which are
looked up among those of earlier messages; the message that most of the
passage is found in is its source. The source of the least deep passages is the
message answered; without one it is the message before. Quotes are then
removed: the original is in the conversation already.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved

STRETCH = 4096
MARKS = r"^\s*(?:>\s?)+"


def _lines() -> Column:
    """Each line with its quote level (0: own words) and its text without the marks."""
    marked = F.transform(F.split("text", "\n"), lambda line: F.struct(F.regexp_extract(line, MARKS, 0).alias("marks"), line.alias("line")))
    level = lambda s: F.length(s["marks"]) - F.length(F.replace(s["marks"], F.lit(">"), F.lit("")))
    plain = lambda s: s["line"].substr(F.length(s["marks"]) + 1, F.length(s["line"]))
    return F.transform(marked, lambda s: F.struct(level(s).alias("level"), plain(s).alias("line")))


def _passages() -> Column:
    """Unbroken runs of lines of one level, in order: ``level, text``."""
    before = lambda i: F.get("lines", i - 1)["level"]
    border = lambda s, i: F.when(before(i).eqNullSafe(s["level"]), "\n").otherwise(F.concat(F.lit("\0"), s["level"], F.lit("\0")))
    runs = F.split(F.array_join(F.transform("lines", lambda s, i: F.concat(border(s, i), F.translate(s["line"], "\0", " "))), ""), "\0")
    levels = F.filter(runs, lambda _, i: i % 2 == 1)
    texts = F.filter(runs, lambda _, i: (i % 2 == 0) & (i > 0))
    return F.zip_with(levels, texts, lambda level, text: F.struct(level.cast("int").alias("level"), text.alias("text")))


def _parts(text: Column) -> Column:
    """The lines and sentences of a text, wrapped or not, and each two sentences that follow each other."""
    sentences = F.split(F.regexp_replace(text, r"\s+", " "), r"(?<=[.!?]) ")
    pairs = F.zip_with(sentences, F.slice(sentences, 2, F.size(sentences)), lambda a, b: F.concat(a, F.lit(" "), b))
    parts = F.flatten(F.array(F.split(text, r"\n|(?<=[.!?])\s+"), F.split(text, "\n"), sentences, pairs))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p.isNotNull()), words_of))


def _sources(parts: DataFrame) -> DataFrame:
    """The source of each quoted passage: ``message, passage, level, answered``.

    ``parts (message, conversation, turn, passage, level, words)`` are texts
    quoted and, at level 0, said. Each counts, by its length, for the latest
    earlier turn that says it.
    """
    keys = ["conversation", "key", "turn"]
    parts = parts.where("words <> ''").select(
        "message", "conversation", "turn", "passage", "level", F.xxhash64("words").alias("key"), F.length("words").alias("size")
    )
    parts = saved(parts, "message-parts")
    said = parts.groupBy(*keys).agg(F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("value"))
    said = _carried(said, "answered", ["conversation", "key"]).where("answered IS NOT NULL").select(*keys, "answered")
    found = parts.where("level > 0").join(said, keys).groupBy("message", "passage", "level", "answered").agg(F.sum("size").alias("size"))
    return found.groupBy("message", "passage", "level").agg(F.max(F.struct("size", "answered"))["answered"].alias("answered"))


def _links(messages: DataFrame) -> DataFrame:
    """For each message with a source: ``message``, ``answered`` and ``quotes``."""
    place = ["message", "conversation", "turn"]
    passages = messages.select(*place, F.posexplode("passages").alias("passage", "own")).select(*place, "passage", "own.*")
    quoted = passages.where("level > 0")
    whole = messages.select(*place, F.lit(-1).alias("passage"), F.lit(0).alias("level"), "text").unionAll(quoted)
    found = saved(_sources(whole.withColumn("words", words_of(F.col("text")))), "whole-passages")

    rest = saved(quoted.join(found, ["message", "passage"], "left_anti"), "other-passages")
    said = passages.where("level = 0").join(rest.select("conversation").distinct(), "conversation", "left_semi")
    parts = rest.unionByName(said).select(*place, "passage", "level", F.explode(_parts(F.col("text"))).alias("words"))
    sources = found.unionAll(_sources(parts))
    return sources.groupBy("message").agg(
        F.max(F.struct(-F.col("level"), F.col("answered").alias("answered")))["answered"].alias("answered"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("passage", "level", "answered"))),
            lambda q: F.struct(q["level"].alias("level"), q["answered"].alias("turn")),
        ).alias("quotes"),
    )


def _carried(turns: DataFrame, name: str, keys: Sequence[str] = ("conversation",)) -> DataFrame:
    """The largest ``value`` at any earlier turn with the same ``keys``, as column ``name``.

    Windows run over stretches of turns, so that a very long conversation is
    dealt out as well; a row per stretch carries the value on.
    """
    turns = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    within = Window.partitionBy(*keys, "stretch").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*keys).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy(*keys, "stretch").agg(F.max("value").alias("top"))
    totals = totals.select(*keys, "stretch", F.max("top").over(across).alias("top"))
    return turns.withColumn("own", F.max("value").over(within)).join(totals, [*keys, "stretch"]).withColumn(
        name, F.greatest("own", "top")
    ).drop("own", "top", "stretch")


def words_of(text: Column) -> Column:
    """The words of a text, whatever its case, spacing and punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def reply_order(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Messages with their quotes removed and linked to the message they answer.

    Returns a row per distinct message: ``conversation, turn, role, text``
    (without quoted lines), ``quote_levels`` (deepest level it had),
    ``reply_to`` (turn answered: the latest source of its least deep quoted
    passages with one; else the turn before; null for the first), ``linked``
    (a quotation shows it), ``quotes`` (``level`` and source ``turn`` of each
    quoted passage with a source, in text order) and ``branch`` (the turn at
    which this run of replies left the order of turns, else null).
    Sorted by ``branch`` and ``turn``, each run reads as one exchange.

    Rows without a conversation or turn stand alone. A null text counts as
    empty. Equal rows are one message; of different ones with the same turn
    all are kept, and a reply points at the turn.
    """
    rows = messages.select(
        F.col(conversation).cast("bigint").alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
        F.col(role).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("message", F.xxhash64("conversation", "turn", "role", "text")).withColumn("lines", _lines())
    own = F.transform(F.filter("lines", lambda s: s["level"] == 0), lambda s: s["line"])
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "message", "conversation", "turn", "role",
        F.trim(F.array_join(own, "\n")).alias("text"),
        F.array_max(F.transform("lines", lambda s: s["level"])).alias("quote_levels"), _passages().alias("passages"),
    )
    rows = saved(rows, "messages")

    # Links and turns are worked out on numbers alone; texts are only joined to them at the end.
    heads = rows.groupBy("message", "conversation", "turn").agg(F.min("row").alias("row"))
    placed = "conversation IS NOT NULL AND turn IS NOT NULL"
    turns = heads.where(placed).select("conversation", "turn").distinct()
    turns = _carried(turns.withColumn("value", F.col("turn")), "before").drop("value")
    linked = heads.join(_links(rows.where(placed)), "message", "left").join(turns, ["conversation", "turn"], "left")
    linked = saved(linked, "linked-messages")
    jumps = linked.where(placed).groupBy("conversation", "turn").agg(
        F.max(F.when(F.col("answered") < F.col("before"), F.col("turn"))).alias("value")
    )
    branches = _carried(jumps, "earlier").select("conversation", "turn", F.coalesce("value", "earlier").alias("branch"))
    linked = linked.join(branches, ["conversation", "turn"], "left").drop("conversation", "turn", "message")
    return rows.drop("passages").join(linked, "row").select(
        "conversation", "turn", "role", "text", "quote_levels", F.coalesce("answered", "before").alias("reply_to"),
        F.col("answered").isNotNull().alias("linked"),
        F.coalesce("quotes", F.array().cast("array<struct<level:int,turn:bigint>>")).alias("quotes"), "branch",
    )
