"""Dropping boilerplate lines by a tree of line templates.

As log parsers do, each line takes a path of fixed depth: its number of words,
then its leading words, with fields that vary (anything that holds a digit)
read as ``<*>``. Lines that end in one leaf share a template if they agree in
most other places too; places where they differ become ``<*>`` as well. Lines
that don't share it take a further step, by the commonest of their words that
the leaf as a whole doesn't have, and are compared again there.

A template is boilerplate when it recurs in many unrelated documents. Copies
of a document also repeat its lines, but all in the same surroundings, so a
template counts once for each kind of surroundings: the words that open the
longest other line of the document. Whole copies are left to document
deduplication.

Everything here is DataFrame functions; texts of lines are only shuffled for
leaves that many documents share, and after equal lines were merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved

FIELD = "<*>"
#: A word with a digit in it; the quantifiers never step back, so long words cost no more.
VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*+"
LEADING = 3
KEY = ["row_key", "id_key"]


def _lines(texts: DataFrame) -> DataFrame:
    """A row per line that is not blank: ``row_key, id_key, place, masked, words, leaf, around``."""
    sized = F.transform("lines", lambda line: F.named_struct(F.lit("n"), F.octet_length(line), F.lit("line"), line))
    opening = lambda line: F.xxhash64(F.substring_index(line, " ", 8))
    rows = texts.withColumn("lines", F.split("text", "\n")).withColumn("longest", F.array_max(sized)["line"])
    next_longest = F.array_max(F.filter(sized, lambda s: s["line"] != F.col("longest")))["line"]
    # Worked out before the lines part, or each line would look through all of them again.
    rows = rows.select(
        *KEY, "lines", F.xxhash64("longest").alias("top"), opening(F.col("longest")).alias("first"), opening(next_longest).alias("second")
    )
    rows = rows.select(*KEY, "top", "first", "second", F.posexplode("lines").alias("place", "line"))
    rows = rows.withColumn("around", F.when(F.xxhash64("line") == F.col("top"), F.col("second")).otherwise(F.col("first")))
    rows = rows.drop("top", "first", "second")
    rows = rows.withColumn("line", F.trim("line")).where("line <> ''")
    # Most lines hold no digit, and a search for one costs far less than a replacement.
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", VARIABLE, FIELD))
    rows = rows.withColumn("masked", F.coalesce(masked, "line"))
    words = F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64("words", F.substring_index("masked", " ", LEADING))
    return rows.withColumn("words", words).withColumn("leaf", leaf).drop("line")


def _constant_enough(fixed: Column, words: Column, agreement: float) -> Column:
    return fixed >= agreement * words


def _named(candidates: DataFrame, documents: int, agreement: float) -> DataFrame:
    """The ``template`` of each ``line`` that has enough fixed words, by itself or with others of its leaf."""
    words = F.split("masked", " ")
    own_fixed = F.col("words") - F.size(F.split("masked", r"<\*>")) + 1
    alone = candidates.where(_constant_enough(own_fixed, F.col("words"), agreement)).select("line", F.col("line").alias("template"))
    together, rest = [], candidates.select("line", "leaf", "masked", "words", "n")
    while True:
        leaves = rest.groupBy("leaf").agg(F.sum("n").alias("leaf_n")).where(F.col("leaf_n") >= documents)
        placed = rest.select("line", "leaf", "n", F.posexplode(words).alias("at", "word"))
        counts = placed.groupBy("leaf", "at", "word").agg(F.sum("n").alias("word_n")).where(F.col("word_n") >= documents)
        counts = saved(counts.where(F.col("word") != FIELD).join(leaves, "leaf"), "leaf-words")
        # The words that most lines of a leaf have in one place.
        most = 2 * F.col("word_n") > F.col("leaf_n")
        usual = counts.where(most).groupBy("leaf").agg(F.collect_list(F.struct("at", "word")).alias("usual"))
        agrees = F.forall("usual", lambda u: F.get(words, u["at"]) == u["word"])
        shared = F.coalesce(agrees & _constant_enough(F.size("usual"), F.col("words"), agreement), F.lit(False))
        judged = saved(rest.join(usual, "leaf", "left").withColumn("shared", shared).drop("usual"), "leaf-lines")
        together.append(judged.where("shared").select("line", F.col("leaf").alias("template")))
        # The others part by the commonest of their other words, which is then fixed; so this ends.
        others = judged.where("NOT shared").select("line", "leaf", F.posexplode(words).alias("at", "word"))
        step = others.join(counts.where(~most), ["leaf", "at", "word"]).groupBy("line").agg(
            F.max(F.struct("word_n", -F.col("at"), "word")).alias("step")
        )
        rest = judged.drop("shared").join(step, "line").withColumn("leaf", F.xxhash64("leaf", "step")).drop("step")
        rest = saved(rest, "leaf-rest")
        if rest.isEmpty():
            break
    together = saved(reduce(DataFrame.unionAll, together), "line-templates")
    return together.unionAll(alone.join(together, "line", "left_anti"))


def _recurring(found: DataFrame, key: str, documents: int) -> DataFrame:
    """Keys found in enough documents with enough different surroundings, at least half as many."""
    by_place = found.groupBy(key, "around").agg(F.sum("n").alias("n"))
    total = by_place.groupBy(key).agg(F.count("*").alias("places"), F.sum("n").alias("n"))
    return total.where((F.col("places") >= documents) & (2 * F.col("places") >= F.col("n"))).select(key)


def drop_templates(
    docs: DataFrame, documents: int = 10, agreement: float = 0.6, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop the lines whose template recurs in ``documents`` unrelated documents or more.

    A template needs fixed words in a share ``agreement`` of its places.
    Returns a row per row of ``docs``: ``id``, ``text`` (the remaining lines),
    ``n_lines`` and ``n_dropped``. Other columns of ``docs`` are not looked at.

    A null text stays null, with no lines. Blank lines are never dropped.
    Repeated rows count as one document.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    texts = texts.select("id", "text", F.xxhash64("id", "text").alias("row_key"), F.coalesce("id", F.lit(-1)).alias("id_key"))
    lines = saved(_lines(texts).select(*KEY, "place", F.xxhash64("masked").alias("line"), "leaf", "around"), "lines")

    found = lines.select(*KEY, "line", "leaf", "around").distinct().groupBy("line", "leaf", "around").agg(F.count("*").alias("n"))
    found = saved(found, "line-counts")
    leaves = found.groupBy("leaf").agg(F.sum("n").alias("leaf_n")).where(F.col("leaf_n") >= documents)

    # The texts of the lines in these leaves, each once.
    candidates = (
        _lines(texts).select("leaf", "masked", "words").join(leaves.select("leaf"), "leaf", "left_semi")
        .groupBy(F.xxhash64("masked").alias("line")).agg(*[F.first(c).alias(c) for c in ("leaf", "masked", "words")])
    )
    candidates = saved(candidates.join(found.groupBy("line").agg(F.sum("n").alias("n")), "line"), "line-candidates")

    named = _named(candidates, documents, agreement)
    boilerplate = _recurring(found.join(named, "line"), "template", documents)
    gone = named.join(boilerplate, "template", "left_semi").select("line")

    dropped = lines.join(gone, "line", "left_semi").groupBy(*KEY).agg(F.collect_set("place").alias("gone"))
    rows = texts.join(dropped, KEY, "left")
    every = F.split("text", "\n")
    # Places are told apart by a hash table and looked up one by one, so long texts take no more time a line.
    bound = F.transform(F.array(F.struct(every.alias("lines"))), lambda s: F.struct(s["lines"].alias("lines"), F.sequence(F.lit(0), F.size(s["lines"]) - 1).alias("all"), F.col("gone").alias("gone")))
    kept = F.transform(bound, lambda s: F.array_join(F.transform(F.array_except(s["all"], s["gone"]), lambda i: F.get(s["lines"], i)), "\n"))[0]
    return rows.select(
        "id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(every)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
