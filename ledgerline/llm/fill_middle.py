"""Fill-in-the-middle training texts: a prefix and a suffix are shown, the middle between them is to be written.

A text is matched once, as a whole, by a group that repeats: ``(unit)*``. The
``regex`` library keeps every repetition of a group, so the ends of that one
match say how many units the text has and where each can be cut; no text is
walked through unit by unit. Cuts and forms are drawn from a hash of the
document's id, so they are the same in every run and on every executor.

The three parts are written in one of two orders, each part behind its mark:
``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle). Texts
that can't be taken apart again stay ``plain``.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import text_slices

#: One character of any kind, line ends included.
CHARACTER = r"(?s:.)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIELDS = "id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"

#: The fill-in-the-middle texts of ``documents`` cut between characters, as DuckDB states them.
FILL_IN_MIDDLE_SQL = """
WITH draws AS (
  SELECT doc_id, coalesce(text, '') AS t, length(t) AS n, sha256('1:' || doc_id) AS h,
    [('0x' || h[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS draw
  FROM documents
), cuts AS (
  SELECT *, least(draw[1] % (n + 1), draw[2] % (n + 1)) AS a, greatest(draw[1] % (n + 1), draw[2] % (n + 1)) AS b,
    CASE WHEN n = 0 OR contains(t, '<P>') OR contains(t, '<S>') OR contains(t, '<M>') OR draw[3] % 100 >= 90 THEN 'plain'
      WHEN draw[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
  FROM draws
), parts AS (
  SELECT *, substring(t, 1, a) AS prefix, substring(t, a + 1, b - a) AS middle, substring(t, b + 1) AS suffix FROM cuts
)
SELECT doc_id, n, form, CASE WHEN form <> 'plain' THEN a END AS prefix_chars, CASE WHEN form <> 'plain' THEN b - a END AS middle_chars,
  sha256(CASE form WHEN 'plain' THEN t WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
    ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
  sha256(t) AS restored_sha256
FROM parts
"""


def _draws(name: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from a document's id; a null id draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def _arranged(text: str, form: str, first: int, second: int) -> str:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    return "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))


def fill_in_middle(
    docs: DataFrame, unit: str = CHARACTER, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Cut each text at two places between units and write its parts in another order.

    ``unit`` is a regular expression without groups, such as ``\\\\X`` for
    letters with their accents or ``\\\\s*\\\\S+\\\\s*`` for words.
    ``plain_percent`` of the texts stay as they are, ``spm_percent`` of the
    others start with the suffix. Returns a row per row of ``docs``: ``id``,
    ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``, the training text. Other columns of ``docs`` are
    not looked at.

    A null text counts as empty. Empty texts, texts that hold one of the marks
    and texts that are not made of units throughout (``n`` is 0) stay plain.
    Rows that repeat an id are cut at the same fractions. A task holds about
    60 bytes for each unit of the text at hand.
    """
    id_ = F.col(id_column).cast("bigint")
    cut1, cut2, plain, spm = _draws(id_, seed)
    rows = docs.select(
        id_.alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), cut1.alias("cut1"), cut2.alias("cut2"),
        F.when(plain % 100 >= 100 - plain_percent, "plain").when(spm % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
    )
    schema = pa.schema([(c, pa.string() if c in ("form", "output") else pa.int64()) for c in (f.split()[0] for f in FIELDS.split(", "))])

    def run(batches):
        units = regex.compile(f"({unit})*")

        def parts(name, text, cut1, cut2, form):
            match = units.fullmatch(text)
            ends = match.ends(1) if match else []
            n = len(ends)
            if form == "plain" or not n or PREFIX in text or SUFFIX in text or MIDDLE in text:
                return name, n, "plain", None, None, text
            ends.append(0)  # read as ends[-1]: no unit before the cut
            first, second = sorted((ends[cut1 % (n + 1) - 1], ends[cut2 % (n + 1) - 1]))
            return name, n, form, first, second - first, _arranged(text, form, first, second)

        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [parts(*row) for row in zip(*(column.to_pylist() for column in part.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return rows.mapInArrow(run, FIELDS)


def restored(output: str = "output", form: str = "form") -> Column:
    """The exact text that a training text was made of.

    No part holds a mark and no mark can begin within another, so each mark
    stands exactly once in a text that is not plain.
    """
    between = lambda start, *stops: reduce(
        lambda text, stop: F.substring_index(text, stop, 1), stops, F.substring_index(F.col(output), start, -1)
    )
    whole = F.concat(between(PREFIX, SUFFIX, MIDDLE), between(MIDDLE), between(SUFFIX, PREFIX, MIDDLE))
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(whole)
