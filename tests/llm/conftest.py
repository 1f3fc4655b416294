"""Small tables with odd rows, and a comparison that ignores their order."""

from __future__ import annotations

from collections import Counter

import pytest

DOCS = "doc_id long, text string, id string, component string"


@pytest.fixture()
def docs(spark):
    """Builds documents that carry extra columns named like an operator's own."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)

    return build


@pytest.fixture()
def rows():
    return lambda df: Counter(tuple(r) for r in df.collect())
