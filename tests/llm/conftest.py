"""Small document tables with the odd rows that every text operator must bear."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

WORDS = "the of and river stone cloud market window garden letter silver morning paper bridge".split()


def prose(seed: int, count: int) -> str:
    """Made-up text of ``count`` words over a vocabulary of about 3,000."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(200)) if rng.random() < 0.8 else "")
                    for _ in range(count))


@pytest.fixture()
def make_docs(spark):
    """Rows (id, text) as a table with further columns, some named like an operator's own."""
    def make(rows):
        frame = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(4)
        return frame.withColumns({
            "lang": F.lit("en"), "source": F.concat(F.lit("host"), F.col("doc_id") % 3),
            "n_chars": F.length("text").cast("long"), "kept": F.lit(7), "n_words": F.lit("x"),
            "shard": F.lit(None).cast("string"), "chunk": F.lit(1.5), "component_id": F.lit("c")})
    return make


@pytest.fixture()
def odd_rows():
    """Null and empty texts, white space, non-ASCII text, one very long text, repeated texts."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "Émile läuft über die Straße — 東京 \U0001F600 ok"),
            (5, prose(5, 30000)), (6, prose(6, 80)), (7, prose(6, 80)), (8, "word"), (9, "a b c d"),
            (10, "x" * 5000), (-4, prose(6, 80)), (11, "line one is here\n" * 40)]
