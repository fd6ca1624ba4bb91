"""The similarity join against all pairs, and how few candidates it verifies."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.trigrams import trigrams
from marketlens.operators.similarity_join import candidate_pairs, similar_pairs

SYLLABLES = [a + b for a in "b c d f g h j l m n p r s t v x z br tr ch".split() for b in "a e i o u an es or il um".split()]


def names(n, seed=1):
    """Made-up town names, one in three a misspelling of another."""
    draw, found = random.Random(seed), ["a", "b", "a b", "sp", "", "-", "São Paulo", "sao paulo"]
    while len(found) < n:
        if len(found) % 3:
            found.append(" ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(1, 2))))
        else:
            name = list(draw.choice(found[8:] or ["porto"]))
            name[draw.randrange(len(name))] = draw.choice("aeiorst ")
            found.append("".join(name))
    return sorted(set(found))


@pytest.mark.parametrize("threshold", [0.2, 0.4, 0.7])
def test_pairs_equal_all_pairs(spark, threshold):
    frame = spark.createDataFrame([(t, "x") for t in names(500)], "t string, b string")
    sets = {r.t: set(r.g) for r in frame.select("t", trigrams(F.col("t")).alias("g")).collect()}
    # Similarities are 4-byte floats: 1/5 becomes a little more than 0.2.
    wanted = {(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b]
              and float(np.float32(len(sets[a] & sets[b]) / len(sets[a] | sets[b]))) > threshold}
    assert {(r.text_1, r.text_2) for r in similar_pairs(frame, "t", "b", threshold).collect()} == wanted
    assert len(wanted) > 10


def test_few_pairs_are_candidates(spark):
    frame = spark.createDataFrame([(t, "x") for t in names(4000)], "_t string, b string")
    found = candidate_pairs(frame, frame.select("_t", trigrams(F.col("_t")).alias("_g")), ["b"], 0.4).count()
    assert found < 0.006 * frame.count() ** 2 / 2
