"""Weighted ages of a name that is frequent on both sides; all lines are made up for the tests."""

import math

from eddyline.operators.relational import REPEATS_AT_ONCE, repeated
from tests.tables import write


def test_rows_are_repeated_as_often_as_they_say(spark):
    times = [0, 1, REPEATS_AT_ONCE, REPEATS_AT_ONCE + 1, 3 * REPEATS_AT_ONCE - 1]
    got = repeated(spark.createDataFrame([(i, n) for i, n in enumerate(times)], "i int, n long"), "n")
    assert {r["i"]: r["count"] for r in got.groupBy("i").count().collect()} == {i: n for i, n in enumerate(times) if n}
