"""Single records with stray quotes or broken bytes, made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eddyline.sources.csv import csv_field, csv_fields
from eddyline.sources.topic import decode_word_message


@pytest.mark.parametrize("line,fields", [
    ('ann,30,5"5', ["ann", "30", '5"5']),
    ('"b, c",3,', ["b, c", "3", ""]),
    (',"say ""hi"", all",x', ["", 'say "hi", all', "x"]),
    ('"open,1,2', ['"open', "1", "2"]),
    ('a"b,c"d', ['a"b', 'c"d']),
    ("", [""]),
])
def test_quotes_count_only_around_a_field(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")).alias("f"))
    n = len(fields)
    row = df.select(F.size("f"), *[csv_field(F.col("f"), i).alias(f"f{i}") for i in range(n)]).first()
    assert tuple(row) == (n, *fields)


def test_broken_bytes_do_not_stop_a_job(spark):
    df = spark.createDataFrame([(b"a\xff,1,2",), (b"\xc3\xa9,3,4",), (None,)], "value binary")
    got = [tuple(r.m)[:3] for r in df.select(decode_word_message(F.col("value")).alias("m")).collect()]
    assert got == [("a�", 1, 2), ("é", 3, 4), ("", 0, 0)]
