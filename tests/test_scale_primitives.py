"""The building blocks that keep hot keys parallel give the same answers as
the simple single-task forms."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from stockflow.functions.scan import running_total


def test_chunked_running_total_equals_a_plain_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 1, 1, 2, 3]), dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(20)), i, rng.randrange(1, 50))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, day date, n int, v int")
    chunked = running_total(df, ["k"], ["day"], ["n"], "v", "total").select("n", "total")
    plain = df.select("n", F.sum("v").over(Window.partitionBy("k").orderBy("day", "n")).alias("total"))
    assert sorted(chunked.collect()) == sorted(plain.collect())
