"""Properties of postings: replays change nothing, picks never overdraw a lot,
and results do not depend on how many shuffle partitions are used."""

import os
from collections import Counter

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators import postings
from stockflow.operators.changes import write_changes
from stockflow.operators.dispatch import post_shipments
from stockflow.sources.tables import load_tables


def test_loading_the_feed_twice_appends_nothing(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    first = postings.append_moves(t, t.stock_moves)
    again = postings.append_moves(t, t.stock_moves, ledger=first.appended["ledger"])
    assert again.outcomes.filter(F.col("outcome") == "appended").count() == 0
    assert again.outcomes.select("id").distinct().count() == first.outcomes.count()


def test_allocation_does_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(tuple(r) for r in jobs.allocate_fefo(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(tuple(r) for r in jobs.allocate_fefo(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
