"""Quality scores learn from every labelled document. All texts are made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm.preference import features, fit_preferences, learn_preferences
from stockflow.llm.queries import document_quality


def test_the_threshold_counts_every_label(spark, tmp_path):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Item "), F.repeat(F.lit("word "), (F.hash("id") % 40 + 41).cast("int")),
                                                                           F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (F.pmod(F.hash("doc_id", F.lit(1)), F.lit(4)) == 0).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    share = document_quality(spark, str(tmp_path)).agg(F.avg("predicted")).first()[0]
    assert abs(share - 0.25) < 0.02  # a quarter of the labels are 1


def test_one_group_is_fitted_as_in_memory(spark):
    texts = [("Plain words, well put. " * (i % 7 + 1) if i % 3 else "## $$ || " * (i % 5 + 1)) + str(i) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)], "doc_id long, quality int")
    each = np.array([features(x) for x in texts])
    kind = np.arange(60) % 3 > 0
    expected = fit_preferences(each[kind], each[~kind]).score(each)
    assert np.allclose(learn_preferences(docs, labels).score(each), expected, atol=1e-6)
