"""Token counts without token ids.

Each task counts how often every pre-token occurs in each document of a batch,
counts the pieces of each distinct pre-token once, and joins the two: a
document's tokens are the sum of frequency times pieces. No ids are kept. The
table of distinct pre-tokens lives in the task, because a shuffle by pre-token
would move more bytes than the texts themselves.
"""

from __future__ import annotations

from collections import Counter
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.batches import in_parts
from stockflow.llm.pieces import PieceTable, chunks_of, read_vocabulary


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per document: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``n_tokens`` equals the length of the tokenizer's own output on the whole
    text, without added begin or end tokens; special strings in a text count as
    the tokenizer treats them. A null text counts as an empty one (0 tokens); a
    null id is returned as it is; repeated rows are each counted; an empty
    table gives an empty result; other columns are not read.
    """
    vocabulary = read_vocabulary(vocabulary_path)

    def count(batches):
        pieces = PieceTable(vocabulary, of=len)
        for batch in in_parts(batches):
            frequencies = [Counter(chunks_of(text)) for text in batch.column("text").to_pylist()]
            pieces.learn(frequencies)
            totals = [sum(map(mul, map(pieces.__getitem__, f), f.values())) for f in frequencies]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])

    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
