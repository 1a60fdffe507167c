"""Document quality as a Bradley-Terry ranking.

Pairs of a preferred and a rejected document train one weight per text
feature: the chance that one document beats another is the logistic function
of the difference of their scores. The threshold is a quantile of the scores of
the training documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import cut_lineage

FEATURES = [
    "letters", "upper", "digits", "spaces", "line_feeds", "full_stops", "commas", "exclamations", "pipes", "symbols",
    "other_ascii", "beyond_ascii", "log_length", "word_length", "long_word_share", "distinct_words", "repeated_lines",
    "capital_words", "line_length",
]
# Byte classes in the order of the first features.
_CLASSES = np.full(256, 10)
_CLASSES[128:] = 11
for _i, _chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".", ",", "!?",
                             "|", "#*$%&<>@^~{}[]\\_=+"]):
    _CLASSES[[ord(c) for c in _chars]] = _i


def features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language; an empty text is all zeros."""
    data = (text or "").encode("utf-8", "replace")
    out = np.zeros(len(FEATURES))
    if not data.strip():
        return out
    raw = np.frombuffer(data, np.uint8)
    out[:12] = np.sqrt(np.bincount(_CLASSES[raw], minlength=12) / len(raw))
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    out[12] = np.log1p(len(raw)) / 10
    out[13] = np.log1p(lengths.mean())
    out[14] = (lengths > 20).mean()
    out[15] = len(set(words)) / len(words) ** 0.9
    out[16] = 1 - len(set(lines)) / len(lines)
    out[17] = sum(map(bytes.isupper, words)) / len(words)
    out[18] = np.log1p(len(raw) / len(lines)) / 10
    return out


@dataclass(frozen=True)
class PreferenceModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    at_threshold: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, ``at_threshold`` for a document of exactly the threshold's strength."""
        shift = np.log(self.at_threshold / (1 - self.at_threshold))
        return 1 / (1 + np.exp(-np.clip(self.strength(x) - self.threshold + shift, -500, 500)))


def compare_all(win: np.ndarray, lose: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over all pairs of a preferred and a rejected document: their number, then
    the slope and the bend (second derivatives) of the logistic loss."""
    p = 1 / (1 + np.exp(-np.clip((win @ weights)[:, None] - (lose @ weights), -500, 500)))
    missed, doubt = 1 - p, p * (1 - p)
    across = win.T @ doubt @ lose
    slope = missed.sum(0) @ lose - missed.sum(1) @ win
    bend = (win * doubt.sum(1)[:, None]).T @ win + (lose * doubt.sum(0)[:, None]).T @ lose - across - across.T
    return np.concatenate([[p.size], slope, bend.ravel()])


def _descend(sums: Callable[[np.ndarray], np.ndarray], ridge: float) -> np.ndarray:
    """The weights of least loss by Newton's method; ``sums`` is :func:`compare_all` over the documents."""
    k = len(FEATURES)
    weights = np.zeros(k)
    for _ in range(30):
        found = sums(weights)
        pairs = max(found[0], 1.0)
        slope = found[1 : k + 1] / pairs + ridge * weights
        step = np.linalg.solve(found[k + 1 :].reshape(k, k) / pairs + ridge * np.eye(k), slope)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _undecided(at_threshold: float) -> PreferenceModel:
    k = len(FEATURES)
    return PreferenceModel(np.zeros(k), np.ones(k), np.zeros(k), -1.0, at_threshold)


def fit_preferences(preferred: np.ndarray, rejected: np.ndarray, ridge: float = 1e-4, at_threshold: float = 0.3) -> PreferenceModel:
    """Fit on the features of a few documents, held in memory, by comparing every
    pair. The threshold is the score quantile at the share of rejected documents.
    Without documents of either kind every score is the same, above the threshold."""
    if not len(preferred) or not len(rejected):
        return _undecided(at_threshold)
    both = np.vstack([preferred, rejected])
    mean, scale = both.mean(0), both.std(0) + 1e-6
    weights = _descend(lambda w: compare_all((preferred - mean) / scale, (rejected - mean) / scale, w), ridge)
    return PreferenceModel(mean, scale, weights, float(np.quantile((both - mean) / scale @ weights, len(rejected) / len(both))), at_threshold)


def learn_preferences(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                      group_size: int = 2000, ridge: float = 1e-4, at_threshold: float = 0.3) -> PreferenceModel:
    """:func:`fit_preferences` on every labelled document of a corpus (1: preferred,
    0: rejected; others are ignored).

    Documents are dealt by id into groups of about ``group_size``, and each is
    compared with all of the other label in its group, so that the work grows with
    the number of documents and not with its square. Each step of Newton's method is
    a Spark job that returns one row of sums per task.
    """

    @F.pandas_udf("array<double>")
    def described(column):
        import pandas as pd

        return pd.Series([features(x) for x in column])

    known = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    count = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    group = F.pmod(F.xxhash64("id", F.lit("preference")), F.lit(-(-sum(count.values()) // group_size) or 1))
    rows = docs.select(F.col(id_col).alias("id"), described(F.col(text_col)).alias("x")).join(known, "id")
    of = lambda label: F.sort_array(F.collect_list(F.when(F.col("label") == label, F.col("x"))))
    groups = cut_lineage(rows.groupBy(group.alias("group")).agg(of(1).alias("preferred"), of(0).alias("rejected")))

    def arrays(batches):
        for batch in batches:
            for pair in zip(batch.column("preferred").to_pylist(), batch.column("rejected").to_pylist()):
                yield [np.array(x, np.float64).reshape(-1, len(FEATURES)) for x in pair]

    def total(measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def partial(batches):
            if parts := [measure(*pair) for pair in arrays(batches)]:
                yield pa.RecordBatch.from_arrays([pa.array([sum(parts).tolist()], pa.list_(pa.float64()))], ["sums"])

        found = groups.select("preferred", "rejected").mapInArrow(partial, "sums array<double>").collect()
        return sum((np.array(r["sums"]) for r in found), np.zeros(1))

    def moments(preferred, rejected):
        both = np.vstack([preferred, rejected])
        return np.concatenate([[len(preferred), len(rejected)], both.sum(0), (both**2).sum(0)])

    found = total(moments)
    if len(found) == 1 or not found[0] or not found[1]:
        return _undecided(at_threshold)
    n, k = found[0] + found[1], len(FEATURES)
    mean = found[2 : k + 2] / n
    scale = np.sqrt(np.maximum(found[k + 2 :] / n - mean**2, 0)) + 1e-6
    weights = _descend(lambda w: total(lambda p, r: compare_all((p - mean) / scale, (r - mean) / scale, w)), ridge)

    def strengths(batches):
        for pair in arrays(batches):
            yield pa.RecordBatch.from_arrays([pa.array((np.vstack(pair) - mean) / scale @ weights)], ["strength"])

    each = groups.select("preferred", "rejected").mapInArrow(strengths, "strength double")
    share = float(found[1] / n)
    below = each.agg(F.percentile_approx("strength", share, 100_000)).first()[0]
    above = each.filter(F.col("strength") > below).agg(F.min("strength")).first()[0]
    threshold = below if above is None else below + (above - below) * (1 - share)
    return PreferenceModel(mean, scale, weights, threshold, at_threshold)


def score_quality(docs: DataFrame, model: PreferenceModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 of every whole text.

    A null text scores as an empty one. Repeated rows are each scored; an
    existing column of the name is replaced; an empty table stays empty.
    """

    @F.pandas_udf("double")
    def scored(column):
        import pandas as pd

        return pd.Series(model.score(np.array([features(x) for x in column]).reshape(-1, len(FEATURES))))

    return docs.withColumn(score_col, scored(F.col(text_col)))
