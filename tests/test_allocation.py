"""FEFO allocation equals a sequential greedy model."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from stockflow import jobs
from stockflow.sources.tables import SCHEMAS, Tables
from tests.fefo_model import model_picks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sequential_model(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = Counter(tuple(r) for r in jobs.allocate_fefo(spark, path).collect())
    assert got == Counter(model_picks(path))


def _tables(spark, batches, moves, items):
    empty = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    b = spark.createDataFrame(
        [(i, item, code, dt.date(2026, 1, 1), exp, None, "", None, hold, "", ts, ts) for i, item, code, exp, hold in batches],
        SCHEMAS["batches"],
    )
    m = spark.createDataFrame(
        [(i, item, 1, batch, None, None, "opening", Decimal(q), "x", f"e{i}", None, ts, ts, ts) for i, item, batch, q in moves],
        SCHEMAS["stock_moves"],
    )
    p = spark.createDataFrame(
        [(i, f"P{i}", "p", "EA", "purchased", managed, None, Decimal(1), Decimal(1), Decimal(0), Decimal(1), None, 2, None, {}, ts, ts)
         for i, managed in items],
        SCHEMAS["products"],
    )
    return Tables(**{**empty, "batches": b, "stock_moves": m, "products": p})
