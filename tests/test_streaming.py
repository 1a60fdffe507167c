"""Streaming ledger and balances: equal to a one-shot batch computation, and
restarts (including a replayed batch) add nothing."""

import os
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from stockflow.streaming import ledger as stream
from tests.compare import norm


def _split_feed(src: str, parts: int) -> str:
    """Write the movement feed as ``parts`` files in received_at order."""
    table = pq.read_table(src).sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="feed-")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _forget_last_commit(out: str) -> None:
    """Drop the last commit mark of a run made by this test, so a restart replays that batch."""
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.unlink(path)


def _rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_restart_and_replay_give_the_same_ledger(spark, data_root):
    src = os.path.join(data_root, "sf0.01", "stock_moves.parquet")
    feed = _split_feed(src, 3)
    one_go = tempfile.mkdtemp(prefix="ledger-a-")
    stream.stream_ledger(spark, feed, one_go, files_per_batch=1).awaitTermination()
    expected = _rows(stream.read_ledger(spark, one_go))

    # A second folder sees the files arrive in two steps, then replays its last batch.
    staged = tempfile.mkdtemp(prefix="feed-staged-")
    files = sorted(os.listdir(feed))
    for f in files[:2]:
        os.link(os.path.join(feed, f), os.path.join(staged, f))
    out = tempfile.mkdtemp(prefix="ledger-b-")
    stream.stream_ledger(spark, staged, out, files_per_batch=1).awaitTermination()
    os.link(os.path.join(feed, files[2]), os.path.join(staged, files[2]))
    stream.stream_ledger(spark, staged, out, files_per_batch=1).awaitTermination()
    _forget_last_commit(out)
    stream.stream_ledger(spark, staged, out, files_per_batch=1).awaitTermination()
    assert _rows(stream.read_ledger(spark, out)) == expected

    table = pq.read_table(src)
    keys = set(pc.unique(table["event_key"]).to_pylist())
    got_keys = {r.event_key for r in stream.read_ledger(spark, out).select("event_key").collect()}
    rejected = {r.event_key for r in stream.read_rejects(spark, out).select("event_key").collect()}
    assert got_keys <= keys and (keys - got_keys) <= rejected


def test_balance_restart_matches_one_go(spark, data_root):
    src = os.path.join(data_root, "sf0.01", "stock_moves.parquet")
    feed = _split_feed(src, 2)
    a = tempfile.mkdtemp(prefix="bal-a-")
    stream.stream_stock_balance(spark, feed, a).awaitTermination()
    b = tempfile.mkdtemp(prefix="bal-b-")
    stream.stream_stock_balance(spark, feed, b, files_per_batch=1).awaitTermination()
    _forget_last_commit(b)
    stream.stream_stock_balance(spark, feed, b, files_per_batch=1).awaitTermination()
    assert _rows(stream.read_balance(spark, a)) == _rows(stream.read_balance(spark, b))
