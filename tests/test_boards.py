"""Review packs carry exactly the rows of the reports they are made of."""

import json

from pyspark.sql import functions as F

from stockflow import jobs
from stockflow.operators import reports
from stockflow.plans import boards
from stockflow.sources.tables import load_tables


def test_weekly_review_sections_equal_reports(spark, sf001):
    t = load_tables(spark, sf001)
    flat = jobs.weekly_review(spark, sf001)
    counts = {r.section: r.n for r in flat.groupBy("section").agg(F.count("*").alias("n")).collect()}
    assert counts.get("attention", 0) == reports.attention_list(t).count()
    assert counts.get("ship_plan", 0) == reports.ship_plan(t).count()
    assert counts.get("replenishment", 0) == reports.replenishment_plan(t).count()


def test_month_end_receivables_are_not_current(spark, sf001):
    pack = boards.month_end(load_tables(spark, sf001))
    assert set(pack) == {"receivables", "credit_check", "approvals", "expiring", "count_due", "supplier_chase"}
    assert pack["receivables"].filter(F.col("age") == "current").count() == 0


def test_boards_flatten_to_json_rows(spark, sf001):
    for job in (jobs.week_board, jobs.production_board, jobs.money_board):
        rows = job(spark, sf001).collect()
        assert rows
        for r in rows[:50]:
            assert isinstance(json.loads(r.detail), dict)
