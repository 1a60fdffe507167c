"""What to buy and make at every level of the bill of materials."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.numbers import in_multiples, qty, zero
from stockflow.operators.reports import supply_and_demand
from stockflow.session import cut_lineage
from stockflow.settings import Settings
from stockflow.sources.tables import Tables


@dataclass
class Requirements:
    """``plan`` has one row per product to buy or make; ``left_out`` names the
    products (item_id, code) that stand on or below a cycle of made products."""

    plan: DataFrame
    left_out: DataFrame


def explode_requirements(t: Tables, settings: Settings = Settings()) -> Requirements:
    """Carry the needs of suggested production runs down the bill of materials.

    A product is planned once the suggestions of all made products above it are
    known, so it is planned once, whatever number of products use it. Each round
    plans one level in full; there are as many rounds as levels. ``level`` is the
    longest chain of made products above a product. What a suggested run needs of
    a component is rounded to 3 places per bill-of-materials line. Purchased
    products pass nothing on. A product whose parents form a cycle never becomes
    ready, and neither does anything below it: these are left out.
    """
    made = t.products.filter(F.col("kind") == "made").select(F.col("id").alias("parent_id"))
    uses = cut_lineage(t.bom_lines.join(made, "parent_id", "left_semi").select("parent_id", F.col("component_id").alias("item_id"), "quantity"))
    z = zero(24, 3)
    totals = supply_and_demand(t, settings).select("item_id", (F.col("available") + F.col("incoming") - F.col("demand")).alias("free"))
    waiting = cut_lineage(
        t.products.select(F.col("id").alias("item_id"), "code", "kind", "reorder_point", "order_multiple")
        .join(totals, "item_id", "left").join(uses.groupBy("item_id").agg(F.count("*").alias("parents")), "item_id", "left")
        .select("item_id", "code", "kind", "reorder_point", "order_multiple", F.coalesce("free", z).alias("free"),
                F.coalesce("parents", F.lit(0)).alias("parents"), z.alias("dependent")))

    level, planned = 0, None
    while True:
        projected = qty(F.col("free") - F.col("dependent"))
        ready = waiting.filter("parents = 0").withColumn("projected", projected.cast("decimal(18,3)")).select(
            "item_id", F.when(F.col("kind") == "made", "make").otherwise("buy").alias("action"), F.lit(level).alias("level"),
            F.col("dependent").cast("decimal(18,3)").alias("dependent"), "projected",
            F.when(F.col("projected") < F.col("reorder_point"), in_multiples(F.col("reorder_point") - F.col("projected"), F.col("order_multiple")))
            .otherwise(0).cast("decimal(18,3)").alias("suggested"))
        ready = cut_lineage(ready)
        if ready.isEmpty():
            break
        planned = ready if planned is None else planned.unionByName(ready)
        passed_on = uses.join(ready.select(F.col("item_id").alias("parent_id"), "suggested"), "parent_id").groupBy("item_id").agg(
            F.sum((F.col("suggested") * F.col("quantity")).cast("decimal(24,3)")).alias("more"), F.count("*").alias("known"))
        waiting = cut_lineage(waiting.filter("parents > 0").join(passed_on, "item_id", "left").select(
            "item_id", "code", "kind", "reorder_point", "order_multiple", "free",
            (F.col("parents") - F.coalesce("known", F.lit(0))).alias("parents"),
            (F.col("dependent") + F.coalesce("more", z)).cast("decimal(24,3)").alias("dependent")))
        level += 1
    plan = (ready if planned is None else planned).filter("suggested > 0")
    return Requirements(plan, waiting.select("item_id", "code"))
