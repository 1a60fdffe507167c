"""Production runs that compete for components, and feed one another.

Most components are plentiful: what all runs together need of them is in stock.
Only scarce ones make runs wait for each other. Runs that use or make the same
scarce component form a group; each group is decided in order, in a pass of its
own, and everything else at once. More data gives more groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.components import connected_components
from stockflow.functions.numbers import from_thousandths, qty, thousandths, zero
from stockflow.functions.ordered import scan_sorted
from stockflow.operators.allocation import KEY, place_of, shelf_rows
from stockflow.operators.in_order import known_events
from stockflow.operators.postings import Posting, _moves, _split_key, _stamp, register_batches
from stockflow.operators.relations import LIVE_RUN
from stockflow.operators.shelves import Shelf
from stockflow.session import cut_lineage
from stockflow.settings import Settings
from stockflow.sources.tables import Tables


def scarce_stock(needs: DataFrame, stock: DataFrame) -> DataFrame:
    """(item_id, warehouse_id, supply in thousandths) of components of which the
    requests together need more than there is. ``needs`` has ``need``."""
    supply = stock.groupBy(*KEY).agg(F.greatest(F.sum("quantity"), F.lit(0)).alias("supply"))
    wanted = needs.groupBy(*KEY).agg(F.sum("need").alias("wanted"))
    supply = wanted.join(supply, KEY, "left").withColumn("supply", F.coalesce("supply", F.lit(0)))
    return supply.filter(thousandths("wanted") > F.col("supply")).select(*KEY, "supply")


def rival_groups(uses: DataFrame) -> DataFrame:
    """(request, group) for ``uses[request, resource]``: requests that share a resource,
    directly or through others, are in one group, named after its smallest request."""
    first = uses.groupBy("resource").agg(F.min("request").alias("first"))
    links = uses.join(first, "resource").select("request", "first").distinct()
    reached = connected_components(links, "request", "first")
    return links.select("request").distinct().join(reached, F.col("request") == F.col("node"), "left").select(
        "request", F.coalesce("component", "request").alias("group"))


def resource(*parts: str | Column) -> Column:
    return F.concat_ws("/", *parts)


def run_maker():
    """Decides one group's runs as they pass, after its stock has passed."""
    supply: dict[int, int] = {}

    def step(run):
        if run.run_id is None:
            supply[run.item_id] = run.supply
            return ()
        possible, short = run.quantity, None
        for part in run.parts:  # ratios are whole ten-thousandths
            have, ratio = supply.get(part["item_id"], 0), part["ratio"]
            if (run.quantity * ratio + 5000) // 10000 > have:
                # The largest whole number whose rounded need the stock covers, below the run's quantity.
                most = 1000 * min((10 * have + 4) // ratio, -(-run.quantity // 1000) - 1)
                if short is None or (most, part["code"], part["item_id"]) < short:
                    possible, short = most, (most, part["code"], part["item_id"])
        for part in run.parts:
            supply[part["item_id"]] = supply.get(part["item_id"], 0) - (possible * part["ratio"] + 5000) // 10000
        supply[run.item_id] = supply.get(run.item_id, 0) + possible
        return [(run.run_id, possible, short and short[2])]

    return step


def feasible_runs(t: Tables, settings: Settings = Settings()) -> DataFrame:
    """How much of each planned or released run can be made, by due date, code and id.

    A run takes its components at its warehouse and adds what it makes to the
    stock there, so that later runs can use it. ``makeable`` is all that remains
    if every component covers it, else the largest whole number below that all
    cover; ``short_item_id`` is then the component that allows the least. A run
    without a bill of materials can't be made.
    """
    runs = t.production_orders.filter(F.col("status").isin(*LIVE_RUN) & (F.col("planned_qty") > F.col("completed_qty"))).select(
        F.col("id").alias("run_id"), "item_id", "warehouse_id", "due_on", F.col("code").alias("run_code"), (F.col("planned_qty") - F.col("completed_qty")).alias("remaining"))
    runs = cut_lineage(runs.join(t.bom_lines.select(F.col("parent_id").alias("item_id")).distinct().withColumn("has_parts", F.lit(True)), "item_id", "left"))
    bom = t.bom_lines.select("parent_id", "component_id", "quantity")
    needs = cut_lineage(runs.withColumnRenamed("item_id", "parent_id").join(bom, "parent_id").select(
        "run_id", F.col("component_id").alias("item_id"), "warehouse_id", "quantity", qty(F.col("remaining") * F.col("quantity")).alias("need")))
    scarce = cut_lineage(scarce_stock(needs, shelf_rows(t, needs, settings)))

    users = needs.select("run_id", *KEY).unionByName(runs.filter("has_parts").select("run_id", *KEY)).join(scarce.select(*KEY), KEY, "left_semi")
    uses = cut_lineage(users.select(F.col("run_id").alias("request"), resource(*KEY).alias("resource")).distinct())
    groups = cut_lineage(rival_groups(uses).withColumnRenamed("request", "run_id"))

    codes = t.products.select(F.col("id").alias("item_id"), "code")
    parts = needs.join(scarce.select(*KEY), KEY, "left_semi").join(codes, "item_id", "left").groupBy("run_id").agg(
        F.collect_list(F.struct("item_id", F.coalesce("code", F.lit("")).alias("code"), (F.col("quantity") * 10000).cast("long").alias("ratio"))).alias("parts"))
    passing = runs.join(groups, "run_id").join(parts, "run_id", "left").select(
        "group", "due_on", "run_code", "run_id", "item_id", thousandths("remaining").alias("quantity"),
        F.coalesce("parts", F.array().cast(parts.schema["parts"].dataType)).alias("parts"))
    holders = uses.join(groups, F.col("request") == F.col("run_id")).groupBy("resource").agg(F.min("group").alias("group"))
    stock = scarce.withColumn("resource", resource(*KEY)).join(holders, "resource").select("group", "item_id", "supply")
    rows = passing.unionByName(stock, allowMissingColumns=True)
    decided = scan_sorted(rows, ["group"], ["due_on", "run_code", "run_id"], run_maker, "run_id long, makeable long, short_item_id long")
    return runs.join(decided.withColumn("makeable", from_thousandths("makeable")), "run_id", "left").select(
        F.col("run_id").alias("production_order_id"), F.col("remaining").cast("decimal(14,3)").alias("remaining"),
        F.when(F.col("has_parts"), F.coalesce("makeable", "remaining")).otherwise(zero()).cast("decimal(14,3)").alias("makeable"), "short_item_id")


def output_poster():
    """Admits one group's requests as they pass: all components in full, or nothing."""
    supply: dict[int, int] = {}
    made: dict[int, int] = {}
    used: set[str] = set()

    def step(row):
        if row.request_id is None:
            supply[row.item_id] = row.supply
            return ()
        if row.event in used:
            rule = "duplicate_event"
        elif row.quantity > row.room - made.get(row.run_id, 0):
            rule = "over_plan"
        elif any(supply.get(part["item_id"], 0) < part["need"] for part in row.parts):
            rule = "short_component"
        else:
            used.add(row.event)
            made[row.run_id] = made.get(row.run_id, 0) + row.quantity
            for part in row.parts:
                supply[part["item_id"]] -= part["need"]
            if row.usable:
                supply[row.item_id] = supply.get(row.item_id, 0) + row.quantity
            return [(row.request_id, "completed")]
        return [(row.request_id, f"refused:{rule}")]

    return step


def issuer():
    """Takes what admitted requests need of one product at one warehouse, and puts in
    what they make of it, in order."""
    shelf = Shelf()

    def step(row):
        if row.request_id is None or row.makes:
            shelf.add(place_of(row), row.quantity)
            return ()
        return [(row.request_id, row.item_id, n, lot, taken) for n, (lot, taken) in enumerate(shelf.take(row.quantity), 1)]

    return step


def complete_production(t: Tables, requests: DataFrame, settings: Settings = Settings()) -> Posting:
    """Book output ``requests[run_id, qty, event, batch?, seq]`` of released runs.

    Requests are taken by the run's due date and code, then ``seq``. Each issues
    every component from the run's warehouse, the lots that expire first first, or is refused
    without effect if one is short or the run has less left. What it makes is in
    stock for later requests. A product with lots needs a lot code for its output;
    a code that belongs to another source is refused. A run whose completed
    quantity reaches the plan closes.
    """
    lot_code = (F.col("batch") if "batch" in requests.columns else F.lit(None)).cast("string").alias("batch")
    runs = t.production_orders.select(
        F.col("id").alias("run_id"), F.col("code").alias("run_code"), "item_id", "warehouse_id", "status", "due_on",
        (F.col("planned_qty") - F.col("completed_qty")).alias("room"))
    managed = t.products.select(F.col("id").alias("item_id"), "batch_managed")
    order = ["due_on", "run_code", "seq", "run_id", "event"]
    asked = cut_lineage(requests.select("run_id", qty("qty").alias("qty"), "event", lot_code, "seq", F.monotonically_increasing_id().alias("request_id")))
    asked = asked.join(runs, "run_id", "left").join(managed, "item_id", "left").join(known_events(t, requests), "event", "left")
    asked = asked.withColumn("refusal", F.when(F.col("status").isNull(), "refused:unknown_run").when(F.col("status") != "released", "refused:not_released")
                             .when(F.col("known"), "refused:duplicate_event").when(~(F.coalesce("qty", zero()) > 0), "refused:quantity")
                             .when(F.col("batch_managed") & F.col("batch").isNull(), "refused:lot_required")
                             .when(~F.col("batch_managed") & F.col("batch").isNotNull(), "refused:not_batch_managed"))
    asked = cut_lineage(asked)

    # Lots are looked up first, because a code of another source refuses the request.
    wanted = asked.filter("refusal is null and batch is not null").select("item_id", F.col("batch").alias("code"), "run_id").distinct()
    lots = register_batches(t, wanted.withColumn("made_on", F.lit(settings.today)), settings)
    after = lots.tables["batches"].select(F.col("id").alias("batch_id"), "expires_on", "made_on", F.col("code").alias("lot_code"), "on_hold", F.col("production_order_id").alias("run_id"))
    found = cut_lineage(lots.outcomes.filter("batch_id is not null").select("item_id", F.col("code").alias("batch"), "batch_id").distinct().join(after, "batch_id"))
    asked = asked.join(found, ["item_id", "batch", "run_id"], "left").withColumn(
        "refusal", F.coalesce("refusal", F.when(F.col("batch").isNotNull() & F.col("batch_id").isNull(), "refused:lot_of_other_source")))
    usable = F.col("batch_id").isNull() | (~F.col("on_hold") & (F.col("expires_on").isNull() | (F.col("expires_on") >= F.lit(settings.today))))
    asked = cut_lineage(asked.withColumn("usable", usable))
    valid = asked.filter("refusal is null")

    needs = cut_lineage(valid.select("request_id", F.col("item_id").alias("parent_id"), "warehouse_id", "qty").join(
        t.bom_lines.select("parent_id", "component_id", "quantity"), "parent_id").select(
        "request_id", F.col("component_id").alias("item_id"), "warehouse_id", qty(F.col("qty") * F.col("quantity")).alias("need")))
    shelves = cut_lineage(shelf_rows(t, needs, settings))
    scarce = cut_lineage(scarce_stock(needs, shelves))
    stock_uses = needs.select("request_id", *KEY).unionByName(valid.select("request_id", *KEY)).join(scarce.select(*KEY), KEY, "left_semi")
    # Requests of one run share what is left of it, and one event is booked once.
    uses = cut_lineage(stock_uses.select("request_id", resource(*KEY).alias("resource")).unionByName(
        valid.select("request_id", resource(F.lit("run"), "run_id").alias("resource"))).unionByName(
        valid.select("request_id", resource(F.lit("event"), "event").alias("resource"))).distinct().withColumnRenamed("request_id", "request"))
    groups = cut_lineage(rival_groups(uses).withColumnRenamed("request", "request_id"))
    parts = needs.join(scarce.select(*KEY), KEY, "left_semi").groupBy("request_id").agg(
        F.collect_list(F.struct("item_id", thousandths("need").alias("need"))).alias("parts"))
    passing = valid.join(groups, "request_id").join(parts, "request_id", "left").select(
        "group", *order, "request_id", "item_id", thousandths("qty").alias("quantity"), thousandths("room").alias("room"), "usable",
        F.coalesce("parts", F.array().cast(parts.schema["parts"].dataType)).alias("parts"))
    holders = uses.join(groups, F.col("request") == F.col("request_id")).groupBy("resource").agg(F.min("group").alias("group"))
    stock = scarce.withColumn("resource", resource(*KEY)).join(holders, "resource").select("group", "item_id", "supply")
    decided = cut_lineage(scan_sorted(passing.unionByName(stock, allowMissingColumns=True), ["group"], order, output_poster, "request_id long, outcome string"))
    outcomes = asked.join(decided, "request_id", "left").select("run_code", "event", "qty", F.coalesce("refusal", "outcome").alias("outcome"), "run_id")

    done = cut_lineage(valid.join(decided.filter("outcome = 'completed'").select("request_id"), "request_id", "left_semi"))
    when = done.select("request_id", *order)
    taken = needs.join(when, "request_id").select(*KEY, *order, "request_id", thousandths("need").alias("quantity"), F.lit(False).alias("makes")).filter("quantity > 0")
    place = [F.col("expires_on"), F.col("made_on")]
    added = done.filter("usable").join(needs.select(*KEY).distinct(), KEY, "left_semi").select(
        *KEY, *order, "request_id", thousandths("qty").alias("quantity"), F.lit(True).alias("makes"), "batch_id",
        F.coalesce(place[0], F.lit("9999-12-31").cast("date")).cast("string").alias("expiry"), place[1].cast("string").alias("made"), "lot_code")
    rows = taken.unionByName(added, allowMissingColumns=True).unionByName(shelves, allowMissingColumns=True)
    picks = cut_lineage(scan_sorted(rows, KEY, [*order, "makes"], issuer, "request_id long, item_id long, pick_no int, batch_id long, quantity long"))
    return Posting(outcomes.drop("run_id"), changes=_booked(t, done, picks, lots.appended["batches"], settings), appended={"audit": _audit(done, settings)})


def _booked(t: Tables, done: DataFrame, picks: DataFrame, new_lots: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Issues, outputs, advanced runs and new lots of completed requests."""
    codes = t.products.select(F.col("id").alias("item_id"), F.col("code").alias("component"))
    count = F.count("*").over(Window.partitionBy("request_id", "item_id"))
    no_line = F.lit(None).cast("long").alias("line_id")
    issues = picks.withColumn("picks", count).join(codes, "item_id").join(done.select("request_id", "event", "run_id", "run_code", "warehouse_id"), "request_id").select(
        _split_key(F.concat_ws(":", "event", "component"), F.col("picks"), F.col("pick_no")).alias("event_key"), "item_id", "warehouse_id", "batch_id", no_line,
        F.col("run_id").alias("production_order_id"), F.lit("issue").alias("kind"), (-from_thousandths("quantity")).alias("quantity"),
        F.concat(F.lit("issue to "), "run_code").alias("reason"), F.col("event").alias("source_event"))
    outputs = done.select(
        F.col("event").alias("event_key"), "item_id", "warehouse_id", "batch_id", no_line, F.col("run_id").alias("production_order_id"),
        F.lit("output").alias("kind"), F.col("qty").alias("quantity"), F.concat(F.lit("made on "), "run_code").alias("reason"), F.col("event").alias("source_event"))
    made = done.groupBy(F.col("run_id").alias("id")).agg(F.sum("qty").alias("made"))
    runs = t.production_orders.join(made, "id").withColumn("completed_qty", qty(F.col("completed_qty") + F.col("made"))).withColumns({
        "status": F.when(F.col("completed_qty") >= F.col("planned_qty"), "closed").otherwise(F.col("status")), "updated_at": _stamp(settings)})
    lots = new_lots.join(done.select(F.col("batch_id").alias("id")).distinct(), "id", "left_semi")
    return {"stock_moves": _moves(issues.unionByName(outputs), settings), "production_orders": runs.select(*t.production_orders.columns), "batches": lots}


def _audit(done: DataFrame, settings: Settings) -> DataFrame:
    detail = F.to_json(F.struct(F.col("qty").cast("string").alias("quantity"), "event", F.col("batch").alias("lot")))
    return done.select(F.lit("complete-production").alias("action"), F.col("run_id").cast("string").alias("record_id"), detail.alias("detail"), _stamp(settings).alias("created_at"))
