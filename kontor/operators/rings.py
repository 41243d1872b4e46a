"""Closed chains of two or three dated links between accounts, and how links carry something onward in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.streaming.locations import ensure_checkpoint_dir


def _next(days: str, after: F.Column) -> F.Column:
    """The first of sorted ``days`` that isn't before ``after``, if any."""
    return F.get(F.filter(days, lambda day: day >= after), F.lit(0))


def round_trips(links: DataFrame) -> DataFrame:
    """Chains of two or three links that end where they start and never go back in time.

    ``links`` has ``src``, ``dst`` and ``day``. Returns (``first``, ``second``,
    ``third``, ``day``) with the earliest day on which the chain can be closed;
    ``third`` is null in chains of two. Each start of a ring is a row of its own.

    Every pair of nodes becomes one row with its sorted days. Triangles are
    sought from their node with the fewest partners, so a node that is linked
    to everybody doesn't pair up its partners: the work grows with the power
    1.5 of the number of pairs at most, and is spread over many nodes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("src != dst").groupBy("src", "dst").agg(F.array_sort(F.collect_set("day")).alias("days")).checkpoint()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("days").alias("back"))
    closed = _next("back", F.col("days")[0])
    twos = pairs.join(back, ["src", "dst"]).select(
        F.col("src").alias("first"), F.col("dst").alias("second"), F.lit(None).cast(pairs.schema["src"].dataType).alias("third"),
        closed.alias("day")).where("day IS NOT NULL")

    # Each pair once, from the node with fewer partners, with the directions that it has.
    ways = pairs.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), (F.col("src") < F.col("dst")).alias("up"))
    ways = ways.groupBy("a", "b").agg(F.max("up").alias("ab"), F.max(~F.col("up")).alias("ba"))
    partners = ways.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    ranked = ways.join(partners.select(F.col("node").alias("a"), F.struct("n", "node").alias("ra")), "a").join(
        partners.select(F.col("node").alias("b"), F.struct("n", "node").alias("rb")), "b")
    turned = F.col("ra") > F.col("rb")
    # ``out``: a link leads from x to y; ``into``: one leads back.
    from_few = ranked.select(
        F.when(turned, F.col("b")).otherwise(F.col("a")).alias("x"), F.greatest("ra", "rb").alias("y"),
        F.when(turned, F.col("ba")).otherwise(F.col("ab")).alias("out"),
        F.when(turned, F.col("ab")).otherwise(F.col("ba")).alias("into"))
    other = from_few.select("x", F.col("y").alias("z"), F.col("out").alias("out_z"), F.col("into").alias("into_z"))
    corners = from_few.join(other, "x").where((F.col("y") < F.col("z")) & (
        F.col("out") & F.col("into_z") | F.col("out_z") & F.col("into")))
    third = from_few.select(F.col("x").alias("y_id"), F.col("y").alias("z"), F.col("out").alias("yz"), F.col("into").alias("zy"))
    triangles = corners.withColumn("y_id", F.col("y.node")).join(third, ["y_id", "z"]).withColumn("z_id", F.col("z.node"))
    one_way = triangles.where("out AND yz AND into_z").select("x", F.col("y_id").alias("y"), F.col("z_id").alias("z"))
    other_way = triangles.where("out_z AND zy AND into").select("x", F.col("z_id").alias("y"), F.col("y_id").alias("z"))
    turns = F.array(*(F.struct(F.col(p).alias("first"), F.col(q).alias("second"), F.col(r).alias("third"))
                      for p, q, r in (("x", "y", "z"), ("y", "z", "x"), ("z", "x", "y"))))
    rings = one_way.unionByName(other_way).select(F.explode(turns).alias("ring")).select("ring.*")
    for days, start, end in (("d1", "first", "second"), ("d2", "second", "third"), ("d3", "third", "first")):
        rings = rings.join(pairs.select(F.col("src").alias(start), F.col("dst").alias(end), F.col("days").alias(days)), [start, end])
    threes = rings.withColumn("d2", _next("d2", F.col("d1")[0])).withColumn("day", _next("d3", F.col("d2"))).where(
        "day IS NOT NULL").select("first", "second", "third", "day")
    return twos.unionByName(threes)


def earliest_arrivals(links: DataFrame, starts: DataFrame) -> DataFrame:
    """When something that leaves ``starts`` can first arrive at each node along links that never go back in time.

    ``links`` has ``src``, ``dst``, ``day`` and ``id``; ``starts`` has ``node``
    and ``day``, from which on it may leave. Returns ``node``, ``day`` and ``id``,
    the link by which it arrives; following these links back leads to a start.

    Each turn sends on only from the nodes that were reached earlier than
    before, along the links that this has opened. A node's link changes only
    for an earlier day, so links can't refer to each other in a circle.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("src != dst").select("src", "dst", "day", "id").checkpoint()
    # ``open``: from when on a node sends on; ``day`` and ``id``: the first arrival.
    nodes = starts.groupBy("node").agg(F.min("day").alias("open")).select(
        "node", "open", F.lit(None).cast("date").alias("day"), F.lit(None).cast(links.schema["id"].dataType).alias("id"),
        F.lit(None).cast("date").alias("closed"), F.lit(True).alias("new")).checkpoint()
    while nodes.where("new").limit(1).count():
        senders = nodes.where("new").select(F.col("node").alias("src"), "open", "closed")
        opened = (F.col("day") >= F.col("open")) & (F.col("closed").isNull() | (F.col("day") < F.col("closed")))
        arrivals = links.join(senders, "src").where(opened).groupBy(F.col("dst").alias("node")).agg(
            F.min(F.struct("day", "id")).alias("best"))
        earlier = F.col("best").isNotNull() & (F.col("day").isNull() | (F.col("best.day") < F.col("day")))
        first = F.when(earlier, F.col("best.day")).otherwise(F.col("day"))
        nodes = nodes.join(arrivals, "node", "full_outer").select(
            "node", F.least("open", first).alias("open"), first.alias("day"),
            F.when(earlier, F.col("best.id")).otherwise(F.col("id")).alias("id"),
            F.col("open").alias("closed"), (F.col("open").isNull() | (first < F.col("open"))).alias("new")).withColumn(
            "new", F.coalesce("new", F.lit(False))).checkpoint()
    return nodes.where("id IS NOT NULL").select("node", "day", "id")
