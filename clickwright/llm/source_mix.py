"""Mixes overlapping sources to target weights.

Documents are grouped by the set of sources they belong to.  Each group offers
its words once for free and again at a price that rises with every repetition;
each source asks for a number of words.  The cheapest flow of words from groups
to sources says how often a group is read.  Within a group the documents that
are read once more than the others are chosen by a seeded hash.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwright.session import materialize

BUCKETS = 4096
SEED = 42


def capped_shares(sizes: list[float], weights: list[float], total: float, most: float) -> list[float]:
    """``total`` shared by weight, no share above ``most`` times its size; what
    is cut off is shared among the others by weight until none is above."""
    shares, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            shares[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(shares[i] for i in full)
        open_ -= full
    return shares


def cheapest_flow(groups: dict[frozenset, float], wanted: dict, repeats: int) -> dict[frozenset, float]:
    """Words taken from each group so that the sources get what they want.

    ``groups`` has the size of each set of sources, ``wanted`` the words of each
    source.  The n-th reading of a group costs more than all earlier ones, so
    the cheapest flow is found by opening one reading of all groups at a time
    and augmenting along free paths until no source can get more."""
    flow = {g: defaultdict(float) for g in groups}
    missing = {s: float(w) for s, w in wanted.items()}
    members = defaultdict(list)
    for group in groups:
        for source in group:
            members[source].append(group)
    least = 1e-9 * max(1.0, sum(missing.values()))
    for reading in range(1, repeats + 1):
        spare = {g: size * reading - sum(flow[g].values()) for g, size in groups.items()}
        for source in missing:
            while missing[source] > least:
                # Breadth first from the source over groups that serve it, or could be freed by another source.
                came, queue, end = {}, deque([source]), None
                seen = {source}
                while queue and end is None:
                    at = queue.popleft()
                    for group in members[at]:
                        if group in came:
                            continue
                        came[group] = at
                        if spare[group] > least:
                            end = group
                            break
                        for other in group - seen:
                            if flow[group][other] > least:
                                seen.add(other)
                                came[other] = group
                                queue.append(other)
                if end is None:
                    break
                path, at = [], end
                while at != source:
                    taker = came[at]
                    path.append((at, taker))
                    at = came[taker] if taker != source else source
                amount = min([missing[source], spare[end], *(flow[came[s]][s] for _, s in path if s != source)])
                spare[end] -= amount
                missing[source] -= amount
                for group, taker in path:
                    flow[group][taker] += amount
                    if taker != source:
                        flow[came[taker]][taker] -= amount
    return {g: sum(to.values()) for g, to in flow.items()}


def take_words(documents: DataFrame, wanted: dict, repeats: int = 2) -> DataFrame:
    """``documents`` (id, digest, sources, size, ...) with ``taken``: the words
    the mix takes from each, 0 to ``repeats`` times its size.

    ``sources`` is the array of sources a document belongs to (null is a source
    like any other), ``wanted`` maps each source to its words.  The last document
    of a group that is read once more is read in part, so that the source gets
    its number of words.  Equal rows are taken alike, which may leave out fewer
    words than there are copies.  The driver holds one row per set of sources."""
    spark = documents.sparkSession
    rows = documents.withColumn("group", F.array_sort(F.array_distinct("sources"))).withColumn(
        "draw", F.xxhash64(F.lit(SEED), "id", F.lit("|"), "digest"))
    rows = materialize(rows, "mix")
    sizes = {frozenset(r["group"]): (r["group"], r["size"] or 0) for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    flow = cheapest_flow({g: size for g, (_, size) in sizes.items()}, wanted, repeats)
    plan = []
    for group, (key, size) in sizes.items():
        full = min(repeats, int(flow[group] / size + 1e-9)) if size else 0
        # Rounded, as a sum just below a whole number would shut out the document that ends there.
        plan.append((key, full, round(float(max(0.0, flow[group] - full * size)), 6) if full < repeats else 0.0))
    kind = dict(rows.dtypes)["group"]
    # Small tables are written first: Spark then knows their size, and no large group is shuffled to meet its one row.
    plan = materialize(spark.createDataFrame(plan, f"`group` {kind}, full int, rest double"), "plan")

    # Buckets of the seeded order are summed first; only the one where the rest runs out is sorted.
    bucket = F.pmod(F.shiftright("draw", 20), F.lit(BUCKETS)).alias("bucket")
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy("group", bucket).agg(F.sum("size").alias("held"))
            .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
            .join(plan, "group"))
    border = sums.where("before < rest and before + held >= rest").select("group", "bucket", "before", "rest")
    cut = materialize(border.withColumnRenamed("bucket", "edge").select("group", "edge", "before"), "plan")
    rows = rows.withColumn("bucket", bucket).join(plan, "group").join(cut, "group", "left")
    inner = Window.partitionBy("group").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("group", "draw")
    edge = (rows.where("bucket = edge").withColumn("upto", F.col("before") + F.sum("size").over(inner))
            .withColumn("copies", F.count(F.lit(1)).over(same)))
    left = F.floor((F.col("rest") - F.col("upto")) / F.col("copies") + F.col("size"))
    edge = edge.withColumn("more", F.greatest(F.lit(0), F.least("size", left))).drop("upto", "copies")
    # Without a border the group has no rest, and nothing is read once more.
    others = rows.where("edge is null or bucket != edge").withColumn(
        "more", F.when(F.col("bucket") < F.col("edge"), F.col("size")).otherwise(0))
    return others.unionByName(edge).withColumn("taken", F.col("size") * F.col("full") + F.col("more")).drop(
        "edge", "before", "bucket", "group", "draw", "full", "rest", "more")


def mix_by_weight(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, digest, size, source, source_size, target, taken) for every row.

    A document's size is its number of runs of anything but ASCII white space
    (null: 0).  Sources in code point order, null last, get ``weights`` in turn
    and share ``share`` times all words; a target stops at ``repeats`` times the
    source's size, and what it loses goes to the others by weight."""
    rows = documents.select(
        F.col(id_col).alias("id"), F.md5(text_col).alias("digest"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    rows = materialize(rows.withColumn("sources", F.array("source")), "sizes")
    held = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(held, key=lambda s: (s is None, s or ""))
    sizes = [held[s] for s in names]
    shares = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), repeats)
    table = materialize(documents.sparkSession.createDataFrame(
        [(s, int(n), float(t)) for s, n, t in zip(names, sizes, shares)], "name string, source_size long, target double"), "plan")
    taken = take_words(rows, dict(zip(names, shares)), repeats)
    return taken.join(table, taken["source"].eqNullSafe(table["name"])).select(
        "id", "digest", "size", "source", "source_size", "target", "taken")
