"""Interleave sources so that every stretch of the corpus follows their target weights.

Each source is cut into blocks.  With weights that add up to ``n``, the i-th
block of a source of weight w may start at slot floor((i-1) n / w) and must be
done by slot ceil(i n / w).  Always taking the released block with the earliest
deadline keeps every source within one block of its share.  The order repeats
after n slots, so one short cycle places any number of blocks.  When a source
runs out, a new cycle starts with the weights of the others.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved

BLOCK_ROWS = 16
CYCLE = 1000  # about how many slots a cycle of default weights has
BUCKET_ROWS = 50_000
MOST_SOURCES = 5_000

PLAN = "array<struct<source string, first long, last long, start long, cycle long, slots array<long>>>"


def earliest_deadline_order(weights: dict[str, int]) -> list[str]:
    """One cycle of ``sum(weights)`` slots, each with the source whose block it takes."""
    total, taken, order = sum(weights.values()), dict.fromkeys(weights, 0), []
    for slot in range(total):
        released = [s for s, w in weights.items() if taken[s] * total // w <= slot and taken[s] < w]
        source = min(released, key=lambda s: (-(-(taken[s] + 1) * total // weights[s]), s))
        taken[source] += 1
        order.append(source)
    return order


def plan_blocks(blocks: dict[str, int], weights: dict[str, int]) -> list[dict]:
    """Which slots the blocks of each source take, cycle by cycle, until every source has run out."""
    left, done, start, plan = dict(blocks), dict.fromkeys(blocks, 0), 0, []
    while left := {s: n for s, n in left.items() if n}:
        order = earliest_deadline_order({s: weights[s] for s in left})
        uses = Counter(order)
        cycles = min(n // uses[s] for s, n in left.items())
        if not cycles:
            # The last, partial cycle ends where a source has no block for its slot.
            seen = Counter()
            for end, source in enumerate(order):
                if seen[source] == left[source]:
                    break
                seen[source] += 1
            order, uses, cycles = order[:end], seen, 1
        slots = {s: [i for i, x in enumerate(order) if x == s] for s in uses}
        for source, places in slots.items():
            taken = len(places) * cycles
            plan.append({"source": source, "first": done[source], "last": done[source] + taken - 1, "start": start,
                         "cycle": len(order), "slots": places})
            done[source] += taken
            left[source] -= taken
        start += len(order) * cycles
    return plan


def flattened_weights(rows: dict[str, int]) -> dict[str, int]:
    """Default targets: the square root of each source's size, so that large sources dominate less."""
    total = sum(n**0.5 for n in rows.values())
    return {s: max(1, round(CYCLE * n**0.5 / total)) for s, n in rows.items()}


def mix_sources(docs: DataFrame, weights: dict[str, int] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with ``block`` (its number in the source) and ``position``; sorting by position gives the mixture.

    Every row is kept; earlier columns of those names are replaced.  ``docs`` needs ``doc_id`` and ``source``; a null source
    is a source of its own, named by the empty string in ``weights``.  Weights
    are whole numbers; sources without one get weight 1.  Rows of a source are
    spread over its blocks by a hash of ``doc_id``.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    found = docs.groupBy(source.alias("source")).count().limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; mix groups of sources instead")
    rows = {r["source"]: r["count"] for r in found}
    targets = flattened_weights(rows) if weights is None else {s: weights.get(s, 1) for s in rows}
    plan = plan_blocks({s: -(-n // block_rows) for s, n in rows.items()}, targets)
    slots = docs.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(plan)), PLAN)).alias("__plan"))

    # Number a source's rows through small buckets, so that a large source is spread over many tasks.
    buckets = -(-max([1, *rows.values()]) // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets))
    placed = docs.withColumns({"__source": source, "__bucket": bucket})
    sizes = placed.groupBy("__source", "__bucket").agg(F.count("*").alias("__size"))
    before = F.sum("__size").over(Window.partitionBy("__source").orderBy("__bucket")) - F.col("__size")
    offsets = sizes.select("__source", "__bucket", before.alias("__before"))
    inside = Window.partitionBy("__source", "__bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    numbered = placed.withColumn("__row", F.row_number().over(inside) - 1).join(offsets, ["__source", "__bucket"])
    numbered = numbered.withColumn("__number", F.col("__row") + F.col("__before"))
    blocked = numbered.withColumn("__block", F.expr(f"__number div {block_rows}"))
    # The plan has at most two short rows per source for every source that runs out.
    own = F.expr("__plan.source = __source AND __block BETWEEN __plan.first AND __plan.last")
    cycle, slot = F.expr("(__block - __plan.first) div size(__plan.slots)"), F.expr("(__block - __plan.first) % size(__plan.slots)")
    start = F.col("__plan.start") + cycle * F.col("__plan.cycle") + F.get("__plan.slots", slot.cast("int"))
    kept = [c for c in docs.columns if c not in ("block", "position")]
    return blocked.join(slots, own).select(
        *kept, F.col("__block").alias("block"), (start * block_rows + F.col("__number") % block_rows).alias("position")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``documents`` table in the order of its sources' mixture, texts and all, and read it back."""
    return saved(mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).orderBy("position"), "mixed-documents")
