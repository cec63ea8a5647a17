"""Interleave sources at target weights with proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal text size. Block j of a source of weight w
is released at slot j / w and due at slot (j + 1) / w, rounded outwards; every slot
goes to the released block with the earliest deadline. At any slot, what a source
has supplied then differs from its weight by less than one block.

Weights are compared as exact fractions, so this holds however many blocks there are. The
schedule needs one number for each source and sees no text: one task works it out
and passes the slots on as they come.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import cumulative_sums, global_positions
from ..sources.tables import table

_FAR = 1 << 62  # beyond this slot only the order is kept


def fair_slots(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """Source, block and slot of every block, in order of slots: earliest deadline first among released blocks.

    ``blocks`` has the number of blocks of each source. Blocks of sources without weight come last.
    """
    ratios = [float(w).as_integer_ratio() for w in weights]
    unit = max((below for _, below in ratios), default=1)  # all are powers of two
    shares = [above * (unit // below) for above, below in ratios]
    total, given, slot, placed = sum(shares), [0] * len(shares), 0, 0
    coming = [(0, i) for i, share in enumerate(shares) if share and blocks[i]]
    ready = []
    while coming or ready:
        if not ready:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            _, i = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(given[i] + 1) * total // shares[i]), i))
        _, i = heapq.heappop(ready)
        yield i, given[i], min(slot, _FAR + placed)
        given[i] += 1
        slot, placed = slot + 1, placed + 1
        if given[i] < blocks[i]:
            heapq.heappush(coming, (given[i] * total // shares[i], i))
    for i, share in enumerate(shares):
        for block in range(0 if share else blocks[i]):
            yield i, block, min(slot, _FAR + placed)
            slot, placed = slot + 1, placed + 1


def _schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of all blocks, from the key, weight and number of blocks of every source."""
    keys, weights, blocks = [], [], []
    for batch in batches:
        for held, column in zip((keys, weights, blocks), batch.columns):
            held += column.to_pylist()
    slots = fair_slots(weights, blocks)
    while part := list(islice(slots, 50_000)):
        sources, numbers, places = zip(*part)
        yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in sources], pa.string()), pa.array(numbers, pa.int64()),
                                          pa.array(places, pa.int64())], names=["key", "block", "slot"])


def mix_sources(docs: DataFrame, weights: dict | None = None, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", block_chars: int = 100_000, flatten: float = 0.7, seed: int = 7) -> DataFrame:
    """A place in the mixed order for every document.

    ``weights`` maps sources to target weights; without it, a source weighs its text size to
    the power ``flatten``, which raises small sources. Sources missing from ``weights`` and weights
    below 0 raise an error. Returns one row per row of ``docs``: the id, the source, ``block``, ``slot`` and
    ``position`` (from 0, without gaps). Documents of a source are shuffled by ``seed`` and
    belong to the block in which they start. When a source has run out, the others keep their
    proportions, and slots that none of them may use yet stay empty.

    Documents without a source form one of their own (key None). A null text has no size.
    Other columns are ignored.
    """
    key = lambda source: "" if source is None else f"={source}"
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.length(text_col), F.lit(0)).alias("size"))
    rows = rows.withColumns({"key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                             "shuffled": F.xxhash64("id", F.lit(seed))})
    summed = cumulative_sums(rows, ["key", "shuffled", "id"], ["size"]).withColumn("from", F.col("cum_size") - F.col("size"))
    sources = summed.groupBy("key").agg(F.min("from").alias("before"), F.sum("size").alias("chars"),
                                        (F.floor((F.max("from") - F.min("from")) / block_chars) + 1).alias("blocks"))
    if weights:
        if not all(0 <= w < float("inf") for w in weights.values()):
            raise ValueError("weights must be numbers from 0")
        given = docs.sparkSession.createDataFrame([(key(s), float(w)) for s, w in weights.items()], "key string, weight double")
        sources = sources.join(given, "key", "full").checkpoint()
        if unknown := sources.where("weight IS NULL").select("key").limit(10).collect():
            raise ValueError(f"no weight for {sorted(r.key[1:] or 'None' for r in unknown)}")
    else:
        sources = sources.withColumn("weight", F.pow(F.greatest("chars", F.lit(1)).cast("double"), F.lit(float(flatten)))).checkpoint()
    slots = (sources.select("key", "weight", F.coalesce("blocks", F.lit(0)).alias("blocks")).repartition(1).sortWithinPartitions("key")
             .mapInArrow(_schedule, "key string, block bigint, slot bigint"))

    placed = (summed.join(sources.select("key", "before"), "key")
              .withColumn("start", F.col("from") - F.col("before"))
              .withColumn("block", F.floor(F.col("start") / block_chars)).join(slots, ["key", "block"])
              .select("id", "source", "block", "slot", "start"))
    return (global_positions(placed, ["slot", "start", "id"])
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "slot", "position"))


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a fair mix of its sources, small sources raised."""
    return mix_sources(table(spark, tables_dir, "documents"))
