"""Find the windows of a corpus that may repeat, without one row per position.

Shared by the byte-level and the word-level removal of repeated passages. Of
every window some gram is sampled by content (see :mod:`.stretches`). Spark
groups the samples by gram and sorts each group by hull, the hull being the
union of all windows that hold the gram at that place. That settles most samples:

* a gram found once: none of its windows repeats;
* a hull that already occurs earlier: all of its windows repeat, the sample is *covered*;
* the first of several different hulls of one gram: some windows may repeat, the sample is *open*.

Only windows whose own sample is open, and that lie in no covered hull, have to be
compared one by one.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .stretches import Stretches, mix, sample, sample_of_window


def texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    """The first two columns of a batch, an id and a text, as ``(id, UTF-8 bytes)``."""
    return zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist())


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that are finished and no longer referred to.

    Its cleaner acts when the driver's JVM collects garbage, which a quiet driver may not do for
    long. The listeners hold on to a finished step for a moment, hence the second turn.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and the text alone, a null text being empty."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def hulls(at: np.ndarray, n: int, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For samples at ``at``: start and end of the union of the windows that hold them."""
    return np.maximum(at - (window - gram), 0), np.minimum(at + window, n)


def settle(docs: DataFrame, sequence: Callable[[bytes], Stretches], window: int, gram: int,
           same_document: bool) -> DataFrame:
    """One row per document with settled samples: ``doc, covered, open`` (positions).

    ``same_document`` says whether an earlier place in the same document counts
    as earlier, or only a document with a smaller id. The result is checkpointed.
    """
    def scan(batches):
        for batch in batches:
            found = []
            for doc, text in texts(batch):
                seq = sequence(text)
                at, grams = sample(seq, window, gram)
                lo, hi = hulls(at, seq.n, window, gram)
                hull = seq.hash(lo, hi) ^ mix((at - lo).astype(np.uint64))
                found.append((np.full(len(at), doc), at.astype(np.int32), grams.view(np.int64), hull.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["doc", "at", "gram", "hull"])

    checkpoint_dir(docs.sparkSession)
    samples = (docs.where(F.col("doc").isNotNull())
                   .mapInArrow(scan, "doc bigint, at int, gram bigint, hull bigint"))
    by_gram, by_hull = Window.partitionBy("gram"), Window.partitionBy("gram", "hull")
    place = F.struct("doc", "at") if same_document else F.col("doc")
    state = (samples.repartition("gram").sortWithinPartitions("gram", "hull")
             .withColumn("places", F.count(F.lit(1)).over(by_gram)).where("places > 1")
             .withColumn("covered", place > F.min(place).over(by_hull))
             .withColumn("several", F.min("hull").over(by_gram) != F.max("hull").over(by_gram))
             .where("covered or several"))
    settled = (state.groupBy("doc")
                    .agg(F.collect_list(F.when(F.col("covered"), F.col("at"))).alias("covered"),
                         F.collect_list(F.when(~F.col("covered"), F.col("at"))).alias("open"))
                    .checkpoint())
    del samples, state
    free_shuffles(docs.sparkSession)
    return settled


def open_windows(seq: Stretches, covered: np.ndarray, open_at: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Starts of the windows whose own sample is open and that no covered hull contains."""
    change = np.zeros(seq.n - window + 2, np.int32)
    np.add.at(change, np.maximum(covered - (window - gram), 0), 1)
    np.add.at(change, np.minimum(covered, seq.n - window) + 1, -1)
    is_open = np.zeros(seq.n, bool)
    is_open[open_at] = True
    return np.flatnonzero((np.cumsum(change[:-1]) == 0) & is_open[sample_of_window(seq, window, gram)])


def removed_units(n: int, covered: np.ndarray, repeated: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Spans ``[start, end)`` removed from ``n`` units, as an array of two columns.

    ``covered`` are positions of covered samples, ``repeated`` starts of repeated windows.
    """
    lo, hi = hulls(covered, n, window, gram)
    change = np.zeros(n + 2, np.int32)
    np.add.at(change, np.concatenate([lo, repeated]) + 1, 1)
    np.add.at(change, np.concatenate([hi, repeated + window]) + 1, -1)
    edge = np.diff(np.cumsum(change) > 0)
    return np.flatnonzero(edge).reshape(-1, 2)
