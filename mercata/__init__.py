"""mercata: Spark-native data jobs for retail, advertising and recommendation data.

Sub-packages:

* ``sources``   -- readers and writers (JSON feeds, packed text, sparse lines, manifests).
* ``functions`` -- column-expression helpers (seeded hashes, text normalisation).
* ``operators`` -- reusable DataFrame operators (dedupe, ranking, pairs, statistics).
* ``plans``     -- the named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the click log.
"""

__all__ = ["session"]
