"""Shared intermediate tables, written once and reused.

Several jobs build on the same intermediates (the curated transactions, the current
customers). Each is written as Parquet to the shared folder the first time a session
needs it for a given input, and read back from there afterwards: the lineage is cut at
a durable copy, so a lost executor costs a re-read instead of a recomputation of the
decode and de-duplication, and later jobs scan only the columns they use.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall import workspace
from landfall.sources import feeds

_lock = threading.Lock()
_written: dict[tuple, str] = {}


def _input_key(spark: SparkSession, base: str, inputs: list[str]) -> tuple:
    stamps = tuple(workspace.modification_stamp(spark, feeds.path_of(base, n)) for n in inputs)
    return (id(spark.sparkContext._jsc), workspace.shared_root(spark), base.rstrip("/"), stamps)


def cached(spark: SparkSession, base: str, label: str, inputs: list[str],
           build: Callable[[], DataFrame], renew: bool = False) -> DataFrame:
    """``build()`` written once per (session, input state), or again with ``renew``, and read
    back."""
    key = (label, *_input_key(spark, base, inputs))
    with _lock:
        path = _written.get(key)
    if renew or path is None or not workspace.exists(spark, path + "/_SUCCESS"):
        path = workspace.run_folder(spark, label)
        build().write.mode("errorifexists").parquet(path)
        with _lock:
            _written[key] = path
    return spark.read.parquet(path)
