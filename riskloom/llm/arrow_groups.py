"""Groups of rows inside sorted partitions, handed to numpy many at a time.

``applyInArrow`` calls Python once per group, which is slow for millions of groups of two rows. Partitions that
were repartitioned by a key and sorted by it hold the same groups back to back; these helpers read them in bulk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.session import ship_package

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def grouped_partitions(df: DataFrame, key: str) -> DataFrame:
    """All rows of a key in one partition, next to each other. ``key`` is a non-null long."""
    return df.repartition(key).sortWithinPartitions(key)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Joins Arrow batches so that no group of the sorted column ``key`` is cut; holds one open group at most."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (cut or held[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def fixed_binary(column: pa.ChunkedArray, dtype, width: int) -> np.ndarray:
    """A non-null binary column whose values all hold ``width`` numbers, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def prepare_workers(spark: SparkSession) -> None:
    """Ships the package to Python workers and has them read texts in small batches.

    Whole texts are large rows: Spark's default of 10,000 rows a batch would hold tens of megabytes several times over
    in every worker and its executor. A number of rows set on the session by its owner stays.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "1000")
