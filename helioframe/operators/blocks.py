"""Split time series into fixed-size overlapping blocks and run NumPy kernels on them.

A block is one row that stores consecutive hours as arrays. It overlaps the first rows of the next block,
so every window or lag that starts in it is fully contained in it. A 96-row sliding window then adds a few
percent more data instead of 96 copies, and a long series is distributed across many tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from helioframe.operators import segments
from helioframe.session import ship_package
from helioframe.sources.storage import stored_bytes

BLOCK_ROWS = 2048
STORED_BYTES_PER_TASK = 128 << 20
_RECORDS_PER_BATCH = 32

# A kernel's input or output row. Array columns are NumPy arrays, with nulls represented as NaN.
Record = dict[str, Any]
Kernel = Callable[[Iterator[Record]], Iterable[Record]]


def task_count(rows: DataFrame) -> int:
    """Return the task count for a compute-heavy stage that adaptive query execution (AQE) would otherwise coalesce.

    The count is at least one per core and grows with the size of the source tables of `rows`.
    """
    spark = rows.sparkSession
    min_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(min_tasks, stored_bytes(rows) // STORED_BYTES_PER_TASK)


def pack(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    overlap: int = 0,
    block_rows: int = BLOCK_ROWS,
    index: str = "pos",
) -> DataFrame:
    """Pack each series into one row per block, with `keys`, `first_pos`, `n_rows` and an array for each of `columns`.

    `index` is the zero-based row index within a series, in `pos` order. Block b holds up to `block_rows + overlap`
    rows starting at index `b * block_rows`. Nulls keep their positions. The resulting blocks are distributed
    evenly across partitions.
    """
    block_ids = f"sequence(greatest({index} - {overlap}, 0) div {block_rows}, ({index}) div {block_rows})"
    row_struct = f"struct(pos, {', '.join(columns)})"
    exploded = rows.selectExpr(
        *keys, f"explode({block_ids}) AS block_no", f"{row_struct} AS member"
    )
    # Partitioning by a constant key, such as a holdout's fold, would cause a second shuffle for the groupBy.
    shuffled = exploded.repartition(
        max(task_count(rows), segments.estimate_partition_count(rows)),
        "site_id",
        "block_no",
    )
    packed = shuffled.groupBy(*keys, "block_no").agg(
        F.expr("sort_array(collect_list(member)) AS members")
    )
    return packed.selectExpr(
        *keys,
        "members[0].pos AS first_pos",
        "size(members) AS n_rows",
        *(f"members.{name}" for name in columns),
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Rebalance blocks across partitions after they have been stored or joined."""
    return blocks.repartition(task_count(blocks), "site_id", "first_pos")


def concat_block_fragments(
    records: Iterable[Record], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[Record]:
    """Merge consecutive fragments with equal `keys` into one block by concatenating `columns`. For use in kernels."""
    for _, group in groupby(records, itemgetter(*keys)):
        fragments = list(group)
        yield fragments[0] | {
            name: np.concatenate([fragment[name] for fragment in fragments])
            for name in columns
        }


def schema_ddl(rows: DataFrame) -> str:
    """Return the schema of `rows` as a DDL string, for kernels that pass its columns through."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def _cells(column: pa.Array) -> list:
    if not (pa.types.is_list(column.type) or pa.types.is_large_list(column.type)):
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_cells, batch.columns)):
            yield dict(zip(names, values))


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Record]:
    for batch in batches:
        arrays = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
            if name not in keys
        }
        run_ends = {
            end
            for name in keys
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            key_values = {name: batch[name][start].as_py() for name in keys}
            yield key_values | {
                name: array[start:end] for name, array in arrays.items()
            }


def _to_record_batch(records: Sequence[Record], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(
            [record[field.name] for record in records], field.type, from_pandas=True
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def from_records(
    spark: SparkSession, records: Sequence[Record], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as model weights or per-epoch losses."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_batches(
        [_to_record_batch(records, to_arrow_schema(spark_schema))]
    )
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def collect_records(rows: DataFrame) -> Iterator[Record]:
    """Collect a small DataFrame, such as summed weights, to the driver as `Record` dicts."""
    return _iter_records(rows.toArrow().to_batches())


def map_records(rows: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Stream each partition's rows through `kernel` using Arrow. Returned fields not in `schema` are ignored."""
    return _map_in_arrow(rows, _iter_records, kernel, schema)


def map_key_runs(
    rows: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Like `map_records`, but with one record per run of consecutive rows with equal `keys`.

    Non-key columns are passed as arrays. There is no shuffle or sort, so a group may be split into several runs.
    """
    return _map_in_arrow(rows, partial(_iter_key_runs, keys=keys), kernel, schema)


def _map_in_arrow(
    rows: DataFrame,
    reader: Callable[..., Iterator[Record]],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    ship_package(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(kernel(reader(batches)))
        while chunk := list(islice(results, _RECORDS_PER_BATCH)):
            yield _to_record_batch(chunk, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Call `kernel` once per group with an iterator over the group's blocks, sorted by `order`."""
    return map_partitioned_groups(
        blocks.repartition(task_count(blocks), *keys), keys, order, kernel, schema
    )


def map_partitioned_groups(
    partitioned: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but assumes each group's blocks are already in a single partition."""
    get_group_key = itemgetter(*keys)

    def apply_per_group(records: Iterator[Record]) -> Iterator[Record]:
        for _, group in groupby(records, get_group_key):
            yield from kernel(group)

    return map_records(
        partitioned.sortWithinPartitions(*keys, *order), apply_per_group, schema
    )


def collect_sums(partials: DataFrame, key: str, column: str) -> dict[Any, np.ndarray]:
    """Sum the tasks' equal-length arrays element-wise on the cluster and collect one total per key.

    Intended for model-sized results: the data collected scales with the number of keys, not the number of tasks.
    """
    elements = partials.select(key, F.posexplode(column).alias("cell", "amount"))
    totals = (
        elements.groupBy(key, "cell")
        .agg(F.expr("sum(coalesce(amount, double('nan'))) AS amount"))
        .toArrow()
    )
    totals = totals.sort_by("cell")
    keys = totals[key].to_numpy()
    amounts = totals["amount"].to_numpy()
    return {value: amounts[keys == value] for value in np.unique(keys).tolist()}
