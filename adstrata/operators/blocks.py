"""Block nested-loop join of each row with all rows in its cohort, without replicating rows through a shuffle.

Rows are written once to shared storage as Parquet files of bounded size. A task's only input is an id. It holds a
slice of one block in memory and streams the cohort's blocks against it, so each result is computed entirely within
one task, and a failed task can simply be retried.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod

from adstrata.functions import arrays
from adstrata.functions.vectors import map_lookup
from adstrata.runtime import new_scratch_path, get_task_slots
from adstrata.sources import files

log = logging.getLogger(__name__)

BLOCK_ROWS = 65_536
MIN_SLICE_ROWS = 1_024
MAX_SLICE_ROWS = 8_192

BlockJoinFn = Callable[
    [pa.RecordBatch, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


class _Slice(NamedTuple):
    """One of ``parts`` equal-sized slices of a block."""

    cohort: str
    block: int
    part: int
    parts: int

    def of(self, block: pa.RecordBatch) -> pa.RecordBatch:
        return block[
            len(block)
            * self.part
            // self.parts : len(block)
            * (self.part + 1)
            // self.parts
        ]


class BlockStore(NamedTuple):
    """Block metadata: the root ``folder``, each block's file, and block ids and approximate row counts per cohort."""

    folder: str
    names: dict[int, str]
    numbers: dict[str, list[int]]
    counts: Mapping[str, float]

    @classmethod
    def store(
        cls,
        df: DataFrame,
        counts: Mapping[str, float],
        sort_cols: Sequence[str] = (),
        block_rows: int = BLOCK_ROWS,
        key: str = "id",
    ) -> BlockStore:
        """Hash-partition each ``cohort`` into blocks by ``key``, and write each block sorted by ``sort_cols``."""
        spark = df.sparkSession
        block_counts = [math.ceil(count / block_rows) for count in counts.values()]
        block_ranges = {
            cohort: (start, size)
            for cohort, start, size in zip(
                counts, accumulate(block_counts, initial=0), block_counts
            )
        }
        block_range = map_lookup(block_ranges, "cohort", "array<int>")
        output_dir = new_scratch_path(spark, "blocks")
        num_tasks = min(
            sum(block_counts),
            max(get_task_slots(df), math.ceil(sum(counts.values()) / BLOCK_ROWS)),
        )
        (
            df.withColumn("block", block_range[0] + pmod(F.hash(key), block_range[1]))
            .repartitionById(max(1, num_tasks), "block")
            .sortWithinPartitions("block", *sort_cols)
            .write.option("maxRecordsPerFile", 0)
            .parquet(output_dir, partitionBy="block")
        )
        # Match only committed files, skipping anything a failed task attempt left in a subdirectory.
        committed_pattern = re.compile(
            rf"/{output_dir.rpartition('/')[2]}/(block=([0-9]+)/[^/]+\.parquet)$"
        )
        block_files = {
            int(match[2]): match[1]
            for path, *_ in files.walk_files(spark, output_dir)
            if (match := committed_pattern.search(path))
        }
        cohort_blocks = {
            cohort: [n for n in range(start, start + size) if n in block_files]
            for cohort, (start, size) in block_ranges.items()
        }
        return cls(
            files.qualified(spark, output_dir), block_files, cohort_blocks, counts
        )

    def sweep(
        self, spark: SparkSession, other: BlockStore, meet: BlockJoinFn, schema: str
    ) -> DataFrame:
        """Call ``meet`` with each slice of this store and an iterator over the same cohort's blocks in ``other``.

        Tasks read the files directly. If Arrow cannot open the file system, Spark shuffles the blocks to the tasks
        instead. The results are the same, but the shuffle size grows with tasks times rows.
        """
        total_rows = sum(self.counts.values())
        parallelism = spark.sparkContext.defaultParallelism
        num_tasks = max(
            1,
            min(
                int(total_rows // MIN_SLICE_ROWS),
                parallelism * math.ceil(total_rows / (parallelism * MAX_SLICE_ROWS)),
            ),
        )
        slices = []
        for cohort, block_ids in self.numbers.items():
            num_slices = max(
                len(block_ids), round(num_tasks * self.counts[cohort] / total_rows)
            )
            for index, block_id in enumerate(block_ids):
                num_parts = len(range(index, num_slices, len(block_ids)))
                slices += [
                    _Slice(cohort, block_id, part, num_parts)
                    for part in range(num_parts)
                ]
        if not slices or files.arrow_reaches(self.folder):
            slices_by_task = [
                slices[task_id::num_tasks] for task_id in range(num_tasks)
            ]
            return spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
                partial(_join_from_files, self, other, slices_by_task, meet), schema
            )
        log.warning(
            "Arrow cannot open %s, so its blocks are sent to the tasks through a shuffle",
            self.folder,
        )
        buffered_df = self._addressed(
            spark, [[block_slice.block] for block_slice in slices], passes=False
        )
        streamed_df = other._addressed(
            spark,
            [other.numbers[block_slice.cohort] for block_slice in slices],
            passes=True,
        )
        shuffled_df = (
            buffered_df.union(streamed_df)
            .repartitionById(num_tasks, "slice")
            .sortWithinPartitions("slice", "passes", "block")
        )
        return shuffled_df.mapInArrow(partial(_join_from_shuffle, slices, meet), schema)

    def read(self, block_id: int) -> pa.RecordBatch:
        """Read one block directly from its file."""
        file_system, root = FileSystem.from_uri(files.to_arrow_uri(self.folder))
        with file_system.open_input_file(f"{root}/{self.names[block_id]}") as source:
            return _deserialize_block(source.read_buffer())

    def _addressed(
        self,
        spark: SparkSession,
        blocks_by_slice: Sequence[Sequence[int]],
        passes: bool,
    ) -> DataFrame:
        """Replicate each block's file content for every ``slice`` that needs it."""
        slices_by_block = {}
        for slice_id, block_ids in enumerate(blocks_by_slice):
            for block_id in block_ids:
                slices_by_block.setdefault(block_id, []).append(slice_id)
        blocks_df = spark.read.format("binaryFile").load(
            files.normalize_path(self.folder)
        )
        slice_ids = explode(map_lookup(slices_by_block, "block", "array<int>")).alias(
            "slice"
        )
        return blocks_df.select(
            slice_ids, lit(passes).alias("passes"), "block", "content"
        )


def _deserialize_block(content: pa.Buffer) -> pa.RecordBatch:
    (block,) = (
        pq.ParquetFile(pa.BufferReader(content))
        .read(use_threads=False)
        .combine_chunks()
        .to_batches()
    )
    return block


def _join_from_files(
    held: BlockStore,
    passing: BlockStore,
    dealt: Sequence[Sequence[_Slice]],
    meet: BlockJoinFn,
    tasks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block_slice in (
        block_slice
        for batch in tasks
        for task_id in batch["id"].to_pylist()
        for block_slice in dealt[task_id]
    ):
        if len(rows := block_slice.of(held.read(block_slice.block))):
            yield from meet(
                rows, map(passing.read, passing.numbers[block_slice.cohort])
            )


def _join_from_shuffle(
    slices: Sequence[_Slice], meet: BlockJoinFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slice_id, slice_batches in arrays.runs(batches, "slice"):
        blocks = (
            _deserialize_block(content.as_buffer())
            for batch in slice_batches
            for content in batch["content"]
        )
        if len(rows := slices[slice_id].of(next(blocks))):
            yield from meet(rows, blocks)
