"""Tile search over blocks written once as Parquet partitions, so that only partition keys are shuffled per tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from adstrata.runtime import (
    new_scratch_path,
    get_shared_folder,
    store_with_observed_metric,
    get_task_slots,
    write_aside,
)
from adstrata.sources import files

_TILES_PER_TASK = 64


def can_access_shared_folder(spark: SparkSession) -> bool:
    """Return whether tasks can open files in the shared folder directly."""
    return files.arrow_reaches(files.qualified(spark, get_shared_folder(spark)))


class PartitionedStore(NamedTuple):
    """A Parquet dataset of ``rows``, stored under ``folder`` and partitioned by the ``shelf`` column."""

    folder: str
    rows: DataFrame

    @classmethod
    def store(cls, df: DataFrame) -> PartitionedStore:
        spark = df.sparkSession
        folder = new_scratch_path(spark, "shelves")
        df.repartition("shelf").write.parquet(folder, partitionBy="shelf")
        return cls(
            files.qualified(spark, folder), spark.read.schema(df.schema).parquet(folder)
        )

    def search(
        self, tiles: DataFrame, search_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Read the partitions in each tile's ``shelves``, append the tile's other columns and apply ``search_fn``."""
        uri = files.to_arrow_uri(self.folder)

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for tile in (tile for batch in batches for tile in batch.to_pylist()):
                table = pa.concat_tables(
                    pq.read_table(
                        f"{root}/shelf={key}",
                        filesystem=file_system,
                        partitioning=None,
                        use_threads=False,
                    )
                    for key in tile.pop("shelves")
                )
                for name, value in tile.items():
                    table = table.append_column(name, pa.repeat(value, table.num_rows))
                yield from search_fn(table).to_batches()

        stored, n_tiles = store_with_observed_metric(tiles, "count(*)", write_aside)
        return stored.repartition(
            max(get_task_slots(tiles), n_tiles // _TILES_PER_TASK)
        ).mapInArrow(search_tiles, schema)
