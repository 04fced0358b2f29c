"""Reshard a stored corpus with minimal data movement.

A sharded corpus is a set of Parquet files and a manifest that maps each file to a shard. Rows within a shard are
numbered by `slot`. Resharding solves a minimum-cost flow from the old sizes to the new capacities, turns each transfer
into a block of consecutive slots, and rewrites only the files that contain a moved row. Texts are not shuffled.
Nothing is deleted, so the old layout stays readable until its owner removes it.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierhouse.functions.columns import quoted
from tierhouse.llm.frames import broadcast_if_small, encode_utf8
from tierhouse.llm.transfers import Transfer, plan_transfers
from tierhouse.operators.schema import create_small_df
from tierhouse.session import materialize, new_scratch_path

_ID_BYTES = 8
_SLOTS_PER_PAGE = 16_384
# Broadcast threshold for the manifest (about two million files). Above it, rows are shuffled by file.
_MAX_MANIFEST_BYTES = 512 << 20
_FILE_BUCKETS = 1 << 16


class Block(NamedTuple):
    """Maps slots [`first`, `end`) of the old shard `origin` to slots starting at `new_first` in shard `target`."""

    origin: int
    first: int
    end: int
    target: int
    new_first: int


_BLOCK_COLUMNS = "origin int, first long, end long, target int, new_first long"


def row_size(text: str = "text") -> Column:
    """Return the row size in bytes: the UTF-8 length of the text (0 for null) plus eight for the id."""
    return F.octet_length(encode_utf8(text)).cast("long") + _ID_BYTES


@dataclass(frozen=True)
class ShardedCorpus:
    """A shard layout whose metadata is stored under `path`. Its data files may be stored elsewhere."""

    spark: SparkSession
    path: str

    @classmethod
    def adopt(cls, docs: DataFrame, n_shards: int, path: str) -> "ShardedCorpus":
        """Register a table's files in place as an initial layout, sharded by file name number modulo `n_shards`.

        Rows are written under `path` only if `docs` is not a plain scan of a Parquet file or directory.
        """
        spark = docs.sparkSession
        data = docs.drop("shard", "slot")
        location = _get_source_path(docs)
        if location is None:
            data.write.parquet(location := f"{path}/adopted")
        files = (
            _scan(spark, data.schema, location, slotted=False).groupBy("file").count()
        )
        file_number = F.coalesce(
            F.regexp_extract("file", r"/[^/\d]*(\d{1,9})[^/]*$", 1).try_cast("int"),
            F.lit(0),
        )
        end_slot = F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
        files = files.withColumn("shard", file_number % n_shards).withColumn(
            "end_slot", end_slot
        )
        manifest = files.withColumns(
            {"location": F.lit(location), "offset": F.expr("end_slot - count")}
        )
        return cls._describe(path, data, manifest)

    @classmethod
    def _describe(
        cls, path: str, columns: DataFrame, manifest: DataFrame
    ) -> "ShardedCorpus":
        columns.limit(0).write.parquet(f"{path}/columns")
        manifest.select(
            "shard", "file", "location", "offset", "end_slot"
        ).write.parquet(f"{path}/manifest")
        return cls(columns.sparkSession, path)

    def manifest(self) -> DataFrame:
        """Return each `file` with its `shard`, the `location` it is read from and its exclusive `end_slot`.

        Rewritten files store their slots. In files registered by `adopt`, a row's slot is its index plus the `offset`.
        """
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read all rows with their `shard` and `slot`. Slots are contiguous from 0 within each shard."""
        return self._rows(self.manifest()).select("row.*", "shard", "slot")

    def reshard(
        self,
        capacities: int | Sequence[int],
        path: str,
        zones: Mapping[int, str] | None = None,
    ) -> "ShardedCorpus":
        """Write a new layout under `path`. `capacities` is either the shard sizes in bytes or a number of equal shards.

        Rows are not split, so each block boundary may differ from its planned byte offset by up to half a row. Unmoved
        rows keep their slots. See `plan_transfers` for `zones`. The manifest is written last, so a failed run does not
        commit a layout.
        """
        manifest = self.manifest()
        schema_df = self._columns()
        sizes = materialize(
            self._rows(manifest).select(
                "shard", "slot", row_size("row.text").alias("size")
            ),
            "sizes",
        )
        old_sizes = dict(sizes.groupBy("shard").sum("size").collect())
        if isinstance(capacities, int):
            base_size, remainder = divmod(sum(old_sizes.values()), capacities)
            capacities = [
                base_size + (shard < remainder) for shard in range(capacities)
            ]
        transfers = plan_transfers(old_sizes, capacities, zones)
        blocks = F.broadcast(
            create_small_df(self.spark, _plan_blocks(sizes, transfers), _BLOCK_COLUMNS)
        )

        is_unchanged = F.expr("shard = origin AND shard = target AND end_slot <= end")
        rows = self._rows(manifest.join(blocks, is_unchanged, "left_anti"))
        reassigned = rows.join(
            blocks, F.expr("shard = origin AND first <= slot AND slot < end")
        )
        reassigned = reassigned.selectExpr(
            "row.*", "slot - first + new_first AS slot", "target AS shard"
        )
        reassigned.write.partitionBy("shard").parquet(location := f"{path}/data")

        new_files = _scan(self.spark, schema_df.schema, location, slotted=True).groupBy(
            "file"
        )
        shard = F.regexp_extract("file", r"/shard=(\d+)/[^/]*$", 1).cast("int")
        new_files = new_files.agg(F.expr("max(position) + 1 AS end_slot")).withColumns(
            {
                "shard": shard,
                "location": F.lit(location),
                "offset": F.lit(None).cast("long"),
            }
        )
        return self._describe(
            path,
            schema_df,
            manifest.join(blocks, is_unchanged, "left_semi").unionByName(new_files),
        )

    def _columns(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/columns")

    def _rows(self, files: DataFrame) -> DataFrame:
        """Read `row`, `shard` and `slot` for the given manifest entries. Each resharding adds one location.

        Spark prunes files with a path filter, but not with a join. The filter lists hash buckets of the paths to bound
        its length, and the join then removes any files included only because of a bucket collision.
        """
        schema = self._columns().schema
        bucket_expr = f"pmod(hash(file), {_FILE_BUCKETS})"
        scan_specs = (
            files.groupBy("location", F.isnull("offset"))
            .agg(F.collect_set(F.expr(bucket_expr)))
            .collect()
        )
        scans = [
            _scan(self.spark, schema, location, slotted).filter(
                f"{bucket_expr} IN ({', '.join(map(str, buckets))})"
            )
            for location, slotted, buckets in scan_specs
        ]
        rows = reduce(
            DataFrame.union,
            scans or [_scan(self.spark, schema, f"{self.path}/columns", slotted=False)],
        )
        file_lookup = broadcast_if_small(
            files.select("file", "shard", "offset"), _MAX_MANIFEST_BYTES
        )
        return rows.join(file_lookup, "file").selectExpr(
            "row", "shard", "position + coalesce(offset, 0) AS slot"
        )


def shard_corpus(docs: DataFrame, n_shards: int, path: str | None = None) -> DataFrame:
    """Store `docs` as `n_shards` shards balanced by total `row_size`, and read them back with `shard` and `slot`.

    The layout is written to `<path>/balanced`; `path` defaults to a new path in the shared scratch directory. Rows are
    identified by file position, so rows with null ids and duplicate rows each get a slot, and identical texts may be in
    different shards. A null or empty text counts as eight bytes. A text larger than a shard is not split, which leaves
    other shards undersized or empty. Existing `shard` or `slot` columns are replaced, and empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    path = path or new_scratch_path(docs.sparkSession, "shards")
    return (
        ShardedCorpus.adopt(docs, n_shards, f"{path}/found")
        .reshard(n_shards, f"{path}/balanced")
        .read()
    )


def _get_source_path(docs: DataFrame) -> str | None:
    """Return the source path if `docs` is a plain, full scan of a Parquet file or flat directory, otherwise None."""
    if not re.fullmatch(
        r"Relation \[.*\] parquet\s*", docs._jdf.queryExecution().analyzed().toString()
    ):
        return None
    files = docs.inputFiles()
    if len(files) == 1:
        location = files[0]
    elif len(directories := {file.rpartition("/")[0] for file in files}) == 1:
        location = directories.pop()
    else:
        return None
    # Spark reports escaped paths but reads glob patterns, so special characters would not resolve to the same files.
    if not re.fullmatch(r"[\w:/.@-]+", location, re.ASCII):
        return None
    source_df = docs.sparkSession.read.parquet(location)
    return (
        location
        if source_df.schema == docs.schema and len(source_df.inputFiles()) == len(files)
        else None
    )


def _scan(
    spark: SparkSession, schema: StructType, location: str, slotted: bool
) -> DataFrame:
    """Read the data as a `row` struct with its `file` and `position` (stored slot if `slotted`, else row index)."""
    read_schema = (
        StructType([*schema, StructField("slot", LongType())]) if slotted else schema
    )
    rows = (
        spark.read.schema(read_schema)
        .option("recursiveFileLookup", slotted)
        .parquet(location)
    )
    metadata = rows.metadataColumn("_metadata")
    position = F.col("slot") if slotted else metadata["row_index"]
    row = F.struct(*map(quoted, schema.names))
    return rows.select(
        row.alias("row"),
        metadata["file_path"].alias("file"),
        position.alias("position"),
    )


def _plan_blocks(sizes: DataFrame, transfers: Sequence[Transfer]) -> list[Block]:
    """Split each old shard into one slot range per transfer, and place the ranges contiguously in their new shards."""
    bytes_sent, boundaries = Counter(), []
    for transfer in transfers:
        bytes_sent[transfer.origin] += transfer.size
        boundaries.append((transfer.origin, bytes_sent[transfer.origin]))
    slot_by_boundary = _offsets_to_slots(sizes, boundaries)
    next_origin_slot = Counter()
    slot_ranges = []
    for (origin, target, _), end in zip(transfers, boundaries):
        slot_ranges.append(
            (origin, next_origin_slot[origin], slot_by_boundary[end], target)
        )
        next_origin_slot[origin] = slot_by_boundary[end]
    next_target_slot, blocks = Counter(), []
    for origin, first, end, target in sorted(
        slot_ranges, key=lambda slot_range: slot_range[0] != slot_range[3]
    ):
        blocks.append(Block(origin, first, end, target, next_target_slot[target]))
        next_target_slot[target] += end - first
    return blocks


def _offsets_to_slots(
    sizes: DataFrame, boundaries: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], int]:
    """Map each (shard, byte offset) in `boundaries` to the number of rows whose midpoint is before that offset.

    Sizes are first summed per page of slots to locate each boundary, so only the rows in that page need sorting.
    """
    sizes = sizes.withColumn("page", F.expr(f"slot div {_SLOTS_PER_PAGE}"))
    pages = sizes.groupBy("shard", "page").agg(F.sum("size").alias("page_size"))
    pages = pages.withColumn(
        "start",
        F.expr("sum(page_size) OVER (PARTITION BY shard ORDER BY page) - page_size"),
    )
    boundaries_df = F.broadcast(
        create_small_df(sizes.sparkSession, boundaries, "shard int, cut long")
    )
    boundary_pages = F.broadcast(
        pages.join(boundaries_df, "shard").filter(
            "start < cut AND cut <= start + page_size"
        )
    )
    row_end = F.col("start") + F.sum("size").over(
        Window.partitionBy("shard", "cut").orderBy("slot")
    )
    rows = sizes.join(boundary_pages, ["shard", "page"]).withColumn(
        "before", 2 * row_end - F.col("size") < 2 * F.col("cut")
    )
    slots = (
        rows.groupBy("shard", "cut").agg(F.min("slot") + F.count_if("before")).collect()
    )
    return {(shard, byte_offset): slot for shard, byte_offset, slot in slots}
