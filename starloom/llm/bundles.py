"""Store records in seekable Zstandard files, with an index for random access.

A bundle is a sequence of independent frames, each holding whole records, followed by a seek table
in the Zstandard seekable format. That table is a skippable frame, so any decoder reads a bundle as
its concatenated records. The index is a Parquet table stored alongside the bundles. It holds each
record's ``bundle``, ``frame``, ``offset`` within that frame and ``length``.

Executors open the files directly, so the folder must be accessible to both PyArrow and Spark:
a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    run_starts_and_lengths,
)
from starloom.llm.blocks import Columns, map_batches, map_blocks, values
from starloom.llm.tokens import text_lengths
from starloom.sources.folders import Folder

# Uncompressed sizes. Reading one record requires decompressing its entire frame.
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 32 * 1024 * 1024

# Seek table layout: a skippable frame header, one entry per frame, and a footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"

_LOCATION_SCHEMA = "bundle string, frame int, offset int, length int"


def write_bundles(
    records: DataFrame,
    folder: str,
    suffix: str,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write the ``record`` column to bundles. The other columns identify each record in the index.

    Task retries are idempotent: bundles are content-addressed and published atomically, and only
    successful tasks are committed to the index. Fails if the folder already has an index.
    """
    root = Folder.at(records.sparkSession, folder).create()
    schema = StructType(
        [*records.drop("record").schema, *StructType.fromDDL(_LOCATION_SCHEMA)]
    )
    write_block = partial(_write_bundle, root.uri, suffix, frame_bytes)
    index = map_blocks(
        records, write_block, schema, block_bytes=bundle_bytes, payload="record"
    )
    index.write.parquet((root / "index").uri)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations for a bundle folder."""
    return spark.read.parquet(f"{folder}/index")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the ``record`` for each of the index ``entries``, fetching only the frames needed."""
    root = Folder.at(entries.sparkSession, folder)
    locations = entries.select("bundle", "frame", "offset", "length")

    # Index entries are tiny, so set the partition count explicitly instead of relying on data size.
    num_partitions = max(locations.select("bundle").distinct().count(), 1)
    locations = locations.repartition(num_partitions, "bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return map_batches(locations, partial(_read_frames, root.uri), "record binary")


def build_seek_table(frame_sizes: list[tuple[int, int]]) -> bytes:
    """Build the skippable frame listing each data frame's compressed and uncompressed size."""
    entries = b"".join(struct.pack(_ENTRY, *size) for size in frame_sizes)
    content = entries + struct.pack(_FOOTER, len(frame_sizes), 0, SEEKABLE_MAGIC)
    return struct.pack(_HEADER, SKIPPABLE_MAGIC, len(content)) + content


def read_frame_offsets(bundle: pa.NativeFile) -> list[int]:
    """Read the seek table and return each frame's start offset, then the final end offset."""
    footer_offset = bundle.size() - struct.calcsize(_FOOTER)
    num_frames, _, magic = struct.unpack(
        _FOOTER, bundle.read_at(struct.calcsize(_FOOTER), footer_offset)
    )
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle does not end with a seek table")
    table_bytes = num_frames * struct.calcsize(_ENTRY)
    entries = struct.iter_unpack(
        _ENTRY, bundle.read_at(table_bytes, footer_offset - table_bytes)
    )
    return list(
        accumulate((compressed_size for compressed_size, _ in entries), initial=0)
    )


def _write_bundle(
    uri: str, suffix: str, frame_bytes: int, block: pa.RecordBatch
) -> Columns:
    records = values(block, "record")
    offsets = counts_to_offsets(text_lengths(records))
    frame_starts, record_counts = run_starts_and_lengths(
        run_start_mask(offsets[:-1] // frame_bytes)
    )
    bounds = [*frame_starts, len(records)]
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    frames = [
        compressor.compress(b"".join(records[start:end]))
        for start, end in pairwise(bounds)
    ]
    content = b"".join(
        [
            *frames,
            build_seek_table(list(zip(map(len, frames), np.diff(offsets[bounds])))),
        ]
    )

    fs, root = _resolve_filesystem(uri)
    name = xxhash.xxh3_128_hexdigest(content) + suffix
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root}/{name}")
    return {
        **{column: block[column] for column in block.schema.names},
        "bundle": [name] * len(records),
        "frame": np.repeat(np.arange(len(frames)), record_counts),
        "offset": offsets[:-1] - np.repeat(offsets[frame_starts], record_counts),
        "length": np.diff(offsets),
    }


def _read_frames(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    fs, root = _resolve_filesystem(uri)
    decompressor = zstandard.ZstdDecompressor()
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    for name, bundle_entries in groupby(entries, itemgetter(0)):
        with fs.open_input_file(f"{root}/{name}") as bundle:
            offsets = read_frame_offsets(bundle)
            for frame, frame_entries in groupby(bundle_entries, itemgetter(1)):
                compressed = bundle.read_at(
                    offsets[frame + 1] - offsets[frame], offsets[frame]
                )
                data = decompressor.decompress(compressed)
                yield {
                    "record": [
                        data[offset : offset + size]
                        for *_, offset, size in frame_entries
                    ]
                }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
