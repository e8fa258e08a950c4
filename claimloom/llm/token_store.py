"""Token id storage in raw binary shards, with a minimal perfect hash index on the document key.

A store is a directory with three types of file, all little-endian:

- ``shard-N.ids``: raw token ids, two bytes each if the vocabulary fits and otherwise four. Documents
  are sorted by ascending ``doc_id`` across shards, so a trainer can memory-map and stream them.
- ``index-N.mph``: one index partition, with its pilots followed by one ``SLOT_DTYPE`` record per
  document.
- ``manifest.json``: the token id width and all file sizes. It is written last.

Documents are keyed by ``doc_id`` and ``copy``, a zero-based row number within each ``doc_id``.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from claimloom.llm.core.arrays import (
    mix_hash,
    lengths_to_offsets,
    run_bounds,
    slice_by_size,
)
from claimloom.llm.core.batches import (
    Batches,
    Columns,
    map_batches,
    map_text_chunks,
    numbers,
    iter_text_chunks,
)
from claimloom.llm.core.documents import sanitize_text
from claimloom.llm.core.texts import binary_array
from claimloom.llm.core.tokens import ENCODE_BYTES, encoder_for, broadcast_tokenizer
from claimloom.llm.perfect_hash import (
    compute_buckets,
    find_pilots,
    pilot_count,
    compute_slots,
)
from claimloom.operators.skew import explode_range, rank_in_groups
from claimloom.sources.files import join_path, list_names, qualify_path
from claimloom.sources.scratch import materialize_with_count

PILOT_DTYPE = np.dtype("<i4")
# Offsets and lengths are measured in tokens, not bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("length", "<u4"), ("offset", "<u8")]
)

_LOCATION_COLUMNS = ("shard", "offset", "length")
_LOCATION_SCHEMA = "shard int, offset long, length long"
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store, holding its location and manifest metadata."""

    folder: str
    id_bytes: int
    shard_sizes: list[int]
    index_sizes: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a store from a path or URI. Neither this nor ``get`` requires a Spark session."""
        with _open_file(folder, "manifest.json") as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Return one document's token ids using three small reads, regardless of store size."""
        key = _compute_fingerprints(pa.array([doc_id], pa.int64()), np.array([copy]))
        partition = int(key[0] % len(self.index_sizes))
        if size := self.index_sizes[partition]:
            with _open_file(self.folder, _index_name(partition)) as index:
                pilot = _read(index, PILOT_DTYPE, compute_buckets(key, size)[0], 1)
                table_start = PILOT_DTYPE.itemsize * pilot_count(size)
                (slot,) = _read(
                    index,
                    SLOT_DTYPE,
                    compute_slots(key, pilot, size)[0],
                    1,
                    table_start,
                )
            if slot["fingerprint"] == key[0]:
                with _open_file(self.folder, _shard_name(slot["shard"])) as shard:
                    return _read(shard, self._id_type, slot["offset"], slot["length"])
        raise KeyError((doc_id, copy))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read the documents with the given ``doc_id`` and ``copy``, skipping unknown keys.

        ``start`` is the document's global token offset in the store, and ``ids`` holds its
        ``n_tokens`` token ids as unsigned little-endian 32-bit integers.
        """
        store_bc = keys.sparkSession.sparkContext.broadcast(self)
        n_partitions = len(self.shard_sizes) or 1
        locations_df = map_text_chunks(
            _with_index_partition(keys.select("doc_id", "copy"), len(self.index_sizes)),
            "part",
            lambda group: store_bc.value._locate(group),
            f"doc_id long, copy long, {_LOCATION_SCHEMA}",
        )
        offset_bucket = expr(f"offset div {_IDS_PER_READ}")
        return map_batches(
            locations_df.repartition(
                n_partitions, "shard", offset_bucket
            ).sortWithinPartitions(*_LOCATION_COLUMNS),
            lambda batches: store_bc.value._load(batches),
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )

    @property
    def _id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @cached_property
    def _shard_starts(self) -> np.ndarray:
        return lengths_to_offsets(self.shard_sizes)

    def _locate(self, keys: pa.Table) -> Columns:
        partition = keys["part"][0].as_py()
        size = self.index_sizes[partition]
        fingerprints = keys["fingerprint"].to_numpy().view(np.uint64)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        if size:
            with _open_file(self.folder, _index_name(partition)) as index:
                pilots = _read(index, PILOT_DTYPE, 0, pilot_count(size))
                table = _read(index, SLOT_DTYPE, 0, size, pilots.nbytes)
            slots = table[
                compute_slots(
                    fingerprints, pilots[compute_buckets(fingerprints, size)], size
                )
            ]
        is_match = (slots["fingerprint"] == fingerprints) & (slots["length"] > 0)
        key_columns = [
            keys[name].combine_chunks().filter(is_match) for name in ("doc_id", "copy")
        ]
        return *key_columns, *[slots[field][is_match] for field in _LOCATION_COLUMNS]

    def _load(self, batches: Batches) -> Iterator[Columns]:
        """Load token ids, coalescing reads of contiguous documents."""
        for batch in batches:
            shards, offsets, lengths = numbers(batch, *_LOCATION_COLUMNS)
            bounds = run_bounds(shards, offsets - lengths_to_offsets(lengths)[:-1])
            bounds = np.union1d(
                bounds, [chunk.stop for chunk in slice_by_size(lengths, _IDS_PER_READ)]
            )
            for run in map(slice, bounds[:-1], bounds[1:]):
                with _open_file(self.folder, _shard_name(shards[run.start])) as shard:
                    ids = _read(
                        shard, self._id_type, offsets[run.start], lengths[run].sum()
                    )
                starts = self._shard_starts[shards[run]] + offsets[run]
                payloads = binary_array(
                    ids.astype("<u4"), lengths_to_offsets(lengths[run])
                )
                yield batch["doc_id"][run], batch["copy"][run], starts, lengths[
                    run
                ], payloads


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    keys_per_part: int = 1 << 19,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a store to a new or empty directory.

    ``tokenizer`` is the path to a ``tokenizers`` file. Null ids sort first, and rows with the same
    id are ordered by text hash. ``folder`` must be accessible through PyArrow from every executor.
    Files are committed by atomic rename, and task retries are idempotent.
    """
    spark = docs.sparkSession
    if any(list_names(spark, folder)):
        raise FileExistsError(f"{folder} is not empty")
    folder = qualify_path(spark, folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    id_bytes = (
        2 if max(encoder_for(tokenizer_bc.value).largest_id, end_id) < 1 << 16 else 4
    )

    # The last sort key only spreads identical rows across partitions; their order does not matter.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_df = (
        docs.select(col("doc_id").cast("long"), "text")
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            "doc_id", sanitize_text().alias("text"), spark_partition_id().alias("shard")
        )
    )
    write_fn = partial(_write_shard, folder, tokenizer_bc, end_id, id_bytes)
    locations_df = map_batches(sorted_df, write_fn, f"doc_id long, {_LOCATION_SCHEMA}")
    locations_df, n_docs = materialize_with_count(locations_df, "places")

    n_partitions = max(
        math.ceil(n_docs / keys_per_part), spark.sparkContext.defaultParallelism
    )
    index_sizes_df = map_text_chunks(
        _with_index_partition(_number_duplicates(locations_df), n_partitions),
        "part",
        partial(_write_index, folder),
        "part int, size long",
    )
    shard_sizes = _list_file_sizes(locations_df.groupBy("shard").sum("length"))
    store = TokenStore(
        folder, id_bytes, shard_sizes, _list_file_sizes(index_sizes_df, n_partitions)
    )
    with _create_file(folder, "manifest.json") as file:
        file.write(json.dumps(asdict(store)).encode())
    return store


def document_keys(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``copy`` keys that identify these documents in a store."""
    return explode_range(
        docs.groupBy("doc_id").count(), "count", "copy", spread=True
    ).drop("count")


def _write_shard(
    folder: str, definition: Broadcast, end_id: int, id_bytes: int, batches: Batches
) -> Iterator[Columns]:
    chunks = iter_text_chunks(batches, ENCODE_BYTES)
    for shard, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
        with _create_file(folder, _shard_name(shard)) as file:
            tokens_written = 0
            for chunk in shard_chunks:
                ids, offsets = encoder_for(definition.value).encode(
                    chunk["text"], end_id
                )
                file.write(ids.astype(f"<u{id_bytes}").data)
                yield chunk["doc_id"], chunk["shard"], tokens_written + offsets[
                    :-1
                ], np.diff(offsets)
                tokens_written += len(ids)


def _number_duplicates(locations_df: DataFrame) -> DataFrame:
    keyed_df = locations_df.selectExpr(
        "*", "doc_id is null as unnamed", "coalesce(doc_id, 0) as name"
    )
    ranked_df = rank_in_groups(keyed_df, ["unnamed", "name"], ["shard", "offset"])
    return ranked_df.selectExpr(*locations_df.columns, "rank - 1 as copy")


def _compute_fingerprints(doc_ids: pa.Array, copies: np.ndarray) -> np.ndarray:
    """Hash each key to 64 bits. The first copies of distinct ids never collide."""
    salts = 2 * copies + doc_ids.is_null().to_numpy(zero_copy_only=False)
    return mix_hash(doc_ids.fill_null(0).to_numpy().view(np.uint64) ^ mix_hash(salts))


def _with_index_partition(keys: DataFrame, parts: int) -> DataFrame:
    def add_index_columns(batch: pa.RecordBatch) -> Columns:
        fingerprints = _compute_fingerprints(
            batch["doc_id"].cast(pa.int64()), batch["copy"].to_numpy()
        )
        return *batch.columns, fingerprints, fingerprints % np.uint64(parts)

    schema = f"{keys.schema.toNullable().toDDL()}, fingerprint long, part int"
    return map_batches(
        keys.filter("copy is not null"),
        lambda batches: map(add_index_columns, batches),
        schema,
    )


def _write_index(folder: str, entries: pa.Table) -> Columns:
    partition = entries["part"][0].as_py()
    size = len(entries)
    keys = entries["fingerprint"].to_numpy().view(np.uint64)
    pilots = find_pilots(keys)
    table = np.zeros(size, SLOT_DTYPE)
    slots = compute_slots(keys, pilots[compute_buckets(keys, size)], size)
    for field in SLOT_DTYPE.names:
        table[field][slots] = entries[field].to_numpy()
    with _create_file(folder, _index_name(partition)) as file:
        file.write(pilots.astype(PILOT_DTYPE).tobytes() + table.tobytes())
    return [partition], [size]


def _list_file_sizes(sizes_df: DataFrame, min_files: int = 0) -> list[int]:
    """Collect (file number, size) rows into a list indexed by file number, with 0 for missing files."""
    size_by_file = dict(sizes_df.collect())
    return [
        size_by_file.get(i, 0)
        for i in range(max(min_files, max(size_by_file, default=-1) + 1))
    ]


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.ids"


def _index_name(partition: int) -> str:
    return f"index-{partition:06d}.mph"


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    data = file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize)
    return np.frombuffer(data, dtype, int(count))


def _open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _locate_file(folder, name)
    return filesystem.open_input_file(path)


@contextmanager
def _create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, path = _locate_file(folder, name)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = join_path(parent, f".{name}.{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def _locate_file(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    location = re.sub("^file:/+", "/", join_path(folder, name))
    if "://" not in location:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://"))
