"""Binary storage for token ids with constant-time lookup by key.

A store is a directory containing:

- ``tokens-N.bin``: shards of raw token ids. Read in order of N, they hold all documents by ascending ``doc_id``.
- ``index-N.bin``: the index for keys that hash to partition N: the pilots of a minimal perfect hash, followed by
  one ``INDEX_RECORD_DTYPE`` record per slot. Its fingerprint distinguishes the stored key from others in that slot.
- ``manifest.json``: the token id width and the size of each file. Written last; a store without it is incomplete.

A lookup takes three reads regardless of the store's size: the pilot, the index record and the token ids.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airledger.llm import perfect_hash
from airledger.llm.corpus import select_texts
from airledger.llm.perfect_hash import PILOT
from airledger.llm.tasks import map_partitions
from airledger.llm.tokens import Vocabulary, unpack_token_ids
from airledger.sources.folders import Folder
from airledger.sources.scratch import checkpoint_and_release_shuffles

# Offsets and lengths are in tokens. The fingerprint is the key's XXH64, which is collision-free for 64-bit keys.
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)
MANIFEST_FILE = "manifest.json"

_FINGERPRINT_SEED = 42
_KEYS_PER_BATCH = 1 << 16


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    location: str,
    end_id: int,
    keys_per_part: int = 1 << 20,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write a new store to an Arrow-supported file system.

    Writes at most ``spark.sql.shuffle.partitions`` shards. File writes are atomic and idempotent, so failed
    tasks can be retried safely.

    Null or empty text is stored as just ``end_id``, long texts are not truncated, and identical texts are not
    deduplicated. Rows with a null id are dropped, and duplicate ids are resolved by taking the maximum text.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.has() and folder.entries():
        raise FileExistsError(f"{folder.location} is not empty")
    files = _StoreDirectory(folder.location)

    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    sorted_docs = sorted_docs.select(
        F.spark_partition_id(), F.xxhash64("doc_id"), "text"
    )
    schema = "fingerprint long, shard int, offset long, length long"
    records = checkpoint_and_release_shuffles(
        map_partitions(
            sorted_docs, partial(_write_shards, files, vocabulary, end_id), schema
        )
    )
    shard_stats = (
        records.groupBy("shard")
        .agg(F.sum("length").alias("tokens"), F.count("*").alias("keys"))
        .collect()
    )

    num_parts = max(
        sum(shard["keys"] for shard in shard_stats) // keys_per_part + 1,
        len(shard_stats),
    )
    by_part = records.select(
        F.pmod("fingerprint", F.lit(num_parts)).alias("part"), *INDEX_RECORD_DTYPE.names
    )
    index_stats = map_partitions(
        _repartition_and_sort(by_part, "part"),
        partial(_write_index, files),
        "part int, keys long",
    )
    part_keys = dict(index_stats.collect())
    shard_tokens = {shard["shard"]: shard["tokens"] for shard in shard_stats}
    manifest = {
        "id_bytes": vocabulary.id_bytes,
        "shard_tokens": [
            shard_tokens.get(shard, 0)
            for shard in range(max(shard_tokens, default=-1) + 1)
        ],
        "part_keys": [part_keys.get(part, 0) for part in range(num_parts)],
    }
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(folder.location)


class TokenStore:
    """Reader for a completed token store at a URI or absolute path."""

    def __init__(self, location: str):
        self._files = _StoreDirectory(location)
        with self._files.open(MANIFEST_FILE) as file:
            manifest = json.loads(file.read())
        self.id_bytes: int = manifest["id_bytes"]
        self._part_keys: list[int] = manifest["part_keys"]
        self._shard_starts = [0, *accumulate(manifest["shard_tokens"])]

    def __len__(self) -> int:
        return sum(self._part_keys)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Does not require a Spark session."""
        key = np.array(
            [
                xxh64_intdigest(
                    doc_id.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
                )
            ],
            np.uint64,
        )
        part = key.view(np.int64).item() % len(self._part_keys)
        if not self._part_keys[part]:
            return None
        with self._files.open(_index_name(part)) as file:
            (record,), (found,) = self._find(part, key, partial(_read_entry, file))
        if not found:
            return None
        with self._files.open(_shard_name(record["shard"])) as file:
            return unpack_token_ids(
                self._read_ids(file, int(record["offset"]), int(record["length"])),
                self.id_bytes,
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (as bytes) for each key.

        Null and missing keys are dropped, and duplicate keys produce a single row.
        """
        keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        fingerprint = F.xxhash64("doc_id")
        by_part = keys.select(
            F.pmod(fingerprint, F.lit(len(self._part_keys))).alias("part"),
            fingerprint,
            "doc_id",
        )
        schema = "shard int, offset long, length long, doc_id long"
        records = map_partitions(
            _repartition_and_sort(by_part, "part"), self._look_up, schema
        )
        # Set the partition count explicitly, since Spark would underestimate the work from these small rows.
        by_shard = records.repartition(
            len(self._shard_starts), "shard"
        ).sortWithinPartitions("shard", "offset")
        return map_partitions(
            by_shard,
            self._read_shards,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _find(
        self, part: int, keys: np.ndarray, read_entries: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the record in each key's slot and a fingerprint match mask. ``read_entries`` reads the index file."""
        num_keys = self._part_keys[part]
        pilots = read_entries(PILOT, 0, perfect_hash.assign_buckets(keys, num_keys))
        records_offset = perfect_hash.bucket_count(num_keys) * PILOT.itemsize
        records = read_entries(
            INDEX_RECORD_DTYPE,
            records_offset,
            perfect_hash.assign_slots(keys, pilots, num_keys),
        )
        return records, records["fingerprint"] == keys.view(np.int64)

    def _look_up(self, keys: Iterator[tuple]) -> Iterator[tuple]:
        for part, group in groupby(keys, itemgetter(0)):
            if not self._part_keys[part]:
                continue
            with self._files.open(_index_name(part)) as file:
                read_entries = partial(_read_buffer_entries, file.read())
            while batch := list(islice(group, _KEYS_PER_BATCH)):
                _, fingerprints, doc_ids = np.array(batch, np.int64).T
                records, found = self._find(
                    part, fingerprints.view(np.uint64), read_entries
                )
                for (_, *location), doc_id in zip(
                    records[found].tolist(), doc_ids[found].tolist()
                ):
                    yield *location, doc_id

    def _read_shards(self, records: Iterator[tuple]) -> Iterator[tuple]:
        for shard, group in groupby(records, itemgetter(0)):
            with self._files.open(_shard_name(shard)) as file:
                for _, offset, length, doc_id in group:
                    yield doc_id, self._shard_starts[
                        shard
                    ] + offset, length, self._read_ids(file, offset, length)

    def _read_ids(self, file: NativeFile, offset: int, length: int) -> bytes:
        return file.read_at(length * self.id_bytes, offset * self.id_bytes)


class _StoreDirectory:
    """File access to a store's directory, usable from within Spark tasks."""

    def __init__(self, location: str):
        self._uri = quote(
            location if ":/" in location else f"file:{location}", safe=":/@"
        )

    def open(self, name: str) -> NativeFile:
        fs, path = FileSystem.from_uri(f"{self._uri}/{name}")
        return fs.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[NativeFile]:
        fs, folder = FileSystem.from_uri(self._uri)
        fs.create_dir(folder)
        temp_path = f"{folder}/.{name}.{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            yield file
        fs.move(temp_path, f"{folder}/{name}")


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:07d}.bin"


def _index_name(part: int) -> str:
    return f"index-{part:07d}.bin"


def _repartition_and_sort(rows: DataFrame, partition_col: str) -> DataFrame:
    return rows.repartition(partition_col).sortWithinPartitions(partition_col)


def _read_entry(
    file: NativeFile, kind: np.dtype, origin: int, place: np.ndarray
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(kind.itemsize, origin + place.item() * kind.itemsize), kind
    )


def _read_buffer_entries(
    content: bytes, kind: np.dtype, origin: int, places: np.ndarray
) -> np.ndarray:
    return np.frombuffer(content, kind, places.max() + 1, origin)[places]


def _write_shards(
    files: _StoreDirectory, vocabulary: Vocabulary, end_id: int, docs: Iterator[tuple]
) -> Iterator[tuple]:
    for shard, group in groupby(vocabulary.encode(docs, end_id), itemgetter(0)):
        with files.create(_shard_name(shard)) as file:
            offset = 0
            for _, fingerprint, ids in group:
                length = file.write(ids) // vocabulary.id_bytes
                yield fingerprint, shard, offset, length
                offset += length


def _write_index(files: _StoreDirectory, rows: Iterator[tuple]) -> Iterator[tuple]:
    for part, group in groupby(rows, itemgetter(0)):
        records = np.fromiter((row[1:] for row in group), INDEX_RECORD_DTYPE)
        keys = records["fingerprint"].view(np.uint64)
        num_keys = len(records)
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.assign_slots(
            keys, pilots[perfect_hash.assign_buckets(keys, num_keys)], num_keys
        )
        with files.create(_index_name(part)) as file:
            file.write(pilots.tobytes() + records[np.argsort(slots)].tobytes())
        yield part, num_keys
