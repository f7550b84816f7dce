"""The token store file format, and a reader that fetches a document with two positional reads.

    manifest.json   the token id dtype, the ordered list of shards with their sizes, and the index partitions
    shards/*.bin    raw little-endian token ids, with documents stored back to back
    index/*.mph     the byte length of a minimal perfect hash (uint64), the hash, and one `SLOT_DTYPE` record per key

A key's index partition is the CRC-32 of its decimal string, modulo the number of partitions.
"""

import json
import uuid
import zlib
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tidebook.llm.perfect_hash import PerfectHash
from tidebook.llm.words import counts_to_offsets, splitmix64

MANIFEST_FILE_NAME = "manifest.json"
# Offset and length are in tokens. The fingerprint is a bijective hash, so lookups never return a false positive.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<u4"), ("length", "<u4")]
)
_MAX_OPEN_FILES = 128


class TokenLocation(NamedTuple):
    """The location of a document's token ids. Offset and length are in tokens."""

    shard: int
    offset: int
    length: int


class StorageDirectory:
    """A directory, given as a Hadoop URI or local path, that tasks access through Arrow filesystems."""

    def __init__(self, location: str):
        if ":/" in location:
            self._system, self._path = fs.FileSystem.from_uri(
                quote(location.replace("s3a://", "s3://", 1), ":/@")
            )
        else:
            self._system = fs.LocalFileSystem()
            self._path = location

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._system.open_input_file(f"{self._path}/{name}")

    def create(
        self, subdir: str, file_number: int, suffix: str
    ) -> tuple[str, pa.NativeFile]:
        """Create a file and return its name and output stream.

        Each task attempt writes to a uniquely named file, so a lost executor cannot corrupt the output.
        """
        name = f"{subdir}/{file_number:06d}-{uuid.uuid4().hex}{suffix}"
        self._system.create_dir(f"{self._path}/{subdir}")
        return name, self._system.open_output_stream(
            f"{self._path}/{name}", compression=None
        )


def write_index_part(
    directory: StorageDirectory, partition_id: int, entries: pa.Table
) -> str:
    """Write an index partition for (doc_id, shard, offset, n_tokens) rows with unique ids and return its file name."""
    keys = entries["doc_id"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    records = np.empty(len(keys), SLOT_DTYPE)
    slots = perfect_hash.slots(keys)
    records["fingerprint"][slots] = splitmix64(keys)
    for field, column in (
        ("shard", "shard"),
        ("offset", "offset"),
        ("length", "n_tokens"),
    ):
        records[field][slots] = entries[column].to_numpy()
    header = perfect_hash.to_bytes()
    name, file = directory.create("index", partition_id, ".mph")
    with file:
        file.write(len(header).to_bytes(8, "little") + header + records.tobytes())
    return name


class TokenReader:
    """Key-based token store reader for Spark tasks and data loaders. `reader[doc_id]` returns the token ids."""

    def __init__(self, location: str):
        self._folder = StorageDirectory(location)
        with self._folder.open(MANIFEST_FILE_NAME) as file:
            self._manifest = json.loads(file.read())
        self.id_type = np.dtype(self._manifest["id_type"])
        self.shard_starts = counts_to_offsets(
            [shard["tokens"] for shard in self._manifest["shards"]]
        )
        self._file = lru_cache(_MAX_OPEN_FILES)(self._folder.open)
        self._hash = lru_cache(_MAX_OPEN_FILES)(self._read_hash)

    def __getitem__(self, doc_id: int) -> np.ndarray:
        (location,) = self.locate([doc_id])
        if location is None:
            raise KeyError(doc_id)
        return self.read(location)

    def locate(self, doc_ids: Sequence[int]) -> list[TokenLocation | None]:
        """Return the location of each document, or None for ids that are not in the index."""
        index_files = self._manifest["index"]
        locations = [None] * len(doc_ids)
        keys = np.array(doc_ids, np.int64).view(np.uint64)
        partition_ids = np.array(
            [zlib.crc32(str(doc_id).encode()) % len(index_files) for doc_id in doc_ids],
            np.int64,
        )
        for partition_id in np.unique(partition_ids):
            if index_files[partition_id] is None:
                continue
            (perfect_hash, records_start), key_indices = self._hash(
                index_files[partition_id]
            ), np.flatnonzero(partition_ids == partition_id)
            for i, slot, fingerprint in zip(
                key_indices,
                perfect_hash.slots(keys[key_indices]),
                splitmix64(keys[key_indices]),
            ):
                if slot >= 0:
                    data = self._file(index_files[partition_id]).read_at(
                        SLOT_DTYPE.itemsize, records_start + slot * SLOT_DTYPE.itemsize
                    )
                    stored_fingerprint, offset, shard, length = np.frombuffer(
                        data, SLOT_DTYPE
                    ).item()
                    locations[i] = (
                        TokenLocation(shard, offset, length)
                        if stored_fingerprint == fingerprint
                        else None
                    )
        return locations

    def read(self, location: TokenLocation) -> np.ndarray:
        """Read the token ids at `location`. Raises an error if the shard is truncated."""
        file = self._file(self._manifest["shards"][location.shard]["file"])
        bytes_per_token = self.id_type.itemsize
        data = file.read_at(
            location.length * bytes_per_token, location.offset * bytes_per_token
        )
        return np.frombuffer(data, self.id_type, location.length)

    def _read_hash(self, name: str) -> tuple[PerfectHash, int]:
        header_size = int.from_bytes(self._file(name).read_at(8, 0), "little")
        return (
            PerfectHash.from_bytes(self._file(name).read_at(header_size, 8)),
            8 + header_size,
        )
