"""Store token ids as length-delimited binary records, with an index for random access.

::

    <path>/records/part-000000.tfrecord   one record per document, sorted by doc_id
    <path>/index/                         Parquet: doc_id, shard, offset, length, n_tokens, start

See ``framing`` for the record framing. Each payload is little-endian and contains the ``doc_id``
(8 bytes), a flag for whether it is non-null (2), the bytes per token id (2), and the token ids.
``start`` is the total number of tokens in all preceding records. The index is written last, so an
output without one is incomplete.

Each shard is written to a hidden temporary file and then renamed. Its content depends only on its
id range, so the write is idempotent if a task is retried or runs twice. Executors access the files
through ``pyarrow.fs``, so ``path`` must be on a shared mount, HDFS, S3 or GCS.

A null or empty text produces a record containing only the end token id. Rows with a null id sort
first, and rows with a duplicate id each get their own record.
"""

import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitloom.llm import framing
from hitloom.llm.batches import (
    SUB_BATCH_BYTES,
    sizes_to_offsets,
    from_lists,
    pieces,
    configure_workers,
    to_lists,
)
from hitloom.llm.tokenization import ChunkEncoder
from hitloom.sources.files import Location
from hitloom.sources.scratch import temporary_tables

_Batches = Iterator[pa.RecordBatch]

_PAYLOAD_HEADER = struct.Struct("<qHH")
_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, length bigint, n_tokens bigint, start bigint"


def write_token_records(
    docs: DataFrame, path: str, encoder: ChunkEncoder, end_id: int
) -> None:
    """Encode every text, append ``end_id``, and write the records to the new directory ``path``.

    Writes one shard per shuffle partition. Texts are encoded after the shuffle because they are
    smaller than their token ids.
    """
    spark = docs.sparkSession
    if Location(spark, path).exists():
        raise FileExistsError(path)
    configure_workers(spark)
    id_bytes = 2 if max(encoder.n_tokens - 1, end_id) < 2**16 else 4
    write_partition = partial(
        _write_shard, _records_uri(spark, path), encoder.shared(), end_id, id_bytes
    )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with temporary_tables() as store:
        entries = store(sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA))
        shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        shard_start = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
        index = entries.join(
            shard_totals.select("shard", shard_start.alias("before")), "shard"
        )
        index = index.withColumn("start", F.col("start") + F.col("before"))
        index.select(entries.columns).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Scan each shard and return the ``doc_id``, ``start`` and ``token_ids`` of every record.

    ``token_ids`` is an array or, if ``packed``, a binary of little-endian 32-bit integers, which is
    much cheaper to transfer. A corrupt or truncated shard fails the job.
    """
    shards = read_index(spark, path).groupBy("shard")
    extents = shards.agg(F.min("start").alias("start"), F.sum("length").alias("size"))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _read_records(
        extents.repartitionByRange(n_partitions, "shard"), _scan_shards, path, packed
    )


def read_shuffled(
    spark: SparkSession, path: str, seed: int, packed: bool = False
) -> DataFrame:
    """Read all records in a random order determined by ``seed``. Only the index is sorted."""
    index = read_index(spark, path).orderBy(F.xxhash64(F.lit(seed), "start"))
    return _read_records(index, _fetch_records, path, packed)


def _read_records(
    requests: DataFrame, reader: Callable, path: str, packed: bool
) -> DataFrame:
    configure_workers(requests.sparkSession)
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    uri = _records_uri(requests.sparkSession, path)
    return requests.mapInArrow(partial(reader, uri, packed), schema)


def _records_uri(spark: SparkSession, path: str) -> str:
    return Location(spark, f"{path}/records").uri().replace("s3a://", "s3://", 1)


def _write_shard(
    uri: str, encode: Callable, end_id: int, id_bytes: int, batches: _Batches
) -> _Batches:
    """Write one partition and yield its index entries, with ``start`` relative to the shard."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    shard = f"part-{TaskContext.get().partitionId():06d}.tfrecord"
    temp_path = f"{directory}/.{uuid.uuid4().hex}.unfinished"

    offset = start = 0
    with fs.open_output_stream(temp_path) as stream:
        for sub_batch in chain.from_iterable(
            map(pieces, chain([first_batch], batches))
        ):
            ids, token_offsets = from_lists(encode(sub_batch["text"]))
            ids = np.insert(ids, token_offsets[1:], end_id).astype(f"<u{id_bytes}")
            token_offsets += np.arange(len(token_offsets))
            frames = framing.encode_frames(
                _to_payloads(sub_batch["doc_id"].to_pylist(), ids, token_offsets)
            )
            stream.write(b"".join(frames))

            byte_offsets = sizes_to_offsets([len(frame) for frame in frames])
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "shard": pa.repeat(shard, len(sub_batch)),
                    "offset": offset + byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start": start + token_offsets[:-1],
                }
            )
            offset, start = offset + byte_offsets[-1], start + token_offsets[-1]
    fs.move(temp_path, f"{directory}/{shard}")


def _scan_shards(uri: str, packed: bool, extents: _Batches) -> _Batches:
    fs, directory = FileSystem.from_uri(uri)
    for extent in chain.from_iterable(batch.to_pylist() for batch in extents):
        shard_path = f"{directory}/{extent['shard']}"
        start = extent["start"]
        if fs.get_file_info(shard_path).size != extent["size"]:
            raise framing.CorruptRecord(
                f"{shard_path} does not have the size that the index states"
            )
        with fs.open_input_stream(shard_path, buffer_size=SUB_BATCH_BYTES) as stream:
            for frames in _batch_frames(framing.split_frames(stream)):
                doc_ids, sequences = _from_frames(frames)
                *starts, start = start + sizes_to_offsets(list(map(len, sequences)))
                yield _to_rows(doc_ids, starts, sequences, packed)


def _fetch_records(uri: str, packed: bool, index: _Batches) -> _Batches:
    fs, directory = FileSystem.from_uri(uri)

    def read_frame(entry: dict) -> bytes:
        with fs.open_input_file(f"{directory}/{entry['shard']}") as shard:
            return shard.read_at(entry["length"], entry["offset"])

    for entries in index:
        starts = iter(entries["start"].to_pylist())
        for frames in _batch_frames(map(read_frame, entries.to_pylist())):
            doc_ids, sequences = _from_frames(frames)
            yield _to_rows(
                doc_ids, list(islice(starts, len(frames))), sequences, packed
            )


def _batch_frames(frames: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for frame in frames:
        batch.append(frame)
        if (size := size + len(frame)) >= SUB_BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _to_payloads(
    doc_ids: list[int | None], ids: np.ndarray, token_offsets: np.ndarray
) -> list[bytes]:
    return [
        _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, ids.itemsize)
        + ids[start:end].tobytes()
        for doc_id, (start, end) in zip(doc_ids, pairwise(token_offsets.tolist()))
    ]


def _from_frames(frames: list[bytes]) -> tuple[list[int | None], list[np.ndarray]]:
    doc_ids, sequences = [], []
    for payload in framing.decode_frames(frames):
        doc_id, has_id, id_bytes = _PAYLOAD_HEADER.unpack_from(payload)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(
            np.frombuffer(payload, f"<u{id_bytes}", offset=_PAYLOAD_HEADER.size)
        )
    return doc_ids, sequences


def _to_rows(
    doc_ids: list, starts: list, sequences: list, packed: bool
) -> pa.RecordBatch:
    if packed:
        ids = pa.array([sequence.astype("<u4").tobytes() for sequence in sequences])
    else:
        ids = to_lists(
            np.concatenate(sequences).astype("i4"),
            sizes_to_offsets(list(map(len, sequences))),
        )
    columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), ids]
    return pa.record_batch(columns, names=["doc_id", "start", "token_ids"])
