"""Token files: one zstandard frame per document and a seek table at the end.

A shard holds the documents of one range of ids in ascending order.  Every
document's ids (little-endian unsigned 32-bit) are a zstandard frame of their own;
one more frame holds the document ids; the seek table closes the file.  It lists
each frame's compressed and plain size and the low 32 bits of the XXH64 of its
plain bytes, in the published seekable format, so any zstandard tool can read the
file and a reader can decompress single documents.

Spark's own writer puts the shards in place, on whatever store the path names,
and commits them as a whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.flat import text_slices
from keelson.llm.scratch import scratch_path
from keelson.llm.tokens import piece_encoder

END_ID = np.array([0], dtype="<u4").tobytes()
SHARD_TEXT_BYTES = 32_000_000
NULL_ID = -(1 << 63)  # stands for a null doc_id in a shard's id list

_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = b"\xb1\xea\x92\x8f"
_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])


def build_shard(documents: Iterable[tuple[int, bytes]]) -> bytes:
    """A whole shard from (document id, id bytes) pairs."""
    packer = zstandard.ZstdCompressor()
    frames, entries, doc_ids = [], [], []

    def add(plain: bytes) -> None:
        frames.append(packer.compress(plain))
        entries.append((len(frames[-1]), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        add(ids)
    add(np.array(doc_ids, dtype="<i8").tobytes())
    table = np.array(entries, dtype=_ENTRY).tobytes() + struct.pack("<IB", len(entries), _CHECKSUMS) + _FOOTER_MAGIC
    return b"".join(frames) + struct.pack("<II", _TABLE_MAGIC, len(table)) + table


def seek_table(shard: bytes) -> np.ndarray:
    """Sizes and checksums of a shard's frames, the id list last."""
    count, _, magic = struct.unpack("<IB4s", shard[-9:])
    if magic != _FOOTER_MAGIC:
        raise ValueError("no seek table at the end of the file")
    return np.frombuffer(shard[-9 - count * _ENTRY.itemsize:-9], dtype=_ENTRY)


def read_shard(shard: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(document id, ids before it in the shard, id bytes), decompressing only the ``wanted`` ones."""
    table = seek_table(shard)
    starts = np.concatenate(([0], np.cumsum(table["packed"], dtype=np.int64)))
    before = np.concatenate(([0], np.cumsum(table["plain"], dtype=np.int64))) // 4
    opener = zstandard.ZstdDecompressor()

    def frame(k: int) -> bytes:
        plain = opener.decompress(shard[starts[k]:starts[k + 1]])
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != table["check"][k]:
            raise ValueError(f"frame {k} fails its checksum")
        return plain

    for k, doc_id in enumerate(np.frombuffer(frame(len(table) - 1), dtype="<i8").tolist()):
        if wanted is None or doc_id in wanted:
            yield doc_id, int(before[k]), frame(k)


def write_token_shards(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every whole text and write the shards to ``path``, in ascending ``doc_id``.

    Each document ends with id 0, so a null or empty text is that one id.
    Repeated ids keep all their rows; a null id comes first.
    """

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)

        def documents():
            for batch in batches:
                for part in text_slices(batch):
                    ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                    for doc_id, tokens in zip(part.column("doc_id").to_pylist(), ids):
                        yield NULL_ID if doc_id is None else doc_id, tokens + END_ID

        rest = documents()
        first = next(rest, None)
        if first is not None:
            data = build_shard(item for part in ([first], rest) for item in part)
            yield pa.RecordBatch.from_arrays([pa.array([data.removesuffix(_FOOTER_MAGIC)], pa.binary())], ["shard"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    (
        docs.select("doc_id", "text")
        .repartitionByRange(size // SHARD_TEXT_BYTES + 1, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(shard, "shard binary")
        .select(F.col("shard").cast("string"))
        # The text writer ends every row with this separator: here, the last four bytes of the format.
        .write.option("encoding", "ISO-8859-1").option("lineSep", _FOOTER_MAGIC.decode("latin-1")).text(path)
    )


def read_token_shards(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` from shards.

    With ``doc_ids``, only those documents are decompressed.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_buffer().to_pybytes()
                first = next(iter(read_shard(data)))[0]
                yield pa.RecordBatch.from_pylist([{"shard": name, "first_id": first, "size": int(seek_table(data)["plain"][:-1].sum(dtype=np.int64)) // 4}])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = []
                for doc_id, before, ids in read_shard(content.as_buffer().to_pybytes(), wanted):
                    rows.append((name, None if doc_id == NULL_ID else doc_id, before, ids))
                    if len(rows) == 1000:
                        yield _rows(rows)
                        rows = []
                if rows:
                    yield _rows(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # One row per shard, so a single task can add them up, and the ids need not be shuffled to meet them.
    starts = files.mapInArrow(totals, "shard string, first_id long, size long").select(
        F.col("shard").alias("_shard"),
        (F.sum("size").over(Window.orderBy("first_id", "shard")) - F.col("size")).alias("_before"),
    )
    return (
        files.mapInArrow(documents, "shard string, doc_id long, before long, ids binary")
        .join(F.broadcast(starts), F.col("shard") == F.col("_shard"))
        .select("doc_id", (F.col("_before") + F.col("before")).alias("start"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")
    )


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    shard, doc_id, before, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(shard, pa.string()), pa.array(doc_id, pa.int64()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())],
        ["shard", "doc_id", "before", "ids"],
    )


def token_file_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files of ``docs``, read them back, and give each document's place and CRC-32."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-shards")
    write_token_shards(docs, tokenizer, path)
    return read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
