"""Read and write a corpus as binary shards of Simple-8b encoded token ids.

A directory contains ``shards/*.s8b`` and a Parquet ``manifest`` that lists them in order. A shard
is committed only once it is in the manifest, so orphan files from failed or retried tasks are
never read.

A shard is ``MAGIC`` followed by little-endian 64-bit integers: the lengths of five sections, then
the sections themselves. These are the document ids, the per-document token counts, and the
``offsets``, ``words`` and ``escapes`` of ``PackedIds``. Documents with a null id come first and
have a token count but no entry in the document id section.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from changeflow.llm.batches import (
    MemoizedFunction,
    Strings,
    lengths_to_offsets,
    rebatch,
    slices,
    sanitized_text,
)
from changeflow.llm.prefix_sums import with_prefix_sum
from changeflow.llm.simple8b import PackedIds
from changeflow.llm.vocabularies import BYTE_BPE_FILE, Chunker, read_vocabulary
from changeflow.sources.change_files import task_file_system
from changeflow.sources.files import Folder

MAGIC = b"TOKS8B01"
MANIFEST_SCHEMA = (
    "part bigint, number bigint, file string, n_documents bigint, n_tokens bigint"
)

_NUM_SECTIONS = 5
_IDS_PER_BATCH = 1 << 20
_BYTES_PER_CALL = 1 << 14
_ID_LIST_TYPE = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class Shard:
    """A contiguous range of documents and their packed token ids."""

    doc_ids: pa.Array
    n_tokens: np.ndarray
    ids: PackedIds

    @classmethod
    def join(cls, parts: Sequence["Shard"]) -> "Shard":
        return cls(
            pa.concat_arrays([part.doc_ids for part in parts]),
            np.concatenate([part.n_tokens for part in parts]),
            PackedIds.join([part.ids for part in parts]),
        )

    @classmethod
    def parse(cls, content: bytes) -> "Shard":
        if not content.startswith(MAGIC):
            raise ValueError("not a token shard")
        lengths, body = np.split(
            np.frombuffer(content, "<i8", offset=len(MAGIC)), [_NUM_SECTIONS]
        )
        if lengths.sum() != len(body):
            raise ValueError("the token shard is not as long as its header says")
        doc_ids, n_tokens, offsets, words, escapes = np.split(
            body, lengths.cumsum()[:-1]
        )
        null_doc_ids = pa.nulls(len(n_tokens) - len(doc_ids), pa.int64())
        token_ids = PackedIds(
            offsets.reshape(-1, 3), words.view("<u8"), escapes.view("<u8")
        )
        return cls(
            pa.concat_arrays([null_doc_ids, pa.array(doc_ids)]), n_tokens, token_ids
        )

    def write(self, stream: pa.NativeFile) -> None:
        doc_ids = self.doc_ids.drop_null().to_numpy()
        token_ids = self.ids
        sections = (
            doc_ids,
            self.n_tokens,
            token_ids.offsets.ravel(),
            token_ids.words,
            token_ids.escapes,
        )
        stream.write(MAGIC)
        for values in (np.array([len(section) for section in sections]), *sections):
            stream.write(values.astype("<u8", copy=False))


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer: str = BYTE_BPE_FILE,
    shard_tokens: int = 16 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``tokenizer`` is a ``tokenizers`` JSON file, applied without adding special tokens. A shard is
    closed once it reaches ``shard_tokens`` tokens, and documents never span shards. The directory
    must not already contain a manifest. Executors write to it through ``pyarrow.fs``.

    A null or empty text produces only ``end_id``. Rows are not deduplicated. Null ids sort first,
    and rows with the same id are ordered by a hash of their text.
    """
    output_dir = Folder(docs.sparkSession, path).path
    tokenizer_json = read_vocabulary(tokenizer)
    chunker = Chunker.for_tokenizer(tokenizer_json)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        fs, root = task_file_system(output_dir)
        fs.create_dir(f"{root}/shards")
        encoder = MemoizedFunction(_build_chunk_encoder(tokenizer_json, chunker))
        for index, shard in enumerate(
            _encode_shards(batches, chunker, encoder, end_id, shard_tokens)
        ):
            shard_path = f"shards/{partition_id:06}-{index:05}-{attempt_id}.s8b"
            with fs.open_output_stream(f"{root}/{shard_path}") as stream:
                shard.write(stream)
            counts = {"n_documents": len(shard.n_tokens), "n_tokens": len(shard.ids)}
            entry = {"part": partition_id, "number": index, "file": shard_path} | counts
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    # Use one range per input partition, since larger tasks get a higher chunk cache hit rate.
    n_partitions = max(
        texts.rdd.getNumPartitions(), docs.sparkSession.sparkContext.defaultParallelism
    )
    sort_keys = (col("doc_id"), xxhash64("text"))
    # Salt with the input partition id so that many identical rows do not skew one partition.
    texts = texts.withColumn("split", spark_partition_id())
    sorted_df = texts.repartitionByRange(
        n_partitions, *sort_keys, "split"
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary column of
    little-endian unsigned 32-bit token ids, including the end id.
    """
    input_dir = Folder(spark, path).path

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = task_file_system(input_dir)
        for batch in batches:
            for entry in batch.to_pylist():
                with fs.open_input_file(f"{root}/{entry['file']}") as stream:
                    shard = Shard.parse(stream.read())
                yield from _decode_documents(shard, entry["start"])

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    manifest_with_offsets = with_prefix_sum(
        manifest, "start", col("n_tokens"), keys=[], bucket="part", order=["number"]
    )
    return (
        manifest_with_offsets.select("file", "start")
        .repartition(max(manifest.count(), 1))
        .mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


def _build_chunk_encoder(
    tokenizer_json: str, chunker: Chunker
) -> Callable[[Strings], pa.Array]:
    """Return a function that encodes text chunks to token ids.

    ``tokenizers`` is faster on a few long strings, so chunks are concatenated where that is safe.
    The ids are then split back into chunks using each token's byte length.
    """
    # Spark allocates one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(chunks: Strings) -> pa.Array:
        joined = chunker.joined(chunks)
        texts = joined.to_arrow().cast(pa.large_string())
        encoded = [pa.array([], _ID_LIST_TYPE)]
        for text_slice in slices(joined.lengths, _BYTES_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                texts[text_slice].tolist(), add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        id_lists = pa.concat_arrays(encoded)
        if len(id_lists) == len(chunks):
            return id_lists
        byte_offsets = lengths_to_offsets(
            chunker.token_bytes[id_lists.values.to_numpy()]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_offsets, chunks.offsets), id_lists.values
        )

    return encode


def _encode_shards(
    batches: Iterable[pa.RecordBatch],
    chunker: Chunker,
    encoder: MemoizedFunction,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    """Yield shards, tokenizing and packing batch by batch so only packed ids are buffered."""
    pending: list[Shard] = []
    for batch in rebatch(batches, "text", min(shard_tokens, 4 * _IDS_PER_BATCH)):
        chunks, bounds = chunker(Strings.of(batch["text"]))
        id_lists = encoder(chunks)
        offsets = id_lists.offsets.to_numpy()[bounds]
        token_ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        pending.append(
            Shard(batch["doc_id"], np.diff(offsets) + 1, PackedIds.encode(token_ids))
        )
        if sum(len(part.ids) for part in pending) >= shard_tokens:
            yield Shard.join(pending)
            pending = []
    if pending:
        yield Shard.join(pending)


def _decode_documents(shard: Shard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(shard.n_tokens)
    for doc_slice in slices(shard.n_tokens, _IDS_PER_BATCH):
        ids = shard.ids.decode(offsets[doc_slice.start], offsets[doc_slice.stop])
        id_bytes = Strings(
            ids.view(np.uint8),
            lengths_to_offsets(shard.n_tokens[doc_slice]) * ids.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[doc_slice],
                "start": shard_offset + offsets[doc_slice],
                "n_tokens": shard.n_tokens[doc_slice],
                "ids": id_bytes.to_arrow().cast(pa.binary()),
            }
        )
