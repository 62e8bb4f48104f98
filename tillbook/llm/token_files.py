"""Store token ids as Arrow files of fixed-length sequences for zero-copy reads during training.

Documents are terminated with an end token, concatenated in id order, and split into sequences.
A shard is an Arrow IPC file, which is an Arrow stream with a footer that indexes its batches.
All batches but the last have the same number of rows, and each row is a sequence:

* ``input_ids``: a fixed-size list of the narrowest unsigned type that fits the vocabulary.
* ``attention_mask``: a fixed-size list, false only for the padding at the end of a shard.
* ``documents``: ``doc_id``, ``position`` and ``n_tokens`` of documents that start in the sequence.

The Parquet table ``_manifest`` lists the shards in order. It is written last.
"""

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tillbook.llm.tables import with_offset
from tillbook.llm.tasks import (
    new_file,
    prepare_session,
    read_file,
    iter_slices,
    make_struct_array,
)
from tillbook.llm.word_cache import SPLIT_BEFORE_CHARS, WordCache, decode_texts
from tillbook.llm.words import Ragged, lengths_to_offsets
from tillbook.operators.frames import spread
from tillbook.session import materialized
from tillbook.sources.storage import Location
from tillbook.workers import open_file

TOKENS_PER_BATCH = 2**19
MANIFEST = "_manifest"

# Tokenization is slow, so use a large word cache and look words up in large slices.
_CACHED_BYTES = 80 * 2**20
_TEXT_PER_SLICE = 4 * 2**20
_TEXTS_PER_CALL = 512
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "position": pa.int64(), "n_tokens": pa.int64()}
)


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
) -> None:
    """Tokenize each full text with a ``tokenizers`` file and write the shards to a new folder.

    The tokenizer adds no special tokens. A null or empty text yields only ``end_id``, and a long
    text spans as many sequences as needed. Null ids sort last, and rows with duplicate ids are
    all written, ordered by a hash of their text. Empty input produces an empty manifest.
    """
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    if sequence_length < 1 or not 0 <= end_id < 2**31:
        raise ValueError(
            "sequence_length must be positive, and end_id a valid token id"
        )
    prepare_session(docs.sparkSession)
    sort_keys = (col("doc_id").asc_nulls_last(), xxhash64("text"))
    layout = _ShardConfig(read_file(tokenizer_file), end_id, sequence_length)
    shard_stats = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_write_shard, layout=layout, folder=folder.qualified()),
            _MANIFEST_SCHEMA,
        )
    )
    with materialized(shard_stats) as shards:
        manifest = with_offset(shards, col("file"), col("n_tokens"))
        manifest.write.parquet((folder / MANIFEST).path)


def read_manifest(folder: Location) -> DataFrame:
    """Read each shard's ``file``, its counts, and the global ``offset`` of its first token."""
    return folder.spark.read.schema(f"{_MANIFEST_SCHEMA}, offset long").parquet(
        (folder / MANIFEST).path
    )


def read_documents(folder: Location) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``token_bytes`` from the shards.

    ``start`` is the document's global token offset, excluding padding. ``token_bytes`` contains
    its token ids, including the end token, as little-endian unsigned 32-bit integers.
    """
    prepare_session(folder.spark)
    return spread(read_manifest(folder).select("file", "offset")).mapInArrow(
        partial(_read_shards, folder=folder.qualified()),
        "doc_id long, start long, n_tokens long, token_bytes binary",
    )


class TokenShard:
    """Random-access reader for the sequences of one shard, for use in a training loop."""

    def __init__(self, path: str):
        self._file = pa.ipc.open_file(open_file(path))
        self._per_batch = len(self._file.get_batch(0))
        last_batch_idx = self._file.num_record_batches - 1
        self._length = last_batch_idx * self._per_batch + len(
            self._file.get_batch(last_batch_idx)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        batch_idx, row = divmod(range(self._length)[index], self._per_batch)
        batch = self._file.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all batches of sequences in order."""
        return map(self._file.get_batch, range(self._file.num_record_batches))


@dataclass(frozen=True)
class _ShardConfig:
    tokenizer: bytes
    end_id: int
    sequence_length: int


class _CachingEncoder:
    """Tokenizer wrapper that caches per-word encodings when doing so cannot change the output."""

    def __init__(self, tokenizer_bytes: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        words_are_independent = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and not any(
                re.search(rf"[\s{SPLIT_BEFORE_CHARS}]", token.content)
                for token in added_tokens
            )
        )
        self._words = (
            WordCache(self._encode_each, _CACHED_BYTES)
            if words_are_independent
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        return (
            self._words.encode(texts)
            if self._words
            else self._encode_each(decode_texts(texts))
        )

    def _encode_each(self, texts: list[str]) -> Ragged:
        token_ids, offsets = array("i"), [0]
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids.fromlist(encoding.ids)
                offsets.append(len(token_ids))
        return Ragged(np.array(token_ids, np.int32), np.array(offsets))


_get_encoder = lru_cache(1)(_CachingEncoder)


class _SequencePacker:
    """Buffers document token ids and packs them into batches of fixed-length sequences."""

    def __init__(self, sequence_length: int, id_type: type[np.unsignedinteger]):
        self._length = sequence_length
        self._batch_tokens = (
            max(TOKENS_PER_BATCH // sequence_length, 1) * sequence_length
        )
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = self._sizes = np.empty(0, np.int64)
        self.n_documents = self.n_tokens = self.n_sequences = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )

    def add(self, doc_ids: pa.Array, token_ids: Ragged) -> Iterator[pa.RecordBatch]:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._starts = np.append(self._starts, len(self._ids) + token_ids.offsets[:-1])
        self._sizes = np.append(self._sizes, token_ids.lengths)
        self._ids = np.append(self._ids, token_ids.values.astype(self._ids.dtype))
        self.n_documents += len(token_ids)
        self.n_tokens += len(token_ids.values)
        while len(self._ids) >= self._batch_tokens:
            yield self._take(self._batch_tokens)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, n_tokens: int) -> pa.RecordBatch:
        padded = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        offsets = np.searchsorted(
            self._starts, np.arange(0, len(padded) + 1, self._length)
        )
        n_started_docs = offsets[-1]
        documents = make_struct_array(
            doc_id=self._doc_ids[:n_started_docs],
            position=self._starts[:n_started_docs] % self._length,
            n_tokens=self._sizes[:n_started_docs],
        )
        self._ids, self._starts = (
            self._ids[n_tokens:],
            self._starts[n_started_docs:] - n_tokens,
        )
        self._doc_ids, self._sizes = (
            self._doc_ids[n_started_docs:],
            self._sizes[n_started_docs:],
        )
        self.n_sequences += len(offsets) - 1
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, self._length
            ),
            pa.ListArray.from_arrays(offsets.astype(np.int32), documents),
        ]
        return pa.record_batch(columns, schema=self.schema)


def _write_shard(
    batches: Iterator[pa.RecordBatch], layout: _ShardConfig, folder: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _get_encoder(layout.tokenizer)
    fits_uint16 = max(encoder.largest_id, layout.end_id) < 2**16
    packer = _SequencePacker(
        layout.sequence_length, np.uint16 if fits_uint16 else np.uint32
    )

    def iter_packed_batches() -> Iterator[pa.RecordBatch]:
        for batch in chain([first_batch], batches):
            for chunk in iter_slices(batch["text"], _TEXT_PER_SLICE):
                token_ids = encoder.encode(batch["text"][chunk])
                terminated_ids = np.insert(
                    token_ids.values, token_ids.offsets[1:], layout.end_id
                )
                yield from packer.add(
                    batch["doc_id"][chunk],
                    Ragged(terminated_ids, lengths_to_offsets(token_ids.lengths + 1)),
                )
        yield from packer.finish()

    name = f"tokens-{TaskContext.get().partitionId():08d}.arrow"
    with new_file(f"{folder}/{name}") as file, pa.ipc.new_file(
        file, packer.schema
    ) as writer:
        for batch in iter_packed_batches():
            writer.write_batch(batch)
    yield pa.record_batch(
        {
            "file": [name],
            "n_documents": [packer.n_documents],
            "n_tokens": [packer.n_tokens],
            "n_sequences": [packer.n_sequences],
        }
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard_documents(
                TokenShard(f"{folder}/{shard['file']}"), shard["offset"]
            )


def _read_shard_documents(shard: TokenShard, start: int) -> Iterator[pa.RecordBatch]:
    token_ids = np.empty(0, "<u4")
    pending_docs = pa.array([], _DOCUMENT_TYPE)
    for batch in shard.batches():
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        token_ids = np.append(token_ids, unpadded_ids.to_numpy())
        pending_docs = pa.concat_arrays([pending_docs, batch["documents"].flatten()])
        offsets = lengths_to_offsets(pending_docs.field("n_tokens").to_numpy())
        offsets = offsets[offsets <= len(token_ids)]
        complete_docs = Ragged(token_ids[: offsets[-1]], offsets)
        yield pa.record_batch(
            {
                "doc_id": pending_docs.field("doc_id")[: len(complete_docs)],
                "start": start + offsets[:-1],
                "n_tokens": complete_docs.lengths,
                "token_bytes": complete_docs.to_binary().cast(pa.binary()),
            }
        )
        token_ids = token_ids[offsets[-1] :]
        pending_docs = pending_docs[len(complete_docs) :]
        start = start + offsets[-1]
