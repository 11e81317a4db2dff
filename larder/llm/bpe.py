"""Byte-level BPE encoding and decoding using a model from `sentencepiece_model`."""

from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_lengths,
    lengths_to_offsets,
    find_run_starts,
)
from larder.llm.frames import use_small_batches
from larder.llm.sentencepiece_model import ALPHABET, from_piece, to_piece

# The published pre-tokenisation regex for GPT-2 and related vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_MODEL_BYTES = 64 << 20
# Limits for the per-task token id cache: chunk count and bytes per chunk. They only affect speed.
CACHED_CHUNKS, CACHED_CHUNK_BYTES = 300_000, 40
# Encoding uses about 30 times its input size in memory, so each batch is processed in slices.
SLICE_BYTES = 1 << 20

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenise the full `text` into `token_ids`, replacing any existing column of that name.

    Each match of `PRE_TOKEN_PATTERN` is encoded separately, with no special tokens. Null or empty
    text yields an empty list. Rows are encoded independently, and all rows and other columns are
    preserved.
    """
    codec = _get_codec(docs.sparkSession, model)
    # Mark the UDF nondeterministic, or Spark would rerun it for each Python UDF that uses the ids.
    encode_udf = F.arrow_udf(codec.encode, "array<int>").asNondeterministic()
    return docs.withColumn("token_ids", encode_udf("text"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode `token_ids` into `decoded`, replacing any existing column of that name.

    The output is binary because a slice of ids may end mid-character. A null or empty list yields
    empty bytes, null ids are skipped, and an out-of-vocabulary id fails the job.
    """
    codec = _get_codec(encoded.sparkSession, model)
    return encoded.withColumn(
        "decoded", F.arrow_udf(codec.decode, "binary")("token_ids")
    )


class _Codec:
    """BPE encoder and decoder. Each task gets a copy, which lazily loads the broadcast model."""

    def __init__(self, spark: SparkSession, model: bytes) -> None:
        self._model = spark.sparkContext.broadcast(model)
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.value)

    @cached_property
    def _splitter(self) -> tokenizers.pre_tokenizers.Split:
        # This regex engine classifies letters, digits and whitespace the same way as tiktoken's.
        return tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(PRE_TOKEN_PATTERN), "isolated"
        )

    @cached_property
    def _ids(self) -> dict[str, int]:
        ids = list(range(self._processor.unk_id()))
        return dict(zip(self._processor.id_to_piece(ids), ids))

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            [from_piece(piece) if piece[0] in ALPHABET else b"" for piece in self._ids]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [self._encode(batch) for batch in _slice_by_bytes(texts, sizes)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sizes = 4 * list_lengths(id_lists)
        return pa.concat_arrays(
            [self._decode(batch) for batch in _slice_by_bytes(id_lists, sizes)]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = _split_into_chunks(texts)
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        uncached = self._encode_chunks(
            [chunk for chunk in distinct if chunk not in self._known]
        )
        encoded = [uncached.get(chunk) or self._known[chunk] for chunk in distinct]
        if len(self._known) < CACHED_CHUNKS:
            self._known.update(
                item for item in uncached.items() if len(item[0]) <= CACHED_CHUNK_BYTES
            )
        ids, offsets = from_binary_array(
            pa.array(encoded, pa.binary()).take(chunks.indices), np.int32
        )
        return to_list_array(ids, offsets[chunk_offsets])

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        data, offsets = from_binary_array(
            self._tokens.take(id_lists.flatten()), np.uint8
        )
        return to_binary_array(
            data, offsets[lengths_to_offsets(list_lengths(id_lists))]
        )

    def _encode_chunks(self, chunks: list[bytes]) -> dict[bytes, bytes]:
        """Map each chunk to its token ids, packed as 32-bit integers."""
        vocab = self._ids
        pre_tokens = [
            self._pre_tokens(chunk.decode(errors="replace")) for chunk in chunks
        ]
        pieces = [to_piece(token.encode()) for token in chain.from_iterable(pre_tokens)]
        merged = self._processor.encode(pieces, num_threads=1)
        # A pre-token in the vocabulary encodes to a single token, even if no merges produce it.
        ids = [
            (vocab[piece],) if piece in vocab else bpe_ids
            for piece, bpe_ids in zip(pieces, merged)
        ]
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, pre_tokens)))
        ]
        encoded = to_binary_array(
            np.fromiter(chain.from_iterable(ids), np.int32), offsets
        )
        return dict(zip(chunks, encoded.to_numpy(zero_copy_only=False)))

    def _pre_tokens(self, chunk: str) -> list[str]:
        if chunk.removeprefix(" ").isalpha():
            return [chunk]
        return [token for token, _ in self._splitter.pre_tokenize_str(chunk)]


def _get_codec(spark: SparkSession, model: bytes) -> _Codec:
    if len(model) > MAX_MODEL_BYTES:
        raise ConfigError(
            f"a model of over {MAX_MODEL_BYTES} bytes is too large to broadcast"
        )
    use_small_batches(spark)
    return _Codec(spark, model)


def _slice_by_bytes(rows: pa.Array, sizes: np.ndarray) -> list[pa.Array]:
    """Split an array on row boundaries into consecutive slices of about `SLICE_BYTES`."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)
    return [rows[start:end] for start, end in pairwise([0, *starts[1:], len(rows)])]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each word's leading space, returning the chunks and per-text offsets.

    A pre-token always starts at such a space, so each distinct chunk need only be encoded once.
    """
    data, text_offsets = from_binary_array(texts, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )
