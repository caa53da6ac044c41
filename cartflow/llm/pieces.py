"""Encode and decode whole documents with SentencePiece and seeded BPE dropout. See ``merges.py``."""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, struct, xxhash64
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from cartflow.llm import corpus
from cartflow.llm.merges import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"

# Encode texts in chunks of about this many bytes so that the merge queue fits in the CPU cache.
_CHUNK_BYTES = 2**17
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens int, lossless boolean"


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece BPE model, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the calling process needs the file. Lossless encoding requires a model with byte fallback and no normalization.
    A literal U+2581, which SentencePiece itself would convert to a space, is encoded as bytes.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or model.normalize("ﬁ  A") != "▁ﬁ▁▁A":
        raise ValueError(
            "The model must have byte fallback, add a leading space and leave text otherwise as it is."
        )
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " "): (
            piece_id,
            model.get_score(piece_id),
        )
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_token_checks)
    }
    return Vocabulary(pieces, byte_ids, model.vocab_size())


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Each candidate merge is skipped with probability ``dropout``; at 0 the ids match SentencePiece's. Ids depend only on
    the text, ``seed`` and ``key``, so reruns and duplicate rows match; include the epoch in the key to vary them. Null
    text is treated as empty and yields no ids, and null is a valid key. Other columns pass through unless their names
    collide with the output columns. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1.")
    token_schema = StructType.fromDDL(_ENCODED_SCHEMA)
    inputs = docs.drop(*token_schema.names).select(
        struct("*").withField("text", lit("")).alias("row"),
        corpus.to_valid_utf8("text").alias("text"),
        xxhash64(lit(seed), key).alias("key"),
    )
    output_schema = StructType([inputs.schema["row"], *token_schema])
    encoded = inputs.mapInArrow(
        partial(_encode_partition, vocabulary, dropout), output_schema
    )
    return encoded.select("row.*", *token_schema.names).drop("text")


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, skipping control, null and out-of-range ids. A null array gives an empty string."""

    @arrow_udf("string")
    def decode_pieces(ids: pa.Array) -> pa.Array:
        chunks = _chunk_by_size(pc.list_value_length(ids).to_numpy())
        return pa.array(
            [text for chunk in chunks for text in vocabulary.decode(ids.take(chunk))],
            pa.string(),
        )

    return decode_pieces(coalesce(token_ids, array()).cast("array<int>"))


def _encode_partition(
    vocabulary: Vocabulary, dropout: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _chunk_by_size(pc.binary_length(batch["text"]).to_numpy()):
            rows = batch.take(chunk)
            texts = rows["text"].to_pylist()
            ids = vocabulary.encode(texts, rows["key"].to_numpy(), dropout)
            lossless = pa.array(
                [
                    decoded == text
                    for decoded, text in zip(vocabulary.decode(ids), texts)
                ],
                pa.bool_(),
            )
            yield pa.record_batch(
                {
                    "row": rows["row"],
                    "token_ids": ids,
                    "n_tokens": pc.list_value_length(ids),
                    "lossless": lossless,
                }
            )


def _chunk_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Split row indices into contiguous chunks whose sizes sum to about ``_CHUNK_BYTES``."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1,
    )
