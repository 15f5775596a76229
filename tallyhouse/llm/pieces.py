"""SentencePiece encoding and decoding, with seeded BPE-dropout."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tallyhouse.errors import InputError
from tallyhouse.llm.arrays import split_ranges_by_size, slice_batches
from tallyhouse.llm.merge_dropout import encode_texts
from tallyhouse.llm.piece_model import SPACE_MARK, PieceModel

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_PIECES_PER_BATCH = 1 << 20

# Detects models that normalize whitespace, case or Unicode compatibility forms.
_NORMALIZATION_PROBE = " A  ﬁ\tＡ "


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model, defaulting to ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver. It must be a BPE model that supports lossless encoding:
    byte fallback enabled, no normalization, and no pieces that cross a word boundary.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "Name a SentencePiece model file, or its folder in TOKENIZER_DIR."
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    vocab = {
        processor.id_to_piece(i): i
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    byte_pieces = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if (
        not all(map(processor.is_byte, byte_pieces))
        or processor.normalize(_NORMALIZATION_PROBE)
        != f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
        or any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in vocab)
    ):
        raise InputError(f"{path} isn't a model that encodes every text without loss.")
    return PieceModel.of(vocab, [processor.get_score(i) for i in ids], byte_pieces)


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize the full ``text`` without a shuffle, returning the ``key`` columns and ``pieces``.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, row
    key and merge position. Results are deterministic across reruns and task retries, but vary by
    seed, key and word occurrence. Without dropout the ids match SentencePiece's, except that a
    literal U+2581 is preserved through byte fallback instead of being converted to a space.

    - Null or empty text yields no pieces. Invalid UTF-8 bytes are encoded as U+FFFD.
    - Every row is encoded, including rows with a null key. Duplicate rows get the same pieces.
    """
    return _encode_documents(documents, model, dropout, seed, key, verify=False).drop(
        "lossless"
    )


def encode_and_verify(
    documents: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize like ``encode_pieces``, adding ``n_pieces`` and a ``lossless`` round-trip flag."""
    encoded = _encode_documents(documents, model, dropout, seed, key, verify=True)
    n_pieces = size("pieces").cast("bigint").alias("n_pieces")
    return encoded.select(*key, n_pieces, "lossless", "pieces")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``pieces`` into a ``text`` column, replacing any existing column of that name.

    Null or empty arrays decode to an empty string, control pieces are skipped, and invalid UTF-8
    becomes U+FFFD. An out-of-vocabulary id raises an error.
    """

    def decode(pieces: pa.Array) -> pa.Array:
        ranges = split_ranges_by_size(
            pieces.value_lengths().fill_null(0).to_numpy(), _PIECES_PER_BATCH
        )
        texts = [model.decode(pieces[start:stop]) for start, stop in ranges]
        return pa.chunked_array(texts, pa.binary()).combine_chunks()

    decoded = arrow_udf(decode, "binary")("pieces")
    return encoded.withColumn("text", make_valid_utf8(decoded.cast("string")))


def _encode_documents(
    documents: DataFrame,
    model: PieceModel,
    dropout: float,
    seed: int,
    key: Sequence[str],
    verify: bool,
) -> DataFrame:
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must be between 0 and 1.")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = batch["text"]
            lossless = pa.nulls(len(batch), pa.bool_())
            pieces = encode_texts(model, texts, batch["draw"].to_numpy(), dropout)
            if verify:
                lossless = pc.equal(model.decode(pieces), texts.cast(pa.binary()))
            yield pa.record_batch(
                {"key": batch["key"], "pieces": pieces, "lossless": lossless}
            )

    inputs = documents.select(
        struct(*key).alias("key"),
        xxhash64(lit(seed), *key).alias("draw"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    result_schema = StructType.fromDDL("pieces array<int>, lossless boolean")
    encoded = inputs.mapInArrow(
        encode, StructType([inputs.schema["key"], *result_schema])
    )
    return encoded.select("key.*", *result_schema.names)
