"""SentencePiece encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding. Texts are never shuffled."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.llm.arrays import Batches, split_batches_by_bytes
from stargauge.llm.frames import broadcast_model, limit_arrow_batch_size, valid_text
from stargauge.llm.merge_agenda import Vocabulary
from stargauge.llm.side_tables import SideTable, number_duplicates

_ENCODED_SCHEMA = "doc_id BIGINT, ids ARRAY<INT>, n_pieces BIGINT, lossless BOOLEAN"
_TEXT_BYTES_PER_BATCH = 1 << 17


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize the full text of each row of ``docs``, returning ``doc_id``, ``ids``, ``n_pieces`` and ``lossless``.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, document id, duplicate
    index, position and piece. Reruns and task retries therefore produce the same ids, a different seed produces a
    different segmentation, and zero dropout produces the model's default one. ``lossless`` indicates whether the ids
    decoded back to the text. Partitioning and row order are preserved.

    A null text is treated as empty and has no ids. Each duplicate row gets its own segmentation, provided that ``docs``
    is read in the same order twice, as a stored table is. A null id is treated as a regular key, and invalid UTF-8 is
    replaced with U+FFFD. A very long text needs about 12 times its size in memory, or 20 times and a few seconds per
    megabyte if it is a single word. Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1.")
    vocabulary = broadcast_model(docs.sparkSession, Vocabulary(model_path))
    doc_id = F.col("doc_id").cast("long")
    key = F.xxhash64(F.lit(seed).cast("long"), doc_id).alias("key")
    keyed_docs, duplicates = number_duplicates(
        docs.select(doc_id, valid_text(), key), F.xxhash64("doc_id", "text")
    )

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            _rekey_duplicates(batches, duplicates) if duplicates else batches,
            "text",
            _TEXT_BYTES_PER_BATCH,
        ):
            texts = batch["text"].to_pylist()
            ids = vocabulary.value.encode(texts, batch["key"].to_numpy(), dropout)
            n_pieces = ids.value_lengths().cast(pa.int64())
            lossless = list(map(eq, vocabulary.value.decode(ids), texts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_pieces": n_pieces,
                    "lossless": lossless,
                }
            )

    return limit_arrow_batch_size(keyed_docs).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row into ``doc_id, text``.

    Null or empty ``ids`` decode to an empty string, and control ids are skipped. Out-of-vocabulary ids raise an error.
    """
    vocabulary = broadcast_model(encoded.sparkSession, Vocabulary(model_path))

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(vocabulary.value.decode(batch["ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    piece_ids = encoded.select(F.col("doc_id").cast("long"), "ids")
    return limit_arrow_batch_size(piece_ids).mapInArrow(
        decode, "doc_id BIGINT, text STRING"
    )


def _rekey_duplicates(
    batches: Batches, duplicates: SideTable
) -> Iterator[pa.RecordBatch]:
    """Add each row's duplicate index to the high 32 bits of its key, leaving the low bits for text positions."""
    for batch in batches:
        keys = batch["key"].to_numpy() + (
            duplicates.values_at(batch)["copies_before"].fill_null(0).to_numpy() << 32
        )
        yield batch.drop_columns("key").append_column("key", pa.array(keys))
