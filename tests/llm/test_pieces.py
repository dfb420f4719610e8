import random
import subprocess
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from stargauge.llm import merge_agenda
from stargauge.llm.jobs import PIECE_MODEL, resolve_tokenizer_path
from stargauge.llm.merge_agenda import Vocabulary, is_skipped
from stargauge.llm.pieces import decode_pieces, encode_pieces
from stargauge.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    frame,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import get_physical_plan

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@cache
def vocabulary():
    return Vocabulary(MODEL_PATH)


def texts():
    rng = random.Random(3)
    random_strings = [
        "".join(rng.choices("aatheng  é漢😀\n\r;).=", k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    long_words = ["a" * 130, " " * 100, "theinstation" * 12, "=" * 49]
    return (
        [text or "" for text in EDGE_CASE_TEXTS]
        + random_strings
        + long_words
        + [make_random_text(rng, 40) for _ in range(5)]
    )


def reference_encode(text, key, dropout):
    """Encode with naive BPE-dropout, rescanning the text for the best non-skipped merge until none remains."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = [
            (-REFERENCE_TOKENIZER.get_score(piece_id), i)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := REFERENCE_TOKENIZER.piece_to_id(left + right))
            and not is_skipped(np.array([key + offset]), np.array([piece_id]), dropout)[
                0
            ]
        ]
        if not candidates:
            break
        i = min(candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    pieces_per_symbol = [
        (
            [s]
            if REFERENCE_TOKENIZER.piece_to_id(s)
            else [f"<0x{byte:02X}>" for byte in s.encode()]
        )
        for _, s in symbols
    ]
    return [
        REFERENCE_TOKENIZER.piece_to_id(piece)
        for pieces in pieces_per_symbol
        for piece in pieces
    ]


def test_encoding_without_dropout_matches_sentencepiece():
    marker_free_texts = [text for text in texts() if "▁" not in text]
    assert vocabulary().encode(
        marker_free_texts, np.arange(len(marker_free_texts)), 0
    ).to_pylist() == REFERENCE_TOKENIZER.encode(marker_free_texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_encoding_with_dropout_matches_reference_implementation(dropout):
    marker_free_texts = [text for text in texts() if "▁" not in text]
    keys = 1000 * np.arange(len(marker_free_texts))
    expected = [
        reference_encode(text, key, dropout)
        for text, key in zip(marker_free_texts, keys)
    ]
    assert vocabulary().encode(marker_free_texts, keys, dropout).to_pylist() == expected


@pytest.mark.parametrize("dropout", [0, 0.3, 1])
def test_round_trip_is_lossless_with_both_decoders(dropout):
    ids = vocabulary().encode(texts(), np.arange(len(texts())), dropout)
    assert (
        vocabulary().decode(ids)
        == texts()
        == [REFERENCE_TOKENIZER.decode(piece_ids) for piece_ids in ids.to_pylist()]
    )


def test_chunking_does_not_change_piece_ids(monkeypatch):
    keys = 1000 * np.arange(len(texts()))
    expected = vocabulary().encode(texts(), keys, 0.2)
    monkeypatch.setattr(merge_agenda, "_CHARACTERS_AT_ONCE", 20)
    assert vocabulary().encode(texts(), keys, 0.2) == expected


def test_merges_are_skipped_at_dropout_rate():
    assert is_skipped(
        np.arange(100_000), np.full(100_000, 300), 0.1
    ).mean() == pytest.approx(0.1, abs=0.005)


def test_round_trip_preserves_edge_case_documents(spark):
    rows = make_edge_case_documents()
    encoded = encode_pieces(create_documents_df(spark, rows), MODEL_PATH)
    assert encoded.where("lossless AND n_pieces = size(ids)").count() == len(rows)
    assert to_multiset(decode_pieces(encoded, MODEL_PATH)) == to_multiset(
        (doc_id, text or "") for doc_id, text, _ in rows
    )


def test_segmentation_depends_on_seed_and_doc_id_but_not_partitioning(spark):
    rows = [(doc_id, make_random_text(random.Random(0), 200)) for doc_id in range(10)]

    def get_segmentations(seed, partitions):
        encoded = encode_pieces(
            create_documents_df(spark, rows, partitions), MODEL_PATH, seed=seed
        )
        return {row.doc_id: tuple(row.ids) for row in encoded.collect()}

    baseline = get_segmentations(1, partitions=1)
    assert baseline == get_segmentations(1, partitions=4)
    assert len({*baseline.values(), *get_segmentations(2, partitions=1).values()}) == 20


def test_duplicate_rows_get_distinct_segmentations_regardless_of_row_order(any_spark):
    rng = random.Random(0)
    rows = [(doc_id, make_random_text(rng, 200)) for doc_id in (None, 1, 1, 2)]
    encoded_unique_rows = encode_pieces(
        create_documents_df(any_spark, rows), MODEL_PATH
    ).collect()

    def get_segmentations(docs):
        encoded = encode_pieces(docs, MODEL_PATH)
        assert "Exchange" not in get_physical_plan(encoded)
        segmentations = [
            (row.doc_id, *row.ids) for row in encoded.collect() if row.lossless
        ]
        assert [row[0] for row in segmentations] == [
            row.doc_id for row in docs.collect()
        ]
        return set(segmentations)

    duplicated_rows = [*rows, *rows[:3], *rows[:1] * 30]
    reordered_df = create_local_dataframe(
        any_spark,
        rng.sample(duplicated_rows, len(duplicated_rows)),
        "doc_id BIGINT, text STRING",
    )
    baseline = get_segmentations(create_documents_df(any_spark, duplicated_rows))
    assert len(baseline) == len(duplicated_rows) and baseline == get_segmentations(
        reordered_df
    )
    assert baseline > {(row.doc_id, *row.ids) for row in encoded_unique_rows}


def test_long_word_encoding_matches_sentencepiece_within_memory_limit():
    script = f"""
import random, tracemalloc, numpy, sentencepiece
from stargauge.llm.merge_agenda import Vocabulary
word, vocabulary = "".join(random.Random(0).choices("aeinrst", k=300_000)), Vocabulary({MODEL_PATH!r})
tracemalloc.start()
ids = vocabulary.encode([word], numpy.arange(1), 0)
assert tracemalloc.get_traced_memory()[1] < 50 * len(word)
assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(model_file={MODEL_PATH!r}).encode([word])
"""
    # Measure memory in a subprocess because other tests run concurrently.
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=Path(__file__).parents[2]
    )


def test_encode_and_decode_handle_empty_and_null_input(spark):
    assert encode_pieces(create_documents_df(spark, []), MODEL_PATH).count() == 0
    assert encode_pieces(
        create_documents_df(spark, [(1, None)]), MODEL_PATH
    ).first() == (1, [], 0, True)
    encoded = frame(
        spark,
        [(1, None), (2, []), (None, [1, None, 2])],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    assert to_multiset(decode_pieces(encoded, MODEL_PATH)) == to_multiset(
        [(1, ""), (2, ""), (None, "")]
    )
