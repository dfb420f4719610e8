import io
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from stargauge.llm import perfect_hash, word_encoder
from stargauge.llm.jobs import BYTE_TOKENIZER, resolve_tokenizer_path
from stargauge.llm.token_store import TokenFiles, TokenStore, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
)

TOKENIZER_PATH = resolve_tokenizer_path(BYTE_TOKENIZER)


def reference_token_ids(texts, path=TOKENIZER_PATH):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_encoding_matches_reference(path):
    rng = random.Random(4)
    encoder = word_encoder.CachedWordEncoder(path)
    fragments = [
        *"aZs t'1.,-\n\t\r  é漢😀 ́ 　\x00\x1c\x7f",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS,
            *[
                "".join(rng.choices(fragments, k=rng.randint(0, 40)))
                for _ in range(1500)
            ],
        ]
        encoded = encoder.encode([(text or "").encode() for text in texts])
        assert [ids.tolist() for ids in encoded] == reference_token_ids(texts, path)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name):
    assert_encoding_matches_reference(resolve_tokenizer_path(name))


def test_added_token_variants_match_reference_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    tokenizer.add_tokens(
        [
            "  ",
            "a.",
            ".a",
            "s t",
            "é漢",
            AddedToken("Z1", lstrip=True),
            AddedToken("1,", rstrip=True),
        ]
    )
    tokenizer.save(str(tmp_path / "extended.json"))
    assert_encoding_matches_reference(str(tmp_path / "extended.json"))


def test_text_containing_special_token_is_still_split_into_words():
    encoder = word_encoder.CachedWordEncoder(TOKENIZER_PATH)
    with patch.object(encoder, "_ask", wraps=encoder._ask) as tokenize_spy:
        encoder.encode([b" some words" * 1000 + b" <|endoftext|>"])
    tokenize_spy.assert_called_once_with((" some", " words", " words <|endoftext|>"))


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_encoder, "_REMEMBERED_WORDS", 50)
    assert_encoding_matches_reference(TOKENIZER_PATH)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(n):
    keys, stream = 3 * np.arange(n) - n, io.BytesIO()
    perfect_hash.write_table(
        stream, keys, shard=keys % 5, offset=keys, n_tokens=np.ones(n)
    )
    assert len(stream.getvalue()) <= 12 + n * (perfect_hash.SLOT_DTYPE.itemsize + 2)
    table = pa.BufferReader(stream.getvalue())
    is_found, slots = perfect_hash.look_up(table, keys)
    assert (
        is_found.all()
        and np.array_equal(slots["offset"], keys)
        and np.array_equal(slots["shard"], keys % 5)
    )
    assert not perfect_hash.look_up(table, keys + 1)[0].any()


def test_point_lookup_reads_only_a_few_bytes_of_large_table():
    keys = np.arange(100_000)
    stream = io.BytesIO()
    read_sizes = []
    perfect_hash.write_table(stream, keys, offset=keys)

    class ReadTrackingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return stream.getvalue()[offset : offset + size]

    assert perfect_hash.look_up(ReadTrackingFile(), keys[777:778])[1]["offset"] == 777
    assert read_sizes == [8, 4, 24]


def test_documents_round_trip_in_doc_id_order(any_spark, tmp_path):
    rows = [
        *make_edge_case_documents(),
        *[(55, f"a hot id {i % 300}", None) for i in range(900)],
    ]
    store = write_token_store(
        create_documents_df(any_spark, rows), str(tmp_path), TOKENIZER_PATH, end_id=2
    )
    stored_rows = sorted(store.fetch_all().collect(), key=lambda row: row.start)
    sequences = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]

    expected = [
        (row[0], *encoded, 2)
        for row, encoded in zip(rows, reference_token_ids(row[1] for row in rows))
    ]
    assert to_multiset(
        (row.doc_id, *token_ids) for row, token_ids in zip(stored_rows, sequences)
    ) == to_multiset(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.n_tokens for row in stored_rows] == list(map(len, sequences))
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, sequences)])[
        :-1
    ].tolist()
    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("shard-*.bin"))
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token_id for token_ids in sequences for token_id in token_ids
    ]
    assert store.files[55].tolist() == next(
        token_ids for row, token_ids in zip(stored_rows, sequences) if row.doc_id == 55
    )


def test_documents_are_fetched_by_key_with_and_without_spark(spark, tmp_path):
    rows = [(7 * i, f"text number {i}") for i in range(300)]
    write_token_store(
        create_documents_df(spark, rows), str(tmp_path), TOKENIZER_PATH, end_id=70_000
    )
    expected = {
        doc_id: [*ids, 70_000]
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
    }

    keys_df = create_documents_df(
        spark, [(doc_id, None) for doc_id in (0, 14, 14, 700, 15, -1, None)]
    )
    fetched_rows = TokenStore(spark, str(tmp_path)).fetch(keys_df).collect()
    assert sorted(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in fetched_rows
    ) == [(doc_id, expected[doc_id]) for doc_id in (0, 14, 700)]
    files = TokenFiles.open(str(tmp_path))
    assert {doc_id: files[doc_id].tolist() for doc_id in expected} == expected
    with pytest.raises(KeyError):
        files[15]


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    store = write_token_store(
        create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2
    )
    assert (
        store.fetch_all().count()
        == store.fetch(create_documents_df(spark, [(1, None)])).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2
        )
