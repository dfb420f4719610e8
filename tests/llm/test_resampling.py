import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from stargauge.llm import jobs
from stargauge.llm.resampling import sample_by_weight, importance_weights, resample
from stargauge.llm.word_windows import HashedNgrams
from stargauge.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    frame,
    make_edge_case_documents,
    stored,
)
from tests.support import get_physical_plan

WEIGHT_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def hash_ngrams_to_buckets(text, max_words, n_buckets):
    words = split_words(text)
    ngrams = [
        words[i : i + length]
        for length in range(1, max_words + 1)
        for i in range(len(words) - length + 1)
    ]
    return [crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def reference_resample(
    rows, target_texts, max_words, n_buckets, percent, min_words, seed
):
    """Compute the expected ``doc_id, n_features, weight, score, rank`` rows in pure Python."""
    features = [
        hash_ngrams_to_buckets(text, max_words, n_buckets) for _, text, *_ in rows
    ]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in hash_ngrams_to_buckets(text, max_words, n_buckets)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    scored, eligible = [], []
    for (doc_id, text, *_), buckets in zip(rows, features):
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += scored[-1:] * (len(split_words(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0], row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return scored


@pytest.mark.parametrize("max_words", [1, 2, 4])
@pytest.mark.parametrize("stretch_bytes", [1, 7, 1 << 14])
def test_histogram_matches_reference_for_any_chunk_size(max_words, stretch_bytes):
    featurizer = HashedNgrams(max_words, 97, stretch_bytes)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "A-b_C d9 e.f" * 20,
        "x" * 100 + " " * 50 + "y z",
    ]:
        n_words, buckets, counts = featurizer.histogram(text.encode())
        assert n_words == len(split_words(text))
        assert dict(zip(buckets.tolist(), counts.tolist())) == Counter(
            hash_ngrams_to_buckets(text, max_words, 97)
        )


@pytest.mark.parametrize("max_words", [1, 3])
def test_weighting_and_sampling_match_reference_on_edge_cases(any_spark, max_words):
    rows = make_edge_case_documents()
    target_texts = [text for _, text, _ in rows[:20]]
    target_df = frame(any_spark, [(text,) for text in target_texts], "text STRING")
    weights_df = importance_weights(
        create_documents_df(any_spark, rows), target_df, HashedNgrams(max_words, 500)
    )
    result_df = sample_by_weight(weights_df, share=0.7, min_words=3, seed=5).drop(
        "n_words"
    )
    assert to_multiset(result_df) == to_multiset(
        reference_resample(rows, target_texts, max_words, 500, 70, 3, 5)
    )


def test_resample_returns_full_rows_without_shuffling_stored_text(
    strained_spark, tmp_path
):
    # The sampling cutoff falls among the duplicates of the last row.
    rows = [*make_edge_case_documents(), *[(3, "one one", "web")] * 60]
    target_texts = ["one two"]
    ranks = [
        row[-1] for row in reference_resample(rows, target_texts, 2, 10_000, 50, 0, 0)
    ]
    expected = to_multiset(row for row, rank in zip(rows, ranks) if rank)
    assert 0 < expected[rows[-1]] < 60 and len(expected) > 1
    for docs_df in create_documents_df(strained_spark, rows), stored(
        strained_spark, tmp_path, rows
    ):
        sampled_df = resample(
            docs_df, frame(strained_spark, [target_texts], "text STRING"), share=0.5
        )
        assert (
            sampled_df.dtypes == docs_df.dtypes
            and to_multiset(sampled_df.select("doc_id", "text", "source")) == expected
        )
    assert "Exchange" not in get_physical_plan(sampled_df)


def test_resample_job_matches_reference(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    target_texts = [
        row.text for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    assert to_multiset(jobs.resample_documents(spark, sample_dir)) == to_multiset(
        reference_resample(rows, target_texts, 1, 10_000, 10, 20, 2024)
    )


def test_ties_break_by_smallest_id_and_sample_size_is_exact(any_spark):
    doc_ids = [None, *range(99)]
    noise_by_id = {
        row[0]: row[3]
        for row in reference_resample(
            [(doc_id, "") for doc_id in doc_ids], [], 1, 10, 0, 0, 0
        )
    }
    weights_df = frame(
        any_spark,
        [(doc_id, 1, 1, -noise_by_id[doc_id]) for doc_id in doc_ids],
        WEIGHT_SCHEMA,
    )
    ranked_df = sample_by_weight(weights_df, share=0.29).select(
        "doc_id", "score", "rank"
    )
    assert to_multiset(ranked_df) == to_multiset(
        (doc_id, 0, doc_id + 1 if doc_id in range(29) else None) for doc_id in doc_ids
    )


def test_documents_are_sampled_in_proportion_to_likelihood_ratio(spark):
    weights_df = frame(
        spark,
        [(doc_id, 1, 1, doc_id % 2 * 1099) for doc_id in range(40_000)],
        WEIGHT_SCHEMA,
    )
    sampled_df = sample_by_weight(weights_df, share=0.05).where("rank IS NOT NULL")
    assert sampled_df.selectExpr("avg(doc_id % 2)").first()[0] == pytest.approx(
        3 / 4, abs=0.03
    )


def test_empty_tables(spark):
    rows = [(1, "a b a"), (2, None)]
    empty_df = create_documents_df(spark, [])
    assert (
        sample_by_weight(
            importance_weights(empty_df, create_documents_df(spark, rows)), 0.5
        ).count()
        == 0
    )
    assert resample(empty_df, empty_df, 0.5).count() == 0
    result_df = sample_by_weight(
        importance_weights(create_documents_df(spark, rows), empty_df), 0.5
    ).drop("n_words")
    assert to_multiset(result_df) == to_multiset(
        reference_resample(rows, [], 2, 10_000, 50, 0, 0)
    )
