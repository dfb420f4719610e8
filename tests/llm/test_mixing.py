import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stargauge.llm import jobs
from stargauge.llm.mixing import MixConfig, mix_sources, plan_mix, repeating_weights
from stargauge.llm.splitting_tree import SplittingTree
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    make_random_text,
    stored,
)
from tests.llm.plain import build_mix_plan, compute_mix_targets, size
from tests.support import assert_rows, get_physical_plan

RECIPE = MixConfig(
    repeating_weights(5, 2, 1), volume=1.5, max_epochs=2, n_shards=5, block_words=40
)


def make_corpus():
    rng = random.Random(6)
    sources = rng.choices(["web", "Books", "é", None], [6, 1, 2, 2], k=900)
    return [
        (1000 + i, make_random_text(rng, rng.randint(1, 30)), source)
        for i, source in enumerate(sources)
    ]


def test_excess_over_epoch_cap_is_redistributed_by_weight():
    assert RECIPE.targets({"a": 100, "b": 150, "c": 600, None: 1150}) == pytest.approx(
        {"a": 200, "b": 300, "c": 2500 / 6, None: 2500 * 5 / 6}
    )
    assert MixConfig({"a": 1, "b": 0}, volume=9, max_epochs=2).targets(
        {"a": 5, "b": 5, "c": 5}
    ) == dict(a=10, b=0, c=0)


def test_targets_match_iterative_redistribution():
    rng = random.Random(0)
    for n_sources in range(1, 40):
        sources = [*map(chr, range(n_sources)), None]
        sizes = {
            source: rng.choice([0, 1, 30, 900]) * rng.randint(1, 9)
            for source in sources
        }
        assert RECIPE.targets(sizes) == pytest.approx(compute_mix_targets(sizes))


def test_mix_plan_job_matches_reference_implementation(spark, tmp_path):
    rows = [*make_edge_case_documents(), *make_corpus(), *[(3, "a hot row", "é")] * 300]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text", "source"]),
        tmp_path / "documents.parquet",
    )
    assert_rows(jobs.source_mix_plan(spark, str(tmp_path)), build_mix_plan(rows))


@pytest.mark.parametrize(
    "quotas, n_shards", [((1000, 0, 1, 37, 256), 13), ((2, 1), 8), ((5,), 1), ((0,), 3)]
)
def test_shards_are_balanced_and_each_block_is_assigned_once(quotas, n_shards):
    shards = [
        list(zip(*SplittingTree(quotas, n_shards, seed=1).blocks(shard)))
        for shard in range(n_shards)
    ]
    assert to_multiset(sum(shards, [])) == to_multiset(
        (source, block) for source, n in enumerate(quotas) for block in range(n)
    )
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_shard_allocation_is_hypergeometric():
    block_counts = np.array(
        [SplittingTree((300, 700), 5, seed).share(3)[1][0] for seed in range(2000)]
    )
    assert block_counts.mean() == pytest.approx(200 * 0.3, rel=0.01)
    assert block_counts.var() == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_each_source_is_sampled_to_within_half_a_document_of_target(any_spark):
    rows = [
        *[row for row in make_edge_case_documents() if size(row[1]) < 100],
        *make_corpus(),
        *[(3, "a hot row", "web")] * 700,
    ]
    plan = plan_mix(create_documents_df(any_spark, rows), RECIPE).collect()
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == to_multiset((doc_id, size(text), source) for doc_id, text, source in rows)

    sizes = {
        source: sum(size(row[1]) for row in rows if row[2] == source)
        for source in ("Books", "web", "é", None)
    }
    for source, target in RECIPE.targets(sizes).items():
        source_rows, epochs = [
            row for row in plan if row.source == source
        ], target / sizes[source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], target)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            {row.taken / row.size for row in source_rows if row.size}
            <= {np.floor(epochs), np.ceil(epochs)}
            <= {0, 1, 2}
        )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def get_shard_assignments(rows, partitions, seed):
        plan = plan_mix(
            create_documents_df(spark, rows, partitions), replace(RECIPE, seed=seed)
        )
        return dict(plan.select("doc_id", "shards").collect())

    assert (
        get_shard_assignments(make_corpus(), 1, seed=1)
        == get_shard_assignments(make_corpus()[::-1], 4, seed=1)
        != get_shard_assignments(make_corpus(), 1, seed=2)
    )


def test_shards_match_plan_and_interleave_sources(spark):
    docs = create_documents_df(spark, make_corpus())
    mixed = (
        mix_sources(docs, RECIPE)
        .select("doc_id", F.spark_partition_id(), "source")
        .collect()
    )
    assert to_multiset(row[:2] for row in mixed) == to_multiset(
        plan_mix(docs, RECIPE).select("doc_id", F.explode("shards"))
    )
    assert len({row[1:] for row in mixed}) == 5 * 4
    assert max(Counter(row[1] for row in mixed).values()) < 1.2 * len(mixed) / 5
    assert (
        sum(row.source != next_row.source for row, next_row in zip(mixed, mixed[1:]))
        > len(mixed) / 2
    )


def test_file_backed_input_gives_identical_output_with_one_shuffle(
    spark, strained_spark, tmp_path
):
    rows = [
        *make_edge_case_documents(),
        *make_corpus(),
        *[(3, "a hot row", "web")] * 700,
    ]
    mixed = mix_sources(stored(strained_spark, tmp_path, rows), RECIPE)
    assert get_physical_plan(mixed).count("Exchange") == 1
    assert (
        mixed.collect()
        == mix_sources(create_documents_df(spark, rows), RECIPE).collect()
    )


def test_exploded_file_backed_rows_are_treated_as_separate_documents(spark, tmp_path):
    docs = stored(spark, tmp_path, make_corpus()).withColumn(
        "size", F.explode(F.lit(["extra", "extra", "other"]))
    )
    assert to_multiset(mix_sources(docs, replace(RECIPE, volume=2))) == to_multiset(
        docs.union(docs)
    )


def test_preserves_schema_and_values_of_edge_case_rows(any_spark):
    rows = [
        *make_edge_case_documents(),
        (3, "a hot row", "é"),
        *[(3, "a hot row", "web")] * 700,
    ]
    docs = create_documents_df(any_spark, rows).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    mixed = mix_sources(docs, replace(RECIPE, volume=2))
    assert mixed.dtypes == docs.dtypes
    assert to_multiset(mixed.select("doc_id", "text", "source")) == to_multiset(
        2 * [row for row in rows if size(row[1])]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_samples_no_rows_when_input_has_no_words(spark, tmp_path, rows):
    docs = create_documents_df(spark, rows)
    assert to_multiset(
        plan_mix(docs, RECIPE).select("doc_id", "target", "taken")
    ) == to_multiset((row[0], 0, 0) for row in rows)
    assert (
        mix_sources(docs, RECIPE).count()
        == mix_sources(stored(spark, tmp_path, rows), RECIPE).count()
        == 0
    )
