import random
import shutil
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stargauge.llm import jobs
from stargauge.sources.store import Table
from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import interrupt_commit

COLUMNS = ["doc_id", "text", "source"]


def write_corpus(data_dir, sample_dir):
    """Write the sample documents plus edge cases, uppercase duplicates and chained near-duplicates. Return the rows."""
    rng = random.Random(2)
    rows = list(
        to_multiset(pq.read_table(f"{sample_dir}/documents.parquet", columns=COLUMNS))
    )
    words, texts = make_random_text(rng, 600).split(), [
        text for _, text, _ in make_edge_case_documents() if len(text or "") < 10_000
    ]
    for _ in range(20):
        words[rng.randrange(600)] = "edit"
        texts += [" ".join(words), " ".join(words).encode().upper().decode()]
    rows += [
        (10_000 + i, text, rng.choice(["web", None])) for i, text in enumerate(texts)
    ]
    data_dir.mkdir(exist_ok=True)
    table = pa.table([*zip(*rows), ["extra"] * len(rows)], [*COLUMNS, "a.b"])
    pq.write_table(table, data_dir / "documents.parquet")
    shutil.copyfile(f"{sample_dir}/labels.parquet", data_dir / "labels.parquet")
    return rows


def test_each_stage_matches_reference_implementation(spark, sample_dir, tmp_path):
    rows = write_corpus(tmp_path / "data", sample_dir)
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    result = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    toxic_ids = {
        row.doc_id
        for row in jobs.score_toxicity(spark, data_dir).collect()
        if row.score >= 0.3
    }
    non_toxic = [row for row in rows if row[0] not in toxic_ids]
    exact_deduped = list(
        {(row[1] or "").encode().lower(): row for row in sorted(non_toxic)}.values()
    )
    near_deduped = list(
        {
            min(exact_deduped[i] for i in cluster)
            for cluster in plain.near_copies(exact_deduped)[1]
        }
    )
    plan = plain.build_mix_plan(near_deduped)
    mixed = [
        row
        for row, (_, size, _, _, sampled_size, _) in zip(near_deduped, plan)
        if size
        for _ in range(sampled_size // size)
    ]
    assert (
        len(rows)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(set(mixed))
        < len(mixed)
    )
    for (name, _), expected in zip(
        corpus_pipeline.STAGES, [non_toxic, exact_deduped, near_deduped, mixed]
    ):
        assert to_multiset(Table(spark, f"{output_dir}/{name}").read()) == to_multiset(
            (*row, "extra") for row in expected
        ), name

    tokenizer = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    assert to_multiset(
        (row.doc_id, tokenizer.decode(row.ids)) for row in result
    ) == to_multiset(row[:2] for row in mixed)
    assert (
        max(to_multiset(row.ids for row in result if row.n_pieces > 100).values()) == 1
    )


def test_resumes_after_interruption_and_restarts_on_input_change(
    spark, sample_dir, tmp_path
):
    def count_commits():
        return [
            len(list((tmp_path / "out" / name).glob("_commit-*")))
            for name, _ in corpus_pipeline.STAGES
        ]

    write_corpus(tmp_path / "data", sample_dir)
    run = partial(
        corpus_pipeline.run, spark, str(tmp_path / "data"), str(tmp_path / "out")
    )
    with interrupt_commit(tmp_path / "out" / "simhash_near_dedup"):
        run()
    assert count_commits() == [1, 1, 0, 0, 0]
    assert sorted(run().collect()) == sorted(run().collect()) != []
    assert count_commits() == [1, 1, 1, 1, 1]

    write_corpus(tmp_path / "data", sample_dir)
    with interrupt_commit(tmp_path / "out" / "exact_dedup"):
        run()
    assert count_commits() == [2, 1, 1, 1, 1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    docs = create_documents_df(
        spark,
        [
            *make_edge_case_documents(),
            (9, make_random_text(random.Random(0), 50), None),
            (8, "there" * 60_000, "web"),
        ],
    )
    result = stage(spark, docs, sample_dir)
    assert len(result.toArrow()) > 0
    if stage is not corpus_pipeline.encode_pieces:
        assert result.dtypes == docs.dtypes and set(to_multiset(result)) <= set(
            to_multiset(docs)
        )
    assert stage(spark, create_documents_df(spark, []), sample_dir).count() == 0
