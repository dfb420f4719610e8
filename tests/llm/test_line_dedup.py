import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stargauge.llm.line_dedup import LineIndex, drop_common_lines
from tests.llm.corpora import to_multiset, create_documents_df, make_edge_case_documents
from tests.support import interrupt_commit


def make_corpus():
    rng = random.Random(5)
    shared_lines = [
        "Home",
        " HOME\r",
        "\x0bhome\x0c",
        "É",
        "é",
        " home",
        "",
        " ",
        *[f"line {i}" for i in range(150)],
    ]
    texts = [
        "\n".join(rng.choices(shared_lines[:8], k=2) + rng.choices(shared_lines, k=3))
        for _ in range(120)
    ]
    texts += ["only here\n" * 20, "\n".join(["home", "kept"] * 20_000), "home"]
    rows = [(1000 + i, text, "web") for i, text in enumerate(texts)]
    return [
        *make_edge_case_documents(),
        *rows,
        rows[0],
        (None, *rows[1][1:]),
        (rows[2][0], *rows[3][1:]),
    ]


def reference_line_dedup(rows, indexed_rows, min_documents, min_length=1):
    def normalise(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_counts = Counter(
        key
        for _, text, _ in indexed_rows
        for key in {normalise(line) for line in (text or "").split("\n")}
    )
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalise(line)) < min_length
            or doc_counts[normalise(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    "min_documents, min_length, batches", [(3, 1, 3), (10, 2, 1), (2, 0, 4)]
)
def test_drops_common_lines_from_all_documents(
    any_spark, min_documents, min_length, batches
):
    rows = make_corpus()
    result = drop_common_lines(
        create_documents_df(any_spark, rows), min_documents, min_length, batches
    )
    assert to_multiset(result) == to_multiset(
        reference_line_dedup(rows, rows, min_documents, min_length)
    )


def test_reopened_index_compacts_runs_and_preserves_counts(spark, tmp_path):
    rows, run_counts = make_corpus(), []
    for batch in range(4):
        index = LineIndex(spark, str(tmp_path), min_documents=3, fan_in=2)
        index.add(
            index.lines_of(create_documents_df(spark, rows[batch::5])), f"day {batch}"
        )
        run_counts.append([len(runs) for runs in index.levels])
    assert run_counts == [[1], [0, 1], [1, 1], [0, 0, 1]]

    indexed_rows = [row for i, row in enumerate(rows) if i % 5 < 4]
    assert to_multiset(
        index.clean(create_documents_df(spark, rows[4::5]))
    ) == to_multiset(reference_line_dedup(rows[4::5], indexed_rows, 3))
    paths = tmp_path.glob(f"{index.levels[2][0]}/*.parquet")
    hashes_per_file = [pq.read_table(path)["line_hash"].to_pylist() for path in paths]
    assert len(hashes_per_file) > 1 and all(
        hashes == sorted(set(hashes)) for hashes in hashes_per_file
    )


def test_new_run_excludes_already_common_lines(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    index.add(
        index.lines_of(create_documents_df(spark, [(1, "menu\nrare"), (2, "menu")])),
        "first",
    )
    index.add(
        index.lines_of(create_documents_df(spark, [(3, "menu\nrare\nnew")])), "second"
    )
    assert [pq.read_table(tmp_path / run).num_rows for run in index.levels[0]] == [2, 2]
    assert (
        index.clean(create_documents_df(spark, [(4, "menu\nrare\nnew")])).first().text
        == "new"
    )


def test_batch_retries_are_idempotent(spark, tmp_path):
    docs = create_documents_df(spark, [(1, "once")])
    index = LineIndex(spark, str(tmp_path), min_documents=2)
    lines = index.lines_of(docs)
    with interrupt_commit(tmp_path):
        index.add(lines, "first")
    for _ in range(2):
        index = LineIndex(spark, str(tmp_path), min_documents=2)
        index.add(lines, "first")
    assert index.clean(docs).first().n_dropped == 0
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path), min_documents=5)


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents_df(spark, [])).count() == 0
