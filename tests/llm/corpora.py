"""Small synthetic text corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa

from stargauge.sources.tables import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rows node root key content digest text_hash size score ticket shard position lines dropped ids part origin"
    " row_id payload own sha1 hash label width kept _salt _shelf _address"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Ünï É ß İ K Σς",
    "ünï é ß i̇ k σς",
    "a\x00b c d e f \u0085 g\x1ch",
    "😀 \U0010ffff 漢字かな ▁marked ▁",
    "  two  spaces   and\ttabs \r\n it's we'll 'quoted' 12,5% <s> <|endoftext|> end ",
]


def make_random_text(rng, n_words):
    syllables = "ba re th on ing er Sh ü lé qu an st".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_documents():
    """Return ``(doc_id, text, source)`` rows with nulls, unusual and long texts, duplicate rows and ids, and extreme ids."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(rng, rng.randint(1, 80)) for _ in range(30)],
        make_random_text(rng, 70_000),
        "a" * 5000,
    ]
    rows = [
        (10 * i - 50, text, rng.choice(["web", "Books", "é", None]))
        for i, text in enumerate(texts)
    ]
    duplicate_id_rows = [(rows[20][0], "another text under the same id", "web")]
    null_id_rows = [
        (None, "no id", "web"),
        (None, "no id", "web"),
        (None, None, None),
        (None, texts[25], "é"),
    ]
    return [
        *rows,
        rows[15],
        rows[15],
        *duplicate_id_rows,
        *null_id_rows,
        (2**63 - 1, "last", "web"),
        (-(2**63), "first", "web"),
    ]


def frame(spark, rows, schema, num_partitions=3):
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = create_local_dataframe(spark, rows, schema).coalesce(num_partitions)
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        ],
    )


def create_documents_df(spark, rows, num_partitions=3):
    return frame(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id BIGINT, text STRING, source STRING",
        num_partitions,
    )


def stored(spark, base_dir, rows):
    """Write the documents to Parquet with small row groups and read them back."""
    create_documents_df(spark, rows).write.option("parquet.block.size", 1).parquet(
        str(base_dir / "a table")
    )
    return spark.read.parquet(str(base_dir / "a table"))


def to_multiset(table):
    """Return the rows of a DataFrame, Arrow table or iterable as a multiset for order-insensitive comparison."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    return Counter(
        zip(*table.to_pydict().values())
        if isinstance(table, pa.Table)
        else map(tuple, table)
    )


def find_connected_components(n, is_linked):
    """Return the connected component of each of ``n`` nodes by checking all pairs."""
    components = [{i} for i in range(n)]
    for i in range(n):
        for j in range(i):
            if components[i] is not components[j] and is_linked(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)


def largest(ids):
    return max((value for value in ids if value is not None), default=None)
