"""Test that side tables are joined to stored documents without shuffling the text when broadcasts are disabled."""

from stargauge.llm import line_dedup, simhash, warc
from stargauge.llm.side_tables import attach_in_place
from stargauge.operators.lookup import Lookup, attach
from stargauge.session import with_settings
from stargauge.sources.tables import create_local_dataframe
from tests.llm import test_line_dedup, test_simhash, test_warc
from tests.llm.corpora import to_multiset, create_documents_df, stored
from tests.support import get_physical_plan


def test_attach_in_place_matches_lookup_join_with_file_splits_and_filters(
    strained_spark, tmp_path
):
    docs_df = stored(
        strained_spark,
        tmp_path,
        [(None if i % 7 == 0 else i % 400, "text", "web") for i in range(1000)],
    )
    exploded_df = docs_df.selectExpr(
        "explode(array(doc_id, doc_id, -doc_id)) AS doc_id", "`a.b`"
    )
    lookup_rows = [
        (None, "none", 0),
        (-5, None, None),
        *[(i, str(i), i) for i in range(0, 300, 3)],
    ]
    lookup = Lookup.stored(
        create_local_dataframe(
            docs_df.sparkSession, lookup_rows, "doc_id BIGINT, name STRING, n INT"
        ),
        "doc_id",
    )
    joined_df = with_settings(
        attach_in_place(exploded_df, lookup),
        {"spark.sql.files.maxPartitionBytes": "2000"},
    )
    assert (
        "Exchange" not in get_physical_plan(joined_df)
        and joined_df.dtypes == attach(exploded_df, lookup).dtypes
    )
    for condition in "true", "doc_id > 250", "n IS NULL":
        assert to_multiset(joined_df.where(condition)) == to_multiset(
            attach(exploded_df, lookup).where(condition)
        )


def test_warc_dedup_does_not_shuffle_payloads(strained_spark, tmp_path):
    pages_df = stored(
        strained_spark,
        tmp_path,
        [(page_id, html, url) for page_id, url, html in test_warc.ROWS],
    )
    records_df = warc.deduplicate(
        warc.capture_pages(
            pages_df.selectExpr("doc_id page_id", "source url", "text html")
        )
    )
    assert "Exchange" not in get_physical_plan(records_df)
    warc.write_archives(records_df, str(tmp_path / "archive"))
    written_df = test_warc.read_resolved_records(
        pages_df.sparkSession, tmp_path / "archive"
    )
    assert to_multiset(written_df) == to_multiset(
        test_warc.expected_records(test_warc.ROWS)
    )


def test_drop_common_lines_does_not_shuffle_text(strained_spark, tmp_path):
    rows = test_line_dedup.make_corpus()
    result_df = line_dedup.drop_common_lines(
        stored(strained_spark, tmp_path, rows), min_documents=3, batches=1
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        test_line_dedup.reference_line_dedup(rows, rows, 3)
    )


def test_drop_near_duplicates_does_not_shuffle_text(spark, strained_spark, tmp_path):
    rows = [(i, *row[1:]) for i, row in enumerate(test_simhash.corpus())]
    deduplicated_df = simhash.drop_near_duplicates(
        stored(strained_spark, tmp_path, rows)
    )
    assert "Exchange" not in get_physical_plan(deduplicated_df)
    assert to_multiset(deduplicated_df) == to_multiset(
        simhash.drop_near_duplicates(create_documents_df(spark, rows))
    )
