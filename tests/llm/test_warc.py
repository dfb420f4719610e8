import gzip
import io
import re
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from stargauge.llm.warc import (
    capture_pages,
    deduplicate,
    read_captures,
    read_headers,
    resolve_revisits,
    write_archives,
)
from stargauge.llm.warc_format import decode_record, iter_gzip_members
from tests.llm.corpora import to_multiset, frame, largest, make_edge_case_documents

CAPTURE_TIME = datetime(2024, 5, 6, 12, tzinfo=UTC)
# Synthetic test inputs: a payload that imitates a WARC record, and a URL that attempts header injection.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    *[
        (page_id, source and f"https://example.org/{source}", text)
        for page_id, text, source in make_edge_case_documents()
    ],
    *[(1000 + i, f"https://example.org/{i}", "<p>Not found</p>") for i in range(900)],
    (7, "https://example.org/\r\nWARC-Type: warcinfo", FAKE_WARC_RECORD),
]


def create_captures_df(spark, rows):
    return capture_pages(
        frame(spark, rows, "page_id BIGINT, url STRING, html STRING"), CAPTURE_TIME
    )


def expected_records(rows, min_bytes=0):
    payloads = [(html or "").encode() for _, _, html in rows]
    canonical_ids = {
        unique_payload: largest(
            row[0]
            for row, row_payload in zip(rows, payloads)
            if unique_payload == row_payload
        )
        for unique_payload in set(payloads)
    }
    for (page_id, _, _), payload in zip(rows, payloads):
        is_revisit = len(payload) >= min_bytes and page_id != canonical_ids[payload]
        type_and_reference = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_reference


def read_resolved_records(spark, archive_dir):
    records_df = resolve_revisits(read_headers(spark, str(archive_dir)))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def make_warc_record(record_type, block=b"", **fields):
    header_lines = [
        f"warc-{name.replace('_', '-')}: {value}"
        for name, value in ({"type": record_type} | fields).items()
    ]
    header = "\r\n".join(["WARC/1.0", *header_lines, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_duplicate_payloads_become_revisits_of_largest_page_id(
    any_spark, tmp_path, min_bytes
):
    archive_dir = tmp_path / "web archive"
    assert write_archives(
        deduplicate(create_captures_df(any_spark, ROWS), min_bytes), str(archive_dir)
    ) == len(ROWS)
    assert to_multiset(read_resolved_records(any_spark, archive_dir)) == to_multiset(
        expected_records(ROWS, min_bytes)
    )


def test_merging_two_crawls_preserves_all_payloads(spark, tmp_path):
    rows = ROWS[:80]
    crawl_dirs = [str(tmp_path / name) for name in ("first", "second")]
    merged_dir = str(tmp_path / "merged")
    for i, crawl_dir in enumerate(crawl_dirs):
        write_archives(deduplicate(create_captures_df(spark, rows[i::2])), crawl_dir)
    write_archives(deduplicate(read_captures(spark, *crawl_dirs)), merged_dir)
    assert to_multiset(read_resolved_records(spark, merged_dir)) == to_multiset(
        expected_records(rows)
    )
    assert to_multiset(read_captures(spark, merged_dir)) == to_multiset(
        create_captures_df(spark, rows)
    )


def test_revisit_references_its_response_and_omits_payload(spark, tmp_path):
    rows = [(1, "http://a.example/", "twice"), (2, "http://b.example/", "twice")]
    write_archives(deduplicate(create_captures_df(spark, rows)), str(tmp_path))
    text = "".join(
        gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("*.warc.gz")
    )
    response, revisit = (
        dict(re.findall(r"(\S+): (.*)\r\n", record))
        for record in sorted(text.split("WARC/1.1\r\n")[1:])
    )
    assert text.count("twice") == 1
    assert re.fullmatch(
        r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", response["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert revisit["WARC-Refers-To-Date"] == "2024-05-06T12:00:00Z"
    assert revisit["WARC-Profile"].endswith("identical-payload-digest")


def test_third_party_revisits_resolve_by_digest_or_stay_unresolved(spark, tmp_path):
    digest, unmatched_digest = (
        b32encode(sha1(payload).digest()).decode() for payload in (b"body", b"lost")
    )
    records = [
        make_warc_record("warcinfo", b"software: other"),
        make_warc_record("response", b"body", page_id=1),
        make_warc_record("revisit", page_id=2, payload_digest=f"sha1:{digest}"),
        make_warc_record(
            "revisit", page_id=3, payload_digest=f"sha1:{unmatched_digest}"
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    expected = [
        (1, 4, digest, "response", None),
        (2, 4, digest, "revisit", 1),
        (3, None, unmatched_digest, "revisit", None),
    ]
    assert to_multiset(read_resolved_records(spark, tmp_path)) == to_multiset(expected)


def test_corrupt_records_raise_value_error():
    # The records are corrupted on purpose.
    with pytest.raises(ValueError, match="ends inside"):
        list(
            iter_gzip_members(
                io.BytesIO(gzip.compress(make_warc_record("response", b"body"))[:-3])
            )
        )
    with pytest.raises(ValueError, match="exactly one"):
        decode_record(make_warc_record("response", b"body") * 2)
    with pytest.raises(ValueError, match="does not match"):
        decode_record(
            make_warc_record("response", b"body", payload_digest="sha1:" + "A" * 32)
        )


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    records_df = deduplicate(create_captures_df(spark, []))
    assert (
        write_archives(records_df, str(tmp_path))
        == read_resolved_records(spark, tmp_path).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archives(records_df, str(tmp_path))
