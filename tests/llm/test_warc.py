import base64
import gzip
import hashlib
import io

import pytest

from larder.errors import ConfigError
from larder.llm import queries, query_sql, warc
from larder.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    iter_gzip_members,
    parse_record,
)
from tests.llm.corpus import create_dataframe, generate_text
from tests.support import assert_matches_sql, assert_rows_equal

SCHEMA = "page_id long, url string, html string"


def test_write_read_round_trip_preserves_pages(spark, as_if_large, tmp_path):
    duplicate_html = "é" * 50
    long_html = generate_text("long", 200_000)
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows = [
        *((n, f"http://a.example/{n}", duplicate_html) for n in range(10, 110)),
        *[(10, "http://a.example/10", duplicate_html), (None, None, duplicate_html)],
        *[(1, "", "x" * 99), (2, None, "x" * 99), (3, None, None), (4, None, "")],
        *[
            (5, "http://a.example/a b\r\nX: y", fake_boundary),
            (-6, "http://ä.example/", long_html),
        ],
    ]
    output_dir = tmp_path / "new archives"
    files = warc.write_warc(
        create_dataframe(spark, rows, SCHEMA), str(output_dir)
    ).collect()
    assert sum(file.n_records for file in files) == len(rows)
    assert sum(file.n_bytes for file in files) == sum(
        p.stat().st_size for p in output_dir.iterdir()
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        digest = "sha256:" + hashlib.sha256(payload).hexdigest()
        is_revisit = html == duplicate_html and page_id != 10
        record_fields = (
            ("revisit", None, 10) if is_revisit else ("response", payload, None)
        )
        expected.append((page_id, url, len(payload), digest, *record_fields))
    records_df = warc.resolve_revisits(warc.read_warc(spark, str(output_dir)))
    columns = (
        "page_id url payload_bytes payload_digest record_type payload refers_to".split()
    )
    assert_rows_equal(records_df.select(columns), expected)

    last_record = records_df.orderBy("offset").tail(1)[0]
    gzip_member = (output_dir / last_record.archive.rpartition("/")[2]).read_bytes()[
        last_record.offset :
    ][: last_record.length]
    assert last_record.record_id.encode() in gzip.decompress(gzip_member)
    with pytest.raises(ConfigError):
        warc.write_warc(create_dataframe(spark, rows, SCHEMA), str(output_dir))


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert (
        warc.write_warc(create_dataframe(spark, [], SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert warc.read_warc(spark, str(tmp_path)).collect() == []


def test_parses_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest:\r\n sha1:" + digest
    )
    record = parse_record(header + b"\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n")
    assert (record.fields["warc-type"], record.payload) == ("resource", b"body")


def test_rejects_record_exceeding_decompressed_size_limit():
    with pytest.raises(CorruptArchiveError, match="larger"):
        list(
            iter_gzip_members(io.BytesIO(gzip.compress(bytes(1 << 20))), max_bytes=1000)
        )


@pytest.mark.parametrize(
    "schemes", [("file",), ()], ids=["streamed", "handed over by Spark"]
)
def test_corrupt_records_are_reported_with_byte_offset(
    spark, tmp_path, monkeypatch, schemes
):
    monkeypatch.setattr(warc, "_ARROW_SCHEMES", schemes)
    valid = format_record({"WARC-Type": "resource"}, b"content")
    # These records are corrupted on purpose.
    bad_digest = gzip.compress(gzip.decompress(valid).replace(b"content", b"CONTENT"))
    bad_length = gzip.compress(
        gzip.decompress(valid).replace(b"Length: 7", b"Length: 6")
    )
    (tmp_path / "a.warc.gz").write_bytes(bad_digest + bad_length + valid + valid[:-5])

    rows = (
        warc.read_warc(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    )
    assert [row.payload for row in rows] == [None, None, b"content", None]
    assert "digest" in rows[0].error and "Content-Length" in rows[1].error
    assert "ends within" in rows[3].error and rows[3].offset == len(
        bad_digest + bad_length + valid
    )
    with pytest.raises(Exception, match="a.warc.gz at byte 0"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, query_sql.ARCHIVED_PAGES_SQL, sample_dir)
