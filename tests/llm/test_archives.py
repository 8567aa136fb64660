"""Tests for ARC to WARC conversion. All captures, including the corrupt ones, are synthetic."""

import gzip
import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from starcube.llm.arc import read_arc
from starcube.llm.warc import (
    convert_arc_to_warc,
    get_http_header,
    read_warc,
    resolve_revisits,
)
from starcube.session import settings
from tests.llm.support import random_text
from tests.support import NO_BROADCASTS, row_multiset

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# The published SHA-1 test vector for "abc", Base32-encoded.
ABC_DIGEST = "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


def make_arc_record(
    url, block, version=1, date="19961104142103", media_type="text/html"
):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version):
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Example\nURL ...\n".encode(), version
    )


def convert_archives(spark, folder, files, **options):
    (folder / "arc").mkdir()
    for name, content in files.items():
        (folder / "arc" / name).write_bytes(content)
    errors_df = convert_arc_to_warc(
        spark, str(folder / "arc"), str(folder / "warc"), **options
    )
    return errors_df, read_warc(spark, str(folder / "warc"))


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path):
    # Contains every byte value and a header-like line that only the declared length disambiguates.
    binary_payload = (
        bytes(range(256))
        + b"\n"
        + make_arc_record("http://inner.example/", b"x")
        + b"\r\n\r\n"
    )
    v1_records = [make_arc_record("http://a.example/x y", HTTP_HEADER + b"abc")]
    v1_records += [make_arc_record("http://b.example", HTTP_HEADER + binary_payload)]
    v2_records = [
        make_version_block(2),
        make_arc_record("dns:a.example", b"192.0.2.1", 2, "20010203", "text/dns"),
    ]
    files = {
        "1.arc": make_version_block(1) + b"".join(v1_records),
        "2.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    errors_df, records_df = convert_archives(spark, tmp_path, files)
    rows = records_df.withColumn("server", get_http_header("server")).collect()
    by_url = {row.url: row for row in rows}

    page = by_url["http://a.example/x%20y"]
    dns_record = by_url["dns:a.example"]
    assert (page.record_type, page.date) == ("response", "1996-11-04T14:21:03Z")
    assert (page.payload, page.payload_digest, page.server) == (
        b"abc",
        ABC_DIGEST,
        "test",
    )
    assert page.headers["warc-ip-address"] == "192.0.2.1"
    assert by_url["http://b.example"].payload == binary_payload
    assert (dns_record.record_type, dns_record.date) == (
        "resource",
        "2001-02-03T00:00:00Z",
    )
    assert dns_record.headers["content-type"] == "text/dns"
    assert len(
        {r.record_id for r in rows if r.record_id.startswith("urn:uuid:")}
    ) == len(rows)
    assert errors_df.count() == 0 and not any(row.problem for row in rows)
    versions_df = read_arc(spark, str(tmp_path / "arc")).select("arc_version", "status")
    assert row_multiset(versions_df) == {(1, None): 3, (2, "200"): 2}


def test_output_starts_with_warcinfo_and_has_one_gzip_member_per_record(
    spark, tmp_path
):
    page = make_arc_record("http://a.example", HTTP_HEADER + b"abc")
    convert_archives(spark, tmp_path, {"1.arc": make_version_block(1) + page})
    (warc_path,) = (tmp_path / "warc").glob("*.warc.gz")
    remaining, members = warc_path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = (b"warcinfo", b"metadata", b"response")
    first_lines = [member.split(b"\r\n")[:2] for member in members]
    assert first_lines == [
        [b"WARC/1.1", b"WARC-Type: " + record_type] for record_type in record_types
    ]
    assert members[2].endswith(
        b"Content-Length: 36\r\n\r\n" + HTTP_HEADER + b"abc\r\n\r\n"
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture(spark, tmp_path):
    captures = [
        make_arc_record("http://late.example", HTTP_HEADER + b"abc", date="20050101")
    ] * 300
    captures += [make_arc_record("http://early.example", HTTP_HEADER + b"abc")]
    captures += [make_arc_record("http://e.example", HTTP_HEADER)] * 2
    with settings(spark, NO_BROADCASTS):
        _, records_df = convert_archives(
            spark, tmp_path, {"1.arc": b"".join(captures)}, min_revisit_bytes=1
        )
        resolved_df = resolve_revisits(
            records_df.where("url IS NOT NULL"), ["url", "payload"]
        )
        actual = row_multiset(
            resolved_df.select("url", "record_type", "payload", "original.*")
        )
    assert actual == {
        ("http://late.example", "revisit", b"", "http://early.example", b"abc"): 300,
        ("http://early.example", "response", b"abc", "http://early.example", b"abc"): 1,
        ("http://e.example", "response", b"", "http://e.example", b""): 2,
    }


def test_reports_corrupt_records_and_converts_the_rest(spark, tmp_path):
    valid_records = [
        make_arc_record(f"http://{n}.example", HTTP_HEADER + b"page %d" % n)
        for n in range(4)
    ]
    bad_date_record = make_arc_record("http://bad.example", b"lost", date="20051399")
    files = {
        "junk.arc": make_version_block(1)
        + valid_records[0]
        + b"junk\n"
        + bad_date_record
        + valid_records[1]
        + valid_records[2][:-3],
        "cut.arc.gz": gzip.compress(valid_records[3])
        + gzip.compress(valid_records[3])[:15],
        "empty.arc": b"",
    }
    errors_df, records_df = convert_archives(spark, tmp_path, files)
    assert sorted(r.problem for r in errors_df.collect()) == [
        "bad_gzip",
        "bad_header",
        "truncated",
    ]
    pages_df = records_df.where("record_type = 'response'").select(
        "payload", "headers.`warc-truncated`"
    )
    intact_pages = [(b"page %d" % n, None) for n in (0, 1, 3)]
    assert row_multiset(pages_df) == Counter([*intact_pages, (b"page", "unspecified")])


def test_preserves_arc_version_after_corrupt_gzip_member(spark, tmp_path):
    pages = [
        make_arc_record(f"http://{n}.example", HTTP_HEADER + b"page %d" % n, version=2)
        for n in range(7)
    ]
    members = [gzip.compress(page, mtime=0) for page in pages]
    # Truncate one member and corrupt the checksums of two consecutive members.
    members[1] = members[1][:-6]
    members[3:5] = [member[:-8] + bytes(8) for member in members[3:5]]
    (tmp_path / "a.arc.gz").write_bytes(
        gzip.compress(make_version_block(2)) + b"".join(members)
    )
    rows = read_arc(spark, str(tmp_path)).collect()

    actual = [
        (r.payload, r.status, r.media_type) for r in rows if r.record_type == "response"
    ]
    assert actual == [(b"page %d" % n, "200", "text/html") for n in (0, 2, 5, 6)]
    assert [row.problem for row in rows if row.problem] == ["bad_gzip", "bad_gzip"]
    assert len({row.record_id for row in rows if row.record_id}) == 5


def test_corruption_at_any_member_offset_drops_only_that_record(spark, tmp_path):
    payloads = [
        random_text(n, n_words).encode()
        for n, n_words in enumerate([1, 1200, 3000, 50])
    ]
    members = [
        gzip.compress(make_arc_record("http://a.example", HTTP_HEADER + p), mtime=0)
        for p in payloads
    ]
    rng, expected = random.Random(0), Counter()
    for file_index in range(400):
        corrupt_index = rng.randrange(len(members))
        member = members[corrupt_index]
        offset = rng.randrange(12, len(members[corrupt_index]) - 10)
        tail = (
            bytes([member[offset] ^ 0x55]) + member[offset + 1 :]
            if file_index % 2
            else b""
        )
        content = [
            *members[:corrupt_index],
            member[:offset] + tail,
            *members[corrupt_index + 1 :],
        ]
        (tmp_path / f"{file_index}.arc.gz").write_bytes(b"".join(content))
        expected.update(
            [
                (None, "bad_gzip"),
                *((p, None) for p in payloads if p != payloads[corrupt_index]),
            ]
        )
    records_df = read_arc(spark, str(tmp_path)).where("NOT problem <=> 'bad_header'")
    assert row_multiset(records_df.select("payload", "problem")) == expected


def test_infers_version_from_first_header_when_version_block_is_corrupt(
    spark, tmp_path
):
    page = gzip.compress(
        make_arc_record("http://a.example", HTTP_HEADER + b"abc", version=2)
    )
    (tmp_path / "a.arc.gz").write_bytes(
        gzip.compress(make_version_block(2))[:-8] + bytes(8) + page
    )
    records_df = read_arc(spark, str(tmp_path)).select(
        "arc_version", "media_type", "payload", "problem"
    )
    assert row_multiset(records_df) == {
        (None, None, None, "bad_gzip"): 1,
        (2, "text/html", b"abc", None): 1,
    }


def test_flags_corrupt_warc_records(spark, tmp_path):
    header = f"WARC/1.0\r\nWARC-Block-Digest: {ABC_DIGEST}\r\nContent-Length: 3\r\n\r\n"
    (tmp_path / "a.warc").write_text(
        f"{header}abc\r\n\r\njunk\nmore\n{header}abd\r\n\r\n{header}a"
    )
    problems = [
        row.problem
        for row in read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    ]
    assert problems == [None, "bad_header", "bad_digest", "truncated"]


def test_preserves_payload_larger_than_one_gzip_member(spark, tmp_path):
    payload_size = 17 << 20
    _, records_df = convert_archives(
        spark,
        tmp_path,
        {
            "1.arc": make_arc_record(
                "http://a.example", HTTP_HEADER + b"z" * payload_size
            )
        },
    )
    actual_df = records_df.where("record_type = 'response'").selectExpr(
        "length(payload)", "problem"
    )
    assert row_multiset(actual_df) == {(payload_size, None): 1}


def test_handles_empty_input_and_rejects_existing_output_folder(spark, tmp_path):
    errors_df, records_df = convert_archives(spark, tmp_path, {})
    assert (errors_df.count(), records_df.count()) == (0, 0)
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
