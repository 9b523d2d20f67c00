import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from stopboard.llm import warc, warc_format, warc_http, warc_source
from tests.llm.documents import create_df, sort_rows

COLUMNS = "page_id BIGINT, url STRING, html STRING"

# Synthetic pages, some of which mimic WARC record framing.
PAGES = [
    (1, "https://a.example/1", "<p>shared å</p>"),
    (9, "https://a.example/9", "<p>shared å</p>"),
    (None, "https://a.example/none", "<p>shared å</p>"),
    (2, None, None),
    (3, "https://a.example/\r\nWARC-Type: revisit", ""),
    (4, "https://a.example/4", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "https://a.example/5", "long " * 400_000),
    (6, "https://a.example/6", "repeated row"),
    (6, "https://a.example/6", "repeated row"),
]
RECORDS = [
    warc_format.format_record({"WARC-Type": "warcinfo"}, b"software: none"),
    b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: two\r\n lines\r\nContent-Length: 4000\r\n\r\n%b\r\n\r\n"
    % (b"ab" * 2000),
    warc_format.format_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "https://b.example/",
            "Content-Type": "application/http",
        },
        b"HTTP/1.0 404 Not Found\r\nServer: x\r\n\r\ngone",
    ),
]
FILES = {
    "plain": b"".join(RECORDS),
    "one member": gzip.compress(b"".join(RECORDS)),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "sized members": b"".join(warc_format.gzip_member(record, 6) for record in RECORDS),
}


def reader(spark, path, *filters, **options):
    source = warc_source.WarcSource({"path": str(path), "push_down": "true", **options})
    source_reader = source.reader(StructType.fromDDL(source.schema()))
    assert not list(source_reader.pushFilters(list(filters)))
    return source_reader


def make_response_record(http_head, payload):
    headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    return warc_format.format_record(
        headers, f"HTTP/1.1 {http_head}\r\n\r\n".encode() + payload
    )


def chunked(data):
    return b"3;note=x\r\n%b\r\n%X\r\n%b\r\n0\r\n\r\n" % (
        data[:3],
        len(data) - 3,
        data[3:],
    )


def read_rows(source_reader):
    return [
        row
        for partition in source_reader.partitions()
        for batch in source_reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a folder"
    warc.register(spark)
    pages_df = (
        create_df(spark, PAGES, COLUMNS)
        .coalesce(2)
        .selectExpr("*", "1 AS payload", "1 AS content", "1 AS original")
    )
    warc.write_pages(pages_df, str(archive_dir), file_bytes=1_000)
    return archive_dir


def test_pages_round_trip_with_duplicates_stored_as_revisits(spark, archive):
    refers_to = {1: 9, None: 9, 2: 3}

    def make_expected_row(page_id, payload):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in refers_to else "response"
        return (
            page_id,
            payload,
            len(payload),
            digest,
            record_type,
            refers_to.get(page_id),
        )

    actual = warc.read_pages(spark, str(archive)).drop("url").collect()
    assert sort_rows(actual) == sort_rows(
        make_expected_row(page_id, (html or "").encode()) for page_id, _, html in PAGES
    )
    file_contents = [gzip.decompress(path.read_bytes()) for path in archive.iterdir()]
    assert (
        len(file_contents) > 2
        and b"".join(file_contents).count("<p>shared å</p>".encode()) == 1
    )


def test_header_filters_are_pushed_down_and_later_filters_do_not_leak(
    spark, archive, capsys
):
    records_df = warc.read_records(
        spark, str(archive), "record_type = 'response' AND target_uri LIKE 'https:%'"
    )
    records_df.explain("formatted")
    assert "EqualTo(record_type,response)" in capsys.readouterr().out
    assert (
        records_df.where("target_uri = 'https://a.example/6'").count() == 2
        and records_df.count() == 6
    )


def test_directly_loaded_source_supports_repeated_queries(spark, archive):
    records_df = spark.read.format("warc").load(str(archive))
    assert records_df.where(
        "record_type = 'revisit'"
    ).count() == 3 and records_df.count() == len(PAGES)


def test_small_payloads_are_not_deduplicated_and_empty_input_writes_no_records(
    spark, archive, tmp_path
):
    warc.write_pages(create_df(spark, [], COLUMNS), str(tmp_path / "new"))
    assert read_rows(reader(spark, tmp_path / "new")) == []
    pages_df = create_df(spark, PAGES[:5], COLUMNS).coalesce(1)
    warc.write_pages(
        pages_df, str(tmp_path / "new"), min_revisit_bytes=1, compression_level=0
    )
    assert [
        row["record_type"] for row in read_rows(reader(spark, tmp_path / "new"))
    ].count("revisit") == 2


@pytest.mark.parametrize("kind", FILES)
def test_reads_third_party_archives(spark, tmp_path, kind):
    (tmp_path / "archive").write_bytes(FILES[kind])
    actual = read_rows(
        reader(spark, tmp_path / "archive", header_columns="note=X-Note")
    )
    assert [
        (row["record_type"], row["note"], row["http_status"], row["payload"][:4])
        for row in actual
    ] == [
        ("warcinfo", None, None, b"soft"),
        ("resource", "two lines", None, b"abab"),
        ("response", None, 404, b"gone"),
    ]
    assert (
        read_rows(reader(spark, tmp_path, api.EqualTo(("record_type",), "response")))[
            0
        ]["payload"]
        == b"gone"
    )


@pytest.mark.parametrize("kind", FILES)
def test_truncated_archive_raises(spark, tmp_path, kind):
    (tmp_path / "archive").write_bytes(FILES[kind][:-20])
    with pytest.raises((ValueError, EOFError)):
        read_rows(reader(spark, tmp_path, payloads="false"))


def test_skipped_payload_is_not_decompressed(spark, tmp_path):
    # Deliberately corrupt the checksum. A reader only detects this if it decompresses the whole gzip member.
    corrupt_member = bytearray(warc_format.gzip_member(RECORDS[1], 6))
    corrupt_member[-8] ^= 1
    (tmp_path / "archive").write_bytes(
        corrupt_member + warc_format.gzip_member(RECORDS[2], 6)
    )
    assert (
        len(read_rows(reader(spark, tmp_path, api.LessThan(("content_length",), 100))))
        == 1
    )
    assert len(read_rows(reader(spark, tmp_path, payloads="false"))) == 2
    with pytest.raises(Exception, match="incorrect data check"):
        read_rows(reader(spark, tmp_path))


def test_digest_mismatch_raises(spark, tmp_path):
    headers = {
        "WARC-Type": "response",
        "WARC-Payload-Digest": warc_format.payload_digest(b"one"),
    }
    (tmp_path / "archive").write_bytes(warc_format.format_record(headers, b"another"))
    with pytest.raises(ValueError, match="digest"):
        read_rows(reader(spark, tmp_path, verify_digests="true"))


@pytest.mark.parametrize(
    "condition, truths",
    [
        (api.Not(api.EqualTo(("x",), "ab")), [False, True, None]),
        (api.Not(api.In(("x",), ("ab", None))), [False, None, None]),
        (api.EqualNullSafe(("x",), None), [False, False, True]),
        (api.IsNotNull(("x",)), [True, True, False]),
        (api.StringContains(("x",), "b"), [True, False, None]),
        (api.GreaterThanOrEqual(("x",), "c"), [False, True, None]),
    ],
)
def test_pushed_filters_follow_sql_semantics(condition, truths):
    assert [
        warc_source.evaluate_filter(condition, {"x": value})
        for value in ("ab", "c", None)
    ] == truths


def test_packs_files_into_partitions_and_ignores_uncommitted_files(spark, tmp_path):
    for name, size in {
        "a": 150,
        "b": 60,
        "c": 30,
        "d": 30,
        "_attempt": 10,
        ".crc": 10,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = reader(spark, tmp_path, partition_bytes="100").partitions()
    assert [
        "".join(split.path[-1] for split in partition.value) for partition in partitions
    ] == ["a", "bd", "c"]


@pytest.mark.parametrize("partition_bytes", [997, 20_000, 150_000])
@pytest.mark.parametrize(
    "kind", ["sized members", "members", "one member", "members that cut records"]
)
def test_splits_large_file_and_reads_each_record_once(
    spark, tmp_path, kind, partition_bytes
):
    # Synthetic payloads. Some are nested archives whose gzip members appear verbatim in the outer file.
    rng = random.Random(0)
    nested_members = [
        gzip.compress(make_response_record("500", rng.randbytes(900)))
        for _ in range(150)
    ]
    payloads = [rng.randbytes(rng.randrange(3_000)) for _ in range(120)]
    payloads[40], payloads[80], payloads[-1] = (
        b"".join(nested_members),
        b"".join(nested_members[:20]),
        b"".join(nested_members[:5]),
    )
    records = [make_response_record("200", payload) for payload in payloads]
    warc_bytes = b"".join(records)
    members = {
        "sized members": (warc_format.gzip_member(record, 1) for record in records),
        "members": (gzip.compress(record, 0) for record in records),
        "one member": [gzip.compress(warc_bytes, 0)],
        "members that cut records": (
            gzip.compress(warc_bytes[offset : offset + 5_000])
            for offset in range(0, len(warc_bytes), 5_000)
        ),
    }
    (tmp_path / "large.warc.gz").write_bytes(b"".join(members[kind]))
    actual = read_rows(reader(spark, tmp_path, partition_bytes=str(partition_bytes)))
    assert [row["payload"] for row in actual] == payloads
    assert actual == sorted(
        actual, key=lambda row: (row["split_start"], row["record_no"])
    )
    if kind in ("sized members", "members"):
        assert len({row["split_start"] for row in actual}) >= 3


def test_reads_single_file_in_parallel_and_pushes_down_http_filters(
    spark, archive, tmp_path, capsys
):
    http_heads = [
        "200\r\nContent-Type: text/html; charset=utf-8",
        "200\r\nContent-Type: image/png",
        "404",
    ]
    records = (make_response_record(http_heads[i % 3], b"%d" % i) for i in range(300))
    (tmp_path / "large.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    predicate = "http_status = 200 AND media_type LIKE 'text/html%'"
    pages_df = warc.read_records(
        spark, str(tmp_path), predicate, partition_bytes=10_000
    )
    pages_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(http_status,200)" in plan
        and "StringStartsWith(media_type,text/html)" in plan
    )
    record_numbers, partition_ids = zip(
        *pages_df.selectExpr("int(string(payload))", "spark_partition_id()").collect()
    )
    assert (
        sorted(record_numbers) == list(range(0, 300, 3))
        and len(set(partition_ids)) >= 3
    )


def test_payload_excluded_by_http_filter_is_not_decompressed(spark, tmp_path):
    # The checksum is deliberately corrupted, and the HTTP headers are longer than the initial read size.
    http_head = f"200\r\nX-Padding: {'x' * 3_000}\r\nContent-Type: video/mp4"
    corrupt_member = bytearray(
        warc_format.gzip_member(make_response_record(http_head, bytes(100_000)), 6)
    )
    corrupt_member[-8] ^= 1
    (tmp_path / "archive").write_bytes(
        corrupt_member + warc_format.gzip_member(RECORDS[2], 6)
    )
    assert [
        row["payload"]
        for row in read_rows(reader(spark, tmp_path, api.IsNull(("media_type",))))
    ] == [b"gone"]
    assert [
        row["media_type"]
        for row in read_rows(reader(spark, tmp_path, payloads="false"))
    ] == ["video/mp4", None]
    with pytest.raises(Exception, match="incorrect data check"):
        read_rows(reader(spark, tmp_path, api.EqualTo(("http_status",), 200)))


def test_optionally_decodes_payloads_before_and_after_rewrite(spark, archive, tmp_path):
    encoded = chunked(gzip.compress(b"<p>page</p>"))
    (tmp_path / "first").write_bytes(
        make_response_record(
            "200\r\nTransfer-Encoding: chunked\r\nContent-Encoding: GZIP", encoded
        )
    )
    warc.read_records(spark, str(tmp_path / "first")).write.format("warc").mode(
        "append"
    ).save(str(tmp_path / "copy"))
    for name in ("first", "copy"):
        for decode, expected in {
            "false": (encoded, "gzip, chunked"),
            "true": (b"<p>page</p>", None),
        }.items():
            (row,) = read_rows(reader(spark, tmp_path / name, decode_payloads=decode))
            assert (row["payload"], row["codings"]) == expected


def test_decode_preserves_undecodable_payloads():
    page = b"a page " * 10
    for wbits in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
        assert warc_http.decode(zlib.compress(page, wbits=wbits), ("deflate",)) == (
            page,
            (),
        )
    assert warc_http.decode(chunked(page), ("br", "chunked")) == (page, ("br",))
    # Synthetic payloads that are mislabelled, truncated or oversized.
    encoders = {"gzip": gzip.compress, "deflate": zlib.compress, "chunked": chunked}
    truncated = [(coding, encode(page)[:-9]) for coding, encode in encoders.items()]
    oversized = [
        ("gzip", gzip.compress(bytes(101))),
        ("deflate", zlib.compress(bytes(5_000))),
    ]
    for coding, payload in [("gzip", page), ("chunked", page), *truncated, *oversized]:
        assert warc_http.decode(payload, (coding,), max_bytes=100) == (
            payload,
            (coding,),
        )
