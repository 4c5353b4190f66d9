"""Tests for WARC archives: lossless round trips, file format compatibility and random access."""

import hashlib
import io
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from starloom.llm import warc
from starloom.llm.bundles import read_index
from starloom.llm.warc import read_warc, write_warc
from tests.compare import assert_results_equal
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sort_rows,
    run_duckdb_query,
    create_edge_case_documents_df,
    generate_text,
)
from tests.samples import create_df


def _build_pages():
    rng = random.Random(14)
    bodies = [f"<p>{generate_text(rng, rng.randint(1, 900))}</p>" for _ in range(60)]
    # A synthetic page whose body mimics a WARC record boundary.
    bodies += ["x\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:x>\r\n\r\n"]
    bodies += ["é" * 500] * 3 + ["e" * 999] * 2
    return [(i, f"http://example.com/{i}", body) for i, body in enumerate(bodies)]


PAGES = _build_pages()
REVISITS = {61, 62}


@pytest.fixture
def archive(spark, tmp_path):
    archive_dir = tmp_path / "an archive 100%"
    pages_df = create_df(
        spark, "page_id bigint, url string, html string", PAGES
    ).coalesce(1)
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    write_warc(
        pages_df,
        str(archive_dir),
        captured_at=captured_at,
        frame_bytes=8000,
        bundle_bytes=60_000,
    )
    return archive_dir


def read_warc_records(path):
    """Decompress a bundle as a single stream and split it into records by Content-Length."""
    decoder = zstandard.ZstdDecompressor().stream_reader(
        path.read_bytes(), read_across_frames=True
    )
    stream = io.BytesIO(decoder.read())
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        lines = iter(stream.readline, b"\r\n")
        headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
        yield headers, stream.read(int(headers["Content-Length"])).split(
            b"\r\n\r\n", 1
        )[1]
        assert stream.read(4) == b"\r\n\r\n"


def test_standard_zstd_decoder_reads_valid_warc_records(archive):
    bundles = list(archive.glob("*.warc.zst"))
    records = {
        int(r[0]["Page-ID"]): r for bundle in bundles for r in read_warc_records(bundle)
    }
    assert len(bundles) > 2 and len(records) == len(PAGES)
    for page_id, url, html in PAGES:
        headers, payload = records[page_id]
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            url,
            "2024-05-06T07:08:09Z",
        )
        assert (
            headers["WARC-Payload-Digest"]
            == f"sha1:{hashlib.sha1(html.encode()).hexdigest()}"
        )
        actual = headers["WARC-Type"], headers.get("WARC-Refers-To"), payload
        if page_id in REVISITS:
            assert actual == ("revisit", records[63][0]["WARC-Record-ID"], b"")
        else:
            assert actual == ("response", None, html.encode())


def test_seek_table_lists_independently_decodable_frames(archive):
    data = max((path.read_bytes() for path in archive.glob("*.warc.zst")), key=len)
    num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
    assert num_frames > 3 and (descriptor, magic) == (0, 0x8F92EAB1)
    offset = 0
    for compressed_size, decompressed_size in struct.iter_unpack(
        "<II", data[-9 - 8 * num_frames : -9]
    ):
        assert (
            len(zstandard.decompress(data[offset : offset + compressed_size]))
            == decompressed_size
        )
        offset += compressed_size
    assert struct.unpack_from("<II", data, offset) == (
        0x184D2A5E,
        len(data) - offset - 8,
    )


def test_record_lookup_skips_other_frames(spark, archive):
    index_df = read_index(spark, str(archive))
    entry = index_df.filter("frame > 0 AND offset > 0 AND page_id < 60").first()
    # Deliberately corrupt the first frame of every bundle.
    for bundle in archive.glob("*.warc.zst"):
        bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    ids_df = create_df(
        spark, "record_id string", [(entry.record_id,), ("<urn:uuid:unknown>",)]
    )
    (record,) = read_warc(spark, str(archive), ids_df).collect()
    assert (record.page_id, record.url, record.payload.decode()) == PAGES[entry.page_id]
    with pytest.raises(PythonException, match="Zstd"):
        read_warc(spark, str(archive)).collect()


def test_existing_archive_is_not_overwritten(spark, archive):
    paths_before = set(archive.rglob("*"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_warc(
            create_df(spark, "page_id int, url string, html string", PAGES[:1]),
            str(archive),
        )
    assert set(archive.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (13, "x", "a b\r\nc")], []], ids=["odd", "none"]
)
def test_round_trip_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    write_warc(
        create_edge_case_documents_df(spark, rows).withColumnsRenamed(column_mapping),
        str(tmp_path),
    )
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "string(payload)", "url"
    )
    normalized_urls = {None: "about:blank", "a b\r\nc": "a%20b%0D%0Ac"}
    assert sort_rows(records_df) == sort_rows(
        (key, html or "", normalized_urls.get(url, url)) for key, html, url in rows
    )


def test_revisit_records_match_reference_sql(spark, odd_corpus_folder):
    expected = run_duckdb_query(odd_corpus_folder, "pages", warc.ARCHIVED_PAGES_SQL)
    assert "revisit" in expected["record_type"].to_pylist()
    assert_results_equal(warc.run_warc_round_trip(spark, odd_corpus_folder), expected)
