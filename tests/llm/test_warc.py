"""Tests that WARC files round-trip and split reads yield each record once. All pages are synthetic."""

import gzip
import io
import random
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillbook.llm.warc import index_payloads, read_warc, write_warc
from tillbook.llm.warc_format import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    gzip_member,
)


def member(block, level=6):
    return gzip_member({"WARC-Type": "resource"}, block, level)


def read_blocks_in_splits(content, split_size):
    blocks = []
    for start in range(0, len(content), split_size):
        reader = WarcReader(io.BytesIO(content), len(content), "test")
        blocks += [record.block for record in reader.records(start, start + split_size)]
    return blocks


@pytest.mark.parametrize("split", [1, 2, 3, 50, 1_000, 10**6])
def test_record_markers_in_payloads_are_not_parsed_as_records(split):
    nested = member(b"inner") * 3
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"plain"),
        nested,
        b"\r\n\r\nWARC/1.1\r\n",
        nested,
    ]
    assert (
        read_blocks_in_splits(
            b"".join(member(block, level=0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [2**14, 2**14 + 1, 70_001])
def test_reads_records_spanning_multiple_splits(split):
    rng = random.Random(0)
    large_archive = b"".join(member(rng.randbytes(3_000)) for _ in range(70))
    blocks = [
        b"first",
        rng.randbytes(1_500_000),
        large_archive,
        b"\0" * 5_000_000,
        b"last",
    ]
    assert read_blocks_in_splits(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("split", [7, 100, 10**6])
def test_corruption_in_any_record_raises_error(split):
    members = [member(b"block %d" % i) for i in range(5)]
    corrupt_archives = [
        b"".join(members)[:-3],
        gzip.compress(b"".join(map(gzip.decompress, members))),
    ]
    for index, valid in enumerate(members):
        for corrupt in (
            b"\0" + valid[1:],
            valid[:-6] + b"\xff\xff" + valid[-4:],
            valid + b"junk",
        ):
            corrupt_archives.append(
                b"".join([*members[:index], corrupt, *members[index + 1 :]])
            )
    for content in corrupt_archives:
        with pytest.raises(CorruptArchiveError):
            read_blocks_in_splits(content, split)


def test_reads_third_party_archives(folder, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:warcinfo\r\nX-Note: a\r\n b\r\nContent-Length: 2\r\n\r\n"
    record = header + b"hi\r\n\r\n"
    (tmp_path / "crawl 1%.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "empty.warc.gz").touch()
    records = collect_sorted_rows(
        read_warc(folder, 10), "record_type", "page_id", "payload"
    )
    assert records == [("warcinfo", None, b"hi")] * 2


def test_edge_case_pages_round_trip_with_small_splits(spark, folder):
    bodies = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 400_000)]
    pages = [
        (page_id, f"http://a.example/é{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    invalid_url_pages = [(None, None, "x"), (50, "http://a b/\r\nPage-ID: 7", "y")]
    write_warc(
        with_conflicting_columns(
            create_df(spark, pages + invalid_url_pages, PAGES_SCHEMA)
        ).coalesce(2),
        folder,
    )
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in pages]
    expected += [
        (None, "about:blank", b"x"),
        (50, "http://a%20b/%0D%0APage-ID:%207", b"y"),
    ]
    assert_same_rows(
        read_warc(folder, 997).select("page_id", "url", "payload"), expected
    )
    with pytest.raises(FileExistsError):
        write_warc(create_df(spark, invalid_url_pages, PAGES_SCHEMA), folder)


def test_large_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, folder
):
    large, small = "é" * 500, "x" * 999
    pages = [(page_id, "http://a.example/", large) for page_id in (1, 1, None, 9, 9, 4)]
    pages += [(page_id, "http://a.example/", small) for page_id in (2, 3)]
    write_warc(
        create_df(spark, pages, PAGES_SCHEMA),
        folder,
        captured=datetime(2026, 6, 10, tzinfo=UTC),
    )
    payload_metadata = {
        text: (len(text.encode()), sha1(text.encode()).hexdigest())
        for text in (large, small)
    }
    assert_same_rows(
        index_payloads(read_warc(folder)).drop("url", "file", "offset"),
        [
            (
                n,
                *payload_metadata[html],
                *(("revisit", 9) if n in (1, None, 4) else ("response", None)),
            )
            for n, _, html in pages
        ],
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder.path).glob("*.gz")
    )
    assert content.count(large.encode()) == 2
    assert content.count(b"WARC-Date: 2026-06-10T00:00:00Z\r\n") == len(pages)
    unresolved_df = index_payloads(read_warc(folder).where("page_id = 4"))
    assert collect_sorted_rows(
        unresolved_df, "payload_bytes", "payload_digest", "refers_to"
    ) == [(None, None, None)]
