"""Archives: exact round trips, and what is recovered from archives that the tests damage."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random
import zlib

import pytest

from tabwright.llm import warc

SCHEMA = "page_id long, url string, html string, row string, id string, digest int, payload int, first string"
DATE = "2024-01-01T00:00:00Z"


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, short ones, pages that quote archives, and odd rows."""
    rng = random.Random(4)
    page = lambda n: "<p>" + "".join(rng.choice("abc é\r\n") for _ in range(n)) + "</p>"
    pages = [page(rng.choice([10, 300, 5000])) for _ in range(40)]
    pages += pages[:15] + [pages[2]] * 20 + ["x" * 99, "x" * 99, "é" * 50, "é" * 50, None, None, "", "WARC/1.1\r\n\r\n" * 30, "z" * 400_000]
    urls = ["http://a.example/" + str(i) for i in range(len(pages))]
    urls[3], urls[4] = None, "http://a.example/x y\r\nWARC-Type: no"
    return [(i, u, p, "r", "i", 1, None, "f") for i, (u, p) in enumerate(zip(urls, pages, strict=True), 7)]


def expected(rows):
    first = {}
    for i, _, html, *_ in rows:
        first.setdefault(html, i)
    out = set()
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        shared = len(data) >= 100 and first[html] != i
        out.add((i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if shared else "response", first[html] if shared else None))
    return out


def test_pages_survive_the_archive(spark, rows, scratch_dir):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/pages.parquet")
    found = warc.archived_pages(spark, scratch_dir).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected(rows)


@pytest.mark.parametrize("compress", [True, False])
def test_archives_are_standard_streams(spark, rows, scratch_dir, compress):
    pages = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    warc.write_archives(pages, f"{scratch_dir}/a", "page_id", "url", "html", DATE, compress)
    payloads = {}
    for name in glob.glob(f"{scratch_dir}/a/part-*"):
        with open(name, "rb") as f:
            data = gzip.decompress(f.read()) if compress else f.read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            payloads[fields[b"WARC-Record-ID"]] = rest[:size].partition(b"\r\n\r\n")[2]
            data = rest[size + 4 :]
    revisits = {r[0] for r in expected(rows) if r[3] == "revisit"}
    assert payloads == {f"<urn:page:{r[0]}>".encode(): b"" if r[0] in revisits else (r[2] or "").encode() for r in rows}
    read = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert {r["record_id"]: bytes(r["payload"] or b"") for r in read} == {k.decode().strip("<>"): v for k, v in payloads.items()}


def record(i: int, payload: bytes) -> bytes:
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <r:{i}>\r\nWARC-Payload-Digest: sha256:"
    return f"{head}{hashlib.sha256(payload).hexdigest()}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [gzip.compress, lambda record: record], ids=["members", "plain"])
@pytest.mark.parametrize("damage", ["flip", "cut", "insert", "zero"])
def test_records_after_damage_are_recovered(pack, damage):
    rng = random.Random(damage)
    for _ in range(25):
        parts = [pack(record(i, rng.randbytes(rng.choice([0, 50, 40_000])))) for i in range(8)]
        hit = rng.randrange(8)
        # A payload byte, away from the header and the blank lines at the end.
        part, at = parts[hit], len(parts[hit]) - 9
        parts[hit] = {
            "flip": part[:at] + bytes([part[at] ^ 1]) + part[at + 1 :],
            "cut": part[: len(part) // 2],
            "insert": part[:at] + b"??" + part[at:],
            "zero": bytes(len(part)),
        }[damage]
        found = list(warc.salvage(b"".join(parts)))
        records = [int(x.record_id[2:]) for x in found if x.record_type != "gap"]
        gaps = [(x.start, x.start + x.length) for x in found if x.record_type == "gap"]
        start = len(b"".join(parts[:hit]))
        assert records == [i for i in range(8) if i != hit] and len(gaps) == 1
        assert gaps[0][0] <= start + 4 and gaps[0][1] == start + len(parts[hit])


def test_every_byte_is_a_record_or_a_gap():
    junk = random.Random(1).randbytes(5000)
    data = junk + gzip.compress(record(1, b"one")) + b"\x1f\x8b\x08" + junk + record(2, b"two") + junk
    found = list(warc.salvage(data))
    assert [x.record_type for x in found] == ["gap", "resource", "gap", "resource", "gap"]
    assert found[0].start == 0 and all(a.start + a.length <= b.start for a, b in zip(found, found[1:], strict=False))
    assert found[-1].start + found[-1].length == len(data)
    assert list(warc.salvage(b"")) == []


def test_other_digests_are_checked():
    import base64

    good = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    build = lambda digest: f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Block-Digest: {digest}\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n".encode()
    kinds = lambda digest: [x.record_type for x in warc.salvage(build(digest))]
    assert kinds(f"sha1:{good}") == kinds("crc:1") == ["resource"] and kinds(f"sha1:{good[::-1]}") == ["gap"]


def test_null_ids_and_empty_tables(spark, scratch_dir):
    long = "y" * 200
    rows = [(None, None, long), (None, None, long), (5, None, long), (5, None, long), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = warc.archived_pages(spark, scratch_dir).collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found)
    assert kinds == [(0, "response", 0), (0, "revisit", 5), (0, "revisit", 5), (5, "response", 0), (5, "response", 0)]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/none/pages.parquet")
    assert warc.archived_pages(spark, f"{scratch_dir}/none").collect() == []
