"""Archives written and read back; the pages are made up for the tests."""

import glob
import random
import tempfile
from hashlib import sha256

import zstandard

from canopy.llm import warc

DATE = "2024-05-01T00:00:00Z"


def test_pages_come_back_whole(spark):
    chance = random.Random(3)
    text = lambda n: "<p>" + " ".join(chance.choice(["cocoa", "größe", "árvore", "lot", "\r\n\r\n"]) for _ in range(n)) + "</p>"
    pages = [(i, f"https://example.org/{i}", text(chance.randrange(0, 90)), "x") for i in range(400)]
    hot = text(80)
    pages += [(i, "https://example.org/hot", hot, "x") for i in range(1400, 1000, -1)]
    pages += [(5000, None, None, None), (5001, "a\r\nWARC-Type: revisit", "", None), (5002, "u", "short", None), (5003, "u", "short", None), (5004, "u", text(400_000), None), (None, "u", hot, None)]
    pages += [pages[3], pages[3]]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string, payload string").repartition(3), path, DATE, archive_bytes=20_000)
    found = warc.read(spark, path).collect()
    assert len(found) == len(pages) and len(glob.glob(f"{path}/part-*")) > 10

    first = {}
    for i, _, html, _ in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    wanted = []
    for i, _, html, _ in pages:
        data = (html or "").encode()
        target = first.get(html)
        refers_to = None if target is None or target == i else target
        wanted.append((i, len(data), sha256(data).hexdigest(), "response" if refers_to is None else "revisit", refers_to, data if refers_to is None else None))
    order = lambda rows: sorted(rows, key=repr)
    assert order((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in found) == order(wanted)


def test_file_is_plain_zstandard_after_its_dictionary():
    records = [warc.record(i, "https://example.org/", f"<p>page {i} of the archive, {i * i}</p>".encode() * 9, "0" * 64, None, DATE) for i in range(200)]
    data = warc.archive(records)
    assert data[:4] == bytes.fromhex("5d2a4d18") and list(warc.records_of(data)) == records
    assert len(data) < sum(len(zstandard.compress(r)) for r in records)
    assert list(warc.records_of(warc.archive(records[:2]) + warc.EMPTY_FRAME.encode())) == records[:2]


def test_no_pages(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), path, DATE)
    assert warc.read(spark, path).count() == 0
