import hashlib
from collections import defaultdict

from estela.llm.warc import read_archive, write_archive

# Pages made up for the test.
PAGES = [
    (5, "http://a.example/x y", "<p>é</p>" * 40),
    (2, "http://b.example/", "<p>é</p>" * 40),
    (9, None, "<p>é</p>" * 40),
    (9, None, "<p>é</p>" * 40),
    (3, "http://c.example/\r\nX-Bad: 1", "short"),
    (4, "http://d.example/", "short"),
    (6, "http://e.example/", None),
    (7, "http://f.example/", "long " * 60_000),
    (None, "http://g.example/", "<p>é</p>" * 40),
    (8, "http://h.example/", "a\r\n\r\nb" * 30),
]
SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    manifest = write_archive(pages, str(tmp_path / "a"), 3, file_bytes=700).collect()
    assert sum(m.records for m in manifest) == len(PAGES) and len(manifest) > 3
    assert not list((tmp_path / "a").glob("_shard*"))
    lowest = defaultdict(list)
    for page_id, _, html in PAGES:
        if page_id is not None and html and len(html.encode()) >= 100:
            lowest[html].append(page_id)
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min(lowest[html]) if html in lowest else page_id
        again = page_id is not None and first != page_id
        kept = None if again else data
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first if again else None, kept))
    got = [
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))
        for r in read_archive(spark, str(tmp_path / "a")).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_same_pages_give_the_same_files(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    one = write_archive(pages, str(tmp_path / "a"), 4).collect()
    other = write_archive(pages.repartition(5), str(tmp_path / "b"), 4).collect()
    assert sorted(one) == sorted(other)


def test_no_pages(spark, tmp_path):
    assert write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"), 2).count() == 0
    assert read_archive(spark, str(tmp_path / "a")).count() == 0
