import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from starloom.llm.warc import archived_pages, manifest_path, page_record, read_warc, write_warc

SCHEMA = "page_id long, url string, html string, range string, payload string"
PAGES = [
    (5, "http://a.org/ü?q=1#x", "<p>één</p>"), (3, "http://b.org/", "<p>één</p>"), (9, "http://c.org/a b\r\nX: 1", "<p>één</p>"),
    (1, None, None), (2, "", ""), (4, "http://d.org", "\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://e.org", "x" * 3_000_000),
    (-(2**62), "http://f.org", "far"), (2**62, "http://g.org", "far away"), (7, "http://h.org", "tie"), (7, "http://h.org", "tie"),
    (None, "http://i.org", "no id"), (None, "http://j.org", "<p>één</p>"),
]


def pages(spark, rows):
    return spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)


def brute(rows, min_bytes=0):
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        same = [i for i, _, h in rows if (h or "") == (html or "") and i is not None]
        first = min(same, default=None)
        repeats = len(data) >= min_bytes and first is not None and first != page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page_id, len(data), digest, "revisit" if repeats else "response", first if repeats else None))
    return sorted(out, key=repr)


def records(df):
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()), key=repr)


@pytest.mark.parametrize("min_bytes", [0, 5, 12])
def test_round_trip(spark, tmp_path, min_bytes):
    write_warc(pages(spark, PAGES), f"{tmp_path}/w", min_bytes=min_bytes, file_bytes=2000)
    back = read_warc(spark, f"{tmp_path}/w")
    assert records(back) == brute(PAGES, min_bytes)
    content = {(r.page_id, bytes(r.payload)) for r in back.collect() if r.record_type == "response"}
    assert content <= {(i, (h or "").encode()) for i, _, h in PAGES}


def test_files_are_the_same_each_time_and_end_at_the_size_limit(spark, tmp_path):
    rows = [(i, f"http://x.org/{i}", hashlib.sha256(str(i).encode()).hexdigest() * 20) for i in range(400)]
    for name, order in (("a", rows), ("b", rows[::-1])):
        write_warc(pages(spark, order).repartition(3 if name == "a" else 7), f"{tmp_path}/{name}", file_bytes=20_000)
    a, b = ({p.name: p.read_bytes() for p in Path(tmp_path, name).glob("*.warc.gz")} for name in "ab")
    assert a == b and len(a) > 5
    assert max(map(len, a.values())) <= 20_000
    listed = spark.read.parquet(manifest_path(f"{tmp_path}/a")).collect()
    assert {r.name: (r.bytes, r.sha1) for r in listed} == {k: (len(v), hashlib.sha1(v).hexdigest()) for k, v in a.items()}
    assert sum(r.records for r in listed) == 400


def test_an_id_with_most_of_the_bytes_is_split(spark, tmp_path):
    rows = [(1, f"http://x.org/{i}", f"{i} " * 5000) for i in range(200)] + [(2, "http://y.org", "b")]
    assert write_warc(pages(spark, rows), f"{tmp_path}/w").count() > 2
    assert records(read_warc(spark, f"{tmp_path}/w")) == brute(rows)


def test_damaged_content_is_noticed_and_an_empty_table_gives_no_files(spark, tmp_path):
    assert write_warc(pages(spark, []), f"{tmp_path}/empty").count() == 0
    assert read_warc(spark, f"{tmp_path}/empty").count() == 0
    write_warc(pages(spark, [(1, "http://a.org", "content")]), f"{tmp_path}/w")
    (file,) = Path(tmp_path, "w").glob("*.warc.gz")
    # Deliberately corrupted text.
    file.write_bytes(gzip.compress(gzip.decompress(file.read_bytes()).replace(b"content", b"c0ntent")))
    with pytest.raises(Exception, match="damaged content"):
        read_warc(spark, f"{tmp_path}/w").collect()


def test_headers_hold_one_line_each():
    page = {"id": 1, "url": "http://a.org/\r\nWARC-Type: x", "payload": b""}
    head = gzip.decompress(page_record(page, None, "2000-01-01T00:00:00Z")).split(b"\r\n\r\n")[0]
    assert head.count(b"WARC-Type:") == 2 and b"\r\nWARC-Type: x" not in head


def test_the_job_lists_every_page(spark, tmp_path):
    rows = [(1, "u", "a"), (2, "u", "a"), (3, "v", None)]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert records(archived_pages(spark, str(tmp_path))) == brute(rows)
