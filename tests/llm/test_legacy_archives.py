"""Old web archives with the faults that real ones have. All records are made up for the tests."""

import gzip
import hashlib
import os

from turnstile.llm.legacy_archives import arc_records, read_arc, read_warc, write_warc

ABOUT = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
OPENING = b"filedesc://f.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(ABOUT) + ABOUT + b"\n"
FILES = "path string, content binary"


def record(url, block, mime="text/html", size=None):
    return f"{url} 10.0.0.1 20010203040506 {mime} {len(block) if size is None else size}\n".encode() + block + b"\n"


def page(key, body, line_end=b"\r\n"):
    return line_end.join([b"HTTP/1.0 200 OK", b"X-Key: %d" % key, b"", b""]) + body


def convert(spark, folder, *contents):
    files = spark.createDataFrame([(f"{n}.arc", bytearray(c)) for n, c in enumerate(contents)], FILES)
    write_warc(read_arc(files, "X-Key"), folder)
    return read_warc(spark, folder, "X-Key").collect()


def stored_text(folder):
    return b"".join(open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.startswith("part-")).decode()


def test_heads_with_bare_line_feeds_keep_their_payload(spark, tmp_path):
    body = b"<p>one</p>\r\n\r\n<p>two</p>"
    found = convert(spark, str(tmp_path / "w"), OPENING + record("http://a.example/", page(1, body, b"\n")))
    assert [(r.key, r.n_bytes, r.digest) for r in found] == [(1, len(body), hashlib.sha256(body).hexdigest())]


def test_records_without_an_http_head_keep_their_content_type(spark, tmp_path):
    folder = str(tmp_path / "w")
    found = convert(spark, folder, OPENING + record("dns:a.example", b"20010203040506\na.example. 60 IN A 10.0.0.1\n", "text/dns")
                    + record("ftp://a.example/f", b"file", "text/plain"))
    assert {(r.url, r.record_type, r.n_bytes) for r in found} == {("dns:a.example", "response", 43), ("ftp://a.example/f", "resource", 4)}
    text = stored_text(folder)
    assert "Content-Type: text/dns" in text and "Content-Type: text/plain" in text and "application/http" not in text


def test_damaged_records_are_reported_and_the_rest_is_kept(spark, tmp_path):
    # Deliberately corrupted: a wrong length, stray bytes between records, and a last record that is cut.
    content = OPENING + record("http://a.example/1", page(1, b"one")) + record("http://a.example/2", page(2, b"two"), size=10 ** 9) \
        + record("http://a.example/3", page(3, b"three")) + b"stray bytes\n\xff\xfe\n" + record("http://a.example/4", page(4, b"four")) \
        + record("http://a.example/5", page(5, b"five" * 50))[:-100]
    files = spark.createDataFrame([("f.arc", bytearray(content)), ("none.arc", bytearray())], FILES)
    records = read_arc(files, "X-Key")
    problems = [r.problem for r in records.where("problem IS NOT NULL").collect()]
    assert len(problems) == 3 and sum("cut short" in p for p in problems) == 2
    write_warc(records, str(tmp_path / "w"))
    assert {r.key for r in read_warc(spark, str(tmp_path / "w"), "X-Key").collect()} == {1, 3, 4}


def test_a_damaged_gzip_member_costs_only_its_record():
    # The second member is corrupted on purpose, the last one is cut.
    members = [gzip.compress(x) for x in [OPENING] + [record(f"http://a.example/{n}", page(n, b"text %d" % n * 99)) for n in range(4)]]
    members[2] = members[2][:30] + b"\x00" * 10 + members[2][40:]
    found = list(arc_records(b"".join(members)[:-5]))
    assert [fields["URL"][-1] for _, fields, _, problem in found if not problem] == ["0", "2"]
    assert len([problem for *_, problem in found if problem]) == 2


def test_no_records_and_a_missing_version_block(spark, tmp_path):
    assert convert(spark, str(tmp_path / "none"), OPENING) == []
    assert [r.key for r in convert(spark, str(tmp_path / "bare"), record("http://a.example/", page(7, b"text")))] == [7]


def test_large_pages_get_files_of_their_own(spark, tmp_path):
    folder = str(tmp_path / "w")
    bodies = [b"%d" % n * 40 for n in range(300)] + [b"%d" % n * (1 << 21) for n in range(3)]
    found = convert(spark, folder, OPENING + b"".join(record(f"http://a.example/{n}", page(n, b)) for n, b in enumerate(bodies)))
    assert {r.key: r.n_bytes for r in found} == {n: len(b) for n, b in enumerate(bodies)}
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.startswith("part-")]
    assert sum(0 < s < 1 << 20 for s in sizes) == 1 and sum(sizes) > 6 << 20
