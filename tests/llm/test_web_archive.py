"""Pages written to web archives and read back by their URLs."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pvtables.llm.jobs import archived_pages
from pvtables.llm.web_archive import build_index, find_captures, may_hold, read_records, url_key, write_archives
from table_folders import data_dir


def test_keys_reverse_the_host():
    assert url_key("HTTPS://user@Www.Example.org:8080/A?b=1#top") == "org:8080,example,www)/A?b=1"
    assert url_key("//example.org") == url_key("http://example.org/") == "org,example)/"
    assert url_key(None) == "" and url_key("not a url\n") == "not%20a%20url%0A"


def test_stretches_that_may_hold_a_key():
    firsts = ["b", "d", "d", "d", "f"]
    assert {k: list(may_hold(firsts, k)) for k in "abcdeg"} == {"a": [], "b": [0], "c": [0], "d": [0, 1, 2, 3], "e": [3], "g": [4]}


def made_up_pages():
    big, other = "<p>ä</p>" * 400, "x" * 999
    pages = [(i, f"http://{'abc'[i % 3]}.example.org/{i % 40}", f"<p>{i}</p>") for i in range(200)]
    pages += [(300, "http://hot.example.org/", big), (301, None, big), (302, "http://b.example.org/1", big), (302, "odd url\r\nX: 1", big)]
    pages += [(None, "http://a.example.org/1", big), (303, None, None), (304, "", ""), (305, "u", other), (306, "u", other)]
    pages += [(None, "u", "y" * 2000), (None, "v", "y" * 2000), (307, "w", "\r\n\r\nWARC/1.1\r\n" * 100_000)]
    return pages + [(1000 + i, "http://hot.example.org/", f"{i}") for i in range(50)]


def test_every_page_is_found_and_read(spark, tmp_path):
    pages = made_up_pages()
    table = spark.createDataFrame([(*p, "k", 0) for p in pages], "page_id long, url string, html string, key string, offset int")
    captures = write_archives(table.repartition(4), str(tmp_path))
    index = build_index(captures, str(tmp_path), lines_per_block=7)
    got = read_records(find_captures(table, index), str(tmp_path)).collect()
    assert Counter((r.id, r.payload_bytes, r.payload_digest) for r in got) == Counter(
        (None if i is None else str(i), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in pages
    )
    revisits = sorted((r.id or "", r.refers_to) for r in got if r.record_type == "revisit")
    assert revisits == [("", "302"), ("300", "302"), ("301", "302")]
    payloads = {r.payload_digest: bytes(r.payload) for r in got if r.record_type == "response"}
    assert all(hashlib.sha1(payloads[r.payload_digest]).hexdigest() == r.payload_digest for r in got)
    # Each capture of the wanted URLs comes once; unknown URLs give nothing.
    wanted = spark.createDataFrame([("https://hot.example.org/#x",), ("http://hot.example.org/",), ("http://no.example.org/",)], "url string")
    assert find_captures(wanted, index).count() == 51
    # The files are ordinary archives, which other tools can read from front to back.
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(tmp_path).glob("*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\nWARC-Type: re") == len(pages)


def test_archives_of_nothing(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    index = build_index(write_archives(table, str(tmp_path)), str(tmp_path))
    assert index.parts == [] and read_records(find_captures(table, index), str(tmp_path)).count() == 0
    wanted = spark.createDataFrame([("a",), (None,)], "url string")
    assert find_captures(wanted, index).count() == 0


def test_damage_is_noticed(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "text " * 10)], "page_id long, url string, html string")
    captures = write_archives(table, str(tmp_path))
    elsewhere = captures.withColumn("offset", F.col("offset") + 1)
    with pytest.raises(PythonException):
        read_records(elsewhere, str(tmp_path)).collect()


def test_archived_pages_of_a_folder(spark):
    pages = spark.read.parquet(f"{data_dir('odd')}/pages.parquet").select("page_id", "html").collect()
    payloads = [(p.page_id, (p.html or "").encode()) for p in pages]
    last = {}
    for i, payload in payloads:
        last[payload] = max(i, last.get(payload, i))
    want = Counter()
    for i, payload in payloads:
        first = last[payload] if len(payload) >= 1000 and i < last[payload] else None
        want[i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if first else "response", first] += 1
    assert Counter(map(tuple, archived_pages(spark, data_dir("odd")).collect())) == want
