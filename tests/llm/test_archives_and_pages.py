import gzip
import hashlib
import html
import io
import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from splitlens.llm import jobs
from splitlens.llm.main_text import extract_main_text, main_text
from splitlens.llm.warc import MEMBER, compress_member, read_warc, split_records, write_warc
from splitlens.sources.scratch import scratch_path

#: An invented page with parts beside its article.
PAGE = """<html><body class="has-sidebar"><div id="page"><div class="top-menu"><a href=x>Home</a></div>
<div class="cookie-notice">We use cookies on this site to improve things for everyone.</div>
<div class="wrap"><div class="content"><h1>Title &amp; more</h1><div><p>First   paragraph with a <a href=y>link</a>
&lt;ok&gt;.</p><p>Second paragraph<br>goes on and on, it is long enough.</p></div><p>Short.</p></div>
<div class="sidebar"><p>Some text here that is long enough to look like an article, but is not.</p></div>
<div id="comments"><p>I am a reader, and this is my long comment about the article.</p></div></div>
<form><input><label>Mail</label></form></div><footer>(c)</footer></body></html>"""


def test_archive_returns_every_page(spark, odd):
    pages = [(p.page_id, (p.html or "").encode()) for p in jobs.table(spark, odd, "pages").collect()]
    first = defaultdict(lambda: float("inf"))
    for page_id, payload in pages:
        first[payload] = min(first[payload], page_id)
    wanted = []
    for page_id, payload in pages:
        again = len(payload) >= 100 and page_id > first[payload]
        digest = hashlib.sha256(payload).hexdigest()
        wanted.append((page_id, len(payload), digest, "revisit" if again else "response", first[payload] if again else None))
    assert sorted(map(tuple, jobs.archive_pages(spark, odd).collect()), key=str) == sorted(wanted, key=str)


def test_archive_is_split_and_plain_gzip(spark):
    rows = spark.range(300).select(
        F.col("id").cast("string").alias("record_id"),
        F.when(F.col("id") % 2 == 0, F.lit("http://a.example/ü b")).alias("url"),
        F.when(F.col("id") % 3 > 0, F.encode(F.repeat(F.sha2(F.col("id").cast("string"), 512), 40), "UTF-8")).alias("payload"),
        F.lit("-").alias("payload_digest"),
        F.lit(0).alias("payload_bytes"),
        F.lit(None).cast("string").alias("refers_to"),
    )
    path = scratch_path(spark, "archive")
    write_warc(rows.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        read = read_warc(spark, path)
        assert read.rdd.getNumPartitions() > 5
        found = {r.record_id: r for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {int(x) for x in found} == set(range(300)) and found["1"].url is None
    assert found["3"].payload == b"" and found["4"].payload == (hashlib.sha512(b"4").hexdigest() * 40).encode()
    folder = path.removeprefix("file:")
    if os.path.isdir(folder):
        text = b"".join(gzip.open(os.path.join(folder, x)).read() for x in os.listdir(folder) if x.startswith("part"))
        assert text.count(b"WARC-Type: response") == 300


def test_starts_inside_a_record_are_put_back():
    payload = os.urandom(500) + MEMBER + os.urandom(500) + MEMBER
    text = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <x>\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    assert compress_member(text).count(MEMBER) == 1
    foreign = gzip.compress(text, 0, mtime=0) + gzip.compress(b"", mtime=0) + gzip.compress(text, 0, mtime=0)
    pieces = foreign.split(MEMBER)[1:]
    assert len(pieces) == 7
    records = [r for _, r in split_records((("f", 0), x) for x in pieces)]
    assert [r["payload"] for r in records] == [payload, payload]


def test_archives_of_other_writers(spark, tmp_path):
    """Members with times, names and stored bytes like a member's start, in ranges smaller than a record."""
    wanted, data = {}, b""
    for i in range(60):
        payload = os.urandom(700) + MEMBER * (i % 3) + os.urandom(700) + MEMBER
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(payload)}\r\n\r\n"
        member = io.BytesIO()
        with gzip.GzipFile("page" if i % 2 else "", "wb", i % 2 * 6, member, mtime=i % 4 * 1000) as file:
            file.write(head.encode() + payload + b"\r\n\r\n")
        wanted[str(i)] = payload
        data += member.getvalue()
    (tmp_path / "other.warc").write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1000", "5000", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = read_warc(spark, str(tmp_path)).collect()
            assert len(rows) == 60 and {r.record_id: bytes(r.payload) for r in rows} == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_packed_archives_are_read_whatever_their_name(spark, tmp_path):
    """The same made-up records under both usual endings, more of them than a small range holds."""
    record = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{0}>\r\nContent-Length: 4\r\n\r\n{0:04}\r\n\r\n"
    packed = b"".join(gzip.compress(record.format(i).encode()) for i in range(500))
    for name in ("crawl.warc", "crawl.warc.gz"):
        (tmp_path / name).write_bytes(packed)
    found = defaultdict(list)
    for r in read_warc(spark, str(tmp_path)).collect():
        found[r.file.rpartition("/")[2]].append(r.payload)
    assert {name: sorted(own) for name, own in found.items()} == dict.fromkeys(
        ("crawl.warc", "crawl.warc.gz"), [b"%04d" % i for i in range(500)])


def test_main_text_of_pages(spark, odd):
    inline = re.compile(r"</?(?:b|i|em|strong|a|span)\b[^>]*>")
    pages = {p.page_id: p.html for p in jobs.table(spark, odd, "pages").collect()}
    for r in jobs.page_main_text(spark, odd).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id] or "<article></article>", re.S)[1]
        blocks = re.split(r"<[^>]+>", inline.sub("", article).replace("<br>", " "))
        lines = [" ".join(html.unescape(x).split()) for x in blocks]
        assert r.text == "\n".join(x for x in lines if x) and r.n_chars == len(r.text)


def test_main_text_without_article_element(spark):
    assert main_text(PAGE).split("\n") == [
        "Title & more",
        "First paragraph with a link <ok>.",
        "Second paragraph goes on and on, it is long enough.",
        "Short.",
    ]
    assert main_text(None) == main_text("<body><nav>x</nav>") == "" and main_text("<p>a<p>b <i>c</i><div>d") == "a\nb c\nd"
    assert len(main_text("<p>" + "word " * 200_000)) == 999_999
    assert main_text("<div>" * 5000 + "deep") == "deep"
    none = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert extract_main_text(none).count() == 0


#: An invented sentence that an article could hold.
TEXT = "A long sentence of the article that tells what happened there and why it did."


def test_main_text_with_end_tags_left_out():
    for page in (
        f"<html><head><title>T</title><meta name=x><body><p>{TEXT}",
        f"<head><title>T</title><p>{TEXT}",
        f'<p class="ad">Buy <b>now<p>{TEXT}',
        f'<ul><li class="ad"><p>Buy<li>{TEXT}</ul>',
        f"<div><nav><a href=x>Home</div><div>{TEXT}</div>",
        f'<i><span class="ad">Buy</i>{TEXT}',
        f'<table><tr><td class="ad">Buy<td>{TEXT}</table>',
    ):
        assert main_text(page) == TEXT, page
    assert main_text(f'<p class="ad">Buy <my-price>3</my-price> now</p><p>{TEXT}') == TEXT


def test_main_text_within_a_form():
    search = "<form><label>Find</label><input><p>Search all pages</p><button>Go</button></form>"
    body = f"<div><label>Mail</label><select><option>One</select>{search}<div><p>{TEXT}</p><p>{TEXT}</p></div></div>"
    assert main_text(f"<body><form id=form1 method=post>{body}</form>") == f"{TEXT}\n{TEXT}" == main_text(f"<body>{body}")


PROSE = "<p>Words of an article that go on for a while, as sentences do.</p>" * 3
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">A long link to another page of this site, number {i}</a></li>' for i in range(6)) + "</ul>"


def test_names_that_only_hold_a_word_keep_their_article():
    for page in (
        f'<div class="layout-left-sidebar">{PROSE}</div>',
        f'<div id="search-result-page">{PROSE}</div>',
        f'<div><p class="ad-free">{PROSE[3:]}</div>',
        f"<![foo[x]]><![ x ]>{PROSE}",
    ):
        assert main_text(page).count("sentences") == 3
    assert main_text(f'<div>{PROSE}<div class="sidebar">{PROSE}</div><p id="cookie-banner">We use cookies.</p></div>').count("\n") == 2


def test_density_tells_text_from_links():
    """Nothing in the names tells them apart, and the text is the smaller part."""
    form = "<form><h1>Head</h1><p>First words of text, short.</p><p>Second paragraph is here too.</p><label>Mail</label></form>"
    assert main_text(LINKS + form) == "Head\nFirst words of text, short.\nSecond paragraph is here too."
    assert "link" not in main_text(f"<div>{LINKS}</div><div>{PROSE}</div>")
