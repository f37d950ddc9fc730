"""Derivatives of responses as crawlers store them; all records and pages are made up for the tests."""

import gzip
import json
import time
import zlib

import pytest

from commentlens.llm import warc

PAGE = "<html lang=de><title>T&uuml;r</title><p>Grüße<script>x<y</script><p>an <a href='/alle'>alle</a>".encode()
TEXT = "Grüße\nan alle"


def response(http, body, **names):
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n\r\n" + body
    names = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a", "WARC-Date": "2024-01-01",
             "WARC-Warcinfo-ID": "<urn:uuid:0>", **names}
    head = "".join(f"{name}: {value}\r\n" for name, value in names.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def chunked(body, size=7):
    return b"".join(b"%x;n=1\r\n%s\r\n" % (len(body[k:k + size]), body[k:k + size]) for k in range(0, len(body), size)) + b"0\r\n\r\n"


@pytest.mark.parametrize("http,body", [
    (b"content-type: text/html; charset=utf-8", PAGE),
    (b"Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(PAGE)),
    (b"Content-Type: TEXT/HTML\r\nContent-Encoding: gzip", PAGE),
    (b"Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(PAGE)),
    (b"Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(PAGE)[2:-4]),
    (b"Content-Type: text/html\r\nTransfer-Encoding: chunked", chunked(PAGE)),
    (b"Content-Type: text/html\r\nTransfer-Encoding: chunked", PAGE),
    (b"Content-Type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE))),
    (b"Server: x", PAGE),
    (b"Content-Type: text/plain", TEXT.encode()),
])
def test_pages_however_they_are_sent(http, body):
    about, text = warc.derive(response(http, body))
    headers, plain = warc.parse_record(text["record"])
    assert plain.decode() == TEXT and about["refers_to"] == headers["WARC-Refers-To"] == "<urn:uuid:1>"
    assert headers["WARC-Warcinfo-ID"] == "<urn:uuid:0>" and headers["WARC-Source-Payload-Digest"] == warc.digest_of(body)
    told = json.loads(warc.parse_record(about["record"])[1])
    if b"plain" not in http:
        assert (told["title"], told["language"], told["links"]) == ("Tür", "de", ["/alle"])


def test_header_names_ignore_case():
    record = response(b"Content-Type: text/html", PAGE)
    assert warc.derive(record.replace(b"WARC-Type", b"warc-type").replace(b"WARC-Record-ID", b"Warc-record-id")) == warc.derive(record)


@pytest.mark.parametrize("http,body", [(b"Content-Type: image/png", b"\x89PNG\r\n\x1a\n\x00"), (b"Content-Type: text/html\r\nContent-Encoding: br", b"\x8b"),
                                       (b"Content-Type: text/html\r\nContent-Encoding: gzip", b"\x1f\x8bbroken"), (b"Server: x", b"\x00\x01")])
def test_other_bodies_give_metadata_alone(http, body):
    assert [r["record_type"] for r in warc.derive(response(http, body))] == ["metadata"]


def test_long_compressed_pages_are_marked_as_truncated(monkeypatch):
    monkeypatch.setattr(warc, "MAX_PAGE_BYTES", 1_000)
    record = warc.derive(response(b"Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(b"a " * 5_000)))[1]["record"]
    headers, text = warc.parse_record(record)
    assert headers["WARC-Truncated"] == "length" and len(text) == 999


@pytest.mark.parametrize("part", ["<script>", "<!--", "<a ", "<title", "<p", "</", "<a href=", "<script></style>"])
def test_broken_markup_takes_linear_time(part):
    """A page of 1 MB, with and without an end in sight."""
    for page in (part * (1_000_000 // len(part)), part * (1_000_000 // len(part)) + ">"):
        start = time.process_time()
        warc.read_page(page)
        assert time.process_time() - start < 2
