"""Deriving metadata and plain-text records from archived web responses.

Each WARC response record gives a ``metadata`` record (title, language, links,
HTTP headers) and, if it is a page or plain text, a ``conversion`` record with
its text.  Both refer to the response's id and keep its WARC headers and
payload digest.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Headers of the response that tell about its own record, not about its source.
OWN_HEADERS = {"WARC-Type", "WARC-Record-ID", "WARC-Block-Digest", "WARC-Payload-Digest", "Content-Type", "Content-Length"}
#: Bytes of a decompressed page that are read at most; derivatives of longer ones are marked as truncated.
MAX_PAGE_BYTES = 1 << 28
PAGE_TYPES = {"text/html", "application/xhtml+xml"}
#: Elements whose content is not text of the page, and those that begin a line.
INVISIBLE = {"script", "style", "noscript", "template", "title"}
BREAKS = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "nav",
          "header", "footer", "blockquote"}
TAG = re.compile(r"<(?:(!--)|(?:(/?)([a-zA-Z][^\s/>]*)|[/!?])[^>]*>)")
ENDS = {name: re.compile(rf"(?i)</{name}\b[^>]*>?") for name in INVISIBLE} | {"!--": re.compile("-->")}
LANGUAGE = re.compile(r"""(?i)\blang=["']?([\w-]+)""")
LINK = re.compile(r"""(?i)\bhref=["']?([^"'\s>]+)""")
CHARSET = re.compile(r"(?i)charset=[\"']?([\w-]+)")

SCHEMA = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                    ("target_uri", pa.string()), ("payload_digest", pa.string()), ("record", pa.binary())])


def digest_of(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _standard(name: str) -> str:
    """A header's name in its usual spelling: names ignore case."""
    return "-".join(p.upper() if p.lower() in ("warc", "id", "uri", "ip") else p.capitalize() for p in name.strip().split("-"))


def parse_headers(lines: list[str]) -> dict[str, str]:
    return {_standard(name): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a WARC record; the block has the length the headers state."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = parse_headers(head.decode("utf-8", "replace").split("\r\n")[1:])
    length = headers.get("Content-Length", "")
    return headers, rest[:int(length)] if length.isdecimal() else rest


def _unchunked(body: bytes) -> bytes:
    """The body without chunk lengths; as it is if it has none, since some crawlers remove them."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = body[at:end].partition(b";")[0].strip()
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            break
        if int(size, 16) == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + int(size, 16)])
        at = end + 4 + int(size, 16)
    return b"".join(parts) if parts and at >= len(body) else body


def decoded_body(http: dict[str, str], payload: bytes) -> tuple[bytes | None, bool]:
    """The body as the server meant it, and whether it was cut; None if it cannot be decoded."""
    body = _unchunked(payload) if "chunked" in http.get("Transfer-Encoding", "").lower() else payload
    for coding in reversed([c.strip().lower() for c in http.get("Content-Encoding", "").split(",") if c.strip()]):
        if coding not in ("gzip", "x-gzip", "deflate", "identity"):
            return None, False
        if coding == "identity" or (coding.endswith("gzip") and not body.startswith(b"\x1f\x8b")):
            continue  # stored decompressed
        for window in (47, -15):  # with gzip or zlib header, or bare
            try:
                inflate = zlib.decompressobj(window)
                body = inflate.decompress(body, MAX_PAGE_BYTES)
                break
            except zlib.error:
                continue
        else:
            return None, False
        if inflate.unconsumed_tail:
            return body, True
    return body, False


def read_page(html: str) -> tuple[str, dict]:
    """The visible text of a page, one line per block, without empty lines; and its title, language and links.

    Reads the page once, however broken its markup is.  An element that is
    never closed hides nothing.
    """
    text, about, endless = [], {"title": None, "language": None, "links": []}, set()
    at, last = 0, html.rfind(">") + 1  # no tag is complete after that
    while tag := TAG.search(html, at, last):
        text.append(html[at:tag.start()])
        at = tag.end()
        name = tag[1] or (tag[3] or "").lower()
        if name in ENDS and not tag[2] and name not in endless:
            if end := ENDS[name].search(html, at):
                if name == "title" and about["title"] is None:
                    about["title"] = " ".join(unescape(html[at:end.start()]).split())
                text.append(" ")
                at = end.end()
                continue
            endless.add(name)
        if name in BREAKS:
            text.append("\n")
        elif name == "a" and (link := LINK.search(tag[0])):
            about["links"].append(unescape(link[1]))
        elif name == "html" and (language := LANGUAGE.search(tag[0])):
            about["language"] = about["language"] or language[1].lower()
    return _lines(unescape("".join([*text, html[at:]]))), about


def _lines(text: str) -> str:
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def write_record(kind: str, response: dict[str, str], payload_digest: str, content_type: str, block: bytes) -> dict:
    """A record of ``kind`` derived from a response; equal input gives an equal record id."""
    source = response.get("WARC-Record-ID", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {payload_digest}')}>"
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source,
               **{name: value for name, value in response.items() if name not in OWN_HEADERS},
               "WARC-Source-Payload-Digest": payload_digest, "WARC-Block-Digest": digest_of(block),
               "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return {"record_type": kind, "record_id": record_id, "refers_to": source or None,
            "target_uri": response.get("WARC-Target-URI"), "payload_digest": payload_digest,
            "record": head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def derive(record: bytes | None) -> list[dict]:
    """The derivatives of a response; nothing for other records.

    Bodies that are neither a page nor plain text, or that cannot be decoded,
    give a metadata record alone.  Without a content type, a body that begins
    like markup counts as a page.
    """
    headers, block = parse_record(record or b"")
    if headers.get("WARC-Type", "").lower() != "response":
        return []
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    http = parse_headers(lines[1:])
    body, cut = decoded_body(http, payload)
    if cut:
        headers["WARC-Truncated"] = "length"
    kind = http.get("Content-Type", "text/html" if (body or b"").lstrip()[:1] == b"<" else "").partition(";")[0].strip().lower()
    text, about = None, {}
    if body is not None and (kind in PAGE_TYPES or kind == "text/plain"):
        charset = CHARSET.search(http.get("Content-Type", ""))
        try:
            content = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            content = body.decode("utf-8", "replace")
        text, about = read_page(content) if kind in PAGE_TYPES else (_lines(content), {})
    digest = headers.get("WARC-Payload-Digest") or digest_of(payload)
    about = json.dumps({**about, "http-headers": lines}, ensure_ascii=False).encode("utf-8", "replace")
    found = [write_record("metadata", headers, digest, "application/json", about)]
    if text is not None:
        found.append(write_record("conversion", headers, digest, "text/plain; charset=utf-8", text.encode("utf-8", "replace")))
    return found


def derive_records(responses: DataFrame, key: str = "page_id") -> DataFrame:
    """Derivatives of every WARC response in ``responses`` (``key``, record as bytes).

    Returns ``key``, record_type, record_id, refers_to, target_uri,
    payload_digest and record (the whole new record as bytes): two rows per
    page, one for a response of another kind.  Null records and records of other types give none; repeated
    rows give repeated records with the same ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [derive(record) for record in part.column(1).to_pylist()]
                rows = pa.RecordBatch.from_pylist([row for rows in found for row in rows], SCHEMA)
                keys = part.column(0).take(pa.array([k for k, rows in enumerate(found) for _ in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, *rows.columns], names=[key, *SCHEMA.names])

    kind = responses.schema[key].dataType.simpleString()
    return responses.select(key, "record").mapInArrow(
        run, f"{key} {kind}, " + ", ".join(f"{n} {'binary' if n == 'record' else 'string'}" for n in SCHEMA.names))
