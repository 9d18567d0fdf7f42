"""Derivatives of web-archive responses: metadata and plain-text records.

A record is a row with its WARC `headers` (a map) and its `block` (bytes).
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlane.llm.texts import text_slices

_TAG = re.compile(r"<!--|<[/!?]?([a-zA-Z][a-zA-Z0-9]*)[^<>]*>")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
# Elements whose content is no text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "title"}
# Elements that stand inside a line; all others begin a new one.
_INLINE = set("a abbr b bdi bdo cite code em font i img kbd mark q s small span strong sub sup time u var wbr".split())


def derived_records(responses: DataFrame) -> DataFrame:
    """Make the derivatives of response records: `headers` and `block` of each.

    Every response gives a `metadata` record, with the HTTP status and
    headers, title and links of the page, and the digests of the source. If
    its content is text, it also gives a `conversion` record with the plain
    text in UTF-8. Both refer to the source by `WARC-Refers-To`, keep its URI
    and date, and have identifiers that depend on the source's alone, so a
    repeated run makes the same records.

    A response without headers or identifier gives records without references;
    a null or malformed block counts as a response without headers, and an
    empty one has an empty text. Other columns are ignored.
    """
    kind = pa.map_(pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "block"):
            records = [
                record
                for headers, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for record in derive({k: v for k, v in headers or [] if v is not None}, block or b"")
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(h.items()) for h, _ in records], kind), pa.array([b for _, b in records], pa.binary())],
                ["headers", "block"],
            )

    return responses.select("headers", "block").mapInArrow(run, "headers map<string,string>, block binary")


def derive(source: dict[str, str], block: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Metadata and conversion records of one response."""
    status, fields, body = http_parts(block)
    content_type = next((v for k, v in fields if k.lower() == "content-type"), "text/html")
    text, title, links = None, "", []
    if content_type.split("/")[0].strip().lower() == "text" or "xhtml" in content_type.lower():
        content = plain_content(fields, body)
        named = _CHARSET.search(content_type.encode()) or _CHARSET.search(content[:2048])
        text = _decoded(content, named[1].decode() if named else "utf-8")
        if "plain" not in content_type.lower():
            text, title, links = page_text(text)
    about = [
        ("http-status", status),
        *((f"http-header-{k.lower()}", v) for k, v in fields),
        ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)),
        ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(body)),
        ("title", title),
        *(("outlink", link) for link in links),
    ]
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in about if v)
    yield _record(source, "metadata", "application/warc-fields", lines.encode())
    if text is not None:
        yield _record(source, "conversion", "text/plain; charset=utf-8", text.encode())


def serialized(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _record(source: dict[str, str], kind: str, content_type: str, block: bytes) -> tuple[dict[str, str], bytes]:
    origin = source.get("WARC-Record-ID")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{origin or digest(block)} {kind}')}>",
        "WARC-Refers-To": origin,
        "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return {name: value for name, value in headers.items() if value is not None}, block


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status code, header fields and body of an HTTP response."""
    head, split, body = block.partition(b"\r\n\r\n")
    if not block.startswith(b"HTTP/") or not split:
        return "", [], block
    first, *lines = head.decode("latin-1").split("\r\n")
    fields = [(k.strip(), v.strip()) for k, colon, v in (line.partition(":") for line in lines) if colon]
    return (first.split() + ["", ""])[1], fields, body


def plain_content(fields: list[tuple[str, str]], body: bytes) -> bytes:
    """Body without the chunks and the gzip or zlib compression that its header fields name.

    Archives may keep the fields of a body that they stored decoded, so one
    without the named form stays as it is. A body that was cut off gives its
    readable start.
    """
    undo = {"chunked": _unchunked, "gzip": _inflated, "x-gzip": _inflated, "deflate": _inflated}
    for field in ("transfer-encoding", "content-encoding"):
        codings = [c.strip().lower() for k, v in fields if k.lower() == field for c in v.split(",")]
        for coding in reversed(codings):
            body = undo.get(coding, bytes)(body)
    return body


def _unchunked(data: bytes) -> bytes:
    parts, at = [], 0
    while size := _CHUNK.match(data, at):
        at, length = size.end(), int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[at : at + length])
        at += length
        if data[at : at + 2] not in (b"\r\n", b"\r", b""):
            return data
        at += 2
    return b"".join(parts) if parts else data


def _inflated(data: bytes) -> bytes:
    parts, rest = [], data
    while rest:
        stream = zlib.decompressobj(zlib.MAX_WBITS | 32)  # either header
        try:
            parts.append(stream.decompress(rest))
        except zlib.error:
            break
        rest = stream.unused_data
    return b"".join(parts) if parts else data


def page_text(html: str) -> tuple[str, str, list[str]]:
    """Visible text, title and link targets of a page, in one pass over it."""
    parts, title, links, at = [], "", [], 0
    ends: dict[str, int] = {}
    lower = html.lower() if html.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), html)
    while tag := _TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag[1] or "").lower()
        closing = tag[0].startswith("</")
        if tag[0] == "<!--" or name in _HIDDEN and not closing:
            mark = "-->" if tag[0] == "<!--" else f"</{name}"
            if ends.get(mark, 0) >= 0:
                ends[mark] = lower.find(mark, at)
            end = ends[mark] if ends[mark] >= 0 else len(html)
            if name == "title" and not title:
                title = unescape(html[at:end]).strip()
            at = min(len(html), end + len("-->") if tag[0] == "<!--" else end)
        elif name == "a" and not closing and (target := _HREF.search(tag[0])):
            links.append(unescape(next(t for t in target.groups() if t is not None)))
        if name not in _INLINE and tag[0] != "<!--":
            parts.append("\n")
    parts.append(html[at:])
    lines = (" ".join(line.split()) for line in unescape("".join(parts)).split("\n"))
    return "\n".join(filter(None, lines)), title, links


def _decoded(data: bytes, charset: str) -> str:
    try:
        return data.decode(charset, "replace")
    except LookupError:
        return data.decode("utf-8", "replace")
