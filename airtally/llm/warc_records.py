"""Serialisation and parsing of WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import hashlib
import re
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
DOUBLE_CRLF = b"\r\n\r\n"
PLACEHOLDER_URL = "about:blank"


def payload_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def serialise_record(record: dict, date: str) -> bytes:
    """Serialise a record as a response, or as a revisit (HTTP headers only) if `refers_to` is set."""
    is_revisit = record["refers_to"] is not None
    payload = b"" if is_revisit else record["payload"]
    block = HTTP_HEADER_TEMPLATE % record["payload_bytes"] + DOUBLE_CRLF + payload
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        record["url"] or PLACEHOLDER_URL,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(record['sha1'])}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record['refers_to']}>",
        }
    if record["page_id"] is not None:
        headers["Page-ID"] = record["page_id"]
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([warc_header.encode(), DOUBLE_CRLF, block, DOUBLE_CRLF])


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """Return the record at `start` and the next record's offset. Raises `ValueError` if corrupt."""
    header_end = data.index(DOUBLE_CRLF, start)
    version, *lines = data[start:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"No WARC record begins at offset {start}")
    headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(DOUBLE_CRLF)
    block_end = block_start + int(headers["Content-Length"])
    http_header, _, payload = data[block_start:block_end].partition(DOUBLE_CRLF)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and payload_digest(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    record = {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
        "refers_to": headers["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": None if is_revisit else payload,
    }
    return record, block_end + len(DOUBLE_CRLF)
