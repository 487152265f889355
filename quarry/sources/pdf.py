"""Text extraction from PDF bytes, run on executors over Arrow batches.

The extractor follows the page tree (catalog -> pages -> kids) in order,
inflates Flate streams, and decodes the strings shown by the text operators
``Tj``, ``TJ``, ``'`` and ``"`` with the WinAnsi (cp1252) encoding.  Shown
strings are joined as written: writers that wrap text at a fixed width keep
the spaces inside the strings, so a line move adds nothing by default
(``line_sep``); pages are separated by a newline.  Where white space falls is
therefore approximate, the characters are not.  It covers text streams of simple PDFs; anything it cannot read
raises ``PdfError``.  A different extractor (any ``bytes -> str``) can be
passed to ``extract_texts``.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

PDF_MAGIC = b"%PDF-"
OBJ_RE = re.compile(rb"(\d+)\s+(\d+)\s+obj\b")
REF_RE = re.compile(rb"(\d+)\s+\d+\s+R")
LINE_OPS = {b"T*", b"Td", b"TD", b"Tm", b"'", b'"'}
SHOW_OPS = {b"Tj", b"TJ", b"'", b'"'}


class PdfError(ValueError):
    """The bytes are not a readable PDF."""


def _objects(data: bytes) -> dict[int, tuple[bytes, bytes | None]]:
    """Object number -> (dictionary text, raw stream bytes or None)."""
    objs: dict[int, tuple[bytes, bytes | None]] = {}
    for m in OBJ_RE.finditer(data):
        start = m.end()
        end = data.find(b"endobj", start)
        stream_at = data.find(b"stream", start)
        if stream_at != -1 and (end == -1 or stream_at < end):
            head = data[start:stream_at]
            body_start = stream_at + len(b"stream")
            if data[body_start:body_start + 2] == b"\r\n":
                body_start += 2
            elif data[body_start:body_start + 1] in (b"\n", b"\r"):
                body_start += 1
            length = re.search(rb"/Length\s+(\d+)(\s+\d+\s+R)?", head)
            if length and not length.group(2):
                n = int(length.group(1))
                body = data[body_start:body_start + n]
                if len(body) < n:
                    raise PdfError("truncated stream")
            else:
                stop = data.find(b"endstream", body_start)
                if stop == -1:
                    raise PdfError("unterminated stream")
                body = data[body_start:stop]
            objs[int(m.group(1))] = (head, body)
        else:
            if end == -1:
                raise PdfError("truncated object")
            objs[int(m.group(1))] = (data[start:end], None)
    return objs


def _refs(head: bytes, key: bytes) -> list[int]:
    m = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", head)
    return [int(x) for x in REF_RE.findall(m.group(1))] if m else []


def _page_contents(objs, node: int, seen: set[int]) -> list[int]:
    if node in seen or node not in objs:
        raise PdfError("broken page tree")
    seen.add(node)
    head = objs[node][0]
    if re.search(rb"/Type\s*/Pages\b", head):
        out = []
        for kid in _refs(head, b"Kids"):
            out.extend(_page_contents(objs, kid, seen))
        return out
    return _refs(head, b"Contents")


def _stream_bytes(objs, num: int) -> bytes:
    if num not in objs or objs[num][1] is None:
        raise PdfError("missing content stream")
    head, body = objs[num]
    if b"/FlateDecode" in head:
        try:
            return zlib.decompress(body)
        except zlib.error as exc:
            raise PdfError(f"bad Flate stream: {exc}") from exc
    return body


def _literal(data: bytes, i: int) -> tuple[bytes, int]:
    """Decode a ``( ... )`` string starting after its opening parenthesis."""
    out = bytearray()
    depth = 1
    while i < len(data):
        c = data[i]
        if c == 0x5C:  # backslash escape
            i += 1
            if i >= len(data):
                break
            e = data[i]
            if 0x30 <= e <= 0x37:
                j = i
                while j < len(data) and j < i + 3 and 0x30 <= data[j] <= 0x37:
                    j += 1
                out.append(int(data[i:j], 8) & 0xFF)
                i = j
                continue
            mapped = {ord("n"): 10, ord("r"): 13, ord("t"): 9, ord("b"): 8, ord("f"): 12}.get(e)
            if mapped is not None:
                out.append(mapped)
            elif e in (10, 13):
                if e == 13 and data[i + 1:i + 2] == b"\n":
                    i += 1
            else:
                out.append(e)
            i += 1
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return bytes(out), i + 1
        out.append(c)
        i += 1
    raise PdfError("unterminated string")


#: Bytes that WinAnsi leaves open stand for the control characters of the same number.
OPEN_BYTES = {b: chr(b) for b in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}
WIN_ANSI = "".join(OPEN_BYTES.get(b) or bytes([b]).decode("cp1252") for b in range(256))
#: A move of this many thousandths of the font size between two strings of a line shows as a space.
SPACE_MOVE = -200
NUMBER = re.compile(rb"[+-]?(?:\d+\.?\d*|\.\d+)")


def _decode(raw: bytes) -> str:
    return codecs.charmap_decode(raw, "strict", WIN_ANSI)[0]


def content_text(stream: bytes, line_sep: str = "\n") -> str:
    """Shown text of one content stream; ``line_sep`` is added at each line move."""
    parts: list[str] = []
    pending: list[bytes] = []
    i, n = 0, len(stream)
    while i < n:
        c = stream[i]
        if c == 0x28:
            s, i = _literal(stream, i + 1)
            pending.append(s)
        elif c == 0x3C and stream[i + 1:i + 2] != b"<":
            j = stream.find(b">", i)
            if j == -1:
                raise PdfError("unterminated hex string")
            hexd = re.sub(rb"\s", b"", stream[i + 1:j])
            pending.append(bytes.fromhex((hexd + b"0" * (len(hexd) % 2)).decode("ascii")))
            i = j + 1
        elif c == 0x25:
            j = stream.find(b"\n", i)
            i = n if j == -1 else j + 1
        elif chr(c).isalpha() or c in (0x27, 0x22, 0x2A):
            j = i
            while j < n and (chr(stream[j]).isalnum() or stream[j] in (0x27, 0x22, 0x2A)):
                j += 1
            op = stream[i:j]
            if op in LINE_OPS and op not in (b"'", b'"'):
                parts.append(line_sep)
            if op in SHOW_OPS:
                if op in (b"'", b'"'):
                    parts.append(line_sep)
                parts.append("".join(_decode(s) for s in pending))
            pending = []
            i = j
        elif number := NUMBER.match(stream, i):
            if pending and float(number[0]) <= SPACE_MOVE:
                pending.append(b" ")
            i = number.end()
        else:
            i += 1
    return "".join(parts)


def extract_pdf_text(data: bytes | None, line_sep: str = "\n") -> str:
    """All shown text of a PDF in page order; raises ``PdfError`` when unreadable."""
    if not data:
        raise PdfError("empty file")
    if not data.startswith(PDF_MAGIC):
        raise PdfError("not a PDF (no %PDF- header)")
    objs = _objects(data)
    root = next((num for num, (head, _) in objs.items() if re.search(rb"/Type\s*/Catalog\b", head)), None)
    if root is None:
        raise PdfError("no catalog")
    pages = _refs(objs[root][0], b"Pages")
    if not pages:
        raise PdfError("no page tree")
    texts = [content_text(_stream_bytes(objs, num), line_sep) for num in _page_contents(objs, pages[0], set())]
    return "\n".join(texts)


#: Files whose texts a task holds before it passes them on.
FILES_AT_ONCE = 64


def text_batches(batches: Iterable[pa.RecordBatch], extractor: Callable[[bytes], str], on_error: str) -> Iterator[pa.RecordBatch]:
    """``file_id, path, text, error`` of ``(file_id, path, content)`` batches, a few files at a time."""
    def text_of(fid, content):
        if content is None:
            return None, "missing file"
        try:
            return extractor(content), None
        except Exception as exc:
            if on_error == "fail":
                raise PdfError(f"file {fid}: {exc}") from exc
            return None, f"{type(exc).__name__}: {exc}"

    for whole in batches:
        for lo in range(0, whole.num_rows, FILES_AT_ONCE):
            batch = whole.slice(lo, FILES_AT_ONCE)
            ids, paths = batch.column("file_id"), batch.column("path")
            found = [text_of(fid.as_py(), content.as_py()) for fid, content in zip(ids, batch.column("content"))]
            yield pa.RecordBatch.from_arrays(
                [ids, paths, pa.array([t for t, _ in found], pa.string()), pa.array([e for _, e in found], pa.string())],
                names=["file_id", "path", "text", "error"])


def extract_texts(files: DataFrame, on_error: str = "fail",
                  extractor: Callable[[bytes], str] = extract_pdf_text) -> DataFrame:
    """``file_id, path, doc_id, text, error`` for every ``(file_id, path, content)`` row.

    ``on_error='fail'`` (default) fails the job on the first unreadable file;
    ``on_error='report'`` returns it as a row with null text and an error.
    Null content is a missing file, which is always reported and never fails the job.
    Extraction runs on the executors, a few files at a time, however many share an
    Arrow batch; only the result columns come back to the JVM.
    """
    if on_error not in ("fail", "report"):
        raise ValueError("on_error must be 'fail' or 'report'")
    ship_package(files.sparkSession)
    schema = "file_id bigint, path string, text string, error string"

    def run(batches):
        return text_batches(batches, extractor, on_error)

    out = files.select("file_id", "path", "content").mapInArrow(run, schema)
    return out.select("file_id", "path", F.substring_index("path", "/", -1).alias("doc_id"), "text", "error")
