"""Find secrets in texts, also where they are encoded several times over.

A worklist starts with the text itself. Every run that decodes to text (URL escapes, Unicode
escapes, base64, compressed data in base64) adds a layer, which is scanned and searched for
further runs, until no new layer turns up. Each layer knows where its characters come from, so
a find has its place in the original text.
"""
from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oplake.llm.frames import rows_to_rows

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
BASE64 = re.compile(r"(?:[A-Za-z0-9+/_-]{40,}+[\t ]*+\r?\n[\t ]*+)++[A-Za-z0-9+/_-]++={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}")
LEGIBLE = re.compile(rb"[\t\n\r -~]{12,}")  # as long as the shortest secret with its name
PACKED = ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor))
BROKEN = (OSError, ValueError, EOFError, zlib.error)
BREAKS = "\n\r\t,;()<>{}[]&|!?*#@$"  # no secret and no encoded run goes on beyond these
ROOM = 1 << 20

Span = tuple[int, int, int]


def scan(text: str) -> list[Span]:
    """(start, kind, end) of every secret written plainly in a text."""
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Layer:
    """A decoded text; character i comes from places[0][i] to places[1][i] of the original."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray) -> None:
        self.text, self.places = text, (starts, ends)

    def span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.places[0][start:end].min()), int(self.places[1][start:end].max())

    def replaced(self, pattern: re.Pattern, decode) -> Layer | None:
        """The layer with every match decoded in place; characters of a match share its span."""
        text, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = decode(m)
            if new is None:
                continue
            a, b = self.span(*m.span())
            text += [self.text[at:m.start()], new]
            starts += [self.places[0][at:m.start()], np.full(len(new), a)]
            ends += [self.places[1][at:m.start()], np.full(len(new), b)]
            at = m.end()
        if not text:
            return None
        return Layer("".join([*text, self.text[at:]]), np.concatenate([*starts, self.places[0][at:]]),
                     np.concatenate([*ends, self.places[1][at:]]))


def _url(m: re.Match) -> str | None:
    """The run's text. Of long unpacked data only both ends stand here, next to what surrounds the run."""
    data = _url_bytes(m)
    if text := _readable(data):
        return text
    pieces = unpacked(data)
    first, last = next(pieces, ""), ""
    for last in pieces:
        pass
    return first + last or None


def _url_bytes(m: re.Match) -> bytes:
    return bytes.fromhex(m[0].replace("%", ""))


def _unicode(m: re.Match) -> str | None:
    char = chr(int(m[1] or m[2], 16))
    return None if "\ud800" <= char <= "\udfff" else char


def _readable(data: bytes) -> str | None:
    """Data as text; None for anything else."""
    text = data.decode("utf-8", "replace")
    bad = sum(c == "�" or (c < " " and c not in "\t\n\r") for c in text[:64])
    return text if text and not bad and "�" not in text else None


def _opens(data: bytes, new: Callable) -> bool:
    try:
        new().decompress(data, ROOM)
    except BROKEN:
        return False
    return True


def _members(pieces: Iterator[bytes], new: Callable) -> Iterator[bytes]:
    """Content of all members of a compressed stream, or of those before a broken one."""
    unpack = new()
    for rest in pieces:
        while True:
            try:
                out = unpack.decompress(rest, ROOM)
            except BROKEN:
                return
            if out:
                yield out
            if unpack.eof:
                rest, unpack = unpack.unused_data.lstrip(b"\0"), new()
                if not rest:
                    break
            else:
                rest = getattr(unpack, "unconsumed_tail", b"")
                if not out and not rest:
                    break


def unpacked(data: bytes) -> Iterator[str]:
    """All text in compressed data, also if compressed repeatedly; nothing for other data.

    It comes in pieces, so that a small text that unpacks to a very long one needs little memory. A
    piece ends only where no secret or encoded run can go on.
    """
    pieces, before = (data[at:at + (1 << 16)] for at in range(0, len(data), 1 << 16)), None
    while True:
        first = next(pieces, b"")
        pieces = chain([first], pieces)
        new = next((new for magic, new in PACKED if first.startswith(magic) and _opens(first, new)), None)
        if new is None or first == before:  # some data unpacks to itself
            break
        pieces, before = _members(pieces, new), first
    if before is None:
        return
    decoder, held = codecs.getincrementaldecoder("utf-8")("replace"), []
    for piece in pieces:
        text = decoder.decode(piece)
        end = max(map(text.rfind, BREAKS)) + 1
        if end:
            yield "".join([*held, text[:end]])
            held = []
        held.append(text[end:])
    if last := "".join([*held, decoder.decode(b"", True)]):
        yield last


def base64_runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of runs of base64 letters, with the lines that continue one.

    From the second line on, one that is shorter than the line before ends the run.
    """
    at = 0
    while m := BASE64.search(text, at):
        width = 0
        for n, line in enumerate(re.finditer(r"\S+", m[0])):
            at = m.start() + line.end()
            if len(line[0]) < width:
                break
            width = len(line[0]) if n else 0
        yield m.start(), at


def _base64(run: str) -> bytes:
    return base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "===")


def legible_parts(run: str) -> Iterator[tuple[str, int, int]]:
    """Text within a base64 run that as a whole is none, with the letters of the run that hold it.

    A path or name before the encoded part, or a word after it, belongs to the same run, so the part may
    start at any of four offsets.
    """
    for offset in range(4):
        for m in LEGIBLE.finditer(_base64(run[offset:])):
            yield m[0].decode(), offset + m.start() * 4 // 3, min(len(run), offset - (-m.end() * 4 // 3))


def decoded(layer: Layer) -> Iterator[Layer]:
    """The layers one step below a text."""
    def inside(texts: Iterator[str], start: int, end: int) -> Iterator[Layer]:
        a, b = layer.span(start, end)
        for text in texts:
            yield Layer(text, np.broadcast_to(a, len(text)), np.broadcast_to(b, len(text)))

    if "%" in layer.text:
        if (new := layer.replaced(URL, _url)) is not None:
            yield new
        for m in URL.finditer(layer.text):
            yield from inside(unpacked(_url_bytes(m)), *m.span())
    if "\\" in layer.text and (new := layer.replaced(UNICODE, _unicode)) is not None:
        yield new
    for start, end in base64_runs(layer.text):
        written = layer.text[start:end]
        run = "".join(written.split()).rstrip("=").replace("-", "+").replace("_", "/")
        data = _base64(run)
        text = _readable(data)
        yield from inside(chain([text] if text else [], unpacked(data)), start, end)
        if not text:
            for part, first, last in legible_parts(run):
                places = [i.start() for i in re.finditer(r"\S", written)]
                yield from inside(iter([part]), start + places[first], start + places[last - 1] + 1)


def hidden(text: str, plain: list[Span]) -> list[Span]:
    """Secrets found only in decoded layers, at the place of the encoded run that holds them."""
    place = np.arange(len(text) + 1)
    todo, seen, found = [decoded(Layer(text, place[:-1], place[1:]))], set(), set()
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
            continue
        known = (hashlib.sha256(layer.text.encode("utf-8", "replace")).digest(), *layer.span(0, len(layer.text)))
        if known in seen:
            continue
        seen.add(known)
        for start, kind, end in scan(layer.text):
            a, b = layer.span(start, end)
            if not any(k == kind and s <= a and b <= e for s, k, e in plain):
                found.add((a, kind, b))
        todo.append(decoded(layer))
    return sorted(found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text: assignments of passwords and keys, access key ids, long hex strings.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and null counts as empty.
    Returns one row per input row: ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex`` and
    ``base_sha256`` of what stands plainly in the text, and ``spans``, which adds what was encoded.
    Spans are ``kind:start:end`` in characters, ordered and joined by commas. A find in a decoded layer
    that lies within a plain one of its kind is left out; one that reaches further is added to it.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column(1).to_pylist():
            plain = scan(text or "")
            kinds = [kind for _, kind, _ in plain]
            rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(_written(plain).encode()).hexdigest(),
                         _written(sorted(plain + hidden(text or "", plain)))))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        rows_to_rows(run), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
