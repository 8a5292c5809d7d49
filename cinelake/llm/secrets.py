"""Secrets in texts, also inside nested encodings.

A text is searched as it stands.  Then a worklist unwraps what is encoded in it, in place:
percent escapes, Unicode escapes, and base64 runs of text or of gzip, zlib or Zstandard data,
also if they are wrapped over several lines.
Each unwrapped layer is searched again and unwrapped further until nothing changes; layers
that were seen before are skipped, so cycles end.  Finds in a layer are mapped back to the
characters of the original text that encode them.  Compressed data that unpacks to more than
a layer may hold is read as a series of overlapping layers.  Data that is not clean text, of
whatever size, counts as far as it holds something to find or to unwrap.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.words import parts, with_texts
from cinelake.sources.tables import read_table

Span = tuple[int, int, int]

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
NEXT_LINE = re.compile(r"\r?\n([A-Za-z0-9+/_-]+={0,2})")
#: Bytes that compressed data may unpack to in place; more are read in pieces.
MOST_CHARS = 64_000_000
PIECE = 8_000_000
#: Characters that a piece repeats of the one before, at least.
OVERLAP = 10_000


def find_secrets(text: str) -> list[Span]:
    """Finds of each kind, leftmost first and not overlapping, as (start, number of the kind, end)."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _percent(text: str) -> Iterator[Span]:
    for m in PERCENT.finditer(text) if "%" in text else ():
        try:
            plain = bytes.fromhex(m[0].replace("%", "")).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if 3 * len(plain) == len(m[0]):
            yield from ((m.start() + 3 * i, m.start() + 3 * i + 3, c) for i, c in enumerate(plain))
        else:
            yield m.start(), m.end(), plain


def _unicode(text: str) -> Iterator[Span]:
    for m in UNICODE.finditer(text) if "\\u" in text else ():
        plain = bytes.fromhex(m[0].replace("\\u", "")).decode("utf-16-be", "replace")
        if 6 * len(plain) == len(m[0]):
            yield from ((m.start() + 6 * i, m.start() + 6 * i + 6, c) for i, c in enumerate(plain))
        else:
            yield m.start(), m.end(), plain


def _reader(data: bytes) -> Callable[[int], bytes] | None:
    """A function that unpacks up to so many further bytes; None if the data is not compressed."""
    if data[:4] == b"\x28\xb5\x2f\xfd":
        import zstandard

        return zstandard.ZstdDecompressor().stream_reader(data).read
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and (data[0] * 256 + data[1]) % 31 == 0:
        engine, rest = zlib.decompressobj(47), data

        def read(size: int) -> bytes:
            nonlocal rest
            out = engine.decompress(rest, size)
            rest = engine.unconsumed_tail
            return out

        return read
    return None


def _pieces(data: bytes) -> Iterator[str]:
    """The text of large compressed data in overlapping pieces.

    Pieces are cut at spaces, so that an encoded run lies whole in one of them, unless it
    alone is longer than a layer may be.
    """
    read, decoder, held = _reader(data), codecs.getincrementaldecoder("utf-8")("replace"), ""
    while unpacked := read(PIECE):
        held += decoder.decode(unpacked)
        cut = held.rfind(" ", 0, max(0, len(held) - OVERLAP))
        if cut > len(held) // 2 or len(held) >= MOST_CHARS:
            yield held
            held = held[cut if cut > len(held) // 2 else len(held) - OVERLAP :]
    yield held


def _broken(error: Exception) -> bool:
    """Whether the error says that data is not what it looked like."""
    return isinstance(error, (binascii.Error, zlib.error, OSError, ValueError, EOFError)) or type(error).__name__ == "ZstdError"


def _clean(text: str) -> bool:
    return "\ufffd" not in text and "".join(text.split()).isprintable()


def _telling(text: str) -> bool:
    """Whether a text with other bytes in it holds a secret or a further encoding."""
    return bool(find_secrets(text) or BASE64.search(text) or PERCENT.search(text) or UNICODE.search(text))


def _decoded(run: str) -> str | bytes | None:
    """The text in a base64 run, the compressed data if it is too large to unpack at once, or None.

    Bytes that are not UTF-8 are replaced.
    """
    run = "".join(run.split()).rstrip("=")
    if run[1:].islower() or len(run) % 4 == 1:
        return None
    try:
        data = base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4))
        read = _reader(data)
        out = read(MOST_CHARS + 1) if read else data
        if read and len(out) > MOST_CHARS:
            return data
        return out.decode("utf-8", "replace") or None
    except Exception as error:
        if not _broken(error):
            raise
        return None


def _line_ends(text: str, start: int, end: int) -> tuple[list[int], bool]:
    """Where the lines of a wrapped run end, and whether its first line has the full width.

    All lines but the first and the last have the same width, and no line is wider.
    """
    ends, width, last = [end], end - start, end - start
    while text[ends[-1] - 1] != "=" and (line := NEXT_LINE.match(text, ends[-1])):
        size = len(line[1])
        if len(ends) == 1:
            width = max(width, size)
        elif last != width or size > width:
            break
        ends.append(line.end())
        last = size
    return ends, end - start == width


def _base64(text: str, large: list[tuple[int, int, bytes]]) -> Iterator[Span]:
    """Decoded runs; those too large to unpack at once are added to ``large``."""
    done = single = 0
    for m in BASE64.finditer(text):
        start = m.start()
        if start < done:
            continue
        ends, full = _line_ends(text, start, m.end()) if start >= single else ([m.end()], True)
        options = {end: _decoded(text[start:end]) for end in (ends[-1], ends[-2:][0], ends[0])}
        options = {end: plain for end, plain in options.items() if plain is not None}
        whole = (end for end, plain in options.items() if isinstance(plain, bytes) or _clean(plain))
        end = next(whole, None) or next((end for end, plain in options.items() if _telling(plain)), None)
        if end:
            done, plain = end, options[end]
            if isinstance(plain, bytes):
                large.append((start, end, plain))
            else:
                yield start, end, plain
        else:
            single = max(single, ends[-1] if full else 0)


@dataclass
class Layer:
    """An unwrapped text and where its parts lie in the layer it came from.

    ``at`` holds the starts of the parts here, ``parts`` their start and end there and whether
    they are copied letter by letter.
    """

    text: str
    parent: Layer | None = None
    at: list[int] = field(default_factory=list)
    parts: list[tuple[int, int, bool]] = field(default_factory=list)

    def unwrapped(self, decode: Callable[[str], Iterator[Span]]) -> Layer | None:
        out, at, parts, done, size = [], [], [], 0, 0
        for start, end, plain in decode(self.text):
            for piece, source in ((self.text[done:start], (done, start, True)), (plain, (start, end, False))):
                if piece:
                    at.append(size)
                    parts.append(source)
                    out.append(piece)
                    size += len(piece)
            done = end
        if not parts:
            return None
        if done < len(self.text):
            at.append(size)
            parts.append((done, len(self.text), True))
            out.append(self.text[done:])
        return Layer("".join(out), self, at, parts)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the original text that hold this layer's characters from start to end."""
        layer = self
        while layer.parent:
            i, j = bisect_right(layer.at, start) - 1, bisect_right(layer.at, end - 1) - 1
            (first, _, copied), (last, behind, copied_last) = layer.parts[i], layer.parts[j]
            start, end = (first + start - layer.at[i] if copied else first), (last + end - layer.at[j] if copied_last else behind)
            layer = layer.parent
        return start, end


def _known(text: str) -> str | bytes:
    """What to remember a layer by: itself, or a digest if it is long."""
    return text if len(text) < 1_000_000 else hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()


def _large_layers(layer: Layer, start: int, end: int, data: bytes) -> Iterator[Layer]:
    return (Layer(piece, layer, [0], [(start, end, False)]) for piece in _pieces(data))


def scan(text: str) -> tuple[list[Span], list[Span], int, int]:
    """Finds in the text as it stands, finds in unwrapped layers, layers read and
    large compressed runs that are damaged before their end.

    A find in a layer counts unless it overlaps an earlier find of its kind.
    """
    base = find_secrets(text)
    found, added, unread = list(base), [], 0
    seen, work = {_known(text)}, [iter([Layer(text)])]

    def search(inner: Layer) -> bool:
        if _known(inner.text) in seen:
            return False
        seen.add(_known(inner.text))
        for start, kind, end in find_secrets(inner.text):
            first, last = inner.source(start, end)
            if not any(k == kind and s < last and first < e for s, k, e in found):
                found.append((first, kind, last))
                added.append((first, kind, last))
        return True

    while work:
        try:
            layer = next(work[-1], None)
        except Exception as error:
            if not _broken(error):
                raise
            layer = None
            unread += 1
        if layer is None:
            work.pop()
            continue
        large: list[tuple[int, int, bytes]] = []
        for decode in (_percent, _unicode, partial(_base64, large=large)):
            inner = layer.unwrapped(decode)
            if inner and search(inner):
                work.append(iter([inner]))
        work += [filter(search, _large_layers(layer, *run)) for run in large]
    return base, added, len(seen) - 1, unread


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end by start, then kind, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id``, ``base`` and ``spans`` (finds in the text as it stands, and all finds,
    as kind:start:end in code points), ``n_assign``, ``n_access`` and ``n_hex`` (of the base
    finds), ``layers`` (unwrapped texts read) and ``unread`` (large compressed runs damaged before their end).  Null
    and empty texts have no finds.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                base, added, layers, unread = scan(text) if isinstance(text, str) else ([], [], 0, 0)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                rows.append((doc_id, *counts, written(base), written(base + added), layers, unread))
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base string, spans string, layers int, unread int"
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(find, schema)


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every find replaced by ``mark`` and ``n_chars`` brought up to date.

    Null texts stay null, with a null ``n_chars``; repeated rows are changed alike, and all other
    columns stay as they are.
    """

    def redacted(text: str | None) -> str | None:
        if text is None:
            return None
        base, added, _, _ = scan(text)
        out, done = [], 0
        for start, _, end in sorted(base + added):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts(batches, "text"):
            yield with_texts(rows, [redacted(t) for t in rows["text"].to_pylist()])

    return docs.mapInArrow(rewrite, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents, with a digest of the finds in the texts as they stand."""
    found = scan_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "layers", "unread")
