"""Licence notices in texts, found by conditional compression.

A block of text that quotes a notice shrinks much more when the notice is given to Zstandard
as a raw dictionary.  Blocks around tell-tale words are compressed with and without each
known notice; the notices with the largest reductions are then compared word by word, and the
first whose wording agrees is reported with the exact differences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.license_notices import NOTICES, TELLING
from cinelake.sources.tables import read_table

HINT = re.compile(r"licen[cs]e|copyright|redistribut|permission|public domain|creative commons", re.IGNORECASE)
HINTS = ("licen", "copyright", "redistribut", "permission", "public domain", "creative commons")
UNIT = re.compile(r"[^\n]{1,400}(?:(?<=[.;:])(?=\s)|\b|$)|[^\n]{1,400}")
WORD = re.compile(r"[^\W_]+")


def candidate_blocks(text: str, reach: int = 2) -> Iterator[tuple[int, int]]:
    """Stretches of lines with a licence word, at most ``reach`` lines apart.

    Lines of over 400 characters are taken in parts, so a notice inside a long paragraph
    makes a short block too.
    """
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return
    block, since = None, 0
    for unit in UNIT.finditer(text):
        if HINT.search(unit[0]):
            block, since = (block[0] if block else unit.start(), unit.end()), 0
        elif block:
            since += 1
            if since > reach:
                yield block
                block = None
    if block:
        yield block


def wording(notice: list[str], block: list[str]) -> tuple[list[str], list[str], int, int]:
    """Words of the notice that the block lacks, words added inside it, and its first and last word."""
    same = [m for m in SequenceMatcher(None, notice, block, autojunk=False).get_matching_blocks() if m.size]
    missing, added, a, b = [], [], 0, same[0].b if same else 0
    for m in same:
        missing += notice[a : m.a]
        added += block[b : m.b]
        a, b = m.a + m.size, m.b + m.size
    return missing + notice[a:], added, same[0].b if same else 0, b


class NoticeFinder:
    """Compressors primed with each notice."""

    def __init__(self, notices: list[tuple[str, str]], least_reduction: float, most_changed: float, confirm: int):
        import zstandard as zstd

        self.notices = [(name, [w.lower() for w in WORD.findall(text)]) for name, text in notices]
        options = {"level": 3, "write_content_size": False, "write_dict_id": False}
        dictionary = lambda words: zstd.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstd.DICT_TYPE_RAWCONTENT)
        self.plain = zstd.ZstdCompressor(**options)
        self.primed = [zstd.ZstdCompressor(dict_data=dictionary(words), **options) for _, words in self.notices]
        self.least_reduction, self.most_changed, self.confirm = least_reduction, most_changed, confirm

    def find(self, text: str) -> Iterator[tuple]:
        """Notices of a text; what lies before and after one in its block is searched again."""
        blocks = list(candidate_blocks(text))
        while blocks:
            start, end = blocks.pop()
            spans = [(m.start() + start, m.end() + start) for m in WORD.finditer(text[start:end])]
            words = [text[a:b].lower() for a, b in spans]
            data = " ".join(words).encode("utf-8", "surrogatepass")
            alone = len(self.plain.compress(data))
            sizes = sorted((len(c.compress(data)), i) for i, c in enumerate(self.primed))
            fitting = []
            for size, i in sizes[: self.confirm]:
                name, notice = self.notices[i]
                if alone - size < self.least_reduction * min(alone, len(" ".join(notice))):
                    continue
                missing, added, first, last = wording(notice, words)
                if len(missing) + len(added) <= self.most_changed * len(notice) and TELLING.isdisjoint(missing + added):
                    fitting.append((len(missing) + len(added) - len(notice), name, spans[first][0], spans[last - 1][1], alone, size, " ".join(missing), " ".join(added)))
            if fitting:
                found = min(fitting)[1:]
                yield found
                blocks += [(a, b) for a, b in ((start, found[1]), (found[2], end)) if HINT.search(text, a, b)]


def scan_licenses(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least_reduction: float = 0.2, most_changed: float = 0.1, confirm: int = 5
) -> DataFrame:
    """One row per licence notice in the whole texts of ``docs``.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (code points), ``block_bytes`` and
    ``given_notice_bytes`` (compressed sizes without and with the notice), and the words that are
    ``missing`` from or ``added`` to the notice's wording.  The ``confirm`` notices that shrink a
    block most are compared; at most the share ``most_changed`` of a notice's words may differ, and
    none that tells one licence from another.
    Null and empty texts have no notices.
    """
    schema = "doc_id bigint, license string, start bigint, end bigint, block_bytes bigint, given_notice_bytes bigint, missing string, added string"
    names = [c.split()[0] for c in schema.split(", ")]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices, least_reduction, most_changed, confirm)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"].array, batch["text"]) if isinstance(text, str) for hit in finder.find(text)]
            yield pd.DataFrame(rows, columns=names, dtype=object)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(find, schema)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
