"""Packing tokenised documents into fixed-length training sequences.

Whole texts are tokenised in Arrow batches and cut into pieces of at most one sequence.
Shortest-pack-first works on the histogram of piece lengths alone: lengths are placed from
the longest down, each into the emptiest packs that still have room, and what is kept is how
often each packing pattern occurs.  A piece then finds its pattern, sequence and offset by its
rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.words import parts, utf8
from cinelake.operators.common import materialise
from cinelake.sources.tables import read_table


#: Byte-level tokenizers write bytes that are no printable Latin-1 letter as letters from 256 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokens(dict):
    """Token ids of words in UTF-8, as little-endian unsigned 32-bit numbers, found when first asked for.

    For byte-level tokenizers that lower-case text and split it into runs of letters, digits
    and other signs.  As no token crosses white space, the ids of a text are those of its
    words in order.  Latin words, also before punctuation marks, go straight to the merge
    rules; all others take the tokenizer's full path.  It is emptied when it holds ``limit``
    words.
    """

    def __init__(self, definition: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.marks = {"": []}
        self.limit = limit

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(".,!?;:")
        marks, stem = text[len(stem) :], stem.lower()
        if stem.isalpha() and (stem.isascii() or max(stem) < "\u0250"):
            if marks not in self.marks:
                self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
            letters = stem if stem.isascii() else stem.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)
            ids = [t.id for t in self.merge(letters)] + self.marks[marks]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, text: object) -> bytes:
        """The ids of a whole text; a null text has none."""
        if len(self) > self.limit:
            self.clear()
        return b"".join(map(self.__getitem__, utf8(text).split()))


def tokenise(docs: DataFrame, tokenizer_file: str, sequence: int = 4096, end_id: int = 2) -> DataFrame:
    """Token ids of every whole text plus ``end_id``, cut into pieces of at most ``sequence`` ids.

    Returns (``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``): ``start`` ids of the
    document come before the piece, and ``ids`` holds little-endian unsigned 32-bit numbers.
    A null or empty text is the one id ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(definition)
        end, step = struct.pack("<I", end_id), 4 * sequence
        for rows in parts(batches, "text"):
            out = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                ids = tokens.ids(text) + end
                pieces = [ids[at : at + step] for at in range(0, len(ids), step)]
                out += [(doc_id, i * sequence, len(piece) // 4, len(ids) // 4, piece) for i, piece in enumerate(pieces)]
            *numbers, ids = zip(*out)
            yield pa.RecordBatch.from_arrays([*(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def packing_patterns(histogram: dict[int, int], sequence: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Shortest-pack-first: patterns ((length, times), ...) with the number of packs of each.

    The work depends on the number of different lengths, not on the number of pieces.
    """
    packs: dict[int, list] = {sequence: []}
    room = [-sequence]

    def put(space: int, pattern: tuple, count: int) -> None:
        if space not in packs:
            packs[space] = []
            heapq.heappush(room, -space)
        packs[space].append((pattern, count))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while room and not packs[-room[0]]:
                del packs[-heapq.heappop(room)]
            if not room or -room[0] < length:
                fit = sequence // length
                if left >= fit:
                    put(sequence - fit * length, ((length, fit),), left // fit)
                if left % fit:
                    put(sequence - left % fit * length, ((length, left % fit),), 1)
                break
            space = -room[0]
            pattern, count = packs[space].pop()
            used = min(count, left)
            if count > used:
                packs[space].append((pattern, count - used))
            grown = pattern[:-1] + ((length, pattern[-1][1] + 1),) if pattern[-1][0] == length else pattern + ((length, 1),)
            put(space - length, grown, used)
            left -= used
    return [x for of_space in packs.values() for x in of_space]


def _places(patterns: list) -> dict[str, np.ndarray]:
    """For each length and pattern, the first rank it takes and where those pieces go."""
    rows, taken, first = [], {}, 0
    for pattern, count in patterns:
        offset = 0
        for length, times in pattern:
            rows.append((length, taken.get(length, 0), first, times, offset))
            taken[length] = taken.get(length, 0) + count * times
            offset += length * times
        first += count
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "times", "offset"), table.T))


def _ranked(pieces: DataFrame, spread: int) -> DataFrame:
    """Add the rank of each piece among those of its length, from 0.

    A length may hold any share of the pieces, so its pieces are dealt into ``spread`` parts,
    numbered within each part, and shifted by the sizes of the parts before.
    """
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(spread)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = pieces.groupBy("length", "part").count().select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start"))
    return pieces.withColumn("row", within).join(shift, ["length", "part"]).withColumn("rank", F.col("shift") + F.col("row") - 1).drop("part", "row", "shift")


def pack(pieces: DataFrame, sequence: int = 4096, spread: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``sequence``.

    Every piece lies in exactly one sequence, and a sequence's pieces follow each other from
    offset 0 without gaps.  The histogram has at most ``sequence`` rows, which is what goes
    through Spark's driver.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(packing_patterns(histogram, sequence))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = np.int64(1) << 48
        keys = places["length"] * stride + places["rank"]
        for rows in (batch.slice(at, 1000) for batch in batches for at in range(0, len(batch), 1000)):
            length, rank = (rows[name].to_numpy().astype(np.int64) for name in ("length", "rank"))
            at = np.searchsorted(keys, length * stride + rank, side="right") - 1
            pack, turn = np.divmod(rank - places["rank"][at], places["times"][at])
            found = {"sequence_id": places["sequence"][at] + pack, "offset": places["offset"][at] + turn * length}
            yield pa.RecordBatch.from_pydict({**{name: rows[name] for name in rows.schema.names if name != "rank"}, **found})

    ranked = _ranked(pieces, spread)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of all documents lies in sequences of 4096, with a checksum of each piece.

    The tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenise(read_table(spark, root, "documents"), tokenizer_file)
    pieces = materialise(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
