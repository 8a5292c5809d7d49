"""Mixing the sources of a corpus to target weights.

The words of each source form one long run, cut into blocks of a fixed length.  For every
output shard the number of blocks of each source is drawn, so that a source's counts over all
shards are multinomial and add up to its target.  The n-th drawn block of a source is looked
up in a pseudorandom permutation of its block numbers, one permutation per pass over the
source, and the blocks' contents are joined by source and block number.  Every draw depends
only on the seed and its own place, so reruns and retried tasks agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.expressions import free_name
from cinelake.llm.words import mix, parts, with_texts
from cinelake.operators.common import materialise, with_scalars
from cinelake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """Words that the mix takes from each source, as ``source_no``, ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources are ordered by code point, null last, and
    share the total by weight.  No target exceeds ``most_repeats`` times its source's size;
    the excess is shared by weight among the others.  With sources in the order in which they
    reach their bound, the words per unit of weight that are left for a source and those after
    it rise until no source is above its bound any more, then fall: the highest value holds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights)).cast("int") + 1)
    totals = totals.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("weight", weight).withColumn("bound", most_repeats * F.col("source_size"))
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), "source_no")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounded = F.coalesce(F.sum("bound").over(by_bound.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    free = F.sum("weight").over(by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - bounded) / free
    totals = totals.withColumn("level", level)
    unit = totals.agg(F.max("level").alias("unit"))
    share = F.least(F.col("bound").cast("double"), F.col("unit") * F.col("weight"))
    return with_scalars(totals, unit).select("source_no", "source", "source_size", share.alias("target"))


def word_positions(docs: DataFrame, targets: DataFrame, spread: int = 1024) -> DataFrame:
    """Add ``source_no`` and ``start``, the number of words of the source before the row.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``print``, a hash of the text.  A source may
    hold any share of the rows: they are dealt into ``spread`` parts by id and text, summed up
    within each part, and shifted by the sizes of the parts before.
    """
    named = targets.select("source_no", F.col("source").alias("name"), "source_size", "target")
    docs = docs.join(named, docs["source"].eqNullSafe(named["name"])).drop("name")
    docs = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "print"), F.lit(spread)))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = docs.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("source_no", "part").orderBy("doc_id", "print").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    docs = docs.withColumn("upto", F.sum("size").over(within)).join(shift, ["source_no", "part"])
    return docs.withColumn("start", F.col("shift") + F.col("upto") - F.col("size")).drop("part", "shift", "upto")


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Image of each index under a pseudorandom permutation of 0..n-1 (a Feistel network)."""
    half = max(1, -(-int(n - 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 8 + turn) % (1 << 62))) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def shard_counts(total: int, shard: int, shards: int, key: list[int]) -> tuple[int, int]:
    """Blocks of one source in a shard and in all shards before it.

    The total is halved again and again by binomial draws, each seeded by its range of shards;
    together the counts are a multinomial draw over equal shards.
    """
    low, high, before = 0, shards, 0
    while high - low > 1:
        middle = (low + high) // 2
        left = int(np.random.default_rng([*key, low, high]).binomial(total, (middle - low) / (high - low)))
        if shard < middle:
            high, total = middle, left
        else:
            low, before, total = middle, before + left, total - left
    return total, before


def drawn_blocks(spark: SparkSession, targets: DataFrame, block_words: int, shard_blocks: int = 4096, seed: int = 11) -> DataFrame:
    """The blocks of every output shard: ``shard``, ``source_no``, ``block``, ``pass``, ``part``.

    ``part`` is 1 but for a source's last draw, which takes only the share of its block that
    is still due.  One row per source goes through Spark's driver.  Spark takes the result for
    as small as the list of shards, so joins must ask for a merge to keep it from being broadcast.
    """
    sources = []
    for r in targets.filter("source_size > 0").select("source_no", "source_size", "target").collect():
        blocks = -(-r["source_size"] // block_words)
        sources.append((r["source_no"], blocks, r["target"] * blocks / r["source_size"]))
    shards = max(1, -(-int(sum(draws for _, _, draws in sources)) // shard_blocks))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                for source, blocks, due in sources:
                    draws = int(np.ceil(due - 1e-9))
                    count, before = shard_counts(draws, int(shard), shards, [seed, source])
                    turn, place = np.divmod(np.arange(before, before + count), blocks)
                    number = np.empty(count, np.int64)
                    for t in np.unique(turn):
                        number[turn == t] = permuted(place[turn == t], blocks, seed * 1_000_003 + source * 101 + int(t))
                    part = np.minimum(1.0, due - np.arange(before, before + count))
                    yield pd.DataFrame({"shard": shard, "source_no": source, "block": number, "pass": turn, "part": part})

    return spark.range(shards).mapInPandas(draw, "shard bigint, source_no int, block bigint, pass bigint, part double")


def block_pieces(positions: DataFrame, block_words: int) -> DataFrame:
    """The pieces of documents in each block: ``block``, ``block_start``, ``block_size``, ``first``, ``last``.

    A source's blocks have one length, at most ``block_words``, up to rounding.  ``first`` and
    ``last`` count the source's words; ``last`` lies behind the piece.
    """
    # of the blocks, the first ``longer`` hold one word more than the others
    rows = positions.filter("size > 0").withColumn("blocks", F.expr(f"(source_size - 1) div {block_words} + 1"))
    rows = rows.withColumns({"length": F.expr("source_size div blocks"), "longer": F.expr("source_size % blocks")})
    edge = lambda number: F.expr(f"({number}) * length + least({number}, longer)")
    number_of = lambda word: F.expr(f"if({word} < longer * (length + 1), ({word}) div (length + 1), longer + ({word} - longer * (length + 1)) div length)")
    rows = rows.withColumn("block", F.explode(F.sequence(number_of("start"), number_of("start + size - 1"))))
    rows = rows.withColumn("block_start", edge("block")).withColumn("block_size", edge("block + 1") - F.col("block_start"))
    first, last = F.greatest("start", "block_start"), F.least(F.col("start") + F.col("size"), F.col("block_start") + F.col("block_size"))
    return rows.withColumn("first", first).withColumn("last", last).drop("blocks", "length", "longer")


def taken_words() -> F.Column:
    """Words of a piece that lie within the drawn part of its block."""
    end = F.least("last", F.col("block_start") + F.round(F.col("part") * F.col("block_size")).cast("bigint"))
    return F.greatest(F.lit(0), end - F.col("first"))


def mixture_shares(docs: DataFrame, block_words: int = 64, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for every row.  Null
    and empty texts have no words and take part with size 0; a null source is a source of its
    own; rows that repeat an id are separate stretches of their source.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = materialise(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("print")))
    targets = materialise(source_targets(sizes, weights))
    positions = materialise(word_positions(sizes, targets))
    uses = drawn_blocks(docs.sparkSession, targets, block_words).groupBy("source_no", "block", "part").count()
    key = ["doc_id", "size", "source_size", "target", "source_no", "start"]
    pieces = block_pieces(positions, block_words).join(uses.hint("merge"), ["source_no", "block"], "left")
    taken = F.coalesce(F.sum(taken_words() * F.col("count")), F.lit(0)).alias("taken")
    result = ["doc_id", "size", "source_size", "target", "taken"]
    return pieces.groupBy(*key).agg(taken).select(*result).unionByName(positions.filter("size = 0").withColumn("taken", F.lit(0).cast("bigint")).select(*result))


def mixed_documents(docs: DataFrame, block_words: int = 2048, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: what is taken of each document, once per pass over its source.

    Returns the columns of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any
    others) with the taken text, from the first to the last word of each stretch, as it stands.
    Null and blank texts have nothing to take and are left out.  Rows that repeat an id, or
    have none, are documents of their own, and a null source is a source of its own.
    """
    columns = docs.columns
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    key = F.monotonically_increasing_id().alias("key")
    sized = materialise(docs.select(key, "doc_id", "source", words.alias("size"), F.xxhash64("text").alias("print"), row.alias("row")))
    targets = materialise(source_targets(sized, weights))
    positions = materialise(word_positions(sized.select("key", "doc_id", "source", "size", "print"), targets))
    draws = drawn_blocks(docs.sparkSession, targets, block_words)
    pieces = block_pieces(positions, block_words).join(draws.hint("merge"), ["source_no", "block"]).withColumn("taken", taken_words()).filter("taken > 0")
    stretch = F.struct((F.col("first") - F.col("start")).alias("word"), "taken")
    stretches = pieces.groupBy("key", "pass").agg(F.sort_array(F.collect_list(stretch)).alias("stretches")).select("key", "stretches")
    taken_of = free_name("stretches", columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile(WORD)
        for rows in parts(batches, "text"):
            texts = []
            for text, taken in zip(rows["text"].to_pylist(), rows[taken_of].to_pylist()):
                spans = [m.span() for m in word.finditer(text)]
                if sum(p["taken"] for p in taken) == len(spans):
                    texts.append(text)
                    continue
                out, behind = [], None
                for p in taken:
                    first, last = p["word"], p["word"] + p["taken"] - 1
                    if first == behind:
                        out.append(text[spans[first - 1][1] : spans[last][1]])
                    else:
                        out.append("\n" * bool(out) + text[spans[first][0] : spans[last][1]])
                    behind = last + 1
                texts.append("".join(out))
            yield with_texts(rows.select(columns), texts)

    joined = sized.join(stretches, "key").select("row.*", F.col("stretches").alias(taken_of))
    return joined.mapInArrow(cut, docs.schema)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, in blocks of 64 words."""
    return mixture_shares(read_table(spark, root, "documents"))
