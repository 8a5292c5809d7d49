"""Near-duplicate documents by bottom-k MinHash sketches from one hash function.

1. Every distinct shingle of a text is hashed once; the ``sketch_size`` smallest values are
   the text's sketch.  Texts with equal shingle sets are copies and go on as one node.
2. Inverted lists: each run of three neighbouring values among the ``listed`` smallest is a
   key, and the texts that hold it form its list.  Two sets with a similarity of 0.8 share
   no run with a probability below 1e-5, and never if both fit in the listed values.
   Passages that many texts quote rarely form a run, because a text's own words fall
   between their values.
3. Hubs: in each list, the text that overlaps most with others over all lists meets every
   member.  A list of n texts so gives n pairs and not n * n.
4. The similarity of a pair's sketches, taken over the smallest values of their union, sorts
   out distant pairs; the full shingle sets confirm the others.
5. Connected components of the confirmed links are the groups.
6. Texts that share a list but ended in different groups are compared exhaustively.  With the
   shingles of each text ordered from rare to frequent, a linked pair must share one among the
   first few of both texts, so texts that have a long passage in common, but too little for a
   link, are not paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.words import PLACES, mix, parts, shingle_sets
from cinelake.operators.common import discard, materialise
from cinelake.operators.components import component_roots
from cinelake.sources.tables import read_table

RUN = 3
#: Leading bits of a shingle's hash by which occurrences are counted.
COUNT_BITS = 20
#: Bits of the table that tells which texts are wanted, as a power of two.
ID_BITS = 24


def _runs(values: np.ndarray, width: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        total = np.full(max(0, len(values) - width + 1), width, dtype=np.uint64)
        for place in range(width):
            total += values[place : place + len(total)] * PLACES[place]
        return mix(total)


def list_keys(sketch: np.ndarray) -> np.ndarray:
    """Keys of the inverted lists that a text with these smallest values belongs to.

    Sets of five and of four shingles can be linked while sharing only two neighbouring
    values, so sets of that size are listed by runs of two as well.
    """
    runs = _runs(sketch, RUN)
    return np.concatenate([runs, _runs(sketch, 2)]) if 4 <= len(sketch) <= 5 else runs


def text_sketches(docs: DataFrame, shingle: int = 4, sketch_size: int = 64, listed: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingle count, set identity, sketch and list keys of every whole text.

    Returns (``id``, ``n_shingles``, ``set_a``, ``set_b``, ``sketch``, ``keys``); ``set_a``
    and ``set_b`` are two 64-bit sums over the whole set.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for rows in parts(batches, "text"):
            sets = shingle_sets(rows["text"].to_pandas(), shingle)
            with np.errstate(over="ignore"):
                yield pa.RecordBatch.from_pydict({
                    "id": rows["id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "set_b": np.array([mix(s ^ PLACES[0]).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                    "sketch": pa.array([s[:sketch_size].view(np.int64) for s in sets], lists),
                    "keys": pa.array([list_keys(s[:listed]).view(np.int64) for s in sets], lists),
                })

    schema = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>, keys array<bigint>"
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(sketch, schema)


def inverted_lists(nodes: DataFrame) -> DataFrame:
    """Members (``key``, ``id``, ``n_shingles``, ``members``) of every list that two or more nodes share."""
    listed = nodes.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    return materialise(listed.join(shared, "key"))


def hub_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of every listed node with the best-connected node of each of its lists."""
    overlap = lists.groupBy("id").agg(F.sum("members").alias("overlap"))
    hubs = lists.join(overlap, "id").groupBy("key").agg(F.max(F.struct("overlap", (-F.col("id")).alias("minus_id"))).alias("best"))
    hub = -F.col("best.minus_id")
    pairs = lists.join(hubs, "key").filter(F.col("id") != hub).select(F.least("id", hub).alias("a"), F.greatest("id", hub).alias("b")).distinct()
    return materialise(pairs)


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` joined with those of ``ids`` by ``id``.

    A bit table of fixed size, with a bit for each hashed id, leaves out most other texts
    before any text is shuffled.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << ID_BITS))
    set_bits = ids.select(F.shiftright(place, 3).alias("byte"), F.pow(F.lit(2), F.pmod(place, F.lit(8))).cast("int").alias("bit"))
    found = set_bits.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (ID_BITS - 3), dtype=np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()

    @F.pandas_udf("boolean")
    def wanted(place: pd.Series) -> pd.Series:
        at = place.to_numpy(dtype=np.int64)
        return pd.Series((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return texts.filter("id is not null").filter(wanted(place)).join(ids, "id")


def split_members(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Nodes (``id``, ``root``) of all lists whose members are in several groups; ``roots`` gives the groups."""
    grouped = lists.select("key", "id").join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = grouped.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least != most")
    return materialise(grouped.join(split.select("key"), "key").select("id", "root").distinct())


def shingle_counts(texts: DataFrame, shingle: int) -> np.ndarray:
    """Number of shingles in the texts by the leading bits of their hash.

    The table has the same size for any input.  It only serves to order shingles: a frequent
    one stands out from the others that share its entry.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for rows in parts(batches, "text"):
            for s in shingle_sets(rows["text"].to_pandas(), shingle):
                np.add.at(total, s >> np.uint64(64 - COUNT_BITS), 1)
        entry = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"entry": entry, "n": total[entry]})

    summed = texts.select("text").mapInArrow(count, "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[summed["entry"].to_numpy()] = summed["n"].to_numpy()
    return counts


def rare_shingles(texts: DataFrame, counts: np.ndarray, percent: int, shingle: int) -> DataFrame:
    """The rarest shingles of each text, of which any linked text must have one.

    Returns (``value``, ``id``, ``root``, ``n``, ``place``): ``n`` is the number of the text's
    shingles and ``place`` how many of them are rarer.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts(batches, "text"):
            sets = shingle_sets(rows["text"].to_pandas(), shingle)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            kept = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
            values = [s[np.lexsort((s, counts[s >> np.uint64(64 - COUNT_BITS)]))[:k]] for s, k in zip(sets, kept)]
            yield pa.RecordBatch.from_pydict({
                "value": np.concatenate(values).view(np.int64),
                "id": np.repeat(rows["id"].to_numpy(), kept),
                "root": np.repeat(rows["root"].to_numpy(), kept),
                "n": np.repeat(sizes, kept),
                "place": np.concatenate([np.arange(k) for k in kept]),
            })

    return texts.mapInArrow(first, "value bigint, id bigint, root bigint, n bigint, place bigint")


def remaining_pairs(members: DataFrame, texts: DataFrame, percent: int, shingle: int, block: int = 2000) -> DataFrame:
    """All pairs (``a`` < ``b``) of members of different groups that can still be linked.

    If sets of m <= n shingles are linked, their first common shingle in any fixed order has
    enough others behind it in both sets.  That leaves about a ninth of the smaller set and a
    fifth of the larger one to look at, at 80 per cent.  Members of a shingle's largest group
    do not meet each other, and the texts of a frequent shingle are dealt out in blocks.
    """
    texts = materialise(texts_of(texts, members))
    rare = materialise(rare_shingles(texts, shingle_counts(texts, shingle), percent, shingle), replaces=texts)
    sizes = rare.groupBy("value", "root").count()
    shared = sizes.groupBy("value").agg(F.count("*").alias("groups"), F.max(F.struct("count", "root"))["root"].alias("main"), F.sum("count").alias("held")).filter("groups > 1")
    held = rare.join(shared, "value").select("value", "id", "root", "n", "place", (F.col("root") != F.col("main")).alias("outside"), F.ceil(F.col("held") / block).alias("blocks"))
    held = materialise(held, replaces=rare)

    small = held.filter((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n"))
    small = small.select("value", "outside", F.pmod(F.xxhash64("id"), "blocks").alias("block"), F.struct("n", "id").alias("s"), F.col("root").alias("root_s"), F.col("place").alias("place_s"))
    meets = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    large = held.withColumn("meets", F.explode(meets)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    large = large.select("value", F.col("meets").alias("outside"), "block", F.struct("n", "id").alias("l"), F.col("root").alias("root_l"), F.col("place").alias("place_l"))

    behind = F.least(F.col("s.n") - F.col("place_s"), F.col("l.n") - F.col("place_l"))
    near = (F.col("s") < F.col("l")) & (F.col("root_s") != F.col("root_l")) & (100 * F.col("s.n") >= percent * F.col("l.n"))
    near = near & ((100 + percent) * behind >= percent * (F.col("s.n") + F.col("l.n")))
    pairs = small.join(large, ["value", "outside", "block"]).filter(near)
    return materialise(pairs.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct(), replaces=held)


def sketch_similarity(left: str, right: str, size: int) -> F.Column:
    """Estimated Jaccard similarity from two sketches, over the smallest values of their union."""
    offset = F.lit(-(2**63))
    unsigned = lambda x: x.bitwiseXOR(offset)
    union = F.slice(F.array_sort(F.transform(F.array_union(left, right), unsigned)), 1, size)
    both = F.transform(F.array_intersect(left, right), unsigned)
    return F.size(F.array_intersect(union, both)) / F.greatest(F.size(union), F.lit(1))


def _confirm(percent: int, shingle: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts(batches, "text_a", "text_b"):
            kept = []
            for a, b in zip(*(shingle_sets(rows[text].to_pandas(), shingle) for text in ("text_a", "text_b"))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield rows.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return confirm


def confirmed_links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, shingle: int, sketch_size: int, slack: float) -> DataFrame:
    """The pairs whose full shingle sets overlap enough; sketches sort out distant ones first."""
    side = lambda s: nodes.select(F.col("id").alias(s), F.col("sketch").alias(f"sketch_{s}"), F.col("n_shingles").alias(f"n_{s}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b")
    near = near.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    near = near.filter(sketch_similarity("sketch_a", "sketch_b", sketch_size) >= percent / 100 - slack)
    likely = materialise(near.select("a", "b").distinct())

    texts = materialise(texts_of(texts, likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    text_of = lambda s: texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
    links = likely.hint("merge").join(text_of("a"), "a").hint("merge").join(text_of("b"), "b").mapInArrow(_confirm(percent, shingle), "a bigint, b bigint")
    links = materialise(links)
    discard(texts, likely)
    return links


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle: int = 4,
    sketch_size: int = 64,
    listed: int = 32,
    slack: float = 0.25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` per cent.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest document id that links lead to, itself included) and ``kept`` (it is that
    document).  ``slack`` is how far below the threshold a sketch's estimate may lie for a
    pair to be confirmed on the full sets; 0.25 is five standard deviations.

    Null and empty texts have no shingles and are linked with nothing.  Rows that share an id
    count as one document and are all returned.  Rows without an id are linked with nothing
    either: their component is null and they are kept.  An empty table gives an empty result.
    """
    sketches = materialise(text_sketches(docs, shingle, sketch_size, listed, id_col, text_col))
    sets = ["set_a", "set_b", "n_shingles"]
    usable = sketches.filter("n_shingles > 0 and id is not null")
    nodes = materialise(usable.groupBy(*sets).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys")))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    confirm = lambda pairs: confirmed_links(pairs, nodes, texts, percent, shingle, sketch_size, slack)
    lists = inverted_lists(nodes)
    links = confirm(hub_pairs(lists))
    members = split_members(lists, component_roots(links, "a", "b"))
    discard(lists)
    links = links.unionByName(confirm(remaining_pairs(members, texts, percent, shingle)))
    roots = component_roots(links, "a", "b")
    groups = nodes.join(roots, nodes["id"] == roots["node"], "left").select(*sets, F.coalesce("root", "id").alias("component"))
    single = sketches.select("id", *sets).filter("n_shingles = 0 or id is null").withColumn("component", F.col("id"))
    linked = usable.select("id", *sets).join(groups, sets).select("id", *sets, "component")
    component = F.col("component")
    return linked.unionByName(single).select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
