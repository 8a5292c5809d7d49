"""Pairs of items that occur in the same groups, as a matrix product by blocks.

A row says that an item occurs in a group with a value, such as a film rated by a user.  Items
are dealt into blocks, and a task multiplies two blocks: it meets all rows of its items, so it
finishes its pairs alone.  Only packed rows are shuffled, once for each block; the far more
numerous pairs never are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.common import materialise

PACKED = ("items", "codes", "groups", "sizes", "amounts")


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Rows of one block as a few arrays, sorted by group."""
    rows = rows.sort_values("group", kind="stable")
    codes, items = pd.factorize(rows["item"])
    opens = np.flatnonzero(~rows["group"].duplicated().to_numpy())
    sizes = np.diff(opens, append=len(rows))
    columns = items.to_numpy(), codes, rows["group"].to_numpy()[opens], sizes, rows["amount"].to_numpy()
    return pd.DataFrame({"block": [key[0]], **{name: [values] for name, values in zip(PACKED, columns)}})


class _Block:
    """All rows of a block's items: for each row the place of its item, the place of its group, and its value."""

    def __init__(self, packs: list[dict[str, pa.Array]]) -> None:
        joined = pa.concat_arrays([pack["items"] for pack in packs]).dictionary_encode()
        self.items, places = joined.dictionary, joined.indices.to_numpy()
        before = np.cumsum([0, *(len(pack["items"]) for pack in packs)])
        self.item = np.concatenate([places[start + pack["codes"].to_numpy()] for start, pack in zip(before, packs)])
        self.groups = pa.concat_arrays([pack["groups"] for pack in packs])
        sizes = np.concatenate([pack["sizes"].to_numpy() for pack in packs])
        self.group = np.repeat(np.arange(len(sizes)), sizes)
        self.amount = np.concatenate([pack["amounts"].to_numpy() for pack in packs])
        self.norm = np.sqrt(np.bincount(self.item, self.amount**2, len(self.items)))


def _products(left: _Block, right: _Block, least_common: int, chunk: int = 4_000_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Item of either block, sum of products and number of common rows, for about ``chunk`` products at a time."""
    shared = pa.concat_arrays([left.groups, right.groups]).dictionary_encode()
    code = shared.indices.to_numpy()
    of_left, of_right = code[left.group], code[len(left.groups) + right.group]
    by_group = np.argsort(of_right, kind="stable")
    b, of_b = right.item[by_group].astype(np.int64), right.amount[by_group]
    width = np.bincount(of_right, minlength=len(shared.dictionary))
    first = np.cumsum(width) - width
    by_item = np.argsort(left.item, kind="stable")
    a, of_a, group = left.item[by_item].astype(np.int64), left.amount[by_item], of_left[by_item]
    ends = np.flatnonzero(np.diff(a, append=-1)) + 1
    work = np.cumsum(width[group])[ends - 1]
    start = done = item = 0
    while item < len(ends):
        last = max(int(np.searchsorted(work, done + chunk, side="right")) - 1, item)
        rows = slice(start, ends[last])
        start, done, item = ends[last], work[last], last + 1
        count = width[group[rows]]
        total = int(count.sum())
        if not total:
            continue
        place = np.arange(total) + np.repeat(first[group[rows]] - (np.cumsum(count) - count), count)
        lowest, span = a[rows][0], len(right.items)
        key = np.repeat((a[rows] - lowest) * span, count) + b[place]
        product = np.repeat(of_a[rows], count) * of_b[place]
        found = None
        if (a[rows][-1] - lowest + 1) * span > 4 * total:
            found, key = np.unique(key, return_inverse=True)
        common, sums = np.bincount(key), np.bincount(key, product)
        kept = np.flatnonzero(common >= least_common)
        key = kept if found is None else found[kept]
        yield key // span + lowest, key % span, sums[kept], common[kept]


def paired_items(
    rows: DataFrame, group: str, item: str, amount: str, least_common: int = 1, cosine: bool = False, block_rows: int = 8_000_000, pack_rows: int = 400_000
) -> DataFrame:
    """``(item_a, item_b, common, total)`` for items ``item_a < item_b`` that share groups.

    ``common`` counts the pairs of rows in shared groups, at least ``least_common``; ``total`` sums
    the products of their amounts, with ``cosine`` divided by the lengths of both items' vectors of
    amounts (null if one is zero).  Rows with a null group or item are left out, null amounts are 0.
    A task holds about ``block_rows`` rows of either block.
    """
    amounts = F.coalesce(F.col(amount).cast("double"), F.lit(0.0))
    rows = materialise(rows.select(F.col(group).alias("group"), F.col(item).alias("item"), amounts.alias("amount")).dropna())
    size = rows.count()
    blocks = max(1, min(8, size // 10_000), -(-size // block_rows))
    packs = max(1, -(-size // (blocks * pack_rows)))
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"), "pack": F.pmod(F.xxhash64("group"), F.lit(packs))})
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"block int, items array<{kinds['item']}>, codes array<int>, groups array<{kinds['group']}>, sizes array<int>, amounts array<double>"
    packed = dealt.groupBy("block", "pack").applyInPandas(_pack, schema)
    met = packed.withColumn("met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select(F.least("block", "met").alias("x"), F.greatest("block", "met").alias("y"), "block", *PACKED)
    cells = met.repartitionById(blocks * (blocks + 1) // 2, (F.col("y") * (F.col("y") + 1) / 2 + F.col("x")).cast("int"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: defaultdict(list))
        for batch in batches:
            for x, y, block, *arrays in zip(*(batch.column(name) for name in ("x", "y", "block", *PACKED))):
                held[x.as_py(), y.as_py()][block.as_py()].append({name: array.values for name, array in zip(PACKED, arrays)})
        for (x, y), sides in held.items():
            if x not in sides or y not in sides:
                continue
            left = _Block(sides[x])
            right = left if x == y else _Block(sides[y])
            names = pa.concat_arrays([left.items, right.items])
            order = names.dictionary_encode()
            rank = np.empty(len(order.dictionary), np.int64)
            rank[pc.sort_indices(order.dictionary).to_numpy()] = np.arange(len(rank))
            rank = rank[order.indices.to_numpy()]
            for a, b, total, common in _products(left, right, least_common):
                if cosine:
                    lengths = left.norm[a] * right.norm[b]
                    total = np.divide(total, lengths, out=np.full(len(total), np.nan), where=lengths > 0)
                b = b + len(left.items)
                if x == y:
                    once = rank[a] < rank[b]
                    a, b, total, common = a[once], b[once], total[once], common[once]
                forward = rank[a] < rank[b]
                low, high = np.where(forward, a, b), np.where(forward, b, a)
                columns = [names.take(pa.array(low)), names.take(pa.array(high)), pa.array(common), pa.array(total, from_pandas=True)]
                yield pa.RecordBatch.from_arrays(columns, ["item_a", "item_b", "common", "total"])

    return cells.mapInArrow(multiply, f"item_a {kinds['item']}, item_b {kinds['item']}, common bigint, total double")
