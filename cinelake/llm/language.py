"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; each keeps its
highest response in the window, and a softmax over those gives the languages.  A filter's
response to a byte at one of its places is a table entry, so a convolution is a sum of table
rows.  Training (numpy, Adam) uses a bounded sample; every document is then read whole, in
windows, and its windows' logits are averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.toxicity import in_fold
from cinelake.llm.words import utf8
from cinelake.operators.common import materialise
from cinelake.sources.tables import read_table

WIDTHS = (2, 3, 4)
WINDOW = 256
LETTER = re.compile(r"[^\W\d_]")


def windows(text: bytes, length: int = WINDOW) -> np.ndarray:
    """The whole text in rows of ``length`` bytes; the last row is filled with zeros."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    out = np.zeros((max(1, -(-len(data) // length)), length), dtype=np.uint8)
    out.reshape(-1)[: len(data)] = data
    return out


@dataclass
class ByteNetwork:
    """``tables[w]``: response by place, byte and filter; ``bias`` and ``out`` act on pooled responses."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pooled(self, batch: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Highest response of every filter in each window and, if asked, where it was."""
        best, where = [], []
        for table in self.tables:
            width, length = len(table), batch.shape[1] - len(table) + 1
            response = table[0][batch[:, :length]]
            for place in range(1, width):
                response += table[place][batch[:, place : place + length]]
            best.append(response.max(axis=1))
            if places:
                where.append(response.argmax(axis=1))
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), np.concatenate(where, axis=1) if places else None

    def logits(self, batch: np.ndarray) -> np.ndarray:
        return self.pooled(batch)[0] @ self.out + self.out_bias


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def spread_windows(text: bytes, most: int = 4) -> np.ndarray:
    """Up to ``most`` windows, evenly spread over the whole text."""
    own = windows(text)
    return own[np.linspace(0, len(own) - 1, min(most, len(own))).astype(int)]


def train_network(x: np.ndarray, labels: list[str], filters: int = 16, epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 3) -> ByteNetwork:
    """Fit the network on windows and their languages."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(label) for label in labels])
    n = filters * len(WIDTHS)
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.3, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
        np.zeros(n, np.float32),
        rng.normal(0, n**-0.5, (n, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    params = [*net.tables, net.bias, net.out, net.out_bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            hidden, where = net.pooled(x[rows], places=True)
            slope = softmax(hidden @ net.out + net.out_bias)
            slope[np.arange(len(rows)), y[rows]] -= 1
            slope /= len(rows)
            back = (slope @ net.out.T) * (hidden > 0)
            gradients = []
            for k, table in enumerate(net.tables):
                part = slice(k * filters, (k + 1) * filters)
                gradient = np.zeros_like(table)
                for place in range(len(table)):
                    byte = np.take_along_axis(x[rows], where[:, part] + place, axis=1)
                    np.add.at(gradient[place], (byte, np.arange(filters)), back[:, part])
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def sample_labelled(docs: DataFrame, per_language: int, seed: int) -> list:
    """Windows of about ``per_language`` texts of each language value, chosen by a hash of the id.

    The texts are counted first, so that only few texts have to leave their place.  Windows come
    from the whole of a text and are cut where it lies.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [[w.tobytes() for w in spread_windows(utf8(text))] for text in batch["text"]]
            yield pd.DataFrame({"lang": np.repeat(batch["lang"].to_numpy(), [len(w) for w in own]), "window": [w for ws in own for w in ws]})

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = materialise(known.groupBy("lang").count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    chosen = known.select("doc_id", "lang", "text").join(counts, "lang").filter(draw * F.col("count") < per_language)
    return chosen.select("lang", "text").mapInPandas(cut, "lang string, window binary").collect()


def predict_language(docs: DataFrame, net: ByteNetwork | None, rows: int = 512) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, over its whole text.

    Texts that are null or have no letter get ``und`` and the score 0, as does every text if
    there was nothing to learn from.  ``rows`` is the number of windows taken at once.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = np.full(len(batch), "und", dtype=object)
            scores = np.zeros(len(batch))
            total = np.zeros((len(batch), len(net.languages) if net else 1))
            count = np.zeros(len(batch))
            waiting, owner, held = [], [], 0

            def flush() -> None:
                stack, own = np.concatenate(waiting), np.concatenate(owner)
                for at in range(0, len(stack), rows):
                    logits = net.logits(stack[at : at + rows])
                    np.add.at(total, own[at : at + rows], logits)
                    np.add.at(count, own[at : at + rows], 1)
                waiting.clear()
                owner.clear()

            for i, text in enumerate(batch["text"]):
                if net and isinstance(text, str) and LETTER.search(text):
                    waiting.append(windows(utf8(text)))
                    owner.append(np.full(len(waiting[-1]), i))
                    held += len(waiting[-1])
                    if held >= 8 * rows:
                        flush()
                        held = 0
            if waiting:
                flush()
            read = count > 0
            if read.any():
                chance = softmax(total[read] / count[read, None])
                names[read] = np.array(net.languages, dtype=object)[chance.argmax(axis=1)]
                scores[read] = chance.max(axis=1)
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "lang_pred": names, "score": scores})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def train_language(docs: DataFrame, per_language: int = 800, seed: int = 3) -> ByteNetwork | None:
    """Fit a network on a bounded sample of labelled documents; None if there are none."""
    sample = sample_labelled(docs, per_language, seed)
    if not sample:
        return None
    return train_network(np.frombuffer(b"".join(r["window"] for r in sample), np.uint8).reshape(-1, WINDOW), [r["lang"] for r in sample])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents; every fourth fold is held out of the training."""
    docs = read_table(spark, root, "documents")
    net = train_language(docs.filter(~in_fold("doc_id", 4, 2)))
    return predict_language(docs, net).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
