"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only some toxic documents are labelled, and the rest of the corpus is a mixture.  The
classifier minimises the non-negative positive-unlabelled risk: the loss of the unlabelled
texts as negatives, less the part that the class prior says is toxic among them, and never
below zero.  It is a logistic model over the distinct words of a text, trained with numpy on
a bounded sample; every document is then scored over its whole text in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.words import parts, slices, word_hashes
from cinelake.operators.common import discard, materialise
from cinelake.sources.tables import read_table

#: Everything in ASCII but letters, digits and the apostrophe separates words.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() or c == 39 else 32 for c in range(256))
SLOTS = 1 << 20


@dataclass
class WordModel:
    """Weights of known words: a slot is the low bits of a word's hash, ``check`` its high bits."""

    bias: float
    weight: np.ndarray
    check: np.ndarray

    def scores(self, texts: pd.Series) -> np.ndarray:
        hashes, counts = word_hashes(texts, SEPARATORS)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.check[slot] == (hashes >> np.uint64(32)).astype(np.uint32)
        row = np.repeat(np.arange(len(counts)), counts)[known]
        pair = np.unique(row * SLOTS + slot[known])
        margin = self.bias + np.bincount(pair // SLOTS, weights=self.weight[pair % SLOTS], minlength=len(counts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_positive_unlabelled(
    words: np.ndarray, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.1, decay: float = 1e-4
) -> WordModel:
    """Train on the places in ``words`` (hashes) of the words of toxic and of unlabelled texts.

    While the negative part of the risk is below zero the step goes against its gradient,
    which keeps the model from learning the unlabelled texts by heart.
    """
    model = WordModel(-30.0, np.zeros(SLOTS), np.zeros(SLOTS, dtype=np.uint32))
    if not positive or not unlabelled:
        return model
    texts = positive + unlabelled
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    column = np.concatenate(texts)
    is_positive = np.arange(len(texts)) < len(positive)
    share = np.where(is_positive, prior / len(positive), 1 / len(unlabelled))

    params = np.zeros(len(words) + 1)
    params[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        margin = params[-1] + np.bincount(row, weights=params[column], minlength=len(texts))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_negative = np.logaddexp(0, margin) * share
        negative_risk = as_negative[~is_positive].sum() - as_negative[is_positive].sum()
        slope = np.where(is_positive, -chance, chance) * share
        if negative_risk >= 0:
            slope += np.where(is_positive, chance - 1, 0) * share
        else:
            slope = -slope
        gradient = np.append(np.bincount(column, weights=slope[row], minlength=len(words)), slope.sum())
        gradient[:-1] += decay * params[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    order = np.argsort(np.abs(params[:-1]), kind="stable")
    slot = (words[order] & np.uint64(SLOTS - 1)).astype(np.int64)
    model.bias = float(params[-1])
    model.weight[slot] = params[:-1][order]
    model.check[slot] = (words[order] >> np.uint64(32)).astype(np.uint32)
    return model


def telling_words(sample: DataFrame, positives: int, others: int, least_texts: int = 5, least_z: float = 4.0, most_words: int = 1 << 14) -> np.ndarray:
    """Sorted hashes of the words whose share among toxic texts differs from that among unlabelled ones.

    A word counts when at least ``least_texts`` texts hold it and the shares lie ``least_z``
    standard errors apart; of more than ``most_words`` such words the model learns those with
    the largest distance.  Texts are counted in Spark, so only the words found are collected.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                sets = [np.frombuffer(w, dtype=np.int64) for w in part["words"]]
                word, at = np.unique(np.concatenate(sets), return_inverse=True)
                sizes = [len(s) for s in sets]
                seen = lambda flag: np.bincount(at, weights=np.repeat(part[flag].to_numpy(dtype=np.float64), sizes), minlength=len(word))
                yield pd.DataFrame({"word": word, "toxic": seen("positive").astype(np.int64), "other": seen("unlabelled").astype(np.int64)})

    seen = sample.mapInPandas(count, "word bigint, toxic bigint, other bigint").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    texts = F.col("toxic") + F.col("other")
    total = positives + others
    spread = F.sqrt(texts / total * (1 - texts / (total + 1)) * (1 / positives + 1 / others))
    z = F.abs(F.col("toxic") / positives - F.col("other") / others) / spread
    chosen = seen.filter(texts >= least_texts).select("word", z.alias("z")).filter(F.col("z") >= least_z).orderBy(F.desc("z"), "word").limit(most_words)
    return np.sort(np.array([r["word"] for r in chosen.collect()], dtype=np.int64).view(np.uint64))


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in slices(batch["text"]):
            rows = batch.iloc[part]
            hashes, counts = word_hashes(rows["text"], SEPARATORS)
            ends = np.cumsum(counts)
            yield rows[["positive", "unlabelled"]].assign(words=[np.unique(hashes[e - n : e]).tobytes() for e, n in zip(ends, counts)])


def _known_words(known: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Replace the hashes of each text by the places of those that ``known`` holds."""

    def places(words: bytes) -> bytes:
        hashes = np.frombuffer(words, dtype=np.uint64)
        place = np.searchsorted(known, hashes)
        found = known[np.minimum(place, len(known) - 1)] == hashes
        return place[found].astype(np.uint16).tobytes()

    return lambda batches: (batch.assign(words=[places(w) for w in batch["words"]]) for batch in batches)


def in_fold(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row lies in a fold, by the CRC-32 of its id as text; never null."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def _sampled(id_col: str, rows: int, of: int, seed: int) -> F.Column:
    """True for about ``rows`` of ``of`` rows, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(1, of)))


def train_toxicity(docs: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 12000, seed: int = 7) -> WordModel:
    """Fit a model on about ``positives`` toxic and ``unlabelled`` other documents of the training folds.

    The class prior is the share of toxic labels among the labelled training rows.
    """
    known = labels.filter(~in_fold("doc_id", 3, 1) & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = known.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not counts["toxic"]:
        return fit_positive_unlabelled(np.empty(0, np.uint64), [], [], 0.5)
    chosen = known.filter((F.col("toxic") == 1) & _sampled("doc_id", positives, counts["toxic"], seed)).select("doc_id").distinct()
    texts = docs.filter(~in_fold("doc_id", 3, 1)).select("doc_id", F.col("text").cast("string").alias("text"))
    prior = min(max(counts["toxic"] / counts["n"], 1e-4), 0.9)
    flagged = texts.join(F.broadcast(chosen.withColumn("positive", F.lit(True))), "doc_id", "left")
    flagged = flagged.select("text", F.coalesce("positive", F.lit(False)).alias("positive"), _sampled("doc_id", unlabelled, texts.count(), seed + 1).alias("unlabelled"))
    sample = materialise(flagged.filter("positive or unlabelled").mapInPandas(_distinct_words, "positive boolean, unlabelled boolean, words binary"))
    sizes = sample.agg(F.count_if("positive").alias("positive"), F.count_if("unlabelled").alias("unlabelled")).first()
    if not sizes["positive"] or not sizes["unlabelled"]:
        return fit_positive_unlabelled(np.empty(0, np.uint64), [], [], prior)
    words = telling_words(sample, sizes["positive"], sizes["unlabelled"])
    if not len(words):
        return fit_positive_unlabelled(words, [], [], prior)
    rows = sample.mapInPandas(_known_words(words), sample.schema).collect()
    discard(sample)
    of = lambda flag: [np.frombuffer(r["words"], dtype=np.uint16) for r in rows if r[flag]]
    return fit_positive_unlabelled(words, of("positive"), of("unlabelled"), prior)


def score_toxicity(docs: DataFrame, model: WordModel, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every document.

    Null and empty texts get the score of a text without known words.  Columns of ``docs``
    other than ``doc_id`` and ``text`` are not read.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.iloc[part]
                chance = model.scores(rows["text"])
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "score": chance, "predicted": (chance >= threshold).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        score, "doc_id bigint, score double, predicted int"
    )


def without_toxic(docs: DataFrame, model: WordModel, threshold: float = 0.7) -> DataFrame:
    """The documents with a score below ``threshold``, with all their columns.

    Null and empty texts hold no known word and stay unless such texts are toxic as a rule;
    repeated rows are judged alike and all stay or all go.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts(batches, "text"):
            yield rows.filter(pa.array(model.scores(rows["text"].to_pandas()) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; every third fold is held out of the training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")
