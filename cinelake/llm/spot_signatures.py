"""Document fingerprints from spot signatures, with Spark functions alone.

Common short words are anchors.  From each anchor on, the next three words that are no anchors
form a chain, and the distinct chains of a text are its signatures: they follow the running
text and skip navigation, lists and other boilerplate, which has few anchors.  Fingerprints are
compared by the Jaccard similarity of their signature sets.  Near duplicates are searched among
sets of similar length only, through the rarest signatures that two similar sets must share.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain as chained

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.expressions import bound_to
from cinelake.operators.common import materialise
from cinelake.operators.components import component_roots
from cinelake.sources.tables import read_table

#: Common words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au aux dans des du elle en est et il la le les par pour que qui sur un une "
    "auf das dem den der des die ein eine ist mit nicht sich sie und von zu "
    "al como con los no para por se su y las es"
).split()
MARK = "\u0001"
CHAIN = 3


def signatures(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of the chains of a text; null and empty texts have none.

    Words are runs of letters and digits in lower case.  A chain at the end of a text may be
    shorter.  In a text without anchors every word starts a chain.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    marked = F.array_join(F.transform(words, lambda w: F.when(w.isin(ANCHORS), MARK).otherwise(w)), " ")
    more = rf"(?:[ {MARK}]+[^ {MARK}]+){{0,{CHAIN - 1}}}"
    chain = rf"{MARK} (?=([^ {MARK}]+{more}))"
    every = rf"(?<![^ ])(?=([^ {MARK}]+{more}))"
    chains = lambda line: F.regexp_extract_all(line, F.when(line.contains(MARK), F.lit(chain)).otherwise(F.lit(every)), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(bound_to(marked, chains), lambda c: F.hash(F.replace(c, F.lit(f"{MARK} "), F.lit(""))))))


#: Markers of the stricter signatures below.
MARKERS = "the is of and der die ist und le la est et el los es y".split()
#: Characters that stand for the markers; no word holds one.
MARKER_CHARS = "\ue000-\uefff"


def marker_signatures(text: Column) -> Column:
    """Hashes of the distinct signatures of a text, each a marker with the next two words that are no markers.

    A marker with fewer than two such words behind it gives none.  Case, punctuation and white
    space do not matter.
    """
    signs = F.create_map(*chained.from_iterable((F.lit(word), F.lit(chr(0xE000 + i))) for i, word in enumerate(MARKERS)))
    words = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{Nd}]+", " "), " ")
    line = F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(signs, F.lower(w)), F.lower(w))), " ")
    word, between = f"[^ {MARKER_CHARS}]+", f"[ {MARKER_CHARS}]+"
    found = F.regexp_extract_all(line, F.lit(f"(?=([{MARKER_CHARS}]{between}{word}{between}{word}))"), F.lit(1))
    plain = lambda c: F.regexp_replace(F.regexp_replace(c, f"(?<=.)[{MARKER_CHARS}]", ""), " +", " ")
    return F.array_sort(F.array_distinct(F.transform(found, lambda c: F.xxhash64(plain(c)))))


def fingerprint(signature: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each, in order."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - common
    return F.when(union == 0, 1.0).otherwise(common / F.greatest(union, F.lit(1)))


def similar_documents(docs: DataFrame, least: float = 0.8, signed: Callable[[Column], Column] = signatures) -> DataFrame:
    """Pairs of different signature sets with a Jaccard similarity of at least ``least``.

    ``signed`` turns a text into its signature set.  ``docs`` has ``doc_id`` and ``text``.  Returns ``a``, ``b`` (the smallest ids of the texts with
    either set) and ``similarity``.  Sets are partitioned by length: with lengths in classes of
    ratio ``1 / least``, similar sets lie in the same or in neighbouring classes, so each set is
    offered to its own and the next class.  Within a class, two similar sets share one of the
    signatures that are rarest in the corpus, as many as ``least`` leaves room for; only sets
    that do are compared.  Texts without words are in no pair.
    """
    sets = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), signed(F.col("text").cast("string")).alias("set"))
    sets = sets.filter("doc_id is not null and size(set) > 0").groupBy("set").agg(F.min("doc_id").alias("id"))
    sets = materialise(sets.withColumn("length", F.size("set")).withColumn("class", F.floor(F.log("length") / F.log(F.lit(1 / least)))))
    spread = sets.select("id", "length", "class", F.explode("set").alias("signature"))
    seen = spread.groupBy("signature").agg(F.count("*").alias("texts")).filter("texts > 1")
    rare = spread.join(seen, "signature").groupBy("id", "length", "class").agg(F.array_sort(F.collect_list(F.struct("texts", "signature"))).alias("shared"))
    single = F.col("length") - F.size("shared")
    room = F.floor((1 - F.lit(least)) * F.col("length") + 1e-9) + 1 - single
    keys = rare.filter(room > 0).select("id", "length", "class", F.explode(F.slice("shared", F.lit(1), room.cast("int"))).alias("key"))
    keys = materialise(keys.select("id", "length", "class", F.col("key.signature").alias("signature")))
    offered = keys.select(F.col("id").alias("b"), F.col("length").alias("length_b"), "signature", F.explode(F.array(F.col("class"), F.col("class") + 1)).alias("class"))
    alike = F.least("length", "length_b") >= least * F.greatest("length", "length_b") - 1e-9
    ordered = (F.col("length_b") < F.col("length")) | (F.col("length_b") == F.col("length")) & (F.col("b") < F.col("id"))
    pairs = keys.join(offered, ["class", "signature"]).filter(alike & ordered).select("id", "b").distinct()
    other = sets.select(F.col("id").alias("b"), F.col("set").alias("set_b"))
    compared = pairs.join(sets.select("id", "set"), "id").join(other, "b").withColumn("similarity", likeness(F.col("set"), F.col("set_b")))
    return compared.filter(F.col("similarity") >= least - 1e-9).select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"), "similarity")


def document_classes(docs: DataFrame, least: float = 0.8, signed: Callable[[Column], Column] = marker_signatures) -> DataFrame:
    """For every document its ``class`` of near copies and its number of ``links``.

    Documents are linked if their signature sets have a similarity of at least ``least``; a
    class is named after the smallest ``doc_id`` that links lead to.  Documents with equal sets
    are compared once and counted.  Null texts and texts without signatures have no links.
    """
    sets = materialise(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), signed(F.col("text").cast("string")).alias("set")))
    alone = sets.filter("size(set) = 0").select("doc_id", F.col("doc_id").alias("class"), F.lit(0).cast("bigint").alias("links"))
    groups = materialise(sets.filter("size(set) > 0").groupBy("set").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    pairs = materialise(similar_documents(docs, least, signed).select("a", "b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(groups.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    roots = component_roots(pairs, "a", "b").select(F.col("node").alias("id"), "root")
    known = groups.join(others, "id", "left").join(roots, "id", "left")
    known = known.select("set", F.coalesce("root", "id").alias("class"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
    return sets.join(known, "set").select("doc_id", "class", "links").unionByName(alone)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes and links of all documents."""
    return document_classes(read_table(spark, root, "documents"))
