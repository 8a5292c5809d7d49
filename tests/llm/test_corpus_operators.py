"""Text-corpus operators on small rows made here; all texts, secrets and pages are invented."""

import base64
import gzip
import os
import random
import re
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.llm import language, licenses, mixing, near_duplicates, packing, quality, secrets, spot_signatures, toxicity, warc, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part int"
VOCABULARY = "amber birch cedar delta ember fjord grove heath inlet knoll lagoon marsh north ocean pine quarry ridge shore tide vale".split()


def sentence(rng, words):
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Long and short texts, copies, near copies, nulls and columns that operators use inside."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7] + " added", texts[9].replace(" ", "\n"), None, "", "  ", "one", sentence(rng, 5000), "über Ænima 字 🎬"]
    return table(spark, texts)


def table(spark, texts):
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t) if t else 0, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def pairs_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_near_duplicates_match_brute_force(spark, docs):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in pairs_of(docs).items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == group[i]) for i, r in found.items())


def test_near_duplicates_among_texts_with_a_long_common_passage(spark):
    """Any two texts have a similarity of 0.77 by their common passage; every fourth text has a partner at 0.81."""
    common = [f"c{i}" for i in range(350)]
    texts = []
    for i in range(600):
        own = [f"o{i}x{k}" for k in range(53)]
        texts.append(" ".join(common + own))
        if i % 4 == 0:
            texts.append(" ".join(common + own[:12] + [f"p{i}x{k}" for k in range(41)]))
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                group[a] = group[b]
    assert len(set(group)) == 600
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_pipeline_compares_runs_of_five_words(spark):
    """Five changed words of 200 leave a similarity of 0.82 by runs of four words and of 0.77 by runs of five."""
    words = [f"w{i}" for i in range(200)]
    changed = ["x" + w if i % 40 == 20 else w for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(changed), " ".join(words + ["more"])]
    kept = corpus_pipeline.drop_near_duplicates(spark, table(spark, texts), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 1]


def test_near_duplicates_of_an_empty_table_and_of_rows_without_id(spark, docs):
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "a b c d")], "doc_id long, text string")).collect()
    assert sorted((str(r["component_id"]), r["kept"]) for r in rows) == [("1", True), ("None", True), ("None", True)]


def test_mixture_meets_targets_and_repeats_agree(docs):
    shares = mixing.mixture_shares(docs, block_words=16).toPandas()
    again = mixing.mixture_shares(docs.repartition(5), block_words=16).toPandas()
    assert len(shares) == docs.count() and (shares["taken"] <= 3 * shares["size"]).all()
    assert shares.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    per_source = shares.groupby(["source_size", "target"])["taken"].sum()
    for (_, target), taken in per_source.items():
        assert abs(taken - target) <= 0.05 * target + 2
    assert abs(shares.drop_duplicates(["source_size", "target"])["target"].sum() - shares["size"].sum()) < 1e-6


def test_mixed_texts_are_stretches_of_the_originals(docs):
    texts = pairs_of(docs)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        assert r["size"] == "x" and r["n_chars"] == len(r["text"]) and set(r["text"].split()) <= set(texts[r["doc_id"]].split())


def test_mixture_counts_what_the_mixed_texts_hold(spark, docs):
    """Repeated rows, rows without id and a column named as one used inside take part like any others."""
    odd = docs.union(docs.limit(5)).union(docs.limit(5)).union(docs.limit(9).withColumn("doc_id", F.lit(None).cast("long"))).withColumnRenamed("part", "stretches")
    counted = mixing.mixture_shares(odd, block_words=16).groupBy("doc_id").agg(F.sum("taken").alias("taken")).filter("taken > 0")
    held = mixing.mixed_documents(odd, block_words=16).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("taken"))
    assert {r["doc_id"]: r["taken"] for r in held.collect()} == {r["doc_id"]: r["taken"] for r in counted.collect()}
    assert held.filter("doc_id is null").count() == 1


def test_blocks_of_a_very_large_source(spark):
    size = 10**13 + 7
    rows = spark.createDataFrame([(0, 0, 100, size), (0, 5 * 10**12 - 50, 100, size), (0, size - 100, 100, size)], "source_no int, start long, size long, source_size long")
    found = mixing.block_pieces(rows, 64).toPandas()
    assert (found["last"] - found["first"]).groupby(found["start"]).sum().tolist() == [100, 100, 100]
    assert found["block_size"].between(63, 64).all() and found["block_start"].max() + 64 >= size


def test_permutation_is_complete():
    for n in (1, 2, 3, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 9)) == list(range(n))


def test_batches_of_long_texts_are_read_in_small_views():
    texts = ["ab" * 30_000] * 50 + [None, "", "c"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(53)), "text": texts})
    runs = list(words.parts(iter([batch]), "text", size=200_000))
    assert [t for run in runs for t in run["text"].to_pylist()] == texts
    assert max(sum(len(t or "") for t in run["text"].to_pylist()) for run in runs) <= 200_000
    assert {run["text"].buffers()[2].address for run in runs} == {batch["text"].buffers()[2].address}


def test_secrets_in_nested_encodings_map_to_the_text(spark):
    plain = 'token = "abcdefgh1234"'
    wrapped = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = quote(base64.b64encode(wrapped.encode()).decode(), safe="")
    for text in (f"é {wrapped} end", f"é {twice} end", f"é {''.join(f'%{b:02x}' for b in plain.encode())} end"):
        base, added, _, _ = secrets.scan(text)
        assert not base and len(added) == 1 and text[added[0][0] : added[0][2]].startswith(text[2:20])
    assert secrets.written(secrets.scan("AKIA" + "Z" * 12 + " " + "0f" * 16)[0]) == "access:0:16,hex:17:49"
    assert secrets.scan("password: short")[0] == []
    hidden = secrets.redact_secrets(table(spark, [None, "", f"a {plain} b"])).collect()
    assert [r["text"] for r in hidden] == [None, "", 'a [secret]" b']


def test_secrets_in_wrapped_and_in_very_large_encodings():
    """The secrets are made up for the test."""
    rng = random.Random(4)
    plain = sentence(rng, 300) + ' token = "abcdefgh1234" ' + sentence(rng, 300)
    for data in (plain.encode(), gzip.compress(plain.encode())):
        for newline in ("\n", "\r\n"):
            wrapped = base64.encodebytes(data).decode().strip().replace("\n", newline)
            text = f"shown{newline}{wrapped}{newline}end"
            _, added, _, _ = secrets.scan(text)
            assert len(added) == 1 and text[added[0][0] : added[0][2]].startswith(wrapped[:40] if data[:1] == b"\x1f" else wrapped[:1])
    small = base64.b64encode(b"password: abcdefgh1234").decode()
    large = base64.b64encode(gzip.compress(b"ab " * 22_000_000 + b"AKIA" + b"Z" * 12 + b" ab" * 10)).decode()
    text = f"{small} {large}"
    _, added, _, unread = secrets.scan(text)
    assert sorted(added) == [(0, 0, len(small)), (len(small) + 1, 1, len(text))] and unread == 0


def test_archives_round_trip_and_salvage(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://x/ y", "<p>a</p>"), (2, None, "<p>a</p>"), (3, "u", None), (4, "u", "é" * 9000)], "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, path, archive_bytes=200)
    rows = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert rows["urn:page:1"]["record_type"] == "revisit" and rows["urn:page:1"]["refers_to"] == "urn:page:2" and rows["urn:page:1"]["payload_bytes"] == 8
    assert bytes(rows["urn:page:4"]["payload"]).decode() == "é" * 9000 and rows["urn:page:3"]["payload_bytes"] == 0
    record = lambda i: gzip.compress(warc.warc_record(f"urn:page:{i}", "u", b"page %d" % i, warc.sha1_base32(b"page %d" % i), None, "1970-01-01T00:00:00Z"))
    damaged = bytearray(record(2))
    damaged[40] ^= 255
    found = list(warc.salvage(record(1) + bytes(damaged) + record(3) + b"tail"))
    assert [r.get("record_id") for r in found] == ["urn:page:1", None, "urn:page:3", None]
    assert sum(r["bytes"] for r in found) == len(record(1) + damaged + record(3)) + 4


def test_salvage_inside_gzip_members():
    """Archives made up for the test: four records in one member, one of them damaged, and a member cut off or broken."""
    record = lambda i, size=40: warc.warc_record(f"urn:page:{i}", "u", b"%d" % i * size, warc.sha1_base32(b"%d" % i * size), None, "1970-01-01T00:00:00Z")
    second = bytearray(record(2))
    second[-8] ^= 1
    ids = lambda data: [r.get("record_id") for r in warc.salvage(data)]
    assert ids(gzip.compress(record(1) + bytes(second) + record(3) + record(4))) == ["urn:page:1", None, "urn:page:3", "urn:page:4"]
    assert ids(gzip.compress(bytes(second) + record(3))) == [None, "urn:page:3"]
    noise = random.Random(1).randbytes(90_000)
    long = gzip.compress(record(1) + record(2) + warc.warc_record("urn:page:3", "u", noise, warc.sha1_base32(noise), None, "1970-01-01T00:00:00Z"))
    cut, broken = long[:50_000], bytearray(long)
    broken[60_000:60_400] = b"\xff" * 400
    for data in (cut, bytes(broken)):
        found = list(warc.salvage(data + gzip.compress(record(5))))
        assert [r.get("record_id") for r in found] == ["urn:page:1", "urn:page:2", None, "urn:page:5"]
        assert sum(r["bytes"] for r in found) == len(data + gzip.compress(record(5)))


def test_secrets_in_data_that_is_not_clean_text():
    """The secrets are made up for the test."""
    plain = b"\x00\x01 password: abcdefgh1234 \xff\xfe " + b"data " * 40
    for data in (plain, gzip.compress(plain), base64.b64encode(plain)):
        run = base64.b64encode(data).decode()
        _, added, _, _ = secrets.scan(f"see {run} end")
        assert [(s, e) for s, _, e in added] == [(4, 4 + len(run))]
    wrapped = base64.encodebytes(plain).decode().strip()
    assert secrets.scan(f"see\n{wrapped}\nend")[1] == [(4, 0, 4 + len(wrapped))]
    assert secrets.scan("see Donaudampfschifffahrtsgesellschaft/AbCdEfGhIjKlMnOp end")[1] == []


def test_measures_match_brute_force(docs):
    for r in quality.text_measures(docs.select("doc_id", "text")).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = WORD.findall(r["text"] or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(runs) < 500 else None
        lines = [line for line in (r["text"] or "").split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert inside is None or r["n_repeat_words"] == len(inside)


def test_cutoffs_reject_noise_and_spare_good_texts(spark):
    rng = random.Random(2)
    good = [" ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 8))) for _ in range(80)) for _ in range(900)]
    noisy = [" ".join(w + "###" for w in text.split()) for text in good[:60]]
    docs = table(spark, good + noisy)
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(960)], "doc_id long, quality int")
    kept = quality.judge_quality(docs, labels, most_rejected=0.05).select("doc_id", "kept").toPandas().set_index("doc_id")["kept"]
    assert kept[kept.index < 900].mean() > 0.95 and not kept[kept.index >= 900].any()
    assert spark.range(1).select(quality.binomial_tail(F.lit(2).cast("bigint"), F.lit(10), 0.3)).first()[0] == pytest.approx(0.3827827864)


def test_fingerprints_follow_the_text(spark, docs):
    made = docs.select("text", spot_signatures.signatures(F.col("text")).alias("set")).select("*", spot_signatures.fingerprint(F.col("set")).alias("print")).toPandas()
    assert made.dropna().groupby("text")["print"].nunique().max() == 1
    chains = lambda text: spark.createDataFrame([(text,)], "t string").select(F.size(spot_signatures.signatures(F.col("t")))).first()[0]
    assert [chains(t) for t in ("the old mill of the valley was sold", "no anchors here", "", None)] == [3, 1 if "no" in spot_signatures.ANCHORS else 3, 0, 0]


def test_similar_documents_match_brute_force(spark, docs):
    sets = {}
    for r in docs.select("doc_id", spot_signatures.signatures(F.col("text")).alias("set")).orderBy("doc_id").collect():
        sets.setdefault(tuple(r["set"]), r["doc_id"])
    expected = {
        (min(i, j), max(i, j)) for a, i in sets.items() for b, j in sets.items() if i != j and a and b and len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
    }
    assert {(r["a"], r["b"]) for r in spot_signatures.similar_documents(docs).collect()} == expected


def test_document_classes_match_brute_force(spark, docs):
    """Families of texts with changed words, in other case and punctuation, beside the common texts."""
    rng = random.Random(12)
    texts = [t for t in pairs_of(docs).values()]
    for _ in range(12):
        words = [w for _ in range(60) for w in (rng.choice(spot_signatures.MARKERS + ["no"]), rng.choice(VOCABULARY) + rng.choice("abc"), rng.choice(VOCABULARY))]
        for change in range(6):
            own = list(words)
            for _ in range(change * 3):
                own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own) if change % 2 else " ".join(own).upper().replace(" ", " - "))
        texts.append(texts[-1])
    texts += ["the the the old mill", "The old, of mill!", "the mill", "le 12 ٣x"]

    def signed(text):
        words = [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
        found = set()
        for i, word in enumerate(words):
            after = [w for w in words[i + 1 : i + 60] if w not in spot_signatures.MARKERS][:2]
            if word in spot_signatures.MARKERS and len(after) == 2:
                found.add((word, *after))
        return found

    sets = [signed(t) for t in texts]
    linked = [[j for j, b in enumerate(sets) if j != i and a & b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(texts))]
    found = {r["doc_id"]: (r["class"], r["links"]) for r in spot_signatures.document_classes(table(spark, texts)).collect()}
    assert found == {i: (group[i], len(linked[i])) for i in range(len(texts))}
    assert sum(map(len, linked)) > 50


def test_license_notices_with_changed_wording(spark):
    texts = ["x\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.\ny", "The licence of a driver was lost.", None, ""]
    found = licenses.scan_licenses(table(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"], texts[0][r["start"] : r["end"]]) for r in found) == [
        (0, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), (0, "MIT", "Released under the MIT License"),
    ]


def test_related_licenses_are_told_apart(spark):
    general = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
               "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    texts = {
        "Licensed under the MIT License.": "MIT", "Distributed under the BSD 3-Clause License.": "BSD-3-Clause", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        general.format(""): "GPL-3.0-or-later", general.format("Affero "): "AGPL-3.0-or-later", general.format("Lesser "): "LGPL-3.0-or-later",
        general.format("").replace("program", "tool"): "GPL-3.0-or-later", general.format("").replace("version 3", "version 4"): None,
    }
    found = {r["doc_id"]: r["license"] for r in licenses.scan_licenses(table(spark, list(texts))).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def test_packing_places_every_token_once(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    packed = packing.pack(packing.tokenise(docs, path, sequence=64), sequence=64).toPandas()
    for doc_id, text in pairs_of(docs).items():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        own = packed[packed["doc_id"] == doc_id].sort_values("start")
        assert b"".join(own["ids"]) == np.array(ids, "<u4").tobytes()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64


def test_patterns_use_every_length():
    histogram = {64: 5, 40: 7, 23: 9, 10: 30, 1: 100}
    used = {}
    for pattern, count in packing.packing_patterns(histogram, 64):
        assert sum(length * times for length, times in pattern) <= 64
        for length, times in pattern:
            used[length] = used.get(length, 0) + times * count
    assert used == histogram


def test_toxicity_and_language_on_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"xa": "ka no ri shu", "xb": "sch pf ung eit"}
    rows = []
    for i in range(1200):
        lang = "xa" if i % 2 else "xb"
        words = ["".join(rng.choice(syllables[lang].split()) for _ in range(3)) for _ in range(40)]
        toxic = i % 10 < 2
        rows.append((i, " ".join(words + ["grumblewort"] * toxic), lang, int(toxic)))
    rows += [(2000, None, "xa", None), (2001, "123 456", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))).toPandas().set_index("doc_id")
    truth = pd.Series({r[0]: r[3] or 0 for r in rows})
    assert (scored["predicted"] == truth[scored.index]).mean() > 0.99
    assert [w.tobytes()[:1] for w in language.spread_windows(b'a' * 256 + b'b' * 5120 + b'c' * 256, 2)] == [b'a', b'c']
    net = language.train_language(docs.filter("doc_id % 3 != 0"), per_language=200)
    spoken = language.predict_language(docs, net).toPandas().set_index("doc_id")["lang_pred"]
    assert np.mean([spoken[r[0]] == r[2] for r in rows[:1200]]) > 0.98 and spoken[2000] == spoken[2001] == "und"
    assert set(language.predict_language(docs, None).toPandas()["lang_pred"]) == {"und"}
