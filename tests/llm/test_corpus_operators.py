"""Corpus operators against brute-force versions and exact round trips on small made-up tables."""

import hashlib
import math
import random
import re
import textwrap
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nestcensus.llm import (
    decontamination, licenses, mixing, quality_rules, repeated_passages, simhash, url_filter, warc)
from nestcensus.session import FREE_SHUFFLES

DOCS = "doc_id long, text string, lang string, source string, spans string, items string"


@pytest.fixture(scope="module")
def texts():
    """Invented word salad with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = ["the", "of", "and", "to", "in", "is"] + ["".join(pick.choices("abcdeéñ", k=pick.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    shared, base = prose(40), prose(220)
    rows = [prose(pick.randint(60, 200)) for _ in range(25)]
    rows += [f"{prose(50)}\n{shared}\n{prose(30)}" for _ in range(6)] + [base, base, base.replace(" the ", " one ", 1)]
    rows += [None, "", " \t\n", "word", "Two Words", "ab " * 400, "x" * 350, shared * 60, "line one\nline one\n\n#| 5 %"]
    return dict(enumerate(rows, 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "s", "x", "y") for i, t in texts.items()], DOCS).repartition(3)


def empty(docs):
    return docs.where("false")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_passages_match_a_scan_of_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                covered[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        expected[i] = (len(data), bytes(b for b, c in zip(data, covered) if not c), len([x for x in covered.split(b"\0") if x]))
    found = repeated_passages.remove_repeats(docs).withColumn("n", F.size("spans"))
    assert by_id(found, "n_bytes", "kept", "n") == expected
    assert repeated_passages.remove_repeats(empty(docs)).count() == 0


def test_repeated_rows_of_one_document_lose_nothing(spark):
    text = " ".join(map(str, range(200)))
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    for rows in (twice, twice.coalesce(1)):
        assert sorted((r["doc_id"], len(r["kept"])) for r in repeated_passages.remove_repeats(rows).collect()) == [
            (1, len(text)), (1, len(text)), (2, 0)]


def test_search_for_repeats_leaves_no_shuffled_text_on_disk(spark, docs):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before = shuffled()
    repeated_passages.remove_repeats(docs)  # finds the repeats; only the texts are left to be cut
    until = time.time() + 20
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(FREE_SHUFFLES, None) != "true"  # other queries keep the session's setting


def test_pipeline_stages_keep_the_number_of_repeated_rows(spark, medium):
    text = " ".join(map(str, range(200)))
    twice = spark.createDataFrame([(1, text, len(text))] * 2 + [(2, text + " end", len(text) + 4)], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.remove_repeated_passages, corpus_pipeline.mix_sources):
        assert sorted(r["doc_id"] for r in stage(spark, twice.coalesce(1), medium).collect()) == [1, 1, 2]
    # Columns that the stages make themselves may be there or lack.
    other = twice.drop("n_chars").withColumn("rate", F.lit("x")).withColumn("tokens", F.lit(None).cast("int"))
    assert corpus_pipeline.remove_repeated_passages(spark, other, medium).columns == other.columns
    assert corpus_pipeline.mix_sources(spark, other, medium).schema["rate"].dataType.simpleString() == "double"


def test_documents_without_text_stay_without(spark, medium):
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "ab", 2)], "doc_id long, text string, n_chars long")
    assert {tuple(r) for r in corpus_pipeline.remove_repeated_passages(spark, rows, medium).collect()} == {(1, None, 0), (2, "", 0), (3, "ab", 2)}


def test_long_texts_are_cut_without_losing_matches(spark):
    pick = random.Random(1)
    long = "".join(pick.choices("abcdefgh ", k=2_500_000))
    pair = spark.createDataFrame([(1, long), (2, long[700_000:1_900_000])], "doc_id long, text string")
    assert by_id(repeated_passages.remove_repeats(pair).withColumn("left", F.octet_length("kept")), "left") == {1: (2_500_000,), 2: (0,)}


def test_tasks_that_compare_passages_grow_with_the_text(docs, monkeypatch):
    few = repeated_passages.repeated_ranges(docs)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 1 << 6)
    many = repeated_passages.repeated_ranges(docs)
    assert many.rdd.getNumPartitions() > 2 * few.rdd.getNumPartitions()
    assert sum(stop - start for _, start, stop in many.collect()) == sum(stop - start for _, start, stop in few.collect()) > 0


def test_simhash_components_match_all_pairs(docs, texts):
    found = by_id(simhash.near_duplicates(docs), "fingerprint", "component_id")
    assert found.keys() == texts.keys()
    group = {i: i for i in found}
    for _ in found:
        for a in found:
            for b in found:
                if ((found[a][0] ^ found[b][0]) & (2 ** 64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: c for i, (_, c) in found.items()} == group
    assert all(found[i][0] == 0 for i, t in texts.items() if not (t or "").split())
    assert simhash.near_duplicates(empty(docs)).count() == 0


def test_close_fingerprints_miss_no_pair_at_the_limit(spark):
    pick = random.Random(2)
    signed = lambda x: x - 2 ** 64 if x >> 63 else x
    base = [pick.getrandbits(64) for _ in range(60)]
    near = [b ^ sum(1 << k for k in pick.sample(range(64), 4)) for b in base]
    found = simhash.close_fingerprints(spark.createDataFrame([(signed(x),) for x in base + near], "fingerprint long"))
    assert {(r["a"], r["b"]) for r in found.collect()} == {tuple(sorted((signed(a), signed(b)))) for a, b in zip(base, near)}


def test_exploded_fingerprints_are_never_broadcast(spark):
    few = spark.range(100).select(F.col("id").alias("fingerprint"))
    plan = simhash.close_fingerprints(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_decontamination_matches_a_scan(spark, docs, texts):
    phrase = " ".join(texts[5].split()[10:24])
    items = {1: phrase.upper() if phrase.isascii() else phrase, 2: "two WORDS!", 3: None, 4: "", 5: "no such words here", 6: "two words"}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in texts.items():
        words, hit, owners = cut(text), set(), set()
        for item, wanted in items.items():
            wanted = cut(wanted)
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[k:k + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        owners.add(item)
        expected[i] = (len(words), len(hit), sorted(owners))
    found = decontamination.decontaminate(docs, bench).withColumn("items", F.sort_array("items"))
    assert by_id(found, "n_words", "n_hit", "items") == expected
    assert decontamination.decontaminate(docs, bench.where("false")).agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.decontaminate(empty(docs), bench).count() == 0


def test_proximity_matches_allow_an_inserted_word(spark):
    words = [f"term{k}" for k in range(10)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:5] + ["extra"] + words[5:])), (3, "term1 term5")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.decontaminate(rows, bench, slack=1, least_share=0.9)
    assert by_id(found, "items", "near_items") == {1: ([7], []), 2: ([], [7]), 3: ([], [])}


def test_passages_with_one_word_edited_are_found(spark, scratch):
    words = [f"term{k}" for k in range(30)]
    edits = [words]
    for k in range(30):
        edits += [words[:k] + ["other"] + words[k + 1:], words[:k] + words[k + 1:], words[:k] + ["other"] + words[k:]]
    edits = [e[a:a + 10] for e in edits for a in (0, 10, 20)] + [words[:4] + ["x", "y"] + words[6:10]]
    rows = [(i, " ".join(["before", *e, "after"])) for i, e in enumerate(edits)] + [(900, "term1 term5"), (901, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    # The last item's only rare word occurs in no document.
    items = [(1, " ".join(words)), (2, " ".join([*words[:9], "unknown"]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    expected = {}
    for i, text in rows:
        held, found = (text or "").split(), set()
        for item, wanted in items:
            wanted = wanted.split()
            for k in range(len(wanted) - 9):
                for at in range(-1, len(held) + 1):
                    near = sum(w in held[max(at + j - 1, 0):max(at + j + 2, 0)] for j, w in enumerate(wanted[k:k + 10]))
                    found |= {item} if near >= 9 else set()
        exact = {item for item, wanted in items if any(" ".join(wanted.split()[k:k + 10]) in (text or "") for k in range(len(wanted.split()) - 9))}
        expected[i] = (sorted(found - exact), bool(exact))
    found = by_id(decontamination.benchmark_decontamination(spark, scratch), "near_items", "contaminated")
    assert found == expected and sum(near != [] for near, _ in expected.values()) > 20
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.remove_contaminated(spark, docs, scratch).collect()}
    assert kept == {i for i, (near, exact) in expected.items() if not near and not exact}


def test_repeated_rows_of_a_document_are_both_contaminated(spark):
    passage = " ".join(f"term{k}" for k in range(12))
    rows = spark.createDataFrame([(1, "a " + passage)] * 2 + [(2, passage[:-6] + "other")], "doc_id long, text string")
    found = decontamination.decontaminate(rows, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_hit"], r["items"]) for r in found) == [(1, 12, [7]), (1, 12, [7]), (2, 11, [7])]


def test_quality_counts_match_a_scan(docs, texts):
    expected = {}
    for i, text in texts.items():
        words, lines, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [], set()
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        for k, triple in enumerate(triples):
            if triples.count(triple) > 1:
                covered |= {k, k + 1, k + 2}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    assert by_id(quality_rules.judge_quality(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected
    assert quality_rules.judge_quality(empty(docs)).count() == 0


def test_quality_rules_reject_tables_and_shouting(spark, medium):
    labelled = quality_rules.quality_rules(spark, medium).where("NOT base_failed").join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r["quality"]: r["kept"] for r in labelled.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.6


def kneser_ney(trained, order):
    """The probability of a word after others, counted in plain dictionaries."""
    counts = [Counter() for _ in range(order)]
    for words in trained:
        counts[-1].update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k - 1] = Counter(gram[1:] for gram in counts[k])
    cuts, after = [], []
    for level in counts:
        n = [sum(c == k for c in level.values()) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if all(n[1:]) else None
        cuts.append([min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)] if y else [0.5, 0.75, 0.9])
        after.append(defaultdict(list))
        for gram, c in level.items():
            after[-1][gram[:-1]].append(c)

    def p(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        k, known = len(gram) - 1, after[len(gram) - 1].get(gram[:-1])
        if not known:
            return p(gram[1:])
        cut = lambda c: cuts[k][min(c, 3) - 1]
        c = counts[k][gram]
        return ((c - cut(c) if c else 0) + sum(map(cut, known)) * p(gram[1:])) / sum(known)

    return p


def test_mixing_meets_its_targets_and_handles_odd_rows(spark):
    pick = random.Random(3)
    vocabulary = [[f"{d}{k}" for k in range(30)] for d in "abc"]
    rows = [(i, " ".join(pick.choices(vocabulary[i % 3 if i % 7 else 0], k=50))) for i in range(300)] + [(900, None), (901, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 3 if i % 7 else 0) for i in range(150)], "doc_id long, domain int")
    targets = {"a": 0.2, "b": 0.5, "c": 0.3}
    mixed = mixing.mix_to_targets(docs, labels, targets).collect()
    weight = [sum(r["tokens"] * r["posterior"][k] * r["rate"] for r in mixed) for k in range(3)]
    assert [w / sum(weight) for w in weight] == pytest.approx(list(targets.values()), abs=0.01)
    assert len(mixed) == 302 and all(r["rate"] >= 0 for r in mixed) and all(r["rate"] == 1 for r in mixed if r["doc_id"] >= 900)
    assert mixing.mix_to_targets(docs, labels.where("false"), targets).count() == 302
    assert mixing.mix_to_targets(docs.where("false"), labels, targets).count() == 0


def test_archive_returns_every_record(spark, scratch):
    rows = [(1, "http://a.example/ x\n", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>"), (5, "u", "a\r\n\r\nb" * 9)]
    index = warc.write_bundles(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    frames = warc.frames_of(index.select("bundle").distinct(), scratch)
    found = {r["page_id"]: r for r in warc.read_records(frames, scratch).collect()}
    held = {1: 4, 2: 3}
    for page, _, html in rows:
        data = (html or "").encode()
        assert found[page]["payload_bytes"] == len(data) and found[page]["refers_to"] == held.get(page)
        assert found[page]["payload"] == (None if page in held else data)
    assert found[1]["url"] == "http://a.example/%20x%0A"
    one = warc.read_records(index.where("page_id = 5"), scratch).collect()
    assert [(r["page_id"], r["payload"].decode()) for r in one] == [(5, rows[4][2])]


def test_url_rules_and_templates(spark):
    rows = [(i, f"http://Shop.example.org/item/{i}") for i in range(60)] + [(100 + i, f"http://shop.example.org/about/{i}") for i in range(60)]
    rows += [(900, None), (901, "no scheme"), (902, "http://www.Example.com/en/1?q"), (903, "http://example.com/en/"), (904, "http://x.net#/es/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(40)], "page_id long, bad int")
    found = {r["page_id"]: r for r in url_filter.filter_urls(pages, labels).collect()}
    assert len(found) == len(rows)
    assert {found[i]["verdict"] for i in range(60)} == {"block"} and {found[100 + i]["verdict"] for i in range(60)} == {"allow"}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(900, 905)] == [
        ("", "", None), ("", "", None), ("www.example.com", "/en/1", "www.example.com/en/"), ("example.com", "/en/", "example.com/en/"),
        ("x.net", "", None)]
    assert url_filter.filter_urls(pages.where("false"), labels).count() == 0


def test_license_notices(spark):
    rows = [(1, "text\nLicensed under CC BY-NC 4.0."), (2, "This work is licensed under the GNU General Public License, version 2."),
            (3, "released under the MIT license"), (4, "Licensed under the Some Other License, Version 9."), (5, None), (6, "plain"),
            (7, "Note: Licensed under the Apache License, Version 2.0. Enjoy")]
    given = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(licenses.scan_licenses(given), "line", "license")
    assert found == {1: (1, "CC-BY-NC-4.0"), 2: (0, "GPL-2.0"), 3: (0, "MIT"), 4: (0, None), 7: (0, "Apache-2.0")}
    assert licenses.scan_licenses(empty(given)).count() == 0
    twice = given.where("doc_id = 3").withColumns({"license": F.lit("x"), "line": F.lit("y")})
    assert licenses.scan_licenses(twice.union(twice)).count() == 2


def wrapped(template, width=70, mark=""):
    return "\n".join(mark + line for line in textwrap.wrap(licenses.TEMPLATES[template][0], width))


@pytest.mark.parametrize("text, expected", [
    (f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{wrapped('MIT')}", {"MIT"}),
    (wrapped("BSD-2-Clause"), {"BSD-2-Clause"}),
    (wrapped("BSD-3-Clause", 60, " * "), {"BSD-3-Clause"}),
    (wrapped("LGPL-3.0-or-later", 75, "# "), {"LGPL-3.0-or-later"}),
    ("SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
    ("// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)", {"MIT", "GPL-2.0-or-later"}),
    ("Licensed under the GNU General Public License, version 2 or any later version.", {"GPL-2.0-or-later"}),
    ("GPL-3.0+ license", {"GPL-3.0-or-later"}),
    ("GNU General Public License, version 3.1", {None}),
    ("This is not licensed under CC BY 4.0.", {None}),
    ("Released under the MIT License and CC BY 4.0.", {"MIT", "CC-BY-4.0"}),
    ("word " * 30_000 + "Released under the MIT License." + " word" * 30_000, {"MIT"}),
], ids=range(12))
def test_every_license_of_a_text(text, expected):
    finder = licenses.LicenseFinder(licenses.TEMPLATES, 0.2)
    assert {row[1] for block in licenses.license_blocks(text) for row in finder.licenses(*block)} == expected
