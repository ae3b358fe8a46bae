"""The filter audit against filters applied one after the other to made-up documents."""

import random
import re
from itertools import permutations

from nestcensus.llm import filter_audit

DOCS = "doc_id long, text string, lang string, words string, part int"


def brute_force(rows, good, toxic):
    seen, fails = {}, []
    for doc, text, _ in rows:
        if doc is not None:
            seen[text or ""] = min(doc, seen.get(text or "", doc))
    for doc, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": doc is not None and seen[text] < doc}
        fails.append((lang or "", {f for f, failed in tests.items() if failed}, doc in good, doc in toxic))
    expected = {}
    for part in {f[0] for f in fails}:
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if letter in f[1]]
                failing = [f for f in fails if f[0] == part and letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                expected[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(len(f[1]) == 1 for f in failing),
                    sum(f[2] for f in removed), sum(f[3] for f in removed)]
    for (part, order, step), row in expected.items():
        row.append(sum(r[1] for (p, o, s), r in expected.items() if p == part and o[s - 1] == order[step - 1]) if len(row) == 6 else 0)
    return expected


def test_counts_match_filters_applied_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 3000)
    pick = random.Random(8)
    words = ["the", "The", " ", "é", "a#", "x|y"] + [f"w{i}" for i in range(400)]
    make = lambda: pick.choice([" ", "\t", "\n\n"]).join(pick.choices(words[:pick.choice([2, 4, 400])] , k=pick.choice([1, 199, 200, 201, 300])))
    rows = [(i, make(), pick.choice(["en", "de", None])) for i in range(60)]
    rows += [(i + 60, rows[i][1], "en") for i in range(0, 60, 4)]
    rows += [(200, None, "en"), (201, "", "en"), (202, " \t\n ", None), (203, " lead", "en"), (204, "w1 " * 50_000, "en"),
             (205, "AB" + "c" * 64, "de"), (206, "ABC" + "c" * 97, "de"), (3, rows[3][1], rows[3][2]), (None, rows[3][1], "en")]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 90, 2)] + [(1, 1, False), (1, 0, True), (1, 1, False), (None, 1, True), (2, None, None)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t}
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(4)
    marks = spark.createDataFrame([(i, q, None if t is None else int(t), "n") for i, q, t in labels], "doc_id long, quality int, toxic int, n string")
    found = filter_audit.filter_audit(filter_audit.failed_filters(docs), marks).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found} == brute_force(rows, good - {None}, toxic - {None})


def test_empty_tables(spark, small):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(filter_audit.failed_filters(docs), labels).count() == 0
    one = spark.createDataFrame([(1, "Aa", "en", "x", 1)], DOCS)
    rows = filter_audit.filter_audit(filter_audit.failed_filters(one), labels).collect()
    assert len(rows) == 600 and all(r["good_lost"] == r["toxic_lost"] == 0 for r in rows)
