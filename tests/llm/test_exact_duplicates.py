"""Exact duplicates against a dictionary of whole texts, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from nestcensus.llm import exact_duplicates
from nestcensus.llm.exact_duplicates import Trie, exact_duplicates as find
from tests.oracle import compare

COLUMNS = "doc_id long, text string, keep_id string, size int, record string"


def grouped(rows, largest):
    ids = defaultdict(list)
    for doc, text in rows:
        ids[text or ""].append(doc)
    best = {t: (max if largest else min)((d for d in same if d is not None), default=None) for t, same in ids.items()}
    return sorted(((d, best[t or ""], len(ids[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in rows), key=repr)


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("gathered", [1 << 24, 300])
def test_groups_match_a_dictionary_of_texts(spark, monkeypatch, largest, gathered):
    # A small bound makes many records per text, and lets subtrees leave the trie early.
    monkeypatch.setattr(exact_duplicates, "GATHERED", gathered)
    monkeypatch.setattr(exact_duplicates, "HELD", gathered)
    pick = random.Random(3)
    texts = ["", None, " ", "a", "ab", "abc", "é", "è", "x" * 50_000, "x" * 50_001, "same start one", "same start two"]
    rows = [(i, pick.choice(texts)) for i in range(400)] + [(7, "twice"), (7, "twice"), (None, "twice"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows], COLUMNS).repartition(5)
    found = find(docs, largest).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=repr) == grouped(rows, largest)
    stay = [r for r in found if r["kept"]]
    assert len(stay) == len({r["text_sha256"] for r in found}) == len({r["text_sha256"] for r in stay})
    assert all(r["doc_id"] == r["keep_id"] for r in stay)


def test_empty_table(spark):
    assert find(spark.createDataFrame([], COLUMNS)).collect() == []


def test_trie_hands_on_every_text_once(spark):
    texts = sorted({bytes(random.Random(i).choices(b"ab", k=i % 9)) for i in range(200)})
    trie, left = Trie(), []
    for i, text in enumerate(texts):
        trie.place(text).held = text
        if i % 7 == 0:
            left += trie.finished(text)
            assert trie.place(text).held == text
    left += trie.finished()
    assert sorted(left) == texts and trie.size == 0


def test_reference_sql(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small}/documents.parquet')")
    same, message = compare(exact_duplicates.latest_exact_duplicates(spark, small), con, exact_duplicates.LATEST_EXACT_DUPLICATES_SQL)
    assert same, message
