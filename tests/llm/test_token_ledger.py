"""The token ledger against counts made from scratch."""

import os
from datetime import datetime

import pytest

from nestcensus.llm.token_counts import TokenLedger


@pytest.fixture
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.tiktoken"


def test_changes_and_repeated_batches(spark, scratch, ranks):
    changes = lambda *rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, deleted boolean")
    ledger = TokenLedger(spark, scratch, ranks, "bpe")
    ledger.apply(1, changes((1, "a", "en", "one two three", False), (2, "a", None, None, False), (3, "b", "en", "one", None)))
    second = changes((1, "b", "en", "one two", False), (3, "b", "en", None, True), (9, "b", "en", None, True))
    ledger.apply(2, second)
    ledger.apply(2, second)
    assert {(r["source"], r["lang"]): (r["docs"], r["tokens"]) for r in ledger.totals().collect()} == {("a", None): (1, 0), ("b", "en"): (1, 2)}


def test_the_last_of_several_revisions_counts(spark, scratch, ranks):
    revisions = lambda *rows: spark.createDataFrame(
        rows, "doc_id long, source string, lang string, text string, deleted boolean, at timestamp_ntz, tokens string, version string")
    day = lambda n: datetime(2024, 5, n)
    ledger = TokenLedger(spark, scratch, ranks, "bpe")
    ledger.apply(1, revisions((1, "a", "en", "one", False, day(2), "x", "y"), (1, "a", "en", "one two three four five", False, day(1), "x", "y"),
                              (2, "a", "en", None, True, day(1), "x", "y"), (2, "a", "en", "one two", False, day(3), "x", "y")), order="at")
    assert [(r["docs"], r["tokens"]) for r in ledger.totals().collect()] == [(2, 3)]
    ledger.apply(2, revisions((1, "a", "en", "one two", False, day(4), "x", "y"), (1, "a", "en", None, True, day(5), "x", "y")), order="at")
    ledger.apply(3, revisions((7, "a", "en", "one", False, day(6), "x", "y")).where("false"), order="at")
    assert [(r["docs"], r["tokens"]) for r in ledger.totals().collect()] == [(1, 2)]
