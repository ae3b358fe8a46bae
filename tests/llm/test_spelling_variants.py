"""Spelling variants against all pairs of a small made-up vocabulary."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from nestcensus.llm import spelling_variants as sv

DOCS = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def brute_force(texts):
    lower = str.maketrans(sv.UPPER, sv.LOWER)
    counts = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * counts[w] else None for w in counts}
    expected = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return expected


def test_links_forms_and_roots_match_all_pairs(spark):
    pick = random.Random(2)
    letters = "abeéÉß×ÿ"
    words = ["".join(pick.choices(letters, k=pick.randint(6, 11))) for _ in range(40)]
    texts = []
    for word in words:
        text = [word] * pick.choice([2, 30, 300])
        for _ in range(6):
            at = pick.randrange(len(word))
            other = pick.choice([word[:at] + word[at + 1:], word[:at] + pick.choice(letters) + word[at:], word[:at] + "b" + word[at + 1:]])
            text += [other] * pick.choice([1, 2, 3, 25])
            word = pick.choice([word, other])
        texts.append(pick.choice([" ", "\n", "1", "’"]).join(text))
    texts.append("chainabcd " * 200 + "chainabce " * 20 + "chainabfe " * 2)
    texts += [None, "", "short", "UPPERCASE uppercase uppercasE", "y" * 3000 + " " + "y" * 3000, "y" * 3001 + "." + "y" * 3001, texts[0]]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in sv.spelling_variants(docs).collect()}
    expected = brute_force(texts)
    assert found == expected
    assert found["chainabfe"][:2] == ("chainabce", "chainabcd")


def test_neighbourhoods_hold_every_form_one_edit_away():
    words = ["abcdefg", "abcdefgh", "aécdefg", "bcdefg", "abcdxfg", "zz", "a"]
    owners, keys = sv.neighbourhood(pa.array(words))
    whole = sv._hashes(*sv._letters(pa.array(words)))[3].view(np.int64)
    for i, a in enumerate(words):
        reached = set(keys[owners == i].tolist())
        assert len(reached) == np.count_nonzero(owners == i)
        assert all(whole[j] in reached for j, b in enumerate(words) if a == b or one_edit(a, b))


def test_empty_table(spark):
    assert sv.spelling_variants(spark.createDataFrame([], DOCS)).collect() == []
