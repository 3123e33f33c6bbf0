"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from sensor_analytics.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                   for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    result = {}
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, words[word], len(near[word]), words.get(forms[word]))
    return result


def test_groups_equal_a_comparison_of_all_pairs(spark):
    # Invented words from few letters, so that many lie one edit apart, with
    # equal neighbouring letters, accents and upper case.
    rng = random.Random(5)
    words = ["".join(rng.choices("aabé", k=rng.randint(4, 8))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(250)], k=400)) for _ in range(12)]
    texts += [None, "", "!!", texts[0], texts[1].title(), "你好abbab×œaabba " * 3, "aaaaa AAAAA aaaaaa aaaaaa aaaaaa aaaaa"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()}
    assert found == expected(texts)
    assert any(form and root != form for form, root, *_ in found.values())


def test_very_long_words_stay_cheap(spark):
    long = "ab" * 150_000
    docs = spark.createDataFrame([(long,)] * 6 + [(long[:-1],)] * 3, "text string")
    found = {len(r["word"]): (r["form"] is not None, r["n"], r["n_near"]) for r in spelling.group_spellings(docs).collect()}
    assert found == {300_000: (False, 6, 1), 299_999: (True, 3, 1)}


def test_no_documents_give_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0
