"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from clickwell.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(occurrences, least_length=5, least_count=3, times=2):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= least_length and c >= least_count}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best is not None and n[best] >= times * n[word] else None
    rows = []
    for word in n:
        root = word
        while form[root] is not None:
            root = form[root]
        rows.append((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return sorted(rows)


def found(spark, occurrences, *parameters):
    words = spark.createDataFrame([(w,) for w in occurrences], "word string")
    return sorted(map(tuple, spelling.spelling_variants(words, *parameters).collect()))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(1)
    occurrences = [None, "", "a"]
    for _ in range(60):
        # Few letters, so that words repeat them and chunks meet at several places.
        word = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 10)))
        for _ in range(rng.choice([3, 7, 20])):
            at = rng.randrange(len(word) + 1)
            edited = rng.choice([word, word[:at] + "b" + word[at:], word[:at] + word[at + 1 :], word[:at] + "a" + word[at + 1 :]])
            occurrences += [edited] * rng.choice([1, 3, 9])
    expected = brute_force(occurrences)
    assert any(row[1] and row[1] != row[2] for row in expected)
    assert found(spark, occurrences) == expected
    assert found(spark, occurrences, 2, 1, 3) == brute_force(occurrences, 2, 1, 3)


def test_words_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    expected = sorted((i, w) for i, t in texts.items() for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    assert sorted(map(tuple, spelling.words(odd_docs).collect())) == expected
    assert spelling.spelling_variants(spelling.words(no_docs)).collect() == []
