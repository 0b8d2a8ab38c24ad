"""Spelling variants against all pairs of words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from tollsight.llm.spelling import count_words, spelling_variants


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(words, times):
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), words.get(form.get(w), 0)) for w, n in words.items())


def found(words, times):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(words, times).collect())


def test_variants_equal_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 7))): 0 for _ in range(400)} | {"aaaaaaa": 0, "aaaaaaaa": 0, "b" * 300: 0, "b" * 301: 0}
    words = {w: int(5 ** draw.uniform(0, 6)) for w in words}
    frame = spark.createDataFrame([*words.items()], "word string, n long")
    for times in (1.5, 5):
        want = variants(words, times)
        assert found(frame, times) == want
        assert any(r != f and f for _, f, r, *_ in want)  # ways of more than one step
    assert spelling_variants(frame.limit(0)).count() == 0


def test_words_are_counted_as_runs_of_letters(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["Ébène", "Elephant", "tabletop", "noëls-été", "x1y", "ZÉRO×deux", "short"], k=60)) for _ in range(40)]
    rows = [*texts, None, "", "a" * 40000, texts[3]]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, n int")
    assert {r.word: r.n for r in count_words(docs, 4).collect()} == {w: n for w, n in want.items() if len(w) >= 4}
    assert count_words(docs.limit(0)).count() == 0
