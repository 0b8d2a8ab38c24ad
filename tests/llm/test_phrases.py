"""Phrases against counts of every word sequence. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from tollsight.llm.phrases import collocations, frequent_phrases

DOCS = "doc_id long, text string, lang string, n long, phrase string"


def all_counts(rows, longest):
    counts = defaultdict(Counter)
    for text, lang in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def ranked(rows, least, longest, best):
    out = []
    for lang, f in all_counts(rows, longest).items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        listed = []
        for p, a in frequent.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 2 * b >= a and inside(q) for q, b in frequent.items()):
                listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, p, l, r) in enumerate(sorted(listed)[:best], 1):
            out.append((lang, i, p.decode(), -a, l, r, total, -score))
    return sorted(out)


def texts():
    """Few words in skewed numbers, so that phrases of all lengths repeat; odd blanks, marks, capitals and letters."""
    draw = random.Random(4)
    words = [*"ab Cd éf gh ij kl mn op qr st uv wx \xa0 yz".split(" "), "x" * 3000]
    rows = []
    for i in range(400):
        some = [words[min(int(draw.expovariate(0.3)), len(words) - 1)] for _ in range(draw.randrange(60))]
        rows.append(("".join(w + draw.choice([" ", " ", "\t ", ", ", ".\n", "\r"]) for w in some), draw.choice(["en", "en", "fr", None])))
    return rows + rows[:20] + [(None, "en"), ("", "de"), (" \n.", None), ("one", "it")]


def frame(spark, rows):
    return spark.createDataFrame([(None, text, lang, 1, "clash") for text, lang in rows], DOCS)


def test_collocations_equal_counts_of_all_phrases(spark):
    rows = texts()
    docs = frame(spark, rows)
    for least, longest, best in ((10, 3, 2000), (5, 4, 30)):
        want = ranked(rows, least, longest, best)
        assert want and sorted(map(tuple, collocations(docs, least, longest, best).collect())) == want


def test_phrases_missing_from_the_sample_are_found(spark, monkeypatch):
    """With a sample of next to nothing every frequent phrase comes from extending the border."""
    monkeypatch.setattr("tollsight.llm.phrases.SAMPLE", 10**9)
    rows = texts()
    want = {(lang, " ".join(p), n) for lang, f in all_counts(rows, 4).items() for p, n in f.items() if n >= 6}
    found = frequent_phrases(frame(spark, rows), 6, 4).where("words > 0")
    assert {(r.lang, r.phrase, r.n) for r in found.collect()} == want


def test_no_words_give_no_phrases(spark):
    for rows in ([], [(None, None), ("", "en")]):
        assert collocations(frame(spark, rows)).count() == 0
