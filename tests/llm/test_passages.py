"""Repeated passages against a count of every window. All texts are made up for the tests."""

import random
from collections import Counter

from tollsight.llm.passages import drop_repeated_passages, repeated_spans

DOCS = "doc_id long, text string, spans int, row_hash string"


def expected(texts, least):
    data = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + least] for t in data for i in range(len(t) - least + 1))
    out = []
    for t in data:
        covered = bytearray(len(t) + 1)
        for i in range(len(t) - least + 1):
            if windows[t[i : i + least]] > 1:
                covered[i : i + least] = b"\1" * least
        edges = [i for i in range(len(t) + 1) if covered[i] != (covered[i - 1] if i else 0)]
        out.append((len(t), [*zip(edges[::2], edges[1::2])], bytes(b for b, c in zip(t, covered) if not c)))
    return out


def texts(least):
    """Near copies with scattered edits, shared passages in many surroundings, periodic text, and odd rows."""
    draw = random.Random(7)
    prose = lambda n: "".join(draw.choices("abcdefghij éß\n", k=n))
    base, shared = prose(6 * least), [prose(n) for n in (least - 1, least, least + 1, 2 * least)]
    out = [base, base, None, "", "short", "x" * (3 * least), "ab" * least, prose(5) + "ab" * least]
    for _ in range(30):
        copy = list(base)
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = draw.choice(["", "z", "zz"])
        out.append("".join(copy))
    for _ in range(30):
        out.append(prose(draw.randrange(2 * least)) + draw.choice(shared)[draw.randrange(3) :] + prose(draw.randrange(2 * least)))
    return out + [shared[3] + "." + shared[3], prose(40 * least)]


def test_spans_equal_a_count_of_all_windows(spark):
    for least in (400, 50):
        rows = texts(least)
        docs = spark.createDataFrame([(i if i % 9 else None, t, 1, "clash") for i, t in enumerate(rows)] + [(1, rows[1], 1, "clash")], DOCS)
        want = expected([*rows, rows[1]], least)
        found = repeated_spans(docs, least).collect()
        assert sorted((r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found) == sorted(want)
        assert any(spans for _, spans, _ in want) and any(not spans for n, spans, _ in want if n > least)
        left = drop_repeated_passages(docs, least)
        assert left.columns == docs.columns
        assert sorted(r.text or "" for r in left.collect()) == sorted(kept.decode("utf-8", "ignore") for _, _, kept in want)


def test_short_texts_and_empty_tables(spark):
    for rows in ([], [(1, None, 1, ""), (None, "short", 1, "")]):
        docs = spark.createDataFrame(rows, DOCS)
        assert repeated_spans(docs).where("size(spans) > 0").count() == 0
        assert drop_repeated_passages(docs).count() == len(rows)
