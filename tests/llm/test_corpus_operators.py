"""Corpus operators against brute force, exact round trips and held-out rows. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tollsight.llm import mixing
from tollsight.llm.components import connected_components
from tollsight.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tollsight.llm.html_text import main_text
from tollsight.llm.line_dedup import drop_repeated_lines, repeated_lines
from tollsight.llm.near_dedup import band_rows, drop_near_duplicates, near_duplicates
from tollsight.llm.quality import drop_poor_documents, score_quality, train_quality
from tollsight.llm.secret_findings import find_candidates, scan_secrets
from tollsight.llm.token_files import PackedIds, document_tokens, pack_ids, read_token_files, write_token_files
from tollsight.llm.trie_bpe import TrieEncoder, encode_texts
from tollsight.llm.vector_graph import nearest_neighbours

DOCS = "doc_id long, text string, lang string, source string, row_hash string, kept int"
WORDS = [a + b for a in "ba de ki lo mu na po ri su te".split() for b in "ba de ki lo mu na po ri su te".split()]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    return random.Random(seed).choices(WORDS, k=n)


def odd_docs(spark):
    """Near and exact copies, nulls, blanks, repeated rows and ids, a long text, and columns with clashing names."""
    base = prose(1, 200)
    texts = {i: " ".join(prose(i + 10, 80)) for i in range(10)}
    texts |= {20: " ".join(base), 21: " ".join(base[:90] + ["odd"] + base[91:]), 22: "\n ".join(w.upper() for w in base), 23: " ".join(base[:60] + prose(5, 140))}
    texts |= {30: None, 31: "", 32: " \n", 33: "one two", 34: "One  two", 35: "x" * 30000 + " y", 36: " ".join(prose(6, 9000))}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "clash", 1) for i, t in texts.items()]
    rows += [rows[0], (1, "another text for the same id", None, "s1", None, None), (None, texts[2], "en", "s2", None, None)]
    return spark.createDataFrame(rows, DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    docs = odd_docs(spark)
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    root = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {r: min((d for (d, _), x in zip(rows, root) if x == r and d is not None), default=None) for r in root}
    want = sorted((str(d), len(s), str(least[r])) for (d, s), r in zip(rows, root))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in near_duplicates(docs).collect()) == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and {20, 23} <= {r.doc_id for r in left.collect()} and not {21, 22, 34} & {r.doc_id for r in left.collect()}
    assert near_duplicates(empty(spark)).count() == drop_near_duplicates(empty(spark)).count() == 0


def test_large_bucket_is_searched_in_blocks(spark):
    base = prose(3, 300)
    rows = []
    for i in range(90):
        draw, words = random.Random(i), list(base)
        for at in draw.sample(range(300), 6):
            words[at] = f"w{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = [shingles(t) for _, t in rows]
    root = list(range(90))
    for _ in range(90):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_corpus_keeps_one_of_texts_that_agree_to_80_percent(spark):
    base = prose(4, 200)
    changed = lambda n: " ".join(f"new{i}" if i % 20 == 10 and i < 20 * n else w for i, w in enumerate(base))
    texts = [changed(0), changed(4), changed(5)]
    agree = [len(shingles(texts[0]) & shingles(t)) / len(shingles(texts[0]) | shingles(t)) for t in texts]
    assert 0.80 < agree[1] < 0.85 and agree[2] < 0.80
    for kept, docs in (([0], texts[:2]), ([0, 1], texts[::2])):
        rows = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
        assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar_texts(spark, rows, "").collect()) == kept
    assert [band_rows(p) for p in (100, 85, 80)] == [8, 8, 6]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in roots) == [(i, 0) for i in range(1, 31)] + [(i, 100) for i in range(101, 130)]


def test_exact_duplicates_match_grouping(spark):
    docs = odd_docs(spark)
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for r in docs.collect():
        groups.setdefault(bare(r.text), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    want = sorted(str((d, min(g)[2], len(g), hashlib.sha256(t.encode()).hexdigest())) for t, g in groups.items() for _, _, d in g)
    found = exact_duplicates(docs).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == want
    assert sum(r.kept for r in found) == len(groups) == drop_exact_duplicates(docs).count()
    assert exact_duplicates(empty(spark)).count() == 0


def test_quality_on_held_out_documents(spark):
    clean = [(i, " ".join(prose(i, 60)), 1) for i in range(100)]
    junk = [(100 + i, " ".join(w + "###" for w in prose(i, 60)) if i % 2 else " ".join([*prose(i, 6)] * 10), 0) for i in range(60)]
    docs = spark.createDataFrame(clean + junk, "doc_id long, text string, quality int")
    model = train_quality(docs, docs, F.col("doc_id") % 3 != 0)
    scored = score_quality(docs.select("doc_id", "text", "quality"), model).where("doc_id % 3 = 0").collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in scored)
    odd = odd_docs(spark)
    assert drop_poor_documents(odd, docs).columns == odd.columns
    assert score_quality(odd, train_quality(odd, docs.limit(0))).where("score is null").count() == 0


def test_mix_reaches_targets_and_fits_its_rows(spark):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 5 + i % 90)), None, f"s{min(i % 9, 4)}" if i % 11 else None) for i in range(900)], "doc_id long, text string, lang string, source string")
    found = mixing.mixed_sizes(docs, shards=5).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = {}
    for r in found:
        assert r.taken % r["size"] == 0 and r.taken <= 3 * r["size"]
        total.setdefault((r.source is None, r.source), [r.target, r.source_size, 0])[2] += r.taken
    weights = [(i % 3 + 1, total[s]) for i, s in enumerate(sorted(total, key=lambda s: (s[0], s[1] or "")))]
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * t[1], level * w) for w, t in weights) < sum(t[1] for _, t in weights) else (low, level)
    for weight, (target, size, taken) in weights:
        assert target == pytest.approx(min(3 * size, level * weight)) and abs(taken - target) <= 10
    mixed = mixing.mix_documents(docs, shards=5)
    assert mixed.columns == docs.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert times == {r.doc_id: r.taken // r["size"] for r in found if r.taken}
    assert mixing.mix_documents(odd_docs(spark)).count() > 0 and mixing.mixed_sizes(empty(spark)).count() == 0


def test_mix_fills_targets_around_a_very_long_document(spark):
    sizes = [(i, f"s{i // 100}", 1400 if i % 100 == 0 else 5 + i % 20) for i in range(900)]  # half of each source's words
    docs = spark.createDataFrame([(i, " ".join(prose(i, n)), s) for i, s, n in sizes], "doc_id long, text string, source string")
    total = {}
    for r in mixing.mixed_sizes(docs, shards=3).join(docs.select("doc_id", "source"), "doc_id").collect():
        total.setdefault(r.source, [r.target, 0])[1] += r.taken
    assert len(total) == 9 and all(0 <= target - taken < 24 for target, taken in total.values())


def test_split_quotas_add_up(spark):
    quotas = {"a": 40, "b": 3, None: 17, "z": 0}
    rows = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source string, draws long"), 7).collect()
    assert len(rows) == 28 and {s: sum(r.quota for r in rows if r.source == s) for s in quotas} == quotas
    assert {sum(r.quota for r in rows if r.shard == i) for i in range(7)} <= {7, 8, 9, 10}


TEXTS = ["", None, " ", "Hello,  world <|endoftext|> it's", "Straße İstanbul ΣΑΣ naïve é \x1c日本語 😀²½", "aaaaaa abababab zzz\n\n x \n y", "a\0b c", "w" * 3000]


def test_encoding_matches_the_library(spark):
    path = tokenizer("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), TEXTS + [" ".join(prose(1, 500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in encode_texts(docs, path, ["doc_id"], decode=True).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    with pytest.raises(ValueError):
        TrieEncoder(tokenizer("byte_bpe_50k.json"))


def test_token_files_round_trip(spark, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), TEXTS + [" ".join(prose(i, 300)) for i in range(20)]
    write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, str(tmp_path / "ids"))
    start = 0
    for r in document_tokens(read_token_files(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packed_ids_give_any_id():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 70000, 2**32 - 1], 3000).astype(np.uint32)
    packed = PackedIds(pack_ids(ids))
    assert (packed.all() == ids).all() and [packed[i] for i in range(3000)] == ids.tolist()
    assert len(PackedIds(pack_ids(ids[:0])).all()) == 0


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies here and there</div><article><h1>Title &amp; more</h1><p>First   line<br>goes on, with <a href=x>a link</a> inside.
<p>Second paragraph of the article.<form>Your mail</form></article><aside>Read this too</aside><div id=comments><p>Nice article, thank you so much!</p></div><footer>(c)</footer>"""


def test_main_text():
    assert main_text(PAGE) == "Title & more\n\nFirst line goes on, with a link inside.\n\nSecond paragraph of the article."
    assert [main_text(x) for x in (None, "", "<p>", "plain", "<div>a < b</div>", "<b>a</b>\n<i>b</i>")] == ["", "", "", "plain", "a < b", "a b"]


def test_main_text_inside_misnamed_wrappers():
    want, bare = main_text(PAGE), PAGE.replace("<article>", "<div>").replace("</article>", "</div>")
    for wrapper in ('div class="content has-sidebar"', 'div id="page" class="no-comments"', "form method=post", 'div aria-hidden="true"'):
        for page in (PAGE, bare):
            wrapped = page.replace("<body>", f"<body><{wrapper}>") + f"</{wrapper.split()[0]}>"
            assert main_text(wrapped) == want
    assert main_text("<nav>Home</nav>") == ""


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(0)
    points = draw.normal(size=(600, 16)).astype(np.float32)
    points[100:200] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]), rows[5]]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for i in range(0, 600, 20):
        gaps = np.sqrt(((points.astype(float) - points[i].astype(float)) ** 2).sum(axis=1))
        gaps[i] = np.inf
        hits += len({*np.lexsort((np.arange(600), gaps))[:10].tolist()} & {v for v, _ in found[i].values()})
        assert all(s == pytest.approx(gaps[v]) for v, s in found[i].values()) and sorted(found[i]) == list(range(1, 11))
    assert len(found) == 30 and hits >= 0.95 * 300


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine"
    texts = [f"{line}\nshort line", f"{line.replace('four', '4')}\nshort line\n  {line}", line + " ten", line.replace("five ", ""), "one two three 4 5 six seven eight nine", None, f"{line.replace('one two', 'two one')}\nkept"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row_hash string")
    assert {(r.doc_id, r.line_no) for r in repeated_lines(docs).collect()} == {(1, 0), (1, 1), (1, 2), (2, 0), (3, 0), (4, 0)}
    left = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: "", 2: "", 3: "", 4: "", 5: None, 6: texts[6]}
    assert repeated_lines(empty(spark)).count() == 0 and drop_repeated_lines(odd_docs(spark)).count() == odd_docs(spark).count()


def test_short_repeated_lines(spark):
    texts = ["Menu\n\nShare this page\na b c d e f g h\nÀ propos", "Mend\n\n Menu \nShare this  pagé\nabcdefgh", "Share his page\nShare his pages\n \nÀ propôs\nabcdefg"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.line_no) for r in repeated_lines(docs).collect()} == {(1, 2), (1, 3), (2, 0), (2, 1), (2, 3)}


def test_secret_scan_on_unseen_documents(spark):
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()  # made-up credentials
    texts = [" ".join(prose(i, 20)) + (f' password = "{key(i)}" ' if i % 2 else f" checksum of file {key(i)} ") + " ".join(prose(-i, 20)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "conf/app.ini") for i, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, source string")
    labelled = find_candidates(docs).where("doc_id < 200").withColumn("is_secret", (F.col("doc_id") % 2).cast("int"))
    found = scan_secrets(docs, labelled).where("doc_id >= 200").collect()
    assert len(found) == 100 and sum(r.is_secret == r.doc_id % 2 for r in found) >= 95


def test_secret_scan_without_both_labels(spark):
    key = hashlib.sha1(b"made up").hexdigest()  # a made-up credential
    docs = spark.createDataFrame([(1, f"token = {key}", "a", "clash"), (2, None, None, None)], "doc_id long, text string, source string, value string")
    labels = find_candidates(docs).withColumn("is_secret", F.lit(0))
    verdicts = lambda docs, labels: [(r.doc_id, r.value, r.probability, r.is_secret) for r in scan_secrets(docs, labels).collect()]
    assert verdicts(docs, labels) == [(1, key, 0.0, 0)]
    assert verdicts(docs, labels.withColumn("is_secret", F.lit(1))) == [(1, key, 1.0, 1)]
    assert verdicts(docs, labels.limit(0)) == [(1, key, 1.0, 1)]
    assert verdicts(docs.limit(0), labels.limit(0)) == []
    both = labels.union(labels.withColumn("is_secret", F.lit(1)))
    assert verdicts(docs.limit(0), both) == []


def test_mix_has_a_task_for_each_shard(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    docs = spark.createDataFrame([(i, " ".join(prose(i, 20)) if i % 4 else "", "en", f"s{i % 3}", None, None) for i in range(400)], DOCS)
    mixed = mixing.mix_documents(docs).groupBy(F.spark_partition_id()).count().collect()
    assert 8 <= len(mixed) <= 12
