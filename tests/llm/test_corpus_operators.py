"""The corpus operators against brute force, the tokenizer libraries, held-out accuracy and odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardqc.llm import common, language_id, piece_codec, quality, text_likelihood, url_filter
from wardqc.llm.benchmark_leaks import benchmark_leaks
from wardqc.llm.embedding_duplicates import embedding_duplicates
from wardqc.llm.language_id import identify_languages
from wardqc.llm.near_duplicates import near_duplicates
from wardqc.llm.token_counts import token_counts
from wardqc.llm.toxicity import score_toxicity
from wardqc.llm.url_filter import judge_urls


def least_reachable(ids, linked):
    """Smallest id that links lead to, by brute force."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.node: r.root for r in common.components(spark.createDataFrame(links, "a long, b long")).collect()}
    truth = least_reachable({x for pair in links for x in pair}, links)
    groups = {}
    for node, root in found.items():
        groups.setdefault(root, set()).add(truth[node])
    assert set(found) == set(truth) - {300} and all(len(g) == 1 for g in groups.values()) and len(groups) == 3


def test_token_counts_equal_the_library(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = odd_docs.collect()
    found = token_counts(odd_docs, path).collect()
    truth = sorted((r.doc_id or 0, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in rows)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found) == truth
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert token_counts(odd_docs.limit(0), path).count() == 0


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng, rows = random.Random(1), [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()]
    for group in range(12):
        words = [f"w{rng.randrange(10_000)}" for _ in range(300)]
        for copy in range(6):
            rows.append((100 + 10 * group + copy, " ".join(words)))
            words[rng.randrange(300)] = "changed"
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [(i, slow_simhash(t)) for i, t in rows]
    links = [(a, b) for k, (a, x) in enumerate(prints) for b, y in prints[:k] if (x ^ y).bit_count() <= 4]
    truth = least_reachable({i for i, _ in rows}, links)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{x:016x}", truth[i]) for i, x in prints)


def test_benchmark_items_are_found_in_changed_copies(spark, odd_docs):
    rng = random.Random(2)
    items = [(k, " ".join(f"b{rng.randrange(500)}" for _ in range(rng.randrange(16, 50)))) for k in range(30)]
    docs, truth = [], set()
    for k, text in items:
        around = [" ".join(f"c{rng.randrange(900)}" for _ in range(rng.randrange(0, 200))) for _ in range(2)]
        words = text.upper().split()
        if k % 3 == 1:  # one word replaced near the end leaves a similarity over 0.8 in long items only
            words[-1] = "changed"
        if k % 3 == 2:  # every third word replaced: no shingle is left
            words[::3] = ["changed"] * len(words[::3])
        window = " ".join(words).lower().split()
        bags = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (window, text.split())]
        if len(bags[0] & bags[1]) / len(bags[0] | bags[1]) >= 0.8:
            truth.add((k, k))
        docs.append((k, f"{around[0]}\n{', '.join(words)}. {around[1]}"))
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "too short")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == truth and len(truth) >= 15
    assert benchmark_leaks(odd_docs, benchmark).count() == 0
    whole = spark.createDataFrame([(1, "quick brown fox jumps over the lazy dog near the river")], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks(odd_docs, whole).collect()} == {1, 2}


def test_benchmark_items_with_added_and_missing_words_equal_a_search_of_all_windows(spark):
    rng = random.Random(11)
    items = [(k, [f"b{k}x{j}" for j in range(rng.randrange(40, 70))]) for k in range(80)]
    docs, truth = [], set()
    for k, item in items:
        words = list(item)
        words[0], words[-1] = "first", "last"
        for _ in range(k % 4):
            place = rng.randrange(8, len(words) - 8)
            words[place:place] = ["added"] if k % 3 else []
            if k % 3 == 0:
                del words[place]
        text = [f"c{rng.randrange(900)}" for _ in range(40)] + words + [f"c{rng.randrange(900)}" for _ in range(40)]
        docs.append((k, " ".join(text)))
        wanted = {tuple(item[i : i + 5]) for i in range(len(item) - 4)}
        for start in range(len(text) - len(item) + 1):
            window = text[start : start + len(item)]
            held = {tuple(window[i : i + 5]) for i in range(len(window) - 4)}
            if len(held & wanted) / len(held | wanted) >= 0.8:
                truth.add((k, k))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in items], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == truth and 20 < len(truth) < 80
    assert benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_piece_ids_equal_the_library_and_decode_to_the_text(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = piece_codec.decode_pieces(piece_codec.encode_texts(odd_docs, path), path).collect()
    assert len(coded) == odd_docs.count()
    for r in coded:
        assert r.pieces == (library.encode(r.text) if r.text else []) and r.decoded == (r.text or "")


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[200:] = x[:100] + rng.normal(size=(100, 16)) * 0.12
    x[290:] = x[0]
    label = rng.integers(0, 2, 300)
    rows = [(k, v.tolist(), int(c)) for k, (v, c) in enumerate(zip(x, label, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [None, 1.0], 1), (905, [], 1)]
    found = embedding_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    truth = least_reachable(range(300), np.argwhere(near).tolist())
    wanted = {(k, int(near[k].sum()), truth[k]) for k in range(300)} | {(i, 0, i) for i, *_ in odd}
    assert len({(r.vec_id, r.n_links, r.component_id) for r in found} & wanted) >= 0.98 * len(wanted) and len(found) == 306


def test_embeddings_of_few_directions_miss_no_link(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 64))
    table = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98).sum(1) - 1
    assert near.sum() > 3000 and {r.vec_id: r.n_links for r in embedding_duplicates(table).collect()} == dict(enumerate(near.tolist()))


def test_url_rules_and_parts(spark):
    cases = {
        "http://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "http://example.com/de/1#top": ("example.com", "/de/1", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, None), None: ("", "", None, None),
        "http://online-pharmacy-pills.com/": ("online-pharmacy-pills.com", "/", None, "block"),
        "http://library-of-history.com/": ("library-of-history.com", "/", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    for r in judge_urls(pages).collect():
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])


def test_urls_of_sites_outside_the_training_table_are_judged_better_than_by_chance(spark):
    """Each site is judged by a model that has seen none of its pages."""
    table = url_filter.labelled_urls(spark)
    site = F.regexp_extract("url", r"([^./]+[.][^/]+)", 1)
    right = []
    for part in range(3):
        test = F.crc32(F.regexp_replace(site, "^(www|m|blog)[.]", "")) % 3 == part
        pages = table.where(test).withColumn("page_id", F.monotonically_increasing_id())
        judged = judge_urls(pages, table.where(~test), rules=()).join(pages.select("page_id", "label"), "page_id")
        right += [(r.verdict == "block") == (r.label == 1) for r in judged.collect()]
    print("share of right verdicts:", np.mean(right))
    assert np.mean(right) > 0.6


def test_a_small_language_keeps_its_words_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(language_id, "ENTRIES", 30)
    rng = random.Random(0)
    large = [(" ".join(f"big{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(60)), "xx") for _ in range(300)]
    rows = [(3 * k, t, lang) for k, (t, lang) in enumerate([*large, *[("petit mot rare", "yy")] * 6])]
    rows += [(9001, "petit mot", None), (9002, "½ ² Ⅷ", None), (9003, "Ⅷ x", None)]
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert found[9001][0] == "yy" and found[9002] == ("und", 0.0) and found[9003][0] in ("xx", "yy")


def test_many_grades_and_the_lowest_acceptable_one(spark):
    """Ten grades: all count in training, and `at_least` draws the line."""
    rows = [(k, f"word{k % 10} " * 20, float(k % 10)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    graded = quality.grade_documents(docs.drop("quality"), docs.drop("text"), at_least=4.0).join(docs, "doc_id").collect()
    assert np.mean([r.selected == (r.quality >= 4) for r in graded]) > 0.95


def test_base_score_and_word_counts_equal_the_formula(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()] + [(k, f"w{k % 5} w{k % 3} once{k}") for k in range(100, 160)]
    words = {k: (t or "").lower().split() for k, (_, t) in enumerate(rows)}
    held = {k: zlib.crc32(str(i).encode()) % 7 == 2 for k, (i, _) in enumerate(rows)}
    counts = Counter(w for k, ws in words.items() if not held[k] for w in [*ws, None])
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((rows[k][0], held[k], len(ws) + 1, sum(counts[w] > 0 for w in [*ws, None]), total,
                   round(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*ws, None]), 6)) for k, ws in words.items())
    found = text_likelihood.text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((*r[:5], round(r.base_score, 6)) for r in found) == want


def test_ordinal_model_orders_grades():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 5))
    grade = np.digitize(x[:, 0] * 2 + rng.logistic(size=2000), [-1, 1, 3])
    model = quality.fit(x, grade, np.ones(2000), steps=600)
    assert np.all(np.diff(model.thresholds) > 0) and np.abs(model.thresholds - [-1, 1, 3]).max() < 0.5
    tails = model.tails(x)
    assert np.all(np.diff(tails, axis=1) <= 0) and abs(tails[:, 1:].sum(1).mean() - grade.mean()) < 0.1


def test_context_tree_gives_probabilities_that_add_up_to_one():
    keys = np.concatenate(list(text_likelihood.contexts(b"the cat sat on the mat and the rat sat on the cat".split())))
    counted = []
    for depth in range(text_likelihood.DEPTH + 1):
        found, n = np.unique(keys & np.uint64((1 << 8 * (depth + 1)) - 1), return_counts=True)
        counted.append((found, n.astype(float)))
    tree = text_likelihood.ContextTree(counted)
    for key in keys[[3, 20]]:
        every = (key & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree.log10(every)).sum() == pytest.approx(1)
    assert tree.log10(keys).sum() > len(keys) * np.log10(1 / 256)


def test_likelihood_uses_every_counted_context(spark, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]  # made up for the test
    table = spark.createDataFrame(docs, "doc_id long, text string")
    learned = {r.doc_id for r in table.where(common.fold("doc_id", 7) != 2).collect()}
    keys = {i: np.concatenate(list(text_likelihood.contexts(text_likelihood.words_of(t)))) for i, t in docs}
    seen, counted = np.concatenate([keys[i] for i in sorted(learned)]), []
    for depth in range(text_likelihood.DEPTH + 1):
        found, n = np.unique(seen & np.uint64((1 << 8 * (depth + 1)) - 1), return_counts=True)
        counted.append((found, n.astype(float)))
    tree = text_likelihood.ContextTree(counted)
    monkeypatch.setattr(text_likelihood, "ROOM", 300)
    scores = {r.doc_id: r.score for r in text_likelihood.text_likelihoods(table).collect()}
    assert 0 < len(learned) < len(docs) == len(scores)
    assert all(scores[i] == pytest.approx(tree.log10(k).sum(), rel=1e-6) for i, k in keys.items())


def test_branches_of_contexts_stay_whole(monkeypatch):
    monkeypatch.setattr(text_likelihood, "BRANCHES", 10)
    rows = pd.DataFrame({"branch": np.repeat([1, 4, 5, 9, 12], [3, 45, 1, 12, 2]), "n": range(63)})
    parts = list(text_likelihood.whole_branches(rows[k : k + 4] for k in range(0, 63, 4)))
    assert pd.concat(parts).n.tolist() == list(range(63)) and len(parts) > 1
    assert sum(p.branch.nunique() for p in parts) == 5


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    langs = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert langs.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    toxic = score_toxicity(docs, labels).join(labels, "doc_id").where("held_out")
    assert toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.93
    scored = text_likelihood.text_likelihoods(docs).where("held_out").join(docs.select("doc_id", "text"), "doc_id")
    bits = scored.agg(-F.sum("score") / F.sum(F.octet_length("text"))).first()[0] / np.log10(2)
    assert bits < 2.4
    train = labels.where(common.fold("doc_id", 3) != 1)
    graded = quality.grade_documents(docs, train).join(labels.where(common.fold("doc_id", 3) == 1), "doc_id")
    assert graded.agg(F.avg(((F.col("quality") == 1) == F.col("selected")).cast("int"))).first()[0] > 0.95


def test_learned_operators_take_odd_rows_and_empty_tables(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, None), (7, None, 0)], "doc_id long, quality int, toxic int")
    n = odd_docs.count()
    for result in (identify_languages(odd_docs), score_toxicity(odd_docs, labels), quality.grade_documents(odd_docs, labels),
                   text_likelihood.text_likelihoods(odd_docs), score_toxicity(odd_docs, labels.limit(0)), quality.grade_documents(odd_docs, labels.limit(0))):
        assert len(result.collect()) == n
    assert {r.doc_id for r in identify_languages(odd_docs).where("lang_pred = 'und'").collect()} == {3, 4, 5, 8}
    empty = odd_docs.limit(0)
    for result in (identify_languages(empty), score_toxicity(empty, labels), quality.grade_documents(empty, labels),
                   text_likelihood.text_likelihoods(empty), near_duplicates(empty)):
        assert result.count() == 0
