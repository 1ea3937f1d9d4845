"""Quality, toxicity, boilerplate and benchmark filters on small made-up texts."""

import random
import re

import numpy as np

from riskgrid.llm import decontamination, ngrams, quality, site_lines, toxicity

WORDS = "the river runs past old mills and quiet farms where people grow wheat apples barley".split()


def prose(seed, n=60, extra=()):
    rng = random.Random(seed)
    return " ".join(rng.choice([*WORDS, *extra]) for _ in range(n))


def test_model_probabilities_and_rare_lookup(spark, table):
    texts = table([(i, prose(i)) for i in range(30)] + [(90, None), (91, ""), (92, "x" * 3000 + "éa\U0001F600")], "id int, text string")
    model = ngrams.kneser_ney(ngrams.count_grams(texts.where("id < 15"), 3), 3).persist()
    after_the = model.where("length(gram) = 3 and gram like 'he%'").selectExpr("sum(exp(value))").first()[0]
    assert 0.5 < after_the <= 1 + 1e-9
    whole = {r["id"]: r for r in ngrams.score_texts(texts, model, 3, -9.0).collect()}
    split = {r["id"]: r for r in ngrams.score_texts(texts, model, 3, -9.0, head_grams=40).collect()}
    assert whole[90]["total"] == whole[91]["total"] == 0 and whole[92]["symbols"] == 3003
    assert all(np.isclose(whole[i]["total"], split[i]["total"], rtol=1e-5) for i in whole)


def test_texts_stay_in_place_when_rare_values_are_joined(spark, table):
    texts = table([(i, prose(i)) for i in range(30)], "id int, text string")
    model = ngrams.kneser_ney(ngrams.count_grams(texts.where("id < 15"), 3), 3).persist()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = ngrams.score_texts(texts, model, 3, -9.0, keep_text=True, head_grams=40)
        plan = scored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_blocks_cut_long_texts_without_loss():
    texts = ["abcdefghij" * 7, None, "xy"]
    grams = lambda size: sorted("".join(map(chr, codes[e - 2:e + 1])) for codes, _, ends in ngrams.blocks(texts, 3, size) for e in ends)
    assert grams(9) == grams(1000) and len(grams(9)) == 72


def test_quality_keeps_prose_and_rejects_noise(table):
    docs = table([(i, prose(i), "en", 1) for i in range(80)] + [(100 + i, prose(i).replace(" ", "%%% #"), "en", 1) for i in range(5)]
                 + [(200, None, None, 1), (201, "", "en", 1), (202, prose(7), None, 1)], "doc_id int, text string, lang string, kept int")
    out = {r["doc_id"]: r for r in quality.score_quality(docs, docs.where("doc_id < 80")).collect()}
    assert sum(out[i]["kept"] for i in range(80)) >= 78 and out[202]["kept"]
    assert not any(out[i]["kept"] for i in (100, 101, 102, 103, 104, 200, 201))
    nothing = quality.score_quality(docs, docs.where("false"))
    assert nothing.where("kept").count() == 86


def test_toxicity_on_texts_not_learnt_from(table):
    rude = ("zorgwit", "blarkface")      # made-up insults
    rows = [(i, prose(i, extra=rude if i % 3 == 0 else ()), int(i % 3 == 0)) for i in range(240)]
    learnt = table(rows[:180], "id int, text string, toxic int")
    judged = table([r[:2] for r in rows[180:]] + [(-1, None), (-2, "")], "id int, text string")
    out = {r["id"]: r for r in toxicity.score_toxicity(judged, learnt).collect()}
    assert np.mean([out[i]["predicted"] == t for i, _, t in rows[180:]]) > 0.9
    assert out[-1]["score"] == out[-2]["score"] < 0.5
    assert {r["score"] for r in toxicity.score_toxicity(judged, learnt.where("false")).collect()} == {0.5}


def test_patterns_of_five_characters_count(table):
    def letters(seed, repeat):      # runs of four letters are equally likely with and without repetition
        rng, text = random.Random(seed), ""
        for _ in range(400):
            text += text[-4] if len(text) > 3 and rng.random() < repeat else rng.choice("abcdef")
        return text

    docs = table([(i, letters(i, 0.9 * (i < 80)), "en", int(i < 80)) for i in range(160)], "id int, text string, lang string, toxic int")
    kept = {r["id"] for r in quality.score_quality(docs, docs.where("id < 60")).where("kept").collect()}
    assert len(kept & {*range(80)}) >= 75 and not kept & {*range(80, 160)}
    out = toxicity.score_toxicity(docs.where("id % 4 = 0"), docs.where("id % 4 > 0")).collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in out]) > 0.9


def test_toxicity_counts_rare_grams_too(table):
    rows = [(i, prose(i, extra=("zorgwit",) if i % 3 == 0 else ()), int(i % 3 == 0)) for i in range(40)]   # a made-up insult
    texts = table([*rows, (90, None, 0), (91, "", 0), (92, rows[0][1], 1), (93, "zorgwit " * 900, 1)], "id int, text string, toxic int")
    model = toxicity.ratio_model(ngrams.count_grams(texts.where("id < 30"), 4, ("toxic",)), 4).persist()
    whole = {r["id"]: r["ratio"] for r in toxicity.peak_ratios(texts, model).collect()}
    split = {r["id"]: r["ratio"] for r in toxicity.peak_ratios(texts, model, head_grams=50).collect()}
    assert whole.keys() == split.keys() and all(np.isclose(whole[i], split[i], rtol=1e-5) for i in whole)
    assert whole[90] == whole[91] == 0 and whole[0] == whole[92]


def test_site_lines(table):
    rows = [(i, "a.org", f"Menu\nstory {i}\n\nend {i}") for i in range(20)] + [(50, "b.org", "Menu\nstory"), (51, None, None), (52, "a.org", "")]
    out = {r["id"]: r for r in site_lines.drop_site_lines(table(rows, "id int, site string, text string"), "site").collect()}
    assert out[3]["text"] == "story 3\n\nend 3" and out[3]["lines_dropped"] == 1
    assert out[50]["text"] == "Menu\nstory" and out[51]["text"] is None and out[52]["text"] == ""


def test_copied_pages_keep_their_lines(table):
    copy = "Menu\nA story that the site shows\nagain and again"
    rows = [(i, "a.org", f"Menu\nstory {i}\nend {i}") for i in range(40)] + [(100 + i, "a.org", copy + "\n" * (i % 3)) for i in range(20)]
    out = {r["id"]: r for r in site_lines.drop_site_lines(table(rows, "id int, site string, text string"), "site").collect()}
    assert all(out[100 + i]["text"].rstrip("\n") == copy[5:] and out[100 + i]["lines_dropped"] == 1 for i in range(20))
    assert all(out[i]["text"] == f"story {i}\nend {i}" for i in range(40))


def test_lines_on_few_pages_of_a_site(table):
    rows = [(i, "a.org", f"story {i}" + "\nShare this" * (i < 6) + "\nquoted twice" * (i > 197)) for i in range(200)]
    rows += [(300 + i, "b.org", f"Menu\nstory {i}") for i in range(3)]
    out = {r["id"]: r for r in site_lines.drop_site_lines(table(rows, "id int, site string, text string"), "site").collect()}
    assert {i for i, r in out.items() if r["lines_dropped"]} == {*range(6), 300, 301, 302}
    assert out[2]["text"] == "story 2" and out[301]["text"] == "story 1" and out[199]["text"] == "story 199\nquoted twice"


def test_benchmark_passages_against_plain_search(table):
    items = [(1, prose(1, 25)), (2, "Old MILLS and"), (3, None), (4, "..."), (2, "Old MILLS and"), (5, prose(5, 10))]
    docs = [(1, "so " + prose(1, 25)[20:] + " end"), (2, prose(5, 10).upper().replace(" ", "--")), (3, None), (4, ""),
            (5, "old mills and old mills and"), (6, prose(99, 400)), (7, prose(1, 25) * 40)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = [(str(i), w[k:k + 10]) for i, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))]
    for most in (100, 2):       # one pass, and several
        found = decontamination.find_passages(table(docs, "doc_id int, text string"), table(items, "item_id int, text string"), pass_items=most)
        got = {r["doc_id"]: r for r in found.collect()}
        for i, text in docs:
            w, hit, ids = split(text), set(), set()
            for item, window in windows:
                for k in range(len(w) - len(window) + 1):
                    if w[k:k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        ids.add(item)
            assert {k for a, b in got[i]["spans"] for k in range(a, b)} == hit
            assert got[i]["items"] == sorted(ids) and got[i]["n_words"] == len(w)
