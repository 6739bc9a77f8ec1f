"""Conversations, vectors, pages, quality and the pipeline.

All conversations, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import time

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclewise.llm import chat, html_text, jobs, quality, vectors
from tests.conftest import tables_dir

CONTROL = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"


@pytest.mark.parametrize("limit", [1, 200, 1 << 17])
def test_conversations_round_trip(spark, limit):
    rows = [(k, t, "user" if t % 2 == 0 else "assistant", "same start" if t < 2 else f"{k}-{t}") for k in range(9) for t in range(4)]
    rows += [(20, None, None, None), (20, 1, "assistant", CONTROL), (20, 1, "a\\n\nb", ""), (None, 0, "user", CONTROL)]
    rows += [(21, t, "assistant", "same start") for t in (0, 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("start", F.lit(1))
    packed = chat.pack_conversations(table, sequence_chars=limit)
    found = {r.conv_id: r for r in chat.read_conversations(packed).collect()}
    for key in {r[0] for r in rows}:
        own = sorted((r[1:] for r in rows if r[0] == key), key=lambda t: tuple((x is not None, x) for x in t))
        turns = [(role or "", text or "") for _, role, text in own]
        assert [(t.role, t.text) for t in found[key].turns] == turns
        assert found[key].loss == [text for role, text in turns if role == "assistant"]
    assert chat.pack_conversations(table.limit(0)).count() == 0


def test_shared_turns_are_written_once():
    tree = chat.Tree("assistant", 1 << 17)
    turns = [{"role": "user", "text": "hi"}, {"role": "assistant", "text": "ho"}]
    first, second = tree.add(turns), tree.add([turns[0], {"role": "assistant", "text": "hm"}])
    shared = len(chat.turn_text("user", "hi")[0])
    assert second["attends"] == [{"start": 0, "end": shared}] and second["position"] == shared
    assert second["start"] == len(first["text"]) and "hi" not in second["text"]


@pytest.mark.parametrize("group", [16384, 40])
def test_vectors_by_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(vectors, "GROUP_ROWS", group)
    rng = np.random.default_rng(5)
    seeds = rng.normal(size=(30, 16))
    own = [(seeds[k % 30] + rng.normal(size=16) * 0.18 * (k > 30)).tolist() for k in range(240)] + [seeds[0].tolist()] * 40
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [float("inf")] * 16, [1.0, 0.0], [2.0, 0.0]]
    rows = list(enumerate(own + odd))
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = np.array(own) / np.linalg.norm(own, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(own))
    while not np.array_equal(label, new := np.where(near, label[None], len(own)).min(1)):
        label = new
    expected = {k: (int(near[k].sum()) - 1, int(label[k])) for k in range(len(own))}
    expected |= {k: (0, k) for k in range(len(own), len(rows))} | {len(rows) - 2: (1, len(rows) - 2), len(rows) - 1: (1, len(rows) - 2)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_blocks_of_a_page():
    page = "<head><title>t</title></head><p>a <b>b</b>c&amp;&eacute;<br>d<!-- x --><script>s</script><ul><li>e<li>f</ul>g"
    assert [text for _, text in html_text.blocks(page)] == ["a bc&é", "d", "e", "f", "g"]
    assert html_text.blocks("") == []


@pytest.mark.parametrize("end", ["</head><body>", "<body>", "</head>", ""])
def test_pages_whose_head_has_no_end_tag(end):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>s</style><link href=x>{end}<header>a</header><p>b"
    body = ["body"] if "body" in end else []
    assert html_text.blocks(page) == [(["html", *body, "header"], "a"), (["html", *body, "p"], "b")]


@pytest.mark.parametrize("piece", ["<a ", "<a \"'", "<script ", "<!", "<?x", "<p class='", "<!-- x", "&#", "</p"])
def test_long_pages_of_broken_markup(piece):
    """Made-up pages: tags that never end must not make the rest be read again for each."""
    started = time.time()
    html_text.main_texts([piece * (10**6 // len(piece))], html_text.Labeller())
    assert time.time() - started < 20


def test_main_text_of_held_out_pages(spark):
    pages = spark.read.parquet(f"{tables_dir('sf0.01')}/pages.parquet")
    taught = F.pmod(F.xxhash64("html"), F.lit(2)) == 0
    rows = html_text.extract(pages.filter(~taught), html_text.fit(pages.filter(taught))).collect()
    right = 0
    for r in rows:
        article = " ".join(t for path, t in html_text.blocks(r.html) if any(p.startswith("article") for p in path))
        right += r.main_text == article
    assert right >= 0.97 * len(rows)
    odd = spark.createDataFrame([(None,), ("",)], "html string")
    assert [r.main_text for r in html_text.extract(odd, html_text.Labeller()).collect()] == ["", ""]


def test_gram_model_sums_to_one(spark):
    texts = spark.createDataFrame([("abab abc cab b", "xx", "trusted")], "text string, lang string, side string")
    rows = quality.kneser_ney(quality.count_grams(texts, 3), 3).select("lang", "side", "gram", "alpha", "gamma").toArrow()
    model = quality.Judges(rows, 3).by_language["xx"].trusted
    for context in ("ab", "\x02\x02", "b", ""):
        after = [context + c for c in "abc\x03"]
        # Of full-length grams the model keeps surprises.
        seen = sum(np.exp(-model.surprise([g])) if len(g) == 3 else model.chance(g) for g in after)
        assert seen == pytest.approx(1 - model.even * np.prod([model.gamma[context[k:]] for k in range(len(context) + 1)]))


def test_quality_of_labelled_documents(spark):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = jobs.document_quality(spark, folder).join(labels, "doc_id").filter("lang = 'en' AND quality = 1")
    kept = {r.toxic: r.kept for r in found.groupBy("toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] > 0.95 and kept[1] < 0.05
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None)], "doc_id long, text string, lang string")
    assert [r.kept for r in quality.judge(docs, labels.limit(0)).collect()] == [True, True]


@pytest.mark.parametrize("half", [0, 1])
def test_toxic_documents_of_every_language(spark, half):
    folder = tables_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = quality.judge(docs.select("doc_id", "text", "lang"), labels, held_half=half).join(labels, "doc_id")
    shares = found.filter("lang IS NOT NULL AND (toxic = 1 OR quality = 1)").groupBy("lang", "toxic")
    kept = {(r.lang, r.toxic): r.kept for r in shares.agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert len(kept) >= 8
    assert all(share < 0.05 if toxic else share > 0.95 for (_, toxic), share in kept.items())


def test_copies_do_not_set_a_limit(spark):
    rows = [("trusted", k, ("en", 5.0, k / 10_000)) for k in range(100)] + [("trusted", 100, ("en", 90.0, 0.9))] * 50
    schema = "side string, text long, s struct<model string, perplexity double, aversion double>"
    (limit,) = quality._limits(spark.createDataFrame(rows, schema), 0.98, 0.98)
    assert limit["perplexity"] == 5.0 and limit["aversion"] < 0.01
    assert quality.dividing_value([0.0] * 97 + [0.5, 0.6, 0.7], [0.1, 0.2, 0.3]) == 0.0


def test_large_quality_models_stay_whole(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.unionByName(spark.createDataFrame([(-1, "Und the la maison", None), (-2, " ", "en"), (-3, None, None)], docs.schema))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    sent, joined = (
        {r.doc_id: r for r in quality.judge(docs, labels, most_grams=n).drop("text").collect()} for n in (quality.MODEL_GRAMS, 100)
    )
    assert len(sent) == len(joined) == docs.count()
    for key, row in sent.items():
        assert (joined[key].model, joined[key].kept) == (row.model, row.kept)
        for name in ("perplexity", "aversion") if row.model else ():
            assert joined[key][name] == pytest.approx(row[name], rel=1e-6, abs=1e-9)


def test_distinct_documents_with_null_and_repeated_ids(spark):
    texts = ["one red fox ran home", "two blue whales sing low", "three old maps burn", "four new roads end here"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3]), (None, texts[3]), (8, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline(spark, name):
    folder = tables_dir(name)
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert out.columns[: len(docs.columns)] == docs.columns
    assert 0.3 * docs.count() < out.count() < docs.count()
    assert out.filter("text RLIKE '[0-9a-f]{32,}'").count() == 0
    texts = [r.text for r in out.filter("text IS NOT NULL").select("text").collect()]
    assert len({hashlib.sha256(t.encode()).digest() for t in texts}) >= 0.99 * len(texts)


def test_pipeline_stages_keep_own_columns(spark):
    folder = tables_dir("odd")
    names = ["hits", "item_ids", "n_words", "model", "perplexity", "kept", "spans", "_key", "token.ids"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_chars", F.lit(7).cast("long"))
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names[:-1]})
    docs = docs.withColumnRenamed("_key", "token.ids")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        own = kept.filter("doc_id IS NOT NULL").limit(20).collect()
        assert own and all(r[n] == f"{n}{r.doc_id}" for r in own for n in names[:-2]) and own[0]["token.ids"] == f"_key{own[0].doc_id}"
