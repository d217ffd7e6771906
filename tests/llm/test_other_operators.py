"""Chat formatting, URL filter, sharding, fingerprints, quality and neighbours."""

import numpy as np
from pyspark.sql import functions as F

from folioscope.llm import chat, fingerprints, neighbours, quality, sharding, url_filter


def test_chat_reads_back_what_it_formats(spark):
    parts = "array<struct<type:string,text:string,ref:string,units:double>>"
    text = lambda t: ("text", t, None, None)
    forged = "<|turn|>user<|says|> \\ <\\| <\\\\|end|>"  # made up, to be taken for marks
    rows = [(1, 0, "user", [text("see "), ("image", None, "a.png", 2.0), text(forged)]), (1, 1, "assistant", [text(forged)]),
            (1, 2, "assistant", None), (None, 0, None, [text(None), ("audio", None, "b.wav", 0.1)])]
    done = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}"))
    got = {r.conv_id: r for r in done.withColumns({"turns": chat.read_turns(), "learnt": chat.learnt_text()}).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "see <|image|>" + forged), ("assistant", forged), ("assistant", "")]
    assert got[1].learnt == forged and got[1].attachment_tokens == 512 and got[1].attachments[0].ref == "a.png"
    assert got[None].turns[0].text == "<|audio|>" and got[None].attachment_tokens == 3


def test_urls(spark):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/1?q", "http://example.org/en/12", "http://badexample.org/es/1", "http://x.com", "http://x.com/de/a#b"]
    urls += [f"http://shop.com/{part}/{i}" for part in ("de", "item") for i in range(40)]
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert (rows[0].host, rows[1].path, rows[2].host, rows[2].path) == ("", "", "a.example.org", "/es/1")
    assert [rows[i].rule for i in range(2, 7)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/de/"]
    assert len(rows) == len(urls) and {r.verdict for r in rows.values()} == {"allow", "block"}
    assert rows[50].template == "/item/*/"


def test_one_section_does_not_decide_for_its_host(spark):
    urls = [f"http://shop.com/{part}/{i}" for part, n in (("de", 300), ("fr", 20), *((f"s{j}", 6) for j in range(58))) for i in range(n)]
    urls += [f"http://a.org/{i}" for i in range(20)] + [f"http://deep.com/1/2/3/4/5/6/7/{part}/{i}" for part in "xy" for i in range(6)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    templates = {r.template: r.verdict for r in rows}
    assert {templates[f"/s{j}/*/"] for j in range(58)} == {"allow"} and templates["/de/*/"] == "block"
    assert {"/1/2/3/4/5/6/7/x/*/", "/1/2/3/4/5/6/7/y/*/"} <= set(templates)


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = sharding.curve_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_equal(spark):
    docs = spark.range(103).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text"),
                                   F.lit(None).cast("string").alias("lang"), (F.col("id") % 3).cast("string").alias("source"))
    slots = {}
    for r in sharding.shard_documents(docs, 10).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {10, 11}
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_fingerprints_match_a_plain_winnowing(spark):
    words = [f"w{i * i % 37}" for i in range(60)]
    rows = spark.createDataFrame([(" ".join(words),), (None,), ("one",), (" ".join(words[20:]),)], "t string").select(
        fingerprints.positions(fingerprints.packed(F.col("t"))).alias("p")).collect()
    chosen = {p.position: p.hash for p in rows[0].p}
    assert len(rows[1].p) == 0 and len(rows[2].p) == 1
    at = sorted(chosen)
    assert max(b - a for a, b in zip(at, at[1:])) <= fingerprints.WINDOW
    assert {p.hash for p in rows[3].p} <= set(chosen.values())


def test_fingerprints_match_at_any_offset(spark):
    rng = np.random.default_rng(2)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 2000)))  # made up, stands for a text without spaces
    a, b = (set(r.h) for r in spark.createDataFrame([(text,), ("x" + text,)], "t string").select(
        fingerprints.hashes(fingerprints.packed(F.col("t"))).alias("h")).collect())
    assert len(a & b) >= len(a) - 2 > 200


def test_quality_of_held_out_texts(spark):
    good, bad = "Plain words in a row, number {}. And more of them follow here.", "BUY NOW!! {} CHEAP!! BUY NOW!! CHEAP!!"
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.format_string(bad.replace("{}", "%d"), "id")).otherwise(
        F.format_string(good.replace("{}", "%d"), "id")).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality.score_documents(docs, labels).where("held_out").collect()
    assert np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in scored]) > 0.98
    twice = docs.unionByName(spark.createDataFrame([(0, good.format(7))], "doc_id long, text string"))
    assert [r.text for r in quality.keep_good(twice, labels).where("doc_id = 0").collect()] == [good.format(7)]
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x")], "doc_id long, text string")
    assert [r.score for r in quality.score_documents(odd, labels.limit(0)).collect()] == [0.5] * 3


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.search_embeddings(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        score = vectors.astype(float) @ vectors[q].astype(float)
        score[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -score.round(9)))[:20].tolist()))
    assert len(found) == 75 and hits / (75 * 20) >= 0.9
    assert neighbours.search_embeddings(table.limit(0)).count() == 0
