import random
import re

from folioscope.llm import license_scan

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
DOCS = "doc_id long, text string"


def scan(spark, texts):
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "'x' as labels")).collect()
    return [r.asDict() for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_mentions_equal_a_plain_search(spark):
    draw = random.Random(3)
    words = "gnu General PUBLIC license apache cc by mit é ÉMIT 0 nc version".split()
    texts = ["".join(draw.choice(words) + draw.choice([" ", "-", ".\n", "  "]) for _ in range(draw.randint(0, 300))) for _ in range(60)]
    for text, got in zip(texts, scan(spark, texts)):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in BASE.items() for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (got["n_words"], got["n_base"], got["first_word"], got["last_word"], got["base_labels"]) == (
            len(found), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})))
        assert set(got["base_labels"].split(",")) <= set(got["labels"].split(",")) or not got["base_labels"]
        assert 0 <= got["score"] <= 1


def plain(template, optional, filler):
    text = re.sub(r"\[\[(.*?)\]\]", r"\1" if optional else "", template)
    return re.sub(r"\{\{(\d+)\}\}", lambda m: " ".join(["Someone"] * min(filler, int(m[1]))), text)


def test_license_texts_match_with_and_without_optional_words(spark):
    texts, want = [], []
    for label, template in license_scan.TEMPLATES:
        for optional, filler in ((True, 12), (False, 0), (False, 3)):
            texts.append("Before. " + plain(template, optional, filler).upper() + " After.")
            want.append(label)
    for text, label, got in zip(texts, want, scan(spark, texts)):
        assert label in got["labels"].split(","), (label, text)


def test_changed_wording_does_not_match(spark):
    template = dict(license_scan.TEMPLATES)["mit-text"]
    whole = plain(template, False, 2)
    changed = [whole.replace("free of charge", "for a fee"), whole.replace("event shall", "event shall " + "x " * 13), whole[:-9]]
    kept, *others = scan(spark, [whole, *changed])
    assert kept["labels"] == "mit-text" and kept["score"] == 1
    assert all(o["labels"] == "" and o["score"] == 0 for o in others)


def test_documents_without_words(spark):
    for got in scan(spark, [None, "", " .,\n"]):
        assert (got["n_words"], got["n_base"], got["first_word"], got["labels"], got["score"]) == (0, 0, None, "", 0)
    assert scan(spark, []) == []
