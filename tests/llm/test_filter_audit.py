import itertools
import random
import re

from folioscope.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: Invented texts, each of which fails other filters.
TEXTS = [None, "", "word " * 250, " ".join(f"w{i}" for i in range(250)), "BIG " * 10 + " ".join(f"w{i}" for i in range(200)),
         "a $ b", " ".join(f"é{i}" for i in range(200)), "\n".join(f"W{i}" for i in range(199)), "same text", " ".join("ab")]


def fails(text, doc_id, first_id):
    words = WORDS.findall(text)
    return [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search(r"[#$%&*|]", text)), doc_id is not None and doc_id > first_id]


def replayed(docs, labels):
    """Applies the filters one after the other, in every order."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good, toxic = ({i for i, *mark in labels if mark[k] == 1 and i is not None} for k in (0, 1))
    rows = [(doc_id, part or "", fails(text or "", doc_id, first.get(text or ""))) for doc_id, text, part in docs]
    out = []
    for part in {p for _, p, _ in rows}:
        mine = [(i, f) for i, p, f in rows if p == part]
        steps, removed_in_all = [], [0] * 5
        for order in itertools.permutations(range(5)):
            left = mine
            for step, k in enumerate(order, 1):
                gone, left = [r for r in left if r[1][k]], [r for r in left if not r[1][k]]
                removed_in_all[k] += len(gone)
                steps.append((part, "".join("ABCDE"[i] for i in order), step, len(left), len(gone), sum(f[k] for _, f in mine) - len(gone),
                              sum(f[k] and sum(f) == 1 for _, f in mine), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), k))
        out += [(*s[:-1], removed_in_all[s[-1]]) for s in steps]
    return sorted(out)


def test_steps_equal_applying_the_filters_in_every_order(spark):
    draw = random.Random(5)
    docs = [(i, draw.choice(TEXTS), draw.choice(["a", "b", "", None])) for i in range(120)]
    docs += [docs[3], docs[3], (None, "same text", "a"), (7, "other text of the same id", "b")]
    labels = [(i, draw.randint(0, 1), draw.randint(0, 1)) for i in range(0, 120, 2)] + [(4, 1, 1), (4, 0, None), (None, 1, 1)]  # a label without id marks nothing
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 as failed", "2 as part"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, got.collect())) == replayed(docs, labels)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
