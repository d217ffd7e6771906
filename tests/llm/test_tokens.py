"""Token ids against the tokenizers library, and packing."""

import os
import random
from collections import Counter
from functools import lru_cache
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from folioscope.llm import bpe, packing

ODD = ["", "a  ", "  a", "''s", "don't 'sample's's", "'m\n\n b", "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>", " \t\n x",
       "ΑΣ İstanbul É é", "a" * 50, "1234 5 ٣٤", "\x1c a\x85b", "日本語テキスト", "👍🏽 hi!!'s"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(["a", "s", "t", "'", "'re", " ", "\n", "1", "!", "é", "ll", "<|endoftext|>", "日"], k=9)) for _ in range(2000)]
    own, library = bpe.Tokenizer(path(name)), Tokenizer.from_file(path(name))
    ids, counts = own.encode(texts)
    assert ids.tolist() == [i for e in library.encode_batch(texts, add_special_tokens=False) for i in e.ids]
    if name.startswith("byte"):
        assert own.decode(ids, counts) == texts


def test_regular_patterns_are_told_apart():
    own, library = bpe.Tokenizer(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    for size in (1024, 4096):
        # Thue-Morse words: of the parities of 0, 1, 2, ..., and the other way round
        word = "".join("ab"[i.bit_count() % 2] for i in range(size))
        texts = [word, word.translate(str.maketrans("ab", "ba"))]
        assert own.encode(texts)[0].tolist() == [i for text in texts for i in library.encode(text, add_special_tokens=False).ids]


def test_encode_and_decode_columns(spark):
    docs = spark.createDataFrame([(1, "hello world", 5), (2, None, 6)], "doc_id long, text string, token_ids int")
    rows = bpe.decode(bpe.encode(docs, path("byte_bpe_50k.json")), path("byte_bpe_50k.json")).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == ["hello world", ""] and len(rows[0].token_ids) == 2


def test_plans_use_every_piece_once():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 64): rng.randint(1, 9) for _ in range(rng.randint(0, 20))}
        planned, used = packing.plan(counts, 64), {}
        for lengths, n in planned:
            assert sum(lengths) <= 64
            for length in lengths:
                used[length] = used.get(length, 0) + n
        assert used == counts


def test_reduction_fixes_only_what_is_best():
    stock = packing.Stock({60: 2, 4: 1, 3: 2, 30: 4})
    assert packing.fixed_sets(stock, 64)[0] == ((60, 4), 1)


def fewest(lengths, capacity):
    """The fewest sequences that hold all pieces, by trying every set that holds
    the longest."""
    @lru_cache(maxsize=None)
    def best(left):
        if not left:
            return 0
        rest, found = left[1:], len(left)
        for n in range(len(rest) + 1):
            for chosen in set(combinations(range(len(rest)), n)):
                if left[0] + sum(rest[i] for i in chosen) <= capacity:
                    found = min(found, 1 + best(tuple(x for i, x in enumerate(rest) if i not in chosen)))
        return found

    return best(tuple(sorted(lengths, reverse=True)))


def test_reduction_never_needs_more_sequences():
    rng = random.Random(3)
    cases = [[2, 2, 3, 5, 5]] + [[rng.randint(1, 10) for _ in range(rng.randint(1, 7))] for _ in range(1500)]
    for lengths in cases:
        stock = packing.Stock(Counter(lengths))
        fixed = packing.fixed_sets(stock, 10)
        left = [length for length, n in stock.counts.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + fewest(left, 10) == fewest(lengths, 10), lengths


def test_packed_sequences_have_no_gaps(spark):
    texts = [None, "", *("word " * n for n in (1, 5, 700, 2047, 2048, 5000)), *["same text"] * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sequences, pieces = {}, {}
    for r in packing.pack(docs, path("word_bpe_49k.json")).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
    for places in (*sequences.values(), *pieces.values()):
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 2048 and len(pieces) == len(texts)
    assert packing.pack(docs.limit(0), path("word_bpe_49k.json")).count() == 0
