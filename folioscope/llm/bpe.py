"""Byte-pair encoding and decoding of text columns, in batches.

The rules of a tokenizer file (its vocabulary, merges, splitting style and
special tokens) are applied to all words of a block of texts at once: texts
are split into words by comparing neighbouring character classes, each
distinct word is encoded once, and the symbols of all new words lie in one
flat array. In each merge round the pairs of neighbouring symbols are looked
up by binary search over the sorted keys of all mergeable pairs, and every
word merges its pair of lowest rank. Ids equal those of the ``tokenizers``
library for the two supported styles:

* words that keep a leading space, bytes kept as they are;
* lower-cased words without white space, ending in an end-of-word mark.

Null and empty texts have no tokens. Strings that name a special token become
that token, as the library does by default.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from folioscope.llm.flat_text import ranges, row_blocks, text_bytes, word_hashes

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
KNOWN_WORDS = 400_000


@lru_cache(maxsize=2)
def character_classes(own_engine: bool) -> np.ndarray:
    """The class of every code point: by this Python's Unicode version, or by
    that of the library's pattern engine, which files with split patterns of
    their own rely on."""
    classes = np.full(0x110000, OTHER, np.uint8)
    chars = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):
        if own_engine:
            pattern = Split(Regex(rf"\p{{{name}}}+"), "removed", invert=True)
            found = "".join(part for part, _ in pattern.pre_tokenize_str("".join(chars)))
        else:
            found = "".join(c for c in chars if unicodedata.category(c)[0] == name)
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    for code in (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000):
        classes[code] = SPACE
    return classes


@lru_cache(maxsize=1)
def _lower_codes() -> np.ndarray:
    """Lower-case code points; the one letter that becomes two is left out."""
    codes = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and c != 0x130], np.uint32)
    lower = np.arange(0x110000, dtype=np.uint32)
    lower[codes] = np.frombuffer(Lowercase().normalize_str(codes.tobytes().decode("utf-32-le")).encode("utf-32-le"), np.uint32)
    return lower


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    printable Latin-1 characters stand for themselves, the rest follow from
    code point 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """Encodes and decodes blocks of texts by the rules of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        self.end_mark = model.get("end_of_word_suffix") or ""
        self.keeps_spaces = not self.end_mark
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        to_byte = byte_symbols()
        self.first = np.zeros((2, 256), np.int64)
        for char, byte in to_byte.items():
            self.first[0, byte] = vocab[char]
            self.first[1, byte] = vocab[char + self.end_mark]
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        names = {i: content.encode() for content, i in self.special.items()}
        for token, i in vocab.items():
            if i not in names:
                bare = token.removesuffix(self.end_mark) if self.end_mark else token
                ended = b" " if self.end_mark and token != bare else b""
                names[i] = bytes(to_byte[c] for c in bare) + ended
        pieces = [names.get(i, b"") for i in range(self.size)]
        self.token_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.token_ends = np.cumsum([len(p) for p in pieces])
        self._forget()

    def _forget(self) -> None:
        """Empties the store of encoded words, which only saves work."""
        self.known = np.empty(0, np.uint64)
        self.known_start, self.known_count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.known_ids = np.empty(0, np.int32)

    def _segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut around special tokens, with each part's row and whether it
        is such a token."""
        if not any(s in text for text in texts for s in self.special):
            return texts, np.arange(len(texts)), np.zeros(len(texts), bool)
        parts = [(part, row, i % 2 == 1) for row, text in enumerate(texts)
                 for i, part in enumerate(self._special_pattern.split(text))]
        return [p[0] for p in parts], np.array([p[1] for p in parts]), np.array([p[2] for p in parts])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each."""
        parts, rows, special = self._segments(texts)
        if self.end_mark:
            parts = [p if s else unicodedata.normalize("NFC", p).replace("İ", "i̇") for p, s in zip(parts, special)]
        lengths = np.array([len(p) for p in parts], np.int64)
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        if self.end_mark:
            lower = _lower_codes()[codes]
            codes = np.where(np.repeat(special, lengths), codes, lower) if special.any() else lower
        starts, ends = self._words(codes, lengths, special)
        part_of = np.searchsorted(np.cumsum(lengths), starts, "right")
        hashes = word_hashes(codes, starts, ends)
        distinct, where, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._look_up(distinct, codes, starts[where], ends[where], special[part_of[where]])
        counts = self.known_count[at][inverse]
        ids = self.known_ids[ranges(self.known_start[at][inverse], counts)]
        return ids, np.bincount(rows[part_of], counts, len(texts)).astype(np.int64)

    def _words(self, codes, lengths, special) -> tuple[np.ndarray, np.ndarray]:
        """Where words start and end."""
        kind = character_classes(bool(self.end_mark))[codes]
        first = np.zeros(len(codes) + 1, bool)
        first[np.cumsum(lengths) - lengths] = True
        last = first[1:].copy()
        last[-1] = True
        first = first[:-1]
        before = np.concatenate(([0], kind[:-1]))
        after = np.concatenate((kind[1:], [SPACE]))
        changed = first | (kind != before)
        quote = np.flatnonzero((codes == 39) & changed & ~last)
        if self.keeps_spaces:
            spaced = np.concatenate(([False], codes[:-1] == 32)) & ~first
            quote = quote[~spaced[quote]]
            start = changed & ~(spaced & (kind != SPACE))
            start |= (kind == SPACE) & ~last & (after != SPACE)
        else:
            start = (changed | (kind == NUMBER)) & (kind != SPACE)
        if len(quote):
            padded = np.concatenate((codes, np.zeros(2, np.uint32)))
            one, two = padded[quote + 1], padded[quote + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ~last[quote + 1] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
            start[quote[short | long] + 1] = False
            rest = np.concatenate((quote[short] + 2, quote[long] + 3))
            rest = rest[rest < len(codes)]
            start[rest[kind[rest] == LETTER]] = True
        if special.any():
            inside = np.repeat(special, lengths)
            start[inside] = first[inside]
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(codes))
        if not self.keeps_spaces:
            stops = np.flatnonzero(np.append((kind == SPACE) & (~np.repeat(special, lengths)), True))
            ends = np.minimum(ends, stops[np.searchsorted(stops, starts)])
        return starts, ends

    def _look_up(self, hashes, codes, starts, ends, special) -> np.ndarray:
        """Places of words in the store; words not yet there are encoded."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = at == len(self.known)
        new[~new] = self.known[at[~new]] != hashes[~new]
        if new.any():
            ids, counts = self._encode_words(codes, starts[new], ends[new], special[new])
            known = np.concatenate((self.known, hashes[new]))
            order = np.argsort(known, kind="stable")
            begun = len(self.known_ids) + np.cumsum(counts) - counts
            self.known = known[order]
            self.known_start = np.concatenate((self.known_start, begun))[order]
            self.known_count = np.concatenate((self.known_count, counts))[order]
            self.known_ids = np.concatenate((self.known_ids, ids.astype(np.int32)))
            at = np.searchsorted(self.known, hashes)
        return at

    def _encode_words(self, codes, starts, ends, special) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over the symbols of all given words."""
        letters = codes[ranges(starts, ends - starts)]
        data = np.frombuffer(letters.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"), np.uint8)
        width = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        chars = np.cumsum(ends - starts)
        until = np.cumsum(width)[chars - 1]
        word = np.repeat(np.arange(len(starts)), np.diff(until, prepend=0))
        symbols = self.first[0][data]
        symbols[until - 1] = self.first[1][data[until - 1]]
        done_words, done_symbols = [], []
        if special.any():
            for i in np.flatnonzero(special):
                done_words.append(np.array([i]))
                text = codes[starts[i]:ends[i]].tobytes().decode("utf-32-le")
                done_symbols.append(np.array([self.special[text]]))
            keep = ~special[word]
            word, symbols = word[keep], symbols[keep]
        none = len(self.keys)
        rank = np.append(self._ranks(word, symbols, np.arange(len(word) - 1)), none) if len(word) else word
        while len(word):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
            active = lowest < none
            if not active.all():
                done_words.append(word[~active])
                done_symbols.append(symbols[~active])
                word, symbols, rank, lowest = word[active], symbols[active], rank[active], lowest[active]
            merge = np.flatnonzero(rank == lowest)
            if not len(merge):
                continue
            place = np.arange(len(merge))  # of overlapping pairs every other one merges, from the left
            place -= np.maximum.accumulate(np.where(np.diff(merge, prepend=-2) != 1, place, 0))
            merge = merge[place % 2 == 0]
            symbols[merge] = self.merged[rank[merge]]
            keep = np.ones(len(word), bool)
            keep[merge + 1] = False
            word, symbols, rank = word[keep], symbols[keep], rank[keep]
            at = merge - np.arange(len(merge))
            changed = np.concatenate((at[at < len(word) - 1], at[at > 0] - 1))
            rank[-1] = none
            rank[changed] = self._ranks(word, symbols, changed)
        if not done_words:
            return np.empty(0, np.int64), np.zeros(len(starts), np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts)).astype(np.int64)

    def _ranks(self, word, symbols, at) -> np.ndarray:
        """Merge ranks of the pairs that begin at ``at``; the number of merges
        where a pair doesn't merge."""
        pair = np.where(word[at] == word[at + 1], symbols[at] * self.size + symbols[at + 1], -1)
        found = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[found] == pair, self.ranks[found], len(self.keys))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each row of ids. Bytes that are no UTF-8 become the
        replacement character; ids outside the vocabulary add nothing."""
        known = (ids >= 0) & (ids < self.size)
        ids = np.where(known, ids, 0)
        ends = self.token_ends[ids]
        sizes = np.where(known, ends - np.where(ids > 0, self.token_ends[ids - 1], 0), 0)
        data = self.token_bytes[ranges(ends - sizes, sizes)].tobytes()
        until = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(until[:-1], until[1:])]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once in each worker."""
    return Tokenizer(path)


def encode(docs: DataFrame, path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Adds the token ids of ``text`` as an array column, replacing a column of
    that name."""
    kept = docs.drop(into)
    schema = StructType([*kept.schema.fields, StructField(into, ArrayType(IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for first, end in row_blocks(text_bytes(column)[1]):
                rows = batch.slice(first, end - first)
                ids, counts = tokenizer(path).encode([t or "" for t in column.slice(first, end - first).to_pylist()])
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, into])

    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Adds the text that an array column of token ids stands for; a null array
    is empty text."""
    kept = docs.drop(into)
    schema = StructType([*kept.schema.fields, StructField(into, StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, end in row_blocks(np.concatenate(([0], np.cumsum(counts)))):
                rows = batch.slice(first, end - first)
                flat = lists.slice(first, end - first).flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                texts = pa.array(tokenizer(path).decode(flat, counts[first:end]), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, into])

    return kept.mapInArrow(run, schema)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids (decimal, joined
    by commas) and of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), path).drop("text"), path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
