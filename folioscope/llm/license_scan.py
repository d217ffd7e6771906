"""Finds license names, notices and whole license texts in documents.

Licenses are given as templates: plain words must stand as they are, words in
``[[ ]]`` may be missing, and ``{{5}}`` stands for up to five words of any kind,
such as names and years. Templates are compiled into one automaton over words.
Case, punctuation and line breaks don't matter.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from folioscope.llm.flat_text import text_bytes

#: In UTF-8 bytes, after lower-casing A-Z: digits, letters a-z and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Names that count as a mention wherever they stand.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

_NO_WARRANTY_BSD = """
this software is provided by {{12}} as is and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
{{12}} be liable for any direct indirect incidental special exemplary or consequential damages including but not
limited to procurement of substitute goods or services loss of use data or profits or business interruption however
caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage"""
_BSD_TERMS = """
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution"""

#: Exact licenses, by the wording of their notices and texts.
TEMPLATES = [
    ("gpl-2.0", "gnu general public license [[as published by the free software foundation]] [[either]] [[gpl]] version 2"),
    ("gpl-3.0", "gnu general public license [[as published by the free software foundation]] [[either]] [[gpl]] version 3"),
    ("apache-2.0", "apache license version 2 [[0]]"),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0"),
    ("cc-by-4.0", "creative commons attribution 4 0 international [[public]] license"),
    ("mit-text", """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice [[including the next paragraph]] shall be included in all copies or substantial
        portions of the software the software is provided as is without warranty of any kind express or implied including
        but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement in no
        event shall {{12}} be liable for any claim damages or other liability whether in an action of contract tort or
        otherwise arising from out of or in connection with the software or the use or other dealings in the software"""),
    ("isc-text", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    ("bsd-2-clause-text", _BSD_TERMS + _NO_WARRANTY_BSD),
    ("bsd-3-clause-text", _BSD_TERMS + """ [[3]] neither the name of {{12}} nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission"""
        + _NO_WARRANTY_BSD),
]
RESULT = [("n_words", LongType()), ("n_base", LongType()), ("first_word", LongType()), ("last_word", LongType()),
          ("base_labels", StringType()), ("labels", StringType()), ("score", DoubleType())]


class TokenAutomaton:
    """All templates at once. A state is a set of places in templates; what
    follows it on a word is worked out when first needed."""

    KEPT = 100_000

    def __init__(self, templates: list[tuple[str, str]]):
        self._by_word: dict[int, tuple[bytes, int]] = {}
        self._any: dict[int, int] = {}
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._ends: dict[int, int] = {}
        self._places = 0
        starts = [self._compile(number, template) for number, (_, template) in enumerate(templates)]
        self.start = self._closed(starts)
        self.words = {word for word, _ in self._by_word.values()}
        self.first_words = {self._by_word[p][0] for p in self.start if p in self._by_word}
        self._next: dict[tuple[frozenset, bytes | None], tuple[frozenset, list[int]]] = {}

    def _compile(self, number: int, template: str) -> int:
        first = at = self._place()
        opened = []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template):
            if token == "[[":
                opened.append(at)
            elif token == "]]":
                self._skips[opened.pop()].append(at)
            elif token.startswith("{{"):
                before = [at]
                for _ in range(int(token[2:-2])):
                    self._any[at] = at = self._place()
                    before.append(at)
                for place in before[:-1]:
                    self._skips[place].append(at)
            else:
                target = self._place()
                self._by_word[at] = (token.encode(), target)
                at = target
        self._ends[at] = number
        return first

    def _place(self) -> int:
        self._places += 1
        return self._places

    def _closed(self, places: list[int]) -> frozenset:
        found, waiting = set(), list(places)
        while waiting:
            place = waiting.pop()
            if place not in found:
                found.add(place)
                waiting.extend(self._skips.get(place, ()))
        return frozenset(found)

    def after(self, state: frozenset, word: bytes) -> tuple[frozenset, list[int]]:
        """The state after a word, and the numbers of templates that end there."""
        key = (state, word if word in self.words else None)
        if key not in self._next:
            if len(self._next) >= self.KEPT:
                self._next.clear()
            targets = [self._any[p] for p in state if p in self._any]
            targets += [self._by_word[p][1] for p in state if p in self._by_word and self._by_word[p][0] == word]
            found = self._closed(targets)
            self._next[key] = found, sorted(self._ends[p] for p in found if p in self._ends)
        return self._next[key]


def scan_text(text: bytes, automaton: TokenAutomaton) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of words, and ``(template, first word, end)`` of every match.

    Reads word by word, holding only the matches under way."""
    n, found, under_way = 0, [], []
    for n, match in enumerate(WORD.finditer(text.lower()), 1):
        word = match.group()
        if not under_way and word not in automaton.first_words:
            continue
        if word in automaton.first_words:
            under_way.append((n - 1, automaton.start))
        still = []
        for first, state in under_way:
            state, ended = automaton.after(state, word)
            found.extend((number, first, n) for number in ended)
            if state:
                still.append((first, state))
        under_way = still
    return n, found


def covered(spans: list[tuple[int, int]]) -> int:
    """How many places lie in at least one span."""
    total = reached = 0
    for first, end in sorted(spans):
        total += max(0, end - max(first, reached))
        reached = max(reached, end)
    return total


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """What licenses each document names or holds.

    For each row: ``doc_id``, ``n_words``, ``n_base`` (places of ``PHRASES``),
    ``first_word`` and ``last_word`` (the first and last such place, counted in
    words; null without any), ``base_labels``, ``labels`` (those of ``templates``
    too), and ``score``, the share of the words that lie in license wording.
    Null texts are empty: no words, no labels, score 0. Repeated rows and ids each
    keep their row; other columns of ``docs`` are not carried.
    """
    names = [name for name, _ in PHRASES + templates]

    def describe(text: bytes, automaton: TokenAutomaton) -> tuple:
        n, found = scan_text(text, automaton)
        base = [(number, first) for number, first, _ in found if number < len(PHRASES)]
        places = [first for _, first in base]
        return (n, len(base), min(places, default=None), max(places, default=None),
                ",".join(sorted({names[number] for number, _ in base})), ",".join(sorted({names[number] for number, _, _ in found})),
                covered([(first, end) for _, first, end in found]) / n if n else 0.0)

    rows = docs.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], *(StructField(name, kind) for name, kind in RESULT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(PHRASES + templates)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = [describe(data[a:b].tobytes(), automaton) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], schema.names)

    return rows.mapInArrow(run, schema)
