"""Licence scan: notice phrases, identifier tags and what they allow together.

One Aho-Corasick automaton finds every notice phrase and the tag
``SPDX-License-Identifier:`` in a single pass over a text's words.  The
expression after a tag is read with a shunting-yard parser.

Null and empty texts have no words, no labels and the neutral score 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases (as lower-case words) that are counted, with the label each stands for.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Further phrases that only add labels.
MORE_NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache-2.0",
    "boost software license": "bsl-1.0",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0-1.0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software": "unlicense",
}
# How freely a text under a label may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "0bsd": 1.0, "apache": 1.0, "apache-2.0": 1.0, "bsd": 1.0, "bsl-1.0": 1.0, "cc0-1.0": 1.0, "isc": 1.0, "mit": 1.0,
    "public-domain": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "artistic": 0.7, "cc-by-sa": 0.7, "cddl": 0.6, "epl": 0.6, "lgpl": 0.6, "mpl": 0.6, "mpl-2.0": 0.6,
    "eupl": 0.5, "gpl": 0.4, "agpl": 0.3, "sspl": 0.2, "cc-by-nd": 0.2, "cc-by-nc": 0.2,
    "reserved": 0.0,
}
UNKNOWN = 0.5
_TAG = "spdx license identifier"
_LABELS = NOTICES | MORE_NOTICES

# Bytes that stay in words: digits, letters in lower case, and all beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def identifier_freedom(identifier: str) -> float:
    """Freedom of one licence identifier; versions and suffixes fall back to the family."""
    name = identifier.lower().removesuffix("+").removesuffix("-only").removesuffix("-or-later")
    while name:
        if name in FREEDOM:
            return FREEDOM[name]
        name = name.rpartition("-")[0]
    return UNKNOWN


def read_expression(text: str) -> tuple[list[str], float] | None:
    """Identifiers and freedom of a licence expression; None when it is malformed.

    The reader of an ``or`` may choose, so the freest side counts; under ``and``
    both bind; ``with`` adds an exception, which leaves the licence's freedom.
    """
    output: list[float] = []
    operators: list[str] = []
    names: list[str] = []

    def apply(op: str) -> None:
        right, left = output.pop(), output.pop()
        output.append(max(left, right) if op == "or" else min(left, right) if op == "and" else left)

    operand_next = True
    for token in _TOKEN.findall(text):
        word = token.lower()
        if word in _STRENGTH or word == ")":
            if operand_next:
                return None
            while operators and operators[-1] != "(" and (word == ")" or _STRENGTH[operators[-1]] >= _STRENGTH[word]):
                apply(operators.pop())
            if word == ")":
                if not operators:
                    return None
                operators.pop()
            else:
                operators.append(word)
                operand_next = True
        elif not operand_next:
            break  # prose after the expression
        elif word == "(":
            operators.append(word)
        else:
            exception = bool(operators) and operators[-1] == "with"
            if not exception:
                names.append(word)
            output.append(1.0 if exception else identifier_freedom(word))
            operand_next = False
    if operand_next or "(" in operators:
        return None
    while operators:
        apply(operators.pop())
    return names, output[0]


def _automaton():
    import ahocorasick
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, *MORE_NOTICES, _TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _longest(hits: list[tuple[int, str]]) -> set[str]:
    """Phrases found outside longer ones: "lesser general public license" hides the licence named in its end."""
    found, reach = set(), -1
    for at, phrase in sorted(hits, key=lambda hit: (hit[0], -len(hit[1]))):
        if at + len(phrase) > reach:
            found.add(phrase)
            reach = at + len(phrase)
    return found


def scan_text(text: str | None, automaton) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one whole text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in automaton.iter(line)]
    if not hits:
        return len(words), 0, None, None, "", "", UNKNOWN
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    base = [int(np.searchsorted(spaces, at)) for at, phrase in hits if phrase in NOTICES]
    base_labels = {NOTICES[p] for _, p in hits if p in NOTICES}
    labels = base_labels | {MORE_NOTICES[p] for p in _longest(hits) if p in MORE_NOTICES}
    scores = [FREEDOM[_LABELS[p]] for p in _longest(hits) if p != _TAG]
    if any(p == _TAG for _, p in hits):
        for expression in _EXPRESSION.findall(text):
            if read := read_expression(expression):
                labels = labels.union(read[0])
                scores.append(read[1])
    return (len(words), len(base), min(base, default=None), max(base, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(scores, default=UNKNOWN))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: words, notices counted and placed, labels and a freedom score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the phrases
    of ``NOTICES``; ``labels`` adds the other phrases and tagged identifiers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [scan_text(text.as_py(), automaton) for text in batch.column(1)]
            columns = zip(*rows) if rows else [()] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, _TYPES))],
                                             ["doc_id", *_NAMES])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, n_base bigint, "
              "first_word bigint, last_word bigint, base_labels string, labels string, score double")


_NAMES = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
