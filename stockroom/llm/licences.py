"""Finding licence text in files: fixed phrases, and spans of licence templates.

All templates go into one suffix automaton over their words. Reading a file's
words through it gives, at each word, the longest passage ending there that
occurs in some template (the matching statistics). Long passages are chained
per template, in the same order on both sides, so a notice with changed or
missing words still counts as one span.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from stockroom.llm.corpus import alnum_words, map_texts

# Phrases whose every occurrence is reported, by label.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# The words by which common licences are granted, by label (SPDX-style ids).
TEMPLATES = {
    "apache-2.0": (
        "licensed under the apache license version 2.0",
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
    ),
    "cc-by-4.0": ("this work is licensed under a creative commons attribution 4.0 international license",),
    "cc-by-nc-4.0": ("licensed under cc by nc 4.0",),
    "cc-by-sa-4.0": ("licensed under cc by sa 4.0",),
    "gpl-2.0": ("licensed under the gnu general public license version 2",),
    "gpl-3.0": (
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ),
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2.0",),
}

MIN_MATCH = 4  # words in a passage worth chaining
MAX_GAP = 12  # words that may lie between two passages of one span
MIN_COVERAGE = 0.75  # share of a template's words that a span must cover


@dataclass
class _State:
    length: int = 0
    link: int = -1
    after: dict[int, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)  # (template, end) of each occurrence


class SuffixAutomaton:
    """The suffix automaton of several word sequences, with their occurrences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State()]
        for k, sequence in enumerate(sequences):
            last = 0
            for end, word in enumerate(sequence, 1):
                last = self._extend(last, word)
                self.states[last].ends.append((k, end))
        for s in sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length):
            link = self.states[self.states[s].link]
            link.ends.extend(self.states[s].ends)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].after:  # another sequence already goes this way
            known = states[last].after[word]
            if states[known].length == states[last].length + 1:
                return known
            return self._clone(last, word, known)
        new = len(states)
        states.append(_State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].after:
            states[at].after[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
            return new
        known = states[at].after[word]
        if states[known].length != states[at].length + 1:
            known = self._clone(at, word, known)
        states[new].link = known
        return new

    def _clone(self, at: int, word: int, known: int) -> int:
        states = self.states
        copy = len(states)
        states.append(_State(states[at].length + 1, states[known].link, dict(states[known].after)))
        states[known].link = copy
        while at >= 0 and states[at].after.get(word) == known:
            states[at].after[word] = copy
            at = states[at].link
        return copy

    def matches(self, words: list[int], min_length: int):
        """Passages that cannot grow to the right: (end, length, occurrences)."""
        state = length = 0
        for i, word in enumerate([*words, 0]):
            if word in self.states[state].after:
                state, length = self.states[state].after[word], length + 1
                continue
            if length >= min_length:
                yield i, length, self.states[state].ends
            while state >= 0 and word not in self.states[state].after:
                state = self.states[state].link
            if state < 0:
                state = length = 0
            else:
                length = self.states[state].length + 1
                state = self.states[state].after[word]


class LicenceFinder:
    def __init__(self, phrases: dict[str, str], templates: dict[str, tuple[str, ...]]):
        self.vocabulary: dict[bytes, int] = {}

        def code(text: str) -> list[int]:
            return [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in alnum_words(text)]

        self.phrases = [(label, code(text)) for label, text in phrases.items()]
        self.templates = [(label, code(text)) for label, texts in templates.items() for text in texts]
        self.automaton = SuffixAutomaton([words for _, words in self.templates])

    def codes(self, text: str | None) -> np.ndarray:
        """Each word's number among the licence words, 0 for all others."""
        words = alnum_words(text)
        known = self.vocabulary.get
        return np.fromiter((known(w, 0) for w in words), dtype=np.int32, count=len(words))

    def places(self, codes: np.ndarray) -> list[tuple[int, str]]:
        """The start and label of every occurrence of a phrase."""
        found = []
        for label, phrase in self.phrases:
            if len(codes) >= len(phrase):
                at = np.flatnonzero(codes[: len(codes) - len(phrase) + 1] == phrase[0])
                for k, word in enumerate(phrase):
                    at = at[codes[at + k] == word]
                found += [(i, label) for i in at.tolist()]
        return sorted(found)

    def spans(self, codes: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Spans covered by a template: first word, end, label, share of the template."""
        # A passage holds licence words only, so shorter runs of them cannot contain one.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes > 0, [False]])))
        by_template: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < MIN_MATCH:
                continue
            for stop, length, ends in self.automaton.matches(codes[start:end].tolist(), MIN_MATCH):
                for k, template_end in ends:
                    by_template.setdefault(k, []).append((start + stop - length, template_end - length, length))
        found = []
        for k, passages in by_template.items():
            label, template = self.templates[k]
            for start, end, covered in _chains(passages):
                if covered >= MIN_COVERAGE * len(template):
                    found.append((start, end, label, covered / len(template)))
        return sorted(found)


def _chains(passages: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Join passages that follow one another in file and template: (start, end, words covered)."""
    open_chains: list[list[int]] = []  # start, end in the file, end in the template, covered
    done = []
    for start, at, length in sorted(set(passages)):
        done += [c for c in open_chains if start - c[1] > MAX_GAP]
        open_chains = [c for c in open_chains if start - c[1] <= MAX_GAP]
        # Passages may share words at their border; those count once.
        fitting = [(c[3], c) for c in open_chains if start + length > c[1] and at + length > c[2] and start > c[0]]
        if fitting:
            chain = max(fitting, key=lambda x: x[0])[1]
            overlap = max(0, chain[1] - start, chain[2] - at)
            if overlap < length:
                chain[1:] = [start + length, at + length, chain[3] + length - overlap]
                continue
        open_chains.append([start, start + length, at + length, length])
    return [(c[0], c[1], c[3]) for c in done + open_chains]


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, tuple[str, ...]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence phrases and template spans of each file.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased, counted from 0. Columns: the id, ``n_words``, ``places``
    (array of start and label, one for every occurrence of a phrase) and
    ``spans`` (array of start, end, label and share of the template covered).
    Null and empty texts have no words. Repeated rows each get a row; other
    columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def make():
        finder = LicenceFinder(phrases, templates)

        def scan(texts):
            counts, places, spans = [], [], []
            for text in texts:
                codes = finder.codes(text)
                counts.append(len(codes))
                places.append([{"start": i, "label": label} for i, label in finder.places(codes)])
                spans.append(
                    [{"start": a, "end": b, "label": label, "share": s} for a, b, label, s in finder.spans(codes)]
                )
            return counts, places, spans

        return scan

    columns = (
        "n_words long, places array<struct<start:int,label:string>>, "
        "spans array<struct<start:int,end:int,label:string,share:double>>"
    )
    return map_texts(docs, columns, make, id_col, text_col)
