"""Finding licence statements in texts.

Named licences are found as phrases. Statements that say the same in other words are found
by an exact set-similarity search: a line matches a template if it holds nearly all of the
template's different words, and so does a window of words a little longer than the template,
wherever lines break. Words are ordered by how many texts have them, the rarest first.
Whatever matches must have one of the template's first few words, so all others are left
out by a look at rare words alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import per_text

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Statements by label. Words are letters, digits and all characters beyond ASCII.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("eupl", "Licensed under the EUPL"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Licensed under CC BY 3.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)
#: Licences that share a template: the words that tell them apart, each with its part of the label.
VARIANTS = {
    "cc-by": (re.compile(rb"\b(?:cc by|attribution)(?: (nc|non ?commercial))?(?: (?:(sa|share ?alike)|(nd|no ?deriv(?:ative)?s)))?\b"), "cc-by{}{}{}", ("-nc", "-sa", "-nd")),
    "gpl": (re.compile(rb"\b(?:(lesser|library)|(affero))? ?general public license\b"), "{}{}gpl", ("l", "a")),
}
#: The share of a template's words that a line must hold.
CONTAINED = 0.9
#: How many times as long as a template the windows are, for comment signs that are words.
WIDER = 1.25
_WORDS = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()
_WORDS_AND_LINES = _WORDS[:10] + b"\n" + _WORDS[11:]

FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def words(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def variants(label: str, found: list[bytes]) -> set[str]:
    """The exact licences that some words name, which match a template of ``label``."""
    if label not in VARIANTS:
        return {label}
    pattern, name, parts = VARIANTS[label]
    return {name.format(*(part if group else "" for part, group in zip(parts, m.groups()))) for m in pattern.finditer(b" ".join(found))} or {label}


class Templates:
    """The templates with their words in a global order, and an index of their prefixes."""

    def __init__(self, templates: tuple[tuple[str, str], ...], frequency: Mapping[bytes, int], contained: float):
        self.rank = {w: i for i, w in enumerate(sorted({w for _, t in templates for w in words(t)}, key=lambda w: (frequency.get(w, 0), w)))}
        self.templates, self.index = [], {}
        for k, (label, text) in enumerate(templates):
            order = sorted(set(words(text)), key=self.rank.__getitem__)
            needed = math.ceil(contained * len(order) - 1e-9)
            self.templates.append((label, {w: i for i, w in enumerate(order)}, needed, math.ceil(WIDER * len(words(text)))))
            for w in order[:len(order) - needed + 1]:
                self.index.setdefault(w, []).append(k)

    def held(self, line: list[bytes]) -> Iterator[tuple[int, int]]:
        """Each template that a line of words holds, and how many words they share."""
        found = sorted(self.rank.keys() & set(line), key=self.rank.__getitem__)
        seen = set()
        for at, word in enumerate(found):
            for k in self.index.get(word, ()):
                if k in seen:
                    continue
                seen.add(k)  # this is the first word that both have
                _, order, needed, _ = self.templates[k]
                if len(found) < needed or 1 + min(len(found) - at, len(order) - order[word]) - 1 < needed:
                    continue  # too few words are left in either
                shared = sum(w in order for w in found)
                if shared >= needed:
                    yield k, shared

    def matches(self, line: list[bytes]) -> Iterator[tuple[str, float]]:
        """Labels and containment of each template that a line of words holds."""
        for k, shared in self.held(line):
            for name in variants(self.templates[k][0], line):
                yield name, shared / len(self.templates[k][1])

    def matches_across_lines(self, found: list[bytes]) -> Iterator[tuple[str, float]]:
        """Labels and largest containment of each template that a window of the words of a
        text holds. Only templates that the whole text holds are looked for."""
        for k, _ in self.held(found):
            label, order, needed, width = self.templates[k]
            window, inside, most, best = deque(), Counter(), 0, slice(0)
            for at, word in enumerate(found):
                if word not in order:
                    continue
                window.append((at, word))
                inside[word] += 1
                while window[0][0] <= at - width:
                    _, left = window.popleft()
                    inside[left] -= 1
                    if not inside[left]:
                        del inside[left]
                if len(inside) > most:
                    most, best = len(inside), slice(window[0][0], at + 1)
            if most >= needed:
                for name in variants(label, found[best]):
                    yield name, most / len(order)

    def scan(self, text: str) -> tuple:
        """The values of :data:`FIELDS` for one text."""
        found = words(text)
        joined = b" %b " % b" ".join(found)
        places, labels, score = [], set(), 0.0
        for phrase, label in PHRASES.items():
            sought, before, at, place = b" %b " % phrase.encode(), 0, -1, 0
            while (at := joined.find(sought, at + 1)) >= 0:
                place += joined.count(b" ", before, at)
                before = at
                places.append(place)
                labels.add(label)
                score = 1.0
        base = ",".join(sorted(labels))
        if not self.index.keys().isdisjoint(found):
            lines = text.encode().translate(_WORDS_AND_LINES).split(b"\n")
            for name, share in chain(self.matches_across_lines(found), *(self.matches(line.split()) for line in lines)):
                labels.add(name)
                score = max(score, share)
        return len(found), len(places), min(places, default=None), max(places, default=None), base, ",".join(sorted(labels)), score


def frequencies(df: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many texts each word of a small vocabulary occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for x in batch["text"]:
                if isinstance(x, str):
                    total.update(vocabulary.intersection(words(x)))
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    counted = df.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan(df: DataFrame, id: str = "doc_id", text: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES,
         contained: float = CONTAINED) -> DataFrame:
    """``<id>`` and :data:`FIELDS` for each row of ``df``.

    ``n_base`` counts the places of :data:`PHRASES`, ``first_word`` and ``last_word`` are the
    first and last of their starts, counted in words from 0, and ``base_labels`` are their
    labels. ``labels`` has those of matching templates as well. ``score`` is 1 where a phrase
    stands, else the largest share of a template that a line or window holds, or 0 without a match.
    Null texts are empty and empty texts have no labels. Repeated rows stay.
    """
    vocabulary = {w for _, t in templates for w in words(t)}
    known = Templates(templates, frequencies(df, text, vocabulary), contained)
    found = df.select(F.col(id).alias("id"), per_text(FIELDS, lambda: known.scan)(F.col(text)).alias("found"))
    return found.select(F.col("id").alias(id), "found.*")
