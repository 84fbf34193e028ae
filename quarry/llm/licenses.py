"""License scans by template: license texts and notices as people really copy them.

A template is the wording of a license with markup: ``[[ ... ]]`` is a region
that may be left out, ``<<n>>`` up to ``n`` words that everyone replaces, such as
the names of the holders.  A template that begins with ``id`` ends with a whole
identifier: ``MIT`` is none within ``MIT-0``.  Each template is compiled to an automaton over words,
which accepts exactly the texts whose other wording is the license's own.
Case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # of lower-cased bytes
TYPOGRAPHIC = re.compile(rb"\xE2\x80[\x90-\xAF]")  # dashes, quotes and bullets, in UTF-8

#: Mentions of a license, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_COPYRIGHT = "[[copyright [[c]] <<20>>]] [[all rights reserved]]"
_ENDORSE = "be used to endorse or promote products derived from this software without specific prior written permission"
_BSD = (
    f"{_COPYRIGHT} redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met [[1]] redistributions of source code must retain the above copyright notice this "
    "list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright "
    "notice this list of conditions and the following disclaimer in the documentation and or other materials provided with "
    "the distribution [[[[3]] all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by <<20>>]] "
    "[[3 [[removed]] [[deleted]] [[see ftp ftp cs berkeley edu pub 4bsd readme impt license change]]]] "
    f"[[[[3]] [[4]] neither the name <<20>> nor the names of <<4>> contributors may {_ENDORSE}]] "
    f"[[[[3]] [[4]] the [[name]] [[names]] <<20>> may not {_ENDORSE}]] "
    "this software is provided by <<20>> as is and any express or implied warranties including "
    "but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
    "shall <<20>> be liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
    "to procurement of substitute goods or services loss of use data or profits or business interruption however caused and on any "
    "theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of "
    "the use of this software even if advised of the possibility of such damage"
)
_MIT = (
    "[[the]] [[mit license]] " + _COPYRIGHT + """ permission is hereby granted free of charge to any person obtaining
        a copy of this software and associated documentation files the software to deal in the software without restriction
        including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of
        the software and to permit persons to whom the software is furnished to do so subject to the following conditions the
        above copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or
        substantial portions of the software the software is provided as is without warranty of any kind express or implied
        including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
        in no event shall <<20>> be liable for any claim damages or other liability whether in an action of
        contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the
        software"""
)

#: Wording of common licenses and notices, with the label of each.
TEMPLATES = [
    # Both words are often parted by a hyphen.
    *(("mit", _MIT.replace("noninfringement", a).replace("connection", b)) for a in ("noninfringement", "non infringement") for b in ("connection", "connec tion")),
    ("isc", _COPYRIGHT + """ permission to use copy modify and [[or]] distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all copies
        the software is provided as is and <<20>> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall <<20>> be liable for any special direct indirect or
        consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of
        contract negligence or other tortious action arising out of or in connection with the use or performance of this
        software"""),
    ("bsd", _BSD),
    ("apache", """licensed under the apache license version 2 0 [[the license]] you may not use this file except in compliance
        with the license you may obtain a copy of the license at [[https]] [[http]] www apache org licenses license 2 0"""),
    ("gpl", """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
        license as published by the free software foundation either version <<1>> of the license or at your option any later
        version"""),
    ("mit", "[[licensed]] [[released]] under the [[terms of the]] mit license"),
    ("apache", "[[licensed]] [[released]] under the [[terms of the]] apache license [[version]] 2 0"),
    ("gpl", "[[licensed]] [[released]] under the [[terms of the]] [[gnu]] general public license"),
    ("mit", "id: spdx license identifier mit"),
    ("apache", "id: spdx license identifier apache 2 0"),
    ("gpl", "id: spdx license identifier gpl <<2>> [[only]] [[or later]]"),
    ("bsd", "id: spdx license identifier bsd <<1>> clause"),
    ("isc", "id: spdx license identifier isc"),
]

_ANY = None


class Automaton:
    """States are numbered along the template; each has steps by word, by any word, and without one."""

    def __init__(self, template: str):
        self.whole = template.startswith("id: ")
        template = template.removeprefix("id: ")
        self.step: list[tuple[bytes | None, int]] = []  # word that leads from a state to the next one
        self.skip: list[list[int]] = []  # states that may take a state's place
        opened: list[int] = []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|\w+", template):
            here = len(self.step)
            if part == "[[":
                opened.append(here)
                self._add(None, [here + 1])
            elif part == "]]":
                self._add(None, [here + 1])
                self.skip[opened.pop()].append(here)
            elif part[0] == "<":
                stop = here + int(part[2:-2])
                for state in range(here, stop):
                    self._add(_ANY, [stop], steps=True)
            else:
                self._add(part.encode(), [], steps=True)
        self.accepts = len(self.step)
        self.start = self._closed({0})
        self.first = {self.step[s][0] for s in self.start if s < self.accepts and self.step[s][1]}

    def _add(self, word: bytes | None, skip: list[int], steps: bool = False) -> None:
        self.step.append((word, steps))
        self.skip.append(skip)

    def _closed(self, states: set[int]) -> set[int]:
        """``states`` with all that they reach without a word."""
        reached, todo = set(), list(states)
        while todo:
            if (state := todo.pop()) not in reached:
                reached.add(state)
                todo += self.skip[state] if state < self.accepts else []
        return reached

    def ends(self, words: list[bytes], at: int) -> Iterator[int]:
        """Where texts end that begin at ``at`` and that the template accepts, the shortest first."""
        states = self.start
        while states:
            if self.accepts in states:
                yield at
            if at == len(words):
                break
            word = words[at]
            states = self._closed({s + 1 for s in states if s < self.accepts and self.step[s][1] and self.step[s][0] in (_ANY, word)})
            at += 1


class LicenseScanner:
    """Phrases and compiled templates, ready for texts."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.phrases = [(phrase.encode().split(), label) for phrase, label in phrases.items()]
        self.templates = [(label, Automaton(t)) for label, t in templates]
        marks = {w for words, _ in self.phrases for w in words} | {w for _, a in self.templates for w in a.first}
        self.ids = {w: k for k, w in enumerate(sorted(marks), 1)}

    def _marks(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, words, repeat(0)), np.int32, len(words))

    @staticmethod
    def _is_whole(data: bytes, end: int) -> bool:
        """Whether an identifier may end before word ``end``."""
        last = next(islice(WORD.finditer(data), end - 1, None))
        return not re.match(rb"[-._][0-9a-z]", data[last.end() : last.end() + 2])

    def scan(self, text: str | None) -> tuple:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        words = WORD.findall(data)
        n_words, ids = len(words), self._marks(words)
        places, base, full = [], set(), set()
        if ids.any():
            for phrase, label in self.phrases:
                n = len(words) - len(phrase) + 1
                if n > 0:
                    found = np.logical_and.reduce([ids[k : k + n] == self.ids[w] for k, w in enumerate(phrase)])
                    if found.any():
                        places.append(np.flatnonzero(found))
                        base.add(label)
        if b"\xe2\x80" in data:
            data = TYPOGRAPHIC.sub(b" ", data)
            words = WORD.findall(data)
            ids = self._marks(words)
        if ids.any():
            marked = np.flatnonzero(ids).tolist()
            for label, automaton in self.templates:
                ends = (end for at in marked if words[at] in automaton.first for end in automaton.ends(words, at))
                if label not in full and any(not automaton.whole or self._is_whole(data, end) for end in ends):
                    full.add(label)
        at = np.concatenate(places) if places else None
        first, last = (None, None) if at is None else (int(at.min()), int(at.max()))
        score = 1.0 if full else 0.5 if base else 0.0
        return n_words, 0 if at is None else len(at), first, last, ",".join(sorted(base)), ",".join(sorted(base | full)), score


def scan_licenses(text: Column, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None) -> Column:
    """Struct of what each whole text says of licenses.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the
    phrases occur and the words at which the first and last of them start;
    ``base_labels`` of the phrases; ``labels`` with those of the templates that
    match; ``score``: 1 where a template matches, 0.5 for phrases alone, else 0.
    Null and empty texts have no words and null places.
    """
    scanner = LicenseScanner(PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates)
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scanner.scan(t) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License mentions and license texts in every document."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return docs.select("doc_id", scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
