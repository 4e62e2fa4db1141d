"""License notices by phrases and by template.

A template is wording with markup: ``[words]`` may be left out, and ``{n}``
stands for up to n words of any kind. It is compiled into an automaton over
words, which accepts a place only if all mandatory words match exactly.

Null and empty texts have no words, no labels and score 0.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import ALPHANUMERIC, LOWER, owners, shingles, slices, tokens

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}

BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met [1] redistributions of source code must retain the above copyright "
    "notice this list of conditions and the following disclaimer [2] redistributions in binary form must "
    "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
    "documentation and or other materials provided with the distribution ")
BSD_DISCLAIMER = (
    "this software is provided by {20} as is and any express or implied warranties including but not limited to "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
    "shall {20} be liable for any direct indirect incidental special exemplary or consequential damages including "
    "but not limited to procurement of substitute goods or services loss of use data or profits or business "
    "interruption however caused and on any theory of liability whether in contract strict liability or tort "
    "including negligence or otherwise arising in any way out of the use of this software even if advised of the "
    "possibility of such damage")

# Each template begins with two mandatory words.
TEMPLATES = {
    "gpl-notice": "licensed under the gnu [lesser] general public license version {1}",
    "apache-2.0": "licensed under the apache license version 2 0 [the license]",
    "cc-by-nc-4.0": "licensed under [the] cc by nc 4 0 [license]",
    "mit-notice": "released under the [terms of the] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files [the software] to deal in the software without restriction "
                "including without limitation the rights to use copy modify merge publish distribute sublicense "
                "and or sell copies of the software and to permit persons to whom the software is furnished to do "
                "so subject to the following conditions the above copyright notice and this permission notice "
                "[including the next paragraph] shall be included in all copies or substantial portions of the "
                "software the software is provided as is without warranty of any kind express or implied including "
                "but not limited to the warranties of merchantability fitness for a particular purpose and "
                "noninfringement in no event shall {20} be liable for any claim damages or other liability whether "
                "in an action of contract tort or otherwise arising from out of or in connection with the software "
                "or the use or other dealings in the software",
    "bsd-2-clause-text": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause-text": BSD_CONDITIONS + "[3] neither the name of {20} nor the names of its contributors may be "
                         "used to endorse or promote products derived from this software without specific prior written permission " + BSD_DISCLAIMER,
    "all-rights-reserved": "all rights reserved",
}


def word_hashes(text: str) -> list[int]:
    for _, _, data, offsets in slices(pa.array([text])):
        return tokens(LOWER[data], offsets, ALPHANUMERIC)[0].tolist()


class Template:
    """Automaton of one template: states are numbered by the words before them."""

    def __init__(self, markup: str):
        self.steps: list[tuple[int | None, bool]] = []   # word (None: any), mandatory
        self.skips: dict[int, int] = {}                  # state before an optional part: after it
        for optional, many, plain in re.findall(r"\[([^\]]*)\]|\{(\d+)\}|([^\[{]+)", markup):
            start = len(self.steps)
            if many:
                for k in range(int(many)):
                    self.skips[start + k] = start + int(many)
                    self.steps.append((None, False))
                continue
            self.steps += [(h, not optional) for h in word_hashes(optional or plain)]
            if optional:
                self.skips[start] = len(self.steps)
        self.mandatory = sum(m for _, m in self.steps)
        assert all(m for _, m in self.steps[:2]), "a template begins with two mandatory words"

    def match(self, words: list[int]) -> float:
        """Largest share of the mandatory words matched from the first word on; 1 accepts."""
        states, best = {0: 0}, 0
        for word in [*words[:len(self.steps)], None]:
            for s in sorted(states):
                while s in self.skips:
                    n, s = states[s], self.skips[s]
                    states[s] = max(n, states.get(s, 0))
            best = max([best, *states.values()])
            if len(self.steps) in states:
                return 1.0
            states = {s + 1: n + self.steps[s][1] for s, n in states.items()
                      if word is not None and self.steps[s][0] in (None, word)}
            if not states:
                break
        return best / self.mandatory


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document its word count, phrase places, labels and best template match."""
    def run(batches):
        phrases = [(np.array(word_hashes(p), np.uint64), label) for p, label in PHRASES.items()]
        templates = [(name, Template(markup)) for name, markup in TEMPLATES.items()]
        longest = max(len(t.steps) for _, t in templates)
        opening = {}
        for name, t in templates:
            pair = shingles(np.array([t.steps[0][0], t.steps[1][0]], np.uint64), 2)[0]
            opening.setdefault(int(pair), []).append((name, t))
        pairs = np.array(sorted(opening), np.uint64)
        for batch in batches:
            rows = []
            for a, b, data, offsets in slices(batch.column(1)):
                hashes, _, _, first = tokens(LOWER[data], offsets, ALPHANUMERIC)
                own = owners(first)
                found = [[int(n), 0, None, None, set(), set(), 0.0] for n in np.diff(first)]
                for phrase, label in phrases:
                    n = len(hashes) - len(phrase) + 1
                    if n <= 0:
                        continue
                    hit = own[:n] == own[len(phrase) - 1:]
                    for k, word in enumerate(phrase):
                        hit &= hashes[k:k + n] == word
                    for i in np.flatnonzero(hit).tolist():
                        row, place = found[own[i]], i - int(first[own[i]])
                        row[1] += 1
                        row[2] = place if row[2] is None else min(row[2], place)
                        row[3] = place if row[3] is None else max(row[3], place)
                        row[4].add(label)
                two = shingles(hashes, 2)
                for i in np.flatnonzero(np.isin(two, pairs)).tolist():
                    words = hashes[i:min(i + longest, int(first[own[i] + 1]))].tolist()
                    for name, t in opening[int(two[i])] if len(words) > 1 else ():
                        share = t.match(words)
                        found[own[i]][6] = max(found[own[i]][6], share)
                        if share == 1:
                            found[own[i]][5].add(name)
                rows += [(n, k, x, y, ",".join(sorted(base)), ",".join(sorted(base | more)), s)
                         for n, k, x, y, base, more, s in found]
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")
