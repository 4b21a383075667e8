"""Find stretches of a text that repeat one phrase over and over.

A suffix automaton of the words holds every phrase once; its suffix links form
a tree. A link-cut tree over it remembers where the phrases of each path ended
last. Appending a word recolours the path of the new text end: each segment it
takes over tells how far back its phrases ended before, and a phrase not longer
than the segment's that ended exactly its own length ago makes a square. Squares
are extended to runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm.text_blocks import repeated, is_in
from strata.llm.word_codes import window_codes, word_codes

SHORTEST = 24  # words
REPEATS = 3
#: A run without its first period is at least this long, and so is each of its repeated stretches.
ECHO = SHORTEST - SHORTEST // REPEATS
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


class SuffixAutomaton:
    """States 1, 2, ... of all phrases of a word sequence; 1 is the empty phrase.
    ``length`` is a state's longest phrase, ``link`` the state of its longest
    suffix elsewhere (0: none), ``ends`` the state of each beginning of the text."""

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, steps, self.ends = [0, 0], [0, 0], [{}, {}], []
        length, link, last = self.length, self.link, 1
        for word in words:
            state, at = len(length), last
            length.append(length[last] + 1)
            link.append(1)
            steps.append({})
            while at and word not in steps[at]:
                steps[at][word] = state
                at = link[at]
            if at:
                target = steps[at][word]
                if length[target] == length[at] + 1:
                    link[state] = target
                else:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    steps.append(dict(steps[target]))
                    link[target] = link[state] = copy
                    while at and steps[at].get(word) == target:
                        steps[at][word] = copy
                        at = link[at]
            self.ends.append(state)
            last = state


class LastEnds:
    """A link-cut tree over suffix links. Each preferred path is a splay tree
    ordered by depth; the number at its root says where its phrases ended last."""

    def __init__(self, automaton: SuffixAutomaton) -> None:
        size = len(automaton.link)
        self.length = automaton.length
        self.up = list(automaton.link)  # parent in the splay tree, at its root the state above the path
        self.left, self.right, self.ended = [0] * size, [0] * size, [-1] * size

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[z] == y and z:
            left[z] = x
        elif right[z] == y and z:
            right[z] = x
        else:  # y was the root of its path
            self.ended[x] = self.ended[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (y := up[x]) and (left[y] == x or right[y] == x):
            if (z := up[y]) and (left[z] == y or right[z] == y):
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)

    def append(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Let all suffixes of a text end there. Yields, from the longest suffix to
        the shortest, where each path's phrases ended before and its longest one."""
        below = 0
        while state:
            self._splay(state)
            yield self.ended[state], self.length[state]
            if rest := self.right[state]:
                self.ended[rest] = self.ended[state]
            self.right[state] = below
            below, state = state, self.up[state]
        self.ended[below] = end


def _runs(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of the long runs."""
    automaton = SuffixAutomaton(words)
    ends, reached = LastEnds(automaton), {}
    for end, state in enumerate(automaton.ends):
        segments = [*ends.append(state, end), (-1, 0)]
        for (before, longest), (_, shorter) in zip(segments, segments[1:]):
            period = end - before
            # Up to ``shorter`` words, a phrase ended later than ``before``: the period would not be the smallest.
            if before < 0 or not shorter < period <= longest or reached.get(period, -1) >= end:
                continue
            start, stop = end - 2 * period + 1, end + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            reached[period] = stop - 1
            if stop - start >= max(SHORTEST, REPEATS * period):
                yield start, stop - start, period


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run of at least 24 words that
    holds its smallest period three times, by start and then period.

    Every word of a run lies in ``ECHO`` words that the text holds twice. Other
    words can't be in one, so the automaton reads only the stretches between them.
    """
    if len(words) < SHORTEST:
        return []
    codes = window_codes(word_codes(words), ECHO)
    twice = np.flatnonzero(is_in(codes, repeated(codes)))
    if not len(twice):
        return []
    cuts = np.flatnonzero(np.diff(twice) > ECHO) + 1
    found = []
    for part in np.split(twice, cuts):
        begin, numbers = int(part[0]), {}
        stretch = [numbers.setdefault(w, len(numbers)) for w in words[begin : int(part[-1]) + ECHO]]
        found += [(begin + start, length, period) for start, length, period in _runs(stretch)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(text: Column) -> Column:
    """A text's number of words, its runs, and the text without the repeats: the
    words that no run holds behind its first period, joined by spaces. Runs are
    maximal, count at least 24 words and three periods, and are numbered in words
    from 0. A NULL or empty text has no words and no runs; texts are judged one by
    one, so repeated rows and other columns don't matter. Memory grows with the
    longest repetitive stretch of a single text."""

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = find_runs(words)
            kept = words
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period : start + length] = False
                kept = [words[i] for i in np.flatnonzero(keep)]
            named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
            out.append((len(words), named, b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return found(text)
