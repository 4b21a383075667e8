"""Find credentials in texts with one combined automaton.

All rules are compiled into one deterministic automaton that reads a text once,
from its last byte to its first, and marks where matches of each rule begin.
Only the matches themselves are read again, forwards, to find their ends.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.byte_automaton import compile_patterns

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if it has ``min_length`` characters and
    its last, repeated part (``+`` at the pattern's end) has ``min_tail``.
    ``rest`` is a regular expression for what belongs to the secret behind it."""

    kind: str
    pattern: str
    min_length: int = 1
    min_tail: int = 1
    rest: str = ""


def _either_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))

#: Assignments of a value to a telling name, cloud access key ids, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", rf"({_NAMES})[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+", min_tail=8),
    Rule("access", "AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", "[0-9a-f]{32,}", min_length=32),
)

# What stands between the lines of a key: line ends (also written as \n), indents, quotes, comment marks.
_GAP = r"(?:[\s\"'+/,;>#*|]|\\[nrt])*+"
_LINE_END = r"(?=[ \t\"'+,;]*+(?:[\r\n]|\\[nr]|\Z))"
# A private key below its first line: all up to the END line, unless a sentence ends or
# another block begins before it. Without an END line, the base64 runs that follow: long
# ones, ones that no word looks like, and a last one that ends its line.
_KEY_BODY = (
    r"(?:[^-.]|-(?!----)|\.(?! ))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20?[^\s\\]*+)*+"
    rf"(?:{_GAP}(?:[A-Za-z0-9+/]{{32,}}+|(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/]{{8,}}+)=*+)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/]++=*+{_LINE_END})?"
)

#: Private keys, source-hosting tokens and signed web tokens.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY_BODY),
    Rule("host_token", "gh[oprsu]_[A-Za-z0-9]+", min_length=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=40),
)
RULES = BASE_RULES + MORE_RULES


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of each rule."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        patterns = [r.pattern for r in rules]
        self.rules = rules
        starts = compile_patterns(patterns, backwards=True, anywhere=True)
        self.start_classes = starts.classes
        self.start_rows, self.start_accepts = starts.rows, starts.accepts
        self.ends = compile_patterns(patterns)
        self.rests = [re.compile(r.rest.encode()) for r in rules]

    def _starts(self, data: bytes) -> list[tuple[int, int]]:
        """(offset, rules that match from there), in ascending order."""
        rows = self._linked_rows()
        codes = data.translate(self.start_classes)[::-1]
        accepts = map(itemgetter(-1), accumulate(codes, getitem, initial=rows[0]))
        return list(filter(itemgetter(1), zip(range(len(data), -1, -1), accepts)))[::-1]

    def _linked_rows(self) -> list[list]:
        """States as lists of the states that follow, each with its accepted
        rules at the end: stepping is then plain indexing."""
        if "_rows" not in self.__dict__:
            rows: list[list] = [[] for _ in self.start_rows]
            for row, targets, accept in zip(rows, self.start_rows, self.start_accepts):
                row.extend(rows[t] for t in targets)
                row.append(accept)
            self._rows = rows
        return self._rows

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_rows"}

    def _end(self, data: bytes, at: int, rule: int) -> tuple[int, int]:
        """Offsets behind the rule's shortest and longest match from ``at``."""
        a, state, bit, shortest, longest = self.ends, 0, 1 << rule, 0, at
        while at < len(data) and state != a.dead:
            state = a.rows[state][a.classes[data[at]]]
            at += 1
            if a.accepts[state] & bit:
                longest = at
                shortest = shortest or at
        return shortest, longest

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) in characters, by start and then by rule."""
        data = (text or "").encode("utf-8", "surrogatepass")
        free, found = [0] * len(self.rules), []
        for at, accepts in self._starts(data):
            for k, rule in enumerate(self.rules):
                if accepts >> k & 1 and at >= free[k]:
                    shortest, free[k] = self._end(data, at, k)
                    if rule.rest and (rest := self.rests[k].match(data, free[k])):
                        free[k] = rest.end()
                    if free[k] - at >= rule.min_length and free[k] - shortest + 1 >= rule.min_tail:
                        found.append((rule.kind, at, free[k]))
        if found and len(data) != len(text):
            length = lambda start, end: len(data[start:end].decode("utf-8", "surrogatepass"))
            chars, seen, moved = 0, 0, []
            for kind, start, end in found:
                chars += length(seen, start)
                seen = start
                moved.append((kind, chars, chars + length(start, end)))
            return moved
        return found


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text as an array of (kind, start, end), characters
    counted from 0, end exclusive, ordered by start and then by rule. A NULL or
    empty text has none."""
    scanner = Scanner(rules)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.scan(t)] for t in texts])

    return spans(text)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret replaced by ``mark``.
    Overlapping secrets are replaced together; a NULL text stays NULL."""
    scanner = Scanner()

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            parts, at = [], 0
            for _, start, end in scanner.scan(t):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            out.append(t if not parts else "".join(parts) + t[at:])
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, redacted(F.col(text)))
