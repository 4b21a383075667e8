"""Deterministic byte automata for sets of simple regular expressions.

A pattern may use literals, ``\\xHH`` escapes, classes, groups, ``|``, ``?``,
``*``, ``+``, ``{n}``, ``{n,}`` and ``{n,m}``; characters are single bytes. All
patterns are compiled together: subset construction, then minimisation, into
one transition array per state.
"""

from __future__ import annotations

from dataclasses import dataclass

ANY_BYTE = frozenset(range(256))


@dataclass(frozen=True)
class Automaton:
    """``rows[s][classes[b]]`` is the state after byte ``b`` in state ``s``;
    ``accepts[s]`` has bit k set when pattern k matches there. State 0 is the
    start; ``dead`` is the state no match can leave, or -1."""

    classes: bytes
    rows: list[list[int]]
    accepts: list[int]
    dead: int


def _parse(pattern: str):
    """The pattern as a tree of ('set', bytes), ('cat', items), ('alt', items)
    and ('rep', item, least, most)."""
    at = 0

    def escaped() -> int:
        nonlocal at
        at += 1
        if pattern[at] == "x":
            at += 3
            return int(pattern[at - 2 : at], 16)
        at += 1
        return ord(pattern[at - 1])

    def char() -> int:
        nonlocal at
        if pattern[at] == "\\":
            return escaped()
        at += 1
        return ord(pattern[at - 1])

    def char_class():
        nonlocal at
        at += 1
        negated = pattern[at] == "^"
        at += negated
        found: set[int] = set()
        while pattern[at] != "]":
            low = high = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = char()
            found.update(range(low, high + 1))
        at += 1
        return ("set", ANY_BYTE - found if negated else frozenset(found))

    def repeated(item):
        nonlocal at
        while at < len(pattern) and pattern[at] in "?*+{":
            if pattern[at] == "{":
                end = pattern.index("}", at)
                least, comma, most = pattern[at + 1 : end].partition(",")
                item = ("rep", item, int(least), int(most) if most else None if comma else int(least))
                at = end + 1
            else:
                item = ("rep", item, int(pattern[at] == "+"), 1 if pattern[at] == "?" else None)
                at += 1
        return item

    def alternatives():
        nonlocal at
        options, items = [], []
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                options.append(("cat", items))
                items = []
                at += 1
                continue
            if pattern[at] == "(":
                at += 1
                item = alternatives()
                at += 1
            elif pattern[at] == "[":
                item = char_class()
            else:
                item = ("set", frozenset([char()]))
            items.append(repeated(item))
        options.append(("cat", items))
        return ("alt", options) if len(options) > 1 else options[0]

    return alternatives()


class _Nfa:
    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree, start: int, backwards: bool) -> int:
        """Add the tree's language from ``start``; returns the state it ends in."""
        kind = tree[0]
        if kind == "set":
            end = self.state()
            self.moves[start].append((tree[1], end))
            return end
        if kind == "cat":
            for item in reversed(tree[1]) if backwards else tree[1]:
                start = self.add(item, start, backwards)
            return start
        end = self.state()
        if kind == "alt":
            for item in tree[1]:
                self.free[self.add(item, start, backwards)].append(end)
            return end
        _, item, least, most = tree
        for _ in range(least):
            start = self.add(item, start, backwards)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(item, loop, backwards)].append(loop)
            start = loop
        for _ in range((most or 0) - least):
            self.free[start].append(end)
            start = self.add(item, start, backwards)
        self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _byte_classes(nfa: _Nfa) -> tuple[bytes, list[int]]:
    """Bytes that no pattern tells apart share a class: the class of every
    byte, and one byte of each class."""
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    kinds: dict[frozenset, int] = {}
    classes, members = bytearray(256), []
    for byte in range(256):
        kind = frozenset(s for s in sets if byte in s)
        if kind not in kinds:
            kinds[kind] = len(members)
            members.append(byte)
        classes[byte] = kinds[kind]
    return bytes(classes), members


def _minimised(rows: list[list[int]], accepts: list[int]) -> tuple[list[list[int]], list[int]]:
    """Merge states that accept the same continuations; state 0 stays first."""
    group, count = list(accepts), 0
    while True:
        names: dict[tuple, int] = {}
        group = [names.setdefault((g, *[group[t] for t in row]), len(names)) for g, row in zip(group, rows)]
        if len(names) == count:
            break
        count = len(names)
    first = {g: s for s, g in reversed(list(enumerate(group)))}
    return [[group[t] for t in rows[first[g]]] for g in range(count)], [accepts[first[g]] for g in range(count)]


def compile_patterns(patterns: list[str], backwards: bool = False, anywhere: bool = False) -> Automaton:
    """One automaton for all patterns. ``backwards`` reads matches from their
    last byte to their first; with ``anywhere`` a match may begin at any byte."""
    nfa = _Nfa()
    start = nfa.state()
    accepting: dict[int, int] = {}
    for k, pattern in enumerate(patterns):
        begin = nfa.state()
        nfa.free[start].append(begin)
        accepting[nfa.add(_parse(pattern), begin, backwards)] = 1 << k
    classes, members = _byte_classes(nfa)
    initial = nfa.closure([start])
    names, todo, rows, accepts = {initial: 0}, [initial], [], []
    for states in todo:
        accept = 0
        for s in states:
            accept |= accepting.get(s, 0)
        accepts.append(accept)
        row = []
        for byte in members:
            reached = {t for s in states for chars, t in nfa.moves[s] if byte in chars}
            target = nfa.closure(reached | ({start} if anywhere else set()))
            if target not in names:
                names[target] = len(names)
                todo.append(target)
            row.append(names[target])
        rows.append(row)
    rows, accepts = _minimised(rows, accepts)
    dead = next((s for s, row in enumerate(rows) if not accepts[s] and all(t == s for t in row)), -1)
    return Automaton(classes, rows, accepts, dead)
