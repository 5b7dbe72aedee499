"""Find all runs in a sequence in O(n log^2 n), using a suffix automaton with its suffix links in a link-cut tree.

Each state is coloured with the end position of its substrings' last occurrence. Appending a symbol recolours the path
from the new state to the root, which consists of a few single-colour segments. The deepest state of a segment gives
the length of the longest common suffix ending at the previous and the new position. If that suffix covers the distance
between the two, a square (tandem repeat) ends here with that distance as its period. The repetition is extended by
each further symbol, and is a run (maximal repetition) once a symbol breaks the period.

Symbols are non-negative integers. States and edges are integer ids, stored in flat arrays of four bytes per entry.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

_NONE, _ROOT = 0, 1


def _unset_array(size: int) -> array:
    return array("i", [_NONE]) * size


class _ColouredTree:
    """A link-cut tree in which each preferred path has one colour, stored at the root of its splay tree."""

    def __init__(self, capacity: int):
        self._left, self._right, self._up, self._colour = (
            _unset_array(capacity) for _ in range(4)
        )

    def attach(self, leaf: int, parent: int) -> None:
        """Link the new node ``leaf`` as a child of ``parent``."""
        self._up[leaf] = parent

    def insert_above(self, node: int, child: int) -> None:
        """Insert the new ``node`` between ``child`` and its parent, sharing the child's preferred path and colour."""
        self._splay(child)
        left_subtree = self._left[child]
        self._left[node], self._up[left_subtree] = left_subtree, node
        self._left[child], self._up[node] = node, child

    def recolour(self, leaf: int, colour: int) -> list[tuple[int, int]]:
        """Expose and recolour the path from a new ``leaf`` to the root. Return each segment's deepest node and old colour."""
        right = self._right
        parents = self._up
        colours = self._colour
        segments, child, node = [], leaf, parents[leaf]
        while node != _NONE:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]], right[node] = colours[node], child
            child, node = node, parents[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        old_root = node
        while left[parent := parents[node]] == node or right[parent] == node:
            old_root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                old_root = grandparent
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)
        self._colour[node] = self._colour[old_root]

    def _rotate(self, node: int) -> None:
        left = self._left
        right = self._right
        parents = self._up
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = opposite_side[node]
        same_side[parent], parents[inner_child] = inner_child, parent
        opposite_side[node], parents[parent], parents[node] = parent, node, grandparent


class _TransitionTable:
    """Transitions stored as a linked list per state. Most states have just one edge, so only older edges are hashed."""

    def __init__(self, num_states: int):
        self.target = _unset_array(1)
        self._sibling = _unset_array(1)
        self._symbol = array("i", [-1])
        self._states = num_states
        self._newest = _unset_array(num_states)
        self._older: dict[int, int] = {}

    def find(self, state: int, symbol: int) -> int:
        """Return the outgoing edge of ``state`` for ``symbol``, or ``_NONE`` if there is none."""
        edge = self._newest[state]
        return (
            edge
            if self._symbol[edge] == symbol
            else self._older.get(symbol * self._states + state, _NONE)
        )

    def add(self, state: int, symbol: int, target: int) -> None:
        """Add a transition from ``state`` to ``target``. ``state`` must not already have an edge for ``symbol``."""
        if (previous_edge := self._newest[state]) != _NONE:
            self._older[self._symbol[previous_edge] * self._states + state] = (
                previous_edge
            )
        self._newest[state] = len(self.target)
        self.target.append(target)
        self._sibling.append(previous_edge)
        self._symbol.append(symbol)

    def copy(self, source: int, destination: int) -> None:
        """Copy all transitions from ``source`` to the new state ``destination``."""
        edge = self._newest[source]
        while edge != _NONE:
            self.add(destination, self._symbol[edge], self.target[edge])
            edge = self._sibling[edge]


class SuffixAutomaton:
    """An online suffix automaton for up to ``capacity`` symbols that tracks each substring's last end position."""

    def __init__(self, capacity: int):
        max_states = 2 * capacity + 3
        self._length = _unset_array(max_states)
        self._link = _unset_array(max_states)
        self._edges = _TransitionTable(max_states)
        self._tree = _ColouredTree(max_states)
        self._last = self._highest = _ROOT

    def append(self, symbol: int) -> list[tuple[int, int]]:
        """Append ``symbol``. Return each earlier position where a suffix last ended, with the longest such suffix's length."""
        length = self._length
        link = self._link
        edges = self._edges
        state = self._last
        new_state = self._new_state(length[self._last] + 1, _ROOT)
        while state != _NONE and (edge := edges.find(state, symbol)) == _NONE:
            edges.add(state, symbol, new_state)
            state = link[state]
        if state != _NONE:
            target = edges.target[edge]
            link[new_state] = (
                target
                if length[target] == length[state] + 1
                else self._split(target, state, symbol)
            )
        self._last = new_state
        self._tree.attach(new_state, link[new_state])
        return [
            (end, length[deepest])
            for deepest, end in self._tree.recolour(new_state, length[new_state])
        ]

    def _split(self, target: int, state: int, symbol: int) -> int:
        """Clone ``target`` for those of its substrings that extend ``state`` and its suffixes by ``symbol``."""
        link, edges = self._link, self._edges
        clone = link[target] = self._new_state(self._length[state] + 1, link[target])
        edges.copy(target, clone)
        self._tree.insert_above(clone, target)
        while edges.target[edge := edges.find(state, symbol)] == target:
            edges.target[edge], state = clone, link[state]
        return clone

    def _new_state(self, length: int, link: int) -> int:
        self._highest = state = self._highest + 1
        self._length[state], self._link[state] = length, link
        return state


def find_maximal_runs(symbols: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and smallest period of each maximal repetition spanning at least two periods."""
    automaton = SuffixAutomaton(len(symbols))
    for end, symbol in enumerate(symbols, 1):
        for previous_end, match_length in automaton.append(symbol):
            period = end - previous_end
            if period <= match_length and (
                end == len(symbols) or symbols[end] != symbols[previous_end]
            ):
                yield previous_end - match_length, match_length + period, period
