"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state with a self-loop on every base symbol, then applies the
merges in order. For a merge of ``u`` and ``v``, every state with a transition on ``u`` gains a
transition on ``uv`` to the target of ``v``, and the transitions on ``u`` are redirected to a copy
of their target that has no transition on ``v``.

All transitions on a token share a target state, so the table stores only each token's target and
each state's disallowed tokens. The latter are stored as sorted ranges of table columns.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Exclusive upper bound on the code points of the symbols that make up token labels.
NUM_SYMBOLS = 512

_NO_TOKEN = -1
# Vectorised encoding advances words in lockstep, so a few long words would delay the whole batch.
_MAX_VECTORISED_LENGTH = 96


class Automaton(NamedTuple):
    """A DFA transition table with the start state in row 0, plus a trie of token labels."""

    columns: np.ndarray
    target_rows: np.ndarray
    """For each token, the offset of its target state's row in the flattened table."""
    gaps: np.ndarray
    """Start and end offsets of the ranges in the flattened table that have no transition."""
    edges: np.ndarray
    """For each trie node, the key ``parent * NUM_SYMBOLS + symbol``, increasing with node index."""
    longest: np.ndarray
    """For each trie node, the longest token that is a prefix of the node's string."""
    shorter: np.ndarray
    """For each token, the longest token that is a proper prefix of its label."""
    lengths: np.ndarray

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning tokens and per-word token offsets.

        A word's tokens form the unique path from the start state whose labels concatenate to the
        word. The search tries longer labels first. Each prefix matches at most one path, so no
        position is entered twice and the running time is linear in the word length.
        """
        token_by_end = np.full(len(symbols) + 1, _NO_TOKEN, np.int32)
        starts, stops = offsets[:-1], offsets[1:]
        is_long = stops - starts > _MAX_VECTORISED_LENGTH
        is_short = ~is_long & (stops > starts)
        self._walk_together(symbols, starts[is_short], stops[is_short], token_by_end)
        scalar_automaton = self._make(map(memoryview, self))
        for start, stop in zip(starts[is_long], stops[is_long]):
            path = scalar_automaton.walk(symbols[start:stop].tolist())
            token_by_end[start + np.cumsum(self.lengths[path])] = path
        ends = np.flatnonzero(token_by_end != _NO_TOKEN)
        return token_by_end[ends], np.searchsorted(ends, offsets, side="right")

    def walk(self, word: Sequence[int]) -> list[int]:
        """Encode a single word. This is the scalar equivalent of `encode`."""
        columns, target_rows, gaps, edges, longest, shorter, lengths = self
        path, position = [], 0
        while position < len(word):
            node = 0
            for cursor in range(position, len(word)):
                edge = node * NUM_SYMBOLS + word[cursor]
                if edges[child := bisect_right(edges, edge) - 1] != edge:
                    break
                node = child
            token = longest[node]
            while True:
                row = target_rows[path[-1]] if path else 0
                if token == _NO_TOKEN:
                    token = path.pop()
                    position -= lengths[token]
                elif bisect_right(gaps, row + columns[token]) % 2 == 0:
                    break
                token = shorter[token]
            path.append(token)
            position += lengths[token]
        return path

    def _walk_together(
        self,
        symbols: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        token_by_end: np.ndarray,
    ) -> None:
        """Encode words in lockstep, writing each token to ``token_by_end`` at its end position."""
        position, token = start.copy(), self._longest_at(symbols, start, stop)
        while len(position):
            must_backtrack = token == _NO_TOKEN
            token[must_backtrack] = token_by_end[position[must_backtrack]]
            token_by_end[position[must_backtrack]] = _NO_TOKEN
            position[must_backtrack] -= self.lengths[token[must_backtrack]]

            row = np.where(
                position == start, 0, self.target_rows[token_by_end[position]]
            )
            is_allowed = (
                np.searchsorted(self.gaps, row + self.columns[token], side="right") % 2
                == 0
            )
            can_advance = is_allowed & ~must_backtrack
            position[can_advance] += self.lengths[token[can_advance]]
            token_by_end[position[can_advance]] = token[can_advance]
            token = self.shorter[token]
            token[can_advance] = self._longest_at(
                symbols, position[can_advance], stop[can_advance]
            )

            unfinished = position < stop
            start, stop, position, token = (
                x[unfinished] for x in (start, stop, position, token)
            )

    def _longest_at(
        self, symbols: np.ndarray, cursor: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        cursor, node, active = (
            cursor.copy(),
            np.zeros(len(cursor), np.int64),
            np.arange(len(cursor)),
        )
        while len(active := active[cursor[active] < stop[active]]):
            edge = node[active] * NUM_SYMBOLS + symbols[cursor[active]]
            child = np.searchsorted(self.edges, edge, side="right") - 1
            found = self.edges[child] == edge
            active = active[found]
            node[active], cursor[active] = child[found], cursor[active] + 1
        return self.longest[node]


def compile_merges(
    vocabulary: Mapping[str, int], merges: Sequence[tuple[str, str]]
) -> Automaton:
    """Compile BPE merges into an automaton.

    Each merge must create a new token from single characters or tokens created by earlier merges.
    """
    rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
    symbols = [token for label, token in vocabulary.items() if len(label) == 1]
    vocab_size = max(vocabulary.values()) + 1
    _validate_merge_order(symbols, rules)

    # A merged token is disallowed wherever its left token is. Placing a token's descendants in the
    # columns after it, in reverse merge order, keeps those not yet created in a contiguous range.
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(rules):
        subtree_sizes[left] += subtree_sizes[merged]
    columns = [0] * vocab_size
    pending_end = [0] * vocab_size
    next_column = 0
    for symbol in symbols:
        columns[symbol], next_column = next_column, next_column + subtree_sizes[symbol]
        pending_end[symbol] = next_column

    targets = dict.fromkeys(symbols, array("I"))
    for left, right, merged in rules:
        disallowed_range = columns[right], pending_end[right]
        pending_end[merged] = pending_end[left]
        columns[merged] = pending_end[left] = pending_end[left] - subtree_sizes[merged]
        both_reachable = left in targets and right in targets
        if both_reachable and bisect_right(targets[left], columns[right]) % 2 == 0:
            targets[merged] = targets[right]
            targets[left] = _without_arcs(targets[left], *disallowed_range)

    labels = {label: token for label, token in vocabulary.items() if token in targets}
    return Automaton(
        np.array(columns),
        *_build_transition_table(targets, vocab_size),
        *_build_label_trie(labels, vocab_size),
    )


def _validate_merge_order(
    symbols: list[int], rules: list[tuple[int, int, int]]
) -> None:
    known_tokens = set(symbols)
    for rank, (left, right, merged) in enumerate(rules):
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"merge {rank} uses a token before it is made, or makes one again"
            )
        known_tokens.add(merged)


def _without_arcs(gaps: array, start: int, stop: int) -> array:
    """Return a copy of a state without the transitions in columns ``[start, stop)``."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, stop)
    bounds = [bound for bound, index in ((start, low), (stop, high)) if index % 2 == 0]
    return gaps[:low] + array(gaps.typecode, bounds) + gaps[high:]


def _build_transition_table(
    targets: dict[int, array], vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a table row to each distinct state and return ``target_rows`` and ``gaps``."""
    row_offsets = {b"": 0}
    target_rows = np.zeros(vocab_size, np.int64)
    gaps = array("q")
    for token, state in targets.items():
        if (state_key := state.tobytes()) not in row_offsets:
            row_offsets[state_key] = len(row_offsets) * (vocab_size + 1)
            gaps.frombytes(
                (row_offsets[state_key] + np.array(state, np.int64)).tobytes()
            )
        target_rows[token] = row_offsets[state_key]
    return target_rows, np.array(gaps, np.int64)


def _build_label_trie(
    labels: dict[str, int], vocab_size: int
) -> tuple[np.ndarray, ...]:
    prefixes = {label[: end + 1] for label in labels for end in range(len(label))}
    nodes, edges, longest = {"": 0}, [-1], [_NO_TOKEN]
    for prefix in sorted(prefixes, key=lambda text: (len(text), text)):
        parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
        edges.append(parent * NUM_SYMBOLS + ord(prefix[-1]))
        longest.append(labels.get(prefix, longest[parent]))
    shorter = np.full(vocab_size, _NO_TOKEN)
    lengths = np.zeros(vocab_size, np.int64)
    for label, token in labels.items():
        shorter[token], lengths[token] = longest[nodes[label[:-1]]], len(label)
    return np.array(edges), np.array(longest), shorter, lengths
