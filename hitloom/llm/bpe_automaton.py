"""Byte-pair encoding (BPE) as a deterministic finite automaton (DFA) over tokens.

The DFA accepts exactly the token sequences that applying the merges can produce (Berglund,
Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). It starts as one state with
a self-loop for every base token. Each merge of ``left`` and ``right`` then modifies it as follows:

- each transition on ``left`` gains a sibling on the merged token, whose target is that of ``right``;
- transitions on ``left`` are redirected to a copy of their target with no transition on ``right``.

Every word corresponds to exactly one accepted path, and that path is its encoding.

A dense state-by-token table would take gigabytes. However, all transitions on a token share one
target state, and each state is missing only a few transitions. A merged token's columns are
allocated from a block reserved by its left token, so a merge always removes one contiguous range.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from hitloom.llm.batches import sizes_to_offsets, concat_ranges

Merge = tuple[int, int, int]

START_STATE = 0


@dataclass(frozen=True)
class _Trie:
    """A trie of each token's expansion into base tokens. Node 0 is the root."""

    width: int
    edges: np.ndarray  # node * width + base token, sorted
    children: np.ndarray  # child node of each edge
    tokens: np.ndarray  # token id ending at each node, or -1

    @classmethod
    def of(cls, expansions: dict[int, tuple[int, ...]], width: int) -> "_Trie":
        children, token_by_node = {}, {}
        for token, expansion in expansions.items():
            node = 0
            for symbol in expansion:
                node = children.setdefault(node * width + symbol, len(children) + 1)
            token_by_node[node] = token
        tokens = np.full(len(children) + 1, -1)
        tokens[list(token_by_node)] = list(token_by_node.values())
        edges = sorted(children)
        return cls(
            width, np.array(edges), np.array([children[edge] for edge in edges]), tokens
        )

    def occurrences(
        self, symbols: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every token match with ``end <= limits[start]``."""
        matches = []
        starts = ends = np.arange(len(symbols))
        nodes = np.zeros_like(starts)
        while len(starts):
            edges = nodes * self.width + symbols[ends]
            edge_idx = np.minimum(
                np.searchsorted(self.edges, edges), len(self.edges) - 1
            )
            has_edge = self.edges[edge_idx] == edges
            starts = starts[has_edge]
            ends = ends[has_edge] + 1
            nodes = self.children[edge_idx[has_edge]]
            is_token = self.tokens[nodes] >= 0
            matches.append(
                (starts[is_token], ends[is_token], self.tokens[nodes[is_token]])
            )
            active = ends < limits[starts]
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return tuple(map(np.concatenate, zip(*matches)))


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA's transition tables. ``step`` and ``encode`` are vectorized."""

    targets: np.ndarray  # target state of each token
    columns: np.ndarray  # column index of each token
    gaps: (
        np.ndarray
    )  # bounds of each range of missing transitions, as state * n_tokens + column
    trie: _Trie

    @classmethod
    def compile(cls, n_tokens: int, merges: Sequence[Merge]) -> "TokenAutomaton":
        """Build the DFA from ``(left, right, merged)`` ids in priority order.

        Ids that no merge produces are base tokens.
        """
        block_sizes = [1] * n_tokens
        for left, _, merged in reversed(merges):
            block_sizes[left] += block_sizes[merged]
        base_tokens = sorted(set(range(n_tokens)) - {merged for _, _, merged in merges})
        columns = dict(
            zip(
                base_tokens,
                sizes_to_offsets(
                    [block_sizes[token] for token in base_tokens]
                ).tolist(),
            )
        )
        expansions = {token: (token,) for token in base_tokens}
        # Target state of each token. A state is identified by the sorted bounds of its gaps.
        target_gaps = [()] * n_tokens

        for left, right, merged in merges:
            if left not in columns or right not in columns or merged in columns:
                raise ValueError(
                    "every token must be made by one merge, from earlier tokens"
                )
            gap = columns[right], columns[right] + block_sizes[right]
            block_sizes[left] -= block_sizes[merged]
            columns[merged] = columns[left] + block_sizes[left]
            gap_idx = bisect_right(target_gaps[left], gap[0])
            # Skip unreachable merges, where earlier merges keep the pair from ever being adjacent.
            if gap_idx % 2 == 0 and left in expansions and right in expansions:
                expansions[merged] = expansions[left] + expansions[right]
                target_gaps[merged] = target_gaps[right]
                target_gaps[left] = (
                    target_gaps[left][:gap_idx] + gap + target_gaps[left][gap_idx:]
                )

        state_ids = {
            gaps: state_id
            for state_id, gaps in enumerate(dict.fromkeys([(), *target_gaps]))
        }
        rows = [
            state_id * n_tokens + np.array(gaps, np.int64)
            for gaps, state_id in state_ids.items()
        ]
        return cls(
            targets=np.array([state_ids[gaps] for gaps in target_gaps]),
            columns=np.array([columns[token] for token in range(n_tokens)]),
            gaps=np.concatenate(rows),
            trie=_Trie.of(expansions, n_tokens),
        )

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or -1 if there is no transition."""
        cells = states * len(self.columns) + self.columns[tokens]
        missing = np.searchsorted(self.gaps, cells, side="right") % 2 == 1
        return np.where(missing, -1, self.targets[tokens])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words given as base tokens; return the token ids and new word offsets.

        Each prefix of a word also has exactly one accepted path, so a single left-to-right pass is
        enough, recording the state and the incoming transition at each position.
        """
        if not len(symbols):
            return symbols, offsets
        sizes = np.diff(offsets)
        starts, ends, tokens = self.trie.occurrences(
            symbols, np.repeat(offsets[1:], sizes)
        )
        depths = concat_ranges(0, sizes)[starts]
        depth_order = np.argsort(depths, kind="stable")

        state_at, backpointers = np.zeros((2, len(symbols) + 1), np.int64)
        for depth, (lo, hi) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(depths)).tolist())
        ):
            match_idx = depth_order[lo:hi]
            next_states = self.step(
                state_at[starts[match_idx]] if depth else START_STATE, tokens[match_idx]
            )
            accepted = match_idx[next_states >= 0]
            state_at[ends[accepted]], backpointers[ends[accepted]] = (
                next_states[next_states >= 0],
                accepted,
            )

        on_path = np.zeros(len(symbols) + 1, bool)
        positions = offsets[1:]
        while len(positions):
            on_path[positions] = True
            match_idx = backpointers[positions]
            positions = starts[match_idx[depths[match_idx] > 0]]
        return tokens[backpointers[on_path]], np.cumsum(on_path)[offsets]
