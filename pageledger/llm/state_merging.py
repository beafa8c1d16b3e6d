"""Infer a probabilistic automaton from example strings.

The examples are stored in a prefix tree with counts. States whose suffix distributions are indistinguishable under a
Hoeffding test are merged, so a fixed prefix remains a chain while a random suffix becomes a loop (Carrasco and Oncina,
"Learning Stochastic Regular Grammars by Means of a State Merging Method", 1994).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

# Significance level: the allowed probability that the test reports two equal distributions as different.
SIGNIFICANCE = 0.01
# States with fewer visits provide too little evidence to reject a merge.
MIN_VISITS = 8
# Maximum suffix depth for comparing two states, so that a long run of padding becomes a loop.
LOOK_AHEAD = 64
# Merging is quadratic in the number of states. At this limit, all unmerged subtrees collapse into one sink state.
MAX_STATES = 256
_END = ""
_ALPHABET_SIZE = 96


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)

    def resembles(self, tree: _State, depth: int = LOOK_AHEAD) -> bool:
        """Return whether this state and ``tree`` have compatible next-symbol distributions, down to ``depth``."""
        n_self = self.counts.total()
        n_tree = tree.counts.total()
        if not depth or min(n_self, n_tree) < MIN_VISITS:
            return True
        bound = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * (
            n_self**-0.5 + n_tree**-0.5
        )
        symbols = self.counts.keys() | tree.counts.keys()
        if any(
            abs(self.counts[symbol] / n_self - tree.counts[symbol] / n_tree) > bound
            for symbol in symbols
        ):
            return False
        shared = self.successors.keys() & tree.successors.keys()
        return all(
            self.successors[symbol].resembles(tree.successors[symbol], depth - 1)
            for symbol in shared
        )

    def fit(self, counts: Counter[str]) -> float:
        """Return the smoothed log-likelihood of the symbol counts under this state's distribution."""
        total = self.counts.total() + 1
        return sum(
            n * math.log((self.counts[symbol] + 1 / _ALPHABET_SIZE) / total)
            for symbol, n in counts.items()
        )

    def symbols_below(self) -> Counter[str]:
        """Count all symbols in the subtree rooted at this state."""
        counts, stack = Counter(), [self]
        while stack:
            state = stack.pop()
            counts.update(state.counts)
            stack += state.successors.values()
        return counts

    def absorb(self, tree: _State) -> None:
        """Merge ``tree`` into this state, summing counts along shared paths and attaching new branches."""
        stack = [(self, tree)]
        while stack:
            state, branch = stack.pop()
            state.counts.update(branch.counts)
            for symbol, successor in branch.successors.items():
                if state.successors.setdefault(symbol, successor) is not successor:
                    stack.append((state.successors[symbol], successor))


def _frontier_edges(promoted: dict[_State, int]) -> list[tuple[_State, str, _State]]:
    """Return the transitions from promoted states (those already in the automaton) to unmerged subtrees."""
    return [
        (src, symbol, dst)
        for src in promoted
        for symbol, dst in src.successors.items()
        if dst not in promoted
    ]


@dataclass(frozen=True)
class Automaton:
    """A transition table from state and symbol to next state and log2 probability, plus the examples' length range."""

    steps: list[dict[str, tuple[int, float]]]
    lengths: range

    @classmethod
    def infer(cls, examples: Sequence[str]) -> Automaton:
        """Infer an automaton from the examples by state merging.

        Each iteration merges the most visited frontier state into the best-fitting compatible promoted state, or
        promotes it if there is none. The result accepts every example, even when ``MAX_STATES`` is reached.
        """
        root = _State()
        for example in sorted(examples):
            state = root
            for symbol in example:
                state.counts[symbol] += 1
                state = state.successors.get(symbol) or state.successors.setdefault(
                    symbol, _State()
                )
            state.counts[_END] += 1

        promoted = {root: 0}
        while (edges := _frontier_edges(promoted)) and len(promoted) < MAX_STATES:
            parent, symbol, tree = max(edges, key=lambda edge: edge[2].counts.total())
            if compatible := [state for state in promoted if state.resembles(tree)]:
                counts = tree.symbols_below()
                parent.successors[symbol] = max(
                    compatible, key=lambda state: state.fit(counts)
                )
                parent.successors[symbol].absorb(tree)
            else:
                promoted[tree] = len(promoted)
        sink = _State()
        for parent, symbol, tree in edges:
            sink.counts.update(tree.symbols_below())
            parent.successors[symbol] = sink
            promoted.setdefault(sink, len(promoted))

        def build_transitions(state: _State) -> dict[str, tuple[int, float]]:
            log_probs = {
                symbol: math.log2(n / state.counts.total())
                for symbol, n in state.counts.items()
            }
            return {
                symbol: (
                    promoted[state.successors.get(symbol, state)],
                    log_probs[symbol],
                )
                for symbol in log_probs
            }

        lengths = [len(example) for example in examples]
        return cls(
            [build_transitions(state) for state in promoted],
            range(min(lengths, default=1), max(lengths, default=0) + 1),
        )

    def accepts(self, text: str) -> bool:
        """Return whether the text is within the examples' length range and uses only observed transitions."""
        if len(text) not in self.lengths:
            return False
        state = 0
        for symbol in (*text, _END):
            if symbol not in self.steps[state]:
                return False
            state = self.steps[state][symbol][0]
        return True

    def log_likelihood(self, text: str, unseen_bits: float = 10.0) -> float:
        """Return the log-likelihood in bits. Unseen transitions cost ``unseen_bits`` and reset to the start state."""
        state, total = 0, 0.0
        for symbol in (*text, _END):
            state, log_prob = self.steps[state].get(symbol, (0, -unseen_bits))
            total += log_prob
        return total
