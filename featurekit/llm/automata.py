"""Infer a probabilistic finite automaton from example strings using the ALERGIA algorithm."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# End-of-string symbol.
_END = ""


@dataclass(frozen=True)
class Automaton:
    """A transition table from state and symbol to (next state, log2 probability), starting at 0."""

    states: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of the full text, or ``-inf`` if the automaton rejects it."""
        state, total = 0, 0.0
        for symbol in (*text, _END):
            if symbol not in self.states[state]:
                return -math.inf
            state, log_prob = self.states[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    Uses red-blue state merging: the most frequent frontier (blue) state is merged into the most
    frequent compatible confirmed (red) state, or promoted to red if there is none. A fixed prefix
    therefore remains a path, while a random body collapses into a loop over its alphabet.
    """
    red_states = {_build_prefix_tree(examples): 0}
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, child in state.children.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.children[symbol]
        if matches := [
            state
            for state in red_states
            if _are_compatible(state, child, hoeffding_factor)
        ]:
            parent.children[symbol] = max(
                matches[::-1], key=lambda state: state.counts.total()
            )
            _merge_states(parent.children[symbol], child)
        else:
            red_states[child] = len(red_states)

    def build_transition(state: _State, symbol: str) -> tuple[int, float]:
        probability = state.counts[symbol] / state.counts.total()
        return red_states[state.children.get(symbol, state)], math.log2(probability)

    return Automaton(
        [{s: build_transition(state, s) for s in state.counts} for state in red_states]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[_END] += 1
    return root


def _are_compatible(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> bool:
    """Run Hoeffding's test on the next-symbol distributions of two states and their successors."""
    stack = [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = hoeffding_factor * (n**-0.5 + m**-0.5)
        # Prune this subtree: probabilities differ by at most 1, and counts never grow with depth.
        if hoeffding_factor * m**-0.5 >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(abs(left.counts[s] / n - right.counts[s] / m) > bound for s in symbols):
            return False
        stack += [
            (left.children[s], c)
            for s, c in right.children.items()
            if s in left.children
        ]
    return True


def _merge_states(red_state: _State, blue_state: _State) -> None:
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
