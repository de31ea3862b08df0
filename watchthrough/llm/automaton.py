"""Construction of Aho-Corasick automata for multi-pattern string matching."""

from collections.abc import Mapping
from typing import NamedTuple


class Automaton(NamedTuple):
    """Aho-Corasick tables. Each state is a prefix of some pattern, and state 0 is the root (the empty prefix).

    To consume a character, follow the failure links in ``fallbacks`` until a state has a transition for it
    in ``edges`` or the root is reached. ``outputs`` lists the values of all patterns that end at the
    resulting state, longest first.
    """

    edges: list[dict[str, int]]
    fallbacks: list[int]
    outputs: list[tuple]


def build_automaton(patterns: Mapping[str, object]) -> Automaton:
    """Build an automaton that matches all non-empty ``patterns`` in a single pass over a text."""
    prefixes = sorted(
        {pattern[:end] for pattern in patterns for end in range(1, len(pattern) + 1)},
        key=len,
    )
    states = {"": 0}
    automaton = Automaton([{}], [0], [()])
    for prefix in prefixes:
        failure_state = next(
            states[prefix[start:]]
            for start in range(1, len(prefix) + 1)
            if prefix[start:] in states
        )
        automaton.edges[states[prefix[:-1]]][prefix[-1]] = states[prefix] = len(states)
        automaton.edges.append({})
        automaton.fallbacks.append(failure_state)
        # Output link: every pattern that matches at the failure state also matches at this state.
        direct_outputs = (patterns[prefix],) if prefix in patterns else ()
        automaton.outputs.append(direct_outputs + automaton.outputs[failure_state])
    return automaton
