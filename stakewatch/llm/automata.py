"""Probabilistic automaton inference from example strings (ALERGIA; Carrasco and Oncina, 1994).

The examples form a prefix tree with a count on every edge. States are processed in descending order
of frequency and merged into an earlier state if a Hoeffding test cannot distinguish their suffix
distributions. Parts common to all examples, such as a vendor prefix, remain a chain of states,
while random parts are merged into loops.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable

SIGNIFICANCE = 0.05
END_SYMBOL = ""
# The credential alphabet, grouped into the character classes used to smooth unseen characters.
CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "+/=",
    "_-",
    ".",
)
ALPHABET = "".join(CHAR_CLASSES)
_UNKNOWN_SYMBOL_LOG_PROB = math.log(1e-9)

# Per state, maps each character and END_SYMBOL to (log probability, next state). Starts in state 0.
Automaton = list[dict[str, tuple[float, int]]]


class _State:
    __slots__ = ("counts", "next")

    def __init__(self) -> None:
        self.counts: dict[str, int] = {}
        self.next: dict[str, _State] = {}

    def visits(self) -> int:
        return sum(self.counts.values())


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] = state.counts.get(symbol, 0) + 1
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.counts[END_SYMBOL] = state.counts.get(END_SYMBOL, 0) + 1
    return root


def _are_compatible(target: _State, candidate: _State, significance: float) -> bool:
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(target, candidate)]
    while pairs:
        a, b = pairs.pop()
        n, m = a.visits(), b.visits()
        bound = scale * (n**-0.5 + m**-0.5)
        if bound >= 1:
            continue
        for symbol in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(symbol, 0) / n - b.counts.get(symbol, 0) / m) > bound:
                return False
        pairs += [
            (a.next[symbol], child)
            for symbol, child in b.next.items()
            if symbol in a.next
        ]
    return True


def _merge_states(target: _State, candidate: _State) -> None:
    pairs = [(target, candidate)]
    while pairs:
        a, b = pairs.pop()
        for symbol, count in b.counts.items():
            a.counts[symbol] = a.counts.get(symbol, 0) + count
        for symbol, child in b.next.items():
            if a.next.setdefault(symbol, child) is not child:
                pairs.append((a.next[symbol], child))


def _estimate_log_probs(counts: dict[str, int]) -> dict[str, float]:
    """Return Witten-Bell smoothed log probabilities, backing off to character class frequencies."""
    observed, probs = Counter(counts), {}
    total = observed.total()
    n_types = max(len(observed), 1)
    classes = (*CHAR_CLASSES, [END_SYMBOL])
    for members in classes:
        prior = (sum(observed[symbol] for symbol in members) + 0.01) / (
            total + 0.01 * len(classes)
        )
        for symbol in members:
            probs[symbol] = (observed[symbol] + n_types * prior / len(members)) / (
                total + n_types
            )
    return {symbol: math.log(prob) for symbol, prob in probs.items()}


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from strings over ``ALPHABET``. Lower ``significance`` merges more states.

    States with too few visits to ever fail the compatibility test are merged into a single
    self-looping state for random suffixes. They could otherwise distort a prefix's distribution.
    """
    root = _build_prefix_tree(sorted(examples))
    tail = _State()
    tail.next = dict.fromkeys(ALPHABET, tail)
    min_visits = 2 * math.log(2 / significance)
    states = {root: 0, tail: 1}
    while frontier := [
        (a, symbol) for a in states for symbol, b in a.next.items() if b not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.next[symbol]
        if candidate.visits() < min_visits:
            for parent, symbol in frontier:
                _merge_states(tail, parent.next.pop(symbol))
            break
        targets = (state for state in states if state is not tail)
        if match := next(
            (s for s in targets if _are_compatible(s, candidate, significance)), None
        ):
            parent.next[symbol] = match
            _merge_states(match, candidate)
        else:
            states[candidate] = len(states)

    if not tail.counts:
        tail.counts = sum((Counter(state.counts) for state in states), Counter())
    return [
        {
            symbol: (log_prob, states[state.next.get(symbol, tail)])
            for symbol, log_prob in _estimate_log_probs(state.counts).items()
        }
        for state in states
    ]


def log_likelihood(automaton: Automaton, text: str) -> float:
    """Return the log probability that the automaton generates exactly ``text``."""
    total, state = 0.0, 0
    for symbol in text:
        log_prob, state = automaton[state].get(symbol) or (
            _UNKNOWN_SYMBOL_LOG_PROB,
            state,
        )
        total += log_prob
    return total + automaton[state][END_SYMBOL][0]
