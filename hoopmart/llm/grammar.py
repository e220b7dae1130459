"""A grammar for detecting abusive clauses, composed of five weighted finite-state transducers.

A transducer maps a state and an input symbol to the next state, an output symbol and a weight.
Each starts in state 0 and resets to it after ``END``. In a composition, each transducer consumes
the previous one's output and the weights are multiplied. The last one emits ``MATCH`` where it
detects an abusive clause.
"""

from collections.abc import Callable
from enum import IntEnum
from itertools import accumulate

import numpy as np


class Symbol(IntEnum):
    WORD = 0
    END = 1
    QUOTE = 2
    INSULT = 3
    INTENSIFIER = 4
    VIOLENCE = 5
    INTENT = 6
    TARGET = 7
    NEGATION = 8
    REPORTING = 9
    CONTRAST = 10
    MATCH = 11


Arc = tuple[int, Symbol, float]
Transducer = Callable[[int, Symbol], Arc]

INTENSIFIED = 1.5
TARGETED = 2.0
THREATENED = 3.0
NEGATED = 0.2
REPORTED = 0.3

# Number of following words in scope of a negation, a second-person word or a threat component.
SCOPE = 4

_RESET_SYMBOLS = (Symbol.END, Symbol.CONTRAST)

# Discounts apply to these symbols because they are the ones that can end a match.
_DISCOUNTED_SYMBOLS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.TARGET)


def negation(reach: int, symbol: Symbol) -> Arc:
    """Down-weight matches that closely follow a negation, e.g. "you are not an idiot"."""
    if symbol in _RESET_SYMBOLS:
        return 0, symbol, 1.0
    if symbol == Symbol.NEGATION:
        return SCOPE, symbol, 1.0
    return (
        max(reach - 1, 0),
        symbol,
        NEGATED if reach and symbol in _DISCOUNTED_SYMBOLS else 1.0,
    )


def reported_speech(state: int, symbol: Symbol) -> Arc:
    """Down-weight quoted text, and the rest of a clause after a reporting verb."""
    default, indirect, quoted = range(3)
    if symbol == Symbol.END or (symbol == Symbol.CONTRAST and state == indirect):
        return default, symbol, 1.0
    if symbol == Symbol.QUOTE:
        return default if state == quoted else quoted, symbol, 1.0
    if symbol == Symbol.REPORTING and state == default:
        return indirect, symbol, 1.0
    return (
        state,
        symbol,
        REPORTED if state != default and symbol in _DISCOUNTED_SYMBOLS else 1.0,
    )


def threat(state: int, symbol: Symbol) -> Arc:
    """Match an intent followed by violence and a target in either order, e.g. "I will hurt you"."""
    expected = (
        (),
        (Symbol.VIOLENCE, Symbol.TARGET),
        (Symbol.TARGET,),
        (Symbol.VIOLENCE,),
    )
    stage, distance = divmod(state, SCOPE)
    if symbol == Symbol.INTENT:
        return SCOPE, symbol, 1.0
    if symbol in expected[stage]:
        missing = tuple(part for part in expected[stage] if part != symbol)
        if not missing:
            return 0, Symbol.MATCH, THREATENED
        return SCOPE * expected.index(missing), symbol, 1.0
    should_reset = not stage or distance + 1 == SCOPE or symbol in _RESET_SYMBOLS
    return 0 if should_reset else state + 1, symbol, 1.0


def target(reach: int, symbol: Symbol) -> Arc:
    """Raises an insult that closely follows the second person: "you are an idiot"."""
    if symbol in _RESET_SYMBOLS:
        return 0, symbol, 1.0
    if symbol == Symbol.TARGET:
        return SCOPE, symbol, 1.0
    return (
        max(reach - 1, 0),
        symbol,
        TARGETED if reach and symbol == Symbol.INSULT else 1.0,
    )


def insult(heated: int, symbol: Symbol) -> Arc:
    """Match an insult, with a higher weight after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return 1, Symbol.MATCH, INTENSIFIED if heated else 1.0
    return int(symbol == Symbol.INTENSIFIER), symbol, 1.0


class Grammar:
    """A composition of transducers, compiled to a transition table over reachable state tuples."""

    def __init__(self, *transducers: Transducer) -> None:
        reachable = [(0,) * len(transducers)]
        state_ids = {reachable[0]: 0}
        self._next: list[list[int]] = []
        weights = []
        for states in reachable:
            arcs = [self._compose(transducers, states, symbol) for symbol in Symbol]
            for next_states, _ in arcs:
                if next_states not in state_ids:
                    state_ids[next_states] = len(reachable)
                    reachable.append(next_states)
            self._next.append([state_ids[next_states] for next_states, _ in arcs])
            weights.append([weight for _, weight in arcs])
        self._weights = np.array(weights)

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of the match ending at each symbol of the clauses, or 0 if none."""
        states = accumulate(
            symbols.tolist(), lambda state, symbol: self._next[state][symbol], initial=0
        )
        return self._weights[np.fromiter(states, np.intp, len(symbols)), symbols]

    @staticmethod
    def _compose(
        transducers: tuple[Transducer, ...], states: tuple[int, ...], symbol: Symbol
    ) -> tuple[tuple[int, ...], float]:
        next_states, product = [], 1.0
        for transducer, state in zip(transducers, states):
            state, symbol, weight = transducer(state, symbol)
            next_states.append(state)
            product *= weight
        return tuple(next_states), product if symbol == Symbol.MATCH else 0.0


def build_abuse_grammar() -> Grammar:
    return Grammar(negation, reported_speech, threat, target, insult)
