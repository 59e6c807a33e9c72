"""A weighted finite-state grammar for abusive language, composed of five small transducers.

Each transducer reads a clause as a sequence of symbols, emits one output symbol per input, and
multiplies the weights along its path. ``INSULTS`` and ``THREATS`` may tag a word as the head of an
attack. ``NEGATION`` and ``REPORTED_SPEECH`` downweight a head within their scope. ``TARGETS``
accepts only paths with exactly one head, and weights them by whether the attack targets someone.
The weight of a clause is the sum over its accepted paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple, Self


class Symbol(IntEnum):
    """The role of a word or punctuation mark in a clause. Only transducers emit head symbols."""

    WORD = auto()
    INSULT = auto()
    HARM = auto()
    FATE = auto()
    INTENT = auto()
    INFINITIVE = auto()
    TARGET = auto()
    POSSESSIVE = auto()
    SPEAKER = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    INSULT_HEAD = auto()
    THREAT_HEAD = auto()
    CURSE_HEAD = auto()


HEADS = (Symbol.INSULT_HEAD, Symbol.THREAT_HEAD, Symbol.CURSE_HEAD)

# Scopes are measured in words. Weights are relative to an untargeted insult.
INTENT_SCOPE = 4
NEGATION_SCOPE = 3
SPEAKER_SCOPE = 2
NEGATED_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15
ATTACK_WEIGHTS = {
    (Symbol.INSULT_HEAD, False): 1.0,
    (Symbol.INSULT_HEAD, True): 3.0,
    (Symbol.THREAT_HEAD, False): 0.2,
    (Symbol.THREAT_HEAD, True): 4.0,
    (Symbol.CURSE_HEAD, False): 0.2,
    (Symbol.CURSE_HEAD, True): 4.0,
}

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A weighted transducer: a start state, a transition function and a final weight function.

    ``arcs`` maps a state and an input symbol to (next state, output, weight) tuples.
    """

    start: Hashable
    arcs: Callable[[Hashable, Symbol], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: Self) -> Self:
        """Compose two transducers, feeding this one's output into ``other``. Arcs are cached."""

        @cache
        def arcs(state: tuple[Hashable, Hashable], symbol: Symbol) -> list[Arc]:
            return [
                ((self_state, other_state), output, self_weight * other_weight)
                for self_state, intermediate, self_weight in self.arcs(state[0], symbol)
                for other_state, output, other_weight in other.arcs(
                    state[1], intermediate
                )
            ]

        def final(state: tuple[Hashable, Hashable]) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)


def _insult_arcs(state: None, symbol: Symbol) -> Iterator[Arc]:
    yield state, symbol, 1.0
    if symbol is Symbol.INSULT:
        yield state, Symbol.INSULT_HEAD, 1.0


def _remaining_scope(
    left: int, symbol: Symbol, trigger: Symbol, scope_length: int
) -> int:
    if symbol is trigger:
        return scope_length
    return 0 if symbol is Symbol.PAUSE else max(left - 1, 0)


def _threat_arcs(left: int, symbol: Symbol) -> Iterator[Arc]:
    """Tag ``HARM`` as a threat and ``FATE`` as a curse, only within the scope of an intent word."""
    state = _remaining_scope(left, symbol, Symbol.INTENT, INTENT_SCOPE)
    yield state, symbol, 1.0
    if left and symbol in (Symbol.HARM, Symbol.FATE):
        yield state, (
            Symbol.THREAT_HEAD if symbol is Symbol.HARM else Symbol.CURSE_HEAD
        ), 1.0


def _negation_arcs(state: tuple[int, bool], symbol: Symbol) -> Iterator[Arc]:
    """Downweight negated heads. The scope ends at the negated verb unless it is an intent verb."""
    left, spans_infinitive = state
    weight = NEGATED_WEIGHT if left and symbol in HEADS else 1.0
    if symbol is Symbol.INFINITIVE and not spans_infinitive:
        left = 0
    left = _remaining_scope(left, symbol, Symbol.NEGATION, NEGATION_SCOPE)
    yield (left, symbol in (Symbol.INTENT, Symbol.NEGATION)), symbol, weight


def _reported_speech_arcs(
    state: tuple[bool, bool, int], symbol: Symbol
) -> Iterator[Arc]:
    """Downweight heads inside quotes or after a reporting verb whose subject is not the speaker."""
    is_quoted, is_reported, speaker_scope = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (is_quoted or is_reported) and symbol in HEADS
        else 1.0
    )
    is_reported = is_reported or (symbol is Symbol.REPORT and not speaker_scope)
    speaker_scope = _remaining_scope(
        speaker_scope, symbol, Symbol.SPEAKER, SPEAKER_SCOPE
    )
    yield (
        is_quoted != (symbol is Symbol.QUOTE),
        is_reported,
        speaker_scope,
    ), symbol, weight


def _target_arcs(
    state: tuple[Symbol | None, bool, bool], symbol: Symbol
) -> Iterator[Arc]:
    """Track whether the attack targets someone.

    A threat targets its verb's object, a curse its subject, and an insult anyone in the clause.
    The state holds the head seen so far, whether it is targeted, and whether a target is still
    possible: a subject before the head, or the object directly after it.
    """
    head, is_targeted, target_pending = state
    is_person = symbol is Symbol.TARGET
    mentions_target = is_targeted or is_person or symbol is Symbol.POSSESSIVE
    if symbol in HEADS:
        if head is None:
            targeted_by_head = {
                Symbol.INSULT_HEAD: is_targeted,
                Symbol.CURSE_HEAD: target_pending,
            }
            yield (
                symbol,
                targeted_by_head.get(symbol, False),
                symbol is Symbol.THREAT_HEAD,
            ), symbol, 1.0
    elif head is None:
        yield (head, mentions_target, target_pending or is_person), symbol, 1.0
    elif head is Symbol.INSULT_HEAD:
        yield (head, mentions_target, False), symbol, 1.0
    else:
        yield (head, is_targeted or (target_pending and is_person), False), symbol, 1.0


INSULTS = Transducer(None, _insult_arcs)
THREATS = Transducer(0, _threat_arcs)
NEGATION = Transducer((0, False), _negation_arcs)
REPORTED_SPEECH = Transducer((False, False, 0), _reported_speech_arcs)
TARGETS = Transducer(
    (None, False, False), _target_arcs, lambda state: ATTACK_WEIGHTS.get(state[:2], 0.0)
)

GRAMMAR = reduce(
    Transducer.then, [INSULTS, THREATS, NEGATION, REPORTED_SPEECH, TARGETS]
)


def score_clause(tokens: Iterable[tuple[Symbol, float]]) -> float:
    """Sum the path weights with the forward algorithm. Token weights apply only to heads."""
    state_weights = {GRAMMAR.start: 1.0}
    for symbol, token_weight in tokens:
        next_weights = defaultdict(float)
        for state, path_weight in state_weights.items():
            for next_state, output, weight in GRAMMAR.arcs(state, symbol):
                next_weights[next_state] += (
                    path_weight * weight * (token_weight if output in HEADS else 1.0)
                )
        state_weights = next_weights
    return sum(weight * GRAMMAR.final(state) for state, weight in state_weights.items())
