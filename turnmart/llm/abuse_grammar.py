"""A weighted finite-state grammar for detecting insults and threats.

Six small deterministic transducers each track one property of a clause. They are composed into a
single transducer whose arc weights are the products of theirs. It reads a clause's word classes
and emits ``MATCH`` at the end of each insult or threat, with the arc weight as its severity.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import reduce
from typing import Any, NamedTuple

import numpy as np

Symbol = IntEnum(
    "Symbol",
    "WORD END LINE PAUSE QUOTE SPEAKER ADDRESS SELF TARGET NEGATION ONLY REPORT BOOSTER INSULT "
    "VIOLENCE URGE WISH DEATH MATCH",
    start=0,
)
PERSON_SYMBOLS = (Symbol.ADDRESS, Symbol.SELF, Symbol.TARGET)
# A clause without any of these cannot match.
TRIGGER_SYMBOLS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.URGE, Symbol.WISH)
LINE_BREAK = "¶"

# English words and punctuation for each class. Additional insults are learned from labels.
WORD_CLASSES = {
    Symbol.END: ". ! ? ;",
    Symbol.LINE: LINE_BREAK,
    Symbol.PAUSE: ", but",
    Symbol.QUOTE: '" “ ” « »',
    Symbol.SPEAKER: "i i'll i'm i'd we we'll we're",
    Symbol.ADDRESS: "you u",
    Symbol.SELF: "yourself yourselves urself",
    Symbol.TARGET: "you're your ur he's she's they're him her them",
    Symbol.NEGATION: "not never nobody isn't aren't wasn't weren't don't doesn't didn't won't "
    "wouldn't can't cannot",
    Symbol.ONLY: "only just merely",
    Symbol.REPORT: "said says wrote writes called calls told claimed claims shouted posted quoted",
    Symbol.BOOSTER: "absolute bloody complete damn fucking total utter",
    Symbol.INSULT: "asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum scumbag stupid vermin worthless",
    Symbol.VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle torture",
    Symbol.URGE: "go please should",
    Symbol.WISH: "hope wish",
    Symbol.DEATH: "die choke rot",
}
# Digits and Cyrillic letters substituted for Latin letters to evade filters.
HOMOGLYPHS = {
    "a": "4а",
    "c": "с",
    "e": "3е",
    "i": "1і",
    "o": "0о",
    "p": "р",
    "s": "5ѕ",
    "t": "7",
}

REPORTED = 0.15
NEGATED = 0.1
AIMED = 3.0
BOOSTED = 1.5
THREATENED = 1.0
VOWED = 5.0
NEGATION_REACH = 5
TARGET_REACH = 4
THREAT_REACH = 3


class Transducer(NamedTuple):
    """A transducer whose ``arc(state, symbol)`` returns (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Any, Symbol], tuple[Hashable, Symbol, float]]


def _reported_speech_arc(state: str, symbol: Symbol) -> tuple[str, Symbol, float]:
    """Downweight text that is quoted or follows "she said", but not text that follows "I said"."""
    if symbol == Symbol.QUOTE:
        return "own" if state == "quoted" else "quoted", Symbol.PAUSE, 1.0
    if state in ("quoted", "reported"):
        return state, symbol, REPORTED
    if symbol == Symbol.REPORT:
        return "own" if state == "speaker" else "reported", Symbol.WORD, 1.0
    return "speaker" if symbol == Symbol.SPEAKER else "own", symbol, 1.0


def _negation_arc(
    state: tuple[int, bool], symbol: Symbol
) -> tuple[tuple[int, bool], Symbol, float]:
    """Downweight up to ``NEGATION_REACH`` words after a negation, stopping at the next pause.

    "Not only" is not treated as a negation. A direct insult after the verb's object is also
    outside the negation scope, as in "don't touch that you idiot".
    """
    reach, in_vocative = state
    if symbol == Symbol.NEGATION:
        return (NEGATION_REACH, False), Symbol.WORD, 1.0
    cancelled = symbol == Symbol.ONLY and reach == NEGATION_REACH
    if (
        symbol == Symbol.PAUSE
        or not reach
        or cancelled
        or (in_vocative and symbol == Symbol.INSULT)
    ):
        return (0, False), symbol, 1.0
    starts_vocative = symbol == Symbol.ADDRESS and reach < NEGATION_REACH - 1
    return (
        (reach - 1, starts_vocative or (in_vocative and symbol == Symbol.BOOSTER)),
        symbol,
        NEGATED,
    )


def _target_arc(reach: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Upweight an insult that closely follows a reference to a person."""
    weight = AIMED if reach and symbol == Symbol.INSULT else 1.0
    return (
        TARGET_REACH if symbol in PERSON_SYMBOLS else max(reach - 1, 0),
        symbol,
        weight,
    )


def _insult_arc(boosted: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Match an insult, with a higher weight directly after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.MATCH, BOOSTED if boosted else 1.0
    return symbol == Symbol.BOOSTER, symbol, 1.0


def _incitement_arc(state: str, symbol: Symbol) -> tuple[str, Symbol, float]:
    """Match threats phrased as a command or a wish, such as "kill yourself" or "hope you die"."""
    match state, symbol:
        case ("ordered", Symbol.SELF) | ("urged", Symbol.DEATH):
            return "idle", Symbol.MATCH, VOWED
        case "opening" | "urged", Symbol.VIOLENCE:
            next_state = "ordered"
        case "opening" | "urged", Symbol.ONLY | Symbol.BOOSTER:
            next_state = state
        case ("opening" | "addressed" | "urged", Symbol.URGE) | (
            "wishing",
            Symbol.ADDRESS,
        ):
            next_state = "urged"
        case _:
            entry_states = {
                Symbol.PAUSE: "opening",
                Symbol.ADDRESS: "addressed",
                Symbol.WISH: "wishing",
            }
            next_state = entry_states.get(symbol, "idle")
    return next_state, symbol, 1.0


def _threat_arc(
    state: tuple[bool, int], symbol: Symbol
) -> tuple[tuple[bool, int], Symbol, float]:
    """Match violence against a person, with a much higher weight for first-person threats."""
    is_first_person, reach = state
    if reach and symbol in PERSON_SYMBOLS:
        return (
            (is_first_person, 0),
            Symbol.MATCH,
            VOWED if is_first_person else THREATENED,
        )
    reach = THREAT_REACH if symbol == Symbol.VIOLENCE else max(reach - 1, 0)
    return (is_first_person or symbol == Symbol.SPEAKER, reach), symbol, 1.0


CASCADE = (
    Transducer("own", _reported_speech_arc),
    Transducer((0, False), _negation_arc),
    Transducer(0, _target_arc),
    Transducer(False, _insult_arc),
    Transducer("opening", _incitement_arc),
    Transducer((False, 0), _threat_arc),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def arc(state: tuple, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


class CompiledTransducer:
    """Transition tables over a transducer's reachable states, for vectorised clause scoring."""

    def __init__(self, transducer: Transducer) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            for symbol in Symbol:
                next_state, output, weight = transducer.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append((state_ids[next_state], weight * (output == Symbol.MATCH)))
        tables = (
            np.reshape(column, (-1, len(Symbol))) for column in zip(*arcs, strict=True)
        )
        self._next_state, self._match_weight = tables
        has_self_loop = self._next_state[:, Symbol.WORD] == np.arange(len(states))
        self._at_rest = has_self_loop & (self._match_weight[:, Symbol.WORD] == 0)

    def score(
        self,
        symbols: np.ndarray,
        strengths: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        start_symbols: np.ndarray | Symbol = Symbol.PAUSE,
    ) -> np.ndarray:
        """Score each non-empty clause as the sum of match weight times word strength.

        Each clause is processed as if prefixed with its symbol in ``start_symbols``. When plain
        words no longer affect the state or score, the scan skips to the next non-``WORD`` symbol.
        """
        scores = np.zeros(len(starts))
        clause_idx, pos = np.arange(len(starts)), starts
        state = self._next_state[np.zeros_like(clause_idx), start_symbols]
        non_word_pos = np.append(np.flatnonzero(symbols != Symbol.WORD), len(symbols))
        while len(clause_idx):
            scores[clause_idx] += (
                self._match_weight[state, symbols[pos]] * strengths[pos]
            )
            state = self._next_state[state, symbols[pos]]
            skip_to = non_word_pos[np.searchsorted(non_word_pos, pos, side="right")]
            pos = np.where(self._at_rest[state], skip_to, pos + 1)
            is_active = pos < ends[clause_idx]
            clause_idx = clause_idx[is_active]
            pos = pos[is_active]
            state = state[is_active]
        return scores


GRAMMAR = CompiledTransducer(reduce(compose, CASCADE))
