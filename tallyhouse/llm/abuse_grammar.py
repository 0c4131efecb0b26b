"""A weighted grammar for abusive clauses, composed of five small finite-state transducers.

A lexicon maps each word to a symbol, then the transducers run in this order:

- **target** tags insults that follow a person mention, and person mentions that follow a harm verb;
- **insult** emits a match for each insult, weighted higher if it is targeted or directly follows another;
- **threat** emits a match for harm to a person, expressed as an intent or an imperative;
- **negation** reduces a match's weight to near zero shortly after a negation cue;
- **reported speech** downweights a match inside quotation marks or after a reporting verb.

A clause's score is the sum of its match weights. For example, "kill the process" scores zero, while "he called me an
idiot" and "you are not an idiot" score far lower than "you are an idiot".
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    totals,
)
from tallyhouse.llm.transducers import Arc, Transducer
from tallyhouse.llm.words import (
    LETTERS_AND_MARKS,
    Words,
    extract_substrings,
    normalize_texts,
)

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT HARM INTENT PERSON NEGATION REPORT MARK PAUSE QUOTE STOP AIMED VICTIM MATCH",
    start=0,
)

# English cue words by symbol. "ll" and "t" come from tokenizing "I'll" and "don't".
CUE_WORDS = {
    Symbol.PERSON: "you your yours yourself u he she him her they them me us",
    Symbol.HARM: "kill murder shoot stab strangle punch hurt torture hang",
    Symbol.INTENT: "will ll shall gonna going should must",
    Symbol.NEGATION: "not never t nobody neither nor hardly",
    Symbol.REPORT: "said says told wrote writes called calls shouted claimed claims quoted reported according",
}
# Seed lexicon of common English insults, for use before training. A trailing "*" marks a stem.
COMMON_INSULTS = dict.fromkeys(
    "idiot* imbecile* moron* cretin* scumbag* dumbass* stupid jerk".split(), 1.0
)

STEM_LENGTHS = range(4, 9)

# Scope, in words, of a person mention, an intent cue, a harm verb and a negation.
_PERSON_REACH = 5
_INTENT_REACH = 4
_HARM_REACH = 3
_NEGATION_REACH = 5
_AIMED = 3.0
_PILED_ON = 1.5
_ANNOUNCED = 6.0
_COMMANDED = 5.0
_NEGATED = 0.05
_REPORTED = 0.08

_CLAUSE_BYTE_CLASSES = bytes(
    2 if byte == ord("\n") else byte_class
    for byte, byte_class in enumerate(LETTERS_AND_MARKS)
)
# If a punctuation run matches several patterns, the last one takes precedence.
_MARK_PATTERNS = {
    Symbol.MARK: r"^[^0-9a-z\x{80}-\x{10ffff}]",
    Symbol.PAUSE: "[,:()]",
    Symbol.QUOTE: '"',
    Symbol.STOP: r"[.!?;\n]",
}


def _decay_scope(reach: int, symbol: int) -> int:
    """Return the scope remaining after consuming one symbol."""
    return 0 if symbol == Symbol.STOP else max(0, reach - (symbol != Symbol.MARK))


def _target_transition(state: tuple[int, int], symbol: int) -> Arc:
    person_scope, harm_scope = state
    if symbol == Symbol.PERSON:
        return (_PERSON_REACH, 0), Symbol.VICTIM if harm_scope else symbol, 1
    next_state = _decay_scope(person_scope, symbol), (
        _HARM_REACH if symbol == Symbol.HARM else _decay_scope(harm_scope, symbol)
    )
    return (
        next_state,
        Symbol.AIMED if symbol == Symbol.INSULT and person_scope else symbol,
        1,
    )


def _insult_transition(piling: bool, symbol: int) -> Arc:
    if symbol in (Symbol.INSULT, Symbol.AIMED):
        return (
            True,
            Symbol.MATCH,
            (_AIMED if symbol == Symbol.AIMED else 1) * (_PILED_ON if piling else 1),
        )
    return piling and symbol in (Symbol.MARK, Symbol.PAUSE), symbol, 1


def _threat_transition(state: tuple[bool, int, float], symbol: int) -> Arc:
    at_clause_start, intent_scope, threat_weight = state
    if symbol == Symbol.VICTIM and threat_weight:
        return (False, 0, 0), Symbol.MATCH, threat_weight
    if symbol == Symbol.HARM:
        return (
            (
                False,
                0,
                _ANNOUNCED if intent_scope else _COMMANDED if at_clause_start else 0,
            ),
            symbol,
            1,
        )
    if symbol == Symbol.INTENT:
        return (False, _INTENT_REACH, 0), symbol, 1
    if symbol in (Symbol.STOP, Symbol.QUOTE):
        return (True, 0, 0), symbol, 1
    return (
        (
            at_clause_start and symbol == Symbol.MARK,
            _decay_scope(intent_scope, symbol),
            threat_weight,
        ),
        symbol,
        1,
    )


def _negation_transition(reach: int, symbol: int) -> Arc:
    next_state = (
        _NEGATION_REACH
        if symbol == Symbol.NEGATION
        else 0 if symbol == Symbol.PAUSE else _decay_scope(reach, symbol)
    )
    return next_state, symbol, _NEGATED if reach and symbol == Symbol.MATCH else 1


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    is_reported, is_quoted = state
    if symbol == Symbol.STOP:
        return (False, False), symbol, 1
    next_state = is_reported or symbol == Symbol.REPORT, is_quoted != (
        symbol == Symbol.QUOTE
    )
    return (
        next_state,
        symbol,
        _REPORTED if (is_reported or is_quoted) and symbol == Symbol.MATCH else 1,
    )


def build_cascade() -> list[Transducer]:
    """Build the five transducers in order. Each resets to its initial state at the end of a clause."""
    initial_states = {
        _target_transition: (0, 0),
        _insult_transition: False,
        _threat_transition: (True, 0, 0),
        _negation_transition: 0,
        _reported_speech_transition: (False, False),
    }
    return [
        Transducer.of(transition, initial_state, len(Symbol))
        for transition, initial_state in initial_states.items()
    ]


def compose_grammar() -> Transducer:
    return reduce(Transducer.then, build_cascade())


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded lowercase words and punctuation runs of a batch. Token ``i`` is ``distinct[codes[i]]``."""

    words: Words
    distinct: pa.Array
    codes: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Tokens:
        words = Words.of(
            normalize_texts(pc.replace_substring_regex(texts, "[“”„«»]", '"')),
            _CLAUSE_BYTE_CLASSES,
        )
        encoded = words.spellings().dictionary_encode()
        return Tokens(words, encoded.dictionary, encoded.indices.to_numpy())

    def symbols(self) -> np.ndarray:
        """Return the symbol of each distinct token, without tagging insults."""
        symbols = np.full(len(self.distinct), Symbol.WORD, np.int8)
        for symbol, cue_words in CUE_WORDS.items():
            symbols[
                np.flatnonzero(pc.is_in(self.distinct, pa.array(cue_words.split())))
            ] = symbol
        punct_indices = np.flatnonzero(pc.invert(pc.utf8_is_alnum(self.distinct)))
        for symbol, pattern in _MARK_PATTERNS.items():
            symbols[
                punct_indices[
                    np.flatnonzero(
                        pc.match_substring_regex(
                            self.distinct.take(punct_indices), pattern
                        )
                    )
                ]
            ] = symbol
        return symbols

    def entries(self) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield indices of distinct tokens and their lexicon lookup keys: whole words, then stems of each length."""
        yield np.arange(len(self.distinct)), self.distinct
        lengths = pc.utf8_length(self.distinct).to_numpy()
        for stem_length in STEM_LENGTHS:
            indices = np.flatnonzero(lengths >= stem_length)
            yield indices, pc.utf8_replace_slice(
                self.distinct.take(indices), stem_length, 1 << 31, "*"
            )


@dataclass(frozen=True)
class ClauseMatches:
    """The matching clauses in a batch, in order, and the word count of each text."""

    texts: np.ndarray
    scores: np.ndarray
    wording: pa.Array
    n_words: np.ndarray


def match_clauses(
    grammar: Transducer, insults: Mapping[str, float], texts: pa.Array
) -> ClauseMatches:
    """Run the grammar on clauses containing an insult or a harm verb, since no other clause can match."""
    tokens = Tokens.of(texts)
    words = tokens.words
    distinct_symbols = tokens.symbols()
    severity = np.zeros(len(tokens.distinct))
    lexicon = pa.array(list(insults), pa.string())
    weights = np.array([*insults.values(), 0])
    for indices, lookup_keys in tokens.entries():
        entry_weights = weights[
            pc.index_in(lookup_keys, lexicon).fill_null(-1).to_numpy()
        ]
        severity[indices] = np.maximum(severity[indices], entry_weights)
    is_insult = (severity > 0) & (distinct_symbols == Symbol.WORD)
    symbols = np.where(is_insult, Symbol.INSULT, distinct_symbols)[tokens.codes]
    severity = np.where(is_insult, severity, 1)

    clause_bounds = np.union1d(
        np.flatnonzero(symbols == Symbol.STOP) + 1, words.offsets
    )
    trigger_positions = np.flatnonzero(
        (symbols == Symbol.INSULT) | (symbols == Symbol.HARM)
    )
    candidate_clauses = np.unique(
        np.searchsorted(clause_bounds, trigger_positions, "right")
    )
    starts = clause_bounds[candidate_clauses - 1]
    ends = clause_bounds[candidate_clauses]
    token_positions = concat_ranges(starts, ends - starts)
    offsets = lengths_to_offsets(ends - starts)

    # Insert a STOP before each clause to reset the grammar, even if the previous text has no closing punctuation.
    outputs, arc_weights = grammar.run(
        np.insert(symbols[token_positions], offsets[:-1], Symbol.STOP)
    )
    match_weights = np.delete(
        (outputs == Symbol.MATCH) * arc_weights,
        offsets[:-1] + np.arange(len(candidate_clauses)),
    )
    scores = np.bincount(
        parent_indices(offsets),
        match_weights * severity[tokens.codes[token_positions]],
        len(candidate_clauses),
    ).astype(float)
    starts = starts[scores > 0]
    ends = ends[scores > 0]
    return ClauseMatches(
        np.searchsorted(words.offsets, starts, "right") - 1,
        scores[scores > 0],
        extract_substrings(words.data, words.starts[starts], words.ends[ends - 1]),
        totals(symbols < Symbol.MARK, words.offsets),
    )
