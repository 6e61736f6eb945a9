r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

Produces the same pieces as the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class
maps to a transition function of a small finite automaton. Function composition is associative, so
a vectorized prefix scan gives the state at every position without looping over characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Whitespace followed by non-whitespace is a LEADING_SPACE or a LAST_BLANK; an
# apostrophe starting a one- or two-letter contraction is a SHORT_QUOTE or a LONG_QUOTE.
_CLASSES = range(8)
(
    _LETTER,
    _NUMBER,
    _SYMBOL,
    _BLANK,
    _LEADING_SPACE,
    _LAST_BLANK,
    _SHORT_QUOTE,
    _LONG_QUOTE,
) = _CLASSES
_STATES = range(8)
_FRESH, _LETTERS, _NUMBERS, _SYMBOLS, _BLANKS, _AFTER_SPACE, _ONE_TO_GO, _TWO_TO_GO = (
    _STATES
)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether a code point of ``char_class`` starts a new piece."""
    if state in (_TWO_TO_GO, _ONE_TO_GO):
        return (_ONE_TO_GO if state == _TWO_TO_GO else _FRESH), False
    if char_class in (_LEADING_SPACE, _LAST_BLANK):
        return (_AFTER_SPACE if char_class == _LEADING_SPACE else _FRESH), True
    if char_class == _BLANK:
        return _BLANKS, state != _BLANKS
    if char_class in (_SHORT_QUOTE, _LONG_QUOTE) and state not in (
        _SYMBOLS,
        _AFTER_SPACE,
    ):
        return (_ONE_TO_GO if char_class == _SHORT_QUOTE else _TWO_TO_GO), True
    next_state = {_LETTER: _LETTERS, _NUMBER: _NUMBERS}.get(char_class, _SYMBOLS)
    return next_state, state not in (next_state, _AFTER_SPACE)


class Pretokenizer:
    """Pre-tokenizer with lookup tables for character classes, transitions and compositions."""

    def __init__(self) -> None:
        code_points = np.r_[0:0xD800, 0xE000:0x110000]
        characters = pa.array(
            list(code_points.astype("<u4").tobytes().decode("utf-32-le"))
        )
        self._class_of = np.full(0x110000, _SYMBOL, np.uint8)
        self._class_of[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
        self._class_of[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
            _NUMBER
        )
        self._class_of[_WHITE_SPACE] = _BLANK

        # Each class has a second variant that resets the state at the start of a text.
        transitions = [
            [_transition(state, char_class) for state in _STATES]
            for char_class in _CLASSES
        ]
        transitions += [
            [_transition(_FRESH, char_class) for _ in _STATES]
            for char_class in _CLASSES
        ]
        generators = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(generators))
        for first in functions:
            compositions = dict.fromkeys(
                tuple(second[state] for state in first) for second in generators
            )
            functions.extend(
                [function for function in compositions if function not in functions]
            )
        function_ids = {function: index for index, function in enumerate(functions)}

        self._begins = np.array(
            [[starts_piece for _, starts_piece in row] for row in transitions]
        )
        self._function_of = np.array(
            [function_ids[function] for function in generators], np.uint16
        )
        self._state_of = np.array(
            [function[_FRESH] for function in functions], np.uint8
        )
        self._composed = np.array(
            [
                [function_ids[tuple(second[s] for s in first)] for second in functions]
                for first in functions
            ],
            np.uint16,
        )

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of piece boundaries in a buffer of concatenated UTF-8 texts."""
        char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        starts_text = np.zeros(len(char_offsets) + 3, bool)
        starts_text[np.searchsorted(char_offsets, text_offsets)] = True
        char_classes = self._classify(data, starts_text)

        states = np.zeros(len(char_classes), np.uint8)
        states[1:] = self._state_of.take(
            self._scan(self._function_of.take(char_classes[:-1]))
        )
        starts_piece = self._begins.take(char_classes * len(_STATES) + states)
        return np.append(char_offsets.take(np.flatnonzero(starts_piece)), len(data))

    def _classify(self, data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(
            (str(data, "utf-8") + "\0\0").encode("utf-32-le"), "<u4"
        )
        char_classes = self._class_of.take(code_points)
        num_chars = len(code_points) - 2

        is_space = char_classes == _BLANK
        run_ends = np.flatnonzero(
            is_space[:num_chars] & ~is_space[1:-1] & ~starts_text[1 : num_chars + 1]
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _LEADING_SPACE, _LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~starts_text[matches + offset]
                ]
            char_classes[matches] = _SHORT_QUOTE if len(suffix) == 1 else _LONG_QUOTE
        return char_classes[:num_chars] + starts_text[:num_chars] * np.uint8(
            len(_CLASSES)
        )

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compose every prefix of ``functions`` in linear time using a recursive pairwise scan."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first * len(self._composed) + second)
