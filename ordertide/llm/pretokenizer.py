r"""Pre-tokenize text for byte-level BPE using vectorized array operations instead of a regex.

BPE merges only within a piece (pre-token). The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Characters are classified with two characters of lookahead, so an eight-state machine can find where pieces start.
Each class defines a state transition function. Function composition is associative, so a prefix scan gives the state
at every character in a logarithmic number of array steps (Ladner and Fischer, "Parallel Prefix Computation", 1980).
"""

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordertide.llm.tasks import lengths_to_offsets
from ordertide.llm.words import code_points

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LEADING_SPACE = 4  # a space followed by a non-whitespace character
    LAST_BLANK = 5  # any other whitespace followed by a non-whitespace character
    SHORT_CONTRACTION = 6  # the apostrophe of 's, 't, 'm or 'd
    LONG_CONTRACTION = 7  # the apostrophe of 're, 've or 'll


class _ScanState(IntEnum):
    BETWEEN = 0
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    BLANKS = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_START_STATE_BY_CLASS = {
    _CharClass.LETTER: _ScanState.LETTERS,
    _CharClass.NUMBER: _ScanState.NUMBERS,
    _CharClass.OTHER: _ScanState.OTHERS,
    _CharClass.BLANK: _ScanState.BLANKS,
    _CharClass.LEADING_SPACE: _ScanState.AFTER_SPACE,
    _CharClass.LAST_BLANK: _ScanState.BETWEEN,
    _CharClass.SHORT_CONTRACTION: _ScanState.ONE_TO_GO,
    _CharClass.LONG_CONTRACTION: _ScanState.TWO_TO_GO,
}


def split_pieces(texts: pa.Array) -> pa.ListArray:
    """Split each text into UTF-8 encoded pieces that concatenate back to the original text."""
    codes, lengths = code_points(texts)
    text_offsets = lengths_to_offsets(lengths)
    is_text_start = np.zeros(len(codes) + 2, bool)
    is_text_start[text_offsets] = True
    piece_starts = np.flatnonzero(
        _piece_start_mask(
            _classify_characters(codes, is_text_start), is_text_start[:-2]
        )
    )

    utf8 = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    lead_byte_offsets = np.flatnonzero(utf8 & 0xC0 != 0x80)
    byte_offsets = np.append(lead_byte_offsets[piece_starts], len(utf8)).astype(
        np.int32
    )
    pieces = pa.Array.from_buffers(
        pa.binary(),
        len(piece_starts),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_starts, text_offsets).astype(np.int32), pieces
    )


def _transition(state: _ScanState, char_class: _CharClass) -> tuple[_ScanState, bool]:
    """Return the next state and whether a character of `char_class` starts a new piece."""
    if state is _ScanState.TWO_TO_GO:
        return _ScanState.ONE_TO_GO, False
    if state is _ScanState.ONE_TO_GO:
        return _ScanState.BETWEEN, False
    is_apostrophe = char_class in (
        _CharClass.SHORT_CONTRACTION,
        _CharClass.LONG_CONTRACTION,
    )
    if is_apostrophe and state in (_ScanState.OTHERS, _ScanState.AFTER_SPACE):
        return _ScanState.OTHERS, False
    next_state = _START_STATE_BY_CLASS[char_class]
    is_repeatable = char_class in (
        _CharClass.LETTER,
        _CharClass.NUMBER,
        _CharClass.OTHER,
        _CharClass.BLANK,
    )
    return next_state, not (
        is_repeatable and state in (next_state, _ScanState.AFTER_SPACE)
    )


@cache
def _get_char_class_table() -> np.ndarray:
    """Return a lookup table from code point to LETTER, NUMBER, BLANK or OTHER, based on Arrow's Unicode tables."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    # Surrogates cannot be encoded, and Arrow treats the four information separators as whitespace.
    codes[0xD800:0xE000] = codes[0x1C:0x20] = ord("?")
    characters = pa.array(codes.view("<U1"))
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return np.select(
        masks,
        [_CharClass.LETTER, _CharClass.NUMBER, _CharClass.BLANK],
        _CharClass.OTHER,
    ).astype(np.uint8)


def _classify_characters(codes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return the class of each character. Lookahead does not cross text boundaries."""
    padded = np.pad(codes, (0, 2))
    classes = _get_char_class_table()[padded]
    is_whitespace = classes == _CharClass.BLANK
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    )
    classes[whitespace_ends] = np.where(
        padded[whitespace_ends] == ord(" "),
        _CharClass.LEADING_SPACE,
        _CharClass.LAST_BLANK,
    )

    apostrophes = np.flatnonzero(codes == ord("'"))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (padded[positions + offset] == ord(letter))
                & ~is_text_start[positions + offset]
            ]
        classes[positions] = (
            _CharClass.SHORT_CONTRACTION
            if len(suffix) == 1
            else _CharClass.LONG_CONTRACTION
        )
    return classes[:-2]


class _StateMachine(NamedTuple):
    """Lookup tables for all compositions of the character transition functions, indexed by function id.

    Function c is the transition for class c, and function c + len(_CharClass) is its transition at the start of a text.
    """

    then: np.ndarray  # [f, g]: id of the function that applies f, then g
    result: np.ndarray  # [f]: the state after applying f to BETWEEN
    opens: np.ndarray  # [state, class]: whether the character starts a new piece


@cache
def _get_state_machine() -> _StateMachine:
    transitions = [
        tuple(_transition(state, char_class)[0] for state in _ScanState)
        for char_class in _CharClass
    ]
    generators = transitions + [
        (function[_ScanState.BETWEEN],) * len(_ScanState) for function in transitions
    ]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(generators)
    for function in functions:
        functions += sorted(
            {compose(function, generator) for generator in generators} - set(functions)
        )
    function_to_id = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_to_id[compose(first, second)] for second in functions]
        for first in functions
    ]
    return _StateMachine(
        then=np.array(composition_table, np.min_scalar_type(len(functions))),
        result=np.array(
            [function[_ScanState.BETWEEN] for function in functions], np.uint8
        ),
        opens=np.array(
            [
                [_transition(state, char_class)[1] for char_class in _CharClass]
                for state in _ScanState
            ]
        ),
    )


def _prefix_scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute the inclusive prefix scan of `function_ids` under composition, with O(n) total work."""
    if len(function_ids) < 2:
        return function_ids
    scanned = function_ids.astype(composition_table.dtype)
    scanned[1::2] = _prefix_scan(
        composition_table[function_ids[:-1:2], function_ids[1::2]], composition_table
    )
    scanned[2::2] = composition_table[scanned[1:-1:2], function_ids[2::2]]
    return scanned


def _piece_start_mask(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    machine = _get_state_machine()
    function_ids = classes + is_text_start * np.uint8(len(_CharClass))
    previous_states = np.roll(
        machine.result[_prefix_scan(function_ids, machine.then)], 1
    )
    return is_text_start | machine.opens[previous_states, classes]
