"""Normalize common word obfuscations, such as "ＷＯＲＤ", "w0rd" or a Cyrillic "о", to a canonical form."""

import unicodedata
from functools import cache

import numpy as np

from onblock.llm.hashing import SPACE, code_points, letter_alphabet

# Maps each Latin letter to the Cyrillic, Greek and phonetic letters and digits that resemble it.
_HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "ВΒЬ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙı1",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νη",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Symbols treated as letters when followed by a word character, and as punctuation otherwise.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}

_INVISIBLE = 0


@cache
def _build_folding_table() -> np.ndarray:
    base_table = letter_alphabet().copy()
    for letter, homoglyphs in _HOMOGLYPHS.items():
        base_table[code_points(homoglyphs)] = ord(letter)
    table = base_table.copy()
    for code_point in range(0x80, 0x20000):
        character = chr(code_point)
        if unicodedata.category(character) == "Cf" or 0x300 <= code_point < 0x370:
            table[code_point] = _INVISIBLE
        elif unicodedata.decomposition(character).startswith("<"):
            normalized = unicodedata.normalize("NFKC", character)
            if len(normalized) == 1:
                table[code_point] = base_table[ord(normalized)]
    return table


def fold(text: str) -> str:
    """Return the text's words, normalized and lowercased, with a single space around each.

    Accented letters are preserved because they distinguish words. Invisible characters and
    combining accents that don't compose into a letter are removed.
    """
    codes = code_points(f" {unicodedata.normalize('NFC', text)} ")
    letters = _build_folding_table().take(codes)
    for symbol, letter in _SYMBOL_TO_LETTER.items():
        if symbol in text:
            positions = np.flatnonzero(codes == ord(symbol))
            for _ in range(
                2
            ):  # Two passes handle doubled symbols, such as "$$" for "ss".
                letters[positions[letters[positions + 1] != SPACE]] = ord(letter)
    if not letters.all():
        letters = letters[letters != _INVISIBLE]
    is_letter = letters != SPACE
    return (
        letters[np.append(True, is_letter[1:] | is_letter[:-1])]
        .tobytes()
        .decode("utf-32-le")
    )
