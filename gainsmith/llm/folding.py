"""Normalise common text obfuscations so that the text can be matched against a word list."""

import re
import string
import unicodedata

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВьβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕєεΕ",
    "h": "һнНΗ",
    "i": "іІӏιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пПηΝ",
    "o": "оОοΟσ",
    "p": "рРρΡ",
    "q": "ԛ",
    "r": "гГ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: latin for latin, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Leetspeak digits and symbols, mapped to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_NON_LATIN_PATTERN = re.compile("[^\x00-\x7fÀ-ÖØ-öø-ɏ]")
_LEETSPEAK_PATTERN = re.compile("[0-9@$!][0-9@$!]*")
_SEPARATORS = bytes(range(33)) + string.punctuation.encode() + b"\x7f"
# "1" can stand for either "i" or "l", so both letters are normalised to "i".
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    b"l" + _SEPARATORS, b"i" + b" " * len(_SEPARATORS)
)


class _CachedTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            replacement = ""
        elif code < 128 or category[0] in "LMN":
            replacement = _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
                character.lower(), character
            )
        else:
            replacement = " "
        self[code] = replacement
        return replacement


_TRANSLATION_TABLE = _CachedTranslationTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a leetspeak run adjacent to a letter; trailing symbols need a letter after them."""
    text, (start, end) = run.string, run.span()
    follows_letter = text[start - 1 : start].isalpha()
    if text[end : end + 1].isalpha():
        return (run[0] if follows_letter else run[0].lstrip("!")).translate(
            _LEETSPEAK_TABLE
        )
    if follows_letter:
        return run[0].rstrip("@$!").translate(_LEETSPEAK_TABLE)
    return run[0]


def normalize_text(text: str | None) -> str:
    """Return the words of a text in canonical form, separated by single spaces.

    Normalises case, Unicode compatibility forms, homoglyphs and leetspeak, and removes invisible
    characters. Standalone numbers and accented letters are preserved.
    """
    text = unicodedata.normalize("NFKC", text or "")
    if not text.isascii() and _NON_LATIN_PATTERN.search(text):
        text = text.translate(_TRANSLATION_TABLE)
    text = _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower())
    return b" ".join(
        text.encode().translate(_ASCII_NORMALIZATION_TABLE).split()
    ).decode()
