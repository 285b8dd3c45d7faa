"""Text normalization that maps obfuscated spellings of a word to a canonical form."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒ",
    "c": "сСς",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏӀłŁ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟøØօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols used as letter substitutes in leetspeak.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_IGNORED_UNICODE_CATEGORIES = ("Mn", "Me", "Cf")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        visible = (
            char
            for char in decomposed
            if unicodedata.category(char) not in _IGNORED_UNICODE_CATEGORIES
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in visible
        ).casefold()
        cleaned = (
            c if unicodedata.category(c)[0] in "LMN" or c in "@$!" else " "
            for c in casefolded
        )
        # Merge "l" and "i", since "1" or a capital "I" can represent either.
        self[code_point] = "".join(cleaned).replace("l", "i")
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable()


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces.

    Strips accents and invisible characters, maps homoglyphs to Latin letters and replaces `l` with
    `i`. Digits are decoded as leetspeak only next to a letter, and `@`, `$` and `!` only if the
    word continues after them, so numbers and trailing punctuation are not turned into letters.
    """
    return " ".join(
        _LEETSPEAK_PATTERN.sub(
            _decode_leetspeak, text.translate(_TRANSLATION_TABLE)
        ).split()
    )


def _decode_leetspeak(match: re.Match) -> str:
    chars, (start, stop) = match[0], match.span()
    follows_letter = match.string[start - 1 : start].isalpha()
    if match.string[stop : stop + 1].isalpha():
        return (chars if follows_letter else chars.lstrip("!")).translate(
            _LEETSPEAK_TABLE
        )
    digits = chars.rstrip("@$!")
    return digits.translate(_LEETSPEAK_TABLE) if follows_letter else digits
