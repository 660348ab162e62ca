"""Letters, digits and capitals as the ``tokenizers`` library sees them.

Its character tables differ from Python's for a few recent scripts: it takes some
letters and digits that ``regex`` knows for symbols, and lowers some capitals that
``str.lower`` leaves.
"""

from __future__ import annotations

import regex

#: Code points that ``regex`` counts as letters (first list) or digits, but the tokenizers library as neither.
NOT_LETTERS = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D "
    "107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 "
    "187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 "
    "1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF "
    "2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
NOT_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

#: Capitals that ``str.lower`` leaves as they are: first and last of a run, and the small letter of the first.
CAPITALS = [
    (0x1C89, 0x1C89, 0x1C8A),
    (0xA7CB, 0xA7CB, 0x0264),
    (0xA7CC, 0xA7CC, 0xA7CD),
    (0xA7CE, 0xA7CE, 0xA7CF),
    (0xA7D2, 0xA7D2, 0xA7D3),
    (0xA7D4, 0xA7D4, 0xA7D5),
    (0xA7DA, 0xA7DA, 0xA7DB),
    (0xA7DC, 0xA7DC, 0x019B),
    (0x10D50, 0x10D65, 0x10D70),
    (0x16EA0, 0x16EB8, 0x16EBB),
]


def _members(ranges: str) -> str:
    """The inside of a character class for ranges of code points."""
    return "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in ranges.split())


_RECENT = regex.compile(f"[{_members(NOT_LETTERS)}{_members(NOT_DIGITS)}]")
_SMALL = {capital: small + capital - first for first, last, small in CAPITALS for capital in range(first, last + 1)}
_CAPITAL = regex.compile("[" + "".join(map(chr, _SMALL)) + "]")


class WordFinder:
    """Splits texts by a pattern over ``\\p{L}`` and ``\\p{N}``; call it with a text to get the list of words."""

    def __init__(self, pattern: str):
        self._usual = regex.compile(pattern).findall
        exact = pattern.replace(r"[\p{L}]", r"\p{L}").replace(r"[\p{N}]", r"\p{N}")
        exact = exact.replace(r"\p{L}", rf"[\p{{L}}--[{_members(NOT_LETTERS)}]]")
        exact = exact.replace(r"\p{N}", rf"[\p{{N}}--[{_members(NOT_DIGITS)}]]")
        self._exact = regex.compile(exact, regex.V1).findall

    def __call__(self, text: str) -> list[str]:
        return self._usual(text) if text.isascii() or not _RECENT.search(text) else self._exact(text)


def lower(text: str) -> str:
    """Lower each character by itself, so that a capital sigma has one lower form everywhere."""
    if text.isascii():
        return text.lower()
    if _CAPITAL.search(text):
        text = text.translate(_SMALL)
    return text.replace("Σ", "σ").lower()
