"""Matching a weighted list of terms through disguised spelling, for use inside tasks."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Cyrillic and Greek letters, each followed by the Latin letter that it looks like.
_HOMOGLYPHS = dict(
    "Аa Вb Еe Ѕs Іi Јj Кk Мm Нh Оo Рp Сc Тt Уy Хx аa вb еe ѕs іi јj кk мm нh оo рp сc тt уy хx ԁd "
    "Αa Βb Εe Ζz Ηh Ιi Κk Μm Νn Οo Ρp Τt Υy Χx αa βb εe ιi κk νv οo ρp τt υu χx ıi".split()
)

# Digits and signs, and the letters that they stand in for.
_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")
_SUBSTITUTES = re.compile(r"[0-9@$!]+")


def fold(text: str) -> str:
    """The words of `text` in one plain spelling, separated by single spaces.

    Case, width and style are dropped, as are invisible characters. Look-alike letters become Latin, and digits and
    signs within a word become letters. Since 1 passes for both i and l, these two are one letter. Accents stay: they
    tell words apart.
    """
    plain = _SUBSTITUTES.sub(_decode_leetspeak, unicodedata.normalize("NFKC", text))
    return " ".join(plain.translate(_NORMALIZATION_TABLE).split())


def _decode_leetspeak(match: re.Match) -> str:
    """Numbers stay numbers, and `@name`, `word!` and `$$$` keep their usual meaning."""
    run = match[0].replace("$$$", " ")
    text = match.string
    start, end = match.span()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return run
    run = run if follows_letter else run.lstrip("@!")
    return (run if precedes_letter else run.rstrip("@!")).translate(_SUBSTITUTIONS)


class _LazyTranslationTable(dict):
    """A translation table that works out each character when it first meets it."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        letter = _HOMOGLYPHS.get(character, character).lower().replace("l", "i")
        self[code] = letter if category[0] in "LMN" else "" if category == "Cf" else " "
        return self[code]


_NORMALIZATION_TABLE = _LazyTranslationTable()


class LexiconMatcher:
    """An Aho-Corasick automaton over folded terms and exception phrases. Both match whole words only."""

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        for phrase, weight in {**weights, **dict.fromkeys(exceptions)}.items():
            self._automaton.add_word(f" {phrase} ", (len(phrase), weight))
        self._automaton.make_automaton()

    def weigh(self, folded: str) -> float:
        """The summed weights of all occurrences of terms in a folded text, except those inside an exception."""
        if not len(self._automaton):
            return 0.0
        found = [
            (end - length, end, weight)
            for end, (length, weight) in self._automaton.iter(f" {folded} ")
        ]
        excused = {
            place
            for start, end, weight in found
            if weight is None
            for place in range(start, end)
        }
        return sum(
            weight
            for start, end, weight in found
            if weight and not excused.issuperset(range(start, end))
        )
