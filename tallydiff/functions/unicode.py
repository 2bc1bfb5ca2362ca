"""Text helpers that need Unicode normalization, for which Spark has no built-in function."""

import unicodedata
from itertools import groupby


def strip_accents(text: str) -> str:
    """Apply compatibility decomposition (NFKD) and remove nonspacing marks."""
    if text.isascii():
        return text
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


def folded_words(text: str) -> list[str]:
    """Split NFC-normalized text into lowercase runs of letters, marks, decimal digits and ``_``."""
    runs = groupby(unicodedata.normalize("NFC", text), _is_word_character)
    return ["".join(run).lower() for is_word, run in runs if is_word]


def _is_word_character(char: str) -> bool:
    return char == "_" or unicodedata.category(char).startswith(("L", "M", "Nd"))
