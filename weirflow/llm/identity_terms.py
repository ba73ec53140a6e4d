"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

# Identity terms in English, German, French and Spanish. Terms in the same tuple can be substituted for each other.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("mexican", "chinese", "indian", "american", "nigerian", "turkish", "polish"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly"),
    (
        "frauen",
        "männer",
        "muslime",
        "juden",
        "christen",
        "schwule",
        "lesben",
        "ausländer",
    ),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "homosexuels", "immigrés"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "judíos",
        "cristianos",
        "homosexuales",
        "inmigrantes",
    ),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"\w+")


class IdentityTermSwapper:
    """Swaps identity terms within their groups."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self._terms = {
            term for term, alternatives in self._others.items() if alternatives
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercased (original, counterfactual) sentence pair for each distinct identity term in the text."""
        text = text.lower()
        remaining_terms = self._terms.intersection(_WORD_PATTERN.findall(text))
        for sentence in _SENTENCE_PATTERN.findall(text) if remaining_terms else ():
            for term in sorted(
                remaining_terms.intersection(_WORD_PATTERN.findall(sentence))
            ):
                remaining_terms.remove(term)
                alternatives = self._others[term]
                replacement = alternatives[
                    zlib.crc32(sentence.encode()) % len(alternatives)
                ]
                yield sentence, re.sub(rf"\b{re.escape(term)}\b", replacement, sentence)
