"""Group languages into size-limited families using a predefined mapping, falling back to n-gram similarity."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# ISO 639-1 codes by family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

# Minimum correlation between two languages' profiles for them to count as related.
_MIN_FAMILY_SIMILARITY = 0.5


@dataclass(eq=False)
class Family:
    """A group of related languages. ``listed`` is its predefined family name, if any."""

    listed: str | None
    members: list[str]

    @property
    def name(self) -> str:
        return self.listed or self.members[0]


def _closest_pairs(
    profiles: np.ndarray, query_rows: Sequence[int], num_neighbours: int
) -> Iterator[tuple[int, int]]:
    """Pair each query row with its nearest neighbours that meet the similarity threshold, most similar pairs first."""
    centred = profiles - profiles.mean(axis=1, keepdims=True)
    centred /= np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(centred.dtype).tiny
    )
    pairs = []
    for row in query_rows:
        similarity = centred @ centred[row]
        nearest = np.argsort(-similarity, kind="stable")[:num_neighbours]
        pairs += [
            (-similarity[other], row, other)
            for other in nearest
            if similarity[other] >= _MIN_FAMILY_SIMILARITY
        ]
    return ((row, other) for _, row, other in sorted(pairs))


def group_languages(
    languages: Sequence[str],
    families: Mapping[str, Sequence[str]],
    max_size: int,
    profile_fn: Callable[[], np.ndarray],
) -> list[Family]:
    """Group the sorted ``languages`` into families of at most ``max_size``, ordered by their first member.

    Tags such as ``pt-BR`` or ``SR_Latn`` are looked up in ``families`` by primary subtag, and oversized families are
    split. Unlisted languages join the most similar family that has room, but two predefined families are never merged.
    ``profile_fn`` returns one mean feature vector per language and is called only if there are unlisted languages.
    """
    name_by_code = {code: name for name, codes in families.items() for code in codes}
    family_by_lang: dict[str, Family] = {}
    current_families: dict[str | None, Family] = {}
    for lang in languages:
        name = name_by_code.get(lang) or name_by_code.get(
            re.split("[-_]", lang)[0].lower()
        )
        if (
            name is None
            or name not in current_families
            or len(current_families[name].members) == max_size
        ):
            current_families[name] = Family(name, [])
        family_by_lang[lang] = current_families[name]
        current_families[name].members.append(lang)

    if unlisted := [
        index for index, lang in enumerate(languages) if not family_by_lang[lang].listed
    ]:
        for pair in _closest_pairs(profile_fn(), unlisted, max_size):
            left, right = (family_by_lang[languages[index]] for index in pair)
            if (
                left is not right
                and not (left.listed and right.listed)
                and len(left.members + right.members) <= max_size
            ):
                merged = Family(
                    left.listed or right.listed, sorted(left.members + right.members)
                )
                family_by_lang.update(dict.fromkeys(merged.members, merged))
    return list(dict.fromkeys(family_by_lang.values()))
