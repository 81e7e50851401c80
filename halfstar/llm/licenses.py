"""Detect license texts and notices anywhere in a document using Dice similarity on word bigrams.

A span of S bigrams that shares C with a template of T bigrams has a Dice coefficient of
``2C / (S + T)``. To reach a threshold t, both C and S must lie between ``T * t / (2 - t)`` and
``T * (2 - t) / t``. This length filter prunes almost all (template, position) pairs before any span
is scored. The scan requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from halfstar.llm.frames import unwrap_rows, wrap_rows
from halfstar.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    KINDS,
    LicenseTemplate,
    standard_templates,
)
from halfstar.llm.words import BY_PUNCTUATION, RaggedArray, split_words, text_udf

# Single- and multi-word spelling variants mapped to a canonical word, then the stop words to drop.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
    "non commercial": "noncommercial",
    "noderivs": "noderivatives",
    "no derivs": "noderivatives",
    "no derivatives": "noderivatives",
    "no derivative works": "noderivatives",
    "share alike": "sharealike",
}
_ARTICLES = "a an the"
# No-break space, copyright and registered signs; typographic spaces, dashes, quotes and bullets.
_TYPOGRAPHY_PATTERN = r"[\x{00A0}\x{00A9}\x{00AE}\x{2000}-\x{2029}]"
_SPAN_BATCH_SIZE = 2**18
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "kind": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each document's ``matches``, distinct ``licenses`` and most restrictive ``kind``.

    Each match has a ``license``, a ``kind``, a ``dice`` coefficient, and the word offsets ``start``
    and ``end`` (exclusive). Matching ignores case, punctuation, articles and common spelling
    differences. When matches overlap, the one with the highest product of Dice coefficient and
    shared bigram count is kept, with ties broken by template order. "All rights reserved"
    determines the kind only if no other license matches.

    Null or unmatched texts get empty arrays and a null kind. Texts are never truncated. The three
    output columns overwrite existing columns of the same name. Empty input yields empty output.
    """
    scanner = _LicenseScanner(
        standard_templates() if templates is None else templates, threshold
    )
    scan_udf = text_udf(scanner, from_arrow_type(_MATCHES_TYPE).simpleString())
    license_grants = F.filter(
        "matches", lambda match: match.license != ALL_RIGHTS_RESERVED
    )
    kinds_by_strictness = F.array_intersect(
        F.lit(list(reversed(KINDS))), license_grants.kind
    )
    return unwrap_rows(
        wrap_rows(docs, matches=scan_udf("text")),
        licenses=F.sort_array(F.array_distinct("matches.license")),
        kind=F.get(F.concat(kinds_by_strictness, "matches.kind"), 0),
        matches=F.col("matches"),
    )


@dataclass(frozen=True)
class _NormalizedWords(RaggedArray):
    """Normalized words, with their word offsets in the original text stored in ``places``."""

    places: np.ndarray


class _MatchSpan(NamedTuple):
    """A candidate template match covering the word offsets ``[start, end)`` of a batch."""

    merit: float
    template: int
    start: int
    end: int
    dice: float


class _LicenseScanner:
    """A license matcher backed by an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._templates = list(templates)
        self._threshold = threshold
        self._variants, self._usual, self._articles = (
            split_words(pa.array(words))
            for words in (*zip(*_SPELLING_VARIANTS.items()), [_ARTICLES])
        )
        self._key_words = self._words(
            pa.array([template.key_words for template in templates], pa.string())
        )
        bigrams = self._words(
            pa.array([template.text for template in templates], pa.string())
        ).shingles(2)

        self._sizes = bigrams.sizes
        self._fewest = np.ceil(self._sizes * threshold / (2 - threshold) - 1e-9)
        self._most = np.floor(self._sizes * (2 - threshold) / threshold + 1e-9).astype(
            np.int64
        )
        vocabulary, bigram_ids = np.unique(bigrams.values, return_inverse=True)
        self._bigrams = pd.Index(vocabulary)
        entries, counts = np.unique(
            [bigram_ids, bigrams.owners], axis=1, return_counts=True
        )
        self._postings = RaggedArray.of_sizes(
            np.column_stack((entries[1], counts)), np.bincount(entries[0])
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._words(texts)
        is_matched = np.zeros(len(words.values), bool)
        matches: list[list[tuple]] = [[] for _ in range(len(words))]
        for span in sorted(
            self._spans(words), key=lambda span: (-span.merit, *span[1:])
        ):
            if is_matched[span.start : span.end].any():
                continue
            if self._has_key_words(span.template, words.values[span.start : span.end]):
                is_matched[span.start : span.end] = True
                text_id = np.searchsorted(words.bounds, span.start, "right") - 1
                template = self._templates[span.template]
                offsets = words.places[span.start], words.places[span.end - 1] + 1
                matches[text_id].append(
                    (template.license, template.kind, span.dice, *offsets)
                )
        return pa.array(
            [sorted(row, key=lambda match: match[-1]) for row in matches], _MATCHES_TYPE
        )

    def _words(self, texts: pa.Array) -> _NormalizedWords:
        words = split_words(
            pc.replace_substring_regex(texts, _TYPOGRAPHY_PATTERN, " "), BY_PUNCTUATION
        )
        values, text_ids = words.values, words.owners
        keep_mask = ~np.isin(values, self._articles.values)
        for variant_id, canonical in enumerate(self._usual.values):
            variant = self._variants[variant_id]
            positions = np.flatnonzero(values == variant[0])[:, None] + np.arange(
                len(variant)
            )
            positions = positions[
                positions[:, -1] < words.bounds[text_ids[positions[:, 0]] + 1]
            ]
            positions = positions[(values[positions] == variant).all(axis=1)]
            values[positions[:, 0]], keep_mask[positions[:, 1:]] = canonical, False
        keep_indices = np.flatnonzero(keep_mask)
        offsets = keep_indices - words.bounds[text_ids[keep_indices]]
        return _NormalizedWords(
            values[keep_indices], np.searchsorted(keep_indices, words.bounds), offsets
        )

    def _has_key_words(self, template_id: int, words: np.ndarray) -> bool:
        return set(self._key_words[template_id].tolist()).issubset(words.tolist())

    def _spans(self, words: RaggedArray) -> Iterator[_MatchSpan]:
        """Yield scored spans from regions with enough closely spaced bigram hits for a template."""
        bigrams = words.shingles(2)
        bigram_ids = self._bigrams.get_indexer(bigrams.values)
        hits = np.flatnonzero(bigram_ids >= 0)
        postings = self._postings.take(bigram_ids[hits])
        order = np.argsort(postings.values[:, 0], kind="stable")
        (template_ids, max_counts), hits = (
            postings.values[order].T,
            hits[postings.owners[order]],
        )
        text_ids = np.searchsorted(bigrams.bounds, hits, "right") - 1
        positions = hits - bigrams.bounds[text_ids] + words.bounds[text_ids]

        max_gap = (self._most - self._sizes + 1)[template_ids]
        is_region_start = np.diff(positions, prepend=0) > max_gap
        is_region_start |= (np.diff(template_ids, prepend=-1) != 0) | (
            np.diff(text_ids, prepend=-1) != 0
        )
        region_starts = np.flatnonzero(is_region_start)
        region_sizes = np.diff(region_starts, append=len(hits))
        has_min_hits = region_sizes >= self._fewest[template_ids[region_starts]]
        for start, size in zip(
            region_starts[has_min_hits], region_sizes[has_min_hits], strict=True
        ):
            template_id = template_ids[start]
            region = slice(start, start + size)
            region_pos = positions[region]
            if self._has_key_words(
                template_id, words.values[region_pos[0] : region_pos[-1] + 2]
            ):
                yield from self._best_spans(
                    template_id,
                    region_pos,
                    bigram_ids[hits[region]],
                    max_counts[region],
                )

    def _best_spans(
        self,
        template_id: int,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        max_counts: np.ndarray,
    ) -> Iterator[_MatchSpan]:
        """Yield the best qualifying span starting at each of a region's bigram hits.

        Each bigram's count is clipped to its frequency n in the template (``max_counts``), so an
        occurrence is not counted if the span also contains its n-th previous occurrence.
        """
        order = np.argsort(bigram_ids, kind="stable")
        lag_ranks = np.arange(len(order)) - max_counts[order]
        lagged = order[lag_ranks.clip(0)]
        nth_previous = np.empty_like(order)
        nth_previous[order] = np.where(
            (lag_ranks >= 0) & (bigram_ids[lagged] == bigram_ids[order]), lagged, -1
        )

        # A start needs enough hits within the maximum span length. That count also bounds its score.
        n_hits = np.searchsorted(
            positions, positions + self._most[template_id]
        ) - np.arange(len(positions))
        pending = np.flatnonzero(n_hits >= self._fewest[template_id])
        max_hits = n_hits.max()
        while len(pending):
            starts, pending = np.split(pending, [_SPAN_BATCH_SIZE // max_hits + 1])
            ends = starts[:, None] + np.arange(max_hits)
            in_bounds = ends < len(positions)
            ends = ends.clip(max=len(positions) - 1)
            overlap = np.cumsum(
                in_bounds & (nth_previous[ends] < starts[:, None]), axis=1
            )
            dice = (
                2
                * overlap
                / (
                    positions[ends]
                    - positions[starts, None]
                    + 1
                    + self._sizes[template_id]
                )
            )
            for row in np.flatnonzero(dice.max(axis=1) >= self._threshold):
                best_index = row, dice[row].argmax()
                score = dice[best_index] * overlap[best_index]
                span_end = positions[ends[best_index]] + 2
                pending = pending[
                    (n_hits[pending] > score) | (positions[pending] >= span_end)
                ]
                yield _MatchSpan(
                    score,
                    template_id,
                    positions[starts[row]],
                    span_end,
                    dice[best_index],
                )
