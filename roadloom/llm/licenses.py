"""Find licences and licence notices in documents by the Dice coefficient of their word bigrams.

Texts and templates get the same normalisation: lower case, letters and digits only, and one canonical form per
word variant. A licence is usually a small part of a document, so templates are compared with *passages*. A *run*
is a span of closely spaced template bigrams, and a passage extends from the start of one run to the end of the
same or any later run. Sets of sizes ``a <= b`` have a coefficient of at most ``2a / (a + b)``,
and that upper bound prunes nearly all pairs before they are compared.

Related licences differ by a single word or digit, which barely changes the coefficient. So when a template names
a family or a version, a passage must contain exactly the same identifiers.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from roadloom.llm import arrays
from roadloom.llm.frames import limit_arrow_batch_size, sanitize_text

# Maximum consecutive non-template bigrams within a run. A passage can span any gap that the threshold allows.
MAX_GAP = 12
# Maps spelling variants and synonyms in licence notices to a canonical form.
WORD_VARIANTS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "sublicence": "sublicense",
    "https": "http",
    "v": "version",
    "owner": "holder",
    "owners": "holders",
}
# Keywords that distinguish closely related licences.
FAMILY_WORDS = (
    "mit apache mozilla eclipse bsd gnu lesser affero later nc nd sa noncommercial noderivatives sharealike"
).split()

_FAMILY_PATTERN = re.compile(
    rf"(?<![^\W\d_])(?:{'|'.join(FAMILY_WORDS)}|library(?=\W+general))(?![^\W\d_])"
)
_VERSION_PATTERN = re.compile(r"\b(?:version|v)\W*(\d+(?:\.\d+)*)|(\d+(?:\.\d+)+)")
# Version suffix that may extend past the end of a passage, such as ".1", "+" or "or later".
_QUALIFIER_PATTERN = re.compile(
    r"(?:\.\d+)*(?:\+|\W+or\W+(?:at\W+your\W+option\W+)?(?:any\W+)?later)?",
    re.IGNORECASE,
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "ambiguous": pa.bool_(),
    }
)


class Template(NamedTuple):
    license: str
    text: str


class Match(NamedTuple):
    license: str
    dice: float
    start: int
    end: int
    ambiguous: bool = False


class _Passage(NamedTuple):
    first: int
    last: int
    support: int
    dice: float


def load_builtin_templates() -> list[Template]:
    """Load the licence templates bundled with the library."""
    content = (resources.files(__package__) / "license_templates.txt").read_text(
        encoding="utf-8"
    )
    _, *parts = re.split(r"(?m)^= (\S+)\n", content)
    return [
        Template(name, text)
        for name, body in zip(parts[::2], parts[1::2])
        for text in body.strip().split("\n\n")
    ]


def _tokenize_and_hash(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, their start and end character offsets in each text, and each text's offset into them."""
    code_points, offsets = arrays.normalize_code_points(texts, "LMN")
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    starts, ends, word_offsets = arrays.find_words(
        (code_points != 0).view(np.uint8) + is_digit, offsets
    )
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    hashes = arrays.hash_spans(code_points.view(np.uint8), 4 * starts, 4 * ends)
    return hashes, starts - text_starts, ends - text_starts, word_offsets


def _extract_license_identifiers(text: str) -> set[str]:
    """Return the licence family keywords and version numbers in a text."""
    text = re.sub(r"(?<=\d)\+", " later", text.lower())
    return {
        *_FAMILY_PATTERN.findall(text),
        *[
            "".join(groups).removesuffix(".0")
            for groups in _VERSION_PATTERN.findall(text)
        ],
    }


class _Matcher:
    """Matches texts using each template's bigram set and an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        self._names = [template.license for template in templates]
        self._threshold = threshold
        self._identities = [
            _extract_license_identifiers(template.text) for template in templates
        ]
        self._variants = pd.Index(_tokenize_and_hash(pa.array(list(WORD_VARIANTS)))[0])
        self._spellings = _tokenize_and_hash(pa.array(list(WORD_VARIANTS.values())))[0]
        words, _, _, word_offsets = _tokenize_and_hash(
            pa.array([template.text for template in templates], pa.string())
        )
        positions, counts = arrays.ngram_positions(word_offsets, 2)
        bigrams, offsets, _ = arrays.distinct_per_row(
            self._bigrams(words)[positions], arrays.counts_to_offsets(counts)
        )
        self._sets = np.split(bigrams, offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._largest = self._sizes * (2 - threshold) // threshold
        self._gaps = np.minimum(self._largest - self._sizes, MAX_GAP)
        vocabulary, self._n_holders = np.unique(bigrams, return_counts=True)
        self._known, self._holders = (
            pd.Index(vocabulary),
            arrays.counts_to_row_indexes(self._sizes)[np.argsort(bigrams)],
        )

    def _bigrams(self, words: np.ndarray) -> np.ndarray:
        variant_indexes = self._variants.get_indexer(words)
        return arrays.hash_ngrams(
            np.where(variant_indexes < 0, words, self._spellings[variant_indexes]), 2
        )

    def _can_match(
        self, n_shared: np.ndarray | int, template_ids: np.ndarray | int
    ) -> np.ndarray:
        return 2 * n_shared / (n_shared + self._sizes[template_ids]) >= self._threshold

    def _candidates(
        self, bigrams: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each text and template pair that shares enough bigrams to match, with those bigrams' positions."""
        positions, _ = arrays.ngram_positions(word_offsets, 2)
        bigram_ids = self._known.get_indexer(bigrams[positions])
        positions = positions[bigram_ids >= 0]
        bigram_ids = bigram_ids[bigram_ids >= 0]
        counts = self._n_holders[bigram_ids]
        postings = self._holders[
            arrays.concat_ranges(
                arrays.counts_to_offsets(self._n_holders)[bigram_ids], counts
            )
        ]
        hits = np.sort(postings << 32 | np.repeat(positions, counts))
        template_ids = hits >> 32
        positions = hits & 0xFFFFFFFF
        text_indexes = np.searchsorted(word_offsets, positions, "right") - 1
        group_starts = np.flatnonzero(arrays.run_starts(template_ids, text_indexes))
        n_hits = np.diff(group_starts, append=len(hits))
        is_candidate = self._can_match(n_hits, template_ids[group_starts])
        for start, end in zip(
            group_starts[is_candidate], (group_starts + n_hits)[is_candidate]
        ):
            if self._can_match(
                len(pd.unique(bigrams[positions[start:end]])), template_ids[start]
            ):
                yield text_indexes[start], template_ids[start], positions[start:end]

    def _passages(
        self, bigrams: np.ndarray, template_id: int, hits: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield a text's passages that meet the threshold, except those whose last run adds no new shared bigram.

        Runs are processed in reverse, and ``first_seen`` holds each distinct bigram's first position from the
        current run on. A passage that exceeds the size bound cannot match, so the cost is linear in text length.
        """
        size = self._sizes[template_id]
        size_limit = int(self._largest[template_id]) + 2
        is_run_boundary = np.diff(hits) > self._gaps[template_id] + 1
        run_starts = hits[np.append(True, is_run_boundary)]
        run_ends = hits[np.append(is_run_boundary, True)]
        first_seen = hits[:0]
        for start, end in zip(
            run_starts[::-1], np.append(run_starts[1:], hits[-1] + 1)[::-1]
        ):
            first_seen = np.concatenate([np.arange(start, end), first_seen])
            first_seen = np.sort(
                first_seen[np.unique(bigrams[first_seen], return_index=True)[1]]
            )[:size_limit]
            shared = first_seen[hits[np.searchsorted(hits, first_seen)] == first_seen]
            ends = run_ends[np.unique(np.searchsorted(run_ends, shared))]
            n_shared = np.searchsorted(shared, ends, "right")
            n_total = np.searchsorted(first_seen, ends, "right") + size
            dice = 2 * n_shared / n_total
            support = n_shared - (n_total - 2 * n_shared)
            for i in np.flatnonzero(dice >= self._threshold):
                yield _Passage(start, ends[i], support[i], dice[i])

    def _agrees(self, template_id: int, text: str, start: int, end: int) -> bool:
        expected = self._identities[template_id]
        return not expected or expected == _extract_license_identifiers(
            text[start : _QUALIFIER_PATTERN.match(text, end).end()]
        )

    def matches(self, texts: pa.Array) -> list[list[Match]]:
        words, starts, ends, word_offsets = _tokenize_and_hash(texts)
        bigrams = self._bigrams(words)
        matches_by_text: list[list[tuple[int, Match]]] = [[] for _ in range(len(texts))]
        for text_idx, template_id, hits in self._candidates(bigrams, word_offsets):
            content, passages = texts[text_idx].as_py(), self._passages(
                bigrams, template_id, hits
            )
            valid_passages = [
                p
                for p in passages
                if self._agrees(template_id, content, starts[p.first], ends[p.last + 1])
            ]
            for first, last, support, dice in _select_disjoint_passages(valid_passages):
                matches_by_text[text_idx].append(
                    (
                        support,
                        Match(
                            self._names[template_id],
                            dice,
                            starts[first],
                            ends[last + 1],
                        ),
                    )
                )
        return [
            _suppress_overlapping_matches(scored_matches)
            for scored_matches in matches_by_text
        ]


def _select_disjoint_passages(passages: Iterable[_Passage]) -> Iterator[_Passage]:
    """Yield a template's disjoint passages with the highest total support, so that two copies give two matches."""
    passages = sorted(passages)
    starts = [passage.first for passage in passages]
    next_disjoint = [bisect_right(starts, passage.last) for passage in passages]
    best_scores = [0.0] * (len(passages) + 1)
    for i in reversed(range(len(passages))):
        # With a low threshold, support can be zero or negative, but a match must still score above no match.
        score = max(passages[i].support, 0) + passages[i].dice
        best_scores[i] = max(best_scores[i + 1], score + best_scores[next_disjoint[i]])
    i = 0
    while i < len(passages):
        if best_scores[i] > best_scores[i + 1]:
            yield passages[i]
            i = next_disjoint[i]
        else:
            i += 1


def _suppress_overlapping_matches(
    scored_matches: list[tuple[int, Match]],
) -> list[Match]:
    """Return matches by descending support, dropping any that are at least half covered by higher-ranked ones."""
    covered = np.zeros(max((match.end for _, match in scored_matches), default=0), bool)
    selected, tied_licenses = [], defaultdict(set)
    for support, match in scored_matches:
        tied_licenses[support, match.start, match.end].add(match.license)
    for support, match in sorted(
        scored_matches, key=lambda pair: (-pair[0], pair[1].license, pair[1].start)
    ):
        if covered[match.start : match.end].mean() < 0.5:
            covered[match.start : match.end] = True
            selected.append(
                match._replace(
                    ambiguous=len(tied_licenses[support, match.start, match.end]) > 1
                )
            )
    return selected


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add a ``licenses`` column listing each passage whose Dice coefficient with a template meets ``threshold``.

    A match has ``license``, ``dice``, and ``start`` and ``end`` character offsets. Matches are ordered by support
    (shared bigrams minus differing bigrams), then by licence and position. A match that is at least half covered
    by higher-ranked ones is dropped. A match is ``ambiguous`` if another licence fits its passage equally well.
    Null and empty texts have no matches, and templates of fewer than two words never match. Rows, including duplicates,
    are scanned independently, without a shuffle. Any existing ``licenses`` column is replaced; empty input gives no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    matcher = _Matcher(
        load_builtin_templates() if templates is None else templates, threshold
    )

    @arrow_udf(
        "array<struct<license: string, dice: double, start: int, end: int, ambiguous: boolean>>"
    )
    def match_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.matches(texts), pa.list_(_MATCH_TYPE))

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("licenses", match_licenses(sanitize_text(text)))
