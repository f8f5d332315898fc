"""License detection: generate candidates from winnowed fingerprints, then score them with banded local alignment.

Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003;
Chao, Pearson and Miller, "Aligning two sequences within a specified diagonal band", 1992.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from remitflow.llm.batches import map_text_chunks
from remitflow.llm.documents import with_fields
from remitflow.llm.license_texts import TEMPLATES, Template
from remitflow.llm.text import Characters, Words, hash_ngrams

# Cap the total word count across templates because the index is broadcast.
MAX_TEMPLATE_WORDS = 5_000_000

_MATCHES = "array<struct<license: string, kind: string, coverage: double, matched_words: long, start: long, end: long>>"
_MATCH_REWARD, _EDIT_COST = 2, 1


@dataclass(frozen=True)
class LicenseScanConfig:
    """Fingerprinting settings and match thresholds for license detection.

    Fingerprints are hashes of `gram` words, with at least one selected per `window` hashes. A region containing the
    fraction `min_fingerprints` of a template's fingerprints in order is aligned with it, within `band` words of drift.
    It matches if the fraction `min_coverage` of the template's words align. Templates under `short_words` words
    require full coverage, since a single word may be all that distinguishes two licenses.
    """

    gram: int = 3
    window: int = 4
    min_fingerprints: float = 0.2
    band: int = 16
    min_coverage: float = 0.7
    short_words: int = 16


class Alignment(NamedTuple):
    """A local alignment with `matched` matching words, spanning word positions [`start`, `end`) of the text."""

    score: int = 0
    matched: int = 0
    start: int = 0
    end: int = 0


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    rule: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Add `matches` (in text order) and their sorted, distinct `licenses` to every row.

    Each match holds the template's `license` and `kind`, the fraction (`coverage`) and count of template words
    matched, and the zero-based code point span [`start`, `end`). Words are case-insensitive alphanumeric runs.
    Overlapping matches are resolved by highest alignment score, then highest coverage, then template order.
    Null and empty texts have no matches. Rows are scanned independently, without a shuffle.
    """
    index_bc = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates, rule))
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES))
    matches = map_text_chunks(
        docs,
        lambda texts: pa.array(index_bc.value.matches(texts.to_pylist()), arrow_type),
        _MATCHES,
    )
    licenses = array_sort(array_distinct(matches["license"]))
    return with_fields(
        docs, struct(matches.alias("matches"), licenses.alias("licenses"))
    )


def winnow(hashes: Sequence[int], window: int) -> list[int]:
    """Return fingerprint positions: the rarest hash in each sliding window, with ties to the smallest, then rightmost."""
    counts = Counter(hashes)
    positions = range(len(hashes))
    windows = (
        positions[start : start + window]
        for start in range(max(len(hashes) - window, 0) + 1)
    )
    return sorted(
        {
            min(candidates, key=lambda pos: (counts[hashes[pos]], hashes[pos], -pos))
            for candidates in windows
        }
    )


def align(
    template: Sequence[int], text: Sequence[int], min_diagonal: int, max_diagonal: int
) -> Alignment:
    """Return the best local alignment pairing template word i only with text words i + `min_diagonal` to i + `max_diagonal`."""
    best, empty_cell = Alignment(), (0, 0, 0)
    # Each cell is (score, matched words, start). Cells are indexed by diagonal, padded with an empty cell on each side.
    prev_row = [empty_cell] * (max_diagonal - min_diagonal + 3)
    for template_pos, word in enumerate(template):
        current_row = [empty_cell] * len(prev_row)
        for text_pos in range(
            max(template_pos + min_diagonal, 0),
            min(template_pos + max_diagonal + 1, len(text)),
        ):
            column = text_pos - template_pos - min_diagonal + 1
            score, matched, start = prev_row[column]
            if text[text_pos] == word:
                current_row[column] = (
                    score + _MATCH_REWARD,
                    matched + 1,
                    start if score else text_pos,
                )
                if current_row[column][0] > best.score:
                    best = Alignment(*current_row[column], text_pos + 1)
            else:
                score, matched, start = max(
                    prev_row[column], prev_row[column + 1], current_row[column - 1]
                )
                if score > _EDIT_COST:
                    current_row[column] = (score - _EDIT_COST, matched, start)
        prev_row = current_row
    return best


def _split_words(texts: list[str]) -> Words:
    normalized = Characters.of(texts).translated(
        lambda character: character.lower()[0] if character.isalnum() else " "
    )
    return normalized.words(normalized.points != ord(" "))


class TemplateIndex:
    """An inverted index from fingerprints to their positions in the templates.

    Only templates are winnowed. Every word n-gram of a text is looked up, so even single-n-gram templates are found.
    """

    def __init__(self, templates: Sequence[Template], rule: LicenseScanConfig):
        words = _split_words([template.wording for template in templates])
        if (
            len(words.ids) > MAX_TEMPLATE_WORDS
            or (np.diff(words.bounds) < rule.gram).any()
        ):
            raise ValueError(
                f"each template needs {rule.gram} words, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        self._templates = templates
        self._rule = rule
        self._vocabulary = words.vocabulary
        word_ids = self._ids(words)
        hashes = hash_ngrams(word_ids, words.bounds, rule.gram)
        self._wordings = []
        self._fingerprint_counts = []
        self._postings = defaultdict(list)
        for template_id, (start, end) in enumerate(zip(words.bounds, words.bounds[1:])):
            template_hashes = hashes[start + rule.gram - 1 : end].tolist()
            positions = winnow(template_hashes, rule.window)
            for pos in positions:
                self._postings[template_hashes[pos]].append(
                    (template_id, pos + rule.gram - 1)
                )
            self._wordings.append(word_ids[start:end].tolist())
            self._fingerprint_counts.append(len(positions))
        self._fingerprints = pa.array(list(self._postings), pa.uint64())

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        """Return the license matches for each text, as described in `scan_licenses`."""
        words = _split_words(texts)
        word_ids = self._ids(words)
        hashes = hash_ngrams(word_ids, words.bounds, self._rule.gram)
        is_hit = pc.is_in(hashes, self._fingerprints).to_numpy(zero_copy_only=False)
        results, text_offset = [], 0
        for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
            hits = {
                int(pos): int(hashes[start + pos])
                for pos in np.flatnonzero(is_hit[start:end])
            }
            results.append([])
            for alignment, template_id in (
                self._best_alignments(word_ids[start:end].tolist(), hits)
                if hits
                else ()
            ):
                template = self._templates[template_id]
                coverage = alignment.matched / len(self._wordings[template_id])
                span = (
                    words.starts[start + alignment.start] - text_offset,
                    words.ends[start + alignment.end - 1] - text_offset,
                )
                results[-1].append(
                    (
                        template.license,
                        template.kind,
                        coverage,
                        alignment.matched,
                        *span,
                    )
                )
            text_offset += len(text)
        return results

    def _ids(self, words: Words) -> np.ndarray:
        """Return each word's one-based id in the template vocabulary, or 0 if it is out of vocabulary."""
        vocab_indices = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        return (vocab_indices + 1).astype(np.uint64).take(words.ids)

    def _candidates(self, hits: dict[int, int]) -> Iterator[tuple[int, int, int]]:
        """Yield (template id, min diagonal, max diagonal) for each chain of hits that meets `min_fingerprints`."""
        chains, active_chains = [], defaultdict(list)
        for text_pos, fingerprint in hits.items():
            for template_id, template_pos in self._postings[fingerprint]:
                length = len(self._wordings[template_id])
                band, diagonal = (
                    min(self._rule.band, length // 3),
                    text_pos - template_pos,
                )
                active_chains[template_id] = [
                    chain
                    for chain in active_chains[template_id]
                    if text_pos - chain[-1] < length + band
                ]
                chain = next(
                    (
                        chain
                        for chain in active_chains[template_id]
                        if abs(diagonal - chain[-1]) <= band
                    ),
                    [],
                )
                if not chain:
                    active_chains[template_id].append(chain)
                    chains.append((template_id, band, chain))
                chain.append(diagonal)
        for template_id, band, diagonals in chains:
            if (
                len(diagonals)
                >= self._rule.min_fingerprints * self._fingerprint_counts[template_id]
            ):
                yield template_id, min(diagonals) - band, max(diagonals) + band

    def _best_alignments(
        self, text: list[int], hits: dict[int, int]
    ) -> list[tuple[Alignment, int]]:
        candidates = []
        for template_id, min_diagonal, max_diagonal in self._candidates(hits):
            template_words = self._wordings[template_id]
            alignment = align(template_words, text, min_diagonal, max_diagonal)
            coverage = alignment.matched / len(template_words)
            if coverage >= (
                1
                if len(template_words) < self._rule.short_words
                else self._rule.min_coverage
            ):
                candidates.append((-alignment.score, -coverage, template_id, alignment))
        selected = []
        is_covered = np.zeros(len(text), bool)
        for *_, template_id, alignment in sorted(candidates):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                selected.append((alignment, template_id))
        return sorted(selected, key=lambda match: match[0].start)
