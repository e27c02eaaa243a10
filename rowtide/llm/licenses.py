"""License detection using an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words, so
reflowed, reordered and lightly edited notices are detected. The filters come from Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), adapted to containment. They only
prune pairs that cannot match. The templates are small and sent to every task, so no text is
shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.documents import doc_id, text_bytes
from rowtide.llm.license_templates import PHRASES, TEMPLATES, Template
from rowtide.llm.workers import batched_udf

# Maximum total size of the template text, which is sent to every task.
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ") for byte in range(128)
) + bytes(range(128, 256))
_FINDINGS_SCHEMA = """n_words long, phrases array<struct<label: string, word: long>>,
    blocks array<struct<label: string, template: int, start: long, end: long, containment: double,
    is_best: boolean>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan the full text of each document for license names and notices.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed
    from 0. For each row, returns ``doc_id``, ``n_words`` and:

    - ``phrases``: the label and word offset of each occurrence of one of ``phrases``;
    - ``blocks``: each block containing at least ``threshold`` of a template's distinct words.
      Blocks are sliding windows of 2n words with stride n, where n is the template length rounded
      up to a power of two, so a notice fits entirely within one block. ``is_best`` is false if a
      template in the same family matches an overlapping block better;
    - ``labels``: the distinct, sorted labels of the phrases and best blocks;
    - ``score``: the highest containment of any block, or 0.

    A null or empty text has no words and no findings. Long texts are not truncated. Rows are
    scanned independently, so null and duplicate ids pass through, and empty input returns no rows.
    Tied templates are all marked as best. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "The templates are too large for one scan; pass them in several lots"
        )
    index = _TemplateIndex(templates, threshold, _document_frequencies(docs, templates))
    phrase_words = [
        (_words(phrase.encode()), label) for phrase, label in phrases.items()
    ]
    scan_udf = batched_udf(
        docs.sparkSession, partial(_scan_text, index, phrase_words), _FINDINGS_SCHEMA
    )
    findings = docs.select(doc_id(), scan_udf(text_bytes()).alias("found")).select(
        "doc_id", "found.*"
    )
    best_blocks = F.filter("blocks", lambda block: block["is_best"])
    return findings.withColumns(
        {
            "labels": distinct_labels(
                F.concat(F.col("phrases.label"), best_blocks["label"])
            ),
            "score": F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)),
        }
    )


def distinct_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.sort_array(F.array_distinct(labels))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _document_frequencies(
    docs: DataFrame, templates: Sequence[Template]
) -> dict[bytes, int]:
    """Count the documents that contain each template word."""
    vocabulary = {
        word for template in templates for word in _words(template.text.encode())
    }
    words_udf = batched_udf(
        docs.sparkSession,
        lambda text: list(vocabulary.intersection(_words(text))),
        "array<binary>",
    )
    counts = (
        docs.select(F.explode(words_udf(text_bytes())).alias("word"))
        .groupBy("word")
        .count()
    )
    return {bytes(word): count for word, count in counts.collect()}


class _IndexedTemplate(NamedTuple):
    """A template preprocessed for the similarity join. ``needed`` is the minimum word overlap."""

    template: Template
    ranks: frozenset[int]
    needed: int
    stride: int


class _Match(NamedTuple):
    start: int
    end: int
    number: int
    overlap: int


class _TemplateIndex:
    """An inverted index of template prefixes, with words ranked by ascending document frequency."""

    def __init__(
        self,
        templates: Sequence[Template],
        threshold: float,
        doc_frequencies: Mapping[bytes, int],
    ) -> None:
        template_words = [_words(template.text.encode()) for template in templates]
        vocabulary = {word for words in template_words for word in words}
        ranked_words = sorted(
            vocabulary, key=lambda word: (doc_frequencies.get(word, 0), word)
        )
        self.ranks = {word: rank for rank, word in enumerate(ranked_words)}
        self.entries: list[_IndexedTemplate] = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for template_id, (template, words) in enumerate(zip(templates, template_words)):
            ranks = sorted({self.ranks[word] for word in words})
            min_overlap = ceil(Fraction(str(threshold)) * len(ranks))
            stride = 2 ** (len(words) - 1).bit_length()
            self.entries.append(
                _IndexedTemplate(template, frozenset(ranks), min_overlap, stride)
            )
            for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1]):
                self.prefixes.setdefault(ranked_words[rank], []).append(
                    (template_id, position)
                )

    def join(self, words: list[bytes]) -> Iterator[_Match]:
        """Yield every (block, template) pair that meets the containment threshold."""
        for (start, template_id), (position, rank) in sorted(
            self._candidates(words).items()
        ):
            entry = self.entries[template_id]
            end = min(start + 2 * entry.stride, len(words))
            block = sorted(
                {self.ranks[word] for word in words[start:end] if word in self.ranks}
            )
            # Length filter: the block has too few words from the template vocabulary.
            if len(block) < entry.needed:
                continue
            # Positional filter: too few words remain after the rarest shared word.
            if (
                min(len(entry.ranks) - position, len(block) - block.index(rank))
                < entry.needed
            ):
                continue
            overlap = len(entry.ranks.intersection(block))
            if overlap >= entry.needed:
                yield _Match(start, end, template_id, overlap)

    def _candidates(self, words: list[bytes]) -> dict[tuple[int, int], tuple[int, int]]:
        """Apply the prefix filter: a block must contain one of the template's rarest words.

        Maps (block start, template id) to the (prefix position, rank) of the rarest shared word.
        """
        candidates: dict[tuple[int, int], tuple[int, int]] = {}
        if self.prefixes.keys().isdisjoint(words):
            return candidates
        for offset, word in enumerate(words):
            for template_id, position in self.prefixes.get(word, ()):
                stride = self.entries[template_id].stride
                hit = (position, self.ranks[word])
                aligned_start = offset - offset % stride
                for start in {aligned_start, max(0, aligned_start - stride)}:
                    candidates[start, template_id] = min(
                        hit, candidates.get((start, template_id), hit)
                    )
        return candidates


def _scan_text(
    index: _TemplateIndex, phrases: list[tuple[list[bytes], str]], text: bytes
) -> tuple:
    words = _words(text)
    phrase_matches = sorted(
        (offset, label)
        for phrase, label in phrases
        if phrase[-1] in words
        for offset, word in enumerate(words)
        if word == phrase[0] and words[offset : offset + len(phrase)] == phrase
    )
    blocks = list(_score_matches(index.entries, list(index.join(words))))
    return len(words), [(label, offset) for offset, label in phrase_matches], blocks


def _score_matches(
    entries: list[_IndexedTemplate], matches: list[_Match]
) -> Iterator[tuple]:
    """Score each match, marking it best unless an overlapping match in its family scores higher."""
    scores = [(m.overlap / len(entries[m.number].ranks), m.overlap) for m in matches]
    best_scores = defaultdict(tuple)
    for match, score in zip(matches, scores):
        family = entries[match.number].template.family
        for offset in range(match.start, match.end):
            best_scores[family, offset] = max(best_scores[family, offset], score)
    for match, score in zip(matches, scores):
        template = entries[match.number].template
        best = max(
            best_scores[template.family, offset]
            for offset in range(match.start, match.end)
        )
        yield template.label, match.number, match.start, match.end, score[
            0
        ], score == best
