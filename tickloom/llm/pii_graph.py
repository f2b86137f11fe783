"""Build the skip-chain CRF graph for a batch of texts (Sutton and McCallum, 2004).

Nodes are candidate PII tokens: tokens that contain an uppercase letter or a digit, follow ``=`` or ``:``,
or were matched by a pattern. All other tokens only provide context. Chain edges connect adjacent tokens, and skip
edges connect identical or similar tokens anywhere in the same text.

Lowercase and two-letter words give the CRF no usable signal. They inherit the label of a matching word in the same
text once that word has been labelled as a name or a secret.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm import arrays
from tickloom.llm.crf import HIDDEN, Graph
from tickloom.llm.pii_patterns import Span

LABELS = ("other", "name", "secret", "number")
OTHER, _NAME, _SECRET, _NUMBER = range(len(LABELS))
EDGE_TYPES = _BLANK, _TIGHT, _LOOSE, _EQUAL, _SIMILAR = range(5)

_LOWER, _UPPER, _DIGIT = 1, 2, 4
_MIN_SKIP_LENGTH, _STEM_LENGTH = 3, 5
# A word is considered common if it appears in lowercase in at least this fraction of the training texts.
_COMMON_WORD_MIN_SHARE = 0.01
# Token length bucket boundaries: exact up to six, coarser above that.
_LENGTH_BUCKETS = [1, 2, 3, 4, 5, 6, 10, 15, 24]
# Email local parts that identify a role rather than a person.
_ROLE_MAILBOXES = {
    "admin",
    "contact",
    "hello",
    "help",
    "info",
    "mail",
    "news",
    "office",
    "sales",
    "support",
    "team",
}


class Alphabet(NamedTuple):
    """Lookup tables from each BMP code point to its case flag (0 for non-word characters) and a case-folded byte."""

    cases: np.ndarray
    folded: np.ndarray

    @classmethod
    def build(cls) -> "Alphabet":
        characters = [chr(code_point) for code_point in range(1 << 16)]
        cases = [
            (
                _DIGIT
                if c.isdigit()
                else _UPPER if c.isupper() else int(c.isalpha() or c == "_")
            )
            for c in characters
        ]
        lowered = np.array([ord(character.lower()[0]) for character in characters])
        return cls(
            np.array(cases, np.uint8),
            np.where(lowered < 128, lowered, 128 + lowered % 127).astype(np.uint8),
        )


class CandidateGraph(NamedTuple):
    """The CRF graph, with each node's text index, code point span and index into ``tokens`` (``at``)."""

    graph: Graph
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray
    tokens: "_Tokens"
    observed: np.ndarray


class _Tokens:
    """All tokens in a batch of texts. Positions are code point offsets into the concatenated texts."""

    def __init__(self, texts: list[str], alphabet: Alphabet):
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        cases, self.folded = (
            table.take(code_points, mode="clip") for table in alphabet
        )
        self.offsets = arrays.lengths_to_offsets(
            np.array([len(text) for text in texts])
        )
        self.starts, self.stops = arrays.find_true_runs(cases > 0, self.offsets)
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.starts, self.offsets))
        )
        self.initial = cases[self.starts]
        cases[self.starts] = 0
        self.rest = np.bitwise_or.reduceat(cases, self.starts)

    def within(self, text_idx: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a span of the given text."""
        base = self.offsets[text_idx]
        return slice(
            np.searchsorted(self.stops, base + start, "right"),
            np.searchsorted(self.starts, base + end),
        )

    def neighbour(
        self, indices: np.ndarray, shift: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token indices ``shift`` positions away and a mask of those that exist in the same text."""
        shifted = np.clip(indices + shift, 0, len(self.starts) - 1)
        return shifted, (shifted == indices + shift) & (
            self.text[shifted] == self.text[indices]
        )

    def word(self, indices: np.ndarray, shift: int = 0) -> np.ndarray:
        shifted, exists = self.neighbour(indices, shift)
        return (
            arrays.hash_spans(self.folded, self.starts[shifted], self.stops[shifted])
            * exists
        )

    def shape(self, indices: np.ndarray, shift: int = 0) -> np.ndarray:
        """Encode each token's shape: its case flags and, if it contains digits, its length bucket."""
        shifted, exists = self.neighbour(indices, shift)
        initial = self.initial[shifted]
        rest = self.rest[shifted]
        length_bucket = np.searchsorted(
            _LENGTH_BUCKETS, self.stops[shifted] - self.starts[shifted]
        ) * (initial | rest >= _DIGIT)
        return (length_bucket << 6 | rest << 3 | initial) * exists

    def gap_start(self, indices: np.ndarray) -> np.ndarray:
        prev_indices, exists = self.neighbour(indices, -1)
        return np.where(
            exists, self.stops[prev_indices], self.offsets[self.text[indices]]
        )

    def gap_stop(self, indices: np.ndarray) -> np.ndarray:
        next_indices, exists = self.neighbour(indices, 1)
        return np.where(
            exists, self.starts[next_indices], self.offsets[self.text[indices] + 1]
        )


def _labels_from_patterns(
    tokens: _Tokens, texts: list[str], pattern_spans: list[list[Span]]
) -> np.ndarray:
    """Label tokens from pattern matches: phone and card digits are numbers, and email local parts are names."""
    observed = np.full(len(tokens.starts), HIDDEN)
    for text_idx, spans in enumerate(pattern_spans):
        for kind, start, end in spans:
            observed[tokens.within(text_idx, start, end)] = (
                _NUMBER if kind in ("card", "phone") else OTHER
            )
            mailbox = texts[text_idx][start:end].partition("@")[0]
            if kind == "email" and mailbox.lower() not in _ROLE_MAILBOXES:
                mailbox_tokens = tokens.within(text_idx, start, start + len(mailbox))
                observed[mailbox_tokens] = np.where(
                    tokens.initial[mailbox_tokens] == _DIGIT, OTHER, _NAME
                )
    return observed


def _extract_features(tokens: _Tokens, indices: np.ndarray) -> np.ndarray:
    shape = tokens.shape(indices)
    prev_word = tokens.word(indices, -1)
    gap_before = arrays.hash_spans(
        tokens.folded, tokens.gap_start(indices), tokens.starts[indices]
    )
    gap_after = arrays.hash_spans(
        tokens.folded, tokens.stops[indices], tokens.gap_stop(indices)
    )
    templates = [
        (),
        (shape,),
        (tokens.word(indices),),
        (prev_word,),
        (prev_word, gap_before),
        (prev_word, tokens.word(indices, -2)),
        (shape, gap_before),
        (shape, gap_before, tokens.shape(indices, -1)),
        (shape, gap_after, tokens.shape(indices, 1)),
    ]
    features = np.empty((len(templates), len(indices)), np.uint64)
    for template_idx, parts in enumerate(templates):
        features[template_idx] = template_idx
        for part in parts:
            features[template_idx] = arrays.mix64(features[template_idx]) + part.astype(
                np.uint64
            )
    return features


def _first_occurrence_indices(text_idx: np.ndarray, keys: np.ndarray) -> np.ndarray:
    order = np.lexsort((keys, text_idx))
    is_group_start = arrays.run_start_mask(text_idx[order], keys[order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return first_indices


def _build_skip_edges(
    tokens: _Tokens, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Link each word to its first mention, and that to the first word with the same stem, to keep paths short."""
    nodes = np.flatnonzero(
        tokens.stops[indices] - tokens.starts[indices] >= _MIN_SKIP_LENGTH
    )
    indices = indices[nodes]
    positions = np.arange(len(nodes))
    starts = tokens.starts[indices]
    stops = tokens.stops[indices]
    text_idx = tokens.text[indices]
    stem_stops = np.where(
        tokens.initial[indices] == _DIGIT,
        stops,
        np.minimum(stops, starts + _STEM_LENGTH),
    )
    first_by_word = _first_occurrence_indices(text_idx, tokens.word(indices))
    first_by_stem = _first_occurrence_indices(
        text_idx, arrays.hash_spans(tokens.folded, starts, stem_stops)
    )
    parents = np.where(first_by_word < positions, first_by_word, first_by_stem)
    has_parent = parents < positions
    return (
        nodes[parents[has_parent]],
        nodes[has_parent],
        np.where(first_by_word < positions, _EQUAL, _SIMILAR)[has_parent],
    )


def _is_adjacent_to_previous(tokens: _Tokens, indices: np.ndarray) -> np.ndarray:
    """Return a mask of tokens that follow the previous selected token within two characters on the same line."""
    starts = tokens.starts[indices[1:]]
    stops = tokens.stops[indices[:-1]]
    same_line = (tokens.folded[stops] != ord("\n")) & (
        tokens.folded[starts - 1] != ord("\n")
    )
    is_adjacent = np.zeros(len(indices), bool)
    is_adjacent[1:] = (
        (np.diff(indices) == 1)
        & (np.diff(tokens.text[indices]) == 0)
        & (starts - stops <= 2)
        & same_line
    )
    return is_adjacent


def build_candidates(
    texts: list[str], pattern_spans: list[list[Span]], alphabet: Alphabet
) -> CandidateGraph:
    """Build the candidate graph for complete texts, given the ``pattern_spans`` matched in each."""
    tokens = _Tokens(texts, alphabet)
    observed = _labels_from_patterns(tokens, texts, pattern_spans)
    is_candidate = (tokens.initial | tokens.rest) > _LOWER
    separators = np.flatnonzero(
        (tokens.folded == ord("=")) | (tokens.folded == ord(":"))
    )
    next_tokens = np.searchsorted(tokens.starts, separators)
    same_text = (
        np.append(tokens.text, -1)[next_tokens]
        == np.searchsorted(tokens.offsets, separators, "right") - 1
    )
    is_candidate[next_tokens[same_text]] = True
    indices = np.flatnonzero(
        np.where(observed == HIDDEN, is_candidate, observed != OTHER)
    )

    text_idx = tokens.text[indices]
    starts = tokens.starts[indices]
    stops = tokens.stops[indices]
    gap_lengths = starts[1:] - stops[:-1]
    first_gap_char = tokens.folded[stops[:-1]]
    chain_sources = np.flatnonzero(_is_adjacent_to_previous(tokens, indices)[1:])
    chain_types = np.where(
        gap_lengths > 1, _LOOSE, np.where(first_gap_char == ord(" "), _BLANK, _TIGHT)
    )[chain_sources]
    edges = map(
        np.concatenate,
        zip(
            (chain_sources, chain_sources + 1, chain_types),
            _build_skip_edges(tokens, indices),
        ),
    )
    graph = Graph(_extract_features(tokens, indices), observed[indices], *edges)
    return CandidateGraph(
        graph,
        text_idx,
        starts - tokens.offsets[text_idx],
        stops - tokens.offsets[text_idx],
        indices,
        tokens,
        observed,
    )


def _propagate_labels(
    candidates: CandidateGraph, labels: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return, for each token, the label of the first matching name or secret in its text, or ``OTHER`` if none."""
    sources = np.flatnonzero((labels == _NAME) | (labels == _SECRET))
    combined = np.concatenate([candidates.at[sources], indices])
    first_match = _first_occurrence_indices(
        candidates.tokens.text[combined], candidates.tokens.word(combined)
    )[len(sources) :]
    return np.append(labels[sources], OTHER)[np.minimum(first_match, len(sources))]


def find_common_words(candidates: CandidateGraph, labels: np.ndarray) -> np.ndarray:
    """Return hashes of lowercase words found in many texts, not counting texts where they match a name or secret."""
    tokens = candidates.tokens
    indices = np.flatnonzero(
        (candidates.observed == HIDDEN) & ((tokens.initial | tokens.rest) == _LOWER)
    )
    indices = indices[_propagate_labels(candidates, labels, indices) == OTHER]
    words = tokens.word(indices)
    words, doc_freqs = np.unique(
        words[np.unique(_first_occurrence_indices(tokens.text[indices], words))],
        return_counts=True,
    )
    return words[doc_freqs >= _COMMON_WORD_MIN_SHARE * (len(tokens.offsets) - 1)]


def extract_mentions(
    candidates: CandidateGraph, labels: np.ndarray, common_words: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for labelled nodes not matched by a pattern and for words that repeat a labelled node.

    Labels are not propagated to ``common_words``, single letters or numbers, which match by chance too often:
    "Dr. Will" does not make "will" a name.
    """
    tokens = candidates.tokens
    is_hidden = candidates.observed == HIDDEN
    all_labels = np.full(len(is_hidden), OTHER)
    lengths = tokens.stops - tokens.starts
    all_labels[candidates.at] = labels
    cases = tokens.initial | tokens.rest
    sources = candidates.at[labels != OTHER]
    can_inherit = (cases == _LOWER) | (lengths < _MIN_SKIP_LENGTH) & (cases != _DIGIT)
    indices = np.flatnonzero(
        is_hidden
        & can_inherit
        & (lengths > 1)
        & np.isin(tokens.text, tokens.text[sources])
    )
    indices = indices[
        (all_labels[indices] == OTHER)
        & np.isin(
            tokens.word(indices), np.setdiff1d(tokens.word(sources), common_words)
        )
    ]
    all_labels[indices] = _propagate_labels(candidates, labels, indices)

    indices = np.flatnonzero(is_hidden & (all_labels != OTHER))
    is_span_start = ~_is_adjacent_to_previous(tokens, indices) | (
        all_labels[indices] != all_labels[indices - 1]
    )
    for first, last in zip(indices[is_span_start], indices[np.roll(is_span_start, -1)]):
        text_idx = int(tokens.text[first])
        start = int(tokens.starts[first] - tokens.offsets[text_idx])
        end = int(tokens.stops[last] - tokens.offsets[text_idx])
        yield text_idx, Span(LABELS[all_labels[first]], start, end)
