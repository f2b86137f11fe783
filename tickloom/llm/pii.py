"""Detect and redact PII using patterns and a skip-chain conditional random field (CRF).

Patterns detect fixed-format PII. The CRF adds names, secrets and other personal numbers, and keeps their labels
consistent across a document: a surname that appears once after "Dr." or in an email address is detected wherever
else it occurs, including in lowercase unless it is a common word in the corpus. Documents are processed
independently, so no shuffle is needed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.crf import HIDDEN, Field
from tickloom.llm.frames import bounded_sample, map_texts, text_or_empty
from tickloom.llm.pii_examples import Example, generate_synthetic_examples
from tickloom.llm.pii_graph import (
    EDGE_TYPES,
    LABELS,
    OTHER,
    Alphabet,
    build_candidates,
    extract_mentions,
    find_common_words,
)
from tickloom.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans

KINDS = (*PATTERN_KINDS, *LABELS[1:])
TRAINING_EXAMPLES = 1_000
TRAINING_DOCUMENTS = 4_000
TRAINING_CHARS = 1_000
# False positives damage the corpus, so require a probability well above 0.5.
_MIN_PROBABILITY = 0.7


@dataclass(frozen=True)
class Tagger:
    """PII tagger combining patterns with a fitted CRF. ``ordinary`` holds hashes of common words seen in training."""

    field: Field
    alphabet: Alphabet
    ordinary: np.ndarray

    @classmethod
    def fit(cls, examples: Iterable[Example]) -> "Tagger":
        """Train on texts annotated with ``name``, ``secret`` and ``number`` spans."""
        texts, annotations = map(list, zip(*examples))
        alphabet = Alphabet.build()
        nodes = build_candidates(
            texts, [find_pattern_spans(text) for text in texts], alphabet
        )
        labels = np.full(len(nodes.text), OTHER)
        bounds = np.searchsorted(nodes.text, np.arange(len(texts) + 1))
        for spans, node_slice in zip(annotations, map(slice, bounds, bounds[1:])):
            for kind, start, end in spans:
                labels[node_slice][
                    (nodes.start[node_slice] < end) & (nodes.end[node_slice] > start)
                ] = LABELS.index(kind)
        labels = np.where(nodes.graph.observed == HIDDEN, labels, nodes.graph.observed)
        return cls(
            Field.fit(nodes.graph, labels, len(LABELS), len(EDGE_TYPES)),
            alphabet,
            find_common_words(nodes, labels),
        )

    @classmethod
    def for_corpus(
        cls,
        documents: DataFrame,
        num_examples: int = TRAINING_EXAMPLES,
        max_documents: int = TRAINING_DOCUMENTS,
        max_chars: int = TRAINING_CHARS,
    ) -> "Tagger":
        """Train on synthetic PII injected into up to ``max_documents`` sampled texts, skipping any over ``max_chars``."""
        short_text = F.when(
            F.length(text_or_empty()) <= max_chars, F.make_valid_utf8(text_or_empty())
        )
        sample = bounded_sample(
            documents.select("doc_id", short_text.alias("text")), max_documents
        ).collect()
        return cls.fit(
            generate_synthetic_examples(
                list(dict.fromkeys(row.text for row in sample if row.text)),
                num_examples,
            )
        )

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's PII spans, sorted by kind and then start. CRF spans never overlap pattern spans."""
        spans_by_text = [find_pattern_spans(text) for text in texts]
        nodes = build_candidates(texts, spans_by_text, self.alphabet)
        marginals = self.field.marginals(nodes.graph)
        labels = np.where(
            marginals.max(axis=0) >= _MIN_PROBABILITY, marginals.argmax(axis=0), OTHER
        )
        for text_idx, span in extract_mentions(nodes, labels, self.ordinary):
            spans_by_text[text_idx].append(span)
        return [
            sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
            for spans in spans_by_text
        ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]


def find_spans(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` (in code points) of all PII in the full ``text``.

    Null or empty texts have no spans. All rows, including duplicates, and all other columns are preserved; an
    existing ``spans`` column is replaced.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    spans = map_texts(
        lambda texts: pa.array(tagger.spans(texts.to_pylist()), spans_type),
        "array<struct<kind: string, start: bigint, end: bigint>>",
        F.make_valid_utf8(text_or_empty()),
    )
    return documents.withColumn("spans", spans)


def redact(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``; overlapping spans share one placeholder.

    Null texts remain null. All rows and other columns are preserved.
    """

    def mask_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        return pa.array(map(_mask_spans, texts, tagger.spans(texts)), pa.string())

    masked = map_texts(mask_batch, "string", F.make_valid_utf8(text_or_empty()))
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), masked))
