"""Tests for PII detection and redaction. All names, addresses, numbers and passwords are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.crf import HIDDEN, Field, Graph
from tickloom.llm.pii import Tagger, find_spans, redact
from tickloom.llm.pii_examples import generate_synthetic_examples
from tickloom.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tickloom.llm.queries import pii_spans


@pytest.fixture(scope="module")
def tagger():
    return Tagger.fit(
        generate_synthetic_examples(
            [random_text(40, seed).capitalize() for seed in range(300)], 1_000
        )
    )


def find_reference_matches(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value):
        luhn_sum = sum(
            int(d)
            for i, digit in enumerate(extract_digits(value)[::-1])
            for d in str(digit * (1 + i % 2))
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def find_model_matches(tagger, text):
    return [
        text[start:end]
        for kind, start, end in tagger.spans([text])[0]
        if kind not in PATTERN_KINDS
    ]


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(1)
    fragments = [
        *"a_@.+-( 07é",
        "a@b.c",
        "255.",
        "256.",
        "1.2.",
        "0001.",
        "4111 1111 1111 1111",
        "+44 ",
        "12345",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    assert [find_pattern_spans(text) for text in texts] == [
        find_reference_matches(text) for text in texts
    ]


def test_loopy_belief_propagation_approximates_exact_inference():
    rng = np.random.default_rng(2)
    crf = Field(
        np.arange(1, 5, dtype=np.uint64),
        rng.normal(size=(3, 5)),
        0.5 * rng.normal(size=(3, 3, 2)),
    )
    src, dst, edge_types = np.array([[0, 1, 2, 0], [1, 2, 3, 3], [0, 0, 0, 1]])
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        score = (
            crf.weights[labels, range(4)].sum()
            + crf.couplings[labels[src], labels[dst], edge_types].sum()
        )
        exact[labels, range(4)] += np.exp(score)
    marginals = crf.marginals(
        Graph(crf.known[None], np.full(4, HIDDEN), src, dst, edge_types)
    )
    np.testing.assert_allclose(marginals, exact / exact.sum(axis=0), atol=0.02)


def test_skip_edges_propagate_labels_only_within_a_document(tagger):
    later_text = f"{random_text(3_000, 1)} and then Okafor left Lisbon"
    assert find_model_matches(tagger, f"we met Dr. Okafor there. {later_text}") == [
        "Okafor",
        "Okafor",
    ]
    assert find_model_matches(
        tagger, f"write to ada.okafor@example.com now. {later_text}"
    ) == ["Okafor"]
    assert tagger.spans(["we met Dr. Okafor", later_text])[1] == []
    unary_only_tagger = replace(
        tagger, field=replace(tagger.field, couplings=0 * tagger.field.couplings)
    )
    assert (
        len(
            find_model_matches(
                unary_only_tagger, f"we met Dr. Okafor there. {later_text}"
            )
        )
        < 2
    )
    assert (
        find_model_matches(
            tagger, "set password=x7k2m9q4z and never show x7k2m9q4z or a3f9c2e71"
        )
        == ["x7k2m9q4z"] * 2
    )
    assert find_model_matches(
        tagger, "use +1 (415) 555-0134 or just 555-0134 until 2031"
    ) == ["555-0134"]


@pytest.mark.parametrize(
    ("introduction", "introduced", "repeat"),
    [
        ("set password=qwertyuiop now", ["qwertyuiop"], "qwertyuiop"),
        ("we met Dr. Okafor there", ["Okafor"], "okafor"),
        ("we met Dr. Li there", ["Li"], "Li"),
        ("write to ada.okafor@example.com now", [], "ada okafor"),
    ],
)
def test_labels_propagate_to_short_and_lowercase_mentions(
    tagger, introduction, introduced, repeat
):
    mention_text = f"{random_text(300, 1)} and then {repeat} again"
    assert find_model_matches(tagger, f"{introduction}. {mention_text}") == [
        *introduced,
        repeat,
    ]
    assert find_model_matches(tagger, f"{mention_text}. {introduction}") == [
        repeat,
        *introduced,
    ]
    assert tagger.spans([introduction, mention_text])[1] == []


def test_name_labels_do_not_propagate_to_common_words():
    tagger = Tagger.fit(
        generate_synthetic_examples(
            [f"{random_text(40, seed)} it will do" for seed in range(300)], 1_000
        )
    )
    assert find_model_matches(tagger, "we met Dr. Will there and will go") == ["Will"]
    assert (
        find_model_matches(
            tagger, "ask it@example.com or a@example.com if it has a fault"
        )
        == []
    )


def test_held_out_precision_and_recall(tagger):
    texts, ground_truth = zip(
        *generate_synthetic_examples(
            [random_text(80, seed).capitalize() for seed in range(500, 900)],
            400,
            seed=9,
        )
    )
    expected = {(i, *span) for i, spans in enumerate(ground_truth) for span in spans}
    predicted = {
        (i, *span)
        for i, spans in enumerate(tagger.spans(list(texts)))
        for span in spans
    }
    predicted = {span for span in predicted if span[1] not in PATTERN_KINDS}
    assert len(predicted & expected) >= 0.93 * len(predicted)
    assert len(predicted & expected) >= 0.9 * len(expected)


def test_fully_redacts_pii_in_edge_case_rows(spark, tagger):
    long_text = (
        random_text(70_000, 3) + " " + "a" * 100_000 + " " + "9" * 9_000 + ".1.1.1 "
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "!?"),
        (None, "😀é a@b.cd"),
        (5, long_text + "10.0.0.1"),
        *[(6, "x@1.2.3.4 ok")] * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "kind"
    )
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_spans(documents_df, tagger).collect()
    }
    assert spans[None] == [("email", 3, 9)]
    assert spans[6] == [("email", 0, 9), ("ip", 2, 9)]
    assert spans[1] == spans[2] == spans[3] == []
    expected = [
        *rows[:3],
        (None, "😀é [EMAIL]"),
        (5, long_text + "[IP]"),
        *[(6, "[EMAIL] ok")] * 2,
    ]
    assert normalize_rows(
        row[:2] for row in redact(documents_df, tagger).collect()
    ) == normalize_rows(expected)
    assert (
        redact(
            documents_df.limit(0),
            Tagger.for_corpus(documents_df.limit(0), max_documents=50),
        ).collect()
        == []
    )


def test_query_reports_all_matches_with_few_false_positives(spark, sample_dir):
    results_by_id = {row.doc_id: row for row in pii_spans(spark, sample_dir).collect()}
    false_positives = 0
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        matches = find_reference_matches(text)
        serialized_matches = ",".join(":".join(map(str, match)) for match in matches)
        counts = [sum(match[0] == kind for match in matches) for kind in PATTERN_KINDS]
        assert results_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(serialized_matches.encode()).hexdigest(),
        )
        assert results_by_id[doc_id].spans.startswith(serialized_matches)
        if re.search("password=|token = ", text):
            assert "secret" in results_by_id[doc_id].spans
        elif not matches and "=" not in text:
            false_positives += bool(results_by_id[doc_id].spans)
    assert false_positives <= 0.003 * len(results_by_id)
