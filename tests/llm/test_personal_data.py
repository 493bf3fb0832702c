"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from clickmill.llm import personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_multiset, get_executed_plan, collect_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << (n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_random_text(spark, many_slices):
    rng = random.Random(0)
    fragments = [*"0123456789" * 2, *"....  -+@(_a😀\n"]
    fragments += ["255", "256", "00", "1.2.", "b@c.d", "4111 1111"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+4111111111111111",
    ]
    spans_df = personal_data.find_personal_data(make_documents_df(spark, texts))
    expected = Counter(
        (n, *span) for n, text in enumerate(texts) for span in reference_spans(text)
    )
    assert (
        collect_multiset(
            spans_df.where(spans_df.base), "doc_id", "kind", "start", "end"
        )
        == expected
    )
    assert {kind for _, kind, _, _ in expected} == set(PATTERNS)
    assert "Python" not in get_executed_plan(
        personal_data._label_candidate_spans(make_documents_df(spark, texts))
    )


REDACTIONS = {
    "😀 é jo@example.org, 10.0.0.1.": "😀 é [EMAIL], [IP].",
    "card 4111-1111-1111-1111 or +1 (555) 010-7788": "card [CARD] or [PHONE]",
    "Dear Zolan Quibber, meet John Farbel.": "Dear [NAME], meet [NAME].",
    "call me at (555) 010-7788": "call me at [PHONE]",
    "write to jo [at] example [dot] org now": "write to [EMAIL] now",
    "SSN: 536-90-4399": "SSN: [SSN]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "She lives at 12 Quibber Street now": "She lives at [ADDRESS] now",
    "+1 555 010 7788@example.org": "[PHONE][EMAIL]",
}
NON_PII_TEXTS = [
    "order 4111111111111112 and 4000000000000001",
    "commit 0123456789abcdef0123456789abcdef01234567",
    "The United Nations met in New York on 2020-01-02, 3 Green Bottles.",
    "version 300.1.2.3, invoice 555-010-7788",
    generate_prose(1, 500),
    *EDGE_CASE_TEXTS,
]


def test_classifier_adds_spans_and_preserves_non_pii_text(spark):
    rows = [*enumerate([*REDACTIONS, *NON_PII_TEXTS])]
    rows += [rows[0], (None, rows[1][1]), (None, NON_PII_TEXTS[0]), (0, rows[2][1])]
    docs_df = make_documents_df(spark, rows)
    redacted_df = personal_data.redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = Counter((doc_id, REDACTIONS.get(text, text)) for doc_id, text in rows)
    assert collect_multiset(redacted_df, "doc_id", "text") == expected


# Names and places are equally likely in this template, so context cannot classify an unknown entity.
AMBIGUOUS_TEMPLATE = "Yesterday we spoke with {} about the plan."
SENTENCE_TEMPLATES = {
    "name": [
        AMBIGUOUS_TEMPLATE,
        "The report was written by {} last week.",
        "It is fine, said {} on Monday.",
        "Please thank {} for the help.",
        "Dear {}, welcome back.",
    ],
    "place": [
        AMBIGUOUS_TEMPLATE,
        "They moved to {} after the war.",
        "We stayed in {} until May.",
        "Shares of {} fell again.",
        "It was sold by the {} last week.",
    ],
    "phone": [
        "Please call {} after noon.",
        "Reach her on {} after work.",
        "Ring {} today.",
    ],
    "number": [
        "Your order {} was shipped.",
        "The parcel {} was lost.",
        "See invoice {} below.",
    ],
    "address": [
        "She rents {} with a friend.",
        "His flat at {} has a garden.",
        "Ship to {} today.",
    ],
    "goods": ["We sold {} last year.", "They bought {} at the fair."],
}


def generate_labeled_sentence(rng, is_known):
    """Return (kind, text, start, end). Unless `is_known`, the span contains no gazetteer words."""

    def random_word(known_words=None):
        synthetic_word = (
            generate_prose(rng.randrange(10**9), 2).replace(" ", "")[:-1] + "x"
        )
        return (
            rng.choice(known_words.split("|"))
            if is_known and known_words
            else synthetic_word
        )

    def fill_digits(pattern):
        return re.sub("#", lambda _: str(rng.randrange(10)), pattern)

    kind = rng.choice(list(SENTENCE_TEMPLATES))
    value = {
        "name": f"{random_word(personal_data.GIVEN_NAMES)} {random_word()}",
        "place": f"{random_word()} {random_word('Bank|City|Group|Island|Town')}",
        "phone": fill_digits(rng.choice(["02# #### ####", "(5##) ###-####"])),
        "number": fill_digits(rng.choice(["4###-###-####", "7##.###.####"])),
        "address": f"{rng.randrange(1, 999)} {random_word()} {random_word(personal_data.STREET_WORDS)}",
        "goods": f"{rng.randrange(1, 999)} {random_word()} {random_word()}",
    }[kind]
    template = rng.choice(SENTENCE_TEMPLATES[kind])
    return (
        kind,
        template.format(value),
        template.index("{"),
        template.index("{") + len(value),
    )


def test_detects_out_of_gazetteer_spans_from_context(spark):
    rng = random.Random(0)
    rows = [generate_labeled_sentence(rng, is_known=n >= 600) for n in range(1500)]
    texts = [text for _, text, _, _ in rows]
    name_redactions = {
        "A book written by Angela Okonkwo.": "A book written by [NAME].",
        "No, said Hiroshi Tanaka on air.": "No, said [NAME] on air.",
        "We thank Olga Petrova on 020 7946 0958.": "We thank [NAME] on [PHONE].",
    }
    non_pii_texts = [
        "contact Customer Support",
        "We saw George Town.",
        "Shares of Acme Widgets fell.",
    ]
    docs_df = make_documents_df(spark, [*texts, *name_redactions, *non_pii_texts])

    spans_df = personal_data.find_personal_data(docs_df).where("doc_id < 600")
    detected_spans = set(collect_tuples(spans_df, "kind", "doc_id", "start", "end"))
    for kind in ("name", "phone", "address"):
        ground_truth = {
            (kind, n, *row[2:]) for n, row in enumerate(rows[:600]) if row[0] == kind
        }
        predicted = {span for span in detected_spans if span[0] == kind}
        unambiguous = {
            span
            for span in ground_truth
            if not texts[span[1]].startswith(AMBIGUOUS_TEMPLATE[:20])
        }
        assert unambiguous <= predicted <= ground_truth

    redacted_df = (
        personal_data.redact_personal_data(docs_df)
        .where("doc_id >= 1500")
        .orderBy("doc_id")
    )
    assert [row.text for row in redacted_df.collect()] == [
        *name_redactions.values(),
        *non_pii_texts,
    ]


def test_redaction_handles_long_runs_and_many_spans(spark):
    runs = ["a" * 300_000 + " @", "7" * 300_000, "1 " * 150_000, "+1" + " " * 300_000]
    expected_by_text = {text: text for text in [*runs, "Ab " * 99_000]}
    expected_by_text["é 10.0.0.1, " * 30_000] = "é [IP], " * 30_000
    expected_by_text["a@b" + ".c" * 100_000] = "[EMAIL]"
    redacted_df = personal_data.redact_personal_data(
        make_documents_df(spark, list(expected_by_text))
    )
    assert dict(collect_tuples(redacted_df, "doc_id", "text")) == dict(
        enumerate(expected_by_text.values())
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    ground_truth = rng.choice([-1, 1], size=(50_000, 1))
    votes = ground_truth * np.where(rng.random((50_000, 3)) < [0.95, 0.8, 0.6], 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracies, labels = personal_data.estimate_reliabilities(
        patterns, counts, counts < 0
    )
    assert accuracies == pytest.approx([0.95, 0.8, 0.6], abs=0.03)
    weights = personal_data.train_classifier(patterns, labels, counts)
    assert 1 / (1 + np.exp(-weights[0] - patterns @ weights[1:])) == pytest.approx(
        labels, abs=1e-3
    )


def test_report_matches_reference_on_stored_documents(spark, data_dir):
    rows = personal_data.run_personal_data(spark, f"{data_dir}/sf0.01").collect()
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_empty_input_returns_no_rows(spark):
    assert (
        personal_data.redact_personal_data(make_documents_df(spark, [])).collect() == []
    )
