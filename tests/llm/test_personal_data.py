"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from cabledger.llm import personal_data, queries
from cabledger.llm.weak_supervision import estimate_reliabilities, fit_logistic
from tests.llm.support import make_documents, physical_plan, table


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    total = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and total % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def test_rule_based_spans_match_reference_rules(spark, tmp_path):
    fragments = [
        *"a@.-_ +()\n😀é1٣",
        "b.org",
        "x@y.z",
        "10.0.0.1",
        "256.",
        "007.",
        "4111 1111 1111 1111",
    ]
    fragments += ["4111111111111112", "+49 30 1234", "5550100"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", "😀 a@b.c " * 500, texts[0]]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.personal_data_spans(spark, str(tmp_path))
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text or "")
                if is_valid(m[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        serialized = ",".join(span for spans in by_kind for span in spans)
        assert row[1:6] == (
            *map(len, by_kind),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized)


REDACTED = {
    "😀 mail jo@example.org or 10.0.0.7.": "😀 mail [EMAIL] or [IP].",
    "+1 (555) 010-0199 and 4111-1111-1111-1111": "[PHONE] and [CARD]",
    "overlapping +49 192.168.100.200@example.org!": "overlapping [PHONE]!",
    "write to jo [at] example [dot] org": "write to [SPELLED_EMAIL]",
    "Call me on (555) 010-0199 today": "Call me on [LOCAL_PHONE] today",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "IBAN DE00 1234 5678 9012 3456 78": "IBAN [IBAN]",
    'token = "0a1b2c3d4e5f6a7b8c9d0e1f"': 'token = "[SECRET]"',
    "she lives at 12 Quince Tree Lane": "she lives at [STREET_ADDRESS]",
    "we met Dr. Orla Quenby and Maria Tollund": "we met Dr. [NAME] and [NAME]",
    "Dear Orla Quenby,": "Dear [NAME],",
}
NON_PII_TEXTS = [
    None,
    "",
    "Under the General Public License, version 3, in New Harbour on 2023-01-10.",
    "commit 0a1b2c3d4e5f6a7b8c9d0e1f changed 999.1.1.1 and 4111111111111112",
    "Buy Buy Buy Buy 20 30",
    "1" * 200_000,
    "a" * 200_000 + "@ " + "Aa " * 50_000,
    "x@y" + " 1-" * 50_000,
]


def test_redacts_pii_and_preserves_other_text(spark):
    input_df = make_documents(spark, [*REDACTED, *NON_PII_TEXTS])
    redacted_df = personal_data.redact_documents(input_df)
    assert redacted_df.columns == input_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        *REDACTED.values(),
        *NON_PII_TEXTS,
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(redacted_df))


def test_redaction_handles_empty_input(spark):
    assert personal_data.redact_documents(make_documents(spark, [])).collect() == []


def test_redacts_nested_adjacent_and_tied_spans(spark):
    spans = [("b", 2, 3), ("a", 1, 6), ("tie", 1, 2), ("c", 4, 5), ("d", 6, 7)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = table(spark, [("012345678", spans)], schema)
    assert (
        df.select(personal_data.redact("text", col("spans"))).first()[0] == "0[A][D]78"
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    labels = rng.choice([-1, 1], 20_000)
    votes = labels[:, None] * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.9
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, posteriors = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)
    predicted = np.sign(patterns @ fit_logistic(patterns, posteriors, counts))[inverse]
    assert (predicted == labels).mean() > (
        np.sign(votes.sum(axis=1) + 0.5) == labels
    ).mean() + 0.03
