"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfrank.llm import pii, queries
from shelfrank.llm.pii import PiiBootstrapper
from shelfrank.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    keeps_extras,
    generate_prose,
    load_sample_rows,
)
from tests.support import get_data_dir, get_final_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_terms = [
            sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))
        ]
        return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_validated_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.cc",
        "@",
        ".",
        ".",
        " ",
        "-",
        "+",
        "(",
        "0",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "x",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999", "😀", "_", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [
        (400, "1 " * 20_000),
        (401, "a@b" + ".c" * 20_000),
        (402, "é 10.0.0.1, " * 3_000),
    ]
    docs = documents(spark, rows)
    spans_df = PiiBootstrapper().search(docs).with_spans(docs)

    result = spans_df.collect()
    assert len(result) == len(rows) and all(map(keeps_extras, result))
    for row in result:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.base
        ] == find_reference_spans(row.text)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(spans_df))


def make_bootstrapping_texts() -> list[str]:
    """Build texts that take two bootstrapping iterations to find every phone number.

    The seed numbers yield the context pattern "call me on", which matches the local numbers.
    Those yield the pattern "hotline:", which matches one more number.
    """
    seed_numbers = [f"+49 30 5550 {1000 + n}" for n in range(30)]
    local_numbers = [f"030 555-{2000 + n}" for n in range(12)]
    return [
        *(
            f"{generate_prose(5, n)} call me on {number} soon"
            for n, number in enumerate(seed_numbers + local_numbers)
        ),
        *(f"Hotline: {number}" for number in [*local_numbers, "0800 7654321"]),
        *(
            f"{generate_prose(40, n)} the {number}"
            for n, number in enumerate(seed_numbers[:6])
        ),
        *["a rare cue +49 30 5550 1000"] * 50,
        "the 12345678 parts, a rare cue 87654321",
    ]


@pytest.mark.parametrize(("iterations", "broadcast_rows"), [(1, 0), (3, 1000)])
def test_bootstrapping_discovers_identifiers_iteratively(
    spark, monkeypatch, iterations, broadcast_rows
):
    monkeypatch.setattr(pii, "BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, enumerate(make_bootstrapping_texts()))
    findings = PiiBootstrapper(iterations=iterations).search(docs)

    kind_by_value = {row.value: row.kind for row in findings.identifiers.collect()}
    assert (
        kind_by_value["030 555-2000"] == "phone"
        and not {"12345678", "87654321"} & kind_by_value.keys()
    )
    assert ("0800 7654321" in kind_by_value) == (iterations > 1)
    patterns = {row.pattern for row in findings.patterns.collect()}
    assert {"call me on", "hotline :"} <= patterns and not {
        "the",
        "a rare cue",
    } & patterns


def test_redaction_merges_overlaps_uses_custom_seeds_and_preserves_other_text(spark):
    expected_redactions = {
        "😀 a@b.org﻿ and 10.0.0.1": "😀 <EMAIL>﻿ and <IP>",
        "root@10.0.0.1.example.org!": "<EMAIL>!",
        f"key {'0123456789abcdef' * 2}.": "key <SECRET>.",
        **{f"badge EMP-{n}0000 here": "badge <STAFF> here" for n in range(1, 7)},
    }
    rows = [*enumerate(expected_redactions), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    seeds = create_local_df(
        spark,
        [(f"EMP-{n}0000", "staff") for n in range(1, 6)],
        "value string, kind string",
    )

    redacted_df = PiiBootstrapper().search(docs, seeds).redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [(doc_id, expected_redactions.get(text, text)) for doc_id, text in rows]
    assert sorted((row[:2] for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert PiiBootstrapper().search(docs).redact(docs).collect() == []


def test_query_matches_reference_on_sample_corpus(spark):
    texts = dict(load_sample_rows("documents", "doc_id", "text"))
    result = queries.personal_data_spans(spark, get_data_dir("sf0.001")).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
