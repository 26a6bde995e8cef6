"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from feedlake.llm.queries import secret_findings
from feedlake.llm.secret_scan import (
    generate_labelled_samples,
    redact_secrets,
    scan_secrets,
    train_randomness_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_doc_texts,
    sort_rows,
    prose,
    is_jvm_only,
    read_table_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_regex_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, model, texts):
    findings_by_id = dict(
        scan_secrets(documents(spark, enumerate(texts)), model).collect()
    )
    return [list(map(tuple, findings_by_id[doc_id])) for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(spark, [(n, prose(n, 8)) for n in range(3_000)])
    return train_randomness_model(generate_labelled_samples(corpus_df))


def test_pattern_spans_match_reference_regexes(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "QWERTY12", "toKen=abcdefgh", "secret="]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        "token=token: abcdefg",
        "a" * 23,
        "a" * 24,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
    ]
    texts += [*EDGE_CASE_TEXTS, "😀 secret=hunter22 " * 5_000]
    for text, spans in zip(texts, scan_texts(spark, model, texts), strict=True):
        assert [span for span in spans if span[0] != "random"] == find_regex_spans(text)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(200)
    ]
    phrases = [prose(-n - 5_000, 6) for n in range(100)]
    identifiers = [p.replace(" ", "_") for p in phrases] + [
        p.title().replace(" ", "") for p in phrases
    ]
    assert (
        scan_texts(spark, model, [f"é {key}." for key in keys]).count(
            [("random", 2, 26)]
        )
        >= 198
    )
    assert not any(scan_texts(spark, model, identifiers))


def test_overlapping_findings_are_redacted_once(spark, model):
    digest = hashlib.sha1(b"made up").hexdigest()
    rows = [
        (1, f'é token = "{digest}" and q7Zx9Lk2Vb8Rt4Wm1Yc6Hn3J'),
        (2, None),
        (2, "plain"),
    ]
    assert scan_texts(spark, model, [rows[0][1]]) == [
        [("assign", 11, 51), ("hex", 11, 51), ("random", 57, 81)]
    ]
    assert collect_doc_texts(
        redact_secrets(documents(spark, rows), model)
    ) == sort_rows([(1, 'é token = "[SECRET]" and [SECRET]'), *rows[1:]])


def test_patterns_match_without_training_data(spark):
    untrained_model = train_randomness_model(
        generate_labelled_samples(documents(spark, []))
    )
    assert scan_texts(spark, untrained_model, ["passwd:hunter22 q7Zx9Lk2Vb8Rt4Wm"]) == [
        [("assign", 7, 15)]
    ]
    assert scan_texts(spark, untrained_model, []) == []


def test_report_matches_reference_regexes(spark, tables):
    result_df = secret_findings(spark, tables)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for document in read_table_rows(tables, "documents"):
        spans = find_regex_spans(document["text"], whole_matches=True)
        row = rows_by_id.pop(document["doc_id"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not rows_by_id and is_jvm_only(result_df)


def test_report_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        f'😀 Token = "{"ab" * 12}"',
        "password = short",
        "apikey:AKIA" + "Z" * 16,
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (0, 1, 0, 1, "assign:2:35,hex:11:35"),
        (1, 0, 0, 0, ""),
        (2, 1, 1, 0, "assign:0:27,access:7:27"),
        (3, 0, 0, 0, ""),
    ]
    assert sort_rows(secret_findings(spark, str(tmp_path)).collect()) == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]
