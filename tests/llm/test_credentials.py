"""Tests for credential detection: span offsets, and weak candidates that require a nearby complementary match."""

import hashlib
import random
import re

from skyledger.llm import jobs
from skyledger.llm.credentials import (
    COMPLEMENTARY_ROLES,
    CREDENTIAL_RULES,
    find_credentials,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# All keys, passwords and hosts in this file are fake test values.
KEY_ID = "AKIA" + "MADEUP2345" * 2
SECRET_KEY = "MadeUp0123" * 4
HEX = "0123456789abcdef" * 2

STANDALONE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def find_standalone_credentials(text):
    matches = (
        (kind, min_length, match)
        for kind, (pattern, min_length) in STANDALONE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, min_length, match in matches
            if len(match[1]) >= min_length
        ),
        key=lambda s: s[1],
    )


def find_linked_credentials(text, max_distance):
    """Return weak candidates that have a complementary match, using brute-force pairwise comparison."""
    matches = (
        (rule, match)
        for rule in CREDENTIAL_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
    )
    candidates = [
        (rule, *match.span())
        for rule, match in matches
        if re.search(rule.check, match[0])
    ]
    boundaries = [start for rule, start, _ in candidates if rule.name == "boundary"]
    return {
        (rule.name, start, end)
        for rule, start, end in candidates
        for other_rule, other_start, other_end in candidates
        if rule.weak
        and other_rule.role in COMPLEMENTARY_ROLES.get(rule.role, ())
        and max(other_start - end, start - other_end) <= max_distance
        and not any(
            min(start, other_start) < offset <= max(start, other_start)
            for offset in boundaries
        )
    }


def scan_texts(spark, texts, **options):
    rows = find_credentials(documents(spark, enumerate(texts)), **options).collect()
    return [row.findings for row in sorted(rows)]


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"{SECRET_KEY} and user=ann.": ["random", "account"],
        f"{KEY_ID} {SECRET_KEY}": ["access", "random"],
        f"{KEY_ID}\n \n{SECRET_KEY}": ["access"],
        f"{KEY_ID}{' ' * 200}{SECRET_KEY}": ["access", "random"],
        f"{KEY_ID}{' ' * 201}{SECRET_KEY}": ["access"],
        f"see https://example.org/?v={SECRET_KEY}": [],
        "user=ann login=bob host=db.example.org": [],
        "user=ann\n[other]\npwd=hunter2": [],
        "Server=db.example.org;Uid=ann;Pwd=hunter2;": [
            "endpoint",
            "account",
            "passphrase",
        ],
        "postgres://ann:hunter2@db.example.org/x": ["endpoint", "url_login"],
    }
    results = scan_texts(spark, cases)
    assert [[finding.kind for finding in findings] for findings in results] == list(
        cases.values()
    )
    assert [
        (finding.start, finding.end, finding.partner_start) for finding in results[1]
    ] == [(0, 24, 25), (25, 65, 0)]


def test_matches_regex_reference_on_random_fragments(spark, at_scale):
    fragments = [
        KEY_ID,
        "AKIA12",
        SECRET_KEY,
        HEX,
        HEX[:23],
        "Token",
        "ſecret",
        "api_key",
        "secret: token: ",
        "=",
        " = ",
        ":",
    ]
    fragments += [
        '"',
        "abcde",
        "f",
        "😀",
        " ",
        " ",
        "\n",
        "\n\n",
        " user=ann ",
        " pwd=hunter2 ",
        " ftp://example.org ",
        "z" * 20,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    for text, findings in zip(texts, scan_texts(spark, texts, reach=25), strict=True):
        assert [
            (f.kind, f.start, f.end) for f in findings if not f.weak
        ] == find_standalone_credentials(text)
        assert {
            (f.kind, f.start, f.end) for f in findings if f.weak
        } == find_linked_credentials(text, 25)


def test_handles_edge_case_rows_and_empty_tables(spark):
    credential_heavy_text = (
        generate_text(1, 50_000) + " user=ann password=hunter2" * 3000
    )
    rows = [
        *make_edge_case_rows(),
        (1, credential_heavy_text),
        (2, HEX),
        (2, HEX),
        (2, "clean"),
        (None, KEY_ID),
    ]
    result = find_credentials(documents(spark, rows))
    counts = [(row.doc_id, len(row.findings)) for row in result.collect()]
    assert len(counts) == len(rows)
    assert sorted((pair for pair in counts if pair[1]), key=repr) == [
        (1, 6000),
        (2, 1),
        (2, 1),
        (None, 1),
    ]
    assert "Python" not in get_physical_plan(result)
    assert scan_texts(spark, []) == []


def test_secret_spans_job_hashes_standalone_spans(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir, "documents")
    rows = jobs.secret_spans(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.spans for row in rows)
    for row in rows:
        spans = find_standalone_credentials(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind in STANDALONE_PATTERNS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert set(serialized_spans) <= set(row.spans.split(","))
