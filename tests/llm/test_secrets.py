"""Tests for secret scanning. All credentials, usernames and hosts are fake."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from arpent.llm.queries import secret_findings
from arpent.llm.secrets import PATTERNS, SecretPattern, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)
from tests.support import make_arrow_table, get_final_plan, to_sorted_tuples

ACCESS_KEY_ID = "AKIA" + "TEST" * 4
HIGH_ENTROPY_SECRET = "madeUp0Secret/For1Tests+Only2xyzXYZ34567"
HEX = "0123456789abcdef" * 2
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
LINKING_CASES = {
    HIGH_ENTROPY_SECRET: [],
    "user: alice, host: db.example.org and https://example.org/page": [],
    "the pwd: short": [],
    f"{ACCESS_KEY_ID} é😀 {HIGH_ENTROPY_SECRET}": [
        ("access", ACCESS_KEY_ID, True),
        ("random", HIGH_ENTROPY_SECRET, True),
    ],
    f"{ACCESS_KEY_ID}\n\n{HIGH_ENTROPY_SECRET}": [("access", ACCESS_KEY_ID, False)],
    f"[one]\n{ACCESS_KEY_ID}\n[two]\n{HIGH_ENTROPY_SECRET}": [
        ("access", ACCESS_KEY_ID, False)
    ],
    f"{ACCESS_KEY_ID}{' ' * 200}{HIGH_ENTROPY_SECRET}": [
        ("access", ACCESS_KEY_ID, True),
        ("random", HIGH_ENTROPY_SECRET, True),
    ],
    f"{HIGH_ENTROPY_SECRET}{' ' * 201}{ACCESS_KEY_ID}": [
        ("access", ACCESS_KEY_ID, False)
    ],
    "Server=db.example.org:1433;User=sa;Pwd=pa$$;": [
        ("host", "db.example.org:1433", True),
        ("user", "sa", True),
        ("password", "pa$$", True),
    ],
    "see postgres://bob:s3cr3t@db.example.org/app": [
        ("url_user", "bob", True),
        ("url_password", "s3cr3t", True),
        ("url_host", "db.example.org", True),
    ],
    "login=carol at http://example.org:8080": [],
    f"https://example.org/files/{HIGH_ENTROPY_SECRET}": [],
    "login=carol password=longenough": [
        ("user", "carol", True),
        ("assign", "longenough", True),
    ],
    f'token = "{HEX}" {HIGH_ENTROPY_SECRET}': [
        ("assign", HEX, False),
        ("hex", HEX, False),
    ],
}


def brute_force_scan(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, regex, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(rank == pattern_index for _, rank, _ in spans)
        for pattern_index in range(len(STRONG_PATTERNS))
    )
    return *counts, sha256(",".join(span for *_, span in spans).encode()).hexdigest()


def test_strong_findings_match_reference_regex_scan(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀é",
    ]
    fragments += ["abc", "AKIA", ACCESS_KEY_ID, HEX, "Z9"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefgh",
        HEX[:31],
        ACCESS_KEY_ID[:15],
        ACCESS_KEY_ID[:16],
    ]
    texts += [f"{HEX} " * 20_000, HEX, HEX]
    pq.write_table(
        make_arrow_table("doc_id long, text string", list(enumerate(texts))),
        tmp_path / "documents.parquet",
    )
    actual = to_sorted_tuples(
        secret_findings(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == [
        (index, *brute_force_scan(text)) for index, text in enumerate(texts)
    ]


def test_weak_matches_require_complementary_match_in_scope():
    findings_per_doc = collect_ordered_by_id(
        scan_secrets(documents(LINKING_CASES)), "secrets"
    )
    actual = {
        text: [
            (
                finding["kind"],
                text[finding["value_start"] : finding["end"]],
                finding["linked"],
            )
            for finding in findings
        ]
        for text, findings in zip(LINKING_CASES, findings_per_doc)
    }
    assert actual == LINKING_CASES


def test_prefilters_do_not_change_findings():
    keys = "password passwd pass passphrase pwd secret token apikey api_key user username user_name login".split()
    keys += "clientid client_id host hostname server endpoint".split()
    keys += [key.upper() for key in keys]
    separators = [
        quote + " " * spaces + operator
        for quote in ("", '"', "'")
        for spaces in (0, 1, 2, 40)
        for operator in ":="
    ]
    # The last two values complement a weak match of any role and have no key name of their own.
    texts = [
        f"{key}{separator}madeup.value {ACCESS_KEY_ID} {HEX}"
        for key in keys
        for separator in separators
    ]
    tokens = [HIGH_ENTROPY_SECRET[:23], HIGH_ENTROPY_SECRET[:24], HEX[:31], HEX]
    texts += [
        f"{ACCESS_KEY_ID}{padding * offset}{token}"
        for padding in (" ", "😀", ",\n")
        for offset in range(50)
        for token in tokens
    ]
    texts += [
        *LINKING_CASES,
        *LINKING_CASES,
        *EDGE_CASE_TEXTS,
        f"{HIGH_ENTROPY_SECRET[:24]} {ACCESS_KEY_ID}",
        f"{generate_text(100_000, 1)} {HEX}",
    ]
    patterns_without_prefilter = [
        pattern._replace(screen=F.isnotnull) for pattern in PATTERNS
    ]
    findings_per_doc = collect_ordered_by_id(scan_secrets(documents(texts)), "secrets")
    assert findings_per_doc == collect_ordered_by_id(
        scan_secrets(documents(texts), patterns=patterns_without_prefilter), "secrets"
    )
    assert {
        finding["kind"] for findings in findings_per_doc for finding in findings
    } == {pattern.kind for pattern in PATTERNS}


def test_prefilters_reject_ordinary_text():
    docs_df = documents(
        [
            "Note: the user forgot the password at 10:30, so x = 1. Internationalization!",
            generate_text(500, 2),
        ]
    )
    flags_df = docs_df.select(
        F.array(*(pattern.screen(docs_df.text) for pattern in PATTERNS))
    )
    assert not any(any(flags) for (flags,) in flags_df.collect())


def test_regex_runs_on_prefiltered_texts_and_on_all_texts_by_default():
    patterns = [
        SecretPattern("anywhere", "secret", "[0-9]+", strong=True),
        SecretPattern(
            "screened",
            "secret",
            "[0-9]+",
            strong=True,
            screen=lambda text: text.contains("pin"),
        ),
    ]
    findings_per_doc = collect_ordered_by_id(
        scan_secrets(documents(["pin 12", "12", None]), patterns=patterns), "secrets"
    )
    assert [
        [finding["kind"] for finding in findings] for findings in findings_per_doc
    ] == [["anywhere", "screened"], ["anywhere"], []]


def test_plan_has_no_python_udfs_or_cross_joins(monkeypatch):
    monkeypatch.setattr("arpent.llm.secrets.materialize", lambda df: df)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_final_plan(scan_secrets(documents(LINKING_CASES))),
    )
