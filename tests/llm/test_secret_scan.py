"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from keyload.llm import queries
from keyload.llm.secret_scan import find_secrets, redact_secrets, with_secrets
from tests.llm.texts import (
    LONG_TEXT,
    ODD_TEXTS,
    add_conflicting_columns,
    column,
    preserves_conflicting_columns,
    create_documents_df,
    create_documents_df_from_texts,
)
from tests.support import collect_sorted_rows


def find_named_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text)
        if finding.name
    ]


@pytest.mark.parametrize(
    "template",
    [
        'dbPwd = "{}"',
        "export DB_PASS={}\n",
        '{{"client_secret": "{}", "port": 80}}',
        "smtp:\n  passphrase: {} # mail",
        "signingKey := `{}`",
        "$config['auth'] => '{}';",
        'API_TOKEN: str = b"{}"',
        "<password>{}</password>",
        '#define WIFI_PASS "{}"',
        "ENV DB_PASSWORD {}\n",
        'source.setPassword("{}");',
        "define('AUTH_SALT', '{}');",
        'found = os.environ.get("API_TOKEN", "{}")',
        '<add key="SmtpPwd" value="{}"/>',
        "env:\n  - name: DB_PASSWORD\n    value: {}\n",
        "<name>store.secret</name>\n<value>{}</value>",
        "signing_key: |-\n  {}\nport: 80",
        "Connect to postgres://app:{}@db.invalid/main",
        'url = "Server=db;User=sa;Pwd={};"',
        'Don\'t share it: private_key = """{}"""',
    ],
)
def test_detects_secret_literals_across_syntaxes(template):
    assert find_named_secrets(template.format("t0p!S3cr3t#9")) == [
        ("literal", "t0p!S3cr3t#9")
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            'a = "Zx8!"\nb = "q#77Lm"\nc = a + b\nother = "harmless!1"\ndb.password = c',
            ["Zx8!", "q#77Lm"],
        ),
        ('PASS=${LATER}\nLATER="Zx8!q#77Lm"', ["Zx8!q#77Lm"]),
        (
            'v = "stale!9Value"\nv = "Zx8!"\nv += "q#77Lm"\npwd = f"{v}"\nv = "after!9Value"',
            ["Zx8!", "q#77Lm"],
        ),
        (
            '#define HEAD "Zx8!"\nString tail = "q#77Lm";\nclient.withApiKey(HEAD + tail);',
            ["Zx8!", "q#77Lm"],
        ),
        ("a = b\nb = a\npassword = a", []),
    ],
)
def test_detects_constants_propagated_to_sensitive_names(text, expected):
    assert find_named_secrets(text) == [("propagated", literal) for literal in expected]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "t0p!S3cr3t#9"',
        'token_url = "https://host.invalid/oauth2"',
        'pwd = "changeme123"',
        'pwd = "<your password>"',
        "pwd = read_line(prompt9)",
        "pwd = userInput",
        'if pwd == "t0p!S3cr3t#9":',
        'password_error = "Please try again later."',
        "max_tokens = 123456789",
        'fields = ("password", "address_line1")',
        'form.setPasswordLabel("t0p!S3cr3t#9")',
        "- name: DB_HOST\n  value: t0p!S3cr3t#9",
        "https://host.invalid:8443/users/a1b2c3@host.invalid",
        "The secret: patience and time.",
    ],
)
def test_ignores_non_secret_assignments(text):
    assert find_named_secrets(text) == []


def test_yaml_block_scalar_is_detected_as_one_literal():
    block = "Zx8q77LmZx8q77LmZx8q77Lm\n    t0pS3cr3t9=="
    assert find_named_secrets(f"tls:\n  private_key: |\n    {block}\n  port: 443") == [
        ("literal", block)
    ]


def test_redacts_secrets_without_assignment_operator(spark):
    texts = [
        '#define PASS "t0p!S3cr3t"',
        "ENV PASS t0p!S3cr3t",
        "setenv PASS t0p!S3cr3t",
        'set_pass("t0p!S3cr3t")',
    ]
    expected = [text.replace("t0p!S3cr3t", "[REDACTED]") for text in texts]
    assert (
        column(redact_secrets(create_documents_df_from_texts(spark, texts)), "text")
        == expected
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "a-",
        "a.",
        "x = x + x\n",
        '"b=" ',
        "<a>",
        "pwd=$a",
        "://a:",
        "setA(",
        "ENV a ",
        " a: |\n",
    ],
)
def test_scan_time_is_linear_on_pathological_input(unit):
    start_time = time.monotonic()
    find_secrets('x = "seed"\n' + unit * 20_000)
    assert time.monotonic() - start_time < 10


def test_secret_report_matches_reference_regexes_for_base_rules(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "secret",
        "\n",
    ]
    texts = [*ODD_TEXTS, *("".join(rng.choices(fragments, k=40)) for _ in range(400))]
    create_documents_df_from_texts(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    report = collect_sorted_rows(queries.secret_report(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans, _) in zip(texts, report, strict=True):
        base_matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [span for _, _, span in base_matches]
        assert counts == [
            sum(rule_index == i for _, rule_index, _ in base_matches) for i in range(3)
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == expected_spans


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    secret_text = f'é token = "{"0a" * 20}" end'
    masked_text = 'é token = "[REDACTED]" end'
    rows = [
        (None, secret_text),
        (1, secret_text),
        (1, secret_text),
        (2, None),
        (3, ""),
        (4, "clean"),
        (5, f"{LONG_TEXT} {secret_text}"),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    redacted_df = redact_secrets(docs_df, length="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes and preserves_conflicting_columns(
        redacted_df
    )
    expected_texts = [
        text and text.replace(secret_text, masked_text) for _, text in rows
    ]
    expected = [
        (doc_id, new_text, -1 if new_text == old_text else len(new_text))
        for (doc_id, old_text), new_text in zip(rows, expected_texts)
    ]
    assert (
        collect_sorted_rows(redacted_df.select("doc_id", "text", "n_chars")) == expected
    )
    assert not any(column(with_secrets(redacted_df.fillna(0)), "secrets.findings"))
    assert redact_secrets(create_documents_df_from_texts(spark, [])).isEmpty()
