"""Detect and redact credentials by tracing literals to assignments whose target has a sensitive name.

Three fixed regexes produce the base findings. The lexer adds secrets they miss: values containing punctuation, values
assigned to names such as ``dbPwd``, and values built from constants with non-sensitive names. Each text is scanned
independently and in full, so no shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyload.llm.assignments import Assignment, lex_assignments, propagate_constants
from keyload.llm.frames import make_temp_column_name, sliced_udf, text_of

# Maps each base finding kind to its regex and the minimum length of its "secret" capture group.
BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 18),
    "hex": (r"(?P<secret>[0-9a-f]{16,})", 16),
}
FINDING_KINDS = (*BASE_PATTERNS, "literal", "propagated")
# Texts that do not match this pattern cannot contain a finding of any kind, so they are skipped.
PREFILTER_PATTERN = r"[:=]|</|\w\(|#define|ENV|setenv|AKIA|[0-9a-f]{16}"

# Sensitivity weights for variable names, matched after splitting into lower-case words. The first match is used.
NAME_WEIGHTS = (
    (
        r"\b(id|name|url|uri|path|file|dir|type|field|label|prompt|hint|length|size|count|limit|ttl|pattern)$",
        0.0,
    ),
    (r"(password|passwd|passphrase|secret)s?\b", 1.0),
    (
        r"(api|access|private|signing|encryption|master|license|session|app|auth) ?keys?\b",
        0.9,
    ),
    (r"\b(pwd|pw|pass|credentials?|creds)\b|token\b", 0.9),
    (r"\b(auth|authorization|bearer|cookie|dsn|salt)$", 0.7),
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER_PATTERN = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|your[_ -]|xxxx|\*\*\*|^[<\[{%$].*[>\]})]s?$|^\$\w+$"
)
CHARACTER_CLASSES = (r"[a-z]", r"[A-Z]", r"[0-9]", r"[^\w\s.-]")
MIN_SECRET_CHARS = 6
HIGH_ENTROPY_BITS = 64
REDACTION_MASK = "[REDACTED]"
SCAN_SCHEMA = """
    findings array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, name: string, score: double>>,
    redacted string
"""


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float = 1.0


def get_name_weight(name: str) -> float:
    """Return the sensitivity of a variable name from 0 to 1, regardless of its case convention."""
    words = " ".join(NAME_WORD_PATTERN.findall(name)).lower()
    return next(
        (weight for pattern, weight in NAME_WEIGHTS if re.search(pattern, words)), 0.0
    )


def _score_assignment(assignment: Assignment) -> float:
    """Return the name weight, scaled by the character class diversity and entropy of the constant-folded value."""
    value = assignment.value
    if (
        len(value) < MIN_SECRET_CHARS
        or not (weight := get_name_weight(assignment.name))
        or PLACEHOLDER_PATTERN.search(value)
    ):
        return 0.0
    is_unquoted = not assignment.sources and all(
        term.kind == "bare" for term in assignment.literals
    )
    if is_unquoted and not (
        re.search(r"[0-9]", value) and re.search(r"[A-Za-z]", value)
    ):
        return 0.0
    diversity = sum(
        bool(re.search(pattern, value)) for pattern in CHARACTER_CLASSES
    ) / len(CHARACTER_CLASSES)
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_prose = value.count(" ") > 1 and not re.search(r"\S{20}", value)
    return (
        weight
        * (0.4 + 0.3 * diversity + 0.3 * min(1.0, entropy_bits / HIGH_ENTROPY_BITS))
        * (0.45 if is_prose else 1.0)
    )


def _find_assigned_secrets(text: str, threshold: float) -> Iterator[Finding]:
    """Yield a finding for each literal that flows into a sensitive target, attributed to the highest-scoring target."""
    assignments = list(lex_assignments(text))
    propagate_constants(assignments)
    scores = {assignment: _score_assignment(assignment) for assignment in assignments}
    visited = set()
    for target in sorted(
        (assignment for assignment in assignments if scores[assignment] >= threshold),
        key=scores.get,
        reverse=True,
    ):
        stack = [target]
        while stack:
            if (source := stack.pop()) not in visited:
                visited.add(source)
                stack += source.sources
                kind = "literal" if scores[source] >= threshold else "propagated"
                for term in source.literals:
                    end = term.start + len(term.text)
                    yield Finding(
                        kind, term.start, end, term.start, target.name, scores[target]
                    )


def find_secrets(text: str, threshold: float = 0.5) -> list[Finding]:
    """Return all findings in ``text``, sorted by start offset and then in ``FINDING_KINDS`` order."""
    base_findings = (
        Finding(kind, match.start(), match.end(), match.start("secret"))
        for kind, (pattern, min_chars) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match["secret"]) >= min_chars
    )
    return sorted(
        [*base_findings, *_find_assigned_secrets(text, threshold)],
        key=lambda finding: (finding.start, FINDING_KINDS.index(finding.kind)),
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start > cursor or not parts:
            parts += [text[cursor:start], REDACTION_MASK]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan(threshold: float, result_type: pa.DataType, texts: pa.Array) -> pa.Array:
    results = [([], None)] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        if findings := find_secrets(text, threshold):
            results[row] = (findings, _redact_text(text, findings))
    return pa.array(results, result_type)


def with_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    threshold: float = 0.5,
    output: str = "secrets",
) -> DataFrame:
    """Add a struct column with each text's ``findings`` and its ``redacted`` version.

    Each finding has a ``kind`` and offsets; ``secret_start`` skips the variable name in an ``assign`` match.
    A ``literal`` finding is assigned directly to a sensitive ``name``, and a ``propagated`` one reaches it through
    other variables. Both have a ``score`` of at least ``threshold``. Findings of different kinds may overlap.

    Texts are never truncated. Null, empty or secret-free text has no findings and a null ``redacted``. All rows,
    including duplicates, and all columns are preserved, except that an existing ``output`` column is replaced.
    Empty input produces empty output.
    """
    kernel = partial(_scan, threshold, to_arrow_type(DataType.fromDDL(SCAN_SCHEMA)))
    return docs.withColumn(output, sliced_udf(kernel, SCAN_SCHEMA)(text_of(text)))


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    length: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each secret with ``REDACTION_MASK``, preserving all rows.

    If ``length`` names a column, it is recomputed for the rows whose text was redacted.
    """
    scan_col = make_temp_column_name()
    redacted = col(scan_col)["redacted"]
    updates = {text: redacted} | ({length: F.length(redacted)} if length else {})
    scanned = with_secrets(docs, text=text, threshold=threshold, output=scan_col)
    return scanned.withColumns(
        {name: coalesce(value, name) for name, value in updates.items()}
    ).drop(scan_col)
