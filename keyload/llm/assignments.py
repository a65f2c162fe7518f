"""Extract assignments from source code and configuration, and propagate constants between variables.

A single lexer covers the syntax common to Python, JavaScript, Go, Java, C, PHP, shell, JSON, YAML, TOML, INI and XML.
It searches for assignment targets anywhere in the text, so it also handles malformed files and code embedded in prose.

Besides assignment operators and XML tags, it recognises directives (``#define A 1``), setters (``setA(1)``), calls
with a name argument (``put("a", 1)``), name/value records (``name: a, value: 1``), and passwords in URLs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

TARGET_PATTERN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)> \s*+ (?P<content>[^<>\s]++) \s*+ </
    | :// [^\s:/@"']*+ : (?P<url_password>[^\s/@"']++) @
    | (?:\#define|\bENV|\bsetenv) [ \t]++ (?P<directive>[A-Za-z_]\w*+) [ \t]++ (?![:=])
    | \b (?i:define|(?:add|get|put|set)(?:default|env|header|property)?) \( \s*+
      ["'] (?P<argument>[A-Za-z_][\w.-]*+) ["'] \s*+ , \s*+
    | \b (?:[Ss]et|[Ww]ith) (?P<setter>[A-Z_]\w*+) \( \s*+
    | (?<![\w.]) (?<!\w-) (?P<name>[A-Za-z_]\w*+(?:[.-]\w++)*+) ["']? \]?
      (?: [ \t]*+ : [ \t]*+ &?(?:str|[Ss]tring|bytes|Final|Optional)(?:\[\w++\])? (?=[ \t]*+=) | [ ]string(?=[ ]=) )?
      [ \t]*+ (?P<operator> := | => | [+.?]= | =(?!=) | :(?![:/]) ) [ \t]*+ (?:\(\s*+)?
    """,
    re.ASCII | re.VERBOSE,
)
TERM_PATTERN = re.compile(
    r"""
      [bfru]? (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
    | [bfru]? (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?<=:[ ]) [|>][+-]? \r?\n (?P<indent>[ ]++) (?P<indented>[^:\r\n]++(?!:) (?:\r?\n(?P=indent)[^:\r\n]++(?!:))*+)
    | \$\{? (?P<reference>[A-Za-z_]\w*+(?:\.\w++)*+) \}?
    | (?P<bare>[^\s"'`,;&<>()\[\]{}]++) (?P<call>[(\[])?
    """,
    re.ASCII | re.VERBOSE,
)
CONCAT_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\.|\|\|)\s*+ | [ \t]*+(?=["']) | (?=\$)""", re.VERBOSE
)
INTERPOLATION_PATTERN = re.compile(
    r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII
)
# Constant folding can double a value's length on every line, so substituted values are truncated to this length.
MAX_FOLDED_CHARS = 256
URL_PASSWORD_NAME = "url.password"


@dataclass(frozen=True)
class Term:
    """One operand of a concatenation. Its ``kind`` is ``quoted``, ``bare`` or ``reference``."""

    kind: str
    text: str
    start: int


@dataclass(eq=False)
class Assignment:
    """A variable name and its terms. Constant propagation populates ``value``, ``literals`` and ``sources``."""

    name: str
    terms: list[Term]
    value: str = ""
    literals: list[Term] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)


def lex_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, including those nested in a value such as a connection string."""
    pos = 0
    lexed_until = 0
    previous = Assignment("", [])
    while target := TARGET_PATTERN.search(text, pos):
        group = target.lastgroup
        if group in ("content", "url_password"):
            name = target["tag"] or URL_PASSWORD_NAME
            terms = [Term("quoted", target[group], target.start(group))]
            end = target.end()
        else:
            name = target["name"] or target[group]
            terms, end = _lex_value(text, target.end())
        if target["operator"] in ("+=", ".="):
            terms.insert(0, Term("reference", name, target.start()))
        if (
            name.lower() == "value"
            and previous.name.lower() in ("key", "name")
            and len(previous.terms) == 1
        ):
            name = previous.terms[0].text
        yield (previous := Assignment(name, terms))
        # Search values for nested targets only one level deep, to keep the running time linear.
        pos = max(target.end(), min(end, lexed_until))
        lexed_until = max(end, lexed_until)


def _lex_value(text: str, start: int) -> tuple[list[Term], int]:
    """Return the concatenated terms from ``start`` up to the first call or subscript, and the end offset."""
    terms, end = [], start
    while term := TERM_PATTERN.match(text, start):
        end, group = term.end(), term.lastgroup
        if term["call"]:
            break
        terms.append(
            Term(
                "quoted" if group in ("block", "indented") else group,
                term[group],
                term.start(group),
            )
        )
        if not (concat_op := CONCAT_PATTERN.match(text, end)) or (
            term["bare"] and not concat_op[0].strip()
        ):
            break
        start = concat_op.end()
    return terms, end


def propagate_constants(assignments: list[Assignment]) -> None:
    """Constant-fold each assignment in place. Names resolve to the latest preceding assignment, or else the next."""
    symbol_table = {}
    for assignment in reversed(assignments):
        assignment.value = "".join(
            term.text for term in assignment.terms if term.kind != "reference"
        )
        symbol_table[assignment.name] = assignment

    for assignment in assignments:
        assignment.value = "".join(
            [_fold_term(term, assignment, symbol_table) for term in assignment.terms]
        )
        symbol_table[assignment.name] = assignment


def _fold_term(
    term: Term, assignment: Assignment, symbol_table: dict[str, Assignment]
) -> str:
    def resolve(name: str, default: str) -> str:
        source = symbol_table.get(name, assignment)
        if source is assignment:
            return default
        assignment.sources.append(source)
        return source.value[:MAX_FOLDED_CHARS]

    if term.kind == "reference" or (term.kind == "bare" and term.text in symbol_table):
        return resolve(term.text, "")
    if INTERPOLATION_PATTERN.sub("", term.text):
        assignment.literals.append(term)
    return INTERPOLATION_PATTERN.sub(
        lambda match: resolve(match[1] or match[2], match[0]), term.text
    )
