"""Finds credentials in text: by their shape, and by the names that their literals are assigned to.

The second part reads assignments as source code and configuration files write them (`name = "literal"`,
`name: literal`, `"name": "literal"`, `NAME=literal`, `name: type = "literal"`). Names that are given another name take over its literal, so
a literal counts as a secret too if it reaches a sensitive name by way of a harmless one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from foodweb.llm.columns import with_worked_columns

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"""["'\]]*[ \t]*(?::=|=>|[:=](?![:=]))[ \t]*""")
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*\Z", re.ASCII)
_VALUE = re.compile(r""""((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'`,;#(){}\[\]<>]+)""")
#: What stands between the colon after a declared name and its value: a type such as `str | None`, `&'static str` or `Map<String, Key>`, and `=`.
_TYPE_PART = r"""["']?[&*\[]*(?:'\w+[ \t]+)?(?:(?:mut|dyn|const)[ \t]+)?[A-Za-z_]\w*(?:(?:\.|::)\w+)*+(?:[\[<](?:[^=:;{}\n]|::)*[\]>])?[\[\]?!]*["']?"""
_TYPE = re.compile(rf"{_TYPE_PART}(?:[ \t]*[|&][ \t]*{_TYPE_PART})*+(?:[ \t]+=(?![=>~])[ \t]*|=[ \t]*(?=[\"']))", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Words with at most one number in each, as names of variables and files have them, unlike random characters.
_WORDS = r"(?>[-_.:]*(?:(?:[A-Za-z]+(?:\d{1,4}[a-z]*)?|\d+)(?:[-_.:]+|(?![A-Za-z\d])))+)"
_PLACEHOLDER = rf"(?>[$#]?\{{+(?:{_WORDS})?\}}+|<{_WORDS}>|\$\(?{_WORDS}\)?|%\({_WORDS}\)[a-z]|%[A-Za-z_]\w*%(?!\w)|%[-\d.]*[A-Za-z])"
#: Literals that are placeholders or a path from end to end.
_NO_SECRET = re.compile(rf"(?:{_PLACEHOLDER}[-_.:/@|,+]*+)++|(?:~|\.{{1,2}})?(?:/+(?:{_PLACEHOLDER}|{_WORDS})++)++/*+", re.ASCII)
#: How strongly a part of a name says that its value is secret.
SENSITIVE_PARTS = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
                   "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "private": 0.6, "auth": 0.6, "key": 0.6, "pass": 0.6}

SPAN = StructType([StructField("kind", StringType(), False), StructField("start", IntegerType(), False),
                   StructField("end", IntegerType(), False), StructField("value_start", IntegerType(), False)])


def name_score(name: str) -> float:
    """0 for a harmless name, 1 for one such as `db_password` or `apiKey`."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE_PARTS.get(part, 0.0) for part in parts + joined), default=0.0)


def literal_score(literal: str) -> float:
    """Near 1 for a long literal of varied characters, 0 for a word, a phrase, a path or a placeholder."""
    if len(literal) < 8 or re.search(r"\s|://", literal) or literal.isalpha() or _NO_SECRET.fullmatch(literal):
        return 0.0
    bits = -sum(n / len(literal) * log2(n / len(literal)) for n in map(literal.count, set(literal)))
    return min(1.0, bits / 3.0)


def assigned_literals(text: str) -> list[tuple[str, int, int]]:
    """(name, start, end) for each literal that is assigned to a name, directly or by way of other names."""
    found, constants, type_end = [], {}, 0
    for operator in _OPERATOR.finditer(text) if "=" in text or ":" in text else ():
        at = operator.start()
        while at and (text[at - 1].isalnum() or text[at - 1] in "_$.-"):
            at -= 1
        name = _NAME.search(text, at, operator.start())
        in_type = operator.start() < type_end
        colon = operator[0].strip() == ":"
        declared = _TYPE.match(text, operator.end()) if colon and not in_type else None
        value = declared and _VALUE.match(text, declared.end()) or _VALUE.match(text, operator.end())
        if not name or not value:
            continue
        type_end = declared.end() if declared else type_end
        kind = value.lastindex
        span = value.span(kind)
        if kind == 3 and value[3] in constants:
            span = constants[value[3]]
        # A type isn't a name that others take over from, nor does one without a value (`base: str`) replace the literal of its
        # name. The literal is still listed under the type as well, which in `run: API_KEY="literal"` is the real name.
        only_type = colon and not declared and kind == 3 and value[3].isalpha()
        if not in_type and not (only_type and name[0] in constants):
            constants[name[0]] = span
        found.append((name[0], *span))
    return found


def find_secrets(text: str, least_score: float = 0.5) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret itself) in code points, by start and then by kind.

    Shapes are matched from the left without overlap within a kind. An assigned literal is added unless a span
    of another kind covers it already. Equal texts have equal spans, so repeated rows do too.
    """
    spans = [("assign", *m.span(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    starts = sorted(span[1] for span in spans)
    furthest = list(accumulate((end for _, end in sorted(span[1:3] for span in spans)), max))
    covered = lambda start, end: (before := bisect_right(starts, start)) and furthest[before - 1] >= end
    literals = set()
    for name, start, end in assigned_literals(text):
        score = name_score(name)
        if score and score * literal_score(text[start:end]) >= least_score and not covered(start, end):
            literals.add(("literal", start, end, start))
    return sorted([*spans, *literals], key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep`, then spans: what `find_secrets` finds in each whole text; none in a null text."""
    def work(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[dict(zip(SPAN.names, span, strict=True)) for span in find_secrets(text.as_py() or "")] for text in texts],
                         pa.list_(pa.struct([("kind", pa.string()), *((name, pa.int32()) for name in SPAN.names[1:])])))]

    return with_worked_columns(docs, keep, [F.col("text")], work, StructType([StructField("spans", ArrayType(SPAN))]))


def masked(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with `mark` in place of each secret; names that secrets are assigned to stay.

    A secret that begins a quoted literal is masked up to the closing quote.
    """
    if text is None:
        return None
    out, done, spans = [], 0, find_secrets(text)
    quoted = {start: end for _, start, end in assigned_literals(text) if text[start - 1] in "\"'"} if spans else {}
    for _, _, end, start in sorted(spans, key=lambda span: (span[3], span[2])):
        end = max(end, quoted.get(start, 0))
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with the secrets in `text` masked and n_chars (if there) counted anew."""
    others = [name for name in docs.columns if name != "text"]
    out = with_worked_columns(docs, others, [F.col("text")],
                              lambda texts: [pa.array([masked(text.as_py()) for text in texts], pa.string())],
                              StructType([StructField("text", StringType())]))
    if "n_chars" in others:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)
