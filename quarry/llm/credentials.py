"""Finding credentials in source, configuration and prose.

Two readers look at every text.  Fixed patterns find credentials by their
shape.  A small lexer reads assignments (``name = "value"``, ``"name": value``,
``name := a + b``) into pairs of a target name and a literal, follows names that
were assigned a literal earlier in the text, and scores each literal by how
sensitive its target's name is and how random the literal looks.  This finds
values that no pattern knows, such as ``db_credential = PART_A + PART_B``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,value_start:long,score:double>>"
REDACTED = "<redacted>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of target names and how strongly each marks its value as secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "token": 0.9,
    "apikey": 1.0, "accesskey": 1.0, "privatekey": 1.0, "authkey": 0.9, "signingkey": 0.9, "encryptionkey": 0.9,
    "bearer": 0.8, "auth": 0.6,
}
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your[-_ ]|dummy|xxxx|\*\*\*|<.*>|\$\{.*\}|%\(.*\)")

LEXEME = re.compile(
    r"""(?P<string>(?<!\w)(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'))
    |(?P<set>:=|=>|(?<![=!<>])=(?!=)|:(?!:))
    |(?P<plus>\+)
    |(?P<name>[A-Za-z_$][\w$]*(?:[.-][\w$]+)*)
    |(?P<stop>[\n;,{}()\[\]])
    |(?P<bare>[^\s;,{}()\[\]"'=:]+)""",
    re.VERBOSE,
)
#: What ends an unquoted value: white space, a separator, or the markup around it.
VALUE_END = re.compile(r"[\s,;]|</[A-Za-z][\w:-]*>|<br\b|\Z")
#: What may follow a name that stands for a constant: the end of the value, or another part of a sum.
AFTER_CONSTANT = re.compile(r"""[\s,;)\]}]|\Z|\+["']|\+([A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+)(?=[\s,;+)\]}]|\Z)""")
#: What follows a name that is no value itself: the arguments of a call, a quoted key or part, or a value of its own.
AFTER_CODE = re.compile(r"""[(\[]["')\]]|\+["']|:[^\S\n]+\S""")
#: A value that starts with a bracket but is no list, group or placeholder.
BRACKET_FIRST = re.compile(r"""(?<==)[(){}\[\]][^\s,;"'=:(){}\[\]]{7,}+(?=[\s;]|\Z)""")

_TYPE_ARGS = r"[^\[\]<>\n=]*+"
for _ in range(3):  # such as dict[str, list[Optional[str]]]
    _TYPE_ARGS = rf"(?:[^\[\]<>\n=]|[\[<]{_TYPE_ARGS}[\]>])*+"
_TYPE = rf"(?:&(?:'\w++[^\S\n]++)?)?(?:[A-Za-z_][\w.]*+|\"[\w.]++\"|'[\w.]++')(?:[\[<]{_TYPE_ARGS}[\]>])*+[?!]?"
#: The type of a name, between its colon and the equals sign.
ANNOTATION = re.compile(rf"[^\S\n]*+({_TYPE}(?:[^\S\n]*+\|[^\S\n]*+{_TYPE})*+)[^\S\n]*+=(?![=>])")


def _shape_spans(text: str) -> list[tuple]:
    """(start, kind index, end, value start, score) of everything found by its shape."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m.start(2), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start(), 1.0) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start(), 1.0) for m in HEX.finditer(text)]
    return found


def _literals(value: tuple) -> list[tuple[int, int]]:
    """Spans of the literals in a value, which is () or a pair of what comes before and the last part.

    Parts are spans or values of constants, shared and not copied, so sums of sums stay small; each span is listed once.
    """
    found, seen, left = {}, set(), [value]
    while left:
        part = left.pop()
        if part and isinstance(part[0], int):
            found[part] = None
        elif part and id(part) not in seen:
            seen.add(id(part))
            left += [part[1], part[0]]
    return list(found)


def _assigned_literals(text: str) -> list[tuple[str, tuple]]:
    """Every assignment as (target name, value), for :func:`_literals`.

    An unquoted value goes on to the next white space, comma or semicolon,
    whatever symbols it has; brackets that were opened before it stay outside.
    A name on the right stands for the literals last assigned to it, so values
    are followed through constants and through ``+``.  The quoted key of a
    subscript is a target, and a name stays one when its type follows it.
    """
    constants: dict[str, tuple] = {}
    pairs = []
    target, typed, value, before, more = "", "", None, "", False
    key = False  # whether ``before`` was quoted
    at = begun = stop = inside = opened = 0  # ``inside``: up to here, only further assignments count

    def close() -> None:
        for name in (target, typed) if value else ():
            if name:
                constants[name] = value
                pairs.append((name, value))

    while m := LEXEME.search(text, at):
        kind, word, at = m.lastgroup, m[0], m.end()
        waits = value is not None and more
        plain = kind in ("name", "bare") or m.start() == begun and (kind in ("plus", "set") or kind == "stop" and BRACKET_FIRST.match(text, begun))
        if kind == "stop" and not (waits and plain):
            opened = 0 if word == "\n" else max(0, opened + (word in "([{") - (word in ")]}"))
        if waits and plain:
            more = False
            after = AFTER_CONSTANT.match(text, at) if word in constants else None
            if after and (after[1] is None or after[1] in constants):
                value = (value, constants[word])
            elif kind == "name" and AFTER_CODE.match(text, at):
                value = (value, m.span())
            else:
                if m.start() >= stop:
                    stop = VALUE_END.search(text, m.start()).start()
                end = last = max(stop, at)
                while end > at and last - end < opened and text[end - 1] in ")]}":
                    end -= 1
                value = (value, (m.start(), end))
                inside = end
                if _name_weight(target):
                    at = end
        elif kind == "set" and before and not waits:
            close()
            target, typed, value, more, inside = before, "", (), True, 0
            if word == ":" and (annotation := ANNOTATION.match(text, at)):
                # In "note: name = value" the supposed type is a target too.
                typed, at = annotation[1], annotation.end()
            begun = at
        elif at <= inside:
            pass
        elif value is not None and kind == "plus":
            more = True
        elif waits and kind == "string":
            value, more = (value, (m.start() + 1, at - 1)), False
        elif kind == "stop":
            close()
            value = None
        if kind in ("name", "string"):
            before, key = word.strip("\"'"), kind == "string"
        elif word != "]" or not key:
            before, key = "", False
    close()
    return pairs


def _name_weight(name: str) -> float:
    folded = re.sub(r"[^a-z0-9]|author(?!i[sz])", "", name.lower())
    return max((w for part, w in SENSITIVE.items() if part in folded), default=0.0)


def _randomness(literal: str) -> float:
    """0 for words, placeholders and short values, towards 1 for long mixed strings."""
    if len(literal) < 8 or PLACEHOLDER.search(literal) or re.search(r"\s", literal):
        return 0.0
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if kinds < 2:
        return 0.0
    counts = Counter(literal).values()
    entropy = -sum(c / len(literal) * math.log2(c / len(literal)) for c in counts)
    return min(1.0, entropy / 3.5)


def spans_of(text: str | None, threshold: float = 0.6) -> list[dict]:
    """All secrets of one text by start, then kind; offsets are code points, ends exclusive."""
    text = text or ""
    found = _shape_spans(text)
    if ":" in text or "=" in text:
        covered = sorted((s, e) for s, _, e, _, _ in found)
        starts, reach = [s for s, _ in covered], [-1, *accumulate((e for _, e in covered), max)]
        literals = {}
        for name, value in _assigned_literals(text):
            if weight := _name_weight(name):
                parts = _literals(value)
                score = weight * _randomness("".join(text[a:b] for a, b in parts))
                for span in parts if score >= threshold else ():
                    literals[span] = max(score, literals.get(span, 0.0))
        found += [(a, 3, b, a, score) for (a, b), score in literals.items() if reach[bisect_right(starts, a)] < b]
    return [{"kind": KINDS[k], "start": s, "end": e, "value_start": v, "score": x} for s, k, e, v, x in sorted(found)]


def _redact(text: str | None) -> str | None:
    if text is None:
        return None
    kept, at = [], 0
    for span in sorted(spans_of(text), key=lambda x: x["value_start"]):
        if span["value_start"] >= at:
            kept += [text[at : span["value_start"]], REDACTED]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end, value_start, score) for each text; empty for null and empty texts.

    ``assign``, ``access`` and ``hex`` spans are found by shape and always
    reported.  ``literal`` spans are those that only reading the assignments
    finds; a literal inside another span is not repeated.  Equal texts get
    equal spans.
    """

    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(spans_of, na_action=None)

    return find(text)


def redact_secrets(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with the value of every secret replaced by ``<redacted>``; names and other text stay.

    Null texts stay null; all rows and columns are kept, and ``n_chars``, where
    there is such a column, follows the new text.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(_redact, na_action=None)

    out = docs.withColumn(text, clean(docs[text]))
    if n_chars in docs.columns:
        out = out.withColumn(n_chars, F.length(F.col(text)).cast(docs.schema[n_chars].dataType))
    return out


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of those found by shape, and all spans."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(told(F.filter("found", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        told(F.col("found")).alias("spans"),
        count("literal").alias("n_literal"),
    )
