"""Finding personal data: mail addresses, IP addresses, card numbers and phone numbers.

Plain patterns find what is written in the usual way.  A semi-Markov conditional
random field finds the rest: numbers that run into each other, phone numbers
without a plus sign, spelled-out mail addresses.  It scores whole candidate spans
(how many digits, in which groups, whether the check digit fits, what stands
around), and a dynamic program over the text picks the boundaries and kinds that
are best together.  Two spans never touch, so the weights of transitions between
them are part of each kind's own weight.

The field is fitted on a bounded sample of the corpus: what the patterns find,
in its own surroundings, is written again in other forms and next to each other,
and replaced by everyday numbers that are no personal data.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,plain:boolean>>"

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGITS = re.compile(r"[0-9]++")
BETWEEN = frozenset(" ().-/")
AT = re.compile(r"@|\x20?[(\[]\x20?at\x20?[)\]]\x20?|\x20at\x20", re.IGNORECASE)
LABEL = re.compile(r"[A-Za-z0-9-]{1,63}+")
DOT = re.compile(r"\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\x20dot\x20", re.IGNORECASE)
MOST_GROUPS, MOST_LABELS, AROUND = 8, 6, 30


def passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c in "0123456789"]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _plain(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """(kind index, start, end) of all that the patterns accept, and (start, end) of the matches they refuse."""
    found, refused = [], []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        (found.append((1, *m.span())) if all(map(_is_byte, m[0].split("."))) else refused.append(m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            good = 16 <= sum(map(len, DIGITS.findall(m[0]))) <= 19 and passes_luhn(m[0])
            (found.append((2, *m.span())) if good else refused.append(m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        good = 8 <= sum(map(len, DIGITS.findall(m[0]))) <= 15
        (found.append((3, *m.span())) if good else refused.append(m.span()))
    return found, refused


def _word_before(text: str, start: int) -> str:
    words = re.findall(r"[^\W\d_]+", text[max(0, start - 20) : start])
    return words[-1].lower() if words else ""


def _number_candidates(text: str) -> list[tuple]:
    runs = [m.span() for m in DIGITS.finditer(text)]
    gaps = [text[a[1] : b[0]] if b[0] - a[1] < 4 else "\n" for a, b in zip(runs, runs[1:])] + ["\n"]
    joined = [BETWEEN.issuperset(gap) for gap in gaps]
    out = []
    for i, (start, _) in enumerate(runs):
        if start and text[start - 1].isalpha():
            continue
        digits = 0
        for j in range(i, min(i + MOST_GROUPS, len(runs))):
            end = runs[j][1]
            digits += end - runs[j][0]
            if digits > 19:
                break
            if digits > 6 and not (end < len(text) and text[end].isalpha()):
                out.append(_number(text, runs[i : j + 1], gaps[i:j], gaps[i - 1] if i and joined[i - 1] else "", gaps[j] if joined[j] else "", digits))
            if not joined[j]:
                break
    return out


def _number(text: str, runs: list[tuple[int, int]], gaps: list[str], left: str, right: str, digits: int) -> tuple:
    """One candidate: (start, end, possible kinds, features)."""
    start, end = runs[0][0], runs[-1][1]
    if text[start - 1 : start] == "(" and ")" in text[start:end]:
        start -= 1
    plus = text[start - 1 : start] == "+"
    start -= plus
    quad = len(runs) == 4 and gaps == ["."] * 3 and all(_is_byte(text[a:b]) for a, b in runs)
    features = [
        "bias", f"digits {digits}", "groups " + " ".join(str(b - a) for a, b in runs), "between " + "|".join(sorted(set(gaps))),
        f"plus {plus}", f"quad {quad}", f"left {left.strip() or bool(left)}", f"right {right.strip() or bool(right)}", "word " + _word_before(text, start),
    ]
    if digits > 11:
        features.append(f"luhn {passes_luhn(text[start:end])}")
    kinds = [k for k, possible in ((1, quad), (2, digits > 11), (3, digits < 16)) if possible]
    return start, end, kinds, features


def _mail_candidates(text: str) -> list[tuple]:
    out = []
    for m in AT.finditer(text):
        at, label = m.start(), LABEL.match(text, m.end())
        begin = at
        while begin > max(0, at - 64) and text[begin - 1] in LOCAL:
            begin -= 1
        starts = [s for s in range(begin, at) if s == begin or text[s - 1] in "._%+-"][:MOST_LABELS]
        dots: set[str] = set()
        for labels in range(2, MOST_LABELS + 1):
            dot = DOT.match(text, label.end()) if label else None
            label = LABEL.match(text, dot.end()) if dot else None
            if not label:
                break
            dots.add(dot[0].strip().lower())
            name = [
                "bias", "at " + m[0].strip().lower(), "dot " + "|".join(sorted(dots)), f"labels {labels}",
                f"last {label[0].isalpha() and len(label[0]) < 7}", f"more {bool(DOT.match(text, label.end()) and LABEL.match(text, DOT.match(text, label.end()).end()))}",
            ]
            out += [(s, label.end(), [0], [*name, f"whole {s == begin}", "word " + _word_before(text, s)]) for s in starts]
    return out


def candidates(text: str) -> list[tuple[int, int, int, list[str]]]:
    """Every span that may be personal data, once for each possible kind, by its end: (start, end, kind, features)."""
    found = _number_candidates(text) + _mail_candidates(text)
    return sorted((s, e, k, [f"{KINDS[k]} {f}" for f in features]) for s, e, kinds, features in found for k in kinds)


class SpanModel:
    """Weights of the features of a span; unknown features weigh nothing."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def best(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The most likely spans that leave ``taken`` alone: (kind, start, end)."""
        if not self.weights:
            return []
        used = sorted((s, e) for _, s, e in taken)
        starts, reach = [s for s, _ in used], np.maximum.accumulate([0, *(e for _, e in used)])
        spans = []
        for s, e, k, features in candidates(text):
            score = sum(self.weights.get(f, 0.0) for f in features)
            if score > 0 and reach[bisect_right(starts, e - 1)] <= s:
                spans.append((e, s, k, score))
        spans.sort()
        ends, totals, chosen = [s[0] for s in spans], [0.0], [None]
        for n, (_, s, _, score) in enumerate(spans):
            before = bisect_right(ends, s, 0, n)
            better = totals[before] + score > totals[-1]
            totals.append(totals[before] + score if better else totals[-1])
            chosen.append((n, before) if better else None)
        out, at = [], len(spans)
        while at:
            if chosen[at]:
                e, s, k, _ = spans[chosen[at][0]]
                out.append((k, s, e))
                at = chosen[at][1]
            else:
                at -= 1
        return out


def fit_model(examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 60, penalty: float = 0.05) -> SpanModel:
    """Weights that make the given spans, (kind, start, end) in each text, most likely; others in the texts are none.

    All texts are one long lattice whose nodes are the ends of candidates.  Its
    forward and backward sums give how likely each candidate is, and so the
    gradient of the likelihood.
    """
    rows, truth, offset = [], [], 0
    for text, spans in examples:
        wanted = {(s, e, k) for k, s, e in spans}
        for s, e, k, features in candidates(text):
            rows.append((e + offset, s + offset, features))
            truth.append((s, e, k) in wanted)
        offset += len(text) + 1
    if not any(truth):
        return SpanModel({})
    order = sorted(range(len(rows)), key=lambda n: rows[n][:2])
    rows, truth = [rows[n] for n in order], np.array(truth, float)[order]
    names = sorted({f for *_, features in rows for f in features})
    index = {f: n for n, f in enumerate(names)}
    owner = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
    feature = np.array([index[f] for r in rows for f in r[2]])
    ends = sorted({r[0] for r in rows})
    edges = [(bisect_right(ends, s), bisect_right(ends, e)) for e, s, _ in rows]
    add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
    weights, step, last = np.zeros(len(names)), np.full(len(names), 0.1), np.zeros(len(names))
    by_start = sorted(range(len(rows)), key=lambda n: -edges[n][0])
    for _ in range(steps):
        scores = np.bincount(owner, weights[feature], len(rows)).tolist()
        forward, at = [0.0] * (len(ends) + 1), 0
        for n, (a, b) in enumerate(edges):
            if b > at:
                forward[b], at = forward[at], b
            forward[b] = add(forward[b], forward[a] + scores[n])
        backward, at = [0.0] * (len(ends) + 1), len(ends)
        for n in by_start:
            a, b = edges[n]
            while at > a:
                at -= 1
                backward[at] = backward[at + 1]
            backward[a] = add(backward[a], backward[b] + scores[n])
        while at:
            at -= 1
            backward[at] = backward[at + 1]
        likely = np.exp([forward[a] + s + backward[b] - forward[-1] for (a, b), s in zip(edges, scores)])
        slope = np.bincount(feature, (truth - likely)[owner], len(names)) - penalty * weights
        turned = slope * last
        step = np.clip(np.where(turned > 0, step * 1.2, np.where(turned < 0, step * 0.5, step)), 1e-4, 1.0)
        last = np.where(turned < 0, 0.0, slope)
        weights += np.sign(last) * step
    return SpanModel(dict(zip(names, weights.tolist())))


def other_forms(kind: int, value: str, random: np.random.Generator) -> list[str]:
    """``value`` written in other usual ways."""
    if kind == 0:
        name, _, domain = value.partition("@")
        at, dot = [(" (at) ", "."), (" [at] ", " [dot] "), (" at ", " dot "), ("(at)", "(dot)")][random.integers(4)]
        return [name + at + domain.replace(".", dot)]
    digits = "".join(DIGITS.findall(value))
    if kind == 2:
        return [("", " ", "-", ".")[random.integers(4)].join(digits[k : k + 4] for k in range(0, len(digits), 4))]
    if kind == 3 and len(digits) > 9:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        forms = [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}", f"+{digits[:-10] or 1} {a} {b} {c}", f"{digits[:-10] or 1}-{a}-{b}-{c}"]
        return [forms[k] for k in random.choice(6, 2, replace=False)]
    return []


def everyday_number(random: np.random.Generator) -> str:
    """A made-up date, time, sum, version, range, serial or book number, which is nobody's personal data."""
    n = lambda low, high: int(random.integers(low, high))
    year, month, day = n(1900, 2040), n(1, 13), n(1, 29)
    forms = [
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day}/{year}", f"{year}-{month:02}-{day:02} {n(0, 24):02}:{n(0, 60):02}",
        f"{n(1, 999)} {n(0, 999):03} {n(0, 999):03}", f"{n(1, 30)}.{n(0, 30)}.{n(300, 9999)}.{n(0, 9999)}", f"{n(1000, 9999)}-{n(1000, 9999)}",
        f"{n(10**6, 10**9)}", f"{n(10**9, 10**12)}", f"978-{n(0, 9)}-{n(10, 99)}-{n(10**5, 10**6)}-{n(0, 9)}", f"{year}{month:02}{day:02}", f"{year} {year + 1} {n(1900, 2040)}",
        f"{n(0, 9999)}.{n(10**5, 10**8)}",
    ]
    number = str(n(10**15, 10**16))
    forms.append(number if not passes_luhn(number) else str(int(number) ^ 1))
    return forms[n(0, len(forms))]


def training_examples(sample: list[tuple[int, str, str, str]], seed: int = 5) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Texts with their spans, from (kind or -1, before, value, after)."""
    random = np.random.default_rng(seed)
    out = []

    def put(before: str, values: list[tuple[int, str]], after: str) -> None:
        text, spans = before, []
        for n, (kind, value) in enumerate(values):
            text += " " * (n > 0)
            spans += [(kind, len(text), len(text) + len(value))] * (kind >= 0)
            text += value
        out.append((text + after, spans))

    found = [s for s in sample if s[0] >= 0]
    for kind, before, value, after in sample:
        put(before, [(kind, value)], after)
        if kind >= 0:
            for form in other_forms(kind, value, random):
                put(before, [(kind, form)], after)
            other = found[random.integers(len(found))]
            put(before, [(kind, value), (other[0], other[2])], after)
            for _ in range(2):
                put(before, [(-1, everyday_number(random))], after)
    return out


def _snippets(text: str | None) -> list[dict]:
    """What the patterns find, and numbers that they don't take for anything, each with its surroundings."""
    text = text or ""
    found, refused = _plain(text)
    taken = sorted([(s, e, k) for k, s, e in found] + [(s, e, -1) for s, e in refused])
    out, free = [], 0
    for n, (start, end, kind) in enumerate(taken):
        before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
        alone = start >= free and (n + 1 == len(taken) or taken[n + 1][0] >= end)
        free = max(free, end)
        if alone and end - start < 80 and not re.search(r"[0-9]{3}|@", before + after) and (kind >= 0 or end - start < 20):
            out.append({"kind": kind, "before": before, "value": text[start:end], "after": after})
    return out


def fit_on_corpus(docs: DataFrame, text: str = "text", per_kind: int = 200) -> SpanModel:
    """A model fitted on at most ``per_kind`` different places of each kind, and as many refused ones, picked by a hash.

    Without any personal data in the usual forms, the model finds nothing.
    """

    @F.pandas_udf("array<struct<kind:int,before:string,value:string,after:string>>")
    def snippets(texts: pd.Series) -> pd.Series:
        return texts.map(_snippets, na_action=None)

    places = docs.select(F.explode(snippets(docs[text])).alias("s")).select("s.*").distinct()
    places = places.withColumn("pick", F.xxhash64("before", "value", "after"))
    for keys in (["kind", F.pmod("pick", F.lit(64))], ["kind"]):
        order = Window.partitionBy(*keys).orderBy("pick", "value", "before", "after")
        places = places.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_kind).drop("place")
    return fit_model(training_examples(sorted(tuple(r)[:4] for r in places.collect())))


def personal_data(text: Column, model: SpanModel) -> Column:
    """Array of (kind, start, end, plain) for each text, by kind, then start; empty for null and empty texts.

    ``plain`` spans are those of the patterns; the model adds others beside them.  Offsets are
    code points, ends exclusive.  Equal texts get equal spans.
    """

    def spans(text: str | None) -> list[dict]:
        text = text or ""
        found, _ = _plain(text)
        both = [(k, s, e, True) for k, s, e in found] + [(k, s, e, False) for k, s, e in model.best(text, found)]
        return [{"kind": KINDS[k], "start": s, "end": e, "plain": plain} for k, s, e, plain in sorted(both)]

    @F.pandas_udf(SPAN_TYPE)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(spans, na_action=None)

    return find(text)


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and a digest of what the patterns find, and all spans."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", personal_data(F.col("text"), fit_on_corpus(docs)).alias("found"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(told(plain), 256).alias("base_sha256"),
        told(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: ~s["plain"])).cast("long").alias("n_added"),
    )
