"""Personal data: patterns against plain regular expressions, and what the fitted model adds.

All names, addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from quarry.llm import personal

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def card(random) -> str:
    number = "4" + "".join(map(str, random.integers(0, 10, 14)))
    return next(number + c for c in "0123456789" if personal.passes_luhn(number + c))


def values(random) -> list[str]:
    n = lambda a, b: random.integers(a, b)
    return [f"und.{n(1, 99)}@mail{n(1, 9)}.example.com", ".".join(map(str, random.integers(0, 256, 4))), card(random), f"+1 ({n(200, 999)}) 555-{n(1000, 9999)}"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    random = np.random.default_rng(7)
    words = "the sender wrote again about an order and asked for help with it".split()
    line = lambda: " ".join(random.choice(words, 8))
    out = [f"{line()} {value}, {line()}" for _ in range(60) for value in values(random)]
    out += [f"{line()} {personal.everyday_number(random)} {line()}" for _ in range(60)]
    return [None, "", "@", "+", "a@b", "1.2.3.4.5.6.7.8", "x@1.2.3.4", "300.1.2.3", "4" * 40, "a@b.c@d.e", "+1+2 (34)..5-6789 0", *out, *out[:5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(t, n, 0) for n, t in enumerate(texts)], "text string, n long, kind int")


@pytest.fixture(scope="module")
def model(docs):
    return personal.fit_on_corpus(docs)


def expected(text: str) -> list[tuple]:
    def accepted(k: int, value: str) -> bool:
        digits = len(re.sub("[^0-9]", "", value))
        return [True, k != 1 or max(map(int, value.split("."))) < 256, 16 <= digits <= 19 and personal.passes_luhn(value), 8 <= digits <= 15][k]

    return [(personal.KINDS[k], m.start(), m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if accepted(k, m[0])]


def test_plain_spans_are_those_of_the_patterns(docs, texts, model):
    found = docs.select("n", personal.personal_data(docs["text"], model).alias("s")).collect()
    assert len(found) == len(texts)
    for n, spans in found:
        assert [(s["kind"], s["start"], s["end"]) for s in spans if s["plain"]] == expected(texts[n] or "")
    assert sum(len(expected(t or "")) for t in texts) > 200


def test_model_finds_other_forms_and_leaves_everyday_numbers(model):
    random = np.random.default_rng(11)
    found = asked = 0
    for _ in range(50):
        for kind, value in enumerate(values(random)):
            for form in [value, *personal.other_forms(kind, value, random)]:
                text = f"please note {form} for later"
                asked += 1
                found += model.best(text, []) == [(kind, 12, 12 + len(form))]
    assert found > 0.95 * asked
    wrong = sum(bool(model.best(f"please note {personal.everyday_number(random)} for later", [])) for _ in range(300))
    assert wrong < 0.03 * 300


def test_values_that_run_into_each_other(model):
    random = np.random.default_rng(13)
    mail, ip, number, phone = values(random)
    text = f"ask {phone} {ip} or {number} {card(random)}"
    plain, _ = personal._plain(text)
    assert plain == [(1, 5 + len(phone), 5 + len(phone) + len(ip))]
    added = sorted(model.best(text, plain), key=lambda s: s[1])
    assert [k for k, *_ in added] == [3, 2, 2] and text[slice(*added[0][1:])] == phone and text[slice(*added[1][1:])] == number


def test_empty_corpus_and_long_texts(spark, docs, model):
    nothing = personal.fit_on_corpus(docs.limit(0))
    assert nothing.weights == {} and nothing.best("call 555 0100 now", []) == []
    assert docs.limit(0).select(personal.personal_data(docs["text"], nothing)).count() == 0
    started = time.time()
    for part in ("a", "1", "@", "a@", "+1 ", "1.", "(at) ", "-"):
        text = part * 100_000
        model.best(text, personal._plain(text)[0])
    assert time.time() - started < 60
