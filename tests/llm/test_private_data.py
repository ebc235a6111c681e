"""Private data in made-up texts; none of the addresses, numbers or keys below is real."""

from __future__ import annotations

import random
import re

import pytest

from watchfloor.llm import private_data
from watchfloor.llm.private_data import find_private_data, formatted_spans
from watchfloor.llm.session import prepare


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0


def by_plain_patterns(text: str) -> list[tuple[str, int, int]]:
    """The formats as plain patterns, searched from left to right."""
    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m[0])]


PARTS = ["a.b+c", "@", "x_y", ".", "-", " ", "12", "255", "1.2.3.4", "4111 1111 1111 1111", "5500005555555559", "+1 (255) 555-0199",
         "+", "é", "(", ")", "0", "mail.example.com", "me@mail.example.com", "\n", "@@"]


@pytest.mark.parametrize("seed", range(5))
def test_formatted_spans_match_plain_patterns(seed):
    rng = random.Random(seed)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 14)))
        assert formatted_spans(text) == by_plain_patterns(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" * 100_000, "a@" * 100_000):
        assert len(formatted_spans(text)) <= len(text) // 7


def test_credentials_are_found_by_form(spark):
    prepare(spark)
    rng = random.Random(7)

    def secret() -> str:
        return "".join(rng.choices("0123456789abcdef", k=20))

    rows = []
    for i in range(600):
        words = rng.choices(["thing", "internationalisation", "version", "4.0.", "2026-01-01T10:00:00Z", "section-12-b"], k=40)
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice([f"password={secret()}", f'token = "{secret()}"'])
        rows.append((i, " ".join(words), "s"))
    value = secret()
    rows += [(1000, f"mail me@mail.example.com now {value} end", "s"), (1001, None, "s"), (1002, "", None), (1002, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r["row"].doc_id: r for r in find_private_data(documents).collect()}
    for i, text, _ in rows[:600]:
        match = re.search(r"(?:password=|token = \")([0-9a-f]{20})", text)
        assert found[i]["spans"] == (f"secret:{match.start(1)}:{match.end(1)}" if match else "")
    assert found[1000]["redacted"].startswith("mail [EMAIL] now ") and found[1000]["n_email"] == 1
    assert found[1001]["redacted"] is None and found[1002]["redacted"] == "" == found[1002]["spans"]
    assert find_private_data(documents.limit(0)).collect() == []


def test_a_rare_certain_credential_is_found_whatever_the_sample(spark, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(private_data, "TRAINING_DOCUMENTS", 5)
    key = "AKIA" + "MADEUP00" * 2  # made up for this test
    rows = [(i, f"released version-{i}.0.1 today") for i in range(500)] + [(500, f"use {key} here")]
    for documents in (rows, rows[500:]):
        found = find_private_data(spark.createDataFrame(documents, "doc_id long, text string")).where("spans != ''")
        assert [(r["row"].doc_id, r["redacted"]) for r in found.collect()] == [(500, "use [SECRET] here")]


def test_a_certain_credential_around_a_formatted_span_is_found_whole(spark):
    prepare(spark)
    text = "password: x7+me@mail.example.com/9 end"
    (row,) = find_private_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert "9" not in row["redacted"] and "x7" not in row["redacted"] and row["redacted"].endswith(" end")


# The passwords and keys are made up for this test.
@pytest.mark.parametrize(("text", "redacted"), [
    ('{"a":"' + "b," * 400 + '","password":"x7Kp9qLm2","c":1}', '{"a":"' + "b," * 400 + '","password":"[SECRET]","c":1}'),
    ("https://host/" + "a/" * 300 + "AKIA" + "MADEUP00" * 2 + "/b", "https://host/" + "a/" * 300 + "[SECRET]/b"),
    ("密" * 600 + "AKIA" + "MADEUP00" * 2 + "码", "密" * 600 + "[SECRET]码"),
    ("password: x7Kp9qLm2 end", "password: [SECRET] end"), ("pwd=ab12 end", "pwd=[SECRET] end"),
    ("tokens: 4096 in all", "tokens: 4096 in all"),
])
def test_credentials_in_runs_of_any_length(spark, text, redacted):
    prepare(spark)
    (row,) = find_private_data(spark.createDataFrame([(text,)], "text string")).collect()
    assert row["redacted"] == redacted


def test_many_credentials_in_one_run_take_linear_time():
    text = "".join(f'"password":"x7Kp9q{i:06}",' for i in range(30_000))
    chosen = private_data._chosen([text], [[]], None)
    assert len(chosen[0]) == 30_000


def test_trees_learn_from_every_span(spark, monkeypatch):
    """A rare form in one of many texts is counted, however many texts a task adds up at a time."""
    prepare(spark)
    fitted = []
    fit = private_data.GBTClassifier.fit
    monkeypatch.setattr(private_data.GBTClassifier, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    monkeypatch.setattr(private_data, "TRAINING_DOCUMENTS", 5)
    # The passwords are made up for this test.
    texts = [f"password: x7Kp9q{i:04} for version-{i:04}.0.1 " + "build-2026-a " * 150 for i in range(400)]
    private_data.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    # Each text has a password and 151 other runs.
    assert fitted[0].where("label = 0").agg({"weight": "sum"}).first()[0] == len(texts) * 151


def test_threshold_rests_on_every_span(spark, monkeypatch):
    prepare(spark)
    judged = []
    threshold = private_data._threshold
    monkeypatch.setattr(private_data, "_threshold", lambda steps, *others: judged.append(steps) or threshold(steps, *others))
    # Made up for the test.
    texts = [f"password=Zx{i}qLm9Rt{i}Kp and order-number-{i}" for i in range(100, 140)]
    private_data.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sum(judged[0].values()) == sum(len(private_data.proposals(t)) for t in texts)
