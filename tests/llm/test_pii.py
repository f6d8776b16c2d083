"""Personal data against a plain Python version. All persons, numbers and addresses are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from propwatch.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def brute(text):
    return sorted((m.start(), i, m.end()) for i, (k, p) in enumerate(PATTERNS.items())
                  for m in re.finditer(p, text or "") if passes(k, m[0]))


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").select(
        "doc_id", pii.find(F.col("text")).alias("s")).collect()
    return [r["s"] for r in sorted(rows)]


TEXTS = [None, "", "🙂 é write to ann.b@mail.example.com_c@x.org, or a@b", "10.0.0.255 256.1.1.1 1.2.3.4.5.6.7.8 0001.02.3.4",
         "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12", "+41 (044) 555-7713 +1 2 3 +12345678901234567890",
         "a" * 3000 + "@", "1" * 3000, "1.2.3.4 " * 700, "x@y.z" * 50, "+1 4111 1111 1111 1111 1.2.3.4"]


def test_equals_plain_python(spark):
    for text, spans in zip(TEXTS, found(spark, TEXTS)):
        assert [(s["start"], s["rank"], s["end"]) for s in spans if s["rank"] < 4] == brute(text)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text("01259.@+- ()ab_é🙂\n", max_size=60), min_size=40, max_size=80))
def test_random_texts(spark, texts):
    got = found(spark, texts)
    assert [[(s["start"], s["rank"], s["end"]) for s in x if s["rank"] < 4] for x in got] == list(map(brute, texts))


def test_checksums_and_context_decide(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00", "IBAN DE88 3704 0044 0532 0130 00", "her social security number is 123-45-6789",
             "part 123-45-6789"]
    assert [[s["kind"] for s in x] for x in found(spark, texts)] == [["iban"], [], ["ssn"], []]


def test_lists_of_numbers_share_their_heading(spark):
    numbers = [f"{100 + i}-45-{6000 + i}" for i in range(30)]
    texts = ["SSN 123-45-6789 and 234-56-7890", "SSN:\n" + "\n".join(numbers), "SSN 123-45-6789" + " x" * 40 + " part 234-56-7890", "\n".join(numbers)]
    assert [[s["value"] for s in x] for x in found(spark, texts)] == [["123-45-6789", "234-56-7890"], numbers, ["123-45-6789"], []]


def test_account_numbers_end_where_their_country_says(spark):
    texts = ["IBAN BE68 5390 0754 7034 BIC GEBABEBB", "BE68 5390 0754 7034 AT61 1904 3002 3457 3201 EUR", "NO93 8601 1117 947 NOK", "BE68539007547034"]
    assert [[s["value"] for s in x if s["kind"] == "iban"] for x in found(spark, texts)] == [
        ["BE68 5390 0754 7034"], ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201"], ["NO93 8601 1117 947"], ["BE68539007547034"]]


def test_redaction(spark):
    rows = [(1, "é🙂 mail a@b.org, then +4111 1111 1111 1111!", 0), (2, None, 0), (3, "nothing", 0), (4, "1.2.3.4", 0),
            (5, "x" * 5000 + " 1.2.3.4 " + "y" * 5000 + " 1.2.3.4", 0), (6, "+1 1.2.3.4 5678901", 0)]
    got = pii.redact(spark.createDataFrame(rows, "doc_id int, text string, n_chars int")).orderBy("doc_id").collect()
    # Spans that overlap, such as an address inside a phone number, leave one mark.
    assert [r["text"] for r in got] == ["é🙂 mail [EMAIL], then +[CARD]!", None, "nothing", "[IP]",
                                        "x" * 5000 + " [IP] " + "y" * 5000 + " [IP]", "[PHONE]"]
    assert [r["n_chars"] for r in got] == [len(r["text"]) if r["text"] else None for r in got]
