"""The quality rules against a plain Python version, and their verdicts on made-up texts."""

import random
import re
from collections import Counter

from propwatch.llm.quality import Reference, keep_good, quality_report

SENTENCE = ("The report of the committee was sent to all members in the spring, and it was clear that the "
            "work on the bridge would go on for at least two more years. ")
OTHER = ("It is not known who built the first house by the river, but the maps of that time show a road "
         "from the village to the old mill. ")
TEXTS = [None, "", "   \n\t", "one", "a b c d e f g h i j", "x y z x y z x y z x y z", SENTENCE + OTHER,
         (SENTENCE + "\n") * 3 + "\n\n", "a\x0bb\x0cc\xa0d #*$ %&|<>", "é" * 50 + " 🙂🙂 " + "ß",
         " ".join(f"w{i}" for i in range(30)) + " " + " ".join(f"w{i}" for i in range(5)),
         " ".join(w + "%%%" for w in (SENTENCE + OTHER).split()), "ab " * 30_000]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(i, i + 5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


def frame(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "x") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, classes string")


def test_counts_equal_plain_python(spark):
    got = {r[0]: tuple(r[1:7]) for r in quality_report(frame(spark, TEXTS)).collect()}
    assert got == {i: (*brute(t)[:5], brute(t)[5]) for i, t in enumerate(TEXTS)}


def test_divergence_rejects_symbols_and_word_lists(spark):
    # Made-up texts: normal ones, one with symbols after each word, one that is a bare list of nouns.
    normal = [f"{SENTENCE}Number {i} {OTHER}{i} " for i in range(30)]
    nouns = " | ".join(f"Thing{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    odd = [" ".join(w + "%%%" for w in (SENTENCE + OTHER).split()), nouns]
    got = [r["kept"] for r in quality_report(frame(spark, normal + odd)).orderBy("doc_id").collect()]
    assert got == [True] * 30 + [False] * 2


def test_other_languages_are_judged_by_their_own_words(spark):
    # Made-up word salads in Russian, Hindi and Greek; Greek has too few documents to learn from.
    rng = random.Random(4)
    salad = lambda common, rare: " ".join(rng.choice(common if rng.random() < 0.4 else rare) + ("," if i % 9 == 8 else "") for i in range(150))
    rare = lambda letters: ["".join(rng.choices(letters, k=6)) for _ in range(3000)]
    russian, hindi, greek = rare("абвгдежзиклмнопрст"), rare("कखगघचछजझटठडािीु"), rare("αβγδεζηθικλμ")
    texts = [("ru", salad("и в не на что он с как это по".split(), russian)) for _ in range(30)]
    texts += [("hi", salad("के में की है और से का को पर यह".split(), hindi)) for _ in range(30)]
    texts += [("el", salad("και το να του η".split(), greek)), (None, salad("και το να του η".split(), greek))]
    texts += [("en", f"{SENTENCE}Number {i} {OTHER}{i} ") for i in range(30)]
    texts += [("ru", " ".join(w + "%%%" for w in russian[:150])), ("ru", " ".join(russian[:150]))]
    docs = spark.createDataFrame([(i, t, name) for i, (name, t) in enumerate(texts)], "doc_id int, text string, lang string")
    got = [r["kept"] for r in quality_report(docs).orderBy("doc_id").collect()]
    assert got == [True] * 92 + [False] * 2


def test_repeated_and_missing_ids_are_judged_by_their_texts(spark):
    rows = [(1, SENTENCE + OTHER), (1, "too short"), (None, SENTENCE), (None, "short too"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], "doc_id bigint, text string, lang string, key string")
    assert {(r["doc_id"], r["text"]) for r in keep_good(docs).collect()} == {rows[0], rows[2]}


def test_texts_without_a_language_are_judged_by_their_characters(spark):
    normal = [(i, f"{SENTENCE}Number {i} {OTHER}{i} ", "en") for i in range(30)]
    odd = [(30, " ".join(w + "%%%" for w in (SENTENCE + OTHER).split()), None), (31, SENTENCE + OTHER, None)]
    docs = spark.createDataFrame(normal + odd, "doc_id int, text string, lang string")
    assert [r["kept"] for r in quality_report(docs).orderBy("doc_id").collect()] == [True] * 30 + [False, True]


def test_given_references_may_hold_any_word(spark):
    refs = {"en": Reference([0.8, 0.16, 0.02, 0.02, 0.0], {"don't": 0.01, "the": 0.06, 'a"\\': 0.01})}
    assert [r["kept"] for r in quality_report(frame(spark, [SENTENCE + OTHER]), refs).collect()] == [True]


def test_without_languages_or_rows(spark):
    one = quality_report(frame(spark, [SENTENCE, None], None)).orderBy("doc_id").collect()
    assert [r["kept"] for r in one] == [True, False]
    assert quality_report(frame(spark, [])).collect() == []
