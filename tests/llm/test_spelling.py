"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from sentistream.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_counts(seed=1):
    """Random words with misspellings of them, of very different frequency; made up for the test."""
    rng = random.Random(seed)
    letters = "abcdeéèÿ÷tz"
    words = {"".join(rng.choices(letters, k=rng.randint(1, 12))): 10 ** rng.randint(0, 6) for _ in range(120)}
    for word in [*words, *words]:
        at, c = rng.randrange(len(word)), rng.choice(letters)
        for other in (word[:at] + word[at + 1 :], word[:at] + c + word[at:], word[:at] + c + word[at + 1 :], word[::-1]):
            words.setdefault(other, rng.choice([1, 5, 50, 700]))
    words |= {"ab" * 400: 3, "ab" * 400 + "a": 30, "ba" * 400: 9}
    words.pop("", None)
    return words


def expected(counts, ratio=10):
    out = {}
    for word, n in counts.items():
        others = sorted((-m, o) for o, m in counts.items() if abs(len(o) - len(word)) < 2 and near(word, o))
        strong = others and -others[0][0] >= ratio * n
        out[word] = (n, len(others), *((others[0][1], -others[0][0]) if strong else (None, None)))
    root = lambda w: root(out[w][2]) if out[w][2] else w
    return {w: (*row, root(w)) for w, row in out.items()}


def test_forms_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_PAIRS", 50)
    counts = made_up_counts()
    assert len(counts) > 500
    rows = spelling.group_spellings(spark.createDataFrame([*counts.items(), (None, 4)], "word string, n long").repartition(3)).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == expected(counts)


def test_words_are_whole_runs_of_letters(spark):
    texts = [(1, "Straße-STRASSE naïve7Été  Œuvre"), (2, ""), (3, None), (3, "naïve")]
    words = spelling.text_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert Counter(r.word for r in words.collect()) == Counter(["straße", "strasse", "naïve", "Été", "uvre", "naïve"])
    assert [tuple(r) for r in spelling.count_words(words, 5, 2).collect()] == [("naïve", 2)]


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
    assert [r.root for r in spelling.group_spellings(spark.createDataFrame([("a", 1)], "word string, n int")).collect()] == ["a"]
