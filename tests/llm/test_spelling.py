"""Spelling variants against all words one edit away."""

import random

from strata.llm import spelling


def edits(word, letters):
    """Every string one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def brute_force(words):
    near = {w: [v for v in edits(w, "abéÿ") if v in words] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in near.items()}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_groups_equal_brute_force(spark):
    draw = random.Random(2)
    # Words of few letters have many neighbours, runs of equal letters and ties.
    words = {"".join(draw.choices("abéÿ", (6, 3, 1, 1), k=draw.randint(1, 7))): draw.choice([1, 1, 2, 5, 25, 130, 700])
             for _ in range(900)}
    frame = spark.createDataFrame(list(words.items()), "word string, n bigint")
    assert {tuple(r) for r in spelling.group_spellings(frame).collect()} == brute_force(words)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_come_from_whole_texts_and_only_ascii_is_lowered(spark):
    docs = spark.createDataFrame([(1, "x " * 30000 + "GARDEN-Garden,gardenÉ"), (2, None), (3, ""), (4, "Gardené 12 garden_")],
                                 "doc_id bigint, text string")
    words = spelling.letter_runs(docs.withColumn("word", docs.text))
    assert {tuple(r) for r in spelling.count_words(words, 6, 1).collect()} == {("garden", 3), ("gardenÉ", 1), ("gardené", 1)}
    assert [tuple(r) for r in spelling.count_words(words, 1, 5).collect()] == [("x", 30000)]
