"""Spelling variants against a comparison of all pairs of made-up words."""

import random

from tidewater.llm.spelling import spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def expected_variants(counts):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        if best is not None and counts[best] >= 5 * counts[word]:
            form[word] = best
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return found


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abeé", k=rng.randint(1, 7))) for _ in range(250)}
    words |= {"a", "b", "ab", "ba", "gauge", "guage", "gauges", "gaug", "日本語", "日本", "𝒳y", "y", "x" * 3000, "x" * 2999}
    counts = {word: rng.choice([1, 1, 2, 5, 10, 25, 130, 700]) for word in words}
    rows = [*counts.items(), (None, 4), ("nothing", None)]
    found = spelling_variants(spark.createDataFrame([(w, n, 0) for w, n in rows], "word string, n long, root int"))
    assert {tuple(r) for r in found.collect()} == expected_variants(counts)


def test_repeated_words_add_up_and_no_words_give_no_rows(spark):
    words = spark.createDataFrame([("level", 3), ("level", 4), ("levels", 1)], "word string, n long")
    assert {(r.word, r.n, r.root) for r in spelling_variants(words).collect()} == {("level", 7, "level"), ("levels", 1, "level")}
    assert spelling_variants(words.limit(0)).count() == 0
