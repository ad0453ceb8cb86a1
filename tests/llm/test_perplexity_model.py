"""The language model against a plain one written out over dictionaries.

The texts are made up for the test.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from paytables.llm import perplexity


def plain_model(texts: list[str]):
    """Interpolated modified Kneser-Ney over single bytes, for up to five of them."""
    counts = Counter()
    for text in texts:
        data = b"\n" * 4 + text.encode()
        counts.update(data[i : i + 5] for i in range(len(data) - 4))
    levels = {5: counts}
    for n in (4, 3, 2, 1):  # in how many longer sequences one occurs
        levels[n] = Counter(longer[1:] for longer in levels[n + 1])
    off, groups = {}, {}
    for n, level in levels.items():
        n1, n2, n3, n4 = (max(1, sum(c == k for c in level.values())) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        off[n] = [
            min(max(1 - 2 * y * n2 / n1, 0.1), 0.9), min(max(2 - 3 * y * n3 / n2, 0.2), 1.8), min(max(3 - 4 * y * n4 / n3, 0.3), 2.7)
        ]
        groups[n] = defaultdict(list)
        for sequence, count in level.items():
            groups[n][sequence[:-1]].append(count)

    def probability(sequence: bytes) -> float:
        if not sequence:
            return 1 / 256
        n, shorter = len(sequence), probability(sequence[1:])
        following = groups[n].get(sequence[:-1])
        if following is None:
            return shorter
        taken = lambda count: off[n][min(count, 3) - 1] if count else 0
        count = levels[n][sequence]
        return (count - taken(count) + sum(map(taken, following)) * shorter) / sum(following)

    return probability


def test_perplexity_equals_the_plain_model(spark):
    source = random.Random(12)
    words = ["".join(source.choices("abcdeé ", k=source.randint(1, 6))) for _ in range(40)]
    texts = [" ".join(source.choices(words, k=source.randint(1, 60))) for _ in range(30)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(99, "never seen: zzz", "x"), (100, "", "x"), (101, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    model = perplexity.train(documents, spark.range(20).toDF("doc_id"))
    probability = plain_model(texts[:20])
    for row in perplexity.perplexities(documents, model).collect():
        text = dict((i, t) for i, t, _ in rows)[row.doc_id]
        if not text:
            assert row.perplexity is None
            continue
        data = b"\n" * 4 + text.encode()
        scores = [math.log(probability(data[i : i + 5])) for i in range(len(data) - 4)]
        assert row.perplexity == pytest.approx(math.exp(-sum(scores) / len(scores)), rel=1e-4)
