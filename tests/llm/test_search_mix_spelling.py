"""Lexical search, source mixing and spelling variants against brute force.

The texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from paytables.llm import lexical, mixing, spelling


def word_of(source: random.Random) -> str:
    return "".join(source.choices("abcdé", k=source.randint(5, 8)))


@pytest.fixture(scope="module")
def texts(spark):
    """Documents with hot terms, copies, nulls, repeated and missing ids, and a column named rank."""
    source = random.Random(2)
    words = [word_of(source) for _ in range(400)]
    rows = []
    for i in range(700):
        n = source.choice([0, 3, 30, 200])
        text = " ".join(source.choices(words, k=n) + ["The"] * (n // 3)) + source.choice(["", ".", "\n中"])
        rows.append((i, text, source.choice(["a", "b", "b", "b", "c", None]), 1))
    rows += [(1000 + i, rows[7][1] or "copy", "b", 1) for i in range(90)]
    rows += [(None, "no id abcde", "a", 1), (5, "again abcde", "a", 1), (5, "again abcde", "a", 1), (2000, None, "d", 1)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, source string, rank int").repartition(5)


def best_documents(rows, item: str, wanted: int) -> list[tuple[int, int | None]]:
    tallies = [Counter(lexical.terms_of(text)) for _, text, *_ in rows]
    lengths = [sum(t.values()) for t in tallies]
    held, total = sum(n > 0 for n in lengths), sum(lengths)
    known = Counter(term for tally in tallies for term in tally)
    found = []
    for (doc_id, *_), tally, length in zip(rows, tallies, lengths):
        score = 0
        for term in set(lexical.terms_of(item)) & tally.keys():
            damping = 50 + 50 * length * held // total
            rarity = math.floor(1000 * math.log((2 * held + 2) / (2 * known[term] + 1)))
            score += rarity * (10**9 * tally[term] // (1000 * tally[term] + 20 * damping))
        if score > 0:
            found.append((-score, doc_id is None, doc_id or 0))
    return [(-score, None if missing else doc_id) for score, missing, doc_id in sorted(found)[:wanted]]


def test_search_finds_exactly_the_best(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", 20)
    monkeypatch.setattr(lexical, "TREE_CELLS", 1)  # several trees a task
    rows, documents = texts
    source = random.Random(9)
    full = [r[1] for r in rows if r[1] and len(r[1]) > 50]
    items = {i: " ".join(source.choices(source.choice(full).split(), k=6)) for i in range(30)}
    items |= {30: "The", 31: "absent", 32: "", 33: None}
    asked = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = defaultdict(list)
    for row in sorted(lexical.search_items(documents, asked, wanted=15).collect(), key=lambda r: (r.item_id, r.rank)):
        found[row.item_id].append((row.score, row.doc_id))
        assert row.rank == len(found[row.item_id])
    for item, text in items.items():
        assert found[item] == best_documents(rows, text, 15), text


def test_search_without_rows(spark, no_documents, documents):
    asked = spark.createDataFrame([(1, "plain")], "item_id bigint, text string")
    assert lexical.search_items(no_documents, asked).isEmpty()
    assert lexical.search_items(documents, asked.where("false")).isEmpty()


def expected_targets(sizes: dict, weights, repeats: int) -> dict:
    """Targets by handing out what is cut off, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-6 and free:
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = repeats * sizes[s]
                free.discard(s)
    return target


def test_mix_meets_its_targets(texts):
    rows, documents = texts
    sizes = Counter()
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = expected_targets(sizes, (5, 2, 1), 3)
    assert targets["a"] == 3 * sizes["a"]  # it stops at three times its size
    packets = mixing.mix_documents(documents, weights=(5, 2, 1)).collect()
    taken = Counter()
    for packet in packets:
        taken[packet.source] += packet.taken
        assert packet.target == pytest.approx(targets[packet.source])
    assert sum(taken.values()) == sum(sizes.values())
    assert all(abs(taken[s] - targets[s]) <= len(targets) for s in targets)
    # At any point of the mix each source is as far as the others, up to a document or two.
    longest = max(p.size for p in packets)
    ordered = sorted((p for p in packets if p.taken), key=lambda p: p.position)
    assert [p.position for p in ordered] == [sum(p.taken for p in ordered[:i]) for i in range(len(ordered))]
    half = Counter()
    for packet in ordered:
        if packet.finish <= 0.5:
            half[packet.source] += packet.taken
    assert all(abs(half[s] - targets[s] / 2) <= longest for s in targets)

    per_document = mixing.words_taken(mixing.mix_documents(documents, weights=(5, 2, 1))).collect()
    assert len(per_document) == len(rows) and all(0 <= d.taken <= 3 * d.size for d in per_document)
    again = mixing.words_taken(mixing.mix_documents(documents.repartition(2), weights=(5, 2, 1))).collect()
    assert Counter(map(tuple, per_document)) == Counter(map(tuple, again))


def test_mix_without_words(documents, no_documents):
    empty = mixing.mix_documents(no_documents.withColumnRenamed("ids", "source"), weights=(1,))
    assert empty.isEmpty()
    blank = documents.where("doc_id IN (2, 3, 4)").withColumnRenamed("ids", "source")
    assert [r.taken for r in mixing.words_taken(mixing.mix_documents(blank, weights=(1,))).collect()] == [0, 0, 0]


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "PART_WORDS", 5)
    rows, documents = texts
    chain = "longword " * 200 + "longwor " * 30 + "longwo " * 5 + "Ångströms " * 30 + "ngströms " * 6
    more = spark.createDataFrame([(1, chain), (2, "z" * 3000 + " x" + "z" * 3000)], "doc_id bigint, text string")
    documents = documents.select("doc_id", "text").union(more)
    counts = Counter()
    for text in [r[1] or "" for r in rows] + [chain, "z" * 3000 + " x" + "z" * 3000]:
        counts.update(w.lower() if w.isascii() else w for w in re.findall("[A-Za-zÀ-ÿ]+", text))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 1}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * words[word]:
            form[word] = best
    found = spelling.group_variants(documents, min_length=5, min_count=1).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == {
        w: (form.get(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()
    }
    roots = {r.word: r.root for r in found}
    assert roots["longwo"] == roots["longwor"] == roots["longword"] == "longword"
    assert roots["ngströms"] == "Ångströms" and len(found) == len(words)


def test_variants_without_documents(no_documents):
    assert spelling.group_variants(no_documents).isEmpty()
