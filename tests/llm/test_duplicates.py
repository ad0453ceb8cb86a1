"""Near-duplicates, repeated passages, neighbours, shards and quality by brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paytables.llm import embedding_dedup, nearest, perplexity, sharding, simhash, substring_dedup, token_counts
from paytables.llm.components import connected_components


def made_up_words(count: int, source: random.Random) -> str:
    return " ".join("".join(source.choices("abcdefghik", k=source.randint(2, 9))) for _ in range(count))


def groups(ids, linked):
    """Smallest reachable id of each, by repeated relabelling."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    source = random.Random(3)
    links = [(source.randrange(300), source.randrange(300)) for _ in range(170)]
    links += [(400, i) for i in range(401, 460)] + [(i, i + 1) for i in range(500, 530)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = groups({i for link in links for i in link}, links)
    assert {r.node: r.component for r in found} == {
        i: c for i, c in want.items() if any(i in link and link[0] != link[1] for link in links)
    }


def test_position_triples_cover_any_four():
    triples = simhash.position_triples()
    assert len(triples) == 20
    for four in combinations(range(8), 4):
        assert any(set(triple) <= set(four) for triple in triples)


def test_fingerprint_counts_bits():
    import xxhash

    words = "the Quick brown fox jumps over the lazy dog the quick brown fox jumps".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words).upper(), 4) == want
    assert simhash.fingerprint("Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n", 4) == simhash.fingerprint(None, 4) == 0


def test_simhash_groups(spark, documents, monkeypatch):
    source = random.Random(4)
    texts = [made_up_words(200, source) for _ in range(30)]
    rows = [(100 + i, text) for i, text in enumerate(texts)]
    for i, text in enumerate(texts * 4):
        words = text.split()
        words[source.randrange(len(words))] = "changed"
        rows.append((200 + i, " ".join(words)))
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    monkeypatch.setattr(simhash, "LIST_LIMIT", 3)  # so that index lists are split
    found = simhash.near_duplicates(table).collect()
    assert len(found) == table.count()
    marks = {r.doc_id: r.fingerprint & (2**64 - 1) for r in found if r.doc_id is not None}
    linked = [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 4]
    want = groups(marks, linked)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == want
    assert len(linked) > 30


def test_repeated_passages(spark, documents):
    source = random.Random(6)
    passages = [made_up_words(60, source) for _ in range(5)]
    rows = [
        (1_000 + i, f"{made_up_words(source.randrange(90), source)} {passages[i % 5]} {made_up_words(30, source)}")
        for i in range(40)
    ]
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    cleaned = substring_dedup.remove_repeats(table.withColumn("digest", table.doc_id))
    found = cleaned.collect()
    assert cleaned.columns == ["doc_id", "text", "digest"] and len(found) == table.count()
    texts = {r.doc_id: r.text for r in found}
    assert texts[2] is None and texts[3] == "" and texts[1] == "Plain words, it's a test."
    for i, (doc_id, text) in enumerate(rows):
        passage, kept = set(passages[i % 5].split()), set(texts[doc_id].split())
        if i < 5:
            assert texts[doc_id] == text
        else:
            assert len(passage & kept) < len(passage) / 2
            assert set(text.split()) - passage <= kept


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with near and exact copies, and unusable ones."""
    source = np.random.default_rng(7)
    points = source.standard_normal((300, 16))
    points = np.vstack([points, points[:60] + 0.05 * source.standard_normal((60, 16)), points[:20], points[:1].repeat(30, 0)])
    rows = [(i, [float(np.float32(x)) for x in p], i % 2 if i < 300 else (i - 300) % 60 % 2) for i, p in enumerate(points)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None)]
    rows += [(905, [1.0] * 3, 1), (906, [1.0] * 3, 1), (907, [], 1)]  # of another length
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")


def usable(vectors):
    return [r for r in vectors.collect() if r.embedding and len(r.embedding) == 16 and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]


def test_embedding_links(vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "STRIP_LIMIT", 20)  # so that strips are split
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(vectors, 0.93).collect()}
    assert len(found) == vectors.count()
    known = {r.vec_id: (r.label, np.array(r.embedding, dtype=float)) for r in usable(vectors) if r.label is not None}
    linked = [
        (a, b) for a, b in combinations(known, 2)
        if known[a][0] == known[b][0]
        and known[a][1] @ known[b][1] >= 0.93 * np.linalg.norm(known[a][1]) * np.linalg.norm(known[b][1])
    ]
    count, want = Counter(i for link in linked for i in link), groups(found, linked)
    assert len(linked) > 300
    for i, r in found.items():
        assert (r.n_links, r.component_id, r.kept) == (count[i], want[i], want[i] == i)


def test_nearest_recall_and_ties(vectors, monkeypatch):
    monkeypatch.setattr(nearest, "SHELF_ROWS", 100)  # so that there are several rounds
    queries = vectors.where("vec_id % 20 = 0")
    rows = nearest.nearest(vectors, queries, wanted=10).collect()
    points = {r.vec_id: np.array(r.embedding, dtype=float) for r in usable(vectors)}
    hits = total = 0
    for query in [i for i in points if i % 20 == 0]:
        got = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert [(-r.score, r.vec_id) for r in got] == sorted((-r.score, r.vec_id) for r in got)
        want = sorted((i for i in points if i != query), key=lambda i: (-(points[i] @ points[query]), i))[:10]
        hits, total = hits + len({r.vec_id for r in got} & set(want)), total + 10
    assert hits / total >= 0.9
    few = nearest.nearest(vectors.where("vec_id < 4"), queries.where("vec_id = 0"), wanted=10)
    assert few.count() == 3


@pytest.fixture(scope="module")
def pieces(piece_model):
    return token_counts.piece_vocabulary(piece_model)


def test_shards_are_equal_and_keep_copies_together(spark, documents, pieces):
    source = random.Random(8)
    rows = [(i, made_up_words(source.randrange(1, 60), source)) for i in range(3_000)]
    rows += [(5_000 + i, "a very frequent text") for i in range(1_500)] + [(7_000 + i, rows[i][1]) for i in range(300)]
    # Without spaces: few bytes and words, many tokens.
    rows += [(9_000 + i, "".join(source.choices("中文字母表", k=source.randrange(1, 90)))) for i in range(600)]
    table = documents.select("doc_id", "text").where("doc_id != 7").unionByName(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    found = sharding.assign_shards(table, 6, *pieces).toPandas()
    assert len(found) == table.count()
    measured = token_counts.count_tokens(table.withColumn("text_crc32", F.crc32("text")), *pieces, keep=["text_crc32"])
    tokens = {r.text_crc32: r.n_tokens for r in measured.dropna(subset=["text_crc32"]).collect()}
    found["tokens"] = found["text_crc32"].map(tokens).fillna(0)
    shares = found.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    assert len(shares) == 6
    spread = (shares.max() / shares.min()).to_dict()
    assert spread["size"] < 1.02 and spread["tokens"] < 1.05 and spread["rows"] < 1.05, spread
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    shards = found.groupby("text_crc32")["shard"].nunique()
    assert (shards > 1).sum() == 1


def test_copies_that_fit_a_shard_are_not_split(spark, monkeypatch, pieces):
    source = random.Random(10)
    texts = [made_up_words(source.randrange(20, 60), source) for _ in range(4_000)]
    few = [(i, texts[i % 190]) for i in range(200)]
    many = list(enumerate(texts + [t for t in texts[:5] for _ in range(300)]))
    for rows, cell_rows in ((few, 20_000), (many, 500)):
        monkeypatch.setattr(sharding, "CELL_ROWS", cell_rows)
        found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8, *pieces).toPandas()
        assert len(found) == len(rows)
        assert (found.groupby("text_crc32")["shard"].nunique() == 1).all()
        sizes = found.groupby("shard")["size"].sum()
        assert len(sizes) == 8 and sizes.max() / sizes.min() < 1.15


def test_quality_on_held_out_documents(spark, table_folder):
    documents = spark.read.parquet(f"{table_folder}/documents.parquet")
    labels = spark.read.parquet(f"{table_folder}/labels.parquet")
    found = perplexity.classify(documents, labels)
    judged = found.join(labels, "doc_id").where("quality IS NOT NULL").toPandas()
    assert found.count() == documents.count()
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    assert good.kept.mean() > 0.85 and bad.kept.mean() < 0.2


def test_clean_texts_of_rare_languages_are_kept(spark):
    """Made-up languages: one well known, one with few trusted texts, one with none."""
    source = random.Random(9)
    rows, good = [], []
    for lang, letters, count, trusted in (("a", "abcdefgh", 400, 300), ("b", "ijklmnop", 140, 40), ("c", "qrstuvwx", 40, 0)):
        words = ["".join(source.choices(letters, k=source.randint(2, 9))) for _ in range(300)]
        for i in range(count):
            rows.append((len(rows), " ".join(source.choices(words, k=source.randint(40, 200))), lang))
            good += [(rows[-1][0], 1, 0)] if i < trusted else []
    clean = len(rows)
    for lang in "ab" * 10:
        rows.append((len(rows), "".join(source.choices("!#$%&0123456789", k=300)), lang))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame(good, "doc_id bigint, quality int, toxic int")
    found = perplexity.classify(documents, labels).toPandas()
    unseen = found[(found.doc_id < clean) & ~found.doc_id.isin([i for i, _, _ in good])]
    kept = unseen.groupby("lang").kept.mean()
    assert kept["a"] >= 0.97 and kept["b"] >= 0.97 and kept["c"] == 1
    assert not found[found.doc_id >= clean].kept.any()


def test_copies_do_not_narrow_a_threshold(spark):
    rows = [("a", 1, 4.0)] * 50 + [("a", i, 4.0 + i / 10) for i in range(2, 7)] + [("b", 1, 4.0)] * 50
    known = spark.createDataFrame(rows, "lang string, version bigint, perplexity double")
    found = {r.lang: r.threshold for r in perplexity.thresholds(known, 0.995).collect()}
    assert found.keys() == {"a"} and found["a"] > 5


def test_perplexity_is_the_same_without_the_table(spark, table_folder, monkeypatch):
    documents = spark.read.parquet(f"{table_folder}/documents.parquet").where("doc_id < 60")
    model = perplexity.train(documents, documents)
    whole = {r.doc_id: r.perplexity for r in perplexity.perplexities(documents, model).collect()}
    monkeypatch.setattr(perplexity, "MAX_FREQUENT", 500)
    joined = {r.doc_id: r.perplexity for r in perplexity.perplexities(documents, model).collect()}
    assert whole.keys() == joined.keys()
    for doc_id, value in whole.items():
        assert value == joined[doc_id] or value == pytest.approx(joined[doc_id])
    nothing = documents.where("false")
    assert perplexity.classify(documents, nothing.selectExpr("doc_id", "1 quality", "0 toxic")).where("kept").count() == documents.count()


def test_no_rows(spark, no_documents, vectors):
    assert simhash.near_duplicates(no_documents).count() == 0
    assert substring_dedup.remove_repeats(no_documents).count() == 0
    assert sharding.assign_shards(no_documents, 3, [], []).count() == 0
    assert embedding_dedup.near_duplicates(vectors.where("false")).count() == 0
    assert nearest.nearest(vectors.where("false"), vectors).count() == 0
