"""Corpus operators against plain brute-force versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.rows import SCHEMA, corpus
from zonalytics.llm import decontamination, line_dedup, packing, quality, simhash, substring_dedup

ROWS = sorted(corpus())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, and a row that comes twice."""
    text = " ".join(f"v{i}" for i in range(30))
    return spark.createDataFrame([(None, text), (None, None), (4, text), (4, text), (4, "other"), (2, "")], "doc_id bigint, text string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df, *columns):
    return sorted(tuple(r) for r in df.select("doc_id", *columns).collect())


def fingerprint(text):
    own = words(lower(text))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    own = {r[0]: fingerprint(r[1]) for r in ROWS}
    group = {i: i for i in own}
    for _ in own:  # labels spread over links until nothing changes
        new = {i: min(group[j] for j in own if (own[i] ^ own[j]).bit_count() <= 3) for i in own}
        if new == group:
            break
        group = new
    assert len(set(group.values())) < len(own)
    expected = [(i, f"{own[i]:016x}", group[i]) for i in sorted(own)]
    assert by_id(simhash.near_duplicates(docs), "fingerprint", "component_id") == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_stays(spark, odd):
    """Also where ids are null or repeated, within a group or across groups."""
    text = odd.where("doc_id = 4 and text != 'other'").first()["text"]
    kept = [(r["doc_id"], r["text"]) for r in simhash.keep_one_of_each(odd).collect()]
    assert sorted(kept) == [(2, ""), (4, "other"), (4, text)]
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(3, a), (5, a), (5, b), (6, b), (None, b), (None, c), (None, c)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(a, 3), (b, 5), (c, None)]


def test_fingerprint_links_are_complete(spark):
    """Every pair within the distance is linked, also at its limit and across segment borders."""
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    values = set(base)
    for b in base:
        for bits in (1, 2, 3, 4):
            values.add(b ^ sum(1 << int(i) for i in rng.choice(64, bits, replace=False)))
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    found = dict(simhash.linked_groups(spark.createDataFrame([(v,) for v in signed], "fp bigint")).collect())
    for a in signed:
        near = [b for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
        assert all(found[a] == found[b] for b in near)
        assert near or list(found.values()).count(found.get(a)) <= 1


def test_index_rows_stay_small(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    index = decontamination.build_index(spark.createDataFrame([(1, text), (2, text)], "doc_id bigint, text string"), "doc_id", "text")
    sizes = [len(str(tuple(r))) for r in index.collect()]
    assert sizes and max(sizes) < 1_000


def test_benchmark_matches(spark, docs):
    items = [(1, ROWS[12][1]), (12, "w1 w2"), (3, None), (5, "one, TWO three"), (5, "nowhere to be found"), (7, ROWS[13][1][:90])]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        own = fold(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(item))
    expected = []
    for i, text, *_ in ROWS:
        own, hit, found = fold(text), set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((i, len(own), len(hit), len(found), digest, bool(hit)))
    table = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.match_documents(docs, table)
    assert by_id(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    clean = decontamination.drop_contaminated(docs, table)
    assert {r["doc_id"] for r in clean.collect()} == {e[0] for e in expected if not e[-1]}
    assert decontamination.match_documents(docs, table.limit(0)).where("contaminated").isEmpty()


def test_proximity_matches(spark):
    """All words of the item near each other count as near, in any order; far apart they don't."""
    rows = [(1, "x b y a z c"), (2, "a b c"), (3, "a " + "x " * 30 + "b c"), (4, "a b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    items = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    found = {r["doc_id"]: (r["items"], r["near_items"]) for r in decontamination.match_documents(docs, items).collect()}
    assert found == {1: ([], ["i"]), 2: (["i"], ["i"]), 3: ([], []), 4: ([], [])}


def test_test_texts_of_any_size(spark, docs, monkeypatch):
    """More than 100 MB of test texts, and windows of one text in several blocks."""
    items = spark.createDataFrame([(1, ROWS[12][1]), (2, ROWS[13][1]), (5, "one, TWO three")], "item_id int, text string")
    expected = sorted(map(tuple, decontamination.match_documents(docs, items).collect()))
    assert any(r[5] for r in expected)
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 7, raising=False)
    long = spark.range(11).selectExpr("int(id + 100) item_id", "repeat(' ', 10000000) text")
    assert sorted(map(tuple, decontamination.match_documents(docs, items.union(long)).collect())) == expected


def test_repeated_passages(docs, monkeypatch):
    seen, expected = set(), []
    for i, text, *_ in ROWS:
        own, cover = words(text), set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                cover.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(own) if at not in cover)
        expected.append((i, len(own), len(cover), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert sum(e[2] > 0 for e in expected) > 10
    columns = ("n_words", "n_removed", "kept_sha256", "kept")
    assert by_id(substring_dedup.remove_repeated_passages(docs), *columns) == expected
    monkeypatch.setattr(substring_dedup, "HEAVY_STRINGS", 2)
    assert by_id(substring_dedup.remove_repeated_passages(docs), *columns) == expected


def test_repeated_lines_equal_a_plain_version(spark):
    """Random texts with blank lines at the start, in the middle and at the end."""
    pick = random.Random(8)
    texts = ["\n".join(pick.choices(["", " ", "a", "b", " a", "c"], [3, 1, 4, 4, 1, 2], k=pick.randint(0, 9))) for _ in range(400)]
    seen, expected = set(), []
    for i, text in enumerate(texts):
        units = []
        for line in text.split("\n"):
            if units and (not line.strip() or not "".join(units).strip()):
                units[-1] += "\n" + line
            else:
                units.append(line)
        gone = set()
        for at in range(len(units) - 2):
            window = tuple(u.strip() for u in units[at : at + 3])
            gone |= {at, at + 1, at + 2} if window in seen else set()
            seen.add(window)
        kept = "\n".join(u for at, u in enumerate(units) if at not in gone)
        expected.append((i, sum(bool(u.strip()) for u in units), len(gone), kept))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert by_id(line_dedup.remove_repeated_lines(docs), "n_lines", "n_removed_lines", "text") == expected
    assert any(e[2] for e in expected)


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd", "x\n a\nb\n\nc\ny", "a\nb", None, "", "q\nq\nq\nq", "a\nb\nc", "\n\n\n\n"]
    expected = ["a\nb\nc\nd", "x\ny", "a\nb", None, "", "q", "", "\n\n\n\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, n_lines string").withColumnRenamed("n_lines", "text")
    found = line_dedup.remove_repeated_lines(docs)
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == expected
    assert [r["n_removed_lines"] for r in found.orderBy("doc_id").collect()] == [0, 3, 0, 0, 0, 3, 3, 0]


def test_quality_figures(docs):
    expected = []
    for i, text, *_ in ROWS:
        own, places, cover, lines, repeated = words(text), defaultdict(list), set(), set(), 0
        for at in range(len(own) - 4):
            places[tuple(own[at : at + 5])].append(at)
        for at in (a for v in places.values() if len(v) > 1 for a in v):
            cover.update(range(at, at + 5))
        for line in filter(words, (text or "").split("\n")):
            repeated += line in lines
            lines.add(line)
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        failed = len(own) < 10 or 100 * len(cover) > 20 * len(own)
        expected.append((i, len(own), sum(map(len, own)), symbols, repeated, len(cover), failed))
    judged, name = quality.judge_quality(docs)
    figures = judged.select("doc_id", f"{name}.*")
    assert by_id(figures, *quality.STATS, "base_failed") == expected
    assert figures.where("base_failed and kept").isEmpty()


def test_quality_model_finds_good_documents(spark):
    """Votes of known accuracy, drawn for known labels: the estimate comes close to both."""
    rng = np.random.default_rng(3)
    good = rng.random(4000) < 0.8
    rates = {"r1": (0.98, 0.7), "r2": (0.99, 0.6), "r3": (0.95, 0.8)}
    table = {r: np.where(np.where(good, rng.random(4000) < g, rng.random(4000) > b), 1, -1) for r, (g, b) in rates.items()}
    rows = [(bool(y), tuple(int(table[r][i]) for r in rates)) for i, y in enumerate(good)]
    votes = spark.createDataFrame(rows, "good boolean, v struct<r1:int,r2:int,r3:int>")
    model = quality.fit_votes(votes, "v", list(rates))
    assert abs(model.good_share - 0.8) < 0.05
    right = votes.selectExpr("good", "v").withColumn("p", model.probability(votes["v"])).where("good = (p >= 0.5)").count()
    assert right / 4000 > 0.93


def test_best_bounds_need_least_padding():
    rng = np.random.default_rng(2)
    lengths = np.unique(rng.integers(1, 60, 9))
    counts = rng.integers(1, 50, len(lengths))

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

    from itertools import combinations

    best = min(padded((*c, lengths[-1])) for c in combinations(lengths[:-1], 2))
    found = packing.best_bounds(lengths, counts, 3)
    assert len(found) == 3 and padded(found) == best


def test_packing_keeps_every_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_ROWS", 10)
    rows = [(i, int(n)) for i, n in enumerate(np.random.default_rng(1).integers(1, 250, 200))] + [(500, None), (501, 0), (501, 0)]
    packed = packing.pack(spark.createDataFrame(rows, "id bigint, size int"), "id", "size", 100, 4, 400).collect()
    assert sum(r["n_tokens"] for r in packed) == sum(n or 1 for _, n in rows)
    assert len({r["bucket"] for r in packed}) <= 4
    places = defaultdict(set)
    for r in packed:
        assert r["n_tokens"] <= r["bucket"] and r["place"] < 400 // r["bucket"]
        places[r["bucket"], r["batch"]].add(r["place"])
    assert sum(map(len, places.values())) == len(packed)
    for bucket in {r["bucket"] for r in packed}:
        full = [len(p) for (b, _), p in sorted(places.items()) if b == bucket]
        assert all(n == 400 // bucket for n in full[:-1])


OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "one of each": simhash.keep_one_of_each,
    "passages": substring_dedup.remove_repeated_passages,
    "lines": line_dedup.remove_repeated_lines,
    "quality": lambda df: quality.judge_quality(df)[0],
    "benchmark": lambda df: decontamination.match_documents(df, df.selectExpr("doc_id item_id", "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd, name):
    found = OPERATORS[name](odd).collect()
    assert len(found) == (6 if name != "one of each" else len(found)) and found
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_repeated_ids_count_as_documents_of_their_own(odd):
    found = substring_dedup.remove_repeated_passages(odd).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 0, 0, 0, 30, 30]
