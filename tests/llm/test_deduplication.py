"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from orchard.llm import repeated_passages, shared_keys, shingle_join


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_sets(documents, size):
    out = {}
    for doc_id, text in documents:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] or [tuple(words)]
        out[doc_id] = {g for g in grams if g}
    return out


def linked_classes(documents, size, percent):
    sets = shingle_sets(documents, size)
    root = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= (root[a], root[b]) != (least, least)
            root[a] = root[b] = least
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(words, *places):
    return " ".join(f"new{i}" if i in places else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: copies, near copies in a chain, shared passages, short, empty and null ones."""
    base = [f"w{i}" for i in range(60)]
    chain = [edited(base, *range(20, 20 + n)) for n in range(4)]
    passage = " ".join(f"p{i}" for i in range(20))
    texts = [" ".join(base), *chain, " ".join(base).upper(), "a b", "A  b", "a", "", None, " \n",
             f"{passage} one two three", f"four five {passage}", f"x {passage} y", "long " * 3000, "long " * 2999]
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1000), (5, 80, 1000), (3, 80, 2)])
def test_near_duplicates_are_those_of_brute_force(spark, documents, monkeypatch, size, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    table = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, component_id int")
    found = shingle_join.near_duplicates(table, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_classes(documents, size, percent)


def test_null_ids_and_empty_tables_have_no_links(spark):
    table = spark.createDataFrame([(None, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(table, 3, 90).collect()}
    assert found == {None: None, 1: 1}
    assert shingle_join.near_duplicates(table.limit(0), 3, 90).count() == 0


def check_repeated_words(spark, documents, window):
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, kept string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table, window).collect()}
    first = {}
    for doc_id, text in documents:
        words = words_of(text)
        gone = set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at : at + window]), doc_id) < doc_id:
                gone |= set(range(at, at + window))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept) == (len(words), len(gone), kept)
    assert len(found) == len(documents)


@pytest.mark.parametrize("window", [3, 13])
def test_repeated_words_are_those_of_brute_force(spark, documents, window):
    check_repeated_words(spark, documents, window)


def test_equal_windows_in_another_order_are_told_apart(spark):
    texts = ["b a " * 6 + "b", "a b " * 7, "b a " * 7]
    check_repeated_words(spark, list(enumerate(texts)), 13)


def test_a_phrase_in_many_surroundings_makes_no_large_automaton(spark):
    """Made-up texts around the same four words; every tenth repeats the surroundings of the one before."""
    texts = []
    for i in range(6000):
        n = i - 1 if i % 10 == 9 else i
        texts.append(" ".join([f"new{i}", *(f"l{n}x{k}" for k in range(12)), "at the same time", *(f"r{n}x{k}" for k in range(12))]))
    documents = list(enumerate(texts))
    table = spark.createDataFrame(documents, "doc_id long, text string")
    met, crowded = repeated_passages._shared_anchors(table, 13)
    sizes = repeated_passages.reference_segments(table, 13, met, crowded).groupBy("anchor").count()
    assert sizes.agg({"count": "max"}).first()[0] <= repeated_passages.SHARD_SEGMENTS
    check_repeated_words(spark, documents, 13)


def test_automaton_knows_the_first_owner_of_every_window():
    automaton = repeated_passages.SuffixAutomaton()
    texts = {5: b"a b a b c", 2: b"b a b d", 9: b"a b c a b a b"}
    for owner, text in texts.items():
        automaton.add(text.split(), owner)
    automaton.close()
    grams = {}
    for owner, text in texts.items():
        words = text.split()
        for i in range(len(words) - 2):
            key = tuple(words[i : i + 3])
            grams[key] = min(owner, grams.get(key, owner))
    for text in (*texts.values(), b"x a b a q a b c"):
        words = text.split()
        want = [grams.get(tuple(words[i : i + 3]), 2**63 - 1) for i in range(len(words) - 2)]
        assert automaton.first_owners(words, 3) == want


def test_filter_grows_with_its_keys(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "FILTER_BITS", 1 << 15)
    keys = spark.range(30_000).select(F.xxhash64("id").alias("key"))
    others = spark.range(30_000, 60_000).select(F.xxhash64("id").alias("key"))
    found = shared_keys.key_filter(keys)
    held, passed = (found.passes(df.toPandas()["key"].to_numpy().view("uint64")).mean() for df in (keys, others))
    assert held == 1 and passed < 0.1
