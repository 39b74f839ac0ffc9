"""Exact deduplication and the trie behind it."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
    with_duplicate_and_null_ids,
)
from trendstar.llm import exact_copies, queries
from trendstar.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from trendstar.llm.trie import PatriciaTrie


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.text("ab\0", max_size=5).map(str.encode), st.booleans())))
def test_a_trie_loses_nothing_and_knows_which_counts_are_whole(steps):
    trie = PatriciaTrie()
    owners = defaultdict(list)
    spilled = []
    for number, (key, then_spill) in enumerate(steps):
        trie.insert(key, -number, 1)
        owners[key].append(-number)
        if then_spill:
            spilled.extend(trie.spill() or ())
    held = list(trie.entries())
    assert len({key for key, *_ in held}) == len(held)
    assert all(trie.is_partial(key) for key, *_ in spilled)
    for key, ids in owners.items():
        own = [entry for entry in held + spilled if entry[0] == key]
        assert (min(e[1] for e in own), sum(e[2] for e in own)) == (min(ids), len(ids))


def test_a_shared_prefix_is_held_once():
    trie = PatriciaTrie()
    for number in range(10):
        trie.insert(b"x" * 100_000 + b"%d" % number, number, 1)
    assert trie.weight < 110_000


def test_only_runs_of_ascii_white_space_are_evened_out(spark):
    texts = {5: "a b", 3: "a \t\r\n b", 4: "a\x0bb", 1: " a b", 2: "a\u00a0b", 6: "A b"}
    texts |= {7: None, 8: ""}
    found = find_exact_duplicates(corpus(spark, texts)).select(
        "doc_id", "keep_id", "group_size"
    )
    groups = [(5, 3, 3), (3, 3, 3), (4, 3, 3), (7, 7, 2), (8, 7, 2)]
    assert_rows_equal(found, [*groups, (1, 1, 1), (2, 2, 1), (6, 6, 1)])


def test_spilled_subtrees_are_finished_in_further_passes(spark, as_if_large):
    chance = random.Random(1)
    texts = {
        n: generate_text(chance.choice((0, chance.randrange(60))), 20)
        for n in range(240)
    } | EDGE_CASE_TEXTS
    spilled_passes, store = [], exact_copies.store

    def watched(rows):
        stored = store(rows)
        if "is_partial" in stored.columns:
            spilled_passes.append(not stored.filter("is_partial").isEmpty())
        return stored

    with patch.multiple(exact_copies, store=watched, PLANNED_FILL=2):
        assert_rows_equal(
            find_exact_duplicates(corpus(spark, texts), trie_bytes=3000),
            brute_force.copies(texts),
        )
    assert any(spilled_passes)


def test_odd_rows_and_columns(spark):
    texts = {
        1: generate_text(1, 100_000),
        2: generate_text(1, 100_000),
        3: generate_text(1, 100_001),
    } | EDGE_CASE_TEXTS
    docs = with_duplicate_and_null_ids(
        with_conflicting_columns(corpus(spark, texts)), -5
    )
    expected = brute_force.copies(texts)
    assert_rows_equal(find_exact_duplicates(docs), expected)
    kept = drop_exact_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    assert_rows_equal(
        kept.select("doc_id", "text"), {(keep, texts[keep]) for _, keep, *_ in expected}
    )


def test_an_empty_corpus_has_no_copies(spark):
    assert find_exact_duplicates(corpus(spark, {})).isEmpty()


def test_the_datasets_copies_equal_brute_force(spark, small_dataset, dataset_texts):
    assert_rows_equal(
        queries.exact_copies(spark, small_dataset), brute_force.copies(dataset_texts)
    )
