"""Tests for the FM-index and benchmark decontamination against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlens.llm import queries, sql
from cardlens.llm.decontamination import Benchmark, decontaminate, find_contamination
from cardlens.llm.fm_index import FMIndex, suffix_array
from cardlens.runtime import create_local_dataframe
from tests.llm.support import documents, sort_rows, with_conflicting_columns
from tests.support import assert_same_rows, run_sql

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYMBOLS = st.lists(st.integers(0, 3), max_size=200)


def reference_contamination(text, items):
    def find_words(text):
        return list(
            WORD_PATTERN.finditer(
                re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
            )
        )

    matches = find_words(text)
    hit_positions = set()
    item_ids = set()
    words = [match[0] for match in matches]
    for item_id, item_text in items:
        item_words = [match[0] for match in find_words(item_text)]
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends)),
    )


def make_benchmark(spark, items, **options):
    return Benchmark(
        create_local_dataframe(spark, items, "item_id long, text string"), **options
    )


@given(SYMBOLS)
@settings(deadline=None)
def test_suffix_array_sorts_suffixes(symbols):
    text = [symbol + 1 for symbol in symbols] + [0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(
    SYMBOLS,
    st.lists(
        st.lists(st.integers(0, 4), min_size=1, max_size=5), min_size=1, max_size=8
    ),
)
@settings(deadline=None)
def test_index_locates_every_occurrence(text, patterns):
    index = FMIndex(np.array(text, int), 5)
    lengths = np.array([len(pattern) for pattern in patterns])
    ranges = index.search(
        np.concatenate(patterns), np.cumsum(lengths) - lengths, lengths
    )
    for pattern, (range_start, range_end) in zip(patterns, ranges.T):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(range_start, range_end))) == expected


def test_query_matches_sql(spark, data_dir):
    actual = queries.benchmark_overlap(spark, data_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_rows(actual, run_sql(data_dir, sql.BENCHMARK_OVERLAP))


@pytest.mark.parametrize(
    ("shard_words", "part_bytes"), [(37, 10_000), (100_000, 10_000), (500, 50)]
)
def test_edge_cases_match_brute_force_across_shard_and_part_sizes(
    spark, shard_words, part_bytes
):
    rng = random.Random(0)

    def generate_text(n_words):
        return "".join(
            rng.choice(["é😀", "B"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [
        (10, generate_text(30)),
        (9, generate_text(12)),
        (None, "lonely"),
        (3, None),
        (4, "?!"),
        *2 * [(5, "Short ÉTÉ item")],
    ]
    items.append((6, items[1][1]))
    rows = [(i, generate_text(rng.randrange(60))) for i in range(60)] + [
        (None, generate_text(20_000)),
        (70, None),
        (71, ""),
    ]
    rows += [
        (72, "so short"),
        (73, "ÉtÉ item"),
        (74, "short été item"),
        *2 * [(75, "a SHORT-ÉtÉ-item, so LONELY")],
    ]
    benchmark = make_benchmark(spark, items, part_bytes=part_bytes)
    contamination_df = find_contamination(
        with_conflicting_columns(documents(spark, rows)), benchmark, shard_words
    )
    assert sort_rows(
        (*row[:4], list(map(tuple, row.spans))) for row in contamination_df.collect()
    ) == sort_rows(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


def test_decontaminate_drops_documents_or_removes_spans_by_hit_ratio(spark):
    benchmark = make_benchmark(spark, [(1, "the answer is four")])
    clean_rows = [(1, "nothing to see"), (2, None)]
    contaminated_rows = [
        (3, "É: The answer, is four! a b c"),
        (4, "the answer is four"),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    assert decontaminate(docs_df, benchmark).collect() == docs_df.collect()[:2]
    expected_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (3, "É: \n! a b c")])
    )
    assert (
        decontaminate(docs_df, benchmark, max_hit_share=0.5).collect()
        == expected_df.collect()
    )


def test_empty_benchmark_produces_no_matches(spark):
    docs_df = documents(spark, [(1, "two words")])
    assert list(
        map(tuple, find_contamination(docs_df, make_benchmark(spark, [])).collect())
    ) == [(1, 2, 0, [], [])]
