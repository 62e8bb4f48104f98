"""Tests for compact windows (against a reference Cartesian tree) and repeated passage removal."""

import random
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_text,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from tillbook import session
from tillbook.llm import parcels, passages, queries
from tillbook.llm.alignment import verify
from tillbook.llm.compact_windows import compact_windows
from tillbook.llm.passage_search import PassageSearch
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.words import Ragged, lengths_to_offsets


def reference_compact_windows(hashes, first, last, min_width):
    if last - first + 1 < min_width:
        return []
    centre = min(range(first, last + 1), key=hashes.__getitem__)
    left = reference_compact_windows(hashes, first, centre - 1, min_width)
    right = reference_compact_windows(hashes, centre + 1, last, min_width)
    return [*left, (first, centre, last), *right]


def run_passage_removal(spark, texts):
    return {
        row.doc_id: row
        for row in remove_repeated_passages(create_documents_df(spark, texts)).collect()
    }


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def get_removed_positions(row):
    return {pos for start, stop, _ in row.passages for pos in range(start, stop)}


def brute_force_repeated_positions(words, source_words):
    """Return word positions in spans of 50+ words between shared shingles with Jaccard >= 0.8."""
    shingles = word_ngrams(words, 5)
    source_shingles = word_ngrams(source_words, 5)
    positions = set()
    matches = [
        (i, source_shingles.index(shingle))
        for i, shingle in enumerate(shingles)
        if shingle in source_shingles
    ]
    for (first, source_first), (last, source_last) in combinations(matches, 2):
        if last + 5 - first >= 50:
            span = set(shingles[first : last + 1])
            source_span = set(source_shingles[source_first : source_last + 1])
            if 5 * len(span & source_span) >= 4 * len(span | source_span):
                positions.update(range(first, last + 5))
    return positions


def assert_sound_and_complete(texts, rows):
    """Assert that removed passages match their source and no intact 50-gram remains in two documents."""
    words = {n: words_of(ascii_lower(text)) for n, text in texts.items()}
    ngram_doc_counts = Counter()
    for doc_id, row in rows.items():
        removed = {pos for start, stop, _ in row.passages for pos in range(start, stop)}
        remaining = [
            word
            for pos, word in enumerate(words_of(texts[doc_id]))
            if pos not in removed
        ]
        assert (words_of(row.clean_text), row.n_removed_words) == (
            remaining,
            len(removed),
        )
        for start, stop, source_id in row.passages:
            shingles, source_shingles = word_ngrams(words[doc_id][start:stop], 5), set(
                word_ngrams(words[source_id], 5)
            )
            assert (
                source_id < doc_id and rows[source_id].is_source and stop - start >= 50
            )
            assert sum(shingle in source_shingles for shingle in shingles) >= 0.8 * len(
                shingles
            )
        masked_words = [
            None if pos in removed else word for pos, word in enumerate(words[doc_id])
        ]
        ngram_doc_counts.update(
            {
                hash(ngram)
                for ngram in word_ngrams(masked_words, 50)
                if None not in ngram
            }
        )
    assert max(ngram_doc_counts.values()) == 1


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=4), st.integers(1, 9)
)
def test_compact_windows_match_reference_cartesian_tree(rows, min_width):
    hashes = sum(rows, [])
    offsets = lengths_to_offsets(np.array(list(map(len, rows)), np.int64))
    values = np.array(hashes, np.uint64) << 40
    actual = compact_windows(values, Ragged(values, offsets), min_width)
    spans = zip(offsets[:-1], offsets[1:] - 1, strict=True)
    assert list(zip(*actual, strict=True)) == [
        w for span in spans for w in reference_compact_windows(hashes, *span, min_width)
    ]


def test_removal_from_later_document_requires_fifty_shared_words(spark):
    rng = random.Random(0)
    at_threshold = random_text(rng, 50)
    below_threshold = random_text(rng, 49)
    texts = [
        f"A1 {at_threshold} A2",
        f"B1\t B2\n{at_threshold.upper()}\n\nB3 ",
        f"C1 {below_threshold}",
        f"{below_threshold} D1",
    ]
    rows = run_passage_removal(spark, texts)
    assert [rows[n].passages for n in range(4)] == [[], [(2, 52, 0)], [], []]
    assert [rows[n].clean_text for n in range(4)] == [
        texts[0],
        "B1\t B2\nB3 ",
        *texts[2:],
    ]
    assert [rows[n].is_source for n in range(4)] == [True, False, False, False]


def test_detects_passages_with_substitutions_insertions_and_deletions(spark):
    rng, texts = random.Random(1), []
    for replacement in [["changed"], ["two", "words"], []] * 10:
        words = random_words(rng, 81)
        edited = [*words[:40], *replacement, *words[41:]]
        texts += [
            f"{random_text(rng, 99)} {' '.join(passage)} {random_text(rng, 30)}"
            for passage in (words, edited)
        ]
    rows = run_passage_removal(spark, texts)
    assert sum(rows[doc_id].n_removed_words >= 80 for doc_id in range(1, 60, 2)) >= 28
    assert_sound_and_complete(dict(enumerate(texts)), rows)


def test_longer_insertions_and_deletions_match_brute_force(spark):
    rng, texts = random.Random(9), []
    cases = [(81, 40), (60, 25), (200, 30)]
    for edit_size, is_insertion, (length, pos) in product(
        range(3, 11), (False, True), cases
    ):
        words = random_words(rng, length)
        suffix = (
            random_words(rng, edit_size) + words[pos:]
            if is_insertion
            else words[pos + edit_size :]
        )
        for passage in (words, words[:pos] + suffix):
            texts.append(
                random_words(rng, rng.randint(0, 99)) + passage + random_words(rng, 30)
            )
    rows = run_passage_removal(spark, [" ".join(words) for words in texts])
    expected = {
        n: brute_force_repeated_positions(texts[n], texts[n - 1])
        for n in range(1, len(texts), 2)
    }
    assert {
        doc_id: get_removed_positions(rows[doc_id]) for doc_id in expected
    } == expected
    assert 30 < sum(map(bool, expected.values())) < len(expected)


def test_detects_passage_with_swapped_halves(spark):
    words = random_words(random.Random(10), 90)
    rows = run_passage_removal(
        spark, [" ".join(words), " ".join(words[45:] + words[:45])]
    )
    assert rows[1].passages == [(0, 90, 0)]


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 250_000)
    texts = [f"{random_text(rng, n % 70)} a{n} {passage} z{n}" for n in range(400)]
    texts.append(f"{long_text} {passage}")
    rows = run_passage_removal(spark, texts)
    assert [rows[doc_id].n_removed_words for doc_id in range(401)] == [0] + [60] * 400


def test_finds_source_when_earlier_documents_contain_all_its_shingles(spark):
    rng = random.Random(3)
    words = random_words(rng, 70)
    decoys = [f"{' '.join(words[i : i + 20])} " * 5 for i in range(0, 51, 5)]
    texts = [*decoys, *[f"{random_text(rng, 9)} {' '.join(words)}" for _ in range(2)]]
    rows = run_passage_removal(spark, texts)
    assert rows[12].passages == [(9, 79, 11)]
    assert_sound_and_complete(dict(enumerate(texts)), rows)


def test_detects_near_duplicates_when_earlier_documents_contain_all_source_shingles(
    spark,
):
    rng, decoys, texts = random.Random(8), [], []
    for replacement in [["changed"], ["two", "words"], []] * 10:
        words = random_words(rng, 81)
        decoys += [f"{' '.join(words[i : i + 12])} " * 6 for i in range(0, 73, 6)]
        edited = [*words[:40], *replacement, *words[41:]]
        texts += [
            f"{random_text(rng, rng.randint(0, 99))} {' '.join(passage)}"
            for passage in (words, edited)
        ]
    rows = run_passage_removal(spark, decoys + texts)
    removed_counts = [rows[doc_id].n_removed_words for doc_id in range(len(rows))]
    assert min(removed_counts[len(decoys) + 1 :: 2]) >= 80
    assert not any(removed_counts[: len(decoys)] + removed_counts[len(decoys) :: 2])
    assert_sound_and_complete(dict(enumerate(decoys + texts)), rows)


def test_detects_near_duplicates_despite_template_variants_and_long_partial_matches(
    spark,
):
    rng, texts, expected = random.Random(11), [], {}

    def replace_words(words, *positions):
        return [
            f"edit{len(texts)}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    def add_near_duplicate(source_id, pos):
        expected[len(texts)] = [(0, len(texts[source_id]), source_id)]
        texts.append(replace_words(texts[source_id], pos))

    for n_variants in [1] * 20 + [40]:
        texts.append(template := random_words(rng, 60))
        for _ in range(n_variants):
            texts.append(replace_words(template, 10, 49))
        add_near_duplicate(len(texts) - 1, 30)
    for _ in range(10):
        words = random_words(rng, 60)
        texts += [
            words[pos : pos + 45] + random_words(rng, 9) for pos in range(0, 16, 3)
        ]
        texts.append(words)
        add_near_duplicate(len(texts) - 1, 30)
    rows = run_passage_removal(spark, [" ".join(words) for words in texts])
    assert {
        doc_id: row.passages for doc_id, row in rows.items() if row.passages
    } == expected


def test_templates_with_low_cardinality_fields_match_brute_force(spark):
    rng = random.Random(12)
    template, texts = random_words(rng, 60), []
    for _ in range(70):
        texts.append(
            [word + rng.choice("xy") * (i % 6 == 5) for i, word in enumerate(template)]
        )
    rows = run_passage_removal(spark, [" ".join(words) for words in texts])
    expected = [
        set().union(
            *(
                brute_force_repeated_positions(words, source)
                for source in texts[:doc_id]
            )
        )
        for doc_id, words in enumerate(texts)
    ]
    assert [get_removed_positions(rows[doc_id]) for doc_id in range(70)] == expected
    assert 10 < sum(map(bool, expected)) < 60


def test_exact_second_pass_alone_finds_partially_removed_source(spark, monkeypatch):
    monkeypatch.setattr(passages, "with_further_sources", lambda spans, *_: spans)
    rng, texts = random.Random(13), []
    for _ in range(20):
        passage, suffix = random_words(rng, 60), random_words(rng, 6)
        texts += [
            " ".join(words)
            for words in (passage, passage + suffix, passage[15:] + suffix)
        ]
    rows = run_passage_removal(spark, texts)
    expected = [
        spans for n in range(0, 60, 3) for spans in ([], [(0, 60, n)], [(0, 51, n + 1)])
    ]
    assert [rows[doc_id].passages for doc_id in range(60)] == expected


def test_finds_self_repeating_source_across_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    words = random_words(random.Random(7), 50)
    docs_df = create_documents_df(
        spark, [" ".join(words[:27] * 4), " ".join(words * 9), " ".join(words)]
    )
    result_df = remove_repeated_passages(docs_df, PassageSearch(min_hashes=6))
    assert_same_rows(
        result_df.select("doc_id", "n_removed_words"), [(0, 0), (1, 0), (2, 50)]
    )


def test_deduplicates_documents_built_from_shared_fragments(spark):
    rng = random.Random(4)
    fragments = [random_text(rng, rng.randint(5, 45)) for _ in range(12)] + [
        "echo " * 60
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(150)]
    assert_sound_and_complete(dict(enumerate(texts)), run_passage_removal(spark, texts))


def test_shingles_before_source_range_do_not_match():
    shingles = np.arange(60, dtype=np.uint64)
    source_shingles = np.arange(120, dtype=np.uint64)
    bounds = np.array([[0], [60], [60], [120], [0]])
    assert not PassageSearch().similar_runs(shingles, source_shingles, *bounds)[0].size


def test_bucketing_and_hot_keys_do_not_change_results(spark, monkeypatch):
    rng = random.Random(14)
    template, texts = random_words(rng, 60), []
    for _ in range(40):
        words = [
            word + rng.choice("xy") * (i % 12 == 5) for i, word in enumerate(template)
        ]
        texts.append(f"{random_text(rng, rng.randint(0, 20))} {' '.join(words)}")
    docs_df = create_documents_df(spark, texts).coalesce(2)
    single_bucket_rows = sorted(remove_repeated_passages(docs_df).collect())
    monkeypatch.setattr(parcels, "_TEXT_BYTES_PER_BUCKET", 100)
    assert sorted(remove_repeated_passages(docs_df).collect()) == single_bucket_rows
    assert sum(bool(row.passages) for row in single_bucket_rows) > 20


def test_below_threshold_candidates_are_not_materialized_pairwise(spark, monkeypatch):
    template = random_words(random.Random(16), 60)
    original_stored = session._stored
    row_counts = []

    def stored_spy(df, folder):
        stored_df = original_stored(df, folder)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(session, "_stored", stored_spy)
    texts = [
        [*template[:10], f"a{n}", *template[11:49], f"b{n}", *template[50:]]
        for n in range(200)
    ]
    texts.append([*texts[150][:30], "changed", *texts[150][31:]])
    rows = run_passage_removal(spark, [" ".join(words) for words in texts])
    assert {n: row.passages for n, row in rows.items() if row.passages} == {
        200: [(0, 60, 150)]
    }
    assert max(row_counts) < sum(map(len, texts))


def test_repetitive_text_skips_redundant_diagonal_comparisons(monkeypatch):
    original_similar_runs = PassageSearch.similar_runs
    compared = []

    def similar_runs_spy(*args):
        compared.extend(args[-1])
        return original_similar_runs(*args)

    monkeypatch.setattr(PassageSearch, "similar_runs", similar_runs_spy)
    ranges_type = pa.list_(
        pa.struct(dict.fromkeys(["start", "at", "length"], pa.int64()))
    )
    excerpt_type = pa.struct(
        {"source_id": pa.int64(), "text": pa.string(), "ranges": ranges_type}
    )
    text = "echo " * 80
    diagonals = [(-65, shift - 65, 210 - shift) for shift in range(30)]
    excerpts = pa.array([[(7, text, diagonals)]], pa.list_(excerpt_type))
    result = verify(
        pa.array([text]), excerpts, pa.nulls(1, pa.list_(pa.int32())), PassageSearch()
    )
    assert result.field("spans").to_pylist() == [
        [{"start": 0, "stop": 80, "source_id": 7}]
    ]
    assert compared == [0]


def test_search_cleans_up_intermediate_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    rng = random.Random(15)
    existing_files = list_shuffle_files()
    texts = [random_text(rng, 500) for _ in range(50)] * 2
    result_df = remove_repeated_passages(create_documents_df(spark, texts))
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 10_000
    )
    assert result_df.where("clean_text = ''").count() == 50


def test_preserves_columns_for_edge_case_and_duplicate_rows(spark):
    passage = random_text(random.Random(5), 60)
    repeated_text = random_text(random.Random(6), 60)
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (None, passage),
        (21, None),
    ]
    unchanged += [
        (21, "another text under the same id"),
        (22, f"{repeated_text} {repeated_text}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*unchanged, (21, passage), (21, passage)])
    )
    result_df = remove_repeated_passages(docs_df)
    assert_same_rows(
        result_df.select("doc_id", "clean_text"), [*unchanged, (21, ""), (21, "")]
    )
    assert_conflicting_columns_preserved(result_df)


def test_query_leaves_no_duplicate_passages_across_documents(spark, test_data):
    docs = pq.read_table(test_data / "sf0.01/documents.parquet").to_pylist()
    rows = queries.repeated_passages(spark, test_data / "sf0.01").collect()
    assert len(rows) == len(docs)
    assert_sound_and_complete(
        {d["doc_id"]: d["text"] for d in docs}, {r.doc_id: r for r in rows}
    )
