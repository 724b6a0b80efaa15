"""Tests for the latent space and benchmark leak detection. The benchmark items are made-up test data."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm import decontamination, latent_space, word_search
from sitetally.llm.arrays import counts_to_bounds, mix64
from sitetally.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    build_benchmark_indexes,
    find_leaks,
    flag_contaminated,
    item_coverage,
    lcs_length,
    word_position_masks,
)
from sitetally.llm.latent_space import (
    TERM_BUCKETS,
    LatentSpace,
    Passages,
    document_frequencies,
    fit_latent_space,
)
from sitetally.llm.queries import benchmark_leaks
from sitetally.llm.word_search import QuoteIndex
from tests.building import read_rows
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    documents,
    generate_prose,
    sentence,
    make_long_text,
    with_placeholder_columns,
    words,
)

sequences = st.lists(st.integers(0, 4), max_size=80)


@settings(deadline=None, database=None)
@given(sequences, sequences)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for pos, right_word in enumerate(right):
            row.append(
                prev_row[pos] + 1
                if left_word == right_word
                else max(prev_row[pos + 1], row[-1])
            )
    assert lcs_length(word_position_masks(left), len(left), right) == row[-1]


def test_randomized_svd_matches_top_components_of_exact_svd(spark):
    rng = random.Random(1)
    topics = [WORDS[start : start + 8] for start in range(0, 40, 8)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 90)))
        for _ in range(200)
    ]
    docs_df = documents(spark, enumerate(texts), 3).selectExpr("text", "1 AS weight")
    frequencies, n_docs = document_frequencies(docs_df)
    terms = np.flatnonzero(frequencies)
    idf = np.log((n_docs + 1) / (frequencies + 1))
    assert (n_docs, frequencies.sum()) == (
        200,
        sum(len(set(text.split())) for text in texts),
    )

    passages = Passages(pa.array(texts))
    blocks = [
        passages.terms[first : first + 2].ravel() for first in passages.first_block
    ]
    matrix = (
        np.array(
            [np.bincount(block, minlength=TERM_BUCKETS + 1)[terms] for block in blocks]
        )
        * idf[terms]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    space = fit_latent_space(docs_df, terms, idf, rank=5)
    expected = np.linalg.svd(matrix).S[:5]
    components = space.vectors[1:] / idf[terms, None] * space.singular_values
    assert space.singular_values == pytest.approx(expected, rel=0.01)
    assert np.linalg.norm(matrix @ components, axis=0) == pytest.approx(
        expected, rel=0.01
    )


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark):
    rng = random.Random(9)
    item = " ".join(WORDS[:30])
    texts = [
        " ".join(rng.choices(WORDS[:60], k=rng.randint(0, 70))) for _ in range(5_000)
    ]
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    (index,) = build_benchmark_indexes(
        documents(spark, enumerate(texts), 3), benchmark_df, LeakSearchConfig()
    )

    passages = Passages(pa.array([item, *texts]))
    terms = np.unique(passages.words % TERM_BUCKETS)
    block_counts = (passages.terms[:, :, None] == terms).sum(axis=1)
    passage_counts = (
        block_counts[passages.first_block] + block_counts[passages.first_block + 1]
    )
    text_counts = np.zeros((len(texts) + 1, len(terms)))
    np.add.at(text_counts, passages.text, passage_counts)
    matrix = passage_counts * np.log(
        (len(texts) + 2) / ((text_counts[1:] > 0).sum(axis=0) + 1)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[passages.text > 0] *= np.sqrt(len(f"1 {item}") / sum(map(len, texts)))
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert index._space.singular_values[: len(terms)] == pytest.approx(
        expected, rel=1e-3
    )


def test_fit_matches_dense_reference_and_last_pass_aggregates_no_per_term_rows(
    spark, monkeypatch
):
    rng = random.Random(10)
    shapes = []
    original_summed = latent_space.summed
    monkeypatch.setattr(
        latent_space,
        "summed",
        lambda *args: shapes.append(args[2]) or original_summed(*args),
    )
    texts = [
        " ".join(rng.choices(WORDS[:100] + WORDS[:3] * 20, k=rng.randint(0, 150)))
        for _ in range(200)
    ]
    texts += [""] * 100
    passages = Passages(pa.array(texts))
    idf = 1 + np.random.default_rng(1).random(TERM_BUCKETS)
    terms = np.unique(passages.words % TERM_BUCKETS).astype(np.int64)[:80]
    docs_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(text, 0.5) for text in texts], 3),
        ["text", "weight"],
    )
    space = fit_latent_space(docs_df, terms, idf, rank=11)

    block_counts = (passages.terms[:, :, None] == np.append(-1, terms)).sum(axis=1)
    matrix = (
        block_counts[passages.first_block] + block_counts[passages.first_block + 1]
    ) * np.append(0, idf[terms])
    matrix *= np.sqrt(0.5) / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-9)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((81, 19))).Q
    for _ in range(2):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    assert space.singular_values == pytest.approx(
        np.linalg.svd(matrix @ basis, compute_uv=False)[:11], rel=1e-5
    )
    assert shapes == [(81, 19), (81, 19), (19, 19)]


@pytest.mark.parametrize("block_bytes", [1_000_000, 30_000])
def test_finds_copies_and_paraphrases_like_brute_force_without_false_positives(
    spark, block_bytes
):
    rng = random.Random(2)
    items = [words(rng, rng.randint(15, 90)) for _ in range(150)]
    contaminated_texts = []
    for item_id, item in enumerate(items):
        paraphrase = [
            rng.choice(WORDS) if item_id % 2 and rng.random() < 0.2 else word
            for word in item
        ]
        contaminated_texts.append(
            f"{generate_prose(rng, 2)} {', '.join(paraphrase).upper()} {generate_prose(rng, 2)}"
        )
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)],
        "item_id long, text string",
    )
    texts = contaminated_texts + [generate_prose(rng, 8) for _ in range(300)]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark_df,
        LeakSearchConfig(block_bytes=block_bytes),
    ).collect()
    actual = {(leak.doc_id, leak.item_id) for leak in leaks}

    def lcs_share(item, text):
        return lcs_length(
            word_position_masks(item), len(item), text.replace(",", "").lower().split()
        ) / len(item)

    expected = {
        (n, n)
        for n, item in enumerate(items)
        if lcs_share(item, contaminated_texts[n]) >= LeakSearchConfig.copied_share
    }
    assert {(n, n) for n in range(0, 150, 2)} <= actual <= {(n, n) for n in range(150)}
    assert len(actual & expected) >= 0.95 * len(expected)


def test_finds_all_copies_and_paraphrases_of_any_length_in_full_benchmark_block(spark):
    rng = random.Random(5)
    vocabulary = [f"{word}{suffix}" for word in WORDS[:156] for suffix in range(200)]
    lengths = [8, 10, 12, 15, 19, 30, 59, 120]
    items = [rng.choices(vocabulary, k=length) for length in lengths * 475]
    rows = [(n, " ".join(item)) for n, item in enumerate(items)]
    assert (
        0.95
        < sum(len(f"{n} {text}") for n, text in rows) / LeakSearchConfig.block_bytes
        < 1
    )
    texts, expected = [], []
    for n, item in enumerate(items[:800]):
        replaced_positions = rng.sample(
            range(len(item)), min(len(item) // 4, len(item) - 8) if n >= 400 else 0
        )
        leaked_words = [
            "other" if pos in replaced_positions else word
            for pos, word in enumerate(item)
        ]
        texts.append(
            " ".join(
                [
                    *rng.choices(vocabulary, k=rng.randint(0, 60)),
                    *leaked_words,
                    *words(rng, 40),
                ]
            )
        )
        expected.append((n, n, (len(item) - len(replaced_positions)) / len(item)))
    leaks_df = find_leaks(
        documents(spark, enumerate(texts)),
        spark.createDataFrame(rows, "item_id long, text string"),
    )
    assert_rows(leaks_df.select("doc_id", "item_id", "lcs_share"), expected)
    cosine_hits = Counter(
        len(items[leak.item_id]) for leak in leaks_df.dropna(subset="cosine").collect()
    )
    assert min(cosine_hits[length] for length in lengths) >= 0.9 * 800 / len(
        lengths
    ), cosine_hits


def test_multiple_benchmark_blocks_share_one_corpus_pass(spark, monkeypatch):
    rng = random.Random(8)
    blocks_per_pass = []
    original_leaks_of = decontamination._leaks_of
    monkeypatch.setattr(
        decontamination,
        "_leaks_of",
        lambda *args: blocks_per_pass.append(len(args[1])) or original_leaks_of(*args),
    )
    items = [(n, sentence(rng, 30)) for n in range(20)]
    config = LeakSearchConfig(
        block_bytes=sum(len(text) for _, text in items) * 2 // 5,
        blocks_per_pass=2,
        rank=16,
    )
    leaks_df = find_leaks(
        documents(spark, items),
        spark.createDataFrame(items, "item_id long, text string"),
        config,
    )
    assert_rows(leaks_df.select("doc_id", "item_id"), [(n, n) for n in range(20)])
    assert blocks_per_pass == [2, 1]


def test_finds_short_items_and_items_in_scripts_without_spaces(spark):
    items = [
        "Who wrote the song about Lake Tivo?",
        "问题：世界上最长的河流是哪一条，它流经多少个国家？答案：尼罗河，它一共流经十一个国家。",
        "แม่น้ำที่ยาวที่สุดในโลกคือแม่น้ำอะไรและไหลผ่านกี่ประเทศคำตอบคือแม่น้ำไนล์ซึ่งไหลผ่านสิบเอ็ดประเทศ",
        "?!",
    ]
    texts = [
        f"{generate_prose(random.Random(1))} {items[0].upper()} Me.",
        f"下面是练习{items[1]}请复习",
        f"คำถาม{items[2]}ขอบคุณ",
    ]
    texts += [
        items[1].replace("一共", "总计").replace("，", " "),
        "Who wrote the song about the Lake Tivo?",
    ]
    texts += [
        "世界上有很多国家，每一条河流都有自己的问题和答案。",
        "ประเทศไทยมีแม่น้ำหลายสายที่ไหลผ่านเมืองใหญ่",
    ]
    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert_rows(leaks_df.select("doc_id", "item_id"), [(0, 0), (1, 1), (2, 2), (3, 1)])
    coverage_df = item_coverage(benchmark_df).select("item_id", "searched")
    assert_rows(
        coverage_df, enumerate(["word_for_word", "loosely", "loosely", "not_at_all"])
    )


def build_lexical_only_index(items, answers, config=LeakSearchConfig()):
    """Build an index whose latent space has no terms, so cosine similarity retrieves no passages."""
    table = pa.table(
        {
            "item_id": range(len(items)),
            "text": list(map(" ".join, items)),
            "answer": answers,
        }
    )
    space = LatentSpace(
        np.zeros(TERM_BUCKETS + 1, dtype=np.int32),
        np.zeros((1, 1), dtype=np.float32),
        np.ones(1),
    )
    return BenchmarkIndex(
        table, space, np.random.default_rng(0).random(TERM_BUCKETS), config
    )


def build_cosine_only_index(items, answers):
    """Build an index with no word indexes and a one-dimensional latent space, so all passages are cosine-similar."""
    table = pa.table(
        {
            "item_id": range(len(items)),
            "text": list(map(" ".join, items)),
            "answer": answers,
        }
    )
    space = LatentSpace(
        np.zeros(TERM_BUCKETS + 1, dtype=np.int32),
        np.ones((1, 1), dtype=np.float32),
        np.ones(1),
    )
    return BenchmarkIndex(
        table, space, np.ones(TERM_BUCKETS), LeakSearchConfig(word_indexes=False)
    )


def test_spurious_cosine_matches_skip_lcs_computation(monkeypatch):
    rng, lcs_calls = random.Random(11), []
    monkeypatch.setattr(
        decontamination,
        "lcs_length",
        lambda *args: lcs_calls.append(args) or lcs_length(*args),
    )
    items = [
        rng.sample(WORDS[:10], 10) + [f"{word}{n}" for word in WORDS[:30]]
        for n in range(10)
    ]
    texts = [
        " ".join(items[3]),
        *(" ".join(rng.choices(WORDS[:60], k=200)) for _ in range(50)),
    ]
    leaks = build_cosine_only_index(items, [""] * 10).leaks(Passages(pa.array(texts)))
    assert {pair: match[:3] for pair, match in leaks.items()} == {
        (0, 3): (1.0, True, 0)
    }
    assert len(lcs_calls) < 20


@pytest.mark.parametrize("answer", ["", "forty two"])
def test_word_count_prefilter_keeps_every_leaking_cosine_match(answer):
    rng = random.Random(12)
    items = [
        [f"{word}{n}" for word in rng.choices(WORDS[:90], k=n)]
        for n in (0, 3, 8, 9, 16, 23, 24, 40, 150)
    ]
    texts = [[]]
    for item, keep_prob, prefix_len, suffix_len in product(
        items, (0.5, 0.7, 1), range(0, 90, 11), (0, 70)
    ):
        leaked_words = [
            word
            for pos, word in enumerate(item)
            if rng.random() < keep_prob or (prefix_len % 2 and pos >= len(item) - 5)
        ]
        texts.append(
            ["other"] * prefix_len
            + leaked_words
            + answer.split() * (prefix_len % 2)
            + ["other"] * suffix_len
        )
    index = build_cosine_only_index(items, [answer] * len(items))
    passages = Passages(pa.array(map(" ".join, texts)))
    hashes = np.split(passages.words, passages.word_bounds[1:-1])

    def is_leak(text_idx, item_idx, first_word, _):
        start = first_word - index._slacks[item_idx]
        return (
            index._verdict(
                item_idx,
                hashes[text_idx][max(start, 0) : start + index._widths[item_idx]],
            )[0]
            > 0
        )

    similar_pairs = [
        pair
        for columns in index._close_pairs(passages)
        for pair in zip(*(column.tolist() for column in columns))
    ]
    expected = [pair for pair in similar_pairs if is_leak(*pair)]
    assert (
        expected
        and [pair for pair in index.candidates(passages) if is_leak(*pair)] == expected
    )


def find_quotes(texts, phrases, width):
    def hash_words(word_ids):
        return mix64(np.array(word_ids, dtype=np.uint64) + 1)

    index = QuoteIndex([hash_words(phrase).tolist() for phrase in phrases], width)
    return list(
        index.quotes(
            hash_words([word for text in texts for word in text]),
            counts_to_bounds(list(map(len, texts))),
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(sequences, min_size=1),
    st.lists(st.lists(st.integers(0, 3)), max_size=4),
    st.integers(1, 4),
)
def test_quote_search_matches_brute_force(texts, phrases, width):
    expected = []
    for (phrase_idx, phrase), (text_idx, text) in product(
        enumerate(phrases), enumerate(texts)
    ):
        ngrams = [phrase[pos : pos + width] for pos in range(len(phrase) - width + 1)]
        if positions := [
            pos for pos in range(len(text)) if text[pos : pos + width] in ngrams
        ]:
            expected.append((text_idx, phrase_idx, positions[0], positions[-1]))
    assert find_quotes(texts, phrases, width) == expected


def test_quote_search_hashes_only_ngrams_of_benchmark_words(monkeypatch):
    input_sizes = []
    original_ngram_hashes = word_search.ngram_hashes
    monkeypatch.setattr(
        word_search,
        "ngram_hashes",
        lambda *args: input_sizes.append(len(args[0])) or original_ngram_hashes(*args),
    )
    assert find_quotes(
        [[1, 2, 9] * 1_000 + [2, 3, 4], [5, 9]], [[1, 2, 3, 4, 5]], 3
    ) == [(0, 0, 3_000, 3_000)]
    assert input_sizes == [5, 3]


def test_disabling_word_indexes_leaves_only_cosine_retrieval():
    index = build_lexical_only_index(
        [WORDS[:30]], [""], LeakSearchConfig(word_indexes=False)
    )
    assert index.leaks(Passages(pa.array([" ".join(WORDS[:30])]))) == {}


@pytest.mark.parametrize("answer_words", [2, 5])
def test_lexical_only_search_matches_brute_force_sliding_window(answer_words):
    rng = random.Random(6)
    items = [rng.choices(WORDS[:25], k=rng.randint(6, 30)) for _ in range(20)]
    texts = [
        [
            word
            for item_word in item
            if rng.random() < 0.8
            for word in [item_word, *rng.choices(WORDS[:60], k=gap)]
        ]
        + item[-5:]
        for item, gap in zip(items, [1, 2, 6, 12] * 5)
    ]
    answers = [" ".join(item[-answer_words:]) for item in items]
    expected = {}
    for (text_idx, text), (item_idx, item) in product(
        enumerate(texts), enumerate(items)
    ):
        for start in range(len(text)):
            window = text[
                start : start + len(item) + 2 * (32 + len(item) // 4) + answer_words
            ]
            lcs_len = lcs_length(word_position_masks(item), len(item), window)
            result = (
                lcs_len / len(item),
                f" {answers[item_idx]} " in f" {' '.join(window)} ",
            )
            if lcs_len >= 8 and result[0] >= (0.5 if result[1] else 0.7):
                expected[text_idx, item_idx] = max(
                    result, expected.get((text_idx, item_idx), result)
                )
    leaks = build_lexical_only_index(items, answers).leaks(
        Passages(pa.array(map(" ".join, texts)))
    )
    assert expected and {pair: match[:2] for pair, match in leaks.items()} == expected


def test_long_quote_is_a_leak_regardless_of_lcs_share(spark):
    rng = random.Random(7)
    items = [
        [f"{word}{n}" for word in rng.sample(WORDS, length)]
        for n, length in enumerate([300, 59])
    ]
    quote_spans = [(0, 0, 100), (1, 0, 29), (0, 137, 13), (0, 287, 13), (0, 137, 12)]
    texts = [
        f"{sentence(rng, 20)} {' '.join(items[n][start : start + count])} {generate_prose(rng)}"
        for n, start, count in quote_spans
    ]
    texts += [" ".join(items[0][:12]), " ".join(items[0][12:24])]
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    assert_rows(
        find_leaks(documents(spark, enumerate(texts), 1), benchmark_df).drop("cosine"),
        [
            (0, 0, 100 / 300, False, 20),
            (1, 1, 29 / 59, False, 20),
            (2, 0, 13 / 300, False, 20),
            (3, 0, 13 / 300, True, 20),
        ],
    )


def test_partial_match_is_a_leak_only_when_answer_is_present(spark):
    rng = random.Random(3)
    question = rng.sample(WORDS[200:], 30)
    partial_match = " ".join(
        word if pos % 5 < 3 else "other" for pos, word in enumerate(question)
    )
    texts = [
        f"{partial_match}? It is forty-two metres.",
        f"{partial_match}? Nobody knows.",
        f"{generate_prose(rng)} Forty two metres.",
    ]
    benchmark_df = spark.createDataFrame(
        [("q1", " ".join(question), "Forty two metres")], ["item_id", "text", "answer"]
    )
    leaks_df = find_leaks(
        documents(
            spark,
            enumerate(texts + [f"other {generate_prose(rng)}" for _ in range(50)]),
        ),
        benchmark_df,
    )
    assert_rows(
        leaks_df.select("doc_id", "item_id", "lcs_share", "answer_found"),
        [(0, "q1", 0.6, True)],
    )


def test_handles_edge_case_documents_and_items(spark):
    item = sentence(random.Random(4), 25)
    items = [(None, item), (None, item), (2, None), (3, ""), (4, "x")]
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, f"See: {item}"),
        (2, f"{make_long_text()} {item}"),
        (3, "x"),
    ]
    clean_rows = [
        (1, "Another text."),
        *((n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 10) if text != "x"),
    ]
    docs_df = with_placeholder_columns(
        documents(spark, contaminated_rows + clean_rows), "items", "row", "contaminated"
    )
    flagged_df = flag_contaminated(
        docs_df, spark.createDataFrame(items, "item_id long, text string")
    )
    assert_rows(
        flagged_df,
        [(*row, "items", "row", True, 1, 1.0) for row in contaminated_rows]
        + [(*row, "items", "row", False, 0, 0.0) for row in clean_rows],
    )


def test_query_flags_sample_documents_that_quote_an_item(spark, data_dir):
    items = [row["text"].lower() for row in read_rows(data_dir, "benchmark")]
    rows = read_rows(data_dir, "documents")
    expected_ids = {
        row["doc_id"]
        for row in rows
        if any(item in row["text"].lower() for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 2
    )
