"""Benchmark decontamination: find documents that contain a benchmark item, verbatim or paraphrased.

Every corpus passage is compared with the benchmark's passages in a latent semantic space, and every short passage
with the short items. Where cosine similarity is high, the surrounding window is verified against the whole item by
longest common subsequence (LCS). A looser match must also contain the item's answer.

Cosine retrieval misses a few leaks. An exact index of each item's rarest words sends those to the same verification,
so results do not depend on the latent space or on the other items. A long verbatim quote from an item also counts as
a leak, as does a very short item quoted in full. Both are found by hash lookup.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from sitetally.llm.documents import (
    KEY,
    join_narrow_table,
    nest_rows,
    doc_id,
    document_key,
    unnest_rows,
    sanitized_text,
)
from sitetally.llm.latent_space import (
    BLOCK_WORDS,
    LatentSpace,
    Passages,
    document_frequencies,
    fit_latent_space,
    with_term_blocks,
)
from sitetally.llm.tasks import (
    BatchColumns,
    map_batches,
    once_per_worker,
    slices,
    with_text_columns,
)
from sitetally.llm.texts import extract_search_terms
from sitetally.llm.word_search import QuoteIndex, RareWordIndex, WordOverlapCounter
from sitetally.operators.joins import union_by_name
from sitetally.scratch import materialize

# If an item has no explicit answer, this many trailing words are used as its answer.
CLOSING_WORDS = 5
# Items with fewer words would be diluted in a full passage, so they are compared with short passages.
SHORT_ITEM_WORDS = 24
_COSINES_AT_ONCE = 1 << 18
# Target text size per fitting task. Each task returns a full matrix, no matter how little input it reads.
_FIT_TASK_BYTES = 64 << 20

# The fraction of an item's words matched in order, and whether its answer was found.
MatchResult = tuple[float, bool]
_CLEAN: MatchResult = 0.0, False


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying leak candidates.

    A candidate has a passage with at least `min_cosine` similarity to an item passage in a `rank`-dimensional space,
    or enough of the item's rarest words. It is a leak if a single window (1.5 times the item length, plus 64 words,
    plus the answer length) contains `copied_share` of the item's words in order, or `reworded_share` of them and the
    answer. Both cases require at least `min_words` matched words. A text is also a leak if it contains `quoted_words`
    consecutive words of an item, regardless of the item's length, or a full verbatim copy of an item shorter than
    `min_words`. If `word_indexes` is false, only candidates retrieved by cosine similarity are verified.

    The space is fitted on the benchmark and all documents, using the benchmark's terms and the `corpus_terms` most
    frequent corpus terms. Each `block_bytes` block of the benchmark gets its own space and index, which need about
    30 times that much memory per worker. Each pass over the corpus searches `blocks_per_pass` blocks, so set it
    according to the available executor memory.
    """

    rank: int = 128
    min_cosine: float = 0.5
    copied_share: float = 0.7
    reworded_share: float = 0.5
    min_words: int = 8
    corpus_terms: int = 2_000
    block_bytes: int = 1_000_000
    quoted_words: int = 13
    word_indexes: bool = True
    blocks_per_pass: int = 12


def word_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of its positions."""
    masks: dict[int, int] = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def lcs_length(masks: dict[int, int], length: int, other_words: Iterable[int]) -> int:
    """Return the LCS length of `other_words` and `length` words encoded by `word_position_masks` (Hyyrö, 2004)."""
    row = full_mask = (1 << length) - 1
    for mask in filter(None, map(masks.get, other_words)):
        matched = row & mask
        row = ((row + matched) | (row - matched)) & full_mask
    return length - row.bit_count()


def _word_hash_lists(texts: pa.Array) -> list[list[int]]:
    words = extract_search_terms(texts)
    hashes = words.hashes().tolist()
    return [hashes[start:end] for start, end in pairwise(words.bounds.tolist())]


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _find_best_window(
    words: np.ndarray,
    first: int,
    last: int,
    width: int,
    score_fn: Callable[[np.ndarray], MatchResult],
    baseline: MatchResult,
) -> tuple[float, bool, int] | None:
    """Return the score and start of the best window starting in `[first, last]`, or None if none exceeds `baseline`.

    Uses branch and bound: no window scores higher than a span containing it, so only the best span is bisected.
    """
    spans, halves = [], [(first, last)]
    while True:
        for first, last in halves:
            if (score := score_fn(words[first : last + width])) > baseline:
                insort(spans, (score, first, last))
        if not spans:
            return None
        score, first, last = spans.pop()
        if first == last:
            return *score, first
        middle = (first + last) // 2
        halves = [(first, middle), (middle + 1, last)]


class BenchmarkIndex:
    """Search index for one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        space: LatentSpace,
        idf: np.ndarray,
        search: LeakSearchConfig,
    ) -> None:
        self.item_ids, texts, answers = (
            items[name].combine_chunks() for name in ("item_id", "text", "answer")
        )
        self._space, self._search = space, search
        passages = Passages(texts)
        lengths = np.diff(passages.word_bounds)
        embeddings = next(space.embed(passages))
        is_short = lengths[embeddings.text] < SHORT_ITEM_WORDS
        self._wanted = embeddings.only(~is_short), embeddings.only(is_short)
        self._words = _word_hash_lists(texts)
        self._masks = [word_position_masks(words) for words in self._words]
        self._answers = [
            answer or words[-CLOSING_WORDS:]
            for answer, words in zip(_word_hash_lists(answers), self._words)
        ]
        self._slacks = 2 * BLOCK_WORDS + lengths // 4
        answer_lengths = np.array(
            [len(answer) for answer in self._answers], dtype=np.int64
        )
        self._widths = lengths + 2 * self._slacks + answer_lengths
        self._fewest_words = np.maximum(
            search.min_words, search.reworded_share * lengths
        )
        self._item_words, self._answer_words = WordOverlapCounter(
            self._words
        ), WordOverlapCounter(self._answers)
        # Looking up a long answer finds an item's loose matches more cheaply than looking up its more frequent words.
        self._long_answers = QuoteIndex(self._answers, CLOSING_WORDS)
        min_shares = np.where(
            answer_lengths >= CLOSING_WORDS, search.copied_share, search.reworded_share
        )
        required_words = np.ceil(min_shares * lengths - 1e-6).astype(np.int64)
        self._rare_words = RareWordIndex(
            self._words,
            np.maximum(required_words, max(search.min_words, 1)),
            self._widths,
            idf,
        )
        self._quotes = [
            QuoteIndex(self._words, max(search.quoted_words, search.min_words))
        ]
        for length in np.unique(
            lengths[(lengths > 0) & (lengths < search.min_words)]
        ).tolist():
            self._quotes.append(
                QuoteIndex(
                    [words if len(words) == length else [] for words in self._words],
                    length,
                )
            )

    def _close_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of similar passage pairs as (text, item, estimated start word of the item, cosine)."""
        for queries, targets in zip(self._space.embed(passages), self._wanted):
            unit_vectors = targets.vectors.T / targets.lengths
            batch_size = _COSINES_AT_ONCE // (len(targets.text) + 1) + 1
            for start in range(0, len(queries.text), batch_size):
                products = queries.vectors[start : start + batch_size] @ unit_vectors
                norms = queries.lengths[start:][:batch_size]
                thresholds = self._search.min_cosine * norms
                matched_rows = np.flatnonzero(
                    products.max(axis=1, initial=-np.inf) >= thresholds
                )
                matched_pairs = np.flatnonzero(
                    products[matched_rows] >= thresholds[matched_rows, None]
                )
                passage, item_passage = np.divmod(
                    matched_pairs, max(len(targets.text), 1)
                )
                passage = matched_rows[passage]
                first_word = (
                    queries.first_word[start + passage]
                    - targets.first_word[item_passage]
                )
                cosine = products[passage, item_passage] / norms[passage]
                yield queries.text[start + passage], targets.text[
                    item_passage
                ], first_word, cosine

    def _may_leak(
        self,
        passages: Passages,
        text: np.ndarray,
        item: np.ndarray,
        first_word: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates whose window has enough word overlap, ignoring order, to be a leak.

        Nearly all pairs are false positives, and counting words rejects them far more cheaply than computing an LCS.
        """
        text_start = passages.half_bounds[text] // 2
        text_end = passages.half_bounds[text + 1] // 2
        start = first_word - self._slacks[item]
        first_block = text_start + np.maximum(start, 0) // BLOCK_WORDS
        n_blocks = (
            np.minimum(
                text_start + (start + self._widths[item] - 1) // BLOCK_WORDS + 1,
                text_end,
            )
            - first_block
        )
        max_overlap = self._item_words.at_most(
            item, passages.terms, first_block, n_blocks
        )
        is_candidate = max_overlap >= self._fewest_words[item]
        needs_answer = np.flatnonzero(
            is_candidate
            & (max_overlap / self._item_words.lengths[item] < self._search.copied_share)
        )
        answer_overlap = self._answer_words.at_most(
            item[needs_answer],
            passages.terms,
            first_block[needs_answer],
            n_blocks[needs_answer],
        )
        is_candidate[needs_answer] = (
            answer_overlap == self._answer_words.lengths[item[needs_answer]]
        )
        return is_candidate

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text, item, estimated start word, cosine) for each similar pair that passes the overlap filter."""
        for *location, cosine in self._close_pairs(passages):
            is_candidate = self._may_leak(passages, *location)
            yield from zip(
                *(column[is_candidate].tolist() for column in (*location, cosine))
            )

    def _windows(self, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
        """Yield ranges covering every window that could be a leak, as (text, item, first start, last start)."""
        yield from self._rare_words.windows(passages.words, passages.word_bounds)
        for text, item, first, last in self._long_answers.quotes(
            passages.words, passages.word_bounds
        ):
            yield text, item, max(first - int(self._widths[item]), 0), last

    def _verdict(self, item: int, words: np.ndarray) -> MatchResult:
        search = self._search
        length = len(self._words[item])
        window = words.tolist()
        n_matched = lcs_length(self._masks[item], length, window)
        if n_matched < self._fewest_words[item]:
            return _CLEAN
        lcs_share = n_matched / length
        answer_found = _contains_phrase(window, self._answers[item])
        return (
            (lcs_share, answer_found)
            if lcs_share >= search.copied_share or answer_found
            else _CLEAN
        )

    def _overlap(self, item: int, words: np.ndarray) -> MatchResult:
        length = len(self._words[item])
        window = words.tolist()
        return lcs_length(self._masks[item], length, window) / length, _contains_phrase(
            window, self._answers[item]
        )

    def leaks(
        self, passages: Passages
    ) -> dict[tuple[int, int], tuple[float, bool, int, float | None]]:
        """Map each leaked (text, item) pair to its best match: (LCS share, answer found, start word, cosine)."""
        words = np.split(passages.words, passages.word_bounds[1:-1])
        best_matches = {}
        seen: set[tuple[int, int, int]] = set()
        for text, item, first_word, cosine in self.candidates(passages):
            if (text, item, first_word) in seen or best_matches.get((text, item), [0])[
                0
            ] == 1:
                continue
            seen.add((text, item, first_word))
            start = first_word - self._slacks[item]
            score = self._verdict(
                item, words[text][max(start, 0) : start + self._widths[item]]
            )
            if score > _CLEAN:
                match = *score, max(first_word, 0), cosine
                best_matches[text, item] = max(
                    match, best_matches.get((text, item), match)
                )
        if not self._search.word_indexes:
            return best_matches
        for text, item, first, last in self._windows(passages):
            current_best = best_matches.get((text, item), (*_CLEAN, 0, None))
            score_fn = partial(self._verdict, item)
            if match := _find_best_window(
                words[text], first, last, self._widths[item], score_fn, current_best[:2]
            ):
                best_matches[text, item] = *match, current_best[3]
        quotes = (
            index.quotes(passages.words, passages.word_bounds) for index in self._quotes
        )
        for text, item, first, last in chain.from_iterable(quotes):
            if (text, item) not in best_matches:
                first = max(first - len(self._words[item]), 0)
                score_fn = partial(self._overlap, item)
                best_matches[text, item] = (
                    *_find_best_window(
                        words[text], first, last, self._widths[item], score_fn, _CLEAN
                    ),
                    None,
                )
        return best_matches


def build_benchmark_indexes(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> Iterator[BenchmarkIndex]:
    """Yield one index per benchmark block. Always yields at least one."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        "item_id", sanitized_text(), answer.cast("string").alias("answer")
    ).distinct()
    items = materialize(
        items.withColumn("bytes", octet_length(concat_ws(" ", *items.columns))),
        "benchmark",
    )
    n_blocks = (items.agg(F.sum("bytes")).first()[0] or 0) // search.block_bytes + 1

    texts = documents.select(sanitized_text()).withColumn("bytes", octet_length("text"))
    corpus = materialize(
        with_term_blocks(texts), "terms", **{"parquet.block.size": 16 << 20}
    )
    corpus_bytes = corpus.agg(F.sum("bytes")).first()[0] or 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    corpus = corpus.select("terms").coalesce(
        max(corpus_bytes // _FIT_TASK_BYTES, parallelism)
    )
    frequencies, total = document_frequencies(corpus)
    idf = np.log((total + 2) / (frequencies + 1))
    top_terms = np.argsort(-frequencies, kind="stable")[: search.corpus_terms]

    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        item_table = block_items.toArrow().sort_by("text")
        item_terms = Passages(item_table["text"].combine_chunks()).terms
        vocabulary = np.union1d(top_terms, item_terms[item_terms < len(idf)])
        # Cap the total corpus weight at that of the benchmark, or the space would only capture common words.
        corpus_weight = lit(
            min(item_table["bytes"].to_numpy().sum() / corpus_bytes, 1.0)
        )
        # Materialize first, or each fitting task would need two Python workers at once and the executor would keep both.
        weighted_items = materialize(
            with_term_blocks(block_items.select("text", lit(1.0).alias("weight"))),
            "item-terms",
        )
        training_data = weighted_items.unionByName(
            corpus.withColumn("weight", corpus_weight)
        )
        yield BenchmarkIndex(
            item_table,
            fit_latent_space(training_data, vocabulary, idf, search.rank),
            idf,
            search,
        )


def _leaks_of(
    documents: DataFrame, indexes: Sequence[BenchmarkIndex], item_id_type: str
) -> DataFrame:
    shared_indexes = once_per_worker(documents.sparkSession, indexes)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in slices(batches, "text"):
            passages = Passages(batch["text"])
            for index in shared_indexes.value:
                leaks = index.leaks(passages)
                text, item = np.array(list(leaks), dtype=np.int64).reshape(-1, 2).T
                match_columns = (
                    [match[field] for match in leaks.values()] for field in range(4)
                )
                yield *batch.drop_columns("text").take(
                    text
                ).columns, index.item_ids.take(item), *match_columns

    schema = (
        f"doc_order long, doc_variant long, doc_id long, item_id {item_id_type},"
        " lcs_share double, answer_found boolean, first_word long, cosine double"
    )
    leaks = materialize(
        map_batches(
            documents.select(*document_key(), doc_id(), sanitized_text()),
            search_batches,
            schema,
        ),
        "leaks",
    )
    shared_indexes.unpersist()
    return leaks


def _find_keyed_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    item_id_type = benchmark.select("item_id").dtypes[0][1]
    indexes = build_benchmark_indexes(documents, benchmark, search)
    pass_results = []
    while index_batch := list(islice(indexes, search.blocks_per_pass)):
        pass_results.append(_leaks_of(documents, index_batch, item_id_type))
    return union_by_name(pass_results)


def item_coverage(
    benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add each item's `n_words` and `searched` mode: `loosely`, `word_for_word`, or `not_at_all` if it has no words.

    Check this before searching: an item of one or two common words matches many documents, and all count as leaks.
    """
    with_counts = with_text_columns(
        benchmark,
        lambda texts: [np.diff(extract_search_terms(texts).bounds)],
        "n_words long",
    )
    search_mode = when(col("n_words") == 0, "not_at_all").when(
        col("n_words") < search.min_words, "word_for_word"
    )
    return with_counts.withColumn("searched", search_mode.otherwise("loosely"))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row for each pair of a `documents` row and a benchmark item that it contains or quotes at length.

    `benchmark` has `item_id`, `text` and optionally `answer`. The result has `doc_id`, `item_id`, `lcs_share` (the
    fraction of the item's words matched in order), `answer_found`, `first_word` (the approximate start of the leak)
    and `cosine` (null if only a word index found the leak). Matching ignores case and punctuation. Null and empty
    texts on either side match nothing, duplicate items count once, ids may be null, and other columns are ignored.
    Text is tokenized by `extract_search_terms`, so scripts without spaces are supported. An empty table yields no
    rows. Each task needs about fifty times the size of the longest text in memory.
    """
    return _find_keyed_leaks(documents, benchmark, search).drop(*KEY)


def _aggregate_leaks_by_document(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    grouped_leaks = _find_keyed_leaks(documents, benchmark, search).groupBy(*KEY)
    item_count = count_distinct(struct("item_id"))
    max_share = F.max("lcs_share")
    return materialize(
        grouped_leaks.agg(item_count.alias("items"), max_share.alias("share")),
        "leaking-documents",
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add `contaminated`, `n_leaked_items` and the highest `lcs_share` to every row, based on `find_leaks`.

    Input columns with these names are replaced. An empty benchmark flags nothing.
    """
    return unnest_rows(
        join_narrow_table(
            nest_rows(documents),
            _aggregate_leaks_by_document(documents, benchmark, search),
            KEY,
            "left",
        ),
        contaminated=col("items").isNotNull(),
        n_leaked_items=coalesce("items", lit(0)),
        lcs_share=coalesce("share", lit(0.0)),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a leak, preserving the input columns."""
    return join_narrow_table(
        nest_rows(documents),
        _aggregate_leaks_by_document(documents, benchmark, search),
        KEY,
        "left_anti",
    ).select("row.*")
