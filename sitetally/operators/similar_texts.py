"""Exact similarity joins on short texts.

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, *A Primitive Operator for Similarity Joins in Data
Cleaning*, 2006): similar texts share many n-grams, so they must share some of their rarest ones. Joining only on
those keeps common words such as "hotel" from causing a near cross join and spreads a large group over many join
keys. The filter has no false negatives, and every candidate pair is verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sitetally.functions.similarity import ratio
from sitetally.functions.text import ngrams
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import join_lookup, union_by_name, tiled_join
from sitetally.operators.rows import repartition_by_keys
from sitetally.scratch import materialize

# Tuning thresholds that affect the plan but not the result: the number of texts at which a bigram bucket is hot, and
# the number of trigrams or characters at which a text has too many n-gram pairs to enumerate.
CROWDED_FROM = 300
LONG_FROM = 100
LONG_FROM_CHARACTERS = 48

_PAIR = ("left_text_id", "right_text_id")
# The 64-bit columns that make up the sketch of a trigram set.
_SKETCH = ("sketch_0", "sketch_1", "sketch_2")


def _assign_text_ids(texts: DataFrame) -> DataFrame:
    """Materialize the texts with a `text_id`, so that n-gram rows need not carry the full text through shuffles."""
    return materialize(
        texts.withColumn("text_id", monotonically_increasing_id()), "texts"
    )


def _rank_ngrams_by_rarity(grams: DataFrame) -> DataFrame:
    """Add `place`, each n-gram's rank within its text, starting at 1 for the rarest."""
    frequencies = grams.groupBy("gram").agg(count("*").alias("frequency"))
    rarity_window = Window.partitionBy("text_id").orderBy(
        "frequency", "gram", "position"
    )
    return (
        join_lookup(grams, frequencies, ["gram"])
        .withColumn("place", row_number().over(rarity_window))
        .drop("frequency")
    )


def _prefix_columns(
    rows: DataFrame, prefix: str, keys: tuple[str, ...] = ()
) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in rows.columns if name not in keys}
    )


def _character_bitmask(text: Column) -> Column:
    """Return a 64-bit mask of a text's characters, mapping each repeat of a character to a new bit."""
    characters = sort_array(ngrams(text, 1))
    initial_state = struct(
        lit(0).cast("bigint").alias("mask"), lit("").alias("last"), lit(0).alias("bit")
    )

    def add_character(state: Column, character: Column) -> Column:
        bit = (
            when(character == state["last"], state["bit"] + 27).otherwise(
                F.ascii(character)
            )
            % 64
        )
        mask = state["mask"].bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit)
        )
        return struct(mask.alias("mask"), character.alias("last"), bit.alias("bit"))

    return aggregate(characters, initial_state, add_character)["mask"]


@dataclass(frozen=True)
class _RatioSearch:
    """The steps of a similarity self-join that finds text pairs, within groups, whose `ratio` is above a threshold.

    `texts` must come from `_assign_text_ids`. A matching pair needs a common subsequence of `share` times its total
    length. Every character outside that subsequence breaks at most one of its bigrams, so the pair shares at least
    3 * common - total + 1 bigrams, each at a similar position in both texts.
    """

    texts: DataFrame
    group: str
    text: str
    above: int

    @property
    def share(self) -> Fraction:
        return Fraction(2 * self.above + 1, 400)

    @property
    def bucket(self) -> tuple[str, str]:
        return self.group, "gram"

    def rarest_bigrams(self) -> DataFrame:
        """Return each text's prefix: enough of its rarest bigrams to guarantee sharing two with every matching text."""
        padded = concat(lit(" "), self.text, lit(" "))
        grams = (
            repartition_by_keys(self.texts, "text_id")
            .withColumns(
                {
                    "length": F.length(self.text),
                    "mask": _character_bitmask(col(self.text)),
                }
            )
            .select(
                self.group,
                "text_id",
                "length",
                "mask",
                posexplode(ngrams(padded, 2)).alias("position", "gram"),
            )
        )
        prefix_fraction = 1 - (3 * self.share - 1) / (1 - self.share)
        return _rank_ngrams_by_rarity(grams).filter(
            (col("place") - 2) * prefix_fraction.denominator
            <= col("length") * prefix_fraction.numerator
        )

    def bigram_pairs(self, bigrams: DataFrame) -> DataFrame:
        """Concatenate pairs of `rarest_bigrams`, in text order, into a more selective `gram` join key.

        A pair takes the `position` of its rarer bigram and the `place` of the other minus one. A long text has too many
        pairs, so two long texts are still joined on single bigrams.
        """
        length = col("length")
        grams = col("grams")
        bigram = col("one")
        min_length_ratio = self.share / (1 - self.share)
        can_match_short_text = (
            length * min_length_ratio.numerator
            < LONG_FROM_CHARACTERS * min_length_ratio.denominator
        )
        more_frequent_bigrams = F.slice(
            grams,
            col("index") + 2,
            when(can_match_short_text, F.size(grams)).otherwise(0),
        )

        def pair_with(other: Column) -> Column:
            in_order = when(
                bigram.position < other.position, concat(bigram.gram, other.gram)
            )
            gram = in_order.otherwise(concat(other.gram, bigram.gram))
            return bigram.withField("place", other.place - 1).withField("gram", gram)

        single_bigram = when(length >= LONG_FROM_CHARACTERS, array(bigram)).otherwise(
            array()
        )
        text_columns = [self.group, "text_id", "length", "mask"]
        return (
            repartition_by_keys(bigrams, "text_id")
            .groupBy(*text_columns)
            .agg(
                sort_array(collect_list(struct("place", "position", "gram"))).alias(
                    "grams"
                )
            )
            .select("*", posexplode(grams).alias("index", "one"))
            .select(
                *text_columns,
                inline(
                    concat(single_bigram, transform(more_frequent_bigrams, pair_with))
                ),
            )
        )

    def could_match(self) -> Column:
        """Return whether two texts in the same bucket pass the cheap character, position and prefix filters."""
        total_length = col("left_length") + col("right_length")
        min_common_length = ceil(
            total_length * self.share.numerator / self.share.denominator
        )
        min_shared_bigrams = 3 * min_common_length - total_length + 1

        def passes_filters(side: str, other_side: str) -> Column:
            max_unmatched = col(f"{side}_length") - min_common_length
            return (
                (
                    bit_count(
                        col(f"{side}_mask").bitwiseAND(
                            bitwise_not(f"{other_side}_mask")
                        )
                    )
                    <= max_unmatched
                )
                & (
                    col(f"{side}_position") - col(f"{other_side}_position")
                    <= max_unmatched
                )
                & (
                    col(f"{side}_place") + min_shared_bigrams
                    <= col(f"{side}_length") + 2
                )
            )

        return passes_filters("left", "right") & passes_filters("right", "left")

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs whose exact score is above the threshold, with the columns of both texts."""
        score = ratio(col(f"left_{self.text}"), col(f"right_{self.text}"))
        return _with_texts(candidates, self.texts).filter(score > self.above)

    def pairs_in_small_buckets(self, bigrams: DataFrame) -> DataFrame:
        """Find all matching pairs with a self-join, for groups that have no hot bucket."""
        left, right = (
            _prefix_columns(
                repartition_by_keys(bigrams, *self.bucket), side, self.bucket
            )
            for side in ("left", "right")
        )
        joined = left.join(right.hint("merge"), list(self.bucket))
        return self.verified(
            joined.filter(
                (col("left_text_id") < col("right_text_id")) & self.could_match()
            )
        )

    def anchors(self, bigrams: DataFrame, hot_bucket_threshold: int) -> DataFrame:
        """Pick one arbitrary row from each hot bucket as its anchor."""
        row_hash = xxhash64(*bigrams.columns)
        anchor_columns = [
            min_by(name, row_hash).alias(name)
            for name in bigrams.drop(*self.bucket).columns
        ]
        buckets = bigrams.groupBy(*self.bucket).agg(
            *anchor_columns, count("*").alias("size")
        )
        return buckets.filter(col("size") >= hot_bucket_threshold)

    def pairs_with_anchors(self, bigrams: DataFrame, anchors: DataFrame) -> DataFrame:
        """Find the matches between each hot bucket's anchor and the other texts in that bucket."""
        joined = join_lookup(
            _prefix_columns(bigrams, "left", self.bucket),
            _prefix_columns(anchors, "right", self.bucket),
            self.bucket,
        )
        candidates = joined.filter(
            (col("left_text_id") != col("right_text_id")) & self.could_match()
        )
        return self.verified(
            candidates.select(least(*_PAIR), greatest(*_PAIR)).toDF(*_PAIR)
        )

    def pairs_across_families(self, bigrams: DataFrame, edges: DataFrame) -> DataFrame:
        """Find matches across the connected components of `edges`. A bucket's largest component is never self-joined."""
        members = find_connected_components(
            edges.select(f"left_{self.group}", *_PAIR).toDF("area", "left", "right")
        )
        members = join_lookup(
            members, members.groupBy("component").count(), ["component"]
        )
        component_key = struct(
            coalesce("count", lit(1)).alias("size"),
            coalesce("component", "text_id").alias("id"),
        )
        labelled = bigrams.join(
            members.withColumnRenamed("node", "text_id"), "text_id", "left"
        )
        labelled = materialize(
            labelled.select(*bigrams.columns, component_key.alias("family")), "families"
        )
        largest_components = labelled.groupBy(*self.bucket).agg(
            F.max("family").alias("largest")
        )
        smaller_components = (
            join_lookup(labelled, largest_components, self.bucket)
            .filter(col("family") < col("largest"))
            .drop("largest")
        )
        left = _prefix_columns(smaller_components, "left", self.bucket)
        right = _prefix_columns(labelled, "right", self.bucket)
        joined = tiled_join(left, right, self.bucket)
        return self.verified(
            joined.filter(
                self.could_match() & (col("left_family") < col("right_family"))
            )
        )


def _find_spanning_edges(search: _RatioSearch, hot_bucket_threshold: int) -> DataFrame:
    """Find a subset of the similar pairs that yields the same connected components as the full set.

    A large cluster of near-duplicates has quadratically many pairs. So when at least `hot_bucket_threshold` texts share
    a bigram, each is first compared with a single anchor. Only texts still in different components are then joined,
    on bigram pairs.
    """
    bigrams = materialize(search.rarest_bigrams(), "bigrams")
    anchors = materialize(search.anchors(bigrams, hot_bucket_threshold), "anchors")
    if anchors.isEmpty():
        return search.pairs_in_small_buckets(bigrams)
    unskewed_bigrams, skewed_bigrams = (
        bigrams.join(anchors, search.group, how) for how in ("left_anti", "left_semi")
    )
    anchor_edges = materialize(
        search.pairs_with_anchors(skewed_bigrams, anchors), "links"
    )
    cross_component_edges = search.pairs_across_families(
        search.bigram_pairs(skewed_bigrams), anchor_edges
    )
    return union_by_name(
        [
            search.pairs_in_small_buckets(unskewed_bigrams),
            anchor_edges,
            cross_component_edges,
        ]
    )


def cluster_within_groups(
    df: DataFrame,
    group: str,
    text: str,
    node: str,
    threshold: int,
    hot_bucket_threshold: int = CROWDED_FROM,
) -> DataFrame:
    """Cluster nodes by text similarity, returning each linked `node` with its connected `component`.

    Two nodes are linked if they have texts in the same group whose `ratio` is above `threshold` (67 to 99). A node may
    have many texts. Identical texts are linked through their first node and compared only once, so the cost stays
    linear in the number of duplicates. `hot_bucket_threshold` affects only performance.
    """
    if not 67 <= threshold < 100:
        raise ValueError(
            "the threshold must be from 67 to 99; below that, similar texts need not share a bigram"
        )
    df = df.filter(col(group).isNotNull() & (col(text) != ""))
    texts = df.groupBy(group, text).agg(F.min(node).alias("first_node"))
    exact_match_edges = join_lookup(df, texts, [group, text]).select(
        group, node, "first_node"
    )
    similar_pairs = _find_spanning_edges(
        _RatioSearch(_assign_text_ids(texts), group, text, threshold),
        hot_bucket_threshold,
    )
    edges = exact_match_edges.union(
        similar_pairs.select(f"left_{group}", "left_first_node", "right_first_node")
    )
    return find_connected_components(
        edges.toDF("area", "left", "right").filter(col("left") != col("right"))
    )


def _trigram_sketch(gram: Column) -> list[Column]:
    """Return the aggregate expressions for an XOR sketch in which each of a text's trigrams flips one bit.

    Shared trigrams cancel out, so the Hamming distance between two sketches is a lower bound on the size of the
    symmetric difference of their trigram sets.
    """
    bit = pmod(F.hash(gram), lit(64 * len(_SKETCH)))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    return [
        bit_xor(when(shiftright(bit, 6) == word_index, bit_mask).otherwise(0)).alias(
            name
        )
        for word_index, name in enumerate(_SKETCH)
    ]


def _build_signatures(
    texts: DataFrame, min_similarity: Fraction, long_text_threshold: int
) -> DataFrame:
    """Build signature hashes such that any two similar texts share at least one, each with its text's `_trigram_sketch`.

    A signature hashes two of a text's rarest trigrams, which is far more selective than one. A long text has too many
    such pairs, so two long texts are joined on single trigrams, as are texts that have only one trigram.
    """
    size, grams = col("size"), col("grams")
    min_overlap = ceil(size * min_similarity.numerator / min_similarity.denominator)
    single_gram = when(
        (size == 1) | (size >= long_text_threshold), array("gram")
    ).otherwise(array())
    following_grams = when(
        min_overlap < long_text_threshold,
        F.slice(grams, col("index") + 2, F.size(grams)),
    ).otherwise(array())
    text_columns = ["text_id", "is_left", "size"]
    exploded = texts.withColumn("size", F.size(grams)).select(
        *text_columns, posexplode(grams).alias("position", "gram")
    )
    prefix_gram = when(col("place") <= size - min_overlap + 2, col("gram"))
    return (
        _rank_ngrams_by_rarity(exploded)
        .groupBy(*text_columns)
        .agg(
            sort_array(collect_list(prefix_gram)).alias("grams"),
            *_trigram_sketch(col("gram")),
        )
        .select("*", posexplode(grams).alias("index", "gram"))
        .select(
            *text_columns,
            *_SKETCH,
            "gram",
            explode(concat(single_gram, following_grams)).alias("other_gram"),
        )
        .select(
            *text_columns, *_SKETCH, xxhash64("gram", "other_gram").alias("signature")
        )
    )


def _is_candidate_pair(min_similarity: Fraction) -> Column:
    """Return whether two texts could reach `min_similarity`, given their sizes and sketches.

    The number of pairs that share a signature by chance is quadratic in the number of texts. This predicate prunes
    them within the join, before they are shuffled.
    """
    min_size = least("left_size", "right_size")
    max_size = greatest("left_size", "right_size")
    hamming_distance = sum(
        bit_count(col(f"left_{name}").bitwiseXOR(col(f"right_{name}")))
        for name in _SKETCH
    )
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity)
    return (
        min_size * min_similarity.denominator >= max_size * min_similarity.numerator
    ) & (
        hamming_distance * max_diff_ratio.denominator
        <= (min_size + max_size) * max_diff_ratio.numerator
    )


def trigram_similarity_join(
    left: DataFrame,
    right: DataFrame,
    min_similarity: Fraction,
    long_text_threshold: int = LONG_FROM,
) -> DataFrame:
    """Join two single-column DataFrames of texts where the trigram Jaccard similarity is at least `min_similarity`.

    Returns `left_text`, `right_text` and `similarity`, once for each distinct pair. `long_text_threshold` affects only
    performance.
    """
    combined = (
        left.select("*", lit(True))
        .union(right.select("*", lit(False)))
        .toDF("text", "is_left")
    )
    texts = _assign_text_ids(
        combined.distinct().withColumn("grams", array_distinct(ngrams(col("text"), 3)))
    )
    signatures = materialize(
        _build_signatures(texts, min_similarity, long_text_threshold), "signatures"
    )
    candidates = tiled_join(
        _prefix_columns(signatures.filter("is_left"), "left", ("signature",)),
        _prefix_columns(signatures.filter("NOT is_left"), "right", ("signature",)),
        ["signature"],
    ).filter(_is_candidate_pair(min_similarity))
    intersection_size = F.size(array_intersect("left_grams", "right_grams"))
    union_size = F.size("left_grams") + F.size("right_grams") - intersection_size
    return (
        _with_texts(candidates, texts)
        .filter(
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )
        .select(
            "left_text",
            "right_text",
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    pairs = repartition_by_keys(candidates.select(*_PAIR), *_PAIR).distinct()
    return pairs.join(_prefix_columns(texts, "left"), "left_text_id").join(
        _prefix_columns(texts, "right"), "right_text_id"
    )
