"""Builders for small test corpora. All words and texts here and in the tests are synthetic."""

import random
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ba de ki lo mu ne or pa ru se ti vo".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "x",
    "123 ... 456",
    "é́ 世界 🏕  İK\x00\x1c",
    "a" * 5_000,
    "\n\nline\r\nline\r\n",
]


def words(rng, count):
    return rng.choices(WORDS, cum_weights=_WEIGHTS, k=count)


def sentence(rng, num_words=None):
    return " ".join(words(rng, num_words or rng.randint(8, 14))).capitalize() + "."


def generate_prose(rng, num_lines=4):
    return "\n".join(f"{sentence(rng)} {sentence(rng)}" for _ in range(num_lines))


def apply_random_edits(rng, tokens, num_edits):
    """Return a copy of `tokens` with random substitutions, deletions and insertions."""
    tokens = list(tokens)
    for _ in range(num_edits):
        index = rng.randint(0, len(tokens))
        tokens[index : index + rng.randint(0, 1)] = rng.choices(
            WORDS, k=rng.randint(0, 1)
        )
    return tokens


def make_long_text():
    """Generate a text longer than the chunks that tasks process at a time."""
    return generate_prose(random.Random(0), 12_000)


def to_arrow_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def documents(spark, rows, partitions=2):
    """Create a DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(to_arrow_table(rows)).repartition(partitions)


def write_tables(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def with_placeholder_columns(df, *column_names):
    """Add placeholder columns, each containing its own name as a string literal."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))
