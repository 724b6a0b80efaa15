"""Flatten response pages into rows. Each operator replaces `body` and preserves the page's other columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from sitetally.functions.dates import period_start
from sitetally.functions.json import (
    STRING_ARRAY_TYPE,
    cast_elements,
    parse_typed_json_array,
    build_record_schema,
    to_double,
    to_whole,
)
from sitetally.operators.rank_specs import TIME_COLUMN, RankColumn

SEARCH_METRICS = ("clicks", "impressions", "ctr", "position")


def flatten_search_pages(
    pages: DataFrame, keep_empty: bool = False, keys: Sequence[str] = ("pagepath",)
) -> DataFrame:
    """Explode the `rows` array into `row_index`, the key columns named by `keys`, and SEARCH_METRICS.

    Missing values are null. With `keep_empty`, an empty page produces one row with a null `row_index`.
    """
    explode = posexplode_outer if keep_empty else posexplode
    rows = parse_typed_json_array(
        col("body"),
        "rows",
        build_record_schema(scalars=SEARCH_METRICS, arrays=["keys"]),
    )
    row = col("row")
    return (
        pages.select("*", explode(rows).alias("row_index", "row"))
        .select(
            "*",
            *(get(row["keys"], index).alias(name) for index, name in enumerate(keys)),
            to_whole(row["clicks"]).alias("clicks"),
            to_whole(row["impressions"]).alias("impressions"),
            to_double(row["ctr"]).alias("ctr"),
            to_double(row["position"]).alias("position"),
        )
        .drop("body", "row")
    )


def clean_search_rows(
    pages: DataFrame, keys: Sequence[str] = ("pagepath",)
) -> DataFrame:
    """Flatten search pages for publishing, dropping exact duplicates and rows with a null key."""
    return (
        flatten_search_pages(pages, keys=keys)
        .drop("row_index")
        .distinct()
        .dropna(subset=list(keys))
    )


def flatten_traffic_pages(pages: DataFrame) -> DataFrame:
    """Explode the `rows` array and split each row's cells into `dimension_values` and `metric_values`.

    `pages` must include the report's `dimension_count` and `metric_count`. Missing cells and non-numeric
    metrics become null; extra cells are ignored.
    """
    dimension_count = col("dimension_count")
    metric_count = col("metric_count")
    padded_cells = concat(
        coalesce("row", array()),
        array_repeat(lit(None).cast("string"), dimension_count + metric_count),
    )
    return (
        pages.select(
            "*",
            F.explode(
                parse_typed_json_array(col("body"), "rows", STRING_ARRAY_TYPE)
            ).alias("row"),
        )
        .withColumn("row", padded_cells)
        .select(
            "*",
            F.slice("row", 1, dimension_count).alias("dimension_values"),
            transform(
                F.slice("row", dimension_count + 1, metric_count), to_double
            ).alias("metric_values"),
        )
        .drop("body", "row", "dimension_count", "metric_count")
    )


def flatten_rank_pages(
    pages: DataFrame, columns: Mapping[str, RankColumn]
) -> DataFrame:
    """Explode the `values` array into the raw `element`, its `time` as a date, and one typed column per field.

    `pages` must include the registry entry's `grain` and `spec_fields`. Fields not listed in the entry's spec are
    null even if present in the response. A time that is not a valid period for the grain is also null.
    """
    # Spec field names may contain any character or differ only in case, so access them by index.
    fields = list(dict.fromkeys([TIME_COLUMN, *columns]))
    indices_by_type = defaultdict(list)
    typed_exprs = []
    for index, field in enumerate(fields[1:], 1):
        name, data_type = columns[field]
        typed_exprs.append(
            f"as_{data_type}[{len(indices_by_type[data_type])}] AS `{name}`"
        )
        indices_by_type[data_type].append(index)

    def get_raw_value(index: Column) -> Column:
        return when(get("is_listed", index), get("sent", index))

    # Casting all fields of a type as one array keeps the generated code small enough for the JVM to compile.
    typed_arrays = {
        f"as_{data_type}": cast_elements(
            transform(lit(indices), get_raw_value), data_type
        )
        for data_type, indices in indices_by_type.items()
    }
    return (
        pages.withColumn(
            "is_listed",
            transform(lit(fields), lambda field: array_contains("spec_fields", field)),
        )
        .withColumn(
            "element",
            F.explode(
                parse_typed_json_array(
                    col("body"), "values", build_record_schema(fields)
                )
            ),
        )
        .withColumn("sent", array("element.*"))
        .withColumns({**typed_arrays, "period": to_whole(get("sent", 0))})
        .withColumn(TIME_COLUMN, period_start(col("period"), col("grain")))
        .selectExpr(
            *pages.drop("body", "spec_fields").columns,
            "element",
            TIME_COLUMN,
            *typed_exprs,
        )
    )
