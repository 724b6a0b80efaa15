"""Parse rank report JSON specs and derive their table columns."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count_distinct,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sitetally.functions.json import is_json_object, parse_json_object, to_whole
from sitetally.functions.text import map_values
from sitetally.naming import make_unique_column_names
from sitetally.operators.joins import join_lookup

KEYWORD, KEYWORD_GROUP = DATASETS = ("keyword", "keywordgroup")
TIME_COLUMN = "time"

RANK_ENTRY_KEYS = ("client_id", "account_id", "sql_table_name")

# Leading lineage columns of every loaded rank table, mapped from internal name to stored name.
LINEAGE_COLUMNS = {
    "client_id": "clientID",
    "input_type": "input_type",
    "time_stamp": "timeStamp",
    "account_id": "account_id",
}
# Spec fields that are stored under a different column name.
RENAMED_FIELDS = {
    "domain:raw_name": "domain_raw_name",
    "search_engine:id[0]": "search_engine_device_id",
    "search_engine[0]": "search_engine_device",
}
# Data types of the dimensions and measures that the rank service supports for each dataset.
DIMENSION_TYPES = {
    dataset: {
        "domain": "string",
        "domain:raw_name": "string",
        dataset: "string",
        "search_engine": "string",
        "search_engine:id[0]": "int",
        "search_engine[0]": "string",
        TIME_COLUMN: "date",
    }
    for dataset in DATASETS
}
MEASURE_TYPES = {
    KEYWORD: {"blended_rank": "int", "rank": "int", "search_volume": "bigint"},
    KEYWORD_GROUP: {
        "avg_blended_rank": "double",
        "avg_rank": "double",
        "blended_pos_band_2": "bigint",
        "blended_pos_band_4": "bigint",
        "blended_rank_p1": "bigint",
        "blended_rank_p2": "bigint",
        "blended_rank_p3": "bigint",
        "blended_rank_p4_p10": "bigint",
        "est_blended_visits": "double",
        "est_visits": "double",
        "keyword_count": "bigint",
        "rank_p1": "bigint",
        "rank_p2": "bigint",
        "rank_p3": "bigint",
        "universal_all_p1_space": "bigint",
        "universal_carousel_p1_space": "bigint",
        "universal_images_p1_space": "bigint",
        "universal_local_3pack_p1_opportunity": "bigint",
        "universal_local_3pack_p1_space": "bigint",
        "universal_quick_answers_p1_space": "bigint",
        "universal_videos_p1_space": "bigint",
    },
}


class RankColumn(NamedTuple):
    name: str
    data_type: str


def get_standard_columns(*datasets: str) -> dict[str, RankColumn]:
    """Map each standard field of the given datasets to its column, with dimensions before measures."""
    return {
        field: RankColumn(RENAMED_FIELDS.get(field, field), data_type)
        for types_by_dataset in (DIMENSION_TYPES, MEASURE_TYPES)
        for dataset in datasets
        for field, data_type in types_by_dataset[dataset].items()
    }


def map_fields_to_columns(
    dimensions: Iterable[str], measures: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, RankColumn]:
    """Map the given spec fields and `time` to table columns.

    Non-standard fields are included, with dimensions typed as string and measures as double. Their column
    names are sanitized and do not collide with `reserved_names`.
    """
    standard_columns = get_standard_columns(*DATASETS)
    field_types = dict.fromkeys(measures, "double") | dict.fromkeys(
        [*dimensions, TIME_COLUMN], "string"
    )
    custom_fields = sorted(field_types.keys() - standard_columns.keys())
    used_names = [
        *reserved_names,
        *LINEAGE_COLUMNS,
        *LINEAGE_COLUMNS.values(),
        *(column.name for column in standard_columns.values()),
    ]
    custom_names = dict(
        zip(custom_fields, make_unique_column_names(custom_fields, used_names))
    )
    return {
        field: standard_columns.get(field)
        or RankColumn(custom_names[field], field_types[field])
        for field in sorted(field_types)
    }


def _sort_distinct_names(names: Column) -> Column:
    return coalesce(sort_array(array_distinct(array_compact(names))), array())


def encode_engine_pair(device_code: Column, engine_code: Column) -> Column:
    """Pack a device code and an engine code into one bigint, as stored in `engine_pairs`."""
    return shiftleft(device_code.cast("bigint"), 32) + engine_code


def _parse_filter(parts: Column) -> Column:
    """Parse one spec filter into a (`domain`, `engine_pairs`) struct. Both are null for an unsupported filter."""
    field_name = get(parts, 0)
    num_parts = size(parts)
    engine_pairs = transform(
        F.filter(
            from_json(get(parts, 1), "array<array<string>>"),
            lambda codes: size(codes) == 2,
        ),
        lambda codes: encode_engine_pair(
            to_whole(get(codes, 0), "int"), to_whole(get(codes, 1), "int")
        ),
    )
    return struct(
        when(
            (field_name == "domain") & (num_parts == 3) & (get(parts, 1) == "eq"),
            get(parts, 2),
        ).alias("domain"),
        when((field_name == "search_engine") & (num_parts == 2), engine_pairs).alias(
            "engine_pairs"
        ),
    )


def parse_specs(entries: DataFrame) -> DataFrame:
    """Replace `spec_json` with its parsed fields.

    Adds `has_spec` (true for a well-formed JSON object), `dataset`, the sorted arrays `dimensions` and `measures`,
    `spec_grain`, and `filter_json` for `parse_filters`.
    """
    spec_json = col("spec_json")
    spec = col("spec")
    parsed_spec = parse_json_object(
        spec_json,
        scalars=["dataset", "dimensionOptions", "filter"],
        arrays=["dimension", "measures"],
    )
    spec_columns = {
        "has_spec": spec.isNotNull(),
        "dataset": spec["dataset"],
        "dimensions": _sort_distinct_names(spec["dimension"]),
        "measures": _sort_distinct_names(spec["measures"]),
        "spec_grain": parse_json_object(spec["dimensionOptions"], [TIME_COLUMN])[
            TIME_COLUMN
        ],
        "filter_json": spec["filter"],
    }
    return (
        entries.withColumn("spec", when(is_json_object(spec_json), parsed_spec))
        .withColumns(spec_columns)
        .drop("spec", "spec_json")
    )


def spec_fields() -> Column:
    """Return the union of a parsed spec's dimensions and measures."""
    return array_union("dimensions", "measures")


def parse_filters(specs: DataFrame) -> DataFrame:
    """Replace `filter_json` with columns that combine a spec's filters using AND.

    Adds `domains` (an observation's domain must equal every element), `engine_pairs` (the allowed device and
    engine pairs; null allows any) and `filters_known`, which is false if any filter is unsupported.
    """
    raw_filters = from_json(coalesce("filter_json", lit("[]")), "array<array<string>>")
    filters = col("filters")
    pair_lists = array_compact(filters["engine_pairs"])
    all_supported = forall(
        filters,
        lambda condition: condition["domain"].isNotNull()
        | condition["engine_pairs"].isNotNull(),
    )
    filter_columns = {
        "domains": array_distinct(array_compact(filters["domain"])),
        "engine_pairs": aggregate(pair_lists, get(pair_lists, 0), array_intersect),
        "filters_known": coalesce(all_supported, lit(False)),
    }
    parsed_df = specs.withColumn("filters", transform(raw_filters, _parse_filter))
    return parsed_df.withColumns(filter_columns).drop("filters", "filter_json")


def matches_filters() -> Column:
    """Check whether an observation matches the filters of its joined registry entry."""
    engine_pair = encode_engine_pair(col("device_code"), col("engine_code"))
    return (size(array_remove("domains", col("domain"))) == 0) & (
        col("engine_pairs").isNull() | array_contains("engine_pairs", engine_pair)
    )


def column_name(field: Column) -> Column:
    """Return the stored column name for a spec field."""
    return coalesce(map_values(field, RENAMED_FIELDS), field)


def list_spec_columns(registry: DataFrame) -> DataFrame:
    """Return one row per table column for each entry with a valid spec: lineage, dimensions, then measures."""

    def build_column_metadata(role: str, field: Column, name: Column) -> Column:
        return struct(
            lit(role).alias("role"),
            field.alias("spec_field"),
            name.alias("column_name"),
        )

    table_columns = concat(
        array(
            *(
                build_column_metadata("lineage", lit(None).cast("string"), lit(name))
                for name in LINEAGE_COLUMNS.values()
            )
        ),
        transform(
            "dimensions",
            lambda field: build_column_metadata("dimension", field, column_name(field)),
        ),
        transform(
            "measures",
            lambda field: build_column_metadata("measure", field, column_name(field)),
        ),
    )
    return (
        parse_specs(registry.select(*RANK_ENTRY_KEYS, "spec_json").distinct())
        .select(
            *RANK_ENTRY_KEYS,
            posexplode(when(col("has_spec"), table_columns)).alias("index", "column"),
        )
        .select(*RANK_ENTRY_KEYS, (col("index") + 1).alias("ordinal"), "column.*")
    )


def flag_shared_columns(columns_df: DataFrame) -> DataFrame:
    """Add `in_all_specs` to the `list_spec_columns` output: true if every entry for the table has the column."""
    column_keys = ["sql_table_name", "column_name"]
    usage_counts = columns_df.groupBy(*column_keys).agg(
        count_distinct("client_id", "account_id").alias("users")
    )
    # Every entry has the lineage columns, so the maximum usage count equals the table's entry count.
    entry_counts = usage_counts.groupBy("sql_table_name").agg(
        F.max("users").alias("entries")
    )
    flags_df = usage_counts.join(entry_counts, "sql_table_name").select(
        *column_keys, (col("users") == col("entries")).alias("in_all_specs")
    )
    return join_lookup(columns_df, flags_df, column_keys).select(
        *columns_df.columns, "in_all_specs"
    )
