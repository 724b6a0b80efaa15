"""User-defined reports, configured by dataset, dimensions, measures, filters, segment and time grain."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    struct,
    to_json,
    trunc,
    try_divide,
)

from sitetally.functions.conditions import Condition, all_conditions_met
from sitetally.functions.dates import utc_date
from sitetally.functions.measures import alias_columns
from sitetally.naming import sanitize_folder_name
from sitetally.operators import ranks
from sitetally.operators.rows import deduplicate_by_id
from sitetally.operators.sessions import enrich_hits_with_session
from sitetally.operators.traffic import HIT_FIELDS, SESSION_FIELDS, traffic_metrics
from sitetally.parallel import run_concurrently
from sitetally.sources.inputs import Inputs
from sitetally.sources.tables import Table

GRAINS = ("day", "week", "month", "quarter", "year")
PERIOD_COLUMN = "period_start"


@dataclass(frozen=True)
class ReportSpec:
    """Definition of a report with one row per client, closed period and combination of dimensions.

    Dimensions refer to dataset columns and measures to the dataset's built-in measures, unless `expressions`
    defines the name as Spark SQL or as a Column. Segments apply only to the traffic dataset.
    """

    name: str
    dataset: str
    measures: Sequence[str]
    dimensions: Sequence[str] = ()
    grain: str = "day"
    filters: Sequence[Condition] = ()
    segment: Sequence[Condition] = ()
    expressions: Mapping[str, str | Column] = field(default_factory=dict)

    def __post_init__(self) -> None:
        column_names = [
            name.lower()
            for name in ("client_id", PERIOD_COLUMN, *self.dimensions, *self.measures)
        ]
        checks = {
            "its name may only have letters, digits and underscores": sanitize_folder_name(
                self.name
            )
            != self.name,
            f"its dataset must be one of {', '.join(_DATASET_BUILDERS)}": self.dataset
            not in _DATASET_BUILDERS,
            f"its grain must be one of {', '.join(GRAINS)}": self.grain not in GRAINS,
            "it needs at least one measure": not self.measures,
            "its column names must differ": len(set(column_names)) < len(column_names),
            "only traffic has sessions to segment": bool(self.segment)
            and self.dataset != "traffic",
        }
        errors = [message for message, failed in checks.items() if failed]
        if errors:
            raise ValueError(f"report {self.name!r}: {'; '.join(errors)}")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> ReportSpec:
        """Build a spec from its JSON config, where each condition is a `[field, operator, value]` list."""
        conditions = {
            key: [Condition(*parts) for parts in config.get(key, [])]
            for key in ("filters", "segment")
        }
        return cls(**{**config, **conditions})


def parse_report_specs(text: str) -> list[ReportSpec]:
    """Parse a JSON array of report specs."""
    return [ReportSpec.from_config(config) for config in json.loads(text)]


class _Dataset(NamedTuple):
    # Deduplicated rows to aggregate, including PERIOD_COLUMN.
    rows: DataFrame
    measures: Mapping[str, Column]


def _truncate_to_grain(date_col: Column, grain: str) -> Column:
    return date_col if grain == "day" else trunc(date_col, grain)


def _build_traffic_dataset(inputs: Inputs, spec: ReportSpec) -> _Dataset:
    hit_conditions = [
        condition for condition in spec.segment if condition.field in HIT_FIELDS
    ]
    session_conditions = [
        condition for condition in spec.segment if condition.field not in HIT_FIELDS
    ]
    hits = enrich_hits_with_session(
        inputs["web_hits"],
        HIT_FIELDS,
        SESSION_FIELDS,
        {"in_segment": all_conditions_met(hit_conditions)},
    )
    hits = hits.filter(col("in_segment") & all_conditions_met(session_conditions))
    return _Dataset(
        hits.withColumn(PERIOD_COLUMN, _truncate_to_grain(col("date"), spec.grain)),
        traffic_metrics(),
    )


def _search(inputs: Inputs, spec: ReportSpec) -> _Dataset:
    columns = ("query", "page", "device", "clicks", "impressions", "position")
    rows = deduplicate_by_id(
        inputs["search_log"],
        "log_id",
        "client_id",
        utc_date("ts").alias("date"),
        *columns,
    )
    measures = {
        "clicks": F.sum("clicks"),
        "impressions": F.sum("impressions"),
        "ctr": try_divide(F.sum("clicks"), F.sum("impressions")),
        "position": try_divide(
            F.sum(col("position") * col("impressions")), F.sum("impressions")
        ),
        "query_count": count_distinct("query"),
    }
    return _Dataset(
        rows.withColumn(PERIOD_COLUMN, _truncate_to_grain(col("date"), spec.grain)),
        measures,
    )


def _build_keyword_dataset(inputs: Inputs, spec: ReportSpec) -> _Dataset:
    value_columns = (
        "domain_raw_name",
        "device",
        "search_engine",
        *ranks.CHECK_RESULT_COLUMNS,
    )
    period = _truncate_to_grain(utc_date("ts"), spec.grain).alias(PERIOD_COLUMN)
    checks = ranks.get_latest_checks(
        inputs["rank_observations"], period, values=value_columns
    )
    return _Dataset(checks, ranks.group_measures())


def _build_keyword_group_dataset(inputs: Inputs, spec: ReportSpec) -> _Dataset:
    checks, measures = _build_keyword_dataset(inputs, spec)
    return _Dataset(
        ranks.join_keyword_groups(checks, inputs["keyword_groups"]), measures
    )


_DATASET_BUILDERS: dict[str, Callable[[Inputs, ReportSpec], _Dataset]] = {
    "traffic": _build_traffic_dataset,
    "search": _search,
    "keyword": _build_keyword_dataset,
    "keywordgroup": _build_keyword_group_dataset,
}


def compute_report(inputs: Inputs, spec: ReportSpec, run_date: date) -> DataFrame:
    """Compute a report over the periods that ended before the run date."""
    rows, builtin_measures = _DATASET_BUILDERS[spec.dataset](inputs, spec)
    custom_exprs = {
        name: expr(value) if isinstance(value, str) else value
        for name, value in spec.expressions.items()
    }
    unknown_measures = [
        name
        for name in spec.measures
        if name not in custom_exprs and name not in builtin_measures
    ]
    if unknown_measures:
        raise ValueError(
            f"report {spec.name!r}: unknown measures {unknown_measures}; the dataset offers {', '.join(builtin_measures)}"
        )
    dimensions = [
        custom_exprs[name].alias(name) if name in custom_exprs else col(name)
        for name in spec.dimensions
    ]
    return (
        rows.filter(
            all_conditions_met(spec.filters)
            & (col(PERIOD_COLUMN) < _truncate_to_grain(lit(run_date), spec.grain))
        )
        .groupBy("client_id", PERIOD_COLUMN, *dimensions)
        .agg(*alias_columns({**builtin_measures, **custom_exprs}, spec.measures))
    )


def publish_reports(
    inputs: Inputs, output: str, run_date: date, specs: Sequence[ReportSpec]
) -> dict[str, Table]:
    """Publish each report to `custom_reports/<name>/`, overwriting the client-periods that were computed.

    All specs are validated against their datasets before anything is written.
    """
    reports = {spec.name: compute_report(inputs, spec, run_date) for spec in specs}
    if len(reports) < len(specs):
        raise ValueError("two reports have the same name")

    def publish(name: str) -> Table:
        table = Table(
            inputs.spark,
            f"{output}/custom_reports/{name}",
            reports[name].schema,
            PERIOD_COLUMN,
        )
        table.refresh(reports[name], ["client_id", PERIOD_COLUMN])
        return table

    return dict(
        zip(
            reports,
            run_concurrently(
                inputs.spark, (partial(publish, name) for name in reports)
            ),
        )
    )


def unpivot_report(report: DataFrame, spec: ReportSpec) -> DataFrame:
    """Unpivot a report with numeric measures to the long format shared by all reports: one row per measure value."""
    dimensions_json = to_json(struct(*spec.dimensions), {"ignoreNullFields": "false"})
    id_columns = {
        "report": lit(spec.name),
        "client_id": col("client_id"),
        "grain": lit(spec.grain),
        PERIOD_COLUMN: col(PERIOD_COLUMN),
        "dimensions": dimensions_json,
    }
    wide_df = report.select(
        *alias_columns(id_columns),
        *(col(name).cast("double") for name in spec.measures),
    )
    return wide_df.unpivot(list(id_columns), list(spec.measures), "measure", "value")
