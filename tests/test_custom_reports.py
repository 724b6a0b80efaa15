import pytest
from pyspark.sql import functions as F

from sitetally.plans.custom_reports import ReportSpec, compute_report, publish_reports
from tests.building import RUN_DATE, check, day, search, write_inputs
from tests.comparing import assert_rows


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        ({"name": "../up"}, "its name"),
        ({"dataset": "weather"}, "its dataset"),
        ({"grain": "hour"}, "its grain"),
        ({"measures": []}, "at least one measure"),
        ({"dimensions": ["Clicks"]}, "must differ"),
        ({"segment": [["device", "eq", "mobile"]]}, "only traffic"),
    ],
)
def test_invalid_spec_raises_descriptive_error(change, problem):
    with pytest.raises(ValueError, match=problem):
        ReportSpec.from_config(
            {"name": "clicks", "dataset": "search", "measures": ["clicks"], **change}
        )


def test_supports_custom_dimensions_and_measures_and_excludes_incomplete_periods(
    spark, tmp_path
):
    observations = [
        check("2021-01-05", rank=1),
        check("2021-01-20", rank=8),
        check("2021-01-20", rank=5, keyword="bags"),
        check("2021-02-01", rank=2),
    ]
    expressions = {"initial": "left(keyword, 1)", "best": F.min("rank")}
    spec = ReportSpec(
        "initials",
        "keyword",
        ["keyword_count", "best"],
        ["initial"],
        "month",
        expressions=expressions,
    )
    report_df = compute_report(
        write_inputs(spark, tmp_path, rank_observations=observations), spec, RUN_DATE
    )
    assert_rows(report_df, [(1, day("2021-01-01"), "b", 2, 5)])


def test_republishing_includes_late_rows_without_double_counting(
    spark, tmp_path, output
):
    spec = ReportSpec("daily", "search", ["clicks"])
    log_rows = [search("2021-01-01"), search("2021-01-02")]
    publish_reports(
        write_inputs(spark, tmp_path / "1", search_log=log_rows),
        output,
        RUN_DATE,
        [spec],
    )
    updated_inputs = write_inputs(
        spark,
        tmp_path / "2",
        search_log=[*log_rows, *log_rows, search("2021-01-02", clicks=4)],
    )
    table = publish_reports(updated_inputs, output, RUN_DATE, [spec])["daily"]
    assert_rows(table.read(), [(1, day("2021-01-01"), 1), (1, day("2021-01-02"), 5)])


def test_writes_nothing_if_any_report_has_unknown_measure(spark, tmp_path):
    specs = [
        ReportSpec("good", "search", ["clicks"]),
        ReportSpec("bad", "search", ["revenue"]),
    ]
    with pytest.raises(ValueError, match="unknown measures"):
        publish_reports(
            write_inputs(spark, tmp_path), str(tmp_path / "output"), RUN_DATE, specs
        )
    assert not (tmp_path / "output").exists()
