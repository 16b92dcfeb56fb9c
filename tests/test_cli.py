"""End-to-end CLI tests, from CSV ingestion to the serving layer."""

import os
from datetime import date
from itertools import count

import pytest

from aislepulse.cli import main
from aislepulse.plans.registry import discover_queries
from aislepulse.schemas import DATE_PARTS
from tests.support import event, create_events_df, collect_sorted_rows

# Synthetic test data.
EXPORT_CSV = """\
event_time,event_type,product_id,category_code,user_id
2024-03-01 01:00:00 UTC,view,1,toys.cars,ann
2024-03-01 01:00:00 UTC,view,1,toys.cars,ann
2024-03-01 02:00:00 UTC,purchase,2,,ann
2024-03-01 20:00:00 UTC,cart,3,toys,bo
2024-03-03 00:10:00 UTC,cart,1,toys,ann
,view,1,toys,ann
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing `{dir}` with `tmp_path`."""
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "day.csv").write_text(EXPORT_CSV)
    return lambda command: main([arg.format(dir=tmp_path) for arg in command.split()])


@pytest.fixture
def result(spark, tmp_path, run):
    """Return a function that runs a CLI command and collects its output rows."""
    counter = count()

    def run_and_collect(command):
        output_name = f"result{next(counter)}"
        assert run(f"{command} --output {{dir}}/{output_name}") == os.EX_OK
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / output_name)))

    return run_and_collect


WAREHOUSE_ARGS = "--warehouse {dir}/shop"
FILE_ARGS = "--source {dir}/exports --rejects {dir}/rejects"
TOPIC_ARGS = "--topic {dir}/topic"
DRAIN_ARGS = "--drain --state-partitions 2"


def test_end_to_end_from_csv_to_serving(spark, tmp_path, run, result):
    assert run(f"publish {FILE_ARGS} {TOPIC_ARGS}") == os.EX_OK
    assert run(f"run-night 2024 03 02 {WAREHOUSE_ARGS}") == os.EX_TEMPFAIL
    assert run(f"stream {TOPIC_ARGS} {WAREHOUSE_ARGS} {DRAIN_ARGS}") == os.EX_OK
    assert run(f"run-night 2024 03 02 {WAREHOUSE_ARGS}") == os.EX_OK

    top_categories = [("ann", 1, "accessories", 20), ("ann", 2, "toys", 6)]
    assert result(f"serve top-categories --key ann {WAREHOUSE_ARGS}") == top_categories
    assert result(f"serve top-products --key toys {WAREHOUSE_ARGS}") == [
        ("toys", 1, "1", 5)
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted_rows(rejects_df.select("line_no", "reason")) == [
        (7, "no_time")
    ]
    ranks = result("query daily_product_ranks {dir}/shop --set run_date=2024-03-04")
    assert ranks == [("toys", "1", 3, 1)]

    run(f"publish-answers {WAREHOUSE_ARGS}")
    assert result(f"answer preference ann {WAREHOUSE_ARGS}")[0][2:4] == (
        ["accessories", "toys"],
        [20, 6],
    )
    assert result(f"answer rank ann {WAREHOUSE_ARGS}") == []
    run(f"publish-answers --now 2999-01-01 {WAREHOUSE_ARGS}")
    assert result(f"answer preference ann {WAREHOUSE_ARGS}") == []


def test_streaming_view_aggregates_newly_published_exports(run, result):
    run(f"publish {FILE_ARGS} {TOPIC_ARGS}")
    scores = result(
        f"view daily-user-scores {TOPIC_ARGS} {WAREHOUSE_ARGS} {DRAIN_ARGS}"
    )
    assert [row[3] for row in scores] == [10, 2, 3]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_nightly_job_supports_externally_written_lake(
    spark, tmp_path, run, result, capsys, file_format
):
    lake_path = str(tmp_path / "lake")
    events = [event("2024-03-01"), event("2024-03-02")]
    for _ in range(2):
        create_events_df(spark, events).write.save(
            lake_path, file_format, "append", list(DATE_PARTS)
        )
    common_args = f"{WAREHOUSE_ARGS} --lake {lake_path} --lake-format {file_format}"

    assert run(f"run-night 2024 03 02 --force {common_args}") == os.EX_OK
    assert result(f"serve yesterday {common_args}") == [("toys", 1, "p", 2)]
    lake_df = spark.read.load(lake_path, file_format)
    assert (lake_df.count(), len(lake_df.inputFiles())) == (4, 3)
    run(f"replaced {common_args}")
    assert capsys.readouterr().out.startswith(f"{lake_path}/_replaced/")


def test_maintenance_commands_on_backfilled_lake(run, result):
    run(f"backfill {FILE_ARGS} {WAREHOUSE_ARGS}")
    run(f"publish {FILE_ARGS} {TOPIC_ARGS}")
    assert (
        result(f"merge-topic {TOPIC_ARGS} {WAREHOUSE_ARGS}")
        == result(f"repair {WAREHOUSE_ARGS}")
        == []
    )
    run(f"compact 2024-03-01 {WAREHOUSE_ARGS}")
    assert result(f"follow-lake {WAREHOUSE_ARGS} {DRAIN_ARGS}")[-1] == (
        date(2024, 3, 3),
        "toys",
        "1",
        1,
        0,
        3,
    )
    assert result(f"reweight --weight cart=4 {WAREHOUSE_ARGS}")[-1] == (
        date(2024, 3, 3),
        "cart",
        1,
        1,
        3,
        4,
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}(" in help_text and query.__doc__
        for name, query in discover_queries().items()
    )


def test_rejects_unknown_query_parameter(run):
    with pytest.raises(ValueError, match="run_date"):
        run("query user_pref_decay {dir} --set day=2024-03-01")
