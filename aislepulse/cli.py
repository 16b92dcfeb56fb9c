"""Clickstream analytics for web shops: publish, stream, score, serve and maintain."""

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from aislepulse.functions.times import parse_instant
from aislepulse.jobs import ingestion, maintenance, nightly, storefront
from aislepulse.operators.relational import stack
from aislepulse.plans.registry import (
    discover_queries,
    get_parameter_parsers,
    parse_query_arguments,
)
from aislepulse.rules import EVENT_WEIGHTS, PUBLISHED_HOURS
from aislepulse.session import build_session
from aislepulse.sources.topic import EventTimeTopic, Topic, open_topic
from aislepulse.storage.cache import ScoreCache
from aislepulse.storage.table import FILE_FORMATS
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming import application, windows
from aislepulse.streaming.carts import CartConversions
from aislepulse.streaming.catalog import ProductCatalog
from aislepulse.streaming.expiring import ExpiringUserScores
from aislepulse.streaming.lake_totals import DailyProductTotals
from aislepulse.streaming.recovery import BootstrappedScores
from aislepulse.streaming.runner import DroppedEvents, Pace, await_streams

log = logging.getLogger(__name__)

STREAMING_VIEWS = {
    "daily-user-scores": windows.DailyUserScores,
    "daily-top-products": windows.DailyTopProducts,
    "category-trends": windows.CategoryTrends,
    "user-visits": windows.UserVisits,
    "cart-conversions": CartConversions,
    "expiring-user-scores": ExpiringUserScores,
    "product-catalog": ProductCatalog,
}
STOREFRONT_QUERIES = {
    "top-categories": storefront.favorite_categories,
    "shares": storefront.preference_chart,
    "categories": lambda warehouse, now, _: storefront.get_live_categories(
        warehouse, now
    ),
    "top-products": storefront.popular_products,
    "yesterday": storefront.yesterdays_products,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aislepulse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"aislepulse {args.command}"
    )
    return args.run(spark, args) or os.EX_OK


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the early hours of CSV exports as JSON messages."""
    ingestion.publish_exports(
        spark, args.source, _build_topic(spark, args), args.rejects, args.hours
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the refined table, the running scores and the day markers."""
    pace = _build_stream_config(args)
    score_pace = pace if args.drain else replace(pace, interval=args.score_every)
    application.run_application(
        _build_topic(spark, args), _build_warehouse(spark, args), pace, score_pace
    )


def stream_nights(spark: SparkSession, args: Namespace) -> None:
    """Keep the refined table, and run the nightly job for each day as it closes."""
    application.run_with_nights(
        _build_topic(spark, args),
        _build_warehouse(spark, args),
        _build_stream_config(args),
    )


def stream_from_lake(spark: SparkSession, args: Namespace) -> None:
    """Like stream, after its progress was lost: the scores start from the lake's totals."""
    topic = _build_topic(spark, args)
    warehouse = _build_warehouse(spark, args)
    pace = _build_stream_config(args)
    scores = BootstrappedScores(warehouse)
    scores.seed(warehouse.lake.read())
    scores.run(topic, pace, application.start_refined_events(topic, warehouse, pace))


def view(spark: SparkSession, args: Namespace) -> None:
    """Keep one further live view of the topic."""
    live = STREAMING_VIEWS[args.name](_build_warehouse(spark, args))
    running = live.start(_build_topic(spark, args), _build_stream_config(args))
    await_streams(
        [running], until_all_end=True, meanwhile=DroppedEvents(running).update
    )
    _write_or_show(live.read(), args)


def follow_lake(spark: SparkSession, args: Namespace) -> None:
    """Keep daily product totals as the refined table grows."""
    totals = DailyProductTotals(_build_warehouse(spark, args))
    totals.start(_build_stream_config(args)).awaitTermination()
    _write_or_show(totals.read(), args)


def run_night(spark: SparkSession, args: Namespace) -> int:
    """Run the nightly job for one date. Exits with 75 while the date is not closed."""
    warehouse = _build_warehouse(spark, args)
    run_date = date(args.year, args.month, args.day)
    if not (args.force or warehouse.markers.is_closed(run_date)):
        log.warning("%s is not closed yet", run_date)
        warehouse.run_dates.note_waiting([run_date])
        return os.EX_TEMPFAIL
    nightly.run_nightly(warehouse, run_date, args.now)
    return os.EX_OK


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly job for the closed dates of a range, and for those that had to wait."""
    nightly.catch_up(_build_warehouse(spark, args), args.first, args.last)


def serve(spark: SparkSession, args: Namespace) -> None:
    """Answer one of the shop front's questions."""
    _write_or_show(
        STOREFRONT_QUERIES[args.question](
            _build_warehouse(spark, args), args.now, args.key
        ),
        args,
    )


def publish_answers(spark: SparkSession, args: Namespace) -> None:
    """Store the finished answer for every user and category."""
    storefront.publish_serving_snapshot(_build_warehouse(spark, args), args.now)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Read one key's published answer."""
    _write_or_show(
        _build_warehouse(spark, args).answers.look_up(args.request, args.key), args
    )


def fill_cache(spark: SparkSession, args: Namespace) -> None:
    """Send all live scores to the cache, for instance after it was lost."""
    warehouse = _build_warehouse(spark, args)
    stores = warehouse.running_stores + warehouse.nightly_stores
    storefront.refresh_cache(warehouse, stores, args.now)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load whole days of CSV exports straight into the refined table."""
    lake = _build_warehouse(spark, args).lake
    ingestion.backfill_from_exports(args.source, lake, args.rejects, args.replace)


def merge_topic(spark: SparkSession, args: Namespace) -> None:
    """Add the topic's events that the refined table lacks, such as late ones."""
    lake = _build_warehouse(spark, args).lake
    inserted = ingestion.add_missing_events(_build_topic(spark, args).read(), lake)
    _write_or_show(
        inserted.groupBy(*lake.partition_by).agg(count("*").alias("inserted")), args
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of one day of the refined table."""
    log.info(
        "%s: %s", args.date, _build_warehouse(spark, args).lake.compact_day(args.date)
    )


def reweight(spark: SparkSession, args: Namespace) -> None:
    """Apply the event weights to the whole refined table."""
    weights = EVENT_WEIGHTS | {name: int(weight) for name, weight in args.weight}
    _write_or_show(
        maintenance.reweight_events(_build_warehouse(spark, args).lake, weights), args
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Remove repeated events from the refined table."""
    _write_or_show(
        maintenance.deduplicate_events(_build_warehouse(spark, args).lake), args
    )


def anonymise(spark: SparkSession, args: Namespace) -> None:
    """Remove the ids of long-inactive users from the refined table."""
    warehouse = _build_warehouse(spark, args)
    silent_since = args.now - timedelta(days=args.days)
    writes = stack(
        warehouse.user_score_log.read(), warehouse.user_history.revisions.read()
    )
    _write_or_show(
        maintenance.anonymise_inactive(warehouse.lake, writes, silent_since), args
    )


def replaced(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of replaced files, which no job reads any more and you may delete."""
    print(*_build_warehouse(spark, args).replaced_folders(), sep="\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of table extracts, or over a warehouse."""
    run = discover_queries()[args.name]
    _write_or_show(
        run(spark, args.data_dir, **parse_query_arguments(run, dict(args.set))), args
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="aislepulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    command = add(publish, _export_options, _topic_options)
    command.add_argument(
        "--hours", type=int, default=PUBLISHED_HOURS, help="hours kept per day"
    )

    command = add(
        stream, _topic_options, _warehouse_options, _cache_option, _pace_options
    )
    command.add_argument(
        "--score-every", type=_seconds, default="60", help="the same for scores"
    )

    add(stream_nights, _topic_options, _warehouse_options, _cache_option, _pace_options)
    add(
        stream_from_lake,
        _topic_options,
        _warehouse_options,
        _cache_option,
        _pace_options,
    )

    command = add(
        view, _topic_options, _warehouse_options, _pace_options, _output_option
    )
    command.add_argument("name", choices=STREAMING_VIEWS)

    add(follow_lake, _warehouse_options, _pace_options, _output_option)

    command = add(run_night, _warehouse_options, _cache_option, _now_option)
    command.add_argument(
        "--force", action="store_true", help="run even without a marker"
    )
    for part in ("year", "month", "day"):
        command.add_argument(part, type=int)

    command = add(catch_up, _warehouse_options, _cache_option)
    command.add_argument("first", type=date.fromisoformat)
    command.add_argument("last", type=date.fromisoformat)

    command = add(serve, _warehouse_options, _now_option, _output_option)
    command.add_argument("question", choices=STOREFRONT_QUERIES)
    command.add_argument("--key", help="one user or category instead of all")

    add(publish_answers, _warehouse_options, _now_option)
    command = add(answer, _warehouse_options, _output_option)
    command.add_argument("request", choices=("preference", "rank"))
    command.add_argument("key", help="a user or a category")

    command = add(fill_cache, _warehouse_options, _now_option)
    command.add_argument("cache", help="redis://<host>:<port>")

    command = add(backfill, _export_options, _warehouse_options)
    command.add_argument(
        "--replace",
        type=date.fromisoformat,
        nargs="+",
        default=(),
        help="days to load anew",
    )

    add(merge_topic, _topic_options, _warehouse_options, _output_option)
    add(compact, _warehouse_options).add_argument("date", type=date.fromisoformat)
    _add_key_value_option(
        add(reweight, _warehouse_options, _output_option), "--weight", "of one type"
    )
    add(repair, _warehouse_options, _output_option)
    command = add(anonymise, _warehouse_options, _now_option, _output_option)
    command.add_argument(
        "--days", type=int, required=True, help="of silence that make inactive"
    )
    add(replaced, _warehouse_options)
    add(query, _query_options, _output_option)
    return parser


def _warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="root folder of tables and stores"
    )
    command.add_argument(
        "--lake", help="the refined table, if it lies outside the warehouse"
    )
    command.add_argument("--lake-format", choices=FILE_FORMATS, default=FILE_FORMATS[0])


def _cache_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--cache", help="also send the scores to redis://<host>:<port>"
    )


def _topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="kafka://<servers>/<name>, or a folder"
    )
    _add_key_value_option(command, "--topic-option", "passed to the Kafka connector")
    command.add_argument(
        "--backdated", action="store_true", help="take event time for arrival"
    )


def _export_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="folder of gzip or plain CSV files"
    )
    command.add_argument(
        "--rejects", required=True, help="table for records without a valid time"
    )


def _pace_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--drain", action="store_true", help="process what is there, then end"
    )
    command.add_argument(
        "--intake", type=int, help="most messages or files per trigger"
    )
    command.add_argument(
        "--state-partitions", type=int, help="fixed at the first start"
    )
    command.add_argument(
        "--every", type=_seconds, default="30", help="seconds between triggers"
    )


def _now_option(command: ArgumentParser) -> None:
    now = datetime.now(UTC)
    command.add_argument(
        "--now", type=parse_instant, default=now, help="ISO time to act as of"
    )


def _output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the result as Parquet rather than show its start"
    )


def _query_options(command: ArgumentParser) -> None:
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument("data_dir")
    _add_key_value_option(command, "--set", "one of the query's parameters")
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}({', '.join(get_parameter_parsers(run))})\n    {run.__doc__}"
        for name, run in discover_queries().items()
    )


def _add_key_value_option(command: ArgumentParser, flag: str, meaning: str) -> None:
    command.add_argument(
        flag,
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    cache = ScoreCache.from_url(args.cache) if vars(args).get("cache") else None
    return Warehouse(spark, args.warehouse, cache, args.lake, args.lake_format)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    topic = open_topic(spark, args.topic, dict(args.topic_option))
    return EventTimeTopic(topic) if args.backdated else topic


def _build_stream_config(args: Namespace) -> Pace:
    return Pace(None if args.drain else args.every, args.intake, args.state_partitions)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))
