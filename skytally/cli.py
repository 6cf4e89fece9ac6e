"""Command-line interface for the jobs. Each command's options come from its function signature."""

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.layout import TEMPERATURE
from skytally.plans import (
    acquisition,
    analysis,
    daily,
    daily_loop,
    exports,
    images,
    recovery,
    store,
    sync,
    yearly_maps,
)
from skytally.queries.catalog import all_queries
from skytally.session import build_session
from skytally.sources.blobs import list_files
from skytally.sources.listings import is_successful_page, listed_files
from skytally.sources.result_text import read_numbered_lines
from skytally.sources.servers import Server, fetch_listing_pages
from skytally.sources.web import WebServer
from skytally.storage import files
from skytally.streaming.archives import (
    analyze_and_move,
    analyze_arrivals,
    ingest_and_move,
)

_PATH_OPTIONS = {
    "source": "the folder to read",
    "output": "the folder to write to",
    "handover": "where each run's archive waits for its analysis",
    "retired": "where consumed archives are moved",
    "quarantined": "where unreadable archives are moved",
    "loose": "the folder of CSV files that were set aside",
}
_OPTIONS = {
    **{
        name: {"required": True, "help": help_text}
        for name, help_text in _PATH_OPTIONS.items()
    },
    "index": {
        "nargs": "+",
        "required": True,
        "help": "index page addresses; {year} is filled in",
    },
    "year": {"type": int, "required": True},
    "years": {"type": int, "nargs": "+", "help": "by default, all year folders"},
    "fields": {
        "nargs": "+",
        "default": [TEMPERATURE],
        "help": "pieces of hourly field names",
    },
    "sample_size": {"type": int, "default": 10, "help": "draws per folder"},
    "seed": {"type": int, "default": 0},
    "connections": {
        "nargs": "+",
        "default": [],
        "metavar": "[HOST=]N",
        "help": "the most connections to any one host (16), or to a named one",
    },
    "retry_failed": {
        "action": "store_true",
        "help": "ask again for files that failed earlier",
    },
    "strict": {"action": "store_true", "help": "fail on a DATE that is not a time"},
    "first_day": {"type": dt.date.fromisoformat},
    "last_day": {"type": dt.date.fromisoformat, "help": "by default, yesterday (UTC)"},
    "poll": {
        "type": float,
        "nargs": "?",
        "const": 5.0,
        "help": "keep polling (every 5 seconds)",
    },
    "zooms": {"type": int, "nargs": "+", "default": [0, 1, 2, 3]},
    "mercator": {
        "action": "store_true",
        "help": "Web Mercator tiles, which omit the poles",
    },
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
}


def acquire(spark, index, year, output, sample_size, seed, connections) -> None:
    """Download a random sample of each index page's station files into a ZIP archive."""
    server = _build_web_server(connections)
    pages = _fetch_index_pages(spark, server, index, [year])
    acquisition.acquire_archives(pages, server, output, year, sample_size, seed)


def mirror(spark, index, year, output, connections) -> None:
    """Download all listed station files that are missing from a mirror folder."""
    server = _build_web_server(connections)
    urls = listed_files(_fetch_index_pages(spark, server, index, [year])).selectExpr(
        "file_url AS url"
    )
    acquisition.mirror_files(urls, server, output).groupBy(
        "outcome", "status"
    ).count().show()


def sync_files(spark, index, year, output, connections) -> None:
    """Fetch new and changed station files, drop unlisted ones, and update their monthly means."""
    server = _build_web_server(connections)
    file_states = sync.sync_files(
        _fetch_index_pages(spark, server, index, [year]), server, output
    )
    file_states.groupBy("state").count().show()


def fetch_to_map(
    spark, index, year, handover, output, sample_size, seed, fields, connections
) -> None:
    """Download a new sample of each index page's files, map it and move the processed archive."""
    server = _build_web_server(connections)
    pages = _fetch_index_pages(spark, server, index, [year])
    # Include the fetch time in the id so that each fetch of a page counts as a separate run.
    pages = pages.withColumn("page_id", F.xxhash64("page_id", "fetched_at"))
    daily_loop.fetch_to_map(
        pages, server, handover, output, year, sample_size, seed, fields
    )


def map_years(spark, index, years, output, connections, retry_failed) -> None:
    """Download all listed station files and build one temperature map per year."""
    if not years:
        raise SystemExit("map-years needs --years")
    server = _build_web_server(connections)
    pages = _fetch_index_pages(spark, server, index, years)
    missing_years = set(years) - {
        row.year for row in pages.filter(is_successful_page()).select("year").collect()
    }
    if missing_years:
        raise SystemExit(
            f"no index page answered for {sorted(missing_years)}; the maps are unchanged"
        )
    yearly_maps.map_listed_files(
        pages, server, output, years, retry_failed=retry_failed
    )


def analyze(spark, source, output, fields) -> None:
    """Build readings, monthly series and heat-map layers from each ZIP archive in a folder."""
    analysis.analyze_archives(spark, source, output, fields)


def draw(spark, source, output, zooms, mercator) -> None:
    """Render the heat maps of an analysis as PNG tiles."""
    points = analysis.read_analysis(spark, source, "heatmap")
    images.publish_tiles(points, ["archive", "field"], output, zooms, mercator)


def run_days(spark, source, output, first_day, last_day) -> None:
    """Analyze the archives for each day not yet recorded as processed."""
    archives = list_files(spark, [source], ".zip")
    arrivals = archives.selectExpr(
        "name AS archive", "path", "modified_at AS landed_at"
    )
    yesterday = dt.datetime.now(dt.UTC).date() - dt.timedelta(days=1)
    daily.run_days(arrivals, output, first_day, last_day or yesterday)


def watch(spark, source, output, poll) -> None:
    """Watch a folder and analyze each new archive once."""
    analyze_arrivals(spark, source, output, poll_seconds=poll).awaitTermination()


def analyze_on_arrival(spark, source, output, fields, poll) -> None:
    """Build readings, series and heat maps from each incoming archive, then move the archive."""
    analyze_and_move(
        spark, source, output, fields, poll_seconds=poll
    ).awaitTermination()


def ingest(spark, source, output, retired, quarantined, poll) -> None:
    """Ingest the rows of each incoming archive, then move it out of the source folder."""
    query = ingest_and_move(
        spark, source, output, retired, quarantined, poll_seconds=poll
    )
    query.awaitTermination()


def recover(spark, source, loose, output) -> None:
    """Recover station files from quarantined archives and standalone CSV files."""
    recovery.recover_files(spark, source, loose, output)
    recovery.read_recovery(spark, output, "files").groupBy("outcome").count().show()


def load_store(spark, source, output, years) -> None:
    """Load year folders of station CSV files into a typed table."""
    store.load_store(spark, source, output, years)


def export_readings(spark, source, output, years, fields) -> None:
    """Export raw readings from year folders of CSV files as one text line per location."""
    exports.export_readings(spark, source, output, years, fields)


def export_averages(spark, source, output, years, fields, strict) -> None:
    """Export monthly means from year folders of CSV files as one text line per location."""
    exports.export_averages(spark, source, output, years, fields, strict)


def map_averages(spark, source, output, fields) -> None:
    """Build a heat-map layer per field from each folder of exported averages."""
    exports.map_averages(read_numbered_lines(spark, source), output, fields)


def draw_averages(spark, source, output, fields) -> None:
    """Render an image per field, with title and color bar, for each folder of exported averages."""
    images.publish_images(read_numbered_lines(spark, source), output, fields)


def import_observations(spark, source, output, years) -> None:
    """Import year folders of station CSV files into the raw table that the queries read."""
    store.import_observations(spark, source, output, years)


def query(spark, name, source, output) -> None:
    """Run a named query over a folder of raw tables, and write a new Parquet table."""
    all_queries()[name](spark, source).write.parquet(output)


COMMANDS = (
    acquire,
    mirror,
    sync_files,
    fetch_to_map,
    map_years,
    analyze,
    draw,
    run_days,
    watch,
    analyze_on_arrival,
    ingest,
    recover,
    load_store,
    export_readings,
    export_averages,
    map_averages,
    draw_averages,
    import_observations,
    query,
)


def _build_web_server(connections: Sequence[str]) -> WebServer:
    limits = {
        host: int(limit)
        for host, _, limit in (spec.rpartition("=") for spec in connections)
    }
    return WebServer(limits.pop("", WebServer.connections), limits)


def _fetch_index_pages(
    spark: SparkSession, server: Server, index: Sequence[str], years: Sequence[int]
) -> DataFrame:
    year_urls = {
        (year, url.replace("{year}", str(year)).removesuffix("/") + "/")
        for url in index
        for year in years
    }
    return fetch_listing_pages(
        spark.createDataFrame(sorted(year_urls), "year int, url string"), server
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run one command."""
    parser = argparse.ArgumentParser(
        prog="skytally", description="Weather-station jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for name in list(inspect.signature(handler).parameters)[1:]:
            subparser.add_argument("--" + name.replace("_", "-"), **_OPTIONS[name])
    options = vars(parser.parse_args(argv))
    options |= {
        name: files.as_uri(options[name]) for name in _PATH_OPTIONS if name in options
    }
    options.pop("run")(build_session(), **options)
