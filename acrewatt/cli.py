"""Command-line interface for running jobs and querying a data directory."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from acrewatt import plans
from acrewatt.plans.census.outlines import run_reprojection
from acrewatt.plans.census.population import run_population
from acrewatt.plans.imagery.manifest import run_imagery
from acrewatt.plans.imagery.sites import run_candidates
from acrewatt.plans.inventory.cleaning import run_cleaning
from acrewatt.plans.inventory.sql_access import publish_catalog_table
from acrewatt.plans.proximity.bands import run_proximity
from acrewatt.plans.publishing.site import run_site_export
from acrewatt.plans.refresh import run_refresh
from acrewatt.plans.scenes.catalog import run_asset_links, run_catalog_ingest
from acrewatt.session import start_session
from acrewatt.sources.tables import store
from acrewatt.streaming.launch import run_stream


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return queries by name: public functions in `plans` that take `spark` and `data_dir`, excluding loaders."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            takes_data_dir = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                takes_data_dir
                and function.__module__ == module.name
                and not name.startswith(("_", "load_"))
            ):
                queries[name] = function
    return dict(sorted(queries.items()))


def run_query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Run a query against a data directory and optionally save the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(queries)}."
        )
    result_df = queries[name](spark, data_dir)
    return store(result_df, save_to) if save_to else result_df


COMMANDS = {
    "clean": run_cleaning,
    "population": run_population,
    "proximity": run_proximity,
    "candidates": run_candidates,
    "imagery": run_imagery,
    "site": run_site_export,
    "refresh": run_refresh,
    "publish": publish_catalog_table,
    "ingest-scenes": run_catalog_ingest,
    "asset-links": run_asset_links,
    "reproject": run_reprojection,
    "stream": run_stream,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's parameters."""
    parser = argparse.ArgumentParser(prog="acrewatt")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=int if parameter.annotation is int else str,
                required=is_required,
                default=argparse.SUPPRESS,
                help=None if is_required else f"default: {parameter.default}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("acrewatt").setLevel(logging.INFO)
    COMMANDS[command](start_session(f"acrewatt {command}"), **options).show()
