"""Command-line interface: ``python -m ebbwatch``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from ebbwatch.config import RunConfig
from ebbwatch.jobs import discover_jobs
from ebbwatch.plans.end_to_end import ChurnRun
from ebbwatch.session import build_session
from ebbwatch.sources.store import OutputStore


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run the process that a configuration file names"
    )
    run_parser.add_argument("config", type=Path, help="a JSON file")
    run_parser.set_defaults(command=_run_process)

    job_parser = subparsers.add_parser(
        "job", help="run one job and show the start of its result"
    )
    job_parser.add_argument("name", choices=sorted(discover_jobs()), metavar="name")
    job_parser.add_argument("data_dir", help="the folder of the input tables")
    job_parser.add_argument(
        "--output-dir", help="where to store the job's outputs and its result"
    )
    job_parser.set_defaults(command=_run_job)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ebbwatch").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_process(options: argparse.Namespace) -> None:
    config = RunConfig.from_dict(json.loads(options.config.read_text(encoding="utf-8")))
    run = ChurnRun(build_session(), config)
    run.execute()
    print(f"Outputs are under {run.root.root}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = discover_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, options.data_dir, *([options.output_dir] if accepts_output_dir else [])
    )
    if options.output_dir:
        result_store = OutputStore.open(spark, options.output_dir, options.name).child(
            "results"
        )
        result_store.write_table(options.name, result_df)
        result_df = result_store.read(options.name)
    result_df.show()


if __name__ == "__main__":
    main()
