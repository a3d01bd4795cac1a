"""Command-line interface to train, list songs, get recommendations, serve requests and run jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from versekin import defaults, plans, streaming
from versekin.operators.recommender import Recommender
from versekin.plans.serving import list_songs, serve
from versekin.plans.training import TrainingSettings, train_from_csv
from versekin.session import build_session
from versekin.sources import files
from versekin.sources.tables import read_stop_words, write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("versekin").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 2


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``plans`` and ``streaming`` functions that take (spark, data_dir), by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _train(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    settings = TrainingSettings(
        max_chars=None if options.whole_texts else defaults.MAX_CHARS,
        sample_size=options.sample_size,
        max_distance=options.max_distance,
        recall=None if options.exact else defaults.TARGET_RECALL,
        vocabulary_size=options.vocabulary_size,
        dimensions=options.dimensions,
        seed=options.seed,
    )
    stop_words = _load_stop_words(spark, options.stop_words_dir)
    print(train_from_csv(spark, options.csv, options.model_dir, stop_words, settings))


def _recommend(options: argparse.Namespace) -> int:
    recommender = Recommender.load(build_session(options.master), options.model_dir)
    has_results = False
    for row in recommender.answer_one(options.name).toLocalIterator():
        name = f"{row.similar_artist} - {row.similar_song}"
        print(f"{row.rank:2d}. {name} ({row.score}%, {row.served_by})")
        has_results = True
    if not has_results:
        print(f"There are no recommendations for {options.name!r}", file=sys.stderr)
    return 0 if has_results else 1


def _list_songs(options: argparse.Namespace) -> None:
    songs = list_songs(build_session(options.master), options.model_dir).orderBy(
        "position"
    )
    for row in songs.select("display_name").toLocalIterator():
        print(row.display_name)


def _serve(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    requests = spark.read.parquet(files.require_path(spark, options.requests))
    recommendations = serve(spark, options.model_dir, requests, options.output_dir)
    write_table(recommendations, options.output_dir, "recommendations")


def _run(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    settings = dict(options.settings)
    if options.output_dir and "output_dir" in inspect.signature(job).parameters:
        settings["output_dir"] = options.output_dir
    result = job(build_session(options.master), options.data_dir, **settings)
    if options.output_dir:
        result = write_table(result, options.output_dir, "result")
    result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name:26s} {inspect.getdoc(job).splitlines()[0]}")


def _load_stop_words(spark: SparkSession, folder: str | None) -> list[str]:
    if folder:
        return read_stop_words(spark, folder)
    return StopWordsRemover.loadDefaultStopWords("english")


def _setting(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "versekin", description="Recommend songs by their lyrics."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    train = add_command("train", _train, "train both models and publish their tables")
    train.add_argument(
        "csv", help="file or folder with the columns artist, song and text"
    )
    train.add_argument("model_dir")
    train.add_argument(
        "--stop-words-dir", help="folder with a stop_words table (default: English)"
    )
    train.add_argument(
        "--sample-size", type=int, help="store lists for a sample of songs only"
    )
    train.add_argument(
        "--whole-texts", action="store_true", help="do not shorten the lyrics"
    )
    train.add_argument("--exact", action="store_true", help="miss no neighbour")
    train.add_argument("--max-distance", type=float, default=defaults.MAX_DISTANCE)
    train.add_argument("--vocabulary-size", type=int, default=defaults.VOCABULARY_SIZE)
    train.add_argument("--dimensions", type=int, default=defaults.DIMENSIONS)
    train.add_argument("--seed", type=int, default=defaults.SEED)

    songs = add_command("songs", _list_songs, "print the names that can be asked for")
    songs.add_argument("model_dir")

    recommend = add_command(
        "recommend", _recommend, "print the recommendations for one song"
    )
    recommend.add_argument("model_dir")
    recommend.add_argument("name", help='the display name, "artist - song"')

    serving = add_command("serve", _serve, "answer a table of requests")
    serving.add_argument("model_dir")
    serving.add_argument(
        "requests", help="Parquet table with request_id and display_name"
    )
    serving.add_argument("output_dir")

    run = add_command("run", _run, "run one job on the tables of a data folder")
    run.add_argument("job", choices=sorted(find_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("settings", nargs="*", type=_setting, metavar="name=value")
    run.add_argument(
        "--output-dir", help="where to keep the job's tables and its result"
    )

    add_command("jobs", _list_jobs, "list the jobs that can be run")
    return parser
