"""Predict star ratings, evaluate predictions and maintain the underlying tables."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starcast.jobs import ingest, predict, recommend, refresh, tuning, versions
from starcast.operators.blending import CF_WEIGHT
from starcast.operators.boosting import DEFAULT_TREES, BoostingSettings
from starcast.operators.hybrid import HybridModel
from starcast.operators.inspection import labelled
from starcast.operators.neighborhood import BLEND_RULES, STANDALONE_RULES, NeighborRules
from starcast.plans.catalog import named_queries
from starcast.plans.inputs import Inputs
from starcast.session import build_session
from starcast.sources import formats
from starcast.sources.outputs import publish_table, require_publishable
from starcast.sources.scratch import scratch_scope
from starcast.sources.tables import stream_table
from starcast.streaming import ratings
from starcast.streaming.ingest import RatingFileLoader
from starcast.streaming.monitoring import DailyErrorMonitor
from starcast.streaming.scoring import HybridScorer

_FORMATS = {
    "ratings": formats.RATINGS_CSV,
    "pairs": formats.PAIRS_CSV,
    "predictions": formats.PREDICTIONS_CSV,
    "users": formats.USERS_JSON,
    "businesses": formats.BUSINESSES_JSON,
}

_RATING_STREAMS = {
    "ratings": ratings.maintain_ratings,
    "means": ratings.maintain_means,
    "similarity": ratings.maintain_similarity,
    "weeks": ratings.maintain_weeks,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"starcast {args.command}")
    if "output" in args:
        require_publishable(spark, args.output)
    with scratch_scope(spark):
        args.run(spark, args)


def _run_item_cf(spark: SparkSession, args: Namespace) -> None:
    """Predict ratings with item-based collaborative filtering."""
    predict.run_item_cf(
        spark,
        args.train,
        args.pairs,
        args.output,
        _build_neighbor_rules(args),
        _build_file_options(args),
    )


def _run_model(spark: SparkSession, args: Namespace) -> None:
    """Predict ratings with boosted trees trained on profile features."""
    predict.run_boosted_trees(
        spark,
        args.data,
        args.pairs,
        args.output,
        _build_boosting_settings(args),
        _build_file_options(args),
    )


def _run_hybrid(spark: SparkSession, args: Namespace) -> None:
    """Predict ratings with a blend of collaborative filtering and boosted trees."""
    options = (
        _build_neighbor_rules(args),
        _build_boosting_settings(args),
        args.cf_weight,
        _build_file_options(args),
    )
    predict.run_hybrid(spark, args.data, args.pairs, args.output, *options)


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Print the root mean squared error of predictions."""
    result = predict.run_evaluation(
        spark, args.truth, args.predictions, _build_file_options(args)
    ).first()
    print(f"RMSE {result.rmse} over {result.match_count} matches")


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Load files into a typed table and quarantine rejected lines."""
    classified_lines = ingest.ingest(
        spark, _FORMATS[args.format], args.files, args.output, _build_file_options(args)
    )
    for status, count in sorted(classified_lines.groupBy("status").count().collect()):
        print(f"{status}: {count}")


def _run_create_store(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from the ratings, profile and pairs tables."""
    refresh.create_store(spark, args.tables, args.store)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery into a store, retrain both models and publish new predictions."""
    options = (
        _build_boosting_settings(args),
        args.cf_weight,
        _build_file_options(args),
        args.delivery_id,
    )
    refresh.run_refresh(spark, args.store, args.data, args.output, *options)


def _run_load_versions(spark: SparkSession, args: Namespace) -> None:
    """Append rating files to the rating history, one delivery per file."""
    if args.start_from:
        initial_ratings = Inputs(spark, args.start_from).ratings()
        versions.RatingVersions(spark, args.store).start_from(initial_ratings)
    versions.load_versions(spark, args.store, args.files, _build_file_options(args))


def _run_as_of(spark: SparkSession, args: Namespace) -> None:
    """Publish a snapshot of the ratings as of a given delivery."""
    publish_table(
        versions.RatingVersions(spark, args.store).as_of(args.delivery), args.output
    )


def _run_recommend(spark: SparkSession, args: Namespace) -> None:
    """Train both models and publish the top unrated businesses in each user's home city."""
    recommend.run_recommendations(
        spark, args.tables, args.output, _build_boosting_settings(args), args.cf_weight
    )


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train both models on stored tables and save them for serving."""
    inputs = Inputs(spark, args.tables)
    tables = inputs.ratings(), inputs.users(), inputs.businesses()
    HybridModel.fit(*tables, args.min_support, _build_boosting_settings(args)).save(
        args.output
    )


def _run_tune(spark: SparkSession, args: Namespace) -> None:
    """Grid-search tree depth and learning rate by holdout error. Reruns resume the search."""
    inputs = Inputs(spark, args.tables)
    grid = tuning.settings_grid(args.tree_count)
    holdout = labelled(inputs.featured_holdout())
    tuning.tune_boosting(inputs.training(), holdout, args.trials, grid).show()


def _run_serve(spark: SparkSession, args: Namespace) -> None:
    """Stream the pairs table and score new pairs with the saved models."""
    pairs = stream_table(spark, args.tables, "holdout_pairs")
    options = _build_neighbor_rules(args), args.cf_weight, args.interval
    HybridScorer(spark, args.state).start(
        pairs, args.models, *options
    ).awaitTermination()


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest rating files as they land in a directory."""
    RatingFileLoader(spark, args.state).start(
        args.files, args.interval
    ).awaitTermination()


def _run_follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a derived table as rows are appended to the ratings table."""
    ratings_stream = stream_table(spark, args.tables, "ratings")
    _RATING_STREAMS[args.table](
        ratings_stream, args.state, args.interval
    ).awaitTermination()


def _run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Update each scorer's daily error as predictions and ground-truth ratings arrive."""
    truth = stream_table(spark, args.tables, "holdout_pairs")
    predictions = stream_table(spark, args.tables, "outside_predictions")
    DailyErrorMonitor(spark, args.state).start(
        truth, predictions, args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Publish the result of a named query as a Parquet table."""
    publish_table(named_queries()[args.name](spark, args.tables), args.output)


def _build_neighbor_rules(args: Namespace) -> NeighborRules:
    return NeighborRules(args.threshold, args.min_support, args.min_neighbors)


def _build_boosting_settings(args: Namespace) -> BoostingSettings:
    return BoostingSettings(args.tree_count, args.max_depth, args.learning_rate)


def _build_file_options(args: Namespace) -> ingest.FileOptions:
    return ingest.FileOptions(args.strict, getattr(args, "single_file", False))


def _numeric_option(default: float, help_text: str) -> dict:
    return {"type": type(default), "default": default, "help": help_text}


_ARGUMENTS = {
    "train": {"help": "rating CSV: a file, a folder or a pattern"},
    "data": {"help": "folder with *train*.csv, user*.json and business*.json"},
    "pairs": {"help": "CSV of the pairs to score"},
    "truth": {"help": "CSV with user_id, business_id and stars"},
    "predictions": {"help": "CSV with user_id, business_id and prediction"},
    "files": {"help": "a file, a folder or a pattern"},
    "tables": {"help": "folder of Parquet tables"},
    "store": {"help": "folder of the store"},
    "models": {"help": "folder that the train command published"},
    "state": {"help": "folder for this stream's tables and checkpoint"},
    "trials": {"help": "folder for the finished trials and the best model"},
    "output": {"help": "folder to publish"},
    "delivery": {
        "type": int,
        "help": "number of the delivery; 0 is the starting table",
    },
    "format": {"choices": _FORMATS},
    "table": {"choices": _RATING_STREAMS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--threshold": _numeric_option(
        BLEND_RULES.threshold, "similarity that a neighbour has to exceed"
    ),
    "--min-support": _numeric_option(
        BLEND_RULES.min_support, "common raters that a similarity needs"
    ),
    "--min-neighbors": _numeric_option(
        BLEND_RULES.min_neighbors, "neighbours that a weighted mean needs"
    ),
    "--tree-count": _numeric_option(
        DEFAULT_TREES.tree_count, "number of boosted trees"
    ),
    "--max-depth": _numeric_option(DEFAULT_TREES.max_depth, "depth of each tree"),
    "--learning-rate": _numeric_option(
        DEFAULT_TREES.learning_rate, "share of the error a tree corrects"
    ),
    "--cf-weight": _numeric_option(
        CF_WEIGHT, "share of collaborative filtering in the blend"
    ),
    "--strict": {"action": "store_true", "help": "fail on any faulty line"},
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV part; for small outputs",
    },
    "--delivery-id": {
        "help": "recognise the delivery by this name instead of by its lines"
    },
    "--start-from": {"help": "folder of Parquet tables whose ratings are delivery 0"},
    "--interval": {
        "help": "keep polling this often, such as '1 minute'; else stop when caught up"
    },
}

_NEIGHBOR_FLAGS = "--threshold --min-support --min-neighbors"
_BOOSTING_FLAGS = "--tree-count --max-depth --learning-rate"
_FILE_FLAGS = "--strict --single-file"

_COMMANDS = {
    "item-cf": (_run_item_cf, f"train pairs output {_NEIGHBOR_FLAGS} {_FILE_FLAGS}"),
    "model": (_run_model, f"data pairs output {_BOOSTING_FLAGS} {_FILE_FLAGS}"),
    "hybrid": (
        _run_hybrid,
        f"data pairs output {_NEIGHBOR_FLAGS} {_BOOSTING_FLAGS} --cf-weight {_FILE_FLAGS}",
    ),
    "evaluate": (_run_evaluate, "truth predictions --strict"),
    "ingest": (_run_ingest, "format files output --strict"),
    "create-store": (_run_create_store, "tables store"),
    "refresh": (
        _run_refresh,
        f"store data output {_BOOSTING_FLAGS} --cf-weight --strict --delivery-id",
    ),
    "load-versions": (_run_load_versions, "store files --start-from --strict"),
    "as-of": (_run_as_of, "store delivery output"),
    "recommend": (_run_recommend, f"tables output {_BOOSTING_FLAGS} --cf-weight"),
    "train": (_run_train, f"tables output --min-support {_BOOSTING_FLAGS}"),
    "tune": (_run_tune, "tables trials --tree-count"),
    "serve": (
        _run_serve,
        f"models tables state {_NEIGHBOR_FLAGS} --cf-weight --interval",
    ),
    "watch": (_run_watch, "files state --interval"),
    "follow": (_run_follow, "table tables state --interval"),
    "monitor": (_run_monitor, "tables state --interval"),
    "query": (_run_query, "name tables output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=handler)
    subparsers.choices["item-cf"].set_defaults(threshold=STANDALONE_RULES.threshold)
    return parser
