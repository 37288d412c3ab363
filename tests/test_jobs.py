"""End-to-end tests for CLI jobs on plain files, including failed runs."""

from pathlib import Path

import pytest

from starcast.cli import main
from starcast.jobs.ingest import RejectedInputError
from starcast.plans import files_sql, ratings_sql, streams_sql
from starcast.plans.files import item_cf_job
from starcast.plans.inputs import SOURCE_FILE_SPECS
from starcast.plans.inputs_sql import cf_scores
from starcast.sources.outputs import write_predictions_csv
from starcast.streaming.ingest import RatingFileLoader
from starcast.streaming.monitoring import DailyErrorMonitor
from starcast.streaming.ratings import WeeklyRatings
from tests.compare import assert_matches_sql, assert_rows_equal, query_rows
from tests.planted_tables import generate_synthetic_rows

HEADER = "user_id,business_id,prediction"
SMALL_MODEL_ARGS = ["--tree-count", "3"]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    for table, rows in generate_synthetic_rows(seed=2).items():
        if table in SOURCE_FILE_SPECS:
            text = "".join(f"{line}\n" for *_, line in rows)
            (input_dir / SOURCE_FILE_SPECS[table].file_name).write_text(
                text, encoding="utf-8"
            )
    return input_dir


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def raise_interrupted(*_):
    raise InterruptedError


def read_published_rows(output_dir: Path) -> list[list[str]]:
    """Read a published CSV's data rows as lists of fields, in part-file order."""
    rows = []
    for part_file in sorted(output_dir.glob("*.csv")):
        header, *lines = part_file.read_text(encoding="utf-8").splitlines()
        assert header == HEADER
        rows += [line.split(",") for line in lines]
    return rows


def test_item_cf_writes_each_pair_in_order_and_can_be_evaluated(
    spark, run, files, planted_dir, tmp_path, capsys
):
    output = tmp_path / "output"
    run("item-cf", files / "train.csv", files / "pairs.csv", output)
    expected = query_rows(
        f"FROM ({files_sql.ITEM_CF_JOB}) ORDER BY line_id", planted_dir
    )
    actual = [(*ids, float(value)) for *ids, value in read_published_rows(output)]
    assert actual == [(*ids, pytest.approx(value)) for _, *ids, value in expected]
    reason_counts = (
        spark.read.parquet(f"{output}/_quarantine/lines").groupBy("reason").count()
    )
    assert_rows_equal(reason_counts, [("bad_stars", 3), ("too_few_fields", 2)])

    run("evaluate", files / "pairs.csv", output)
    rmse_sql = f"""
        SELECT sqrt(avg(pow(stars - prediction, 2))), count(stars)
        FROM {files_sql.INGESTED_PAIRS} JOIN ({files_sql.ITEM_CF_JOB}) USING (user_id, business_id)
    """
    _, rmse, _, count, _ = capsys.readouterr().out.split()
    assert_rows_equal([(float(rmse), int(count))], query_rows(rmse_sql, planted_dir))


@pytest.mark.parametrize("single_file, part_count", [(False, 8), (True, 1)])
def test_csv_parts_preserve_row_order_and_ids(
    spark, settings, tmp_path, single_file, part_count
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = ["", " a ", '"a"', "#a", "a\\b", "a\tb", "é"]
    rows = [(index, ids[index % 7], ids[index % 5], index / 4) for index in range(200)]
    schema = "place int, user_id string, business_id string, prediction double"
    reversed_df = spark.createDataFrame(rows[::-1], schema)
    output = tmp_path / "output"
    write_predictions_csv(reversed_df, str(output), "place", single_file)
    assert len(list(output.glob("*.csv"))) == part_count
    assert read_published_rows(output) == [list(map(str, row[1:])) for row in rows]


def test_model_job_rejects_scoring_pairs_used_for_training(run, files, tmp_path):
    with pytest.raises(ValueError, match="holds pairs to score"):
        run("model", files, files / "train.csv", tmp_path / "output")


def test_malformed_input_fails_if_strict_and_is_quarantined_otherwise(
    spark, run, tmp_path, capsys
):
    # The truncated JSON line is synthetic test data.
    lines = ['{"business_id": "a", "stars": 4}', '{"business_id": "b", "st']
    source = tmp_path / "business.json"
    output = tmp_path / "output"
    source.write_text("\n".join(lines))
    with pytest.raises(RejectedInputError, match="1 absent_key, 1 malformed"):
        run("ingest", "businesses", source, output, "--strict")
    assert not output.exists()
    run("ingest", "businesses", source, output)
    assert capsys.readouterr().out == "malformed: 1\nok: 1\n"
    assert_rows_equal(spark.read.parquet(f"{output}/table"), [(1, "a", None, 4.0)])
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(quarantine_df, [(2, f"file:{source}", lines[1], "malformed")])


def test_serve_scores_incoming_pairs_with_trained_models(
    spark, run, planted_dir, tmp_path
):
    run("train", planted_dir, tmp_path / "models", *SMALL_MODEL_ARGS)
    run(
        "serve", tmp_path / "models", planted_dir, tmp_path / "served", "--cf-weight", 1
    )
    scores = spark.read.parquet(f"{tmp_path}/served/predictions").select(
        "pair_id", "prediction"
    )
    assert_matches_sql(
        scores, f"SELECT pair_id, prediction FROM {cf_scores()}", planted_dir
    )


def test_tune_saves_best_hyperparameters(spark, run, planted_dir, tmp_path):
    run("tune", planted_dir, tmp_path, "--tree-count", 1)
    assert spark.read.parquet(f"{tmp_path}/best/parameters").count() == 1
    assert len(list(tmp_path.glob("trials/trees-1-*"))) == 6


def test_streaming_commands_process_available_data_and_exit(
    spark, run, files, odd_dir, tmp_path
):
    weeks_dir, errors_dir, ingest_dir = (
        str(tmp_path / name) for name in ("weeks", "errors", "loaded")
    )
    run("follow", "weeks", odd_dir, weeks_dir)
    weekly_df = WeeklyRatings(spark, weeks_dir).read()
    assert_matches_sql(weekly_df, streams_sql.STREAM_WEEKLY_BUSINESS_RATINGS, odd_dir)
    run("monitor", odd_dir, errors_dir)
    daily_df = DailyErrorMonitor(spark, errors_dir).read()
    assert_matches_sql(daily_df, streams_sql.STREAM_DAILY_RMSE, odd_dir)
    run("watch", files / "train*.csv", ingest_dir)
    assert RatingFileLoader(spark, ingest_dir).report().first().rejected_count == 4


def test_named_query_is_published_and_leaves_no_scratch_tables(
    spark, run, odd_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    run("query", "business_rating_lists", odd_dir, tmp_path / "lists")
    assert set(checkpoint_dir.iterdir()) == before
    rating_lists = spark.read.parquet(f"{tmp_path}/lists")
    assert_matches_sql(rating_lists, ratings_sql.BUSINESS_RATING_LISTS, odd_dir)


def test_file_query_cleans_up_intermediate_tables(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    item_cf_job(spark, small_dir)
    remaining = sorted(
        entry.name.split("-")[0] for entry in set(checkpoint_dir.iterdir()) - before
    )
    assert remaining == ["item_cf_job", "predictions"]
