"""Test the CLI end to end, from loading a lakehouse to building its impact table."""

import os
import re
from pathlib import Path

import pytest

from clickmere import cli
from clickmere.jobs.events import rebuild_silver
from clickmere.plans.catalog import named_queries
from clickmere.plans.events_sql import BRONZE_NEWEST_EVENTS, HOURLY_INGEST_WORKFLOW
from clickmere.plans.scores_sql import TOP_ANOMALIES
from clickmere.sources.inputs import read_input
from clickmere.sources.models import HostedModel
from tests.comparison import assert_same_rows, run_sql
from tests.fakes import FakeChatModel
from tests.rows import NOW, answer, collect_sorted_tuples, verdict


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def run(lake, monkeypatch, capsys):
    """Provide a helper that runs a CLI command on the test lakehouse and returns its stdout."""

    def run_command(*args, model=None):
        monkeypatch.setattr(HostedModel, "from_settings", lambda *_: model)
        cli.main(["--rows", "1", *args, "--lake", lake.root])
        return capsys.readouterr().out

    return run_command


def test_list_prints_every_query_with_its_docstring(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in named_queries().items()
    }


def test_every_query_and_command_is_documented():
    root = Path(__file__).parents[1]
    documented = re.findall(
        r"^\| `(\w+)`", (root / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(named_queries())
    readme = (root / "README.md").read_text(encoding="utf-8").replace("-", "_")
    assert [c.__name__ for c in cli.COMMANDS if f"`{c.__name__}`" not in readme] == []


def test_query_writes_output_and_rejects_unknown_name(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "top")
    cli.main(["query", "top_anomalies", "--data", data_dir, "--output", output_path])
    assert_same_rows(spark.read.parquet(output_path), run_sql(TOP_ANOMALIES, data_dir))
    with pytest.raises(SystemExit, match="top_anomalies"):
        cli.main(["query", "top", "--data", data_dir])


def test_queries_append_to_logs_in_persistent_lakehouse(data, lake):
    for _ in range(2):
        cli.main(["query", "silver_cleanse", "--data", data, "--keep", lake.root])
    assert lake.benchmark_log.read().count() == 2


def test_commands_run_pipeline_end_to_end(lake, tmp_path, data, run):
    documents_dir = tmp_path / "kb"
    (documents_dir / "playbooks").mkdir(parents=True)
    (documents_dir / "playbooks" / "new.md").write_text("zebra crossing")

    run("load", "--data", data)
    run("hourly-ingest", "--data", data, "--run-time", "2025-04-11")
    assert_same_rows(
        lake.silver.read(), run_sql(HOURLY_INGEST_WORKFLOW, data).drop(["is_late"])
    )
    assert "|11 " in run("train")
    run("score", "--version", "11")
    run("stream", "anomalies", "--data", data)
    assert not lake.anomaly_alerts.read().isEmpty()

    run("chunk", "--documents", str(documents_dir))
    assert "new_0" in run("search-words", "zebra crossing")
    run("embed", "--dimensions", "1", model=FakeChatModel())
    assert "cosine_similarity" in run("search-meaning", "zebra", model=FakeChatModel())
    assert "rank_no" in run("search-saved", "--dimensions", "1", model=FakeChatModel())

    run("explain", model=FakeChatModel(answer()))
    run("grade", model=FakeChatModel(verdict()))
    run("update-queue", "--data", data)
    anomalies_df = lake.predictions.read().filter("anomaly_flag = -1")
    assert set(collect_sorted_tuples(anomalies_df, "event_id")) < set(
        collect_sorted_tuples(lake.impact.read(), "event_id")
    )
    assert set(collect_sorted_tuples(anomalies_df, "event_id")) < set(
        collect_sorted_tuples(lake.quality.read(), "event_id")
    )
    assert "all calm" in run("ask", "Anything urgent?", model=FakeChatModel("all calm"))

    assert "knowledge_chunks/write=1\n" in run("unused")
    assert "update_queue" in run("show", "cluster_logs", "--newest-by", "start_time")
    assert "zebra" in run(
        "sql", "SELECT chunk_text FROM knowledge_chunks WHERE chunk_id = 'new_0'"
    )

    (documents_dir / "playbooks" / "new.md").write_text("")
    (documents_dir / "playbooks" / "_draft.md").write_text("pelican crossing")
    run("chunk", "--documents", str(documents_dir))
    matching_chunks_df = lake.chunks.read().filter("chunk_text LIKE '% crossing'")
    assert collect_sorted_tuples(matching_chunks_df, "chunk_id") == [("_draft_0",)]
    assert lake.embeddings.read().filter("chunk_id = 'new_0'").isEmpty()


def test_merge_quarantine_and_backfill_from_archived_messages(lake, data, run):
    run("load", "--data", data)
    rebuild_silver(lake, lake.bronze.read(), NOW)
    run("publish", "merged")
    run("merge-messages", "--data", data)
    for silver_df in (
        lake.silver.read(),
        lake.spark.sql("SELECT * FROM merged.silver_events"),
    ):
        assert_same_rows(
            silver_df, run_sql(HOURLY_INGEST_WORKFLOW, data).drop(["is_late"])
        )

    assert "reason" in run("quarantine", "--data", data)
    run(
        "backfill-monitor",
        "--data",
        data,
        "--first-run",
        "2025-04-09T12:00",
        "--runs",
        "3",
    )
    latest_run = max(
        collect_sorted_tuples(lake.monitor_log.read(), "run_time", "silver_rows")
    )
    assert f"|{latest_run[1]} " in run(
        "show", "monitor_logs", "--newest-by", "run_time"
    )


def test_named_queries_read_lakehouse_tables(spark, lake, data, frame, run):
    run("load", "--data", data)
    queries = named_queries()
    for name, reference_sql in (
        ("top_anomalies", TOP_ANOMALIES),
        ("bronze_newest_events", BRONZE_NEWEST_EVENTS),
    ):
        assert_same_rows(queries[name](spark, lake.root), run_sql(reference_sql, data))

    rebuild_silver(lake, frame("bronze_events", [("stored", "click", NOW, "1")]), NOW)
    assert collect_sorted_tuples(
        queries["silver_newest_events"](spark, lake.root), "event_id"
    ) == [("stored",)]


def test_command_reports_missing_table_or_setting(data, lake, monkeypatch):
    with pytest.raises(SystemExit, match="silver_events"):
        cli.main(["train", "--lake", lake.root])
    monkeypatch.setenv("CLICKMERE_TOPIC_SERVERS", "broker.invalid:9092")
    with pytest.raises(SystemExit, match="CLICKMERE_TOPIC_NAME"):
        cli.main(["stream", "bronze", "--lake", lake.root, "--data", data])


def test_additional_models_and_stream_preview_run_from_cli(lake, data, run):
    run("load", "--data", data)
    assert "model_version" in run("topic-to-gold", "--data", data)
    run("stream", "preview", "--data", data)
    run("score-recent", "--run-time", NOW.isoformat())
    assert "anomaly_flag" in run("score-by-type")
    assert "harm_probability" in run("predict-harm", "--training-end", "2025-03-10")
    assert (
        lake.recent_labels.exists()
        and lake.type_forests.exists()
        and lake.harm_models.exists()
    )


def test_answers_to_impact_overwrites_own_queue_but_not_imported_queue(
    spark, lake, data, run
):
    for name in ("scored_events", "insight_responses"):
        lake.tables()[name].append(read_input(spark, data, name))
    for _ in range(2):
        assert "priority_score" in run("answers-to-impact")

    imported_queue_df = lake.queue.replace(read_input(spark, data, "review_queue"))
    with pytest.raises(SystemExit, match="response_id"):
        run("answers-to-impact")
    assert_same_rows(lake.queue.read(), imported_queue_df)
