"""Tests for settings, the shared directory, and the Kafka and document sources."""

import os
from types import SimpleNamespace

import pytest

from clickmere.session import get_setting, get_shared_dir
from clickmere.sources.documents import read_document_tree
from clickmere.sources.topic import from_kafka, kafka_options
from tests.rows import NOW, collect_sorted_tuples


def make_fake_session(master, conf):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_dir_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master, {}))


def test_shared_dir_reuses_temp_dir_in_local_mode():
    local_session = make_fake_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)


def test_session_settings_override_environment_variables(spark, configure, monkeypatch):
    with pytest.raises(ValueError, match="CLICKMERE_TOPIC_NAME"):
        get_setting(spark, "topic.name", required=True)
    monkeypatch.setenv("CLICKMERE_TOPIC_NAME", "from environment")
    assert get_setting(spark, "topic.name") == "from environment"
    configure({"spark.clickmere.topic.name": "from session"})
    assert get_setting(spark, "topic.name") == "from session"


def test_kafka_options_come_from_settings(spark, monkeypatch):
    monkeypatch.setenv("CLICKMERE_TOPIC_SERVERS", "broker.invalid:9092")
    monkeypatch.setenv("CLICKMERE_TOPIC_NAME", "clicks")
    monkeypatch.setenv("CLICKMERE_TOPIC_MAX_MESSAGES", "500")
    assert kafka_options(spark) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }

    # Dummy credentials for testing only.
    monkeypatch.setenv("CLICKMERE_TOPIC_USERNAME", "someone")
    monkeypatch.setenv("CLICKMERE_TOPIC_PASSWORD", 'with"quote')
    sasl_options = kafka_options(spark)
    assert sasl_options["kafka.security.protocol"] == "SASL_SSL"
    assert sasl_options["kafka.sasl.jaas.config"].endswith(
        r'username="someone" password="with\"quote";'
    )


def test_from_kafka_maps_records_to_topic_messages_schema(frame):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka(
        frame(kafka_schema, [(b"web", b"{}", "clicks", 3, 70, NOW)])
    )
    assert messages_df.dtypes == frame("topic_messages", []).dtypes
    assert collect_sorted_tuples(messages_df) == [(70, 3, "web", b"{}", NOW)]


def test_read_document_tree_returns_full_text_and_relative_paths(spark, tmp_path):
    root = tmp_path / "knowledge base"
    files = {
        "incidents/a 5%+ü.md": "one\r\n\r\ntwo 🛒\n",
        "x/playbooks/b.md": "\n",
        "c.txt": "no",
    }
    files |= {"_hidden/_b.md": "underscore", ".dot.md": "dot", "folder.md/empty.md": ""}
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
        os.utime(root / name, (0, NOW.timestamp()))

    expected = [
        (name, text, NOW) for name, text in files.items() if name.endswith(".md")
    ]
    assert collect_sorted_tuples(read_document_tree(spark, str(root))) == sorted(
        expected
    )
