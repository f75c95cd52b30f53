import pytest

from millrace import avro
from millrace.cli import main
from millrace.errors import SettingsError
from millrace.sources.storage import Folder
from millrace.sources.topic_log import TopicLog
from millrace.user_app import run_user_app
from tests.support.builders import NOON, make_df, messages, web_orders
from tests.support.compare import assert_same_rows


@pytest.fixture
def settings_file(spark, tmp_path):
    (tmp_path / "user.avsc").write_text(avro.read_schema_json("user"))
    assert (
        main(
            [
                "register-schema",
                f"{tmp_path}/registry",
                "users",
                f"{tmp_path}/user.avsc",
            ]
        )
        == 0
    )
    path = tmp_path / "app.toml"
    path.write_text(
        f"log = '{tmp_path}/log'\nregistry = '{tmp_path}/registry'\ntopic = 'users'\n"
    )
    return path


def test_produces_and_consumes_orders(spark, tmp_path, capsys):
    log_path, source_path, result_path = (
        f"{tmp_path}/{name}" for name in ("log", "source", "result")
    )
    web_orders({"535": 1}, {"035": 7}).write.parquet(source_path)
    assert main(["create-topic", log_path, "orders", "1"]) == 0
    assert main(["produce-orders", log_path, "orders", source_path]) == 0
    assert "orders[0]@1" in capsys.readouterr().out
    assert (
        main(["consume-orders", log_path, "billing", "orders", "--output", result_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(result_path).select("msg_offset", "record.total_price"),
        [(0, 1.0), (1, 7.0)],
    )


def test_catches_up_on_backlog_and_follows_order_files(spark, tmp_path):
    messages([b"v"] * 3).write.parquet(f"{tmp_path}/log")
    assert (
        main(
            [
                "catch-up",
                f"{tmp_path}/log",
                f"{tmp_path}/groups",
                "g",
                "2",
                "--output",
                f"{tmp_path}/steps",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/steps").select("msg_offset", "step_no"),
        [(0, 1), (1, 1), (2, 2)],
    )
    assert main(["follow-order-files", f"{tmp_path}/absent", f"{tmp_path}/reader"]) == 0


def test_relays_files_to_log_then_applies_retention(spark, tmp_path, capsys):
    log_path, files_path, configs_path = (
        f"{tmp_path}/{name}" for name in ("log", "files", "configs")
    )
    make_df("line string", [("an order",)]).write.text(files_path)
    make_df(
        "topic_configs", [("lines", 1, 1, "delete", 1000, None, "opaque")]
    ).write.parquet(configs_path)
    assert main(["create-topic", log_path, "lines", "1"]) == 0
    assert (
        main(["relay-order-files", files_path, log_path, "lines", f"{tmp_path}/relay"])
        == 0
    )
    assert "byte-offset" in capsys.readouterr().out
    assert (
        main(["merge-files", log_path]) == 0
        and TopicLog(Folder(spark, log_path)).read().count() == 1
    )
    assert main(["clean-up", log_path, configs_path, "--now", "2999-01-01"]) == 0
    assert TopicLog(Folder(spark, log_path)).read().count() == 0


def test_produces_and_consumes_users(spark, tmp_path, settings_file):
    # Synthetic user input.
    inputs = [
        ("send", "Alex", "55", "black"),
        ("send", "alex", "x", "blue"),
        ("send", "alex", "12", "blue"),
    ]
    make_df(
        "user_inputs", [(n, *row, NOON) for n, row in enumerate(inputs)]
    ).write.parquet(f"{tmp_path}/inputs")
    assert main(["create-topic", f"{tmp_path}/log", "users", "3"]) == 0
    assert main(["users", str(settings_file), "--input", f"{tmp_path}/inputs"]) == 0
    columns = ["partition_no", "record.name", "committed"]
    first_run_df, second_run_df = (
        run_user_app(spark, str(settings_file), "consumer").select(*columns)
        for _ in range(2)
    )
    empty_partitions = [(1, None, None), (2, None, None)]
    assert_same_rows(first_run_df, [(0, "Alex", 2), (0, "alex", 2), *empty_partitions])
    assert_same_rows(second_run_df, [(0, None, 2), *empty_partitions])


def test_reports_missing_topic_without_traceback(settings_file, capsys):
    assert main(["users", str(settings_file), "--mode", "consumer"]) == 1
    assert "no such topic" in capsys.readouterr().err


def test_rejects_unknown_mode(spark, settings_file):
    with pytest.raises(SettingsError, match="unknown mode"):
        run_user_app(spark, str(settings_file), "admin")


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (None, "does not exist"),
        ("log =", "not valid TOML"),
        ("log = 'x'", "lacks registry, topic"),
    ],
)
def test_rejects_missing_or_invalid_settings(spark, tmp_path, text, complaint):
    if text is not None:
        (tmp_path / "app.toml").write_text(text)
    with pytest.raises(SettingsError, match=complaint):
        run_user_app(spark, f"{tmp_path}/app.toml")


def test_runs_plan_by_name(spark, sample_data, capsys):
    assert main(["run", "hot_keys", str(sample_data / "sf0.001")]) == 0
    assert "key_rank" in capsys.readouterr().out
