import json

import pytest

from inktrail.cli import main
from inktrail.plans.catalog import all_plans
from inktrail.schemas import ENVELOPE_FEED, ENVELOPES, RECIPIENT_DOCS, SYNC_STATE
from inktrail.sync.checkpoint import read_checkpoint
from tests.builders import (
    NOW,
    delivery,
    document,
    page,
    collect_sorted,
    write_parquet_file,
)

# Source code of a stub service module that is importable only on the driver.
SERVICE_MODULE = """
from inktrail.sources.remote import Service

def list_page(from_date, status, start_position):
    return '{"envelopes": [{"envelopeId": "a"}]}'

def get_recipients(envelope_id):
    return '{"signers": []}'

service = Service(list_page, get_recipients, connections=1)
"""


@pytest.fixture
def inktrail(spark, capsys):
    """Provide a CLI runner that passes keyword arguments as flags and returns stdout."""

    def run_cli(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command.split(), *flags], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inputs(tmp_path):
    feed_dir = tmp_path / "feed"
    recipient_docs_dir = tmp_path / "answers"
    write_parquet_file(
        feed_dir / "1.parquet",
        ENVELOPE_FEED,
        [delivery(1, document("a")), delivery(2, None)],
    )
    write_parquet_file(recipient_docs_dir / "1.parquet", RECIPIENT_DOCS, [])
    return {"feed": feed_dir, "recipient_docs": recipient_docs_dir}


def test_end_to_end_from_files_to_reports(spark, store, inktrail, inputs, tmp_path):
    counts = inktrail(
        "sync-feed", store=store.root, now="2025-07-01T02:00+02:00", **inputs
    )
    assert json.loads(counts) == {
        "found": 2,
        "synced": 1,
        "errors": 1,
        "failed_listings": 0,
    }
    assert read_checkpoint(store.read(SYNC_STATE)) == NOW

    source_dir = inputs.pop("feed")
    write_parquet_file(
        source_dir / "2.parquet",
        ENVELOPE_FEED,
        [delivery(3, document("a", "completed"))],
    )
    inktrail("stream", job="feed-sync", store=store.root, source=source_dir, **inputs)
    (envelopes_dir,) = store.snapshot().folders(ENVELOPES).values()
    assert collect_sorted(spark.read.parquet(envelopes_dir), "id", "status") == [
        (1, "completed")
    ]

    assert "100.0" in inktrail("sql", store=store.root, query="SELECT * FROM vw_kpis")
    inktrail(
        "run", plan="vw_monthly_volume", data=store.root, output=tmp_path / "months"
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "months"))) == [
        (None, 1, 1, None)
    ]


def test_raw_pages_can_be_streamed(store, inktrail, inputs, tmp_path):
    source_dir = tmp_path / "pages"
    recipient_docs_dir = inputs["recipient_docs"]
    source_dir.mkdir()
    (source_dir / "1_0.json").write_text(json.dumps(page(1, document("a"))))
    command = "stream --job page-sync --raw"
    inktrail(
        command, store=store.root, source=source_dir, recipient_docs=recipient_docs_dir
    )
    assert collect_sorted(store.read(ENVELOPES), "envelope_id") == [("a",)]


def test_service_module_is_not_required_on_executors(
    store, inktrail, tmp_path, monkeypatch
):
    (tmp_path / "local_service.py").write_text(SERVICE_MODULE)
    monkeypatch.syspath_prepend(tmp_path)
    counts = inktrail("sync-remote", store=store.root, service="local_service:service")
    assert json.loads(counts)["synced"] == 1
    assert collect_sorted(store.read(ENVELOPES), "envelope_id") == [("a",)]


def test_exceeding_error_threshold_aborts_without_commit(store, inktrail, inputs):
    with pytest.raises(SystemExit, match="1 of 2"):
        inktrail("sync-feed", store=store.root, now=NOW, max_error_share=0.1, **inputs)
    assert store.latest_version() == 0


def test_lists_all_plans_with_descriptions(inktrail):
    lines = [line.split(maxsplit=1) for line in inktrail("plans").splitlines()]
    assert [name for name, _ in lines] == list(all_plans())
