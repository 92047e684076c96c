"""Tests for model registry updates: ordering, failure recovery and idempotency."""

import random
from collections import Counter

import pytest
from lintel.plans import registry as jobs
from lintel.sources import sinks
from lintel.sources.registry import Registry
from lintel.sources.tables import SCHEMAS, create_local_df
from tests.support import (
    add_file,
    assert_rows,
    at,
    distinct,
    load,
    make_tables,
    collect_rows,
)


def get_stages(versions: list[dict]) -> dict[tuple, str]:
    return {
        (version["model_name"], version["model_version"]): version["stage"]
        for version in versions
    }


def apply_promotions(
    stages: dict[tuple, str], actions: list[dict], archive: bool = True
) -> list[dict]:
    """Apply promotions to ``stages`` in place and return the applied actions, each with its resulting ``serving`` version."""
    applied = []
    for action in sorted(
        distinct(actions, "action_id"), key=lambda a: (a["acted_at"], a["action_id"])
    ):
        key = action["model_name"], action["model_version"]
        if action["kind"] == "promote" and key in stages:
            production_keys = [
                other
                for other, stage in stages.items()
                if other[0] == key[0] and stage == "Production"
            ]
            if production_keys and archive:
                stages[max(production_keys)] = "Archived"
            stages[key] = "Production"
            serving_version = max(
                version
                for name, version in [*production_keys, key]
                if stages[name, version] == "Production"
            )
            applied.append(action | {"serving": serving_version})
    return applied


def replay_actions(
    versions: list[dict], actions: list[dict], archive: bool = True
) -> list[dict]:
    old_stages = get_stages(versions)
    new_stages = get_stages(versions)
    promotion_counts = Counter(
        (a["model_name"], a["model_version"])
        for a in apply_promotions(new_stages, actions, archive)
    )
    return [
        {
            "model_name": key[0],
            "model_version": key[1],
            "old_stage": old_stages[key],
            "new_stage": stage,
        }
        | {"n_promotions": promotion_counts[key]}
        for key, stage in new_stages.items()
    ]


def make_action(
    action_id: int, kind: str, version: int | None = None, **fields
) -> dict:
    return {
        "action_id": action_id,
        "kind": kind,
        "model_name": "m",
        "model_version": version,
        "actor": "someone",
        "acted_at": at(action_id),
        "evaluation": {"r2": 0.9},
    } | fields


@pytest.fixture
def small(spark, tmp_path) -> str:
    model = {"model_name": "m", "created_at": at()}
    stages = {1: "Production", 2: "None", 3: "Archived"}
    return make_tables(
        tmp_path / "data",
        registered_models=[model],
        model_versions=[
            model | {"model_version": n, "stage": s, "tags": {"a": "b"}}
            for n, s in stages.items()
        ],
        training_runs=[
            {"run_id": "r", "experiment_name": "m", "start_time": at(), "active": True}
            | {"metrics": {"test_r2_score": 0.5}}
        ],
        registry_actions=[
            make_action(1, "approval", 2, decision="approve"),
            make_action(2, "approval", 1, decision="reject"),
            make_action(3, "approval", 9, decision="approve"),
            make_action(4, "promote", 3),
            make_action(5, "register", run_id="r"),
            make_action(6, "register", run_id="r", model_name="new/one"),
            make_action(7, "deploy"),
            make_action(8, "deploy", 3),
        ],
        health_probes=[],
    )


def stages(spark, registry_dir: str, seed_dir: str) -> dict[int, str]:
    versions_df = (
        Registry(spark, registry_dir, seed_dir).versions().filter("model_name = 'm'")
    )
    return {row.model_version: row.stage for row in versions_df.collect()}


def test_run_is_registered_once_per_action(spark, small, out):
    for _ in range(2):
        jobs.register_versions(spark, small, out)

    new_versions_df = Registry(spark, out).versions().filter("run_id = 'r'")
    common_fields = {"stage": "None", "tags": {"metric_test_r2_score": "0.5"}}
    assert_rows(
        new_versions_df,
        [
            {"model_name": name, "model_version": n} | common_fields
            for name, n in (("m", 4), ("new_one", 1))
        ],
    )
    assert sorted(
        row.model_name for row in Registry(spark, out).models().collect()
    ) == ["m", "new_one"]


def test_better_run_replaces_production_version_and_rerun_is_noop(spark, small, out):
    jobs.register_best_models(spark, small, out)
    better_run = load(small, "training_runs")[0] | {
        "run_id": "better",
        "metrics": {"test_r2_score": 0.9},
    }
    add_file(small, "training_runs", [better_run])
    expected = {
        "run_id": "better",
        "model_version": 5,
        "archived_version": 4,
        "final_stage": "Production",
    }
    for _ in range(2):
        assert_rows(jobs.register_best_models(spark, small, out), [expected])

    assert stages(spark, out, small)[4] == "Archived"
    assert len(sinks.ReleaseStore(spark, f"{out}/changes").paths("model_versions")) == 2


def test_cleanup_persists_retained_versions(spark, small, out):
    jobs.clean_up_versions(spark, small, out, keep=1, protected_stages=["None"])

    assert stages(spark, out, small) == {2: "None", 3: "Archived"}
    assert_rows(
        Registry(spark, out).ledger("deletions"), [{"model_name": "m", "n_deleted": 1}]
    )
