"""Tests for withdrawing and replacing datasets."""

import math
import statistics
from pathlib import Path

import pytest

from targetrank.errors import InvalidInput
from targetrank.plans.withdrawals import withdraw_cohorts
from targetrank.store import Store
from tests.support import read_csv_export, collect_sorted


def make_evidence_row(dataset_id, disease_id, log2fc=1.0):
    return {
        "ncrna_id": "T",
        "dataset_id": dataset_id,
        "disease_id": disease_id,
        "context_id": "C",
        "log2fc": log2fc,
    }


def list_stored_files(output):
    return {
        str(path.relative_to(output))
        for path in Path(output).glob("tables/**/*.parquet")
    }


@pytest.fixture
def folder(source):
    """Source directory with the "bad" dataset in scopes D and E, and the "good" dataset in D and F."""
    dataset_disease_pairs = [
        ("bad", "D"),
        ("bad", "D"),
        ("bad", "E"),
        ("bad", None),
        ("good", "D"),
        ("good", "F"),
        (None, "F"),
    ]
    return source(
        ncrna_master=[{"ncrna_id": "T"}, {"ncrna_id": "U"}],
        expression_evidence=[
            make_evidence_row(*pair) for pair in dataset_disease_pairs
        ],
        prior_scores=[
            {"score_id": f"SCR_T_{d}_C", "disease_id": d, "context_id": "C"}
            for d in "DEF"
        ],
    )


def test_withdrawal_is_resumable_idempotent_and_limited_to_affected_scopes(
    spark, folder, output, monkeypatch
):
    def run_withdrawal():
        scores_df = withdraw_cohorts(spark, folder, output, datasets=["bad", "unknown"])
        return {
            row.score_id: (row.action, row.n_withdrawn) for row in scores_df.collect()
        }

    store = Store(spark, folder, output)
    original_upsert = Store.upsert
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Store,
            "upsert",
            lambda *args, **kwargs: original_upsert(*args, **kwargs) or 1 / 0,
        )
        run_withdrawal()
    assert run_withdrawal() == {
        "SCR_T_D_C": ("replaced", 2),
        "SCR_U_D_C": ("replaced", 2),
        "SCR_T_E_C": ("kept", 1),
        "SCR_T_F_C": ("kept", 0),
    }
    assert collect_sorted(store.read("expression_evidence").select("dataset_id")) == [
        ("good",),
        ("good",),
        (None,),
    ]
    assert read_csv_export(store, "withdrawn_datasets") == [
        {"dataset_id": "bad", "n_withdrawn": "4", "n_added": "0"}
    ]
    assert sorted(
        row["disease_id"] for row in read_csv_export(store, "touched_scopes")
    ) == ["D", "E"]
    files = list_stored_files(output)
    assert all(
        path.startswith("tables/prior_scores/") and "/by_disease_id=D/" in path
        for path in files
    )
    assert (
        set(run_withdrawal().values()) == {("kept", 0)}
        and list_stored_files(output) == files
    )


def test_dataset_replacement_rescores_affected_scopes_and_is_idempotent(
    spark, source, folder, output
):
    def replace_dataset(*rows):
        replacement_path = (
            f"{source(expression_evidence=rows)}/expression_evidence.parquet"
        )
        scores_df = withdraw_cohorts(
            spark, folder, output, replacement=replacement_path
        )
        return {
            row.disease_id for row in scores_df.filter("action != 'kept'").collect()
        }

    assert replace_dataset(make_evidence_row("bad", "G", 2.0)) == {"D", "G"}
    stored_df = (
        Store(spark, folder, output)
        .read("expression_evidence")
        .filter("dataset_id = 'bad'")
    )
    assert collect_sorted(stored_df.select("disease_id", "log2fc")) == [("G", 2.0)]
    files = list_stored_files(output)
    assert (
        replace_dataset(make_evidence_row("bad", "G", 2.0)) == set()
        and list_stored_files(output) == files
    )
    with pytest.raises(InvalidInput, match="dataset_id"):
        replace_dataset(make_evidence_row(None, "G"))
