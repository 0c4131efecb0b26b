"""Tests that each job with a SQL equivalent returns the same columns, types and rows as its reference query."""

import re

import pytest

from tallyhouse.plain_sql import plain_sql
from tests.compare import query_folder

STATEMENTS = plain_sql()


@pytest.fixture(scope="module")
def folders(sample, messy):
    return {"sample": sample("sf0.01"), "messy": messy}


@pytest.fixture(scope="module")
def results(request, start_job, folders):
    """Submit the jobs for all selected tests up front. Jobs on the messy dataset use a tiny slice size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_its_sql"
    ]
    return {
        (case["name"], case["books"]): start_job(
            case["name"], folders[case["books"]], tiny=case["books"] == "messy"
        )
        for case in cases
    }


def test_every_query_returns_rows_on_messy_dataset(messy):
    assert [
        name
        for name, sql in STATEMENTS.items()
        if not query_folder(messy, sql).num_rows
    ] == []
