"""Tests that broadcast lookups return the same results when the broadcast limit is exceeded."""

import pytest

from tests.awkward import awkward_tables
from tests.support import (
    assert_same_rows,
    collect_dicts,
    event,
    make_events_df,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)
from wakeline.operators import lookups, validation
from wakeline.operators.lookups import KeyPrefilter
from wakeline.queries import (
    backfills,
    backfills_sql,
    envelopes,
    envelopes_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    raw_table,
    raw_table_sql,
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.mark.parametrize(
    ("limit", "possible", "others"),
    [(3, ["", "a", "a"], ["b"]), (2, ["", "a", "a", "b"], [])],
)
def test_key_prefilter_splits_rows_without_loss_or_duplication(
    spark, monkeypatch, limit, possible, others
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", limit)
    prefilter = KeyPrefilter(
        make_events_df(spark, map(event, ["a", "a", ""])), "business_key"
    )
    existing_df = make_events_df(spark, map(event, ["a", "a", "b", ""]))
    assert [
        key
        for (key,) in collect_sorted_tuples(
            prefilter.possible_matches(existing_df), "business_key"
        )
    ] == possible
    assert [
        key
        for (key,) in collect_sorted_tuples(
            prefilter.others(existing_df), "business_key"
        )
    ] == others


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (backfills.raw_merge_new_events, backfills_sql.RAW_MERGE_NEW_EVENTS),
        (envelopes.dead_letter_replay, envelopes_sql.DEAD_LETTER_REPLAY),
        (models.bronze_lookback_merge, models_sql.BRONZE_LOOKBACK_MERGE),
        (models.silver_merge_upsert, models_sql.SILVER_MERGE_UPSERT),
        (raw_table.conflicting_event_ids, raw_table_sql.CONFLICTING_EVENT_IDS),
        (quality.post_load_validation, quality_sql.POST_LOAD_VALIDATION),
        (quality.validation_by_table, quality_sql.VALIDATION_BY_TABLE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_reference_sql_when_broadcast_limits_are_exceeded(
    spark, monkeypatch, awkward_dir, query, sql
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(validation, "REQUESTS_PER_PASS", 40)
    expected = run_sql(awkward_dir, sql).to_pylist()
    assert_same_rows(
        collect_dicts(query(spark, awkward_dir)),
        expected,
        ("payload_json", "payload_before_json"),
    )
