"""Check that every query with a SQL equivalent exactly matches that reference on every dataset."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, collect_dicts, run_sql

QUERY_MODULES = ("envelopes", "backfills", "streams", "raw_table", "models", "quality")

PAYLOAD_COLUMNS = ("payload", "payload_before", "payload_json", "payload_before_json")

# These queries return stored payload strings, which must match byte for byte.
VERBATIM_PAYLOAD_QUERIES = {"event_id_dedup", "silver_all_tables_current"}


def queries_with_sql():
    for module_name in QUERY_MODULES:
        module = import_module(f"wakeline.queries.{module_name}")
        for name, sql in vars(
            import_module(f"wakeline.queries.{module_name}_sql")
        ).items():
            query = getattr(module, name.lower(), None)
            if name.isupper() and getattr(query, "__module__", None) == module.__name__:
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    json_columns = () if query.__name__ in VERBATIM_PAYLOAD_QUERIES else PAYLOAD_COLUMNS
    assert_same_rows(collect_dicts(result_df), expected.to_pylist(), json_columns)
