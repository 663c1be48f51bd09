"""Test built-in analyses against SQL and Python references on supplied, edge-case and empty data."""

import importlib
import importlib.util
import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pannier.plans.catalog import analyses
from pannier.sources.tables import SCHEMAS, table_path
from tests import definitions
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import lower_limits

ANALYSES = analyses()
ANALYSES_WITH_OUTPUT = [
    name
    for name, run in ANALYSES.items()
    if "output" in inspect.signature(run).parameters
]


def get_reference_sql(name):
    module = f"{ANALYSES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


def comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value.timestamp() if isinstance(value, datetime) else value


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return result.columns, Counter(map(comparable, result.fetchall()))


@cache
def tuples_in(data_dir):
    """Read every table as a list of tuples, keyed by table name."""
    tables = {}
    for table, schema in SCHEMAS.items():
        pa_schema = to_arrow_schema(StructType.fromDDL(schema))
        pa_table = pq.read_table(
            table_path(data_dir, table), columns=pa_schema.names
        ).cast(pa_schema)
        tables[table] = [tuple(row.values()) for row in pa_table.to_pylist()]
    return tables


def run_analysis(spark, name, data_dir, output=None):
    """Return an analysis's columns and rows.

    If ``output`` is given and the analysis accepts it, run it twice against the same
    directory to verify idempotency.
    """
    if output is None or name not in ANALYSES_WITH_OUTPUT:
        return collect_columns_and_rows(ANALYSES[name](spark, data_dir))
    first, second = (
        collect_columns_and_rows(ANALYSES[name](spark, data_dir, str(output / name)))
        for _ in "12"
    )
    assert first == second
    return second


def collect_columns_and_rows(df):
    return df.columns, Counter(map(comparable, df.collect()))


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def outcomes(request, spark, supplied_tables, tmp_path_factory):
    """Run the selected analyses concurrently for speed.

    Return the dataset name, its directory and the futures keyed by analysis name.
    """
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    ]
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        if request.param == "supplied":
            data_dir = str(supplied_tables / "sf0.001")
        elif request.param == "awkward":
            data_dir = write_tables(
                spark, tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
            )
            lower_limits(monkeypatch)
        else:
            data_dir = write_tables(spark, tmp_path_factory.mktemp("empty"), {})
        output = (
            tmp_path_factory.mktemp("output") if request.param == "supplied" else None
        )
        futures = {
            name: pool.submit(run_analysis, spark, name, data_dir, output)
            for name in selected
        }
    return request.param, data_dir, futures


@pytest.mark.parametrize("name", [name for name in ANALYSES if get_reference_sql(name)])
def test_analysis_matches_reference_sql(outcomes, name):
    dataset, data_dir, futures = outcomes
    columns, rows = futures[name].result()
    assert (columns, rows) == run_sql(get_reference_sql(name), data_dir)
    assert rows or dataset == "empty"


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if not get_reference_sql(name)]
)
def test_analysis_without_sql_has_no_duplicates_or_nulls(outcomes, name):
    dataset, _, futures = outcomes
    _, rows = futures[name].result()
    assert rows or dataset == "empty"
    assert set(rows.values()) <= {1}
    assert all(None not in row for row in rows)


@pytest.mark.parametrize(
    "name", [name for name in ANALYSES if hasattr(definitions, name)]
)
def test_analysis_matches_python_reference(outcomes, name):
    _, data_dir, futures = outcomes
    _, rows = futures[name].result()
    assert rows == Counter(
        map(comparable, getattr(definitions, name)(tuples_in(data_dir)))
    )
