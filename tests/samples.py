"""Builders for small test inputs."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.schemas import MEASURES, TABLE_SCHEMAS

START = datetime(2026, 4, 1, tzinfo=UTC)


class Stop(Exception):
    """Raised to simulate a job being killed."""


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` after the start of the test data."""
    return START + timedelta(hours=hours)


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows. Columns omitted from a dict row default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Build a DataFrame from rows; `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def append_table_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet file to an input table."""
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Append a file to every input table in `data_dir`; the file is empty if no rows are given."""
    for name, schema in TABLE_SCHEMAS.items():
        append_table_file(
            data_dir, name, make_arrow_table(tables.get(name, []), schema)
        )
    return str(data_dir)


def make_station(geohash: str, **fields) -> dict:
    """Build a station record in the service's response format."""
    defaults = {
        "area": "Moor",
        "region": None,
        "country": None,
        "olson_time_zone": None,
    }
    return {"geohash": geohash, **defaults, **fields}


def element(hours: float = 0, **fields) -> dict:
    """Build a reading in the service's response format."""
    timestamp = at_hour(hours).isoformat().replace("+00:00", "Z")
    return {"datetime": timestamp, **dict.fromkeys(MEASURES), **fields}


def body(*elements) -> bytes:
    """Serialise the elements as a JSON response body."""
    return json.dumps(elements).encode()


def great_circle_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Return the great-circle distance to two decimals, using the angle between unit vectors."""

    def to_unit_vector(lat: float, lon: float) -> list[float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return [
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        ]

    a = to_unit_vector(*point_a)
    b = to_unit_vector(*point_b)
    return round(
        2 * math.atan2(math.dist(a, b), math.dist(a, [-x for x in b])) * 6371, 2
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_nodes(df: DataFrame, name: str) -> list:
    """Return the physical plan nodes named `name`. Requires AQE to be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
    return [node for node in nodes if node.nodeName() == name]
