"""Building small source tables for tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from prognos.schemas import SOURCE_SCHEMAS
from prognos.sources import Tables


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, name: str, rows: list[dict]):
    """Rows given as dicts; columns left out are NULL."""
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows: list[dict]) -> Tables:
    """A full table set; tables not given are empty."""
    return Tables.of(spark, {name: frame(spark, name, rows.get(name, [])) for name in SOURCE_SCHEMAS})
