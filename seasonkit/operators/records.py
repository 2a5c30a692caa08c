"""JSON responses read on the executors, every value kept as written.

Spark's JSON functions rewrite numbers (``12.10`` to ``12.1``) and bound the
size and depth of a document, so bodies are read by the standard ``json``
module inside ``mapInArrow`` stages.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with each task: executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Flattened fields of one record, in the order of its text.
FIELDS_TYPE = "array<struct<name:string,value:string>>"
_FIELDS_ARROW = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))

_LONGEST = 2**63 - 1
_RECORDS_PER_BATCH = 10_000


class Number(str):
    """A JSON number as written."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _load(body: str) -> object:
    # The parser reads some 10,000 levels; writing nested arrays back as text takes a frame for each.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 40_000))
    return json.loads(body, parse_int=Number, parse_float=Number, parse_constant=_refuse)


def _json_text(value: object) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join([_json_text(v) for v in value]) + "]"
    if isinstance(value, dict):
        return "{" + ",".join([f"{_json_text(k)}:{_json_text(v)}" for k, v in value.items()]) + "}"
    return json.dumps(value, ensure_ascii=False)


def _storable(text: str) -> str:
    """Half a surrogate pair, which JSON can escape but UTF-8 cannot hold, becomes ``?``."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def flatten_record(record: object) -> list[dict]:
    """``name`` and ``value`` of every field of a JSON object.

    Nested objects give dotted names (``Team.Code``) at any depth.  Strings are
    unquoted, numbers stay as written, arrays are JSON text and ``null`` is
    ``None``.  Anything but an object has no fields.
    """
    fields: list[dict] = []
    waiting = [("", iter(record.items()))] if isinstance(record, dict) else []
    while waiting:
        prefix, items = waiting[-1]
        for name, value in items:
            if isinstance(value, dict):
                waiting.append((f"{prefix}{name}.", iter(value.items())))
                break
            if value is not None:
                value = _storable(value if isinstance(value, str) else _json_text(value))
            fields.append({"name": _storable(prefix + name), "value": value})
        else:
            waiting.pop()
    return fields


def check_envelope(body: str | None) -> dict:
    """``fault`` (``not_json``, ``too_deep``, ``bad_envelope`` or ``None``), ``total`` and ``data_count`` of a body."""
    nothing = {"fault": None, "total": None, "data_count": None}
    if body is None:
        return nothing
    try:
        envelope = _load(body)
    except ValueError:
        return nothing | {"fault": "not_json"}
    except RecursionError:
        return nothing | {"fault": "too_deep"}
    total, data = (envelope.get("Total"), envelope.get("Data")) if isinstance(envelope, dict) else (None, None)
    if not isinstance(total, Number) or not isinstance(data, list):
        return nothing | {"fault": "bad_envelope"}
    size = float(total)
    whole = int(Decimal(total)) if abs(size) < _LONGEST else _LONGEST if size > 0 else -_LONGEST
    return {"fault": None, "total": whole, "data_count": len(data)}


_CHECK_ARROW = pa.struct([("fault", pa.string()), ("total", pa.int64()), ("data_count", pa.int64())])


def with_envelope(responses: DataFrame, body: str) -> DataFrame:
    """Replace the column ``body`` by ``_envelope``, the result of ``check_envelope``."""
    kept = responses.drop(body)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checks = [check_envelope(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(checks, _CHECK_ARROW)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "_envelope"])

    schema = kept.select("*", F.lit(None).cast("struct<fault:string,total:bigint,data_count:bigint>").alias("_envelope")).schema
    return responses.select(*kept.columns, body).mapInArrow(run, schema)


def explode_records(responses: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of ``Data`` of usable responses: the other columns,
    ``record_index`` and the flattened ``fields``."""
    kept = responses.drop(body)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = _load(batch.column(batch.num_columns - 1)[row].as_py())["Data"]
                for start in range(0, len(data), _RECORDS_PER_BATCH):
                    part = data[start : start + _RECORDS_PER_BATCH]
                    same = [column.take(pa.array([row] * len(part))) for column in batch.columns[:-1]]
                    places = pa.array(range(start, start + len(part)), pa.int32())
                    fields = pa.array(map(flatten_record, part), _FIELDS_ARROW)
                    yield pa.RecordBatch.from_arrays([*same, places, fields], names=[*batch.schema.names[:-1], "record_index", "fields"])

    schema = kept.select("*", F.lit(None).cast("int").alias("record_index"), F.lit(None).cast(FIELDS_TYPE).alias("fields")).schema
    return responses.select(*kept.columns, body).mapInArrow(run, schema)
