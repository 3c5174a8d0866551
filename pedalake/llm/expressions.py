"""Helpers for building large column expressions."""

import hashlib
import threading
from collections.abc import Callable
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_declared_variables: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_declaration_lock = threading.Lock()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def large_literal(spark: SparkSession, elements: pa.Array) -> Column:
    """Return a constant array column for DataFrames of ``spark``, backed by a session variable named by content hash.

    The optimizer constant-folds it into a packed literal. Unlike a ``lit`` array, it isn't printed in full in every
    plan string that Spark retains, and it is sent to tasks as one byte buffer instead of an object per element.
    """
    batch = pa.record_batch(
        {"value": pa.ListArray.from_arrays([0, len(elements)], elements)}
    )
    digest = hashlib.sha256(
        str(elements.type).encode() + batch.serialize().to_pybytes()
    ).hexdigest()
    name = f"pedalake_{digest[:32]}"
    with _declaration_lock:
        if name not in _declared_variables.setdefault(spark, set()):
            df = spark.createDataFrame(pa.table(batch))
            spark.sql(
                f"DECLARE OR REPLACE VARIABLE {name} {df.schema['value'].dataType.simpleString()}"
            )
            spark.sql(f"SET VARIABLE {name} = (SELECT value FROM {{table}})", table=df)
            _declared_variables[spark].add(name)
    return F.col(name)
