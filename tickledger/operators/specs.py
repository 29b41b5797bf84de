"""Event specs: which logs a protocol decodes and how their arguments are typed.

An event spec row names a protocol, an event, the event's signature topic
(``topics[0]``), an optional emitting contract (NULL means any emitter), a
start date and the ABI inputs in declaration order. Indexed inputs take
``topics[1..]`` in order; the others take consecutive 32-byte data words.

Specs are configuration, a handful of rows per protocol. They are read into
:class:`EventSpec` objects on the driver (after a size check) so decoders can
be compiled into plain column expressions. :func:`event_output_schema` derives
the same typing as a Spark job over the spec table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SMALL_INT_TYPES = ("uint8", "uint16", "uint24", "int8", "int16", "int24")


@dataclass(frozen=True)
class AbiInput:
    name: str
    type: str
    indexed: bool


@dataclass(frozen=True)
class EventSpec:
    protocol: str
    event_name: str
    topic: str
    contract_address: str | None
    start_date: object
    inputs: tuple[AbiInput, ...]

    @property
    def indexed(self) -> list[AbiInput]:
        return [i for i in self.inputs if i.indexed]

    @property
    def non_indexed(self) -> list[AbiInput]:
        return [i for i in self.inputs if not i.indexed]

    def slots(self) -> list[tuple[int, AbiInput, bool, int]]:
        """(position, input, from_topics, slot) in declaration order."""
        out, t, d = [], 0, 0
        for pos, inp in enumerate(self.inputs):
            if inp.indexed:
                t += 1
                out.append((pos, inp, True, t))
            else:
                out.append((pos, inp, False, d))
                d += 1
        return out


def snake_case(name: str) -> str:
    """tickLower -> tick_lower, amount0 -> amount_0, sqrtPriceX96 -> sqrt_price_x96."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([a-z])([0-9]+)", r"\1_\2", s)
    return s.lower()


def snake_case_col(name: Column) -> Column:
    """Spark form of :func:`snake_case`."""
    s = F.regexp_replace(name, "([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, "([a-z])([0-9]+)", "$1_$2")
    return F.lower(s)


def spark_type(abi_type: str) -> str:
    """Spark type of a decoded ABI value in the typed event tables."""
    if abi_type in ("address", "string", "bytes", "bytes32"):
        return "string"
    if abi_type == "bool":
        return "boolean"
    if abi_type in SMALL_INT_TYPES:
        return "int"
    if abi_type == "uint128":
        return "decimal(38,0)"
    return "string"


def spark_type_col(abi_type: Column) -> Column:
    """Spark form of :func:`spark_type`."""
    return (
        F.when(abi_type.isin("address", "string", "bytes", "bytes32"), "string")
        .when(abi_type == "bool", "boolean")
        .when(abi_type.isin(*SMALL_INT_TYPES), "int")
        .when(abi_type == "uint128", "decimal(38,0)")
        .otherwise("string")
    )


def load_specs(event_specs: DataFrame, protocol: str | None = None) -> list[EventSpec]:
    """Read spec rows to the driver, one per (protocol, event_name)."""
    df = event_specs
    if protocol is not None:
        df = df.where(F.col("protocol") == protocol)
    df = df.dropDuplicates(["protocol", "event_name"])
    rows = df.collect()
    specs = []
    for r in sorted(rows, key=lambda r: (r["protocol"], r["event_name"])):
        inputs = tuple(AbiInput(i["name"], i["type"], bool(i["indexed"])) for i in r["inputs"])
        specs.append(
            EventSpec(
                protocol=r["protocol"],
                event_name=r["event_name"],
                topic=r["topic"].lower(),
                contract_address=r["contract_address"].lower() if r["contract_address"] else None,
                start_date=r["start_date"],
                inputs=inputs,
            )
        )
    return specs


def find_spec(specs: list[EventSpec], protocol: str, event_name: str) -> EventSpec:
    for s in specs:
        if s.protocol == protocol and s.event_name == event_name:
            return s
    raise KeyError(f"no event spec {protocol}.{event_name}")


def event_output_schema(event_specs: DataFrame) -> DataFrame:
    """Typed output schema of every event table, derived before any log is read."""
    specs = event_specs.dropDuplicates(["protocol", "event_name"])
    return specs.select(
        "protocol", "event_name", F.posexplode("inputs").alias("position", "input")
    ).select(
        "protocol",
        "event_name",
        F.col("position").cast("int").alias("position"),
        snake_case_col(F.col("input.name")).alias("column_name"),
        spark_type_col(F.col("input.type")).alias("spark_type"),
    )
