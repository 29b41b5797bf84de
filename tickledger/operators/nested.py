"""Decode events whose arguments are text, byte strings, arrays or tuples.

An event's definition is compiled into one SQL expression over the log's bytes.
It follows each offset to its content and yields an array with one entry per
single value, so decoding is a map-side pass in the JVM, however deep the types
nest. Every position is checked against the length of the data first; an
argument that leads outside it yields an entry without a path, and the whole log
is dropped.

The encoding is the public contract ABI: a value of fixed size lies in place, any
other leaves the offset of its content there, counted from the start of the tuple
or array around it. Content of an array or text starts with its length.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import abi
from .decode import matched_logs, text_by_type

WORD = 32


@dataclass(frozen=True)
class AbiType:
    """``kind`` is ``word``, ``bytes``, ``array`` or ``tuple``; ``length`` is that of an array of fixed length."""

    name: str
    kind: str
    parts: tuple[tuple[str, AbiType], ...] = ()
    length: int | None = None

    @property
    def dynamic(self) -> bool:
        """Whether its content lies elsewhere, at an offset."""
        if self.kind == "array" and self.length == 0:
            return False
        return self.kind == "bytes" or (self.kind == "array" and self.length is None) or any(t.dynamic for _, t in self.parts)

    @property
    def size(self) -> int:
        """Bytes that it takes up in place."""
        if self.kind == "word" or self.dynamic:
            return WORD
        return sum(t.size for _, t in self.parts) * (self.length if self.kind == "array" else 1)


def parse_type(definition: dict) -> AbiType:
    """The type of an input or component of an event's definition."""
    name = definition["type"]
    outer = re.fullmatch(r"(.+)\[(\d*)\]", name)
    if outer:
        element = parse_type({**definition, "type": outer[1]})
        return AbiType(name, "array", (("", element),), int(outer[2]) if outer[2] else None)
    if name == "tuple":
        return AbiType(name, "tuple", tuple((c.get("name") or "", parse_type(c)) for c in definition.get("components") or []))
    if name in ("string", "bytes"):
        return AbiType(name, "bytes")
    if re.fullmatch(r"address|bool|function|u?int\d*|bytes\d+", name):
        return AbiType(name, "word")
    raise ValueError(f"unknown ABI type {name!r}")


@dataclass(frozen=True)
class NestedSpec:
    event_name: str
    topic: str
    contract_address: str | None
    inputs: tuple[tuple[str, AbiType, bool], ...] = field(default=())
    """Name, type and whether it is indexed, in declaration order."""

    @property
    def n_indexed(self) -> int:
        return sum(indexed for *_, indexed in self.inputs)


def load_nested_specs(payload_specs: DataFrame) -> list[NestedSpec]:
    """Event definitions, a few rows of configuration, for the compiler."""
    specs = []
    for r in payload_specs.select("event_name", "topic", "contract_address", "abi").distinct().collect():
        inputs = tuple((i.get("name") or "", parse_type(i), bool(i.get("indexed"))) for i in json.loads(r.abi).get("inputs") or [])
        specs.append(NestedSpec(r.event_name, r.topic.lower(), r.contract_address.lower() if r.contract_address else None, inputs))
    return sorted(specs, key=lambda s: (s.event_name, s.topic, s.contract_address or ""))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _one(path: str, name: str, form: str, raw: str) -> str:
    return f"array(named_struct('path', {path}, 'type', {_text(name)}, 'form', {_text(form)}, 'raw', {raw}))"


_BROKEN = "array(named_struct('path', string(null), 'type', '', 'form', '', 'raw', binary(null)))"
_NONE = "filter({}, x -> false)".format(_BROKEN)


def _word_value(t: AbiType, word: str) -> tuple[str, str]:
    """How to write a word's value as text, and the bytes to write: only those its type uses."""
    digits = re.search(r"\d+$", t.name)
    if t.name.startswith(("uint", "int")):
        n = int(digits[0]) // 8 if digits else WORD
        low = f"substring({word}, {WORD + 1 - n}, {n})"
        if n == WORD:
            return ("uint" if t.name[0] == "u" else "int"), word
        if t.name[0] == "u":
            return "uint", f"concat(X'{'00' * (WORD - n)}', {low})"
        sign = f"if(substring({low}, 1, 1) >= X'80', X'{'ff' * (WORD - n)}', X'{'00' * (WORD - n)}')"
        return "int", f"concat({sign}, {low})"
    if t.name in ("address", "bool"):
        return t.name, word
    return "bytes", f"substring({word}, 1, {24 if t.name == 'function' else int(digits[0])})"


class _Compiler:
    """Writes the expression for an event's arguments over the columns ``bytes`` and ``n_bytes``."""

    def __init__(self) -> None:
        self._names = (f"v{i}" for i in itertools.count())

    def _with(self, value: str, body: Callable[[str], str]) -> str:
        """``body`` of a name that stands for ``value``, which is computed once."""
        name = next(self._names)
        return f"flatten(transform(array({value}), {name} -> {body(name)}))"

    @staticmethod
    def _number(at: str) -> str:
        """The offset or length at a position; null if it lies outside the data or can't be right."""
        small = f"substring(bytes, int({at}) + 1, 28) = X'{'00' * 28}'"
        return f"if({at} + {WORD} <= n_bytes and {small}, bigint(conv(hex(substring(bytes, int({at}) + 29, 4)), 16, 10)), null)"

    def values(self, t: AbiType, at: str, base: str, path: str) -> str:
        """All single values of the argument at ``at``, in a tuple or array whose content starts at ``base``."""
        if t.kind == "word":
            form, raw = _word_value(t, f"substring(bytes, int({at}) + 1, {WORD})")
            return f"if({at} + {WORD} <= n_bytes, {_one(path, t.name, form, raw)}, {_BROKEN})"
        if t.dynamic:
            return self._with(f"{base} + {self._number(at)}", lambda start: self._content(t, start, path))
        return self._content(t, at, path)

    def _content(self, t: AbiType, start: str, path: str) -> str:
        if t.kind == "bytes":
            def content(n: str) -> str:
                raw = f"substring(bytes, int({start}) + {WORD + 1}, int({n}))"
                fits = f"{start} + {WORD} + {n} <= n_bytes"
                if t.name == "string":
                    fits += f" and is_valid_utf8(string({raw}))"
                return f"if({fits}, {_one(path, t.name, t.name, raw)}, {_BROKEN})"

            return self._with(self._number(start), content)
        if t.kind == "tuple":
            values, at = [], 0
            for name, part in t.parts:
                values.append(self.values(part, f"({start} + {at})", start, f"concat({path}, {_text('.' + name)})"))
                at += part.size
            return f"concat({', '.join(values)})" if values else _NONE
        element = t.parts[0][1]

        def elements(first: str, n: str) -> str:
            i = next(self._names)
            value = self.values(element, f"({first} + {i} * {element.size})", first, f"concat({path}, '[', {i}, ']')")
            # An element takes up a word or more, so no count can exceed what the data holds.
            fits = f"{first} + {n} * {max(element.size, WORD if t.length is None else 0)} <= n_bytes"
            some = f"if({fits}, flatten(transform(sequence(0L, {n} - 1), {i} -> {value})), {_BROKEN})"
            return f"if({n} = 0, {_one(path, t.name, 'bytes', 'binary(null)')}, {some})"

        if t.length is None:
            return self._with(self._number(start), lambda n: elements(f"({start} + {WORD})", n))
        return elements(start, f"{t.length}L")


def event_values(spec: NestedSpec) -> str:
    """SQL for the single values of the event's arguments: an array of ``path``, ``type``, ``form`` and ``raw``."""
    compiler, values, topic, at = _Compiler(), [], 0, 0
    for name, t, indexed in spec.inputs:
        if indexed:
            topic += 1
            word = f"unhex({abi.topic_word_sql('topics', topic)})"
            # Of anything larger than a word, the topic only holds a hash.
            form, raw = _word_value(t, word) if t.kind == "word" else ("bytes", word)
            values.append(_one(_text(name), t.name, form, raw))
        else:
            values.append(compiler.values(t, f"{at}L", "0L", _text(name)))
            at += t.size
    if not values:
        return _NONE
    # Decided here rather than in a filter, which Spark would move down and so decode each log twice.
    found = f"concat({', '.join(values)})"
    return f"flatten(transform(array({found}), found -> if(exists(found, x -> x.path is null), filter(found, x -> false), found)))"


def decode_nested_events(logs: DataFrame, specs: list[NestedSpec]) -> DataFrame:
    """One row per matching log and single value, with the value's path, ABI type and text.

    Letter case of hex never matters, and repeated logs count once. An empty array
    is one row without a value. A log gives no rows if its topics don't fit the
    definition, its data isn't whole bytes in hex, content reaches past the data, or
    a text isn't UTF-8.
    """
    if not specs:
        return logs.sparkSession.createDataFrame([], "event_name string, block_number long, log_index long, path string, type string, value string")
    matched = matched_logs(logs, specs)
    whole = abi.data_is_hex(F.col("data")) & (F.length("data") % 2 == 0) & abi.topics_are_words(F.col("topics"))
    read = matched.where(whole).withColumn("bytes", F.unhex(F.substr("data", F.lit(3)))).withColumn("n_bytes", F.length("bytes").cast("long"))
    names, values = F.lit(None).cast("string"), None
    for i, s in enumerate(specs):
        own = F.col("_spec") == i
        names = F.when(own, F.lit(s.event_name)).otherwise(names)
        fits = own & (F.size("topics") == 1 + s.n_indexed)
        values = F.when(fits, F.expr(event_values(s))) if values is None else values.when(fits, F.expr(event_values(s)))
    decoded = read.select(names.alias("event_name"), "block_number", "log_index", values.alias("values"))
    # An outer inline, since Spark puts a filter on the array before a plain one, and moves it down too.
    rows = decoded.select("event_name", "block_number", "log_index", F.inline_outer("values")).where(F.col("path").isNotNull())
    rows = rows.withColumn("word", F.lower(F.hex("raw")))
    value = F.when(F.col("form") == "string", F.col("raw").cast("string")).otherwise(text_by_type("word", F.col("form")))
    return rows.select("event_name", "block_number", "log_index", "path", "type", value.alias("value"))
