"""Turn raw logs into event rows for any event spec.

Each spec is compiled on the driver into column expressions: which logs it
matches, why a matching log cannot be decoded, and the value of every input.
The log table itself is only ever scanned and filtered by Spark, once for all
specs in the multi-spec functions, so the work is a map-side pass plus a
de-duplication shuffle on ``(block_number, log_index)`` of matching rows only.

Rules (public Solidity ABI encoding):

* indexed inputs take ``topics[1..]`` in order, the others consecutive
  64-digit data words;
* an address is the last 20 bytes of its word;
* signed integers are two's complement;
* a log decodes when it has exactly ``1 + indexed`` topics, all 32-byte hex
  words, and exactly one data word per other input.

Rejected logs carry the first failing reason: ``topic_count``, ``bad_hex``,
``data_length`` or ``out_of_range`` (an int24/uint24/uint8 outside its type,
a uint128 of 10^38 or more, or a tokenId above 2^63 - 1).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import abi
from .specs import SMALL_INT_TYPES, AbiInput, EventSpec, snake_case

LOG_KEY = ["block_number", "log_index"]
RAW_LOG_COLUMNS = ["block_number", "block_timestamp", "transaction_hash", "log_index", "address", "topics", "data"]


def prefilter(logs: DataFrame, topics: list[str]) -> DataFrame:
    """Keep logs whose stored ``topic0`` is one of ``topics``, when the input has that column.

    Cleaned log tables carry a lower-case top-level ``topic0``; an equality on
    it reaches the Parquet reader, unlike a predicate on ``topics[0]``.
    """
    return logs.where(F.col("topic0").isin(*topics)) if "topic0" in logs.columns else logs


def normalize_logs(logs: DataFrame) -> DataFrame:
    """Lower-case the emitter, topics and data so hex case never matters."""
    return logs.select(
        "block_number",
        "block_timestamp",
        "log_index",
        F.lower("address").alias("address"),
        abi.lower_topics(F.col("topics")).alias("topics"),
        F.lower("data").alias("data"),
    )


def topic0() -> Column:
    return F.get(F.col("topics"), 0)


def _word(from_topics: bool, slot: int) -> str:
    return abi.topic_word_sql("topics", slot) if from_topics else abi.data_word_sql("data", slot)


def matches(spec: EventSpec) -> Column:
    """The log carries the spec's topic and, when it names one, comes from its contract."""
    cond = topic0() == F.lit(spec.topic)
    if spec.contract_address:
        cond = cond & (F.col("address") == F.lit(spec.contract_address))
    return cond


def _bits(abi_type: str) -> int:
    """Width of an ``intN`` / ``uintN`` type; a bare ``int`` or ``uint`` is 256 bits."""
    digits = abi_type[4:] if abi_type.startswith("uint") else abi_type[3:]
    return int(digits or 256)


def _out_of_range(inp: AbiInput, w: str) -> Column | None:
    t = inp.type
    if t in SMALL_INT_TYPES:
        bits = _bits(t)
        return ~(abi.uint_fits(w, bits) if t.startswith("u") else abi.int_fits(w, bits))
    if t == "uint128":
        return ~abi.uint128_fits_decimal(w)
    if inp.name == "tokenId" and t.startswith("uint"):
        return ~abi.uint63_fits(w)
    return None


def log_checks() -> list[Column]:
    """Per-log shape facts shared by every spec: topic count, hex validity, data length."""
    topics, data = F.col("topics"), F.col("data")
    hex_ok = abi.data_is_hex(data) & F.coalesce(abi.topics_are_words(topics), F.lit(False))
    return [F.size(topics).alias("_ntopics"), hex_ok.alias("_hex_ok"), F.length(data).alias("_dlen")]


def reject_reason(spec: EventSpec, checked: bool = False) -> Column:
    """First reason a matching log cannot be decoded, NULL when it decodes.

    With ``checked`` the shape facts are read from :func:`log_checks` columns
    computed once per log instead of once per spec.
    """
    topics, data = F.col("topics"), F.col("data")
    if checked:
        ntopics, hex_ok, dlen = F.col("_ntopics"), F.col("_hex_ok"), F.col("_dlen")
    else:
        ntopics, dlen = F.size(topics), F.length(data)
        hex_ok = abi.data_is_hex(data) & F.coalesce(abi.topics_are_words(topics), F.lit(False))
    checks = [c for c in (_out_of_range(inp, _word(t, s)) for _, inp, t, s in spec.slots()) if c is not None]
    out_of_range = reduce(lambda a, b: a | b, checks) if checks else F.lit(False)
    return (
        F.when(ntopics != 1 + len(spec.indexed), F.lit("topic_count"))
        .when(~hex_ok, F.lit("bad_hex"))
        .when(dlen != 2 + 64 * len(spec.non_indexed), F.lit("data_length"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def typed_value(inp: AbiInput, w: str) -> Column:
    """Value of one input in its typed-table type (see ``specs.spark_type``)."""
    t = inp.type
    if t == "address":
        return abi.address(w)
    if t in SMALL_INT_TYPES:
        bits = _bits(t)
        v = abi.uint_small(w, bits) if t.startswith("u") else abi.int_small(w, bits)
        return v.cast("int")
    if t == "uint128":
        return abi.uint128_decimal(w)
    if t == "bool":
        return ~abi.is_zero(w)
    if t.startswith("uint"):
        return abi.uint_text(w)
    if t.startswith("int"):
        return abi.int_text(w)
    return F.concat(F.lit("0x"), F.expr(w))


def decode_event(logs: DataFrame, spec: EventSpec, keep_invalid: bool = False, dedupe: bool = True,
                 as_strings: bool = False) -> DataFrame:
    """Typed table of one event: log key, time, lower-cased emitter and one column per input.

    Exact repeats of a log count once (unless ``dedupe`` is off, for callers
    whose aggregation is already insensitive to repeats). Logs that cannot be
    decoded are dropped unless ``keep_invalid``, in which case a ``reason``
    column says why. With ``as_strings`` every input is text, as in the
    long form. ``logs`` may also be a table of :func:`route_events`, whose
    rows are decoded already.
    """
    if is_routed(logs):
        name = snake_case(spec.event_name)
        return logs.where(F.col("event") == name).select(*EVENT_KEY, f"{name}.*")
    value = (lambda inp, w: text_by_type(w, F.lit(inp.type))) if as_strings else typed_value
    fields = [v.alias(name) for name, v in decoded_fields(spec, value).items()]
    df = normalize_logs(prefilter(logs, [spec.topic])).where(matches(spec)).select(
        "block_number", "log_index", "block_timestamp", "address", reject_reason(spec).alias("reason"), *fields
    )
    if not keep_invalid:
        df = df.where(F.col("reason").isNull()).drop("reason")
    # Rows sharing a log key are exact copies: a hash-based distinct removes them without sorting.
    return df.distinct() if dedupe else df


_INPUT_META = "array<struct<position:int,input_name:string,input_type:string,from_topics:boolean,slot:int>>"


def _input_meta(spec: EventSpec) -> Column:
    """Where each input of the spec lives: topic index or data word index."""
    return F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"), F.lit(inp.name).alias("input_name"), F.lit(inp.type).alias("input_type"),
                F.lit(t).alias("from_topics"), F.lit(slot).alias("slot"),
            )
            for pos, inp, t, slot in spec.slots()
        ]
    ).cast(_INPUT_META)


def _by_spec(values: list[Column]) -> Column:
    """The value of the log's own spec (``_spec`` is its index in the spec list)."""
    out = None
    for i, v in enumerate(values):
        out = F.when(F.col("_spec") == i, v) if out is None else out.when(F.col("_spec") == i, v)
    return out


def text_by_type(w: str, abi_type: Column) -> Column:
    """Text value of a word whose ABI type is only known per row."""
    return (
        F.when(abi_type == "address", abi.address(w))
        .when(abi_type.startswith("uint"), abi.uint_text(w))
        .when(abi_type.startswith("int"), abi.int_text(w))
        .when(abi_type == "bool", F.when(abi.is_zero(w), F.lit("false")).otherwise(F.lit("true")))
        .otherwise(F.concat(F.lit("0x"), F.expr(w)))
    )


def matched_logs(logs: DataFrame, specs: list) -> DataFrame:
    """Each log once per spec that it matches, in one pass; ``_spec`` is the spec's place in the list.

    Needs only a spec's ``topic`` and ``contract_address``.
    """
    topics = sorted({s.topic for s in specs})
    hits = F.filter(F.array(*[F.when(matches(s), F.lit(i)) for i, s in enumerate(specs)]), lambda m: m.isNotNull())
    return (
        normalize_logs(prefilter(logs, topics))
        .where(topic0().isin(*topics))
        .select("block_number", "log_index", "block_timestamp", "address", "topics", "data", F.explode(hits).alias("_spec"))
        .distinct()
    )


def match_all(logs: DataFrame, specs: list[EventSpec], with_payload: bool = False) -> DataFrame:
    """One row per (spec, matching log) in a single pass over ``logs``.

    Columns: protocol, event_name, block_number, log_index, block_timestamp,
    address and reason; with ``with_payload`` also the lower-cased topics and
    data and ``_spec``, the index of the matched spec, for :func:`long_form`.
    A log matching several protocols appears once for each. Exact repeats of
    a log count once.

    Each log is checked for shape once; it is then exploded over the indexes
    of the specs it matches, de-duplicated, and only its own spec's reason is
    evaluated, selected by a ``CASE`` on the spec index.
    """
    matched = matched_logs(logs, specs).select("*", *log_checks())
    cols = [
        _by_spec([F.lit(s.protocol) for s in specs]).alias("protocol"),
        _by_spec([F.lit(s.event_name) for s in specs]).alias("event_name"),
        "block_number", "log_index", "block_timestamp", "address",
        _by_spec([reject_reason(s, checked=True) for s in specs]).alias("reason"),
    ]
    if with_payload:
        cols += ["topics", "data", "_spec"]
    return matched.select(*cols)


def long_form(matched: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Decodable rows of :func:`match_all` (with payload) as one row per input, values as text.

    Rows are exploded over their spec's input layout first, so a single
    type-dispatched expression decodes every input of every spec.
    """
    ok = matched.where(F.col("reason").isNull() | (F.col("reason") == "out_of_range"))
    rows = ok.select(
        "protocol", "event_name", "block_number", "log_index", "topics", "data",
        F.inline(_by_spec([_input_meta(s) for s in specs])),
    )
    word = F.when(F.col("from_topics"), F.expr(abi.topic_word_sql("topics", "slot"))).otherwise(
        F.expr(abi.data_word_sql("data", "slot"))
    )
    return rows.withColumn("_w", word).select(
        "protocol", "event_name", "block_number", "log_index", "position", "input_name", "input_type",
        text_by_type("_w", F.col("input_type")).alias("value"),
    )


def decode_events_long(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Every decodable log of every spec, one row per decoded input, values as text."""
    return long_form(match_all(logs, specs, with_payload=True), specs)


def decode_rejects(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Logs that match a spec but cannot be decoded, with the first failing reason."""
    return match_all(logs, specs).where(F.col("reason").isNotNull()).select(
        "protocol", "event_name", "block_number", "log_index", "reason"
    )


def decoded_fields(spec: EventSpec, value=typed_value) -> dict[str, Column]:
    """The spec's inputs as columns, keyed by snake-case column name.

    An event with an indexed sender ``from`` also gets ``is_mint``: whether that whole topic
    is zero, which the 20 bytes of the decoded address can't tell.
    """
    fields = {snake_case(inp.name): value(inp, _word(t, s)) for _, inp, t, s in spec.slots()}
    for _, inp, from_topics, slot in spec.slots():
        if inp.name == "from" and from_topics:
            fields["is_mint"] = abi.is_zero(_word(True, slot))
    return fields


# Rows of a routed table that did not decode stand under this name.
REJECTS = "rejects"
EVENT_KEY = ["block_number", "log_index", "block_timestamp", "address"]


def route_events(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """All given events in one table: each log's values in the struct column named for its event.

    ``event`` is that column's name (the event's in snake case); the other struct columns are
    NULL. A log that can't be decoded has ``event`` = ``rejects``, its event in ``event_name`` and
    the first ``reason``. Exact repeats appear once. The specs' event names must differ.
    :func:`decode_event` and :func:`signed_moves` read the saved table in place of logs.

    Each event has a branch of its own, small enough for generated code; give it the logs of
    :func:`logs.selected_logs`, saved, of which a branch reads only its topic's row groups.
    """
    names = [snake_case(s.event_name) for s in specs]
    if len(set(names)) < len(names) or REJECTS in names:
        raise ValueError(f"event names must differ from each other and from {REJECTS!r}: {names}")
    out = None
    for spec, name in zip(specs, names):
        rows = decode_event(logs, spec, keep_invalid=True)
        ok = F.col("reason").isNull()
        one = rows.select(
            F.when(ok, F.lit(name)).otherwise(F.lit(REJECTS)).alias("event"), F.lit(spec.event_name).alias("event_name"),
            *EVENT_KEY, "reason", F.when(ok, F.struct(*[c for c in rows.columns if c not in (*EVENT_KEY, "reason")])).alias(name),
        )
        out = one if out is None else out.unionByName(one, allowMissingColumns=True)
    return out


def route_in_one_pass(logs: DataFrame, inputs: list[tuple[EventSpec, list[str]]]) -> DataFrame:
    """Decodable logs of several events, laid out as by :func:`route_events`, from a single read of ``logs``.

    Each event comes with the names of the fields to decode. Repeats stay in. This suits logs that
    can't be saved first, such as a stream, which each branch of a plan would read again.
    """
    named = [(snake_case(spec.event_name), spec, fields) for spec, fields in inputs]
    topics = [spec.topic for _, spec, _ in named]
    hits = F.filter(F.array(*[F.when(matches(spec), F.lit(name)) for name, spec, _ in named]), lambda m: m.isNotNull())
    rows = normalize_logs(prefilter(logs, topics)).where(topic0().isin(*topics)).select(*EVENT_KEY, "topics", "data", F.explode(hits).alias("event"))
    reasons, structs = [], []
    for name, spec, fields in named:
        own, values = F.col("event") == name, decoded_fields(spec)
        reasons.append(F.when(own, reject_reason(spec)))
        structs.append(F.when(own, F.struct(*[values[f].alias(f) for f in fields])).alias(name))
    return rows.where(F.coalesce(*reasons).isNull()).select("event", *EVENT_KEY, *structs)


def is_routed(logs: DataFrame) -> bool:
    """Whether these are decoded rows of :func:`route_events` or :func:`route_in_one_pass` rather than raw logs."""
    return "event" in logs.columns


def signed_moves(logs: DataFrame, plus: EventSpec, minus: EventSpec, keys: list[str], plus_amount: str,
                 minus_amount: str) -> DataFrame:
    """Decodable logs of two opposite events in one pass, with a signed ``liquidity``.

    Rows carry the log key, time, the lower-cased emitter, ``keys`` and the
    amount, positive for ``plus`` and negative for ``minus``. Repeats are not
    removed here, so the caller chooses where to de-duplicate (once per batch
    job, or in a streaming state store).
    """
    if is_routed(logs):
        p, m = snake_case(plus.event_name), snake_case(minus.event_name)
        amount = F.coalesce(F.col(p)[plus_amount], -F.col(m)[minus_amount]).cast("decimal(38,0)")
        return logs.where(F.col("event").isin(p, m)).select(
            "block_number", "log_index", "block_timestamp", "address",
            *[F.coalesce(F.col(p)[k], F.col(m)[k]).alias(k) for k in keys], amount.alias("liquidity"),
        )
    fp, fm = decoded_fields(plus), decoded_fields(minus)
    is_plus = matches(plus)
    ok = F.when(is_plus, reject_reason(plus).isNull()).when(matches(minus), reject_reason(minus).isNull()).otherwise(False)
    amount = F.when(is_plus, fp[plus_amount]).otherwise(-fm[minus_amount]).cast("decimal(38,0)")
    return (
        normalize_logs(prefilter(logs, [plus.topic, minus.topic]))
        .where(is_plus | matches(minus))
        .select(
            "block_number", "log_index", "block_timestamp", "address",
            *[F.when(is_plus, fp[k]).otherwise(fm[k]).alias(k) for k in keys],
            amount.alias("liquidity"),
            ok.alias("_ok"),
        )
        .where(F.col("_ok"))
        .drop("_ok")
    )
