"""Log selection and traffic census over raw chain logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import abi
from ..functions.time import between
from .decode import RAW_LOG_COLUMNS, prefilter
from .specs import EventSpec


def _topic0_lower() -> Column:
    return F.lower(F.get(F.col("topics"), 0))


def protocol_logs(logs: DataFrame, specs: list[EventSpec], use_contracts: bool, last=None, next_=None) -> DataFrame:
    """A window's logs that a protocol's specs name, with columns as stored.

    A log is kept when topics[0] equals a spec topic (hex case ignored) and,
    if ``use_contracts`` and the spec names a contract, the lower-cased
    emitter equals it. Exact repeats appear once. Payloads are not checked.
    """
    terms = []
    for s in specs:
        t = _topic0_lower() == F.lit(s.topic)
        if use_contracts and s.contract_address:
            t = t & (F.lower(F.col("address")) == F.lit(s.contract_address))
        terms.append(t)
    cond = reduce(lambda a, b: a | b, terms) & (F.size("topics") > 0)
    return between(logs, last, next_).where(cond).select(*RAW_LOG_COLUMNS).distinct()


def selected_logs(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """The given events' logs in the layout of :func:`with_topic0`, sorted so that each event's lie together.

    Saved once, this table stands in for the logs in a job that decodes several kinds of
    events: the logs are scanned once, and each decoder then reads the row groups of its topic.
    """
    topics = sorted({s.topic for s in specs})
    own = prefilter(logs, topics).where(_topic0_lower().isin(*topics))
    return own.select(*RAW_LOG_COLUMNS).withColumn("topic0", _topic0_lower()).sortWithinPartitions("topic0")


def core_filtered_logs(logs: DataFrame, specs: list[EventSpec], last, next_) -> DataFrame:
    """Mint, Burn, Swap and PoolCreated logs from any contract in ``(last, next]``."""
    return protocol_logs(logs, specs, use_contracts=False, last=last, next_=next_)


def nft_filtered_logs(logs: DataFrame, specs: list[EventSpec], last, next_) -> DataFrame:
    """The NFT protocol's logs in ``(last, next]``, honouring each spec's emitter."""
    return protocol_logs(logs, specs, use_contracts=True, last=last, next_=next_)


def event_topic_census(logs: DataFrame, specs: list[EventSpec]) -> DataFrame:
    """Per UTC day, topic0 and topic count: distinct logs, distinct emitters, and whether a spec knows the topic."""
    known = sorted({s.topic for s in specs})
    d = logs.select(
        "block_number", "log_index",
        F.to_date("block_timestamp").alias("day"),
        _topic0_lower().alias("topic0"),
        F.size("topics").cast("int").alias("topic_count"),
        F.lower("address").alias("emitter"),
    ).distinct()
    return d.groupBy("day", "topic0", "topic_count").agg(
        F.count(F.lit(1)).alias("logs"), F.countDistinct("emitter").alias("emitters")
    ).select("day", "topic0", "topic_count", "logs", "emitters", F.coalesce(F.col("topic0").isin(*known), F.lit(False)).alias("known"))


def malformed_reason(logs: DataFrame) -> Column:
    """Why a raw log is malformed, NULL when it is well formed."""
    data_ok = F.col("data").isNotNull() & F.col("data").rlike("^0x([0-9a-fA-F]{64})*$")
    topics_ok = F.coalesce(F.forall("topics", lambda t: t.rlike("^0x[0-9a-fA-F]{64}$")), F.lit(False))
    return F.when(~data_ok, F.lit("bad_data")).when(~topics_ok, F.lit("bad_topic"))


def with_topic0(clean: DataFrame) -> DataFrame:
    """Add a top-level ``topic0`` and the UTC ``block_date`` for the stored layout.

    Stored partitioned by ``block_date`` and sorted by ``topic0`` within each
    file, a day's scan prunes partitions and an event's scan skips row groups
    by ``topic0`` statistics; the decoders filter on ``topic0`` whenever their
    input carries it.
    """
    return clean.withColumn("topic0", F.get(F.col("topics"), 0)).withColumn("block_date", F.to_date("block_timestamp"))


def clean_chain_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed logs once each with hex lower-cased, and the malformed rows with a reason."""
    tagged = logs.withColumn("reason", malformed_reason(logs))
    clean = tagged.where(F.col("reason").isNull()).select(
        "block_number", "block_timestamp", "transaction_hash", "log_index",
        F.lower("address").alias("address"), abi.lower_topics(F.col("topics")).alias("topics"), F.lower("data").alias("data"),
    ).distinct()
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine
