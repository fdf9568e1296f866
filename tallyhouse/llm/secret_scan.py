"""Incremental secret scanning across every version of every file.

Each distinct text (a *blob*) is identified by its SHA-256, and each rule by a hash of its
definition (its *version*). The ledger is a Parquet directory that records which rule versions have
run on which blobs, along with their findings. It stores offsets, never the secrets. A scan runs
only the (blob, version) pairs missing from the ledger, so a new commit scans only its new blobs
and a rule change reruns only that rule.

Later scans never invalidate a ledger row. Partial or duplicate appends are therefore harmless, and
an interrupted scan is safe to retry.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import spread, text_or_empty
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.folders import list_names
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.tables import empty_table

LEDGER_SCHEMA = (
    "blob binary, versions array<string>, "
    "findings array<struct<version: string, start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret: a Java regex matched left to right without overlap.

    The secret is capture group ``group``, which must end the match; use a lookahead for trailing
    context. Secrets shorter than ``min_length`` are skipped. A finding spans the secret, or the
    entire match if ``whole_match`` is set. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with a standard format: PEM private keys, JSON web tokens and passwords in URLs.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s:/@]++)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_history(
    history: DataFrame,
    ledger_path: str,
    location_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return the findings for every row of ``history``.

    Each row is one version of a file: its ``text`` and the ``location_cols`` that identify it, such
    as a path and a commit. The result has those columns in a ``place`` struct, the ``blob`` hash in
    hexadecimal and ``findings``, an array of ``start``, ``end`` and ``kind``. Offsets are
    zero-based code point positions with an exclusive end. Findings are sorted by start, then by
    rule order. Clean, empty and null texts get an empty array. Duplicate rows are preserved.
    """

    def with_hashes(df: DataFrame) -> DataFrame:
        return df.select(
            struct(*location_cols).alias("place"),
            unhex(sha2(text_or_empty(), 256)).alias("blob"),
            xxhash64(*location_cols).alias("witness"),
            text_or_empty().alias("text"),
        )

    spark = history.sparkSession
    locations = materialize(with_hashes(history).drop("text"), "blobs")
    pending_scans, metrics = materialize_with_metrics(
        _find_pending_scans(locations, read_ledger(spark, ledger_path), rules),
        "unseen",
        n_blobs=count("*"),
    )
    if metrics["n_blobs"]:
        texts = with_hashes(spread(history)).join(pending_scans, ["blob", "witness"])
        _scan_blobs(texts, rules).write.mode("append").parquet(ledger_path)

    findings = materialize(
        _findings_by_blob(read_ledger(spark, ledger_path), rules), "findings"
    )
    return lookup_join(locations, findings, ["blob"], "left", ["witness"]).select(
        "place",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return a row for each scan of a blob: the rule ``versions`` run, and their ``findings``."""
    if not list_names(spark, ledger_path):
        return empty_table(spark, StructType.fromDDL(LEDGER_SCHEMA))
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def _find_pending_scans(
    locations: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's pending rule ``versions`` and one of its location hashes (``witness``).

    Adding ``witness`` to the join key avoids skew from sending all copies of a blob to one task.
    """
    scanned = ledger.groupBy("blob").agg(
        flatten(collect_list("versions")).alias("seen")
    )
    pending_versions = array_except(_rule_versions(rules), coalesce("seen", array()))
    return (
        locations.groupBy("blob")
        .agg(F.min("witness").alias("witness"))
        .join(scanned, "blob", "left")
        .select("blob", "witness", pending_versions.alias("versions"))
        .where(size("versions") > 0)
    )


def _scan_blobs(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's pending rules and return its ledger row.

    Spark does not report match offsets, so they are computed as running sums of the match and gap
    lengths. This takes linear time even for a text with very many matches.
    """
    key_cols = ["blob", "witness"]
    matches = concat(*[_match_rule(rule) for rule in rules])
    end = F.sum("advance").over(
        Window.partitionBy(*key_cols, "version").orderBy("number")
    )
    finding = struct("version", (col("end") - col("length")).alias("start"), "end")
    return (
        texts.select(*key_cols, "versions", matches.alias("matches"))
        .dropDuplicates(key_cols)
        .select(*key_cols, "versions", inline_outer("matches"))
        .withColumn("end", end)
        .groupBy(*key_cols, "versions")
        .agg(collect_list(when(col("is_secret"), finding)).alias("findings"))
        .drop("witness")
    )


def _match_rule(rule: Rule) -> Column:
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            (length(match.gap) + length(match.whole)).alias("advance"),
            length(match.whole if rule.whole_match else match.secret).alias("length"),
            (length(match.secret) >= rule.min_length).alias("is_secret"),
        )

    has_matches = array_contains("versions", rule.version) & text.rlike(rule.pattern)
    return when(has_matches, transform(matches, measure_match)).otherwise(array())


def _findings_by_blob(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    kinds = lit([rule.kind for rule in rules])

    def label_finding(finding: Column) -> Column:
        kind = element_at(kinds, finding.rule)
        return struct(
            finding.start.alias("start"), finding.end.alias("end"), kind.alias("kind")
        )

    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    return (
        ledger.select("blob", inline("findings"))
        .withColumn(
            "rule", array_position(_rule_versions(rules), col("version")).cast("int")
        )
        .where(col("rule") > 0)
        .groupBy("blob")
        .agg(transform(sorted_findings, label_finding).alias("findings"))
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])
