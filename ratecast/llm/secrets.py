"""Incremental secret detection and redaction across all versions of a set of texts.

Each distinct text is a *blob*, identified by its SHA-256 regardless of how many paths and versions contain it. A
*ledger* table records which blobs have been scanned with which rule versions, along with the findings. A run scans
only the (blob, rule version) pairs missing from the ledger, so a new snapshot scans only its new blobs and a rule
change reruns only that rule. The ledger stores offsets, never the secrets themselves.

Only built-in column functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.llm.columns import (
    get_original_column,
    add_working_columns,
    bind_once,
    replace_spans,
    restore_columns,
    text_or_empty,
)
from ratecast.operators.joins import HotKeys, LookupTable, attach, materialize_lookup
from ratecast.sources.outputs import Table

REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regular expression.

    The pattern must not match the empty string. A match is discarded if capture group ``group`` is shorter than
    ``min_length`` characters. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """Version identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Values assigned to a credential-like name, access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# PEM private keys, JSON web tokens, bearer tokens, passwords in URLs, and tokens with a well-known prefix.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,256}+:[^\s/@]{1,256}+@"),
    SecretRule(
        "prefixed_token", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_)[A-Za-z0-9-]{20,}"
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame, ledger_dir: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and add ``blob_id`` and ``findings`` to every row.

    ``versions`` requires only a ``text`` column; other columns, such as a path or commit, are passed through.
    ``findings`` is an array of ``kind``, ``start`` and exclusive ``end`` (in code points), sorted by start and
    then by rule order. Findings of different kinds may overlap. Null or empty texts have no findings, and
    duplicate rows each get their own. Texts are scanned in full regardless of length, empty input gives empty
    output, and existing ``blob_id`` or ``findings`` columns are overwritten.
    """
    joined = _with_findings(versions, ledger_dir, rules)
    return restore_columns(
        joined, versions, blob_id=F.col("blob_id"), findings=F.col("findings")
    )


def redact_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each :func:`scan_secrets` finding in ``text`` with ``marker``, preserving all rows and columns.

    Overlapping findings are merged into one marker. If an ``n_chars`` column exists, it is recomputed for redacted
    rows. All other rows, including those with null text, are unchanged.
    """
    joined = _with_findings(versions, ledger_dir, rules)
    joined = joined.withColumn(
        "redacted", replace_spans(F.col("text"), F.col("findings"), marker)
    )
    updates = {"text": F.col("redacted")}
    if "n_chars" in versions.columns:
        length = F.length("redacted").cast(versions.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.size("findings") > 0, length).otherwise(
            get_original_column(versions, "n_chars")
        )
    return restore_columns(joined, versions, **updates)


def _with_findings(
    versions: DataFrame, ledger_dir: str, rules: Sequence[SecretRule]
) -> DataFrame:
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("a scan needs at least one rule, and no kind twice")
    ledger = Table(versions.sparkSession, ledger_dir)
    hashed = add_working_columns(
        versions,
        text=F.col("text").cast("string"),
        blob_id=F.sha2(text_or_empty(), 256),
    )
    blobs = materialize_lookup(
        hashed.groupBy("blob_id").agg(F.count("*").alias("n")),
        "blob_id",
        n_rows=F.sum("n"),
    )
    unscanned = _find_unscanned_pairs(blobs, ledger, rules)
    if unscanned.n_keys or not ledger.latest():
        ledger.append(_scan(_deduplicate_blobs(hashed, unscanned), rules))

    hot_keys = HotKeys(hashed).use_counts(blobs, blobs.measures["n_rows"] or 0)
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        return F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    joined = attach(hashed, _load_ledger_findings(ledger, rules), hot=hot_keys)
    return joined.withColumn(
        "findings", F.transform(F.coalesce("found", F.array()), to_finding)
    )


def _find_unscanned_pairs(
    blobs: LookupTable, ledger: Table, rules: Sequence[SecretRule]
) -> LookupTable:
    """Return the blobs that need scanning, each with the ``rule_versions`` not yet applied to it."""
    current_versions = F.lit([rule.version for rule in rules])
    unscanned = blobs.rows.select("blob_id", current_versions.alias("rule_versions"))
    if ledger.latest():
        scanned = (
            ledger.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        missing = F.array_except(current_versions, F.coalesce("seen", F.array())).alias(
            "rule_versions"
        )
        unscanned = blobs.rows.join(scanned, "blob_id", "left").select(
            "blob_id", missing
        )
    # Serialize the array to a single string so that its size can be measured exactly.
    serialized = unscanned.withColumn(
        "rule_versions", F.array_join("rule_versions", "\n")
    )
    return materialize_lookup(
        serialized.filter(F.col("rule_versions") != ""), "blob_id"
    )


def _deduplicate_blobs(hashed: DataFrame, unscanned: LookupTable) -> DataFrame:
    """Return one row per unscanned blob, deduplicating map-side before the shuffle.

    If the unscanned set is small enough to broadcast, only its texts are shuffled.
    """
    texts = hashed.select("blob_id", text_or_empty().alias("text"))
    if unscanned.fits_broadcast:
        return attach(texts, unscanned, "inner").dropDuplicates(["blob_id"])
    return texts.dropDuplicates(["blob_id"]).join(unscanned.rows, "blob_id")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one ledger row per blob. Match end offsets are a running sum of gap and match lengths.

    The input is already partitioned by ``blob_id``, so neither the window nor the aggregation needs a shuffle.
    """
    blobs = blobs.withColumn("rule_versions", F.split("rule_versions", "\n"))
    all_matches = F.flatten(F.array_compact(F.array(*map(_match_rule, rules))))
    matches = blobs.select(
        "blob_id",
        "rule_versions",
        F.posexplode_outer(all_matches).alias("number", "match"),
    )
    running_window = Window.partitionBy("blob_id", "match.rule_version").orderBy(
        "number"
    )
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("match.gap") + F.col("match.length")).over(running_window)
    )
    finding = F.struct(
        "match.rule_version",
        (F.col("end") - F.col("match.length")).alias("start"),
        "end",
    )
    findings = F.collect_list(F.when(F.col("match.passes"), finding))
    return with_offsets.groupBy("blob_id", "rule_versions").agg(
        findings.alias("findings")
    )


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's length and its ``gap`` from the previous match.

    The result is null if nothing matches or the blob has already been scanned with this rule version.
    """
    text = F.col("text")

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            (F.length(value) >= rule.min_length).alias("passes"),
        )

    def build_match_structs(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, gaps, build_match_struct)
        )

    needs_scan = F.array_contains("rule_versions", rule.version)
    return F.when(
        needs_scan,
        bind_once(
            F.regexp_extract_all(text, F.lit(rule.pattern), 0), build_match_structs
        ),
    )


def _load_ledger_findings(ledger: Table, rules: Sequence[SecretRule]) -> LookupTable:
    """Load the current rules' findings as ``found``, tagged with the rule index. Blobs with none are omitted."""
    rule_index = (
        F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule_version")
        ).cast("int")
        - 1
    )
    findings = (
        ledger.read()
        .select("blob_id", F.inline("findings"))
        .withColumn("rule", rule_index)
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", "end"))
    ).alias("found")
    return materialize_lookup(
        findings.filter(F.col("rule") >= 0).groupBy("blob_id").agg(sorted_findings),
        "blob_id",
    )
