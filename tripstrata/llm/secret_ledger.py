"""Incremental secret scanning, with a ledger that prevents rescanning a text with the same rule.

Texts are identified by their SHA-256, regardless of path or version, and rules by a hash of their definition. The
ledger is a Parquet table recording which rule versions have scanned each blob and what they found. A run scans only
the (blob, rule) pairs missing from the ledger, then joins the findings back to every path. The ledger stores offsets,
never the secrets themselves. Only built-in DataFrame functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.functions.columns import quoted_col
from tripstrata.llm.spans import PLACEHOLDER, redact_spans, unpack_with_text
from tripstrata.operators.frames import broadcast_if_small
from tripstrata.sources import storage
from tripstrata.sources.workspace import materialize

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_LEDGER_SCHEMA = """blob_id binary, rule_versions array<bigint>,
    findings array<struct<rule_version: bigint, span: struct<start: int, end: int, kind: string>>>"""


@dataclass(frozen=True)
class Rule:
    """A detection rule that flags the leftmost non-overlapping matches of the Java regex ``pattern``.

    The pattern must not match the empty string. A match whose capture ``group`` is shorter than ``min_length`` is
    dropped and is not retried from a later offset.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identifiable by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----(?s:.{1,16384}?)-----END [A-Z ]+-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,256}+:[^\s/@]{3,256}+@"),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}=*"),
    Rule(
        "service_token",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
)


@dataclass(frozen=True)
class SecretLedger:
    """A secret scanner that applies ``rules`` and records results at ``location``, which need not exist yet.

    The ledger is append-only and each row holds a scan together with its findings, so an interrupted or concurrent
    run causes duplicate work at worst. Null text is treated as the empty blob.
    """

    spark: SparkSession
    location: str
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES

    def scan(
        self, docs: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the ``path_columns``, ``blob_id`` and ``spans`` of every row of ``docs``, including duplicates.

        The path columns identify a text's location and version, such as file and commit, and may contain nulls. All
        other columns except ``text`` are ignored. Texts are never truncated, and spans are sorted by start, end and
        kind. Empty input returns no rows and leaves the ledger unchanged.
        """
        path = F.struct(*map(quoted_col, path_columns))
        paths = self._record(docs, path)
        return self._with_spans(paths).select("path.*", "blob_id", "spans")

    def redact(
        self,
        docs: DataFrame,
        path_columns: Sequence[str] = ("doc_id",),
        placeholder: str = PLACEHOLDER,
    ) -> DataFrame:
        """Return all rows and columns of ``docs``, with each secret in ``text`` replaced by ``placeholder``."""
        self._record(docs, F.struct(*map(quoted_col, path_columns)))
        annotated = self._with_spans(
            docs.select(F.struct("*").alias("document"), _blob_id())
        )
        return unpack_with_text(
            annotated, redact_spans(F.col("document.text"), F.col("spans"), placeholder)
        )

    def entries(self) -> DataFrame:
        """Return one row per recorded scan: ``blob_id``, the ``rule_versions`` applied and their ``findings``."""
        storage.make_folder(self.spark, self.location)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            storage.escape_glob(self.location)
        )

    def _versions(self) -> Column:
        return F.lit(sorted({rule.version for rule in self.rules})).cast(
            "array<bigint>"
        )

    def _record(self, docs: DataFrame, path: Column) -> DataFrame:
        """Scan and append the (blob, rule) pairs missing from the ledger. Return each row's path and blob ID."""
        paths = materialize(docs.select(path.alias("path"), _blob_id()), "paths")
        # Scan one representative path per blob, so duplicate texts are never shuffled into a single task.
        blobs = paths.groupBy("blob_id").agg(F.min(F.xxhash64("path")).alias("holder"))
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        missing = F.coalesce(F.array_except(self._versions(), "seen"), self._versions())
        candidates = blobs.join(scanned, "blob_id", "left").select(
            "blob_id", "holder", missing.alias("rule_versions")
        )
        pending = materialize(candidates.where("size(rule_versions) > 0"), "due")
        if not pending.isEmpty():
            texts = docs.select(_blob_id(), F.xxhash64(path).alias("holder"), "text")
            pending_texts = texts.join(
                broadcast_if_small(pending.hint("shuffle_hash")), ["blob_id", "holder"]
            )
            _scan_blobs(pending_texts, self.rules).write.mode("append").parquet(
                self.location
            )
        return paths

    def _with_spans(self, df: DataFrame) -> DataFrame:
        findings = self.entries().select("blob_id", F.inline("findings"))
        current_findings = findings.where(
            F.array_contains(self._versions(), F.col("rule_version"))
        )
        spans_by_blob = current_findings.groupBy("blob_id").agg(
            F.sort_array(F.collect_set("span")).alias("spans")
        )
        joined = df.join(
            broadcast_if_small(materialize(spans_by_blob, "findings")),
            "blob_id",
            "left",
        )
        return joined.withColumn(
            "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
        )


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob_id")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the rules listed in its ``rule_versions`` and return the ledger rows.

    Spark's regex functions do not return match offsets. Each end offset is computed as a running sum of gap and
    match lengths, so only those lengths are shuffled.
    """
    matches = F.flatten(F.array_compact(F.array(*map(_match_lengths, rules))))
    lengths = (
        blobs.select("blob_id", "rule_versions", F.inline_outer(matches))
        .repartition("blob_id")
        .distinct()
    )
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    with_offsets = lengths.withColumn(
        "end", F.sum(F.expr("gap + length")).over(match_window).cast("int")
    )
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "end", "kind")
    finding = F.when(F.col("passes"), F.struct("rule_version", span.alias("span")))
    return with_offsets.groupBy("blob_id", "rule_versions").agg(
        F.collect_list(finding).alias("findings")
    )


def _match_lengths(rule: Rule) -> Column:
    """Return the lengths of each match and its preceding gap, or null if ``rule`` is not pending or has no match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_length_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).cast("bigint").alias("rule_version"),
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("passes"),
        )

    is_pending = F.array_contains("rule_versions", F.lit(rule.version).cast("bigint"))
    return F.when(
        is_pending & text.rlike(rule.pattern), F.transform(parts, to_length_struct)
    )
