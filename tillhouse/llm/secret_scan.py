"""Incrementally scan all versions of all texts for credentials, using only built-in Spark functions.

Each distinct text is a blob, identified by its SHA-256 and scanned once per rule. The ledger records the rule versions
applied to each blob and their findings. Later scans process only new blobs, plus existing blobs for new or changed
rules, but still report findings for every path that contains a blob.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import let
from tillhouse.llm import spans
from tillhouse.llm.frames import (
    content_hash,
    null_to_empty,
    stash_columns,
    stashed_column_name,
    restore_columns,
    working_tables,
)
from tillhouse.operators.keyed import BROADCAST_KEYS, aggregate_by_key
from tillhouse.session import empty_frame
from tillhouse.storage.files import Folder


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex whose capture `group` holds the secret and must end where the match ends.

    Matches are leftmost and non-overlapping. Secrets shorter than `min_length` are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule and the recorded offset fields, so that changing either invalidates earlier scans."""
        return hashlib.sha256(
            repr((astuple(self), _OFFSET_FIELDS)).encode()
        ).hexdigest()[:16]


# Generic credential patterns: an assignment to a sensitive name, a cloud access key id, and a long hex string.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats: PEM private keys, JSON web tokens, two kinds of prefixed tokens, and a password in a URL.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]*+-----END \1-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("prefixed_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES

_OFFSET_FIELDS = ("start", "end", "byte_start", "byte_end", "match_start")
_OFFSET_FIELDS_DDL = ",".join(f"{name}:bigint" for name in _OFFSET_FIELDS)
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings array<struct<rule_version:string,{_OFFSET_FIELDS_DDL}>>"
_FINDINGS_TYPE = f"array<struct<kind:string,{_OFFSET_FIELDS_DDL}>>"


class ScanLedger:
    """An append-only Parquet table of completed scans. It stores offsets, never the secrets themselves.

    Entries are self-contained and duplicates are harmless, so an interrupted scan can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def entries(self) -> DataFrame:
        if not Folder(self._spark, self._folder).names():
            return empty_frame(self._spark, _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder)

    def update(
        self,
        documents: DataFrame,
        rules: Sequence[Rule] = RULES,
        text_col: str = "text",
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return how many were scanned."""
        if not rules:
            raise ValueError("A scan needs at least one rule")
        texts = documents.select(
            content_hash(text_col).alias("blob"), null_to_empty(text_col).alias("text")
        )
        scanned = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        pending_rules = F.coalesce(
            F.array_except(_rule_versions(rules), "seen"), _rule_versions(rules)
        )
        blobs = (
            texts.select("blob")
            .distinct()
            .join(scanned, "blob", "left")
            .select("blob", pending_rules.alias("rule_versions"))
        )
        with working_tables(self._spark) as staging:
            pending = staging.write(blobs.filter(F.size("rule_versions") > 0))
            n_blobs, n_pairs = pending.agg(
                F.count("*"), F.sum(F.size("rule_versions"))
            ).first()
            if n_blobs == 0:
                return 0
            if n_blobs <= BROADCAST_KEYS:
                texts = texts.join(
                    F.broadcast(pending.select("blob")), "blob", "left_semi"
                )
            _scan_blobs(
                texts.dropDuplicates(["blob"]).join(pending, "blob"), rules
            ).write.parquet(self._folder, "append")
            return n_pairs

    def findings(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return each `blob` with `findings` for the given rules, sorted by start offset and then by rule order."""
        exploded = self.entries().select("blob", F.inline("findings"))
        ranked = exploded.withColumn(
            "rank",
            F.array_position(_rule_versions(rules), F.col("rule_version")).cast("int"),
        )
        kinds = F.array(*[F.lit(rule.kind) for rule in rules])
        sorted_findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rank", *_OFFSET_FIELDS[1:]))),
            lambda finding: F.struct(
                F.element_at(kinds, finding["rank"]),
                *[finding[name] for name in _OFFSET_FIELDS],
            ),
        )
        return aggregate_by_key(
            ranked.filter(F.col("rank") > 0),
            ["blob"],
            sorted_findings.cast(_FINDINGS_TYPE).alias("findings"),
        )


def find_secrets(
    documents: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and add `findings` to every row, regardless of its path, revision or id.

    Each finding has the rule's `kind` and the secret's offsets: `start` and exclusive `end` in code points, and
    `byte_start` and `byte_end` in UTF-8 bytes. `match_start` is the start of the whole match, such as the variable name
    in an assignment. Null and empty texts have no findings. Only the text is inspected, so other columns may contain
    nulls or duplicates.
    """
    ledger.update(documents, rules, text_col)
    joined = stash_columns(documents, blob=content_hash(text_col)).join(
        ledger.findings(rules), "blob", "left"
    )
    return restore_columns(
        joined,
        documents,
        findings=F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)),
    )


def mask_secrets(
    documents: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    length: str | None = None,
    mask: str = "<SECRET>",
) -> DataFrame:
    """Merge the spans reported by `find_secrets` and replace each with `mask`, preserving all rows and columns.

    `length` optionally names a text length column to recompute. Rows without findings are unchanged.
    """
    stashed = stash_columns(documents)
    stashed_text_col = stashed_column_name(documents, text_col)
    scanned = find_secrets(stashed, ledger, rules, stashed_text_col)
    has_findings = F.size("findings") > 0
    byte_spans = F.transform(
        "findings",
        lambda finding: F.struct(
            finding.byte_start.alias("start"), finding.byte_end.alias("end")
        ),
    )
    masked = spans.replace_spans(
        F.col(stashed_text_col), spans.merged(byte_spans), mask
    ).cast("string")
    scanned = scanned.withColumn(
        stashed_text_col,
        F.when(has_findings, masked).otherwise(F.col(stashed_text_col)),
    )
    if length:
        length_col = stashed_column_name(documents, length)
        scanned = scanned.withColumn(
            length_col,
            F.when(has_findings, F.length(stashed_text_col)).otherwise(
                F.col(length_col)
            ),
        )
    return restore_columns(scanned, documents)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.array(*[F.lit(rule.version) for rule in rules])


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build a ledger entry per blob. Spark does not report match positions, so offsets are cumulative sums of lengths."""
    matches = F.concat(
        *[_find_matches(F.col("text"), rule) for rule in dict.fromkeys(rules)]
    )
    exploded = blobs.select("blob", "rule_versions", F.inline_outer(matches))
    window = (
        Window.partitionBy("blob", "rule_version")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_ends = exploded.withColumns(
        {
            "end": F.sum("advance").over(window),
            "byte_end": F.sum("byte_advance").over(window),
        }
    )
    starts = {
        "start": F.col("end") - F.col("size"),
        "byte_start": F.col("byte_end") - F.col("bytes"),
    }
    with_offsets = with_ends.withColumns(starts).withColumn(
        "match_start", F.col("end") - F.col("match_size")
    )
    finding = F.when(F.col("long_enough"), F.struct("rule_version", *_OFFSET_FIELDS))
    return with_offsets.groupBy("blob", "rule_versions").agg(
        F.collect_list(finding).alias("findings")
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """For each match of a pending rule, return the secret's length and its end offset from the previous match's end."""

    def measure_matches(extracted: Column) -> Column:
        def measure_match(secret: Column, index: Column) -> Column:
            consumed = F.concat(extracted["gaps"][index], extracted["matches"][index])
            return F.struct(
                F.lit(rule.version).alias("rule_version"),
                index.alias("number"),
                F.length(consumed).alias("advance"),
                F.octet_length(consumed).alias("byte_advance"),
                F.length(extracted["matches"][index]).alias("match_size"),
                F.length(secret).alias("size"),
                F.octet_length(secret).alias("bytes"),
                (F.length(secret) >= rule.min_length).alias("long_enough"),
            )

        return F.transform(extracted["secrets"], measure_match)

    pattern = F.lit(rule.pattern)
    extracted = F.struct(
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secrets"),
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & text.rlike(rule.pattern), let(extracted, measure_matches)
    ).otherwise(F.array())
