"""Detect secrets in text and link related credential parts using only built-in Spark functions.

A username, endpoint or random-looking string is a weak signal on its own. These matches are
reported only when a nearby complementary match could complete a working credential.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import sanitize_text
from skyledger.workspace import stage

IDENTIFIER = "identifier"
SECRET = "secret"
OPAQUE = "opaque"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"
# OPAQUE and ENDPOINT are not paired: an opaque string next to an endpoint is usually part of its address.
COMPLEMENTARY_ROLES = {
    IDENTIFIER: [SECRET, OPAQUE],
    SECRET: [IDENTIFIER, ENDPOINT],
    OPAQUE: [IDENTIFIER],
    ENDPOINT: [SECRET],
}


@dataclass(frozen=True)
class CredentialRule:
    """A regex rule for detecting part of a credential.

    Only texts containing one of the ``cues`` are searched for ``pattern``. A match is valid if it
    also contains a match for the ``check`` regex.
    """

    name: str
    role: str
    weak: bool
    pattern: str
    cues: tuple[str, ...] = ("",)
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_PASSPHRASE_NAMES = "pwd|pass(phrase|code)?|pin|(access|account|private|secret)_?key"
_ASSIGNMENT_MARKERS = (":", "=")
# Safe prefilter: every linked pair includes an identifier or a secret, which always contains one of these.
_LINK_MARKERS = (*_ASSIGNMENT_MARKERS, "AKIA")
CREDENTIAL_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        weak=False,
        pattern=rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        cues=_ASSIGNMENT_MARKERS,
        check=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{6}}",
    ),
    CredentialRule(
        "access", IDENTIFIER, weak=False, pattern="AKIA[A-Z0-9]{16,}", cues=("AKIA",)
    ),
    CredentialRule("hex", OPAQUE, weak=False, pattern="[0-9a-f]{24,}"),
    CredentialRule(
        "account",
        IDENTIFIER,
        weak=True,
        pattern=rf"(?i)(?<![a-z])(user(_?name|_?id)?|login|uid|client_?id|account(_?name|_?s?id)?){_ASSIGNMENT_PATTERN}[\w.@-]+",
        cues=_ASSIGNMENT_MARKERS,
    ),
    CredentialRule(
        "passphrase",
        SECRET,
        weak=True,
        pattern=rf"(?i)(?<![a-z])({_PASSPHRASE_NAMES}){_ASSIGNMENT_PATTERN}[^\s\"',;]{{4,}}",
        cues=_ASSIGNMENT_MARKERS,
    ),
    CredentialRule(
        "url_login",
        SECRET,
        weak=True,
        pattern=r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)",
        cues=("://",),
    ),
    CredentialRule(
        "random",
        OPAQUE,
        weak=True,
        pattern=r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}",
        cues=_LINK_MARKERS,
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])",
    ),
    CredentialRule(
        "endpoint",
        ENDPOINT,
        weak=True,
        pattern=rf"(?i)(?<![a-z])([a-z][a-z0-9+]{{1,15}}://[^\s\"'<>]+|(host(name)?|server){_ASSIGNMENT_PATTERN}[\w.-]+(:\d+)?)",
        cues=_ASSIGNMENT_MARKERS,
    ),
    # A scope ends at a blank line, a [section] heading or a --- line.
    CredentialRule(
        "boundary",
        BOUNDARY,
        weak=True,
        pattern=r"\n[ \t]*+(\[[^\]\n]*\]|---)?[ \t\r]*(?=\n)",
        cues=_LINK_MARKERS,
    ),
)


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Scan each row's full ``text`` for credentials and return its ``doc_id`` and ``findings``.

    Each rule in ``CREDENTIAL_RULES`` yields leftmost, non-overlapping matches; matches from different
    rules may overlap. Two matches are linked if they have complementary roles, start in the same
    scope and are at most ``reach`` characters apart.

    Each finding has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    the rule's ``weak`` flag and ``partner_start``: the start of the nearest linked match (the earlier
    one on a tie), or null. Findings are sorted by start offset, then by rule order.

    Null and empty texts have no findings. Every input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored. Only offsets are persisted and
    shuffled, never secret values.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    scanned = stage(_scan_documents(docs), "matches")
    reported = _join_nearby_matches(_extract_valid_matches(scanned), reach).filter(
        ~F.col("weak") | F.col("partner_start").isNotNull()
    )
    finding = F.struct("start", "number", "end", "kind", "weak", "partner_start")
    sorted_findings = F.transform(
        F.sort_array(F.collect_list(finding)), lambda x: x.dropFields("number")
    )
    findings_by_row = reported.groupBy("row").agg(sorted_findings.alias("findings"))
    return scanned.join(findings_by_row, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Assign each row a unique id and collect its matches for every rule."""
    text = F.col("text")
    has_cue = {
        rule: reduce(or_, map(text.contains, rule.cues)) for rule in CREDENTIAL_RULES
    }
    match_columns = {
        rule.name: F.when(
            has_cue[rule], F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        )
        for rule in CREDENTIAL_RULES
    }
    matches = F.concat(
        *(
            _match_and_gap_lengths(text, rule_index, rule)
            for rule_index, rule in enumerate(CREDENTIAL_RULES)
        )
    )
    extracted = docs.select("doc_id", sanitize_text().alias("text")).withColumns(
        match_columns
    )
    return extracted.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )


def _match_and_gap_lengths(
    text: Column, rule_index: int, rule: CredentialRule
) -> Column:
    """Return the length of each match and of the gap before it.

    Spark cannot list match offsets, so they are derived from a running sum of these lengths.
    """

    def build_match_struct(match: Column, gap: Column) -> Column:
        lengths = F.length(gap).alias("gap"), F.length(match).alias("length")
        return F.struct(
            F.lit(rule_index).alias("number"),
            *lengths,
            match.rlike(rule.check).alias("passes"),
        )

    gaps = F.slice(F.split(text, rule.pattern), 1, F.size(rule.name))
    return F.when(
        F.size(rule.name) > 0, F.zip_with(rule.name, gaps, build_match_struct)
    ).otherwise(F.array())


def _extract_valid_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per match that passes its rule's check, with its offsets and scope index."""
    rule_columns = {
        "kind": F.lit([rule.name for rule in CREDENTIAL_RULES])[F.col("number")],
        "role": F.lit([rule.role for rule in CREDENTIAL_RULES])[F.col("number")],
        "weak": F.lit([rule.weak for rule in CREDENTIAL_RULES])[F.col("number")],
    }
    cumulative_window = (
        Window.partitionBy("row", "number")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_boundary = F.col("role") == BOUNDARY
    return (
        scanned.select("row", F.posexplode("matches"))
        .select("row", "pos", "col.*")
        .repartition("row")
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .withColumns({"start": F.col("end") - F.col("length"), **rule_columns})
        .withColumn(
            "scope",
            F.count_if(is_boundary).over(Window.partitionBy("row").orderBy("start")),
        )
        .filter(F.col("passes") & ~is_boundary)
        .select("row", "scope", "start", "end", "number", *rule_columns)
    )


def _join_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Link each match to its nearest complementary match within ``reach`` characters.

    Uses an interval join with bins of ``reach`` characters, so only nearby matches are compared.
    """

    def explode_bins(margin: int) -> Column:
        first_bin = F.floor((F.col("start") - margin) / reach)
        last_bin = F.floor((F.col("end") + margin) / reach)
        return F.explode(F.sequence(first_bin, last_bin))

    complementary_roles = F.create_map(
        *(F.lit(item) for pair in COMPLEMENTARY_ROLES.items() for item in pair)
    )
    candidate_partners = matches.withColumn("cell", explode_bins(0)).select(
        "row",
        "scope",
        "cell",
        F.explode(complementary_roles[F.col("role")]).alias("role"),
        F.col("start").alias("partner_start"),
        F.col("end").alias("partner_end"),
    )
    distance = F.greatest(
        F.col("partner_start") - F.col("end"),
        F.col("start") - F.col("partner_end"),
        F.lit(0),
    )
    is_linked = F.col("partner_start").isNotNull() & (distance <= reach)
    nearest_start = F.min(F.when(is_linked, F.struct(distance, "partner_start")))[
        "partner_start"
    ]
    joined = matches.withColumn("cell", explode_bins(reach)).join(
        candidate_partners, ["row", "scope", "cell", "role"], "left"
    )
    return joined.groupBy(*matches.columns).agg(nearest_start.alias("partner_start"))
