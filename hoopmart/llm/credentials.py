"""Secret scanning that links related credential parts: identifier, secret and endpoint.

Strong patterns are reported wherever they match. A user name, a URL or a random-looking string is
harmless alone, so such weak candidates are reported only near a complementary part in the same
scope: a secret needs an identifier or an endpoint, and those need a secret. Blank lines and
``[section]`` headers end a scope.

Everything runs in the JVM. Texts are read once, and only offsets are materialized and shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.corpus import text_or_empty
from hoopmart.workspace import materialize

# Maximum number of characters between the end of one credential part and the start of another.
MAX_LINK_DISTANCE = 300

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BORDER = "border"


@dataclass(frozen=True)
class Detector:
    """A rule that finds leftmost non-overlapping ``pattern`` matches, validated by ``check``."""

    kind: str
    role: str
    pattern: str
    check: str = ""
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}+",
        check=rf"^\w+{_ASSIGNMENT_PATTERN}{_VALUE_CHAR_PATTERN}{{6}}",
        strong=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}[\w.@-]+",
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pwd?|pass|pin|key){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    Detector(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/]{24,}=*",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    Detector("url", ENDPOINT, r"""(?<![a-z])[a-z]{2,12}+://[^\s"'<>,;]+"""),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)",
    ),
)

_SCOPE_END_DETECTOR = Detector("border", BORDER, r"\n[\x20\t\r]*+(?=\n|\[[\w .-]++\])")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, which is empty for a clean or null text.

    A finding is ``(kind, start, end, strong, linked)`` and spans the whole match, as zero-based
    code point offsets with an exclusive end. Findings are sorted by start, then by detector order.

    Null ids and duplicate rows are scanned like any other row. Extra columns are ignored, and
    empty input returns an empty result.
    """
    scanned = materialize(_scan(docs, detectors), "secrets")
    reported = _with_links(_select_candidates(scanned), reach).filter(
        "strong OR linked"
    )
    finding = F.struct("kind", "start", "end", "strong", "linked").alias("finding")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "detector", finding))
    )["finding"]
    findings = reported.groupBy("row").agg(sorted_findings.alias("findings"))
    return scanned.join(findings, "row", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _scan(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Extract each row's matches, skipping weak detectors if the text has nothing to link to."""

    def matches_any(subset: Iterable[Detector]) -> Column:
        return reduce(
            or_, (F.col("text").rlike(d.pattern) for d in subset), F.lit(False)
        )

    has_secret = matches_any(d for d in detectors if d.role == SECRET)
    has_other_part = matches_any(d for d in detectors if d.role != SECRET)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    flagged = texts.withColumn("linkable", has_secret & has_other_part)
    matches = (
        F.when(
            matches_any([d]) if d.strong else F.col("linkable"),
            _extract_matches(d, index),
        )
        for index, d in enumerate([*detectors, _SCOPE_END_DETECTOR])
    )
    return flagged.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.flatten(F.array_compact(F.array(*matches))).alias("matches"),
    )


def _extract_matches(detector: Detector, detector_index: int) -> Column:
    """Extract each match with its gap from the previous one, as Spark exposes no match offsets."""
    matched = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
    return F.zip_with(
        matched,
        F.split("text", detector.pattern),
        lambda match, gap: F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.strong).alias("strong"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(detector.check).alias("valid"),
        ),
    )


def _select_candidates(scanned: DataFrame) -> DataFrame:
    """Return valid matches with offsets and scopes, excluding weak matches inside a strong one."""
    detector_window = Window.partitionBy("row", "detector").orderBy("number")
    doc_window = Window.partitionBy("row").orderBy("start", "detector")
    return (
        scanned.select("row", F.posexplode("matches").alias("number", "match"))
        .select("row", "number", "match.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(detector_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("valid")
        .withColumn("scope", F.count_if(F.col("role") == BORDER).over(doc_window))
        .withColumn(
            "covered", F.max(F.when(F.col("strong"), F.col("end"))).over(doc_window)
        )
        .filter(F.col("role") != BORDER)
        .filter("strong OR `end` > coalesce(covered, 0)")
    )


def _with_links(candidates: DataFrame, reach: int) -> DataFrame:
    """Flag candidates that have a complementary part within ``reach`` characters.

    The range join runs as an equi-join on bins of width ``reach``. Each part is assigned to every
    bin from its start to ``reach`` past its end. A bin keeps only the nearest complementary offset
    on either side, so the cost stays linear even for a text full of credentials.
    """
    bins = F.expr(f"explode(sequence(start DIV {reach}, `end` DIV {reach} + 1))")
    parts = candidates.withColumn("is_secret", F.col("role") == SECRET).withColumn(
        "cell", bins
    )
    join_keys = ["row", "scope", "is_secret", "cell"]
    nearest_offsets = (
        parts.withColumn("is_secret", ~F.col("is_secret"))
        .groupBy(*join_keys)
        .agg(
            F.expr(f"max(`end`) FILTER (WHERE start DIV {reach} < cell) AS latest"),
            F.expr(f"min(start) FILTER (WHERE start DIV {reach} = cell) AS earliest"),
        )
    )
    is_in_range = F.expr(
        f"(start - latest <= {reach} OR earliest - `end` <= {reach}) IS TRUE"
    )
    joined = parts.join(nearest_offsets, join_keys, "left")
    return joined.groupBy(*candidates.columns).agg(
        F.bool_or(is_in_range).alias("linked")
    )
