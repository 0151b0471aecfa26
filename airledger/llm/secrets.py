"""Detect and redact credentials. All text processing runs in the JVM.

Some strings are recognizable as secrets without context. Others, such as a short password, a username or a host,
form a credential only in combination. These *weak* candidates are reported only if an interval join finds a
complementary candidate nearby in the same scope: a secret for an identifier or an endpoint, and either of
those for a secret. A scope is a paragraph or a section of a config file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.corpus import deduplicate_documents, sanitize_text, select_texts
from airledger.llm.frames import let
from airledger.sources.scratch import checkpoint

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A detection rule: the leftmost non-overlapping matches of ``pattern``, filtered by the ``condition`` regex."""

    kind: str
    role: str | None
    weak: bool
    pattern: str
    condition: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_LOOSE_VALUE = r"""[^\s"',;<>{}\[\]()]"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]{0,252}(?::\d{2,5})?"

# Patterns for credentials and their components. Findings with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        False,
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        rf"^\w+{_ASSIGNMENT}{_VALUE}{{12}}",
    ),
    Detector("access", IDENTIFIER, False, "AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, False, "[0-9a-f]{16,}"),
    Detector(
        "password",
        SECRET,
        True,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|(?:access|account|private|secret)_?key){_ASSIGNMENT}{_LOOSE_VALUE}{{4,}}",
    ),
    Detector(
        "random",
        SECRET,
        True,
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
    ),
    Detector("url_login", SECRET, True, r"//[^\s:/@]{0,64}:[^\s/@]{1,256}(?=@)"),
    Detector(
        "account",
        IDENTIFIER,
        True,
        rf"(?i:user(?:_?name|_?id)?|login|(?:client|account|app|key)_?(?:id|sid|name)){_ASSIGNMENT}{_LOOSE_VALUE}{{2,}}",
    ),
    Detector("session_key", IDENTIFIER, True, "ASIA[A-Z0-9]{16}"),
    Detector(
        "host",
        ENDPOINT,
        True,
        rf"(?i:host(?:name)?|server|endpoint|ur[il]){_ASSIGNMENT}(?:[a-z:+]{{2,32}}://)?{_HOST}",
    ),
    Detector("url_host", ENDPOINT, True, rf"@(?<=:[^\s/@]{{1,256}}@){_HOST}"),
)
# A blank line, or the line break before a section header such as [default].
_SCOPE_END = Detector(
    "scope", None, True, r"\n[\t\r\x20]*(?=\n|\[[^\]\n]{1,100}\]\r?\n)"
)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return one row per finding: ``doc_id``, ``kind``, ``role``, ``start``, ``end`` and ``linked``.

    Offsets are in code points, and ``end`` is exclusive. ``linked`` is true if the same scope has a non-overlapping
    complementary candidate at most ``reach`` characters away. A weak candidate is reported only if it is linked
    and not contained in a strong finding.
    """
    candidates = checkpoint(_find_candidates(select_texts(docs)))
    start = F.col("start")
    end = F.col("end")
    weak = F.col("weak")

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(lower / (reach + 1)), F.floor(upper / (reach + 1)))
        ).alias("cell")

    # Bin the interval join by text offset so that it stays linear even for a file full of secrets.
    search_ranges = candidates.select("*", explode_bins(start - reach, end + reach))
    neighbors = candidates.select(
        "doc_id",
        "scope",
        F.struct("role", "weak", start, end).alias("other"),
        explode_bins(start, end),
    )
    other = F.col("other")
    gap = F.greatest(other["start"] - end, start - other["end"])
    is_linked = gap.between(0, reach) & (
        (F.col("role") == SECRET) != (other["role"] == SECRET)
    )
    is_enclosed = ~other["weak"] & (other["start"] <= start) & (end <= other["end"])
    return (
        search_ranges.join(neighbors, ["doc_id", "scope", "cell"])
        .groupBy("doc_id", "kind", "role", "start", "end", "weak")
        .agg(
            F.bool_or(is_linked).alias("linked"),
            F.bool_or(is_enclosed).alias("enclosed"),
        )
        .filter(~weak | (F.col("linked") & ~F.col("enclosed")))
        .drop("weak", "enclosed")
    )


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return ``doc_id`` and ``findings``, its :func:`find_secrets` results sorted by start, then ``DETECTORS`` order.

    Null and empty texts have no findings, long texts are not truncated, and duplicate texts are scanned
    independently. Rows with a null id are dropped, duplicate ids are deduplicated by keeping the maximum text,
    other columns are not read, and empty input returns no rows.
    """
    findings = _group_by_document(find_secrets(docs, reach))
    all_docs = select_texts(docs).select("doc_id").join(findings, "doc_id", "left")
    return all_docs.withColumn("findings", F.coalesce("findings", F.array()))


def redact_secrets(
    docs: DataFrame, reach: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous span of findings in ``text`` with ``mask``, keeping all documents and columns.

    Texts without findings, including nulls, are unchanged. ``n_chars``, if present, is updated for redacted texts.
    """
    rows = deduplicate_documents(docs).select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(_get_unredacted_spans(find_secrets(docs, reach)), "doc_id", "left")

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if "n_chars" in docs.columns:
            return row.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return row

    redacted = let(_apply_mask(sanitize_text("row.text"), mask), with_text)
    return rows.select(
        F.inline(
            F.array(F.when(F.col("tail").isNull(), F.col("row")).otherwise(redacted))
        )
    )


def _find_candidates(corpus: DataFrame) -> DataFrame:
    """Return every detector's matches with their offsets and scope index.

    Spark has no function that returns the offsets of all matches, so they are computed as a running sum of the
    lengths of the matches and the gaps between them.
    """

    def extract_matches(detector: Detector) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.role).cast("string").alias("role"),
                F.lit(detector.weak).alias("weak"),
                F.length(gap).alias("gap"),
                F.length(match).alias("length"),
                match.rlike(detector.condition).alias("valid"),
            )

        def with_gaps(matches: Column) -> Column:
            gaps = F.when(
                F.size(matches) > 0, F.split("text", detector.pattern)
            ).otherwise(matches)
            return F.zip_with(
                matches, F.slice(gaps, 1, F.size(matches)), build_match_struct
            )

        return let(F.regexp_extract_all("text", F.lit(detector.pattern), 0), with_gaps)

    all_matches = F.concat(*map(extract_matches, (*DETECTORS, _SCOPE_END)))
    exploded = corpus.select("doc_id", F.posexplode(all_matches).alias("nth", "match"))
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("nth")
    )
    is_scope_end = F.col("kind") == _SCOPE_END.kind
    return (
        exploded.select("doc_id", "nth", "match.*")
        .repartition("doc_id")
        .withColumn("end", end.cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(is_scope_end).over(
                Window.partitionBy("doc_id").orderBy("start")
            ),
        )
        .filter(F.col("valid") & ~is_scope_end)
        .select("doc_id", "scope", "kind", "role", "weak", "start", "end")
    )


def _group_by_document(findings: DataFrame) -> DataFrame:
    rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    )
    ordered = F.sort_array(
        F.collect_list(
            F.struct("start", rank.alias("rank"), "end", "kind", "role", "linked")
        )
    )
    return findings.groupBy("doc_id").agg(
        F.transform(ordered, lambda finding: finding.dropFields("rank")).alias(
            "findings"
        )
    )


def _get_unredacted_spans(findings: DataFrame) -> DataFrame:
    """For each document with findings, return the span before each redaction and ``tail``, where the last redaction ends."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.col("reached")
    start = F.col("start")
    span = F.when(
        prev_max_end.isNull() | (prev_max_end < start),
        F.array(F.coalesce(prev_max_end, F.lit(0)), start),
    )
    return (
        findings.withColumn("reached", F.max("end").over(preceding_rows))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(span)).alias("stretches"),
            F.max("end").alias("tail"),
        )
    )


def _apply_mask(text: Column, mask: str) -> Column:
    """Join the unredacted spans with ``mask``.

    The text is split into characters once, because each substring call would rescan it from the start.
    """

    def join_spans(characters: Column) -> Column:
        spans = F.array_append("stretches", F.array("tail", F.size(characters)))
        span_texts = F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(characters, span[0] + 1, span[1] - span[0]), ""
            ),
        )
        return F.array_join(span_texts, mask)

    return let(F.regexp_extract_all(text, F.lit("(?s)."), 0), join_spans)
