"""Secret scanning, including multi-part credentials.

Strong candidates are always reported. Weak candidates, such as usernames, hosts and short passwords, are too common
to report alone and require a nearby candidate with a complementary role in the same scope. A linked pair always
includes one secret, so an identifier and an endpoint do not confirm each other.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
)

from revlake.llm.tables import store, select_texts
from revlake.llm.words import slice_batches

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex rule that detects one kind of value.

    The value is the last capture group of `pattern`, or the full match if there are no groups, and must be at least
    `min_length` characters long. The reported span covers the value, or the full match if `spans_match` is set.

    Matches are leftmost and non-overlapping. `cue` is an RE2 prefilter: texts that do not match it are skipped, so it
    must occur in every match of `pattern`.
    """

    kind: str
    role: str
    pattern: str
    cue: str
    min_length: int = 1
    is_strong: bool = False
    spans_match: bool = False


def _make_assignment_detector(
    kind: str,
    role: str,
    key_regex: str,
    value_regex: str,
    min_length: int,
    is_strong: bool = False,
) -> Detector:
    """Build a key-value assignment detector. Strong detectors report the key and value; weak ones only the value."""
    prefix = rf"""(?i)(?:{key_regex})["']?\x20*[:=]"""
    return Detector(
        kind,
        role,
        rf"""{prefix}\x20*["']?({value_regex})""",
        prefix,
        min_length,
        is_strong,
        spans_match=is_strong,
    )


_VALUE = r"""[^\s"',;]+"""
_URL_START = r"(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}://"

# Patterns for credentials and their components. The first three are strong and are reported regardless of context.
DETECTORS = (
    _make_assignment_detector(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        12,
        is_strong=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]+", "AKIA", 18, is_strong=True),
    Detector("hex", SECRET, "[0-9a-f]{16,}", "[0-9a-f]{16}", is_strong=True),
    _make_assignment_detector(
        "password",
        SECRET,
        "password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key",
        _VALUE,
        4,
    ),
    Detector(
        "key",
        SECRET,
        r"(?<![\w+/])(?=[\w+/]*\d)(?=[\w+/]*[A-Z])(?=[\w+/]*[a-z])[\w+/]{24,}=*",
        r"[\w+/]{24}",
    ),
    Detector("url_password", SECRET, rf"{_URL_START}[^\s:/@]+:([^\s/@]+)@", "://"),
    _make_assignment_detector(
        "user",
        IDENTIFIER,
        "user|username|login|(?:account|app|client|key|user)[_-]?s?id",
        _VALUE,
        2,
    ),
    Detector("url_user", IDENTIFIER, rf"{_URL_START}([^\s:/@]+):[^\s/@]+@", "://"),
    _make_assignment_detector(
        "host",
        ENDPOINT,
        "host|hostname|server|endpoint",
        r"[\w.-]++(?::\d+)?(?!://)",
        3,
    ),
    Detector(
        "url_host", ENDPOINT, rf"{_URL_START}(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)", "://"
    ),
)

# A scope ends at a blank line or at a config file section header such as `[production]`.
_SCOPE_END = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\])")

_CANDIDATE_SCHEMA = "struct<start: long, rank: int, end: long, kind: string, role: string, is_strong: boolean, scope: long>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "rank": pa.int32(),
        "end": pa.int64(),
        "kind": pa.string(),
        "role": pa.string(),
        "is_strong": pa.bool_(),
        "scope": pa.int64(),
    }
)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_gap: int = 200
) -> DataFrame:
    """Return `doc_id` and `findings` for each row in `docs`, with findings sorted by start, then by detector order.

    Each finding has a `kind`, a `role`, `start` and exclusive `end` offsets in code points, and `is_linked`, which is
    true if a complementary candidate is within `max_gap` characters in the same scope. A weak candidate contained in
    an earlier detector's candidate is dropped as a duplicate.

    Null and empty texts have no findings, and long texts are not truncated. Rows with a null or duplicate `doc_id` are
    scanned independently. Other columns are ignored. Empty input produces empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "parts": _find_candidates(batch["text"], detectors),
                }
            )

    scanned = select_texts(docs).mapInArrow(
        scan_batches, f"doc_id long, parts array<{_CANDIDATE_SCHEMA}>"
    )
    scanned = store(
        scanned.withColumn("row", monotonically_increasing_id()), "secret-candidates"
    )
    confirmed = _with_links(scanned.select("row", inline("parts")), max_gap).filter(
        "is_strong OR is_linked"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", "end", "kind", "role", "is_linked"))
    )
    findings = confirmed.groupBy("row").agg(
        transform(sorted_findings, lambda x: x.dropFields("rank")).alias("findings")
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _find_candidates(texts: pa.Array, detectors: Sequence[Detector]) -> pa.Array:
    prefilter_regex = "|".join(f"(?:{detector.cue})" for detector in detectors)
    candidates = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter_regex).to_numpy(zero_copy_only=False)
    ):
        candidates[index] = list(_parts(texts[index].as_py(), detectors))
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _parts(text: str, detectors: Sequence[Detector]) -> Iterator[tuple]:
    scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
    is_covered = np.zeros(len(text), bool)
    for rank, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= detector.min_length and (
                detector.is_strong or not is_covered[start:end].all()
            ):
                is_covered[start:end] = True
                if detector.spans_match:
                    start, end = match.span()
                scope = bisect_right(scope_ends, start)
                yield start, rank, end, detector.kind, detector.role, detector.is_strong, scope


def _with_links(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Add `is_linked` using a binned range join that scales linearly, even for credential dumps.

    Texts are split into bins of `max_gap` characters. Candidates with the same role that overlap a bin are merged into
    one bounding interval. A candidate's search range is wider than a bin, so it cannot fall entirely between two
    candidates that overlap the same bin.
    """
    bin_width = max(max_gap, 1)

    def explode_bins(start, end):
        return explode(sequence(floor(start / bin_width), floor(end / bin_width)))

    bounding_intervals = (
        candidates.withColumn("cell", explode_bins(col("start"), col("end")))
        .groupBy("row", "scope", "cell", col("role").alias("other_role"))
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    search_start = col("start") - max_gap
    search_end = col("end") + max_gap
    is_complementary = (col("role") == SECRET) != (col("other_role") == SECRET)
    is_linked = (
        is_complementary
        & (col("other_start") <= search_end)
        & (col("other_end") >= search_start)
    )
    return (
        candidates.withColumn("cell", explode_bins(search_start, search_end))
        .join(bounding_intervals, ["row", "scope", "cell"])
        .groupBy(*candidates.columns)
        .agg(bool_or(is_linked).alias("is_linked"))
    )
