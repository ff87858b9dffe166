"""Finding secrets by linking the parts of a credential, with built-in functions only.

A usable credential has several parts: who logs in, with what secret, and where. Some parts are plain from their
form alone. Others, such as a user name, a URL or a random-looking string, are harmless on their own, and are
reported only when a complementary part stands in the same scope: anywhere under a section heading, or near them in
prose.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from factward.llm.expressions import let, record, running, text_or_empty
from factward.llm.frames import (
    hint_shuffle_hash,
    join_document_results,
    document_key,
    materialize_result,
)
from factward.llm.spans import Detector, detect_spans, span_positions, replace_spans
from factward.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPart:
    """One way to recognise a part of a credential. A ``weak`` one is reported only when it is linked."""

    role: str
    detector: Detector
    weak: bool = True


def _looks_random(value: Column) -> Column:
    """Has digits and both cases, and changes between them far more often than words, paths and names do."""
    runs = regexp_count(value, lit("[A-Z]+|[a-z]+|[0-9]+"))
    return (
        value.rlike("[0-9]")
        & value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (3 * runs >= length(value))
    )


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"


def _has_long_value(assignment: Column) -> Column:
    return length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6


def _build_setting_detector(kind: str, names: str) -> Detector:
    """Any value given to a setting whose name is, or ends in, one of ``names``."""
    return Detector(
        kind,
        rf"""(?i)(?<![a-z])(?:{names}){_ASSIGNMENT_OPERATOR_PATTERN}[^\s"',;]++""",
        markers=[":", "="],
    )


STRONG_PARTS = (
    CredentialPart(
        SECRET,
        Detector("assign", _ASSIGNMENT_PATTERN, _has_long_value, markers=[":", "="]),
        weak=False,
    ),
    CredentialPart(
        IDENTIFIER,
        Detector("access", "AKIA[A-Z0-9]{16,}+", markers=["AKIA"]),
        weak=False,
    ),
    CredentialPart(SECRET, Detector("hex", "[0-9a-f]{24,}+"), weak=False),
)
PARTS = (
    *STRONG_PARTS,
    CredentialPart(
        IDENTIFIER,
        _build_setting_detector(
            "login", "user(?:_?name)?|login|uid|(?:client|key|app)_?id"
        ),
    ),
    CredentialPart(
        SECRET,
        _build_setting_detector(
            "passphrase", "pass(?:word|wd|phrase)?|pwd|pin|key|auth"
        ),
    ),
    CredentialPart(
        SECRET, Detector("random", "[A-Za-z0-9+/_-]{20,}+={0,2}", _looks_random)
    ),
    CredentialPart(
        SECRET,
        Detector("userinfo", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", markers=["://"]),
    ),
    CredentialPart(
        ENDPOINT,
        Detector(
            "url", r"""(?<![a-z0-9+])[a-z0-9+]++://[^\s"'<>]++""", markers=["://"]
        ),
    ),
    CredentialPart(
        ENDPOINT, _build_setting_detector("host", "host(?:name)?|server|endpoint")
    ),
    CredentialPart(
        ENDPOINT,
        Detector(
            "address",
            r"[0-9](?<![0-9.].)[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?::[0-9]{2,5})?(?![0-9])",
        ),
    ),
)

# A scope ends at a blank line, a section heading such as [staging], or a line of dashes.
SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]++\]|---)"
_HEADING_DETECTOR = Detector(
    "heading",
    r"(?<![^\n])[\x20\t\r]*+\[[^\]\n]++\]++(?=[\x20\t\r]*+[\n#;])",
    markers=["["],
)


def find_credentials(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = PARTS,
    reach: int = 200,
    scope_break: str = SCOPE_BREAK_PATTERN,
) -> DataFrame:
    """``docs`` with its secret ``spans`` as ``(kind, start, end)``, and the ``redacted`` text.

    Two parts are linked if they share a scope and just one of them is a secret. Unless the scope has a heading such
    as ``[staging]`` on a line of its own, at most ``reach`` characters may lie between them. Strong parts are always
    reported, and weak ones when they are linked and not already inside a strong one. Spans are ordered by start,
    then as in ``parts``.

    A null text has no spans and stays null. Repeated rows get equal results, ids may be null, an empty table stays
    empty, and input columns named ``spans`` or ``redacted`` are replaced.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")

    def spans_by_document() -> DataFrame:
        found = materialize(
            _detect_scoped_parts(docs, parts, scope_break).distinct(),
            "credential-parts",
        )
        candidates = found.filter(col("role").isNotNull())
        reported = candidates.filter(~col("weak")).unionByName(
            _find_linked_parts(candidates, _find_complete_sections(found), reach)
        )
        spans = sort_array(collect_list(struct("start", "rank", "end", "kind")))
        return reported.groupBy("key").agg(span_positions(spans).alias("spans"))

    def fields(own: Column) -> Column:
        return record(
            spans=coalesce(own.spans, array()),
            redacted=replace_spans(col("text"), own.spans),
        )

    return join_document_results(
        docs,
        materialize_result(docs.sparkSession, "credentials", spans_by_document),
        fields,
    )


def _detect_scoped_parts(
    docs: DataFrame, parts: Sequence[CredentialPart], scope_break: str
) -> DataFrame:
    """One row per candidate part or heading (of null role), with the number of its scope. No secret is copied."""

    def numbered(spans: Column) -> Column:
        scopes = running(
            transform(spans, lambda span: (span.rank > len(parts)).cast("int")), add
        )
        return zip_with(
            spans,
            scopes,
            lambda span, scope: span.dropFields("value").withField("scope", scope),
        )

    detectors = [
        *(part.detector for part in parts),
        _HEADING_DETECTOR,
        Detector("break", scope_break),
    ]
    spans = docs.select(
        document_key().alias("key"),
        inline(let(detect_spans(text_or_empty(), detectors), numbered)),
    )
    rank = col("rank")
    roles = lit([part.role for part in parts])
    weak = lit([part.weak for part in parts])
    return spans.filter(rank <= len(parts)).withColumns(
        {"role": get(roles, rank), "weak": get(weak, rank)}
    )


def _find_complete_sections(found: DataFrame) -> DataFrame:
    """The scopes that hold a heading, a secret and a part of another role. All their parts are linked."""
    role = col("role")
    complete = (
        bool_or(role.isNull()) & bool_or(role == SECRET) & bool_or(role != SECRET)
    )
    return (
        found.groupBy("key", "scope").agg(complete.alias("complete")).filter("complete")
    )


def _find_linked_parts(found: DataFrame, sections: DataFrame, reach: int) -> DataFrame:
    """The weak parts to report, from the complete ``sections`` and from an interval join.

    Intervals meet on the stretches of ``reach`` characters that they touch. A stretch has room for only so many
    parts, so the join stays linear even in a file of nothing but keys.
    """

    def stretches(margin: int) -> Column:
        first = floor((col("start") - margin) / reach)
        last = floor((col("end") + margin) / reach)
        return explode(sequence(first, last)).alias("stretch")

    candidates = found.filter("weak").select("*", stretches(reach))
    partners = found.select(
        "key",
        "scope",
        struct("start", "end", "role", "weak").alias("other"),
        stretches(0),
    )
    start = col("start")
    end = col("end")
    other = col("other")
    near = candidates.join(partners, ["key", "scope", "stretch"]).filter(
        (other.start <= end + reach) & (other.end >= start - reach)
    )
    completes = (col("role") == SECRET) != (other.role == SECRET)
    encloses = ~other.weak & (other.start <= start) & (other.end >= end)
    judged = near.groupBy(*found.columns).agg(
        bool_or(completes).alias("paired"), bool_or(encloses).alias("inside")
    )
    in_sections = judged.join(hint_shuffle_hash(sections), ["key", "scope"], "left")
    return in_sections.filter("(paired OR complete) AND NOT inside").select(
        found.columns
    )
