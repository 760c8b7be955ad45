"""Detect multi-part credentials in text using only built-in Spark expressions.

A credential has up to three parts: an identifier, a secret and an endpoint. A *strong* match is reported on its
own. A *weak* match, such as a username, host or random-looking string, is reported only if a complementary part
occurs nearby in the same scope: a secret requires an identifier or endpoint, and vice versa.
"""

import string
from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpent.llm.frames import fingerprint, pack_rows, unpack_rows
from arpent.operators.skew import broadcast_if_small, join_lookup
from arpent.scratch import materialize


class SecretPattern(NamedTuple):
    """A Java regex that matches one kind of credential part.

    Capture group ``group`` holds the value and must end where the match ends. Matches are extracted left to right
    without overlap, then dropped if their value is shorter than ``min_length`` characters.

    The regex runs only on texts that pass ``screen``, a cheap prefilter that must have no false negatives.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint", "break"]
    regex: str
    group: int = 0
    min_length: int = 1
    strong: bool = False
    screen: Callable[[Column], Column] = F.isnotnull


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
# List the characters explicitly: Java checks them with one table lookup, but tests ranges sequentially.
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64_CHAR = f"[{_ALPHANUMERIC}+/_-]"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]{1,5})?"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64_CHAR}{{0,127}}{char_class})"
    for char_class in ("[0-9]", "[A-Z]", "[a-z]")
)
_RANDOM_TOKEN = rf"(?<![{_ALPHANUMERIC}+/_.-])(?={_BASE64_CHAR}{{24}}){_MIXED_CHARS_LOOKAHEAD}{_BASE64_CHAR}{{24,128}}+(?!{_BASE64_CHAR})=*"
_SECRET_KEY = "password|passwd|secret|token|api_?key"
_PASSWORD_KEY = "p(?:ass(?:word|wd|phrase)?|wd)"
_USER_KEY = "(?:user(?:_?name)?|login|client_?id)"
_HOST_KEY = "(?:host(?:name)?|server|endpoint)"


def _has_key_assignment(text: Column) -> Column:
    """Check for a possible key assignment. Key names are tested only before ``:`` or ``=``, not at every position."""
    key_regex = "|".join((_SECRET_KEY, _PASSWORD_KEY, _USER_KEY, _HOST_KEY))
    # Lookbehinds must have a bounded length, so accept any operator preceded by two spaces.
    assignment_regex = rf"""(?i)[:=](?<=(?:(?:{key_regex})["']?\x20?|\x20\x20)[:=])"""
    return (text.contains(":") | text.contains("=")) & text.rlike(assignment_regex)


def _has_base64_run(text: Column) -> Column:
    """Check for 24 consecutive Base64 characters. Probing every 24th position is enough to find any such run."""
    return text.rlike(rf"(?s)\A(?:.{{24}})*?{_BASE64_CHAR}++(?<={_BASE64_CHAR}{{24}})")


def _has_aws_key_prefix(text: Column) -> Column:
    return text.contains("AKIA")


def _has_url(text: Column) -> Column:
    return text.contains("://")


# Pattern order breaks ties when sorting findings with the same start offset.
PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        rf"(?i)({_SECRET_KEY}){_ASSIGNMENT}({_VALUE_CHAR}+)",
        2,
        8,
        strong=True,
        screen=_has_key_assignment,
    ),
    SecretPattern(
        "access",
        "identifier",
        r"AKIA[A-Z0-9]{12,}",
        strong=True,
        screen=_has_aws_key_prefix,
    ),
    SecretPattern(
        "hex", "secret", r"[0-9a-f]{32,}", strong=True, screen=_has_base64_run
    ),
    SecretPattern(
        "password",
        "secret",
        rf"""(?i)(?<![a-z]){_PASSWORD_KEY}{_ASSIGNMENT}([^\s"',;]+)""",
        1,
        4,
        screen=_has_key_assignment,
    ),
    SecretPattern("random", "secret", _RANDOM_TOKEN, screen=_has_base64_run),
    SecretPattern(
        "user",
        "identifier",
        rf"(?i)(?<![a-z]){_USER_KEY}{_ASSIGNMENT}([\w.@-]+)",
        1,
        2,
        screen=_has_key_assignment,
    ),
    SecretPattern(
        "host",
        "endpoint",
        rf"(?i)(?<![a-z]){_HOST_KEY}{_ASSIGNMENT}(?![a-z]+://)({_HOST})",
        1,
        screen=_has_key_assignment,
    ),
    SecretPattern(
        "url_user", "identifier", r"://([^\s/:@]+)(?=:[^\s/@]+@)", 1, screen=_has_url
    ),
    SecretPattern(
        "url_password", "secret", r"://[^\s/:@]+:([^\s/@]+)(?=@)", 1, screen=_has_url
    ),
    SecretPattern(
        "url_host", "endpoint", rf"://(?:[^\s/@]+@)?({_HOST})", 1, screen=_has_url
    ),
)
# A scope ends at a blank line or at a line starting with a section header such as [default].
SCOPE_BREAK = SecretPattern("break", "break", r"\n[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\])")

_FINDING_STRUCT = "struct(kind, role, start, value_start, end, strong, linked)"


def scan_secrets(
    docs: DataFrame,
    text_column: str = "text",
    max_distance: int = 200,
    patterns: Sequence[SecretPattern] = PATTERNS,
) -> DataFrame:
    """Add a ``secrets`` array of the credential parts in each text, sorted by start offset, then ``patterns`` order.

    Each finding has a ``kind``, a ``role``, the match's ``start`` and exclusive ``end`` (zero-based code point
    offsets), the ``value_start`` after any key name, and ``strong`` and ``linked`` flags. Linked values do not overlap
    and are at most ``max_distance`` characters apart. A weak match with the same value span as a strong one is dropped.

    Null or empty text yields an empty array. Results depend only on the text, so duplicates get identical findings
    and are linked only once. Runtime is linear in text length, and only match offsets are shuffled unless there
    are too many findings to broadcast.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be positive.")
    text = F.col(text_column).cast("string")
    packed_df = pack_rows(docs, text=text, digest=fingerprint(text))
    parts_df = materialize(_locate_parts(packed_df, patterns))
    linked_df = _find_linked_parts(parts_df, max_distance).withColumn(
        "linked", F.lit(True)
    )
    reported_df = linked_df.unionByName(
        parts_df.filter("strong").withColumn("linked", F.lit(False))
    )
    reported_df = reported_df.groupBy(*parts_df.columns).agg(
        F.max("linked").alias("linked")
    )
    sorted_findings_sql = (
        f"sort_array(collect_list(struct(start, rank, {_FINDING_STRUCT} AS part)))"
    )
    findings_df = materialize(
        reported_df.groupBy("digest").agg(
            F.expr(f"{sorted_findings_sql}.part AS secrets")
        )
    )
    num_parts = findings_df.agg(F.sum(F.size("secrets"))).first()[0] or 0
    joined_df = join_lookup(
        packed_df, broadcast_if_small(findings_df, num_parts), ["digest"]
    )
    return unpack_rows(joined_df, secrets=F.coalesce("secrets", F.array()))


def _locate_parts(df: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per distinct text and credential part, with its offsets and ``scope`` index.

    Spark does not expose match offsets, so they are derived from a running sum of match and gap lengths.
    """
    # Patterns share prefilters, so compute each one once as a column.
    prefilter_columns = {
        pattern.screen: f"passed_{rank}" for rank, pattern in enumerate(patterns)
    }
    flagged_df = df.withColumns(
        {
            name: prefilter(F.col("text"))
            for prefilter, name in prefilter_columns.items()
        }
    )

    def extract_matches(pattern: SecretPattern) -> Column:
        extracted = F.regexp_extract_all("text", F.lit(pattern.regex), 0)
        return F.when(F.col(prefilter_columns[pattern.screen]), extracted).otherwise(
            F.array()
        )

    matches = F.array(*map(extract_matches, patterns))
    # The explode blocks predicate pushdown, which would evaluate every regex twice.
    matched_df = flagged_df.select(
        "digest", "text", F.explode(F.array(matches)).alias("matches")
    )
    matched_df = matched_df.filter("exists(matches, found -> size(found) > 0)")
    length_structs = [
        _compute_match_lengths(pattern, rank, F.col("matches")[rank])
        for rank, pattern in enumerate(patterns)
    ]
    length_structs.append(
        _compute_match_lengths(
            SCOPE_BREAK,
            len(patterns),
            F.regexp_extract_all("text", F.lit(SCOPE_BREAK.regex), 0),
        )
    )
    lengths_df = matched_df.select(
        "digest", F.inline(F.array(*length_structs))
    ).selectExpr("*", "posexplode(steps) AS (index, step)")
    lengths_df = lengths_df.select(
        "digest", "rank", "kind", "role", "strong", "min_length", "index", "step.*"
    ).distinct()

    text_window = Window.partitionBy("digest")
    end_offset = F.sum(F.expr("gap + whole")).over(
        Window.partitionBy("digest", "rank").orderBy("index")
    )
    parts_df = (
        lengths_df.repartition("digest")
        .withColumn("end", end_offset)
        .filter("length >= min_length")
    )
    parts_df = parts_df.selectExpr(
        "*", "end - whole AS start", "end - length AS value_start"
    ).withColumns(
        {
            "scope": F.count_if(F.col("role") == "break").over(
                text_window.orderBy("start")
            ),
            "proven": F.max("strong").over(
                Window.partitionBy("digest", "value_start", "end")
            ),
        }
    )
    parts_df = parts_df.filter("role != 'break' AND (strong OR NOT proven)")
    return parts_df.select(
        "digest",
        "scope",
        "rank",
        "kind",
        "role",
        "strong",
        "start",
        "value_start",
        "end",
    )


def _compute_match_lengths(
    pattern: SecretPattern, rank: int, matches: Column
) -> Column:
    """Return pattern metadata and the lengths of each match (``whole``), its value (``length``) and preceding ``gap``."""

    def to_lengths(segment: Column) -> Column:
        return F.struct(
            *(
                F.length(segment[name]).alias(name)
                for name in ("gap", "whole", "length")
            )
        )

    gaps = F.slice(F.split("text", pattern.regex), 1, F.size(matches))
    values = (
        F.regexp_extract_all("text", F.lit(pattern.regex), pattern.group)
        if pattern.group
        else matches
    )
    segments = F.arrays_zip(
        gaps.alias("gap"), matches.alias("whole"), values.alias("length")
    )
    metadata = {"rank": rank} | {
        name: getattr(pattern, name)
        for name in ("kind", "role", "strong", "min_length")
    }
    lengths = F.when(F.size(matches) > 0, F.transform(segments, to_lengths))
    return F.struct(
        *(F.lit(value).alias(name) for name, value in metadata.items()),
        lengths.alias("steps"),
    )


def _find_linked_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Return parts with a complementary part nearby, using a range join on bins of ``max_distance`` characters."""

    def explode_bins(padding: int) -> DataFrame:
        bins_sql = f"sequence(greatest(value_start - {padding}, 0) DIV {max_distance}, (end + {padding}) DIV {max_distance})"
        return parts_df.selectExpr("*", f"explode({bins_sql}) AS cell")

    join_condition = F.expr(f"""
        part.digest = other.digest AND part.scope = other.scope AND part.cell = other.cell
        AND (part.role = 'secret') != (other.role = 'secret')
        AND greatest(other.value_start - part.end, part.value_start - other.end) BETWEEN 0 AND {max_distance}
    """)
    return (
        explode_bins(0)
        .alias("part")
        .join(explode_bins(max_distance).alias("other"), join_condition, "left_semi")
        .drop("cell")
    )
