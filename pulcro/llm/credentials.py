"""Detect secrets and their associated identifiers and endpoints using only built-in Spark functions.

A credential consists of an identifier, an endpoint and a secret. Matches of strong patterns are
always reported. Weak matches, such as a short password or a hostname, are reported only if there is
a complementary match nearby in the same scope: a secret requires an identifier or an endpoint, and
those require a secret. A scope ends at a blank line or a ``[section]`` header.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, let
from pulcro.llm.frames import unnest_rows, join_key_attributes
from pulcro.session import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule for one credential component, defined by Java regexes without capturing groups.

    The prefix ``lead`` and ``value`` are matched together, left to right and without overlaps. Matches
    whose value has fewer than ``shortest`` characters are then dropped. The span covers only the value.
    ``clues`` is an optional substring prefilter that skips the regex; every match must contain one of them.
    """

    name: str
    role: str
    value: str
    lead: str = ""
    shortest: int = 1
    strong: bool = False
    clues: tuple[str, ...] = ()

    @property
    def pattern(self) -> str:
        """The full regex, with the value as its only capturing group."""
        return f"(?:{self.lead})({self.value})"

    def occurs_in(self, text: Column) -> Column:
        """Return whether the pattern matches anywhere in ``text``."""
        return _any(map(text.contains, self.clues or [""])) & text.rlike(self.pattern)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_SIGNS, _URL = (":", "="), ("://",)

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        "[A-Za-z0-9+/_.=-]+",
        lead=f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}",
        shortest=12,
        strong=True,
        clues=_SIGNS,
    ),
    CredentialPattern(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True, clues=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, "[0-9a-f]{16,}", strong=True),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "phrase",
        SECRET,
        r"""[^\s"',;]+""",
        lead=f"(?i:pass(?:word|wd|phrase)|pwd|secret|token|[_-]key){_ASSIGNMENT}",
        shortest=4,
        clues=_SIGNS,
    ),
    CredentialPattern(
        "blob",
        SECRET,
        f"(?<!{_BASE64})(?={_BASE64}{{40}}(?!{_BASE64}))(?=.{{0,39}}[a-z])(?=.{{0,39}}[A-Z])(?=.{{0,39}}[0-9]).{{40}}",
    ),
    # The quantifiers after "://" never backtrack and stop at the next slash, so matching stays linear at any length.
    CredentialPattern(
        "url_password", SECRET, r"[^\s/@]++(?=@)", lead=r"://[^\s/:@]*+:", clues=_URL
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, r"[^\s/:@]++(?=:[^\s/@]++@)", lead="://", clues=_URL
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        r"[\w.@+-]+",
        lead=f"(?i:user(?:_?name)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT}",
        shortest=2,
        clues=_SIGNS,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?",
        lead=rf"://(?:[^\s/@]++@)?|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}(?![A-Za-z0-9+]{{1,32}}://)",
        clues=_SIGNS,
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"[0-9](?<![\w.].)[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?(?!\w|\.[0-9])",
    ),
)
_SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n(?=[ \t\r]*+\n|\[[^\]\n]{1,80}\])"
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = STRONG_PATTERNS + WEAK_PATTERNS,
    max_distance: int = 200,
    *,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``start``, ``rank``, ``end``, ``kind``, ``strong``, ``match_start``.

    ``start`` is the offset of the value, and ``match_start`` the offset of its prefix, such as ``token=``.
    Spans are zero-based, end-exclusive code point ranges, sorted by start and then by ``rank``, the
    pattern's index in ``patterns``. A weak match is paired with a non-overlapping complementary match
    at most ``max_distance`` characters away. Weak matches contained in another match are not reported.

    Null and empty texts produce an empty array. Texts are scanned in full, regardless of length. No id
    column is required: pairing runs once per distinct text and the result is joined back to all its rows.
    Pairing shuffles only spans, and compares each span only with nearby spans in the same text.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    text_col = as_column(text)
    digest = F.unhex(F.sha2(text_col, 256))
    candidates_df = materialize(
        _find_candidates(
            docs.select(digest.alias("key"), text_col.alias("text")), patterns
        )
    )
    spans_df = candidates_df.where("strong").unionByName(
        _find_paired_weak_matches(candidates_df, max_distance)
    )
    spans_by_key_df = spans_df.groupBy("key", "n_rows").agg(
        F.expr(
            "sort_array(collect_set(struct(start, rank, end, kind, strong, match_start))) AS spans"
        )
    )
    return unnest_rows(
        join_key_attributes(docs, digest, spans_by_key_df),
        secrets=F.expr("nvl(spans, array())"),
    )


def redact(
    text: ColumnOrName, spans: ColumnOrName, placeholder: str = "<SECRET>"
) -> Column:
    """Replace each run of overlapping or adjacent spans in ``text`` with one placeholder. Nulls are preserved."""
    text, spans = as_column(text), as_column(spans)
    # With starts and ends sorted independently, the unredacted gaps lie exactly between an end and the next start.
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(F.sort_array(spans["start"]), F.array(F.length(text)))
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        ),
        lambda gap, index: (gap["length"] > 0)
        | (index == 0)
        | (index == F.size(spans)),
    )

    def replace_spans(characters: Column) -> Column:
        segments = F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap["start"] + 1, gap["length"]), ""
            ),
        )
        return F.array_join(segments, placeholder)

    return F.when(F.size(spans) > 0, let(F.split(text, ""), replace_spans)).otherwise(
        text
    )


def _find_candidates(
    texts_df: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Return candidate matches and their scopes for distinct texts with a strong match or a complementary pair."""
    text = F.col("text")
    weak_patterns = [pattern for pattern in patterns if not pattern.strong]
    has_strong = _any(pattern.occurs_in(text) for pattern in patterns if pattern.strong)
    has_context = _any(
        pattern.occurs_in(text) for pattern in weak_patterns if pattern.role != SECRET
    )
    has_secret = _any(
        pattern.occurs_in(text) for pattern in weak_patterns if pattern.role == SECRET
    )
    matches = F.concat(
        *(
            _find_matches(pattern, rank)
            for rank, pattern in enumerate([*patterns, _SCOPE_BREAK])
        )
    )
    matched_df = texts_df.where(has_strong | has_context & has_secret).select(
        "key", matches.alias("matches")
    )
    deduped_df = matched_df.groupBy("key").agg(
        F.expr("count(*) AS n_rows"), F.first("matches").alias("matches")
    )

    def get_by_rank(values: list) -> Column:
        return F.get(F.lit(values), "rank")

    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "rank").orderBy("number"))
        .cast("int")
    )
    spans_df = deduped_df.selectExpr("key", "n_rows", "inline(matches)").select(
        "key",
        "n_rows",
        "rank",
        (end - F.col("length")).alias("start"),
        (end - F.col("match_length")).alias("match_start"),
        end.alias("end"),
        get_by_rank([pattern.name for pattern in patterns]).alias("kind"),
        get_by_rank([pattern.strong for pattern in patterns]).alias("strong"),
        get_by_rank([pattern.role == SECRET for pattern in patterns]).alias(
            "is_secret"
        ),
    )
    spans_df = spans_df.where(
        F.col("end") - F.col("start")
        >= get_by_rank([pattern.shortest for pattern in patterns] + [0])
    )
    text_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("strong"), "rank"
    )
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    scoped_df = spans_df.withColumns(
        {
            "scope": F.count_if(F.col("kind").isNull()).over(preceding_window),
            "covered_to": F.max("end").over(preceding_window),
        }
    )
    return scoped_df.where(
        "kind IS NOT NULL AND (strong OR end > nvl(covered_to, 0))"
    ).drop("covered_to")


def _find_matches(credential_pattern: CredentialPattern, rank: int) -> Column:
    """Extract all matches of a pattern.

    Spark's regex extraction returns no offsets, so each match records ``advance``, the distance from
    the previous match's end to its own. The cumulative sum gives the end offsets.
    """
    segments = F.regexp_extract_all(
        "text", F.lit(rf"\G(?s:.*?){credential_pattern.pattern}"), 0
    )
    values = F.regexp_extract_all("text", F.lit(credential_pattern.pattern), 1)
    full_matches = F.regexp_extract_all("text", F.lit(credential_pattern.pattern), 0)
    matches = F.arrays_zip(
        segments.alias("stretch"), values.alias("value"), full_matches.alias("whole")
    )
    return F.transform(
        F.when(credential_pattern.occurs_in(F.col("text")), matches).otherwise(
            F.array()
        ),
        lambda match, index: F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            F.length(match["stretch"]).alias("advance"),
            F.length(match["value"]).alias("length"),
            F.length(match["whole"]).alias("match_length"),
        ),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _find_paired_weak_matches(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Return weak matches with a complementary match nearby, using a range join binned by ``max_distance``."""

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = f"sequence(greatest(start - {margin}L, 0) DIV {max_distance}, (end + {margin}L) DIV {max_distance})"
        return df.withColumn("cell", F.explode(F.expr(bins)))

    join_condition = F.expr(
        f"""weak.key = other.key AND weak.scope = other.scope AND weak.cell = other.cell
        AND weak.is_secret <> other.is_secret
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {max_distance}"""
    )
    weak_df = explode_bins(candidates_df.where("NOT strong"), max_distance).alias(
        "weak"
    )
    other_df = explode_bins(candidates_df, 0).alias("other")
    return weak_df.join(other_df, join_condition, "left_semi").drop("cell")
