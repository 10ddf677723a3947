"""Row-level secret detection and redaction using only built-in Spark functions.

Fixed regex patterns match secrets with a known format. Markov models also flag random-looking strings.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.columns import let, prefix_scan, sanitize_text
from acrewatt.llm.markov import ALPHABET, MarkovModels

# This order breaks ties between spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"
_CANDIDATE_PATTERN = f"(?<![{ALPHABET}])[{ALPHABET}]{{16,}}={{0,2}}"

# Minimum total and per-character log-likelihood ratios, in nats. A candidate must meet both to count as random.
MIN_LOG_RATIO = 8.0
MIN_LOG_RATIO_PER_CHAR = 0.3

# A Markov chain cannot detect short repeating patterns, so also require this many distinct characters.
_MIN_DISTINCT_CHARS = 6

PLACEHOLDER = "[SECRET]"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def find_secret_spans(
    text: Column,
    models: MarkovModels,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in `text` as an array of `kind`, `start` and `end` (in code points), sorted by start.

    - `assign`: a value of 8 or more characters assigned to a name such as `password`, excluding the name.
      With `whole_matches`, the span starts at the name instead.
    - `access`: a cloud access key id.
    - `hex`: 32 or more lowercase hex digits.
    - `random`: 16 or more characters that the models classify as random, unless covered by a span of another kind.

    Spans of the same kind never overlap; spans of different kinds may.
    """

    def get_assignment_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return F.when(
            length >= _MIN_ASSIGNED_LENGTH, F.length(match) if whole_matches else length
        )

    def get_length_if_random(match: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_log_ratio), MIN_LOG_RATIO_PER_CHAR * F.length(match)
        )
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(match, ""))) >= _MIN_DISTINCT_CHARS
        )
        return F.when(
            (models.log_likelihood_ratio(match) >= threshold)
            & has_enough_distinct_chars,
            F.length(match),
        )

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        filtered = F.filter(
            spans,
            lambda span, i: (span["kind"] != "random")
            | (span["end"] > _previous_max_end(max_ends, i)),
        )
        return F.transform(
            filtered,
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    rules = (
        (_ASSIGNMENT_PATTERN, get_assignment_length),
        (_ACCESS_KEY_PATTERN, F.length),
        (_HEX_PATTERN, F.length),
        (_CANDIDATE_PATTERN, get_length_if_random),
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(
                _find_match_spans(text, kind, *rule)
                for kind, rule in zip(SECRET_KINDS, rules, strict=True)
            )
        )
    )
    return _with_running_max_end(sorted_spans, drop_covered_spans)


def with_secret_spans(
    docs: DataFrame,
    models: MarkovModels,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a `spans` column as described in `find_secret_spans`. Null or empty text has no spans."""
    return docs.withColumn(
        "spans",
        let(
            sanitize_text(),
            lambda text: find_secret_spans(text, models, min_log_ratio, whole_matches),
        ),
    )


def redact_secrets(
    docs: DataFrame,
    models: MarkovModels,
    placeholder: str = PLACEHOLDER,
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in `text` with `placeholder`. Null text stays null."""

    def redact_text(text: Column) -> Column:
        def redact_if_found(spans: Column, max_ends: Column) -> Column:
            return F.when(
                F.size(spans) > 0, _redact_spans(text, spans, max_ends, placeholder)
            )

        return _with_running_max_end(
            find_secret_spans(text, models, min_log_ratio), redact_if_found
        )

    return docs.withColumn(
        "text", F.coalesce(let(sanitize_text(), redact_text), "text")
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, length_fn: Callable[[Column], Column]
) -> Column:
    """Return a span over the last `length_fn(match)` characters of each match, skipping null lengths.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column, lengths: Column) -> Column:
        offset_deltas = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        all_spans = F.zip_with(prefix_scan(offset_deltas, add), lengths, make_span)
        valid_spans = F.filter(all_spans, lambda span: span["start"].isNotNull())
        return F.when(F.array_max(lengths).isNotNull(), valid_spans).otherwise(
            F.array()
        )

    def make_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "order": F.lit(SECRET_KINDS.index(kind)),
            "end": end,
            "kind": F.lit(kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def matches_to_spans(matches: Column) -> Column:
        return let(
            F.transform(matches, lambda match: length_fn(match)),
            lambda lengths: build_spans(matches, lengths),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), matches_to_spans)


def _with_running_max_end(
    spans: Column, fn: Callable[[Column, Column], Column]
) -> Column:
    """Return `fn(spans, max_ends)`, where `max_ends` is the inclusive running maximum of the span end offsets."""
    return let(
        spans,
        lambda bound_spans: let(
            prefix_scan(bound_spans["end"], F.greatest),
            lambda max_ends: fn(bound_spans, max_ends),
        ),
    )


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return F.coalesce(F.get(max_ends, index - 1), F.lit(0))


def _redact_spans(
    text: Column, spans: Column, max_ends: Column, placeholder: str
) -> Column:
    """Replace the spans with `placeholder`, slicing fixed-width UTF-32 to avoid rescanning the text for each span."""

    def rebuild_text(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def get_text_before(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= _previous_max_end(max_ends, i),
                slice_text(_previous_max_end(max_ends, i), span["start"]),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws(placeholder, F.transform(spans, get_text_before), suffix)

    return let(F.encode(text, "UTF-32"), rebuild_text)
