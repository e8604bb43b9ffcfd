"""Detect and redact secrets using only built-in DataFrame functions, without shuffling the texts.

Three regular expressions match known secret formats. Any other long token is a secret if it is more
likely under a character-level Markov model of random strings than one of ordinary identifiers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfline.llm.randomness import TOKEN_CLASS, RandomnessModel
from shelfline.llm.tasks import sanitise_text

# Secret kinds, in tie-break order for spans with the same start.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6
REDACTION = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int>>"
_SCAN_BLOCK = 512


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside its loops."""
    return transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty integer array, with initial value 0.

    Appending to an array copies it, so the scan runs in blocks to limit copying on long arrays.
    """

    def append_total(acc: Column, value: Column) -> Column:
        return concat(acc, F.array(combine(element_at(acc, -1), value)))

    def scan_block(array: Column, offset: Column) -> Column:
        initial = aggregate(F.slice(array, 1, offset), lit(0), combine)
        totals = aggregate(
            F.slice(array, offset + 1, _SCAN_BLOCK), F.array(initial), append_total
        )
        return F.slice(totals, 2, _SCAN_BLOCK)

    def scan_all_blocks(array: Column) -> Column:
        offsets = sequence(lit(0), F.size(array) - 1, lit(_SCAN_BLOCK))
        return flatten(transform(offsets, lambda offset: scan_block(array, offset)))

    return _let(values, scan_all_blocks)


def _spans(kind: str, pattern: str) -> Column:
    """Return the secret spans for the matches in column ``kind``; each is a suffix of its match.

    Matches and the gaps between them cover the whole text, so their cumulative lengths give offsets.
    """
    matches = col(kind)
    sizes = col(f"{kind}_sizes")
    gaps = F.slice(split("text", pattern), 1, F.size(matches))
    segment_lengths = zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )
    spans = zip_with(
        _prefix_scan(segment_lengths, lambda acc, length: acc + length),
        sizes,
        lambda end, size: struct(end - size, lit(KINDS.index(kind)), end),
    )
    secret_spans = F.filter(
        spans.cast(_SPANS_SCHEMA), lambda span: span["start"].isNotNull()
    )
    return when(array_max(sizes) > 0, secret_spans).otherwise(
        F.array().cast(_SPANS_SCHEMA)
    )


def _assigned_size(match: Column) -> Column:
    size = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
    return when(size >= MIN_ASSIGNED_LENGTH, size)


def _assignment_size(match: Column) -> Column:
    return when(_assigned_size(match).isNotNull(), F.length(match))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span and after the last one."""
    ends = concat(F.array(lit(0)), spans["end"])
    return _prefix_scan(ends, lambda acc, end: greatest(acc, end))


def _label_span(span: Column, prev_max_end: Column) -> Column:
    """Label a span with its kind, or return null for a ``random`` span covered by earlier spans."""
    kind = get(lit(list(KINDS)), span["rank"])
    fields = kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    return when((kind != "random") | (span["end"] > prev_max_end), struct(*fields))


@dataclass(frozen=True)
class SecretScanner:
    """Scans the full ``text`` of each row independently for secrets, treating null as empty.

    Duplicate rows each get a result, other columns may have any name, and an empty input gives an
    empty result.

    Attributes:
        model: Scores the tokens that no pattern matches.
        min_length: Minimum token length to score; shorter tokens are indistinguishable from words.
        min_odds: Minimum log-likelihood ratio, in nats, to flag a token as a ``random`` secret.
    """

    model: RandomnessModel
    min_length: int = 16
    min_odds: float = 12.0

    def _random_size(self, token: Column) -> Column:
        return when(
            self.model.log_likelihood_ratio(token) >= self.min_odds, F.length(token)
        )

    def _scan(
        self, docs: DataFrame, passthrough: Column, *, values_only: bool
    ) -> DataFrame:
        """Compute ``secrets``, storing each step in its own column so it is evaluated only once."""
        detectors = {
            "assign": (
                ASSIGNMENT_PATTERN,
                _assigned_size if values_only else _assignment_size,
            ),
            "access": (ACCESS_KEY_PATTERN, F.length),
            "hex": (HEX_STRING_PATTERN, F.length),
            "random": (
                f"{TOKEN_CLASS}{{{self.min_length},}}={{0,2}}",
                self._random_size,
            ),
        }
        df = docs.select(passthrough, sanitise_text("text").alias("text"))
        for kind, (pattern, size_fn) in detectors.items():
            df = df.withColumn(kind, regexp_extract_all("text", lit(pattern), 0))
            df = df.withColumn(f"{kind}_sizes", transform(kind, size_fn))
        spans = concat(
            *(_spans(kind, pattern) for kind, (pattern, _) in detectors.items())
        )
        secrets = array_compact(
            zip_with("spans", _running_max_end(col("spans")), _label_span)
        )
        return df.withColumn("spans", sort_array(spans)).withColumn("secrets", secrets)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``secrets`` as ``(kind, start, end)``, by start then kind.

        Offsets are 0-based code point indices, and ends are exclusive. A span covers the whole match,
        so an assignment starts at its keyword. Spans may overlap, but a random token covered by
        earlier spans is omitted.
        """
        return self._scan(docs, col("doc_id"), values_only=False).select(
            "doc_id", "secrets"
        )

    def redact(self, docs: DataFrame, marker: str = REDACTION) -> DataFrame:
        """Replace secrets in ``text`` with ``marker``, using one marker per run of overlapping spans.

        Only the value of an assignment is redacted. Null texts and texts without secrets are unchanged.
        """
        secrets = col("secrets")

        def build_redacted_text(characters: Column) -> Column:
            def extract_gap(start: Column, prev_max_end: Column) -> Column:
                size = coalesce(start, F.size(characters)) - prev_max_end
                return when(
                    size >= 0,
                    array_join(F.slice(characters, prev_max_end + 1, size), ""),
                )

            gaps = zip_with(secrets["start"], _running_max_end(secrets), extract_gap)
            return array_join(gaps, marker)

        redacted = when(
            F.size(secrets) > 0, _let(split("text", ""), build_redacted_text)
        )
        row = col("row").withField("text", redacted.otherwise(col("row.text")))
        scanned_df = self._scan(docs, struct("*").alias("row"), values_only=True)
        return scanned_df.select(row.alias("row")).select("row.*")
