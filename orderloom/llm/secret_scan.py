"""Detect credentials in text using regex rules and Shannon entropy.

Regex rules match assignments, access keys and long hexadecimal strings. In addition, every long
run of one character class is a candidate and is scanned with a sliding window. A candidate is
reported if any window reaches the entropy threshold of its class, unless it matches the
allow-list. The scan is a single column expression, so it needs no shuffle and no Python UDF.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from orderloom.llm.corpus import text_or_empty
from orderloom.llm.expressions import let, find_match_spans, exclusive_scan


@dataclass(frozen=True)
class Rule:
    """Flags matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where any ``window`` has at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=8,
        group=2,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}", min_length=16),
    Rule("hex", "[0-9a-f]{32,}", min_length=32),
)

# Each threshold is slightly below the mean entropy of random windows over the alphabet.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# Common false positives: numbers, UUIDs, compound words, alphabet sequences and placeholders.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]++\d{0,4}+(?![^+/_-])|[A-Z]++(?![^+/_-])|\d++(?![^+/_-])|[+/_-])++$",
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme",
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` array with the ``(kind, start, end, bits)`` of each finding in the text.

    Spans are zero-based, end-exclusive code point offsets, sorted by start and then by kind in
    the order listed. A rule finding spans the whole match, has null ``bits`` and is never
    suppressed. An entropy finding spans the whole candidate and reports its maximum window
    entropy; it is dropped if it contains an ``allow_list`` match or an earlier finding covers it.
    Rows are scanned independently, regardless of id. Null or empty text has no findings.
    """
    text = text_or_empty()
    findings = [_rule_findings(text, rule, rank) for rank, rule in enumerate(rules)]
    findings += [
        _entropy_findings(text, char_class, allow_list, rank)
        for rank, char_class in enumerate(classes, len(rules))
    ]
    return docs.withColumn(
        "secrets", let(sort_array(concat(*findings)), _drop_covered_findings)
    )


def redact(scanned_df: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` in each text with ``mask``, merging overlapping spans."""
    text, secrets = col("text"), col("secrets")

    def mask_segment(secret: Column, prev_end: Column) -> Column:
        prefix = substring(text, prev_end + 1, secret["start"] - prev_end)
        return when(secret["start"] >= prev_end, concat(prefix, lit(mask)))

    segments = zip_with(secrets, exclusive_scan(secrets["end"], greatest), mask_segment)
    suffix = substr(text, coalesce(array_max(secrets["end"]), lit(0)) + 1)
    return scanned_df.withColumn("text", concat(array_join(segments, ""), suffix))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a candidate, in bits per character.

    The candidate must be at least one window long. A window of w characters with counts c has
    entropy log2(w) - sum(c log2 c) / w. The sum is updated incrementally: each step changes only
    the counts and terms of the incoming and outgoing characters.
    """
    window = char_class.window

    def term_delta(count: Column) -> Column:
        """Return the change in c log2 c when c goes from ``count`` to ``count + 1``."""
        return (count + 1) * log2(count + 1) - count * log2(greatest(count, lit(1)))

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("terms"), min_sum.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrease = when(outgoing >= 0, term_delta(counts[outgoing] - 1)).otherwise(0.0)
        increase = term_delta(counts[incoming] - (incoming == outgoing).cast("int"))
        term_sum = acc["terms"] + increase - decrease
        new_counts = transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        return build_state(
            new_counts, term_sum, least(acc["least"], when(step["full"], term_sum))
        )

    def build_steps(codes: Column) -> Column:
        return transform(
            codes,
            lambda code, i: struct(
                code.alias("enters"),
                coalesce(get(codes, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    alphabet = lit(char_class.alphabet)
    chars = regexp_extract_all(candidate, lit("."), 0)
    codes = transform(chars, lambda char: position(char, alphabet) - 1)
    initial = build_state(
        array_repeat(lit(0), len(char_class.alphabet)), lit(0.0), lit(math.inf)
    )
    return (
        math.log2(window)
        - aggregate(let(codes, build_steps), initial, slide_window)["least"] / window
    )


def _rule_findings(text: Column, rule: Rule, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        secret = regexp_extract(match["value"], rule.pattern, rule.group)
        return length(secret) >= rule.min_length

    matches = F.filter(find_match_spans(text, rule.pattern), meets_min_length)
    return transform(matches, lambda match: _finding(match, rank, rule.kind, lit(None)))


def _entropy_findings(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    runs = find_match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        runs = F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern))
    candidates = transform(
        runs,
        lambda run: _finding(
            run, rank, char_class.kind, peak_entropy(run["value"], char_class)
        ),
    )
    return F.filter(candidates, lambda finding: finding["bits"] >= char_class.min_bits)


def _finding(match: Column, rank: int, kind: str, bits: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )


def _drop_covered_findings(ordered: Column) -> Column:
    def null_if_suppressed(finding: Column, prev_end: Column) -> Column:
        fields = (
            finding[name].alias(name) for name in ("kind", "start", "end", "bits")
        )
        return when(
            finding["bits"].isNull() | (finding["end"] > prev_end), struct(*fields)
        )

    return array_compact(
        zip_with(ordered, exclusive_scan(ordered["end"], greatest), null_if_suppressed)
    )
