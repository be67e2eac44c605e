"""Quality rules in a ledger: every rule is evaluated once, policies are applied later.

The ledger keeps, for each document, its measurements and a bit for each rule it fails.  A policy is
a set of rules.  Which documents it rejects, and what each of its rules contributes, follows from bit
operations on the ledger alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in the order of their bits: a name and the SQL condition under which a document fails.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(RULES))


def measured(docs: DataFrame, keep: str | None = None) -> DataFrame:
    """``doc_id`` and the measurements of its text; a null text counts as having no words.

    ``keep`` names a column that holds the whole input row.

    Words are runs of characters other than space and U+0009 to U+000D.  ``n_repeat_words`` counts
    the words inside any window of five that occurs twice or more; windows are compared by a 64-bit
    hash.  Only texts with such a window pay for finding where they lie.
    """
    at = "virtual_position"
    word = r"[^\\x20\\x09-\\x0D]+"
    hashed = ", ".join(f"words[{at} + {k}]" for k in range(5))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *([F.struct("*").alias(keep)] if keep else []))
        .selectExpr("*", f"regexp_extract_all(text, '{word}', 0) AS words",
                    f"filter(split(text, '\\n'), line -> line rlike '{word}') AS lines")
        .selectExpr(
            "*", "cast(size(words) as long) AS n_words", "cast(length(array_join(words, '')) as long) AS word_chars",
            "cast(size(lines) as long) AS n_lines",
            "cast(size(lines) - size(array_distinct(lines)) as long) AS n_dup_lines",
            "cast(length(text) - length(regexp_replace(text, '[#*$%&|<>]+', '')) as long) AS n_symbols",
            "cast(length(text) - length(regexp_replace(text, '[A-Z]+', '')) as long) AS n_capitals",
            f"if(size(words) < 5, cast(array() as array<bigint>), "
            f"transform(sequence(0, size(words) - 5), {at} -> xxhash64({hashed}))) AS windows")
        .selectExpr("* except (words, lines, text)",
                    "if(size(array_distinct(windows)) < size(windows), "
                    "array_sort(transform(windows, (h, i) -> named_struct('h', h, 'i', i))), null) AS by_hash")
        .selectExpr("* except (windows, by_hash)", """
            coalesce(aggregate(
              array_sort(transform(
                filter(by_hash, (w, k) -> w.h = by_hash[greatest(k - 1, 0)].h and k > 0
                                       or w.h = by_hash[least(k + 1, size(by_hash) - 1)].h and k < size(by_hash) - 1),
                w -> w.i)),
              named_struct('covered', 0L, 'last', -5),
              (s, i) -> named_struct('covered', s.covered + least(5, i - s.last), 'last', i),
              s -> s.covered), 0L) AS n_repeat_words""")
    )


def ledger(docs: DataFrame, keep: str | None = None) -> DataFrame:
    """One row per document: its measurements and ``failures``, a bit for each rule of ``RULES``."""
    bits = " | ".join(f"if({fails}, {1 << bit}, 0)" for bit, fails in enumerate(RULES.values()))
    return measured(docs, keep).selectExpr("*", f"{bits} AS failures")


def rejected(policy: Policy) -> Column:
    """Whether a ledger row fails the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects."""
    seen = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules]))
    return seen.select("bits", "n", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone"))
