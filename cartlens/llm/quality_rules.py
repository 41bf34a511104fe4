"""Quality rules as a ledger: each document's measurements and one bit per failed rule.

Every rule is evaluated once, over whole texts.  Policies (named lists of rules)
are applied to the stored bits later, and the effect of leaving a rule out is
computed from the counts of distinct bit patterns, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import whole_text

#: Characters that mark leftover markup, and the white space that separates words.
SYMBOLS, SEPARATORS = r"[#*$%&|<>]", r"[\x20\x09-\x0D]+"

#: Rule name to the SQL condition under which a document fails it.  A rule's bit is its position: append, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
}
#: Policy version to the rules it enforces.
POLICIES = {"length-and-repetition": ("few_words", "repeated_windows"), "strict": tuple(RULES)}


#: With at most so many different repeated windows, a window is looked up among them; with more, all are sorted by hash.
FEW_REPEATS = 32


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``_at``, the sorted positions of the three-word windows that occur twice or more in ``_words``."""
    rows = rows.withColumn("_windows", F.slice(
        F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
        F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    rows = rows.withColumn("_sorted", F.sort_array("_windows"))
    rows = rows.withColumn("_again", F.array_distinct(
        F.filter("_sorted", lambda h, k: h == F.get("_sorted", k - 1))))
    rows = rows.withColumn("_pairs", F.when(F.size("_again") > FEW_REPEATS, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    return rows.withColumn(
        "_at", F.when(F.size("_again") == 0, F.array().cast("array<int>"))
        .when(F.size("_again") <= FEW_REPEATS, F.array_compact(
            F.transform("_windows", lambda h, i: F.when(F.array_contains("_again", h), i))))
        .otherwise(F.sort_array(F.transform(
            F.filter("_pairs", lambda w, k: (w["hash"] == F.get("_pairs", k - 1)["hash"])
                     | (w["hash"] == F.get("_pairs", k + 1)["hash"])), lambda w: w["at"]))))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measurements that the rules use to ``docs``, replacing columns of the same names.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line) and
    ``n_repeat_words``.  A null text has no words.  All work stays within a row, so
    neither copies nor long texts need a shuffle.
    """
    text = whole_text(text_col)
    rows = docs.withColumns({
        "_text": text,
        "_words": F.array_remove(F.split(text, SEPARATORS), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    rows = _with_repeated_windows(rows)
    # Each such window adds the words up to the next one's start, three at most.
    covered = F.aggregate(
        F.transform("_at", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", covered.cast("long")) \
        .drop("_text", "_words", "_lines", "_windows", "_sorted", "_again", "_pairs", "_at")


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failed``, a long with bit k set where the k-th rule fails.

    Every row gets a row, repeated ones too.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, fails in enumerate(rules.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text_col).withColumn("failed", failed)


def mask(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(rules).index(name) for name in set(policy))


def passes(policy: Sequence[str], rules: Mapping[str, str] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def keep_passing(ledger: DataFrame, policy: Sequence[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """The ledger rows that fail none of the policy's rules.

    The optimizer moves a filter below the measurements and repeats them inside
    it; a row number that the filter reads keeps it above them.
    """
    numbered = ledger.withColumn("_number", F.monotonically_increasing_id())
    return numbered.where(passes(policy, rules) & (F.col("_number") >= 0)).drop("_number")


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
              rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of each policy does: ``policy``, ``rule``, ``rejected`` (documents that fail the rule),
    ``only_by_rule`` (those that the policy would keep without it) and ``kept`` (by the whole policy).

    Computed from one count per bit pattern.  An empty ledger gives no rows.
    """
    counts = ledger.groupBy("failed").agg(F.count(F.lit(1)).alias("documents"))
    parts = F.array(*[F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(mask(policy, rules)).alias("all"), F.lit(mask([rule], rules)).alias("bit"))
                      for version, policy in policies.items() for rule in policy])
    rows = counts.select("*", F.inline(parts))
    hit, total = F.col("failed").bitwiseAND(F.col("all")), lambda when: F.sum(F.when(when, F.col("documents")).otherwise(0))
    return rows.groupBy("policy", "rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("rejected"),
        total(hit == F.col("bit")).alias("only_by_rule"), total(hit == 0).alias("kept"))
