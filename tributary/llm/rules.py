"""Quality filtering by weak supervision: rules vote, and votes are weighed by estimated accuracy.

Requiring every rule to pass lets one bad rule throw away good text.  Here each
rule votes good or bad, or abstains between its two thresholds.  How often each
rule is right is not known; expectation-maximisation estimates it from how the
rules agree over all documents, together with the share of good text.  A document stays if it
is more likely good than bad given its votes.

A few hard limits come first and cannot be outvoted.

Everything runs as Spark expressions.  The documents are measured once; the
estimation needs only how many documents cast each pattern of votes, at most three
to the power of the number of rules, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.texts import read_table, written

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GOOD_FROM = 0.5
#: A word without a letter or digit; two symbols in a row.
BARE_WORD = r"(?<![^\x20\x09-\x0D])[^\p{L}\p{N}\x20\x09-\x0D]+(?![^\x20\x09-\x0D])"
SYMBOL_RUN = f"{SYMBOLS}{{2,}}"


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad``; between them it abstains."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return F.when(value >= self.bad, -1).when(value <= self.good, 1).otherwise(0)


#: Each kind of bad text shows in several rules, so that they can confirm each other.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.2),
    Rule("symbol_runs", "n_symbol_runs / n_words", 0.02, 0.1),
    Rule("bare_words", "n_bare_words / n_words", 0.1, 0.25),
    Rule("letters", "1 - n_letters / word_chars", 0.07, 0.1),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.3, 0.6),
    Rule("repeated_words", "n_repeat_words / n_words", 0.2, 0.4),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.3),
    Rule("shouting", "n_shouts / n_words", 0.02, 0.1),
    Rule("word_length", "abs(word_chars / n_words - 5.5)", 3.0, 6.0),
    Rule("distinct_words", "1 - n_distinct / n_words", 0.65, 0.85),
)


def _windows(words: Column, bits: Column) -> Column:
    """Hash of every three-word window with its position in the last ``bits`` bits, sorted.

    Equal windows stand side by side after sorting, so finding them takes work
    in proportion to the text and not to its square.
    """
    last = F.size(words) - 2
    hashed = lambda i: F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2))
    packed = F.transform(F.sequence(F.lit(1), last), lambda i: F.call_function("shiftleft", hashed(i), bits).bitwiseOR(i))
    return F.when(last > 1, F.sort_array(packed))


def _repeated_starts(windows: Column, bits: Column) -> Column:
    """Positions of the windows that occur twice or more, in text order."""
    same = lambda a, b: (F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)).eqNullSafe(True)
    twice = F.filter(windows, lambda w, k: same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1)))
    position = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
    return F.sort_array(F.transform(twice, lambda w: w.bitwiseAND(position)))


def _covered(starts: Column) -> Column:
    """Words in at least one of the three-word windows that start at the given positions."""
    zero, before = F.lit(0).cast("bigint"), F.lit(-2).cast("bigint")
    return F.aggregate(
        starts,
        F.struct(zero.alias("n"), before.alias("at")),
        lambda done, i: F.struct((done["n"] + F.least(F.lit(3), i - done["at"])).alias("n"), i.alias("at")),
        lambda done: done["n"],
    )


def measure(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the counts that the rules use, over the whole text.

    A word is a run of characters other than ASCII white space.  A missing text has none.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    joined = F.array_join("words", "")
    bits = F.length(F.bin(F.size("words")))  # enough for any position
    counted = documents.select(*keep, text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        *keep,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(joined).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(SYMBOL_RUN)).cast("bigint").alias("n_symbol_runs"),
        F.regexp_count("text", F.lit(BARE_WORD)).cast("bigint").alias("n_bare_words"),
        F.regexp_count("text", F.lit(r"\p{L}")).cast("bigint").alias("n_letters"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).cast("bigint").alias("n_shouts"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct"),
        _windows(F.col("words"), bits).alias("windows"),
        bits.alias("bits"),
    )
    repeated = counted.withColumn("starts", _repeated_starts(F.col("windows"), F.col("bits")))
    covered = F.when(F.size("starts") > 0, _covered(F.col("starts"))).otherwise(0).cast("bigint")
    return repeated.withColumn("n_repeat_words", covered).drop("windows", "bits", "starts")


@dataclass(frozen=True)
class Accuracies:
    """Share of good text, and how likely each rule votes -1, 0 and 1 on good and on bad text."""

    prior: float
    on_good: tuple[dict[int, float], ...]
    on_bad: tuple[dict[int, float], ...]

    def weights(self) -> list[dict[int, float]]:
        """Log-odds of good text that each vote of each rule adds."""
        return [{v: log(good[v] / bad[v]) for v in good} for good, bad in zip(self.on_good, self.on_bad)]


def estimate(patterns: Sequence[tuple[tuple[int, ...], int]], rules: int, rounds: int = 100) -> Accuracies:
    """Expectation-maximisation over (votes, number of documents); starts from trusting what two rules call bad."""
    total = sum(count for _, count in patterns)
    posterior = [0.1 if votes.count(-1) > 1 else 0.9 for votes, _ in patterns]
    found = Accuracies(0.5, ({-1: 1 / 3, 0: 1 / 3, 1: 1 / 3},) * rules, ({-1: 1 / 3, 0: 1 / 3, 1: 1 / 3},) * rules)
    for _ in range(rounds if total else 0):
        sides = []
        for share in (posterior, [1 - p for p in posterior]):
            tables = []
            for rule in range(rules):
                seen = {-1: 1.0, 0: 1.0, 1: 1.0}
                for (votes, count), p in zip(patterns, share):
                    seen[votes[rule]] += p * count
                tables.append({vote: n / sum(seen.values()) for vote, n in seen.items()})
            sides.append(tuple(tables))
        prior = (sum(p * count for (_, count), p in zip(patterns, posterior)) + 1) / (total + 2)
        found = Accuracies(prior, *sides)
        weights = found.weights()
        odds = [log(prior / (1 - prior)) + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
        posterior = [1 / (1 + exp(-max(min(x, 500), -500))) for x in odds]
    return found


def judge(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to measured documents.

    ``measured`` is written once, so that neither counting vote patterns nor
    filtering by the counts measures the texts again.  Documents
    without words fail the hard limits.
    """
    measured = written(measured.sparkSession, measured, "rule-measures")
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    names = [f"vote_{rule.name}" for rule in rules]
    votes = [F.when(words > 0, rule.vote()).otherwise(0).alias(name) for rule, name in zip(rules, names)]
    voted = measured.select("*", failed.alias("base_failed"), *votes)
    counted = voted.filter(~F.col("base_failed")).groupBy(*names).count().collect()
    found = estimate([(tuple(row[n] for n in names), row["count"]) for row in counted], len(rules))
    odds = F.lit(log(found.prior / (1 - found.prior)))
    for name, weights in zip(names, found.weights()):
        odds = odds + F.when(F.col(name) == 1, weights[1]).when(F.col(name) == -1, weights[-1]).otherwise(weights[0])
    return voted.withColumn("p_good", 1 / (1 + F.exp(-odds))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= GOOD_FROM)
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, votes and verdict for every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"]
    judged = judge(measure(read_table(spark, folder, "documents")))
    return judged.select(*first, *[c for c in judged.columns if c.startswith("vote_")])
