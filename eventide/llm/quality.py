"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so a policy is just a mask of bits: changing or
comparing policies, and asking what a single rule costs, needs no second look
at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventide.llm.text import BLANKS, split_words, window_at

WINDOW = 3

#: Rule name -> condition of failure over the measurements.  The position gives the bit; append only.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines > 0 and 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "shouting": "2 * n_capitals > word_chars",
}
BASE = ("too_few_words", "repeated_windows")
#: Policy version -> the rules that reject a document.
POLICIES = {"base": BASE, "v1": tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _with_repeat_words(docs: DataFrame) -> DataFrame:
    """Adds `n_repeat_words`: words in windows that occur twice or more in `_words`, the first included.

    Sorting (window hash, position) pairs puts equal windows side by side;
    most texts repeat none and skip the sort.
    """
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW))
    hashes = F.transform(starts, lambda start: F.xxhash64(*window_at("_words", start, WINDOW)))
    pairs = """case when size(array_distinct(_hashes)) < size(_hashes)
      then sort_array(transform(_hashes, (h, i) -> struct(h, i))) end"""
    again = """sort_array(transform(
      filter(transform(_pairs, (p, k) -> struct(p.i as i,
          (k > 0 and _pairs[greatest(k - 1, 0)].h = p.h)
          or (k < size(_pairs) - 1 and _pairs[least(k + 1, size(_pairs) - 1)].h = p.h) as again)),
        q -> q.again), q -> q.i))"""
    covered = f"""coalesce(aggregate(_starts, struct(0L as n, -{WINDOW} as last),
      (s, i) -> struct(s.n + least({WINDOW}, i - s.last) as n, i as last), s -> s.n), 0L)"""
    for name, rule in (("_hashes", hashes), ("_pairs", F.expr(pairs)), ("_starts", F.expr(again)),
                       ("n_repeat_words", F.expr(covered))):
        docs = docs.withColumn(name, rule)
    return docs.drop("_hashes", "_pairs", "_starts")


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with measurements and `failures`, the bits of the rules each text fails.

    Null and empty texts have no words and fail `too_few_words`.  Input columns
    stay, except that a column with the name of a measurement is replaced.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(raw, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        _with_repeat_words(docs.withColumns({"_words": split_words(raw, BLANKS), "_lines": lines}))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.char_length(F.regexp_replace(raw, r"[^#*$%&|<>]+", "")).cast("long"),
            "n_capitals": F.char_length(F.regexp_replace(raw, r"[^A-Z]+", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        })
        .drop("_words", "_lines"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy rejects in all, and what only it rejects."""
    active = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counted = ledger.groupBy(active.alias("active")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit"))
                                for rule in POLICIES[policy]])).alias("r")
    return (counted.select("active", "count", rules)
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("active").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("active") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_only_by")))
