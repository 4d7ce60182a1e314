"""Extract topics from free-text void and decline reasons.

People reuse stock phrases and add their own words, so topics are phrases mined from the data.
This needs no predefined vocabulary and works in any language:

1. A token set that often forms a whole reason becomes a topic, unless it is a superset of a
   more frequent one.
2. Each reason is assigned to the topic with the highest token coverage.
3. Unmatched reasons are grouped by their frequent bigrams. A bigram is down-weighted when its
   tokens often occur separately, as stop words do.

Case, accents and punctuation are ignored, and reasons are never truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.text import UNSPACED_SCRIPTS, WORD_PATTERN
from inktrail.session import materialize

NO_REASON = "(no reason given)"
OTHER_TOPIC = "(other)"

# Minimum fraction of a topic's tokens that a reason must contain to match it.
MIN_COVERAGE = 0.75

# Accent folding: accented Latin letters and their unaccented equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def _words(text: Column) -> Column:
    folded = F.regexp_replace(
        F.translate(text, _ACCENTED_CHARS, _UNACCENTED_CHARS), r"[\x{300}-\x{36f}]", ""
    )
    return F.coalesce(F.regexp_extract_all(folded, F.lit(WORD_PATTERN), 0), F.array())


def _with_phrase_topic(reasons: DataFrame, min_support: Column) -> DataFrame:
    """Set each reason's `topic` to the frequent phrase with the highest coverage, or null.

    Each phrase needs `min_support` cases, a fixed share of the total. This bounds the number of
    phrases, so they can be collected into a single array.
    """
    phrases = (
        reasons.where(F.size("vocabulary") > 0)
        .groupBy("vocabulary")
        .agg(
            F.sum("cases").alias("support"),
            F.max(F.struct("cases", "reason"))["reason"].alias("label"),
        )
        .where(F.col("support") >= min_support)
        .agg(
            F.collect_list(F.struct("vocabulary", "support", "label")).alias("phrases")
        )
    )

    def extends(phrase: Column, other: Column) -> Column:
        is_superset = (
            F.size(F.array_except(other["vocabulary"], phrase["vocabulary"])) == 0
        )
        return is_superset & (other["support"] >= phrase["support"]) & (other != phrase)

    def score_topic(candidate: Column) -> Column:
        overlap = F.size(F.array_intersect(candidate["vocabulary"], "vocabulary"))
        coverage = (overlap / F.size(candidate["vocabulary"])).alias("coverage")
        return F.struct(
            coverage, overlap, candidate["support"], candidate["label"].alias("label")
        )

    topics = phrases.select(
        F.filter(
            "phrases", lambda x: ~F.exists("phrases", lambda other: extends(x, other))
        )
    )
    matches = F.filter(
        F.transform("themes", score_topic), lambda x: x["coverage"] >= MIN_COVERAGE
    )
    topic = F.when(F.size("vocabulary") == 0, NO_REASON).otherwise(
        F.array_max(matches)["label"]
    )
    with_topics = reasons.withColumn("themes", topics.scalar())
    return with_topics.withColumn("topic", topic).drop("themes", "vocabulary")


def _extract_bigrams(reasons: DataFrame) -> DataFrame:
    """Explode each `wording` into its distinct bigrams (`pair`) and their positions (`place`)."""
    normalized = F.array_join(_words(F.col("reason")), " ")
    bigrams = F.regexp_extract_all(normalized, F.lit(r"(?<!\S)(?=(\S+ \S+))"), 1)
    exploded = F.posexplode(F.array_distinct(bigrams)).alias("place", "pair")
    return reasons.select("wording", "cases", exploded)


def _with_bigram_topic(
    unmatched: DataFrame, all_reasons: DataFrame, min_support: Column
) -> DataFrame:
    """Set each unmatched reason's `topic` to its top-weighted frequent bigram, or `OTHER_TOPIC`."""
    unmatched = unmatched.drop("topic").withColumn("wording", F.sha2("reason", 256))
    bigrams = _extract_bigrams(unmatched)
    support = F.col("support")
    by_word = all_reasons.select(
        "cases", F.explode("vocabulary").alias("word")
    ).groupBy("word")
    topics = materialize(
        bigrams.groupBy("pair")
        .agg(F.sum("cases").alias("support"), F.min("place").alias("place"))
        .where(support >= min_support)
        .withColumn("word", F.explode(F.split("pair", " ")))
        .join(by_word.agg(F.sum("cases").alias("frequency")), "word")
        .groupBy("pair", "support", "place")
        .agg((support * (support / F.max("frequency"))).alias("weight"))
        .select("pair", F.struct("weight", -F.col("place"), "pair").alias("merit"))
    )
    best = (
        bigrams.join(topics, "pair")
        .groupBy("wording")
        .agg(F.max("merit")["pair"].alias("topic"))
    )
    label = F.regexp_replace(
        "topic", f"(?<=[{UNSPACED_SCRIPTS}]) (?=[{UNSPACED_SCRIPTS}])", ""
    )
    labelled = unmatched.join(best, "wording", "left").drop("wording")
    return labelled.withColumn("topic", F.coalesce(label, F.lit(OTHER_TOPIC)))


def assign_topics(reasons: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return one row per distinct reason from `count_reasons`, with its counts and `topic`.

    A topic needs at least two cases and `min_share` of all cases; rarer reasons are assigned
    to `OTHER_TOPIC`.
    """
    cases = F.col("cases")
    reason_counts = materialize(
        reasons.groupBy("reason")
        .agg(
            F.sum(cases).alias("cases"),
            F.sum(F.when(F.col("kind") == "void", cases).otherwise(0)).alias("voids"),
        )
        .withColumn(
            "vocabulary", F.sort_array(F.array_distinct(_words(F.col("reason"))))
        )
    )
    min_support = F.lit(
        max(2, min_share * (reason_counts.agg(F.sum(cases)).first()[0] or 0))
    )
    by_phrase = materialize(_with_phrase_topic(reason_counts, min_support))
    by_bigram = _with_bigram_topic(
        by_phrase.where(F.isnull("topic")), reason_counts, min_support
    )
    return by_phrase.where(F.isnotnull("topic")).unionByName(by_bigram)


def summarize_topics(assignments: DataFrame) -> DataFrame:
    """Aggregate `assign_topics` output per topic: cases by kind, share and most common reason."""
    cases = F.sum("cases")
    return (
        assignments.groupBy("topic")
        .agg(
            cases.alias("cases"),
            F.sum("voids").alias("voids"),
            (cases - F.sum("voids")).alias("declines"),
            F.count("reason").alias("wordings"),
            F.max(F.struct("cases", "reason"))["reason"].alias("example"),
        )
        .withColumn("share_pct", 100 * F.col("cases") / assignments.agg(cases).scalar())
        .orderBy(F.desc("cases"), "topic")
    )
