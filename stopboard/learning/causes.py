"""Extract disruption causes from notices and aggregate delays by cause.

Causes are learned from the notices:

1. Each message is reduced to a *phrase*: the *stated* cause following "because of", "på grund av" or similar,
   or otherwise the full message with locations and numbers removed.
2. Two phrases share an edge if their character trigrams are similar, or if they usually co-occur on the same line or
   site. Co-occurrence is what links phrases across languages. Each connected component is a cause, named after its
   most frequent stated phrase.
3. A line-level notice whose component has no stated cause only reports a disruption. Its cause is inferred as the one
   most often stated by other notices on that line in the same or an adjacent hour.

An optional keyword mapping, such as `KEYWORDS`, can seed the components with known causes.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopboard.functions.times import HOUR, period_index
from stopboard.marts.information import aggregate_outcomes
from stopboard.operators.components import assign_components
from stopboard.operators.execution import (
    evaluate_once,
    skew_safe_join,
    ensure_parallelism,
)
from stopboard.storage.scratch import materialize
from stopboard.warehouse.departures import KEY, get_latest_sightings, get_sightings
from stopboard.warehouse.notices import LINE_LEVEL, normalize_message

# Keyword regex for each known cause, matched against lowercase text at the start of a word.
KEYWORDS = {
    "signal fault": r"signal(?:ling)? (?:fault|failure|problem)|signalfel",
    "power cut": r"power (?:cut|failure|outage)|strömavbrott|elfel",
    "vehicle fault": r"broken[- ]down|breakdown|vehicle fault|fordonsfel|vagnfel",
    "staff shortage": r"staff shortage|shortage of staff|lack of staff|personalbrist",
    "road works": r"road ?works?\b|track ?works?\b|vägarbete|banarbete",
    "open bridge": r"open bridge|bridge opening|broöppning",
    "heavy traffic": r"heavy traffic|congestion|traffic jam|köbildning|köer\b|tät trafik",
    "accident": r"accident|collision|olycka|trafikolycka",
    "slippery platform": r"slippery|halkrisk",
    "weather": r"ice\b|icy\b|snow|storms?\b|flood|halka\b|snöfall|snö\b|oväder",
    "lift or escalator": r"lifts?\b|elevator|escalator|hiss(?:en|ar|arna)?\b|rulltrapp",
    "ticket machine": r"ticket (?:machine|office)|biljettautomat",
    "rebuilding": r"rebuilding|renovation|ombyggnad",
    "entrance closed": r"entrance|entré|ingång",
    "stop moved": r"has moved|temporary stop|flyttad|tillfällig hållplats",
}
UNEXPLAINED = "unexplained"

# Minimum Jaccard similarity to link two phrases by character trigrams and by occurrences, respectively.
MIN_SIMILARITY = 0.5
MIN_OVERLAP = 0.6

_STATED_CAUSE_PATTERN = (
    r"(?U)\b(?:because of|caused by|due to|owing to|after|på grund av|pga|efter) (?:(?:an?|the|en|ett) )?"
    r"(.+?)(?: (?:at|near|vid) |[.,;:!]|$)"
)
_LOCATION_OR_NUMBER_PATTERN = r"(?U)\b(?:at|near|from|vid|från) \S+|\(.*?\)|\w*\d\w*"
_MULTIPLE_DAYS_OR_LOCATIONS = "min((place, hour DIV 24)) < max((place, hour DIV 24))"
_TIERS_PER_FREQUENCY = 64


def extract_stated_cause(message: Column, keywords: Mapping[str, str]) -> Column:
    """Return the cause stated in a normalized message, or null if there is none."""
    keyword_matches = (
        F.when(message.rlike(rf"(?U)\b(?:{pattern})"), cause)
        for cause, pattern in keywords.items()
    )
    return F.coalesce(
        *keyword_matches,
        F.nullif(F.regexp_extract(message, _STATED_CAUSE_PATTERN, 1), F.lit("")),
    )


def _extract_message_terms(message: Column) -> Column:
    """Return the distinct words of a normalized message as one string, excluding locations and numbers."""
    words = F.regexp_extract_all(
        F.regexp_replace(message, _LOCATION_OR_NUMBER_PATTERN, " "), F.lit(r"(\p{L}+)")
    )
    return F.array_join(F.array_distinct(words), " ")


def _meets_jaccard_threshold(intersection_size: str, threshold: float) -> str:
    """Build a SQL predicate for Jaccard similarity >= `threshold` between sets of sizes `src_n` and `dst_n`."""
    return f"{intersection_size} >= {threshold} * (src_n + dst_n - {intersection_size})"


def _find_candidate_pairs(phrase_items: DataFrame, threshold: float) -> DataFrame:
    """Return all phrase pairs (`src`, `dst`, with sizes `src_n` <= `dst_n`) that could meet the Jaccard `threshold`.

    `phrase_items` has one row per `item` of a `phrase` with `n` items. Uses prefix filtering: with items sorted rarest
    first, a pair's overlap is bounded by the items remaining in either set from their first shared item onwards. The
    frequent items at the end of each set can therefore be excluded from the join without losing any pairs.
    """
    # Order by frequency tier instead of by item to keep the window partition small for very frequent phrases.
    tier_expr = f"count * {_TIERS_PER_FREQUENCY} + pmod(xxhash64(item), {_TIERS_PER_FREQUENCY}) AS tier"
    tiered_items = skew_safe_join(
        phrase_items,
        phrase_items.groupBy("item")
        .count()
        .where("count > 1")
        .selectExpr("item", tier_expr),
        ["item"],
    )
    n_remaining = F.sum("count").over(
        Window.partitionBy("phrase").orderBy(F.desc("tier"))
    )
    tiers = (
        tiered_items.groupBy("phrase", "tier")
        .count()
        .select("phrase", "tier", n_remaining.alias("n_left"))
    )
    prefix_items = materialize(
        skew_safe_join(tiered_items, tiers, ["phrase", "tier"]).where(
            f"n_left >= {threshold} * n"
        )
    )
    src, dst = (
        prefix_items.selectExpr(
            "item", f"phrase AS {side}", f"n AS {side}_n", f"n_left AS {side}_left"
        )
        for side in ("src", "dst")
    )
    return (
        skew_safe_join(ensure_parallelism(src), dst, ["item"])
        .where("src_n < dst_n OR (src_n = dst_n AND src < dst)")
        .where(_meets_jaccard_threshold("least(src_left, dst_left)", threshold))
        .select("src", "dst", "src_n", "dst_n")
        .distinct()
    )


def _build_trigram_edges(phrases: DataFrame) -> DataFrame:
    """Build edges between phrases whose character trigram similarity is at least `MIN_SIMILARITY`."""
    trigrams = phrases.selectExpr(
        "phrase", "concat('^', replace(text, ' ')) AS letters"
    ).selectExpr(
        "phrase", "array_distinct(regexp_extract_all(letters, '(?=(...))')) AS triples"
    )
    trigrams_with_size = trigrams.withColumn("n", F.size("triples"))
    pairs = _find_candidate_pairs(
        trigrams_with_size.selectExpr("phrase", "n", "explode(triples) AS item"),
        MIN_SIMILARITY,
    )
    for side in ("src", "dst"):
        pairs = skew_safe_join(pairs, trigrams.toDF(side, f"{side}_triples"), [side])
    pair_overlaps = evaluate_once(
        pairs, shared="size(array_intersect(src_triples, dst_triples))"
    )
    return pair_overlaps.where(
        _meets_jaccard_threshold("shared", MIN_SIMILARITY)
    ).select("src", "dst")


def _build_cooccurrence_edges(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Build edges between phrases whose co-occurrence meets `MIN_OVERLAP` and spans multiple days or locations."""
    recurring_occurrences = skew_safe_join(
        occurrences, phrases.where("repeats").select("phrase", "n"), ["phrase"]
    )
    pairs = _find_candidate_pairs(
        recurring_occurrences.selectExpr("phrase", "n", "(place, hour) AS item"),
        MIN_OVERLAP,
    )
    src, dst = (
        occurrences.selectExpr(f"phrase AS {side}", "place", "hour")
        for side in ("src", "dst")
    )
    return (
        skew_safe_join(src, pairs, ["src"])
        .join(dst, ["dst", "place", "hour"])
        .groupBy(*pairs.columns)
        .agg(
            F.count("*").alias("together"),
            F.expr(f"{_MULTIPLE_DAYS_OR_LOCATIONS} AS repeats"),
        )
        .where(f"repeats AND {_meets_jaccard_threshold('together', MIN_OVERLAP)}")
        .select("src", "dst")
    )


def _learn_causes(
    mentions: DataFrame, phrase_texts: DataFrame, seeds: Collection[str]
) -> DataFrame:
    """Label each `phrase` with its cluster's `name` and whether the cluster `states` a cause and `recurs` elsewhere.

    `phrase` is the hash of an arbitrarily long `text`, which is stored once in the `phrase_texts` lookup table.
    """
    location_expr = "IF(on_line IS FALSE, (false AS is_line, site_id AS id), (true AS is_line, line_id AS id)) AS place"
    valid_mentions = mentions.where("phrase IS NOT NULL")
    occurrences = materialize(
        valid_mentions.groupBy("phrase", F.expr(location_expr), "hour").agg(
            F.max("states").alias("states")
        )
    )
    phrase_stats = occurrences.groupBy("phrase").agg(
        F.count("*").alias("n"),
        F.expr(f"{_MULTIPLE_DAYS_OR_LOCATIONS} AS repeats"),
        *map(
            F.expr, ("max(states) AS states", "min(place) AS low", "max(place) AS high")
        ),
    )
    phrases = materialize(phrase_stats.join(phrase_texts, "phrase"))
    edges = _build_trigram_edges(phrases).union(
        _build_cooccurrence_edges(occurrences.where("place.id IS NOT NULL"), phrases)
    )
    seed_hashes = [F.xxhash64(F.lit(seed)) for seed in seeds]
    connects_two_seeds = F.col("src").isin(*seed_hashes) & F.col("dst").isin(
        *seed_hashes
    )
    clustered_phrases = assign_components(
        phrases.withColumn("node", F.col("phrase")), edges.where(~connects_two_seeds)
    )
    clusters = clustered_phrases.groupBy("component").agg(
        F.max(F.struct(F.col("text").isin(*seeds), "states", "n", "text")).alias(
            "best"
        ),
        F.expr("min(low) < max(high) AS recurs"),
    )
    return skew_safe_join(clustered_phrases, clusters, ["component"]).selectExpr(
        "phrase", "best.text AS name", "best.states", "recurs"
    )


def label_notices(
    notices: DataFrame, raw: DataFrame, keywords: Mapping[str, str] | None = None
) -> DataFrame:
    """Label notices per departure and hour with a message hash (`wording`), a `cause` and an `inferred` flag."""
    hashed_notices = notices.where("trim(message) <> ''").withColumn(
        "digest", F.sha2("message", 256)
    )
    # Normalize and match each distinct message once. Downstream rows carry only the message and phrase hashes.
    messages = materialize(
        hashed_notices.select("digest", "message")
        .distinct()
        .withColumn("message", normalize_message())
        .withColumn("stated", extract_stated_cause(F.col("message"), keywords or {}))
        .withColumn(
            "text", F.coalesce("stated", _extract_message_terms(F.col("message")))
        )
        .select(
            "digest",
            F.xxhash64("message").alias("wording"),
            "text",
            F.expr("IF(text <> '', xxhash64(text), NULL) AS phrase"),
            F.col("stated").isNotNull().alias("states"),
        )
    )
    phrase_mentions = materialize(
        hashed_notices.join(
            get_sightings(raw, "line_id"), F.col("_parent_id") == F.col("row_id")
        )
        .select(
            *KEY,
            "line_id",
            period_index("seen_at", HOUR).alias("hour"),
            "digest",
            (F.col("level") >= LINE_LEVEL).alias("on_line"),
        )
        .distinct()
        .join(messages.drop("text"), "digest")
        .drop("digest")
    )
    phrase_causes = materialize(
        _learn_causes(
            phrase_mentions,
            messages.select("phrase", "text").distinct(),
            keywords or (),
        )
    )
    # A notice about site facilities counts as its own cause once it has been seen at more than one site.
    mentions = skew_safe_join(
        phrase_mentions.drop("states"), phrase_causes, ["phrase"], "left"
    )
    mentions = mentions.withColumn(
        "stated", F.expr("IF(states OR (on_line IS FALSE AND recurs), name, NULL)")
    )
    likely_causes = (
        mentions.where("on_line AND stated IS NOT NULL AND line_id IS NOT NULL")
        .selectExpr(
            "line_id", "stated", "explode(array(hour - 1, hour, hour + 1)) AS hour"
        )
        .groupBy("line_id", "hour", "stated")
        .agg(F.count("*").alias("n"))
        .groupBy("line_id", "hour")
        .agg(F.expr("min(struct(-n, stated)).stated AS likely"))
    )
    inferred_cause = "IF(stated IS NULL AND on_line IS NOT FALSE, likely, NULL)"
    return skew_safe_join(
        mentions, likely_causes, ["line_id", "hour"], "left"
    ).selectExpr(
        *KEY,
        "wording",
        f"coalesce(stated, {inferred_cause}, '{UNEXPLAINED}') AS cause",
        f"{inferred_cause} IS NOT NULL AS inferred",
    )


def delays_by_cause(
    notices: DataFrame, raw: DataFrame, keywords: Mapping[str, str] | None = None
) -> DataFrame:
    """Count distinct messages and aggregate the outcomes of affected departures for each cause."""
    labelled_notices = label_notices(notices, raw, keywords)
    message_counts = labelled_notices.groupBy("cause").agg(
        F.count_distinct("wording").alias("n_messages")
    )
    affected_departures = (
        labelled_notices.select("cause", *KEY)
        .distinct()
        .join(get_latest_sightings(raw, "scheduled", "expected", "state"), KEY)
    )
    return message_counts.join(
        aggregate_outcomes(affected_departures, "cause"), "cause"
    )
