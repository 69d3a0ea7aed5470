"""Impute missing place attributes in the listing.

Both models hold out places whose id ends in 0, 1 or 2 from training and include them in the predictions, so
that results can be evaluated against known labels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    right,
    substring_index,
)

from malthouse.functions.expressions import most_frequent
from malthouse.functions.text import clean
from malthouse.operators.frames import first_per_key
from malthouse.operators.joins import lookup_join
from malthouse.storage.scratch import checkpoint

HOLDOUT_SUFFIXES = ("0", "1", "2")
# Minimum number of training places per rule for each name feature type, ordered from most to least predictive.
MIN_FEATURE_SUPPORT = {
    "last_two_words": 50,
    "last_word": 2,
    "ending": 10,
    "word": 10,
    "none": 1,
}
# Length of the name suffix feature, which is robust to typos earlier in the last word.
NAME_SUFFIX_LENGTH = 4
# Prior weight, in places, used to smooth a small group's closure rate toward that of its parent group.
CLOSED_PRIOR_PLACES = 4


def is_held_out() -> Column:
    """Return whether a place belongs to the holdout set."""
    return right("id", lit(1)).isin(*HOLDOUT_SUFFIXES)


def _extract_name_features(names: DataFrame) -> DataFrame:
    """Explode each name into one row per feature (``clue``); ``kind`` is its type's index in ``MIN_FEATURE_SUPPORT``."""
    features = {
        "last_two_words": array(substring_index("name", " ", -2)),
        "last_word": array(substring_index("name", " ", -1)),
        "ending": array(right("name", lit(NAME_SUFFIX_LENGTH))),
        "word": array_distinct(
            regexp_extract_all("name", lit(r"\P{IsWhite_Space}+"), 0)
        ),
        "none": array(lit("")),
    }
    features_by_kind = posexplode(
        array(*(features[kind] for kind in MIN_FEATURE_SUPPORT))
    ).alias("kind", "clue")
    return names.select("*", features_by_kind).withColumn("clue", explode("clue"))


def impute_types(places: DataFrame) -> DataFrame:
    """Predict the type of held-out and unlabelled places from their names, using a decision list.

    Each feature with enough training support yields a rule that predicts its most frequent type. A name uses
    the matching rule with the highest-priority feature type; ties between word rules are broken by confidence.
    """
    known_type = nullif(clean("brewery_type"), lit(""))
    names = places.select(
        "id",
        coalesce(clean("name"), lit("")).alias("name"),
        known_type.alias("known_type"),
    )
    features = _extract_name_features(checkpoint(names))
    is_training = col("known_type").isNotNull() & ~is_held_out()

    counts = features.filter(is_training).groupBy("kind", "clue", "known_type").count()
    rules = counts.groupBy("kind", "clue").agg(
        most_frequent("known_type", "count").alias("predicted_type"),
        (F.max("count") / F.sum("count")).alias("reliability"),
        F.sum("count").alias("support"),
    )
    supported_rules = rules.filter(
        col("support") >= lit(list(MIN_FEATURE_SUPPORT.values()))[col("kind")]
    )

    candidates = lookup_join(
        features.filter(~is_training), supported_rules, ["kind", "clue"], spread="id"
    )
    rule_order = [
        isnull("predicted_type"),
        "kind",
        desc("reliability"),
        "predicted_type",
    ]
    return first_per_key(candidates, ["id"], rule_order).select(
        "id", "known_type", "predicted_type"
    )


def estimate_closure_probabilities(places: DataFrame) -> DataFrame:
    """Estimate ``p_closed`` for held-out places and those with a null ``is_closed``.

    The estimate is the closure rate among places with the same type, ``has_website`` and ``has_phone``.
    Each level of that hierarchy is smoothed toward the estimate for its parent group.
    """
    features = {
        "kind": clean("brewery_type"),
        "has_website": col("website_url").isNotNull(),
        "has_phone": col("phone").isNotNull(),
    }
    with_features = checkpoint(
        places.withColumns(features).select("id", "is_closed", *features)
    )
    is_training = col("is_closed").isNotNull() & ~is_held_out()

    groups = with_features.groupBy(*features).agg(
        count_if(is_training).alias("flagged"),
        count_if(is_training & col("is_closed")).alias("closed"),
    )
    global_rate = (
        with_features.filter(is_training)
        .agg(avg(col("is_closed").cast("int")))
        .scalar()
    )
    groups = groups.withColumn("p_closed", global_rate)
    for depth in range(1, len(features) + 1):
        # Each window partition covers a single type, so it has at most four rows.
        window = Window.partitionBy(*list(features)[:depth])
        smoothed_closed = F.sum("closed").over(window) + CLOSED_PRIOR_PLACES * col(
            "p_closed"
        )
        groups = groups.withColumn(
            "p_closed",
            smoothed_closed / (F.sum("flagged").over(window) + CLOSED_PRIOR_PLACES),
        )

    return lookup_join(
        with_features.filter(~is_training), groups, list(features), spread="id"
    ).select("id", "is_closed", "p_closed")
