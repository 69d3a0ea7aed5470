"""Find businesses listed under more than one id, which deduplication by id cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    nullif,
    regexp_replace,
    substring,
    when,
)

from malthouse.functions.text import clean
from malthouse.layers.silver import clean_records
from malthouse.operators.components import connected_components
from malthouse.operators.frames import first_per_key
from malthouse.operators.joins import lookup_join
from malthouse.operators.near_texts import find_fuzzy_pairs
from malthouse.operators.twins import get_lowest_two_ids, with_duplicate_id
from malthouse.schema import GOLD_GROUP_COLUMNS, LOCATION_COLUMNS
from malthouse.storage.scratch import checkpoint

MIN_PHONE_DIGITS = 7


def find_closest_names(places_df: DataFrame) -> DataFrame:
    """Find each place's closest name match in its city, up to an edit distance of 2, breaking ties by lowest id."""
    keys = [*LOCATION_COLUMNS, "name"]
    cleaned_df = (
        clean_records(places_df)
        .withColumn("name", clean("name"))
        .filter((col("name") != "") & (col("city") != ""))
    )
    cleaned_df = checkpoint(cleaned_df.select("id", *keys))

    # Identical names are matched exactly, so the fuzzy search needs each name only once, under its lowest id.
    names_df = checkpoint(get_lowest_two_ids(cleaned_df, keys))
    exact_matches_df = with_duplicate_id(cleaned_df, names_df, keys).select(
        "id", col("twin_id").alias("match_id"), lit(0).alias("edits")
    )

    fuzzy_pairs_df = find_fuzzy_pairs(
        names_df, LOCATION_COLUMNS, "name", prefer=["id"]
    ).filter(col("one.second_id").isNull())
    candidates_df = fuzzy_pairs_df.select(
        "one.id", col("other.id").alias("match_id"), "edits"
    )
    return exact_matches_df.unionByName(
        first_per_key(candidates_df, ["id"], ["edits", "match_id"])
    )


def normalize_phone(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null if there are too few or all are the same, as in placeholders."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(
        (length(digits) >= MIN_PHONE_DIGITS)
        & (btrim(digits, substring(digits, 1, 1)) != ""),
        digits,
    )


def normalize_url(url: Column | str) -> Column:
    """Trim and lowercase a URL, returning null if the result is empty."""
    return nullif(clean(url), lit(""))


def cluster_by_contact(places_df: DataFrame) -> DataFrame:
    """Cluster places that are transitively connected by shared phone numbers or URLs."""
    contacts_df = checkpoint(
        places_df.select(
            "id",
            normalize_phone("phone").alias("phone"),
            normalize_url("website_url").alias("web"),
        )
    )

    # Link each place to the lowest id that shares its contact, to avoid generating all pairs.
    unpivoted_df = contacts_df.unpivot(
        "id", ["phone", "web"], "kind", "contact"
    ).filter(col("contact").isNotNull())
    hubs_df = unpivoted_df.groupBy("kind", "contact").agg(
        F.min("id").alias("hub"), count("*").alias("holders")
    )
    edges_df = lookup_join(
        unpivoted_df,
        hubs_df.filter(col("holders") > 1),
        ["kind", "contact"],
        "inner",
        spread="id",
    )
    components_df = connected_components(edges_df, "id", "hub").toDF("id", "cluster_id")

    cluster_sizes_df = components_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_df = contacts_df.join(components_df, "id", "left").select(
        "id", coalesce("cluster_id", "id").alias("cluster_id")
    )
    return lookup_join(
        clustered_df, cluster_sizes_df, ["cluster_id"], spread="id"
    ).fillna(1, "cluster_size")


def count_businesses(places_df: DataFrame) -> DataFrame:
    """Count ``listings`` and distinct ``businesses`` per location and brewery type.

    A business can appear in several groups. ``based_here`` counts it only in the group of its lowest id,
    so that measure is additive across groups.
    """
    listings_df = checkpoint(
        clean_records(places_df).select(
            "id", "phone", "website_url", *GOLD_GROUP_COLUMNS
        )
    )
    return (
        listings_df.join(cluster_by_contact(listings_df), "id")
        .groupBy(*GOLD_GROUP_COLUMNS)
        .agg(
            count("*").alias("listings"),
            count_distinct("cluster_id").alias("businesses"),
            count_if(col("id") == col("cluster_id")).alias("based_here"),
        )
    )
