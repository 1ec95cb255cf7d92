"""Fuzzy name matching and supplier entity resolution across all sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.cleaning import datasets
from tenderlens.cleaning.layout import Dataset
from tenderlens.functions.identifiers import NOT_AWARDED, NOT_DEFINED, base_tax_id
from tenderlens.functions.text import (
    empty_as_null,
    folded_name,
    normalize_name,
    trim_to_null,
)
from tenderlens.indicators import watchlists
from tenderlens.operators.combine import lookup, union_all
from tenderlens.operators.dedupe import keep_first
from tenderlens.operators.similarity import join_within_one_edit
from tenderlens.sources.scratch import materialize

# Below this length, a one-character difference is more likely a different name than a typo.
MIN_NORMALIZED_LENGTH = 8

MENTION_KEYS = ("source", "source_id", "source_name")
# Columns that identify a supplier in each dataset: (candidate tax id columns, name column).
MENTION_COLUMNS_BY_DATASET = {
    datasets.PROCESSES: (("id_nit_proveedor",), "nombre_proveedor"),
    datasets.OFFERS: (("id_nit_proveedor",), "nombre_proveedor"),
    datasets.REGISTRY: (watchlists.REGISTRY_IDS, "nombre_razon_social"),
    datasets.CANCELLED_CONTRACTS: (("id_proveedor",), "nombre_proveedor"),
    datasets.SANCTIONS: ((), "nombre_contratista_sancionado"),
    datasets.UNFINISHED_WORKS: (("id_rol",), "nombre_rol_1"),
    datasets.FISCAL_LIABILITIES: (
        ("id_responsable_fiscal",),
        "nombre_responsable_fiscal",
    ),
}


def find_near_name_matches(inputs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Find winner names differing from a watchlist name only by accents, punctuation or one edit."""
    winners = inputs[datasets.PROCESSES].select(
        F.col("nombre_proveedor").alias("supplier_name")
    )
    listed = watchlists.union_watchlists(inputs, watchlists.NAME_LISTS).select(
        "list_name", F.col("match_value").alias("listed_name")
    )
    winners = winners.distinct().withColumn(
        "supplier_key", folded_name("supplier_name")
    )
    listed = listed.withColumn("listed_key", folded_name("listed_name"))
    pairs = _fuzzy_join(
        materialize(winners, "names"),
        materialize(listed, "names"),
        "supplier_key",
        "listed_key",
    )
    return pairs.filter(F.col("supplier_name") != F.col("listed_name")).select(
        "list_name", "supplier_name", "listed_name", "distance"
    )


def resolve_identities(inputs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Resolve each distinct supplier mention to a canonical ``supplier_key``.

    Return one row per ``source``, ``source_id`` and ``source_name``, with its ``source_rows``, the
    key, the supplier's most frequent name and the match type in ``matched_by``:

    * ``tax_id``: matched on the id without check digit or formatting. A personal id is replaced
      by its tax id from the registry. Different tax ids are never merged by name.
    * ``name`` and ``near_name``: there is no valid id, but exactly one tax id has this name,
      or failing that a name within one edit.
    * ``ambiguous_name``: multiple tax ids match, so the name remains a separate entity.
    * ``name_only``: no tax id matches; misspellings map to the most frequent spelling.

    Rows that contain only placeholders identify no supplier and are dropped.
    """
    mentions = materialize(_extract_mentions(inputs), "mentions")
    has_id = F.col("tax_id").isNotNull()
    by_id = mentions.filter(has_id).withColumns(
        {
            "supplier_key": F.concat(F.lit("id:"), "tax_id"),
            "matched_by": F.lit("tax_id"),
        }
    )
    without_id = mentions.filter(~has_id)
    by_name = lookup(without_id, _resolve_keys_by_name(without_id, by_id), "name_key")
    resolved = by_id.unionByName(materialize(by_name, "identities"))

    name_counts = (
        resolved.filter(F.col("name_key").isNotNull())
        .groupBy("supplier_key", F.col("source_name").alias("supplier_name"))
        .agg(F.sum("source_rows").alias("uses"))
    )
    canonical = keep_first(
        name_counts, ["supplier_key"], [F.desc("uses"), F.asc("supplier_name")]
    )
    return lookup(resolved, canonical, "supplier_key").select(
        *MENTION_KEYS, "source_rows", "supplier_key", "supplier_name", "matched_by"
    )


def _fuzzy_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    return join_within_one_edit(
        left.filter(F.length(left_key) >= MIN_NORMALIZED_LENGTH),
        right.filter(F.length(right_key) >= MIN_NORMALIZED_LENGTH),
        left_key,
        right_key,
    )


def _extract_mentions(inputs: Mapping[Dataset, DataFrame]) -> DataFrame:
    def select_mentions(dataset: Dataset) -> DataFrame:
        id_columns, name_column = MENTION_COLUMNS_BY_DATASET[dataset]
        ids = [trim_to_null(column) for column in id_columns]
        valid_ids = [
            F.when(base_tax_id(value).isNotNull(), value) for value in ids[:-1]
        ]
        return inputs[dataset].select(
            F.lit(dataset.name).alias("source"),
            F.coalesce(*valid_ids, *ids[-1:], F.lit(None).cast("string")).alias(
                "source_id"
            ),
            normalize_name(name_column).alias("source_name"),
        )

    is_valid_name = ~F.col("source_name").isin(NOT_DEFINED.upper(), NOT_AWARDED.upper())
    mentions = (
        union_all(map(select_mentions, MENTION_COLUMNS_BY_DATASET))
        .groupBy(*MENTION_KEYS)
        .agg(F.count("*").alias("source_rows"))
        .withColumn("tax_id", base_tax_id("source_id"))
        .withColumn(
            "name_key", F.when(is_valid_name, empty_as_null(folded_name("source_name")))
        )
    )
    return (
        lookup(mentions, _build_tax_id_lookup(inputs[datasets.REGISTRY]), "tax_id")
        .withColumn("tax_id", F.coalesce("registered_as", "tax_id"))
        .drop("registered_as")
        .dropna(how="all", subset=["tax_id", "name_key"])
    )


def _build_tax_id_lookup(registry: DataFrame) -> DataFrame:
    """Map each personal id to its tax id when the registry links it to exactly one."""
    id_pairs = registry.select(
        base_tax_id("id_empresa").alias("tax_id"),
        base_tax_id("id_nit_empresa").alias("nit"),
    )
    nit_ranges = id_pairs.groupBy("tax_id").agg(
        F.min("nit").alias("least"), F.max("nit").alias("greatest")
    )
    return nit_ranges.filter("least = greatest AND least != tax_id").select(
        "tax_id", F.col("least").alias("registered_as")
    )


def _resolve_keys_by_name(without_id: DataFrame, by_id: DataFrame) -> DataFrame:
    """Return the ``supplier_key`` and ``matched_by`` for each name that appears without an id."""
    name_counts = without_id.groupBy("name_key").agg(F.sum("source_rows").alias("uses"))
    known_names = by_id.groupBy(F.col("name_key").alias("known_key")).agg(
        F.min("supplier_key").alias("least"), F.max("supplier_key").alias("greatest")
    )
    exact_matches = name_counts.join(
        known_names, F.col("name_key") == F.col("known_key"), "left"
    )
    unmatched = exact_matches.filter(F.isnull("least")).select("name_key")
    fuzzy_matches = (
        _fuzzy_join(unmatched, known_names, "name_key", "known_key")
        .groupBy("name_key")
        .agg(
            F.min("least").alias("near_least"), F.max("greatest").alias("near_greatest")
        )
    )
    candidate = F.coalesce("least", "near_least")
    is_unique = candidate == F.coalesce("greatest", "near_greatest")
    matched_by = (
        F.when(candidate.isNull(), "name_only")
        .when(~is_unique, "ambiguous_name")
        .when(F.isnull("least"), "near_name")
        .otherwise("name")
    )
    matched = exact_matches.join(fuzzy_matches, "name_key", "left").select(
        "name_key",
        "uses",
        F.when(is_unique, candidate).alias("owner"),
        matched_by.alias("matched_by"),
    )
    matched = materialize(matched, "names")
    name_only = matched.filter(F.col("matched_by") == "name_only").select(
        "name_key", "uses"
    )
    fallback_key = F.concat(F.lit("name:"), F.coalesce("usual_key", "name_key"))
    return matched.join(
        _find_canonical_spellings(name_only), "name_key", "left"
    ).select(
        "name_key",
        F.coalesce("owner", fallback_key).alias("supplier_key"),
        "matched_by",
    )


def _find_canonical_spellings(names: DataFrame) -> DataFrame:
    """Map each name to its most frequent fuzzy match, provided that match maps to itself.

    Matching is not transitive, so a chain of similar names cannot merge into one supplier.
    """
    pairs = _fuzzy_join(
        names, names.toDF("usual_key", "usual_uses"), "name_key", "usual_key"
    )
    best_matches = keep_first(
        pairs, ["name_key"], [F.desc("usual_uses"), F.asc("usual_key")]
    )
    best_matches = materialize(
        best_matches.select("name_key", "usual_key"), "spellings"
    )
    canonical_keys = best_matches.filter(
        F.col("name_key") == F.col("usual_key")
    ).select("usual_key")
    return best_matches.join(canonical_keys, "usual_key", "left_semi")
