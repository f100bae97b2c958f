"""Metadata of the landed extracts: members, request slices and validation.

A document's members are bounded by the document's size, so windows over
one document stay small however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions import snapshot_tag
from quartet.operators import dimensions
from quartet.plans.facts import HPI_DATASET

# Label words that mark a dimension's total member, matched as lower-case substrings.
TOTAL_LABEL_TERMS = ["total", "all", "overall", "whole country", "entire"]
# Codes tried, in this order, when no label marks the total.
TOTAL_CODES = ["00", "0", "TOT", "TOTAL"]
# Dimensions that are never classifications with a total member.
NON_CLASSIFICATION_DIMENSIONS = ["ContentsCode", "Region", "Tid"]


def dimension_members(dim_meta: DataFrame) -> DataFrame:
    members = dimensions.dimension_members(dim_meta, "doc", keep=["source_file", "dataset"])
    return members.select("source_file", "dataset", "dimension", "dim_pos", "pos", "code", "label")


def periods_from(dim_meta: DataFrame, start: str = "1992", dimension: str = "Tid") -> DataFrame:
    """Time periods from the first code starting with ``start`` onward, per document."""
    tid = dimension_members(dim_meta).filter(F.col("dimension") == dimension)
    return dimensions.periods_from(tid, start, ["source_file"]).select("source_file", "pos", "code")


def total_member(dim_meta: DataFrame) -> DataFrame:
    """Each classification dimension's total member, per document."""
    members = dimension_members(dim_meta).filter(~F.col("dimension").isin(NON_CLASSIFICATION_DIMENSIONS))
    return dimensions.total_member(members, ["source_file", "dimension"], TOTAL_LABEL_TERMS, TOTAL_CODES)


def preferred_members(
    dim_meta: DataFrame, terms: list[str] | None = None, max_n: int = 50, dimension: str = "Region"
) -> DataFrame:
    """Region lists cut to ``max_n`` members, preferred names first."""
    terms = ["whole country"] if terms is None else [t.lower() for t in terms]
    regions = dimension_members(dim_meta).filter(F.col("dimension") == dimension)
    ranked = dimensions.preferred_members(regions, ["source_file"], terms, max_n)
    return ranked.select("source_file", "code", "label", "rank")


def code_label_history(dim_meta: DataFrame) -> DataFrame:
    """Readable names of codes, with the downloads from and until which each name applied.

    A name applies from the first document that gives it to the next one
    that gives another; documents without the code or its label say nothing.
    Repeated documents and their order don't matter.  A code's documents, one
    per download, share a window.
    """
    named = dimension_members(dim_meta).withColumn("label", F.trim("label")).where("label <> ''")
    code = ["dataset", "dimension", "code"]
    named = named.select(*code, "label", snapshot_tag("source_file").alias("tag"), "source_file").distinct()
    w = Window.partitionBy(*code).orderBy("tag", "source_file", "label")
    starts = named.withColumn("before", F.lag("label").over(w)).where("before is null or before <> label")
    until = F.lead("tag").over(w)
    return starts.select(*code, "label", F.col("tag").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def regions_missing_from_metadata(hpi_extract: DataFrame, dim_meta: DataFrame) -> DataFrame:
    """Regions an extract holds that its metadata lacks, and extracts without metadata.

    The metadata of an extract file is the price-index document of the same
    tag.  All joins are on the tag (and region), never all pairs.
    """
    files = hpi_extract.select("source_file", snapshot_tag("source_file").alias("tag")).distinct()
    regions = (
        hpi_extract.select("source_file", snapshot_tag("source_file").alias("tag"),
                           F.trim("region").alias("region_code"))
        .filter(F.col("region_code").isNotNull() & (F.col("region_code") != ""))
        .distinct()
    )
    docs = dim_meta.filter(F.col("dataset") == HPI_DATASET).withColumn("tag", snapshot_tag("source_file"))
    doc_tags = docs.select("tag").distinct()
    known = (
        dimensions.dimension_members(docs, "doc", keep=["tag"])
        .filter(F.col("dimension") == "Region")
        .select("tag", F.trim("code").alias("region_code"))
        .distinct()
    )
    missing = (
        regions.join(doc_tags, "tag", "left_semi")
        .join(known, ["tag", "region_code"], "left_anti")
        .select("source_file", "region_code", F.lit("not_in_metadata").alias("reason"))
    )
    no_doc = files.join(doc_tags, "tag", "left_anti").select(
        "source_file", F.lit(None).cast("string").alias("region_code"), F.lit("no_metadata_file").alias("reason")
    )
    return missing.unionByName(no_doc)
