"""Extract manifests: the JSON config files that specify the contents of a workforce extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogauge import filesystem
from metrogauge.functions import ColumnOrName, as_column, evaluate_once
from metrogauge.functions.documents import allow_duplicate_keys, json_object
from metrogauge.sources.tables import find_table, read_table

STORED = "stored"
INCOMING = "incoming"
EXTENSION = ".qwi"
NATIONAL_PREFIX = "USA"
NATIONAL_NAME = "USA_DATA"

# Apart from geographies and quarters, all standard manifests request the same data: employment in
# private firms of all industries and sizes, by firm age and education, including totals.
FIRM_AGE_CODES = ["0", "1", "2", "3"]
EDUCATION_CODES = ["E0", "E1", "E2", "E3", "E4"]
FIRM_ATTRIBUTES = {
    "naics_level": "naics2",
    "selected_naics": ["00"],
    "ownership": "op",
    "fas": "fa",
    "firm_age": FIRM_AGE_CODES,
    "firm_size": ["0"],
}
WORKER_ATTRIBUTES = {"group": "se", "attr1": ["0"], "attr2": EDUCATION_CODES}
INDICATORS = ["Emp"]

_LIST_JSON_PATHS = {
    "geo_ids": "$.selected_areas.geo_ids",
    "industries": "$.firm_attributes.selected_naics",
    "quarters": "$.quarters",
    "firm_ages": "$.firm_attributes.firm_age",
    "educations": "$.worker_attributes.attr2",
}


def read_manifests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``extract_manifests`` table, falling back to ``stored/`` and ``incoming/``."""
    if find_table(spark, input_dir, "extract_manifests"):
        return read_table(spark, input_dir, "extract_manifests")
    return read_manifest_files(
        spark, filesystem.join(input_dir, f"{{{STORED},{INCOMING}}}")
    )


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest files as ``file_name``, ``folder`` and ``body`` (minus a trailing newline)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.expr("split_part(path, '/', -1) as file_name"),
        F.expr("split_part(path, '/', -2) as folder"),
        F.regexp_replace(F.col("content").cast("string"), r"\n\z", "").alias("body"),
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Add ``readable``, ``content`` and an array column for each of a manifest's selections.

    ``content`` is the minified JSON with sorted keys. The arrays are sorted and deduplicated, empty
    if absent, and null for an unreadable manifest. The common typo ``EO`` is corrected to ``E0``.
    """
    allow_duplicate_keys(manifests.sparkSession)
    is_readable = F.isnotnull("document")
    parsed_cols = {"readable": is_readable, "content": F.to_json("document")}
    for name, path in _LIST_JSON_PATHS.items():
        values = F.array_compact(F.try_variant_get("document", path, "array<string>"))
        if name == "educations":
            values = F.transform(
                values, lambda code: F.when(code == "EO", "E0").otherwise(code)
            )
        distinct_values = F.coalesce(F.sort_array(F.array_distinct(values)), F.array())
        parsed_cols[name] = F.when(is_readable, distinct_values)
    documents = manifests.withColumn("document", evaluate_once(json_object("body")))
    return documents.withColumns(parsed_cols).drop("document")


def manifest_body(geo_ids: ColumnOrName, quarters: ColumnOrName) -> Column:
    """Build the standard manifest JSON for the given geographies and quarters."""

    def to_struct(settings: dict) -> Column:
        return F.struct(*(F.lit(value).alias(key) for key, value in settings.items()))

    document = to_struct(
        {
            "selected_areas": to_struct({"geo_ids": as_column(geo_ids)}),
            "firm_attributes": to_struct(FIRM_ATTRIBUTES),
            "worker_attributes": to_struct(WORKER_ATTRIBUTES),
            "indicators": INDICATORS,
            "quarters": as_column(quarters),
            "export_labels": True,
            "worker_xing": WORKER_ATTRIBUTES["group"],
        }
    )
    return F.to_json(document)
