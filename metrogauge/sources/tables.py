"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from metrogauge import filesystem
from metrogauge.functions.codes import ALL_INDUSTRIES
from metrogauge.operators.reshape import union_by_name
from metrogauge.operators.staging import stage_to_parquet
from metrogauge.sources.csv_files import LATIN_1, UTF_8, CsvFiles
from metrogauge.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

TREND_YEARS = range(2016, 2024)
EDITIONS = (2019, 2020, 2021)

# Map the headers in the published files to internal column names.
EXTRACT_HEADINGS = {
    "geography": "geography",
    "geography_label.value": "geography_label",
    "industry": "industry",
    "year": "year",
    "quarter": "quarter",
    "firmage_label.value": "firmage_label",
    "education_label.value": "education_label",
    "Emp": "emp",
}
POPULATION_HEADINGS = {
    "CBSA": "cbsa",
    "STCOU": "stcou",
    "NAME": "name",
    "LSAD": "lsad",
    "POPESTIMATE2022": "popestimate2022",
}
NAME_HEADING = "Metropolitan Statistical Area"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and its CSV parsing and validation options.

    Attributes:
        headings: Source headers accepted as aliases for column names.
        required: Mandatory CSV columns. If a file lacks one, all its lines are rejected; if every
            file lacks one, the read fails. Missing optional columns are null. A table with no
            required columns cannot be read from CSV.
        checks: SQL predicates that each CSV row must satisfy after casting, keyed by error code.
    """

    schema: str
    headings: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = ()
    encoding: str = UTF_8
    checks: Mapping[str, str] = field(default_factory=dict)


_DATE_CHECKS = {
    "bad_year": "year between 1000 and 9999",
    "bad_quarter": "quarter between 1 and 4",
}

TABLES = {
    "workforce_panel": TableSpec(
        "row_id bigint, file_name string, released_at timestamp, geography string,"
        " geography_label string, industry string, year int, quarter int, firmage_label string,"
        " education_label string, emp bigint",
        EXTRACT_HEADINGS,
        required=("geography", "year", "quarter", "firmage_label", "emp"),
        checks={"bad_geography": "geography rlike '^[0-9A-Z]+$'", **_DATE_CHECKS},
    ),
    "national_panel": TableSpec(
        "row_id bigint, geography string, geography_label string, year int, quarter int,"
        " firmage_label string, education_label string, emp bigint",
        EXTRACT_HEADINGS,
        required=("year", "quarter", "firmage_label", "emp"),
        checks=_DATE_CHECKS,
    ),
    "area_trends": TableSpec(
        "geography_label string, "
        + ", ".join(f"pct_{year} double" for year in TREND_YEARS),
        {"geography_label.value": "geography_label"}
        | {str(year): f"pct_{year}" for year in TREND_YEARS},
        required=("geography_label",),
        checks={"no_label": "geography_label is not null"},
    ),
    "area_population": TableSpec(
        "cbsa string, stcou string, name string, lsad string, popestimate2022 bigint",
        POPULATION_HEADINGS,
        required=("cbsa", "lsad", "popestimate2022"),
        encoding=LATIN_1,
    ),
    "county_list": TableSpec(
        "fips string, county_name string, state_abbr string", required=("fips",)
    ),
    "series_responses": TableSpec(
        "response_id bigint, fetched_at timestamp, body string"
    ),
    "regional_responses": TableSpec(
        "response_id bigint, fetched_at timestamp, http_status int, target_parameter string,"
        " body string"
    ),
    "extract_manifests": TableSpec("file_name string, folder string, body string"),
    "landed_files": TableSpec(
        "file_id bigint, folder string, file_name string, landed_at timestamp, content binary"
    ),
    "report_grids": TableSpec(
        "grid_id bigint, edition int, page int, table_index int, cells array<array<string>>"
    ),
    "rank_sheet": TableSpec(
        "row_id bigint, metro_name string, "
        + ", ".join(f"rank_{year} int" for year in EDITIONS),
        {NAME_HEADING: "metro_name"}
        | {f"{year}Rank": f"rank_{year}" for year in EDITIONS},
        required=("metro_name",),
    ),
}


def find_table(spark: SparkSession, input_dir: str, name: str) -> str | None:
    """Return the table's path, trying Parquet, JSON, then CSV if supported, or None if absent."""
    formats = (
        ("parquet", "json", "csv") if TABLES[name].required else ("parquet", "json")
    )
    paths = (filesystem.join(input_dir, f"{name}.{extension}") for extension in formats)
    return next((path for path in paths if filesystem.exists(spark, path)), None)


def _path_and_format(spark: SparkSession, input_dir: str, name: str) -> tuple[str, str]:
    path = find_table(spark, input_dir, name)
    if path is None:
        raise FileNotFoundError(f"{input_dir} holds no table {name}")
    return path, path.rpartition(".")[2]


def validate_csv(files: CsvFiles, spec: TableSpec) -> DataFrame:
    """Cast CSV rows to the table's schema, validate them and stage the result to Parquet.

    Unparseable numbers become null. Rows that are malformed or fail a check get a ``_rejected``
    struct with their location and the reason. Missing ``file_name``, ``released_at`` and ``row_id``
    values default to the file's name, its modification time and the read order, respectively.
    ``files`` is released and cannot be reused.
    """
    schema = StructType.fromDDL(spec.schema)
    aliases = {
        name: [
            name,
            *(header for header, column in spec.headings.items() if column == name),
        ]
        for name in schema.names
    }
    if missing := files.lacking({name: aliases[name] for name in spec.required}):
        raise ValueError(f"the CSV input has no column for {', '.join(missing)}")
    defaults = {
        "row_id": F.col("row_id"),
        "file_name": F.col("file_name"),
        "released_at": F.col("landed_at"),
        "industry": F.lit(ALL_INDUSTRIES),
    }

    def cast_column(target: StructField) -> Column:
        value = F.col("text")[target.name]
        if isinstance(target.dataType, IntegralType):
            # Spreadsheets and DataFrame libraries write integers as 12.0 when a column has nulls.
            integer_text = F.regexp_replace(value, r"\.0+\z", "")
            value = F.when(value.contains("."), integer_text).otherwise(value)
        default = defaults.get(target.name, F.lit(None))
        return F.coalesce(value.try_cast(target.dataType), default).alias(target.name)

    df = files.rows(aliases, spec.required).select(
        *map(cast_column, schema),
        F.struct("file_name", "problem", "line", "line_no").alias("_rejected"),
    )
    check_exprs = (
        f"if({rule}, null, '{reason}')" for reason, rule in spec.checks.items()
    )
    reason = F.coalesce("_rejected.problem", *map(F.expr, check_exprs))
    rejection = F.when(
        reason.isNotNull(), F.col("_rejected").withField("problem", reason)
    )
    metrics = Observation()
    df = df.withColumn("_rejected", rejection).observe(
        metrics, F.expr("count(_rejected) as lines")
    )
    validated_df = stage_to_parquet(df, measured=False)
    files.release()
    if rejected_count := metrics.get["lines"]:
        log.warning("left out %d bad lines of %s", rejected_count, files.path)
    return validated_df


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_csv`, without the ``_rejected`` column."""
    return validated_df.filter("_rejected.problem is null").drop("_rejected")


class InputFolder:
    """A directory of input tables, each a file or directory of Parquet, JSON Lines or CSV.

    CSV files must have a header. Each CSV table is scanned once, and the staged result is reused
    for later reads and for reporting rejected lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._screened: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        spec = TABLES[name]
        path, file_format = _path_and_format(self.spark, self.path, name)
        if file_format != "csv":
            return self.spark.read.load(path, file_format, spec.schema, mode="FAILFAST")
        if name not in self._screened:
            self._screened[name] = validate_csv(
                CsvFiles(self.spark, path, spec.encoding), spec
            )
        return accepted_rows(self._screened[name])

    def report_rejected(self, output: OutputFolder, report: str) -> None:
        """Write the rejected lines of any CSV tables read so far to the report's problem list."""
        if self._screened:
            rejections_df = union_by_name(
                df.select("_rejected.*") for df in self._screened.values()
            )
            output.report_problems(report, rejections_df.filter("problem is not null"))


def read_table(
    spark: SparkSession, input_dir: str, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read one table from an :class:`InputFolder`, optionally selecting only ``columns``."""
    df = InputFolder(spark, input_dir).read(name)
    return df.select(*columns) if columns else df


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Read a trend CSV with the headers ``year`` and ``trend`` (annual growth as a fraction)."""
    year_checks = {"bad_year": _DATE_CHECKS["bad_year"]}
    spec = TableSpec(
        "year int, trend double", required=("year", "trend"), checks=year_checks
    )
    return accepted_rows(validate_csv(CsvFiles(spark, path), spec))


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a directory as a file stream.

    Overrides ``maxFileAge``, whose default skips files more than a week older than the newest.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.load(path, file_format, schema, mode="FAILFAST")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a Parquet or JSON table as a file stream."""
    path, file_format = _path_and_format(spark, input_dir, name)
    if file_format == "csv":
        raise ValueError(
            f"{path} cannot be streamed, as its files need not share a header"
        )
    if filesystem.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file.
        path = filesystem.join(input_dir, f"{{{name}.{file_format}}}")
    return stream_files(spark, path, file_format, TABLES[name].schema, files_per_batch)
