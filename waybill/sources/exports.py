"""Read and write the marketplace's CSV exports: UTF-8 with a header, minimal quoting, embedded quotes doubled."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.stacking import union_all
from waybill.session import map_concurrently
from waybill.settings import DEFAULTS, Settings
from waybill.sources.files import StoragePath, scanned_files
from waybill.sources.inputs import EXPORT_COLUMNS
from waybill.sources.large_csv import is_one_line_record, reassemble_multiline_records

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Fail on a header mismatch between files instead of loading values into the wrong columns.
    "enforceSchema": False,
}

# Reader options that don't affect record boundaries, so files remain splittable.
SPLITTABLE_OPTIONS = {"multiLine", "nullValue", "sep"}

PROVENANCE_COLUMNS = ("_source_file", "_ingested_at")

# Files up to this size are read by a single task.
MAX_UNSPLIT_BYTES = 256 * 2**20

# Splitting a file with multiline records costs about ten times as much, so it is only worthwhile for larger files.
MAX_UNSPLIT_MULTILINE_BYTES = 2 * 2**30


class Export(NamedTuple):
    """A manifest entry: the source file or directory, the target table, and extra CSV reader options."""

    file: str
    table: str
    options: Mapping[str, str | bool] = MappingProxyType({})


def export_manifest(settings: Settings = DEFAULTS) -> list[Export]:
    """Build the manifest of the seven exports, using the file names and reader options in ``settings``."""
    if (
        unknown := {*settings.export_files, *settings.csv_options}
        - EXPORT_COLUMNS.keys()
    ):
        raise ValueError(
            f"the settings name unknown exports: {', '.join(sorted(unknown))}"
        )
    return [
        Export(
            settings.export_files.get(name, f"{name}.csv"),
            f"bronze_{name}",
            settings.csv_options.get(name, {}),
        )
        for name in EXPORT_COLUMNS
    ]


def require_files(
    spark: SparkSession, raw_dir: str, manifest: Iterable[Export]
) -> None:
    """Raise a single ``FileNotFoundError`` listing any manifest files missing from ``raw_dir``."""
    missing = [
        export.file
        for export in manifest
        if not (StoragePath(spark, raw_dir) / export.file).exists()
    ]
    if missing:
        raise FileNotFoundError(f"missing from {raw_dir}: {', '.join(missing)}")


def read_export(spark: SparkSession, location: str, **options: str | bool) -> DataFrame:
    """Read an export as string columns named by its header, plus provenance columns. Only empty strings become null.

    Records may end in LF or CRLF. File size affects only parallelism, never the parsed values or errors. A large file
    is split if a validation pass finds all its lines well-formed; otherwise it is read by a single task. Pass
    ``multiLine=False`` to skip that pass if no field contains a line break.
    """
    if not may_span_lines(options):
        return with_provenance(
            spark.read.options(**CSV_DIALECT | options).csv(location)
        )
    text = spark.read.text(location, lineSep="\n")
    separator = options.get("sep", ",")
    scans = _whole_file_scans(text, location, options)
    can_split = options.keys() <= SPLITTABLE_OPTIONS and len(separator) == 1
    if not can_split or StoragePath(spark, location).size() <= MAX_UNSPLIT_BYTES:
        return union_all(map(with_provenance, scans))

    schema = scans[0].schema
    single_line_options = CSV_DIALECT | options | {"multiLine": False}
    should_split = F.col("_metadata.file_size") > MAX_UNSPLIT_BYTES
    if text.filter(should_split & ~is_one_line_record("value", separator)).isEmpty():
        split_scan = with_provenance(
            spark.read.schema(schema)
            .options(**single_line_options)
            .csv(location)
            .filter(should_split)
        )
    else:
        should_split = F.col("_metadata.file_size") > MAX_UNSPLIT_MULTILINE_BYTES
        reassembled, unsplittable_files = reassemble_multiline_records(
            text.filter(should_split), schema, {"sep": separator, **single_line_options}
        )
        should_split &= ~F.col("_metadata.file_path").isin(unsplittable_files)
        split_scan = with_provenance(reassembled, "file_name").select(
            "fields.*", *PROVENANCE_COLUMNS
        )
    return union_all(
        [*(with_provenance(scan.filter(~should_split)) for scan in scans), split_scan]
    )


def may_span_lines(options: Mapping[str, object]) -> bool:
    """Return whether the reader options allow line breaks inside fields."""
    return str(options.get("multiLine")).lower() != "false"


def write_export(
    rows: DataFrame, location: str, compression: str | None = None
) -> None:
    """Write a new directory of CSV files that :func:`read_export` reads back unchanged."""
    rows.write.options(**CSV_DIALECT).csv(location, compression=compression)


def with_provenance(
    rows: DataFrame, file_name: str = "_metadata.file_name"
) -> DataFrame:
    """Add source file name and ingestion timestamp columns to a file scan."""
    # Spark URI-encodes the file name but leaves "+" unescaped, which url_decode would turn into a space.
    decoded_name = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return rows.withColumns(
        {"_source_file": decoded_name, "_ingested_at": F.current_timestamp()}
    )


def _whole_file_scans(
    text: DataFrame, location: str, options: Mapping[str, str | bool]
) -> list[DataFrame]:
    """Build one scan per line ending (LF or CRLF), since Spark's auto-detection converts CRLF inside fields to LF."""
    spark = text.sparkSession
    files = scanned_files(text)
    headers = map_concurrently(
        spark, lambda file: StoragePath(spark, file).first_line(), files
    )
    files_by_line_sep = defaultdict(list)
    for file, header in zip(files, headers):
        files_by_line_sep["\r\n" if header.endswith(b"\r") else "\n"].append(file)
    scans = []
    for line_sep in files_by_line_sep or ["\n"]:
        reader = spark.read.options(
            **CSV_DIALECT, multiLine=True, lineSep=line_sep
        ).options(**options)
        locations = (
            files_by_line_sep[line_sep] if len(files_by_line_sep) > 1 else location
        )
        scans.append(reader.csv(locations, scans[0].schema if scans else None))
    return scans
