"""Bronze stage: ingest the CSV exports unchanged, recording each row's source file."""

from collections.abc import Sequence

from waybill.plans.inventory import log_row_counts
from waybill.session import map_concurrently
from waybill.sources.exports import Export, read_export, require_files
from waybill.sources.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse, raw_dir: str, manifest: Sequence[Export]
) -> list[str]:
    """Overwrite each table in the manifest from its export file, and return the table names.

    Nothing is loaded unless every file exists, so an incomplete delivery can't mix exports from different days.
    """
    spark = warehouse.spark
    require_files(spark, raw_dir, manifest)

    def load_export(export: Export) -> str:
        warehouse.replace(
            export.table,
            read_export(spark, f"{raw_dir}/{export.file}", **export.options),
        )
        return export.table

    tables = map_concurrently(spark, load_export, manifest)
    log_row_counts(warehouse, tables)
    return tables
