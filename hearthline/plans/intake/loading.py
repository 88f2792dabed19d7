"""Load received enrollment files into a single typed table, excluding names and demographics."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from hearthline.plans.intake.headers import OK, filter_by_layout, with_header_check
from hearthline.plans.intake.layouts import ENROLLMENT_LAYOUTS, Layout
from hearthline.plans.intake.records import parse_enrollment_records, record_types
from hearthline.sources.folders import new_temp_path
from hearthline.sources.store import VersionedTable, publish
from hearthline.sources.tables import InputTables

_RECEIPT_COLUMNS = (
    "file_id",
    "file_name",
    "layout",
    "digest",
    "status",
    "missing_headers",
)
_REJECT_COLUMNS = ("file_id", "record_number", "reason", "bad_value")


class IntakeStore:
    """Versioned store of loads, each with one receipt per file, accepted records and rejected records.

    All three are written in a single pass as partitions of one version, so each load is atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Sequence[Layout] = ENROLLMENT_LAYOUTS,
    ) -> None:
        column_types = dict.fromkeys(
            (*_RECEIPT_COLUMNS, *_REJECT_COLUMNS, "part"), "string"
        )
        column_types.update(
            record_types(layouts), file_id="bigint", record_number="bigint"
        )
        schema = StructType.fromDDL(
            ", ".join(
                f"{column} {sql_type}" for column, sql_type in column_types.items()
            )
        )
        self._loads = VersionedTable(spark, path, schema)
        self._layouts = layouts

    def last_load(self) -> int | None:
        return self._loads.last_version()

    def load(self, files: DataFrame, number: int | None = None) -> None:
        """Ingest the `files` that match one of the store's layouts. Idempotent for a given load `number`."""
        files = filter_by_layout(files, self._layouts)
        receipts = with_header_check(with_digest(files)).select(
            *_RECEIPT_COLUMNS, lit("receipts").alias("part")
        )
        records = parse_enrollment_records(files, self._layouts).withColumn(
            "part", expr("if(reason IS NULL, 'accepted', 'rejected')")
        )
        self._loads.write(
            records.unionByName(receipts, allowMissingColumns=True), number, ["part"]
        )

    def with_new_ids(self, files: DataFrame) -> DataFrame:
        """Return the files whose `file_id` has no receipt yet."""
        if self.last_load() is None:
            return files
        return files.join(self.receipts().select("file_id"), "file_id", "left_anti")

    def receipts(self, load_numbers: Iterable[int] | None = None) -> DataFrame:
        """Return every processed file with its status."""
        return self._part("receipts", load_numbers).select(*_RECEIPT_COLUMNS)

    def refused_files(self, load_numbers: Iterable[int] | None = None) -> DataFrame:
        """Return the files that failed header validation, with their missing headers."""
        return self.receipts(load_numbers).filter(col("status") != OK)

    def accepted_records(self, load_numbers: Iterable[int] | None = None) -> DataFrame:
        return self._part("accepted", load_numbers).select(
            "file_id", "layout", *record_types(self._layouts)
        )

    def rejected_records(self, load_numbers: Iterable[int] | None = None) -> DataFrame:
        return select_rejects(self._part("rejected", load_numbers))

    def _part(self, partition: str, load_numbers: Iterable[int] | None) -> DataFrame:
        return (
            self._loads.read(load_numbers).filter(col("part") == partition).drop("part")
        )


def select_rejects(records: DataFrame) -> DataFrame:
    """Return the source location and rejection reason of each rejected record."""
    return records.filter("reason IS NOT NULL").select(*_REJECT_COLUMNS)


def csv_extract_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load new pool and shelter files and return all accepted records.

    Refused files and rejected records are stored with their reasons in the same `IntakeStore`, at
    `<output>/intake`.
    """
    store = IntakeStore(spark, f"{output or new_temp_path(spark, 'ingest')}/intake")
    store.load(store.with_new_ids(InputTables(spark, data_dir).files))
    return store.accepted_records()


def csv_extract_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed records with their location and reason so the submitting desk can correct them."""
    rejects = select_rejects(
        parse_enrollment_records(InputTables(spark, data_dir).files)
    )
    return publish(
        rejects, f"{output or new_temp_path(spark, 'rejects')}/rejected_records"
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add a `digest` column that is identical for files with the same layout and content."""
    return files.withColumn(
        "digest", expr("concat_ws(':', layout, sha2(csv_text, 256))")
    )
