"""Audits a landing folder and quarantines malformed lines that a permissive load would accept."""

from pyspark.sql import DataFrame, SparkSession

from review_trust.runtime.scratch import temporary_spills
from review_trust.sources.stores import TableStore, compact_partitions
from review_trust.sources.tsv import audit_folder

AUDIT_TABLE = "file_audit"
QUARANTINE_TABLE = "malformed_lines"


def audit_and_quarantine(
    spark: SparkSession, folder: str, store: TableStore
) -> DataFrame:
    """Overwrite the quarantine and audit tables, and return the per-file audit counts."""
    with temporary_spills(spark):
        audit = audit_folder(spark, folder)
        store.replace(QUARANTINE_TABLE, compact_partitions(audit.malformed))
        return store.replace(AUDIT_TABLE, audit.files)
