"""The end-to-end pipeline, from CSV files in the drop folder to exported reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portledger.ingest import load_log
from portledger.ingest.loader import BatchLoad
from portledger.ingest.queries import FIXED_LOAD_TIME
from portledger.plans.marts import MARTS
from portledger.plans.publishing import (
    MODELS,
    control_totals,
    store_mart,
    store_summary,
)
from portledger.plans.reports import REPORTS, ExportResult, export_report
from portledger.plans.rollups import MaterializedRollups
from portledger.plans.staging import STAGING_VIEW, staged
from portledger.plans.summaries import SUMMARIES
from portledger.quality.checks import quality_report
from portledger.quality.rules import require_pass
from portledger.schema import CSV_LINES, FACT
from portledger.session import run_concurrently
from portledger.sources.drop_folder import read_drop_folder
from portledger.sources.star import Snapshot
from portledger.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

QUALITY_REPORT = "dq_report"
# Checkpoint: the fact table position at which an unfinished run published its derived tables.
_PUBLISHED_AT = "full_run_published_at"
_NO_RUN_OPEN = -1


@dataclass(frozen=True)
class RunResult:
    """The warehouse after a run, and the run's exports keyed by report name."""

    warehouse: Warehouse
    exports: dict[str, ExportResult]

    def require_quality(self) -> None:
        """Raise `QualityFailure` if the stored quality report has a failed check."""
        require_pass(self.warehouse.read(QUALITY_REPORT))

    def control_totals(self) -> DataFrame:
        """Read back every published output and return its row count and total declared value."""
        table_dfs = {
            name: self.warehouse.read(name)
            for name in (FACT.name, *MODELS, *SUMMARIES, QUALITY_REPORT)
        }
        export_dfs = {
            f"export_{name}": export.read() for name, export in self.exports.items()
        }
        return control_totals(table_dfs | export_dfs).selectExpr(
            "name AS output_name", "row_count", "total_value"
        )


def run_warehouse(
    spark: SparkSession,
    drop_folder: str,
    warehouse_folder: str,
    report_folder: str,
    now: datetime | None = None,
) -> RunResult:
    """Load declaration files from the drop folder, rebuild all derived tables, and export the five reports.

    Rejected files are recorded in the load log and failed checks in the stored quality report; neither aborts
    the run. The load is idempotent and always runs, so a resumed run also picks up newly arrived files. It reuses
    the derived tables published before the interruption only if the load inserts no rows.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.create_tables()

    with warehouse.change() as txn:
        _load_declarations(drop_folder, now or datetime.now(), txn)
    with warehouse.change() as txn:
        fact_position = txn.warehouse.position(FACT.name)
        if txn.warehouse.mark(_PUBLISHED_AT) == fact_position:
            logger.info(
                "marts, summaries and checks were published before the run stopped"
            )
        else:
            _build_derived_tables(txn)
            txn.mark(_PUBLISHED_AT, fact_position)

    warehouse.publish_view(STAGING_VIEW, staged)
    exports = run_concurrently(
        spark,
        lambda name: export_report(warehouse, name, folder=report_folder),
        REPORTS,
    )
    with warehouse.change() as txn:
        txn.mark(_PUBLISHED_AT, _NO_RUN_OPEN)
    return RunResult(warehouse, dict(zip(REPORTS, exports)))


def run_on_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on a scratch copy of a snapshot and its input files, and return the control totals."""
    snapshot = Snapshot(spark, data_dir)
    folder = Warehouse.from_snapshot(snapshot).folder
    drop_folder = snapshot.path(CSV_LINES.name)
    return run_warehouse(
        spark, drop_folder, folder.path, folder.child("reports"), FIXED_LOAD_TIME
    ).control_totals()


def _load_declarations(drop_folder: str, now: datetime, txn: Transaction) -> None:
    lines_df = read_drop_folder(txn.warehouse.spark, drop_folder).filter(
        col("target_table") == FACT.name
    )
    load_log.report(BatchLoad(txn, now).run(lines_df, [FACT]).files)


def _build_derived_tables(txn: Transaction) -> None:
    """Build the marts, summaries and quality report concurrently, computing shared rollups only once."""
    rollups = MaterializedRollups(txn.warehouse)
    jobs = [
        *(partial(store_mart, txn, name, rollups) for name in MARTS),
        *(partial(store_summary, txn, name, rollups) for name in SUMMARIES),
        lambda: txn.replace(
            QUALITY_REPORT, quality_report(txn.warehouse, verbose=True)
        ),
    ]
    run_concurrently(txn.warehouse.spark, lambda job: job(), jobs)
