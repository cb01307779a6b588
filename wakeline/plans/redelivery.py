"""Replace daily files with revised deliveries.

Landed files are immutable, so revisions land in separate directories. They are then parsed as newer
versions of the same files, and only the cleaned table's date partitions that differ are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeline.operators.changes import diff_reports
from wakeline.plans.cleaning import LoadPlan, plan_load, get_record_store
from wakeline.plans.landing import LandingResult, is_safe_relative_path, land_deliveries
from wakeline.sources.deliveries import DeliverySource
from wakeline.sources.raw_files import raw_file_exists
from wakeline.storage.folders import Folder
from wakeline.storage.scratch import materialize
from wakeline.storage.tables import PartitionedTable


def land_revisions(
    deliveries: DataFrame, source: DeliverySource, revised_dir: str
) -> list[LandingResult]:
    """Land the latest complete delivery of each redelivered file, skipping those already landed.

    The files are written to one subdirectory named after the highest revision delivery ID.
    """
    root = Folder(deliveries.sparkSession, revised_dir)
    deliveries_by_file = deliveries.filter("is_complete").groupBy("file_name")
    delivery_stats = deliveries_by_file.agg(
        expr("max(delivery_id) AS newest"), expr("count(*) AS deliveries")
    )
    revised_files = delivery_stats.filter("deliveries > 1").collect()
    subdirs = root.names()
    pending_ids = [
        delivery_id
        for name, delivery_id, _ in revised_files
        if is_safe_relative_path(name)
        and not any(
            int(subdir) >= delivery_id and raw_file_exists(root, f"{subdir}/{name}")
            for subdir in subdirs
        )
    ]
    if not pending_ids:
        return []
    max_id = max(file.newest for file in revised_files)
    return land_deliveries(
        deliveries.filter(col("delivery_id").isin(pending_ids)),
        source,
        f"{root.path}/{max_id}",
    )


def plan_revisions(revised_dir: str, table: PartitionedTable) -> LoadPlan:
    """Parse the landed revisions as the latest versions of their files and return the load plan."""
    for subdir in sorted(Folder(table.spark, revised_dir).names(), key=int):
        get_record_store(table).parse(f"{revised_dir}/{subdir}")
    return plan_load(table)


def reload_revised_files(revised_dir: str, table: PartitionedTable) -> DataFrame:
    """Replace previously loaded files with their landed revisions and return the changed reports."""
    load_plan = plan_revisions(revised_dir, table)
    existing_df = table.read(load_plan.revised_dates)
    changes_df = materialize(
        diff_reports(existing_df, load_plan.revise(existing_df)), "changed-reports"
    )
    load_plan.run()
    return changes_df
