"""The end-to-end pipeline, from delivered files to dashboard exports, under one root directory."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wakeline.console import show, print_message
from wakeline.operators.cleaning import select_movements
from wakeline.plans.cleaning import (
    clean_raw_folder,
    get_cleaned_table,
    list_loaded_files,
    read_cleaned,
    get_record_store,
)
from wakeline.plans.clustering import (
    SUMMARY_DIR,
    run_clustering,
    read_cluster_sizes,
    read_labels,
)
from wakeline.plans.landing import LandingResult, land_deliveries
from wakeline.plans.profiling import profile_records
from wakeline.plans.redelivery import land_revisions, plan_revisions
from wakeline.plans.reports import (
    REPORTS,
    build_reports,
    export_reports,
    read_export,
    read_report,
)
from wakeline.session import create_local_df, union_all
from wakeline.sources.deliveries import DeliverySource
from wakeline.storage.csv_export import write_csv
from wakeline.storage.folders import Folder
from wakeline.storage.tables import PartitionedTable

STAGES = ("land", "profile", "clean", "cluster", "report", "export")


@dataclass(frozen=True)
class Layout:
    """Dataset paths under the root directory."""

    root: str

    @property
    def raw(self) -> str:
        """Path to the daily CSV files."""
        return f"{self.root}/raw"

    @property
    def revised(self) -> str:
        """Path to the revised deliveries of daily files."""
        return f"{self.root}/revised"

    @property
    def cleaned(self) -> str:
        """Path to the cleaned table."""
        return f"{self.root}/processed/cleaned_reports"

    @property
    def totals(self) -> str:
        """Path to the per-date aggregates used to refresh the reports incrementally."""
        return f"{self.root}/processed/totals"

    @property
    def ml(self) -> str:
        """Path to the cluster labels, sizes and model."""
        return f"{self.root}/ml"

    @property
    def analytics(self) -> str:
        """Path to the Parquet reports."""
        return f"{self.root}/analytics"

    @property
    def export(self) -> str:
        """Path to the CSV exports."""
        return f"{self.root}/export"

    @property
    def warehouse(self) -> str:
        """Path to the SQL database."""
        return f"{self.root}/warehouse"


@dataclass(frozen=True)
class Workflow:
    """The pipeline stages. They share state only through storage, so each can run independently.

    Without `deliveries`, the pipeline processes the files already in the raw directory. With
    `take_revisions`, a file's latest complete delivery replaces its first. With `rebuild`, the cleaned
    table is rebuilt from the raw directory, discarding its corrections and earlier history.
    """

    spark: SparkSession
    layout: Layout
    deliveries: DataFrame | None = None
    source: DeliverySource | None = None
    reports: tuple[str, ...] = tuple(REPORTS)
    exact_vessel_counts: bool = False
    take_revisions: bool = False
    rebuild: bool = False

    @property
    def cleaned(self) -> PartitionedTable:
        """The cleaned table."""
        return get_cleaned_table(self.spark, self.layout.cleaned)

    def run(self, stages: Iterable[str] = STAGES) -> None:
        """Run the given stages in pipeline order. A failure aborts the run without retries."""
        for stage in sorted(stages, key=STAGES.index):
            print_message(f"== {stage} ==")
            getattr(self, stage)()

    def land(self) -> list[LandingResult]:
        """Land the delivered files that are not yet in the raw directory."""
        if self.deliveries is None:
            return []
        results = land_deliveries(self.deliveries, self.source, self.layout.raw)
        if self.take_revisions:
            results += land_revisions(self.deliveries, self.source, self.layout.revised)
        for result in results:
            print_message(
                f"delivery {result.delivery_id}, {result.file_name}: {result.outcome}"
            )
        return results

    def profile(self) -> None:
        """Print a column profile of the raw files. The clean stage reuses the parsed records."""
        store = get_record_store(self.cleaned)
        show(
            "Columns of the raw files",
            profile_records(store.read(store.parse(self.layout.raw))),
        )

    def clean(self) -> None:
        """Load new daily files into the cleaned table, then apply the landed revisions."""
        table = self.cleaned
        clean_raw_folder(self.layout.raw, table, self.rebuild)
        plan_revisions(self.layout.revised, table).run()

    def cluster(self) -> None:
        """Train the clustering model and label every movement."""
        run_clustering(select_movements(read_cleaned(self.cleaned)), self.layout.ml)

    def report(self) -> None:
        """Build the traffic reports."""
        build_reports(
            self.cleaned, self.layout.analytics, self.reports, self.exact_vessel_counts
        )

    def export(self) -> None:
        """Export the reports and, if available, the cluster sizes as CSV."""
        export_reports(
            self.spark, self.layout.analytics, self.layout.export, self.reports
        )
        if Folder(self.spark, self.layout.ml).exists(SUMMARY_DIR):
            cluster_sizes = read_cluster_sizes(self.spark, self.layout.ml)
            write_csv(
                cluster_sizes, f"{self.layout.export}/vessel_clusters", single_file=True
            )

    def account(self) -> DataFrame:
        """Return a (`measure`, `value`) count for each stored output of a full run."""
        spark, layout = self.spark, self.layout
        files = list_loaded_files(self.cleaned)
        manifest_counts = {
            "files": len(files),
            "raw_records": sum(file.records for file in files),
        }
        output_dfs = {
            "cleaned_records": read_cleaned(self.cleaned),
            "clustered_records": read_labels(spark, layout.ml),
            **{
                f"{name.partition('_')[0]}_rows": read_report(
                    spark, layout.analytics, name
                )
                for name in self.reports
            },
            "exported_rows": union_all(
                read_export(spark, layout.export, name).select("avg_speed_knots")
                for name in self.reports
            ),
        }
        count_dfs = (
            df.agg(lit(measure).alias("measure"), expr("count(*) AS value"))
            for measure, df in output_dfs.items()
        )
        return union_all(
            [
                create_local_df(
                    spark, manifest_counts.items(), "measure string, value bigint"
                ),
                *count_dfs,
            ]
        )
