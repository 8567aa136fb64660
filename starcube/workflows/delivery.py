"""End-to-end pipeline for one delivery of raw rows: clean, load, report."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starcube.cleaning.job import (
    StagingPaths,
    clean_extract_folder,
    clean_raw,
    open_type_code_table,
)
from starcube.cleaning.rules import STRICT_FORMAT, FormatOptions
from starcube.loading.job import LoadOptions, load_staged_folder
from starcube.model import EXCLUDED_YEAR
from starcube.operators.joins import lookup
from starcube.plans.cube import CUBE_MEASURES, Cube
from starcube.reporting.report import olap_report
from starcube.reporting.standard import top_regions
from starcube.sources import files, scratch
from starcube.sources.tables import read_table
from starcube.sources.warehouse import Warehouse

STAGES = ("clean", "load", "report")


@dataclass(frozen=True, eq=False)
class Delivery:
    """A pipeline that ingests typed raw rows, or a folder of CSV extracts, into a warehouse.

    `work_folder` must be unique to this delivery. It holds the `staged`, `quarantine` and `report`
    outputs, and a marker for each completed stage. The load is named after this folder, so reruns
    never duplicate facts, and once they are loaded, different rows are rejected under that name.
    Type codes are stored with the warehouse, or in `codes_folder`, so they are consistent across
    deliveries.
    """

    raw: DataFrame | str
    warehouse: Warehouse
    work_folder: str
    excluded_year: int = EXCLUDED_YEAR
    codes_folder: str | None = None
    forms: FormatOptions = STRICT_FORMAT

    def run(self, stages: Sequence[str] | None = None) -> None:
        """Run the given stages, or by default resume from the first incomplete one.

        If all stages are complete, only verify that the input still matches the loaded rows.
        """
        stage_runners = dict(
            zip(STAGES, (self._clean, self._load, self._report), strict=True)
        )
        if unknown_stages := set(stages or ()) - set(STAGES):
            raise ValueError(
                f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
            )
        selected_stages = (self.unfinished() or ["clean"]) if stages is None else stages
        for stage, run_stage in stage_runners.items():
            if stage in selected_stages:
                run_stage()
                files.create_marker(self.warehouse.spark, self._marker(stage))

    def unfinished(self) -> tuple[str, ...]:
        """Return the first incomplete stage and all stages after it."""
        completed = [
            files.exists(self.warehouse.spark, self._marker(stage)) for stage in STAGES
        ]
        return () if all(completed) else STAGES[completed.index(False) :]

    @property
    def _name(self) -> str:
        return f"delivery {files.qualified(self.warehouse.spark, self.work_folder)}"

    def _marker(self, stage: str) -> str:
        return f"{self.work_folder}/progress/{stage}"

    def _clean(self) -> None:
        spark = self.warehouse.spark
        codes_folder = self.codes_folder or self.warehouse.codes_folder
        if not self.warehouse.find_load(self._name):
            self._clean_into(StagingPaths.inside(self.work_folder, codes_folder))
            return
        # Leave the loaded data unchanged: stage to a temporary folder so the load can compare rows.
        with scratch.temporary_folder(spark, "recheck") as folder:
            temp_staging = StagingPaths.inside(folder, f"{folder}/codes")
            open_type_code_table(spark, temp_staging.codes).write(
                open_type_code_table(spark, codes_folder).read()
            )
            self._clean_into(temp_staging)
            self._load(temp_staging)

    def _clean_into(self, staging: StagingPaths) -> None:
        format_options = replace(self.forms, prices_in_cents=True)
        if isinstance(self.raw, str):
            clean_extract_folder(
                self.warehouse.spark,
                self.raw,
                staging,
                self.excluded_year,
                format_options,
            )
        else:
            clean_raw(self.raw, staging, self.excluded_year, format_options)

    def _load(self, staging: StagingPaths | None = None) -> None:
        staged_path = (staging or StagingPaths.inside(self.work_folder)).staged
        load_staged_folder(
            self.warehouse.spark, staged_path, self.warehouse, LoadOptions(self._name)
        )

    def _report(self) -> None:
        olap_report(self.warehouse.spark, self.warehouse, f"{self.work_folder}/report")


def delivered_totals(warehouse: Warehouse) -> DataFrame:
    """Return fact count, volume and price sum per load, type and region, with the raw type label."""
    levels = ("region_name", "type_name")
    measures = ("facts", "total_volume", "price_sum")
    grouped_facts = Cube(warehouse).by(*levels).facts().groupBy("load_no", *levels)
    totals_df = grouped_facts.agg(
        *(CUBE_MEASURES[name].from_facts().alias(name) for name in measures)
    )
    codes_df = open_type_code_table(warehouse.spark, warehouse.codes_folder).read()
    labels_df = codes_df.selectExpr(
        "CAST(code AS string) AS type_name", "label AS type_label"
    )
    labelled_df = lookup(totals_df, labels_df, ["type_name"], "left")
    return labelled_df.select("load_no", "type_label", *levels, *measures)


def raw_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean `raw_sales`, load a trial warehouse and write its report; return the top regions."""
    warehouse = Warehouse.for_trial(spark)
    raw_df = read_table(spark, folder, "raw_sales")
    Delivery(raw_df, warehouse, scratch.create_scratch_folder(spark, "delivery")).run()
    return top_regions(spark, warehouse)
