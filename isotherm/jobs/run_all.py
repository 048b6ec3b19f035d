"""Resumable job that runs all standard reports on one delivery.

The input directory contains ``temperature``, ``precipitation`` and ``region``. Output layout::

    inputs/<kind>/table, inputs/<kind>/quarantine   each input, parsed once for all reports
    reports/<name>/<folder>                         report output
    manifest/<name>.json                            one entry per completed report

Outputs are staged under ``_drafts`` and renamed on completion. Anything at a final path is
therefore complete and is reused on restart, while partially written outputs are recomputed.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs.load import load_job
from isotherm.jobs.reports import STANDARD_REPORTS
from isotherm.session import run_concurrently, create_small_df
from isotherm.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)


class _RunOutput:
    """Manages the output directory for one delivery."""

    def __init__(self, spark: SparkSession, input_dir: str, output: str) -> None:
        self.spark = spark
        self.input_folder = input_dir
        self.output = output
        self.files = HadoopFileSystem(spark)

    def claim(self) -> None:
        """Initialize the output directory, or verify that it belongs to this delivery."""
        marker_path = f"{self.output}/_run.json"
        run_metadata = {"input": self.input_folder}
        if self.files.exists(marker_path):
            if self.files.read_json(marker_path) != run_metadata:
                raise FileExistsError(
                    f"{self.output} holds the reports of another delivery"
                )
        elif self.files.names(self.output):
            raise FileExistsError(
                f"{self.output} exists already and holds no run to resume"
            )
        else:
            self.files.write_json(marker_path, run_metadata)

    def once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Stage output with ``write_fn`` and publish it as ``name``, unless it already exists."""
        path = f"{self.output}/{name}"
        if not self.files.exists(path):
            staging_path = f"{self.output}/_drafts/{uuid.uuid4().hex}"
            write_fn(staging_path)
            self.files.publish(staging_path, path)
        return path

    def table(self, kind: str, strict: bool) -> DataFrame:
        load = partial(
            load_job, self.spark, kind, f"{self.input_folder}/{kind}", strict=strict
        )
        return self.spark.read.parquet(f"{self.once(f'inputs/{kind}', load)}/table")

    def manifest_path(self, name: str) -> str:
        return f"{self.output}/manifest/{name}.json"

    def finish(self, name: str, tables: dict[str, DataFrame]) -> None:
        report = STANDARD_REPORTS[name]

        def stage_report(staging_path: str) -> None:
            n_rows = report.write(tables, staging_path).count()
            entry = {"report": name, "parameters": repr(report), "n_rows": n_rows}
            self.files.write_json(f"{staging_path}/_report.json", entry)

        entry = self.files.read_json(
            f"{self.once(f'reports/{name}', stage_report)}/_report.json"
        )
        self.files.write_json(self.manifest_path(name), entry)
        log.info("finished %s with %d rows", name, entry["n_rows"])


def run_reports(
    spark: SparkSession,
    input_dir: str,
    output: str,
    wanted: Sequence[str] = tuple(STANDARD_REPORTS),
    strict: bool = False,
) -> DataFrame:
    """Run the pending reports in ``wanted``; return ``report, n_rows`` for every requested report.

    Fails before writing anything if a report is unknown or an input is missing.
    """
    wanted = list(dict.fromkeys(wanted))
    if unknown := set(wanted) - set(STANDARD_REPORTS):
        raise ValueError(f"unknown reports: {sorted(unknown)}")
    run = _RunOutput(spark, input_dir.rstrip("/"), output.rstrip("/"))
    pending = [name for name in wanted if not run.files.exists(run.manifest_path(name))]
    kinds = sorted({kind for name in pending for kind in STANDARD_REPORTS[name].inputs})
    if missing := [
        kind for kind in kinds if not run.files.exists(f"{run.input_folder}/{kind}")
    ]:
        raise FileNotFoundError(f"{input_dir} lacks {', '.join(missing)}")
    run.claim()
    log.info("%d of %d reports are still to be written", len(pending), len(wanted))

    tables = run_concurrently(
        spark, *(partial(run.table, kind, strict) for kind in kinds)
    )
    run_concurrently(
        spark,
        *(partial(run.finish, name, dict(zip(kinds, tables))) for name in pending),
    )
    entries = [run.files.read_json(run.manifest_path(name)) for name in wanted]
    rows = [(entry["report"], entry["n_rows"]) for entry in entries]
    return create_small_df(spark, rows, "report string, n_rows bigint")
