"""End-to-end load from input files to the gold star schema, in resumable stages."""

import logging
from collections.abc import Callable, Mapping

from onblock.plans.bronze import ingest
from onblock.plans.catalog import create_layers
from onblock.plans.gold import build_dimensions, build_facts
from onblock.plans.silver import clean
from onblock.sources import files
from onblock.sources.csv_files import CsvFolder
from onblock.sources.folder import TableSource
from onblock.sources.layers import Lakehouse

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]


def build_transform_stages(
    bronze: TableSource, lakehouse: Lakehouse, strict: bool = False
) -> Stages:
    """Return the stages that build the star schema from the given bronze tables."""
    _, silver, gold = lakehouse
    return {
        "silver": lambda: clean(bronze, silver, strict),
        "dimensions": lambda: build_dimensions(silver, gold),
        "facts": lambda: build_facts(silver, gold),
    }


def build_all_stages(
    inputs: CsvFolder, lakehouse: Lakehouse, strict: bool = False
) -> Stages:
    """Return the stages that build the star schema from input files."""
    return {
        "catalog": lambda: create_layers(lakehouse),
        "bronze": lambda: ingest(inputs, lakehouse.bronze),
        **build_transform_stages(lakehouse.bronze, lakehouse, strict),
    }


def run_stages(
    stages: Stages,
    lakehouse: Lakehouse,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Run stages in order, stopping at the first failure, and return the names of those executed.

    With a `run_id`, each completed stage gets a marker file next to the gold tables. Rerunning with
    that id resumes at the first incomplete stage; a new id starts from the beginning.
    """
    if stop_after is not None and stop_after not in stages:
        raise ValueError(f"No stage {stop_after!r}; the stages are {', '.join(stages)}")
    gold, executed_stages = lakehouse.gold, []
    for name, stage in stages.items():
        marker_path = f"{gold.location}/_runs/{run_id}/{name}"
        if run_id and files.exists(gold.spark, marker_path):
            log.info("Stage %s of run %s is already finished", name, run_id)
        else:
            log.info("Starting stage %s", name)
            stage()
            executed_stages.append(name)
            if run_id:
                files.write_marker(gold.spark, marker_path)
        if name == stop_after:
            break
    return executed_stages


def load_layers(
    inputs: CsvFolder,
    lakehouse: Lakehouse,
    run_id: str | None = None,
    stop_after: str | None = None,
    strict: bool = False,
) -> list[str]:
    """Create the catalog, ingest, clean and build the star schema. See `run_stages` for restarts."""
    return run_stages(
        build_all_stages(inputs, lakehouse, strict), lakehouse, run_id, stop_after
    )
