"""Daily run orchestration: load silver, then gold, with retries and support for resuming interrupted runs."""

import datetime
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from faultline.plans import gold, silver
from faultline.session import run_concurrently
from faultline.sources.warehouse import Warehouse
from faultline.tables import (
    GOLD_ASSETS,
    GOLD_FACT,
    SILVER_EQUIPMENTS,
    SILVER_LOGS,
    SILVER_RELATION,
    Table,
)

logger = logging.getLogger(__name__)

Loads = Mapping[Table, Callable[[Warehouse], None]]

LAYERS = ("silver", "gold")
RETRIES = 2
RETRY_DELAY_SECONDS = 120


def build_equipment_loads(register_path: str) -> Loads:
    """Return the equipment loads: JSON lines to the silver register, then to the asset dimension."""
    return {
        SILVER_EQUIPMENTS: partial(silver.load_equipments, location=register_path),
        GOLD_ASSETS: gold.load_assets,
    }


def build_sensor_loads(logs_path: str, relation: str) -> Loads:
    """Return the sensor loads: log files and the relation export to silver, then to the fact table."""
    return {
        SILVER_LOGS: partial(silver.load_failure_logs, folder=logs_path),
        SILVER_RELATION: partial(silver.load_relation, location=relation),
        GOLD_FACT: gold.load_fact,
    }


def build_all_loads(logs_path: str, relation: str, register_path: str) -> Loads:
    """Return the sensor and equipment loads, which together populate all five tables."""
    return {
        **build_sensor_loads(logs_path, relation),
        **build_equipment_loads(register_path),
    }


def generate_run_id() -> str:
    """Generate a unique, chronologically sortable run ID from the current UTC time."""
    return f"{datetime.datetime.now(datetime.UTC):%Y%m%d-%H%M%S-%f}"


@dataclass(frozen=True)
class DailyRun:
    """A resumable pipeline run identified by ``run_id``, usually the date.

    Completed loads are checkpointed in the warehouse. Executing the same ID again, from any process,
    starts a new attempt that runs only the pending loads; a new ID reloads everything.
    """

    warehouse: Warehouse
    run_id: str
    retries: int = RETRIES
    retry_delay_seconds: float = RETRY_DELAY_SECONDS

    def execute(self, loads: Loads) -> None:
        """Run the loads layer by layer, concurrently within a layer. The run fails if a load exhausts its retries."""
        storage = self.warehouse.storage
        attempt = storage.count_matches(f"{self._folder}/attempts/*.json") + 1
        storage.write_note(
            f"{self._folder}/attempts/{attempt}.json",
            {"tables": [table.name for table in loads]},
        )

        for layer in LAYERS:
            pending = [
                table
                for table in loads
                if table.layer == layer and self.finished_attempt(table) is None
            ]
            run_concurrently(
                self.warehouse.spark,
                *(
                    partial(self._load, table, loads[table], attempt)
                    for table in pending
                ),
            )

    def finished_attempt(self, table: Table) -> int | None:
        """Return the 1-based attempt in which this run loaded the table, or None if it is still pending."""
        checkpoint = self.warehouse.storage.read_note(self._record(table))
        return None if checkpoint is None else checkpoint["attempt"]

    def _load(
        self, table: Table, load: Callable[[Warehouse], None], attempt: int
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                load(self.warehouse)
                break
            except Exception:
                if retries_left == 0:
                    raise
                logger.warning(
                    "Loading %s failed; retries left: %d",
                    table.name,
                    retries_left,
                    exc_info=True,
                )
                time.sleep(self.retry_delay_seconds)
        self.warehouse.storage.write_note(self._record(table), {"attempt": attempt})

    def _record(self, table: Table) -> str:
        return f"{self._folder}/finished/{table.name}.json"

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.root}/_runs/{self.run_id}"
