"""The daily job: load the raw tables, apply the blank-email gate, build the models and run the data tests.

A failure blocks downstream steps without rolling anything back. A bad load therefore stays in the raw layer for
inspection while readers keep the last good marts, and failed tests leave the marts published. Every step is
idempotent, so rerun the job to recover from any interruption.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.loads.cursor import orders_cursor
from tillhouse.loads.incremental import (
    load_new_order_items,
    reload_all_orders,
    store_new_orders,
)
from tillhouse.loads.raw import ensure_raw_tables, full_refresh
from tillhouse.models.marts import LINE_COUNTS, MARTS, Mart, with_order_values
from tillhouse.plans.build import mart_totals, publish_mart, publish_staging
from tillhouse.quality import gate
from tillhouse.quality.suite import SuiteFailed, ValueCounts, require_passed, run_suite
from tillhouse.schemas import (
    COUNT,
    MONEY,
    RAW_CUSTOMERS,
    RAW_ORDER_ITEMS,
    RAW_TABLE_SPECS,
    TEXT,
    schema,
)
from tillhouse.sources.filesystem import StorageDirectory
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.shop import Shop, open_shop_source
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

OK, FAILED, BLOCKED = "ok", "failed", "blocked"
GATE, TESTS = "email_gate", "tests"
STEP_NAMES = (
    *(spec.name for spec in RAW_TABLE_SPECS.values()),
    GATE,
    *(mart.spec.name for mart in MARTS),
    TESTS,
)

_REPORT_SCHEMA = schema(
    step=TEXT, status=TEXT, row_count=COUNT, revenue=MONEY, detail=TEXT
)


@dataclass(frozen=True)
class LoadPolicy:
    """Load strategy for the two large tables. The default appends new orders and fully refreshes order items.

    `reload_orders` fully refreshes orders instead, and `lookback_days` reloads those in the lookback window.
    `new_lines_only` loads items only for new orders and that window, so load cost does not grow with the shop's history.
    """

    reload_orders: bool = False
    lookback_days: int | None = None
    new_lines_only: bool = False


@dataclass(frozen=True)
class StepResult:
    """The outcome of a step. `row_count` counts table rows, blank emails (gate) or failures (data tests)."""

    name: str
    status: str
    row_count: int | None = None
    revenue: Decimal | None = None
    detail: str = ""


class RunFailed(RuntimeError):
    """Raised when a step of the daily job fails. `steps` holds the results of all steps."""

    def __init__(self, steps: Sequence[StepResult]):
        super().__init__(
            "; ".join(
                f"{step.name}: {step.detail}" for step in steps if step.status == FAILED
            )
        )
        self.steps = list(steps)


class DataQualityFailed(RunFailed):
    """Raised when the job ran without errors but the data failed the gate or tests. A retry alone will not help."""


def run_daily(
    spark: SparkSession,
    source: str | Shop,
    warehouse: str,
    policy: LoadPolicy = LoadPolicy(),
) -> list[StepResult]:
    """Update the warehouse at path `warehouse` from `source`, a JDBC URL or a directory.

    Returns the step results, or raises `RunFailed` containing them.
    """
    return DailyRun(
        open_shop_source(spark, source), Warehouse(spark, warehouse), policy
    ).run()


def report_to_dataframe(spark: SparkSession, steps: Sequence[StepResult]) -> DataFrame:
    """Convert step results to a DataFrame with one row per step."""
    return create_literal_df(spark, map(astuple, steps), _REPORT_SCHEMA)


class DailyRun:
    """A single run of the daily job. State from earlier runs comes only from the warehouse."""

    def __init__(
        self, shop: Shop, warehouse: Warehouse, policy: LoadPolicy = LoadPolicy()
    ):
        self._shop = shop
        self._warehouse = warehouse
        self._policy = policy
        self._newest_order: datetime | None = None
        self._models: dict[str, DataFrame] = {}
        self._counted: ValueCounts = {}
        self._steps = {name: StepResult(name, BLOCKED) for name in STEP_NAMES}
        self._errors: list[BaseException] = []

    def run(self) -> list[StepResult]:
        """Run the stages in order until one fails. Return the step results, or raise `RunFailed` containing them."""
        stages = (
            self.load_raw_tables,
            self._save_cursor,
            self._apply_gate,
            self._build_models,
            self._test_models,
        )
        with scratch_scope(self._warehouse.spark):
            for stage in stages:
                if not self._has_failed():
                    stage()
        self._report_retired()
        steps = list(self._steps.values())
        if self._errors:
            raise RunFailed(steps) from self._errors[0]
        if self._has_failed():
            raise DataQualityFailed(steps)
        return steps

    def load_raw_tables(self) -> None:
        """Run the first stage: create any missing raw tables and load all four, without saving the cursor."""
        ensure_raw_tables(self._warehouse)
        loads = {
            spec.name: partial(self._load, table)
            for table, spec in RAW_TABLE_SPECS.items()
        }
        # Load new order items after orders, so the cursor never advances past an order placed between the two reads.
        load_new_items = (
            loads.pop(RAW_ORDER_ITEMS.name) if self._policy.new_lines_only else None
        )
        self._take(loads)
        if load_new_items and not self._has_failed():
            self._take({RAW_ORDER_ITEMS.name: load_new_items})

    def _save_cursor(self) -> None:
        if self._newest_order:
            orders_cursor(self._warehouse).save(self._newest_order)

    def _apply_gate(self) -> None:
        self._take({GATE: self._gate})

    def _build_models(self) -> None:
        staging = publish_staging(self._warehouse)
        self._models.update(staging)
        # If the shared aggregation fails, each mart attempts it independently and reports its own failure.
        sums_future = run_concurrently(
            self._warehouse.spark, {"sums": partial(with_order_values, staging)}
        )["sums"]
        inputs = staging if sums_future.exception() else sums_future.result()
        if LINE_COUNTS in inputs:
            self._counted = {("stg_order_items", "order_id"): inputs[LINE_COUNTS]}
        self._take(
            {mart.spec.name: partial(self._build, mart, inputs) for mart in MARTS}
        )

    def _test_models(self) -> None:
        self._take({TESTS: self._test})

    def _report_retired(self) -> None:
        if retired_paths := self._warehouse.retired():
            total_bytes = sum(
                StorageDirectory(self._warehouse.spark, path).size()
                for path in retired_paths
            )
            log.warning(
                "%d bytes in %d folders are no longer read; `retired` lists them",
                total_bytes,
                len(retired_paths),
            )

    def _take(self, steps: Mapping[str, Callable[[], StepResult]]) -> None:
        """Run independent steps concurrently and record each result."""
        for name, future in run_concurrently(self._warehouse.spark, steps).items():
            if error := future.exception():
                log.error("step %s failed", name, exc_info=error)
                self._errors.append(error)
                self._steps[name] = StepResult(
                    name, FAILED, detail=str(error).strip().partition("\n")[0]
                )
            else:
                self._steps[name] = future.result()

    def _has_failed(self) -> bool:
        return any(step.status == FAILED for step in self._steps.values())

    def _load(self, table: str) -> StepResult:
        observation = None
        if table == "orders" and self._policy.reload_orders:
            observation = Observation()
            self._newest_order = reload_all_orders(
                self._shop, self._warehouse, observation
            )
        elif table == "orders":
            lookback_days = self._policy.lookback_days
            prune_items = self._policy.new_lines_only
            self._newest_order = store_new_orders(
                self._shop, self._warehouse, lookback_days, prune_items
            )
        elif table == "order_items" and self._policy.new_lines_only:
            load_new_order_items(
                self._shop, self._warehouse, self._policy.lookback_days
            )
        else:
            observation = Observation()
            full_refresh(self._shop, self._warehouse, table, tally=observation)
        spec = RAW_TABLE_SPECS[table]
        return StepResult(
            spec.name,
            OK,
            (
                observation.get["row_count"]
                if observation
                else self._warehouse.read(spec).count()
            ),
        )

    def _gate(self) -> StepResult:
        result = gate.evaluate_email_gate(self._warehouse.read(RAW_CUSTOMERS)).first()
        status = FAILED if result.status == gate.FAIL else OK
        return StepResult(
            GATE,
            status,
            result.null_count,
            detail=gate.log_gate_result(RAW_CUSTOMERS.name, result),
        )

    def _build(self, mart: Mart, staging: Mapping[str, DataFrame]) -> StepResult:
        mart_df = self._models[mart.spec.name] = publish_mart(
            self._warehouse, mart, staging
        )
        return StepResult(mart.spec.name, OK, *mart_totals(mart, mart_df).first())

    def _test(self) -> StepResult:
        try:
            require_passed(run_suite(self._models, counted=self._counted))
        except SuiteFailed as error:
            log.error("%s", error)
            return StepResult(TESTS, FAILED, error.failures, detail=str(error))
        log.info("all data tests passed")
        return StepResult(TESTS, OK, 0)
