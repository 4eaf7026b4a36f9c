"""The blank-email quality gate. Too many missing emails indicate a broken load, which should block downstream builds."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, count_if, try_divide, when

from tillhouse.functions.text import is_blank

log = logging.getLogger(__name__)

# Maximum percentage of customers allowed to have a blank email.
MAX_BLANK_PERCENT = 1

PASS, FAIL, SKIPPED = "pass", "fail", "skipped"


def evaluate_email_gate(customers: DataFrame, *group_by: Column | str) -> DataFrame:
    """Evaluate the gate on `customers` in a single scan, either overall or per `group_by` group.

    `status` uses integer arithmetic, so a ratio exactly at the threshold passes. An empty table is skipped.
    """
    row_count = count("*")
    blank_count = count_if(is_blank("email"))
    return customers.groupBy(*group_by).agg(
        row_count.alias("total_count"),
        blank_count.alias("null_count"),
        try_divide(blank_count, row_count).alias("null_ratio"),
        when(row_count == 0, SKIPPED)
        .when(blank_count * 100 > row_count * MAX_BLANK_PERCENT, FAIL)
        .otherwise(PASS)
        .alias("status"),
    )


def log_gate_result(table_name: str, result: Row) -> str:
    """Log and return a message describing a row from `evaluate_email_gate`. Failures are logged as errors."""
    if result.status == SKIPPED:
        message = f"{table_name} is empty, so the email gate was skipped"
    else:
        comparison = "above" if result.status == FAIL else "within"
        message = f"{result.null_ratio:.2%} of {table_name} lack an email, {comparison} the limit of {MAX_BLANK_PERCENT}%"
    log.log(logging.ERROR if result.status == FAIL else logging.INFO, "%s", message)
    return message
