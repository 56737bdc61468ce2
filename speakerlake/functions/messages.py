"""Formatting and parsing of version messages in the package store."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from speakerlake.functions.times import format_utc_timestamp

METRICS = ("accuracy", "precision", "recall", "loss")

# These formats must stay compatible with existing versions in the store. Training messages begin
# with the run's start time, and the metric values follow the order of METRICS.
DATA_MESSAGE = "From commit: %s"
INITIAL_MESSAGE = "%s -- initial storage before eval"
EVAL_MESSAGE = "%s -- eval acc: %s, pre: %s, rec: %s, loss: %s"
VERSION_LINE = "hash: %s -- message: '%s'"

_TIMESTAMP_PATTERN = r"((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)"
_METRIC_PATTERN = r"(?:(\d+\.\d{5})|nan)"
_INITIAL_PATTERN = rf"\A{INITIAL_MESSAGE % _TIMESTAMP_PATTERN}\z"
_EVAL_PATTERN = (
    rf"\A{EVAL_MESSAGE % (_TIMESTAMP_PATTERN, *[_METRIC_PATTERN] * len(METRICS))}\z"
)


def data_message(revision: str) -> str:
    return DATA_MESSAGE % revision


def initial_message() -> Column:
    """Format the message for a model stored before evaluation, from the `started_at` column."""
    return F.format_string(INITIAL_MESSAGE, format_utc_timestamp("started_at"))


def eval_message() -> Column:
    """Format the message for an evaluated model, from `started_at` and the metric columns."""
    formatted_metrics = [
        F.expr(
            f"if({name} IS NULL OR isnan({name}), 'nan', printf('%.5f', bround({name}, 5)))"
        )
        for name in METRICS
    ]
    return F.format_string(
        EVAL_MESSAGE, format_utc_timestamp("started_at"), *formatted_metrics
    )


def version_line() -> Column:
    """Format one line of a version listing, from `top_hash` and `message`."""
    return F.format_string(
        VERSION_LINE, "top_hash", F.coalesce("message", F.lit("None"))
    )


def parse_training_message() -> dict[str, Column]:
    """Parse the `message` column into `started_at`, `evaluated` and the metric columns.

    `started_at` is null unless a training run wrote the message. A `nan` metric is parsed as null.
    """
    message = F.col("message")
    timestamp = F.expr(
        "try_cast(concat(substring_index(message, ' ', 1), 'Z') AS timestamp)"
    )
    is_evaluated = message.rlike(_EVAL_PATTERN) & timestamp.isNotNull()
    return {
        "started_at": F.when(is_evaluated | message.rlike(_INITIAL_PATTERN), timestamp),
        "evaluated": is_evaluated,
        **{
            name: F.when(
                is_evaluated,
                F.regexp_extract(message, _EVAL_PATTERN, group).try_cast("double"),
            )
            for group, name in enumerate(METRICS, start=2)
        },
    }
