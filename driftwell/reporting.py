"""Job progress reporting through the ``driftwell`` logger."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from driftwell.operators.profile import preview
from driftwell.sources.tables import replace_table

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 50

# Wide enough for the path of a sensor file.
MAX_LOGGED_WIDTH = 300


@contextmanager
def reports_on_console() -> Iterator[None]:
    """Log job reports to stderr while the context is active."""
    logger = logging.getLogger("driftwell")
    handler = logging.StreamHandler()
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    previous_level = logger.level
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)
    try:
        yield
    finally:
        logger.setLevel(previous_level)
        logger.removeHandler(handler)


def log_table(title: str, summary_df: DataFrame) -> None:
    """Log the first rows of a summary table. Nothing is computed if INFO logging is disabled."""
    if log.isEnabledFor(logging.INFO):
        rows = summary_df.limit(MAX_LOGGED_ROWS + 1).toArrow().to_pandas()
        suffix = "\n(and more)" if len(rows) > MAX_LOGGED_ROWS else ""
        log.info(
            "%s:\n%s%s",
            title,
            rows[:MAX_LOGGED_ROWS].to_string(
                index=False, max_colwidth=MAX_LOGGED_WIDTH
            ),
            suffix,
        )


def report_table(title: str, summary_df: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with the full summary, then log its first rows and location."""
    log_table(f"{title} (stored in {path})", replace_table(summary_df, path))


def log_input(df: DataFrame, order_by: Sequence[str]) -> None:
    """Log an input's row count, its schema, and its first rows sorted by ``order_by``."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Read %d rows with the schema\n%s",
            df.count(),
            df.schema.treeString().rstrip(),
        )
        log_table("First rows", preview(df, order_by))
