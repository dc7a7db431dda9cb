"""Arrow batches inside a task."""

from collections.abc import Iterator

import pyarrow as pa

from driftwell.session import register_module_by_value

register_module_by_value(__name__)


def rebatch(batches: Iterator[pa.RecordBatch], run_rows: int) -> Iterator[pa.Table]:
    """The batches put together into tables of about ``run_rows`` rows."""
    for first in batches:
        run = pa.Table.from_batches([first])
        while run.num_rows < run_rows and (batch := next(batches, None)) is not None:
            run = pa.Table.from_batches([*run.to_batches(), batch])
        yield run
