"""All jobs and reports, exposed as `(spark, data_dir) -> DataFrame` functions over a directory of shop tables.

Keyword defaults suit a dataset ending in June 2024, and the clock is fixed to make runs reproducible.
Jobs never modify `data_dir`: they write to `out` or to a new scratch directory.
`sql/` contains equivalent DuckDB queries for validating the results independently.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordertide.queries import (
    analytics,
    audits,
    capturing,
    history,
    monitoring,
    shop,
    streams,
    upkeep,
)
