"""DataFrame-to-DataFrame operators that compose with ``DataFrame.transform``."""

from isotherm.operators.ordering import cluster_by_key, shard_of, with_position
from isotherm.operators.readings import (
    FIELDS,
    readings,
    split_fields,
    temperature_rows,
    typed_values,
    with_year,
)
from isotherm.operators.summaries import (
    STORED,
    SUMMARY,
    distinct_stored,
    measure_slots,
    series,
    summarize,
    with_means,
)

__all__ = [
    "FIELDS",
    "STORED",
    "SUMMARY",
    "cluster_by_key",
    "distinct_stored",
    "measure_slots",
    "readings",
    "series",
    "shard_of",
    "split_fields",
    "summarize",
    "temperature_rows",
    "typed_values",
    "with_means",
    "with_position",
    "with_year",
]
