"""Reading counts observed while a DataFrame is written."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation

#: What Spark raises when an observation ended without metrics.
NO_METRICS = "java.lang.AssertionError"


def observed_count(observation: Observation, name: str) -> int | None:
    """The observed value, or None when no metrics were collected.

    Adaptive execution may drop the observing node when its input turns out
    to be empty at run time; no metrics then means no rows.  Any other failure
    is raised, so a load never reports 0 rows for rows that it wrote.
    """
    try:
        value = observation.get.get(name)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != NO_METRICS:
            raise
        return None
    return None if value is None else int(value)
