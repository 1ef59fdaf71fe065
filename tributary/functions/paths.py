"""Facts read off a landing file path.

Landing files live under ``<root>/<system>/<entity>/yyyy/MM/dd/<file>``.  The
system folder names the record source and the first ``/yyyy/MM/dd/`` run of
the path names the snapshot (source) date.  A path without a date, such as a
manual fix folder, has a NULL source date instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.keys import col_of

DATE_IN_PATH = r"/(\d{4}/\d{2}/\d{2})/"


def path_date(path: Column | str) -> Column:
    """Date of the first ``/yyyy/MM/dd/`` in a path, else NULL."""
    found = F.regexp_extract(col_of(path), DATE_IN_PATH, 1)
    return F.when(found == "", F.lit(None).cast("date")).otherwise(
        F.try_to_date(found, "yyyy/MM/dd")
    )


def path_system(path: Column | str, root_name: str = "landing") -> Column:
    """The folder right below the landing root: the source system."""
    pattern = rf"(?:^|/){root_name}/([^/]+)/"
    found = F.regexp_extract(col_of(path), pattern, 1)
    return F.when(found == "", F.lit(None).cast("string")).otherwise(found)


def path_entity(path: Column | str, root_name: str = "landing") -> Column:
    """The folder two levels below the landing root: the entity."""
    pattern = rf"(?:^|/){root_name}/[^/]+/([^/]+)/"
    found = F.regexp_extract(col_of(path), pattern, 1)
    return F.when(found == "", F.lit(None).cast("string")).otherwise(found)


def file_name(path: Column | str) -> Column:
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)
