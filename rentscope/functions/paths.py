"""Dataset, snapshot date and file names from landing paths and download links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# landing/<dataset>/<yyyy-MM-dd>/<file>: the city slug and the snapshot day.
LANDING_PATH = r"landing/([^/]+)/([^/]+)/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dataset_from_source(c: Column | str) -> Column:
    """The city slug: the path piece right after ``landing/``; NULL if there is none."""
    d = F.regexp_extract(_col(c), LANDING_PATH, 1)
    return F.when(d != "", d)


def snapshot_date_from_source(c: Column | str) -> Column:
    """The snapshot day: the piece after the slug, parsed as ``yyyy-MM-dd``."""
    s = F.regexp_extract(_col(c), LANDING_PATH, 2)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def snapshot_date_from_href(c: Column | str, index: int = 6) -> Column:
    """The piece at 0-based ``index`` of a link split on '/', as a valid date, else NULL.

    For ``http://host/country/state/slug/2019-12-04/data/listings.csv.gz`` index 6 is the day.
    """
    piece = F.try_element_at(F.split(_col(c), "/"), F.lit(index + 1))
    return F.when(piece.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(piece, "yyyy-MM-dd"))


def snapshot_file_name(date_col: Column | str) -> Column:
    """The staged file name of a snapshot: ``<yyyy-MM-dd>.csv``."""
    return F.concat(F.date_format(_col(date_col), "yyyy-MM-dd"), F.lit(".csv"))
