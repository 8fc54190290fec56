"""A job refuses to run on too little data. The query around it answers with no rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import NotEnoughData
from cohortlab.runtime import create_small_df

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def empty_on_insufficient_data(schema: str) -> Callable[[Query], Query]:
    """Give a query these columns, and no rows if there is nothing to rank or train on. The reason is logged."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, folder: str) -> DataFrame:
            empty = create_small_df(spark, [], schema)
            try:
                return query(spark, folder).select(*empty.columns)
            except NotEnoughData as reason:
                log.warning("%s has no rows: %s", query.__name__, reason)
                return empty

        return guarded

    return decorate
