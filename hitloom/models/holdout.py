"""Deterministic train/test split of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.schema import DOUBLE_COLUMNS


def prepare_examples(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests with their ``family`` and numeric columns."""
    return deduplicate_requests(requests, browser_family(), *DOUBLE_COLUMNS)


def train_test_split(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return training and test examples, holding out the 25% of uuids that end in 0 to 3.

    Splitting on uuid keeps each request in the same set as the table grows, and prevents
    duplicates from leaking between the sets.
    """
    is_test = F.substring("uuid", -1, 1).isin(*"0123")
    return prepare_examples(requests.filter(~is_test)), prepare_examples(
        requests.filter(is_test)
    )
