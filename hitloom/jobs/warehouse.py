"""A star schema for requests, with surrogate keys that are stable across loads."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy
from hitloom.operators.dedupe import deduplicate_requests, first_message_per_key
from hitloom.operators.joins import lookup_join, prefilter_by_keys
from hitloom.schema import REQUEST_COLUMNS, REQUEST_TYPES
from hitloom.sources.outputs import AppendOnlyDirectory
from hitloom.sources.scratch import temporary_tables

# Maps each dimension to the request column that is its natural key.
DIMENSIONS = {"agent": "user_agent", "client": "ip", "origin": "origin"}

_DIMENSION_KEYS = [f"{name}_key" for name in DIMENSIONS]
_FACT_TYPES = {
    **{
        name: data_type
        for name, data_type in REQUEST_TYPES.items()
        if name not in DIMENSIONS.values()
    },
    "load_no": "int",
    **dict.fromkeys(_DIMENSION_KEYS, "bigint"),
}


class Warehouse:
    """A ``facts`` table with one row per uuid, plus agent, client and origin ``dimensions``.

    Each dimension has one member per distinct value, including null. A load appends new dimension
    members before new facts, so it is idempotent and safe to retry after an interruption. All four
    tables are plain Parquet directories.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _FACT_TYPES.items()
        )
        self.facts = AppendOnlyDirectory(spark, f"{path}/facts", schema)
        self.dimensions = {
            name: AppendOnlyDirectory(
                spark, f"{path}/{name}s", f"{name}_key bigint, {column} string"
            )
            for name, column in DIMENSIONS.items()
        }

    def load_requests(self, requests: DataFrame, load_no: int) -> None:
        """Load the stored requests whose uuid is not yet in the fact table."""
        self._load(deduplicate_requests(requests), load_no)

    def load_messages(
        self, envelopes: DataFrame, ingest_policy: IngestPolicy, load_no: int
    ) -> None:
        """Load a topic's new requests, using the first valid message for each uuid."""
        content_columns = [name for name in REQUEST_COLUMNS if name != "uuid"]
        with ingest_policy.receive(envelopes, REQUEST_COLUMNS) as messages:
            self._load(
                first_message_per_key(messages, ["uuid"], content_columns), load_no
            )

    def read(self) -> DataFrame:
        """Return the facts denormalized into requests, with ``load_no`` and the surrogate keys."""
        joined = facts = self.facts.read()
        for name, dimension in self.dimensions.items():
            joined = lookup_join(
                joined, dimension.read(), [f"{name}_key"], "uuid", asked_by=facts
            )
        return joined.select(*REQUEST_COLUMNS, "load_no", *_DIMENSION_KEYS)

    def check(self, facts: DataFrame) -> None:
        """Raise unless every foreign key in ``facts`` matches exactly one dimension member."""

        def find_invalid_keys(name: str) -> DataFrame:
            key = f"{name}_key"
            unique_keys = (
                self.dimensions[name]
                .read()
                .groupBy(key)
                .count()
                .filter(F.col("count") == 1)
            )
            unmatched = facts.select(key).distinct().join(unique_keys, key, "left_anti")
            return unmatched.select(F.lit(name), key)

        for name, key in reduce(
            DataFrame.union, map(find_invalid_keys, DIMENSIONS)
        ).take(1):
            raise RuntimeError(f"the {name} key {key} does not find exactly one member")

    def _load(self, requests: DataFrame, load_no: int) -> None:
        with temporary_tables() as write_temp:
            new_requests = write_temp(requests)
            if self.facts.exists():
                existing_facts = prefilter_by_keys(
                    self.facts.read(), new_requests, "uuid"
                )
                new_requests = write_temp(
                    new_requests.join(existing_facts, "uuid", "left_anti")
                )

            # Wrap natural keys in structs to make the joins null-safe, so null user agents also match.
            natural_keys = {
                f"{name}_text": F.struct(column) for name, column in DIMENSIONS.items()
            }
            facts = new_requests = new_requests.withColumns(
                {"load_no": F.lit(load_no), **natural_keys}
            )
            for name in DIMENSIONS:
                members = self._with_new_members(name, new_requests)
                facts = lookup_join(
                    facts, members, [f"{name}_text"], "uuid", asked_by=new_requests
                )
            appended_facts = self.facts.append(facts.select(*_FACT_TYPES))
        self.check(appended_facts)

    def _with_new_members(self, name: str, requests: DataFrame) -> DataFrame:
        dimension = self.dimensions[name]
        surrogate_key = f"{name}_key"
        natural_key = f"{name}_text"

        def read_members() -> DataFrame:
            return dimension.read().select(
                surrogate_key, F.struct(DIMENSIONS[name]).alias(natural_key)
            )

        new_members = requests.select(natural_key).distinct()
        max_key = 0
        if dimension.exists():
            new_members = new_members.join(read_members(), natural_key, "left_anti")
            max_key = read_members().agg(F.max(surrogate_key)).first()[0] or 0
        # Surrogate keys are assigned per partition, which avoids a sort but leaves gaps.
        new_key = (max_key + 1 + F.monotonically_increasing_id()).alias(surrogate_key)
        dimension.append(new_members.select(new_key, f"{natural_key}.*"))
        return read_members()
