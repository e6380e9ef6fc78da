"""Map names that are invalid as file or folder names to path-safe surrogates.

A surrogate consists of a readable prefix, a tilde and the name's SHA-256 digest. It is deterministic,
so tasks and later runs compute the same value without coordination. Only the reverse mapping needs a
lookup table, which is stored as a hidden dictionary in the same folder.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import quote, text
from barloom.operators.cleaning import with_expressions
from barloom.workspace import path_exists

MAX_NAME_BYTES = 255
PREFIX_CHARS = 32

# Matches empty names, names that look like surrogates, and invisible characters that paths reject or normalise.
_ALWAYS_SURROGATE_PATTERN = r"\A\z|~[0-9a-f]{64}|[\p{Cc}\p{Z}&&[^ ]]"
# Fast path: printable ASCII without a tilde never matches the pattern above and is much cheaper to check.
_PLAIN_ASCII_PATTERN = r"\A[ -}]++\z"


def to_storage_name(name: str, fits: str, suffix: str = "''") -> str:
    """Return a SQL expression for `name` if the condition `fits` holds, otherwise for its surrogate plus `suffix`.

    A name that already looks like a surrogate gets its own surrogate to prevent collisions.
    """
    prefix = f"regexp_replace(left({name}, {PREFIX_CHARS}), '[^A-Za-z0-9]', '-')"
    surrogate = f"{prefix} || '~' || sha2({name}, 256) || {suffix}"
    is_allowed = f"{name} RLIKE {text(_PLAIN_ASCII_PATTERN)} OR NOT {name} RLIKE {text(_ALWAYS_SURROGATE_PATTERN)}"
    return f"IF(({fits}) AND ({is_allowed}), {name}, {surrogate})"


class NameDictionary:
    """A folder's lookup table from `surrogate` to original `name`. Folders without surrogates have none.

    The table is append-only. Writers record entries before writing data, so every surrogate in the
    folder has an entry even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/_dictionary/names"

    def record(self, pairs: DataFrame) -> None:
        """Append any new surrogate mappings from rows of (stored name, original name)."""
        new_entries = (
            pairs.toDF("surrogate", "name").filter("surrogate != name").distinct()
        )
        if (existing_entries := self._entries()) is not None:
            new_entries = new_entries.join(existing_entries, "surrogate", "left_anti")
        if not new_entries.isEmpty():
            new_entries.write.parquet(self.path, mode="append")

    def restore(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace surrogates in a column with their original names. Spark broadcasts the dictionary if it is small."""
        if (entries := self._entries()) is None:
            return rows
        entries = entries.toDF("_surrogate", "_name")
        joined = rows.join(
            entries, rows[quote(column)] == entries["_surrogate"], "left"
        )
        return with_expressions(
            joined, {column: f"coalesce(_name, {quote(column)})"}
        ).drop(*entries.columns)

    def _entries(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return (
            self.spark.read.schema("surrogate string, name string")
            .parquet(self.path)
            .distinct()
        )
