"""Schemaless JSON accessors that distinguish missing keys from nulls and numbers from strings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Json:
    """Accessor for the value at `path` in a variant column. Reads never raise on any value."""

    root: Column | str
    path: str = "$"

    def __getitem__(self, key: str) -> "Json":
        return Json(self.root, f"{self.path}.{key}")

    def cast(self, data_type: str) -> Column:
        """Cast the value to a Spark type; parts that cannot be cast become null."""
        return F.try_variant_get(self.root, self.path, data_type)

    def text(self) -> Column:
        """Return strings unquoted and other values as JSON text; null if missing or null."""
        return self.cast("string")

    def string(self) -> Column:
        """Return the value if it is a string, otherwise null."""
        return self.cast("binary").cast("string")

    def number(self) -> Column:
        """Return a number or integer string as a double; null for any other value."""
        is_numeric = F.when(self.is_string(), self.string().rlike(r"\A *[+-]?\d+ *\z"))
        return F.when(
            is_numeric.otherwise(self.is_number()), self.text().try_cast("double")
        )

    def literal(self) -> Column:
        """Serialize the value as JSON, with strings quoted; null only if missing."""
        return F.to_json(self.root if self.path == "$" else self.cast("variant"))

    def is_present(self) -> Column:
        return F.isnotnull(self.cast("variant"))

    def is_string(self) -> Column:
        """Check for a string using a cheap cast: only JSON strings can be cast to binary."""
        return F.isnotnull(self.cast("binary"))

    def is_number(self) -> Column:
        return self.literal().rlike(r"^-?\d")

    def is_blank(self) -> Column:
        """Check whether the value is missing, null, false, zero or empty."""
        blank_literals = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
        return F.coalesce(self.literal().isin(*blank_literals), F.lit(True))

    def is_object(self) -> Column:
        return F.isnotnull(self.cast("struct<>"))

    def has_members(self) -> Column:
        """Check whether the value is an object with at least one key."""
        key_count = F.array_size(F.map_keys(self.cast("map<string,struct<>>")))
        return F.coalesce(key_count, F.lit(0)) > 0

    def length(self) -> Column:
        """Return the array length, or null if the value is not an array."""
        return F.array_size(self.cast("array<struct<>>"))


def custom_field(document: Json, name: str) -> Column:
    """Return the value of an envelope document's first custom text field called `name`."""
    fields = document["customFields.textCustomFields"].cast(
        "array<struct<name:string,value:string>>"
    )
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]
