"""Configuration for the city that a directory covers."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class City:
    """City-specific settings not stored in a table, such as the calling code and names in searches and addresses."""

    name: str = "Quenda Maru"
    country: str = "Zelmaria"
    calling_code: str = "259"
    map_search_url: str = "https://maps.example/search/?api=1&query="

    def __post_init__(self) -> None:
        if not (self.name.strip() and self.country.strip()):
            raise ValueError("A city needs a name and a country")
        if not (self.calling_code.isascii() and self.calling_code.isdigit()):
            raise ValueError(
                f"The calling code must be digits only, not {self.calling_code!r}"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> City:
        """Load the ``spark.venuedex.city.<field>`` settings from the Spark config, falling back to the defaults."""
        return cls(
            *(
                spark.conf.get(f"spark.venuedex.city.{field.name}", field.default)
                for field in fields(cls)
            )
        )

    @property
    def vague_words(self) -> tuple[str, str]:
        """Keywords indicating that a neighborhood value refers to the whole city or country."""
        return self.name.split()[0].lower(), self.country.lower()
