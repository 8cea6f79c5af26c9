"""Load input, layer and database settings from a TOML file."""

import os
import tomllib
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from onblock.sources.csv_files import CsvFolder
from onblock.sources.jdbc import Database
from onblock.sources.layers import Lakehouse, Layer


class SettingsError(ValueError):
    """Raised when a required setting is missing."""


@dataclass(frozen=True)
class Settings:
    """The sources and sinks that a settings file describes; see `settings.example.toml`."""

    spark: SparkSession
    sections: dict[str, dict[str, Any]]

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | Path) -> "Settings":
        return cls(spark, tomllib.loads(Path(path).read_text("utf-8")))

    @property
    def inputs(self) -> CsvFolder:
        return CsvFolder(
            self.spark,
            self._required("input", "path"),
            self._optional("input", "files", {}),
            self._optional("input", "multi_line", False),
            self._optional("input", "fractional_counts", False),
            self._optional("input", "as_delivered", False),
        )

    @property
    def lakehouse(self) -> Lakehouse:
        return Lakehouse(*map(self.layer, Lakehouse._fields))

    @property
    def warehouse(self) -> Database:
        """The warehouse database, which stores a star schema with its own surrogate keys."""
        return self._database("warehouse", "jdbc_url", "schema")

    def layer(self, name: str) -> Layer:
        """Return the bronze, silver or gold layer."""
        return Layer(
            self.spark,
            name,
            self._required(name, "location"),
            self._optional(name, "database", name),
            self.mirror(name) if self._optional(name, "mirror_jdbc_url") else None,
        )

    def mirror(self, layer: str) -> Database:
        """Return the database that mirrors a layer."""
        return self._database(layer, "mirror_jdbc_url", "mirror_schema")

    def _database(self, section: str, url_key: str, schema_key: str) -> Database:
        url = self._required(section, url_key)
        env_var = self._optional("jdbc", "password_variable")
        if env_var and env_var not in os.environ:
            raise SettingsError(
                f"The environment variable {env_var} should hold the password."
            )
        return Database(
            self.spark,
            url,
            self._optional("jdbc", "user"),
            os.environ[env_var] if env_var else None,
            self._optional("jdbc", "connections", Database.connections),
            self._optional("jdbc", "connector"),
            self._optional(section, schema_key),
        )

    def _optional(self, section: str, key: str, default: Any = None) -> Any:
        return self.sections.get(section, {}).get(key, default)

    def _required(self, section: str, key: str) -> Any:
        value = self._optional(section, key)
        if value is None:
            raise SettingsError(f"The settings lack `{key}` in section [{section}].")
        return value
