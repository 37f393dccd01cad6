"""Load and validate the JSON settings file for the export jobs."""

import json
from dataclasses import MISSING, dataclass, fields
from pathlib import Path

from pyspark.sql import SparkSession

from stocktake.files import read_text
from stocktake.sources.inventory import FILE_FORMATS


class SettingsError(ValueError):
    """Raised when the settings are missing, invalid or incomplete."""


@dataclass(frozen=True)
class Settings:
    """Input and output settings for an export. Paths may be URIs on any Hadoop file system."""

    data_path: str
    output_path: str
    data_format: str = "parquet"
    truncate_each_mount: bool = False
    verbose: bool = False

    def __post_init__(self):
        for field in fields(self):
            value = getattr(self, field.name)
            if not isinstance(value, field.type) or value == "":
                expected = (
                    "true or false" if field.type is bool else "text that is not empty"
                )
                raise SettingsError(f"setting '{field.name}' must be {expected}")
        if self.data_format not in FILE_FORMATS:
            raise SettingsError(f"setting 'data_format' must be one of {FILE_FORMATS}")


def load_settings(spark: SparkSession, path: str | Path) -> Settings:
    """Read and validate a settings file."""
    try:
        config = json.loads(read_text(spark, path))
    except OSError as error:
        raise SettingsError(f"cannot read the settings file '{path}'") from error
    except ValueError as error:
        raise SettingsError(f"settings '{path}' are not valid JSON: {error}") from error
    if not isinstance(config, dict):
        raise SettingsError(f"settings '{path}' must be a JSON object")

    required_keys = {
        field.name for field in fields(Settings) if field.default is MISSING
    }
    if missing_keys := sorted(required_keys - config.keys()):
        raise SettingsError(f"settings '{path}' lack {', '.join(missing_keys)}")
    if unknown_keys := sorted(
        config.keys() - {field.name for field in fields(Settings)}
    ):
        raise SettingsError(
            f"settings '{path}' hold unknown keys: {', '.join(unknown_keys)}"
        )
    return Settings(**config)
