"""Configuration for the jobs that build a stored report from feed directories."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tillsift.functions.periods import REPORT_YEAR

# Maps each setting to its (section, key) in the config file.
CONFIG_KEYS = {
    "orders_path": ("paths", "pedidos"),
    "payments_path": ("paths", "pagamentos"),
    "output_path": ("paths", "output"),
    "order_options": ("file_options", "pedidos_csv"),
    "payment_options": ("file_options", "pagamentos_json"),
    "year": ("regras_negocio", "ano_referencia"),
    "zone": ("regras_negocio", "fuso_horario"),
}


@dataclass(frozen=True)
class ReportSettings:
    """Input and output paths, reader options and reporting year for a report job.

    The options are Spark CSV and JSON reader options, such as ``sep`` and ``header``. ``zone``
    is the time zone used for year boundaries.
    """

    orders_path: str
    payments_path: str
    output_path: str
    year: int = REPORT_YEAR
    zone: str = "UTC"
    order_options: Mapping[str, Any] = field(default_factory=dict)
    payment_options: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_sections(
        cls, sections: Mapping[str, Any], **overrides: Any
    ) -> "ReportSettings":
        """Build settings from a parsed config. Overrides take precedence; options merge by key."""
        values = {
            name: value
            for name, (section, key) in CONFIG_KEYS.items()
            if (value := (sections.get(section) or {}).get(key)) is not None
        }
        for name, value in overrides.items():
            if isinstance(value, Mapping):
                values[name] = {**values.get(name, {}), **value}
            elif value is not None:
                values[name] = value
        if missing := [
            name
            for name in CONFIG_KEYS
            if name.endswith("_path") and name not in values
        ]:
            raise ValueError(f"Missing settings: {', '.join(missing)}.")
        return cls(**values)
