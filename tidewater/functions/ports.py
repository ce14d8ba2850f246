"""Mapping free-text anchorage names to the known ports.

The rules come from the ``port_aliases`` table: ordered, case-insensitive
substring patterns, the lowest ``rule_order`` winning. They are folded into one
``CASE`` expression, which stays inside whole-stage code generation and needs
no join. Only case is ignored: accents, Unicode composition and white space
must match as written, so ``SAO MARCOS`` does not match ``são marcos``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_PORT = "Outros"

# Default rules (rule_order, pattern, port), used when no alias table is given.
DEFAULT_RULES = (
    (1, "itaqui", "Itaqui"),
    (2, "são marcos", "Itaqui"),
    (3, "suape", "Suape"),
    (4, "santos", "Santos"),
    (5, "paranaguá", "Paranagua"),
    (6, "paranagua", "Paranagua"),
    (7, "rio grande", "Rio Grande"),
)

# The five known ports and their coordinates (port, latitude, longitude).
DEFAULT_PORTS = (
    ("Itaqui", -2.55, -44.40),
    ("Suape", -8.39, -34.95),
    ("Santos", -23.95, -46.33),
    ("Paranagua", -25.50, -48.50),
    ("Rio Grande", -32.13, -52.05),
)


@dataclass(frozen=True)
class PortRules:
    """Ordered (pattern, port) rules."""

    rules: tuple[tuple[int, str, str], ...]

    @classmethod
    def from_table(cls, aliases: DataFrame) -> "PortRules":
        """Read the rules from an alias table, a list that people keep by hand."""
        rows = aliases.select("rule_order", "pattern", "port_name").collect()
        ordered = sorted((r for r in rows if r.pattern is not None and r.port_name is not None),
                         key=lambda r: (r.rule_order is None, r.rule_order))
        return cls(tuple((r.rule_order, r.pattern, r.port_name) for r in ordered))

    @classmethod
    def default(cls) -> "PortRules":
        return cls(DEFAULT_RULES)

    def port_of(self, name: Column | str, unknown: str | None = UNKNOWN_PORT) -> Column:
        """The port of an anchorage name; ``unknown`` when no rule matches or the name is null."""
        name = F.col(name) if isinstance(name, str) else name
        lowered = F.lower(name)
        expr = None
        for _, pattern, port in self.rules:
            cond = lowered.contains(F.lower(F.lit(pattern)))
            expr = F.when(cond, F.lit(port)) if expr is None else expr.when(cond, F.lit(port))
        return F.lit(unknown) if expr is None else expr.otherwise(F.lit(unknown))
