"""Rule-driven row checks that record failures instead of dropping rows.

Rules are plain data (criticality, check function, column, bounds, optional filter),
so a rule list can come from a file.  ``apply_checks`` evaluates all rules in one
projection and adds ``_errors`` and ``_warnings``: lists of ``struct<name string>``
naming each failed check of that criticality, in rule order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    criticality: str
    function: str
    column: str
    min_limit: float | None = None
    max_limit: float | None = None
    filter: str | None = None
    name: str | None = None

    @property
    def check_name(self) -> str:
        return self.name or f"{self.column}_{self.function}".lower()

    def failed(self) -> Column:
        """TRUE when a row fails this rule, never NULL."""
        c = F.col(self.column)
        if self.function == "is_not_null":
            failed = c.isNull()
        elif self.function == "is_not_null_and_not_empty":
            failed = c.isNull() | (c.cast("string") == F.lit(""))
        elif self.function == "is_in_range":
            # Inclusive bounds; a NULL value passes.
            failed = F.coalesce(~c.between(self.min_limit, self.max_limit), F.lit(False))
        else:
            raise ValueError(f"unknown check function {self.function!r}")
        if self.filter:
            failed = F.coalesce(F.expr(self.filter), F.lit(False)) & failed
        return failed


def rules_from_dicts(items: Sequence[Mapping]) -> list[Rule]:
    """Rules from declarations shaped like ``{criticality, filter?, check: {function, arguments}}``."""
    rules = []
    for item in items:
        check = item["check"]
        args = check.get("arguments", {})
        rules.append(
            Rule(
                criticality=item.get("criticality", ERROR),
                function=check["function"],
                column=args["column"],
                min_limit=args.get("min_limit"),
                max_limit=args.get("max_limit"),
                filter=item.get("filter"),
                name=item.get("name"),
            )
        )
    return rules


def _failed_names(rules: Sequence[Rule], criticality: str) -> Column:
    entries = [
        F.when(rule.failed(), F.struct(F.lit(rule.check_name).alias("name")))
        for rule in rules
        if rule.criticality == criticality
    ]
    if not entries:
        return F.array().cast("array<struct<name:string>>")
    return F.array_compact(F.array(*entries))


def apply_checks(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``_errors`` and ``_warnings`` to every row (empty lists when nothing fails)."""
    return df.withColumns({"_errors": _failed_names(rules, ERROR), "_warnings": _failed_names(rules, WARN)})


def valid_rows(checked: DataFrame) -> DataFrame:
    """Rows with no error, without the check columns."""
    return checked.filter(F.size("_errors") == 0).drop("_errors", "_warnings")


def flagged_rows(checked: DataFrame) -> DataFrame:
    """Rows with any error or warning; warn-only rows are also valid."""
    return checked.filter((F.size("_errors") + F.size("_warnings")) > 0)


def split_by_checks(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) frames of one checked frame; no row is lost."""
    checked = apply_checks(df, rules)
    return valid_rows(checked), flagged_rows(checked)


def flags(quarantined: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """One row per recorded flag: check_name, criticality and the given key columns."""
    tagged = F.concat(
        F.transform("_errors", lambda e: F.struct(e["name"].alias("check_name"), F.lit(ERROR).alias("criticality"))),
        F.transform("_warnings", lambda w: F.struct(w["name"].alias("check_name"), F.lit(WARN).alias("criticality"))),
    )
    return quarantined.select(*key_columns, F.explode(tagged).alias("flag")).select(
        "flag.check_name", "flag.criticality", *key_columns
    )


def rules_from_yaml(text: str) -> list[Rule]:
    """Rules from a YAML list of declarations (see ``rules_from_dicts``).

    Needs PyYAML; the text is read on the driver, so pass the contents of the rule
    file (for example read with ``spark.read.text(path, wholetext=True)``).
    """
    try:
        import yaml
    except ImportError as missing:
        raise RuntimeError("reading YAML rule files needs PyYAML") from missing
    return rules_from_dicts(yaml.safe_load(text) or [])
