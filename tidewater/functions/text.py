"""Text expressions: rule-based recoding and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered recoding rules for free-text gender answers: the lower-cased, untrimmed
# text is searched (not anchored) for each pattern in turn, the first match wins.
GENDER_RULES: tuple[tuple[str, str], ...] = (
    ("Female", "^f$|f.m|w.m"),
    ("Male", "^m$|ma|m.l"),
)
GENDER_DEFAULT = "Unknown"


def recode(col: Column | str, rules: Sequence[tuple[str, str]] = GENDER_RULES,
           default: str = GENDER_DEFAULT) -> Column:
    """Map text to the label of the first regex rule it matches, else ``default``.

    Matching is a search anywhere in the lower-cased text; NULL gets ``default``.
    """
    lowered = F.lower(F.col(col) if isinstance(col, str) else col)
    expr = None
    for label, pattern in rules:
        cond = lowered.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def recode_sql_body(arg: str, rules: Sequence[tuple[str, str]] = GENDER_RULES,
                    default: str = GENDER_DEFAULT) -> str:
    """The same recoding as a SQL CASE expression over argument ``arg``."""
    def quote(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    branches = " ".join(f"WHEN lower({arg}) RLIKE {quote(p)} THEN {quote(label)}" for label, p in rules)
    return f"CASE {branches} ELSE {quote(default)} END"


def register_recoder(spark, name: str = "recode_gender",
                     rules: Sequence[tuple[str, str]] = GENDER_RULES,
                     default: str = GENDER_DEFAULT) -> str:
    """Make the recoder callable from SQL text as ``name(text)``.

    It is a SQL function, so Catalyst inlines it into the plan and it runs in
    generated code like any built-in expression.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(g STRING) RETURNS STRING "
        f"RETURN {recode_sql_body('g', rules, default)}"
    )
    return name


def route_label(origin: Column | str, dest: Column | str, sep: str = " -> ") -> Column:
    """``ORIGIN -> DEST``; NULL when either end is NULL (``concat`` semantics)."""
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(dest) if isinstance(dest, str) else dest
    return F.concat(o, F.lit(sep), d)
