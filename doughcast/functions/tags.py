"""Product-kind tags derived from the product name.

Each pattern is searched anywhere in the lower-cased name (not anchored).
``(?U)`` makes ``\\s`` match any Unicode white space, the full-width space
included. No Unicode normalisation is applied, so a decomposed Hangul name
matches no Korean pattern. Tags overlap, and the one-syllable ``티`` (tea)
also matches names such as ``티라미수`` (tiramisu).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag column -> regular expression searched in the lower-cased product name.
TAG_PATTERNS: dict[str, str] = {
    "is_donut": r"도넛|donut",
    "is_glazed": r"글레이즈|glaze",
    "is_americano": r"아메리카노|americano",
    "is_beverage": r"라떼|cold ?brew|콜드브루|에이드|주스|티|coffee|커피|americano|아메리카노",
    "is_round_mini": r"라운드\s*미니|round\s*mini|미니",
}

# Alias tags: alias column -> the tag it copies.
TAG_ALIASES: dict[str, str] = {"is_drink": "is_beverage", "is_popular": "is_glazed"}

# Constant tags: column -> value.
TAG_CONSTANTS: dict[str, int] = {"is_set": 0}

TAG_COLUMNS: list[str] = [*TAG_PATTERNS, *TAG_ALIASES, *TAG_CONSTANTS]


def tag_columns(name: Column) -> list[Column]:
    """0/1 tag columns for a product-name column, in ``TAG_COLUMNS`` order."""
    lowered = F.lower(name)
    flags = {
        tag: F.coalesce(lowered.rlike("(?U)" + pattern), F.lit(False)).cast("int")
        for tag, pattern in TAG_PATTERNS.items()
    }
    cols = [flags[t].alias(t) for t in TAG_PATTERNS]
    cols += [flags[src].alias(alias) for alias, src in TAG_ALIASES.items()]
    cols += [F.lit(v).cast("int").alias(c) for c, v in TAG_CONSTANTS.items()]
    return cols
