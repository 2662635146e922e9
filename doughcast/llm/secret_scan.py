"""Find and mask secrets in texts: credentials by pattern, and other tokens by tests of randomness.

Keys and passwords in an encoding look like uniform draws from its alphabet;
words, names and paths don't. Every long token is tested for uniform use of its
alphabet (chi-squared), for runs above and below the alphabet's middle, and for
correlation between neighbours. The smallest of the three p-values, corrected for
their number, says how badly a token fits chance. Within a text, tokens are ruled out at a
fixed false-discovery rate. Short tokens give the tests less to go by, so they
are ruled out more readily. What remains is taken for a secret.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doughcast.llm.columns import unused

# kind: (pattern, group that is measured, its least length), in the order of spans that start together.
PATTERNS = {
    "assign": (
        r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
        r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
# A quick look that rules most texts out before spans are worked out.
HINTS = {
    "assign": r"""[:=]""",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
}
TOKEN, TOKEN_HINT, TOKEN_LENGTH = r"[A-Za-z0-9+/_=-]{20,}", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}", 20
# Alphabets from narrow to wide; a token has the first that covers it.
ALPHABETS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="),
)
DISCOVERY_RATE = 0.05
# Tokens of this length are ruled out at exactly that rate.
FULL_LENGTH = 40
MASK = "[secret]"
SPAN = "struct<start:int,place:int,end:int,kind:string>"


def _spans(text: Column, kind: str, place: int, pattern: str, group: int, least: int) -> Column:
    """The spans of a pattern's matches, left to right, counted in code points.

    What lies between the matches comes from splitting the text at them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("match"), measured.alias("measured"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(F.length(x["measured"]) >= least, F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(F.filter(steps, lambda x: x["match"].isNotNull()), begin, step, lambda state: state["found"])


def _tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds z (to about 0.001)."""
    return 0.5 * (1 - F.tanh(0.7978845608 * (z + 0.044715 * z * z * z)))


def _alphabet(token: Column) -> Column:
    letters = F.lit(ALPHABETS[-1][1])
    for pattern, alphabet in ALPHABETS[-2::-1]:
        letters = F.when(token.rlike(pattern), alphabet).otherwise(letters)
    return letters


def _places(token: Column, letters: Column) -> Column:
    """Where each character stands in the alphabet, counted from its middle."""
    middle = (F.length(letters) + 1) / 2.0
    return F.transform(F.split(token, ""), lambda c: F.call_function("instr", letters, c) - middle)


def _misfit(places: Column, size: Column) -> Column:
    """The chance that uniform draws from ``size`` letters fit the three tests as badly."""
    n = F.size(places).cast("double")

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda a, x: a + x)

    squares = total(F.transform(F.array_distinct(places), lambda x: F.pow(n - F.size(F.array_remove(places, x)), F.lit(2.0))))
    uniform = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))
    after = F.slice(places, 2, F.size(places) - 1)
    before = F.slice(places, 1, F.size(places) - 1)
    turns = total(F.zip_with(before, after, lambda a, b: F.when(F.signum(a) != F.signum(b), 1.0).otherwise(0.0)))
    runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    serial = total(F.zip_with(before, after, lambda a, b: a * b)) / ((size * size - 1) / 12) / F.sqrt(n - 1)
    least = F.least(_tail(uniform), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial)))
    return F.least(F.lit(1.0), 3 * least)


def misfits(tokens: Column) -> Column:
    """For each of an array of tokens, the chance that a random one fits its alphabet as badly."""
    # One transform a step, so that each value is worked out once.
    lettered = F.transform(tokens, lambda t: F.struct(t.alias("token"), _alphabet(t).alias("letters")))
    placed = F.transform(
        lettered,
        lambda x: F.struct(_places(x["token"], x["letters"]).alias("places"), F.length(x["letters"]).cast("double").alias("size")),
    )
    return F.transform(placed, lambda x: _misfit(x["places"], x["size"]))


def _random(text: Column, spans: Column) -> Column:
    """Tokens as (p, span), the least random first; p is lowered for short tokens, which are ruled out more readily."""
    length = lambda s: s["end"] - s["start"]
    found = misfits(F.transform(spans, lambda s: F.substring(text, s["start"] + 1, length(s))))
    weighted = F.zip_with(found, spans, lambda p, s: F.struct((p * length(s) / FULL_LENGTH).alias("p"), s.alias("span")))
    return F.array_sort(weighted)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column secrets: spans (start, place, end, kind), by start, then kind.

    Positions count code points, ends are exclusive. Kinds are assign, access, hex
    and random; a random span never overlaps another. A null text has none. The
    column replaces one of the same name.
    """
    whole, base, tokens, limit = (unused(docs, name) for name in ("whole", "base", "tokens", "limit"))
    rows = docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
    content, none = F.col(whole), F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(content.rlike(HINTS[kind]), _spans(content, kind, place, *rule)).otherwise(none)
        for place, (kind, rule) in enumerate(PATTERNS.items())
    ]
    long = F.when(content.rlike(TOKEN_HINT), _spans(content, "random", len(PATTERNS), TOKEN, 0, TOKEN_LENGTH)).otherwise(none)
    rows = rows.withColumn(base, F.concat(*found)).withColumn(tokens, long)
    rows = rows.withColumn(tokens, _random(content, F.col(tokens)))
    # The largest p-value that is within its share of the rate: tokens up to it are ruled out.
    share = F.transform(tokens, lambda x, i: F.when(x["p"] <= (i + 1) * DISCOVERY_RATE / F.size(tokens), x["p"]))
    rows = rows.withColumn(limit, F.coalesce(F.array_max(share), F.lit(-1.0)))
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    random = F.transform(F.filter(tokens, lambda x: (x["p"] > F.col(limit)) & apart(x["span"])), lambda x: x["span"])
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"]
    return rows.select(*kept, F.array_sort(F.concat(base, random)).alias("secrets"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each secret in the text column replaced by ``[secret]``; all else stays."""
    spans = unused(docs, "spans")
    inner = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = find_secrets(inner).withColumnRenamed("secrets", spans)

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, gap).otherwise(state["done"]).alias("done"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    rest = lambda state: F.concat(state["done"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(F.col("text"))
    return found.select(*(masked.alias(c) if c.lower() == text.lower() else F.col("row")[c].alias(c) for c in docs.columns))
