"""Secrets in texts: known forms, and strings that are too random to be words.

Assignments to secret-like names, cloud access keys and long hexadecimal strings are
found by their form. Other candidate strings slide a window and compute its Shannon
entropy from running counts: a step adds one character and drops one, and changes only
the terms of these two. A string whose most random window passes the limit of its
character class is reported, unless an allow-list names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areaweave.llm.matches import between, found

#: Kind, pattern, the group that holds the secret, and its least length; in the order of equal starts.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)
#: A shorter pattern that finds the same long runs and skips texts without any.
LONG_RUNS = {"access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
ENTROPY = "entropy"
WINDOW = 20
#: Strings that may be random: long enough for a window, with a digit and a letter in it.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Bits per character from which a window counts as random, by character class.
LIMITS = (("^[0-9a-fA-F]+$", 3.0), ("^([0-9a-z]+|[0-9A-Z]+)$", 3.6), ("", 3.8))
#: Strings that look random and are no secrets: placeholders, and names joined from words. Possessive
#: repeats keep Java from going one call deeper for each word.
ALLOWED = r"(?i)example|sample|placeholder|x{6}|0{8}|^(?:[a-z]{2,}[-_/])++[a-z0-9]{0,12}$|^[a-z]{2,}(?:[-_/](?:[a-z]++|[0-9]{1,4}))++$"


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window over the string."""
    term = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    size = F.least(F.length(value), F.lit(window))

    def step(state: Column, new: Column) -> Column:
        """Move the window on by one; ``sum`` is that of n log n over its characters' counts n."""
        full = F.length(state["window"]) >= size
        old = F.when(full, F.substring(state["window"], 1, 1)).otherwise(F.lit(""))
        kept = F.when(full, F.substring(state["window"], F.lit(2), size - 1)).otherwise(state["window"])
        left, added = count(kept, old), count(kept, new)
        total = (state["sum"] - F.when(full, term(left + 1) - term(left)).otherwise(F.lit(0.0))
                 + term(added + 1) - term(added))
        least = F.when(F.length(kept) + 1 >= size, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("sum"), least.alias("least"), F.concat(kept, new).alias("window"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e300).alias("least"), F.lit("").alias("window"))
    # A step reads the window alone, so it costs the same in a string of any length.
    characters = F.slice(F.split(value, ""), F.lit(1), F.length(value))
    return F.aggregate(characters, start, step, lambda s: F.log2(size) - s["least"] / size)


def is_random(value: Column) -> Column:
    limit = F.lit(LIMITS[-1][1])
    for pattern, least in reversed(LIMITS[:-1]):
        limit = F.when(value.rlike(pattern), F.lit(least)).otherwise(limit)
    return ~value.rlike(ALLOWED) & (window_entropy(value) >= limit)


def _spans(text: Column, kind: str, rank: int, pattern: str, keep: Column) -> Column:
    """Spans of the matches that ``keep`` (an array of booleans, one for each match) holds."""
    shape = "array<struct<start:int,rank:int,kind:string,end:int>>"
    sizes = F.arrays_zip(F.transform(between(text, pattern), F.length).alias("gap"),
                         F.transform(found(text, pattern), F.length).alias("size"), keep.alias("keep"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["keep"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(sizes, F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(shape))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in every text.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``n_entropy``, ``base_sha256`` (of the spans
    found by form) and ``spans`` (all of them). Spans read ``kind:start:end``, in code points with
    the end exclusive, ordered by start and then kind. A null or empty text has none, and so
    has the digest of an empty string; repeated rows give repeated results.
    """
    text = F.col("text")
    columns = []
    for rank, (kind, pattern, group, least) in enumerate(FORMS):
        pattern = LONG_RUNS.get(kind, pattern)
        keep = F.transform(F.transform(found(text, pattern, group), F.length), F.lit(least).__le__)
        columns.append(_spans(text, kind, rank, pattern, keep).alias(kind))
    columns.append(_spans(text, ENTROPY, len(FORMS), CANDIDATE, F.transform(found(text, CANDIDATE), is_random)).alias(ENTROPY))
    kinds = [kind for kind, *_ in FORMS]
    base = F.concat(*kinds)
    return (documents.select("doc_id", F.coalesce(text, F.lit("")).alias("text")).select("doc_id", *columns)
            .select("doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in [*kinds, ENTROPY]),
                    F.sha2(_joined(base), 256).alias("base_sha256"),
                    _joined(F.concat(base, F.col(ENTROPY))).alias("spans")))
