"""Secret scan: known key formats, and random-looking strings found by entropy.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Other long strings are candidates if they mix letters and digits: a
window slides over each, and the counts of its characters are updated with every
step to give its Shannon entropy, which is held against the limit of the
string's character class.  An allow-list suppresses well-known harmless strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import matches, read_table, whole_text

#: Kind, pattern, the group that must be long enough, and its least length.
FORMATS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character that a window of random characters of the class exceeds.
HEX_BITS, MIXED_BITS = 2.9, 3.6
#: Placeholders, alphabets and digit rows, and UUIDs.
ALLOWED = r"(?i)example|sample|dummy|placeholder|changeme|xxxx|0123456|1234567|abcdef?gh|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"


def highest_entropy(value: Column) -> Column:
    """Largest Shannon entropy, in bits, of any WINDOW consecutive ASCII characters.

    Each step takes the character that enters the window and the one that leaves it.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        entering, leaving, i = step["entering"], step["leaving"], state["i"] + 1
        counts = F.transform(state["counts"], lambda n, c: n + (c == entering).cast("int") - (c == leaving).cast("int"))
        gained, lost = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        change = weight(gained + 1) - weight(gained) + F.when(leaving >= 0, weight(lost - 1) - weight(lost)).otherwise(0.0)
        total = state["total"] + F.when(entering == leaving, 0.0).otherwise(change)
        bits = F.when(i >= WINDOW, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"), i.alias("i"))

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    late = F.slice(F.concat(F.array_repeat(F.lit(-1), WINDOW), codes), F.lit(1), F.size(codes))
    steps = F.zip_with(codes, late, lambda entering, leaving: F.struct(entering.alias("entering"), leaving.alias("leaving")))
    empty = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("i"))
    return F.aggregate(steps, empty, slide, lambda state: state["best"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each row of `docs`: doc_id and, per kind, an array of (start, end, value).

    Positions count code points.  Null and empty texts have none; other columns
    are ignored.  `entropy` holds the random-looking strings outside all others.
    """
    text = whole_text()
    known = docs.select("doc_id", text.alias("text"), *[_long(matches(text, pattern, group), least).alias(kind) for kind, pattern, group, least in FORMATS])
    known = known.withColumn("known", F.concat(*[kind for kind, *_ in FORMATS]))

    def random(m: Column) -> Column:
        value = m["value"]
        limit = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
        apart = ~F.exists("known", lambda k: (k["start"] < m["end"]) & (k["end"] > m["start"]))
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike(ALLOWED) & apart & (highest_entropy(value) >= limit)

    mixed = F.col("text").rlike(r"[A-Za-z+/_=-][0-9]|[0-9][A-Za-z+/_=-]")
    candidates = F.when(mixed, matches(F.col("text"), CANDIDATE)).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))
    return known.select("doc_id", *[kind for kind, *_ in FORMATS], F.filter(candidates, random).alias("entropy"))


def _long(found: Column, least: int) -> Column:
    return F.filter(found, lambda m: F.length(m["value"]) >= least)


def _listed(kinds: list[str]) -> Column:
    """kind:start:end of all spans, by start and then by kind in the order given."""
    spans = F.concat(*[_tagged(kind, i) for i, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _tagged(kind: str, order: int) -> Column:
    return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each known format, and where all of them are."""
    found = find_secrets(read_table(spark, folder, "documents"))
    kinds = [kind for kind, *_ in FORMATS]
    counts = [F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(kinds), 256).alias("base_sha256"), _listed([*kinds, "entropy"]).alias("spans"))
