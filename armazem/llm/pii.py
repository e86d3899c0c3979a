"""Replace personal data with keyed surrogates that keep type, format, script and gender.

E-mail and IP addresses, phone, card and social security numbers, and names after
a title are found by pattern.  Digits become other digits and letters other
letters of the same script and case, so a surrogate looks like what it stands
for; addresses stay valid and card numbers keep a right check digit.  A given
name after a gendered title becomes another given name of that gender.  A name
once found is also replaced where it stands in the same text without a title.

Surrogates depend on the value and a secret key only: one person or account is
the same everywhere.  They are checked over the whole corpus, so that two values
never share one and none is a value that occurs itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.corpus import join_groups, read_table, whole_text
from armazem.session import work_root

WOMAN, MAN = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа)", r"(?:Mr|Herr|Monsieur|Señor|Sr|Г-н)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IP = r"(?<!\d)(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
NUMBER = r"(?<!\w)(?:\d{3}-\d{2}-\d{4}|\+?\d{0,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
NAME = rf"(?<!\w)(?:{WOMAN}|{MAN})\.?(?: \p{{Lu}}[\p{{L}}'’-]+){{1,3}}"
ENTITY = "|".join([EMAIL, IP, CARD, NUMBER, NAME])
#: What may not stand next to a name without a title.
LETTER = r"[\p{L}\p{N}_]"
#: Surrogates that were taken are drawn again so often in the same length; then they grow.
SAME_LENGTH = 8
#: Given names by gender, in Latin and in Cyrillic script.
GIVEN = {
    ("woman", "latin"): ["Ada", "Clara", "Elena", "Greta", "Ines", "Julia", "Laura", "Nora"],
    ("man", "latin"): ["Adrian", "Carlos", "Daniel", "Felix", "Hugo", "Martin", "Oscar", "Victor"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"],
}
ALPHABETS = {"[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "[А-ЯЁ]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ", "[а-яё]": "абвгдежзиклмнопрстуфхцчшэюя", r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{L}": "abcdefghijklmnopqrstuvwxyz"}


def _draw(seed: Column, i: Column, size: int) -> Column:
    """A number below `size` that the keyed digest fixes for place i."""
    return F.pmod(F.xxhash64(seed, i), F.lit(size)).cast("int")


def _disguise(value: Column, seed: Column) -> Column:
    """Other digits and letters in the same places."""

    def other(c: Column, i: Column) -> Column:
        drawn = F.when(c.rlike("[0-9]"), _draw(seed, i, 10).cast("string"))
        for pattern, letters in ALPHABETS.items():
            drawn = drawn.when(c.rlike(pattern), F.substring(F.lit(letters), _draw(seed, i, len(letters)) + 1, F.lit(1)))
        return drawn.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _with_check_digit(number: Column) -> Column:
    """Set the last digit so that the number passes the Luhn test."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _longer(value: Column, attempt: int) -> Column:
    """The value with letters or digits added after SAME_LENGTH attempts, in its own script."""
    more = max(0, attempt + 1 - SAME_LENGTH)
    letter = F.when(value.rlike("[А-яЁё]"), "я" * more).otherwise("x" * more)
    return F.when(value.contains("@"), F.concat(letter, value)).otherwise(F.concat(value, F.when(value.rlike(r"^\p{L}"), letter).otherwise("0" * more)))


def _seed(value: Column, key: str, attempt: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}:{attempt}:"), value), 256)


def _rename(name: Column, family: Column, key: str, attempt: int) -> Column:
    """Keep the title and replace each given name by itself; `family` is the new surname."""
    words = F.split(name, " ")
    last = F.size(words) - 1

    def other(word: Column, i: Column) -> Column:
        seed = _seed(word, key, attempt)
        given = F.when(F.lit(attempt >= SAME_LENGTH), _disguise(_longer(word, attempt), seed))
        for (gender, script), names in GIVEN.items():
            fits = F.get(words, F.lit(0)).rlike(WOMAN if gender == "woman" else MAN) & (word.rlike("[А-яЁё]") == F.lit(script == "cyrillic"))
            others = F.array_remove(F.array(*map(F.lit, names)), word)
            given = given.when(fits, F.get(others, F.pmod(F.xxhash64(seed), F.size(others)).cast("int")))
        return F.when(i == 0, word).when(i < last, given).otherwise(family)

    return F.array_join(F.transform(words, other), " ")


def surrogate(value: Column, key: str, attempt: int = 0) -> Column:
    """The surrogate of an address, a number or a surname; each attempt gives another one, at last longer ones."""
    value = _longer(value, attempt)
    seed = _seed(value, key, attempt)
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    email = F.concat(_disguise(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), seed), ending)
    address = F.concat_ws(".", *[_draw(seed, F.lit(i), 254) + 1 for i in range(4)])
    return (
        F.when(value.contains("@"), email).when(value.rlike(f"^{IP}$"), address)
        .when(value.rlike(f"^{CARD}$"), _with_check_digit(_disguise(value, seed))).otherwise(_disguise(value, seed))
    )


def _draw_all(values: DataFrame, draw: Callable[[int], Column]) -> DataFrame:
    """Give each row's value a surrogate of its own: value, surrogate.

    `draw` makes an attempt's surrogates from the columns of `values`.  Where
    several values draw the same one, the first in order keeps it and the others
    draw again, as do those that draw an existing value.
    """
    values = values.checkpoint()
    done, waiting, attempt = None, values, 0
    while True:
        drawn = waiting.select("value", draw(attempt).alias("surrogate"))
        free = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        free = free.select("value", "surrogate")
        done = (free if done is None else done.union(free)).checkpoint()
        waiting, attempt = values.join(done, "value", "left_anti").checkpoint(), attempt + 1
        if waiting.isEmpty():
            return done


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Give each distinct value a surrogate of its own: value, surrogate.

    Surnames come first, so that all members of a family keep a common one.
    Then each person gets given names, whatever title stands before the name.
    """
    values = values.distinct().checkpoint()
    value = F.col("value")
    named = value.rlike(r"^\p{L}") & ~value.contains("@")
    plain = _draw_all(values.where(~named), lambda attempt: surrogate(value, key, attempt))

    names = F.regexp_replace(value, r"^\S+ ", "")
    person = F.concat(F.when(value.rlike(rf"^{WOMAN}[. ]"), "Mrs ").otherwise("Mr "), names)
    people = values.where(named).select("value", F.regexp_extract(value, r"^\S+ ", 0).alias("title"), person.alias("person"), F.regexp_extract(value, r"\S+$", 0).alias("surname"))
    surnames = _draw_all(people.select(F.col("surname").alias("value")).distinct(), lambda attempt: surrogate(value, key, attempt))
    persons = people.select(F.col("person").alias("value"), "surname").distinct().join(surnames.toDF("surname", "family"), "surname")
    persons = _draw_all(persons, lambda attempt: _rename(value, F.col("family"), key, attempt)).toDF("person", "renamed")
    renamed = F.concat("title", F.regexp_replace("renamed", r"^\S+ ", ""))
    return plain.union(people.join(persons, "person").select("value", renamed.alias("surrogate")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in each text: doc_id, text and n_entities, one row per row of `docs`.

    Null texts count as empty; other columns are ignored.
    """
    work_root(docs.sparkSession)
    text = whole_text()
    found = F.regexp_extract_all(F.col("text"), F.lit(ENTITY), F.lit(0))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    hits = docs.where(F.col("text").rlike(ENTITY)).select("doc_id", "text_key", F.explode(F.array_distinct(found)).alias("value")).distinct().checkpoint()
    assigned = assign_surrogates(hits.select("value"), key).join(hits.groupBy("value").agg(F.count("*").alias("n")), "value")
    pairs = join_groups(hits, assigned.checkpoint(), ["value"], "n")
    pairs = pairs.select("doc_id", "text_key", "value", "surrogate", F.lit(False).alias("untitled"))
    names = pairs.where(F.col("value").rlike(rf"^{NAME}$"))
    for title in (r"^\S+ ", r"^.* "):  # the whole name, and the surname
        pairs = pairs.union(names.select("doc_id", "text_key", *[F.regexp_replace(c, title, "").alias(c) for c in ("value", "surrogate")], F.lit(True)))
    pairs = pairs.groupBy("doc_id", "text_key", "value").agg(F.min("surrogate").alias("surrogate"), F.max("untitled").alias("untitled"))
    longest = F.sort_array(F.collect_list(F.when(F.col("untitled"), F.struct(F.length("value").alias("size"), "value"))), asc=False)
    known = pairs.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("id_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("known"), F.array_join(F.transform(longest, lambda name: name["value"]), "|").alias("names")
    )
    rows = docs.join(known, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("id_key")), "left")
    entity = F.when(F.col("names") == "", ENTITY).otherwise(F.concat(F.lit(rf"{ENTITY}|(?<!{LETTER})(?:"), "names", F.lit(rf")(?!{LETTER})")))
    rows = rows.withColumn("entity", entity)
    found = F.regexp_extract_all("text", "entity", F.lit(0))
    pieces = F.zip_with(F.split("text", F.col("entity"), -1), found, lambda gap, value: F.concat(gap, F.coalesce(F.col("known")[value], F.lit(""))))
    dirty = F.col("known").isNotNull()
    return rows.select("doc_id", F.when(dirty, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"), F.when(dirty, F.size(found)).otherwise(0).cast("bigint").alias("n_entities"))


def run_surrogates(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document with its personal data replaced; pass a secret key for data that leaves the house."""
    return replace_personal_data(read_table(spark, folder, "documents"), key)
