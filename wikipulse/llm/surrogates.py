"""Personal data and secrets replaced by look-alikes.

Every detected entity gets a surrogate drawn from a keyed hash of the entity:
the same entity always gets the same surrogate, in every document, so that
references to one person or address stay references to one.  Surrogates keep
the type, the format (lengths, punctuation, letter case), the script and, for
names with a title, the gender.  A check over all entities of the corpus keeps
two different entities from getting one surrogate, and a surrogate from being
another real entity.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm.text import with_once
from wikipulse.operators.sites import broadcast_if_small
from wikipulse.session import scratch_dir
from wikipulse.sources.tables import read_table

FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "г-жа"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "г-н"]
# Given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): ["Anna", "Clara", "Elena", "Emma", "Ines", "Julia", "Laura", "Lucia", "Maria", "Nora", "Rosa", "Sofia"],
    ("latin", "male"): ["Adam", "Bruno", "Carlos", "David", "Hugo", "Jan", "Leo", "Lukas", "Martin", "Oscar", "Paul", "Victor"],
    ("cyrillic", "female"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "male"): ["Антон", "Борис", "Иван", "Лев", "Максим", "Николай", "Олег", "Павел"],
}
# Characters are replaced within their class, which keeps script, case and readability.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
           "аеиоу", "бвгдзклмнпрст", "АЕИОУ", "БВГДЗКЛМНПРСТ"]
HEX_CLASSES = ["0123456789", "abcdef"]
# Passwords also change their symbols; marks that may end a sentence stay.
PASSWORD_CLASSES = [*CLASSES, "#$%&*+-/=@^_|~"]
# What replaces letters and digits outside the classes, by the first pattern that matches.
OTHER_CHARACTERS = {r"\p{N}": "0123456789",
                    r"[\p{IsCyrillic}&&\p{Lu}]": "БВГДЗКЛМНПРСТ", r"[\p{IsCyrillic}&&\p{L}]": "абвгдеиклмнопрсту",
                    r"[\p{IsGreek}&&\p{Lu}]": "ΒΓΔΚΛΜΝΠΡΣΤ", r"[\p{IsGreek}&&\p{L}]": "αβγδεικλμνοπρστυ",
                    r"\p{Lu}": "BCDFGHJKLMNPQRSTVWXYZ", r"\p{L}": "abcdefghijklmnopqrstuvwxyz"}
HEX_DIGITS = "0123456789abcdef"
# Letters that stand for hex digits where a surrogate grows.
LATIN_DIGITS, CYRILLIC_DIGITS, DECIMAL_DIGITS = "bcdfghklmnprstvz", "абвгдеиклмнопрст", "0123456789012345"

# What may stand between two digits of an international number, and such numbers: French and
# Spanish ones have nine digits after the country code, Russian ones ten, others 8 to 15 in all.
_GAP = r"[ \u00A0\u202F.()/-]{0,3}"
_INTERNATIONAL = (rf"\+(?:33(?:{_GAP}\(0\))?(?:{_GAP}\d){{9}}|34(?:{_GAP}\d){{9}}|7(?:{_GAP}\d){{10}}"
                  rf"|\d(?:{_GAP}\d){{7,14}})(?!\d)")
_NAME = r"\p{Lu}[\p{L}'-]+"
_TITLE = "(?:" + "|".join(FEMALE_TITLES + MALE_TITLES) + ")"
#: Entity types and their patterns, tried in this order where a word begins.  A domain
#: name has 127 parts at most, so the rest of a longer one is not part of the address.
#: The part before the @ has 64 characters at most.
ENTITIES = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]++(?:\.[\p{L}\d-]++){0,126}\.\p{L}{2,}",
    "ip": r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "id_number": r"\d{3}-\d{2}-\d{4}(?!\d)",
    "phone": rf"(?:(?:\+\d{{1,3}}[ .-]?)?\(?\d{{3}}\)?[ .-]\d{{3}}[ .-]\d{{4}}(?!\d)|{_INTERNATIONAL})",
    "access_key": r"(?:AKIA|ASIA)[0-9A-Z]{12,}",
    "hex_secret": r"(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{16,}(?![\p{L}\d])",
    "password": r"(?:password|passwd|pwd|secret)[=:][^\s\"']{4,}",
    "name": rf"{_TITLE}\.? {_NAME}(?: {_NAME})?",
}
PATTERN = r"(?<![\p{L}\d])(?:" + "|".join(ENTITIES.values()) + ")"
#: Most texts have none of these and are passed on after one quick look.
QUICK_LOOK = rf"[@\d]|{_TITLE}\.? \p{{Lu}}|(?:password|passwd|pwd|secret)[=:]|AKIA|ASIA"
#: So many tries keep the length.  Surrogates then grow by 2, 4, 8 ... digits of
#: a keyed hash of the entity, because a format with few values can be used up.
SAME_LENGTH_ATTEMPTS = 3
#: This try adds all 64 digits of the hash, so nothing else can equal it.
LAST_ATTEMPT = SAME_LENGTH_ATTEMPTS + 5


def _random(seed: Column, i: Column) -> Column:
    """A number from 0 to 65535 for position ``i``, from a seed of 64 hex digits."""
    return F.conv(F.substr(seed, (i * 4) % 60 + 1 + F.floor(i / 15).cast("int") % 4, F.lit(4)), 16, 10).cast("int")


def _alike(text: Column, seed: Column, classes: list[str]) -> Column:
    """``text`` with every character replaced by a random one of its class."""
    def swap(c: Column, i: Column) -> Column:
        draw = lambda s: F.substr(F.lit(s), _random(seed, i) % len(s) + 1, F.lit(1))
        return F.coalesce(*[F.when(F.instr(F.lit(s), c) > 0, draw(s)) for s in classes],
                          *[F.when(c.rlike(p), draw(s)) for p, s in OTHER_CHARACTERS.items()], c)
    return F.when(text == "", "").otherwise(F.array_join(F.transform(F.split(text, ""), swap), ""))


def _seed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), *parts), 256)


def _growth(entity: Column, key: str, attempt: Column) -> Column:
    """The hex digits by which the surrogate of a late ``attempt`` is longer; empty for early ones."""
    n = F.when(attempt < SAME_LENGTH_ATTEMPTS, 0).otherwise(F.pow(F.lit(2), attempt - SAME_LENGTH_ATTEMPTS + 1))
    return F.substr(_seed(key, entity, F.lit("longer")), F.lit(1), n.cast("int"))


def _name(entity: Column, key: str, attempt: Column) -> Column:
    """Title kept; given name of the same gender and script; surname alike.

    In full names the surname depends on the surname alone and the given name
    grows, so that a person's short and full forms stay together.
    """
    parts = F.split(entity, " ")
    surname, title = F.get(parts, F.size(parts) - 1), F.regexp_replace(F.get(parts, F.lit(0)), r"\.$", "")
    script = F.when(surname.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    gender = F.when(title.isin(FEMALE_TITLES), "female").otherwise("male")
    number = _random(_seed(key, entity, attempt.cast("string")), F.lit(0))
    given = F.coalesce(*[F.when((script == s) & (gender == g), F.get(F.array(*map(F.lit, names)), number % len(names)))
                         for (s, g), names in GIVEN_NAMES.items()])
    full, digits = F.size(parts) > 2, _growth(entity, key, attempt)
    longer = F.when(script == "cyrillic", F.translate(digits, HEX_DIGITS, CYRILLIC_DIGITS)).otherwise(
        F.translate(digits, HEX_DIGITS, LATIN_DIGITS))
    family = _alike(surname, _seed(key, surname, F.when(full, 0).otherwise(attempt).cast("string")), CLASSES)
    return F.concat_ws(" ", F.get(parts, F.lit(0)), F.when(full, F.concat(given, longer)),
                       F.when(full, family).otherwise(F.concat(family, longer)))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity; another ``attempt`` gives another one."""
    seed = _seed(key, entity, attempt.cast("string"))
    is_a = lambda kind: entity.rlike(f"^(?:{ENTITIES[kind]})$")
    keep = lambda pattern, classes=CLASSES: F.concat(
        F.regexp_extract(entity, pattern, 1), _alike(F.regexp_extract(entity, pattern, 2), seed, classes),
        F.regexp_extract(entity, pattern, 3))
    octets = F.array_join(F.transform(F.split(entity, r"\."), lambda _, i: (_random(seed, i) % 254 + 1).cast("string")), ".")
    digits = _growth(entity, key, attempt)
    letters = F.translate(digits, HEX_DIGITS, LATIN_DIGITS)
    # Numbers of fixed length have many values and grow only at the last.
    number = F.when(attempt >= LAST_ATTEMPT, F.translate(digits, HEX_DIGITS, DECIMAL_DIGITS)).otherwise("")
    return (F.when(is_a("email"), F.concat(letters, keep(r"^()(.*)(\.\p{L}+)$")))
            .when(is_a("ip"), F.concat(octets, number))
            .when(is_a("phone"), F.concat(keep(r"^(\+\d{1,3}(?=[   ./(-])|)(.*)()$"), number))
            .when(is_a("access_key"), F.concat(keep(r"^(.{4})(.*)()$"), F.upper(letters)))
            .when(is_a("hex_secret"), F.concat(_alike(entity, seed, HEX_CLASSES), digits))
            .when(is_a("password"), F.concat(keep(r"(?s)^(\w+[=:])(.*)()$", PASSWORD_CLASSES), letters))
            .when(is_a("name"), _name(entity, key, attempt))
            .otherwise(F.concat(_alike(entity, seed, CLASSES), number)))


def find_entities(text: Column) -> Column:
    """All entities of a text in order, repeats included; empty for a null text."""
    none = F.array().cast("array<string>")
    return F.when(text.rlike(QUICK_LOOK), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(none)


def colliding_entities(entities: DataFrame, key: str) -> DataFrame:
    """``(entity, attempt)`` for entities whose first surrogate was taken.

    ``entities`` holds each distinct entity once.  Of several entities with one
    surrogate the smallest keeps it; the others, and those whose surrogate is a
    real entity, try again until all differ.  Who still has none after
    ``LAST_ATTEMPT`` tries gets the form that is unique by construction.
    """
    spark = entities.sparkSession
    real = entities.select(F.col("entity").alias("candidate"), F.lit(None).cast("string").alias("entity"))
    tried = entities.withColumn("attempt", F.lit(0))
    candidate = surrogate(F.col("entity"), key, F.col("attempt"))
    for tries in range(1, LAST_ATTEMPT + 1):
        drawn = tried.withColumn("candidate", candidate)
        # One row for each surrogate: who may keep it, if anyone.
        owners = (drawn.select("candidate", "entity").unionByName(real).groupBy("candidate")
                  .agg(F.min("entity").alias("owner"), F.count("entity").alias("n"), F.count(F.lit(1)).alias("all_n"))
                  .where("all_n > 1 AND n > 0"))
        lost = (drawn.join(owners, "candidate").where((F.col("all_n") > F.col("n")) | (F.col("entity") != F.col("owner")))
                .select("entity", F.lit(1).alias("again")))
        path = scratch_dir(spark, "surrogate-retries")
        lost.write.parquet(path)
        lost = spark.read.parquet(path)
        if lost.isEmpty():
            return tried.where("attempt > 0")
        path = scratch_dir(spark, "surrogate-attempts")
        (tried.join(lost, "entity", "left")
         .select("entity", F.when(F.col("again").isNull(), F.col("attempt"))
                 .otherwise(F.lit(LAST_ATTEMPT) if tries == LAST_ATTEMPT else F.col("attempt") + 1).alias("attempt"))
         .write.parquet(path))
        tried = spark.read.parquet(path)
    return tried.where("attempt > 0")


def _people(entities: Column, key: str, attempt: Callable[[Column], Column]) -> Column:
    """``(form, new)`` for how a text may name people again: by given name and surname, or by surname."""
    names = F.array_distinct(F.filter(entities, lambda e: e.rlike(f"^(?:{ENTITIES['name']})$")))
    pairs = F.transform(names, lambda e: F.struct(F.split(e, " ").alias("old"), F.split(_name(e, key, attempt(e)), " ").alias("new")))
    rest = lambda words, first: F.array_join(F.slice(words, first, F.size(words)), " ")
    return F.flatten(F.transform(pairs, lambda p: F.transform(F.sequence(F.lit(2), F.size(p["old"])), lambda k: F.struct(
        rest(p["old"], k).alias("form"), rest(p["new"], k).alias("new")))))


def _rename(text: Column, people: Column) -> Column:
    """``text`` with every further mention of ``people`` replaced, longest forms first."""
    longest = F.array_sort(F.transform(people, lambda p: F.struct((-F.length(p["form"])).alias("n"), p["form"].alias("form"))))
    pattern = F.concat(F.lit(r"(?<![\p{L}\d])(?:"), F.array_join(F.transform(longest, lambda p: p["form"]), "|"),
                       F.lit(r")(?![\p{L}\d])"))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    new = lambda form: F.get(F.filter(people, lambda p: p["form"] == form), F.lit(0))["new"]
    renamed = F.array_join(F.transform(F.split(text, pattern, -1), lambda part, i: F.concat(
        part, F.coalesce(new(F.get(found, i)), F.lit("")))), "")
    return F.when(F.size(people) > 0, renamed).otherwise(text)


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with ``text`` rewritten and ``n_entities`` added.

    A person found once by a title is also replaced where the same text names
    them without it; ``n_entities`` does not count those places.  All other
    columns and rows stay as they are; an existing ``n_entities`` is replaced.
    Null and empty texts stay, with no entities.  ``key`` is a secret: without
    it surrogates cannot be recomputed from guesses.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = documents.sparkSession
    # Columns of our own, under names that no input column has.
    mark = "_" * (1 + max(map(len, documents.columns)))
    entities, attempts, people, text_id = (mark + name for name in ("entities", "attempts", "people", "text"))
    path = scratch_dir(spark, "entities")
    (documents.select(F.explode(find_entities(F.col("text"))).alias("entity")).distinct().write.parquet(path))
    retries = colliding_entities(spark.read.parquet(path), key)
    found = documents.drop("n_entities").withColumn(entities, find_entities(F.col("text")))
    if retries.isEmpty():
        rows, attempt = found, lambda entity: F.lit(0)
    else:
        # The few documents with such an entity learn its attempt by a join on their text.
        text_key = F.xxhash64("text", F.length("text"))
        of_text = (found.select(text_key.alias(text_id), F.explode(entities).alias("entity")).distinct()
                   .join(broadcast_if_small(retries), "entity").groupBy(text_id)
                   .agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias(attempts)))
        rows = found.withColumn(text_id, text_key).join(broadcast_if_small(of_text), text_id, "left")
        attempt = lambda entity: F.coalesce(F.get(F.transform(F.array(attempts), lambda m: m[entity]), F.lit(0)), F.lit(0))
    replacement = lambda entity: surrogate(entity, key, attempt(entity))
    rows = with_once(rows, people, _people(F.col(entities), key, attempt))
    between = F.split("text", PATTERN, -1)
    entity = lambda i: F.get(F.col(entities), i)
    rewritten = F.array_join(F.transform(between, lambda part, i: F.concat(
        _rename(part, F.col(people)), F.coalesce(replacement(entity(i)), F.lit("")))), "")
    kept = [F.when(F.size(entities) > 0, rewritten).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c)
            for c in documents.columns if c != "n_entities"]
    return rows.select(*kept, F.size(entities).cast("bigint").alias("n_entities"))


def secret_key() -> str:
    """The key in the environment variable ``SURROGATE_KEY``, or a random one for this run alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every stored document with its personal data and secrets replaced."""
    return replace_entities(read_table(spark, tables_dir, "documents"), key or secret_key())
