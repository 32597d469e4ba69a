"""Surrogates for personal data in texts.

E-mail addresses, phone, card, account and social security numbers, network
addresses, secrets and names of persons give way to made-up values of the
same type and format: digits stay digits, a capital stays a capital, vowels
stay vowels of the same script, and a known first name becomes another one of
the same gender.

Each character is moved within its own alphabet by a keyed hash of all
characters before it, first forwards and then backwards.  Both passes can be
undone with the key, so two values never share a surrogate, and a value has
the same one in every text: distinctness and coreference hold without a table
of replacements, at any size.  ``surrogate_collisions`` checks this on data.

Everything is built from DataFrame functions, one pass over the texts without
a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common first names by gender in English, German, French and Spanish.
FEMALE = """
Alice Amanda Amelia Amy Andrea Angela Anita Anna Anne Barbara Beatriz Brigitte Camille Carla Carmen Carol Caroline
Catherine Charlotte Christine Claire Clara Claudia Cristina Deborah Diana Elena Elisabeth Elizabeth Emily Emma Eva
Florence Francesca Gabriela Grace Hannah Heather Heidi Helen Helena Inès Isabel Isabella Jane Jennifer Jessica Joan
Julia Julie Karen Katharina Katherine Laura Lena Linda Lisa Lucia Lucy Luisa Margaret Maria Marie Marta Martina Mary
Megan Melissa Mia Michelle Monica Monika Nancy Natalie Nicole Nina Olivia Patricia Paula Pauline Petra Rachel Rebecca
Rosa Ruth Sabine Sandra Sara Sarah Silvia Sofia Sophia Sophie Stephanie Susan Susanne Teresa Ursula Valentina Victoria
Élodie María Lucía Sofía
""".split()
MALE = """
Adam Alberto Alejandro Alexander Andreas Andrew Anthony Antonio Arthur Benjamin Bernd Brian Bruno Carlos Charles
Christian Christopher Daniel David Diego Dieter Edward Eric Felix Fernando Florian Francisco François Frank Frédéric
Gary George Guillaume Hans Harry Heinz Henry Hugo Ignacio Jack Jacob James Jason Javier Jean Jeffrey Jens Joel John
Jonathan Jorge José Joseph Juan Jürgen Justin Kenneth Kevin Klaus Lars Lucas Luis Lukas Manuel Marco Mark Markus Martin
Matthew Max Michael Miguel Nicolas Nicholas Noah Oliver Oscar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre
Rafael Ralf Raymond Richard Robert Roberto Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steven Thomas
Timothy Tobias Uwe Victor Walter William Wolfgang
""".split()

# Characters that may stand for each other: digits, then vowels and consonants
# of the Latin, Greek and Cyrillic scripts.
ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâãäåæèéêëìíîïòóôõöøùúûüýÿœ",
    "çñßšžćčłńśź",
    "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜÝŒ",
    "ÇÑŠŽĆČŁŃŚŹ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρσςτφχψ",
    "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ",
    "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщъь",
    "АЕЁИОУЫЭЮЯ",
    "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
]

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_CAPITALISED = r"\p{Lu}[\p{L}'-]+"
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Señora?)\.? "
# Tried at capitals only, as the list is long.
_FIRST_NAME = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{'|'.join(FEMALE + MALE)})"
# A key word that a secret follows, up to the value or its opening quote.
_SECRET_WORD = (
    r"(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credentials?"
    r"|(?:api|access|account|auth|private|secret|signing|encryption)[ _-]?key)"
)
_ASSIGNED = rf"{_SECRET_WORD}[\"']?[ \t]{{0,20}}[:=]{{1,2}}>?[ \t]{{0,20}}"
PATTERNS = {
    # The first look back is short and rules out nearly all places.
    "secret": rf"(?<=[:=> \t\"'])(?<=[:=>][ \t]{{0,20}}[\"']?)(?<={_ASSIGNED}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]+|(?<=')[^'\r\n]+|(?<![\"'])[^\s,;\"':=>][^\s,;]*)"
    r"|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,40}\.[A-Za-z]{2,}",
    "network": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\d+])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    "person": rf"(?<={_TITLES}){_CAPITALISED}(?: {_CAPITALISED})?|{_FIRST_NAME} {_CAPITALISED}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of these has none of the above.
HINT = rf"\d|@|{_ASSIGNED}|{_TITLES}|{_FIRST_NAME} \p{{Lu}}"


def _moved(value: Column, key: str) -> Column:
    """Each character moved within its alphabet by what stands before it."""

    def step(done: Column, c: Column) -> Column:
        shift = F.xxhash64(F.lit(key), done["seen"])
        moved = c
        for letters in ALPHABETS:
            at = F.instr(F.lit(letters), c)
            to = F.pmod(at - 1 + F.pmod(shift, F.lit(len(letters))), F.lit(len(letters))) + 1
            moved = F.when(at > 0, F.substring(F.lit(letters), to.cast("int"), F.lit(1))).otherwise(moved)
        return F.struct(F.concat(done["seen"], c).alias("seen"), F.concat(done["made"], moved).alias("made"))

    start = F.struct(F.lit("").alias("seen"), F.lit("").alias("made"))
    return F.aggregate(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), start, step, lambda done: done["made"])


def _characters(value: Column, key: str) -> Column:
    return F.reverse(_moved(F.reverse(_moved(value, key + ">")), key + "<"))


def _octets(value: Column, key: str) -> Column:
    """A network address of the same length class: each part moved modulo 256."""

    def step(done: Column, part: Column) -> Column:
        moved = F.pmod(part.cast("long") + F.pmod(F.xxhash64(F.lit(key), done["seen"]), F.lit(256)), F.lit(256))
        return F.struct(
            F.concat(done["seen"], F.lit("."), part).alias("seen"), F.concat(done["made"], F.lit("."), moved.cast("string")).alias("made")
        )

    start = F.struct(F.lit("").alias("seen"), F.lit("").alias("made"))
    return F.aggregate(F.split(value, r"\."), start, step, lambda done: F.substring(done["made"], 2, 15))


def _person(value: Column, key: str) -> Column:
    """A known first name becomes another of its gender; other names are moved."""

    def part(name: Column) -> Column:
        moved = _characters(name, key)
        for names in (FEMALE, MALE):
            own = F.array(*[F.lit(x) for x in names])
            turn = F.pmod(F.xxhash64(F.lit(key), F.lit(names[0])), F.lit(len(names) - 1)) + 1
            at = F.array_position(own, name)
            moved = F.when(at > 0, F.element_at(own, (F.pmod(at - 1 + turn, F.lit(len(names))) + 1).cast("int"))).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(value, " "), part), " ")


def kind_of(value: Column) -> Column:
    """The type of a detected value, from its form alone."""
    return (
        F.when(value.contains("@") & value.rlike(rf"^(?:{PATTERNS['email']})$"), "email")
        .when(value.rlike(r"^(?:AKIA|ASIA)[0-9A-Z]{16}$"), "secret")
        .when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), "network")
        .when(value.rlike(rf"^(?:{PATTERNS['account']})$"), "account")
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social")
        .when(value.rlike(rf"^(?:{PATTERNS['card']})$"), "card")
        .when(value.rlike(r"^[+(\d][\d ().-]+$"), "phone")
        .when(value.rlike(rf"^{_CAPITALISED}(?: {_CAPITALISED})?$"), "person")
        .otherwise("secret")
    )


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of a detected value.  The last part of an e-mail domain,
    the country of an account and the prefix of an access key stay."""
    kind = kind_of(value)
    fixed_head = F.when(kind == "account", 2).when(value.rlike("^(?:AKIA|ASIA)[0-9A-Z]{16}$"), 4).otherwise(0)
    fixed_tail = F.when(kind == "email", F.length(F.substring_index(value, ".", -1)) + 1).otherwise(0)
    middle = F.substring(value, fixed_head + 1, F.length(value) - fixed_head - fixed_tail)
    tail = F.substring(value, F.length(value) - fixed_tail + 1, fixed_tail)
    return (
        F.when(kind == "network", _octets(value, key))
        .when(kind == "person", _person(value, key))
        .otherwise(F.concat(F.substring(value, F.lit(1), fixed_head), _characters(middle, key), tail))
    )


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and the number of replaced
    values in ``count_col`` if it is named.  All other columns stay as they
    are, and so does a text without personal data; a null text stays null."""
    text = F.col(text_col)
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    between = F.split(text, ANY, -1)
    values = "_found"
    while values in docs.columns:
        values = f"_{values}"
    pieces = F.zip_with(between, F.transform(values, lambda v: surrogate(v, key)), lambda b, s: F.concat(b, F.coalesce(s, F.lit(""))))
    rows = docs.withColumn(values, found)
    if count_col:
        rows = rows.withColumn(count_col, F.greatest(F.size(values), F.lit(0)).cast("long"))
    return rows.withColumn(text_col, F.when(F.size(values) > 0, F.array_join(pieces, "")).otherwise(text)).drop(values)


def surrogate_collisions(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Surrogates that stand for more than one value of ``docs``, with the number
    of values; empty when all values stay distinct."""
    values = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0))).alias("value")).distinct()
    made = values.select(surrogate(F.col("value"), key).alias("surrogate"))
    return made.groupBy("surrogate").agg(F.count("*").alias("values")).where("values > 1")
