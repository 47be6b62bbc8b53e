"""Personal data replaced by made-up values of the same kind, as columns of Spark functions only.

Every value gets a surrogate from a keyed hash of its normal form, so the same person, address or number reads the same wherever
and however it is written, and nobody without the key can tell which it was.  A surrogate keeps its value's form: digits stay
digits, separators and country codes stay in place, card numbers keep a valid check digit, and names keep gender, script and
number of words.  Given and family names have surrogates of their own.  Values whose surrogates collide with one another or with
a value that really occurs are hashed again until all differ; initials only become other initials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.context import bounded_broadcast
from gridcast.llm.common import read, stored

# Forms of address by the gender they tell; names are found behind them.
MALE = r"Mr|Herrn?|Monsieur|Señor|Sr|Господин"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа"
TITLE = r"(?:(?:Dr|Prof|Professor|Доктор)\.? )?"
ADDRESS = rf"\b(?:{MALE}|{FEMALE})\.? {TITLE}{TITLE}"
# One word of a name, with apostrophes and inner capitals; names have up to twenty of them, with initials and particles between.  Longer
# runs of capitalised words are lists.  No repeat gives back what it took, so the longest texts need no more of the stack than short ones.
WORD = r"\p{Lu}(?:['’]\p{Lu})?+[\p{L}\p{M}]++(?:['’]\p{Lu}[\p{L}\p{M}]++)*+"
INITIALS = r"(?:\p{Lu}(?:\.[ -]?| (?=\p{Lu}))){0,9}+"
PARTICLES = r"(?:(?:van|von|vom|zu|zum|zur|de|del|della|der|den|des|di|da|do|dos|du|la|las|le|los|el|al|bin|ibn|ten|ter) ){0,5}+"
NAME = rf"{PARTICLES}{INITIALS}{WORD}(?:[ -]{PARTICLES}{INITIALS}{WORD}){{0,19}}+"
# Names that are also everyday words: they count as names only beside another part of one or behind a form of address.
EVERYDAY = """
April August Autumn Baker Banks Bill Black Blanc Brown Church Cook Dawn Day Dean Drew Faith Field Forest Frank Gene Grace Grant Gray Green
Gross Grün Hill Holly Hope Hunter Ivy Jack Joy June King Klein Koch Kurz Lane Lang Long Love Major Mark Mars May Miller Noble Page Park Pat
Price Reyes Rich Rob Rose Ruby Schwarz Short Stone Sue Summer Violet White Will Winter Wolf Wood Young
""".split()
# Kinds of values in the order in which they are tried at one place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\w.+-])(?:\d{4}[ -]?){3}\d{1,7}(?![\w-])|(?<![\w.+-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])|(?<![\w.+-])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-])"
             r"|(?<![\w.+-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
}
ANY = "|".join(PATTERNS.values())
SIGN = r"\d|@"
# What separates the digits and letters of a number.
BETWEEN = " .-()"
# Country codes of phone numbers.
CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Surrogate names by script and gender, and family names by script.
GIVEN = {
    ("latin", "male"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Noel", "Oscar", "Paul", "Simon", "Victor"],
    ("latin", "female"): ["Alba", "Bianca", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Iris", "Julia", "Laura", "Maria", "Nina", "Olivia", "Paula", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Никита", "Олег", "Павел", "Роман", "Семён", "Юрий"],
    ("cyrillic", "female"): ["Алла", "Белла", "Вера", "Галина", "Дарья", "Елена", "Жанна", "Зоя", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Раиса", "София", "Юлия"],
}
ENDINGS = {"latin": ["berg", "dal", "feld", "holm", "ley", "mond", "ner", "rand", "sen", "stein", "ton", "vale", "ville", "wald", "wick", "wood"],
           "cyrillic": ["бенко", "валюк", "гейко", "денко", "зенко", "ленко", "маренко", "нейко", "ренко", "сенко", "тенко", "фенко", "хенко", "ченко", "шенко", "щенко"]}
STARTS = {"latin": ["Al", "Bar", "Cor", "Del", "El", "Far", "Gar", "Hal", "Kel", "Lin", "Mar", "Nor", "Os", "Per", "Ros", "Tor"],
          "cyrillic": ["Ал", "Бар", "Вар", "Гор", "Дар", "Кар", "Лар", "Мар", "Нор", "Ол", "Пар", "Рос", "Сар", "Тар", "Фар", "Яр"]}


def kind_of(value: Column) -> Column:
    """The kind of a value that ANY matched; null for any other."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()])


def normal(kind: Column, value: Column) -> Column:
    """The form in which all ways to write ``value`` are the same."""
    return (F.when(kind.isin("card", "iban", "social", "phone"), F.translate(value, BETWEEN, "")).when(kind == "ip", value)
            .otherwise(F.translate(F.lower(value), "’", "'")))


def written(kind: Column, value: Column, new: Column) -> Column:
    """The normal form ``new`` written as ``value`` is."""
    def lay(c: Column, i: Column) -> Column:
        at = F.length(F.translate(F.substring(value, F.lit(1), i + 1), BETWEEN, ""))
        return F.when(F.instr(F.lit(BETWEEN), c) > 0, c).otherwise(F.substring(new, at, F.lit(1)))

    laid = F.concat(F.array_join(F.transform(F.split(value, ""), lay), ""), F.substring(new, F.length(F.translate(value, BETWEEN, "")) + 1, F.length(new)))
    name = F.when(value == F.upper(value), F.upper(new)).otherwise(F.initcap(new))
    return F.when(kind.isin("card", "iban", "social", "phone"), laid).when(kind.isin("given", "family", "initial"), name).otherwise(new)


def _pick(words: list[str], digest: Column, at: int | Column) -> Column:
    """One of 16 words by a hexadecimal digit of ``digest``."""
    return F.element_at(F.array(*map(F.lit, words)), F.conv(F.substring(digest, F.lit(at), F.lit(1)), 16, 10).cast("int") + 1)


def _byte(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 2), 16, 10)


def _digits(value: Column, digest: Column, keep: Column) -> Column:
    """``value`` with each digit and capital letter after the first ``keep`` characters drawn anew."""
    digit, letter = F.translate(digest, "0abcdef", "1234567"), F.translate(digest, "0123456789abcdef", "ABCDEFGHJKLMNPRS")

    def draw(c: Column, i: Column) -> Column:
        at = F.pmod(i, F.lit(64)) + 1
        return (F.when(i < keep, c).when(c.rlike("[0-9]"), F.substring(digit, at, F.lit(1)))
                .when(c.rlike("[A-Z]"), F.substring(letter, at, F.lit(1))).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), draw), "")


def _card(value: Column, digest: Column) -> Column:
    """A card number of the same issuer whose last digit checks the others (Luhn)."""
    drawn = F.regexp_replace(_digits(value, digest, F.lit(1)), r"\d$", "")
    figures = F.reverse(F.split(F.regexp_replace(drawn, "[^0-9]", ""), ""))

    def weigh(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(c.cast("int"))

    total = F.aggregate(F.filter(F.transform(figures, weigh), lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x)
    return F.concat(drawn, F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def surrogate(kind: Column, gender: Column, value: Column, tries: Column, key: str) -> Column:
    """The made-up value for the normal form ``value``, in normal form too; each number of ``tries`` gives another.

    Names and phone numbers grow with ``tries``, so there are always enough of them.
    """
    digest = F.sha2(F.concat_ws("\x01", F.lit(key), kind, value, tries.cast("string")), 256)
    again = F.when(tries > 0, F.concat(F.lit("."), F.substring(digest, 40, 8))).otherwise("")
    local = F.translate(F.substring(digest, 1, 12), "0123456789", "ghijkmnprs")
    email = F.concat(local, again, F.lit("@example."), F.substring_index(value, ".", -1))
    ip = F.concat_ws(".", (240 + F.pmod(_byte(digest, 1).cast("int"), F.lit(15))).cast("string"), _byte(digest, 3), _byte(digest, 5), _byte(digest, 7))
    phone = F.concat(_digits(value, digest, F.length(F.regexp_extract(value, CODE, 0))), F.substring(F.translate(digest, "0abcdef", "1234567"), F.lit(30), F.floor(tries / 8).cast("int")))

    def named(script: str) -> Column:
        syllables = [x.lower() for x in STARTS[script]]
        more = F.when(tries > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(tries, F.lit(1))), lambda i: _pick(syllables, digest, F.pmod(i, F.lit(59)) + 5)), "")).otherwise("")
        given = F.when(gender == "female", _pick(GIVEN[script, "female"], digest, 1)).otherwise(_pick(GIVEN[script, "male"], digest, 1))
        family = F.concat(_pick(syllables, digest, 2), _pick(syllables, digest, 3), more, _pick(ENDINGS[script], digest, 4))
        letters = "абвгдежзиклмнопр" if script == "cyrillic" else "abcdefghjklmnprs"
        return F.when(kind == "initial", _pick(list(letters), digest, 1)).when(kind == "given", F.lower(F.concat(given, more))).otherwise(family)

    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", _card(value, digest))
            .when(kind == "iban", _digits(value, digest, F.lit(2))).when(kind == "social", _digits(value, digest, F.lit(0)))
            .when(kind == "phone", phone).when(value.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin")))


NO_NAMES = "CAST(array() AS array<struct<word:string,kind:string,gender:string>>)"


def names(text: Column) -> Column:
    """``word, kind, gender`` of the words of all names behind a form of address; what follows a name's last blank is the family name."""
    def words(full: Column) -> Column:
        gender = F.when(full.rlike(rf"^(?:{FEMALE})\b"), "female").otherwise("male")
        name = F.regexp_replace(full, f"^{ADDRESS}", "")
        last = F.regexp_extract_all(F.substring_index(name, " ", -1), F.lit(WORD), F.lit(0))
        first = F.regexp_extract_all(F.regexp_replace(name, "[^ ]*$", ""), F.lit(WORD), F.lit(0))
        return F.concat(F.transform(last, lambda w: F.struct(w.alias("word"), F.lit("family").alias("kind"), F.lit("").alias("gender"))),
                        F.transform(first, lambda w: F.struct(w.alias("word"), F.lit("given").alias("kind"), gender.alias("gender"))))

    found = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(ADDRESS + NAME), F.lit(0)), words))
    return F.when(text.rlike(ADDRESS), F.array_distinct(found)).otherwise(F.expr(NO_NAMES))


def pattern(names: Column) -> Column:
    """What to replace in a text that holds ``names``: all that ANY matches, the words of the names where they can be names, and initials before them."""
    def words(chosen: Column) -> Column:
        return F.array_join(F.array_distinct(F.flatten(F.transform(chosen, lambda n: F.array(n["word"], F.upper(n["word"]))))), "|")

    every = words(names)
    apart = F.filter(names, lambda n: ~n["word"].isin(EVERYDAY))
    common = words(F.filter(names, lambda n: n["word"].isin(EVERYDAY)))
    start, end = r"(?<![\p{L}\p{M}\p{N}])", r"(?![\p{L}\p{M}\p{N}])"
    word = F.when(F.size(apart) > 0, F.concat(F.lit(rf"{start}(?=\p{{Lu}})(?:"), words(apart), F.lit(f"){end}")))
    beside = F.when(common != "", F.concat(F.lit(f"{start}(?:"), common, F.lit(rf"){end}(?:(?=[ -](?:"), every, F.lit(rf"){end})|(?<={start}(?:"), every,
                                           F.lit(")[ -](?:"), common, F.lit(rf"))|(?<={ADDRESS}(?:"), common, F.lit(")))")))
    dotted = F.concat(F.lit(rf"{start}\p{{Lu}}(?=\.(?:[ -]?\p{{Lu}}\.){{0,9}}[ -]?(?:"), every, F.lit(f"){end})"))
    plain = F.lit(rf"(?<={ADDRESS}{r'(?:\p{Lu} )?' * 4})\p{{Lu}}(?= \p{{Lu}})")
    return F.when(F.size(names) > 0, F.concat_ws("|", F.lit(ANY), word, beside, dotted, plain)).otherwise(F.lit(ANY))


def with_found(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with ``gaps``, the text around all personal values, and ``found``: ``written, value, kind, gender`` of each in order."""
    rows = docs.withColumn("names", names(F.col("text"))).withColumn("pattern", pattern(F.col("names")))
    some = F.col("text").rlike(SIGN) | (F.size("names") > 0)

    def describe(v: Column) -> Column:
        name = F.get(F.filter("names", lambda n: (n["word"] == v) | (F.upper(n["word"]) == v)), F.lit(0))
        kind = F.coalesce(kind_of(v), name["kind"], F.lit("initial"))
        return F.struct(v.alias("written"), normal(kind, v).alias("value"), kind.alias("kind"), F.coalesce(name["gender"], F.lit("")).alias("gender"))

    values = F.regexp_extract_all("text", F.concat(F.lit("("), F.col("pattern"), F.lit(")")), F.lit(1))
    nothing = F.expr("CAST(array() AS array<struct<written:string,value:string,kind:string,gender:string>>)")
    return (rows.withColumn("found", F.when(some, F.transform(values, describe)).otherwise(nothing))
            .withColumn("gaps", F.when(F.size("found") > 0, F.split("text", F.col("pattern"), -1))).drop("names", "pattern"))


def retries(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, gender, tries`` of the values that need another than their first surrogate for all to differ."""
    values = stored(values.distinct().withColumn("tries", F.lit(0)), "values")
    while True:
        drawn = values.withColumn("s", surrogate(F.col("kind"), F.col("gender"), F.col("value"), F.col("tries"), key))
        # Of values with one surrogate the smallest keeps it.  A surrogate that is itself a value gives way.
        first = drawn.groupBy("s").agg(F.min(F.struct("value", "kind", "gender")).alias("first"), F.count(F.lit(1)).alias("n"))
        real = values.select(F.col("value").alias("s")).distinct().withColumn("real", F.lit(True))
        clash = stored(first.join(real, "s", "left").filter("n > 1 OR real").select("s", "first", "real"), "clashes")
        if clash.isEmpty():
            return values.filter("tries > 0")
        loses = F.col("first").isNotNull() & (F.col("real").isNotNull() | (F.struct("value", "kind", "gender") != F.col("first")))
        values = stored(drawn.join(clash, "s", "left").select("value", "kind", "gender", (F.col("tries") + F.coalesce(loses, F.lit(False)).cast("int")).alias("tries")), "values")


def replace_personal(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` for each row of ``docs(doc_id, text)``, all personal values replaced.

    Texts without such values, null texts among them, stay as they are.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    docs = with_found(docs)
    # A plain explode would first filter by the size of what is found, and find it anew for each step of that.
    values = docs.select("doc_id", F.explode_outer("found").alias("v")).select("doc_id", "v.value", "v.kind", "v.gender").filter("kind != 'initial'")
    values = stored(values, "found")
    again = retries(values.drop("doc_id"), key)
    # Only documents that hold a value with a second surrogate need to be told about it.
    told = (values.join(again, ["value", "kind", "gender"]).select("doc_id", F.struct(F.concat_ws("\x01", "value", "kind", "gender").alias("v"), "tries").alias("t"))
            .groupBy(F.col("doc_id").alias("id")).agg(F.map_from_entries(F.collect_set("t")).alias("tries")))
    rows = docs.join(bounded_broadcast(stored(told, "retries")), F.col("doc_id").eqNullSafe(F.col("id")), "left")

    def replaced(v: Column) -> Column:
        tries = F.coalesce(F.element_at("tries", F.concat_ws("\x01", v["value"], v["kind"], v["gender"])), F.lit(0))
        return written(v["kind"], v["written"], surrogate(v["kind"], v["gender"], v["value"], tries, key))

    def further(v: Column, i: Column) -> Column:
        """Whether a word of a name only continues the one before it."""
        gap = F.get("gaps", i)
        named = [F.get("found", i - k)["kind"].isin("given", "family", "initial") for k in (0, 1)]
        return F.coalesce(named[0] & named[1] & (gap.rlike(f"^[ -]{PARTICLES}$") | (F.get("found", i - 1)["kind"] == "initial") & gap.rlike(r"^\.[ -]?$")), F.lit(False))

    new = F.concat(F.transform("found", replaced), F.array(F.lit("")))
    text = F.array_join(F.zip_with("gaps", new, lambda a, b: F.concat(a, b)), "")
    n = F.size(F.filter("found", lambda v, i: ~further(v, i)))
    return rows.select("doc_id", F.when(n > 0, text).otherwise(F.col("text")).alias("text"), n.alias("n_replaced"))


def replace_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced; the key here is public, a real release has a secret one."""
    return replace_personal(read(spark, sf_dir, "documents"), "documents")
