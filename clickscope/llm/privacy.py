r"""Personal data replaced by keyed surrogates of the same kind.

Detected are e-mail addresses, IP addresses, phone, card and other identity
numbers, long opaque tokens, and people's names: a known given name (with further
ones or initials) before a family name, a title before a family name, and, in the
same text, later mentions of that family name alone.  Names in capitals only and
given names outside the tables, without a title, are not found; callers can pass
larger tables.

An entity gets the same surrogate wherever it occurs, however it is written
(coreference), and two entities never share one (distinctness).  Surrogates keep
the format: digits stay digits, letters keep case and script, separators stay,
card numbers keep the validity of their check digit, given names keep gender and
script, and relatives keep a common family name.

Surrogates follow from a secret key and the entity.  Those that coincide with
another surrogate or with a real entity are drawn again until none does.  Only
mentions are shuffled for this; texts without personal data never move.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import join_hot, settle, text_or_empty

# Common given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): "Aisha Alice Amy Ana Andrea Anita Anna Anne Ashley Barbara Camille Carmen Carol Charlotte Claire Deborah Elena "
    "Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria "
    "Marie Mary Mei Michelle Monika Nancy Olivia Patricia Petra Pilar Priya Rachel Sabine Sandra Sarah Sophie Susan Ursula Yuki",
    ("latin", "male"): "Ahmed Alexander Andreas Andrew Anthony Antonio Arjun Brian Carlos Charles Christopher Daniel David Edward Eric "
    "Francisco Frank George Hans Henri Henry Hiroshi Jacques James Jason Javier Jean John Jose Joseph Juan Jürgen Kevin Klaus Louis Luis Mark "
    "Matthew Michael Miguel Mohammed Patrick Paul Pedro Peter Philippe Pierre Rahul Richard Robert Ryan Steven Stefan Thomas Wei William Wolfgang",
    ("cyrillic", "female"): "Анастасия Анна Вера Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Надежда Наталья Нина Ольга "
    "Светлана Татьяна Юлия",
    ("cyrillic", "male"): "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег Павел "
    "Роман Сергей Юрий",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra"
# Syllables of invented family names.
SYLLABLES = {
    "latin": "bar bel cor dal den fer gar hal kel lan lor mar mel nor pel ran ros sel tan tor val ver wen wil",
    "cyrillic": "бар бел вер вол гор дал зор кал лев лин мар мир нов пол рад рос сав тал тих фед",
}

FAMILY = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
EMAIL = r"[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]++(?:\.[\p{L}\p{N}\-]++)+"
IP = r"(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
PHONE = r"(?:\+\d{1,3}[ .\-]?)?\(\d{2,4}\)[ .\-]?\d{3,4}[ .\-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?!\d)"
NUMBER = r"\d{3}-\d{2,3}-\d{4}(?!\d)|\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?!\d)"
ACCOUNT = r"\p{Lu}{2}\d{2}(?:\x20?[\p{Lu}\d]{4}){3,7}(?:\x20?[\p{Lu}\d]{1,3})?(?![\p{L}\d])"
OPAQUE = r"(?=[A-Za-z_]*+\d)[A-Za-z0-9_]{32,}+"
FEMALE_ENDING = "(?<=ов|ев|ин)а$"
ROUNDS = 20


def _any_of(names: list[str]) -> str:
    """A pattern for whole words of a list, branching by first letter so that long lists stay cheap."""
    groups = groupby(sorted(set(names)), key=lambda n: n[0])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(n[1:] for n in rest)})" for first, rest in groups) + r")(?![\p{L}\p{N}])"


def private_pattern(given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES) -> str:
    """The pattern of all personal data that can be told without knowing the rest of the text."""
    given = _any_of(" ".join(given_names.values()).split())
    between = rf"(?:\x20(?:{given}(?=\x20\p{{Lu}})|\p{{Lu}}\.))*\x20(?:(?:van|von|de|der|den|del|di|la)\x20){{0,2}}"
    name = rf"(?=\p{{Lu}})(?:{_any_of(TITLES.split())}\.?(?:\x20{given}(?=\x20\p{{Lu}}))?|{given}){between}{FAMILY}"
    start = r"[\p{L}\p{N}._%+\-]"
    return rf"(?<!{start})(?:(?={start})(?:{EMAIL}|{OPAQUE}|{name}|{ACCOUNT}|{PHONE}|{IP}|{NUMBER})|{PHONE})"


def kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(~value.rlike(r"\d"), "name")
        .when(value.rlike(rf"^{IP}$"), "ip")
        .when(value.rlike(r"\p{L}"), "opaque")
        .otherwise("number")
    )


def family_name(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def text_pattern(found: Column, pattern: str) -> Column:
    """``pattern``, and the family names among a text's personal data where they stand alone."""
    families = F.array_distinct(F.transform(F.filter(found, lambda m: kind(m) == "name"), family_name))
    alone = F.concat(F.lit(pattern + r"|(?<![\p{L}\p{N}._%+\-])(?=\p{Lu})(?:"), F.array_join(families, "|"), F.lit(r")(?![\p{L}\p{N}\-])"))
    return F.when(F.size(families) > 0, alone).otherwise(F.lit(pattern))


def entity(value: Column) -> Column:
    """What a mention refers to, with differences of writing removed.

    Names count by family name, in its male form where Cyrillic ones have two.
    Phone numbers count without a country code that may be left out: +1, or one before brackets.
    """
    local = F.regexp_replace(value, r"^\+(?:1(?!\d)|\d{1,3}[ .\-]?(?=\())", "")
    return (
        F.when(kind(value).isin("email", "opaque"), F.lower(F.regexp_replace(value, " ", "")))
        .when(kind(value) == "number", F.regexp_replace(local, r"\D", ""))
        .when(kind(value) == "name", F.regexp_replace(family_name(value), FEMALE_ENDING, ""))
        .otherwise(value)
    )


def _draw(seed: Column, at: Column | int, size: int) -> Column:
    """A number below ``size`` that follows from the keyed seed and a position."""
    return F.pmod(F.xxhash64(seed, F.lit(at) if isinstance(at, int) else at), F.lit(size)).cast("int")


def _pick(alphabet: str, seed: Column, at: Column) -> Column:
    return F.substring(F.lit(alphabet), _draw(seed, at, len(alphabet)) + 1, F.lit(1))


def _scrambled(value: Column, seed: Column, kept: int = 0) -> Column:
    """``value`` with each letter and digit but the first ``kept`` replaced by another of its class."""
    letters = F.when(value.rlike("^[0-9a-f]+$"), "f").otherwise("z")

    def swap(c: Column, i: Column) -> Column:
        return (
            F.when(i < kept, c)
            .when(c.between("0", "9"), _pick("0123456789", seed, i))
            .when(c.between("a", "z"), F.when(letters == "f", _pick("abcdef", seed, i)).otherwise(_pick("abcdefghijklmnopqrstuvwxyz", seed, i)))
            .when(c.between("а", "я"), _pick("абвгдежзиклмнопрстуфхцчшэюя", seed, i))
            .when(c.rlike(r"\p{L}"), _pick("abcdefghijklmnopqrstuvwxyz", seed, i))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _check_sum(digits: Column) -> Column:
    """The card numbers' check sum modulo 10; 0 for valid numbers."""
    def weighed(c: Column, i: Column) -> Column:
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighed), F.lit(0), lambda a, b: a + b) % 10


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity; each attempt gives another."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), value, attempt.cast("string")), 256)

    digits = _scrambled(value, seed, kept=1)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    last = F.pmod(_check_sum(value) - _check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    number = F.when(F.length(value) >= 13, F.concat(body, last)).otherwise(digits)

    octets = F.transform(F.array(*map(F.lit, range(4))), lambda i: (_draw(seed, i, 254) + 1).cast("string"))
    domain_end = F.regexp_extract(value, r"\.[^.]*$", 0)
    address = F.concat(_scrambled(F.substring(value, F.lit(1), F.length(value) - F.length(domain_end)), seed), domain_end)

    def invented(script: str, ending: str) -> Column:
        parts = SYLLABLES[script].split()
        listed = F.array(*map(F.lit, parts))
        made = F.transform(F.sequence(F.lit(1), 3 + attempt), lambda i: F.element_at(listed, _draw(seed, i, len(parts)) + 1))
        return F.concat(F.initcap(F.array_join(made, "")), F.lit(ending))

    name = F.when(value.rlike(r"\p{IsCyrillic}"), invented("cyrillic", "ов")).otherwise(invented("latin", ""))
    what = kind(value)
    return (
        F.when(what == "email", address).when(what == "ip", F.array_join(octets, ".")).when(what == "name", name)
        .when(what == "opaque", _scrambled(value, seed)).otherwise(number)
    )


def _successors(names: list[str], key: str) -> dict[str, str]:
    """Each name's replacement from its own list: the next one in an order that follows from the key."""
    order = sorted(set(names), key=lambda n: hmac.new(key.encode(), n.encode(), hashlib.sha256).digest())
    return dict(zip(order, order[1:] + order[:1], strict=True))


def renamed(mention: Column, family: Column, key: str, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES) -> Column:
    """A person's name with another family name, other given names of the same gender and script, and other initials."""
    others = _successors([f"{c}." for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"], key)
    for names in given_names.values():
        others |= _successors(names.split(), key)
    table = F.str_to_map(F.lit(",".join(f"{a}:{b}" for a, b in others.items())), F.lit(","), F.lit(":"))
    words = F.split(mention, " ")
    first = F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda w: F.coalesce(F.try_element_at(table, w), w))
    ending = F.when(family_name(mention).rlike(FEMALE_ENDING), "а").otherwise("")
    return F.array_join(F.concat(first, F.array(F.concat(family, ending))), " ")


def written_like(mention: Column, replacement: Column) -> Column:
    """The surrogate in the mention's own writing: its separators, its country code and its case."""
    def signs(value: Column) -> Column:
        return F.length(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))

    def place(c: Column, i: Column) -> Column:
        at = signs(F.substring(mention, F.lit(1), i + 1)) - signs(mention) + F.length(replacement)
        return F.when(c.rlike(r"[\p{L}\p{N}]") & (at > 0), F.substring(replacement, at, F.lit(1))).otherwise(c)

    spaced = F.when(
        (kind(mention) == "number") | mention.contains(" ") & (kind(mention) == "opaque"),
        F.array_join(F.transform(F.split(mention, ""), place), ""),
    ).otherwise(replacement)
    return F.when(kind(mention).isin("email", "opaque") & (mention == F.upper(mention)), F.upper(spaced)).otherwise(spaced)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """entity and its surrogate, for distinct entities; no surrogate equals another or a real entity."""
    known = settle(entities.select("entity").distinct(), "entities")
    open_ = known.withColumn("attempt", F.lit(0))
    done: list[DataFrame] = []
    for _ in range(ROUNDS):
        drawn = open_.withColumn("surrogate", surrogate(F.col("entity"), F.col("attempt"), key))
        taken = [known.select(F.col("entity").alias("surrogate")), *(d.select("surrogate") for d in done)]
        free = drawn.join(reduce(DataFrame.union, taken), "surrogate", "left_anti")
        owners = free.groupBy("surrogate").agg(F.min("entity").alias("entity"))
        done.append(settle(owners.select("entity", "surrogate"), "surrogates"))
        open_ = settle(open_.join(done[-1], "entity", "left_anti").withColumn("attempt", F.col("attempt") + 1), "open")
        if open_.isEmpty():
            return reduce(DataFrame.union, done)
    raise RuntimeError(f"{ROUNDS} draws left entities without a surrogate of their own")


def with_surrogates(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES
) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and n_replaced, the number of mentions.

    Null and empty texts stay as they are, repeated rows stay repeated and get equal
    texts, and a column named n_replaced is overwritten.  Keep ``key`` secret: with it,
    equal entities get equal surrogates in every run; without it, they can't be traced back.
    """
    pattern = private_pattern(given_names)
    mine = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    found = docs.select(mine.alias("_row"), text_or_empty(text_col).alias("text"))
    found = found.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).where("size(found) > 0")
    every = F.regexp_extract_all("text", text_pattern(F.col("found"), pattern), F.lit(0))
    found = found.select("_row", every.alias("found")).dropDuplicates(["_row"]).select("_row", F.posexplode("found").alias("at", "mention"))
    found = settle(found.withColumn("entity", entity(F.col("mention"))), "mentions")
    mention, drawn = F.col("mention"), F.col("surrogate")
    new = F.when(kind(mention) == "name", renamed(mention, drawn, key, given_names)).otherwise(written_like(mention, drawn))
    replaced = join_hot(found, surrogates(found, key), "entity", "_row").select("_row", F.struct("at", "mention", new.alias("text")).alias("new"))
    replaced = replaced.groupBy("_row").agg(F.sort_array(F.collect_list("new")).alias("_new"))

    private = text_or_empty(text_col).rlike(pattern)
    clean = docs.where(~private).withColumn("n_replaced", F.lit(0))
    hit = docs.where(private).withColumn("_row", mine).join(replaced, "_row")
    between = F.split(F.col(text_col), text_pattern(F.col("_new.mention"), pattern), -1)
    hit = hit.withColumn("_between", between)
    rest = F.slice("_between", F.lit(2), F.size("_new"))
    built = F.concat(F.element_at("_between", 1), F.array_join(F.zip_with("_new", rest, lambda n, b: F.concat(n["text"], b)), ""))
    hit = hit.withColumn("n_replaced", F.size("_new")).withColumn(text_col, built)
    return clean.unionByName(hit.select(*clean.columns))
