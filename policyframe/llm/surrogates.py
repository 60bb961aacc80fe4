"""Replaces personal data in texts by keyed surrogates of the same type and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyframe.llm.common import kept

# Titles that tell a name and its gender.
MALE = ["Mr", "Sir", "Herr", "Señor", "Sr", "Monsieur", "г-н"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "г-жа"]
# Titles of anybody.
NEUTRAL = ["Dr", "Prof", "Professor"]
# Syllables that names are made of, by script, and the endings by gender.
SYLLABLES = {"latin": "bel cor dan fen gil har jas kel lin mar nor pel ros sil tam ver".split(),
             "cyrillic": "бел вер гор дан жел зар кор лан мир нор пел рос сол тим фед яр".split()}
ENDINGS = {"latin": {"male": "o", "female": "a", "neutral": "e"},
           "cyrillic": {"male": "ов", "female": "ова", "neutral": "енко"}}

# A word of a name, without the 's of a possessive.
_NAME = r"\p{Lu}[\p{L}'’-]*\p{L}(?<!['’]s)(?!\p{L})"
_TITLE = "(?:(?:" + "|".join(MALE + FEMALE + NEUTRAL) + r")\.? ){1,3}"
_NAMED_SECRET = r"(?i:password|passwd|token|secret|api_key) ?[=:] ?[\"']?"
_CARD = r"\d(?:[ -]?\d){12,18}(?![\w-]?\d)"
_GROUPS = r"\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
_PHONES = [
    r"(?:\+?1[ .-]?)?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)",
    rf"(?:\+\d{{1,3}}[ .-]?|1[ .-])?\(\d{{1,4}}\)[ .-]?{_GROUPS}",
    rf"\+\d{{1,3}}[ .-]?\d{{1,4}}[ .-]{_GROUPS}",
    r"\+\d{1,3}[ .-]?\d{7,12}",
    # Without + or brackets: three groups or more, or two of which the first starts with 0.
    rf"(?!{_CARD})\d{{1,5}}[ .-]\d{{1,4}}[ .-]{_GROUPS}",
    r"0\d{1,4}[ -]\d{6,8}",
]
# One alternative per type of entity. Each starts where no longer word or number does.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,30}",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": rf"(?<![\w+])(?:{'|'.join(_PHONES)})(?!\d)",
    "card": rf"(?<![\w-]){_CARD}",
    "secret": rf"(?<!\w)(?:AKIA[0-9A-Z]{{16}}|{_NAMED_SECRET}[\w/+-]{{8,}})",
    "person": rf"(?<!\p{{L}}){_TITLE}{_NAME}(?: {_NAME})?",
}
_PERSON = PATTERNS["person"]
_ANY = "|".join(pattern for pattern in PATTERNS.values() if pattern != _PERSON)
_WORD = rf"(?<!\p{{L}}){_NAME}"
# What of a secret stays: its name and the sign after it.
_LABEL = rf"^(?:AKIA|{_NAMED_SECRET})"


def _kind(mention: Column) -> Column:
    """The first type whose pattern the whole mention fits."""
    named = [F.when(mention.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in PATTERNS.items()]
    return F.coalesce(*named, F.lit("phone"))


def _byte(digest: Column, i: Column) -> Column:
    """A number from 0 to 255 for each place ``i`` from 1."""
    at = (i - 1) % 64
    return (F.conv(F.substring(digest, at * 2 + 1, F.lit(2)), 16, 10).cast("int") + 7 * i) % 256


def _shaped(text: Column, digest: Column) -> Column:
    """Digits for digits, small letters for small ones, capitals for capitals; the rest stays."""
    def one(i: Column) -> Column:
        char, n = F.substring(text, i, F.lit(1)), _byte(digest, i)
        return (F.when(char.rlike("[0-9]"), (n % 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.char(n % 26 + 65))
                .when(char.rlike(r"\p{L}"), F.char(n % 26 + 97)).otherwise(char))
    return F.when(F.length(text) > 0, F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(text)), one), "")).otherwise("")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the one that the Luhn sum asks for."""
    return _checked(digits) == digits


def _checked(digits: Column) -> Column:
    """A card number with its last digit set so that the Luhn sum is right."""
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(body), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(body)), value), F.lit(0), lambda a, b: a + b)
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _named(script: Column, gender: Column, digest: Column, size: int) -> Column:
    """A word of a name, of ``size`` syllables and the gender's ending."""
    def of(kind: str) -> Column:
        table, ends = SYLLABLES[kind], ENDINGS[kind]
        syllable = lambda i: F.element_at(F.array(*map(F.lit, table)), _byte(digest, F.lit(i)) % len(table) + 1)
        ending = F.when(gender == "male", ends["male"]).when(gender == "female", ends["female"]).otherwise(ends["neutral"])
        return F.concat(F.initcap(F.concat(*(syllable(i) for i in range(1, size + 1)))), ending)
    return F.when(script == "cyrillic", of("cyrillic")).otherwise(of("latin"))


def _surrogate(key: str, attempt: int) -> Column:
    """The replacement of ``value`` by ``kind``; another one at each attempt."""
    value, kind = F.col("value"), F.col("kind")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, F.lit(str(attempt))), 512)
    domain = F.regexp_extract(value, "@(.*)$", 1)
    host = F.substring(F.sha2(F.concat_ws("\n", F.lit(key), domain), 256), 1, 12)
    first = F.substring(value, 1, 1)
    octet = lambda i: _byte(digest, F.lit(i)).cast("string")
    person = F.split(value, "\n")
    return (F.when(kind == "email", F.concat(
                _shaped(F.regexp_extract(value, "^(.*)@", 1), digest), F.lit("@h"), host, F.lit(".example.com")))
            # Addresses from 240.0.0.0 on belong to nobody.
            .when(kind == "ip", F.concat_ws(".", (_byte(digest, F.lit(1)) % 15 + 240).cast("string"),
                                            octet(2), octet(3), octet(4)))
            .when(kind == "card", _checked(F.concat(first, F.substring(_shaped(value, digest), 2, 99))))
            .when(kind == "phone", F.concat(first, F.substring(_shaped(value, digest), 2, 99)))
            .when(kind == "person", _named(person[0], person[1], digest, 3 + attempt))
            .otherwise(_shaped(value, digest)))


def _values(mentions: DataFrame) -> DataFrame:
    """``mention`` with its ``kind`` and ``value``: what mentions of one entity have in common.

    A person's mention has a row for each word of the name. Numbers that only look like
    those of cards have none.
    """
    mention, kind = F.col("mention"), F.col("kind")
    name = F.regexp_replace(mention, f"^{_TITLE}", "")
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    titled = lambda titles: F.regexp_extract(mention, f"^{_TITLE}", 0).rlike(rf"(?:^| )(?:{'|'.join(titles)})\.? ")
    gender = F.when(titled(FEMALE), "female").when(titled(MALE), "male").otherwise("neutral")
    digits = F.regexp_replace(mention, "[^0-9]", "")
    values = (F.when(kind == "email", F.array(F.lower(mention)))
              .when(kind == "card", F.when(_luhn(digits), F.array(digits)))
              .when(kind == "phone", F.array(digits))
              .when(kind == "person", F.transform(F.split(name, " "), lambda w: F.concat_ws("\n", script, gender, w)))
              .when(kind == "secret", F.array(F.regexp_replace(mention, _LABEL, ""))).otherwise(F.array(mention)))
    return mentions.withColumn("kind", _kind(mention)).withColumn("value", F.explode(values))


def _assigned(values: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value`` and ``fake``, where no two values share a fake and no fake is a value.

    Values whose surrogate is taken try again under another number until none is left.
    Names grow by a syllable each time, so they don't run out.
    """
    open_values, done, attempt = values, None, 0
    while True:
        tried = open_values.withColumn("fake", _surrogate(key, attempt))
        taken = values.select("kind", F.col("value").alias("fake"))
        if done is not None:
            taken = taken.union(done.select("kind", "fake"))
        free = tried.join(taken, ["kind", "fake"], "left_anti")
        won = free.groupBy("kind", "fake").agg(F.min("value").alias("value")).select("kind", "value", "fake")
        done = kept(won if done is None else done.union(won))
        open_values = kept(open_values.join(done, ["kind", "value"], "left_anti"))
        attempt += 1
        if open_values.isEmpty():
            return done


def _rendered() -> Column:
    """The surrogate written as the mention is: with its label, or its spaces and signs."""
    mention, fake, kind = F.col("mention"), F.col("fake"), F.col("kind")
    def one(i: Column) -> Column:
        char = F.substring(mention, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]"), F.substring(fake, at, F.lit(1))).otherwise(char)
    spaced = F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), one), "")
    return (F.when(kind.isin("phone", "card"), spaced)
            .when(kind == "secret", F.concat(F.regexp_extract(mention, _LABEL, 0), fake)).otherwise(fake))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Texts with e-mail and IP addresses, phone and card numbers, secrets and names replaced.

    An entity has the same surrogate wherever and however it is written, and no
    other entity has it; nor does any text hold it as an entity. Surrogates
    depend on ``key``, without which they can't be traced. Names keep their
    gender and script, card numbers a right checksum, numbers their spacing.

    Names are found by a title. Each of their words is then replaced wherever the
    text has it, titled or not, so that "Mr Carl Dorn", "Carl Dorn" and "Mr Dorn" stay
    one person. A word that a text uses for several genders gets one surrogate there.
    Numbers without the checksum of a card stay.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` and
    ``n_entities`` (mentions replaced, each word of a name by itself). Null and
    empty texts stay as they are. Rows are matched by their texts, so null or
    repeated ids don't matter. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    found = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    people = F.regexp_extract_all("text", F.lit(_PERSON), F.lit(0))
    digest = F.md5("text")
    mentions = kept(docs.select(digest.alias("digest"), F.explode(F.array_distinct(F.concat(found, people))).alias("mention"))
                    .distinct())
    written = kept(_values(mentions.select("mention").distinct()))
    fakes = _assigned(kept(written.select("kind", "value").distinct()), key)
    is_name = F.col("kind") == "person"
    new = written.join(fakes, ["kind", "value"]).select(
        "mention", "value", F.when(is_name, F.substring_index("value", "\n", -1)).otherwise(F.col("mention")).alias("old"),
        F.when(is_name, F.col("fake")).otherwise(_rendered()).alias("new"))
    of_text = (mentions.join(new, "mention").groupBy("digest", "old").agg(F.min_by("new", "value").alias("new"))
               .groupBy("digest").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("new")))

    replaced = lambda old: F.coalesce(F.try_element_at("new", old), old, F.lit(""))
    names = lambda gap: F.regexp_extract_all(gap, F.lit(_WORD), F.lit(0))
    renamed = lambda gap: F.array_join(F.zip_with(
        F.split(gap, _WORD, -1), names(gap), lambda rest, name: F.concat(rest, replaced(name))), "")
    gaps = F.split("text", _ANY, -1)
    joined = F.array_join(F.zip_with(gaps, found, lambda gap, mention: F.concat(renamed(gap), replaced(mention))), "")
    known = F.filter(F.concat(found, F.flatten(F.transform(gaps, names))), lambda old: F.map_contains_key("new", old))
    return (docs.withColumn("digest", digest).join(of_text, "digest", "left")
            .select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(joined).alias("text"),
                    F.when(F.col("new").isNull(), 0).otherwise(F.size(known)).alias("n_entities")))
