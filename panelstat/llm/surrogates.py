"""Personal data replaced by surrogates of the same kind and form.

E-mail addresses, phone and card numbers, network addresses, account numbers,
secrets and names after a title are found by one pattern and rewritten letter
by letter. Each letter or digit moves within its own kind (digits, vowels or
consonants of its script, in its case) by an amount that only the key and what
stands before it decide. So

* the same entity has the same surrogate in all documents, however its digits are
  grouped, and a name has the same one with and without the first name,
* two entities of one form never share a surrogate, however many there are:
  the rewriting can be undone by whoever has the key, hence nothing can collide,
* titles and gendered endings of names, separators, country codes, the first
  digit and the validity of a card's check digit, and ranges of network
  addresses stay as they are.

A name that follows a title is replaced everywhere in the same text, also without the title
(in scripts without spaces only beside the title). Book numbers and the checksums of
revisions are no personal data. Texts of any length are read at once; equal texts have
equal results.

Only Spark SQL functions are used and no row leaves its partition. A null text
stays null; a text without personal data is returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Titles that announce a name.
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Sir|Herr|Frau|Mme|Mlle|Madame|Monsieur|Señor|Señora|Sr|Sra|Don|Doña|Signor|Signora|Dott|Г-н|Г-жа"
TITLE = rf"(?:(?:{TITLES})\.? )+"
#: Small words within names.
PARTICLES = "af|al|av|bin|da|de|del|della|den|der|di|do|dos|du|el|la|las|le|los|van|von|y|zu"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Kinds of personal data and their patterns; the first that fits at a place counts.
KINDS = {
    "email": r"[\p{L}0-9][\p{L}0-9._%+-]{0,63}@[\p{L}0-9](?:[\p{L}0-9.-]{0,252}[\p{L}0-9])?\.\p{L}{2,24}",
    "address": rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])",
    "secret": r"(?:(?<!(?:commit|revision|sha1|sha256|md5|checksum)[ :=]{1,3})[0-9a-f]{32,}+|[0-9A-F]{32,}+|(?:sk|pk|ghp|gho|xox[abp]|AKIA)[-_A-Za-z0-9]{16,}+)(?![A-Za-z0-9])",
    "account": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "card": r"(?!97[89](?:[ -]?[0-9]){10}(?![ -]?[0-9]))[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])|\+[0-9](?:[ .-]?[0-9]){7,13}(?![0-9])"
    r"|(?<!ISBN(?:-10)?[: ]{1,2})0[1-9](?:[ .\-/]?[0-9]){7,10}(?![ .\-/]?[0-9])|(?<![0-9][ .-])[2-9][0-9]{9}(?![0-9]|[ .-][0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A name has any number of words; it ends where other personal data or the next title begins.
SPOKEN = r"(?:\p{Lu}\p{L}*+(?:['’]\p{Lu}\p{L}*+)*+|\p{IsHan}{1,4}+|(?!\p{IsHan})\p{Lo}{2,}+)"
WORD = rf"(?!(?:{TITLES})\.? |{KINDS['email']}|{KINDS['secret']}|{KINDS['account']})(?:(?:{PARTICLES}) ){{0,3}}{SPOKEN}"
KINDS["name"] = rf"{TITLE}{WORD}(?:\. {WORD}|[ -]{WORD})*+"
#: Words of a text and what stands between them.
TOKEN = r"\p{L}++(?:['’]\p{Lu}\p{L}*+)*+|[^\p{L}]++"
#: Personal data starts where no letter or digit stands before.
PATTERN = r"(?<![\p{L}\p{N}])(?:" + "|".join(f"(?:{p})" for p in KINDS.values()) + ")"
#: Letters that may stand for each other; each is replaced by another of its group.
GROUPS = [
    "0123456789", "aeiou", "bcdfghklmnprstvw", "jqxyz", "AEIOU", "BCDFGHKLMNPRSTVW", "JQXYZ", "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
DIGITS = GROUPS[:1]
#: First and last letter of scripts in which any letter may stand for any other.
SCRIPTS = ["一龥", "ぁん", "ァン", "가힣", "ءي", "את", "अह", "กฮ"]
#: Characters of a secret that are rewritten together.
BLOCK = 128
HEX_GROUPS = ["0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ"]


def _drawn(key: str, *parts: Column) -> Column:
    """A number that the key and ``parts`` decide."""
    return F.conv(F.substring(F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256), 1, 13), 16, 10).cast("bigint")


def _rewritten(text: Column, key: str, kind: str | Column, groups: list[str], fixed=None) -> Column:
    """``text`` with each character moved within its group; ``fixed(text, i)`` says which stay."""

    def step(done: Column, i: Column) -> Column:
        before = F.substr(text, F.lit(1), i - 1)
        before = F.regexp_replace(before, "[^0-9]", "") if groups == DIGITS else before
        char, draw = F.substr(text, i, F.lit(1)), _drawn(key, F.lit(kind), before)
        moved = F.when(F.lit(False), char)
        for group in groups:
            at = F.position(char, F.lit(group))
            moved = moved.when(at > 0, F.substr(F.lit(group), ((at + draw % (len(group) - 1)) % len(group) + 1).cast("int"), F.lit(1)))
        if groups is GROUPS:
            code = F.ascii(char)
            for first, last in SCRIPTS:
                size = ord(last) - ord(first) + 1
                new = ord(first) + (code - ord(first) + 1 + draw % (size - 1)) % size
                letter = F.decode(F.unhex(F.lpad(F.hex(new.cast("bigint")), 8, "0")), "UTF-32")
                moved = moved.when(char.between(first, last), letter)
        moved = moved.otherwise(char)
        return F.concat(done, moved if fixed is None else F.when(fixed(text, i), char).otherwise(moved))

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(""), step)


def _secret(text: Column, key: str) -> Column:
    """Blocks of the text are rewritten one by one, each by what it and the block before it
    hold, so that the work grows with the length and not with its square."""
    blocks = F.regexp_extract_all(text, F.lit(f".{{1,{BLOCK}}}"), F.lit(0))
    before = F.concat(F.array(F.lit("")), F.slice(blocks, F.lit(1), F.size(blocks) - 1))
    return F.array_join(F.zip_with(blocks, before, lambda x, last: _rewritten(x, key, F.concat(F.lit("secret"), last), HEX_GROUPS)), "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a valid card number."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when((n - i) % 2 == 0, doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(digit)

    return F.pmod(-F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add), F.lit(10))


def _card(text: Column, key: str) -> Column:
    """All digits but the first move; the last keeps its distance from the valid check digit."""
    body = F.substr(text, F.lit(1), F.length(text) - 1)
    moved = _rewritten(body, key, "card", DIGITS, lambda _, i: i == 1)
    plain = lambda x: F.regexp_replace(x, "[ -]", "")
    last = F.substr(text, F.length(text), F.lit(1)).cast("int")
    return F.concat(moved, F.pmod(last - _check_digit(plain(body)) + _check_digit(plain(moved)), F.lit(10)).cast("string"))


def _address(text: Column, key: str) -> Column:
    """Each part of a network address moves within 0 to 255 by what the parts before it decide."""
    parts = F.split(text, r"\.")
    moved = lambda part, i: ((part.cast("int") + 1 + _drawn(key, F.lit("address"), F.array_join(F.slice(parts, F.lit(1), i), ".")) % 255) % 256).cast("string")
    return F.array_join(F.transform(parts, moved), ".")


def _name_word(word: Column, key: str) -> Column:
    """A word of a name; small words stay, and so does the last letter of names with cases."""
    ends = lambda text, i: (i == F.length(text)) & (i > 1) & F.substr(text, i, F.lit(1)).rlike(r"\p{Ll}")
    return F.when(word.rlike(rf"^(?:{PARTICLES}|[^\p{{L}}]+)$"), word).otherwise(_rewritten(word, key, "name", GROUPS, ends))


def _named(entities: Column, key: str) -> Column:
    """The words of all names among the entities, with their surrogates."""
    names = F.filter(entities, lambda x: x.rlike(f"^{TITLE}"))
    words = F.flatten(F.transform(names, lambda x: F.regexp_extract_all(F.regexp_replace(x, f"^{TITLE}", ""), F.lit(TOKEN), F.lit(0))))
    words = F.array_distinct(F.filter(words, lambda x: x.rlike(r"^(?:\p{Lu}.|\p{Lo})")))
    return F.map_from_arrays(words, F.transform(words, lambda x: _name_word(x, key)))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity."""
    fits = lambda kind: entity.rlike(f"^(?:{KINDS[kind]})$")
    title = F.regexp_extract(entity, f"^{TITLE}", 0)
    name = F.regexp_extract_all(F.substr(entity, F.length(title) + 1), F.lit(TOKEN), F.lit(0))
    dot = F.regexp_extract(entity, r"\.\p{L}+$", 0)
    country = F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[ .(-])|^\+[0-9]", 0)
    rest = lambda head: F.substr(entity, F.length(head) + 1)
    return (
        F.when(fits("email"), F.concat(_rewritten(F.substr(entity, F.lit(1), F.length(entity) - F.length(dot)), key, "email", GROUPS), dot))
        .when(fits("address"), _address(entity, key))
        .when(fits("secret"), _secret(entity, key))
        .when(fits("account"), F.concat(F.substring(entity, 1, 2), _rewritten(F.substr(entity, F.lit(3)), key, "account", GROUPS)))
        .when(fits("card"), _card(entity, key))
        .when(title != "", F.concat(title, F.array_join(F.transform(name, lambda x: _name_word(x, key)), "")))
        .otherwise(F.concat(country, _rewritten(rest(country), key, "phone", DIGITS)))
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """All rows and columns, with surrogates in ``text``.

    With ``found`` a column of that name tells, for each text, the number of entities,
    of different entities and of different surrogates; the last two are equal.
    """
    body, entities, new = F.col("_body"), F.col("_entities"), F.col("_new")
    some = F.size(entities) > 0
    # Names that were found once are replaced wherever else the text has them.
    again = lambda piece: F.array_join(F.transform(F.regexp_extract_all(piece, F.lit(TOKEN), F.lit(0)), lambda x: F.coalesce(F.try_element_at("_named", x), x)), "")
    pieces = F.split(body, PATTERN, -1)
    pieces = F.when(F.col("_named").isNotNull(), F.transform(pieces, lambda x: again(x))).otherwise(pieces)
    joined = F.concat(F.array_join(F.zip_with(F.slice(pieces, F.lit(1), F.size(entities)), new, lambda a, b: F.concat(a, b)), ""), F.element_at(pieces, -1))
    names = [c for c in docs.columns if c.lower() != (found or "").lower()]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(f"`{text}`").cast("string").alias("_body"))
    rows = rows.withColumn("_entities", F.regexp_extract_all(body, F.lit(PATTERN), F.lit(0)))
    rows = rows.withColumn("_new", F.when(some, F.transform(entities, lambda x: surrogate(x, key))))
    rows = rows.withColumn("_named", F.when(F.exists(entities, lambda x: x.rlike(f"^{TITLE}")), _named(entities, key)))
    out = [F.when(some, joined).otherwise(body).alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in names]
    if found:
        distinct = lambda x: F.coalesce(F.size(F.array_distinct(x)), F.lit(0))
        counts = (("entities", F.coalesce(F.size(entities), F.lit(0))), ("different", distinct(entities)), ("surrogates", F.when(some, distinct(new)).otherwise(0)))
        out.append(F.struct(*[c.alias(name) for name, c in counts]).alias(found))
    return rows.select(*out)
