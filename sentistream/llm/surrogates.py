"""Replace personal data and secrets in texts by keyed surrogates of the same kind.

Equal entities get equal surrogates in every document, whatever their
punctuation; different entities stay different. Numbers keep their layout and
pass through a keyed permutation of all numbers of their length, titled names
keep title, gender, script and case, and bank accounts their country and letters.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is replaced, as Java patterns; where two begin at one place, the first wins.
#: Digits after a decimal point are no number of their own. After a digit and a comma, long numbers count as the next
#: field of a row, but short groups as the rest of an amount such as 1,200.
#: Numbers of a book, sums in groups of thousands and rows of years are no phone numbers.
BOOK = r"(?<!ISBN[-0-9: ]{0,24})"
NO_PHONE = r"(?![1-9][0-9]{0,2}(?:[ .][0-9]{3})+(?![0-9])|(?:1[5-9]|20)[0-9]{2}[ -](?:1[5-9]|20)[0-9]{2}(?![0-9]))"
WORD = r"(?:\p{Lu}\p{Ll}+|\p{Lu}{2,})"
PATTERNS = {
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7} ?[A-Z0-9]{1,4}(?![A-Za-z0-9])",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "key": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|AKIA[0-9A-Z]{16}|gh[a-z]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "number": r"(?=[0-9])(?<![0-9A-Za-z])(?<![0-9]\.)" + BOOK + r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9A-Za-z])",
    "phone": r"(?=[0-9+(])(?<![0-9A-Za-z+])" + BOOK + NO_PHONE + r"(?:(?=[+(])|(?<![0-9][.,-]))(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9A-Za-z]|-[0-9])"
             r"|\+[0-9](?:(?: ?\(|\) ?|[ .-])?[0-9]){7,14}(?![0-9A-Za-z])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|г-н|г-жа)\.? " + WORD + f"(?: {WORD})?" + r"(?!\p{L})",
}
ANY = "|".join(PATTERNS.values())
#: A text without one of these holds nothing to replace.
HINT = r"[0-9@]|(?:Mr|Ms|Mrs|Herr|Frau|Monsieur|Madame|Mme|Señora?|г-н|г-жа)\.? \p{Lu}|[A-Fa-f]{32}|sk-|gh[a-z]_"
FEMALE = r"^(?:Mrs|Ms|Frau|Madame|Mme|Señora|г-жа)"
ACCOUNT = "^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$"
CYRILLIC = ("abcdefghijklmnoprstuvz", "абкдефгхийклмнопрстувз")


def keyed(key: Column, value: Column) -> Column:
    """64 hex digits that depend on the key and the value."""
    return F.sha2(F.concat_ws("|", key, value), 256)


def _number(digits: Column, first: int, last: int) -> Column:
    return F.conv(F.substring(digits, first, last - first + 1), 16, 10).cast("long")


def permuted(a: Column, b: Column, a_size: Column, b_size: Column, key: Column) -> Column:
    """Permute all pairs a < a_size, b < b_size: each half in turn moves by a keyed hash of the other, so no two pairs meet."""
    shift = lambda x, i: _number(keyed(key, F.concat_ws("|", i, x, a_size, b_size)), 1, 15)

    def step(s: Column, i: Column) -> Column:
        move_a = i % 2 == 0
        return F.struct(
            F.when(move_a, (s["a"] + shift(s["b"], i)) % a_size).otherwise(s["a"]).alias("a"),
            F.when(move_a, s["b"]).otherwise((s["b"] + shift(s["a"], i)) % b_size).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(6))), F.struct(a.alias("a"), b.alias("b")), step)


def permuted_digits(digits: Column, key: Column) -> Column:
    """A string of 2 to 30 digits as another of the same length."""
    n, left = F.length(digits), F.floor(F.length(digits) / 2).cast("int")
    right = n - left
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    out = permuted(F.substring(digits, F.lit(1), left).cast("long"), F.substring(digits, left + 1, right).cast("long"), size(left), size(right), key)
    return F.concat(F.lpad(out["a"].cast("string"), left, "0"), F.lpad(out["b"].cast("string"), right, "0"))


def laid_out(form: Column, digits: Column) -> Column:
    """``digits`` in the places that digits have in ``form``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(
            F.concat(s["text"], F.when(digit, F.substring(digits, s["next"], F.lit(1))).otherwise(c)).alias("text"),
            (s["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(form, ""), start, step)["text"]


def syllables(digits: Column, first: int, count: int) -> Column:
    """Letters that can be spoken, two for every two hex digits."""
    part = lambda i: F.concat(
        F.translate(F.substring(digits, first + 2 * i, 1), "0123456789abcdef", "bdfghjklmnprstvz"),
        F.translate(F.substring(digits, first + 2 * i + 1, 1), "0123456789abcdef", "aeiouaeiouaeioua"))
    return F.concat(*map(part, range(count)))


def entity(found: Column) -> Column:
    """What a find refers to, whatever its case and punctuation."""
    layout = found.rlike(r"^[0-9+(][0-9 ().+-]*$") & ~found.rlike(r"^[0-9]+(?:\.[0-9]+){3}$")
    return F.when(layout, F.regexp_replace(found, "[^0-9]", "")).when(found.rlike(ACCOUNT), F.replace(found, F.lit(" "))).otherwise(F.lower(found))


def surrogate(found: Column, key: Column) -> Column:
    """Replacement of one find."""
    digits, code = F.regexp_replace(found, "[^0-9]", ""), keyed(key, entity(found))
    kept = F.when(found.startswith("+"), F.greatest(F.length(digits) - 10, F.lit(0))).otherwise(0)
    number = F.concat(F.substring(digits, F.lit(1), kept), permuted_digits(F.substring(digits, kept + 1, F.length(digits)), key))
    octet = lambda i: F.get(F.split(found, r"\."), F.lit(i)).cast("long")
    moved = permuted(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536), key)
    address = F.concat_ws(".", *(x for h in "ab" for x in (F.floor(moved[h] / 256), moved[h] % 256)))
    hexed = F.substring(F.repeat(F.concat(code, keyed(key, code)), F.ceil(F.length(found) / 128).cast("int")), F.lit(1), F.length(found))
    secret = (F.when(found.rlike("^[0-9a-f]+$"), hexed).when(found.rlike("^[0-9A-F]+$"), F.upper(hexed))
              .otherwise(F.concat(F.substring(found, 1, 4), F.substring(hexed, F.lit(5), F.length(found)))))
    words = F.split(found, " ")
    family = F.initcap(syllables(keyed(key, F.lower(F.element_at(words, -1))), 1, 7))
    # long enough that thousands of people of one family stay apart
    given = F.concat(F.initcap(syllables(keyed(key, F.concat_ws("|", F.lit("given"), F.lower(F.element_at(words, 2)))), 1, 6)), F.when(found.rlike(FEMALE), "na").otherwise("n"))
    name = F.concat(F.when(F.size(words) > 2, F.concat(given, F.lit(" "))).otherwise(""), family)
    latin, cyrillic = (letters + letters.upper() for letters in CYRILLIC)
    capitals, other = F.element_at(words, -1) == F.upper(F.element_at(words, -1)), found.rlike(r"\p{IsCyrillic}")
    # one translation for script and case: the long expression above stands in the plan once
    written = F.when(other & capitals, cyrillic.upper()).when(other, cyrillic).when(capitals, latin.upper()).otherwise(latin)
    name = F.call_function("translate", name, F.lit(latin), written)
    return (
        F.when(found.contains("@"), F.concat(syllables(code, 1, 8), F.lit("@"), syllables(code, 17, 4), F.lit(".example.com")))
        .when(found.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), address)
        .when(found.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA.*|gh[a-z]_.*|sk-.*)$"), secret)
        .when(found.rlike("^[0-9+(]"), laid_out(found, number))
        .when(found.rlike(ACCOUNT), laid_out(found, permuted_digits(digits, key)))
        .otherwise(F.concat(words[0], F.lit(" "), name))
    )


def finds(text: Column) -> Column:
    """All entities of a text in order; none for most texts, which a cheap look tells."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def replace_personal_data(docs: DataFrame, key: str, most_keys: int = 8) -> DataFrame:
    """The table with surrogates in ``text``, and all its columns as they were otherwise.

    Before any text is changed, all entities of the table are checked: no two
    may share a surrogate and none may keep its own value. If that fails, a new
    key is derived and checked again. Null and empty texts and those without
    personal data stay as they are; repeated rows are changed alike. A column
    ``n_chars`` follows the new text. Keep ``key`` secret and use it again for
    later tables that must agree.
    """
    found = docs.select(F.explode(finds(F.col("text"))).alias("found")).groupBy(entity(F.col("found")).alias("entity")).agg(F.min("found").alias("found"))
    # few and small rows, but each costs many hashes: keep them spread out
    found = found.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "entity")
    for attempt in range(most_keys):
        secret = F.lit(f"{key}/{attempt}")
        new = found.select("entity", entity(surrogate(F.col("found"), secret)).alias("new"))
        same = new.groupBy("new").agg(F.count("*").alias("n"), F.max(F.col("entity") == F.col("new")).alias("kept")).where("n > 1 or kept")
        if same.isEmpty():
            break
    else:
        raise ValueError(f"{most_keys} keys gave some entities the same surrogate")
    text = F.col("text")
    between = F.split(text, ANY, -1)
    parts = F.zip_with(between, F.transform(finds(text), lambda f: surrogate(f, secret)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = docs.withColumn("text", F.when(text.rlike(HINT), F.array_join(parts, "")).otherwise(text))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
