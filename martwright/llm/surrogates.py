"""Replacement of private data in texts by surrogates of the same kind.

E-mail addresses, phone and card numbers, IP addresses, secrets and names of persons are detected by pattern. Each
distinct entity gets one surrogate, derived from a key: the same person, number or address reads
the same wherever it occurs, and two different ones never become one. Everything here is built
from DataFrame functions, so it runs inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martwright.llm.given_names import latin_names
from martwright.llm.storage import read_table, stored

#: Given names by gender and script. A name is replaced by another one of its own list.
GIVEN_NAMES = {
    **dict(zip(("female latin", "male latin"), latin_names())),
    "female cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    "male cyrillic": "Иван Сергей Андрей Алексей Дмитрий Николай Михаил Павел".split(),
}
#: Forms of address that announce a surname.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra господин госпожа".split()
#: Parts of invented surnames, four bits of a hash each.
SYLLABLES = {
    "latin": "ba de fi go hu ka le mi no pu ra se ti vo wa zen".split(),
    "cyrillic": "ба де фи го ху ка ле ми но пу ра се ти во ва зен".split(),
}

#: Draws of a surrogate before it gets longer with each further one.
SAME_LENGTH_ATTEMPTS = 3


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that looks only at those with the right first letter."""
    return "|".join(f"{first}(?:{'|'.join(w[1:] for w in words if w[0] == first)})" for first in dict.fromkeys(w[0] for w in words))


_ANY_GIVEN = _one_of([name for names in GIVEN_NAMES.values() for name in names])
_ANNOUNCING = _one_of([*TITLES, *(name for names in GIVEN_NAMES.values() for name in names)])
_SURNAME = r"\p{Lu}\p{Ll}{1,30}+(?![\p{L}\p{N}@])"
#: The country code at the start of an international number, or the zero of a national one.
COUNTRY_CODE = "^(?:00|0|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Patterns by the characters that an entity can start with; each starts after something other than a letter or digit.
PATTERNS = {
    "address": r"(?<![._%+-])[\p{L}\p{N}._%+-]{1,256}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "number": r"(?=[0-9+(])(?:"
    rf"(?<!\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[\p{{L}}\p{{N}}])"
    r"|(?:\+[0-9]{1,3}[ .-]?|1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])"
    # International numbers have 8 to 15 digits, national ones with a leading zero 9 to 12, in any grouping; dates aren't numbers.
    r"|(?:\+|00)[1-9](?:[ .()/-]{0,2}[0-9]){7,14}(?![\p{L}\p{N}])"
    r"|(?![0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}(?![0-9]))\(?0[1-9](?:[ .()/-]{0,2}[0-9]){7,10}(?![\p{L}\p{N}])"
    # Spanish numbers have nine digits and no leading zero.
    r"|[6-9][0-9]{2}(?:(?:[ -][0-9]{3}){2}|(?:[ -][0-9]{2}){3}|[0-9]{6})(?![\p{L}\p{N}])"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}(?![\p{L}\p{N}])"
    r"|[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![\p{L}\p{N}]))",
    "digest": r"[0-9a-fA-F]{32,128}+(?![\p{L}\p{N}])",
    "secret": r"(?<=[=: \"'])(?<=(?i:token|secret|password|passwd|api_key|apikey) {0,2}[=:] {0,2}[\"']?)(?=[_/+-]*+[\p{L}\p{N}])[\p{L}\p{N}_/+-]{8,256}+",
    "name": rf"(?=\p{{Lu}}\p{{Ll}})(?:(?:{_ANY_GIVEN})(?= {_SURNAME})"
    rf"|(?<=(?<!\p{{L}})(?:{_ANNOUNCING})\.? ){_SURNAME})",
}
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"


def _kind(found: Column) -> Column:
    given = [F.when(found.isin(names), F.lit(kind)) for kind, names in GIVEN_NAMES.items()]
    return F.coalesce(
        F.when(found.contains("@"), F.lit("email")),
        F.when(found.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$"), F.lit("ip")),
        F.when(found.rlike(r"^[+(0-9][0-9 ()./-]+$"), F.lit("number")),
        *given,
        F.when(found.rlike(r"^\p{Lu}\p{Ll}+$") & found.rlike(r"\p{IsCyrillic}"), F.lit("surname cyrillic")),
        F.when(found.rlike(r"^\p{Lu}\p{Ll}+$"), F.lit("surname latin")),
        F.lit("secret"),
    )


def _identity(found: Column, kind: Column) -> Column:
    """What all ways to write an entity have in common."""
    return F.when(kind == "number", F.regexp_replace(found, "[^0-9]", "")).when(kind == "email", F.lower(found)).otherwise(found)


def _surrogate(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    """The keyed surrogate of an entity in its normal form; another attempt gives another one.

    Later attempts give longer ones, so there is a free one for every entity.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, identity, attempt.cast("string")), 256)

    def nibble(i: Column) -> Column:
        return F.conv(F.substring(digest, i % 64 + 1, F.lit(1)), 16, 10).cast("int") + F.floor(i / 64).cast("int")

    def drawn(symbols: str | list[str], i: Column) -> Column:
        two = 16 * nibble(2 * i) + nibble(2 * i + 1)
        return F.element_at(F.array(*map(F.lit, symbols)), two % len(symbols) + 1)

    def spelled(symbols: str | list[str], first: int, n: int) -> Column:
        return F.concat(*[drawn(symbols, F.lit(i)) for i in range(first, first + n)])

    def longer(symbols: str | list[str]) -> Column:
        extra = attempt - (SAME_LENGTH_ATTEMPTS - 1)
        return F.when(extra > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(extra, F.lit(1))), lambda i: drawn(symbols, i + 7)), "")).otherwise("")

    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    each = F.sequence(F.lit(0), F.length(identity) - 1)
    # Numbers keep their length, and phone numbers their country code; secrets keep letters and digits in place.
    code = F.when(F.length(identity) < 14, F.length(F.regexp_extract(identity, COUNTRY_CODE, 0))).otherwise(0)
    code = F.when((F.length(identity) > 10) | identity.startswith("0"), code).otherwise(0)
    number = F.array_join(F.transform(each, lambda i: F.when(i < code, F.substring(identity, i + 1, F.lit(1))).otherwise(drawn(digits, i))), "")
    symbols = F.transform(
        F.split(identity, ""),
        lambda c, i: F.when(c.rlike("[0-9]"), drawn(digits, i))
        .when(c.rlike("[a-f]"), drawn("abcdef", i))
        .when(c.rlike("[A-F]"), drawn("ABCDEF", i))
        .when(c.rlike(r"\p{Lu}"), drawn(letters.upper(), i))
        .when(c.rlike(r"\p{L}"), drawn(letters, i))
        .otherwise(c),
    )
    octet = [(16 * nibble(F.lit(2 * i)) + nibble(F.lit(2 * i + 1))) % 254 + 1 for i in range(4)]
    given = F.coalesce(
        *[
            F.when(
                kind == k,
                # A keyed rotation of the list: one to one, and never the name itself.
                F.element_at(
                    F.array(*map(F.lit, names)),
                    ((F.array_position(F.array(*map(F.lit, names)), identity) - 1 + F.pmod(F.xxhash64(F.lit(key)), F.lit(len(names) - 1)) + 1) % len(names) + 1).cast("int"),
                ),
            )
            for k, names in GIVEN_NAMES.items()
        ]
    )
    return (
        F.when(kind == "email", F.concat(spelled(letters, 0, 9), F.lit("."), spelled(digits, 9, 4), F.lit("@mail.example.org")))
        .when((kind == "ip") & (attempt >= SAME_LENGTH_ATTEMPTS), F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, 4 * i + 1, 4) for i in range(6)]))
        .when(kind == "ip", F.concat_ws(".", *octet))
        .when(kind == "number", F.concat(number, longer(digits)))
        .when(kind == "secret", F.concat(F.array_join(symbols, ""), longer(letters)))
        .when(kind == "surname latin", F.initcap(F.concat(spelled(SYLLABLES["latin"], 0, 5), longer(SYLLABLES["latin"]))))
        .when(kind == "surname cyrillic", F.initcap(F.concat(spelled(SYLLABLES["cyrillic"], 0, 5), longer(SYLLABLES["cyrillic"]))))
        .otherwise(given)
    )


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One row per distinct (kind, identity) with a surrogate that no other entity has or is.

    Surrogates that clash with another's, or with a real entity, are drawn again until none does.
    """
    known = stored(entities.distinct().withColumn("attempt", F.lit(0)), "entities")
    real = known.where(~F.col("kind").isin(list(GIVEN_NAMES))).select("kind", F.col("identity").alias("surrogate")).withColumn("real", F.lit(True))
    while True:
        drawn = stored(known.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), key)), "surrogates")
        owner = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "identity")).alias("owner"))
        judged = drawn.join(owner, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        clash = F.coalesce("real", F.lit(False)) | (F.col("owner.identity") != F.col("identity"))
        judged = judged.select("kind", "identity", "attempt", clash.alias("clash"))
        if judged.where("clash").isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        known = judged.select("kind", "identity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _in_format(found: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate with the punctuation of a number, or the capitals of an address, as found."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def add(a: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(F.concat(a["text"], F.when(digit, F.substring(surrogate, a["next"], F.lit(1))).otherwise(c)).alias("text"), (a["next"] + digit.cast("int")).alias("next"))

    number = F.aggregate(F.split(found, ""), start, add, lambda a: F.concat(a["text"], F.substring(surrogate, a["next"], F.length(surrogate))))
    capitals = (kind == "email") & (F.upper(found) == found) & (F.lower(found) != found)
    return F.when(kind == "number", number).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with private data in ``text`` replaced, and the number of replacements in ``n_replaced``.

    Needs ``doc_id`` (unique) and ``text``; other columns pass through. Null, empty and clean texts stay as they are and
    aren't shuffled. ``n_chars``, where there is one, follows the new text.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select(*columns)
    clean = docs.where(~F.coalesce(F.col("text").rlike(ANY), F.lit(False))).withColumn("n_replaced", F.lit(0))
    hits = stored(docs.where(F.col("text").rlike(ANY)).withColumn("_found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0))), "private")
    each = hits.select(F.col("doc_id").alias("_doc"), F.posexplode("_found").alias("at", "found")).withColumn("kind", _kind(F.col("found")))
    each = each.withColumn("identity", _identity(F.col("found"), F.col("kind")))
    surrogates = entity_surrogates(each.select("kind", "identity"), key)
    replaced = each.join(surrogates, ["kind", "identity"]).select("_doc", "at", _in_format(F.col("found"), F.col("kind"), F.col("surrogate")).alias("new"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("at", "new"))), lambda x: x["new"])
    per_doc = replaced.groupBy("_doc").agg(in_order.alias("_new"))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = hits.join(per_doc, hits["doc_id"] == per_doc["_doc"]).select(
        *[text.alias("text") if c == "text" else F.col(c) for c in columns], F.size("_new").alias("n_replaced")
    )
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(changed)


def documents_without_private_data(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for private data."""
    return replace_private_data(read_table(spark, sf_dir, "documents"), key)
